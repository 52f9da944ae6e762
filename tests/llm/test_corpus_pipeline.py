"""The corpus pipeline over a small made-up folder with nulls, repeated rows and an empty table."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wideframe.llm import mixing, quality_rules

WORDS = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500)]
QUESTION = "A train leaves the old station at nine and runs far to the hills, where somebody waits for hours in the rain."


def prose(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents; addresses and numbers belong to nobody."""
    texts = {i: prose(i) for i in range(300)}
    texts |= {i: "### $$$ " * 30 + prose(i) for i in range(300, 400)}
    texts |= {400: None, 401: "", 402: texts[7], 403: texts[7].capitalize(), 404: prose(404) + " " + QUESTION}
    texts |= {405: prose(405) + " mail some.one@example.org or +1 (555) 010-9999 " + prose(406)}
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x") for i, t in texts.items()]
    rows += [(None, prose(500) + " " + QUESTION, None, None, 1, "x"), (None, prose(501) + " a.b@example.org", None, None, 1, "x")]
    rows += [rows[9], rows[9]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string"
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(0, 400, 2)] + [(None, 0, 0), (1, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    good, unique, clean, redacted = kept
    assert set(good) == {*range(300), 402, 403, 404, 405, None}
    assert set(good) - set(unique) == {402, 403}
    assert set(unique) - set(clean) == {404}
    assert docs.where("doc_id = 9").count() == 3 and docs.where("doc_id IS NULL").count() == 1
    assert redacted[None] == prose(501) + " [EMAIL]"
    assert redacted[405] == f"{prose(405)} mail [EMAIL] or [PHONE] {prose(406)}"
    assert docs.where("n_chars <> length(text) AND doc_id = 405").count() == 0
    assert all(redacted[i] == prose(i) for i in range(300))


def test_all_stages_run_on_empty_tables(spark, folder, tmp_path):
    for t in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{t}.parquet").limit(0).write.parquet(f"{tmp_path}/{t}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_good_documents_are_those_judged_good(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality_rules.judge_documents(docs, labels).where("kept").select("doc_id")
    assert sorted(map(str, judged.collect())) == sorted(map(str, quality_rules.good_documents(docs, labels).select("doc_id").collect()))


def plain_weights(tokens, target, budget, repeats):
    """Step through exponents until the entropy falls to the target, then back until repeats are few enough."""
    def weights(e):
        powers = [(t / max(tokens)) ** e for t in tokens]
        return [p / sum(powers) for p in powers]

    def entropy(w):
        return -sum(x * math.log(x) for x in w if x) / math.log(len(w))

    e = 0.0
    while entropy(weights(e)) > target:
        e += 1e-4
    step = 1e-4 if e < 1 else -1e-4
    while max(w * budget * sum(tokens) / t for w, t in zip(weights(e), tokens)) > repeats:
        e += step
    return weights(e)


@pytest.mark.parametrize(
    ("tokens", "target", "budget", "repeats"),
    [([900, 50, 50], 0.9, 1.0, 20), ([90, 100, 120, 95], 0.95, 1.0, 4), ([900, 50, 50], 1.0, 1.5, 4), ([90, 100, 200], 0.3, 1.0, 1.2)],
)
def test_weights_equal_a_plain_search(spark, tokens, target, budget, repeats):
    sizes = spark.createDataFrame([(f"s{i}", t) for i, t in enumerate(tokens)] + [("none", 0)], "source string, tokens long")
    got = mixing.source_weights(sizes, mixing.Settings(budget, repeats, target)).orderBy("source").collect()
    assert [r["weight"] for r in got] == pytest.approx(plain_weights(tokens, target, budget, repeats), abs=1e-3)


def test_impossible_limits_are_reported_and_equal_sources_stay_equal(spark):
    with pytest.raises(ValueError, match="max_repeats"):
        mixing.Settings(budget=6.0, max_repeats=4.0)
    sizes = spark.createDataFrame([("a", 5), ("b", 5)], "source string, tokens long")
    assert [r["weight"] for r in mixing.source_weights(sizes).collect()] == [0.5, 0.5]


def test_repeated_rows_and_rows_without_id_keep_the_budget(spark):
    rows = [(1, prose(1, 10), "a")] * 600 + [(None, prose(2, 10), "b")] * 300
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, mixing.Settings(budget=0.5, target_entropy=1.0))
    used = {r["source"]: r["n"] for r in mix.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert abs(used["a"] - 2250) <= 10 and abs(used["b"] - 2250) <= 10
