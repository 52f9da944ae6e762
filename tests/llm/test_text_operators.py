"""Text operators against brute force, on small made-up rows with odd cases among them."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from helpers import plan
from pyspark.sql import functions as F

from wideframe.llm import (
    chat_format,
    components,
    decontaminate,
    hmm_score,
    license_scan,
    mixing,
    pii,
    quality_rules,
    simhash,
    substring_dedup,
    text_stats,
    warc,
)
from wideframe.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Made-up texts: null, empty, blank, one word, copies, near copies, a shared
# passage, signs beyond ASCII, repeats and personal data that belongs to nobody.
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    prose(1, 300),
    prose(1, 300),
    prose(1, 300) + " tail",
    prose(2, 70) + " " + prose(3, 120),
    prose(4, 40) + "\n" + prose(3, 120) + "\n" + prose(5, 30),
    "É K İ ß MIT License\n" * 3,
    "Apache license and the GNU general PUBLIC license, the MIT\nlicense.",
    "la " * 2000,
    'Mail a.b@c.example.org, +1 (555) 010-9999, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111. key = "ab12' + "cd34" * 8 + '"',
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" if i % 3 else None, "x", 1.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, h string, w double").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_conversations_can_be_read_back(spark):
    # Made-up turns, some of which imitate control strings.
    rows = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant ok"),
        (1, 2, "assistant", "a<"),
        (1, 1, "user", "||x <||im_sep|>"),
        (1, 3, "assistant", "|im_end|>"),
        (2, None, None, None),
        (2, None, "a\nb<|nl|>", "t"),
        (None, 5, "assistant", ""),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(table).collect()}
    for conv in (1, 2, None):
        turns = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in rows if c == conv)
        flat = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        loss = "".join(x for _, r, x in turns if r == "assistant")
        r = got[conv]
        assert (r["n_turns"], r["loss_chars"]) == (len(turns), len(loss))
        assert r["turns_sha256"] == hashlib.sha256(flat.encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert chat_format.conversation_digests(table.limit(0)).count() == 0


def test_license_phrases_are_all_found(docs):
    got = by_id(license_scan.scan_licenses(docs))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        places = [
            k
            for t in license_scan.TEMPLATES
            if t.phrase
            for k in range(len(words))
            if words[k : k + len(t.words())] == t.words()
        ]
        r = got[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == (min(places, default=None), max(places, default=None))
    assert got[10]["base_labels"] == "apache,gpl,mit"


def test_notices_get_the_licence_they_name(spark):
    notices = {
        "Licensed under the Mozilla Public License, Version 2.0": "mpl",
        "Licensed under the Apache License, Version 2.0": "apache",
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "This text: CC BY-SA 4.0": "cc-by-sa",
        "under the terms of the GNU Lesser General Public License": "gpl,lgpl",
        "under the terms of the GNU Affero General Public License": "agpl,gpl",
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: Apache-2.0": "apache",
        "Mit dem Identifier der License SPDX": "",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    got = by_id(license_scan.scan_licenses(docs))
    assert [got[i]["labels"] for i in range(len(notices))] == list(notices.values())


def test_near_duplicates_match_all_pairs(docs):
    got = by_id(simhash.near_duplicates(docs))
    prints = {i: simhash.fingerprint(t) for i, t in enumerate(TEXTS)}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    component[a] = component[b] = min(component[a], component[b])
    assert {i: r["component_id"] for i, r in got.items()} == component
    assert all(got[i]["fingerprint"] == f"{p:016x}" for i, p in prints.items())


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    assert {r["component"] for r in connected_components(edges).collect()} == {0}


def test_links_between_copies_stay_off_the_driver(spark):
    nodes = spark.range(9).select(F.col("id").alias("node"), F.col("id").alias("fp"))
    edges = spark.range(1, 9).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    for df in (simhash.near_pairs(nodes), components._large_star(edges), components._small_star(edges)):
        assert "SortMergeJoin" in plan(df) and "Broadcast" not in plan(df)


def test_components_reach_documents_without_broadcast(docs):
    joins = plan(simhash.near_duplicates(docs))
    assert joins.count("SortMergeJoin") == 2 and "Broadcast" not in joins


def test_passages_of_earlier_documents_go(docs):
    got = by_id(substring_dedup.remove_repeats(docs))
    first: dict[tuple, int] = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for p in range(len(words) - 49):
            if first.setdefault(tuple(words[p : p + 50]), i) < i:
                keep[p : p + 50] = [False] * 50
        kept = b" ".join(w for w, k in zip(words, keep) if k).decode()
        assert (got[i]["n_words"], got[i]["kept_text"]) == (len(words), kept)


def test_a_common_passage_in_many_documents_removes_nothing(spark):
    # Made-up words: 49 common ones, one short of a repeat, among words that no other document has.
    common = F.lit(" ".join(WORDS[:49]))
    own = [F.concat_ws(" ", F.transform(F.sequence(F.lit(a), F.lit(a + 39)), lambda k: F.concat_ws("x", "id", k))) for a in (0, 40)]
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", own[0], common, own[1]).alias("text"))
    assert substring_dedup.remove_repeats(docs).where("n_removed > 0").count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = [None, "", "x" * 99, "x" * 99, "é" * 60, "é" * 60, "<p>\r\n\r\n</p>" * 20, "é" * 60]
    pages = spark.createDataFrame([(9 - i, "http://a\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = f"file://{tmp_path}"
    got = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        r, payload = got[9 - i], (h or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r["refers_to"] == (2 if i in (4, 5) else None)
        assert r["payload"] == (None if i in (4, 5) else payload)


def test_likelihood_equals_the_sum_over_all_state_paths():
    from itertools import product

    rng = np.random.default_rng(0)
    model = hmm_score.Hmm.from_counts(rng.random(2), rng.random((2, 2)), rng.random((3, 2)))
    sequences = [np.array(s) for s in ([0, 2, 1, 1, 0], [1], [2, 2])]
    starts, moves, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for s, got in zip(sequences, model.log10_likelihoods(sequences, size=2)):
        total, weighted = 0.0, []
        for path in product(range(2), repeat=len(s)):
            p = model.start[path[0]] * model.emit[s[0], path[0]]
            for t in range(1, len(s)):
                p *= model.move[path[t - 1], path[t]] * model.emit[s[t], path[t]]
            weighted.append((path, p))
            total += p
        assert abs(np.log10(total) - got) < 1e-9
        for path, p in weighted:
            starts[path[0]] += p / total
            for t, state in enumerate(path):
                emitted[s[t], state] += p / total
                if t:
                    moves[path[t - 1], state] += p / total
    # Counts cross the borders of segments.
    for got, wanted in zip(model.expected_counts(sequences, size=2), (starts, moves, emitted)):
        assert np.allclose(got, wanted)


def test_counts_are_added_to_those_of_earlier_texts():
    rng = np.random.default_rng(2)
    model = hmm_score.Hmm.from_counts(rng.random(2), rng.random((2, 2)), rng.random((5, 2)))
    sequences = [rng.integers(0, 4, n) for n in (1, 7, 20, 3)]
    total = model.expected_counts(sequences[:2], size=4)
    total = model.expected_counts(sequences[2:], size=4, total=total)
    for got, wanted in zip(total, model.expected_counts(sequences, size=4)):
        assert np.allclose(got, wanted)
    assert np.allclose(total[2].sum(1), np.bincount(np.concatenate(sequences), minlength=5))


def test_training_never_lowers_the_likelihood():
    rng = np.random.default_rng(1)
    data = np.where(np.arange(40) % 2, 1, 0) + 2 * rng.integers(0, 2, (30, 40))
    model, before = hmm_score.Hmm.initial(np.ones(4), 2, 3), -np.inf
    for _ in range(8):
        now = model.log10_likelihoods(list(data)).sum()
        assert now > before - 0.5
        before = now
        model = hmm_score.Hmm.from_counts(*model.expected_counts(data))


def test_tasks_that_learn_do_not_grow_with_the_texts(spark):
    text = F.lit(bytearray(hmm_score._packed(np.array([0, 1, 1]))))
    encoded = spark.range(0, 80, 1, 40).select(text.alias("symbols"), F.array().cast("array<binary>").alias("rare"))
    model = hmm_score.Hmm.initial(np.ones(2 + hmm_score.SHAPES), 2, 0)
    context = spark.sparkContext
    context.setJobGroup("learning", "one pass")
    emitted = hmm_score._add_up(encoded, model, hmm_score.Settings(states=2))[2]
    context.setLocalProperty("spark.jobGroup.id", None)
    assert np.allclose(emitted.sum(1)[:3], [80, 160, 0])
    status = context.statusTracker()
    stages = {s for job in status.getJobIdsForGroup("learning") for s in status.getJobInfo(job).stageIds}
    tasks = [info.numTasks for s in stages if (info := status.getStageInfo(s))]
    assert tasks and max(tasks) <= 2 * context.defaultParallelism


def test_scores_cover_odd_texts(docs):
    got = by_id(hmm_score.score_documents(docs))
    assert len(got) == len(TEXTS)
    assert all(r["n_tokens"] == len((TEXTS[i] or "").encode().split()) + 1 for i, r in got.items())
    assert all(np.isfinite([r["score"], r["base_score"]]).all() for r in got.values())


@pytest.mark.parametrize("frequent", [0, 3, 1000])
def test_base_scores_match_brute_force_however_many_words_are_frequent(docs, frequent):
    got = by_id(hmm_score.score_documents(docs, hmm_score.Settings(frequent=frequent, segment=16)))
    texts = {i: hmm_score.tokens(t) for i, t in enumerate(TEXTS)}
    learned = Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total, distinct = sum(learned.values()), len(learned)
    for i, words in texts.items():
        base = sum(np.log10((learned[w] + 1) / (total + distinct + 1)) for w in words)
        r = got[i]
        assert (r["train_tokens"], r["n_known"]) == (total, sum(learned[w] > 0 for w in words))
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 7 == 2)
        assert abs(r["base_score"] - base) < 1e-6 * max(1, abs(base))


def test_states_tell_kinds_of_text_apart(spark):
    # Made-up texts in two vocabularies; ids are null or repeated, which must not change the counts.
    rows = [(None if i % 3 else i % 9, " ".join(f"{'ab'[i % 2]}{w}" for w in np.random.default_rng(i).integers(0, 40, 60))) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = hmm_score.score_documents(table, hmm_score.Settings(frequent=30)).collect()
    assert len(got) == len(rows)
    tokens = sum(r["n_tokens"] for r in got)
    assert sum(r["score"] - r["base_score"] for r in got) > 0.2 * tokens
    assert all(r["n_known"] == 61 for r in got)


def test_repeated_words_match_brute_force(docs):
    got = by_id(text_stats.text_stats(docs))
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(words), len(covered))


def test_rules_are_learned_and_keep_good_text(spark):
    rows = [(i, ("### " if i % 4 == 0 else "") * 9 + prose(i, 60), int(i % 4 != 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = quality_rules.judge_documents(table, table.where("doc_id < 300")).join(table, "doc_id")
    assert judged.where("kept = (quality = 0)").count() == 0


def test_questions_are_found_with_other_numbers(spark):
    question = "A train leaves the old station at 9 and runs 120 km to Hilltown, where Anna waits for 9 hours in the rain."
    changed = question.replace("120", "75").replace("9", "4").replace("Anna", "Berta")
    mixed_up = question.replace("at 9", "at 4")  # one value of the question stands for two
    rows = [(1, "So. " + question), (2, prose(8, 9) + " " + changed), (3, mixed_up), (4, prose(9, 50)), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, question), (8, None)], "item_id long, text string")
    got = by_id(decontaminate.contaminated_documents(docs, bench))
    assert set(got) == {1, 2}
    assert got[1]["n_changed"] == 0 < got[2]["n_changed"]


def test_different_values_of_a_question_may_become_equal(spark):
    question = "In the basket there lie 3 apples beside 5 pears, so how much fruit does the basket hold?"
    same = question.replace("3", "4").replace("5", "4")
    docs = spark.createDataFrame([(1, "So. " + same)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, question)], "item_id long, text string")
    assert by_id(decontaminate.contaminated_documents(docs, bench))[1]["n_changed"] == 2


def test_questions_are_found_with_words_put_in_or_replaced(spark):
    # Made-up questions and edited copies of them.
    question = "A train leaves the old station at 9 and runs 120 km to Hilltown, where Anna waits for hours in the rain."
    inserted = question.replace("and runs", "and then quickly runs")
    longer_name = question.replace("where Anna", "where Anna Maria Berta")
    replaced = question.replace("old", "new").replace("runs", "goes").replace("rain", "snow")
    bench = spark.createDataFrame([(7, question), (8, "How many moons does the planet have?")], "item_id long, text string")
    rows = [(10 * k + j, prose(k, j) + " " + x) for k, x in enumerate((inserted, longer_name, replaced)) for j in range(1, 7)]
    rows += [(90, "so how many moons does the planet have then"), (91, "how many moons does the sun have then")]
    got = decontaminate.contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(d, 7) for d, _ in rows[:-2]} | {(90, 8)}


def test_personal_data(docs):
    got = by_id(pii.personal_data_report(docs))
    assert len(got) == len(TEXTS)
    r = got[12]
    assert (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) == (1, 1, 1, 1)
    text = F.lit("call +1 555 now")
    spans = F.array(F.struct(F.lit(5).alias("start"), F.lit(11).alias("end"), F.lit("phone").alias("kind")))
    assert docs.select(pii.redacted(text, spans)).first()[0] == "call [PHONE] now"


def test_questions_with_long_lists_of_values(spark):
    # A made-up question whose values are far longer than the words around them.
    question = "Which of the numbers {} is the largest one that Anna wrote on the old wall before the rain came?"
    numbers, others = (" ".join(str(k * i) for i in range(1000, 1080)) for k in (3, 7))
    rows = [(1, "So. " + question.format(others)), (2, "a <b> #> <# 12 > 7. " + question.format(numbers)), (3, prose(3, 90))]
    bench = spark.createDataFrame([(7, question.format(numbers))], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(decontaminate.contaminated_documents(docs, bench))
    assert {d: (r["coverage"], r["n_changed"]) for d, r in got.items()} == {1: (1.0, 1), 2: (1.0, 0)}
    sizes = docs.select(F.size(decontaminate.canonical_words(F.col("text"))).alias("a"),
                        F.size(decontaminate.canonical_words(F.col("text"), True)).alias("b"))
    assert sizes.where("a <> b").count() == 0


def base_spans(text: str) -> str:
    """Personal data with a fixed format, found the plain way."""
    local = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    numbers = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    cards, phones = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

    def luhn(value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0

    checks = [
        ("email", local, lambda v: True),
        ("ip", numbers, lambda v: all(int(x) <= 255 for x in v.split("."))),
        ("card", cards, luhn),
        ("phone", phones, lambda v: 9 <= sum(c.isdigit() for c in v) <= 15),
    ]
    return ",".join(
        f"{kind}:{m.start()}:{m.end()}" for kind, pattern, ok in checks for m in pattern.finditer(text) if ok(m[0])
    )


def test_formatted_personal_data_matches_brute_force(spark):
    # Made-up text that mixes pieces of addresses and numbers; none belongs to anybody.
    pieces = ["a.b@", "c-d.org", "@x.y", ".", "1.2.3.4", "256.1.1.1.7", "4111 1111 1111 1111", "+1 (555) 010-9999", "-", " ",
              "0", "+49", "é", "\n", "5500-0000-0000-0004", "(12)", "12.", "z"]
    rng = np.random.default_rng(5)
    texts = [*TEXTS, *("".join(rng.choice(pieces, rng.integers(1, 40))) for _ in range(300))]
    rows = [(i if i % 50 else None, t) for i, t in enumerate(texts)]
    got = pii.personal_data_report(spark.createDataFrame(rows + rows[:40], "doc_id long, text string")).collect()
    want = [(i, hashlib.sha256(base_spans(t or "").encode()).hexdigest()) for i, t in rows + rows[:40]]
    assert Counter((r["doc_id"], r["base_sha256"]) for r in got) == Counter(want)


def test_short_secrets_and_local_numbers_are_found(spark):
    # Made-up secrets and numbers, among harmless text that looks a little like them.
    rows = [
        (1, 'then password = "hunter2x" was set'),
        (2, "The passphrase is blue42sky."),
        (3, "call me at (030) 555-0199 today"),
        (4, "The key: in the door. Version 1.2.3.4000 of 2024, see news/2024/some-long-article-name"),
        (5, "Scores 100 200 3000 and pages 12-14, secret of the monkey"),
        (6, None),
    ]
    rows += [(100 + i, f'token = "{hashlib.md5(str(i).encode()).hexdigest()}" a{i}@b.org 1.{i}') for i in range(60)]
    got = by_id(pii.personal_data_report(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i]["spans"] for i in (1, 2, 4, 5, 6)] == ["password:17:25", "password:18:27", "", "", ""]
    assert got[3]["spans"] == "local_phone:11:25"
    assert all(got[100 + i]["spans"].count("secret:9:41") == 1 for i in range(60))


def test_trees_learn_from_all_settled_spans(spark, monkeypatch):
    seen = []
    fit = pii.GBTClassifier.fit

    def counted(self, rows, *args):
        seen.append(rows.count())
        return fit(self, rows, *args)

    monkeypatch.setattr(pii.GBTClassifier, "fit", counted)
    # Made-up addresses and long words.
    text = F.concat(*[F.format_string(f"a%d.{i}@b.org wordwordwordwordword{'x' * i} ", "id") for i in range(8)])
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert pii.personal_spans(docs, pii.Settings(trees=1)).count() == 2000
    settled = pii.candidates(docs).where(pii._settled().isNotNull()).count()
    assert settled > 32_000 and 0.7 * settled < seen[0] < 0.8 * settled


def test_mix_meets_budget_and_repeats(spark):
    rows = [(i, prose(i, 20), "big" if i % 10 else "small") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    settings = mixing.Settings(budget=1.5, max_repeats=3.0, target_entropy=1.0)
    mix = mixing.mix_sources(docs, settings)
    used = {r["source"]: r["n"] for r in mix.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert abs(sum(used.values()) - 60_000) <= 40
    assert abs(used["small"] - 12_000) <= 40
    assert mix.groupBy("doc_id", "pass").count().where("count > 1").count() == 0
    assert mix.where("place < 0 OR place >= 1").count() == 0


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    labels = none.select("doc_id", F.lit(1).alias("quality"))
    assert license_scan.scan_licenses(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert hmm_score.score_documents(none).count() == 0
    assert quality_rules.judge_documents(none, labels).count() == 0
    assert pii.personal_data_report(none).count() == 0
