"""Find benchmark questions in documents, also with other numbers or names.

Texts are brought into a canonical form: numbers, units and names become
typed placeholders. Windows of canonical words are hash-joined with those of
the benchmark. A hit counts when an alignment and those near it, which words
put in or left out give rise to, cover most of the question and its slots are
filled consistently: equal values in the question stand for equal values in
the document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.llm.common import full_text, indices, let, read_documents, saved
from wideframe.session import join_small

UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz ml l gal s sec min h hr hours minutes seconds days weeks years "
    "percent dollars euros pounds usd eur kmh mph kwh w kw v a hz khz mhz ghz kb mb gb tb"
).split()
NUMBER = r"[0-9]++(?:[.,:/][0-9]++)*+%?"
UNIT = rf"(?<=> ?)\b(?:{'|'.join(UNITS)})\b"
# A capitalised word inside a sentence.
NAME = r"\p{Lu}(?<=[\p{L}\p{N},;>] .)\p{Ll}++(?!\p{L})"
TOKEN = r"<[^>]*+>|[a-z0-9\x{80}-\x{10FFFF}]++"
MOST_IDS = 2_000_000  # document ids that may be broadcast; more are joined by a shuffle


@dataclass(frozen=True)
class Settings:
    """``window`` words per hashed window; a hit needs ``coverage`` of a question's words in place.

    Questions of fewer than ``2 * window - 1`` words must stand in a document
    as a whole. Around each alignment, others up to ``drift`` words away count too.
    """

    window: int = 6
    coverage: float = 0.6
    drift: int = 8


def canonical_words(text: Column, with_values: bool = False) -> Column:
    """Lower-case words with typed placeholders, which keep what they replace if ``with_values``.

    Neighbouring placeholders of one type become one, so a name may have any number of words.
    """
    value = "$0" if with_values else ""
    plain = F.translate(text, "<>", "  ")
    numbers = F.regexp_replace(plain, NUMBER, f"<#{value}#>")
    units = F.when(F.contains(numbers, F.lit("<#")), F.regexp_replace(numbers, UNIT, f"<~{value}~>")).otherwise(numbers)
    names = F.regexp_replace(units, NAME, f"<@{value}@>")
    merged = F.regexp_replace(names, r"([#~@])>[^<>\p{L}\p{N}]{1,3}<\1", " " if with_values else "")
    return F.regexp_extract_all(F.lower(merged), F.lit(TOKEN), F.lit(0))


def _hashes(words: Column, size: int) -> Column:
    """``(at, h)``: start and hash of every window of ``size`` words."""
    return F.transform(
        indices(F.size(words) - size + 1),
        lambda i: F.struct(i.alias("at"), F.xxhash64(*[F.get(words, i + k) for k in range(size)]).alias("h")),
    )


def _kind(word: Column) -> Column:
    """A word without the value of its placeholder."""
    return F.when(F.startswith(word, F.lit("<")), F.substring(word, 1, 2)).otherwise(word)


def _consistent(pairs: Column) -> Column:
    """Do equal question values ``q`` stand for equal document values ``d``? Different ones may become equal."""
    return F.size(F.array_distinct(F.transform(pairs, lambda p: p["q"]))) == F.size(F.array_distinct(pairs))


def _aligned_pairs(question: Column, document: Column, shifts: Column) -> Column:
    """Question words ``q`` and the document words ``d`` they stand for, at most one each.

    Any equal word counts at the first shift; at the others only runs of three
    or more do, as single common words meet by chance.
    """

    def runs(same: Column) -> Column:
        def at(i: Column) -> Column:
            return F.coalesce(F.get(same, i), F.lit(False))

        def strength(x: Column, i: Column) -> Column:
            run = (at(i - 2) & at(i - 1)) | (at(i - 1) & at(i + 1)) | (at(i + 1) & at(i + 2))
            return F.when(~F.coalesce(x, F.lit(False)), 0).when(run, 2).otherwise(1)

        return F.transform(same, strength)

    def pairs(found: Column) -> Column:
        def pair(q: Column, i: Column) -> Column:
            place = F.array_position(F.transform(found, lambda f: F.get(f, i)), 2).cast("int") - 1
            d = let(place, lambda k: F.when(k >= 0, F.get(document, i + F.get(shifts, k))).when(
                F.get(F.get(found, F.lit(0)), i) == 1, F.get(document, i + F.get(shifts, F.lit(0)))))
            return F.struct(q.alias("q"), d.alias("d"))

        return F.filter(F.transform(question, pair), lambda p: p["d"].isNotNull())

    found = F.transform(
        shifts,
        lambda s: let(F.transform(question, lambda q, i: _kind(q) == _kind(F.get(document, i + s))), runs),
    )
    return let(found, pairs)


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Pairs of document and benchmark question that it holds, whole or with other slot values.

    Documents and questions are cut into windows at every word; short
    questions are one window. Each alignment found is then compared word by
    word, together with those near it. Returns ``doc_id, item_id, coverage,
    n_changed`` (slots with another value), one row per pair. Null and empty
    texts hold nothing and are not found; ids are taken to be distinct.
    """
    size = settings.window
    items = benchmark.select(
        "item_id", canonical_words(full_text()).alias("w"), canonical_words(full_text(), True).alias("question")
    ).where(F.size("w") > 0)
    n = F.size("w")
    short = sorted(r["n"] for r in items.where(n < 2 * size - 1).select(n.alias("n")).distinct().collect())
    hashes = F.when(n >= 2 * size - 1, _hashes(F.col("w"), size))
    for k in short:
        hashes = hashes.when(n == k, _hashes(F.col("w"), k))
    questions = items.select("item_id", F.explode(hashes).alias("x")).select(
        "item_id", F.col("x.at").alias("q_at"), "x.h"
    )
    windows = documents.select(
        "doc_id",
        F.explode(
            let(canonical_words(full_text()), lambda w: F.concat(*[_hashes(w, k) for k in sorted({size, *short})]))
        ).alias("x"),
    ).select("doc_id", "x.*")
    # The benchmark's windows are few beside those of the documents, which should not be shuffled.
    found = (
        join_small(windows, questions, "h", limit=MOST_IDS)
        .select("doc_id", "item_id", (F.col("at") - F.col("q_at")).alias("shift"))
        .distinct()
    )
    found = saved(found, "benchmark-alignments")

    # Few documents have an alignment; only their texts should be shuffled.
    hit = join_small(
        documents.select("doc_id", "text"), found.select("doc_id").distinct(), "doc_id", "left_semi", limit=MOST_IDS
    )
    shifts = found.groupBy("doc_id", "item_id").agg(F.collect_set("shift").alias("shifts"))
    held = hit.join(shifts.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shifts")).alias("found")), "doc_id")
    words = held.select("doc_id", "found", canonical_words(full_text(), True).alias("document"))
    aligned = (
        words.select("doc_id", "document", F.explode("found").alias("f"))
        .select("doc_id", "document", F.col("f.item_id").alias("item"), F.col("f.shifts").alias("others"))
        .join(items.select(F.col("item_id").alias("item"), "question"), "item")
        .select("*", F.explode("others").alias("shift"))
    )
    n, drift = F.size("question"), settings.drift
    others = F.filter(F.col("others"), lambda s: F.abs(s - F.col("shift")) <= n)
    beside = F.sequence(F.col("shift") - drift, F.col("shift") + drift)
    near = F.when(n < 2 * size - 1, F.array("shift")).otherwise(
        F.array_distinct(F.concat(F.array("shift"), others, beside))
    )
    matched = aligned.select(
        "doc_id",
        F.col("item").alias("item_id"),
        n.alias("n"),
        let(near, lambda s: _aligned_pairs(F.col("question"), F.col("document"), s)).alias("pairs"),
    )
    slots = matched.select(
        "doc_id",
        "item_id",
        (F.size("pairs") / F.col("n")).alias("coverage"),
        F.filter("pairs", lambda p: F.startswith(p["q"], F.lit("<"))).alias("slots"),
    )
    return (
        slots.where((F.col("coverage") >= settings.coverage) & _consistent(F.col("slots")))
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("coverage").alias("coverage"),
            F.min(F.size(F.filter("slots", lambda p: p["q"] != p["d"]))).cast("long").alias("n_changed"),
        )
    )


def decontaminate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions found in all documents."""
    return contaminated_documents(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
