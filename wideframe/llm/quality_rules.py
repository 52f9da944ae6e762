"""Learned quality rules: an ordered list of threshold conjunctions.

Sequential covering over labelled documents: grow one conjunction of
conditions on text statistics until it covers almost only bad documents,
prune it on documents kept back, remove what it covers, and go on. The result
is a Spark conditional expression that people can read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.llm.common import full_text, let, read_documents, saved
from wideframe.llm.text_stats import count_in, counted, text_stats
from wideframe.session import join_small

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# What rules may ask about: a count, as it is or per unit of another one.
FEATURES = {
    "n_words": ("n_words", None),
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


@dataclass(frozen=True)
class Settings:
    """Bounds of the search.

    ``max_labelled`` bounds the labelled rows to learn from; of more rows, a
    hash of the id draws an even sample.
    """

    max_labelled: int = 200_000
    thresholds: int = 40
    max_rules: int = 10
    max_conditions: int = 3
    min_precision: float = 0.9
    min_covered: int = 5


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` or, with ``above`` false, ``feature < threshold``."""

    feature: str
    threshold: float
    above: bool

    def column(self, value: Callable[[str], Column] = F.col) -> Column:
        f = value(self.feature)
        return f >= self.threshold if self.above else f < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def features(count: Callable[[str], Column]) -> Column:
    """The features of the rules, from the counts of a text."""

    def feature(name: str, per: str | None) -> Column:
        value = count(name).cast("double")
        return value / F.greatest(count(per), F.lit(1)) if per else value

    return F.struct(*[feature(*parts).alias(n) for n, parts in FEATURES.items()])


def fails_limits(count: Callable[[str], Column]) -> Column:
    """Is a text too short, or does too much of it repeat itself?"""
    return (count("n_words") < MIN_WORDS) | (100 * count("n_repeat_words") > MAX_REPEAT_PERCENT * count("n_words"))


def _all(rule: Rule, value: Callable[[str], Column] = F.col) -> Column:
    return reduce(Column.__and__, [c.column(value) for c in rule], F.lit(True))


def _histogram(rows: DataFrame, thresholds: dict[str, list[float]]) -> dict[tuple[str, int], tuple[int, int]]:
    """Bad and good rows by feature and number of thresholds reached; at most features x thresholds rows."""
    if not any(thresholds.values()):
        return {}

    def cell(feature: str, cuts: list[float]) -> Column:
        reached = F.filter(F.array(*map(F.lit, cuts)), lambda t: t <= F.col(feature))
        return F.struct(F.lit(feature).alias("f"), F.size(reached).alias("bin"))

    cells = F.array(*[cell(f, ts) for f, ts in thresholds.items() if ts])
    counts = (
        rows.select("bad", F.explode(cells).alias("c"))
        .groupBy("c.f", "c.bin")
        .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    )
    return {(r["f"], r["bin"]): (r["bad"], r["good"]) for r in counts.collect()}


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]], min_covered: int) -> tuple | None:
    """The condition with the highest smoothed precision, and its covered ``(bad, good)``."""
    cells = _histogram(rows, thresholds)
    best = None
    for feature, ts in thresholds.items():
        bins = [cells.get((feature, b), (0, 0)) for b in range(len(ts) + 1)]
        for k, threshold in enumerate(ts):
            for above, part in ((True, bins[k + 1 :]), (False, bins[: k + 1])):
                bad, good = sum(b for b, _ in part), sum(g for _, g in part)
                if bad < min_covered:
                    continue
                score = ((bad + 1) / (bad + good + 10), bad)
                if best is None or score > best[0]:
                    best = (score, Condition(feature, threshold, above), bad, good)
    return best and best[1:]


def _prune(rule: Rule, held_back: DataFrame) -> tuple[Rule, int, int]:
    """The beginning of the rule that does best on rows kept back, and what it covers there."""
    parts = [rule[: k + 1] for k in range(len(rule))]
    sums = [F.count_if(_all(p) & F.col("bad")) for p in parts] + [F.count_if(_all(p)) for p in parts]
    row = held_back.agg(*[c.alias(f"c{i}") for i, c in enumerate(sums)]).first()
    scored = [((row[k] + 1) / (row[len(parts) + k] + 10), -k) for k in range(len(parts))]
    k = -max(scored)[1]
    return parts[k], row[k], row[len(parts) + k]


def learn_rules(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> list[Rule]:
    """Learn rejecting rules from ``labels`` (``doc_id``, ``quality`` 1 or 0).

    Only labelled documents that keep the fixed limits count, as rules judge
    no others. No labels, or none that are bad, give no rules.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    n = known.count()
    if n > settings.max_labelled:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * settings.max_labelled / n))
    texts = join_small(documents.select("doc_id", "text"), known, "doc_id", limit=2 * settings.max_labelled)
    # Written before any condition is put on it, or texts would be counted once more for each.
    stats = saved(text_stats(texts.select(F.struct("doc_id", "bad").alias("doc_id"), "text")), "quality-labelled")
    rows = (
        stats.where(~fails_limits(F.col))
        .select("doc_id.*", features(F.col).alias("f"))
        .select("bad", "f.*", (F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(3)) == 0).alias("held_back"))
    )
    quantiles = [i / settings.thresholds for i in range(1, settings.thresholds)]
    cuts = rows.groupBy("bad").agg(*[F.percentile_approx(f, quantiles, 1000).alias(f) for f in FEATURES]).collect()
    thresholds = {f: sorted({v for r in cuts for v in r[f] or ()}) for f in FEATURES}

    rules: list[Rule] = []
    left = rows
    while len(rules) < settings.max_rules:
        rule: Rule = ()
        grow = left.where("NOT held_back")
        while len(rule) < settings.max_conditions:
            found = _best_condition(grow.where(_all(rule)), thresholds, settings.min_covered)
            if found is None or found[0] in rule:
                break
            rule += (found[0],)
            if found[2] == 0:
                break
        if not rule:
            break
        rule, bad, covered = _prune(rule, left.where("held_back"))
        if bad == 0 or bad < settings.min_precision * covered:
            break
        rules.append(rule)
        left = left.where(~_all(rule))
    return rules


def verdict(rules: list[Rule], value: Callable[[str], Column] = F.col) -> Column:
    """The text of the first rule that rejects a row, or null."""
    result = F.lit(None).cast("string")
    for rule in reversed(rules):
        result = F.when(_all(rule, value), F.lit(" and ".join(map(str, rule)))).otherwise(result)
    return result


def judge_documents(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Judge every document: fixed limits first, then the learned rules.

    Returns one row per row of ``documents``: ``doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, rule``. A text
    fails the fixed limits with fewer than ten words, or with over a fifth of
    its words in repeated five-word windows; null and empty texts fail. An
    empty table gives an empty result.
    """
    rules = learn_rules(documents, labels, settings)
    judged = text_stats(documents).select(
        F.struct("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").alias("s"),
        fails_limits(F.col).alias("base_failed"),
        let(features(F.col), lambda f: verdict(rules, f.getField)).alias("rule"),
    )
    return judged.select("s.*", "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def good_documents(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """The rows of ``documents`` that :func:`judge_documents` keeps, with all their columns.

    The verdict is one expression over the text, so texts are judged and
    handed on in the scan that reads them.
    """
    rules = learn_rules(documents, labels, settings)

    def is_good(counts: Column) -> Column:
        def count(name: str) -> Column:
            return count_in(counts, name)

        return ~fails_limits(count) & let(features(count), lambda f: verdict(rules, f.getField)).isNull()

    return documents.where(let(counted(full_text()), is_good))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by rules learned from the quality labels."""
    return judge_documents(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
