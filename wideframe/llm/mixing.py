"""Mix sources to target weights under a token budget.

Each source's share of all tokens is raised to one exponent and normalised.
Exponent 1 keeps the shares, smaller ones even them out, larger ones favour
large sources. Bisection finds the exponent at which the mix has the wanted
entropy, or the one nearest to it at which no source repeats more often than
allowed. A source then gives whole passes over its documents and a last,
partial pass: its documents lie in blocks, blocks come in random order, and
the pass stops at the document that uses up the budget.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wideframe.llm.common import WORD, full_text, read_documents, saved
from wideframe.session import join_small

# Each round of the search tries so many exponents in one pass over the sources.
TRIALS = 32
ROUNDS = 7
FIRST_TRIALS = [0.0, *(2.0**i for i in range(-6, 21))]


@dataclass(frozen=True)
class Settings:
    """``budget`` is a share of all tokens; ``target_entropy`` a share of the largest possible entropy."""

    budget: float = 1.0
    max_repeats: float = 4.0
    target_entropy: float = 0.95
    seed: int = 42

    def __post_init__(self) -> None:
        if self.budget > self.max_repeats:
            raise ValueError(f"a budget of {self.budget} passes needs max_repeats of at least as much")


def _mixes(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """Entropy of the mix, and the largest weight per share, at each exponent.

    ``shares`` holds ``x``, the logarithm of a source's share over the largest
    one. Both follow from two sums over the sources, so these stay apart.
    """
    powers = [F.exp(F.col("x") * e) for e in exponents]
    sums = shares.agg(
        F.max("share"), F.min("x"), *[F.sum(p) for p in powers], *[F.sum(p * F.col("x")) for p in powers]
    ).first()
    largest, least_x, n = sums[0], sums[1], len(exponents)
    found = []
    for k, e in enumerate(exponents):
        total, weighted = sums[2 + k], sums[2 + n + k]
        most = max(1.0, math.exp(min((e - 1) * least_x, 700.0)))
        found.append((math.log(total) - e * weighted / total, most / (total * largest)))
    return found


def _first_fit(shares: DataFrame, trials: list[float], fits: Callable[[float, float], bool]) -> float | None:
    """The first exponent in the range of ``trials`` from which on the mix fits."""
    for _ in range(ROUNDS):
        k = next((i for i, mix in enumerate(_mixes(shares, trials)) if fits(*mix)), None)
        if k is None or k == 0:
            return None if k is None else trials[0]
        low, high = trials[k - 1], trials[k]
        trials = [low + (high - low) * i / TRIALS for i in range(TRIALS + 1)]
    return trials[-1]


def source_weights(sizes: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``source, tokens, total, exponent, weight`` from ``sizes(source, tokens)``, one row per source.

    Sources without tokens are left out. Where no exponent gives the target
    entropy, as between sources of one size, the shares stay as they are.
    """
    sizes = sizes.where("tokens > 0")
    total, largest, n = sizes.agg(F.sum("tokens"), F.max("tokens"), F.count("*")).first()
    shares = sizes.select(
        "source", "tokens", F.lit(total).alias("total"), (F.col("tokens") / F.lit(total)).alias("share"),
        F.ln(F.col("tokens") / F.lit(largest)).alias("x"),
    )
    exponent = 1.0
    if n > 1:
        target = settings.target_entropy * math.log(n) + 1e-12
        exponent = _first_fit(shares, FIRST_TRIALS, lambda entropy, _: entropy <= target)
        exponent = 1.0 if exponent is None else exponent
        if _mixes(shares, [exponent])[0][1] * settings.budget > settings.max_repeats:
            toward = [exponent + (1.0 - exponent) * i / TRIALS for i in range(TRIALS + 1)]
            limit = settings.max_repeats * (1 + 1e-9)
            exponent = _first_fit(shares, toward, lambda _, repeats: repeats * settings.budget <= limit)
    power = F.exp(F.col("x") * exponent)
    norm = shares.agg(F.sum(power)).first()[0]
    return shares.select(
        "source", "tokens", "total", F.lit(exponent).alias("exponent"), (power / F.lit(norm)).alias("weight")
    )


def mix_sources(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row per document and pass that the mix uses.

    Returns ``doc_id, source, n_tokens, pass`` (from 0) and ``place`` in
    [0, 1): reading the rows by ``place`` gives every stretch of the mix the
    target weights. Tokens are words. Null sources form one source; documents
    without words take no budget and come once per whole pass, sources without
    any words are left out. An empty table gives no rows. Repeated rows and
    rows without id are documents of their own.

    Per source and block, and then within the one block where the budget ends,
    running sums find the last document. The number of blocks grows with the
    square root of the source, so neither step sees more than about that many
    rows at once.
    """
    seed = F.lit(settings.seed)
    docs = documents.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("source"),
        F.regexp_count(full_text(), F.lit(WORD)).cast("long").alias("n_tokens"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("h", F.xxhash64(F.coalesce("doc_id", "row"), seed))
    docs = saved(docs, "mix-documents")
    per_source = docs.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"), F.ceil(F.sqrt(F.count("*"))).alias("n_blocks")
    )
    plan = source_weights(per_source.select("source", "tokens"), settings)
    quota = F.col("weight") * F.col("total") * settings.budget
    plan = saved(
        plan.join(per_source.drop("tokens"), "source").select(
            "source",
            "n_blocks",
            (quota / F.col("tokens")).alias("rounds"),
            F.floor(quota / F.col("tokens") + 1e-9).cast("int").alias("passes"),
            (quota - F.floor(quota / F.col("tokens") + 1e-9) * F.col("tokens")).alias("left"),
        ),
        "mix-plan",
    )
    placed = join_small(docs, plan, "source").withColumn("block", F.xxhash64(F.pmod("h", "n_blocks"), "source", seed))

    in_order = Window.partitionBy("source").orderBy("block")
    blocks = placed.groupBy("source", "block", "left").agg(F.sum("n_tokens").alias("tokens"))
    last_blocks = (
        blocks.withColumn("before", F.sum("tokens").over(in_order) - F.col("tokens"))
        .where((F.col("before") < F.col("left")) & (F.col("before") + F.col("tokens") >= F.col("left")))
        .select("source", F.col("block").alias("last_block"), "before")
    )
    last_blocks = saved(last_blocks, "mix-last-blocks")
    within = Window.partitionBy("source").orderBy("h", "row")
    last = (
        join_small(placed, last_blocks, "source")
        .where("block = last_block")
        .withColumn("used", F.col("before") + F.sum("n_tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("used") <= F.col("left"))
        .groupBy("source")
        .agg(F.max(F.struct("h", "row")).alias("last_row"))
    )
    ends = last_blocks.drop("before").join(last, "source", "left")
    partial = (F.col("block") < F.col("last_block")) | (
        (F.col("block") == F.col("last_block")) & (F.struct("h", "row") <= F.col("last_row"))
    )
    times = F.col("passes") + F.when(partial, 1).otherwise(0)
    ends = saved(ends, "mix-ends")
    used = join_small(placed, ends, "source", "left").withColumn("times", times).where("times > 0")
    rows = used.select("*", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("pass"))
    # Passes follow each other; within one, blocks and their documents come in random order.
    parts = F.lit(1 << 20)
    in_pass = (F.pmod(F.xxhash64("block", "pass"), parts) + F.pmod(F.xxhash64("h", "row", "pass"), parts) / parts) / parts
    length = F.least(F.lit(1.0), F.col("rounds") - F.col("pass"))
    place = (F.col("pass") + in_pass * length) / F.col("rounds")
    return rows.select("doc_id", "source", "n_tokens", "pass", place.alias("place"))


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents for one pass over as many tokens as they have."""
    return mix_sources(read_documents(spark, data_dir))
