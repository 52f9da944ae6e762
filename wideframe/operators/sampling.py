"""Seeded, exact-size sampling, splitting and batching of distinct samples.

Every random choice is a seeded hash of the row's own identity
(:func:`wideframe.functions.ranking.seeded_key`), so results depend only on
the seed and the data, never on partitioning or task order. Exact sizes
(``floor(0.8 N)`` rows, ``n`` rows, full batches) come from distributed
ranks (:func:`wideframe.functions.ranking.rank_rows`): rows are ordered by
their key and cut at a rank. No step gathers rows on the driver or in a
single task; only counts (one number per group) are read back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideframe.functions.ranking import rank_rows, seeded_key
from wideframe.layout import ATMOS, Layout
from wideframe.session import join_salted, join_small


def distinct_ids(samples: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """``sample_id, block_id`` once per sample (copies share their block)."""
    return samples.select(layout.id_col, layout.block_col).dropDuplicates([layout.id_col])


def train_val_split(ids: DataFrame, fraction: float = 0.8, seed: int = 2024, layout: Layout = ATMOS) -> DataFrame:
    """``sample_id, split``: exactly ``floor(fraction N)`` rows are ``train``.

    Samples are ordered by a seeded hash of their id (ties by id) and the
    first ``floor(fraction N)`` ranks train, which is a uniform choice.
    """
    sid = layout.id_col
    d = ids.select(sid).withColumn("_k", seeded_key(seed, "split", sid))
    n = d.count()
    cut = int(np.floor(fraction * n))
    ranked = rank_rows(d, order=["_k", sid])
    return ranked.select(
        sid, F.when(F.col("rank") < cut, F.lit("train")).otherwise(F.lit("val")).alias("split")
    )


def assign_batches(
    split: DataFrame, epoch: int = 0, seed: int = 2024, batch_size: int = 1024, layout: Layout = ATMOS
) -> DataFrame:
    """``sample_id, split, epoch, batch_id`` for one epoch.

    Training rows follow a seeded permutation that changes with the epoch;
    validation rows keep sample-id order, so their batches repeat every
    epoch. Ranks are taken within each split.
    """
    sid = layout.id_col
    key = F.when(F.col("split") == "train", seeded_key(seed, f"epoch:{epoch}", sid)).otherwise(F.lit(0))
    d = split.select(sid, "split", key.cast("bigint").alias("_k"))
    ranked = rank_rows(d, order=["_k", sid], group=["split"])
    return ranked.select(
        sid, "split", F.lit(epoch).cast("int").alias("epoch"),
        F.floor(F.col("rank") / batch_size).cast("bigint").alias("batch_id"),
    )


def choose_blocks(ids: DataFrame, k: int | None, seed: int, purpose: str = "blocks", layout: Layout = ATMOS) -> DataFrame:
    """``block_id`` of ``k`` distinct blocks chosen uniformly (all blocks when ``k`` is None)."""
    blk = layout.block_col
    blocks = ids.select(blk).distinct()
    total = blocks.count()
    if k is None:
        k = total
    if k > total:
        raise ValueError(f"asked for {k} blocks but only {total} exist")
    ranked = rank_rows(blocks.withColumn("_k", seeded_key(seed, purpose, blk)), order=["_k", blk])
    return ranked.where(F.col("rank") < k).select(blk)


def sample_blocks(ids: DataFrame, k: int | None = None, seed: int = 2024, layout: Layout = ATMOS) -> DataFrame:
    """Every distinct sample of ``k`` uniformly chosen blocks."""
    chosen = choose_blocks(ids, k, seed, layout=layout)
    return join_small(ids, chosen, layout.block_col, "left_semi").select(layout.id_col, layout.block_col)


def sample_rows(ids: DataFrame, n: int, seed: int = 2024, blocks=None, layout: Layout = ATMOS) -> DataFrame:
    """Exactly ``n`` distinct samples, uniformly without replacement.

    ``blocks`` (a list of block ids or a one-column DataFrame) limits the
    eligible samples; fails when fewer than ``n`` are eligible.
    """
    sid, blk = layout.id_col, layout.block_col
    d = ids
    if blocks is not None:
        if isinstance(blocks, DataFrame):
            d = join_small(d, blocks.select(blk), blk, "left_semi")
        else:
            d = d.where(F.col(blk).isin(list(blocks)))
    d = d.withColumn("_k", seeded_key(seed, "rows", sid))
    total = d.count()
    if n > total:
        raise ValueError(f"asked for {n} samples but only {total} are eligible")
    ranked = rank_rows(d, order=["_k", sid])
    return ranked.where(F.col("rank") < n).select(sid, blk)


def bootstrap_rows(ids: DataFrame, n: int = 16348, seed: int = 2024, layout: Layout = ATMOS) -> DataFrame:
    """``draw, sample_id`` for ``n`` independent uniform draws with replacement.

    Draw ``d`` takes rank ``hash(seed, d) mod N`` of the samples in id
    order. The draws are generated by ``spark.range`` (distributed) and
    joined to the ranked samples on the rank.
    """
    sid = layout.id_col
    spark = ids.sparkSession
    total = ids.count()
    if total == 0:
        raise ValueError("no samples to draw from")
    ranked = rank_rows(ids.select(sid), order=[sid])
    draws = spark.range(n).select(
        F.col("id").alias("draw"),
        F.pmod(seeded_key(seed, "bootstrap", F.col("id")), F.lit(total)).alias("rank"),
    )
    return draws.join(ranked, "rank").select("draw", sid)


def _block_ranks(ids: DataFrame, seed: int, layout: Layout) -> DataFrame:
    """Samples ranked within their block by a seeded key."""
    sid, blk = layout.id_col, layout.block_col
    d = ids.withColumn("_k", seeded_key(seed, "quota", sid))
    return rank_rows(d, order=["_k", sid], group=[blk])


def quota_subset(ids: DataFrame, n: int, seed: int = 2024, layout: Layout = ATMOS, ranked=None) -> DataFrame:
    """``floor(n / B)`` seeded-random distinct samples from each of the ``B`` blocks.

    Ranking within blocks uses range partitioning on ``(block, key)``, so a
    block holding a third of all rows is spread over many tasks.
    """
    sid, blk = layout.id_col, layout.block_col
    ranked = ranked if ranked is not None else _block_ranks(ids, seed, layout)
    sizes = ranked.groupBy(blk).agg(F.count("*").alias("size"))
    agg = sizes.agg(F.count("*").alias("B"), F.min("size").alias("smallest")).first()
    B, smallest = agg["B"], agg["smallest"]
    q = n // B if B else 0
    if B and smallest < q:
        raise ValueError(f"a block has {smallest} samples, fewer than the quota {q}")
    return ranked.where(F.col("rank") < q).select(sid, blk)


def subset_top_up(ids: DataFrame, n: int, seed: int = 2024, layout: Layout = ATMOS) -> DataFrame:
    """Block quotas topped up to exactly ``n`` rows from one seeded-random block.

    The top-up takes the chosen block's next samples in its seeded order,
    so it never repeats a quota sample.
    """
    sid, blk = layout.id_col, layout.block_col
    ranked = _block_ranks(ids, seed, layout)
    sizes = ranked.groupBy(blk).agg(F.count("*").alias("size"))
    B = sizes.count()
    q = n // B
    m = n - q * B
    quota = quota_subset(ids, n, seed, layout, ranked=ranked).withColumn("part", F.lit("quota"))
    if m == 0:
        return quota
    pick = (
        sizes.withColumn("_k", seeded_key(seed, "top_up", blk))
        .orderBy("_k", blk)
        .limit(1)
        .first()
    )
    if pick["size"] - q < m:
        raise ValueError(f"block {pick[blk]} has {pick['size'] - q} spare samples, fewer than {m}")
    extra = ranked.where(
        (F.col(blk) == pick[blk]) & (F.col("rank") >= q) & (F.col("rank") < q + m)
    ).select(sid, blk, F.lit("top_up").alias("part"))
    return quota.unionByName(extra)


def _draw_batches(rows: pd.DataFrame, seed: int, batch_size: int) -> pd.DataFrame:
    """Distinct ranks for each ``(round, batch_id, R)`` row, from its own seeded generator."""
    out = []
    for r, b, total in zip(rows["round"], rows["batch_id"], rows["R"]):
        g = np.random.default_rng([seed, int(r), int(b)])
        picks = g.choice(int(total), size=batch_size, replace=False)
        out.append(pd.DataFrame({"round": r, "batch_id": b, "rank": picks.astype("int64")}))
    if not out:
        return pd.DataFrame({"round": pd.Series(dtype="int32"), "batch_id": pd.Series(dtype="int64"),
                             "rank": pd.Series(dtype="int64")})
    return pd.concat(out, ignore_index=True)


def sample_batches(
    ids: DataFrame, rounds: int, k: int, batch_size: int = 4096, seed: int = 2024, layout: Layout = ATMOS
) -> DataFrame:
    """``round, batch_id, sample_id, block_id``: full random batches drawn in rounds.

    Each round chooses ``k`` blocks; with ``R`` distinct samples in them it
    draws ``floor(R / batch_size)`` batches of distinct samples, each batch
    independently. A batch's draw is ``batch_size`` distinct ranks from a
    generator seeded by ``(seed, round, batch)`` (``O(batch_size)`` work),
    joined to the round's ranked samples, so no task ever holds a round.
    """
    sid, blk = layout.id_col, layout.block_col
    blocks = ids.select(blk).distinct()
    total_blocks = blocks.count()
    if k > total_blocks:
        raise ValueError(f"asked for {k} blocks but only {total_blocks} exist")
    if rounds <= 0:
        raise ValueError("rounds must be positive")
    cand = blocks.select(blk, F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
    cand = cand.withColumn("_k", seeded_key(seed, "round_blocks", "round", blk))
    chosen = rank_rows(cand, order=["_k", blk], group=["round"]).where(F.col("rank") < k).select("round", blk)
    members = join_salted(ids, chosen, blk, sid)
    ranked = rank_rows(members.select("round", sid, blk), order=[sid], group=["round"])
    counts = ranked.groupBy("round").agg(F.count("*").alias("R"))
    nb = F.floor(F.col("R") / batch_size).cast("bigint")
    batch_ids = F.when(nb > 0, F.sequence(F.lit(0).cast("bigint"), nb - 1)).otherwise(
        F.array().cast("array<bigint>")
    )
    batches = counts.select("round", "R", F.explode(batch_ids).alias("batch_id"))
    schema = "round int, batch_id bigint, rank bigint"
    drawn = batches.repartition("round", "batch_id").mapInPandas(
        lambda it: (_draw_batches(p, seed, batch_size) for p in it), schema
    )
    return drawn.join(ranked, ["round", "rank"]).select(
        F.col("round").cast("int"), "batch_id", sid, blk
    )
