"""Seeded keys and exact, distributed row ranks.

Spark has no row index. Operators that need exact sizes (an 80/20 split,
n samples, fixed-size batches) rank rows by an order key instead. A
``row_number`` window over the whole table would put every row into one
task; :func:`rank_rows` ranks in parallel:

1. range-partition the rows by ``(group, order)`` (Spark samples the keys
   to find the boundaries, so a hot group is split across many tasks),
   sort within partitions and tag each row with its partition and
   position (``monotonically_increasing_id``);
2. checkpoint that table, so both reads below see identical partitions;
3. count rows per ``(partition, group)`` — at most one row per partition
   boundary plus one per group — and turn the counts into offsets with a
   running sum over partitions;
4. rank = offset of the row's (partition, group) + its position inside it.

Only the counts move between steps; the rows are never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wideframe.session import cut_lineage, join_small


def seeded_key(seed: int, purpose: str, *cols) -> Column:
    """Deterministic 64-bit pseudo-random key of a row.

    Depends only on the seed, a purpose label and the given columns, never
    on partitioning, so draws are reproducible. Give every operator, epoch
    and round its own purpose, or their draws would be correlated.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(c) if isinstance(c, str) else c for c in cols])


def rank_rows(
    df: DataFrame,
    order: list[str],
    group: list[str] | None = None,
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based dense row rank within ``group``, ordered by ``order``.

    ``order`` must be unique within a group (append an id to break ties).
    Pass only the columns the caller needs: the ranked rows are
    checkpointed once into the shared work folder.
    """
    group = list(group or [])
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group + list(order)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    runs = ranged.groupBy("_pid", *group).agg(
        F.count("*").alias("_cnt"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    runs = runs.select("_pid", *group, "_first", "_before")
    out = join_small(ranged, runs, ["_pid", *group])
    rank = (F.col("_before") + F.col("_mid") - F.col("_first")).cast("bigint")
    return out.withColumn(rank_col, rank).drop("_pid", "_mid", "_first", "_before")
