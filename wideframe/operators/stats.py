"""Per-variable statistics of a wide sample table.

Every statistic is computed in one scan: the features and targets of a
row are packed into one array, ``posexplode`` turns it into
``(idx, value)`` pairs inside the same stage, and a hash aggregate on
``idx`` combines them map-side, so the shuffle carries at most one
partial row per variable per task (924 rows), whatever the table size.

NULL and NaN both count as missing and are skipped. Variances use the
divisor ``n - 1`` and come from Spark's streaming central-moment
aggregate (never ``E[x^2] - E[x]^2``), so they are exact for constant
columns and stable across magnitudes from 1e-12 to 1e5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.layout import ATMOS, Layout
from wideframe.session import join_small
from wideframe.sources.tables import distinct_samples, pack, string_array, valid

STATS_COLUMNS = [
    "role", "pos", "name", "n", "min", "max", "range", "mean", "var", "std",
    "norm_mean", "norm_var", "norm_std",
]
WIDE_STATS = ["min", "max", "range", "mean", "var", "std", "norm_mean", "norm_var", "norm_std"]


def variables(spark: SparkSession, layout: Layout = ATMOS) -> DataFrame:
    """``(idx, role, pos, name)`` for every variable; ``idx`` runs over features then targets."""
    rows = [(i, r, p, n) for i, (r, p, n) in enumerate(layout.variables())]
    return spark.createDataFrame(rows, "idx int, role string, pos int, name string")


def _role_pos_name(idx: Column, layout: Layout) -> list[Column]:
    """Role, position and name of a combined index, as constant-folded expressions."""
    nf = layout.n_features
    names = string_array(layout.features + layout.targets)
    return [
        F.when(idx < nf, F.lit("feature")).otherwise(F.lit("target")).alias("role"),
        F.when(idx < nf, idx).otherwise(idx - nf).cast("int").alias("pos"),
        F.element_at(names, (idx + 1).cast("int")).alias("name"),
    ]


def long_values(
    df: DataFrame, layout: Layout = ATMOS, keep: tuple[str, ...] = (), roles=("feature", "target")
) -> DataFrame:
    """``(*keep, idx, v)`` with one row per cell; missing cells give a NULL ``v``.

    ``df`` may be wide (one column per variable) or packed (``x``/``y`` arrays).
    """
    if "x" in df.columns or "y" in df.columns:
        parts = []
        if "feature" in roles:
            parts.append(F.col("x"))
        if "target" in roles:
            parts.append(F.col("y"))
        arr = parts[0] if len(parts) == 1 else F.concat(*parts)
    else:
        cols = (layout.features if "feature" in roles else []) + (
            layout.targets if "target" in roles else []
        )
        arr = pack(cols)
    offset = 0 if "feature" in roles else layout.n_features
    exploded = df.select(*keep, F.posexplode(arr).alias("idx", "v"))
    return exploded.select(*keep, (F.col("idx") + offset).alias("idx"), valid(F.col("v")).alias("v"))


def raw_moments(values: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, n, min, max, avg, var`` over the valid values of ``values``."""
    return values.groupBy(*keys).agg(
        F.count("v").alias("n"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.avg("v").alias("avg"),
        F.var_samp("v").alias("var"),
    )


def _scale(range_col: Column) -> Column:
    """Min-max divisor: the range, or 1 when it is 0 or undefined."""
    return F.when(range_col.isNull() | (range_col == 0), F.lit(1.0)).otherwise(range_col)


def finish_stats(m: DataFrame) -> DataFrame:
    """Derive the nine statistics from ``n, min, max, avg, var``.

    A constant column gets mean = min and var = 0 exactly; other means are
    clamped into ``[min, max]`` against rounding in the running sum.
    """
    const = F.col("min") == F.col("max")
    mean = F.when(const, F.col("min")).otherwise(
        F.least(F.greatest(F.col("avg"), F.col("min")), F.col("max"))
    )
    var = F.when(F.col("n") < 2, F.lit(None).cast("double")).when(const, F.lit(0.0)).otherwise(
        F.col("var")
    )
    out = m.select(
        "role", "pos", "name", "n", "min", "max",
        (F.col("max") - F.col("min")).alias("range"),
        mean.alias("mean"),
        var.alias("var"),
    ).withColumn("std", F.sqrt("var"))
    r = _scale(F.col("range"))
    return out.select(
        *[F.col(c) for c in ["role", "pos", "name", "n", "min", "max", "range", "mean", "var", "std"]],
        ((F.col("mean") - F.col("min")) / r).alias("norm_mean"),
        (F.col("var") / (r * r)).alias("norm_var"),
        (F.col("std") / r).alias("norm_std"),
    )


def column_stats(samples: DataFrame, layout: Layout = ATMOS, dedup: bool = True) -> DataFrame:
    """Nine statistics per variable over distinct samples.

    ``samples`` is a wide or packed sample table. Output columns are
    :data:`STATS_COLUMNS`, one row per variable (924 for the preset).
    """
    if dedup:
        samples = distinct_samples(_narrow(samples, layout), layout)
    m = raw_moments(long_values(samples, layout), ["idx"])
    m = m.select(*_role_pos_name(F.col("idx"), layout), "n", "min", "max", "avg", "var")
    return finish_stats(m)


def _narrow(samples: DataFrame, layout: Layout) -> DataFrame:
    """Id plus packed values, so a following shuffle moves only what statistics need."""
    if "x" in samples.columns:
        return samples.select(layout.id_col, "x", "y")
    return samples.select(
        layout.id_col, pack(layout.features).alias("x"), pack(layout.targets).alias("y")
    )


def column_extremes(samples: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """Min, max and range per variable.

    Copies cannot change an extreme, so this needs no de-duplication and
    no shuffle of sample rows: one scan and a 924-group aggregate.
    """
    v = long_values(samples, layout)
    m = v.groupBy("idx").agg(F.min("v").alias("min"), F.max("v").alias("max"))
    return m.select(
        *_role_pos_name(F.col("idx"), layout),
        "min", "max", (F.col("max") - F.col("min")).alias("range"),
    )


def constant_columns(samples: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """Variables with at least one valid value whose valid values are all equal."""
    ext = column_extremes(samples, layout)
    return ext.where(F.col("min") == F.col("max")).select(
        "role", "pos", "name", F.col("min").alias("value")
    )


def block_moments(samples: DataFrame, layout: Layout = ATMOS, rows_per_task: int = 100_000) -> DataFrame:
    """Valid count, mean and sample variance per ``(block, variable)`` over distinct samples.

    Packed rows are partitioned by block, larger blocks in several parts of
    about ``rows_per_task`` rows, so each task sends on partial results of few
    blocks. Copies share block and id, and so meet in one part.
    """
    blk = layout.block_col
    if "x" in samples.columns:
        narrow = samples.select(layout.id_col, blk, "x", "y")
    else:
        narrow = samples.select(
            layout.id_col, blk, pack(layout.features).alias("x"), pack(layout.targets).alias("y")
        )
    parts = samples.groupBy(blk).agg(F.ceil(F.count("*") / rows_per_task).alias("_parts"))
    part = F.pmod(F.xxhash64(layout.id_col), F.col("_parts"))
    placed = join_small(narrow, parts, blk).withColumn("_part", part).drop("_parts").repartition(blk, "_part")
    d = placed.dropDuplicates([blk, "_part", layout.id_col])
    m = raw_moments(long_values(d, layout, keep=(blk,)), [blk, "idx"])
    const = F.col("min") == F.col("max")
    return m.select(
        F.col(blk),
        *_role_pos_name(F.col("idx"), layout),
        "n",
        F.when(const, F.col("min")).otherwise(F.col("avg")).alias("mean"),
        F.when(F.col("n") < 2, F.lit(None).cast("double"))
        .when(const, F.lit(0.0))
        .otherwise(F.col("var"))
        .alias("var"),
    )


def merge_block_moments(parts: DataFrame) -> DataFrame:
    """Exact whole-table mean and variance from per-block ``n, mean, var``.

    ``m = sum(n_i m_i) / n`` and
    ``var = (sum (n_i - 1) v_i + sum n_i (m_i - m)^2) / (n - 1)``; a block
    with fewer than two values adds no within-block term. The per-variable
    totals (one row per variable) are broadcast back to the partials, so
    the partials are never shuffled by block.
    """
    keys = ["role", "pos", "name"]
    p = parts
    tot = p.groupBy(*keys).agg(
        F.sum("n").alias("n_tot"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("m"),
    )
    joined = p.join(F.broadcast(tot), keys)
    within = F.when(F.col("n") >= 2, (F.col("n") - 1) * F.col("var")).otherwise(F.lit(0.0))
    between = F.col("n") * (F.col("mean") - F.col("m")) * (F.col("mean") - F.col("m"))
    agg = joined.groupBy(*keys).agg(
        F.first("n_tot").alias("n"),
        F.first("m").alias("mean"),
        F.sum(within + between).alias("ss"),
    )
    var = F.when(F.col("n") < 2, F.lit(None).cast("double")).otherwise(
        F.col("ss") / (F.col("n") - 1)
    )
    return agg.select(*keys, "n", "mean", var.alias("var")).withColumn("std", F.sqrt("var"))


def merge_stats(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two partial statistics tables ``(role, pos, name, n, min, max, mean, var)``.

    Uses the pairwise update of Chan, Golub and LeVeque: the combined sum
    of squares is the two sums plus ``n1 n2 / n (m1 - m2)^2``. A side with
    ``n = 0`` (or missing) leaves the other unchanged.
    """
    keys = ["role", "pos", "name"]
    a = old.select(*keys, *[F.col(c).alias(f"{c}_a") for c in ["n", "min", "max", "mean", "var"]])
    b = new.select(*keys, *[F.col(c).alias(f"{c}_b") for c in ["n", "min", "max", "mean", "var"]])
    j = a.join(b, keys, "full_outer")
    na = F.coalesce(F.col("n_a"), F.lit(0)).cast("long")
    nb = F.coalesce(F.col("n_b"), F.lit(0)).cast("long")
    n = na + nb
    ma = F.coalesce(F.col("mean_a"), F.lit(0.0))
    mb = F.coalesce(F.col("mean_b"), F.lit(0.0))
    ssa = F.when(na >= 2, (na - 1) * F.col("var_a")).otherwise(F.lit(0.0))
    ssb = F.when(nb >= 2, (nb - 1) * F.col("var_b")).otherwise(F.lit(0.0))
    delta = mb - ma
    mean = (
        F.when(nb == 0, F.col("mean_a"))
        .when(na == 0, F.col("mean_b"))
        .otherwise(ma + delta * nb / n)
    )
    ss = ssa + ssb + F.when((na > 0) & (nb > 0), delta * delta * na * nb / n).otherwise(F.lit(0.0))
    lo = F.least(F.col("min_a"), F.col("min_b"))
    hi = F.greatest(F.col("max_a"), F.col("max_b"))
    const = lo == hi
    return j.select(
        *keys,
        n.alias("n"),
        lo.alias("min"),
        hi.alias("max"),
        F.when(n == 0, F.lit(None).cast("double")).when(const, lo).otherwise(
            F.least(F.greatest(mean, lo), hi)
        ).alias("mean"),
        F.when(n < 2, F.lit(None).cast("double"))
        .when(const, F.lit(0.0))
        .otherwise(ss / (n - 1))
        .alias("var"),
    )


def partial_stats(samples: DataFrame, layout: Layout = ATMOS, dedup: bool = True) -> DataFrame:
    """``role, pos, name, n, min, max, mean, var`` over distinct samples: the mergeable state."""
    s = column_stats(samples, layout, dedup)
    return s.select("role", "pos", "name", "n", "min", "max", "mean", "var")


def complete_stats(partial: DataFrame) -> DataFrame:
    """Full statistics table from mergeable partial statistics."""
    m = partial.select(
        "role", "pos", "name", "n", "min", "max", F.col("mean").alias("avg"), "var"
    )
    return finish_stats(m)


def missing_value_report(samples: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """NULL, NaN and valid cell counts per variable over distinct samples."""
    d = distinct_samples(_narrow(samples, layout), layout)
    cells = d.select(F.posexplode(F.concat("x", "y")).alias("idx", "v"))
    m = cells.groupBy("idx").agg(
        F.count_if(F.col("v").isNull()).alias("n_null"),
        F.count_if(F.isnan("v")).alias("n_nan"),
        F.count_if(F.col("v").isNotNull() & ~F.isnan("v")).alias("n_valid"),
    )
    return m.select(*_role_pos_name(F.col("idx"), layout), "n_null", "n_nan", "n_valid")


def scale_report(stats: DataFrame) -> DataFrame:
    """Base-10 logarithms of mean and standard deviation per variable.

    The logarithm is NULL where its argument is zero, negative or NULL.
    """
    def lg(c: str) -> Column:
        return F.when(F.col(c) > 0, F.log10(F.col(c)))

    return stats.select(
        "role", "pos", "name", "mean", "std", lg("mean").alias("log_mean"), lg("std").alias("log_std")
    )


def dataset_size(
    samples: DataFrame, layout: Layout = ATMOS, batch_size: int = 4096, blocks=None
) -> DataFrame:
    """Distinct samples per block and overall (``block_id`` NULL, also for no blocks), with full batches.

    ``blocks`` restricts the count to the listed block ids; the filter
    reaches the Parquet scan.
    """
    blk = layout.block_col
    df = samples.select(layout.id_col, blk)
    if blocks is not None:
        df = df.where(F.col(blk).isin(list(blocks)))
    per = df.dropDuplicates([layout.id_col]).groupBy(blk).agg(F.count("*").alias("rows"))
    total = per.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).select(F.lit(None).alias(blk), "rows")
    return per.unionByName(total).select(
        F.col(blk).cast("bigint").alias(blk),
        F.col("rows").cast("bigint"),
        F.floor(F.col("rows") / F.lit(batch_size)).cast("bigint").alias("full_batches"),
    )


def hot_grid_share(samples: DataFrame, layout: Layout = ATMOS, group_col: str = "grid_col") -> DataFrame:
    """Distinct samples per grid column, their share of the total and block count.

    A hot grid column is handled by map-side partial aggregation: each
    task sends one partial count per grid column, however many rows it holds.
    """
    blk = layout.block_col
    d = samples.select(layout.id_col, group_col, blk).dropDuplicates([layout.id_col])
    per_block = d.groupBy(group_col, blk).agg(F.count("*").alias("n"))
    per = per_block.groupBy(group_col).agg(
        F.sum("n").alias("n"), F.count("*").alias("n_blocks")
    )
    total = per.agg(F.sum("n").alias("total"))
    return per.crossJoin(F.broadcast(total)).select(
        F.col(group_col),
        F.col("n").cast("bigint"),
        (F.col("n") / F.col("total")).alias("share"),
        F.col("n_blocks").cast("bigint"),
    )
