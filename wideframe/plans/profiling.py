"""Profiling jobs over the training sample table ``atmos_samples``.

Each job takes a session and the folder holding the input tables and
returns a DataFrame; jobs that persist results write below the session's
shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.layout import ATMOS
from wideframe.operators import stats as st
from wideframe.plans import sql_text as sql
from wideframe.session import join_small, new_output_dir, work_dir
from wideframe.sources import stats_store
from wideframe.sources.tables import load, pack, packed_samples, valid

SAMPLES = "atmos_samples"


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SAMPLES)


def sample_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the distinct training samples (the fitted scaling parameters).

    Saved once per input in the shared work folder, under a key made from
    the input files with their sizes and modification times, and reused
    while complete: every job that scales, inverts, fits or falls back with
    these statistics scans the samples for them once, not once per job.
    The table has one row per variable, bounded by the layout.
    """
    s = samples(spark, data_dir)
    source = stats_store.input_fingerprint(s)
    path = f"{work_dir(spark)}/stats/{source[:32]}.parquet"
    return stats_store.get_or_compute_stats(spark, s, path, ATMOS, source)


def column_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine statistics of every feature and target over distinct samples."""
    return st.column_stats(samples(spark, data_dir), ATMOS)


def column_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and range of every column; copies cannot change them, so no shuffle."""
    return st.column_extremes(samples(spark, data_dir), ATMOS)


def block_moments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-block valid counts, means and sample variances of every variable."""
    return st.block_moments(samples(spark, data_dir), ATMOS)


def constant_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables whose valid values are all equal."""
    return st.constant_columns(samples(spark, data_dir), ATMOS)


def missing_value_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN and valid counts per variable over distinct samples."""
    return st.missing_value_report(samples(spark, data_dir), ATMOS)


def scale_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of magnitude of every variable's mean and standard deviation."""
    return st.scale_report(sample_stats(spark, data_dir))


def dataset_size_job(
    spark: SparkSession, data_dir: str, batch_size: int = 4096, blocks=None
) -> DataFrame:
    """Distinct samples per block and overall, with the number of full batches."""
    return st.dataset_size(samples(spark, data_dir), ATMOS, batch_size, blocks)


def hot_grid_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct samples per grid column, exposing the hot column."""
    return st.hot_grid_share(samples(spark, data_dir), ATMOS)


def profile_samples_job(
    spark: SparkSession, data_dir: str, stats_path: str | None = None
) -> DataFrame:
    """Statistics table of the samples, written once and reused while complete.

    The table lives at ``stats_path`` (default: the path in the shared work
    folder keyed by the input files, which the scaling jobs reuse too). A
    saved table is reused only if it covers every variable and was computed
    from the same input files; otherwise a fresh version is written beside
    it, which later calls find.
    """
    if stats_path:
        return stats_store.get_or_compute_stats(spark, samples(spark, data_dir), stats_path, ATMOS)
    return sample_stats(spark, data_dir)


def stats_wide_layout_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the statistics as one nine-row wide table per role and read them back.

    Returns the round-tripped cells as ``(role, stat, pos, name, value)``.
    """
    out = out_dir or new_output_dir(spark, "stats_wide")
    paths = {
        "feature": f"{out}/feature_stats.parquet",
        "target": f"{out}/target_stats.parquet",
    }
    stats_store.save_wide(sample_stats(spark, data_dir), paths, ATMOS)
    return stats_store.load_wide(spark, paths, ATMOS)


def packed_distinct(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct samples as ``sample_id, *keep, x, y``."""
    return packed_samples(samples(spark, data_dir), ATMOS, keep=keep)


def new_blocks_update(
    stored: DataFrame, new_rows: DataFrame, layout=ATMOS
) -> DataFrame:
    """Stored statistics updated with the rows of newly arrived blocks.

    Only ``new_rows`` is scanned; its partial statistics are merged into
    ``stored`` with the pairwise mean/variance update. Copies of a sample
    share their block, so new blocks cannot repeat a stored sample.
    """
    fresh = st.partial_stats(new_rows, layout)
    return st.merge_stats(stored.select("role", "pos", "name", "n", "min", "max", "mean", "var"), fresh)


def add_blocks_to_stats(
    spark: SparkSession, stored_path: str, new_rows: DataFrame, layout=ATMOS, out_path: str | None = None
) -> DataFrame:
    """Merge new blocks into the statistics stored at ``stored_path``.

    The result becomes the newest version of that table, which the next
    update and :func:`stats_store.load_stats` read (or goes to ``out_path``).
    Older versions stay, so a failed update never loses them.
    """
    stored = spark.read.parquet(stats_store.versions(spark, stored_path)[0])
    updated = new_blocks_update(stored, new_rows, layout)
    out = out_path or stats_store.new_version(spark, stored_path)
    stats_store.save_stats(st.complete_stats(updated), out)
    return spark.read.parquet(out).select("role", "pos", "name", "n", "min", "max", "mean", "var")


def input_drift(train_stats: DataFrame, inputs: DataFrame, layout=ATMOS) -> DataFrame:
    """How far the rows to score lie from the training samples, per feature.

    Returns ``pos, name, n_train, n_test`` (valid values), ``n_missing``,
    ``n_outside`` (valid values beyond the training extremes, NULL without
    training values) and ``mean_shift`` (difference of the means in training
    standard deviations, NULL for a constant feature or without values). One
    scan; the extremes travel as one row, so nothing but counts is shuffled.
    """
    train = train_stats.where("role = 'feature'")
    # One row per feature: its size is fixed by the layout.
    limits = F.broadcast(train.select("pos", "name", "n", "min", "max", "mean", "std"))
    arrays = inputs.select(pack(layout.features).alias("x"))
    values = arrays.select(F.posexplode("x").alias("pos", "v")).withColumn("v", valid(F.col("v")))
    outside = (F.col("v") < F.col("min")) | (F.col("v") > F.col("max"))
    seen = values.join(limits.select("pos", "min", "max"), "pos").groupBy("pos").agg(
        F.count("v").alias("n_test"),
        F.count_if(F.col("v").isNull()).alias("n_missing"),
        F.count_if(outside).alias("n_outside"),
        F.avg("v").alias("test_mean"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_test", "n_missing")]
    return limits.join(seen, "pos", "left").select(
        F.col("pos").cast("int").alias("pos"),
        "name",
        F.col("n").alias("n_train"),
        *counts,
        F.when(F.col("n") > 0, F.coalesce("n_outside", F.lit(0))).alias("n_outside"),
        F.when(F.col("min") < F.col("max"), (F.col("test_mean") - F.col("mean")) / F.col("std")).alias("mean_shift"),
    )


def input_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the rows to score from the distinct training samples."""
    return input_drift(sample_stats(spark, data_dir), load(spark, data_dir, "test_inputs"))


def rows_of_blocks(df: DataFrame, block_ids: DataFrame, layout=ATMOS) -> DataFrame:
    """Rows of ``df`` whose block is listed in ``block_ids`` (a one-column table)."""
    return join_small(df, block_ids, layout.block_col, "left_semi")


# DuckDB statements stating what the profiling jobs return, over the input
# tables registered as views under their own names.

_DISTINCT_CELLS = sql.cells(sql.distinct_samples(), [])
_STATS_BODY = f"""
WITH m AS (
  SELECT name, count(v) AS n, min(v) AS mn, max(v) AS mx, avg(v) AS av, var_samp(v) AS vr
  FROM {_DISTINCT_CELLS} GROUP BY name
), s AS (
  SELECT vars.role, vars.pos, vars.name, coalesce(m.n, 0)::BIGINT AS n, m.mn AS min, m.mx AS max,
         m.mx - m.mn AS range,
         CASE WHEN m.mn = m.mx THEN m.mn ELSE least(greatest(m.av, m.mn), m.mx) END AS mean,
         CASE WHEN m.n < 2 THEN NULL WHEN m.mn = m.mx THEN 0.0 ELSE m.vr END AS var
  FROM {sql.variables_values()} LEFT JOIN m ON m.name = vars.name
), f AS (
  SELECT *, sqrt(var) AS std,
         CASE WHEN range IS NULL OR range = 0 THEN 1.0 ELSE range END AS r FROM s
)
"""

COLUMN_STATS_SQL = _STATS_BODY + """
SELECT role, pos::INTEGER AS pos, name, n, min, max, range, mean, var, std,
       (mean - min) / r AS norm_mean, var / (r * r) AS norm_var, std / r AS norm_std
FROM f
"""

SCALE_REPORT_SQL = _STATS_BODY + """
SELECT role, pos::INTEGER AS pos, name, mean, std,
       CASE WHEN mean > 0 THEN log10(mean) END AS log_mean,
       CASE WHEN std > 0 THEN log10(std) END AS log_std
FROM f
"""

_ALL_CELLS = sql.cells("atmos_samples", [])
INPUT_DRIFT_SQL = _STATS_BODY + f"""
, t AS (
  SELECT name, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM test_inputs UNPIVOT INCLUDE NULLS (value FOR name IN ({sql.quoted(ATMOS.features)}))
)
SELECT f.pos::INTEGER AS pos, f.name, f.n AS n_train, count(v)::BIGINT AS n_test,
       (count(*) - count(v))::BIGINT AS n_missing,
       CASE WHEN f.n > 0 THEN count(*) FILTER (WHERE v < f.min OR v > f.max)::BIGINT END AS n_outside,
       CASE WHEN f.min < f.max THEN (avg(v) - f.mean) / f.std END AS mean_shift
FROM f JOIN t ON t.name = f.name
WHERE f.role = 'feature'
GROUP BY f.pos, f.name, f.n, f.min, f.max, f.mean, f.std
"""

COLUMN_EXTREMES_SQL = f"""
SELECT vars.role, vars.pos::INTEGER AS pos, vars.name, min(v) AS min, max(v) AS max,
       max(v) - min(v) AS range
FROM {_ALL_CELLS} c JOIN {sql.variables_values()} ON c.name = vars.name
GROUP BY ALL
"""

CONSTANT_COLUMNS_SQL = f"""
SELECT vars.role, vars.pos::INTEGER AS pos, vars.name, min(v) AS value
FROM {_ALL_CELLS} c JOIN {sql.variables_values()} ON c.name = vars.name
GROUP BY ALL HAVING min(v) = max(v)
"""

BLOCK_MOMENTS_SQL = f"""
WITH m AS (
  SELECT block_id, name, count(v) AS n, min(v) AS mn, max(v) AS mx, avg(v) AS av, var_samp(v) AS vr
  FROM {sql.cells(sql.distinct_samples(), ["block_id"])} GROUP BY block_id, name
)
SELECT block_id::BIGINT AS block_id, vars.role, vars.pos::INTEGER AS pos, vars.name, n::BIGINT AS n,
       CASE WHEN mn = mx THEN mn ELSE av END AS mean,
       CASE WHEN n < 2 THEN NULL WHEN mn = mx THEN 0.0 ELSE vr END AS var
FROM m JOIN {sql.variables_values()} ON m.name = vars.name
"""

MISSING_VALUE_REPORT_SQL = f"""
WITH c AS (
  SELECT name, value FROM {sql.distinct_samples()} AS src
  UNPIVOT INCLUDE NULLS (value FOR name IN ({sql.quoted(ATMOS.features + ATMOS.targets)}))
)
SELECT vars.role, vars.pos::INTEGER AS pos, vars.name,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(value))::BIGINT AS n_nan,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value))::BIGINT AS n_valid
FROM c JOIN {sql.variables_values()} ON c.name = vars.name
GROUP BY ALL
"""

DATASET_SIZE_SQL = """
WITH d AS (SELECT DISTINCT sample_id, block_id FROM atmos_samples)
SELECT block_id::BIGINT AS block_id, count(*)::BIGINT AS rows, (count(*) // 4096)::BIGINT AS full_batches
FROM d GROUP BY ROLLUP (block_id)
"""

HOT_GRID_SHARE_SQL = """
WITH d AS (SELECT DISTINCT sample_id, grid_col, block_id FROM atmos_samples)
SELECT grid_col, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM d) AS share,
       count(DISTINCT block_id)::BIGINT AS n_blocks
FROM d GROUP BY grid_col
"""

STATS_WIDE_LAYOUT_SQL = _STATS_BODY + """
, fs AS (
  SELECT role, pos, name, min, max, range, mean, var, std,
         (mean - min) / r AS norm_mean, var / (r * r) AS norm_var, std / r AS norm_std FROM f
)
SELECT role, stat, pos::INTEGER AS pos, name, value FROM fs
UNPIVOT INCLUDE NULLS (value FOR stat IN (min, max, range, mean, var, std, norm_mean, norm_var, norm_std))
"""
