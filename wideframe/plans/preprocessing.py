"""Preprocessing jobs: packing, scaling, reshaping and input checks.

Scaling parameters are the statistics of the distinct training samples;
they form a single parameter row bounded by the layout width, attached to
every sample by a broadcast, so scaling never shuffles the samples. The
only shuffle in these jobs is the de-duplication of samples by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.functions.scaling import param_row, preprocess, with_params
from wideframe.layout import ATMOS
from wideframe.operators import reshape, weights
from wideframe.operators import stats as st
from wideframe.plans import sql_text as sql
from wideframe.plans.profiling import _STATS_BODY, packed_distinct, sample_stats, samples
from wideframe.session import cut_lineage
from wideframe.sources.tables import load, pack, read_table

TEST_INPUTS = "test_inputs"
TARGET_WEIGHTS = "target_weights"


def pack_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and targets of every distinct sample as two ordered arrays."""
    return packed_distinct(spark, data_dir)


def _scaled(spark: SparkSession, data_dir: str, normalize: bool, standardize: bool) -> DataFrame:
    params = param_row(sample_stats(spark, data_dir))
    return preprocess(packed_distinct(spark, data_dir), params, normalize, standardize)


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature and target scaled to its min-max range."""
    return _scaled(spark, data_dir, normalize=True, standardize=False)


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature and target standardized with the training mean and deviation."""
    return _scaled(spark, data_dir, normalize=False, standardize=True)


def minmax_then_standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaling followed by standardization with the normalized moments."""
    return _scaled(spark, data_dir, normalize=True, standardize=True)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sample_id, x`` with standardized features of the distinct samples."""
    params = param_row(sample_stats(spark, data_dir))
    x = packed_distinct(spark, data_dir).select("sample_id", "x")
    return preprocess(x, params, arrays=("x",))


def rbf_expand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight Gaussian bumps per standardized feature."""
    x = standardized_features(spark, data_dir)
    return x.select("sample_id", reshape.rbf_expand_col(F.col("x")).alias("phi"))


def levels_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every distinct sample as 60 level rows of 25 channels."""
    x = packed_distinct(spark, data_dir).select("sample_id", "x")
    return reshape.levels_view(x, ATMOS)


def moisture_rule_override_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud-liquid tendencies at the rule's levels for every sample to score."""
    return reshape.moisture_rule(load(spark, data_dir, TEST_INPUTS), ATMOS)



def delivered_values(spark: SparkSession, inputs_path: str, weights_path: str) -> DataFrame:
    """Rows to score and their weights from files of any readable format, Arrow IPC included.

    Returns ``source`` (``test_inputs`` or ``target_weights``), ``sample_id``
    and ``values``, the features or weights in documented order, one row per
    row of either input.
    """

    def rows(path: str, source: str, names: list[str]) -> DataFrame:
        return read_table(spark, path).select(F.lit(source).alias("source"), "sample_id", pack(names).alias("values"))

    return rows(inputs_path, "test_inputs", ATMOS.features).unionAll(rows(weights_path, "target_weights", ATMOS.targets))


def validate_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the weight table: missing, orphan, repeated, conflicting rows, NULL cells."""
    return weights.validate_weights(
        load(spark, data_dir, TARGET_WEIGHTS), load(spark, data_dir, TEST_INPUTS), ATMOS
    )


def merge_block_moments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table mean and variance merged from per-block moments."""
    # The merge reads the blocks' results twice.
    return st.merge_block_moments(cut_lineage(st.block_moments(samples(spark, data_dir), ATMOS)))


# DuckDB statements stating what the preprocessing jobs return.

_DISTINCT = sql.distinct_samples()
_X = sql.array_of(ATMOS.features)
_Y = sql.array_of(ATMOS.targets)

PACK_VECTORS_SQL = f"""
SELECT sample_id, {_X} AS x, {_Y} AS y FROM {_DISTINCT} d
"""


def _scale_sql(expr: str) -> str:
    """Statement scaling every variable of the distinct samples with ``expr`` over ``v``
    and the statistics ``mn, mx, r, mean, s, nm, ns``."""
    return _STATS_BODY + f"""
, p AS (
  SELECT role, pos, name, min AS mn, max AS mx, r, mean,
         CASE WHEN std IS NULL OR std = 0 THEN 1.0 ELSE std END AS s,
         (mean - min) / r AS nm,
         CASE WHEN std / r IS NULL OR std / r = 0 THEN 1.0 ELSE std / r END AS ns
  FROM f
), c AS (
  SELECT sample_id, name, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM {_DISTINCT} AS src
  UNPIVOT INCLUDE NULLS (value FOR name IN ({sql.quoted(ATMOS.features + ATMOS.targets)}))
), z AS (
  SELECT c.sample_id, p.role, p.pos, {expr} AS z FROM c JOIN p ON c.name = p.name
)
SELECT sample_id,
       list(z ORDER BY pos) FILTER (WHERE role = 'feature') AS x,
       list(z ORDER BY pos) FILTER (WHERE role = 'target') AS y
FROM z GROUP BY sample_id
"""


MINMAX_SCALE_SQL = _scale_sql("(v - mn) / r")
STANDARDIZE_SQL = _scale_sql("(v - mean) / s")
MINMAX_THEN_STANDARDIZE_SQL = _scale_sql("((v - mn) / r - nm) / ns")

def _levels_view_sql() -> str:
    L = ATMOS.levels
    prof = ATMOS.profiles("feature")
    scal = ATMOS.scalars("feature")
    cols = []
    for i, p in enumerate(prof):
        arr = "[" + ", ".join(f'"{p}_{k}"' for k in range(L)) + "]"
        cols.append(f"{arr}[l + 1]::DOUBLE AS c{i}")
    for k, s_ in enumerate(scal):
        cols.append(f'"{s_}"::DOUBLE AS c{len(prof) + k}')
    return f"""
SELECT sample_id, l::INTEGER AS level, {", ".join(cols)}
FROM {_DISTINCT} d CROSS JOIN range(0, {L}) t(l)
"""


LEVELS_VIEW_SQL = _levels_view_sql()

MOISTURE_RULE_OVERRIDE_SQL = "SELECT sample_id, " + ", ".join(
    f"CASE WHEN isnan(state_q0002_{k}) THEN NULL ELSE -state_q0002_{k} / 1200.0 END AS ptend_q0002_{k}"
    for k in reshape.MOISTURE_LEVELS
) + " FROM test_inputs"

VALIDATE_WEIGHTS_SQL = f"""
WITH w AS (SELECT sample_id, {_Y} AS w FROM target_weights),
per AS (
  SELECT sample_id, count(*) AS total, count(DISTINCT w) AS distinct_rows,
         min(CASE WHEN list_position([v IS NULL FOR v IN w], true) > 0
                  THEN list_position([v IS NULL FOR v IN w], true) END) AS null_pos
  FROM w GROUP BY sample_id
), j AS (
  SELECT coalesce(per.sample_id, t.sample_id) AS sample_id, per.total, per.distinct_rows, per.null_pos,
         t.sample_id IS NOT NULL AS scored
  FROM per FULL OUTER JOIN (SELECT DISTINCT sample_id FROM test_inputs) t USING (sample_id)
)
SELECT sample_id, 'missing' AS issue, NULL::VARCHAR AS "column" FROM j WHERE total IS NULL
UNION ALL SELECT sample_id, 'orphan', NULL FROM j WHERE NOT scored
UNION ALL SELECT sample_id, 'repeated', NULL FROM j WHERE total > 1 AND distinct_rows = 1
UNION ALL SELECT sample_id, 'conflict', NULL FROM j WHERE distinct_rows > 1
UNION ALL SELECT sample_id, 'null_weight', [{", ".join(f"'{n}'" for n in ATMOS.targets)}][null_pos]
  FROM (SELECT * FROM j WHERE null_pos IS NOT NULL) q
"""

MERGE_BLOCK_MOMENTS_SQL = _STATS_BODY + """
SELECT role, pos::INTEGER AS pos, name, n, mean, var, sqrt(var) AS std FROM f
"""
