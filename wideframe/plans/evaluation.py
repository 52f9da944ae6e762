"""Evaluation jobs: stored model predictions (``val_predictions``) against
the true targets of the training samples (``atmos_samples``).

Each job takes a session and the folder holding the tables and returns a
DataFrame. Targets are compared in raw units unless a job says it
standardizes; standardizing uses the statistics of the distinct samples.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from wideframe.layout import ATMOS
from wideframe.operators import metrics as mt
from wideframe.operators.blend import blend_models
from wideframe.plans import sql_text as sql
from wideframe.plans.profiling import sample_stats, samples
from wideframe.sources.tables import load

PREDICTIONS = "val_predictions"


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, PREDICTIONS)


def joined(spark: SparkSession, data_dir: str, keep=("grid_col", "sim_time")) -> DataFrame:
    return mt.attach_predictions(predictions(spark, data_dir), samples(spark, data_dir), ATMOS, keep)


def attach_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions lined up with their sample's grid column, time and true targets."""
    return joined(spark, data_dir)


def r2_by_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² of every target for every stored model, with its weak flag."""
    return mt.r2_by_target(joined(spark, data_dir, keep=()), ATMOS)


def r2_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped R² per stored model."""
    return mt.r2_score(joined(spark, data_dir, keep=()), ATMOS)


def mse_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error per model, raw and standardized."""
    return mt.mse_loss(joined(spark, data_dir, keep=()), sample_stats(spark, data_dir), ATMOS)


def soft_cross_entropy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-label cross-entropy of standardized predictions per model."""
    return mt.soft_cross_entropy(joined(spark, data_dir, keep=()), sample_stats(spark, data_dir))


def weak_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets each model predicts worse than the target mean."""
    return mt.weak_targets(joined(spark, data_dir, keep=()), ATMOS)


def weak_targets_sampled_job(
    spark: SparkSession, data_dir: str, n: int = 16348, seed: int = 2024
) -> DataFrame:
    """Weak-target mask estimated on a seeded calibration draw per model."""
    return mt.weak_targets_sampled(joined(spark, data_dir, keep=()), n, seed, ATMOS)


def batch_metrics_job(
    spark: SparkSession, data_dir: str, batch_size: int = 1024, loss: str | Callable[[Column, Column], Column] = "squared"
) -> DataFrame:
    """Loss and clipped mean R² per evaluation batch of each model."""
    return mt.batch_metrics(
        predictions(spark, data_dir), samples(spark, data_dir), sample_stats(spark, data_dir), ATMOS, batch_size, loss
    )


def r2_by_grid_col_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped mean R² per model and horizontal grid column."""
    return mt.r2_by_group(joined(spark, data_dir, keep=("grid_col",)), "grid_col")


def best_model_per_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best model per target and its margin over the runner-up."""
    return mt.best_model_per_target(r2_by_target_job(spark, data_dir))


def r2_level_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped R² per model, target profile and level."""
    return mt.r2_level_profile(r2_by_target_job(spark, data_dir), ATMOS)


def mean_fallback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions with weak targets replaced by the raw target mean."""
    return mt.mean_fallback(
        predictions(spark, data_dir),
        joined(spark, data_dir, keep=()),
        sample_stats(spark, data_dir),
        ATMOS,
    )


def blend_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares blend of all stored models per target, beside the best single one."""
    return blend_models(predictions(spark, data_dir), samples(spark, data_dir), ATMOS)


# DuckDB statements stating what the evaluation jobs return.

_PRED = "WITH " + sql.prediction_ctes(ATMOS)
_SUMS = _PRED + """
, m AS (
  SELECT model_id, pos,
         count(*) FILTER (WHERE y IS NOT NULL AND yh IS NOT NULL) AS n,
         coalesce(var_pop(y) FILTER (WHERE y IS NOT NULL AND yh IS NOT NULL)
                  * count(*) FILTER (WHERE y IS NOT NULL AND yh IS NOT NULL), 0.0) AS ss_tot,
         coalesce(sum((y - yh) * (y - yh)) FILTER (WHERE y IS NOT NULL AND yh IS NOT NULL), 0.0) AS ss_res
  FROM e GROUP BY model_id, pos
), r AS (
  SELECT m.*, tp.name,
         CASE WHEN ss_tot > 0 AND n > 0 THEN 1 - ss_res / ss_tot END AS r2,
         CASE WHEN ss_tot > 0 THEN greatest(0.0, 1 - ss_res / ss_tot)
              WHEN ss_res > 0 THEN 0.0 END AS score
  FROM m JOIN """ + sql.target_positions(ATMOS) + """ ON m.pos = tp.pos
)
"""

ATTACH_PREDICTIONS_SQL = _PRED + """
SELECT model_id, sample_id, grid_col, sim_time, y_hat, y FROM j
"""

R2_BY_TARGET_SQL = _SUMS + """
SELECT model_id, pos::INTEGER AS pos, name, n::BIGINT AS n, ss_tot, ss_res, r2, ss_res > ss_tot AS is_weak
FROM r
"""

R2_SCORE_SQL = _SUMS + """
SELECT model_id, count(score)::INTEGER AS n_targets, avg(score) AS r2 FROM r GROUP BY model_id
"""

MSE_LOSS_SQL = _PRED + """
SELECT model_id, count(y - yh)::BIGINT AS n_values, avg((y - yh) * (y - yh)) AS mse,
       avg(((y - yh) / ts.s) * ((y - yh) / ts.s)) AS mse_std
FROM e JOIN ts USING (pos) GROUP BY model_id
"""

WEAK_TARGETS_SQL = _SUMS + """
SELECT model_id, pos::INTEGER AS pos, name, ss_tot, ss_res,
       count(*) OVER (PARTITION BY model_id)::BIGINT AS n_weak
FROM r WHERE ss_res > ss_tot
"""

R2_BY_GRID_COL_SQL = _PRED + """
, g AS (
  SELECT model_id, grid_col, pos,
         coalesce(var_pop(y) FILTER (WHERE y IS NOT NULL AND yh IS NOT NULL)
                  * count(*) FILTER (WHERE y IS NOT NULL AND yh IS NOT NULL), 0.0) AS ss_tot,
         coalesce(sum((y - yh) * (y - yh)) FILTER (WHERE y IS NOT NULL AND yh IS NOT NULL), 0.0) AS ss_res
  FROM e GROUP BY ALL
), sc AS (
  SELECT model_id, grid_col,
         avg(CASE WHEN ss_tot > 0 THEN greatest(0.0, 1 - ss_res / ss_tot) WHEN ss_res > 0 THEN 0.0 END) AS r2
  FROM g GROUP BY ALL
), cnt AS (SELECT model_id, grid_col, count(*) AS n FROM j GROUP BY ALL)
SELECT cnt.model_id, cnt.grid_col, cnt.n::BIGINT AS n, sc.r2
FROM cnt LEFT JOIN sc USING (model_id, grid_col)
"""

BEST_MODEL_PER_TARGET_SQL = _SUMS + """
, k AS (
  SELECT pos, name, model_id, r2,
         row_number() OVER (PARTITION BY pos ORDER BY r2 DESC, model_id) AS k
  FROM r WHERE r2 IS NOT NULL
)
SELECT pos::INTEGER AS pos, name, max(model_id) FILTER (WHERE k = 1) AS best_model,
       max(r2) FILTER (WHERE k = 1) AS best_r2,
       max(r2) FILTER (WHERE k = 1) - max(r2) FILTER (WHERE k = 2) AS margin
FROM k GROUP BY pos, name
"""

_PROFILE_VALUES = ", ".join(
    f"({i}, '{n}')" for i, n in enumerate(ATMOS.profiles("target"))
)
R2_LEVEL_PROFILE_SQL = _SUMS + f"""
SELECT model_id, pv.variable, (pos % {ATMOS.levels})::INTEGER AS level,
       CASE WHEN r2 IS NOT NULL THEN greatest(0.0, r2) END AS r2
FROM r JOIN (VALUES {_PROFILE_VALUES}) AS pv(k, variable) ON pv.k = pos // {ATMOS.levels}
"""

_STD = """
, c AS (
  SELECT * FROM j WHERE y_hat IS NOT NULL AND NOT list_bool_or([v IS NULL OR isnan(v) FOR v IN y])
), z AS (
  SELECT c.model_id, c.sample_id, i - 1 AS pos,
         (c.y[i] - ts.mean) / ts.s AS y, (c.y_hat[i] - ts.mean) / ts.s AS yh
  FROM c CROSS JOIN range(1, 369) r(i) JOIN ts ON ts.pos = i - 1
)
"""

SOFT_CROSS_ENTROPY_SQL = _PRED + _STD + """
, lse AS (
  SELECT model_id, sample_id, max(mx) + ln(sum(exp(yh - mx))) AS l
  FROM (SELECT *, max(yh) OVER (PARTITION BY model_id, sample_id) AS mx FROM z) GROUP BY model_id, sample_id
), rl AS (
  SELECT z.model_id, z.sample_id, -sum(z.y * (z.yh - lse.l)) AS loss
  FROM z JOIN lse USING (model_id, sample_id) GROUP BY z.model_id, z.sample_id
)
SELECT model_id, count(*)::BIGINT AS n, avg(loss) AS loss FROM rl GROUP BY model_id
"""

BATCH_METRICS_SQL = _PRED + _STD + """
, b AS (
  SELECT model_id, sample_id,
         (row_number() OVER (PARTITION BY model_id ORDER BY sample_id) - 1) // 1024 AS batch_id
  FROM c
), t AS (
  SELECT z.model_id, b.batch_id, z.pos, count(*) AS n,
         var_pop(z.y) * count(*) AS ss_tot, sum((z.y - z.yh) * (z.y - z.yh)) AS ss_res
  FROM z JOIN b USING (model_id, sample_id) GROUP BY ALL
)
SELECT model_id, batch_id::BIGINT AS batch_id, max(n)::BIGINT AS n, sum(ss_res) / (max(n) * count(*)) AS loss,
       avg(CASE WHEN ss_tot > 0 THEN greatest(0.0, 1 - ss_res / ss_tot) WHEN ss_res > 0 THEN 0.0 END) AS r2
FROM t GROUP BY model_id, batch_id
"""
