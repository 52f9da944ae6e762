"""Jobs over the per-batch training log ``train_log``.

The curated log (one preferred line per run, stage, epoch and batch) is
the base of every summary: epoch means, running bests, the best
checkpoint and the early-stopping epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wideframe.operators import train_log as tl
from wideframe.session import new_output_dir
from wideframe.sources.tables import load, table_path
from wideframe.streaming import train_log_epochs as stream

LOG = "train_log"


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.curate(load(spark, data_dir, LOG))


def epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.epoch_values(curated(spark, data_dir))


def curate_train_log_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the curated log (one line per key) and return it as written."""
    out = out_path or new_output_dir(spark, "curated_train_log")
    curated(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out).select(*tl.LOG_COLUMNS)


def epoch_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean batch loss and mean batch R² per run, stage and epoch."""
    return epochs(spark, data_dir).select("run_id", "stage", "epoch", "n_batches", "loss", "r2")


def running_best_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best epoch loss and R² so far per run and stage."""
    return tl.running_best(epochs(spark, data_dir))


def best_checkpoint_epoch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the validation epoch with the lowest loss."""
    return tl.best_checkpoint_epoch(epochs(spark, data_dir))


def early_stop_epoch_job(spark: SparkSession, data_dir: str, patience: int = 10) -> DataFrame:
    """Per run, the epoch where early stopping with the given patience triggers."""
    c = curated(spark, data_dir)
    return tl.early_stop_epoch(tl.epoch_values(c), c, patience)


def stream_train_log_epochs_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain the training log as a stream and return the corrected epoch summaries.

    The stream watches ``data_dir`` for log files named ``train_log*.parquet``
    (one file or many, arriving over time). Rerunning with the same output
    and checkpoint folders resumes where the last run stopped.
    """
    base = new_output_dir(spark, "train_log_stream")
    out = out_dir or f"{base}/epochs"
    ckpt = checkpoint_dir or f"{base}/checkpoint"
    schema = spark.read.parquet(table_path(data_dir, LOG)).schema
    q = stream.start(
        spark, data_dir, out, ckpt, schema, max_files_per_trigger, file_pattern=f"{LOG}*.parquet"
    )
    q.awaitTermination()
    return stream.read_epochs(spark, out)


# DuckDB statements stating what the log jobs return.

CURATED_CTE = """
WITH c AS (
  SELECT * FROM (SELECT DISTINCT * FROM train_log)
  QUALIFY row_number() OVER (
    PARTITION BY run_id, stage, epoch, batch_id
    ORDER BY logged_at DESC, loss ASC, model_name DESC NULLS LAST, n DESC NULLS LAST, r2 DESC NULLS LAST
  ) = 1
), ep AS (
  SELECT run_id, stage, epoch, max(model_name) AS model_name, count(*) AS n_batches,
         avg(loss) AS loss, avg(r2) AS r2
  FROM c GROUP BY run_id, stage, epoch
)
"""

CURATE_TRAIN_LOG_SQL = CURATED_CTE + """
SELECT run_id, model_name, stage, epoch, batch_id, n, loss, r2, logged_at FROM c
"""

EPOCH_METRICS_SQL = CURATED_CTE + """
SELECT run_id, stage, epoch, n_batches::BIGINT AS n_batches, loss, r2 FROM ep
"""

RUNNING_BEST_SQL = CURATED_CTE + """
SELECT run_id, stage, epoch, loss, r2,
       min(loss) OVER (PARTITION BY run_id, stage ORDER BY epoch ROWS UNBOUNDED PRECEDING) AS best_loss,
       max(r2) OVER (PARTITION BY run_id, stage ORDER BY epoch ROWS UNBOUNDED PRECEDING) AS best_r2
FROM ep
"""

BEST_CHECKPOINT_EPOCH_SQL = CURATED_CTE + """
SELECT run_id, model_name, epoch AS best_epoch, loss AS val_loss, r2 AS val_r2
FROM ep WHERE stage = 'val'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY loss, epoch) = 1
"""

EARLY_STOP_EPOCH_SQL = CURATED_CTE + """
, v AS (
  SELECT run_id, epoch, loss,
         row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS idx,
         min(loss) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM ep WHERE stage = 'val'
), s AS (
  SELECT *, idx - max(CASE WHEN prev IS NULL OR loss < prev THEN idx END)
               OVER (PARTITION BY run_id ORDER BY epoch ROWS UNBOUNDED PRECEDING) AS streak
  FROM v
)
SELECT s.run_id, min(epoch) FILTER (WHERE streak = 10)::INTEGER AS stop_epoch,
       (SELECT max(epoch) FROM c WHERE c.run_id = s.run_id)::INTEGER AS last_epoch,
       count(*)::BIGINT AS checks
FROM s GROUP BY s.run_id
"""
