"""Cleaning and summarising per-batch training logs.

A log line is keyed by ``(run_id, stage, epoch, batch_id)``. Loggers
retry (exact repeats) and resumed runs log epochs again with new values
and a later ``logged_at``. :func:`curate` keeps one line per key: the
latest, ties broken by the lowest loss and then by the remaining columns,
so the choice never depends on row order or partitioning.

All steps are aggregations or windows keyed by a run: a run holds at most
epochs x batches lines, so no group grows with the number of runs, and
the aggregates combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["run_id", "stage", "epoch", "batch_id"]
LOG_COLUMNS = ["run_id", "model_name", "stage", "epoch", "batch_id", "n", "loss", "r2", "logged_at"]
EPOCH_KEY = ["run_id", "stage", "epoch"]


def preference(prefix: str = "") -> list[Column]:
    """Order of preference among lines of one key, largest wins.

    Latest ``logged_at``, then lowest loss, then the other columns as a
    deterministic last resort.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return [
        c("logged_at").alias("_t"),
        (-c("loss")).alias("_nl"),
        c("model_name").alias("_m"),
        c("n").alias("_n"),
        c("r2").alias("_r2"),
    ]


def curate(log: DataFrame) -> DataFrame:
    """One line per key: exact repeats collapse, the preferred line wins.

    A hash-partitioned aggregate on the key with a map-side partial max,
    so the shuffle carries at most one line per key per task. Running it
    on its own output changes nothing.
    """
    best = F.max(F.struct(*preference(), F.struct(*LOG_COLUMNS).alias("row"))).alias("_b")
    return log.groupBy(*KEY).agg(best).select(*[F.col(f"_b.row.{c}").alias(c) for c in LOG_COLUMNS])


def epoch_values(curated: DataFrame) -> DataFrame:
    """Per ``(run_id, stage, epoch)``: model name, batch count, mean loss and mean non-NULL r2."""
    return curated.groupBy(*EPOCH_KEY).agg(
        F.max("model_name").alias("model_name"),
        F.count("*").alias("n_batches"),
        F.avg("loss").alias("loss"),
        F.avg("r2").alias("r2"),
    )


def running_best(epochs: DataFrame) -> DataFrame:
    """Best loss and best r2 so far, per run and stage, epoch by epoch."""
    w = (
        Window.partitionBy("run_id", "stage")
        .orderBy("epoch")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return epochs.select(
        *EPOCH_KEY, "loss", "r2",
        F.min("loss").over(w).alias("best_loss"),
        F.max("r2").over(w).alias("best_r2"),
    )


def best_checkpoint_epoch(epochs: DataFrame, stage: str = "val") -> DataFrame:
    """Per run, the validation epoch with the lowest loss (ties: the earliest)."""
    v = epochs.where(F.col("stage") == stage)
    best = F.min(F.struct("loss", "epoch", "r2", "model_name")).alias("b")
    return v.groupBy("run_id").agg(best).select(
        "run_id",
        F.col("b.model_name").alias("model_name"),
        F.col("b.epoch").alias("best_epoch"),
        F.col("b.loss").alias("val_loss"),
        F.col("b.r2").alias("val_r2"),
    )


def early_stop_epoch(
    epochs: DataFrame, curated: DataFrame, patience: int = 10, stage: str = "val"
) -> DataFrame:
    """Epoch at which training stops after ``patience`` checks without improvement.

    A check improves when its loss is strictly below every earlier check's
    loss. Windows run per run over its validation epochs (at most the
    number of epochs), so no task ever holds more than one run.
    """
    v = epochs.where(F.col("stage") == stage).select("run_id", "epoch", "loss")
    order = Window.partitionBy("run_id").orderBy("epoch")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = v.withColumn("idx", F.row_number().over(order))
    v = v.withColumn("prev_min", F.min("loss").over(before))
    v = v.withColumn("improved", F.col("prev_min").isNull() | (F.col("loss") < F.col("prev_min")))
    v = v.withColumn("last_imp", F.max(F.when(F.col("improved"), F.col("idx"))).over(upto))
    v = v.withColumn("streak", F.col("idx") - F.col("last_imp"))
    per = v.groupBy("run_id").agg(
        F.min(F.when(F.col("streak") == patience, F.col("epoch"))).alias("stop_epoch"),
        F.count("*").alias("checks"),
    )
    last = curated.groupBy("run_id").agg(F.max("epoch").alias("last_epoch"))
    return per.join(last, "run_id").select(
        "run_id", F.col("stop_epoch").cast("int"), F.col("last_epoch").cast("int"),
        F.col("checks").cast("bigint"),
    )
