"""Per-epoch training metrics kept up to date from a streaming training log.

Log files arrive in a folder (or as one growing table). Lines are grouped
by ``(run_id, stage, epoch)`` and handed to a stateful processor
(``transformWithStateInPandas``): the state of an epoch maps each
``batch_id`` to its preferred line (latest ``logged_at``, then lowest loss,
as in :func:`wideframe.operators.train_log.curate`). Each trigger writes the
entries that new lines change and emits the epoch's corrected summary, so a
line arriving however late updates its epoch. Choosing a maximum is
order-free, so the result does not depend on arrival order.

State lives in the query's checkpoint folder and survives restarts. Map state
needs the RocksDB state store, which :func:`start` chooses for its query.

Every trigger writes its updated epochs once into its own ``batch=<id>``
sub-folder of the output (a replayed trigger whose output is complete is
skipped), and :func:`read_epochs` resolves the newest row per epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from wideframe.operators.train_log import EPOCH_KEY
from wideframe.streaming.versions import complete_versions, write_once

OUTPUT_SCHEMA = "run_id string, stage string, epoch int, n_batches bigint, loss double, r2 double"
LINE_SCHEMA = "t bigint, loss double, model_name string, n bigint, r2 double"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _order(line: tuple) -> tuple:
    """Sort key by which the preferred line of a batch is the largest; missing values come first."""
    t, loss, model_name, n, r2 = line
    values = (t, None if loss is None else -loss, model_name, n, r2)
    return tuple((v is not None, v) if v is not None else (False, 0) for v in values)


def _plain(value):
    """A cell as a plain Python value, None if missing."""
    return None if pd.isna(value) else getattr(value, "item", lambda: value)()


def _mean(values: list[float | None]) -> float | None:
    known = [v for v in values if v is not None]
    return math.fsum(known) / len(known) if known else None


class EpochSummary(StatefulProcessor):
    """Keeps the preferred line of every batch of an epoch and emits their averages."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._lines = handle.getMapState("lines", "batch_id bigint", LINE_SCHEMA)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for chunk in rows:
            best: dict = {}
            for cells in chunk[["batch_id", "t", "loss", "model_name", "n", "r2"]].itertuples(index=False):
                batch_id, *line = map(_plain, cells)
                best[batch_id] = max(best.get(batch_id, tuple(line)), tuple(line), key=_order)
            for batch_id, line in best.items():
                known = self._lines.getValue((batch_id,)) if self._lines.containsKey((batch_id,)) else None
                if known is None or _order(line) > _order(tuple(known)):
                    self._lines.updateValue((batch_id,), line)
        scores = [(line[1], line[4]) for line in self._lines.values()]
        run_id, stage, epoch = key
        yield pd.DataFrame(
            {
                "run_id": [run_id],
                "stage": [stage],
                "epoch": [int(epoch)],
                "n_batches": [len(scores)],
                "loss": [_mean([loss for loss, _ in scores])],
                "r2": [_mean([r2 for _, r2 in scores])],
            }
        )

    def close(self) -> None:
        pass


def epoch_updates(lines: DataFrame) -> DataFrame:
    """Streaming DataFrame of corrected epoch summaries (update mode)."""
    prepared = lines.select(
        *EPOCH_KEY, "batch_id", F.unix_micros("logged_at").alias("t"), "loss", "model_name", "n", "r2"
    )
    return prepared.groupBy(*EPOCH_KEY).transformWithStateInPandas(
        EpochSummary(), outputStructType=OUTPUT_SCHEMA, outputMode="Update", timeMode="None"
    )


def start(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    schema,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_pattern: str | None = None,
):
    """Start the stream over the Parquet log files in the folder ``source``.

    ``file_pattern`` (a glob such as ``train_log*.parquet``) restricts which
    files, or folders of part files, belong to the log.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(f"{source}/{file_pattern}" if file_pattern else source)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(spark, batch, out_dir, "batch", batch_id)

    w = epoch_updates(lines).writeStream.outputMode("update").foreachBatch(write)
    w = w.option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w
    # A query keeps the settings of its start, so the session gets its own back.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return w.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_epochs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest summary per epoch from the stream's output folder."""
    paths = list(complete_versions(spark, out_dir, "batch").values())
    if not paths:
        raise FileNotFoundError(f"no epoch summaries written under {out_dir}")
    raw = spark.read.option("basePath", out_dir).parquet(*paths)
    cols = ["n_batches", "loss", "r2"]
    latest = raw.groupBy(*EPOCH_KEY).agg(
        F.max(F.struct(F.col("batch"), *[F.col(c) for c in cols])).alias("v")
    )
    return latest.select(
        "run_id", "stage", F.col("epoch").cast("int"),
        F.col("v.n_batches").cast("bigint").alias("n_batches"),
        F.col("v.loss").alias("loss"), F.col("v.r2").alias("r2"),
    )
