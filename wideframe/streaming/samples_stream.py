"""Training samples arriving as a stream of files.

Both jobs drop repeated samples with Spark's streaming de-duplication on
the sample id (its state lives in the checkpoint folder; for very large
tables use the RocksDB state store). No watermark is used: a watermark
would drop rows it considers late, and every row must count.

* :func:`start_standardize` writes each new distinct sample once, with
  features and targets standardized by statistics fixed before the stream
  starts, to a Parquet sink. The file sink and the checkpoint together
  give exactly-once output across restarts.
* :func:`start_profile` keeps per-variable mergeable statistics
  (``n, min, max, mean, var``). Each trigger computes the partial
  statistics of its new samples only and merges them into the previous
  version, written once as ``v=<trigger>``; a replayed trigger finds its
  version complete and skips it, so restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.functions.scaling import preprocess
from wideframe.layout import ATMOS, Layout
from wideframe.operators import stats as st
from wideframe.sources.tables import packed_samples
from wideframe.streaming.versions import complete_versions, write_once

PARTIAL_COLUMNS = ["role", "pos", "name", "n", "min", "max", "mean", "var"]


def _source(spark: SparkSession, folder: str, schema, pattern: str | None, max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    # The pattern names tables, which are single files or folders of part files.
    return r.parquet(f"{folder}/{pattern}" if pattern else folder)


def start_standardize(
    spark: SparkSession,
    folder: str,
    schema,
    params: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    pattern: str | None = None,
    max_files: int | None = None,
    layout: Layout = ATMOS,
):
    """Stream distinct samples, standardized with ``params``, into ``out_dir``."""
    rows = _source(spark, folder, schema, pattern, max_files)
    packed = packed_samples(rows, layout, distinct=False).dropDuplicates([layout.id_col])
    scaled = preprocess(packed, params)
    return (
        scaled.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _latest_version(spark: SparkSession, out_dir: str, before: int) -> DataFrame | None:
    """The statistics version written by the latest trigger before ``before``, if any."""
    versions = {k: v for k, v in complete_versions(spark, out_dir, "v").items() if k < before}
    if not versions:
        return None
    return spark.read.parquet(versions[max(versions)])


def start_profile(
    spark: SparkSession,
    folder: str,
    schema,
    out_dir: str,
    checkpoint_dir: str,
    pattern: str | None = None,
    max_files: int | None = None,
    layout: Layout = ATMOS,
):
    """Stream samples and keep their mergeable statistics up to date in ``out_dir``."""
    rows = _source(spark, folder, schema, pattern, max_files)
    packed = packed_samples(rows, layout, distinct=False).dropDuplicates([layout.id_col])

    def update(batch: DataFrame, batch_id: int) -> None:
        fresh = st.partial_stats(batch, layout, dedup=False)
        old = _latest_version(spark, out_dir, batch_id)
        merged = fresh if old is None else st.merge_stats(old.select(*PARTIAL_COLUMNS), fresh)
        # Only finished rows meet in one task: with coalesce it would hold the aggregation buffers of all partitions.
        write_once(spark, merged.select(*PARTIAL_COLUMNS).repartition(1), out_dir, "v", batch_id)

    return (
        packed.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """Full statistics table from the newest version in ``out_dir``."""
    latest = _latest_version(spark, out_dir, before=2**62)
    if latest is None:
        raise FileNotFoundError(f"no statistics written under {out_dir}")
    return st.complete_stats(latest.select(*PARTIAL_COLUMNS)).select(*st.STATS_COLUMNS)
