"""Streaming jobs over training sample files arriving in a folder.

The folder is watched for ``atmos_samples*.parquet`` files; the jobs
drain what is there (``availableNow``) and can be rerun with the same
output and checkpoint folders to pick up new files, resuming where they
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wideframe.functions.scaling import param_row
from wideframe.plans.profiling import SAMPLES, sample_stats
from wideframe.session import new_output_dir
from wideframe.sources.tables import table_path
from wideframe.streaming import samples_stream as ss

PATTERN = f"{SAMPLES}*.parquet"


def stream_standardize_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Write every distinct streamed sample once, standardized with the whole table's statistics."""
    base = new_output_dir(spark, "stream_standardize")
    out = out_dir or f"{base}/out"
    ckpt = checkpoint_dir or f"{base}/checkpoint"
    schema = spark.read.parquet(table_path(data_dir, SAMPLES)).schema
    params = param_row(sample_stats(spark, data_dir))
    params = spark.createDataFrame(params.collect(), params.schema)
    q = ss.start_standardize(spark, data_dir, schema, params, out, ckpt, PATTERN, max_files)
    q.awaitTermination()
    return spark.read.parquet(out).select("sample_id", "x", "y")


def stream_profile_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Statistics of every variable, maintained batch by batch over the streamed samples."""
    base = new_output_dir(spark, "stream_profile")
    out = out_dir or f"{base}/stats"
    ckpt = checkpoint_dir or f"{base}/checkpoint"
    schema = spark.read.parquet(table_path(data_dir, SAMPLES)).schema
    q = ss.start_profile(spark, data_dir, schema, out, ckpt, PATTERN, max_files)
    q.awaitTermination()
    return ss.read_profile(spark, out)
