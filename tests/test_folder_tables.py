"""Tables stored as folders of part files, constant targets and undefined scores."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wideframe.operators.metrics import r2_by_target, r2_level_profile, target_sums
from wideframe.plans import streams
from wideframe.sources.stats_store import input_fingerprint


def test_streams_read_a_table_stored_as_a_folder(spark, small, tmp_path):
    source = spark.read.parquet(os.path.join(small, "atmos_samples.parquet"))
    source.repartition(3).write.parquet(str(tmp_path / "atmos_samples.parquet"))
    rows = streams.stream_standardize_job(spark, str(tmp_path))
    assert rows.count() == source.select("sample_id").distinct().count()


def test_constant_targets_have_no_variance_over_partitions(spark):
    rows = spark.range(300, numPartitions=7).select(
        F.lit("m").alias("model_id"), F.array(F.lit(0.1), F.col("id") * 0.1).alias("y"),
        F.array(F.lit(0.1), F.col("id") * 0.1).alias("y_hat"))
    sums = {r["pos"]: r["ss_tot"] for r in target_sums(rows, ["model_id"]).collect()}
    assert sums[0] == 0 and sums[1] > 0


def test_constant_levels_have_no_score(spark):
    y = F.array(*[F.lit(0.1) for _ in range(368)])
    rows = spark.range(50).select(F.lit("m").alias("model_id"), y.alias("y"), y.alias("y_hat"))
    assert {r["r2"] for r in r2_level_profile(r2_by_target(rows)).collect()} == {None}


def test_fingerprint_follows_a_rewritten_file_in_a_folder_with_a_space(spark, tmp_path):
    path = str(tmp_path / "a folder" / "t.parquet")
    spark.range(5).write.parquet(path)
    before = input_fingerprint(spark.read.parquet(path))
    spark.range(5000).write.mode("overwrite").parquet(path)
    assert input_fingerprint(spark.read.parquet(path)) != before
