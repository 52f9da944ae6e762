"""Sample streams: restarts with new files give the batch results, each sample once."""

from __future__ import annotations

import os

import pandas as pd
from helpers import plan, rows_close, spark_rows

from wideframe.functions.scaling import param_row, preprocess
from wideframe.layout import ATMOS
from wideframe.operators import stats as st
from wideframe.sources.tables import packed_samples
from wideframe.streaming import samples_stream as ss
from wideframe.streaming.versions import complete_versions


def _two_overlapping_files(data_root, folder):
    """The samples split into two files that share twenty samples (copies)."""
    s = pd.read_parquet(os.path.join(data_root, "sf0.01", "atmos_samples.parquet"))
    first, second = s.iloc[:70], s.iloc[50:]
    return [(first, os.path.join(folder, "atmos_samples_0.parquet")),
            (second, os.path.join(folder, "atmos_samples_1.parquet"))], s


def test_profile_stream_across_restarts_equals_batch_statistics(spark, data_root, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    files, whole = _two_overlapping_files(data_root, str(src))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = spark.read.parquet(os.path.join(data_root, "sf0.01", "atmos_samples.parquet")).schema
    for frame, path in files:
        frame.to_parquet(path, index=False)
        ss.start_profile(spark, str(src), schema, out, ckpt, "atmos_samples*.parquet").awaitTermination()
    # A second run with no new file writes nothing new and changes nothing.
    before = complete_versions(spark, out, "v")
    ss.start_profile(spark, str(src), schema, out, ckpt, "atmos_samples*.parquet").awaitTermination()
    assert complete_versions(spark, out, "v") == before and len(before) == 2
    got = ss.read_profile(spark, out)
    want = st.column_stats(spark.read.schema(schema).parquet(*[p for _, p in files]), ATMOS)
    assert rows_close(spark_rows(got.drop("n")), spark_rows(want.select(*got.drop("n").columns)), tol=1e-9)


def test_standardize_stream_writes_each_sample_once(spark, data_root, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    files, whole = _two_overlapping_files(data_root, str(src))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = spark.read.parquet(os.path.join(data_root, "sf0.01", "atmos_samples.parquet")).schema
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "atmos_samples.parquet"))
    params = spark.createDataFrame(param_row(st.column_stats(table, ATMOS)).collect(), param_row(
        st.column_stats(table, ATMOS)).schema)
    for frame, path in files:
        frame.to_parquet(path, index=False)
        ss.start_standardize(spark, str(src), schema, params, out, ckpt, "atmos_samples*.parquet").awaitTermination()
    got = spark.read.parquet(out).select("sample_id", "x", "y")
    assert got.count() == whole.sample_id.nunique()
    want = preprocess(packed_samples(table, ATMOS), params)
    assert rows_close(spark_rows(got), spark_rows(want.select("sample_id", "x", "y")), tol=1e-9)


def test_profile_partitions_are_aggregated_in_tasks_of_their_own(spark, small, tmp_path, monkeypatch):
    plans = []
    write = ss.write_once
    monkeypatch.setattr(ss, "write_once", lambda spark, df, *args: plans.append(plan(df)) or write(spark, df, *args))
    schema = spark.read.parquet(os.path.join(small, "atmos_samples.parquet")).schema
    ss.start_profile(
        spark, small, schema, str(tmp_path / "out"), str(tmp_path / "ckpt"), "atmos_samples*.parquet"
    ).awaitTermination()
    assert len(plans) == 1 and "Coalesce 1" not in plans[0]
