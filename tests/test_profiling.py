"""Column statistics: against DuckDB statements, a NumPy brute force and their laws."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import duck, rows_close, spark_rows
from pyspark.sql import functions as F

from wideframe.layout import ATMOS
from wideframe.operators import stats as st
from wideframe.plans import profiling
from wideframe.sources import stats_store


@pytest.mark.parametrize(
    "job,sql",
    [
        (profiling.column_stats_job, profiling.COLUMN_STATS_SQL),
        (profiling.column_extremes_job, profiling.COLUMN_EXTREMES_SQL),
        (profiling.input_drift_job, profiling.INPUT_DRIFT_SQL),
        (profiling.constant_columns_job, profiling.CONSTANT_COLUMNS_SQL),
        (profiling.missing_value_report_job, profiling.MISSING_VALUE_REPORT_SQL),
        (profiling.block_moments_job, profiling.BLOCK_MOMENTS_SQL),
        (profiling.dataset_size_job, profiling.DATASET_SIZE_SQL),
        (profiling.hot_grid_share_job, profiling.HOT_GRID_SHARE_SQL),
        (profiling.scale_report_job, profiling.SCALE_REPORT_SQL),
    ],
)
def test_profiling_matches_statement_on_odd_rows(spark, odd, job, sql):
    assert rows_close(spark_rows(job(spark, odd)), duck(odd, sql))


def test_column_stats_brute_force(spark, odd):
    import pyarrow.parquet as pq

    t = pq.read_table(f"{odd}/atmos_samples.parquet").to_pandas().drop_duplicates("sample_id")
    got = {(r["role"], r["pos"]): r for r in st.column_stats(spark.read.parquet(f"{odd}/atmos_samples.parquet")).collect()}
    assert len(got) == ATMOS.n_features + ATMOS.n_targets
    for role, names in (("feature", ATMOS.features), ("target", ATMOS.targets)):
        for pos in range(0, len(names), 37):
            v = t[names[pos]].to_numpy(dtype=float)
            v = v[~np.isnan(v)]
            r = got[(role, pos)]
            assert r["n"] == len(v)
            assert r["min"] == pytest.approx(v.min()) and r["max"] == pytest.approx(v.max())
            assert r["mean"] == pytest.approx(v.mean(), rel=1e-9, abs=1e-300)
            # A constant column has variance exactly 0 (NumPy's two-pass sum may leave ~1e-43).
            want = 0.0 if v.min() == v.max() else v.var(ddof=1)
            assert r["var"] == pytest.approx(want, rel=1e-6, abs=1e-300)
            assert r["min"] <= r["mean"] <= r["max"]


def test_copies_do_not_change_statistics(spark, odd):
    df = spark.read.parquet(f"{odd}/atmos_samples.parquet")
    doubled = df.unionByName(df.limit(5))
    a = spark_rows(st.column_stats(df).orderBy("role", "pos"))
    b = spark_rows(st.column_stats(doubled).orderBy("role", "pos"))
    assert rows_close(a, b, tol=1e-12)


def test_merge_of_halves_equals_whole(spark, medium):
    df = spark.read.parquet(f"{medium}/atmos_samples.parquet")
    ids = df.select("sample_id").distinct()
    half = ids.where(F.xxhash64("sample_id") % 2 == 0)
    a = df.join(half, "sample_id", "left_semi")
    b = df.join(half, "sample_id", "left_anti")
    merged = st.complete_stats(st.merge_stats(st.partial_stats(a), st.partial_stats(b)))
    whole = st.column_stats(df)
    cols = ["role", "pos", "n", "min", "max", "mean", "var"]
    assert rows_close(spark_rows(merged.select(*cols)), spark_rows(whole.select(*cols)), tol=1e-9)


def test_merge_block_moments_equals_direct(spark, odd):
    df = spark.read.parquet(f"{odd}/atmos_samples.parquet")
    merged = st.merge_block_moments(st.block_moments(df))
    direct = st.column_stats(df).select("role", "pos", "name", "n", "mean", "var", "std")
    assert rows_close(spark_rows(merged), spark_rows(direct), tol=1e-9)


def test_wide_layout_round_trip_and_parquet_only(spark, small, tmp_path):
    stats = st.column_stats(spark.read.parquet(f"{small}/atmos_samples.parquet"))
    paths = {"feature": f"{tmp_path}/f.parquet", "target": f"{tmp_path}/t.parquet"}
    stats_store.save_wide(stats, paths)
    wide = spark.read.parquet(paths["feature"])
    assert wide.count() == 9 and wide.columns == ["stat", *ATMOS.features]
    back = stats_store.long_to_stats(stats_store.load_wide(spark, paths))
    cols = ["role", "pos", "name", *st.WIDE_STATS]
    assert rows_close(spark_rows(back.select(*cols)), spark_rows(stats.select(*cols)), tol=0)
    with pytest.raises(ValueError):
        stats_store.save_wide(stats, {"feature": f"{tmp_path}/f.csv"})


def test_profile_reuses_complete_table(spark, small, tmp_path):
    path = f"{tmp_path}/stats.parquet"
    first = profiling.profile_samples_job(spark, small, path)
    assert first.count() == ATMOS.n_features + ATMOS.n_targets
    marker = spark.read.parquet(path).inputFiles()
    profiling.profile_samples_job(spark, small, path)
    assert spark.read.parquet(path).inputFiles() == marker
    # An incomplete table (one variable dropped) is recomputed.
    spark.read.parquet(path).where("pos > 0").write.mode("overwrite").parquet(f"{tmp_path}/part.parquet")
    again = profiling.profile_samples_job(spark, small, f"{tmp_path}/part.parquet")
    assert again.count() == ATMOS.n_features + ATMOS.n_targets
    # The fresh version beside it is found by the next call.
    assert len(stats_store.versions(spark, f"{tmp_path}/part.parquet")) == 2
    profiling.profile_samples_job(spark, small, f"{tmp_path}/part.parquet")
    assert len(stats_store.versions(spark, f"{tmp_path}/part.parquet")) == 2


def test_updated_statistics_are_what_readers_see(spark, medium, tmp_path):
    rows = spark.read.parquet(f"{medium}/atmos_samples.parquet")
    half = F.crc32("sample_id") % 2 == 0
    path = f"{tmp_path}/stats.parquet"
    stats_store.save_stats(st.column_stats(rows.where(half)), path)
    profiling.add_blocks_to_stats(spark, path, rows.where(~half))
    assert rows_close(spark_rows(stats_store.load_stats(spark, path)), spark_rows(st.column_stats(rows)))


def test_scaling_statistics_are_reused_until_the_input_changes(spark, data_root, tmp_path):
    import os
    import shutil
    import time

    d = tmp_path / "data"
    d.mkdir()
    target = d / "atmos_samples.parquet"
    shutil.copyfile(os.path.join(data_root, "sf0.001", "atmos_samples.parquet"), target)
    first = sorted(tuple(r) for r in profiling.sample_stats(spark, str(d)).collect())
    again = profiling.sample_stats(spark, str(d))
    assert sorted(tuple(r) for r in again.collect()) == first
    time.sleep(1.1)
    shutil.copyfile(os.path.join(data_root, "sf0.01", "atmos_samples.parquet"), target)
    fresh = sorted(tuple(r) for r in profiling.sample_stats(spark, str(d)).collect())
    want = sorted(tuple(r) for r in st.column_stats(spark.read.parquet(str(target)), ATMOS).collect())
    assert fresh != first and rows_close(fresh, want)
