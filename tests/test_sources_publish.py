"""File formats, the written subset and the publishing pipeline."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from helpers import rows_close, spark_rows

from wideframe.layout import ATMOS
from wideframe.operators import publish as pb
from wideframe.plans import publish, subsets
from wideframe.sources.tables import detect_format, read_table


def test_formats_read_the_same_rows(spark, medium, tmp_path):
    src = f"{medium}/test_inputs.parquet"
    t = pq.read_table(src)
    with pa.ipc.new_file(str(tmp_path / "t.arrow"), t.schema) as w:
        for b in t.to_batches(max_chunksize=4):
            w.write_batch(b)
    parquet = read_table(spark, src)
    arrow = read_table(spark, str(tmp_path / "t.arrow"))
    assert rows_close(spark_rows(arrow), spark_rows(parquet), tol=0)
    parquet.select("sample_id", "state_t_0").write.option("header", True).csv(str(tmp_path / "t.csv"))
    csv = read_table(spark, str(tmp_path / "t.csv"), schema="sample_id string, state_t_0 double")
    assert rows_close(spark_rows(csv), spark_rows(parquet.select("sample_id", "state_t_0")), tol=1e-15)
    with pytest.raises(ValueError):
        detect_format("table.json")


def test_written_subset_holds_whole_rows(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.1"
    out = subsets.write_subset_job(spark, d, n=41, seed=3, out_path=str(tmp_path / "s.parquet"))
    assert out.count() == 41 and out.select("sample_id").distinct().count() == 41
    assert out.columns == spark.read.parquet(f"{d}/atmos_samples.parquet").columns


def test_published_values_equal_numpy(spark, data_root, tmp_path):
    """All columns, with weak targets, uneven weights and a sample without a weight row."""
    d = str(tmp_path)
    for name in ("atmos_samples", "test_inputs", "trained_params"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_root}/sf0.1/{name}.parquet")
    stored = pq.read_table(f"{data_root}/sf0.1/target_weights.parquet")
    lost = pq.read_table(f"{d}/test_inputs.parquet", columns=["sample_id"])["sample_id"][5]
    pq.write_table(stored.filter(pc.not_equal(stored["sample_id"], lost)), f"{d}/target_weights.parquet")
    out = publish.publish_predictions_job(spark, d, out_path=str(tmp_path / "p.parquet")).toPandas().set_index("sample_id")
    train = pq.read_table(f"{d}/atmos_samples.parquet").to_pandas().drop_duplicates("sample_id")
    x, y = train[ATMOS.features], train[ATMOS.targets]

    def scale(t):
        return t.std().where(t.min() != t.max(), 1.0).to_numpy()

    p = {r["name"]: r for r in pq.read_table(f"{d}/trained_params.parquet").to_pylist()}
    w = np.reshape(p["layers.0.weight"]["values"], p["layers.0.weight"]["shape"])

    def predicted(features):
        z = ((features - x.mean()) / scale(x)).to_numpy() @ w.T + p["layers.0.bias"]["values"]
        return np.where(y.min() == y.max(), y.min(), z * scale(y) + y.mean().to_numpy())

    whole = ~(x.isna().any(axis=1) | y.isna().any(axis=1)).to_numpy()
    truth = y.to_numpy()[whole]
    weak = ((truth - predicted(x)[whole]) ** 2).sum(axis=0) > ((truth - truth.mean(axis=0)) ** 2).sum(axis=0) * (1 + 1e-9)
    assert 0 < weak.sum() < 100
    inputs = pq.read_table(f"{d}/test_inputs.parquet").to_pandas().set_index("sample_id")
    gaps = inputs[ATMOS.features].isna().any(axis=1).to_numpy()
    want = np.where(weak, y.mean(), predicted(inputs[ATMOS.features]))
    want[gaps] = np.nan
    weights = pq.read_table(f"{d}/target_weights.parquet").to_pandas().drop_duplicates("sample_id").set_index("sample_id")
    assert set(inputs.index) - set(weights.index)
    want = want * weights.reindex(inputs.index)[ATMOS.targets].to_numpy()
    first = ATMOS.targets.index("ptend_q0002_12")
    want[:, first : first + 18] = -inputs[[f"state_q0002_{k}" for k in range(12, 30)]].to_numpy() / 1200.0
    got = out.loc[inputs.index, ATMOS.targets].to_numpy(float)
    varies = (y.min() < y.max()).to_numpy() | (want == 0).all(axis=0)
    size = np.maximum(np.abs(want), scale(y))[:, varies]
    assert np.array_equal(np.isnan(got), np.isnan(want))
    assert np.nanmax(np.abs(got - want)[:, varies] / size) < 1e-6


def test_publish_applies_weights_then_rule(spark, small, tmp_path):
    out = publish.publish_predictions_job(
        spark, small, "mlp_b", out_path=str(tmp_path / "p.parquet"), params_table="model_params"
    )
    assert out.columns == ["sample_id", *ATMOS.targets]
    raw = {r["sample_id"]: r for r in spark.read.parquet(f"{small}/test_inputs.parquet").collect()}
    got = {r["sample_id"]: r for r in out.collect()}
    assert got.keys() == raw.keys()
    for sid, r in got.items():
        for k in range(12, 30):
            s = raw[sid][f"state_q0002_{k}"]
            want = None if s is None or math.isnan(s) else -s / 1200.0
            assert (r[f"ptend_q0002_{k}"] is None and want is None) or r[f"ptend_q0002_{k}"] == pytest.approx(want)


def test_apply_weights_by_id(spark):
    names = ATMOS.targets
    schema = "sample_id string, " + ", ".join(f"`{n}` double" for n in names)
    w = spark.createDataFrame([("a", *([2.0] * len(names))), ("a", *([2.0] * len(names)))], schema)
    preds = spark.createDataFrame([("a", [1.0] * len(names)), ("b", [1.0] * len(names))], "sample_id string, y array<double>")
    got = {r["sample_id"]: r["y"] for r in pb.apply_weights(preds, w).collect()}
    assert got["a"] == [2.0] * len(names) and got["b"] == [None] * len(names)
    kept = {r["sample_id"]: r["y"] for r in pb.apply_weights(preds, w, on_missing="unweighted").collect()}
    assert kept["a"] == [2.0] * len(names) and kept["b"] == [1.0] * len(names)
    with pytest.raises(Exception, match="no weight row for b"):
        pb.apply_weights(preds, w, on_missing="error").collect()
    bad = w.unionByName(spark.createDataFrame([("a", *([3.0] * len(names)))], schema))
    with pytest.raises(Exception, match="weight rows differ for a"):
        pb.apply_weights(preds, bad).collect()


def test_one_row_of_weights_serves_all_samples(spark):
    n = ATMOS.n_targets
    schema = "sample_id string, " + ", ".join(f"`{t}` double" for t in ATMOS.targets)
    row = ("any", 0.0, None, *[2.0] * (n - 2))
    preds = spark.createDataFrame([("a", [math.nan] + [1.0] * (n - 1)), ("b", [1.0, 1.0, None] + [3.0] * (n - 3))], "sample_id string, y array<double>")
    weights = spark.createDataFrame([row, row], schema)
    got = {r["sample_id"]: r["y"] for r in pb.apply_weights(preds, weights, for_all=True).collect()}
    assert math.isnan(got["a"][0]) and got["a"][1:] == [None] + [2.0] * (n - 2)
    assert got["b"] == [0.0, None, None] + [6.0] * (n - 3)
    with pytest.raises(Exception, match="weight rows differ"):
        pb.apply_weights(preds, weights.unionByName(spark.createDataFrame([("x", *[1.0] * n)], schema)), for_all=True).collect()


def test_large_arrow_files_are_read_in_parts(tmp_path, monkeypatch):
    import pyarrow as pa

    from wideframe.sources import arrow_ipc

    table = pa.table({"x": list(range(1000))})
    with pa.ipc.new_file(str(tmp_path / "t.arrow"), table.schema) as out:
        out.write_table(table, max_chunksize=90)
    monkeypatch.setattr(arrow_ipc, "PART_BYTES", 2000)
    reader = arrow_ipc.ArrowIpcSource({"path": str(tmp_path)}).reader(arrow_ipc.from_arrow_schema(table.schema))
    parts = [[x for b in reader.read(p) for x in b["x"].to_pylist()] for p in reader.partitions()]
    assert len(parts) > 1 and max(map(len, parts)) < 500
    assert sorted(sum(parts, [])) == list(range(1000))
