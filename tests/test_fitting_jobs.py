"""Scoring and fitting jobs end to end against NumPy on the same tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from wideframe.layout import ATMOS
from wideframe.operators import least_squares
from wideframe.operators import networks as nn
from wideframe.plans import fitting, scoring


def _standardize_like_the_jobs(data_dir: str):
    """Mean and sample std of every feature over distinct samples; std 0 or NaN becomes 1.

    A constant column has std exactly 0 (pandas may leave rounding dust there).
    """
    s = pd.read_parquet(os.path.join(data_dir, "atmos_samples.parquet")).drop_duplicates(ATMOS.id_col)
    f = s[ATMOS.features].astype(float)
    mean = f.mean().to_numpy()
    std = f.std(ddof=1).to_numpy()
    constant = (f.max() == f.min()).to_numpy()
    std = np.where(np.isnan(std) | (std == 0) | constant, 1.0, std)
    return mean, std


@pytest.mark.parametrize(
    "job, model_id",
    [
        (scoring.score_linear_job, "linear_a"),
        (scoring.score_mlp_job, "mlp_b"),
        (scoring.score_kan_job, "kan_c"),
        (scoring.score_cnn_job, "cnn_d"),
        (scoring.score_transformer_job, "transformer_e"),
    ],
)
def test_scoring_jobs_equal_numpy_forward(spark, data_root, job, model_id):
    d = os.path.join(data_root, "sf0.01")
    mean, std = _standardize_like_the_jobs(d)
    t = pd.read_parquet(os.path.join(d, "test_inputs.parquet"))
    x = (t[ATMOS.features].astype(float).to_numpy() - mean) / std
    arch, params = nn.load_params(spark.read.parquet(os.path.join(d, "model_params.parquet")), model_id)
    want = dict(zip(t[ATMOS.id_col], nn.forward(arch, params, np.nan_to_num(x))))
    ok = dict(zip(t[ATMOS.id_col], ~np.isnan(x).any(axis=1)))
    got = {r["sample_id"]: r["z"] for r in job(spark, d).collect()}
    assert set(got) == set(want)
    for sid, z in got.items():
        if not ok[sid]:
            assert z is None
        else:
            assert np.allclose(z, want[sid], rtol=1e-7, atol=1e-9)


def _r2(y, z):
    ss_tot = ((y - y.mean(axis=0)) ** 2).sum(axis=0)
    ss_res = ((y - z) ** 2).sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(ss_tot > 0, 1.0 - ss_res / ss_tot, np.nan)


def test_linear_emulator_equals_numpy_on_its_split(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.1")
    out = str(tmp_path / "emulator")
    got = {r["pos"]: r for r in fitting.train_linear_emulator_job(spark, d, out_dir=out).collect()}
    split = {r["sample_id"]: r["split"] for r in spark.read.parquet(f"{out}/split").collect()}
    xy = fitting.complete_standardized(spark, d).toPandas()
    tr = xy[xy.sample_id.map(split) == "train"]
    va = xy[xy.sample_id.map(split) == "val"]
    xt, yt = np.stack(tr.x.values), np.stack(tr.y.values)
    xv, yv = np.stack(va.x.values), np.stack(va.y.values)
    coef = np.linalg.lstsq(np.hstack([np.ones((len(xt), 1)), xt]), yt, rcond=None)[0]
    want = _r2(yv, np.hstack([np.ones((len(xv), 1)), xv]) @ coef)
    assert len(got) == ATMOS.n_targets
    assert {r["n_train"] for r in got.values()} == {len(xt)} and {r["n_val"] for r in got.values()} == {len(xv)}
    for j in range(ATMOS.n_targets):
        if np.isnan(want[j]):
            assert got[j]["r2"] is None
        else:
            assert got[j]["r2"] == pytest.approx(want[j], rel=1e-6, abs=1e-6)


def test_rbf_regressor_fits_at_least_as_well_as_linear(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r["pos"]: r["train_r2"] for r in fitting.fit_rbf_regressor_job(spark, d).collect()}
    xy = fitting.complete_standardized(spark, d).toPandas()
    x, y = np.stack(xy.x.values), np.stack(xy.y.values)
    ones = np.ones((len(x), 1))
    linear = _r2(y, np.hstack([ones, x]) @ np.linalg.lstsq(np.hstack([ones, x]), y, rcond=None)[0])
    z = np.hstack([ones, nn.rbf(x)])
    expanded = _r2(y, z @ np.linalg.lstsq(z, y, rcond=None)[0])
    assert len(got) == ATMOS.n_targets
    for j in range(ATMOS.n_targets):
        if np.isnan(linear[j]):
            assert got[j] is None
            continue
        assert got[j] >= linear[j] - 0.01
        assert got[j] == pytest.approx(expanded[j], abs=1e-6)


def test_rbf_partials_do_not_grow_with_the_input(spark, small, monkeypatch):
    class Partials(Exception):
        pass

    def stop(parts, max_tasks=None):
        raise Partials(parts.rdd.getNumPartitions())

    monkeypatch.setattr(least_squares.vs, "sum_partials", stop)
    settings = {"spark.sql.shuffle.partitions": "9", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        with pytest.raises(Partials) as built:
            fitting.fit_rbf_regressor_job(spark, small)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert built.value.args[0] <= spark.sparkContext.defaultParallelism
