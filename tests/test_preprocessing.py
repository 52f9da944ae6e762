"""Packing, scaling, reshaping, weight checks and the fits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from helpers import duck, rows_close, spark_rows

from wideframe.layout import ATMOS
from wideframe.operators import least_squares as ls
from wideframe.operators import reshape, weights
from wideframe.plans import fitting
from wideframe.plans import preprocessing as pp


@pytest.mark.parametrize(
    "job,sql",
    [
        (pp.pack_vectors_job, pp.PACK_VECTORS_SQL),
        (pp.minmax_scale_job, pp.MINMAX_SCALE_SQL),
        (pp.standardize_job, pp.STANDARDIZE_SQL),
        (pp.minmax_then_standardize_job, pp.MINMAX_THEN_STANDARDIZE_SQL),
        (pp.levels_view_job, pp.LEVELS_VIEW_SQL),
        (pp.moisture_rule_override_job, pp.MOISTURE_RULE_OVERRIDE_SQL),
        (pp.validate_weights_job, pp.VALIDATE_WEIGHTS_SQL),
        (pp.merge_block_moments_job, pp.MERGE_BLOCK_MOMENTS_SQL),
    ],
)
def test_preprocessing_matches_statement_on_odd_rows(spark, odd, job, sql):
    assert rows_close(spark_rows(job(spark, odd)), duck(odd, sql))


def test_standardize_law(spark, medium):
    rows = pp.standardize_job(spark, medium).collect()
    x = np.array([[np.nan if v is None else v for v in r["x"]] for r in rows])
    for i in range(0, ATMOS.n_features, 23):
        col = x[:, i][~np.isnan(x[:, i])]
        if col.size > 1 and col.std() > 0:
            assert abs(col.mean()) < 1e-9 and col.std(ddof=1) == pytest.approx(1.0, rel=1e-9)


def test_minmax_range(spark, medium):
    for r in pp.minmax_scale_job(spark, medium).collect():
        assert all(v is None or -1e-12 <= v <= 1 + 1e-12 for v in r["x"] + r["y"])


def test_rbf_values(spark):
    df = spark.createDataFrame([([-2.0, 0.0, None],)], "x array<double>")
    phi = df.select(reshape.rbf_expand_col(df["x"]).alias("phi")).first()["phi"]
    assert len(phi) == 24
    assert phi[:8] == pytest.approx([math.exp(-k * k) for k in range(8)])
    assert phi[16:] == [None] * 8
    assert all(0 < v <= 1 for v in phi[:16])


def test_weight_issues_on_made_up_rows(spark):
    names = ATMOS.targets
    ones = [1.0] * len(names)
    with_null = list(ones)
    with_null[5] = None
    rows = [("a", *ones), ("a", *ones), ("b", *ones), ("b", *with_null), ("c", *with_null), ("z", *ones)]
    schema = "sample_id string, " + ", ".join(f"`{n}` double" for n in names)
    w = spark.createDataFrame(rows, schema)
    t = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "sample_id string")
    got = sorted(tuple(r) for r in weights.validate_weights(w, t).collect())
    assert got == sorted([
        ("a", "repeated", None), ("b", "conflict", None), ("b", "null_weight", names[5]),
        ("c", "null_weight", names[5]), ("d", "missing", None), ("z", "orphan", None),
    ])


def test_levels_round_trip(spark, medium):
    from pyspark.sql import functions as F

    packed = pp.pack_vectors_job(spark, medium).select("sample_id", "y")
    n_prof = len(ATMOS.profiles("target"))
    L = ATMOS.levels
    fields = [f"'c{p}', y[{p * L} + l]" for p in range(n_prof)]
    fields += [f"'c{n_prof + k}', y[{n_prof * L + k}]" for k in range(len(ATMOS.scalars("target")))]
    gen = f"inline(transform(sequence(0, {L - 1}), l -> named_struct('level', l, {', '.join(fields)})))"
    rows = packed.select("sample_id", F.expr(gen))
    back = {r["sample_id"]: r["y"] for r in reshape.levels_to_targets(rows).collect()}
    for r in packed.collect():
        a = [None if v is None or v != v else v for v in r["y"]]
        b = [None if v is None or v != v else v for v in back[r["sample_id"]]]
        assert all((p is None and q is None) or abs(p - q) <= 1e-9 * max(1, abs(p)) for p, q in zip(a, b))
    by_level = {r["sample_id"]: r["y"] for r in reshape.levels_to_targets(rows, order="level").collect()}
    sid = next(iter(back))
    assert by_level[sid][6 * 3 + 2] == back[sid][60 * 2 + 3]


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(2)
    n, p, t = 300, 5, 3
    x = rng.normal(size=(n, p))
    y = x @ rng.normal(size=(p, t)) + 0.5 + rng.normal(scale=0.1, size=(n, t))
    df = spark.createDataFrame([(x[i].tolist(), y[i].tolist()) for i in range(n)], "x array<double>, y array<double>")
    a, b, rows = ls.cross_products(df.repartition(3), p, t)
    w, c = ls.solve(a, b)
    z = np.hstack([np.ones((n, 1)), x])
    coef = np.linalg.lstsq(z, y, rcond=None)[0]
    assert rows == n
    assert np.allclose(w, coef[1:].T, atol=1e-8) and np.allclose(c, coef[0], atol=1e-8)


def test_fit_regressor_beats_stored_linear_in_sample(spark, data_root):
    from wideframe.operators.networks import forward, load_params

    d = f"{data_root}/sf0.1"
    model = fitting.fit_regressor_job(spark, d)
    assert {r["name"]: list(r["shape"]) for r in model.collect()} == {
        "layers.0.weight": [ATMOS.n_targets, ATMOS.n_features], "layers.0.bias": [ATMOS.n_targets]
    }
    xy = fitting.complete_standardized(spark, d).toPandas()
    x, y = np.stack(xy.x.values), np.stack(xy.y.values)

    def mean_r2(z):
        ss_tot = ((y - y.mean(0)) ** 2).sum(0)
        ok = ss_tot > 1e-12
        return np.mean(1 - ((y - z) ** 2).sum(0)[ok] / ss_tot[ok])

    fit = load_params(model, "fit_linear")
    stored = load_params(spark.read.parquet(f"{d}/model_params.parquet"), "linear_a")
    assert mean_r2(forward(*fit, x)) >= mean_r2(forward(*stored, x)) - 1e-9


@pytest.mark.parametrize("rows, cols, ridge", [(200, 10, 0.0), (20, 50, 0.0), (200, 10, 0.5), (20, 50, 0.5)])
def test_solve_gives_least_squares_predictions(rows, cols, ridge):
    rng = np.random.default_rng(rows + cols)
    x = rng.normal(size=(rows, cols))
    x[:, 3] = 0.0
    x[:, 5] = 2.5
    y = rng.normal(size=(rows, 4))
    z = np.hstack([np.ones((rows, 1)), x])
    w, c = ls.solve(z.T @ z, z.T @ y, ridge)
    reg = np.eye(cols + 1) * ridge
    reg[0, 0] = 0.0
    ref = np.linalg.lstsq(z.T @ z + reg, z.T @ y, rcond=None)[0]
    assert np.allclose(x @ w.T + c, z @ ref, atol=1e-8)
