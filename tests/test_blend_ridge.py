"""Ridge search and blended models against NumPy on small made-up samples."""

from __future__ import annotations

import numpy as np
import pytest

from wideframe.layout import Block, Layout
from wideframe.operators import least_squares as ls
from wideframe.operators.blend import blend_models
from wideframe.plans import fitting

TINY = Layout((Block("f", False),), (Block("a", False), Block("b", False), Block("c", False)), levels=1)


def test_ridge_search_equals_separate_fits(spark):
    rng = np.random.default_rng(3)
    x, fold = rng.normal(size=(60, 5)), rng.integers(0, 3, 60)
    y = x[:, :2] @ rng.normal(size=(2, 3)) + rng.normal(size=(60, 3)) + 4
    rows = [(a.tolist(), b.tolist(), int(f)) for a, b, f in zip(x, y, fold, strict=True)]
    rows += [([float("nan")] * 5, [0.0] * 3, 0), (None, [0.0] * 3, 1)]
    xy = spark.createDataFrame(rows, "x array<double>, y array<double>, fold int").repartition(3)
    found = ls.ridge_search(ls.fold_products(xy, 5, 3, n_folds=4), [0.5, 50.0])
    for penalty, n, error in found:
        total = 0.0
        for f in range(3):
            a, b = x[fold != f], y[fold != f]
            centred = a - a.mean(axis=0)
            w = np.linalg.solve(centred.T @ centred + penalty * np.eye(5), centred.T @ (b - b.mean(axis=0)))
            total += (((x[fold == f] - a.mean(axis=0)) @ w + b.mean(axis=0) - y[fold == f]) ** 2).sum()
        assert n == 60 and error == pytest.approx(total, rel=1e-9)


def test_folds_without_other_samples_are_left_out(spark):
    xy = spark.createDataFrame([([1.0], [1.0], 1)] * 3, "x array<double>, y array<double>, fold int")
    assert ls.ridge_search(ls.fold_products(xy, 1, 1, n_folds=2), [1.0]) == [(1.0, 0, 0.0)]
    assert ls.ridge_search(ls.fold_products(xy.limit(0), 1, 1, n_folds=2), [1.0]) == [(1.0, 0, 0.0)]


def test_best_penalty_is_refitted_and_stored(spark, data_root, tmp_path):
    rows = fitting.tune_ridge_emulator_job(spark, f"{data_root}/sf0.1", out_path=f"{tmp_path}/w").collect()
    assert [r["lambda"] for r in rows if r["is_best"]] == [min(rows, key=lambda r: r["loss"])["lambda"]]
    stored = {r["name"]: r["shape"] for r in spark.read.parquet(f"{tmp_path}/w").collect()}
    assert stored == {"layers.0.weight": [368, 556], "layers.0.bias": [368]}


def test_blend_equals_least_squares(spark):
    rng = np.random.default_rng(4)
    n = 50
    y = rng.normal(size=(n, 3)) * [1e5, 1e-9, 1.0]
    first = y + rng.normal(size=(n, 3)) * [1.0, 1e-9, 0.0]
    preds = {"m1": first, "m2": first.copy(), "m3": y + rng.normal(size=(n, 3)) * [1.0, 1e-9, 1.0]}
    preds["m3"][0, 1] = np.nan
    ids = [f"s{i}" for i in range(n)]
    rows = [(m, i, v.tolist()) for m, p in preds.items() for i, v in zip(ids, p, strict=True)]
    rows = [("m2", "s1", None) if r[:2] == ("m2", "s1") else r for r in rows]
    table = spark.createDataFrame(rows, "model_id string, sample_id string, y_hat array<double>")
    truth = [(i, 0.0, *map(float, v)) for i, v in zip(ids, y, strict=True)] * 2
    samples = spark.createDataFrame(truth, "sample_id string, f double, a double, b double, c double")
    got = blend_models(table, samples, TINY).collect()
    for j, r in enumerate(got):
        use = [i for i in range(n) if i != 1 and not (i == 0 and j == 1)]
        p = np.stack([preds[m][use, j] for m in sorted(preds)], axis=1)
        single = ((y[use, j : j + 1] - p) ** 2).mean(axis=0)
        scale = np.abs(p).max()
        w = np.linalg.lstsq(p[:, [0, 2]] / scale, y[use, j] / scale, rcond=None)[0]
        best = ((y[use, j] - p[:, [0, 2]] @ w) ** 2).mean()
        assert (r["n"], r["best_model"]) == (len(use), sorted(preds)[int(np.argmin(single))])
        assert r["best_mse"] == pytest.approx(single.min(), rel=1e-9, abs=0)
        assert r["blend_mse"] <= r["best_mse"] and abs(r["blend_mse"] - best) <= 1e-9 * single.min() + 1e-30
        assert ((y[use, j] - p @ r["weights"]) ** 2).mean() == pytest.approx(r["blend_mse"], rel=1e-6, abs=1e-25)
    none = blend_models(table.limit(0), samples, TINY).collect()
    assert [tuple(r)[2:] for r in none] == [(0, None, None, None, None)] * 3
