"""Evaluation of stored predictions: DuckDB statements, NumPy brute force, laws."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import duck, plan, rows_close, spark_rows

from wideframe.layout import ATMOS
from wideframe.operators import metrics as mt
from wideframe.plans import evaluation as ev


@pytest.mark.parametrize(
    "job,sql",
    [
        (ev.attach_predictions_job, ev.ATTACH_PREDICTIONS_SQL),
        (ev.r2_by_target_job, ev.R2_BY_TARGET_SQL),
        (ev.r2_score_job, ev.R2_SCORE_SQL),
        (ev.mse_loss_job, ev.MSE_LOSS_SQL),
        (ev.weak_targets_job, ev.WEAK_TARGETS_SQL),
        (ev.r2_by_grid_col_job, ev.R2_BY_GRID_COL_SQL),
        (ev.best_model_per_target_job, ev.BEST_MODEL_PER_TARGET_SQL),
        (ev.r2_level_profile_job, ev.R2_LEVEL_PROFILE_SQL),
        (ev.soft_cross_entropy_job, ev.SOFT_CROSS_ENTROPY_SQL),
        (ev.batch_metrics_job, ev.BATCH_METRICS_SQL),
    ],
)
def test_evaluation_matches_statement_on_odd_rows(spark, odd, job, sql):
    assert rows_close(spark_rows(job(spark, odd)), duck(odd, sql))


def _frame(spark, y, y_hat, grid=None):
    rows = [
        ("m", f"s{i}", int(grid[i]) if grid is not None else 0,
         None if y_hat[i] is None else [None if np.isnan(v) else float(v) for v in y_hat[i]],
         [float(v) for v in y[i]])
        for i in range(len(y))
    ]
    return spark.createDataFrame(rows, "model_id string, sample_id string, grid_col int, y_hat array<double>, y array<double>")


def test_r2_rules_on_small_made_up_rows(spark):
    lay = ATMOS
    rng = np.random.default_rng(1)
    n, t = 40, lay.n_targets
    y = rng.normal(size=(n, t))
    y[:, 0] = 3.0  # constant target predicted wrongly: weak, score 0
    y[:, 1] = 5.0  # constant target predicted exactly: undefined, dropped
    yh = y + rng.normal(scale=0.3, size=(n, t))
    yh[:, 1] = 5.0
    yh[:, 2] = -y[:, 2] * 3  # worse than the mean
    yh = list(yh)
    yh[7] = None  # a NULL prediction row is skipped
    df = _frame(spark, y, yh)
    r = {row["pos"]: row for row in mt.r2_by_target(df).collect()}
    keep = [i for i in range(n) if i != 7]
    ys, hs = y[keep], np.stack([yh[i] for i in keep])
    for j in (0, 1, 2, 3, 200):
        ss_tot = ((ys[:, j] - ys[:, j].mean()) ** 2).sum()
        ss_res = ((ys[:, j] - hs[:, j]) ** 2).sum()
        assert r[j]["n"] == len(keep)
        assert r[j]["ss_res"] == pytest.approx(ss_res)
        assert r[j]["ss_tot"] == pytest.approx(ss_tot, abs=1e-12)
        assert r[j]["is_weak"] == (ss_res > ss_tot)
    assert r[0]["r2"] is None and r[0]["is_weak"] and r[1]["r2"] is None and not r[1]["is_weak"]
    score = mt.r2_score(df).first()
    assert score["n_targets"] == t - 1
    clipped = [max(0.0, r[j]["r2"]) if r[j]["r2"] is not None else 0.0 for j in range(t) if j != 1]
    assert score["r2"] == pytest.approx(np.mean(clipped))


def test_weak_targets_law(spark, odd):
    weak = {(r["model_id"], r["pos"]) for r in ev.weak_targets_job(spark, odd).collect()}
    r2 = ev.r2_by_target_job(spark, odd).collect()
    expect = {
        (r["model_id"], r["pos"]) for r in r2
        if (r["r2"] is not None and r["r2"] < 0) or (r["ss_tot"] == 0 and r["ss_res"] > 0)
    }
    assert weak == expect


def test_sampled_mask_agrees_where_clear(spark, odd):
    full = {(r["model_id"], r["pos"]): r for r in ev.r2_by_target_job(spark, odd).collect()}
    est = ev.weak_targets_sampled_job(spark, odd, n=16348, seed=7).collect()
    assert len(est) == len(full)
    for r in est:
        f = full[(r["model_id"], r["pos"])]
        ratio = f["ss_res"] / f["ss_tot"] if f["ss_tot"] > 0 else None
        if ratio is not None and not 0.9 <= ratio <= 1.1:
            assert r["is_weak"] == f["is_weak"]


def test_mean_fallback_replaces_only_weak(spark, medium):
    # The odd tables have no sample without a missing target, so the weak mask needs sf0.01.
    out = {(r["model_id"], r["sample_id"]): r["y_hat"] for r in ev.mean_fallback_job(spark, medium).collect()}
    src = {(r["model_id"], r["sample_id"]): r["y_hat"] for r in ev.predictions(spark, medium).collect()}
    assert out.keys() == src.keys()
    changed = 0
    for k, v in src.items():
        if v is None:
            assert out[k] is None
            continue
        changed += sum(1 for a, b in zip(v, out[k]) if not (a == b or (a != a and b != b)))
    assert changed > 0


def test_batch_loss_can_be_chosen(spark, medium):
    def losses(loss) -> dict:
        rows = ev.batch_metrics_job(spark, medium, batch_size=10, loss=loss).collect()
        return {(r["model_id"], r["batch_id"]): (r["loss"], r["r2"]) for r in rows}

    squared, own = losses("squared"), losses(lambda y, yh: 2 * (y - yh) * (y - yh))
    assert len(squared) > 2
    for k, (value, r2) in squared.items():
        assert own[k] == (pytest.approx(2 * value), pytest.approx(r2))
    sql = ev.BATCH_METRICS_SQL.replace("1024", "10")
    error = "sum((z.y - z.yh) * (z.y - z.yh)) AS ss_res"
    other = {
        "absolute": "abs(z.y - z.yh)",
        "huber": "CASE WHEN abs(z.y - z.yh) <= 1 THEN (z.y - z.yh) ** 2 / 2 ELSE abs(z.y - z.yh) - 0.5 END",
    }
    for name, value in other.items():
        stated = sql.replace(error, f"{error}, sum({value}) AS l").replace("sum(ss_res) / (max", "sum(l) / (max")
        want = {(r[0], r[1]): r[3] for r in duck(medium, stated)}
        got = losses(name)
        assert got.keys() == want.keys()
        assert all(got[k][0] == pytest.approx(want[k]) for k in want)


def test_batch_metrics_over_many_small_batches(spark, data_root):
    import os

    d = os.path.join(data_root, "sf0.1")
    got = ev.batch_metrics_job(spark, d, batch_size=7)
    sql = ev.BATCH_METRICS_SQL.replace("1024", "7")
    assert "7" in sql and "1024" not in sql
    want = duck(d, sql)
    assert len(want) > 20
    assert rows_close(spark_rows(got), want)


@pytest.mark.parametrize(
    "job",
    [
        ev.attach_predictions_job,
        ev.r2_by_grid_col_job,
        ev.best_model_per_target_job,
        ev.r2_by_target_job,
        ev.r2_level_profile_job,
        ev.r2_score_job,
        ev.weak_targets_job,
        ev.soft_cross_entropy_job,
        ev.mse_loss_job,
        ev.mean_fallback_job,
        ev.weak_targets_sampled_job,
    ],
)
def test_packed_samples_are_not_broadcast(spark, small, job, monkeypatch):
    plans = []
    cut = mt.cut_lineage
    monkeypatch.setattr(mt, "cut_lineage", lambda df: plans.append(plan(df)) or cut(df))
    plans.append(plan(job(spark, small)))
    joins = "".join(plans)
    assert "SortMergeJoin [sample_id" in joins and "BroadcastHashJoin [sample_id" not in joins
