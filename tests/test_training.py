"""Gradient training: exact gradients, agreement with a local loop, and the job's log and weights."""

from __future__ import annotations

import numpy as np
import pytest

from wideframe.layout import ATMOS
from wideframe.operators import gradient as gd
from wideframe.operators.networks import forward, forward_mlp, load_params


@pytest.mark.parametrize("layer_norm", [True, False])
def test_gradients_match_finite_differences(layer_norm):
    rng = np.random.default_rng(0)
    p = gd.init_params(5, 3, (4, 6), 1, layer_norm)
    for k in p:
        p[k] = p[k] + rng.normal(scale=0.1, size=p[k].shape)
    x, y = rng.normal(size=(7, 5)), rng.normal(size=(7, 3))
    loss, z, g = gd.forward_backward(p, x, y)
    assert np.allclose(z, forward_mlp(p, x), atol=1e-12)
    assert loss == pytest.approx(np.mean((z - y) ** 2))
    for k in p:
        it = np.nditer(p[k], flags=["multi_index"])
        for _ in it:
            i = it.multi_index
            old = p[k][i]
            p[k][i] = old + 1e-6
            up = gd.forward_backward(p, x, y, False)[0]
            p[k][i] = old - 1e-6
            down = gd.forward_backward(p, x, y, False)[0]
            p[k][i] = old
            assert (up - down) / 2e-6 == pytest.approx(g[k][i], abs=1e-7)


def test_layer_layout_is_the_stored_perceptron():
    p = gd.init_params(556, 368, (1024, 512), 7)
    assert {k: v.shape for k, v in p.items()} == {
        "layers.0.weight": (1024, 556), "layers.0.bias": (1024,),
        "layers.1.weight": (1024,), "layers.1.bias": (1024,),
        "layers.3.weight": (512, 1024), "layers.3.bias": (512,),
        "layers.4.weight": (512,), "layers.4.bias": (512,),
        "layers.6.weight": (368, 512), "layers.6.bias": (368,),
    }
    assert sum(v.size for v in p.values()) == 1_287_024


def _local_adam(p, batches, lr):
    """Adam over the batches in order, from fresh moments: one task's epoch."""
    p = {k: v.copy() for k, v in p.items()}
    m = {k: np.zeros_like(v) for k, v in p.items()}
    s = {k: np.zeros_like(v) for k, v in p.items()}
    for t, (x, y) in enumerate(batches, start=1):
        _, _, g = gd.forward_backward(p, x, y)
        for k in p:
            m[k] = 0.9 * m[k] + 0.1 * g[k]
            s[k] = 0.999 * s[k] + 0.001 * g[k] ** 2
            p[k] = p[k] - lr * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(s[k] / (1 - 0.999 ** t)) + 1e-8)
    return p


def test_one_task_training_equals_a_local_loop(spark):
    rng = np.random.default_rng(3)
    n, n_in, n_out, size = 40, 3, 2, 8
    x = rng.normal(size=(n, n_in))
    y = np.tanh(x @ rng.normal(size=(n_in, n_out)))
    rows = [(i // size, x[i].tolist(), y[i].tolist()) for i in range(n)]
    df = spark.createDataFrame(rows, "batch_id bigint, x array<double>, y array<double>")
    params, logs = gd.train(lambda e: df, None, n_in, n_out, epochs=2, hidden=(4,), lr=0.01, seed=1, partitions=1)
    want = gd.init_params(n_in, n_out, (4,), 1)
    batches = [(x[b: b + size], y[b: b + size]) for b in range(0, n, size)]
    for _ in range(2):
        want = _local_adam(want, batches, 0.01)
    for k in want:
        assert np.allclose(params[k], want[k], atol=1e-10)
    log = sorted(tuple(r) for r in logs[0].collect())
    assert [r[2] for r in log] == [0, 1, 2, 3, 4] and all(r[3] == size for r in log)


def test_training_job_logs_every_sample_and_stores_a_scorable_mlp(spark, medium, tmp_path):
    from wideframe.plans import fitting

    out = str(tmp_path / "train")
    log = fitting.train_network_gradient_job(spark, medium, epochs=3, hidden=(32, 16), batch_size=16, out_dir=out)
    rows = log.collect()
    split = spark.read.parquet(f"{out}/split")
    n_train = split.where("split = 'train'").count()
    n_val = split.where("split = 'val'").count()
    for e in range(3):
        assert sum(r["n"] for r in rows if r["stage"] == "train" and r["epoch"] == e) == n_train
    assert sum(r["n"] for r in rows if r["stage"] == "val") == n_val
    assert all(np.isfinite(r["loss"]) for r in rows)
    arch, p = load_params(spark.read.parquet(f"{out}/weights"), "fit_mlp")
    assert arch == "mlp" and p["layers.0.weight"].shape == (32, ATMOS.n_features)
    assert p["layers.1.weight"].shape == (32,) and p["layers.6.weight"].shape == (ATMOS.n_targets, 16)
    z = forward(arch, p, np.zeros((2, ATMOS.n_features)))
    assert z.shape == (2, ATMOS.n_targets) and np.isfinite(z).all()
