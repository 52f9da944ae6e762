"""Network scoring: batched NumPy forward passes against per-row loops."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from wideframe.layout import ATMOS
from wideframe.operators import networks as nn
from wideframe.plans import scoring


def _ln(v, w, b):
    m = sum(v) / len(v)
    var = sum((a - m) ** 2 for a in v) / len(v)
    return [(a - m) / math.sqrt(var + 1e-5) * w[i] + b[i] for i, a in enumerate(v)]


def _lin(v, w, b=None):
    return [sum(w[o][i] * v[i] for i in range(len(v))) + (b[o] if b is not None else 0.0) for o in range(len(w))]


@pytest.fixture(scope="module")
def stored(spark, small):
    return {m: nn.load_params(spark.read.parquet(f"{small}/model_params.parquet"), m)
            for m in ("linear_a", "mlp_b", "kan_c", "cnn_d", "transformer_e")}


@pytest.fixture(scope="module")
def x():
    return np.random.default_rng(5).normal(size=(3, ATMOS.n_features))


def test_mlp_matches_row_loop(stored, x):
    arch, p = stored["mlp_b"]
    got = nn.forward(arch, p, x)
    for r in range(len(x)):
        h = _lin(list(x[r]), p["layers.0.weight"].tolist(), p["layers.0.bias"].tolist())
        h = [max(0.0, a) for a in _ln(h, p["layers.1.weight"], p["layers.1.bias"])]
        z = _lin(h, p["layers.3.weight"].tolist(), p["layers.3.bias"].tolist())
        assert np.allclose(got[r], z, rtol=1e-9, atol=1e-9)
    arch, p = stored["linear_a"]
    assert np.allclose(nn.forward(arch, p, x), x @ p["layers.0.weight"].T + p["layers.0.bias"])


def test_kan_matches_row_loop(stored, x):
    arch, p = stored["kan_c"]
    got = nn.forward(arch, p, x[:1])
    v = list(x[0])
    for k in (0, 1):
        pre = f"layers.{k}."
        u = _ln(v, p[pre + "layernorm.weight"], p[pre + "layernorm.bias"])
        phi = [math.exp(-(((ui - (-2 + 4 * g / 7)) / (4 / 7)) ** 2)) for ui in u for g in range(8)]
        spline = _lin(phi, p[pre + "spline_linear.weight"].tolist())
        base = _lin([t / (1 + math.exp(-t)) for t in v], p[pre + "base_linear.weight"].tolist(),
                    p[pre + "base_linear.bias"].tolist())
        v = [a + b for a, b in zip(spline, base)]
    assert np.allclose(got[0], v, rtol=1e-8, atol=1e-10)


def test_kan_with_its_own_grid_and_no_base_layer(x):
    rng = np.random.default_rng(3)
    p = {"layers.0.layernorm.weight": rng.normal(size=5), "layers.0.layernorm.bias": rng.normal(size=5),
         "layers.0.spline_linear.weight": rng.normal(size=(2, 15)), "layers.0.rbf.grid": np.array([-3.0, 0.0, 3.0])}
    u = _ln(list(x[0, :5]), p["layers.0.layernorm.weight"], p["layers.0.layernorm.bias"])
    phi = [math.exp(-(((ui - c) / 3) ** 2)) for ui in u for c in (-3, 0, 3)]
    assert np.allclose(nn.forward("fastkan", p, x[:1, :5])[0], _lin(phi, p["layers.0.spline_linear.weight"]))


def test_unused_parameters_are_an_error(stored, x):
    arch, p = stored["mlp_b"]
    with pytest.raises(ValueError, match="decoder.extra"):
        nn.forward(arch, p | {"decoder.extra": np.zeros(1)}, x)


@pytest.mark.parametrize("depth", [2, 3])
def test_cnn_matches_row_loop(stored, x, depth):
    arch, p = stored["cnn_d"]
    if depth == 3:  # a layer of 16 channels between the stored two
        middle = {"conv.1.weight": p["conv.0.weight"][:, 4:20] * 2, "conv.1.bias": p["conv.0.bias"] - 1}
        last = {"conv.2.weight": p["conv.1.weight"], "conv.2.bias": p["conv.1.bias"]}
        norm = {n.replace("bn.0", "bn.1"): v + 1 for n, v in p.items() if n.startswith("bn.0")}
        p = p | middle | last | norm
    got = nn.forward(arch, p, x[:1])[0]
    L = ATMOS.levels
    row = x[0]
    chans = [[row[ATMOS.offset("feature", b) + l] for l in range(L)] for b in ATMOS.profiles("feature")]
    chans += [[row[ATMOS.offset("feature", s)]] * L for s in ATMOS.scalars("feature")]

    def conv(c, w, b):
        out = []
        for o in range(w.shape[0]):
            out.append([b[o] + sum(w[o, i, t] * c[i][l + t - 1] for i in range(len(c)) for t in range(3)
                                   if 0 <= l + t - 1 < L) for l in range(L)])
        return out

    h = chans
    for k in range(depth - 1):
        h = conv(h, p[f"conv.{k}.weight"], p[f"conv.{k}.bias"])
        h = [[(max(0.0, a) - p[f"bn.{k}.running_mean"][o]) / math.sqrt(p[f"bn.{k}.running_var"][o] + 1e-5)
              * p[f"bn.{k}.weight"][o] + p[f"bn.{k}.bias"][o] for a in ch] for o, ch in enumerate(h)]
    h = conv(h, p[f"conv.{depth - 1}.weight"], p[f"conv.{depth - 1}.bias"])
    want = [h[c][l] for l in range(L) for c in range(6)] + [sum(h[6 + k]) / L for k in range(8)]
    assert np.allclose(got, want, rtol=1e-8, atol=1e-10)


def _one_token_layer(p, pre, v, memory=None):
    """One attention layer for one row, written out by hand."""

    def norm(k, a, b):
        return _ln([s + t for s, t in zip(a, b)], p[f"{pre}norm{k}.weight"], p[f"{pre}norm{k}.bias"])

    def attend(name, u):
        d = len(u)
        value = _lin(u, p[f"{pre}{name}.in_proj_weight"][-d:], p[f"{pre}{name}.in_proj_bias"][-d:])
        return _lin(value, p[f"{pre}{name}.out_proj.weight"], p[f"{pre}{name}.out_proj.bias"])

    v = norm(1, v, attend("self_attn", v))
    if memory is not None:
        v = norm(2, v, attend("multihead_attn", memory))
    inner = [max(0.0, a) for a in _lin(v, p[f"{pre}linear1.weight"], p[f"{pre}linear1.bias"])]
    return norm(2 if memory is None else 3, v, _lin(inner, p[f"{pre}linear2.weight"], p[f"{pre}linear2.bias"]))


@pytest.mark.parametrize("decoder", [False, True])
def test_transformer_matches_row_loop(x, decoder):
    rng = np.random.default_rng(7)
    d, shapes = 4, {"embedding": (4, 6), "fc_out": (3, 4)}
    stacks = ["encoder", "decoder"] if decoder else ["encoder"]
    p = {}
    for s in stacks:
        pre = f"{s}.layers.0."
        shapes |= {f"{pre}linear1": (8, d), f"{pre}linear2": (d, 8)}
        norms = [f"{s}.norm", *[f"{pre}norm{k}" for k in range(1, 3 + (s == "decoder"))]]
        p |= {f"{n}.{part}": rng.normal(size=d) for n in norms for part in ("weight", "bias")}
        for a in ["self_attn", "multihead_attn"][: 1 + (s == "decoder")]:
            shapes[f"{pre}{a}.out_proj"] = (d, d)
            p |= {f"{pre}{a}.in_proj_weight": rng.normal(size=(3 * d, d)), f"{pre}{a}.in_proj_bias": rng.normal(size=3 * d)}
    for n, shape in shapes.items():
        p |= {f"{n}.weight": rng.normal(size=shape), f"{n}.bias": rng.normal(size=shape[0])}
    got = nn.forward("transformer", p, x[:, :6])
    for row, z in zip(x[:, :6], got):
        e = _lin(list(row), p["embedding.weight"], p["embedding.bias"])
        h = _ln(_one_token_layer(p, "encoder.layers.0.", e), p["encoder.norm.weight"], p["encoder.norm.bias"])
        if decoder:
            h = _one_token_layer(p, "decoder.layers.0.", e, memory=h)
            h = _ln(h, p["decoder.norm.weight"], p["decoder.norm.bias"])
        assert np.allclose(z, _lin(h, p["fc_out.weight"], p["fc_out.bias"]))


def test_slices_do_not_change_scores(spark, stored, monkeypatch):
    rows = spark.range(50).selectExpr("CAST(id AS STRING) AS sample_id", "transform(sequence(1, 556), i -> sin(i * id)) AS x")
    whole = nn.score(rows, {"mlp_b": stored["mlp_b"]}).collect()
    monkeypatch.setattr(nn, "SLICE_ROWS", 7)
    batch = pa.RecordBatch.from_pydict({"v": list(range(50))})
    parts = list(nn.sliced(iter([batch])))
    assert [b.num_rows for b in parts] == [7] * 7 + [1] and pa.Table.from_batches(parts)["v"].to_pylist() == list(range(50))
    x = np.array([r for r in rows.toPandas()["x"]])
    want = nn.forward(*stored["mlp_b"], x)
    assert all(np.allclose(r["z"], w) for r, w in zip(whole, want))


def test_scoring_job_nulls_rows_with_missing_features(spark, odd):
    raw = spark.read.parquet(f"{odd}/test_inputs.parquet")
    missing = {
        r["sample_id"] for r in raw.collect()
        if any(r[c] is None or (isinstance(r[c], float) and math.isnan(r[c])) for c in ATMOS.features)
    }
    out = {r["sample_id"]: r["z"] for r in scoring.score_mlp_job(spark, odd).collect()}
    assert set(out) == {r["sample_id"] for r in raw.select("sample_id").collect()}
    for sid, z in out.items():
        assert (z is None) == (sid in missing)
        if z is not None:
            assert len(z) == ATMOS.n_targets


def test_candidates_cover_every_model_and_sample(spark, small):
    out = scoring.score_candidates_job(spark, small)
    n = spark.read.parquet(f"{small}/atmos_samples.parquet").select("sample_id").distinct().count()
    assert out.count() == 4 * n
    best = scoring.best_model_job(spark, small).collect()
    assert len(best) == 1 and best[0]["model_id"] in scoring.CANDIDATES
