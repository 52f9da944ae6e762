"""Scoring stored neural networks over a cluster.

A model is a set of named, row-major tensors (``name, shape, values``) as
stored in a parameter table. Its size is set by the architecture, not by
the data; Spark ships it to the executors with the scoring function. Rows
are scored in Arrow batches with ``mapInArrow``, :data:`SLICE_ROWS` at a
time: a slice of standardized feature arrays becomes one matrix and every
layer is one matrix operation, so the Python cost is per slice, not per
row, and what the layers need does not grow with the batch.

Architectures (names follow the stored parameter names):

* ``mlp`` — ``layers.k`` in index order; a 2-D weight is a linear layer
  ``W v + b``, a 1-D weight a layer norm; a gap in the indices after a
  layer stands for a ReLU.
* ``fastkan`` — per layer: layer norm, Gaussian bumps per value (centres
  ``rbf.grid`` if stored, else eight on [-2, 2]) through ``spline_linear``
  (no bias), plus, if stored, ``base_linear`` of the SiLU of the layer input.
* ``cnn`` — the 556 features arranged as 25 channels x 60 levels; any
  number of convolutions with zero padding, ReLU then batch norm between
  them; 6 profile channels flattened level-major plus 8 channels averaged
  over levels.
* ``transformer`` — linear embedding, post-norm encoder layers and, if
  stored, decoder layers (a one-token sequence, so attention returns the
  projected value), each stack with a final layer norm, linear output.

A row with a missing feature gets a NULL output. Parameters that an
architecture does not use are an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideframe.layout import ATMOS, Layout
from wideframe.operators.reshape import rbf_grid

SLICE_ROWS = 1024
# Parameters that networks store but do not need for scoring.
NOT_SCORED = "num_batches_tracked"
LN_EPS = 1e-5
BN_EPS = 1e-5


def load_models(model_params: DataFrame, model_ids) -> dict[str, tuple[str, dict[str, np.ndarray]]]:
    """``{model_id: (architecture, {name: tensor})}`` of the requested models.

    Repeated parameter rows of a model are copies.
    """
    ids = list(dict.fromkeys(model_ids))
    table = (
        model_params.where(F.col("model_id").isin(ids))
        .select("model_id", "architecture", "name", "shape", F.col("values").cast("array<double>").alias("values"))
        .toArrow()
    )
    out: dict[str, tuple[str, dict[str, np.ndarray]]] = {}
    heads = table.drop_columns(["values"]).to_pylist()
    for r, values in zip(heads, table.column("values")):
        _, tensors = out.setdefault(r["model_id"], (r["architecture"], {}))
        tensors[r["name"]] = values.values.to_numpy(zero_copy_only=False).reshape([int(d) for d in r["shape"]])
    missing = [i for i in ids if i not in out]
    if missing:
        raise KeyError(f"no parameters stored for model {missing[0]!r}")
    return {i: out[i] for i in ids}


def load_params(model_params: DataFrame, model_id: str) -> tuple[str, dict[str, np.ndarray]]:
    """``(architecture, {name: tensor})`` of one stored model."""
    return load_models(model_params, [model_id])[model_id]


PARAMS_SCHEMA = "model_id string, architecture string, name string, shape array<int>, values array<double>"


def params_frame(spark, model_id: str, architecture: str, params: dict[str, np.ndarray]):
    """A model as parameter-table rows (the inverse of :func:`load_params`).

    Built from one Arrow table, so large weight tensors reach Spark as
    columnar buffers rather than Python lists.
    """
    names = list(params)
    table = pa.table(
        {
            "model_id": pa.array([model_id] * len(names), pa.string()),
            "architecture": pa.array([architecture] * len(names), pa.string()),
            "name": pa.array(names, pa.string()),
            "shape": pa.array([[int(d) for d in params[n].shape] for n in names], pa.list_(pa.int32())),
            "values": pa.array(
                [np.asarray(params[n], dtype=np.float64).reshape(-1) for n in names], pa.list_(pa.float64())
            ),
        }
    )
    return spark.createDataFrame(table)


def layer_norm(v: np.ndarray, w: np.ndarray | None = None, b: np.ndarray | None = None) -> np.ndarray:
    """Normalise each row to mean 0 and population variance 1, then scale and shift."""
    m = v.mean(axis=1, keepdims=True)
    var = v.var(axis=1, keepdims=True)
    out = (v - m) / np.sqrt(var + LN_EPS)
    if w is not None:
        out = out * w
    if b is not None:
        out = out + b
    return out


def linear(v: np.ndarray, w: np.ndarray, b: np.ndarray | None = None) -> np.ndarray:
    out = v @ w.T
    return out + b if b is not None else out


def silu(v: np.ndarray) -> np.ndarray:
    return v / (1.0 + np.exp(-v))


def _indexed_layers(p: dict[str, np.ndarray], prefix: str = "layers.") -> list[int]:
    idx = {int(n[len(prefix):].split(".")[0]) for n in p if n.startswith(prefix)}
    return sorted(idx)


def forward_mlp(p: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    idx = _indexed_layers(p)
    v = x
    for j, k in enumerate(idx):
        w, b = p[f"layers.{k}.weight"], p.get(f"layers.{k}.bias")
        v = linear(v, w, b) if w.ndim == 2 else layer_norm(v, w, b)
        if j + 1 < len(idx) and idx[j + 1] > k + 1:
            v = np.maximum(v, 0.0)
    return v


def rbf(u: np.ndarray, grid: np.ndarray | None = None) -> np.ndarray:
    """``phi[:, G i + g] = exp(-((u_i - c_g) / h)^2)`` for ``G`` evenly spaced centres, ``h`` apart."""
    c = np.asarray(rbf_grid()[0] if grid is None else grid)
    h = (c[-1] - c[0]) / (len(c) - 1)
    phi = np.exp(-(((u[:, :, None] - c[None, None, :]) / h) ** 2))
    return phi.reshape(u.shape[0], -1)


def forward_kan(p: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    v = x
    for k in _indexed_layers(p):
        pre = f"layers.{k}."
        u = layer_norm(v, p[pre + "layernorm.weight"], p[pre + "layernorm.bias"])
        out = rbf(u, p.get(pre + "rbf.grid")) @ p[pre + "spline_linear.weight"].T
        if pre + "base_linear.weight" in p:
            out = out + linear(silu(v), p[pre + "base_linear.weight"], p.get(pre + "base_linear.bias"))
        v = out
    return v


def level_channels(x: np.ndarray, layout: Layout = ATMOS) -> np.ndarray:
    """``(n, C, L)`` channels: feature profiles at each level, then scalars repeated."""
    L = layout.levels
    n = x.shape[0]
    chans = [x[:, layout.offset("feature", b): layout.offset("feature", b) + L] for b in layout.profiles("feature")]
    chans += [
        np.repeat(x[:, layout.offset("feature", s)][:, None], L, axis=1) for s in layout.scalars("feature")
    ]
    return np.stack(chans, axis=1).reshape(n, len(chans), L)


def conv1d(v: np.ndarray, w: np.ndarray, b: np.ndarray | None) -> np.ndarray:
    """Cross-correlation with a centred kernel and zero padding: ``(n, C, L) -> (n, O, L)``."""
    k = w.shape[2]
    pad = k // 2
    L = v.shape[2]
    vp = np.pad(v, ((0, 0), (0, 0), (pad, k - 1 - pad)))
    win = np.stack([vp[:, :, t: t + L] for t in range(k)], axis=-1)
    out = np.einsum("nclt,oct->nol", win, w)
    return out + b[None, :, None] if b is not None else out


BN_PARTS = ("running_mean", "running_var", "weight", "bias")


def batch_norm(v: np.ndarray, mean: np.ndarray, var: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Scale and shift each channel of ``(n, C, L)`` by its stored statistics."""
    mean, var, w, b = (a[None, :, None] for a in (mean, var, w, b))
    return (v - mean) / np.sqrt(var + BN_EPS) * w + b


def forward_cnn(p: dict[str, np.ndarray], x: np.ndarray, layout: Layout = ATMOS) -> np.ndarray:
    v = level_channels(x, layout)
    idx = _indexed_layers(p, "conv.")
    for k in idx:
        v = conv1d(v, p[f"conv.{k}.weight"], p.get(f"conv.{k}.bias"))
        if k != idx[-1]:
            v = batch_norm(np.maximum(v, 0.0), *[p[f"bn.{k}.{n}"] for n in BN_PARTS])
    n_prof = len(layout.profiles("target"))
    prof = v[:, :n_prof, :].transpose(0, 2, 1).reshape(v.shape[0], -1)
    scal = v[:, n_prof:, :].mean(axis=2)
    return np.concatenate([prof, scal], axis=1)


def _attend(p: dict[str, np.ndarray], pre: str, v: np.ndarray) -> np.ndarray:
    """Attention to a single token: its projected value."""
    d = v.shape[1]
    w, b = p[pre + "in_proj_weight"], p[pre + "in_proj_bias"]
    value = linear(v, w[2 * d :], b[2 * d :])
    return linear(value, p[pre + "out_proj.weight"], p[pre + "out_proj.bias"])


def _norm(p: dict[str, np.ndarray], name: str, v: np.ndarray) -> np.ndarray:
    return layer_norm(v, p[name + ".weight"], p[name + ".bias"])


def _transformer_stack(
    p: dict[str, np.ndarray], stack: str, h: np.ndarray, memory: np.ndarray | None = None
) -> np.ndarray:
    """Post-norm layers of the encoder or, with the encoder's output as ``memory``, the decoder."""
    for k in _indexed_layers(p, f"{stack}.layers."):
        pre = f"{stack}.layers.{k}."
        h = _norm(p, pre + "norm1", h + _attend(p, pre + "self_attn.", h))
        last = "norm2"
        if memory is not None:
            h = _norm(p, pre + "norm2", h + _attend(p, pre + "multihead_attn.", memory))
            last = "norm3"
        inner = np.maximum(linear(h, p[pre + "linear1.weight"], p[pre + "linear1.bias"]), 0.0)
        h = _norm(p, pre + last, h + linear(inner, p[pre + "linear2.weight"], p[pre + "linear2.bias"]))
    return _norm(p, f"{stack}.norm", h) if f"{stack}.norm.weight" in p else h


def forward_transformer(p: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    embedded = linear(x, p["embedding.weight"], p.get("embedding.bias"))
    h = _transformer_stack(p, "encoder", embedded)
    if _indexed_layers(p, "decoder.layers."):
        h = _transformer_stack(p, "decoder", embedded, memory=h)
    return linear(h, p["fc_out.weight"], p.get("fc_out.bias"))


FORWARD = {
    "mlp": forward_mlp,
    "fastkan": forward_kan,
    "cnn": forward_cnn,
    "transformer": forward_transformer,
}


class _Read(dict):
    """Parameters that remember which of them were read."""

    def __init__(self, params: dict[str, np.ndarray]):
        super().__init__(params)
        self.names: set[str] = set()

    def __getitem__(self, name: str) -> np.ndarray:
        self.names.add(name)
        return super().__getitem__(name)

    def get(self, name: str, default: np.ndarray | None = None) -> np.ndarray | None:
        return self[name] if name in self else default


def forward(architecture: str, params: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Outputs of a network for the rows of ``x``; parameters it has no use for are an error."""
    if architecture not in FORWARD:
        raise ValueError(f"unknown architecture {architecture!r}")
    read = _Read(params)
    out = FORWARD[architecture](read, x)
    unused = sorted(n for n in params if n not in read.names and not n.endswith(NOT_SCORED))
    if unused:
        raise ValueError(f"{architecture} networks do not use {', '.join(unused)}")
    return out


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most :data:`SLICE_ROWS`."""
    for b in batches:
        for start in range(0, b.num_rows, SLICE_ROWS):
            yield b.slice(start, SLICE_ROWS)


def array_matrix(col: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """``(rows, width)`` float matrix of a list column; NULL rows and elements become NaN."""
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    n = len(arr)
    if arr.null_count == 0:
        vals = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
        if vals.size == n * width:
            return vals.reshape(n, width)
    out = np.full((n, width), np.nan)
    for i, v in enumerate(arr.to_pylist()):
        if v is not None:
            out[i] = np.asarray(v, dtype=np.float64)
    return out


def list_column(m: np.ndarray, valid: np.ndarray) -> pa.Array:
    """``list<double>`` array from the rows of ``m``; rows where ``valid`` is False are NULL."""
    n, width = m.shape
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
    lists = pa.ListArray.from_arrays(offsets, pa.array(m.reshape(-1), type=pa.float64()))
    if valid.all():
        return lists
    return pa.ListArray.from_arrays(
        offsets, pa.array(m.reshape(-1), type=pa.float64()), mask=pa.array(~valid)
    )


def score(
    x: DataFrame,
    models: dict[str, tuple[str, dict[str, np.ndarray]]],
    layout: Layout = ATMOS,
    id_col: str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``model_id, sample_id, z, *keep`` for every row of ``x`` (``sample_id, x, *keep``) and model.

    All models are evaluated on each slice of rows in one pass.
    """
    sid = id_col or layout.id_col
    width = layout.n_features

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in sliced(batches):
            xm = array_matrix(b.column("x"), width)
            ok = ~np.isnan(xm).any(axis=1)
            xz = np.where(ok[:, None], xm, 0.0)
            for model_id, (arch, params) in models.items():
                z = forward(arch, params, xz)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([model_id] * len(b), type=pa.string()), b.column(sid), list_column(z, ok), *map(b.column, keep)],
                    names=["model_id", sid, "z", *keep],
                )

    kinds = dict(x.dtypes)
    schema = f"model_id string, {sid} string, z array<double>" + "".join(f", `{k}` {kinds[k]}" for k in keep)
    return x.select(sid, "x", *keep).mapInArrow(run, schema)


def squared_error_sums(
    xy: DataFrame, models: dict[str, tuple[str, dict[str, np.ndarray]]], layout: Layout = ATMOS
) -> DataFrame:
    """Per model, ``sse, n_values, n_rows`` of predictions against ``y`` over complete rows.

    Each task emits one partial row per model and batch; the caller sums
    them, so predictions are never materialised.
    """
    nf, nt = layout.n_features, layout.n_targets

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in sliced(batches):
            xm = array_matrix(b.column("x"), nf)
            ym = array_matrix(b.column("y"), nt)
            ok = ~(np.isnan(xm).any(axis=1) | np.isnan(ym).any(axis=1))
            xm, ym = xm[ok], ym[ok]
            for model_id, (arch, params) in models.items():
                sse = float(((forward(arch, params, xm) - ym) ** 2).sum()) if len(xm) else 0.0
                yield pa.RecordBatch.from_pydict(
                    {"model_id": [model_id], "sse": [sse], "n_values": [int(ym.size)], "n_rows": [int(len(ym))]}
                )

    schema = "model_id string, sse double, n_values bigint, n_rows bigint"
    return xy.select("x", "y").mapInArrow(run, schema)
