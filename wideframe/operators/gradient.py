"""Data-parallel mini-batch training of a perceptron with periodic averaging.

Each epoch the training rows are assigned to fixed-size batches by a
seeded permutation (:func:`wideframe.operators.sampling.assign_batches`)
and repartitioned by batch, so every batch lives whole in one task. Every
task starts from the epoch's weights, runs Adam over its batches in batch
order and emits (a) its final weights, split into fixed-size chunks, and
(b) one metrics line per batch (rows, mean squared error, mean R² over
targets with spread). The epoch's new weights are the row-weighted mean of
the tasks' weights (local SGD with model averaging), summed by chunk in a
two-level aggregation: only one weight vector per task is shuffled and
only the averaged vector reaches the driver. The per-epoch output is
checkpointed before it is read twice, so a lost executor recomputes at
most one epoch.

Validation batches (fixed, sample order) are scored with the averaged
weights on every ``val_every``-th epoch.

The network is the multilayer perceptron of the scoring jobs: per hidden
layer Linear, LayerNorm, ReLU, then a final Linear (``layer_norm=False``
drops the norms; no hidden widths gives a single linear layer). Gradients
are exact backpropagation through every layer, layer norms included, and
the weights are stored under the parameter names the scoring jobs read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideframe.operators import vector_sum as vs
from wideframe.operators.networks import LN_EPS, array_matrix
from wideframe.session import cut_lineage



def init_params(
    n_in: int, n_out: int, hidden: int | Sequence[int], seed: int, layer_norm: bool = True
) -> dict[str, np.ndarray]:
    """Seeded uniform fan-in initialisation of a perceptron in the stored layout.

    ``hidden`` lists the hidden widths (an int is one hidden layer, 0 or
    an empty list a single linear layer). With ``layer_norm`` every hidden
    layer is Linear, LayerNorm, ReLU at indices ``3j, 3j + 1, 3j + 2`` (the
    multilayer perceptron the scoring jobs read); without it Linear, ReLU
    at ``2j, 2j + 1``. Layer norms start at scale 1 and shift 0.
    """
    widths = [hidden] if isinstance(hidden, int) else list(hidden)
    widths = [w for w in widths if w]
    g = np.random.default_rng(seed)
    dims = [n_in, *widths, n_out]
    step = 3 if layer_norm else 2
    p = {}
    for k, (a, b) in enumerate(zip(dims[:-1], dims[1:])):
        bound = 1.0 / np.sqrt(a)
        p[f"layers.{step * k}.weight"] = g.uniform(-bound, bound, (b, a))
        p[f"layers.{step * k}.bias"] = g.uniform(-bound, bound, b)
        if layer_norm and k < len(widths):
            p[f"layers.{step * k + 1}.weight"] = np.ones(b)
            p[f"layers.{step * k + 1}.bias"] = np.zeros(b)
    return p


def _order(p: dict[str, np.ndarray]) -> list[str]:
    return sorted(p, key=lambda n: (int(n.split(".")[1]), n.endswith("bias")))


def flatten(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p[n].reshape(-1) for n in _order(p)])


def unflatten(v: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    out, i = {}, 0
    for n in _order(like):
        size = like[n].size
        out[n] = v[i: i + size].reshape(like[n].shape)
        i += size
    return out


def _ops(p: dict[str, np.ndarray]) -> list[tuple[str, int]]:
    """The layers in order: ``linear`` (2-D weight), ``norm`` (1-D weight), and a
    ``relu`` wherever the indices skip one, as the scoring jobs read them."""
    idx = sorted({int(n.split(".")[1]) for n in p})
    ops = []
    for j, k in enumerate(idx):
        ops.append(("linear" if p[f"layers.{k}.weight"].ndim == 2 else "norm", k))
        if j + 1 < len(idx) and idx[j + 1] > k + 1:
            ops.append(("relu", k))
    return ops


def forward_backward(p: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray, need_grad: bool = True):
    """Loss, predictions and gradients of the mean squared error over all values."""
    ops = _ops(p)
    cache = []
    v = x
    for kind, k in ops:
        if kind == "linear":
            cache.append(v)
            v = v @ p[f"layers.{k}.weight"].T + p[f"layers.{k}.bias"]
        elif kind == "norm":
            mu = v.mean(axis=1, keepdims=True)
            inv = 1.0 / np.sqrt(v.var(axis=1, keepdims=True) + LN_EPS)
            xhat = (v - mu) * inv
            cache.append((xhat, inv))
            v = xhat * p[f"layers.{k}.weight"] + p[f"layers.{k}.bias"]
        else:
            cache.append(v > 0)
            v = np.maximum(v, 0.0)
    z = v
    loss = float(np.mean((z - y) ** 2))
    if not need_grad:
        return loss, z, None
    grads = {}
    d = 2.0 * (z - y) / z.size
    for (kind, k), c in zip(reversed(ops), reversed(cache)):
        if kind == "linear":
            grads[f"layers.{k}.weight"] = d.T @ c
            grads[f"layers.{k}.bias"] = d.sum(axis=0)
            d = d @ p[f"layers.{k}.weight"]
        elif kind == "norm":
            xhat, inv = c
            grads[f"layers.{k}.weight"] = (d * xhat).sum(axis=0)
            grads[f"layers.{k}.bias"] = d.sum(axis=0)
            dh = d * p[f"layers.{k}.weight"]
            d = inv * (dh - dh.mean(axis=1, keepdims=True) - xhat * (dh * xhat).mean(axis=1, keepdims=True))
        else:
            d = d * c
    return loss, z, grads


def batch_r2(z: np.ndarray, y: np.ndarray) -> float | None:
    """Mean over targets with spread of ``1 - ss_res / ss_tot`` (may be negative)."""
    ss_tot = ((y - y.mean(axis=0)) ** 2).sum(axis=0)
    ss_res = ((y - z) ** 2).sum(axis=0)
    ok = ss_tot > 0
    return float(np.mean(1.0 - ss_res[ok] / ss_tot[ok])) if ok.any() else None


OUT_SCHEMA = (
    "kind string, chunk int, bucket int, n bigint, v array<double>, "
    "batch_id bigint, loss double, r2 double"
)


_ARROW_SCHEMA = pa.schema(
    [
        ("kind", pa.string()), ("chunk", pa.int32()), ("bucket", pa.int32()), ("n", pa.int64()),
        ("v", pa.list_(pa.float64())), ("batch_id", pa.int64()), ("loss", pa.float64()), ("r2", pa.float64()),
    ]
)


def _rows(kind, chunk, bucket, n, v, batch_id, loss, r2) -> pa.RecordBatch:
    m = len(kind)
    cols = {
        "kind": kind, "chunk": chunk, "bucket": bucket, "n": n,
        "v": v if v is not None else [None] * m,
        "batch_id": batch_id, "loss": loss, "r2": r2,
    }
    return pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)


def epoch_step(
    batches: DataFrame, params: dict[str, np.ndarray], n_in: int, n_out: int, lr: float, train: bool
) -> DataFrame:
    """One pass over ``batch_id, x, y`` rows (each batch whole in one task).

    Training emits weight chunks and per-batch metrics; evaluation emits
    metrics only.
    """
    flat0 = flatten(params)

    def run(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        p = unflatten(flat0.copy(), params)
        m = {k: np.zeros_like(v) for k, v in p.items()}
        s = {k: np.zeros_like(v) for k, v in p.items()}
        state = {"step": 0, "rows": 0}
        ids, ns, losses, r2s = [], [], [], []

        def process(b: int, x: np.ndarray, y: np.ndarray) -> None:
            loss, z, g = forward_backward(p, x, y, need_grad=train)
            ids.append(b)
            ns.append(int(x.shape[0]))
            losses.append(loss)
            r2s.append(batch_r2(z, y))
            state["rows"] += int(x.shape[0])
            if not train:
                return
            state["step"] += 1
            t = state["step"]
            for k in p:
                m[k] = 0.9 * m[k] + 0.1 * g[k]
                s[k] = 0.999 * s[k] + 0.001 * g[k] ** 2
                p[k] = p[k] - lr * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(s[k] / (1 - 0.999 ** t)) + 1e-8)

        # Rows arrive sorted by batch; only the current batch is held in memory.
        cur, xs, ys = None, [], []
        for rb in it:
            if rb.num_rows == 0:
                continue
            bid = rb.column("batch_id").to_numpy()
            x = array_matrix(rb.column("x"), n_in)
            y = array_matrix(rb.column("y"), n_out)
            starts = np.flatnonzero(np.r_[True, bid[1:] != bid[:-1]])
            ends = np.r_[starts[1:], len(bid)]
            for a0, a1 in zip(starts, ends):
                b = int(bid[a0])
                if cur is not None and b != cur:
                    process(cur, np.vstack(xs), np.vstack(ys))
                    xs, ys = [], []
                cur = b
                xs.append(x[a0:a1])
                ys.append(y[a0:a1])
        if cur is not None:
            process(cur, np.vstack(xs), np.vstack(ys))
        if not ids:
            return
        k = len(ids)
        yield _rows(["batch"] * k, [None] * k, [None] * k, ns, None, ids, losses, r2s)
        if train:
            tid = TaskContext.get().partitionId() if TaskContext.get() else 0
            part = vs.partial_rows(flatten(p) * state["rows"], state["rows"], tid)
            c = part.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(["weights"] * c), *part.columns, pa.nulls(c, pa.int64()),
                 pa.nulls(c, pa.float64()), pa.nulls(c, pa.float64())],
                schema=_ARROW_SCHEMA,
            )

    return batches.select("batch_id", "x", "y").mapInArrow(run, OUT_SCHEMA)


def average_weights(
    out: DataFrame, like: dict[str, np.ndarray], max_tasks: int | None = None
) -> dict[str, np.ndarray]:
    """Row-weighted mean of the tasks' weights, summed chunk by chunk in two levels."""
    w = out.where(F.col("kind") == "weights").select("chunk", "bucket", "n", "v")
    summed = vs.sum_partials(w, max_tasks)
    if summed is None:
        raise ValueError("no training rows")
    flat, n = summed
    return unflatten(flat / n, like)


def train(
    train_rows_by_epoch,
    val_batches: DataFrame | None,
    n_in: int,
    n_out: int,
    epochs: int = 3,
    hidden: int | Sequence[int] = (1024, 512),
    lr: float = 1e-3,
    seed: int = 2024,
    val_every: int = 3,
    partitions: int | None = None,
    layer_norm: bool = True,
):
    """Train for ``epochs``; returns ``(params, metric DataFrames)``.

    ``train_rows_by_epoch(e)`` gives the ``batch_id, x, y`` rows of epoch
    ``e``. Each metrics DataFrame holds ``stage, epoch, batch_id, n, loss, r2``.
    """
    params = init_params(n_in, n_out, hidden, seed, layer_norm)
    logs = []
    for e in range(epochs):
        rows = train_rows_by_epoch(e)
        parts = partitions or rows.sparkSession.sparkContext.defaultParallelism
        spread = rows.repartition(parts, "batch_id").sortWithinPartitions("batch_id")
        out = cut_lineage(epoch_step(spread, params, n_in, n_out, lr, True))
        logs.append(_metrics(out, "train", e))
        params = average_weights(out, params, parts)
        if val_batches is not None and (e + 1) % val_every == 0:
            vparts = partitions or val_batches.sparkSession.sparkContext.defaultParallelism
            vspread = val_batches.repartition(vparts, "batch_id").sortWithinPartitions("batch_id")
            vout = cut_lineage(epoch_step(vspread, params, n_in, n_out, lr, False))
            logs.append(_metrics(vout, "val", e))
    return params, logs


def _metrics(out: DataFrame, stage: str, epoch: int) -> DataFrame:
    return out.where(F.col("kind") == "batch").select(
        F.lit(stage).alias("stage"), F.lit(epoch).cast("int").alias("epoch"), "batch_id", "n", "loss", "r2"
    )
