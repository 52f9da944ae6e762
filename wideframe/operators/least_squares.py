"""Multi-target least squares over a cluster via the normal equations.

The fit needs only the cross-products ``[1 X]^T [1 X]`` and ``[1 X]^T Y``:
each task folds all of its Arrow batches into one partial pair (bounded by
the layout width, never by the rows), the partials are summed in a
two-level aggregation (:mod:`wideframe.operators.vector_sum`), and the
small summed system is solved on the driver. The data are read once; only
``p (p + 1) / 2 + p t`` numbers per task are shuffled, and the number of
tasks is capped by the cluster's parallelism.

Rows with any missing feature or target are skipped. An optional ridge
penalty ``lambda`` applies to the weights, not the intercept. When the
system is singular (constant features), the minimum-norm solution is used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideframe.operators import vector_sum as vs
from wideframe.operators.networks import array_matrix, list_column, params_frame, sliced

def _identity(x: np.ndarray) -> np.ndarray:
    return x


@dataclass(frozen=True)
class Products:
    """Sums over some rows, with ``Z = [1, X]``: ``Z^T Z``, ``Z^T Y``, the summed squares of ``Y``, and the rows."""

    a: np.ndarray
    b: np.ndarray
    yy: float
    n: int

    def __add__(self, other: Products) -> Products:
        return Products(self.a + other.a, self.b + other.b, self.yy + other.yy, self.n + other.n)

    def __sub__(self, other: Products) -> Products:
        return Products(self.a - other.a, self.b - other.b, self.yy - other.yy, self.n - other.n)

    def squared_error(self, w: np.ndarray, c: np.ndarray) -> float:
        """Summed squared error of the predictions ``c + X W^T`` on these rows."""
        coef = np.vstack([c, w.T])
        return float(self.yy - 2 * np.sum(coef * self.b) + np.sum(coef * (self.a @ coef)))


def fold_products(
    xy: DataFrame,
    n_features: int,
    n_targets: int,
    n_folds: int = 1,
    expand: Callable[[np.ndarray], np.ndarray] = _identity,
    max_partitions: int | None = None,
) -> list[Products]:
    """The sums of every fold's complete rows, in one pass; ``Z = [1, expand(X)]``.

    ``xy`` holds ``x`` and ``y`` arrays and, for more than one fold, ``fold``
    from 0. Every task builds a partial of its rows; ``max_partitions`` merges
    tasks first, without a shuffle, for designs so wide that the partials
    would outweigh the input. ``Z^T Z`` is symmetric: each task ships its upper
    triangle and the rest in fixed-size chunks that are summed in two levels.
    """
    src = xy.select("x", "y", *(["fold"] if n_folds > 1 else []))
    if max_partitions:
        src = src.coalesce(max_partitions)
    p = 1 + expand(np.zeros((1, n_features))).shape[1]
    k = p * (p + 1) // 2
    length = k + p * n_targets + 2

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sums: dict[int, Products] = {}
        for rb in sliced(batches):
            xm = array_matrix(rb.column("x"), n_features)
            ym = array_matrix(rb.column("y"), n_targets)
            ok = ~(np.isnan(xm).any(axis=1) | np.isnan(ym).any(axis=1))
            fold = rb.column("fold").to_numpy() if n_folds > 1 else np.zeros(len(ok), int)
            for f in np.unique(fold[ok]).tolist():
                rows = ok & (fold == f)
                z = expand(xm[rows])
                z = np.hstack([np.ones((z.shape[0], 1)), z])
                y = ym[rows]
                found = Products(z.T @ z, z.T @ y, float((y * y).sum()), len(y))
                sums[f] = sums[f] + found if f in sums else found
        if not sums:
            return
        flat = np.zeros(n_folds * length)
        for f, s in sums.items():
            flat[f * length : (f + 1) * length] = np.concatenate([s.a[np.triu_indices(p)], s.b.reshape(-1), [s.yy, s.n]])
        tid = TaskContext.get().partitionId() if TaskContext.get() else 0
        yield vs.partial_rows(flat, sum(s.n for s in sums.values()), tid)

    summed = vs.sum_partials(src.mapInArrow(partial, vs.PARTIAL_SCHEMA), max_tasks=max_partitions)
    if summed is None:
        return [Products(np.zeros((p, p)), np.zeros((p, n_targets)), 0.0, 0) for _ in range(n_folds)]
    out = []
    for flat in summed[0].reshape(n_folds, length):
        a = np.zeros((p, p))
        a[np.triu_indices(p)] = flat[:k]
        out.append(Products(a + np.triu(a, 1).T, flat[k:-2].reshape(p, n_targets), float(flat[-2]), round(flat[-1])))
    return out


def cross_products(
    xy: DataFrame,
    n_features: int,
    n_targets: int,
    expand: Callable[[np.ndarray], np.ndarray] = _identity,
    max_partitions: int | None = None,
) -> tuple[np.ndarray, np.ndarray, int]:
    """``(Z^T Z, Z^T Y, n)`` over all complete rows; see :func:`fold_products`."""
    s = fold_products(xy, n_features, n_targets, 1, expand, max_partitions)[0]
    if s.n == 0:
        raise ValueError("no complete rows to fit")
    return s.a, s.b, s.n


def ridge_search(folds: list[Products], penalties: Sequence[float]) -> list[tuple[float, int, float]]:
    """``(penalty, n, squared error)`` of predicting every fold from all the others.

    The sums outside a fold are the total less its own, so no data are read
    again. A fold without rows outside it is left out.
    """
    total = reduce(Products.__add__, folds)
    out = []
    for penalty in penalties:
        n, error = 0, 0.0
        for fold in folds:
            outside = total - fold
            if fold.n and outside.n:
                n += fold.n
                error += fold.squared_error(*solve(outside.a, outside.b, penalty))
        out.append((penalty, n, error))
    return out


def solve(a: np.ndarray, b: np.ndarray, ridge: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """``(W, c)`` minimising ``|Y - c - X W^T|^2 + ridge |W|^2``; W is ``(t, p)``.

    Without ridge, columns that are constant over the fitted rows are
    collinear with the intercept and get weight 0 (any minimiser gives the
    same predictions). The rest is solved by LU when a Cholesky factorisation
    shows it positive definite and the normal equations then hold to
    rounding; otherwise by a symmetric eigendecomposition, which gives the
    minimum-norm solution (the singular values below ``p * eps`` of the
    largest are dropped, as a least-squares solver would).
    """
    p = a.shape[0]
    reg = np.eye(p) * ridge
    reg[0, 0] = 0.0
    keep = np.ones(p, dtype=bool)
    n = a[0, 0]
    if ridge == 0.0 and n > 0:
        mean = a[0] / n
        second = np.diag(a) / n
        spread = second - mean**2
        keep = spread > 1e-12 * np.maximum(second, 1e-300)
        keep[0] = True
    idx = np.flatnonzero(keep)
    ar, br = (a + reg)[np.ix_(idx, idx)], b[idx]
    coef_r = None
    try:
        np.linalg.cholesky(ar)
        coef_r = np.linalg.solve(ar, br)
        if not np.allclose(ar @ coef_r, br, rtol=1e-6, atol=1e-8 * max(1.0, np.abs(br).max())):
            coef_r = None
    except np.linalg.LinAlgError:
        coef_r = None
    if coef_r is None:
        w, v = np.linalg.eigh(ar)
        ok = w > w.max() * len(w) * np.finfo(np.float64).eps
        coef_r = (v[:, ok] / w[ok]) @ (v[:, ok].T @ br)
    coef = np.zeros((p, b.shape[1]))
    coef[idx] = coef_r
    return coef[1:].T.copy(), coef[0].copy()


def predict(
    x: DataFrame,
    w: np.ndarray,
    c: np.ndarray,
    n_features: int,
    expand: Callable[[np.ndarray], np.ndarray] = _identity,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``*keep, y_hat``: ``c + expand(x) W^T`` per row; NULL where a feature is missing."""
    cols = [*keep, "x"]
    schema_in = x.select(*cols).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in sliced(batches):
            xm = array_matrix(rb.column("x"), n_features)
            ok = ~np.isnan(xm).any(axis=1)
            z = expand(np.where(ok[:, None], xm, 0.0)) @ w.T + c
            yield pa.RecordBatch.from_arrays(
                [rb.column(k) for k in keep] + [list_column(z, ok)], names=[*keep, "y_hat"]
            )

    fields = ", ".join(f"`{k}` {schema_in[k].dataType.simpleString()}" for k in keep)
    schema = (fields + ", " if fields else "") + "y_hat array<double>"
    return x.select(*cols).mapInArrow(run, schema)


def as_model_rows(spark, model_id: str, w: np.ndarray, c: np.ndarray, architecture: str = "mlp") -> DataFrame:
    """Weights as parameter-table rows: ``layers.0.weight`` ``(t, p)`` and ``layers.0.bias``."""
    return params_frame(spark, model_id, architecture, {"layers.0.weight": w, "layers.0.bias": c})


def row_filter_complete(df: DataFrame, cols=("x", "y")) -> DataFrame:
    """Rows whose arrays hold no NULL or NaN."""
    cond = None
    for c in cols:
        bad = F.exists(F.col(c), lambda v: v.isNull() | F.isnan(v))
        cond = ~bad if cond is None else cond & ~bad
    return df.where(cond)
