"""Blends of stored models: per target, the weights that minimise the squared error.

The weights solve one small system per target, whose entries are sums over
the samples. They are taken over the first model's predictions and the other
models' differences from it: models that nearly agree stay apart in these,
where sums over the predictions themselves would lose the difference.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideframe.layout import ATMOS, Layout
from wideframe.operators import vector_sum as vs
from wideframe.operators.networks import array_matrix, sliced
from wideframe.session import cut_lineage
from wideframe.sources.tables import pack


def _summed(rows: DataFrame, n_models: int, n_targets: int, part: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    """Sum ``part(y, p)`` over slices of rows; ``p`` is (rows, models, targets), missing values are NaN."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total, n = None, 0
        for rb in sliced(batches):
            y = array_matrix(rb.column("y"), n_targets)
            p = array_matrix(rb.column("p"), n_models * n_targets).reshape(len(y), n_models, n_targets)
            found = part(y, p)
            total = found if total is None else total + found
            n += len(y)
        if total is not None:
            yield vs.partial_rows(total.reshape(-1), n, TaskContext.get().partitionId())

    summed = vs.sum_partials(rows.select("y", "p").mapInArrow(partial, vs.PARTIAL_SCHEMA))
    return None if summed is None else summed[0].reshape(n_targets, -1)


def _basis(y: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Errors of all models, the first model with the others' differences from it, and which cells count."""
    ok = ~(np.isnan(y) | np.isnan(p).any(axis=1))
    p = np.where(ok[:, None], p, 0.0)
    errors = np.where(ok, y, 0.0)[:, None] - p
    return errors, np.concatenate([p[:, :1], p[:, 1:] - p[:, :1]], axis=1), ok


def _solve(gram: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest minimiser, after bringing the basis to one scale."""
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    u, *_ = np.linalg.lstsq(gram / np.outer(scale, scale), right / scale, rcond=1e-13)
    return u / scale


def blend_models(preds: DataFrame, samples: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """Per target: the best single model, and the least-squares blend of all models' predictions.

    Returns ``pos, name, n, best_model, best_mse, blend_mse, weights``, the
    weights in the order of model ids. Only samples count for which the target
    and every model's prediction are there; without any, all but ``n`` is NULL.
    """
    spark, t = preds.sparkSession, layout.n_targets
    models = sorted(r[0] for r in preds.select("model_id").distinct().collect())
    m = len(models)
    none = F.array_repeat(F.lit(None).cast("double"), t)
    by_sample = preds.groupBy(layout.id_col).agg(
        F.sort_array(F.collect_list(F.struct("model_id", F.coalesce("y_hat", none).alias("y_hat")))).alias("found")
    )
    p = F.flatten(F.transform("found", lambda f: f["y_hat"]))
    truth = samples.select(layout.id_col, pack(layout.targets).alias("y")).dropDuplicates([layout.id_col])
    rows = by_sample.where(F.size("found") == m).select(layout.id_col, p.alias("p"))
    # Packed arrays look small to Spark, which would broadcast them through the driver.
    rows = rows.join(truth.hint("merge"), layout.id_col)
    rows = cut_lineage(rows.select("y", "p"))

    def products(y: np.ndarray, p: np.ndarray) -> np.ndarray:
        errors, basis, ok = _basis(y, p)
        gram = np.einsum("rit,rjt->tij", basis, basis).reshape(t, -1)
        right = np.einsum("rit,rt->ti", basis, errors[:, 0])
        return np.hstack([ok.sum(axis=0)[:, None], (errors**2).sum(axis=0).T, right, gram])

    sums = _summed(rows, m, t, products) if m else None
    sums = np.zeros((t, 1 + 2 * m + m * m)) if sums is None else sums
    n, errors, right = sums[:, 0].astype(int), sums[:, 1 : m + 1], sums[:, m + 1 : 2 * m + 1]
    # What the blend adds to the first model, in the basis and then per model.
    extra = np.zeros((t, m))
    for j in np.flatnonzero(n):
        extra[j] = _solve(sums[j, 2 * m + 1 :].reshape(m, m), right[j])

    def blended(y: np.ndarray, p: np.ndarray) -> np.ndarray:
        errors, basis, _ = _basis(y, p)
        return ((errors[:, 0] - np.einsum("rit,ti->rt", basis, extra)) ** 2).sum(axis=0)

    error = _summed(rows, m, t, blended)[:, 0] if n.any() else np.zeros(t)
    out = []
    for j, name in enumerate(layout.targets):
        if not n[j]:
            out.append((j, name, 0, None, None, None, None))
            continue
        best = int(np.argmin(errors[j]))
        weights = np.concatenate([[1 + extra[j, 0] - extra[j, 1:].sum()], extra[j, 1:]])
        if error[j] > errors[j, best]:  # rounding, where a single model cannot be improved on
            weights, error[j] = np.eye(m)[best], errors[j, best]
        row = (models[best], float(errors[j, best] / n[j]), float(error[j] / n[j]), weights.tolist())
        out.append((j, name, int(n[j]), *row))
    schema = "pos int, name string, n bigint, best_model string, best_mse double, blend_mse double, weights array<double>"
    return spark.createDataFrame(out, schema)
