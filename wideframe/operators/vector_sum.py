"""Element-wise sums of large vectors emitted by many tasks.

Fitting and training jobs let every task fold its rows into one partial
vector (cross-products, averaged weights). Those vectors are bounded by the
model width, not the data, but can still hold millions of numbers, so they
travel in fixed-size chunks: ``chunk`` is the chunk index, ``bucket`` a
task bucket, ``n`` the task's row count and ``v`` the chunk's values.

The sum runs in two levels, both streaming Arrow batches through a running
numpy total: first per ``(chunk, bucket)`` so no task adds more than a
share of the partials, then per ``chunk``. Only one summed vector, chunk by
chunk, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Values per chunk: 2 MiB of doubles keeps shuffle blocks and Arrow batches moderate.
CHUNK = 262_144
# Partials of this many task buckets are added together before the final sum.
REDUCE_FAN_IN = 64

PARTIAL_SCHEMA = "chunk int, bucket int, n bigint, v array<double>"
_SUM_SCHEMA = "chunk int, n bigint, v array<double>"
_ARROW = pa.schema([("chunk", pa.int32()), ("bucket", pa.int32()), ("n", pa.int64()), ("v", pa.list_(pa.float64()))])


def partial_rows(flat: np.ndarray, n: int, task_id: int, chunk: int = CHUNK) -> pa.RecordBatch:
    """One task's vector ``flat`` (row count ``n``) cut into chunk rows."""
    starts = list(range(0, flat.size, chunk)) or [0]
    c = len(starts)
    offsets = np.array(starts + [flat.size], dtype=np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.arange(c, dtype=np.int32)),
            pa.array(np.full(c, task_id % REDUCE_FAN_IN, dtype=np.int32)),
            pa.array(np.full(c, n, dtype=np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.float64, copy=False))),
        ],
        schema=_ARROW,
    )


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    acc, n, chunk = None, 0, None
    for rb in batches:
        if rb.num_rows == 0:
            continue
        chunk = rb.column("chunk")[0].as_py()
        n += int(np.sum(rb.column("n").to_numpy()))
        v = rb.column("v")
        m = v.flatten().to_numpy(zero_copy_only=False).reshape(rb.num_rows, -1)
        s = m.sum(axis=0)
        acc = s if acc is None else acc + s
    if acc is None:
        return
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([chunk], type=pa.int32()),
            pa.array([n], type=pa.int64()),
            pa.ListArray.from_arrays(pa.array([0, acc.size], type=pa.int32()), pa.array(acc)),
        ],
        names=["chunk", "n", "v"],
    )


def sum_partials(parts: DataFrame, max_tasks: int | None = None) -> tuple[np.ndarray, int] | None:
    """``(sum of the tasks' vectors, sum of their row counts)``, or None without partials.

    ``parts`` has :data:`PARTIAL_SCHEMA`; every task emits every chunk, so
    each chunk's ``n`` is the total row count. When the caller knows that
    at most :data:`REDUCE_FAN_IN` tasks emitted partials (``max_tasks``),
    every bucket holds one task and the first level is skipped.
    """
    level1 = parts
    if max_tasks is None or max_tasks > REDUCE_FAN_IN:
        level1 = parts.groupBy("chunk", "bucket").applyInArrow(_add, _SUM_SCHEMA)
    total = level1.groupBy("chunk").applyInArrow(_add, _SUM_SCHEMA)
    table = total.orderBy("chunk").toArrow()
    if table.num_rows == 0:
        return None
    flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.float64), int(table.column("n")[0].as_py())
