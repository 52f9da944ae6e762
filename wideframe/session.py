"""Session-level helpers: shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side that a join may broadcast: at most this many rows and about
# this many bytes, measured on the data. Every broadcast in the library is
# either bounded by the layout width (statistics rows, model weights) or
# passes through :func:`join_small`, which measures the candidate side first.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables and checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session
    (master ``local[...]``) without that setting falls back to a fresh
    temporary folder, recorded in the session so later calls agree; on a
    cluster a machine-local folder would not be shared, so the setting is
    required there.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile

        d = tempfile.mkdtemp(prefix="wideframe-")
        spark.conf.set("spark.checkpoint.dir", d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work folder."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared work folder.

    Used where a result is read more than once and must stay identical
    between reads (distributed ranks), and to keep recomputation after an
    executor loss short.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _value_bytes(t) -> int:
    """Rough in-memory size of one value: 8 for numbers and times, more for text and nesting."""
    from pyspark.sql.types import BinaryType, BooleanType, NumericType, StringType

    if isinstance(t, (NumericType, BooleanType)):
        return 8
    if isinstance(t, (StringType, BinaryType)):
        return 32
    return 8 if t.typeName() in ("date", "timestamp", "timestamp_ntz") else 64


def _estimated_bytes(small: DataFrame, limit: int) -> tuple[int, int]:
    """``(rows, approximate bytes)`` of at most ``limit + 1`` rows of ``small``.

    Scalars count a fixed size by type; arrays count their actual
    elements, measured in the same pass as the rows.
    """
    from pyspark.sql.types import ArrayType

    arrays = [f for f in small.schema.fields if isinstance(f.dataType, ArrayType)]
    fixed = sum(_value_bytes(f.dataType) for f in small.schema.fields if not isinstance(f.dataType, ArrayType))
    aggs = [F.count("*").alias("n")] + [
        F.coalesce(F.sum(F.size(F.col(f.name))), F.lit(0)).alias(f"e{i}") for i, f in enumerate(arrays)
    ]
    row = small.limit(limit + 1).agg(*aggs).first()
    n = int(row["n"])
    elements = sum(int(row[f"e{i}"]) * _value_bytes(f.dataType.elementType) for i, f in enumerate(arrays))
    return n, n * (fixed + 16) + elements


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    limit: int = BROADCAST_ROW_LIMIT,
    byte_limit: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Join, broadcasting ``small`` only when a measurement proves it small.

    Above ``limit`` rows or ``byte_limit`` estimated bytes the join falls
    back to Spark's shuffle join (with adaptive execution free to re-plan it).
    """
    n, size = _estimated_bytes(small, limit)
    if n <= limit and size <= byte_limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def join_salted(big: DataFrame, small: DataFrame, on: str, spread_by: str, salts: int = 32) -> DataFrame:
    """Inner join for a ``big`` side of which one key may hold a large part.

    Each key's rows are dealt to ``salts`` tasks by ``spread_by``; the other
    side, which has few rows per key, is repeated for each of them.
    """
    dealt = big.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))))
    return dealt.join(copies, [on, "_salt"]).drop("_salt")
