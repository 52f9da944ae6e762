"""Saving, loading and reusing statistics tables.

Two on-disk shapes exist:

* **long** — one row per variable with :data:`STATS_COLUMNS`, plus a
  ``source`` column holding a hash of the input files it was computed from.
* **wide** — one Parquet table per role, nine rows labelled by a ``stat``
  column (``min`` .. ``norm_std``) and one column per variable in
  documented order; the layout other tools exchange.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.layout import ATMOS, Layout
from wideframe.operators.stats import STATS_COLUMNS, WIDE_STATS, column_stats
from wideframe.sources.tables import pack, string_array


def _require_parquet(path: str) -> None:
    if not path.rstrip("/").lower().endswith(".parquet"):
        raise ValueError(f"statistics are stored as Parquet; got {path!r}")


def input_fingerprint(df: DataFrame) -> str:
    """Identity of a file-backed DataFrame: a hash of its input files with their
    sizes and modification times, so a file rewritten in place changes it.

    Files are listed once per folder (not one status call per file), and
    only the hash is stored, whatever the number of files.
    """
    files = [unquote(f) for f in df.inputFiles()]
    sc = df.sparkSession.sparkContext
    jvm, conf = sc._jvm, sc._jsc.hadoopConfiguration()
    by_dir: dict[str, set[str]] = {}
    for f in files:
        folder, name = f.rsplit("/", 1)
        by_dir.setdefault(folder, set()).add(name)
    listing = []
    for d, names in by_dir.items():
        path = jvm.org.apache.hadoop.fs.Path(d)
        for st in path.getFileSystem(conf).listStatus(path):
            name = st.getPath().getName()
            if name in names:
                listing.append(f"{d}/{name}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(listing)).encode()).hexdigest()


def save_stats(stats: DataFrame, path: str, source: str = "") -> None:
    """Write a statistics table to a new path (an existing one is never replaced)."""
    _require_parquet(path)
    stats.select(*STATS_COLUMNS, F.lit(source).alias("source")).repartition(1).write.parquet(path)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def versions(spark: SparkSession, path: str) -> list[str]:
    """The table at ``path`` and the later versions written beside it, newest first.

    A version is named ``<path stem>-<unique id>.parquet`` and counts once
    its files are committed.
    """
    _require_parquet(path)
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder = base.getParent()
    if not fs.exists(folder):
        return []
    name = re.compile(re.escape(base.getName()[: -len(".parquet")]) + r"(-[0-9a-f]{32})?\.parquet")
    found = [s for s in fs.listStatus(folder) if name.fullmatch(s.getPath().getName())]
    written = [
        s for s in found if s.isFile() or any(f.getPath().getName().startswith("part-") for f in fs.listStatus(s.getPath()))
    ]
    newest = sorted(written, key=lambda s: (s.getModificationTime(), s.getPath().getName()), reverse=True)
    return [s.getPath().toString() for s in newest]


def new_version(spark: SparkSession, path: str) -> str:
    """Where the next table of ``path`` goes: there if nothing is, else beside it."""
    _require_parquet(path)
    if not _path_exists(spark, path):
        return path
    return f"{path.rstrip('/')[: -len('.parquet')]}-{uuid.uuid4().hex}.parquet"


def load_stats(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the statistics stored at ``path``."""
    found = versions(spark, path)
    if not found:
        raise FileNotFoundError(path)
    return spark.read.parquet(found[0]).select(*STATS_COLUMNS)


def stats_complete(spark: SparkSession, path: str, source: str, layout: Layout = ATMOS) -> bool:
    """True when ``path`` holds one row per variable of ``layout`` computed from ``source``."""
    df = spark.read.parquet(path)
    if "source" not in df.columns:
        return False
    row = df.agg(
        F.count("*").alias("rows"),
        F.count_distinct("role", "pos").alias("keys"),
        F.count_if(F.col("source") != F.lit(source)).alias("foreign"),
        F.count_if(F.col("role").isin("feature", "target")).alias("known"),
    ).first()
    want = layout.n_features + layout.n_targets
    return row["rows"] == want and row["keys"] == want and row["foreign"] == 0 and row["known"] == want


def get_or_compute_stats(
    spark: SparkSession, samples: DataFrame, path: str, layout: Layout = ATMOS, source: str | None = None
) -> DataFrame:
    """Statistics of ``samples``, reusing a complete saved table for the same input.

    Computes them (one scan) when no version of the table at ``path`` is
    complete and computed from these input files. Existing versions are never
    replaced or removed; the fresh table is a new one (see :func:`versions`).
    """
    source = source or input_fingerprint(samples)
    for version in versions(spark, path):
        if stats_complete(spark, version, source, layout):
            return spark.read.parquet(version).select(*STATS_COLUMNS)
    fresh = new_version(spark, path)
    save_stats(column_stats(samples, layout), fresh, source)
    return spark.read.parquet(fresh).select(*STATS_COLUMNS)


def to_wide(stats: DataFrame, role: str, layout: Layout = ATMOS) -> DataFrame:
    """Nine-row wide table of one role: ``stat`` then one column per variable."""
    names = layout.names(role)
    long = stats.where(F.col("role") == role).select(
        "name",
        F.explode(
            F.array(
                *[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value")) for s in WIDE_STATS]
            )
        ).alias("kv"),
    )
    wide = long.groupBy(F.col("kv.stat").alias("stat")).pivot("name", names).agg(
        F.first("kv.value")
    )
    return wide.select("stat", *names)


def save_wide(stats: DataFrame, path_by_role: dict[str, str], layout: Layout = ATMOS) -> None:
    """Write one wide statistics table per role; paths must be Parquet."""
    for role, path in path_by_role.items():
        _require_parquet(path)
    for role, path in path_by_role.items():
        to_wide(stats, role, layout).repartition(1).write.parquet(path)


def wide_to_long(wide: DataFrame, role: str, layout: Layout = ATMOS) -> DataFrame:
    """``(role, stat, pos, name, value)`` rows from a wide statistics table."""
    names = layout.names(role)
    cells = wide.select(
        "stat",
        F.posexplode(pack(names)).alias("pos", "value"),
    )
    name_arr = string_array(names)
    return cells.select(
        F.lit(role).alias("role"),
        "stat",
        F.col("pos").cast("int").alias("pos"),
        F.element_at(name_arr, F.col("pos") + 1).alias("name"),
        "value",
    )


def load_wide(spark: SparkSession, path_by_role: dict[str, str], layout: Layout = ATMOS) -> DataFrame:
    """Read wide statistics tables back into long ``(role, stat, pos, name, value)`` rows."""
    out = None
    for role, path in path_by_role.items():
        _require_parquet(path)
        part = wide_to_long(spark.read.parquet(path), role, layout)
        out = part if out is None else out.unionByName(part)
    return out


def long_to_stats(cells: DataFrame) -> DataFrame:
    """Pivot ``(role, stat, pos, name, value)`` back to the statistics table.

    ``n`` is not part of the wide layout and comes back NULL.
    """
    p = cells.groupBy("role", "pos", "name").pivot("stat", WIDE_STATS).agg(F.first("value"))
    return p.select(
        "role", "pos", "name", F.lit(None).cast("bigint").alias("n"), *WIDE_STATS
    )
