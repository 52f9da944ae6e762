"""Reading sample tables and preparing them for the operators.

Formats are chosen by file suffix (or an explicit ``fmt``): Parquet, CSV
with a header row, and Arrow IPC (``.arrow`` / ``.feather``) through the
Arrow data source in :mod:`wideframe.sources.arrow_ipc`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideframe.layout import ATMOS, Layout

_SUFFIX_FORMATS = {
    ".parquet": "parquet",
    ".pq": "parquet",
    ".csv": "csv",
    ".arrow": "arrow",
    ".feather": "arrow",
    ".ipc": "arrow",
}


def detect_format(path: str) -> str:
    """Format of ``path`` from its suffix; raises ``ValueError`` if unknown."""
    p = path.rstrip("/").lower()
    for suffix, fmt in _SUFFIX_FORMATS.items():
        if p.endswith(suffix):
            return fmt
    raise ValueError(f"cannot tell the format of {path!r}; pass fmt=")


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read a table in Parquet, CSV (header row) or Arrow IPC format."""
    fmt = fmt or detect_format(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        reader = spark.read.option("header", True)
        if schema is not None:
            reader = reader.schema(schema)
        else:
            reader = reader.option("inferSchema", True)
        return reader.csv(path)
    if fmt == "arrow":
        from wideframe.sources.arrow_ipc import register_arrow_source

        register_arrow_source(spark)
        reader = spark.read.format("arrow_ipc")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
    raise ValueError(f"unsupported format {fmt!r}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def valid(c: Column) -> Column:
    """NULL for missing values: NULL and NaN both count as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def pack(cols: list[str]) -> Column:
    """Dense ``array<double>`` of the given columns, in order.

    Built as one SQL expression so a 924-column pack costs one call into
    the JVM instead of thousands.
    """
    return F.expr("array(" + ", ".join(f"CAST(`{c}` AS DOUBLE)" for c in cols) + ")")


def string_array(values: list[str]) -> Column:
    """Constant ``array<string>`` as one SQL expression."""
    return F.expr("array(" + ", ".join("'" + v.replace("'", "\\'") + "'" for v in values) + ")")


def distinct_samples(df: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """One row per sample id.

    Rows with equal ids are exact copies, so any representative will do.
    Spark plans this as a hash aggregate on the id with a map-side partial
    step, so copies within a partition are dropped before the shuffle, and
    the output stays hash-partitioned by id for later joins on it.
    Select the needed columns (or pack them) before calling, so the
    shuffle carries only what the job reads.
    """
    return df.dropDuplicates([layout.id_col])


def packed_samples(
    df: DataFrame,
    layout: Layout = ATMOS,
    keep: tuple[str, ...] = (),
    features: bool = True,
    targets: bool = True,
    distinct: bool = True,
) -> DataFrame:
    """``id, *keep, x array<double>, y array<double>`` per sample.

    Packing happens before the de-duplicating shuffle, so the exchange moves
    two compact arrays instead of 924 separate columns.
    """
    sel = [F.col(layout.id_col), *[F.col(k) for k in keep]]
    if features:
        sel.append(pack(layout.features).alias("x"))
    if targets:
        sel.append(pack(layout.targets).alias("y"))
    out = df.select(*sel)
    return distinct_samples(out, layout) if distinct else out


def wide_schema(layout: Layout = ATMOS) -> T.StructType:
    """Schema of a wide sample table: id, features and targets as doubles."""
    fields = [T.StructField(layout.id_col, T.StringType())]
    fields += [T.StructField(n, T.DoubleType()) for n in layout.features + layout.targets]
    return T.StructType(fields)
