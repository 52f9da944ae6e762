"""Training samples delivered as Parquet, CSV and Arrow files, loaded into one clean table.

CSV files have a header line and follow RFC 4180: fields with commas, quotes
or line breaks are quoted, and quotes are doubled. An empty field is NULL, a
quoted empty one is empty text. Every value arrives unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.layout import ATMOS, Layout
from wideframe.sources.block_store import read_blocks, store_by_block
from wideframe.sources.tables import detect_format, distinct_samples, pack, read_table

CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False}
# Stands for a quoted empty field while a CSV file is read.
EMPTY = "<empty>\x7f"
META_COLUMNS = {
    "grid_col": "int",
    "sim_time": "timestamp",
    "block_id": "bigint",
    "source_file": "string",
    "ingested_at": "timestamp",
}


def read_csv_exactly(spark: SparkSession, path: str) -> DataFrame:
    """All columns of CSV files as text, as it stands there; fails if their header lines differ."""
    reader = spark.read.options(**CSV_OPTIONS, emptyValue=EMPTY)
    names = reader.csv(path).columns
    rows = reader.schema(", ".join(f"`{n}` string" for n in names)).csv(path)
    return rows.selectExpr(*[f"if(`{n}` = '{EMPTY}', '', `{n}`) AS `{n}`" for n in names])


def _packed(rows: DataFrame, layout: Layout) -> DataFrame:
    """Id, descriptive columns and the two value arrays, with their types."""

    def typed(name: str, kind: str) -> Column:
        return F.col(name).cast(kind).alias(name)

    return rows.select(
        typed(layout.id_col, "string"),
        *[typed(n, t) for n, t in META_COLUMNS.items()],
        pack(layout.features).alias("x"),
        pack(layout.targets).alias("y"),
    )


def load_deliveries(spark: SparkSession, paths: Sequence[str], out_path: str, layout: Layout = ATMOS) -> DataFrame:
    """Load files or folders of files into a new table stored by block, and return it.

    The suffix of each path tells its format; an unknown one is an error,
    before anything is read. Samples that come more than once, also in
    different formats, are kept once.
    """
    formats = {p: detect_format(p) for p in paths}
    parts = [read_csv_exactly(spark, p) if f == "csv" else read_table(spark, p, f) for p, f in formats.items()]
    rows = distinct_samples(reduce(DataFrame.unionByName, [_packed(part, layout) for part in parts]), layout)
    store_by_block(rows, out_path, layout.id_col, layout.block_col)
    return read_blocks(spark, out_path, block_col=layout.block_col).select(rows.columns)
