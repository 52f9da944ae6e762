"""Tables stored by block: one folder per block, so reading some blocks opens only their files.

A block is a set of rows that are drawn and read together. Rows that carry no
block get one from the file they lie in. Beside the rows lies a small table of
block sizes, from which blocks can be chosen without reading any rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.session import join_small

# A block with more rows is written as several files, by several tasks.
FILE_ROWS = 100_000


def with_file_blocks(table: DataFrame, block_rows: int = 100, block_col: str = "block_id") -> DataFrame:
    """``table``, just read from Parquet files, with runs of ``block_rows`` neighbouring rows as blocks.

    Only a file's last block may be shorter. Ids are hashes of the file's path
    and the place in it, so further files change none. ``origin`` tells what
    an id was made of, for :func:`store_by_block` to see that ids are distinct.
    """
    origin = F.struct(F.col("_metadata.file_path"), F.floor(F.col("_metadata.row_index") / block_rows).alias("run"))
    return table.select("*", origin.alias("origin")).withColumn(block_col, F.xxhash64("origin"))


def store_by_block(
    rows: DataFrame, path: str, id_col: str, block_col: str = "block_id", file_rows: int = FILE_ROWS
) -> None:
    """Write ``rows`` to a new folder, by block, and the blocks' sizes beside them.

    ``id_col`` deals the rows of a large block to its files.
    """
    origin = [F.min("origin").alias("a"), F.max("origin").alias("b")] if "origin" in rows.columns else []
    sizes = rows.groupBy(block_col).agg(F.count("*").alias("n"), *origin)
    if origin:
        clash = F.raise_error(F.concat(F.lit("two blocks share the id "), F.col(block_col).cast("string")))
        sizes = sizes.withColumn("n", F.when(F.col("a") == F.col("b"), F.col("n")).otherwise(clash.cast("bigint")))
    sizes.select(block_col, "n").write.parquet(f"{path}/sizes")
    large = rows.sparkSession.read.parquet(f"{path}/sizes").where(F.col("n") > file_rows)
    large = large.select(block_col, F.ceil(F.col("n") / file_rows).alias("n_files"))
    dealt = join_small(rows.drop("origin"), large, block_col, "left")
    file = F.pmod(F.xxhash64(id_col), F.coalesce("n_files", F.lit(1)))
    dealt.withColumn("file", file).repartition(block_col, "file").drop("file", "n_files").write.partitionBy(
        block_col
    ).parquet(f"{path}/rows")


def block_sizes(spark: SparkSession, path: str) -> DataFrame:
    """``block_id, n`` of a table stored by block."""
    return spark.read.parquet(f"{path}/sizes")


def read_blocks(
    spark: SparkSession, path: str, blocks: Sequence[int] | None = None, block_col: str = "block_id"
) -> DataFrame:
    """The rows of the given blocks, or of all; files of other blocks are not opened."""
    rows = spark.read.parquet(f"{path}/rows").withColumn(block_col, F.col(block_col).cast("bigint"))
    return rows if blocks is None else rows.where(F.col(block_col).isin(list(blocks)))
