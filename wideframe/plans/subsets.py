"""Jobs that split, batch and sample the distinct training samples.

Parameters default to the training setup: an 80/20 split with seed 2024,
1,024-row training batches, 4,096-row block batches and a 16,348-row
calibration draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.layout import ATMOS
from wideframe.operators import sampling as sp
from wideframe.plans.profiling import samples
from wideframe.session import join_small, new_output_dir
from wideframe.sources.block_store import block_sizes, read_blocks, store_by_block, with_file_blocks
from wideframe.sources.tables import load, pack

SEED = 2024


def ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.distinct_ids(samples(spark, data_dir), ATMOS)


def train_val_split_job(spark: SparkSession, data_dir: str, fraction: float = 0.8, seed: int = SEED) -> DataFrame:
    """Seeded split of the distinct samples into exactly floor(0.8 N) train and the rest val."""
    return sp.train_val_split(ids(spark, data_dir), fraction, seed, ATMOS)


def assign_batches_job(
    spark: SparkSession, data_dir: str, epoch: int = 0, seed: int = SEED, batch_size: int = 1024
) -> DataFrame:
    """Batch ids of every sample for one epoch: shuffled for training, id order for validation."""
    split = sp.train_val_split(ids(spark, data_dir), 0.8, seed, ATMOS)
    return sp.assign_batches(split, epoch, seed, batch_size, ATMOS)


def sample_blocks_job(spark: SparkSession, data_dir: str, k: int | None = None, seed: int = SEED) -> DataFrame:
    """All samples of k uniformly chosen blocks (every block by default)."""
    return sp.sample_blocks(ids(spark, data_dir), k, seed, ATMOS)


def read_blocks_job(
    spark: SparkSession,
    data_dir: str,
    block_rows: int = 100,
    blocks: list[int] | None = None,
    k: int | None = None,
    seed: int = SEED,
    out_path: str | None = None,
) -> DataFrame:
    """Store the rows to score in blocks of neighbouring rows, then read the chosen ones.

    ``blocks`` lists ids, or ``k`` draws so many blocks; by default all are read.
    """
    out = out_path or new_output_dir(spark, "input_blocks")
    store_by_block(with_file_blocks(load(spark, data_dir, "test_inputs"), block_rows, ATMOS.block_col), out, ATMOS.id_col)
    sizes = block_sizes(spark, out)
    if k is not None:
        blocks = [r[0] for r in sp.choose_blocks(sizes, k, seed, layout=ATMOS).collect()]
    rows = read_blocks(spark, out, blocks, ATMOS.block_col)
    rows = rows.select(ATMOS.id_col, ATMOS.block_col, pack(ATMOS.features).alias("x"))
    return join_small(rows, sizes, ATMOS.block_col).select(ATMOS.id_col, ATMOS.block_col, "n", "x")


def sample_rows_job(
    spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED, blocks=None
) -> DataFrame:
    """Exactly n distinct samples drawn without replacement (default: half of them)."""
    d = ids(spark, data_dir)
    if n is None:
        n = d.count() // 2
    return sp.sample_rows(d, n, seed, blocks, ATMOS)


def bootstrap_rows_job(spark: SparkSession, data_dir: str, n: int = 16348, seed: int = SEED) -> DataFrame:
    """The calibration draw: n samples uniformly with replacement."""
    return sp.bootstrap_rows(ids(spark, data_dir), n, seed, ATMOS)


def quota_subset_job(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """The same number of samples from every block (default quota: the smallest block's size)."""
    d = ids(spark, data_dir)
    if n is None:
        n = _largest_feasible(d)
    return sp.quota_subset(d, n, seed, ATMOS)


def subset_top_up_job(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """Block quotas topped up to exactly n rows from one random block.

    The default n asks for half of the smallest block from every block plus
    a remainder that any block can supply.
    """
    d = ids(spark, data_dir)
    if n is None:
        b, smallest = _block_extent(d)
        q = smallest // 2
        n = q * b + min(b - 1, smallest - q)
    return sp.subset_top_up(d, n, seed, ATMOS)


def sample_batches_job(
    spark: SparkSession, data_dir: str, rounds: int = 3, k: int | None = None,
    batch_size: int = 4096, seed: int = SEED,
) -> DataFrame:
    """Random full batches drawn in rounds from k blocks per round (default: half the blocks)."""
    d = ids(spark, data_dir)
    if k is None:
        k = max(1, d.select(ATMOS.block_col).distinct().count() // 2)
    return sp.sample_batches(d, rounds, k, batch_size, seed, ATMOS)


def _block_extent(d: DataFrame) -> tuple[int, int]:
    """Number of blocks and the size of the smallest one."""
    sizes = d.groupBy(ATMOS.block_col).agg(F.count("*").alias("size"))
    row = sizes.agg(F.count("*").alias("B"), F.min("size").alias("m")).first()
    return int(row["B"]), int(row["m"])


def _largest_feasible(d: DataFrame) -> int:
    """Largest n whose per-block quota every block can fill: B times the smallest block."""
    b, smallest = _block_extent(d)
    return b * smallest


def write_subset_job(
    spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED, out_path: str | None = None
) -> DataFrame:
    """Write a block-quota subset of the samples with all their columns and read it back.

    Each chosen sample is written once (copies dropped); the default size
    is half of the smallest block from every block, topped up to n.
    """
    d = ids(spark, data_dir)
    if n is None:
        b, smallest = _block_extent(d)
        q = smallest // 2
        n = q * b + min(b - 1, smallest - q)
    chosen = sp.subset_top_up(d, n, seed, ATMOS).select("sample_id")
    rows = join_small(samples(spark, data_dir), chosen, "sample_id", "left_semi").dropDuplicates(["sample_id"])
    out = out_path or new_output_dir(spark, "subset") + "/subset.parquet"
    rows.write.parquet(out)
    return spark.read.parquet(out)
