"""Samples delivered in several formats, and tables stored by block."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from wideframe.layout import Block, Layout
from wideframe.plans import subsets
from wideframe.sources.block_store import block_sizes, read_blocks, store_by_block, with_file_blocks
from wideframe.sources.deliveries import load_deliveries

TINY = Layout((Block("f", True),), (Block("t", False),), levels=2)
SCHEMA = (
    "sample_id string, grid_col int, sim_time timestamp, block_id bigint, source_file string,"
    " ingested_at timestamp, f_0 double, f_1 double, t double"
)
# Made-up paths with everything that CSV has to quote.
PATHS = ["a, b", 'say "hi"', "two\nlines", "two\r\nlines", " spaces  ", "", "back\\slash\\", 'ends in "', "é\t", "NaN", "''"]


def write_csv(df, path):
    options = {"escape": '"', "header": True, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    df.write.options(**options, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def test_formats_make_one_table_without_copies(spark, tmp_path):
    at = dt.datetime(2031, 5, 6, 7, 8, 9, 123456)
    values = [0.1 + 0.2, 5e-324, -0.0, math.nan, None, 1.7976931348623157e308, math.inf]
    rows = [(f"s{i}", i, at, i // 4, p, at, values[i % 7], values[(i + 3) % 7], 1 / (i + 1)) for i, p in enumerate(PATHS)]
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv(df.where("grid_col >= 2"), f"{tmp_path}/b.csv")
    df.where("grid_col < 4").write.parquet(f"{tmp_path}/a.parquet")
    got = load_deliveries(spark, [f"{tmp_path}/a.parquet", f"{tmp_path}/b.csv"], f"{tmp_path}/out", TINY)
    assert got.columns == ["sample_id", "grid_col", "sim_time", "block_id", "source_file", "ingested_at", "x", "y"]
    want = sorted(repr((*r[:6], [r[6], r[7]], [r[8]])) for r in rows)
    assert sorted(repr(tuple(r)) for r in got.collect()) == want


def test_unknown_formats_and_differing_headers_fail(spark, tmp_path):
    with pytest.raises(ValueError, match="format"):
        load_deliveries(spark, [f"{tmp_path}/a.parquet", f"{tmp_path}/b.json"], f"{tmp_path}/out", TINY)
    folder = tmp_path / "c.csv"
    folder.mkdir()
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    line = "s{},1,2031-01-01,1,x,2031-01-01,1,2,3\n"
    (folder / "1.csv").write_text(",".join(names) + "\n" + line.format(1))
    (folder / "2.csv").write_text(",".join(names[:-2] + names[:-3:-1]) + "\n" + line.format(2))
    with pytest.raises(Exception, match="(?i)header"):
        load_deliveries(spark, [str(folder)], f"{tmp_path}/out", TINY)


def test_reading_blocks_opens_only_their_files(spark, tmp_path):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2000, 7).otherwise(F.col("id") % 5).cast("bigint").alias("block_id"))
    store_by_block(rows, str(tmp_path), "id", file_rows=300)
    assert {r["block_id"]: r["n"] for r in block_sizes(spark, str(tmp_path)).collect()} == {7: 2000} | dict.fromkeys(range(5), 200)
    two = read_blocks(spark, str(tmp_path), [1, 3])
    assert {re.search(r"block_id=(\d+)", f)[1] for f in two.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]} == {"1", "3"}
    plan = two._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    large = read_blocks(spark, str(tmp_path), [7])
    assert large.count() == 2000 and len(large.inputFiles()) > 4
    assert sorted(r["id"] for r in read_blocks(spark, str(tmp_path)).collect()) == list(range(3000))


def test_blocks_of_files_are_stable(spark, tmp_path):
    source = f"{tmp_path}/in"
    spark.range(250).coalesce(1).write.parquet(source)
    before = {r["id"]: r["block_id"] for r in with_file_blocks(spark.read.parquet(source), 100).collect()}
    assert [len({before[i] for i in part}) for part in (range(100), range(100, 200), range(200, 250), range(250))] == [1, 1, 1, 3]
    spark.range(250, 300).coalesce(1).write.mode("append").parquet(source)
    after = {r["id"]: r["block_id"] for r in with_file_blocks(spark.read.parquet(source), 100).collect()}
    assert before.items() <= after.items() and len(set(after.values())) == 4


def test_drawn_blocks_come_whole(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.1"
    drawn = subsets.read_blocks_job(spark, d, block_rows=40, k=3, out_path=f"{tmp_path}/a")
    sizes = {(r["block_id"], r["n"], r["rows"]) for r in drawn.groupBy("block_id", "n").agg(F.count("*").alias("rows")).collect()}
    assert len(sizes) == 3 and all(n == rows for _, n, rows in sizes)
    with pytest.raises(ValueError, match="blocks"):
        subsets.read_blocks_job(spark, d, block_rows=40, k=300, out_path=f"{tmp_path}/b")
