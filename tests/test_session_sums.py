"""Chunked sums of task vectors and measured broadcasts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wideframe import session as ss
from wideframe.operators import vector_sum as vs


def _partials(spark, vectors, chunk):
    """One partial per made-up task vector, cut into chunks of ``chunk`` values."""
    import pyarrow as pa

    batches = [vs.partial_rows(v, n, tid, chunk) for tid, (v, n) in enumerate(vectors)]
    table = pa.Table.from_batches(batches)
    return spark.createDataFrame(table).repartition(5)


def test_sum_of_partials_equals_numpy(spark):
    rng = np.random.default_rng(5)
    size = 1_003
    vectors = [(rng.normal(size=size), int(rng.integers(1, 50))) for _ in range(150)]
    flat, n = vs.sum_partials(_partials(spark, vectors, chunk=97))
    assert n == sum(k for _, k in vectors)
    assert np.allclose(flat, np.sum([v for v, _ in vectors], axis=0), atol=1e-9)


def test_sum_of_no_partials_is_none(spark):
    empty = spark.createDataFrame([], vs.PARTIAL_SCHEMA)
    assert vs.sum_partials(empty) is None


def test_join_small_broadcasts_only_measured_small_sides(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(200).withColumnRenamed("id", "k")
        narrow = spark.range(10).withColumnRenamed("id", "k")
        wide = spark.range(10).select(F.col("id").alias("k"), F.array_repeat(F.lit(1.0), 1_000_000).alias("a"))

        def broadcasts(df):
            return "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()

        assert ss._estimated_bytes(wide, 100)[1] >= 80_000_000
        assert broadcasts(ss.join_small(big, narrow, "k"))
        assert not broadcasts(ss.join_small(big, wide, "k"))
        assert not broadcasts(ss.join_small(big, narrow, "k", limit=5))
        assert ss.join_small(big, wide, "k").count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_one_level_sum_when_tasks_are_few(spark):
    rng = np.random.default_rng(6)
    vectors = [(rng.normal(size=300), 1 + i) for i in range(vs.REDUCE_FAN_IN)]
    parts = _partials(spark, vectors, chunk=64)
    one, n1 = vs.sum_partials(parts, max_tasks=vs.REDUCE_FAN_IN)
    two, n2 = vs.sum_partials(parts)
    assert n1 == n2 == sum(k for _, k in vectors)
    assert np.allclose(one, two, atol=1e-9)


def test_salted_join_spreads_a_hot_key(spark):
    big = spark.range(8000).select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"))
    small = spark.createDataFrame([(0, "a"), (0, "b"), (3, "c")], "k long, v string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = ss.join_salted(big, small, "k", "id").withColumn("task", F.spark_partition_id())
        rows = joined.groupBy("task").count().collect()
        assert sum(r["count"] for r in rows) == 8001
        assert len(rows) == 4 and max(r["count"] for r in rows) < 4000
        want = big.join(small, "k")
        assert joined.drop("task").exceptAll(want.select(joined.drop("task").columns)).count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
