"""Seeded splits, batches and samples: exact sizes, determinism and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wideframe.operators import sampling as sp


@pytest.fixture(scope="module")
def ids(spark, data_root):
    # sf0.1 has several blocks of very different sizes.
    s = spark.read.parquet(f"{data_root}/sf0.1/atmos_samples.parquet")
    return sp.distinct_ids(s).cache()


def test_split_sizes_and_determinism(ids):
    n = ids.count()
    a = sp.train_val_split(ids, 0.8, 2024)
    counts = dict(a.groupBy("split").count().collect())
    assert counts["train"] == int(0.8 * n) and counts["train"] + counts["val"] == n
    b = sp.train_val_split(ids.repartition(7), 0.8, 2024)
    assert sorted(a.collect()) == sorted(b.collect())
    c = sp.train_val_split(ids, 0.8, 1)
    assert sorted(a.collect()) != sorted(c.collect())


def test_batches_are_full_and_validation_fixed(ids):
    split = sp.train_val_split(ids, 0.8, 2024)
    e0 = sp.assign_batches(split, 0, 2024, batch_size=100)
    e1 = sp.assign_batches(split, 1, 2024, batch_size=100)
    for e in (e0, e1):
        sizes = e.groupBy("split", "batch_id").count().collect()
        for split_name in ("train", "val"):
            s = sorted((r["batch_id"], r["count"]) for r in sizes if r["split"] == split_name)
            assert all(c == 100 for _, c in s[:-1])
    v0 = sorted((r["sample_id"], r["batch_id"]) for r in e0.where("split = 'val'").collect())
    v1 = sorted((r["sample_id"], r["batch_id"]) for r in e1.where("split = 'val'").collect())
    assert v0 == v1
    val = e0.where("split = 'val'").orderBy("sample_id").collect()
    assert [r["batch_id"] for r in val] == sorted(r["batch_id"] for r in val)
    t0 = dict((r["sample_id"], r["batch_id"]) for r in e0.where("split = 'train'").collect())
    t1 = dict((r["sample_id"], r["batch_id"]) for r in e1.where("split = 'train'").collect())
    assert t0 != t1


def test_block_and_row_samples(ids):
    blocks = sp.sample_blocks(ids, 2, 5)
    chosen = {r["block_id"] for r in blocks.select("block_id").distinct().collect()}
    assert len(chosen) == 2
    assert blocks.count() == ids.where(F.col("block_id").isin(list(chosen))).count()
    with pytest.raises(ValueError):
        sp.sample_blocks(ids, 99, 5)
    rows = sp.sample_rows(ids, 250, 9)
    assert rows.count() == 250 and rows.select("sample_id").distinct().count() == 250
    assert sorted(rows.collect()) == sorted(sp.sample_rows(ids, 250, 9).collect())
    some = sp.sample_rows(ids, 10, 9, blocks=list(chosen))
    assert {r["block_id"] for r in some.collect()} <= chosen
    with pytest.raises(ValueError):
        sp.sample_rows(ids, 10**6, 9)


def test_bootstrap_draws(ids):
    d = sp.bootstrap_rows(ids, 5000, 3)
    rows = d.collect()
    assert len(rows) == 5000 and len({r["draw"] for r in rows}) == 5000
    assert len({r["sample_id"] for r in rows}) < 5000  # with replacement, repeats occur
    assert sorted(rows) == sorted(sp.bootstrap_rows(ids, 5000, 3).collect())


def test_quota_and_top_up(ids):
    sizes = dict(ids.groupBy("block_id").count().collect())
    b, smallest = len(sizes), min(sizes.values())
    q = sp.quota_subset(ids, b * 10 + 3, 4)
    per = dict(q.groupBy("block_id").count().collect())
    assert set(per.values()) == {10} and len(per) == b
    with pytest.raises(ValueError):
        sp.quota_subset(ids, b * (smallest + 1), 4)
    t = sp.subset_top_up(ids, b * 10 + 3, 4).collect()
    assert len(t) == b * 10 + 3 and len({r["sample_id"] for r in t}) == len(t)
    top = [r for r in t if r["part"] == "top_up"]
    assert len(top) == 3 and len({r["block_id"] for r in top}) == 1


def test_sample_batches_are_full_and_from_round_blocks(ids):
    out = sp.sample_batches(ids, rounds=2, k=2, batch_size=50, seed=11)
    rows = out.collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault((r["round"], r["batch_id"]), []).append(r)
    assert by_batch
    for (rnd, _), members in by_batch.items():
        assert len(members) == 50 and len({m["sample_id"] for m in members}) == 50
    for rnd in {k[0] for k in by_batch}:
        blocks = {r["block_id"] for r in rows if r["round"] == rnd}
        assert len(blocks) <= 2
        total = ids.where(F.col("block_id").isin(list(blocks))).count()
        n_batches = len({k for k in by_batch if k[0] == rnd})
        assert n_batches == total // 50 or len(blocks) < 2
