"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits agree, in one of
their two halves, up to a single bit. Each half therefore has its own table;
a fingerprint looks up its own half and the 32 halves one bit away, and the
whole distance of what it finds is checked.

All joins are between tables that grow with the documents. Stored ids compress
so well that Spark would take such a table for small and build it on the driver
for a broadcast; merge hints keep it on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.llm.common import read_documents, saved
from wideframe.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is set if over half the shingle hashes have it.

    A text of fewer than ``size`` words is one shingle; without words the
    fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(size, len(words)) - 1
    spans = zip(starts[: len(words) - k].tolist(), ends[k:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), dtype="<u8", count=len(words) - k)
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].view(np.uint8), bitorder="little").reshape(-1, 64)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint ``fp`` (as a signed long) of every row."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            fps = np.fromiter((fingerprint(t.as_py(), size) for t in b["text"]), dtype="<u8", count=b.num_rows)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(fps.view("<i8"))], names=["doc_id", "fp"])

    source = documents.select("doc_id", "text")
    return source.mapInArrow(batches, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fp long")


def _half(which: int) -> Column:
    return F.shiftrightunsigned("fp", 32 * which).bitwiseAND(F.lit(0xFFFFFFFF))


def near_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(u, v)`` of rows ``(node, fp)`` whose distinct fingerprints differ in up to ``max_bits`` bits.

    Up to three bits: at two halves, one of them is at most one bit away.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two tables with one-bit balls find distances up to 3")
    halves = F.explode(F.array(*[F.struct(F.lit(h).alias("half"), _half(h).alias("key")) for h in (0, 1)]))
    table = fingerprints.select("node", "fp", halves.alias("t")).select("node", "fp", "t.*")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b) for b in range(32)])
    ball = table.select(
        F.col("node").alias("u"), F.col("fp").alias("a"), "half", F.explode(flips).alias("flip"), "key"
    ).select("u", "a", "half", F.col("key").bitwiseXOR(F.col("flip")).alias("key"))
    found = ball.join(table.hint("merge"), ["half", "key"])
    near = found.where((F.col("a") < F.col("fp")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("fp"))) <= max_bits))
    return near.select("u", F.col("node").alias("v")).distinct()


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every document.

    One row per row of ``documents``: ``doc_id, fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` that links of at most
    ``max_bits`` differing bits reach. Equal fingerprints are joined first, so
    any number of copies counts as one node. Documents without words have
    fingerprint zero and are linked like any other. Documents are taken to
    have distinct ids; those with a null id keep a null component unless a
    copy has one.
    """
    prints = saved(with_fingerprints(documents, size), "fingerprints")
    nodes = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    known = nodes.where("node IS NOT NULL")
    components = connected_components(near_pairs(known, max_bits))
    named = nodes.join(components.hint("merge"), "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named.hint("merge"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_documents(spark, data_dir))
