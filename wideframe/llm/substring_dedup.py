"""Remove long passages that an earlier document already has.

The edges of a token De Bruijn graph are the runs of ``WINDOW`` consecutive
words. Neighbouring edges of one document that share their smallest inner
k-mer form one path (the usual super-k-mer compaction), so a text of n words
becomes about n / 18 rows instead of n. A path whose words also stand in an
earlier document is repeated as a whole. Where a k-mer has paths of different
words, the first document of each such path lists its single edges, and these
are compared with each other. Words are compared by 128-bit BLAKE2 digests of
the words themselves; k-mer hashes only say what to compare. All groups are
plain minima, which tasks combine before the shuffle, so a passage or k-mer
that stands in very many documents fills no task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.llm.common import full_text, read_documents, saved

WINDOW = 50
INNER = 16  # words of the k-mers by which windows are grouped
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, base))), dtype=np.uint64)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, from one running polynomial sum modulo 2**64."""
    n = len(values)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(values * _powers(BASE, n)[:n], dtype=np.uint64)))
    return _mix((sums[ends] - sums[starts]) * _powers(INVERSE, n)[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of a text."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return _range_hashes(data.astype(np.uint64) + np.uint64(1), edges[::2], edges[1::2])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    result, have = values, 1
    while have < width:
        step = min(have, width - have)
        result = np.minimum(result[:-step], result[step:])
        have += step
    return result


def paths(text: bytes, window: int = WINDOW, inner: int = INNER) -> tuple[np.ndarray, np.ndarray]:
    """Compacted paths of a text: their k-mers, and the first edge of each with the number of edges at the end."""
    words = word_hashes(text)
    n = len(words) - window + 1
    if n < 1:
        return np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
    at = np.arange(len(words) - inner + 1)
    least = _sliding_min(_range_hashes(words, at, at + inner), window - inner + 1)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return least[first].view(np.int64), np.concatenate((first, [n]))


def _digests(text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Digest of the words ``start .. end-1`` for each pair, whatever space stands between them."""
    words = text.split()
    joined = b" ".join(words)
    at = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)))
    return [
        blake2b(joined[a:b], digest_size=16).digest() for a, b in zip(at[starts].tolist(), (at[ends] - 1).tolist())
    ]


def _path_rows(documents: DataFrame, window: int) -> DataFrame:
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            for doc_id, value in zip(b["doc_id"].to_pylist(), b["text"]):
                text = value.as_py().encode()
                kmers, first = paths(text, window)
                if len(kmers):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(kmers),
                            pa.array(_digests(text, first[:-1], first[1:] + window - 1), pa.binary()),
                            pa.array(np.full(len(kmers), doc_id, dtype=np.int64)),
                            pa.array(first[:-1].astype(np.int32)),
                            pa.array(first[1:].astype(np.int32)),
                        ],
                        names=["kmer", "digest", "doc_id", "start", "end"],
                    )

    return documents.mapInArrow(batches, "kmer long, digest binary, doc_id long, start int, end int")


def _edge_rows(documents: DataFrame, window: int) -> DataFrame:
    """Every single edge on the paths of the k-mers in ``kmers``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            for doc_id, value, wanted in zip(b["doc_id"].to_pylist(), b["text"], b["kmers"]):
                text = value.as_py().encode()
                kmers, first = paths(text, window)
                chosen = np.isin(kmers, wanted.values.to_numpy(zero_copy_only=False))
                start = np.flatnonzero(np.repeat(chosen, np.diff(first)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(_digests(text, start, start + window), pa.binary()),
                        pa.array(np.full(len(start), doc_id, dtype=np.int64)),
                        pa.array(start.astype(np.int32)),
                        pa.array((start + 1).astype(np.int32)),
                    ],
                    names=["digest", "doc_id", "start", "end"],
                )

    return documents.mapInArrow(batches, "digest binary, doc_id long, start int, end int")


def _later(rows: DataFrame, firsts: DataFrame, keys: list[str]) -> DataFrame:
    """Spans of ``rows`` whose key has an earlier document in ``firsts``."""
    shared = firsts.where("first_doc < last_doc").select(*keys, "first_doc")
    return rows.join(shared, keys).where("doc_id > first_doc").select("doc_id", "start", "end")


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans ``(doc_id, start, end)`` of edges that also start in a document with a smaller id."""
    ends = F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    found = saved(_path_rows(documents, window), "text-paths")
    variants = saved(found.groupBy("kmer", "digest").agg(*ends), "path-variants")
    # Later copies of a path are repeated as a whole, so only its first document needs a closer look.
    mixed = saved(
        variants.groupBy("kmer").agg(F.min("first_doc").alias("a"), F.max("first_doc").alias("b")).where("a < b").select("kmer"),
        "mixed-kmers",
    )
    closer = (
        variants.join(mixed, "kmer", "left_semi")
        .groupBy(F.col("first_doc").alias("doc_id"))
        .agg(F.collect_set("kmer").alias("kmers"))
    )
    edges = saved(_edge_rows(documents.join(closer, "doc_id"), window), "text-edges")
    edge_firsts = saved(edges.groupBy("digest").agg(*ends).where("first_doc < last_doc"), "repeated-edges")
    return _later(found, variants, ["kmer", "digest"]).union(_later(edges, edge_firsts, ["digest"]))


def _remove(rows: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for b in rows:
        out = []
        for text, spans in zip(b["text"], b["spans"]):
            words = text.as_py().encode().split()
            keep = np.ones(len(words), dtype=bool)
            for s in spans.as_py() or ():
                keep[s["start"] : s["end"] + window - 1] = False
            kept = [w for w, k in zip(words, keep.tolist()) if k]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        n_words, n_removed, kept_text = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [b["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_text, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the passages that documents with smaller ids have.

    One row per row of ``documents``: ``doc_id, n_words, n_removed,
    kept_text`` (kept words joined by one space). A word goes when it lies in
    a run of ``window`` words that also stands in a document with a smaller
    id; runs are judged on the input. Null texts count as empty, shorter texts
    stay whole, repeats inside one document stay, and rows with a null id
    stay whole.
    """
    texts = documents.select("doc_id", full_text().alias("text"))
    spans = repeated_spans(texts.where("doc_id IS NOT NULL"), window)
    # A text has far fewer spans than words, so one row can hold them.
    per_document = saved(
        spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans"
    )
    return texts.join(per_document, "doc_id", "left").mapInArrow(
        lambda rows: _remove(rows, window), "doc_id long, n_words long, n_removed long, kept_text string"
    )


def remove_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and SHA-256 of what is left of every document."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
