"""Trie of the turns that conversations have in common, with totals per subtree.

Every conversation becomes a path of turn digests. The paths are sorted and
dealt to shards by range, so a subtree is a run of neighbouring rows. The
paths at which the range partitioner splits form the skeleton of the trie:
only a prefix that two neighbouring shards share can have members in more
than one of them. Each shard finishes all its other nodes in one sweep; for
skeleton nodes it hands on partial totals, which Spark adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wideframe.llm.common import full_text, saved, words
from wideframe.session import cut_lineage

# One turn of a path: 16 bytes of a digest of role and text, 4 bytes with the number of words.
TURN_BYTES = 20
# Children of one parent looked up together, and bytes of ids in one row.
SIBLINGS = 1000
ID_BYTES = 1 << 20

NODE, PART, ENDS = 0, 1, 2
SWEEP_SCHEMA = pa.schema(
    [
        ("kind", pa.int32()),
        ("shard", pa.int32()),
        ("seq", pa.int64()),
        ("parent_seq", pa.int64()),
        ("sibling", pa.int64()),
        ("depth", pa.int64()),
        ("key", pa.binary()),
        ("parent_key", pa.binary()),
        ("is_last", pa.bool_()),
        ("words", pa.int64()),
        ("conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("ends", pa.binary()),
    ]
)
SWEEP_DDL = (
    "kind int, shard int, seq long, parent_seq long, sibling long, depth long, key binary, parent_key binary,"
    " is_last boolean, words long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " ends binary"
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path)``: the turns of each conversation as one string of fixed-size digests."""
    role, text = F.coalesce("role", F.lit("")), full_text()
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 32)
    n_words = F.lpad(F.hex(F.size(words(text))), 8, "0")
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.concat(digest, n_words).alias("digest")
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "digest")))
    paths = rows.groupBy("conv_id").agg(ordered.alias("turns"))
    paths = paths.select("conv_id", F.unhex(F.array_join(F.col("turns.digest"), "")).alias("path"))
    if conversations is None:
        return paths
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return ids.join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def _shared_turns(a: bytes, b: bytes) -> int:
    """Number of leading turns that two paths have in common."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * TURN_BYTES] == b[: middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """Names of the nodes at depth 0 to ``depth`` on a path, equal in all shards."""
    digest, keys = hashlib.sha256(), []
    for d in range(depth + 1):
        keys.append(digest.digest())
        digest.update(path[d * TURN_BYTES : (d + 1) * TURN_BYTES])
    return keys


class _Open:
    """A node whose members are still being read."""

    __slots__ = ("children", "conv_id", "ends", "key", "leaves", "members", "parent_key", "saved", "seq")

    def __init__(self, seq: int) -> None:
        self.seq = seq
        self.members = self.children = self.leaves = self.saved = 0
        self.conv_id: int | None = None
        self.ends = bytearray()
        self.key: bytes | None = None
        self.parent_key: bytes | None = None


class _Sweep:
    """Build the trie of one sorted shard; only the nodes of the current path are in memory."""

    def __init__(self, shard: int, shared_before: int, shared_after: int) -> None:
        self.shard, self.before, self.after = shard, shared_before, shared_after
        self.stack: list[_Open] = []
        self.path = b""
        self.opened = 0

    def _in_skeleton(self, depth: int) -> None:
        """Mark the nodes of the current path down to ``depth`` as shared with another shard."""
        keys = _prefix_keys(self.path, depth)
        for d, key in enumerate(keys):
            self.stack[d].key, self.stack[d].parent_key = key, keys[d - 1] if d else None

    def add(self, path: bytes, conv_id: int) -> Iterator[tuple]:
        first = not self.stack
        shared = -1 if first else _shared_turns(self.path, path)
        yield from self._close(shared)
        self.path = path
        while len(self.stack) <= len(path) // TURN_BYTES:
            self.stack.append(_Open(self.opened))
            self.opened += 1
        if first:
            self._in_skeleton(self.before)
        node = self.stack[-1]
        node.members += 1
        node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        node.ends += b",%d" % conv_id if node.ends else b"%d" % conv_id

    def finish(self) -> Iterator[tuple]:
        if self.stack:
            self._in_skeleton(self.after)
            yield from self._close(-1, last=True)

    def _close(self, shared: int, last: bool = False) -> Iterator[tuple]:
        while len(self.stack) > shared + 1:
            node = self.stack.pop()
            depth = len(self.stack)
            parent = self.stack[-1] if self.stack else None
            n_words = int.from_bytes(self.path[depth * TURN_BYTES - 4 : depth * TURN_BYTES], "big") if depth else 0
            place = (self.shard, node.seq, parent.seq if parent else None, parent.children if parent else 0, depth)
            if node.key is None:
                node.leaves = node.leaves or 1
                node.saved += (node.members - 1) * n_words
                ends = hashlib.sha256(node.ends).hexdigest().encode()
                kind, is_last = NODE, False
            else:
                kind, ends, is_last = PART, None, last and depth <= self.after
                for at in range(0, len(node.ends), ID_BYTES):
                    piece = bytes(node.ends[at : at + ID_BYTES])
                    yield (ENDS, self.shard, at, *[None] * 3, node.key, *[None] * 8, piece)
            totals = (node.conv_id, node.members, node.children, node.leaves, node.saved)
            yield (kind, *place, node.key, node.parent_key, is_last, n_words, *totals, ends)
            if parent:
                parent.members += node.members
                parent.conv_id = node.conv_id if parent.conv_id is None else min(parent.conv_id, node.conv_id)
                parent.leaves += node.leaves
                parent.saved += node.saved
                parent.children += node.key is None


def _sweeper(shared: dict[int, tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sweep a sorted shard; ``shared`` has the turns its first and last path share with its neighbours."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sweep = None
        for batch in batches:
            for shard, path, conv_id in zip(*(batch.column(c) for c in ("shard", "path", "conv_id")), strict=True):
                if sweep is None:
                    sweep = _Sweep(shard.as_py(), *shared[shard.as_py()])
                yield from sweep.add(path.as_py(), conv_id.as_py())
        if sweep is not None:
            yield from sweep.finish()

    def packed(held: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*held, strict=True), SWEEP_SCHEMA.types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, schema=SWEEP_SCHEMA)

    def sweep_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in rows(batches):
            held.append(row)
            if len(held) == 10_000:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    return sweep_shard


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined pieces of each key; pieces come sorted by key, shard and place."""
    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
    key, shard, digest = None, None, hashlib.sha256()
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["key"] != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = row["key"], hashlib.sha256()
            elif row["shard"] != shard:
                digest.update(b",")
            shard = row["shard"]
            digest.update(row["ends"])
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], schema=schema)
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], schema=schema)


def _skeleton(swept: DataFrame) -> DataFrame:
    """The skeleton's nodes with their totals over all shards.

    What a skeleton node adds to its ancestors is noted once, on the last
    path of one shard, so sums from the end of each such path give the
    subtrees' totals without walking the trie.
    """
    parts = swept.where(F.col("kind") == PART)
    merged = parts.groupBy("key", "parent_key", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.min(F.when(F.col("is_last"), F.col("shard"))).alias("owner"),
    )
    inner = merged.where("parent_key IS NOT NULL").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("inner"))
    merged = merged.join(inner, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("inner", F.lit(0)))
    own = merged.select(
        F.col("owner").alias("shard"),
        "depth",
        (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("tokens"),
    )
    below = Window.partitionBy("shard").orderBy(F.desc("depth"))
    added = (
        parts.where("is_last")
        .select("shard", "depth", "key")
        .join(own, ["shard", "depth"], "left")
        .select("key", F.sum("leaf").over(below).alias("leaves"), F.sum("tokens").over(below).alias("tokens"))
        .groupBy("key")
        .agg(F.coalesce(F.sum("leaves"), F.lit(0)).alias("leaves"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
    )
    pieces = swept.where(F.col("kind") == ENDS).select("key", "shard", "seq", "ends")
    ends = pieces.repartition("key").sortWithinPartitions("key", "shard", "seq").mapInArrow(
        _joined_digests, "key binary, ends_sha256 string"
    )
    return (
        merged.join(added, "key")
        .join(ends, "key", "left")
        .withColumn("n_leaves", F.col("n_leaves") + F.col("leaves"))
        .withColumn("saved_tokens", F.col("saved_tokens") + F.col("tokens"))
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    Returns ``conv_id`` (the smallest member, which with ``depth`` names the
    node), ``depth``, ``parent_conv_id``, ``n_convs`` (conversations that
    start this way), ``n_children``, ``n_leaves`` and ``saved_tokens`` (words
    that need no second computation when shared turns are computed once, over
    the whole subtree) and ``ends_sha256`` (digest of the ids of the
    conversations that end here).

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.
    Null roles and texts count as empty, null turns come first, rows with
    equal ``turn`` are ordered by role and by a digest of the text, repeated
    rows are turns of their own, and rows without ``conv_id`` belong to no
    conversation. ``conversations`` may list ids that have no turns. No
    conversations give no rows. One conversation takes 20 bytes a turn,
    however long its texts.
    """
    paths = conversation_paths(turns, conversations)
    n = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = cut_lineage(
        paths.repartitionByRange(n, "path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .withColumn("shard", F.spark_partition_id())
    )
    # One row per shard: how far its last path runs along the next one's first.
    ranges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    following = F.lead("first").over(Window.orderBy("shard"))
    shared_turns = F.udf(lambda a, b: -1 if b is None else _shared_turns(a, b), "int")
    after = ranges.select("shard", "last", following.alias("next")).select("shard", shared_turns("last", "next").alias("after"))
    shared, before = {}, -1
    for row in sorted(after.collect()):
        shared[row["shard"]] = (before, row["after"])
        before = row["after"]

    swept = saved(shards.mapInArrow(_sweeper(shared), SWEEP_DDL), "prefix-trie")
    skeleton = saved(_skeleton(swept), "prefix-skeleton")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]

    # Parents are looked up in blocks of children, so no parent is a hot key.
    nodes = swept.where(F.col("kind") == NODE)
    parts = swept.where((F.col("kind") == PART) & (F.col("n_children") > 0)).select("shard", "seq", "n_children", "key")
    parents = (
        nodes.where("n_children > 0")
        .select("shard", "seq", "n_children", "conv_id")
        .unionByName(parts.join(skeleton.select("key", "conv_id"), "key").drop("key"))
        .select(
            "shard",
            F.col("seq").alias("parent_seq"),
            F.explode(F.sequence(F.lit(0), F.floor((F.col("n_children") - 1) / SIBLINGS))).alias("block"),
            F.col("conv_id").alias("parent_conv_id"),
        )
    )
    finished = (
        nodes.withColumn("block", F.floor(F.col("sibling") / SIBLINGS))
        .withColumn("ends_sha256", F.col("ends").cast("string"))
        .join(parents, ["shard", "parent_seq", "block"], "left")
        .select(*columns)
    )
    above = skeleton.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return finished.unionByName(skeleton.join(above, "parent_key", "left").select(*columns))
