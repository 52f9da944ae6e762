"""Phrases whose words stand together far more often than their parts would.

Every task counts the phrases of its documents in tries over word ids: the
leaves are hash tables, and one that grows large bursts into a table per next
digit of the ids. When a task holds too many phrases, its largest subtrees
leave it as sorted runs of partial counts, which Spark's shuffle merges.

Pairs are counted first. A phrase of three words can only be frequent if both
its pairs are, so a second pass counts just those, known by a bit table of
fixed size. The table may let rare phrases pass, which costs time but changes
no result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wideframe.llm.common import indices, read_documents, saved

UNKNOWN_LANG = "und"
MIN_COUNT = 10
TOP_PHRASES = 2000
# A phrase is dropped when a longer one accounts for this share of its places, in percent.
INSIDE_PERCENT = 50
SCORE_SCALE = 1_000_000

# Memory of one task: phrases held before subtrees are spilled, words known
# before everything is, entries of one hash table before it bursts, and bytes
# of text split into words at a time.
HELD_PHRASES = 1_500_000
HELD_WORDS = 1_000_000
BURST_SIZE = 65_536
CHUNK_BYTES = 1 << 20
# Parts that make up more than this share of all words are broadcast: at most
# this many for each length.
BUSY_PARTS = 50_000

# A language's phrases are ranked in so many shares before the final ranking.
SHARES = 32

# A phrase is one number: three word ids of 21 bits, unused ones zero.
ID_BITS = 21
DIGIT_BITS = 7
SKIP, END = 1, 2  # ids of the gap between two spaces and of the end of a piece
PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
FILTER_BITS = 27


class _Node:
    """Counts of the phrases that share their leading digits."""

    __slots__ = ("children", "shift", "table")

    def __init__(self, shift: int) -> None:
        self.shift = shift
        self.table: Counter[int] = Counter()
        self.children: dict[int, _Node] | None = None

    def add(self, phrases: np.ndarray, burst_size: int) -> int:
        """Count sorted phrases; returns how many are new."""
        if self.children is not None:
            return sum(self._child(d).add(part, burst_size) for d, part in self._parts(phrases))
        before = len(self.table)
        self.table.update(phrases.tolist())
        new = len(self.table) - before
        if len(self.table) > burst_size and self.shift > 0:
            keys, counts = self.items()
            self.table, self.children = Counter(), {}
            at = 0
            for digit, part in self._parts(keys):
                self._child(digit).table = Counter(dict(zip(part.tolist(), counts[at : at + len(part)].tolist(), strict=True)))
                at += len(part)
        return new

    def _child(self, digit: int) -> _Node:
        return self.children.setdefault(digit, _Node(self.shift - DIGIT_BITS))

    def _parts(self, phrases: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        digits = (phrases >> (self.shift - DIGIT_BITS)) & ((1 << DIGIT_BITS) - 1)
        cuts = np.flatnonzero(np.diff(digits)) + 1
        for part in np.split(phrases, cuts) if len(phrases) else ():
            yield int((part[0] >> (self.shift - DIGIT_BITS)) & ((1 << DIGIT_BITS) - 1)), part

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """The phrases of one hash table in order, with their counts."""
        keys = np.fromiter(self.table.keys(), np.int64, len(self.table))
        counts = np.fromiter(self.table.values(), np.int64, len(self.table))
        order = np.argsort(keys)
        return keys[order], counts[order]

    def leaves(self) -> Iterator[_Node]:
        if self.children is None:
            yield self
        else:
            for digit in sorted(self.children):
                yield from self.children[digit].leaves()


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Places of word pairs in the bit table, from the words' hashes."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second + np.uint64(0x7F4A7C15))
    return (mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - FILTER_BITS)


class _Counts:
    """Phrase counts of one task in bounded memory.

    Without ``frequent`` it counts words and pairs, with it phrases of three
    words whose pairs are both marked there.
    """

    def __init__(self, frequent: np.ndarray | None, held_phrases: int, held_words: int, burst_size: int) -> None:
        self.frequent = frequent
        self.held_phrases, self.held_words, self.burst_size = held_phrases, held_words, burst_size
        self._forget()

    def _forget(self) -> None:
        self.ids: defaultdict[bytes, int] = defaultdict()
        self.ids.default_factory = lambda: len(self.ids) + 1
        self.ids[b""], self.ids[b"\n"] = SKIP, END
        self.hashes = np.zeros(1, np.uint64)
        self.roots: dict[tuple[str, int], _Node] = {}
        self.size = 0

    def _word_hashes(self) -> np.ndarray:
        """Hashes of all known words by id."""
        known = len(self.hashes) - 1
        if known < len(self.ids):
            fresh = list(self.ids)[known:]
            more = np.fromiter((xxhash.xxh64_intdigest(w) for w in fresh), np.uint64, len(fresh))
            self.hashes = np.concatenate([self.hashes, more])
        return self.hashes

    def add(self, lang: str, text: bytes) -> Iterator[pa.RecordBatch]:
        """Count the phrases of lower-cased text whose pieces end in line feeds."""
        ids = self.ids
        words = text.replace(b"\n", b" \n ").split(b" ")
        found = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
        found = found[found != SKIP]
        is_word = found != END
        pair = is_word[:-1] & is_word[1:]
        if self.frequent is None:
            one = found[is_word] << (2 * ID_BITS)
            two = ((found[:-1] << (2 * ID_BITS)) | (found[1:] << ID_BITS))[pair]
            phrases = {1: one, 2: two}
        else:
            hashes = self._word_hashes()[found]
            slots = _pair_slots(hashes[:-1], hashes[1:])
            pair &= (self.frequent[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
            both = pair[:-1] & pair[1:]
            phrases = {3: ((found[:-2] << (2 * ID_BITS)) | (found[1:-1] << ID_BITS) | found[2:])[both]}
        for size, codes in phrases.items():
            root = self.roots.setdefault((lang, size), _Node(3 * ID_BITS))
            self.size += root.add(np.sort(codes), self.burst_size)
        if len(ids) > self.held_words or self.size > self.held_phrases:
            yield from self.spill(everything=len(ids) > self.held_words)

    def spill(self, everything: bool) -> Iterator[pa.RecordBatch]:
        """Move out subtrees, largest first, until half the room is free; each is a sorted run."""
        words = pa.array(self.ids, pa.binary())
        leaves = [(len(leaf.table), lang, size, leaf) for (lang, size), root in self.roots.items() for leaf in root.leaves()]
        for n, lang, size, leaf in sorted(leaves, key=lambda x: -x[0]):
            if n == 0 or (not everything and 2 * self.size <= self.held_phrases):
                break
            codes, counts = leaf.items()
            leaf.table = Counter()
            self.size -= n
            parts = [words.take(pa.array(((codes >> (ID_BITS * (2 - k))) & ((1 << ID_BITS) - 1)) - 1)) for k in range(size)]
            phrase = parts[0] if size == 1 else pc.binary_join_element_wise(*parts, b" ")
            yield _run(lang, phrase, size, pa.array(counts))
        if everything:
            self._forget()


def _run(lang: str, phrase: pa.Array, size: int, n: pa.Array) -> pa.RecordBatch:
    columns = [pa.repeat(lang, len(n)), phrase, pa.repeat(pa.scalar(size, pa.int32()), len(n)), n]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts by language in chunks of about one size; long texts are cut where a piece ends."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size: Counter[str] = Counter()
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            text = text.as_py().lower().translate(PIECES)
            at = 0
            while len(text) - at > CHUNK_BYTES:
                end = text.find(b"\n", at + CHUNK_BYTES)
                end = len(text) if end < 0 else end
                yield lang, text[at:end]
                at = end
            held[lang].append(text[at:])
            size[lang] += len(text) - at
            if size[lang] > CHUNK_BYTES:
                yield lang, b"\n".join(held.pop(lang))
                size[lang] = 0
    for lang, texts in held.items():
        yield lang, b"\n".join(texts)


def _mark_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the bit table and the bit that each pair sets in them."""
    for batch in batches:
        if batch.num_rows:
            pairs = [p.split(b" ") for p in batch.column("phrase").to_pylist()]
            hashes = [np.fromiter((xxhash.xxh64_intdigest(p[k]) for p in pairs), np.uint64, len(pairs)) for k in (0, 1)]
            slots = _pair_slots(*hashes).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(slots >> 5), pa.array(1 << (slots & 31))], ["at", "bit"])


def _frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """The bit table of frequent pairs, 16 MB for any corpus."""
    marks = pairs.select(F.col("phrase").cast("binary").alias("phrase")).mapInArrow(_mark_pairs, "at long, bit long")
    rows = marks.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 5), "<u4")
    table[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return table.view(np.uint8)


def _partial_counts(texts: DataFrame, frequent: np.ndarray | None, **limits: int) -> DataFrame:
    shared = None if frequent is None else texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(None if shared is None else shared.value, **limits)
        for lang, text in _chunks(batches):
            yield from counts.add(lang, text)
        yield from counts.spill(everything=True)

    return texts.mapInArrow(count, "lang string, phrase binary, size int, n bigint")


def phrase_counts(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    held_phrases: int = HELD_PHRASES,
    held_words: int = HELD_WORDS,
    burst_size: int = BURST_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases ``(lang, phrase, size, n)`` of one to three words, and the words ``(lang, total)``.

    Partial counts are merged by the whole phrase, so a very common first
    word is spread over all tasks.
    """
    limits = {"held_phrases": held_phrases, "held_words": held_words, "burst_size": burst_size}
    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )

    def merged(frequent: np.ndarray | None) -> DataFrame:
        runs = _partial_counts(texts, frequent, **limits).repartition("lang", "phrase")
        return runs.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))

    # Rare words only count towards their language's total.
    is_kept = (F.col("n") >= min_count) | (F.col("size") == 0)
    known = merged(None).withColumn("is_rare", F.col("n") < min_count).where("size = 1 OR NOT is_rare")
    summed = known.groupBy(
        "lang", F.when(~F.col("is_rare"), F.col("phrase")).alias("phrase"), F.when(F.col("is_rare"), 0).otherwise(F.col("size")).alias("size")
    ).agg(F.sum("n").alias("n"))
    short = saved(summed.where(is_kept), "phrase-counts")
    totals = short.where("size < 2").groupBy("lang").agg(F.sum("n").alias("total"))
    short = short.where("size > 0")
    long = saved(merged(_frequent_pairs(short.where("size = 2"))).where(is_kept), "phrase-counts")
    return short.unionByName(long).withColumn("phrase", F.col("phrase").cast("string")), totals


def _joined(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _with_count(cuts: DataFrame, counts: DataFrame, busy: DataFrame, part: str, name: str) -> DataFrame:
    """Add the count of a part of each phrase.

    Parts that make up much of the corpus can be in very many phrases, so
    they are broadcast; any other part is in few enough for a plain join.
    """
    keys = ["lang", part]

    def named(table: DataFrame) -> DataFrame:
        return table.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))

    found = cuts.join(F.broadcast(named(busy)), keys)
    rest = cuts.join(F.broadcast(named(busy)), keys, "left_anti").join(named(counts), keys)
    return found.unionByName(rest)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of two or three words in every language.

    Returns ``lang, rank, phrase, a, l, r, n, score``. A phrase occurs ``a``
    times; its weakest cut parts it into pieces that occur ``l`` and ``r``
    times, which gives the score ``1000000 * a * a / (l * r)``, rounded down.
    Phrases never cross punctuation or line ends, only A-Z are lower-cased,
    and one that mostly occurs inside a longer phrase is left out.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored. Null
    languages count as ``und``, null texts as empty, repeated rows count
    again, and no rows give no rows. Counts up to 10**15 are exact.
    """
    phrases, totals = phrase_counts(docs, min_count)
    corpus = totals.agg(F.sum("total")).first()[0] or 0
    busy = phrases.where(F.col("n") * BUSY_PARTS > corpus)

    split = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    longer = split.where("size > 2").select(
        "lang", "a", F.explode(F.array(_joined(F.col("w"), 1, F.col("size") - 1), _joined(F.col("w"), 2, F.col("size") - 1))).alias("phrase")
    )
    inside = longer.groupBy("lang", "phrase").agg(F.max("a").alias("a_longer"))
    kept = split.join(inside, ["lang", "phrase"], "left").where(
        F.col("a_longer").isNull() | (100 * F.col("a_longer") < INSIDE_PERCENT * F.col("a"))
    )

    cuts = kept.select("lang", "phrase", "a", "size", "w", F.explode(indices(F.col("size") - 1)).alias("k")).select(
        "lang",
        "phrase",
        "a",
        "k",
        _joined(F.col("w"), 1, F.col("k") + 1).alias("head"),
        _joined(F.col("w"), F.col("k") + 2, F.col("size")).alias("tail"),
    )
    counted = _with_count(_with_count(cuts, phrases, busy, "head", "l"), phrases, busy, "tail", "r")
    score = F.expr(
        f"(cast(a AS decimal(15,0)) * cast(a AS decimal(15,0)) * {SCORE_SCALE})"
        " div (cast(l AS decimal(15,0)) * cast(r AS decimal(15,0)))"
    )
    weakest = counted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # The best of each share first, so that no language's phrases meet in one task.
    best_first = [F.desc("score"), F.desc("a"), "phrase"]
    by_share = Window.partitionBy("lang", "share").orderBy(*best_first)
    by_lang = Window.partitionBy("lang").orderBy(*best_first)
    ranked = (
        weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
        .withColumn("rank", F.row_number().over(by_share))
        .where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(by_lang))
        .where(F.col("rank") <= top)
    )
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest phrases of every language in the ``documents`` table."""
    return collocations(read_documents(spark, data_dir))
