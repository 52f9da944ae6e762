"""Score documents with a hidden Markov language model trained on the corpus.

Every training word has emission probabilities of its own, so the model grows
with the vocabulary. Baum-Welch first trains the states on frequent words and
shape classes of the others: every task sends its expected counts, Spark adds
them up. The last pass also counts each rare word per state, in a Spark table
that is joined to the texts that use the word. The scaled forward recursion
then gives the exact probability of each whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wideframe.llm.common import read_documents, saved

END = b""  # stands after the last word of every text; no word is empty
PAD = -1  # fills up the last segment of a text; the last row of every emission table
LENGTHS = 16
SHAPES = 4 * LENGTHS
FLUSH = 200_000
TEXTS_AT_ONCE = 256
SEGMENTS_AT_ONCE = 1024
CHUNK = 1 << 16  # numbers whose places fit two bytes
TASKS_PER_CORE = 2


@dataclass(frozen=True)
class Settings:
    """Sizes of the model.

    At most ``frequent`` words are held in every task; rarer ones are looked
    up by a join. ``own`` is the weight of a state's own counts against the
    word's frequency in the corpus.
    """

    states: int = 4
    frequent: int = 200_000
    passes: int = 4
    segment: int = 64
    own: float = 0.9
    seed: int = 42


def held_out() -> Column:
    """Documents that the model does not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def tokens(text: str | None) -> list[bytes]:
    """Words after lower-casing A-Z, then the end token."""
    return [*(text or "").encode().lower().split(), END]


def shape(token: bytes) -> int:
    """Class of a word: its length up to a limit, and whether it is plain, accented, or has digits or signs."""
    if token == END:
        return 0
    kind = 0 if token.isalpha() else 1 if token.isalnum() else 2 if token.isascii() else 3
    return 4 * min(len(token), LENGTHS - 1) + kind


def token_counts(documents: DataFrame) -> DataFrame:
    """``(token, shape, n)`` over all tokens of ``documents``; tasks add up their own tokens first."""

    def batch(counter: Counter) -> pa.RecordBatch:
        words = list(counter)
        columns = [
            pa.array(words, pa.binary()),
            pa.array(map(shape, words), pa.int32()),
            pa.array(counter.values(), pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["token", "shape", "n"])

    def partial(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter: Counter = Counter()
        for b in rows:
            for text in b["text"]:
                counter.update(tokens(text.as_py()))
                if len(counter) > FLUSH:
                    yield batch(counter)
                    counter = Counter()
        if counter:
            yield batch(counter)

    found = documents.select("text").mapInArrow(partial, "token binary, shape int, n long")
    return found.groupBy("token", "shape").agg(F.sum("n").alias("n"))


class Segments:
    """Symbols of several texts, cut into equally long rows; no text is empty."""

    def __init__(self, sequences: list[np.ndarray], size: int):
        lengths = np.array([len(s) for s in sequences])
        self.counts = -(-lengths // size)
        self.ends = np.cumsum(self.counts)
        self.firsts = self.ends - self.counts
        flat = np.full(self.ends[-1] * size, PAD, dtype=np.int32)
        shift = self.firsts * size - (np.cumsum(lengths) - lengths)
        flat[np.repeat(shift, lengths) + np.arange(lengths.sum())] = np.concatenate(sequences)
        self.rows = flat.reshape(-1, size)


class Hmm:
    """Start and transition probabilities, and one row of emission probabilities per symbol."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @cached_property
    def columns(self) -> np.ndarray:
        """Emissions by state, with a last place for padding, which every state emits."""
        return np.concatenate([self.emit, np.ones_like(self.emit[:1], shape=(1, len(self.start)))]).T.copy()

    @classmethod
    def initial(cls, frequencies: np.ndarray, states: int, seed: int) -> Hmm:
        """Lasting states that differ from the symbol frequencies by random factors."""
        emit = frequencies[:, None] * np.random.default_rng(seed).uniform(0.5, 1.5, (len(frequencies), states))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / np.maximum(emit.sum(0), 1e-300))

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, own: float = 1.0) -> Hmm:
        """Normalised counts, emissions mixed with the frequencies over all states."""
        start, move = start + 1e-3, move + 1e-3
        by_state = emit / np.maximum(emit.sum(0), 1e-300)
        overall = emit.sum(1, keepdims=True) / max(emit.sum(), 1e-300)
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), own * by_state + (1 - own) * overall)

    def for_learning(self) -> Hmm:
        """The same chances of states in single precision: only a symbol's ratios between states matter for them."""
        ratios = self.emit / np.maximum(self.emit.max(1, keepdims=True), 1e-300)
        return Hmm(*(x.astype(np.float32) for x in (self.start, self.move, ratios)))

    def _seen(self, rows: np.ndarray) -> np.ndarray:
        """Emissions by place, state and segment, so that every step works on whole rows of numbers."""
        return np.stack([column[rows.T] for column in self.columns], axis=1)

    def _crossings(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each segment makes of any state before it, as scaled matrices and log10 scales."""
        states = len(self.start)
        matrices, logs = np.empty((len(rows), states, states), self.emit.dtype), np.zeros(len(rows))
        ahead = np.ascontiguousarray(self.move.T)
        for at in range(0, len(rows), SEGMENTS_AT_ONCE):
            seen = self._seen(rows[at : at + SEGMENTS_AT_ONCE])
            steps, _, size = seen.shape
            state = np.repeat(np.eye(states, dtype=self.emit.dtype)[:, :, None], size, axis=2)  # state now, state before, segment
            for t in range(steps):
                state *= seen[t][:, None]
                state = (ahead @ state.reshape(states, -1)).reshape(state.shape)
                if t % 8 == 7 or t == steps - 1:
                    total = state.sum((0, 1))
                    state /= total
                    logs[at : at + size] += np.log10(total)
            matrices[at : at + size] = state.transpose(2, 1, 0)
        return matrices, logs

    def borders(self, cut: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """State before each segment, evidence after it, and the log10 probability of each text."""
        matrices, scales = self._crossings(cut.rows)
        before, after = np.empty((2, len(cut.rows), len(self.start)), self.emit.dtype)
        order = np.argsort(-cut.counts, kind="stable")
        counts, logs = cut.counts[order], np.zeros(len(order))
        active = len(order) - np.searchsorted(counts[::-1], np.arange(counts[0]), side="right")
        state = np.tile(self.start, (len(order), 1))
        evidence = np.ones_like(state)
        for j, k in enumerate(active.tolist()):
            at = cut.firsts[order[:k]] + j
            before[at] = state[:k]
            state = np.einsum("ki,kij->kj", state[:k], matrices[at])
            total = state.sum(1)
            logs[:k] += np.log10(total) + scales[at]
            state /= total[:, None]
            at = cut.ends[order[:k]] - 1 - j
            after[at] = evidence[:k]
            evidence = np.einsum("kij,kj->ki", matrices[at], evidence[:k])
            evidence /= evidence.sum(1, keepdims=True)
        result = np.empty(len(order))
        result[order] = logs
        return before, after, result

    def log10_likelihoods(self, sequences: list[np.ndarray], size: int = 64) -> np.ndarray:
        """Exact log10 probability of each whole sequence."""
        return self.borders(Segments(sequences, size))[2]

    def posteriors(self, cut: Segments) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For some segments at a time: chance of each state by place, state and segment, and expected transitions."""
        before, after, _ = self.borders(cut)
        goes_on = np.ones(len(cut.rows), dtype=bool)
        goes_on[cut.ends - 1] = False
        back = np.ascontiguousarray(self.move.T)
        for at in range(0, len(cut.rows), SEGMENTS_AT_ONCE):
            part = slice(at, at + SEGMENTS_AT_ONCE)
            seen = self._seen(cut.rows[part])
            real = np.concatenate([cut.rows[part].T != PAD, goes_on[None, part]])
            chance, state = np.empty_like(seen), before[part].T
            for t in range(len(seen)):
                np.multiply(state, seen[t], out=chance[t])
                chance[t] /= chance[t].sum(0)
                state = back @ chance[t]
            move, ahead = np.zeros_like(self.move), after[part].T
            for t in range(len(seen) - 1, -1, -1):
                evidence = self.move @ ahead
                here = chance[t] * evidence
                total = here.sum(0)
                move += self.move * (chance[t] @ (ahead * real[t + 1] / total).T)
                np.divide(here, total, out=chance[t])
                ahead = seen[t] * evidence
                ahead /= ahead.sum(0)
            yield part, chance, move

    def expected_counts(
        self, sequences: list[np.ndarray], size: int = 64, total: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of starts, transitions and emissions over whole sequences, added to ``total`` if given."""
        cut = Segments(sequences, size)
        start, move, emit = total or (np.zeros(x.shape) for x in (self.start, self.move, self.emit))
        first = np.zeros(len(cut.rows), dtype=bool)
        first[cut.firsts] = True
        for part, chance, moves in self.posteriors(cut):
            start += chance[0][:, first[part]].sum(1)
            move += moves
            _add_by_symbol(emit, cut.rows[part], chance)
        return start, move, emit


def _add_by_symbol(sums: np.ndarray, symbols: np.ndarray, chance: np.ndarray) -> None:
    """Add the state probabilities of every place to its symbol's row; rows of other symbols are not touched."""
    real, states = symbols.T != PAD, sums.shape[1]
    at = symbols.T[real].astype(np.intp)[:, None] * states + np.arange(states)
    np.add.at(sums.reshape(-1), at.ravel(), chance.transpose(0, 2, 1)[real].ravel().astype(float))


def _packed(symbols: np.ndarray) -> bytes:
    """Symbols as bytes, all lowest bytes first: frequent words have low numbers, so the rest is mostly zeros."""
    return symbols.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(symbols: pa.Scalar) -> np.ndarray:
    """What :func:`_packed` took."""
    return np.frombuffer(symbols.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _classed(symbols: pa.Scalar, rare: pa.Scalar, n_own: int) -> np.ndarray:
    """Symbols of a text with its rare words replaced by their classes."""
    found = _unpacked(symbols)
    if len(rare):
        classes = np.array([shape(w) for w in rare.as_py()], dtype=np.int32)
        far = found >= n_own
        found[far] = n_own + classes[found[far] - n_own]
    return found


def _pieces(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in rows:
        for at in range(0, b.num_rows, TEXTS_AT_ONCE):
            yield b.slice(at, TEXTS_AT_ONCE)


def _add_up(encoded: DataFrame, model: Hmm, settings: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts of one Baum-Welch pass over all whole texts.

    A task's counts are as large as the model, so there are only a few tasks
    for each core of the cluster, however many texts there are.
    """
    n_own, learner = len(model.emit) - SHAPES, model.for_learning()

    def partial(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in _pieces(rows):
            texts = [_classed(s, r, n_own) for s, r in zip(b["symbols"], b["rare"])]
            total = learner.expected_counts(texts, settings.segment, total)
        if total is not None:
            flat = np.concatenate([x.ravel() for x in total])
            for chunk, at in enumerate(range(0, len(flat), CHUNK)):
                part = flat[at : at + CHUNK]
                used = np.flatnonzero(part)
                if len(used):
                    columns = [[chunk], [used.astype(np.uint16).tobytes()], [part[used].astype(np.float32).tobytes()]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CHUNK)
        for b in rows:
            for chunk, used, x in zip(*(b[c] for c in names)):
                total[np.frombuffer(used.as_buffer(), np.uint16)] += np.frombuffer(x.as_buffer(), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([chunk.as_py()], pa.int32()), pa.array([total.tobytes()])], names=["chunk", "x"])

    names, types = ["chunk", "used", "x"], [pa.int32(), pa.binary(), pa.binary()]
    states = len(model.start)
    size = states + states * states + model.emit.size
    sums = np.zeros(-(-size // CHUNK) * CHUNK)
    most = TASKS_PER_CORE * encoded.sparkSession.sparkContext.defaultParallelism
    found = encoded.select("symbols", "rare").coalesce(most).mapInArrow(partial, "chunk int, used binary, x binary")
    for r in found.groupBy("chunk").applyInArrow(add, "chunk int, x binary").collect():  # as large as the model
        sums[r["chunk"] * CHUNK :][:CHUNK] = np.frombuffer(r["x"])
    sums = sums[:size]
    start, move, emit = np.split(sums, [states, states + states * states])
    return start, move.reshape(states, states), emit.reshape(-1, states)


def _rare_words(encoded: DataFrame, model: Hmm, settings: Settings) -> DataFrame:
    """``row, found``: each text's rare words that training texts have, with their counts per state.

    A rare word has few uses by definition, so no task gathers a large part.
    """
    n_own, states = len(model.emit) - SHAPES, range(len(model.start))
    learner = model.for_learning()
    names = ["row", "k", "token", "n", *(f"x{s}" for s in states)]

    def uses(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _pieces(rows):
            cut = Segments([_classed(s, r, n_own) for s, r in zip(b["symbols"], b["rare"])], settings.segment)
            n_rare = np.array([len(r) for r in b["rare"]])
            base = np.cumsum(n_rare) - n_rare  # place of each text's first rare word in the piece
            places = [_unpacked(s) - n_own for s in b["symbols"]]
            places = Segments([np.where(p < 0, PAD, p + o).astype(np.int32) for p, o in zip(places, base)], settings.segment)
            sums, n = np.zeros((n_rare.sum(), len(states))), np.zeros(n_rare.sum(), dtype=np.int64)
            for part, chance, _ in learner.posteriors(cut):
                _add_by_symbol(sums, places.rows[part], chance)
                at = places.rows[part]
                n += np.bincount(at[at != PAD], minlength=len(n))
            learned = np.repeat(~b["held_out"].to_numpy(zero_copy_only=False), n_rare)
            columns = [
                pa.array(np.repeat(b["row"].to_numpy(), n_rare)),
                pa.array((np.arange(len(n)) - np.repeat(base, n_rare)).astype(np.int32)),
                b["rare"].flatten(),
                pa.array(n * learned),
                *(pa.array((x * learned).astype(np.float32)) for x in sums.T),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "row long, k int, token binary, n long, " + ", ".join(f"x{s} float" for s in states)
    found = encoded.where(F.size("rare") > 0).select("row", "held_out", "symbols", "rare").mapInArrow(uses, schema)
    same = Window.partitionBy("token")
    totals = [F.sum(c).over(same).cast(t).alias(c) for c, t in [("n", "long"), *((f"x{s}", "float") for s in states)]]
    return found.select("row", "k", *totals).where("n > 0").groupBy("row").agg(
        F.collect_list(F.struct("k", "n", *(f"x{s}" for s in states))).alias("found")
    )


def _frequent(counts: DataFrame, most: int) -> dict[bytes, int]:
    """Words above the lowest count that at most ``most`` words reach, with their counts."""
    step = F.floor(F.log2("n") * 16)
    floor, room = None, most
    for r in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # about 1,000 rows at most
        room -= r["count"]
        if room < 0:
            break
        floor = r["step"]
    if floor is None:
        return {}
    found = counts.where(step >= floor).select("token", "n").toArrow().sort_by([("n", "descending"), ("token", "ascending")])
    return dict(zip(found["token"].to_pylist(), found["n"].to_pylist()))


def _encoded(source: DataFrame, frequent: dict[bytes, int]) -> DataFrame:
    """Texts as symbols: places in ``frequent``, and after them places in the text's own list of ``rare`` words."""
    place = {w: i for i, w in enumerate(frequent)}
    id_type = source.schema["doc_id"].dataType.simpleString()

    def encode_text(text: str | None) -> tuple[bytes, list[bytes]]:
        words = tokens(text)
        symbols = np.fromiter(map(place.get, words, repeat(-1)), dtype=np.int32, count=len(words))
        far = np.flatnonzero(symbols < 0)
        rare: dict[bytes, int] = {}
        symbols[far] = [len(place) + rare.setdefault(words[i], len(rare)) for i in far.tolist()]
        return _packed(symbols), list(rare)

    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for b in _pieces(rows):
            symbols, rare = zip(*(encode_text(t.as_py()) for t in b["text"]))
            columns = [
                pa.array(np.arange(row, row + b.num_rows)),
                b["doc_id"],
                b["held_out"],
                pa.array(symbols, pa.binary()),
                pa.array(rare, pa.list_(pa.binary())),
            ]
            row += b.num_rows
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "held_out", "symbols", "rare"])

    schema = f"row long, doc_id {id_type}, held_out boolean, symbols binary, rare array<binary>"
    return saved(source.mapInArrow(encode, schema), "encoded-texts")


def score_documents(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Score every whole text; learn from those that :func:`held_out` leaves in.

    One row per row of ``documents``: ``doc_id, held_out, n_tokens, n_known``
    (tokens seen in training), ``train_tokens, base_score`` (log10 probability
    by add-one token frequencies) and ``score`` (log10 probability by the
    hidden Markov model). Null and empty texts have one token, the end. Every
    state emits a word that training has not seen with the probability that
    the add-one frequencies give it. Ids may be null or repeated; other columns
    are ignored.
    """
    source = documents.select("doc_id", "text", held_out().alias("held_out"))
    counts = saved(token_counts(source.where("NOT held_out")), "token-counts")
    by_shape = {r["shape"]: (r["n"], r["v"]) for r in counts.groupBy("shape").agg(
        F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    total, distinct = (sum(x[i] for x in by_shape.values()) for i in (0, 1))
    frequent = _frequent(counts, settings.frequent)
    encoded = _encoded(source, frequent)

    own_counts = np.fromiter(frequent.values(), dtype=float, count=len(frequent))
    classes = np.array([by_shape.get(s, (0, 0))[0] for s in range(SHAPES)], dtype=float)
    np.subtract.at(classes, [shape(w) for w in frequent] or np.zeros(0, dtype=int), own_counts)
    before = model = Hmm.initial(np.concatenate([own_counts, classes]) / max(total, 1), settings.states, settings.seed)
    emitted = np.zeros_like(model.emit)
    for _ in range(settings.passes if total else 0):
        before = model
        start, move, emitted = _add_up(encoded.where("NOT held_out"), model, settings)
        model = Hmm.from_counts(start, move, emitted, settings.own)

    # Rare words are counted with the model that gave the last counts, so all emissions of a state add up to one.
    per_state = np.maximum(emitted.sum(0), 1e-300)
    unseen = 1 / (total + distinct + 1)

    def emissions(by_state: np.ndarray, n: np.ndarray) -> np.ndarray:
        mixed = settings.own * by_state / per_state + (1 - settings.own) * n[:, None] / max(total, 1)
        return (1 - unseen) * mixed

    n_own, own = len(frequent), emissions(emitted[: len(frequent)], own_counts)
    start, move, states = model.start, model.move, settings.states
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _pieces(rows):
            n_rare = b["n_rare"].to_numpy()
            base = n_own + np.cumsum(n_rare) - n_rare
            symbols = [_unpacked(s) for s in b["symbols"]]
            symbols = [np.where(s < n_own, s, s - n_own + o).astype(np.int32) for s, o in zip(symbols, base)]
            seen = np.concatenate([own_counts, np.zeros(n_rare.sum())])
            table = np.concatenate([own, np.full((n_rare.sum(), states), unseen)])
            found = b["found"].flatten()
            if len(found):
                k, n, *x = (c.to_numpy(zero_copy_only=False) for c in found.flatten())
                at = np.repeat(base, [len(f) for f in b["found"]]) + k
                seen[at] = n
                table[at] = emissions(np.stack(x, axis=1).astype(float), n)
            logs = np.log10(seen + 1) + np.log10(unseen)
            columns = [
                b["doc_id"],
                b["held_out"],
                pa.array([len(s) for s in symbols], pa.int64()),
                pa.array([np.count_nonzero(seen[s]) for s in symbols], pa.int64()),
                pa.array([total] * len(symbols), pa.int64()),
                pa.array([logs[s].sum() for s in symbols], pa.float64()),
                pa.array(Hmm(start, move, table).log10_likelihoods(symbols, settings.segment)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rare = _rare_words(encoded, before, settings)
    texts = encoded.select("row", "doc_id", "held_out", "symbols", F.size("rare").cast("long").alias("n_rare"))
    nothing = F.array().cast(rare.schema["found"].dataType)
    looked_up = texts.where("n_rare > 0").join(rare, "row", "left").withColumn("found", F.coalesce("found", nothing))
    schema = (
        f"doc_id {source.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double"
    )
    return texts.where("n_rare = 0").withColumn("found", nothing).unionByName(looked_up).drop("row").mapInArrow(score, schema)


def score_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(read_documents(spark, data_dir))
