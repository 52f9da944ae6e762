"""Per-text statistics for quality rules, as column expressions on the JVM.

Arrays that several steps need are bound with :func:`wideframe.llm.common.let`,
so each is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideframe.llm.common import WORD, full_text, indices, let, words

REPEAT_WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
# Everything but symbols, exclamation marks, digits and capitals.
NOT_COUNTED = r"[^#*$%&|<>!0-9\p{Lu}]++"
# Bits of a long that hold a window's position; a string column cannot hold more words.
POSITION_BITS = 30
# Up to so many repeated windows, looking each one up is faster than a second sort.
LOOKUP_LIMIT = 32
# Every count and the part of the text it is taken from.
COUNTS = {
    "n_chars": "text",
    "n_words": "words",
    "word_chars": "words",
    "n_symbols": "characters",
    "n_upper": "characters",
    "n_digits": "characters",
    "n_exclamations": "characters",
    "n_lines": "lines",
    "n_dup_lines": "lines",
    "n_repeat_words": "words",
}


def _covered_words(starts: Column, size: int) -> Column:
    """Words covered by windows of ``size`` words with the given sorted starts."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
        lambda acc, s: F.struct((acc["n"] + F.least(F.lit(size), s - acc["last"])).alias("n"), s.alias("last")),
        lambda acc: acc["n"],
    )


def _starts_by_lookup(hashes: Column, repeated: Column) -> Column:
    """Positions whose hash is one of a few repeated ones."""
    return F.filter(indices(F.size(hashes)), lambda i: F.array_contains(repeated, F.get(hashes, i)))


def _starts_by_sort(hashes: Column) -> Column:
    """Positions whose hash occurs again, for texts with many repeats.

    A window's hash and position share one long, so a plain sort puts equal
    windows side by side; neighbours are then compared by their whole hashes.
    """
    mask = F.lit(-(1 << POSITION_BITS))

    def position(packed: Column) -> Column:
        return packed.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")

    def pairs(p: Column) -> Column:
        near = F.filter(
            indices(F.size(p) - 1), lambda i: F.get(p, i).bitwiseXOR(F.get(p, i + 1)).bitwiseAND(mask) == 0
        )
        both = F.transform(near, lambda i: F.array(position(F.get(p, i)), position(F.get(p, i + 1))))
        return F.filter(both, lambda x: F.get(hashes, F.get(x, F.lit(0))) == F.get(hashes, F.get(x, F.lit(1))))

    packed = F.transform(hashes, lambda h, i: h.bitwiseAND(mask).bitwiseOR(i.cast("long")))
    return F.sort_array(F.flatten(let(F.sort_array(packed), pairs)))


def repeated_words(w: Column, size: int = REPEAT_WINDOW) -> Column:
    """Number of words in ``size``-word windows found twice or more in the text, first ones included."""
    hashes = F.transform(
        indices(F.size(w) - (size - 1)), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])
    )

    def of_hashes(h: Column) -> Column:
        repeated = let(F.sort_array(h), lambda s: F.array_distinct(F.filter(s, lambda x, i: F.get(s, i + 1) == x)))
        return let(
            repeated,
            lambda r: F.when(F.size(r) == 0, F.lit(0))
            .when(F.size(r) <= LOOKUP_LIMIT, _covered_words(_starts_by_lookup(h, r), size))
            .otherwise(_covered_words(_starts_by_sort(h), size)),
        )

    return let(hashes, of_hashes)


def counted(text: Column) -> Column:
    """All counts of a text as one nested value; :func:`count_in` reads them."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.rlike(line, F.lit(WORD)))

    def of_characters(c: Column) -> Column:
        return F.struct(
            F.regexp_count(c, F.lit(SYMBOLS)).alias("n_symbols"),
            F.regexp_count(c, F.lit(r"\p{Lu}")).alias("n_upper"),
            F.regexp_count(c, F.lit(r"[0-9]")).alias("n_digits"),
            F.regexp_count(c, F.lit("!")).alias("n_exclamations"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(
            F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")
        )

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        )

    return F.struct(
        F.struct(F.length(text).alias("n_chars")).alias("text"),
        let(F.regexp_replace(text, NOT_COUNTED, ""), of_characters).alias("characters"),
        let(lines, of_lines).alias("lines"),
        let(words(text), of_words).alias("words"),
    )


def count_in(counts: Column, name: str) -> Column:
    """One of ``COUNTS`` from the value of :func:`counted`."""
    return counts[COUNTS[name]][name].cast("long")


def text_stats(documents: DataFrame) -> DataFrame:
    """Statistics of every whole text, one row per row of ``documents``.

    Returns ``doc_id`` and the counts ``n_chars, n_words, word_chars,
    n_symbols, n_upper, n_digits, n_exclamations, n_lines, n_dup_lines,
    n_repeat_words``. Lines are counted when they hold a word; a duplicate
    line equals an earlier one. Null texts count as empty: all zero.
    """
    counts = documents.select("doc_id", full_text().alias("text")).select("doc_id", counted(F.col("text")).alias("counts"))
    return counts.select("doc_id", *[count_in(F.col("counts"), n).alias(n) for n in COUNTS])
