"""Page text, phrases and the conversation trie, on small made-up rows with odd cases among them."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from wideframe.llm import html_text, phrases, prefix_trie

STORY = "The house at the end of the road was sold to a man from the city."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<title>T</title><script>var a = '<p>no</p>';</script><style>p{}</style>", ""),
        (f"<nav><a href=/>Home</a></nav><article><h1>One&nbsp;day</h1><p><b>{STORY}<br><p>End\n of  it.</article>", f"One day\n{STORY}\nEnd of it."),
        (f"<main><p>{STORY}</p><aside>Ad: the best of the best</aside><p>x</p></main><footer>&copy; me</footer>", f"{STORY}\nx"),
        # No article element: links go, short blocks follow their neighbours.
        (
            f"<ul><li><a>Home</a><li><a>News</a></ul><div id=c><h2>Title</h2><p>{STORY}</p><p>Bye.</p></div>"
            f"<div class='comment-list'><p>{STORY}</p></div><div class=cookie-notice>{STORY}</div>",
            f"Title\n{STORY}\nBye.",
        ),
        (f"<article><p>{STORY}</p><section id=comments><article><p>{STORY}</p></article></section></article>", STORY),
        (f"<article><p>{STORY}</p><p>See <a href=x>this</a></p><form><p>{STORY}</p></form>", f"{STORY}\nSee this"),
        ("<article>" + "<p>no</p>" * 20_000 + "</article>", "\n".join(["no"] * 20_000)),
        ("<div " + "x" * 50_000, ""),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_every_page_keeps_its_row(spark):
    rows = [(1, "u", f"<p>{STORY}", 1), (1, "u", f"<p>{STORY}", 1), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted(map(tuple, html_text.extract_text(pages).collect()), key=repr)
    assert got == [(1, "u", STORY, len(STORY)), (1, "u", STORY, len(STORY)), (None, None, "", 0)]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def plain_collocations(rows, min_count, top):
    """Count all phrases in one dictionary per language."""
    counts = collections.defaultdict(collections.Counter)
    totals = collections.Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        scored = []
        for p, a in c.items():
            longer = [b for q, b in c.items() if len(p) == 2 and len(q) == 3 and b >= min_count and p in (q[:2], q[1:])]
            if len(p) == 1 or a < min_count or any(2 * b >= a for b in longer):
                continue
            cuts = [(10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    random.seed(5)
    pool = ["New", "york", "city", "É", "a b", "the", "of", "x", "y.", "z,", "w\n", "\x1c"]
    rows = [(random.choice(["en", "de", None]), " ".join(random.choices(pool, k=random.choice([0, 1, 5, 300])))) for _ in range(60)]
    rows += [("en", "New York city, " * 400), ("en", None), ("fr", ""), ("en", rows[0][1]), ("en", rows[0][1])]
    docs = spark.createDataFrame([(i, lang, text, 1) for i, (lang, text) in enumerate(rows)], "doc_id int, lang string, text string, n int")
    got = sorted(map(tuple, phrases.collocations(docs.repartition(3), top=40).collect()))
    assert got == plain_collocations(rows, 10, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_spilled_subtrees_add_up(spark):
    """With room for very few phrases and words the counts are the same."""
    random.seed(6)
    rows = [(" ".join(random.choices("abcdefgh", k=400)), "en") for _ in range(20)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(2)
    free = phrases.phrase_counts(docs, min_count=2)
    tight = phrases.phrase_counts(docs, min_count=2, held_phrases=50, held_words=6, burst_size=4)
    for a, b in zip(free, tight, strict=True):
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def plain_trie(turns, ids):
    """All prefixes of all conversations, held in one dictionary."""
    conversations = collections.defaultdict(list, {c: [] for c in ids})
    for conv, turn, role, text in turns:
        if conv is not None:
            conversations[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(v)) for c, v in conversations.items()}
    members = collections.defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        tokens = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(path))
        out.append(
            (
                min(convs),
                len(path),
                min(members[path[:-1]]) if path else None,
                len(convs),
                sum(len(p) == len(path) + 1 for p in below),
                sum(p not in parents for p in below),
                tokens,
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(out, key=repr)


def test_trie_equals_all_prefixes(spark):
    # Made-up turns: many equal conversations, one common opening, a long
    # conversation, turns without number or text, and ids without turns.
    random.seed(7)
    turns = [(c, t, "user", f"hot {t}") for c in range(100, 160) for t in range(3)]
    turns += [(c, t, "user", "hot 0" if t == 0 else random.choice("ab c")) for c in range(60) for t in range(c % 6)]
    turns += [(200, t, "assistant", f"line {t}") for t in range(150)] + [(201, t, "assistant", f"line {t}") for t in range(120)]
    turns += [(-5, None, None, "b"), (-5, 1, "user", None), (-5, 1, "user", None), (None, 0, "user", "lost")]
    ids = [*range(70), 900]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    table = table.withColumn("depth", F.lit("x")).repartition(5)
    listed = spark.createDataFrame([(i,) for i in [*ids, 5, None]], "conv_id long")
    got = sorted(map(tuple, prefix_trie.prefix_trie(table, listed).collect()), key=repr)
    assert got == plain_trie(turns, ids)
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
