"""Find licence notices by an exact set-similarity join.

A template matches a block of text that holds at least a given share of the
template's distinct words. All words that templates use are put in one global
order, rarest in the corpus first. A matching block must then hold one of the
first few words of the template (prefix filter), enough known words at all
(length filter) and enough of them after the first common one (positional
filter); only what passes is compared in full.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.llm.common import full_text, indices, read_documents

# Words are runs of lower-case letters, digits and characters beyond ASCII.
LICENSE_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]++"


@dataclass(frozen=True)
class Template:
    """A notice to look for.

    A ``phrase`` must stand word for word; other templates match blocks that
    hold at least ``containment`` of their distinct words and, as notices of
    different licences share most words, the licence's ``name``: a pattern
    for the block's lower-case words, joined by single spaces.
    """

    label: str
    text: str
    containment: float = 0.8
    phrase: bool = False
    name: str = ""

    def words(self) -> list[str]:
        return re.findall(r"[a-z0-9]+", self.text.lower())


TEMPLATES = (
    Template("mit", "mit license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Template("apache", "Licensed under the Apache License, Version 2.0", name=r"\bapache\b"),
    Template("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License",
             name=r"\bgeneral public license\b|\bgnu\b"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Template("mpl", "subject to the terms of the Mozilla Public License, v. 2.0", name=r"\bmozilla\b"),
    Template("mpl", "Licensed under the Mozilla Public License, Version 2.0", name=r"\bmozilla\b"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", name=r"\bby nc\b"),
    Template("cc-by", "Licensed under CC BY 4.0", name=r"\bcc by [0-9]"),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License",
             name=r"\battribution (?:[0-9]|international|license)"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International License",
             name=r"\battribution noncommercial (?:[0-9]|international|license)"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License",
             name=r"\battribution sharealike (?:[0-9]|international|license)"),
    Template("cc-by-sa", "CC BY-SA 4.0", name=r"\bcc by sa [0-9]"),
    Template("lgpl", "under the terms of the GNU Lesser General Public License", name=r"\blesser general public license\b"),
    Template("agpl", "under the terms of the GNU Affero General Public License", name=r"\baffero general public license\b"),
    Template("mit", "SPDX-License-Identifier: MIT", 1.0, name=r"\blicense identifier mit\b"),
    Template("apache", "SPDX-License-Identifier: Apache-2.0", 1.0, name=r"\blicense identifier apache\b"),
    Template("mpl", "SPDX-License-Identifier: MPL-2.0", 1.0, name=r"\blicense identifier mpl\b"),
)


def license_words(text: Column) -> Column:
    """Words after lower-casing A-Z.

    ``lower`` would turn the Kelvin sign and the dotted capital I into ASCII
    letters; other letters beyond ASCII take their place first.
    """
    guarded = F.replace(F.replace(text, F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.regexp_extract_all(F.lower(guarded), F.lit(LICENSE_WORD), F.lit(0))


def _literal(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _template_rows(spark: SparkSession, templates: tuple[Template, ...], order: dict[str, int]) -> DataFrame:
    """One row per template and prefix word."""
    rows = []
    for t in templates:
        tokens = sorted(set(t.words()), key=order.__getitem__)
        need = math.ceil(t.containment * len(tokens) - 1e-9)
        for p, token in enumerate(tokens[: len(tokens) - need + 1]):
            rows.append((t.label, t.phrase, t.name, t.words(), tokens, need, p, token))
    return spark.createDataFrame(
        rows,
        "label string, phrase boolean, name string, template_words array<string>, template_tokens array<string>, "
        "need int, p int, token string",
    )


def matching_blocks(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Every pair of text block and template that meets the template's containment and holds its name.

    Blocks overlap so far that any passage up to one and a half times the
    longest template lies in one of them. Returns ``doc_id, start`` (of the
    block, in words), ``stride, block`` (its words), ``label, phrase,
    template_words, containment``. The templates are a fixed, short list, so
    their words and counts stay small whatever the corpus.
    """
    spark = documents.sparkSession
    vocabulary = sorted({w for t in templates for w in t.words()})
    longest = max(len(t.words()) for t in templates) * 3 // 2
    stride, length = longest * 3, longest * 4
    texts = documents.select("doc_id", license_words(full_text()).alias("w"))

    found = texts.select(F.explode(F.array_intersect("w", _literal(vocabulary))).alias("token"))
    counts = {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    prefixes = _template_rows(spark, templates, order)
    first_words = sorted({r["token"] for r in prefixes.select("token").collect()})

    block = F.slice("w", F.col("k") * stride + 1, length)
    blocks = (
        texts.where(F.arrays_overlap("w", _literal(first_words)))
        .select("doc_id", "w", F.explode(indices(F.ceil(F.size("w") / stride).cast("int"))).alias("k"))
        .select("doc_id", (F.col("k") * stride).alias("start"), block.alias("block"))
        .where(F.arrays_overlap("block", _literal(first_words)))
        .withColumn("tokens", F.array_intersect(_literal(sorted(order, key=order.__getitem__)), "block"))
    )
    after = F.least(F.size("template_tokens") - F.col("p"), F.size("tokens") - F.col("q"))
    candidates = (
        blocks.select("*", F.posexplode("tokens").alias("q", "token"))
        .join(prefixes, "token")
        .where((F.size("tokens") >= F.col("need")) & (after >= F.col("need")))
    )
    common = F.size(F.array_intersect("tokens", "template_tokens"))
    first = F.array_position("tokens", F.element_at(F.array_intersect("template_tokens", "tokens"), 1)) - 1
    named = (F.col("name") == "") | F.rlike(F.array_join("block", " "), F.col("name"))
    return candidates.where((common >= F.col("need")) & (F.col("q") == first)).where(named).select(
        "doc_id",
        "start",
        F.lit(stride).alias("stride"),
        "block",
        "label",
        "phrase",
        "template_words",
        (common / F.size("template_tokens")).alias("containment"),
    )


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licence notices of every whole text.

    One row per row of ``documents``: ``doc_id, n_words, n_base, first_word,
    last_word`` (places of word-for-word phrases, counted in words from 0),
    ``base_labels`` (of phrases), ``labels`` (of all templates, both distinct,
    sorted and comma-joined) and ``score``, the best containment found.
    Null and empty texts have no words, empty labels and score 0. Documents
    are taken to have distinct ids.
    """
    blocks = matching_blocks(documents, templates)
    n = F.size("template_words")
    # A block answers for the phrases that start before the next block does.
    starts = F.filter(
        indices(F.least(F.col("stride"), F.size("block"))),
        lambda i: F.slice("block", i + 1, n) == F.col("template_words"),
    )
    placed = blocks.withColumn("places", F.when(F.col("phrase"), starts)).where(
        ~F.col("phrase") | (F.size("places") > 0)
    )
    base = F.when(F.col("phrase"), F.col("label"))
    hits = placed.groupBy("doc_id").agg(
        F.sum(F.coalesce(F.size("places"), F.lit(0))).alias("n_base"),
        F.min(F.col("start") + F.array_min("places")).alias("first_word"),
        F.max(F.col("start") + F.array_max("places")).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(base)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("containment").alias("score"),
    )
    sizes = documents.select("doc_id", F.size(license_words(full_text())).cast("long").alias("n_words"))
    return sizes.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_documents(spark, data_dir))
