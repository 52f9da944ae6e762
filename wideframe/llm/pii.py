"""Find personal data: wide generators, boosted trees, calibrated threshold.

Several generators propose spans, which may overlap. Format checks (Luhn,
digit counts, number ranges) and the words before a span settle what many of
them are. From the format and context of these, boosted trees learn to decide
the others, such as tokens that nobody names or phone numbers without a
country code. Spans that nothing speaks for or against teach the trees nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.llm.common import full_text, indices, let, read_documents, saved

# Possessive quantifiers and look-behinds find what plain greedy patterns
# find, but in linear time on very long runs of one character class.
LOCAL = "[A-Za-z0-9._%+-]"
SECRET_NAMES = "token|key|secret|password|passwd|passphrase|pwd"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+",
    "password": (
        rf"(?<=[\s:=\"'`])(?<=(?i:{SECRET_NAMES})[\"'`]?(?:\s{{0,3}}[:=]|\sis\s)\s{{0,3}}[\"'`]?)"
        r"[^\s:=\"'`,;<>][^\s\"'`,;<>]{2,}(?<![.!?)])"
    ),
    "local_phone": (
        r"(?<![\p{L}0-9.+-])(?<![0-9+] )(?:\([0-9]{2,5}\) ?[0-9]{3,4}[ .-]?[0-9]{3,4}"
        r"|[0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}|0[0-9]{2,4}[ /-][0-9]{3,4}[ -]?[0-9]{3,4})(?![0-9.-]?[0-9])"
    ),
}
# Texts in which this pattern is not found have no such span.
NEEDS = {"email": "@", "phone": r"\+", "password": rf"(?i:{SECRET_NAMES})[\"'`]?(?:\s{{0,3}}[:=]|\sis\s)"}
BASE_KINDS = ("email", "ip", "card", "phone")
OCTETS = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"
SECRET_CONTEXT = rf"(?i)(?:{SECRET_NAMES})(?:\W{{1,6}}|\sis\W{{1,5}})$"
PHONE_CONTEXT = r"(?i)\b(?:call|phone|tel|telephone|mobile|fax)\b\W{0,3}(?:\p{L}{1,3}\W{1,3}){0,2}$"
SPAN = "array<struct<start:int,value:string,before:string,after:string>>"


@dataclass(frozen=True)
class Settings:
    """The boosted trees, and the share of personal data among what they select."""

    trees: int = 10
    depth: int = 3
    min_precision: float = 0.95


def _spans(text: Column, pattern: str) -> Column:
    """All matches with their start (in characters) and some text around them."""

    def located(matches: Column) -> Column:
        def of_parts(parts: Column) -> Column:
            def add(acc: Column, i: Column) -> Column:
                before, value = F.get(parts, i), F.get(matches, i)
                start = acc["at"] + F.length(before)
                span = F.struct(
                    start.alias("start"),
                    value.alias("value"),
                    F.right(before, F.lit(24)).alias("before"),
                    F.left(F.get(parts, i + 1), F.lit(2)).alias("after"),
                )
                return F.struct(
                    (start + F.length(value)).alias("at"), F.concat(acc["found"], F.array(span).cast(SPAN)).alias("found")
                )

            nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
            return F.aggregate(indices(F.size(matches)), nothing, add, lambda acc: acc["found"])

        return F.when(F.size(matches) > 0, let(F.split(text, pattern, -1), of_parts))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def _luhn(digits: Column) -> Column:
    """Does the checksum of a digit string hold?"""

    def value(d: Column, i: Column) -> Column:
        doubled = d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: value(F.when(d == "", "0").otherwise(d), i))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def candidates(documents: DataFrame) -> DataFrame:
    """All proposed spans: ``doc_id, kind, start, end, value, before, after, valid``.

    ``valid`` says that the span's format check holds; only the kinds in
    ``BASE_KINDS`` have one.
    """

    def proposed(kind: str, pattern: str) -> Column:
        found = _spans(F.col("text"), pattern)
        if kind in NEEDS:
            found = F.when(F.rlike("text", F.lit(NEEDS[kind])), found)
        return F.transform(F.coalesce(found, F.array().cast(SPAN)), lambda s: F.struct(F.lit(kind).alias("kind"), s.alias("s")))

    texts = documents.select("doc_id", full_text().alias("text"))
    spans = texts.select("doc_id", F.explode(F.concat(*[proposed(k, p) for k, p in PATTERNS.items()])).alias("x"))
    flat = spans.select("doc_id", "x.kind", "x.s.*").withColumn("digits", F.regexp_replace("value", "[^0-9]", ""))
    n = F.length("digits")
    valid = (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", F.rlike("value", F.lit(OCTETS)))
        .when(F.col("kind") == "card", F.when(n.between(13, 19), _luhn(F.col("digits"))).otherwise(False))
        .when(F.col("kind") == "phone", n.between(9, 15))
        .otherwise(False)
    )
    return flat.select(
        "doc_id", "kind", "start", (F.col("start") + F.length("value")).alias("end"), "value", "before", "after",
        valid.alias("valid"),
    )


def _share(pattern: str) -> Column:
    """Share of the span's characters left when those of ``pattern`` go."""
    return F.length(F.regexp_replace("value", pattern, "")) / F.greatest(F.length("value"), F.lit(1))


def _features() -> dict[str, Column]:
    return {
        "digits": F.least(F.length(F.regexp_replace("value", "[^0-9]", "")), F.lit(20)),
        "digit_share": _share("[^0-9]"),
        "letter_share": _share("[^A-Za-z]"),
        "distinct_share": F.size(F.array_distinct(F.split("value", ""))) / F.greatest(F.length("value"), F.lit(1)),
        "groups": F.size(F.split("value", "[^A-Za-z0-9]+")),
        "has_at": F.contains("value", F.lit("@")),
        "secret_before": F.rlike("before", F.lit(SECRET_CONTEXT)),
        "phone_before": F.rlike("before", F.lit(PHONE_CONTEXT)),
        "quoted": F.rlike("before", F.lit("[\"'`]$")) & F.rlike("after", F.lit("^[\"'`]")),
        "word_around": F.rlike("before", F.lit(r"[\p{L}\p{N}]$")) | F.rlike("after", F.lit(r"^[\p{L}\p{N}]")),
    }


def _settled() -> Column:
    """1 for certain personal data, 0 for certainly harmless spans, null where only the trees can tell."""
    kind, value, digits = F.col("kind"), F.col("value"), F.length(F.regexp_replace("value", "[^0-9]", ""))
    mixed = F.rlike(value, F.lit("[0-9]")) & F.rlike(value, F.lit("[A-Za-z]"))
    named = F.rlike("before", F.lit(SECRET_CONTEXT))
    return (
        F.when(F.col("valid"), 1)
        # Version numbers, and numbers too short for any phone or card.
        .when((kind == "ip") | (kind.isin("card", "phone") & (digits < 7)), 0)
        .when(kind.isin("secret", "password") & named & mixed & (F.length("value") >= 6), 1)
        # Long words, and paths or compound words with a number in them.
        .when((kind == "secret") & ~named & (~mixed | F.rlike(value, F.lit("[/_-]"))), 0)
        .when((kind == "local_phone") & F.rlike("before", F.lit(PHONE_CONTEXT)), 1)
    )


def _scored(found: DataFrame, settings: Settings) -> DataFrame:
    """Spans with ``selected``: settled as personal data, or chosen by the trees above the calibrated threshold.

    The trees learn from three quarters of all settled spans. The threshold is
    the lowest at which, among all spans of the other quarter and of the kinds
    the trees decide on, enough are personal data.
    Without such spans the trees select nothing.
    """
    features = _features()
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(4))
    flat = found.select(
        "*",
        _settled().cast("double").alias("label"),
        part.alias("part"),
        *[c.cast("double").alias(f"f_{n}") for n, c in features.items()],
    )
    vectors = VectorAssembler(inputCols=[f"f_{n}" for n in features], outputCol="vector").transform(flat)
    labelled = saved(vectors.where("label IS NOT NULL").select("kind", "label", "part", "vector"), "settled-spans")
    training = labelled.where("part <> 0")
    certain = F.coalesce(F.col("label") == 1, F.lit(False))
    if training.select("label").distinct().count() < 2:
        return flat.select(*found.columns, certain.alias("selected"))
    trees = GBTClassifier(
        featuresCol="vector", labelCol="label", maxIter=settings.trees, maxDepth=settings.depth, seed=42
    ).fit(training)
    chance = vector_to_array("probability")[1]
    steps = [i / 20 for i in range(10, 20)]
    kept_back = trees.transform(labelled.where((F.col("part") == 0) & ~F.col("kind").isin(*BASE_KINDS)))
    row = kept_back.select("label", chance.alias("chance")).agg(
        *[F.avg(F.when(F.col("chance") >= t, F.col("label"))).alias(f"p{i}") for i, t in enumerate(steps)]
    ).first()
    good = [t for i, t in enumerate(steps) if (row[i] or 0) >= settings.min_precision]
    threshold = good[0] if good else 2.0
    # A number that fails its own format check is no card or phone number, whatever it looks like.
    open_case = F.col("label").isNull() & ~F.col("kind").isin(*BASE_KINDS)
    return trees.transform(vectors).select(
        *found.columns, (certain | (open_case & (chance >= threshold))).alias("selected")
    )


def personal_spans(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Selected spans of every document that has any: ``doc_id, base, spans``.

    ``base`` holds the spans confirmed by their format, ``spans`` these and
    all further selected ones that neither overlap them nor lie inside each
    other; both as ``(k, start, end, kind)`` in the order of kinds and starts.
    Null and empty texts have none. Rows with one ``doc_id`` count as one
    document and should hold the same text.
    """
    chosen = _scored(saved(candidates(documents), "personal-candidates"), settings).where("selected")
    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int")
    span = F.struct(rank.alias("k"), "start", "end", "kind")
    # One text's spans fit a row, as the text itself does.
    rows = chosen.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("valid"), span))).alias("base"),
        F.sort_array(F.collect_set(F.when(~F.col("valid"), span))).alias("more"),
    )

    def inside(m: Column, o: Column) -> Column:
        longer = (o["end"] - o["start"]) > (m["end"] - m["start"])
        return (o["start"] <= m["start"]) & (m["end"] <= o["end"]) & (longer | (o["k"] < m["k"]))

    apart = F.filter(
        "more",
        lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
        & ~F.exists("more", lambda o: inside(m, o)),
    )
    return rows.select("doc_id", "base", F.sort_array(F.concat("base", apart)).alias("spans"))


def _listed(spans: str) -> Column:
    text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.coalesce(F.array_join(text, ","), F.lit(""))


def personal_data_report(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Counts of confirmed spans by kind, their digest, and all selected spans.

    One row per row of ``documents``, also for repeated rows, repeated ids and
    null ids, each with the spans of its own text. Other columns are ignored.
    """

    def count(kind: str) -> Column:
        n = F.size(F.filter("base", lambda s: s["kind"] == kind))
        return F.when(F.col("base").isNull(), 0).otherwise(n).cast("long").alias(f"n_{kind}")

    key = F.struct("doc_id", F.xxhash64(full_text()).alias("text_hash"))
    found = personal_spans(documents.select(key.alias("doc_id"), "text"), settings)
    joined = documents.select("doc_id", key.alias("key")).join(found.withColumnRenamed("doc_id", "key"), "key", "left")
    return joined.select(
        "doc_id",
        *[count(k) for k in BASE_KINDS],
        F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans are cut out together."""

    def cut(acc: Column, s: Column) -> Column:
        before = F.substr(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        mark = F.when(s["start"] >= acc["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["done"], before, mark).alias("done")
        )

    by_start = F.sort_array(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    return F.aggregate(
        by_start,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        cut,
        lambda acc: F.concat(acc["done"], F.substr(text, acc["at"] + 1)),
    )


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data_report(read_documents(spark, data_dir))
