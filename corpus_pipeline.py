"""From raw documents to a training mix: filter, deduplicate, clean, redact, weigh.

Each stage takes the documents its predecessor kept, writes its result into
the shared work folder and hands on what it reads back, so a lost executor
never costs more than the running stage. No stage shuffles the texts it keeps
unchanged: only ids of the documents to drop or change are joined to them.

Null texts count as empty, which the quality rules reject. Repeated rows are
documents of their own until near duplicates are dropped; a document without
id is never dropped as a copy. Columns that the stages do not know are handed
on up to the last stage. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.llm.common import full_text, read_documents, saved
from wideframe.llm.decontaminate import contaminated_documents
from wideframe.llm.mixing import mix_sources
from wideframe.llm.pii import personal_spans, redacted
from wideframe.llm.quality_rules import good_documents
from wideframe.llm.simhash import near_duplicates
from wideframe.session import join_small

# Ids that may be broadcast to the texts: rows, and bytes as join_small counts them.
MOST_IDS = 2_000_000
MOST_ID_BYTES = 192 * 1024 * 1024


def _key() -> Column:
    """Tells documents apart by id and text, also those without an id."""
    return F.struct("doc_id", F.xxhash64(full_text()).alias("text_hash"))


def _split_by(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Documents whose ``key`` is (``left_semi``) or is not (``left_anti``) in ``keys``."""
    return join_small(docs, keys, "key", how, limit=MOST_IDS, byte_limit=MOST_ID_BYTES)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("key")).distinct()
    copies = saved(copies, "near-copies")
    return _split_by(docs.withColumn("key", F.col("doc_id")), copies, "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = contaminated_documents(docs.select(_key().alias("doc_id"), "text"), benchmark)
    found = saved(found.select(F.col("doc_id").alias("key")).distinct(), "benchmark-copies")
    return _split_by(docs.withColumn("key", _key()), found, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows."""
    found = personal_spans(docs.select(_key().alias("doc_id"), "text")).where(F.size("spans") > 0)
    found = saved(found.select(F.col("doc_id").alias("key"), "spans"), "personal-spans")
    keyed = docs.withColumn("key", _key())
    touched = _split_by(keyed, found.select("key"), "left_semi").join(found, "key")
    text = redacted(full_text(), F.col("spans"))
    changed = touched.select("*", text.alias("redacted")).select(
        *[
            {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}.get(c, F.col(f"`{c}`")).alias(c)
            for c in docs.columns
        ]
    )
    return _split_by(keyed, found.select("key"), "left_anti").select(*docs.columns).unionByName(changed)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The order in which training reads the documents, sources at their target weights."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
