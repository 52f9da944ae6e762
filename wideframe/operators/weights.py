"""Checking a per-row weight table against the rows it must weight.

Issues per sample id:

* ``missing`` — a row to score has no weight row;
* ``orphan`` — a weight row has no row to score;
* ``repeated`` — several identical weight rows;
* ``conflict`` — several weight rows that differ;
* ``null_weight`` — a NULL weight cell (``column`` names the first one by
  position over the sample's rows).

Weight rows are packed into one array and counted per ``(id, weights)``
with a map-side partial aggregate, so copies of a row collapse inside each
task before any shuffle: an id repeated across a third of the table still
moves one row per task, never its copies into one task. Only the distinct
rows reach the per-id count and the outer join with the ids to score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideframe.layout import ATMOS, Layout
from wideframe.sources.tables import pack, string_array

ISSUES = ("missing", "orphan", "repeated", "conflict", "null_weight")


def validate_weights(weights: DataFrame, rows: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """``sample_id, issue, column`` with one row per problem found."""
    sid = layout.id_col
    names = layout.targets
    w = weights.select(sid, pack(names).alias("w"))
    first_null = F.array_position(F.transform("w", lambda v: v.isNull()), True)
    per_row = w.groupBy(sid, "w").agg(F.count("*").alias("c"))
    per_id = per_row.groupBy(sid).agg(
        F.sum("c").alias("total"),
        F.count("*").alias("distinct_rows"),
        F.min(F.when(first_null > 0, first_null)).alias("null_pos"),
    )
    ids = rows.select(sid).distinct().withColumn("_scored", F.lit(True))
    j = per_id.join(ids, sid, "full_outer")

    def issue(name: str, column, hit):
        col = F.lit(None).cast("string") if column is None else column
        return F.struct(F.lit(name).alias("issue"), col.alias("column"), hit.alias("hit"))

    candidates = F.array(
        issue("missing", None, F.col("total").isNull()),
        issue("orphan", None, F.col("_scored").isNull()),
        issue("repeated", None, (F.col("total") > 1) & (F.col("distinct_rows") == 1)),
        issue("conflict", None, F.col("distinct_rows") > 1),
        issue(
            "null_weight",
            F.element_at(string_array(names), F.col("null_pos").cast("int")),
            F.col("null_pos").isNotNull(),
        ),
    )
    found = j.select(sid, F.inline(F.filter(candidates, lambda s: F.coalesce(s["hit"], F.lit(False)))))
    return found.select(sid, "issue", "column")
