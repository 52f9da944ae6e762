"""Final steps of publishing predictions: weights, the moisture rule and the wide output.

Predictions are ``sample_id, y`` arrays in physical units. Weights come as
a wide table (``sample_id`` and one column per target) that may repeat
rows; exact copies count once and differing copies are an error. The
weights are joined by id (a shuffle join on both sides, since both grow
with the rows to score), never aligned by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideframe.layout import ATMOS, Layout
from wideframe.operators.reshape import MOISTURE_LEVELS, MOISTURE_STATE, MOISTURE_TARGET, MOISTURE_TIMESCALE
from wideframe.sources.tables import pack, valid


def weight_arrays(weights: DataFrame, layout: Layout = ATMOS, for_all: bool = False) -> DataFrame:
    """``sample_id, w`` with one row per id, or with ``for_all`` one row in all.

    Equal rows count once. Where they differ, the job that uses the weight
    fails: the check is part of the plan and reads nothing beforehand.
    """
    keys = [] if for_all else [layout.id_col]
    w = weights.select(*keys, pack(layout.targets).alias("w")).groupBy(*keys).agg(F.min("w").alias("w"), F.max("w").alias("other"))
    name = F.lit("all samples") if for_all else F.col(layout.id_col)
    differ = F.raise_error(F.concat(F.lit("weight rows differ for "), name))
    return w.select(*keys, F.when(F.col("w").eqNullSafe(F.col("other")), F.col("w")).otherwise(differ).alias("w"))


def apply_weights(
    preds: DataFrame, weights: DataFrame, layout: Layout = ATMOS, on_missing: str = "null", for_all: bool = False
) -> DataFrame:
    """Multiply each prediction in ``y`` by the weight of the same id and target.

    NULL in either gives NULL in that place, otherwise NaN gives NaN.
    ``on_missing`` decides rows without a weight row: ``'null'`` empties all
    their places, ``'unweighted'`` keeps them as they are, ``'error'`` fails.
    With ``for_all``, ``weights`` holds one row that applies to every sample.
    """
    w = weight_arrays(weights, layout, for_all)
    j = preds.crossJoin(F.broadcast(w)) if for_all else preds.join(w, layout.id_col, "left")
    missing = {
        "null": F.transform("y", lambda _: F.lit(None).cast("double")),
        "unweighted": F.col("y"),
        "error": F.raise_error(F.concat(F.lit("no weight row for "), F.col(layout.id_col))),
    }
    if on_missing not in missing:
        raise ValueError(f"on_missing must be one of {', '.join(missing)}")
    y = F.when(F.col("w").isNull(), missing[on_missing]).otherwise(F.zip_with("y", "w", lambda a, b: a * b))
    keep = [c for c in preds.columns if c != "y"]
    return j.select(*keep, y.alias("y"))


def rule_array() -> Column:
    """The moisture rule's values from a row of raw inputs, in level order."""
    return F.array(*[-valid(F.col(f"{MOISTURE_STATE}_{k}")) / F.lit(MOISTURE_TIMESCALE) for k in MOISTURE_LEVELS])


def override_rule(df: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """Replace the rule's targets in ``y`` with the ``rule`` array; drops ``rule``."""
    first = layout.offset("target", MOISTURE_TARGET) + MOISTURE_LEVELS.start
    last = first + len(MOISTURE_LEVELS) - 1
    y = F.expr(f"transform(y, (v, i) -> CASE WHEN i BETWEEN {first} AND {last} THEN rule[i - {first}] ELSE v END)")
    keep = [c for c in df.columns if c not in ("y", "rule")]
    return df.select(*keep, y.alias("y"))


def wide_predictions(df: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """``sample_id`` followed by one column per target, in order."""
    cols = ", ".join(f"y[{i}] AS `{n}`" for i, n in enumerate(layout.targets))
    return df.selectExpr(layout.id_col, *cols.split(", "))
