"""Scaling of packed sample vectors with fitted statistics.

The statistics of a layout are collapsed into one *parameter row*: for
each role a handful of ``array<double>`` columns ordered by position.
That row is bounded by the layout width (never by the data), so it is
attached to the samples with a broadcast cross join and every scaling
step is a per-row projection: no shuffle of samples.

Missing values (NULL or NaN) stay NULL through every transform.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Fields of the parameter row, per role prefix ("x" features, "y" targets).
PARAM_FIELDS = ("min", "max", "r", "mean", "s", "norm_mean", "norm_s", "const")


def _role_prefix(role: str) -> str:
    return "x" if role == "feature" else "y"


def param_row(stats: DataFrame) -> DataFrame:
    """One row of position-ordered arrays per role from a statistics table.

    ``r`` is the min-max divisor (range, or 1 if 0/NULL); ``s`` the
    standard deviation, or 1 if 0/NULL; ``norm_s`` the same for the
    normalised standard deviation; ``const`` marks ``min == max``.
    """
    r = F.when(F.col("range").isNull() | (F.col("range") == 0), F.lit(1.0)).otherwise(F.col("range"))
    s = F.when(F.col("std").isNull() | (F.col("std") == 0), F.lit(1.0)).otherwise(F.col("std"))
    ns = F.when(F.col("norm_std").isNull() | (F.col("norm_std") == 0), F.lit(1.0)).otherwise(
        F.col("norm_std")
    )
    rows = stats.select(
        "role",
        F.struct(
            F.col("pos"),
            F.col("min").alias("min"),
            F.col("max").alias("max"),
            r.alias("r"),
            F.col("mean").alias("mean"),
            s.alias("s"),
            F.col("norm_mean").alias("norm_mean"),
            ns.alias("norm_s"),
            (F.col("min") == F.col("max")).alias("const"),
        ).alias("p"),
    )
    aggs = []
    for role in ("feature", "target"):
        pre = _role_prefix(role)
        sorted_ = F.array_sort(F.collect_list(F.when(F.col("role") == role, F.col("p"))))
        aggs.append(sorted_.alias(f"_{pre}"))
    grouped = rows.agg(*aggs)
    out = []
    for role in ("feature", "target"):
        pre = _role_prefix(role)
        for f in PARAM_FIELDS:
            out.append(F.col(f"_{pre}.{f}").alias(f"{pre}_{f}"))
    return grouped.select(*out)


def with_params(df: DataFrame, params: DataFrame) -> DataFrame:
    """Attach the one-row parameter table to every row (broadcast, no shuffle)."""
    return df.crossJoin(F.broadcast(params))


def _clean(v: Column) -> Column:
    return F.nanvl(v, F.lit(None).cast("double"))


def standardize_col(arr: str, pre: str) -> Column:
    """``(v - mean) / s`` element-wise; ``pre`` names the parameter arrays."""
    return F.transform(
        F.col(arr), lambda v, i: (_clean(v) - F.get(F.col(f"{pre}_mean"), i)) / F.get(F.col(f"{pre}_s"), i)
    )


def minmax_col(arr: str, pre: str) -> Column:
    """``(v - min) / r`` element-wise, with no clipping."""
    return F.transform(
        F.col(arr), lambda v, i: (_clean(v) - F.get(F.col(f"{pre}_min"), i)) / F.get(F.col(f"{pre}_r"), i)
    )


def minmax_standardize_col(arr: str, pre: str) -> Column:
    """Min-max scaling followed by standardisation with the normalised moments."""
    return F.transform(
        F.col(arr),
        lambda v, i: (
            (_clean(v) - F.get(F.col(f"{pre}_min"), i)) / F.get(F.col(f"{pre}_r"), i)
            - F.get(F.col(f"{pre}_norm_mean"), i)
        )
        / F.get(F.col(f"{pre}_norm_s"), i),
    )


def inverse_standardize_col(arr: str, pre: str) -> Column:
    """Undo standardisation; a constant variable comes back as its constant."""
    return F.transform(
        F.col(arr),
        lambda v, i: F.when(v.isNull(), F.lit(None).cast("double"))
        .when(F.get(F.col(f"{pre}_const"), i), F.get(F.col(f"{pre}_min"), i))
        .otherwise(v * F.get(F.col(f"{pre}_s"), i) + F.get(F.col(f"{pre}_mean"), i)),
    )


def inverse_minmax_standardize_col(arr: str, pre: str) -> Column:
    """Undo min-max scaling followed by standardisation."""
    return F.transform(
        F.col(arr),
        lambda v, i: F.when(v.isNull(), F.lit(None).cast("double"))
        .when(F.get(F.col(f"{pre}_const"), i), F.get(F.col(f"{pre}_min"), i))
        .otherwise(
            (v * F.get(F.col(f"{pre}_norm_s"), i) + F.get(F.col(f"{pre}_norm_mean"), i))
            * F.get(F.col(f"{pre}_r"), i)
            + F.get(F.col(f"{pre}_min"), i)
        ),
    )


def inverse_minmax_col(arr: str, pre: str) -> Column:
    """Undo min-max scaling; a constant variable comes back as its constant."""
    return F.transform(
        F.col(arr),
        lambda v, i: F.when(v.isNull(), F.lit(None).cast("double"))
        .when(F.get(F.col(f"{pre}_const"), i), F.get(F.col(f"{pre}_min"), i))
        .otherwise(v * F.get(F.col(f"{pre}_r"), i) + F.get(F.col(f"{pre}_min"), i)),
    )


def preprocess(
    df: DataFrame,
    params: DataFrame,
    normalize: bool = False,
    standardize: bool = True,
    arrays: tuple[str, ...] = ("x", "y"),
) -> DataFrame:
    """Scale packed ``x`` (features) and/or ``y`` (targets) in one projection.

    ``normalize`` applies min-max scaling; ``standardize`` then
    standardises (with the normalised moments when both are on). With
    both off the values pass through unchanged (missing become NULL).
    """
    j = with_params(df, params)
    keep = [c for c in df.columns if c not in arrays]
    out = []
    for a in arrays:
        pre = a
        if normalize and standardize:
            c = minmax_standardize_col(a, pre)
        elif normalize:
            c = minmax_col(a, pre)
        elif standardize:
            c = standardize_col(a, pre)
        else:
            c = F.transform(F.col(a), _clean)
        out.append(c.alias(a))
    return j.select(*keep, *out)


def postprocess_targets(
    df: DataFrame, params: DataFrame, col: str = "y", normalize: bool = False, standardize: bool = True
) -> DataFrame:
    """Turn scaled target arrays back into physical units (undoes :func:`preprocess`)."""
    j = with_params(df, params)
    keep = [c for c in df.columns if c != col]
    if normalize and standardize:
        c = inverse_minmax_standardize_col(col, "y")
    elif normalize:
        c = inverse_minmax_col(col, "y")
    elif standardize:
        c = inverse_standardize_col(col, "y")
    else:
        c = F.col(col)
    return j.select(*keep, c.alias(col))

