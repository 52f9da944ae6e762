"""Evaluation of stored predictions against the true targets.

Predictions (``model_id, sample_id, y_hat array<double>``) are joined to
the distinct samples on the sample id; both sides are hash-partitioned by
the id, so the join is one shuffle and the de-duplication of samples
reuses its partitioning.

Per-target sums come from zipping ``y`` and ``y_hat`` and exploding the
pairs inside the join's stage: each output row carries only
``(keys, pos, y, y_hat)``, and the hash aggregate on ``(keys, pos)``
combines map-side, so the shuffle carries one partial row per key and
target per task. A hot key (a grid column with a tenth of the rows, a
model covering most rows) therefore never lands in a single task.

``ss_tot`` uses Spark's streaming central-moment aggregate (``var_pop``
times ``n``), never ``sum(y^2) - n ybar^2``, so it is exactly 0 for a
constant target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wideframe.functions.ranking import rank_rows, seeded_key
from wideframe.functions.scaling import param_row, postprocess_targets, with_params
from wideframe.layout import ATMOS, Layout
from wideframe.session import cut_lineage, join_small
from wideframe.sources.tables import pack, string_array, valid


def _huber(y: Column, yh: Column) -> Column:
    """Half the squared error up to 1, linear beyond."""
    e = F.abs(y - yh)
    return F.when(e <= 1, 0.5 * e * e).otherwise(e - 0.5)


LOSSES: dict[str, Callable[[Column, Column], Column]] = {
    "squared": lambda y, yh: (y - yh) * (y - yh),
    "absolute": lambda y, yh: F.abs(y - yh),
    "huber": _huber,
}


def attach_predictions(
    preds: DataFrame,
    samples: DataFrame,
    layout: Layout = ATMOS,
    keep: tuple[str, ...] = ("grid_col", "sim_time"),
) -> DataFrame:
    """``model_id, sample_id, *keep, y_hat, y`` for every prediction whose sample exists.

    ``y`` is the sample's targets in order; NULL cells stay NULL and NaN
    stays NaN. Samples are narrowed and packed before de-duplication so
    the shuffle carries one array per sample. Spark counts a packed array as
    one value and would take the samples for small enough to broadcast; the
    merge hint keeps them off the driver.
    """
    sid = layout.id_col
    s = samples.select(sid, *keep, pack(layout.targets).alias("y")).dropDuplicates([sid])
    p = preds.select("model_id", sid, "y_hat")
    return p.join(s.hint("merge"), sid).select("model_id", sid, *keep, "y_hat", "y")


def complete_rows(joined: DataFrame, col: str = "y") -> DataFrame:
    """Rows with a non-NULL ``y_hat`` and no NULL or NaN element in ``col``."""
    bad = F.exists(F.col(col), lambda v: v.isNull() | F.isnan(v))
    return joined.where(F.col("y_hat").isNotNull() & ~bad)


def _pairs(joined: DataFrame, keys: list[str], outer: bool = False) -> DataFrame:
    """``(*keys, pos, y, yh)`` per row and target; missing values, also of a NULL ``y_hat``, are NULL."""
    y_hat = F.coalesce("y_hat", F.array().cast("array<double>"))
    zipped = F.arrays_zip(F.col("y").alias("y"), y_hat.alias("yh"))
    gen = F.posexplode_outer(zipped) if outer else F.posexplode(zipped)
    e = joined.select(*keys, gen.alias("pos", "p"))
    return e.select(
        *keys, F.col("pos").cast("int").alias("pos"),
        valid(F.col("p.y")).alias("y"), valid(F.col("p.yh")).alias("yh"),
    )


def target_sums(
    joined: DataFrame,
    keys: list[str],
    count_rows: bool = False,
    loss: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """``(*keys, pos, n, ss_tot, ss_res)`` over pairs where both values are valid.

    Every ``(keys, pos)`` that has a joined row appears, with ``n = 0`` and zero sums when no pair of that target is valid.
    With ``count_rows`` a ``rows`` column counts joined rows per key
    (including rows whose ``y_hat`` is NULL) on the ``pos = 0`` row, from
    the same scan. With ``loss`` a ``loss`` column sums it over the same pairs.
    """
    e = _pairs(joined, keys, outer=count_rows)
    ok = F.col("y").isNotNull() & F.col("yh").isNotNull()
    aggs = [
        F.count_if(ok).alias("n"),
        F.var_pop(F.when(ok, F.col("y"))).alias("_vp"),
        (F.min(F.when(ok, F.col("y"))) < F.max(F.when(ok, F.col("y")))).alias("_varies"),
        F.sum(F.when(ok, (F.col("y") - F.col("yh")) * (F.col("y") - F.col("yh")))).alias("_sr"),
    ]
    if count_rows:
        aggs.append(F.count("*").alias("_rows"))
    if loss:
        aggs.append(F.sum(F.when(ok, loss(F.col("y"), F.col("yh")))).alias("loss"))
    m = e.groupBy(*keys, "pos").agg(*aggs)
    out = [
        *keys, "pos", "n",
        # Partial variances merge with rounding errors; a constant target has exactly none.
        F.when(F.col("_varies"), F.col("_vp") * F.col("n")).otherwise(F.lit(0.0)).alias("ss_tot"),
        F.coalesce(F.col("_sr"), F.lit(0.0)).alias("ss_res"),
    ]
    if count_rows:
        out.append("_rows")
    if loss:
        out.append("loss")
    return m.select(*out)


def r2_value(ss_tot: Column, ss_res: Column, n: Column) -> Column:
    """``1 - ss_res / ss_tot``; NULL when ``ss_tot = 0`` or ``n = 0``."""
    return F.when((ss_tot > 0) & (n > 0), F.lit(1.0) - ss_res / ss_tot)


def clipped_score(ss_tot: Column, ss_res: Column) -> Column:
    """Per-target score of the summary R²: ``max(0, R²)``.

    A constant target predicted wrongly scores 0; one predicted exactly
    (or with no rows) is undefined and gives NULL, so averages skip it.
    """
    return F.when(ss_tot > 0, F.greatest(F.lit(0.0), F.lit(1.0) - ss_res / ss_tot)).when(
        ss_res > 0, F.lit(0.0)
    )


def _target_name(pos: Column, layout: Layout) -> Column:
    return F.element_at(string_array(layout.targets), pos + 1)


def r2_by_target(joined: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """R² of every target for every model, with ``is_weak = ss_res > ss_tot``."""
    s = target_sums(joined, ["model_id"])
    return s.select(
        "model_id", "pos", _target_name(F.col("pos"), layout).alias("name"),
        F.col("n").cast("bigint").alias("n"), "ss_tot", "ss_res",
        r2_value(F.col("ss_tot"), F.col("ss_res"), F.col("n")).alias("r2"),
        (F.col("ss_res") > F.col("ss_tot")).alias("is_weak"),
    )


def r2_score(joined: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """Mean clipped R² over the defined targets, per model."""
    s = target_sums(joined, ["model_id"])
    sc = clipped_score(F.col("ss_tot"), F.col("ss_res"))
    return s.groupBy("model_id").agg(
        F.count(sc).cast("int").alias("n_targets"), F.avg(sc).alias("r2")
    )


def _target_scale(stats: DataFrame) -> DataFrame:
    """``pos, s`` of the targets: standard deviation, or 1 when 0 or NULL (368 rows)."""
    s = F.when(F.col("std").isNull() | (F.col("std") == 0), F.lit(1.0)).otherwise(F.col("std"))
    return stats.where(F.col("role") == "target").select("pos", s.alias("s"))


def mse_loss(joined: DataFrame, stats: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """Mean squared error per model in raw and in standardized units.

    Standardizing divides each error by the target's scale ``s``, so the
    standardized sum is ``sum_j ss_res_j / s_j^2``: no second pass.
    """
    s = target_sums(joined, ["model_id"])
    s = s.join(F.broadcast(_target_scale(stats)), "pos")
    agg = s.groupBy("model_id").agg(
        F.sum("n").alias("n_values"),
        F.sum("ss_res").alias("sr"),
        F.sum(F.col("ss_res") / (F.col("s") * F.col("s"))).alias("sr_std"),
    )
    return agg.select(
        "model_id", F.col("n_values").cast("bigint"),
        F.when(F.col("n_values") > 0, F.col("sr") / F.col("n_values")).alias("mse"),
        F.when(F.col("n_values") > 0, F.col("sr_std") / F.col("n_values")).alias("mse_std"),
    )


def weak_targets(joined: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """Targets a model predicts worse than their mean, with the model's count of them."""
    r = r2_by_target(joined, layout).where("is_weak")
    w = Window.partitionBy("model_id")
    return r.select(
        "model_id", "pos", "name", "ss_tot", "ss_res",
        F.count("*").over(w).cast("bigint").alias("n_weak"),
    )


def standardized_pairs(joined: DataFrame, stats: DataFrame) -> DataFrame:
    """Complete rows with ``y`` and ``y_hat`` both standardized with the target statistics."""
    c = complete_rows(joined)
    params = param_row(stats).select("y_mean", "y_s")
    j = with_params(c, params)

    def std(col: str) -> Column:
        return F.transform(
            F.col(col),
            lambda v, i: (valid(v) - F.get(F.col("y_mean"), i)) / F.get(F.col("y_s"), i),
        )

    keep = [x for x in c.columns if x not in ("y", "y_hat")]
    return j.select(*keep, std("y").alias("y"), std("y_hat").alias("y_hat"))


def soft_cross_entropy(joined: DataFrame, stats: DataFrame) -> DataFrame:
    """Mean per-row soft-label cross-entropy ``-sum_j y_j log softmax(z)_j`` per model.

    ``y`` and ``z`` are the standardized targets and predictions; the
    log-sum-exp is shifted by the row maximum for stability.
    """
    z = standardized_pairs(joined, stats)
    # One pass per row with an online log-sum-exp: the accumulator carries the
    # running maximum, the sum of exp(z - max), the sum of y and of y * z, so
    # no lambda refers to another per-row expression (which the optimizer would
    # inline and re-evaluate for every element).
    init = F.struct(
        F.lit(float("-inf")).alias("m"), F.lit(0.0).alias("se"), F.lit(0.0).alias("sy"), F.lit(0.0).alias("syz")
    )

    def step(acc, p):
        m = F.greatest(acc["m"], p["b"])
        return F.struct(
            m.alias("m"),
            (acc["se"] * F.exp(acc["m"] - m) + F.exp(p["b"] - m)).alias("se"),
            (acc["sy"] + p["a"]).alias("sy"),
            (acc["syz"] + p["a"] * p["b"]).alias("syz"),
        )

    def finish(acc):
        return acc["sy"] * (acc["m"] + F.log(acc["se"])) - acc["syz"]

    row_loss = F.aggregate(
        F.arrays_zip(F.col("y").alias("a"), F.col("y_hat").alias("b")), init, step, finish
    )
    per = z.select("model_id", row_loss.alias("loss"))
    return per.groupBy("model_id").agg(F.count("*").alias("n"), F.avg("loss").alias("loss"))


def batch_metrics(
    preds: DataFrame,
    samples: DataFrame,
    stats: DataFrame,
    layout: Layout = ATMOS,
    batch_size: int = 1024,
    loss: str | Callable[[Column, Column], Column] = "squared",
) -> DataFrame:
    """Loss and clipped mean R² of each fixed-size batch of a model's rows in sample order.

    ``loss`` names one of :data:`LOSSES` or is a function of the true and the
    predicted value (both standardized); a batch's loss is its mean over all
    values. R² does not depend on it.

    Batches are numbered on ids alone: those of samples without a missing
    target and of stored predictions. Predictions, targets and batch numbers
    then meet on the sample id, and each batch is brought into one task before
    its rows are taken apart, so no exploded row is shuffled.
    """
    sid = layout.id_col
    missing = F.exists(pack(layout.targets), lambda v: v.isNull() | F.isnan(v))
    whole, stored = samples.where(~missing), preds.where(F.col("y_hat").isNotNull())
    keys = stored.select("model_id", sid).join(whole.select(sid).distinct(), sid)
    ranked = rank_rows(keys, order=[sid], group=["model_id"])
    batch = F.floor(F.col("rank") / batch_size).cast("bigint")
    # One row per sample, with one entry per model that predicts it.
    numbers = ranked.groupBy(sid).agg(F.map_from_entries(F.collect_list(F.struct("model_id", batch))).alias("batches"))
    rows = attach_predictions(stored, whole, layout, keep=()).join(numbers.hint("merge"), sid)
    numbered = rows.select("model_id", F.element_at("batches", F.col("model_id")).alias("batch_id"), "y", "y_hat")
    batches = standardized_pairs(numbered, stats).select("model_id", "batch_id", "y", "y_hat")
    s = target_sums(
        batches.repartition("model_id", "batch_id"), ["model_id", "batch_id"], loss=LOSSES[loss] if isinstance(loss, str) else loss
    )
    sc = clipped_score(F.col("ss_tot"), F.col("ss_res"))
    agg = s.groupBy("model_id", "batch_id").agg(
        F.max("n").alias("n"),
        F.sum("loss").alias("total"),
        F.count("*").alias("t"),
        F.avg(sc).alias("r2"),
    )
    return agg.select(
        "model_id", "batch_id", F.col("n").cast("bigint"),
        (F.col("total") / (F.col("n") * F.col("t"))).alias("loss"), "r2",
    )


def r2_by_group(joined: DataFrame, group_col: str = "grid_col") -> DataFrame:
    """Clipped mean R² per model and group, with the group's joined row count."""
    s = target_sums(joined, ["model_id", group_col], count_rows=True)
    sc = clipped_score(F.col("ss_tot"), F.col("ss_res"))
    rows = F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.col("_rows"))
    return s.groupBy("model_id", group_col).agg(
        F.sum(rows).cast("bigint").alias("n"),
        F.avg(F.when(F.col("pos").isNotNull(), sc)).alias("r2"),
    )


def best_model_per_target(r2: DataFrame) -> DataFrame:
    """Per target, the model with the highest R² (ties: smallest id) and its margin."""
    d = r2.where(F.col("r2").isNotNull())
    w = Window.partitionBy("pos").orderBy(F.col("r2").desc(), F.col("model_id").asc())
    ranked = d.select("pos", "name", "model_id", "r2", F.row_number().over(w).alias("k"))
    top = ranked.where(F.col("k") <= 2)
    agg = top.groupBy("pos", "name").agg(
        F.max(F.when(F.col("k") == 1, F.col("model_id"))).alias("best_model"),
        F.max(F.when(F.col("k") == 1, F.col("r2"))).alias("best_r2"),
        F.max(F.when(F.col("k") == 2, F.col("r2"))).alias("second"),
    )
    return agg.select(
        "pos", "name", "best_model", "best_r2", (F.col("best_r2") - F.col("second")).alias("margin")
    )


def r2_level_profile(r2: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """Clipped R² per model, target profile and level (NULL where R² is undefined)."""
    profiles = layout.profiles("target")
    lv = layout.levels
    d = r2.where(F.col("pos") < len(profiles) * lv)
    return d.select(
        "model_id",
        F.element_at(string_array(profiles), (F.floor(F.col("pos") / lv) + 1).cast("int")).alias(
            "variable"
        ),
        (F.col("pos") % lv).cast("int").alias("level"),
        F.when(F.col("r2").isNotNull(), F.greatest(F.lit(0.0), F.col("r2"))).alias("r2"),
    )


def bootstrap_pairs(
    joined: DataFrame, n: int, seed: int, layout: Layout = ATMOS
) -> DataFrame:
    """``n`` rows per model drawn uniformly with replacement (all rows when fewer exist).

    Only the ``(model_id, sample_id)`` keys are ranked per model; draw ``d``
    picks rank ``hash(seed, model, d) mod N``. The draw table is generated
    from the per-model counts (one row per model), so nothing passes
    through the driver. The chosen keys with their multiplicities (at most
    ``n`` per model) reach the wide rows through a measured broadcast join,
    so the rows are never ranked, checkpointed or shuffled for the draw.
    """
    sid = layout.id_col
    rows = joined.where(F.col("y_hat").isNotNull())
    ranked = rank_rows(rows.select("model_id", sid), order=[sid], group=["model_id"])
    counts = ranked.groupBy("model_id").agg(F.count("*").alias("N"))
    draws = counts.select(
        "model_id", "N",
        F.explode(F.sequence(F.lit(0), F.least(F.lit(n), F.col("N")).cast("int") - 1)).alias("d"),
    )
    picked = draws.select(
        "model_id",
        F.when(F.col("N") <= n, F.col("d").cast("bigint"))
        .otherwise(F.pmod(seeded_key(seed, "bootstrap", "model_id", "d"), F.col("N")))
        .alias("rank"),
    )
    mult = picked.groupBy("model_id", "rank").agg(F.count("*").alias("w"))
    chosen = join_small(ranked, mult, ["model_id", "rank"]).select("model_id", sid, "w")
    out = join_small(rows.select("model_id", sid, "y", "y_hat"), chosen, ["model_id", sid])
    return out.select(
        "model_id", sid, "y", "y_hat",
        F.explode(F.array_repeat(F.lit(1), F.col("w").cast("int"))).alias("_copy"),
    ).drop("_copy")


def weak_targets_sampled(
    joined: DataFrame, n: int = 16348, seed: int = 2024, layout: Layout = ATMOS
) -> DataFrame:
    """Weak-target mask estimated on a seeded bootstrap of ``n`` rows per model."""
    s = target_sums(bootstrap_pairs(joined, n, seed, layout), ["model_id"])
    return s.select(
        "model_id", "pos", _target_name(F.col("pos"), layout).alias("name"),
        (F.col("ss_res") > F.col("ss_tot")).alias("is_weak"),
    )


def weak_mask(joined: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """``model_id, weak array<boolean>`` from complete rows (one row per model)."""
    s = target_sums(complete_rows(joined), ["model_id"])
    st = s.select("model_id", F.struct("pos", (F.col("ss_res") > F.col("ss_tot")).alias("w")).alias("p"))
    g = st.groupBy("model_id").agg(F.array_sort(F.collect_list("p")).alias("ps"))
    return g.select("model_id", F.transform("ps", lambda p: p["w"]).alias("weak"))


def mean_fallback(
    preds: DataFrame,
    joined: DataFrame | None,
    stats: DataFrame,
    layout: Layout = ATMOS,
    mask: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Predictions with each weak target's element replaced by the raw target mean.

    The weak mask comes from ``joined`` (complete rows of predictions
    lined up with true targets) unless given as ``mask``. The mask (one
    boolean per target and model) and the target means (one row) are
    bounded by the layout and the model count; the predictions are never
    shuffled.
    """
    # The mask is read twice (measured, then joined) and costs a whole evaluation.
    mask = mask if mask is not None else cut_lineage(weak_mask(joined, layout))
    means = param_row(stats).select("y_mean")
    p = join_small(preds.select("model_id", layout.id_col, "y_hat", *keep), mask, "model_id", "left")
    p = with_params(p, means)
    y = F.transform(
        F.col("y_hat"),
        lambda v, i: F.when(
            F.coalesce(F.get(F.col("weak"), i), F.lit(False)), F.get(F.col("y_mean"), i)
        ).otherwise(v),
    )
    return p.select("model_id", layout.id_col, y.alias("y_hat"), *keep)


def inverse_scale(scaled: DataFrame, stats: DataFrame, col: str = "z", layout: Layout = ATMOS) -> DataFrame:
    """Standardized target arrays ``col`` mapped back to physical units as ``y``.

    ``y = z s + mean`` per target, except that a constant target
    (``min = max``) comes back as its constant; a NULL array stays NULL.
    The statistics form one broadcast parameter row; no shuffle.
    """
    params = param_row(stats)
    keep = [c for c in scaled.columns if c != col]
    back = postprocess_targets(scaled.withColumnRenamed(col, "y"), params, col="y")
    return back.select(*keep, "y")
