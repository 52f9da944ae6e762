"""Score the rows to score with a stored model and publish weighted predictions.

The pipeline, in order:

1. calibration: all training samples are scored (or, on request, a seeded
   draw of them with replacement); targets the model predicts worse than
   their mean there are weak;
2. the rows to score are standardized and scored, and the predictions are
   mapped back to physical units (constant targets return as their
   constant);
3. weak targets are replaced by the raw target mean;
4. predictions are multiplied by their row's weights (joined by id);
5. the moisture rule sets its 18 targets from the raw inputs (after
   weighting, so those columns are neither weighted nor replaced);
6. ``sample_id`` and the 368 target columns are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.functions.scaling import param_row, preprocess
from wideframe.layout import ATMOS
from wideframe.operators import metrics as mt
from wideframe.operators import networks as nn
from wideframe.operators import publish as pb
from wideframe.operators import sampling as sp
from wideframe.plans.profiling import sample_stats, samples
from wideframe.session import cut_lineage, join_small, new_output_dir
from wideframe.sources.tables import load, pack, packed_samples

TEST_INPUTS = "test_inputs"
TARGET_WEIGHTS = "target_weights"
TRAINED_PARAMS = "trained_params"
TEST_PREDICTIONS = "test_predictions"


def calibration_draw(spark, data_dir, n: int, seed: int = 2024) -> DataFrame:
    """``draw, x, y`` of a seeded draw of ``n`` training samples with replacement.

    Only the drawn samples are packed and de-duplicated (a semi join with
    the at most ``n`` drawn ids comes first), so the wide table is never
    shuffled whole. The result holds ``n`` rows whatever the table size; it
    is spread over the cluster's cores and checkpointed, since the scoring
    and the truth both read it.
    """
    raw = samples(spark, data_dir)
    draws = sp.bootstrap_rows(sp.distinct_ids(raw, ATMOS), n, seed, ATMOS)
    drawn = draws.select("sample_id").distinct()
    d = packed_samples(join_small(raw, drawn, "sample_id", "left_semi"), ATMOS)
    rows = join_small(draws.select("sample_id", "draw"), d, "sample_id")
    rows = rows.select(F.col("draw").cast("string").alias("draw"), "x", "y")
    return cut_lineage(rows.repartition(spark.sparkContext.defaultParallelism, "draw"))


def calibration_mask(spark, data_dir, model, stats, n: int | None = None, seed: int = 2024) -> DataFrame:
    """``model_id, weak`` from all distinct training samples, or from a seeded draw of ``n``."""
    if n is None:
        rows = packed_samples(samples(spark, data_dir), ATMOS)
    else:
        rows = calibration_draw(spark, data_dir, n, seed).withColumnRenamed("draw", "sample_id")
    x = preprocess(rows.select("sample_id", "x", F.col("y").alias("truth")), param_row(stats), arrays=("x",))
    # The targets ride along with the rows that are scored, so nothing is joined back by id.
    raw = mt.inverse_scale(nn.score(x, model, ATMOS, keep=("truth",)), stats)
    return mt.weak_mask(raw.withColumnRenamed("y", "y_hat").withColumnRenamed("truth", "y"), ATMOS)


def publish_predictions_job(
    spark: SparkSession,
    data_dir: str,
    model_id: str = "linear_f",
    out_path: str | None = None,
    on_missing_weights: str = "null",
    calibration: int | None = None,
    seed: int = 2024,
    params_table: str = TRAINED_PARAMS,
) -> DataFrame:
    """Run the publishing pipeline for one stored model and return the written table.

    ``calibration`` draws so many training samples to judge weak targets by; by default all count.
    """
    stats = sample_stats(spark, data_dir)
    model = nn.load_models(load(spark, data_dir, params_table), [model_id])
    # The mask is one small row per model but costs a scoring pass and
    # an aggregation; it is read twice (measured, then joined), so compute it once.
    mask = cut_lineage(calibration_mask(spark, data_dir, model, stats, calibration, seed))
    inputs = load(spark, data_dir, TEST_INPUTS).select("sample_id", pack(ATMOS.features).alias("x"), pb.rule_array().alias("rule"))
    x = preprocess(inputs, param_row(stats), arrays=("x",))
    pred = mt.inverse_scale(nn.score(x, model, ATMOS, keep=("rule",)), stats).withColumnRenamed("y", "y_hat")
    fallback = mt.mean_fallback(pred, None, stats, ATMOS, mask=mask, keep=("rule",)).withColumnRenamed("y_hat", "y")
    # A row whose inputs have a gap has no prediction; its places are empty.
    whole = F.coalesce("y", F.array_repeat(F.lit(None).cast("double"), ATMOS.n_targets))
    weighted = pb.apply_weights(
        fallback.drop("model_id").withColumn("y", whole), load(spark, data_dir, TARGET_WEIGHTS), ATMOS, on_missing_weights
    )
    out = out_path or new_output_dir(spark, "predictions") + "/predictions.parquet"
    pb.wide_predictions(pb.override_rule(weighted, ATMOS), ATMOS).write.parquet(out)
    return spark.read.parquet(out)


def apply_weights_job(
    spark: SparkSession, data_dir: str, weights: DataFrame | None = None, for_all: bool = False
) -> DataFrame:
    """Stored predictions times their rows' weights, or with ``for_all`` times one row of ``weights``."""
    preds = load(spark, data_dir, TEST_PREDICTIONS).select("sample_id", pack(ATMOS.targets).alias("y"))
    weights = load(spark, data_dir, TARGET_WEIGHTS) if weights is None else weights
    return pb.apply_weights(preds, weights, ATMOS, for_all=for_all)


_PRODUCTS = ", ".join(f"p.{n} * w.{n}" for n in ATMOS.targets)
APPLY_WEIGHTS_SQL = f"""
SELECT p.sample_id, [{_PRODUCTS}] AS y
FROM test_predictions p LEFT JOIN (SELECT DISTINCT * FROM target_weights) w USING (sample_id)
"""
