"""Scoring jobs: stored networks (``model_params``) applied to samples.

Features are standardized with the statistics of the distinct training
samples; the networks return standardized targets. Models are loaded once
on the driver (their size is set by the architecture) and shipped inside
the scoring function; the rows are scored in Arrow batches on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.functions.scaling import param_row, preprocess
from wideframe.layout import ATMOS
from wideframe.operators import networks as nn
from wideframe.operators import sampling as sp
from wideframe.plans.profiling import packed_distinct, sample_stats, samples
from wideframe.sources.tables import load, packed_samples

TEST_INPUTS = "test_inputs"
MODEL_PARAMS = "model_params"
CANDIDATES = ("linear_a", "mlp_b", "kan_c", "cnn_d")


def models(spark: SparkSession, data_dir: str, ids) -> dict:
    return nn.load_models(load(spark, data_dir, MODEL_PARAMS), ids)


def test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sample_id, x`` of the rows to score, standardized."""
    raw = packed_samples(load(spark, data_dir, TEST_INPUTS), ATMOS, targets=False, distinct=False)
    return preprocess(raw, param_row(sample_stats(spark, data_dir)), arrays=("x",))


def score_model_job(spark: SparkSession, data_dir: str, model_id: str) -> DataFrame:
    """``sample_id, z``: standardized predictions of one stored model for every row to score."""
    out = nn.score(test_features(spark, data_dir), models(spark, data_dir, [model_id]), ATMOS)
    return out.select("sample_id", "z")


def score_linear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the stored single-layer linear model."""
    return score_model_job(spark, data_dir, "linear_a")


def score_mlp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the stored multilayer perceptron."""
    return score_model_job(spark, data_dir, "mlp_b")


def score_kan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the stored radial-basis (Kolmogorov-Arnold style) network."""
    return score_model_job(spark, data_dir, "kan_c")


def score_cnn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the stored one-dimensional convolution network."""
    return score_model_job(spark, data_dir, "cnn_d")


def score_transformer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the stored attention model, each row a one-token sequence."""
    return score_model_job(spark, data_dir, "transformer_e")


def training_features(spark: SparkSession, data_dir: str, with_targets: bool = False) -> DataFrame:
    """Distinct training samples with standardized ``x`` (and ``y``)."""
    arrays = ("x", "y") if with_targets else ("x",)
    d = packed_distinct(spark, data_dir)
    if not with_targets:
        d = d.select("sample_id", "x")
    return preprocess(d, param_row(sample_stats(spark, data_dir)), arrays=arrays)


def score_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate model on every distinct training sample, in one pass."""
    return nn.score(training_features(spark, data_dir), models(spark, data_dir, CANDIDATES), ATMOS)


def best_model_job(spark: SparkSession, data_dir: str, seed: int = 2024) -> DataFrame:
    """The candidate with the lowest standardized loss on the complete validation samples."""
    split = sp.train_val_split(sp.distinct_ids(samples(spark, data_dir), ATMOS), 0.8, seed, ATMOS)
    val = split.where(F.col("split") == "val").select("sample_id")
    xy = training_features(spark, data_dir, with_targets=True).join(val, "sample_id", "left_semi")
    sums = nn.squared_error_sums(xy, models(spark, data_dir, CANDIDATES), ATMOS)
    per = sums.groupBy("model_id").agg(
        (F.sum("sse") / F.sum("n_values")).alias("loss"), F.sum("n_rows").alias("n")
    )
    best = per.orderBy(F.col("loss").asc_nulls_last(), F.col("model_id")).limit(1)
    return best.select("model_id", "loss", F.col("n").cast("bigint"))
