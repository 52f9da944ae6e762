"""Fitting jobs: least-squares emulators of all targets from all features.

Features and targets are standardized with the statistics of the distinct
samples; only complete samples (no missing feature or target) are used.
Fitted weights are written as a parameter table, in the same layout as the
stored networks, so the scoring jobs can use them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.layout import ATMOS
from wideframe.operators import least_squares as ls
from wideframe.operators import metrics as mt
from wideframe.operators import sampling as sp
from wideframe.operators.networks import params_frame, rbf
from wideframe.plans.profiling import packed_distinct, sample_stats
from wideframe.functions.scaling import param_row, preprocess
from wideframe.operators.train_log import epoch_values
from wideframe.session import cut_lineage, new_output_dir
from wideframe.sources.tables import string_array

FIT_MODEL_ID = "fit_linear"
RIDGE_MODEL_ID = "ridge_linear"


def complete_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sample_id, block_id, x, y`` of complete distinct samples, standardized."""
    d = packed_distinct(spark, data_dir, keep=(ATMOS.block_col,))
    z = preprocess(d, param_row(sample_stats(spark, data_dir)))
    return ls.row_filter_complete(z)


def _fit(xy: DataFrame, ridge: float, expand=None, max_partitions=None):
    kw = {"expand": expand} if expand is not None else {}
    a, b, n = ls.cross_products(xy, ATMOS.n_features, ATMOS.n_targets, max_partitions=max_partitions, **kw)
    w, c = ls.solve(a, b, ridge)
    return w, c, n


def fit_regressor_job(
    spark: SparkSession, data_dir: str, ridge: float = 0.0, out_path: str | None = None
) -> DataFrame:
    """Least-squares linear model of all standardized targets, written as a parameter table."""
    xy = complete_standardized(spark, data_dir)
    w, c, _ = _fit(xy, ridge)
    out = out_path or new_output_dir(spark, "fit_regressor")
    ls.as_model_rows(spark, FIT_MODEL_ID, w, c).write.parquet(out)
    return spark.read.parquet(out)


PENALTIES = (1.0, 10.0, 100.0, 1000.0, 10000.0)
N_FOLDS = 5


def tune_ridge_emulator_job(
    spark: SparkSession, data_dir: str, penalties: tuple[float, ...] = PENALTIES, out_path: str | None = None
) -> DataFrame:
    """Cross-validated loss of every ridge penalty; the model refitted with the best one is stored.

    Folds are whole grid columns, so no column is both learned from and
    tested on. Samples are read once for all folds, penalties and the refit.
    The weights go to ``out_path`` as a parameter table.
    """
    d = packed_distinct(spark, data_dir, keep=("grid_col",))
    xy = ls.row_filter_complete(preprocess(d, param_row(sample_stats(spark, data_dir))))
    xy = xy.withColumn("fold", F.pmod("grid_col", F.lit(N_FOLDS)))
    folds = ls.fold_products(xy, ATMOS.n_features, ATMOS.n_targets, N_FOLDS)
    tried = [(p, n, error / (n * ATMOS.n_targets)) for p, n, error in ls.ridge_search(folds, penalties) if n]
    best = min(tried, key=lambda r: (r[2], -r[0]))[0] if tried else None
    if best is not None:
        total = reduce(ls.Products.__add__, folds)
        w, c = ls.solve(total.a, total.b, best)
        out = out_path or new_output_dir(spark, "ridge_emulator")
        ls.as_model_rows(spark, RIDGE_MODEL_ID, w, c).write.parquet(out)
    rows = [(p, n, loss, p == best) for p, n, loss in tried]
    return spark.createDataFrame(rows, "lambda double, n bigint, loss double, is_best boolean")


def _per_target_r2(scored: DataFrame) -> DataFrame:
    """``pos, name, r2`` over rows with ``y`` and ``y_hat`` (one pseudo model)."""
    s = mt.target_sums(scored.withColumn("model_id", F.lit("m")), ["model_id"])
    return s.select(
        "pos",
        F.element_at(string_array(ATMOS.targets), F.col("pos") + 1).alias("name"),
        mt.r2_value(F.col("ss_tot"), F.col("ss_res"), F.col("n")).alias("r2"),
    )


def train_linear_emulator_job(
    spark: SparkSession, data_dir: str, seed: int = 2024, ridge: float = 0.0, out_dir: str | None = None
) -> DataFrame:
    """Split complete samples 80/20, fit on train, report validation R² per target.

    Writes the split assignment and the fitted weights below ``out_dir``.
    """
    out = out_dir or new_output_dir(spark, "linear_emulator")
    xy = complete_standardized(spark, data_dir)
    split = sp.train_val_split(xy.select("sample_id"), 0.8, seed, ATMOS)
    split.write.parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    tagged = xy.join(split, "sample_id")
    train = tagged.where(F.col("split") == "train")
    val = tagged.where(F.col("split") == "val")
    w, c, n_train = _fit(train, ridge)
    ls.as_model_rows(spark, FIT_MODEL_ID, w, c).write.parquet(f"{out}/weights")
    # The targets ride through the scoring batches, so no join back by id.
    scored = ls.predict(val, w, c, ATMOS.n_features, keep=("sample_id", "y"))
    counts = split.groupBy().agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "val").alias("n_val"),
    )
    r2 = _per_target_r2(scored)
    return r2.crossJoin(F.broadcast(counts)).select(
        F.col("pos").cast("int"), "name", F.col("n_train").cast("bigint"), F.col("n_val").cast("bigint"), "r2"
    )


def fit_rbf_regressor_job(
    spark: SparkSession, data_dir: str, ridge: float = 0.0, max_partitions: int | None = None
) -> DataFrame:
    """Least squares on eight Gaussian bumps per standardized feature; training R² per target.

    The expanded design has ``8 p + 1`` columns, so each partial system is
    large. ``max_partitions`` caps how many tasks build one; by default there
    are as many as the cluster runs at once, however large the input is.
    """
    max_partitions = max_partitions or spark.sparkContext.defaultParallelism
    xy = complete_standardized(spark, data_dir)
    w, c, _ = _fit(xy, ridge, expand=rbf, max_partitions=max_partitions)
    scored = ls.predict(xy, w, c, ATMOS.n_features, expand=rbf, keep=("sample_id", "y"))
    r2 = _per_target_r2(scored)
    return r2.select(F.col("pos").cast("int"), "name", F.col("r2").alias("train_r2"))


def train_network_gradient_job(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 3,
    hidden: int | tuple[int, ...] = (1024, 512),
    batch_size: int = 1024,
    lr: float = 1e-3,
    seed: int = 2024,
    out_dir: str | None = None,
    layer_norm: bool = True,
) -> DataFrame:
    """Train the multilayer perceptron by data-parallel mini-batch descent; return its batch log.

    Complete samples are split 80/20 (seeded); training batches are
    reshuffled every epoch, validation batches are fixed and scored every
    third epoch. Hidden layers are Linear, LayerNorm, ReLU (as the stored
    ``mlp`` networks), 556-1024-512-368 by default. The log has the
    training-log columns; the means of every epoch (``epochs``) and the
    final weights (``weights``, a parameter table with model ``fit_mlp``,
    architecture ``mlp``) are written below ``out_dir``.
    """
    from datetime import datetime, timezone

    from wideframe.operators import gradient as gd

    out = out_dir or new_output_dir(spark, "train_network")
    xy = complete_standardized(spark, data_dir).select("sample_id", "x", "y")
    split = sp.train_val_split(xy.select("sample_id"), 0.8, seed, ATMOS)
    split.write.parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    # The prepared rows (distinct, complete, standardized, tagged) are written
    # once; every epoch then reads them instead of repeating the scan, the
    # de-duplicating shuffle and the scaling.
    tagged = cut_lineage(xy.join(split, "sample_id"))

    def rows_of_epoch(e: int) -> DataFrame:
        b = sp.assign_batches(split, e, seed, batch_size, ATMOS).where(F.col("split") == "train")
        return tagged.join(b.select("sample_id", "batch_id"), "sample_id")

    vb = sp.assign_batches(split, 0, seed, batch_size, ATMOS).where(F.col("split") == "val")
    val = tagged.join(vb.select("sample_id", "batch_id"), "sample_id")
    params, logs = gd.train(
        rows_of_epoch, val, ATMOS.n_features, ATMOS.n_targets, epochs, hidden, lr, seed, layer_norm=layer_norm
    )
    params_frame(spark, "fit_mlp", "mlp", params).write.parquet(f"{out}/weights")
    log = logs[0]
    for extra in logs[1:]:
        log = log.unionByName(extra)
    widths = [hidden] if isinstance(hidden, int) else list(hidden)
    run_id = f"run-{seed}-{epochs}-" + "x".join(str(w) for w in widths)
    stamp = datetime.now(timezone.utc).replace(tzinfo=None)
    log = log.select(
        F.lit(run_id).alias("run_id"), F.lit("mlp").alias("model_name"), "stage", "epoch", "batch_id",
        F.col("n").cast("bigint"), "loss", "r2", F.lit(stamp).cast("timestamp").alias("logged_at"),
    )
    log.write.parquet(f"{out}/log")
    log = spark.read.parquet(f"{out}/log")
    epoch_values(log).write.parquet(f"{out}/epochs")
    return log
