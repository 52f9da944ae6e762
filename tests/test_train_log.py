"""Training-log curation and summaries: statements, made-up logs, stream versus batch."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from helpers import duck, rows_close, spark_rows

from wideframe.operators import train_log as tl
from wideframe.plans import training_log as tj
from wideframe.streaming import train_log_epochs as stream

SCHEMA = (
    "run_id string, model_name string, stage string, epoch int, batch_id bigint, n bigint, "
    "loss double, r2 double, logged_at timestamp"
)


@pytest.mark.parametrize(
    "job,sql",
    [
        (tj.curate_train_log_job, tj.CURATE_TRAIN_LOG_SQL),
        (tj.epoch_metrics_job, tj.EPOCH_METRICS_SQL),
        (tj.running_best_job, tj.RUNNING_BEST_SQL),
        (tj.best_checkpoint_epoch_job, tj.BEST_CHECKPOINT_EPOCH_SQL),
        (tj.early_stop_epoch_job, tj.EARLY_STOP_EPOCH_SQL),
    ],
)
def test_log_jobs_match_statements_on_odd_rows(spark, odd, job, sql):
    assert rows_close(spark_rows(job(spark, odd)), duck(odd, sql))


def _t(minute: int) -> dt.datetime:
    return dt.datetime(2030, 1, 1, 0, minute)


def test_curate_keeps_latest_then_lowest_loss_and_is_idempotent(spark):
    # Made-up log lines: a logger repeat, a resumed epoch and a tie at the same time.
    rows = [
        ("r", "mlp", "train", 0, 0, 1024, 1.0, 0.1, _t(1)),
        ("r", "mlp", "train", 0, 0, 1024, 1.0, 0.1, _t(1)),
        ("r", "mlp", "train", 0, 0, 1024, 0.8, 0.2, _t(5)),
        ("r", "mlp", "train", 0, 1, 1024, 0.9, None, _t(2)),
        ("r", "mlp", "train", 0, 1, 1024, 0.7, 0.3, _t(2)),
        ("r", "mlp", "Train", 0, 1, 1024, 5.0, 0.0, _t(2)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    c = tl.curate(df)
    got = sorted((r["stage"], r["batch_id"], r["loss"]) for r in c.collect())
    assert got == [("Train", 1, 5.0), ("train", 0, 0.8), ("train", 1, 0.7)]
    assert sorted(spark_rows(tl.curate(c))) == sorted(spark_rows(c))
    ep = {(r["stage"], r["epoch"]): r for r in tl.epoch_values(c).collect()}
    assert ep[("train", 0)]["loss"] == pytest.approx(0.75) and ep[("train", 0)]["r2"] == pytest.approx(0.25)


def test_early_stop_counts_checks_without_improvement(spark):
    losses = [1.0, 0.9, 0.95] + [0.9] * 10 + [0.5]
    rows = [("r", "mlp", "val", 3 * i + 2, 0, 10, v, None, _t(i)) for i, v in enumerate(losses)]
    rows.append(("r", "mlp", "train", 50, 0, 10, 0.1, None, _t(59)))
    df = spark.createDataFrame(rows, SCHEMA)
    c = tl.curate(df)
    out = tl.early_stop_epoch(tl.epoch_values(c), c, patience=10).first()
    # Checks 3..12 (index from 1) do not improve on 0.9: the 10th of them is check 12.
    assert out["stop_epoch"] == 3 * 11 + 2
    assert out["last_epoch"] == 50 and out["checks"] == len(losses)
    best = tl.best_checkpoint_epoch(tl.epoch_values(c)).first()
    assert best["best_epoch"] == 3 * 13 + 2


def test_stream_equals_batch_across_restarts_and_late_files(spark, odd, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    log = spark.read.parquet(f"{odd}/train_log.parquet")
    parts = log.randomSplit([0.5, 0.5], seed=3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = log.schema
    # The later half of lines arrives first; the stream is stopped and restarted between files.
    for i, part in enumerate(reversed(parts)):
        staging = tmp_path / f"stage{i}"
        part.coalesce(1).write.parquet(str(staging))
        f = next(p for p in staging.iterdir() if p.suffix == ".parquet")
        shutil.copy(f, src / f"train_log_{i}.parquet")
        q = stream.start(spark, str(src), out, ckpt, schema, file_pattern="train_log*.parquet")
        q.awaitTermination()
    got = stream.read_epochs(spark, out)
    want = tj.epoch_metrics_job(spark, odd)
    assert rows_close(spark_rows(got), spark_rows(want))
