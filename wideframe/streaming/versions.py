"""Per-trigger outputs of streaming jobs, written once and never replaced.

A trigger's output goes to ``<out>/<key>=<trigger id>/attempt=<unique id>``.
A replayed trigger (after a restart) whose output is already complete is
skipped, so nothing is written twice and no earlier output is removed;
only attempts with Spark's ``_SUCCESS`` marker count as complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_versions(spark: SparkSession, out_dir: str, key: str) -> dict[int, str]:
    """``{trigger id: path of its complete attempt}`` under ``out_dir``."""
    jvm, root, fs = _fs(spark, out_dir)
    if not fs.exists(root):
        return {}
    found: dict[int, str] = {}
    for v in fs.listStatus(root):
        name = v.getPath().getName()
        if not (v.isDirectory() and name.startswith(f"{key}=")):
            continue
        trigger = int(name[len(key) + 1:])
        for a in fs.listStatus(v.getPath()):
            if a.getPath().getName().startswith("attempt=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")
            ):
                found.setdefault(trigger, a.getPath().toString())
                break
    return found


def write_once(spark: SparkSession, df: DataFrame, out_dir: str, key: str, trigger: int) -> None:
    """Write a trigger's output unless a complete attempt of it exists."""
    if trigger in complete_versions(spark, out_dir, key):
        return
    df.write.parquet(f"{out_dir}/{key}={trigger}/attempt={uuid.uuid4().hex}")
