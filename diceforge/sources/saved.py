"""Saved intermediate tables: reuse what was built before unless a refresh is asked for.

Each build is written as a new version folder ``<path>/version=<n>``; nothing
saved is ever overwritten, and readers take the highest version.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _found(spark: SparkSession, pattern: str) -> list:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or [])


def finished_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the version folders below ``path`` whose write has finished, the oldest first."""
    return sorted(mark.getPath().getParent().getName() for mark in _found(spark, f"{path}/version=*/_SUCCESS"))


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if there is none yet."""
    return spark.read.schema(schema).parquet(path) if _found(spark, path) else spark.createDataFrame([], schema)


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet, so a repeated call adds nothing."""
    stored = read_if_there(spark, path, rows.schema).select(key)
    rows.join(stored, key, "left_anti").select(rows.columns).write.mode("append").parquet(path)


def save(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the newest version of the table at ``path`` and return what was written."""
    rows.write.parquet(f"{path}/version={time.time_ns() // 1000}")
    return read_saved(spark, path)


def read_saved(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest finished version of the table at ``path``, which may be empty, or None without one."""
    versions = finished_versions(spark, path)
    return spark.read.parquet(f"{path}/{versions[-1]}") if versions else None


def load_or_build(spark: SparkSession, path: str, build: Callable[[], DataFrame], refresh: bool = False) -> DataFrame:
    """Return the table saved at ``path``; without one (or with ``refresh``) build it, save it as a new version and return it.

    A saved table is returned unchanged even if its sources have changed
    since: callers pass ``refresh=True`` to rebuild.
    """
    if not refresh:
        saved = read_saved(spark, path)
        if saved is not None:
            return saved
    return save(spark, build(), path)
