"""Session-level helpers: shared scratch space, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

# Bytes a broadcast side may hold when its size is bounded by arithmetic rather than measured.
BROADCAST_BYTE_LIMIT = 64 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no folder configured (tests, a laptop) a private
    folder is created and registered, so that jobs can still cut lineage.
    On a cluster an unset folder is an error: a machine-local folder would
    be lost with its executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running diceforge jobs")
    local_dir = tempfile.mkdtemp(prefix="diceforge-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local_dir)
    sc.setCheckpointDir(local_dir)
    return local_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the checkpoint root for one job's written tables."""
    return f"{checkpoint_root(spark)}/diceforge-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably so later stages do not replay its lineage.

    Uses ``checkpoint()`` on the shared checkpoint folder, which survives the
    loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_bounded(df: DataFrame, row_bound: int | None, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when ``row_bound`` (a proven upper bound on its rows) proves it small in bytes.

    That needs columns of fixed width. Otherwise, and beyond the limit, the frame is returned unchanged
    and Spark chooses the join by the sizes that it measures.
    """
    fixed_width = all(isinstance(field.dataType, (NumericType, BooleanType)) for field in df.schema.fields)
    if row_bound is not None and fixed_width and row_bound * 8 * (len(df.columns) + 1) <= limit:
        return F.broadcast(df)
    return df


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]
