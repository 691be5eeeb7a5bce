"""Session helpers: UTC time, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a side may hold and still be broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: the feed's times are UTC wall clock."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none and runs in local mode (a test run), a fresh
    local folder is set as the checkpoint directory, so later calls agree on
    one place. On a cluster the setting is required: a machine-local folder
    would not survive the loss of an executor.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Connect) session has no local context: the server's
        # setting is the only source.
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return root
    root = sc.getCheckpointDir()
    if root is None:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="pricepanel-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (reads at most that many)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking the row count; otherwise leave the
    join to the planner, which shuffles both sides."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
