"""Session helpers: a local session for tests and tools, the shared work folder,
and size-checked broadcasting."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast; larger ones are
# left to the planner (sort-merge join, AQE may still convert at runtime).
BROADCAST_MAX_ROWS = 200_000


def local_session(cpus: int = 8, app: str = "tidemass") -> SparkSession:
    """A local session configured like the cluster profile (AQE on, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cpus))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder named by ``spark.checkpoint.dir``.

    When a local session has none (a laptop or a test run), a fresh private
    folder is created and registered as the checkpoint folder, so that lineage
    cuts and intermediate tables have a home. A cluster session without one is
    an error: a machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tidemass-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work folder."""
    base = shared_dir(spark)
    return _join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    The count runs on the (small) dimension side only. Beyond the bound the
    frame is returned unchanged and the planner picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared work folder and read it back.

    Used for intermediates that several later branches consume: the plan of
    each branch then starts from a compact parquet scan instead of repeating
    the upstream scans and shuffles, the planner sees the true size of the
    table, and the lineage is cut so a lost executor only recomputes from here.
    """
    spark = df.sparkSession
    path = _join(fresh_folder(spark, label), label)
    df.write.parquet(path)
    return spark.read.parquet(path)
