"""Session helpers: where jobs keep durable output, and a local session builder."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for durable job output.

    Uses ``spark.checkpoint.dir`` (the folder a cluster shares between
    executors). When it is unset, falls back to the session's warehouse folder,
    which is also shared storage on a cluster, and registers it as the
    checkpoint folder so that ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_skyfold_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the work root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/skyfold/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "skyfold", cores: int | None = None) -> SparkSession:
    """A local session sized for a laptop or CI box (UI off, UTC, AQE on)."""
    n = cores or int(os.environ.get("SKYFOLD_CORES", "8"))
    return (
        SparkSession.builder.master(f"local[{n}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(n))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
