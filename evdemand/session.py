"""Session settings and shared storage locations.

All timestamps in this library are zone-less UTC wall-clock values, so every
entry point pins the session time zone to UTC before building a plan.
Intermediate tables and model files go below the folder the cluster names in
``spark.checkpoint.dir``; a machine-local folder is only chosen when that
setting is absent, which happens in local tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (watermarks and slot maths assume it)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    # Only reached in local runs and tests. One fixed folder per machine lets separate local processes reuse
    # stored models and tables, which are keyed by their inputs.
    local = _LOCAL_FALLBACK.get("dir")
    if local is None:
        local = os.path.join(tempfile.gettempdir(), "evdemand-checkpoints")
        os.makedirs(local, exist_ok=True)
        _LOCAL_FALLBACK["dir"] = local
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    root = checkpoint_root(spark)
    return join_path(root, "evdemand", job, uuid.uuid4().hex)


def stable_dir(spark: SparkSession, *parts: str) -> str:
    """A folder whose name depends only on ``parts``, so that later sessions find it.

    It lies in the configured folder itself: Spark gives each session a new
    folder below that one for its own checkpoints.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return join_path(root, "evdemand", *parts)


def join_path(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *[p.strip("/") for p in parts]])


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path`` if it is a local URI."""
    if path.startswith("file:"):
        stripped = path[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    if "://" in path:
        return None
    return os.path.abspath(path)
