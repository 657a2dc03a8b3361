"""Session helpers: building a session and locating shared work folders.

Lineage is cut with ``DataFrame.checkpoint`` into the folder the cluster names
in ``spark.checkpoint.dir``. Models, sinks and stream checkpoints live under
the same shared root, so every executor and every restart can see them.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import math
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with AQE on, UTC time and the UI off; extra settings pass through."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def scale_settings(input_bytes: int, partition_bytes: int = 1 << 30, max_partitions: int = 200_000) -> dict[str, str]:
    """Session settings sized for the data a run reads.

    Shuffles start with one partition per ``partition_bytes`` of input (the
    shuffled data is far smaller after pruning and map-side aggregation), up
    to ``max_partitions`` tasks per stage; adaptive execution then coalesces
    small partitions and splits skewed join partitions at run time. Scans
    split at 128 MiB. Streaming state lives in RocksDB so that large state
    spills to local disk instead of the executor heap.
    """
    parts = min(max_partitions, max(8, math.ceil(input_bytes / partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    A cluster must name it. Only a local-mode session without the setting gets
    a fresh private folder, so that tests and laptops work unchanged.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOT:
            _LOCAL_ROOT[app] = tempfile.mkdtemp(prefix="churnlens-")
        root = _LOCAL_ROOT[app]
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:  # some sessions refuse core settings at run time; the cache above suffices
            pass
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared root and return it."""
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def run_id() -> str:
    """A new folder name that sorts by creation time."""
    return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def folder_key(base: str) -> str:
    """A short name for what is kept about the tables of a folder."""
    return hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared root; ``fresh`` adds a new, time-ordered leaf for one run."""
    root = checkpoint_root(spark)
    path = "/".join([root, "work", *parts])
    if fresh:
        path = f"{path}/{run_id()}"
    return path
