"""Session settings and the shared work folder jobs write their tables, models and streams to."""

from __future__ import annotations

import hashlib
import logging
import os
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger("moodgrid")

WORK_DIR_CONF = "moodgrid.work.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "moodgrid", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew splitting, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Keep small shuffles spread over the cores instead of merging them to 1 MB.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def work_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for outputs and checkpoints.

    Taken from ``moodgrid.work.dir`` or else ``spark.checkpoint.dir``. Only a
    local-mode session without either gets a fresh temporary folder, which is
    then also set as its checkpoint directory.
    """
    root = _conf(spark, WORK_DIR_CONF) or _conf(spark, CHECKPOINT_CONF)
    if root is None:
        root = spark.sparkContext.getCheckpointDir()
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} (or {WORK_DIR_CONF}) to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="moodgrid-")
        spark.sparkContext.setCheckpointDir(root)
        log.warning("no %s set; using local folder %s", CHECKPOINT_CONF, root)
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def run_tag(spark: SparkSession) -> str:
    """Name of this run: the Spark application id, safe for paths."""
    return "".join(c if c.isalnum() or c in "-_" else "_" for c in spark.sparkContext.applicationId)


def work_path(spark: SparkSession, kind: str, name: str, data_dir: str, per_run: bool = True) -> str:
    """Where a job keeps what it derives from one input.

    Batch outputs go to ``<work root>/<kind>/<name>/<input tag>/<run>``, so
    replacing an output only ever removes files this run wrote; earlier runs'
    outputs stay until a retention policy outside the library removes them.
    Streams and incrementally merged tables use the stable folder without the
    run, because a restart must find its checkpoint; they only append.
    """
    base = os.path.join(work_root(spark), kind, name, dataset_tag(data_dir))
    return os.path.join(base, run_tag(spark)) if per_run else base
