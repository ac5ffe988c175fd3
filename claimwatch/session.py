"""Session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar days, adaptive execution (runtime re-planning,
# skew-join splitting, checked broadcast conversion) and last-wins duplicate JSON keys.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "claimwatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings in ``REQUIRED_CONF``.

    On a cluster pass ``master=None`` and let spark-submit decide; size
    ``shuffle_partitions`` so a shuffle partition stays around 128-256 MB of input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and models below it. Only a local-mode session
    without the setting gets a fresh private folder, so tests can run unconfigured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running claimwatch jobs")
        root = tempfile.mkdtemp(prefix="claimwatch-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_tag(tables_root: str) -> str:
    """Short stable tag for a folder of input tables."""
    place = tables_root.rstrip("/") if "://" in tables_root else os.path.abspath(tables_root)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def shared_dir(spark: SparkSession, tables_root: str, *parts: str) -> str:
    """A folder shared by every run over the same input tables (model store, operational store)."""
    return "/".join([checkpoint_root(spark), "claimwatch", dataset_tag(tables_root), *parts])


def run_dir(spark: SparkSession, tables_root: str, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return shared_dir(spark, tables_root, "runs", job, uuid.uuid4().hex[:12])
