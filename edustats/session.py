"""Spark session defaults and the shared working folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster), unless the caller passes an explicit output path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every census job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions (one
# school can hold a tenth of all rows) and coalesces small shuffle outputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "edustats",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` is only needed outside ``spark-submit`` (for example
    ``local[8]`` on a laptop); on a cluster leave it unset. The web UI is
    off unless ``extra`` turns it on.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None if unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a SparkContext handle
        return None
    if found:
        # SparkContext appends a per-application folder; use its parent.
        return found.rstrip("/").rsplit("/", 1)[0]
    return None


def _master(spark: SparkSession) -> str:
    try:
        return spark.sparkContext.master
    except Exception:  # sessions without a SparkContext handle
        return spark.conf.get("spark.master", "") or ""


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared working folder; set to a fresh local folder only when unset
    and Spark runs in local mode (on a cluster it must name shared storage)."""
    base = checkpoint_dir(spark)
    if base:
        return base
    if not _master(spark).startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is unset; set it to a folder on shared storage "
            "or pass an explicit output path")
    base = tempfile.mkdtemp(prefix="edustats-")
    spark.conf.set("spark.checkpoint.dir", base)
    try:
        spark.sparkContext.setCheckpointDir(base)
    except Exception:  # sessions without a SparkContext handle
        pass
    return base


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared working folder for ``name``."""
    return f"{ensure_checkpoint_dir(spark)}/edustats/{name}-{uuid.uuid4().hex[:12]}"
