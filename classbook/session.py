"""Session settings the library relies on.

All calendar logic is written for UTC: stored timestamps are UTC instants and
the week, date and clock helpers read them in UTC. ``use_utc`` pins the session
zone; ``work_dir`` finds the shared folder for checkpoints and written outputs.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "classbook",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Read and write timestamps in UTC, as the stored data is."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def prepare_session(spark: SparkSession) -> None:
    """Settings every job relies on: UTC, and JSON objects with a repeated key read as the last value.

    A body such as {"a": 1, "a": 2} is valid JSON; clients read it as a = 2,
    so bodies are parsed the same way instead of being rejected.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system. Only a local-mode
    session without the setting gets a fresh private folder, so that tests and
    single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="classbook-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Some sessions refuse core settings at run time; the context below still records it.
            pass
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def output_dir(spark: SparkSession, job: str) -> str:
    """A stable output folder for ``job`` under the checkpoint root (reruns replace it)."""
    return os.path.join(checkpoint_root(spark), "published", job)


def source_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The output folder of ``job`` for one folder of tables, so that a rerun resumes instead of repeating.

    The folder's full name counts, with its file system, whatever folder the job was started from.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    full = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()
    tag = hashlib.sha1(full.encode()).hexdigest()[:12]
    return os.path.join(output_dir(spark, job), tag)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
