"""The weekly schedule publication job.

Each run publishes a new version of the week:
``<out_dir>/week_start=<first day>/version=<UTC run time>-<id>/tenant=<accountId>/``.
The week's output is its newest complete version, so a rerun for the same
week replaces what readers see without adding rows and without deleting the
files of earlier runs.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.functions.calendar import week_bounds
from classbook.operators.schedule import DEFAULT_AS_OF, main_schedule
from classbook.sources.jsonio import export_json, read_json_lines

TENANT = "tenant"


def week_dir(out_dir: str, as_of) -> str:
    """The folder holding every published version of the week of ``as_of``."""
    lo, _ = week_bounds(as_of)
    return os.path.join(out_dir, f"week_start={lo.isoformat()}")


def _complete_versions(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def read_published_week(spark: SparkSession, out_dir: str, as_of, schema) -> DataFrame:
    """The newest complete published version of the week of ``as_of``."""
    folder = week_dir(out_dir, as_of)
    versions = _complete_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"nothing published under {folder}")
    back = read_json_lines(spark, os.path.join(folder, versions[-1]), schema)
    return back.drop(TENANT)


def publish_weekly_schedule(class_types: DataFrame, entries: DataFrame, slots: DataFrame,
                            out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compute this week's schedule and publish it as JSON lines, one folder per tenant.

    Every field is written, NULL ones included; entries without a tenant land
    in the default-partition folder. Returns the published rows read back.
    """
    rows = main_schedule(class_types, entries, slots, as_of)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    target = os.path.join(week_dir(out_dir, as_of), f"version={stamp}-{uuid.uuid4().hex[:8]}")
    # A small tenant gets one file; Spark splits a large one over several tasks.
    by_tenant = rows.withColumn(TENANT, F.col("accountId")).hint("rebalance", TENANT)
    export_json(by_tenant, target, partition_by=[TENANT])
    return read_published_week(rows.sparkSession, out_dir, as_of, rows.schema).select(*rows.columns)
