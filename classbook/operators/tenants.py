"""Splitting the shared tables by tenant, to hand a tenant its own data or to move it elsewhere."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TENANT = "tenant"
#: Tables that name their tenant themselves.
OWN = ("accounts", "locations", "users", "class_types", "schedule_entries")
#: Tables whose rows belong to the tenant of another row: the column that names it, and its table.
THROUGH = {
    "user_roles": ("userId", "users"),
    "profiles": ("userId", "users"),
    "schedule_locations": ("scheduleMainId", "schedule_entries"),
    "schedule_staff": ("scheduleLocationId", "schedule_locations"),
    "members": ("homeLocationId", "locations"),
    "check_ins": ("locationId", "locations"),
}
#: The id that other tables name a row by.
KEYS = {"users": "userId", "schedule_entries": "scheduleMainId", "schedule_locations": "scheduleLocationId", "locations": "locationId"}
TABLES = (*OWN, *THROUGH)
#: Tables written at the same time, so that tasks of one run while the files of another are moved into place.
TOGETHER = 4
#: An export has few bytes but many files. Spark merges tasks by bytes, which would leave the files of all tenants to one
#: task, and it would start a task for each folder to list.
MANY_FILES = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


def with_tenant(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """The rows of a table with their ``tenant``; NULL where an id on the way is missing or names no row.

    Every row comes back once: an id that several rows of the other table have leads to the lowest of their tenants.
    """
    if name in OWN:
        return tables[name].withColumn(TENANT, F.col("accountId"))
    column, other = THROUGH[name]
    owners = with_tenant(tables, other).groupBy(F.col(KEYS[other]).alias("_owner")).agg(F.min(TENANT).alias(TENANT))
    return tables[name].join(owners.where(f"{TENANT} IS NOT NULL"), F.col(column) == F.col("_owner"), "left").drop("_owner")


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for a while; those from before come back."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def export_tenants(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write every table to ``folder/<table>/tenant=<accountId>/`` and return how many rows each tenant has there.

    Rows that belong to nobody go to the folder that Spark names for a missing value. The files hold all columns of their
    table. Tenants are spread over the tasks, and a large tenant's rows are written by several. Returns accountId,
    table_name and row_count, counted in the written files.
    """
    def export(name: str) -> DataFrame:
        rows, place = with_tenant(tables, name), os.path.join(folder, name)
        rows.hint("rebalance", TENANT).write.partitionBy(TENANT).parquet(place)
        written = rows.sparkSession.read.schema(rows.schema).parquet(place)
        return written.groupBy(F.col(TENANT).alias("accountId")).agg(F.count(F.lit(1)).alias("row_count")).select(
            "accountId", F.lit(name).alias("table_name"), "row_count")

    with _settings(tables[TABLES[0]].sparkSession, MANY_FILES), ThreadPoolExecutor(TOGETHER) as pool:
        return reduce(DataFrame.unionByName, pool.map(export, TABLES))
