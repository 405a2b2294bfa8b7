"""Catalogue jobs over a folder of gym tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.functions import payload as P
from classbook.operators import catalog
from classbook.session import prepare_session
from classbook.sources.requests import requests_for
from classbook.sources.tables import read_table, table_path


def account_events_job(spark: SparkSession, tables_dir: str, account_id=1) -> DataFrame:
    """Every class type of one tenant."""
    prepare_session(spark)
    return catalog.account_events(read_table(spark, tables_dir, "class_types"), account_id)


def active_events_job(spark: SparkSession, tables_dir: str, account_id=None) -> DataFrame:
    """Active class types in the class picker's columns."""
    prepare_session(spark)
    return catalog.active_events(read_table(spark, tables_dir, "class_types"), account_id)


def lookup_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class types named by the (account, class type) keys of deactivation requests."""
    prepare_session(spark)
    r = requests_for(read_table(spark, tables_dir, "api_requests"), "/event/deactivate-event")
    keys = r.where(F.col("is_object")).select(P.as_id(F.col("v"), "accountId").alias("accountId"),
                                              P.as_id(F.col("v"), "eventId").alias("eventId"))
    return catalog.lookup_by_key(read_table(spark, tables_dir, "class_types"), keys)


def locations_by_status_job(spark: SparkSession, tables_dir: str, active=True, account_id=None) -> DataFrame:
    """Studios by active flag, for one tenant or all."""
    prepare_session(spark)
    return catalog.locations_by_status(read_table(spark, tables_dir, "locations"), active, account_id)


def members_by_last_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member with a position by last name."""
    prepare_session(spark)
    return catalog.members_by_last_name(read_table(spark, tables_dir, "members"))


def attendance_by_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check-in with a position by studio."""
    prepare_session(spark)
    return catalog.attendance_by_location(read_table(spark, tables_dir, "check_ins"))


def first_attendance_job(spark: SparkSession, tables_dir: str, member_id=None) -> DataFrame:
    """Each member's first recorded check-in."""
    prepare_session(spark)
    return catalog.first_attendance(read_table(spark, tables_dir, "check_ins"), member_id)


def _stored(spark: SparkSession, tables_dir: str, name: str):
    prepare_session(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def lookup_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pick lists of the schedule form."""
    return catalog.lookup_values(_stored(spark, tables_dir, "lookups"))


def assignable_roles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roles a tenant may hand out, in display order."""
    return catalog.assignable_roles(_stored(spark, tables_dir, "roles"))


def upload_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored name and URL of every uploaded file."""
    return catalog.upload_names(_stored(spark, tables_dir, "uploads"))
