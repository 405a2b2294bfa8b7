"""Member reports over a folder of gym tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classbook.operators import billing, members
from classbook.session import prepare_session, work_dir
from classbook.sources.tables import read_table, table_path


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    prepare_session(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def merge_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind every membership."""
    return members.merge_members(*_read(spark, tables_dir, "members"))


def studio_month_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, members and fees of every studio and month."""
    return members.studio_month_report(*_read(spark, tables_dir, "check_ins", "locations", "class_types"))


def member_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many members of each sign-up month still came later."""
    return members.member_retention(*_read(spark, tables_dir, "members", "check_ins"))


def member_invoices_job(spark: SparkSession, tables_dir: str, month: str = "2025-06") -> DataFrame:
    """What every member owes for a month; renewals without a known price are written apart, for the office to settle."""
    enrolled, check_ins, class_types = _read(spark, tables_dir, "members", "check_ins", "class_types")
    lookups = spark.read.parquet(table_path(tables_dir, "lookups"))
    bills = billing.bill_members(enrolled, lookups, check_ins, class_types, month)
    bills.unpriced.write.parquet(f"{work_dir(spark, 'member_invoices')}/unpriced_renewals")
    return bills.invoices
