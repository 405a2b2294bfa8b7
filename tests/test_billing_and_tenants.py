"""Invoices, full and empty classes, and data split by tenant, on small made-up tables."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from classbook.operators.billing import bill_members, month_bounds
from classbook.operators.class_fill import class_fill_report
from classbook.operators.tenants import TABLES, export_tenants
from classbook.sources.tables import read_tables

CHECK_INS = "memberId BIGINT, locationId BIGINT, eventId BIGINT, attendanceDate TIMESTAMP"


def test_invoices_of_a_month(spark):
    june = dt.date(2025, 6, 30)
    members = spark.createDataFrame(
        [(1, 1, june, True), (2, 1, june, None), (3, 99, june, True), (4, None, june, True), (5, 2, june, True),
         (6, 1, dt.date(2025, 7, 1), True), (7, 1, None, True), (8, 1, june, False)],
        "memberId BIGINT, memberPlanId BIGINT, renewalDate DATE, isActive BOOLEAN")
    lookups = spark.sql("SELECT * FROM VALUES (1L, 'plan', 30.00BD), (1L, 'skill', 5.00BD), (2L, 'plan', null) t(lookupId, kind, cost)")
    classes = spark.sql("SELECT * FROM VALUES (5L, true, 2.50BD), (6L, false, 9.00BD), (7L, true, null), (8L, null, 1.00BD)"
                        " t(eventId, isCostToAttend, costToAttend)")
    noon = dt.datetime(2025, 6, 1, 12)
    visits = [(1, 7, 5, noon), (1, 7, 5, noon + dt.timedelta(seconds=3)), (1, 8, 5, noon), (8, 7, 5, dt.datetime(2025, 6, 30, 23, 59)),
              (8, 7, 5, dt.datetime(2025, 7, 1)), (2, 7, 6, noon), (2, 7, 7, noon), (2, 7, 8, noon), (2, 7, None, noon), (99, 7, 5, noon),
              (2, None, 5, noon)]
    bills = bill_members(members, lookups, spark.createDataFrame(visits, CHECK_INS), classes, "2025-06")
    assert sorted((r.memberId, *map(str, r[1:])) for r in bills.invoices.collect()) == [
        (1, "30.00", "5.00", "35.00"), (8, "0.00", "2.50", "2.50")]
    assert sorted(r.memberId for r in bills.unpriced.collect()) == [3, 4, 5]
    assert month_bounds("2024-12") == (dt.date(2024, 12, 1), dt.date(2025, 1, 1))


def test_full_and_empty_classes(spark):
    entries = spark.createDataFrame(
        [(1, 5, 3, 0, 60, None, True), (2, 5, 3, 60, 90, None, True), (3, 6, 0, 0, 60, dt.date(2025, 6, 4), False), (4, 6, 3, None, 9, None, True)],
        "scheduleMainId BIGINT, eventId BIGINT, day INT, startTime INT, endTime INT, selectedDate DATE, isRepeat BOOLEAN")
    classes = spark.createDataFrame([(5, True, True, 2), (6, True, None, 8)],
                                    "eventId BIGINT, isActive BOOLEAN, isReservation BOOLEAN, reservationCount INT")
    slots = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (3, None), (4, 7)], "scheduleMainId BIGINT, locationId BIGINT")
    day = dt.datetime(2025, 6, 4, 23)
    visits = [(1, 7, 5, day), (1, 7, 5, day), (2, 7, 5, day), (3, 7, 5, day + dt.timedelta(days=1)), (1, 8, 5, day), (4, 7, None, day)]
    report = class_fill_report(entries, classes, slots, spark.createDataFrame(visits, CHECK_INS), "2025-06-01", "2025-06-14")
    # Wednesdays are 4 and 11 June; both weekly classes share the visits of a day.
    assert sorted(map(tuple, report.collect())) == [(7, 5, 4, 2, 2, 8, 0.25), (7, 6, 1, 0, 1, None, None)]


def test_nothing_is_lost_between_tenants(spark, data_root, tmp_path):
    tables = read_tables(spark, f"{data_root}/odd", TABLES)
    export_tenants(tables, str(tmp_path / "out")).collect()
    for name in TABLES:
        written = spark.read.schema(tables[name].schema).parquet(str(tmp_path / "out" / name)).drop("tenant")
        assert Counter(map(str, written.collect())) == Counter(map(str, tables[name].collect())), name
    own = spark.read.schema(tables["users"].schema).parquet(str(tmp_path / "out" / "users" / "tenant=1"))
    assert {r.accountId for r in own.collect()} == {1}


def test_small_tables_of_many_tenants_are_written_by_several_tasks(spark, data_root, tmp_path):
    tables = read_tables(spark, f"{data_root}/odd", TABLES)
    tables["accounts"] = spark.range(40).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "accountId" else F.col("id").alias("accountId") for f in tables["accounts"].schema])
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    counts = export_tenants(tables, str(tmp_path / "out")).where("table_name = 'accounts'").collect()
    assert sorted((r.accountId, r.row_count) for r in counts) == [(i, 1) for i in range(40)]
    assert len({p.name[:10] for p in (tmp_path / "out" / "accounts").glob("tenant=*/part-*")}) > 4
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == merged
