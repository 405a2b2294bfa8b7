import datetime as dt

from pyspark.sql import functions as F
from classbook.operators import schedule as sched
from classbook.plans import schedule_jobs

ENTRY = ("scheduleMainId BIGINT, accountId BIGINT, eventId BIGINT, day INT, startTime INT, endTime INT, "
         "selectedDate DATE, isRepeat BOOLEAN, isActive BOOLEAN")
CLASS = ("eventId BIGINT, accountId BIGINT, eventName STRING, eventDescription STRING, isReservation BOOLEAN, "
         "reservationCount INT, isCostToAttend BOOLEAN, costToAttend DECIMAL(10,2), isActive BOOLEAN")
SLOT = "scheduleLocationId BIGINT, scheduleMainId BIGINT, locationId BIGINT, isActive BOOLEAN"


def test_main_schedule_location_summary(spark):
    entries = spark.createDataFrame([
        (1, 1, 10, 3, 0, 3600, dt.date(2025, 6, 18), False, True),   # no location rows
        (2, 1, 10, 3, 0, 3600, dt.date(2025, 6, 18), False, False),  # inactive entry is kept
        (3, 1, 10, 3, 0, 3600, dt.date(2020, 1, 1), True, True),     # two rows
        (4, 1, 11, 3, 0, 3600, dt.date(2025, 6, 18), False, True),   # inactive class type
        (5, 1, 10, 3, 0, 3600, dt.date(2025, 6, 18), None, True),    # NULL repeat flag
        (6, 1, 10, 3, 0, 3600, dt.date(2025, 6, 18), False, True),   # same studio twice
    ], ENTRY)
    classes = spark.createDataFrame([(10, 1, "a", "b", True, 5, False, None, True),
                                     (11, 1, "c", "d", False, 0, False, None, False)], CLASS)
    slots = spark.createDataFrame([(1, 2, 7, True), (2, 3, 7, True), (3, 3, 8, False), (4, 6, 9, True),
                                   (5, 6, 9, True)], SLOT)
    got = {r.scheduleMainId: r.locationValues
           for r in sched.main_schedule(classes, entries, slots, dt.date(2025, 6, 18)).collect()}
    assert got == {1: None, 2: 7, 3: -99, 6: -99}


def test_week_filter_reaches_scan(spark, sf001):
    df = schedule_jobs.current_week_entries_job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "selectedDate" in plan.split("PushedFilters")[1]


def test_main_schedule_for_one_tenant(spark, sf001):
    everyone = schedule_jobs.main_schedule_job(spark, sf001)
    one = schedule_jobs.main_schedule_job(spark, sf001, account_id=2)
    assert one.count() == everyone.where(F.col("accountId") == 2).count() > 0
