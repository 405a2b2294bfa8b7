"""Schedule jobs over a folder of gym tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.functions.calendar import week_of_year
from classbook.functions.clock import format_clock
from classbook.operators import schedule as sched
from classbook.operators import teaching
from classbook.operators.class_fill import class_fill_report
from classbook.plans.weekly import publish_weekly_schedule
from classbook.session import output_dir, prepare_session
from classbook.sources.tables import read_table


def _t(spark, d, name):
    prepare_session(spark)
    return read_table(spark, d, name)


def main_schedule_job(spark: SparkSession, tables_dir: str, as_of=sched.DEFAULT_AS_OF, account_id=None) -> DataFrame:
    """This week's schedule of active class types, with where each entry takes place."""
    prepare_session(spark)
    return sched.main_schedule(_t(spark, tables_dir, "class_types"), _t(spark, tables_dir, "schedule_entries"),
                               _t(spark, tables_dir, "schedule_locations"), as_of, account_id)


def publish_weekly_schedule_job(spark: SparkSession, tables_dir: str, as_of=sched.DEFAULT_AS_OF) -> DataFrame:
    """Publish this week's schedule as JSON per tenant and return the published rows."""
    prepare_session(spark)
    return publish_weekly_schedule(
        _t(spark, tables_dir, "class_types"), _t(spark, tables_dir, "schedule_entries"),
        _t(spark, tables_dir, "schedule_locations"), output_dir(spark, "weekly_schedule"), as_of)


def current_week_entries_job(spark: SparkSession, tables_dir: str, as_of=sched.DEFAULT_AS_OF) -> DataFrame:
    """Schedule entries that happen in the week of ``as_of``."""
    prepare_session(spark)
    e = _t(spark, tables_dir, "schedule_entries")
    return sched.current_week_entries(e, as_of).select(
        "scheduleMainId", "accountId", "eventId", "day", "startTime", "endTime", "selectedDate",
        "isRepeat", "isActive")


def location_assignment_schedule_job(spark: SparkSession, tables_dir: str, as_of=sched.DEFAULT_AS_OF,
                                     location_id=None) -> DataFrame:
    """This week's classes per studio slot with their instructors."""
    prepare_session(spark)
    return sched.location_assignment_schedule(
        _t(spark, tables_dir, "class_types"), _t(spark, tables_dir, "schedule_entries"),
        _t(spark, tables_dir, "schedule_locations"), _t(spark, tables_dir, "schedule_staff"),
        as_of, location_id)


def location_class_schedule_job(spark: SparkSession, tables_dir: str, as_of=sched.DEFAULT_AS_OF,
                                location_id=1, account_id=1) -> DataFrame:
    """The member timetable of one studio with weekday names and 12-hour times."""
    prepare_session(spark)
    return sched.location_class_schedule(
        _t(spark, tables_dir, "accounts"), _t(spark, tables_dir, "class_types"),
        _t(spark, tables_dir, "schedule_entries"), _t(spark, tables_dir, "schedule_locations"),
        _t(spark, tables_dir, "schedule_staff"), as_of, location_id, account_id)


def next_class_job(spark: SparkSession, tables_dir: str, as_of="2025-06-18 12:00:00") -> DataFrame:
    """The next class of every studio at or after ``as_of``."""
    prepare_session(spark)
    return sched.next_class(_t(spark, tables_dir, "class_types"), _t(spark, tables_dir, "schedule_entries"),
                            _t(spark, tables_dir, "schedule_locations"), as_of)


def _taught(spark: SparkSession, tables_dir: str, first_day, last_day) -> DataFrame:
    names = ("schedule_entries", "class_types", "schedule_locations", "schedule_staff", "profiles")
    return teaching.taught_classes(*[_t(spark, tables_dir, n) for n in names], first_day, last_day)


def instructor_hours_job(spark: SparkSession, tables_dir: str, first_day="2025-06-01", last_day="2025-06-30") -> DataFrame:
    """Classes and hours that each instructor taught at each studio in a period, for the payroll."""
    return teaching.instructor_hours(_taught(spark, tables_dir, first_day, last_day))


def instructor_clashes_job(spark: SparkSession, tables_dir: str, first_day="2025-06-15", last_day="2025-06-21") -> DataFrame:
    """Classes of a period that overlap another class of the same instructor."""
    return teaching.instructor_clashes(_taught(spark, tables_dir, first_day, last_day))


def class_fill_report_job(spark: SparkSession, tables_dir: str, first_day="2025-06-01", last_day="2025-06-30") -> DataFrame:
    """How full the classes of each type were at each studio in a period."""
    names = ("schedule_entries", "class_types", "schedule_locations", "check_ins")
    return class_fill_report(*[_t(spark, tables_dir, n) for n in names], first_day, last_day)


def week_of_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Sunday-based week number of every entry's date."""
    e = _t(spark, tables_dir, "schedule_entries")
    return e.select("scheduleMainId", "selectedDate", week_of_year(F.col("selectedDate")).alias("week"))


def format_clock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry times as 12-hour display text and as stored HH:MM:00 text."""
    e = _t(spark, tables_dir, "schedule_entries")
    return e.select(
        "scheduleMainId",
        format_clock(F.col("startTime")).alias("start_display"),
        format_clock(F.col("endTime")).alias("end_display"),
        format_clock(F.col("startTime"), "stored").alias("start_stored"),
        format_clock(F.col("endTime"), "stored").alias("end_stored"))
