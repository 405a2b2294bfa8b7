"""What instructors teach in a period: their hours for the payroll, and classes that overlap.

The timetable stores weekly rules, not dates. ``taught_classes`` finds the dates of each entry within the period and who
teaches its slots; a slot is an entry at one studio. Alternates don't count as teachers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classbook.functions.calendar import as_date
from classbook.functions.clock import DAY_SECONDS

CLASS = ["userId", "scheduleLocationId", "class_date"]


def with_dates(entries: DataFrame, first_day, last_day) -> DataFrame:
    """Entries that take place from ``first_day`` to ``last_day``, both included, with their ``dates`` in that period.

    A repeating entry takes place on every date with its weekday, whatever its own date; a one-off on its own date,
    whatever its weekday. An entry whose repeat flag is NULL never takes place.
    """
    first, last = as_date(first_day), as_date(last_day)
    ahead = F.pmod(F.col("day").cast("bigint") - F.lit((first.weekday() + 1) % 7), F.lit(7)).cast("int")
    weekly = F.date_add(F.lit(first), ahead)
    dates = (F.when((F.col("isRepeat") == F.lit(True)) & F.col("day").between(0, 6) & (weekly <= F.lit(last)),
                    F.sequence(weekly, F.greatest(weekly, F.lit(last)), F.expr("INTERVAL 7 DAYS")))
             .when(F.col("isRepeat") == F.lit(False), F.array("selectedDate")))
    once = (F.col("isRepeat") == F.lit(False)) & F.col("selectedDate").between(F.lit(first), F.lit(last))
    return entries.where((F.col("isRepeat") == F.lit(True)) | once).withColumn("dates", dates).where("dates IS NOT NULL")


def held_entries(entries: DataFrame, class_types: DataFrame, first_day, last_day) -> DataFrame:
    """Entries of active class types in the period: scheduleMainId, eventId, startTime, ``seconds`` long, ``dates``.

    Only the class type's own flag hides an entry.
    """
    active = class_types.where(F.col("isActive") == F.lit(True)).select("eventId")
    held = with_dates(entries.where("startTime IS NOT NULL AND endTime IS NOT NULL"), first_day, last_day).join(
        active, "eventId", "left_semi")
    length = F.col("endTime").cast("bigint") - F.col("startTime")
    return held.select("scheduleMainId", "eventId", "startTime", "dates",
                       F.when(length < 0, length + DAY_SECONDS).otherwise(length).alias("seconds"))


def taught_classes(entries: DataFrame, class_types: DataFrame, slots: DataFrame, staff: DataFrame, profiles: DataFrame,
                   first_day, last_day) -> DataFrame:
    """One row per user and slot taught in the period: scheduleMainId, locationId, startTime, ``seconds`` long, ``dates``.

    A user whose profiles are named several times for a slot counts once.
    """
    held = held_entries(entries, class_types, first_day, last_day).drop("eventId")
    teachers = staff.select("scheduleLocationId", "profileId").join(profiles.select("profileId", "userId"), "profileId").select(
        "scheduleLocationId", "userId").distinct()
    return held.join(slots.select("scheduleMainId", "scheduleLocationId", "locationId"), "scheduleMainId").join(
        teachers, "scheduleLocationId")


def instructor_hours(taught: DataFrame) -> DataFrame:
    """Classes and hours of each user at each studio (NULL is a value); dates are counted, not expanded."""
    times = F.size("dates").cast("bigint")
    return taught.groupBy("userId", "locationId").agg(
        F.sum(times).alias("classes"), (F.sum(times * F.col("seconds")) / 3600).alias("hours"))


def instructor_clashes(taught: DataFrame) -> DataFrame:
    """Classes (a slot on a date) that overlap another class of the same user, with how many they overlap.

    Two classes overlap when each starts before the other ends, also across midnight; touching is none. A studio that an
    entry names twice is one class. Classes are never paired: those that overlap one from a to b are all that start
    before b without those that end by a. Both are running counts over the moments at which a user's classes start or
    end, so a user's many simultaneous classes make no more rows than the period has seconds.
    """
    day = F.unix_date("class_date").cast("bigint") * DAY_SECONDS
    classes = taught.where("locationId IS NOT NULL").select(
        "userId", "scheduleLocationId", "locationId", "scheduleMainId", "startTime", "seconds", F.explode("dates").alias("class_date")
    ).withColumn("_from", day + F.col("startTime")).withColumn("_to", F.col("_from") + F.col("seconds"))

    at_once = F.when(F.col("seconds") == 0, 1).otherwise(0)
    marks = classes.select("userId", F.explode(F.array(
        F.struct(F.col("_from").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"), at_once.alias("empty")),
        F.struct(F.col("_to").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"), F.lit(0).alias("empty")))).alias("_"))
    moments = marks.groupBy("userId", F.col("_.at").alias("at")).agg(
        *[F.sum(f"_.{c}").alias(c) for c in ("starts", "ends", "empty")])
    so_far = Window.partitionBy("userId").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = moments.select("userId", "at", (F.sum("starts").over(so_far) - F.col("starts")).alias("started_before"),
                            F.sum("ends").over(so_far).alias("ended_by"), "empty")

    by_end = counts.select("userId", F.col("at").alias("_to"), "started_before")
    by_start = counts.select("userId", F.col("at").alias("_from"), "ended_by", "empty")
    same = classes.groupBy("userId", "scheduleMainId", "locationId", "class_date").agg(F.count(F.lit(1)).alias("copies"))
    # A class without length neither overlaps itself nor others at that moment, which both counts took away.
    others = F.col("started_before") - F.col("ended_by") + F.when(F.col("seconds") == 0, F.col("empty")).otherwise(-F.col("copies"))
    found = classes.join(by_end, ["userId", "_to"]).join(by_start, ["userId", "_from"]).join(
        same, ["userId", "scheduleMainId", "locationId", "class_date"])
    return found.withColumn("clashes", others.cast("bigint")).where("clashes > 0").select(
        *CLASS, "locationId", "scheduleMainId", "clashes")
