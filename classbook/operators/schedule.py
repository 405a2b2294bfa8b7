"""Weekly timetable queries.

A schedule entry recurs weekly on ``day`` when ``isRepeat`` is true and
happens once on ``selectedDate`` otherwise; occurrences are never stored, so
"this week" is a predicate (``in_week``). Only the class type's ``isActive``
hides an entry; the entry's and its location rows' own flags do not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.functions.calendar import as_timestamp, in_week
from classbook.functions.clock import DAY_SECONDS, format_clock
from classbook.operators.lookups import created_by
from classbook.schemas import ALL_LOCATIONS, DAY_NAMES

CLASS_COLUMNS = ["eventId", "eventName", "eventDescription", "isReservation", "reservationCount",
                 "isCostToAttend", "costToAttend"]
ENTRY_COLUMNS = ["day", "startTime", "endTime", "selectedDate", "isRepeat", "isActive", "accountId",
                 "scheduleMainId"]
DEFAULT_AS_OF = dt.date(2025, 6, 18)


def current_week_entries(entries: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Entries that fall in the week of ``as_of``: all repeating ones and this week's one-offs."""
    return entries.where(in_week(as_of))


def _active_classes(class_types: DataFrame) -> DataFrame:
    return class_types.where(F.col("isActive") == F.lit(True)).select(*CLASS_COLUMNS)


def scheduled_classes(class_types: DataFrame, entries: DataFrame, as_of) -> DataFrame:
    """This week's entries joined to their active class type (matched on eventId alone)."""
    week = current_week_entries(entries, as_of).select(
        "eventId", *[c for c in ENTRY_COLUMNS if c != "eventId"])
    return week.join(_active_classes(class_types), "eventId", "inner")


def main_schedule(class_types: DataFrame, entries: DataFrame, slots: DataFrame,
                  as_of=DEFAULT_AS_OF, account_id=None) -> DataFrame:
    """This week's entries of active class types for all tenants (or one), with where each takes place.

    ``locationValues`` is NULL for an entry without a studio, the studio id for
    one and -99 for two or more; location rows without a studio don't count and
    a studio listed twice counts twice. Location rows are summarised per
    entry before the join (a partial aggregate on the map side), so the join
    is one row per entry on each side.
    """
    if account_id is not None:
        entries = entries.where(F.col("accountId") == F.lit(account_id))
    where = slots.groupBy("scheduleMainId").agg(
        F.count("locationId").alias("_studios"), F.max("locationId").alias("_loc"))
    joined = scheduled_classes(class_types, entries, as_of).join(where, "scheduleMainId", "left")
    location_values = F.when(F.col("_studios") > 1, F.lit(ALL_LOCATIONS).cast("bigint")).otherwise(F.col("_loc"))
    return joined.select(*CLASS_COLUMNS, *ENTRY_COLUMNS, location_values.alias("locationValues"))


def location_assignment_schedule(class_types: DataFrame, entries: DataFrame, slots: DataFrame,
                                 staff: DataFrame, as_of=DEFAULT_AS_OF, location_id=None) -> DataFrame:
    """This week's classes per studio slot with their primary and alternate instructors.

    One row per qualifying entry, location row and distinct (profileId,
    altProfileId) of that slot; a slot without staff gives one row with both NULL.
    """
    s = slots.select("scheduleLocationId", "scheduleMainId", F.col("locationId").alias("locationValues"))
    if location_id is not None:
        s = s.where(F.col("locationValues") == F.lit(location_id))
    assigned = staff.select("scheduleLocationId", "profileId", "altProfileId").distinct()
    classes = scheduled_classes(class_types, entries, as_of)
    rows = classes.join(s, "scheduleMainId").join(assigned, "scheduleLocationId", "left")
    return rows.select(*CLASS_COLUMNS, *ENTRY_COLUMNS, "scheduleLocationId", "locationValues",
                       "profileId", "altProfileId")


def location_class_schedule(accounts: DataFrame, class_types: DataFrame, entries: DataFrame,
                            slots: DataFrame, staff: DataFrame, as_of=DEFAULT_AS_OF,
                            location_id=1, account_id=1) -> DataFrame:
    """Member-facing timetable of one studio: class, weekday name and 12-hour times, by weekday.

    Distinct (entry, slot, primary, alternate) combinations are taken before the
    projection, so a slot with two different assignments shows twice.
    """
    tenant = accounts.where(F.col("accountId") == F.lit(account_id)).select("accountId").distinct()
    e = entries.where((F.col("accountId") == F.lit(account_id)) & F.col("day").between(0, 6))
    classes = scheduled_classes(class_types, e, as_of).join(tenant, "accountId", "left_semi")
    s = slots.where(F.col("locationId") == F.lit(location_id)).select("scheduleLocationId", "scheduleMainId")
    assigned = staff.select("scheduleLocationId", "profileId", "altProfileId")
    combos = (classes.join(s, "scheduleMainId").join(assigned, "scheduleLocationId", "left")
              .select("scheduleMainId", "scheduleLocationId", "profileId", "altProfileId",
                      "eventId", "eventName", "eventDescription", "day", "startTime", "endTime")
              .distinct())
    day_name = F.try_element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.col("day") + 1)
    return combos.orderBy("day").select(
        "eventId", "eventName", "eventDescription", day_name.alias("dayValue"),
        format_clock(F.col("startTime")).alias("startTime"),
        format_clock(F.col("endTime")).alias("endTime"))


def next_class(class_types: DataFrame, entries: DataFrame, slots: DataFrame,
               as_of=dt.datetime(2025, 6, 18, 12, 0, 0)) -> DataFrame:
    """For every studio, the next class that starts at or after ``as_of``.

    A one-off starts at its date plus start time; a repeating entry on the next
    date on or after ``as_of``'s date with its weekday, a week later if that
    start is already past. The earliest start per studio wins, ties to the
    lowest scheduleMainId; a partial ``min`` of a struct keeps it one shuffle.
    """
    ts = as_timestamp(as_of)
    day0 = F.lit(ts.date())
    as_of_col = F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    as_of_dow = (ts.date().weekday() + 1) % 7
    # One-offs of earlier days are dropped where the table is read; a start time of a day or more is odd but possible.
    to_come = ((F.col("isRepeat") == F.lit(True)) | (F.col("selectedDate") >= day0) | (F.col("startTime") >= DAY_SECONDS))
    e = entries.where(to_come).join(_active_classes(class_types).select("eventId", "eventName"), "eventId")
    ahead = F.pmod(F.col("day").cast("bigint") - F.lit(as_of_dow), F.lit(7)).cast("int")
    repeat_start = F.timestamp_seconds(
        F.unix_seconds(F.date_add(day0, ahead).cast("timestamp")) + F.col("startTime"))
    repeat_start = F.when(repeat_start < as_of_col, repeat_start + F.expr("INTERVAL 7 DAYS")).otherwise(repeat_start)
    once_start = F.timestamp_seconds(F.unix_seconds(F.col("selectedDate").cast("timestamp")) + F.col("startTime"))
    starts = (F.when(F.col("isRepeat") == F.lit(False), once_start)
              .when((F.col("isRepeat") == F.lit(True)) & F.col("day").between(0, 6), repeat_start))
    cand = (e.withColumn("startsAt", starts)
            .where(F.col("startsAt") >= as_of_col)
            .join(slots.where(F.col("locationId").isNotNull()).select("scheduleMainId", "locationId"),
                  "scheduleMainId"))
    best = cand.groupBy("locationId").agg(
        F.min(F.struct("startsAt", "scheduleMainId", "eventId", "eventName")).alias("b"))
    return best.select("locationId", "b.scheduleMainId", "b.eventId", "b.eventName", "b.startsAt")


def expand_schedule_locations(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Location rows for new-class requests; -99 means every studio the request's tenant has when it arrives.

    ``requests`` has request_id, accountId and locationValues. Studios are joined
    by tenant, inactive ones included; any other value is one row, existing or not.
    """
    every = requests.where(F.col("locationValues") == F.lit(ALL_LOCATIONS))
    one = requests.where(~F.coalesce(F.col("locationValues") == F.lit(ALL_LOCATIONS), F.lit(False)))
    studios = locations.select("accountId", "locationId", created_by(locations).alias("_since"))
    fan = (every.join(studios, "accountId").where(F.col("_since") < F.col("request_id"))
           .select("request_id", "locationId"))
    single = one.select("request_id", F.col("locationValues").cast("bigint").alias("locationId"))
    return fan.unionByName(single).withColumn("isActive", F.lit(True))
