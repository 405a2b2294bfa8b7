"""Which classes are full and which stand empty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.functions.calendar import as_date
from classbook.operators.teaching import held_entries
from classbook.operators.visits import visits_of

SESSION = ["locationId", "eventId", "day"]


def class_fill_report(entries: DataFrame, class_types: DataFrame, slots: DataFrame, check_ins: DataFrame,
                      first_day, last_day) -> DataFrame:
    """Sessions, visits and places of each class type at each studio from ``first_day`` to ``last_day``, both included.

    A session is an entry at a studio on a date, with or without an instructor. Sessions of a class type at one studio on
    one date share that date's visits, so both sides are added up by date before they meet. Visits on dates without a
    session don't count. ``places`` is NULL for class types without reservations, and ``fill`` may exceed 1.
    """
    held = held_entries(entries, class_types, first_day, last_day).select("scheduleMainId", "eventId", "dates")
    sessions = held.join(slots.where("locationId IS NOT NULL").select("scheduleMainId", "locationId"), "scheduleMainId").select(
        "locationId", "eventId", F.explode("dates").alias("day")).groupBy(*SESSION).agg(F.count(F.lit(1)).alias("sessions"))
    visits = visits_of(check_ins.where("eventId IS NOT NULL"), as_date(first_day), as_date(last_day) + dt.timedelta(days=1)).groupBy(
        *SESSION).agg(F.count(F.lit(1)).alias("visits"))
    report = sessions.join(visits, SESSION, "left").groupBy("locationId", "eventId").agg(
        F.sum("sessions").alias("sessions"), F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"),
        F.coalesce(F.sum(F.when(F.col("visits").isNull(), F.col("sessions"))), F.lit(0)).alias("empty_sessions"))
    places = F.when(F.col("isReservation"), F.col("sessions") * F.col("reservationCount"))
    return report.join(class_types.select("eventId", "isReservation", "reservationCount"), "eventId").withColumn("places", places).select(
        "locationId", "eventId", "sessions", "visits", "empty_sessions", "places",
        F.when(F.col("places") > 0, F.col("visits") / F.col("places")).alias("fill"))
