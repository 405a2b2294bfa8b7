"""Visits: what the attendance feed says once replays and double taps count once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Check-ins that one task compares, whatever the size of the feed.
TASK_ROWS = 1 << 18


def visits_of(check_ins: DataFrame, first: dt.date | None = None, after: dt.date | None = None) -> DataFrame:
    """Distinct memberId, locationId, eventId (NULL is open gym) and ``day``, the UTC date, from ``first`` until before ``after``.

    Rows without member, studio or date are left out. The period is compared with the stored time, so that Parquet skips
    what lies outside it. Each task gets the check-ins of some members at some studios, about TASK_ROWS of them, so its memory
    doesn't grow with the feed; sums by studio and member need no further shuffle.
    """
    known = check_ins.where("memberId IS NOT NULL AND locationId IS NOT NULL AND attendanceDate IS NOT NULL")
    if first is not None:
        known = known.where(F.col("attendanceDate") >= F.lit(first).cast("timestamp"))
    if after is not None:
        known = known.where(F.col("attendanceDate") < F.lit(after).cast("timestamp"))
    visits = known.select("memberId", "locationId", "eventId", F.to_date("attendanceDate").alias("day"))
    return visits.repartition(1 + known.count() // TASK_ROWS, "locationId", "memberId").distinct()
