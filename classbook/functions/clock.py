"""Times of day, stored as seconds since midnight.

Clients send start times as '6:30 PM'. The text is split at every space: the
first piece is the clock, whose first two ':' fields are hours and minutes, and
the second is the suffix. An exact 'PM' before noon adds 12 hours and an exact
'12 ... AM' is midnight; any other suffix, lower case included, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _int_part(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def parse_clock(text: Column) -> Column:
    """'h:mm AM/PM' to seconds since midnight; NULL when the fields are not numbers."""
    parts = F.split(text, " ")
    clock = F.element_at(parts, 1)
    suffix = F.try_element_at(parts, F.lit(2))
    fields = F.split(clock, ":")
    hours = _int_part(F.element_at(fields, 1))
    minutes = _int_part(F.try_element_at(fields, F.lit(2)))
    hours = (F.when((suffix == "PM") & (hours < 12), hours + 12)
             .when((suffix == "AM") & (hours == 12), F.lit(0))
             .otherwise(hours))
    seconds = F.try_add(F.try_multiply(hours, F.lit(3600).cast("bigint")),
                        F.try_multiply(minutes, F.lit(60).cast("bigint")))
    return seconds.try_cast("int")


def end_time(start: Column, minutes: Column) -> Column:
    """Start plus a duration in minutes, wrapping at midnight with no day carry."""
    total = F.try_add(start.cast("bigint"), F.try_multiply(F.lit(60).cast("bigint"), minutes.cast("bigint")))
    return F.pmod(total, F.lit(DAY_SECONDS).cast("bigint")).cast("int")


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def format_clock(seconds: Column, style: str = "display") -> Column:
    """Seconds since midnight as 'hh:mm AM' (``display``) or 'HH:MM:00' (``stored``)."""
    t = F.pmod(seconds, F.lit(DAY_SECONDS))
    hours = F.floor(t / 3600).cast("int")
    minutes = F.floor(F.pmod(t, F.lit(3600)) / 60).cast("int")
    if style == "stored":
        return F.when(seconds.isNotNull(), F.concat(_two(hours), F.lit(":"), _two(minutes), F.lit(":00")))
    if style != "display":
        raise ValueError(f"unknown clock style {style!r}")
    h12 = F.when(F.pmod(hours, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(hours, F.lit(12)))
    suffix = F.when(hours < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.when(seconds.isNotNull(), F.concat(_two(h12), F.lit(":"), _two(minutes), F.lit(" "), suffix))


def parse_stored_clock(text: Column) -> Column:
    """'HH:MM' or 'HH:MM:SS' as seconds since midnight; NULL for any other text."""
    ok = text.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z")
    fields = F.split(text, ":")
    secs = F.coalesce(F.try_element_at(fields, F.lit(3)).try_cast("int"), F.lit(0))
    value = (F.try_element_at(fields, F.lit(1)).try_cast("int") * 3600
             + F.try_element_at(fields, F.lit(2)).try_cast("int") * 60 + secs)
    return F.when(ok, value.cast("int"))
