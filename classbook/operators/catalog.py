"""Catalogue reads: class types, studios, members and attendance listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from classbook.functions.text import fold
from classbook.operators.ordering import with_position

PICKER_COLUMNS = ["accountId", "eventId", "eventName", "eventDescription", "isReservation", "reservationCount",
                  "isCostToAttend", "costToAttend", "isActive"]


def account_events(class_types: DataFrame, account_id=1) -> DataFrame:
    """All class types of one tenant, inactive ones included."""
    return class_types.where(F.col("accountId") == F.lit(account_id))


def active_events(class_types: DataFrame, account_id=None) -> DataFrame:
    """Active class types in the class picker's columns, for one tenant or all."""
    df = class_types.where(F.col("isActive") == F.lit(True))
    if account_id is not None:
        df = df.where(F.col("accountId") == F.lit(account_id))
    return df.select(*PICKER_COLUMNS)


def rows_for_keys(table: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``table`` whose ``on`` columns equal some row of ``keys``; each row once, columns unchanged.

    The by-id lookups (studio, class type, member, plan, role, skill) done for
    a whole DataFrame of keys at once: a semi join, so many
    matching keys never repeat a row, and a missing key gives no row.
    """
    cond = None
    for c in on:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return table.join(keys.select(*on).where(cond), on, "left_semi").select(*table.columns)


def lookup_by_key(class_types: DataFrame, keys: DataFrame) -> DataFrame:
    """Class types whose (accountId, eventId) is among ``keys``; an id of another tenant does not match."""
    return rows_for_keys(class_types, keys, ["accountId", "eventId"])


def sorted_listing(table: DataFrame, order: list, name: str = "position") -> DataFrame:
    """A whole table with a 1-based position column following ``order`` (make it a total order)."""
    return with_position(table, order, name)


def locations_by_status(locations: DataFrame, active: bool = True, account_id=None) -> DataFrame:
    """Studios whose isActive equals ``active`` (NULL matches neither), for one tenant or all."""
    df = locations.where(F.col("isActive") == F.lit(active))
    if account_id is not None:
        df = df.where(F.col("accountId") == F.lit(account_id))
    return df


def members_by_last_name(members: DataFrame) -> DataFrame:
    """Every member with a 1-based position by last name (case- and accent-blind, NULL first), then id."""
    order = [fold(F.col("lastName")).asc_nulls_first(), F.col("memberId").asc_nulls_first()]
    listed = sorted_listing(members.select("memberId", "lastName", "firstName"), order)
    return listed.select("position", "memberId", "lastName", "firstName")


def attendance_by_location(check_ins: DataFrame) -> DataFrame:
    """Every check-in, repeats included, with a 1-based position by studio (NULL first), then id."""
    order = [F.col("locationId").asc_nulls_first(), F.col("attendanceId").asc_nulls_first()]
    listed = sorted_listing(check_ins, order)
    return listed.select("position", "attendanceId", "memberId", "locationId", "eventId", "attendanceDate")


def first_attendance(check_ins: DataFrame, member_id=None) -> DataFrame:
    """Each member's check-in with the lowest attendanceId (replayed copies count once).

    A ``min`` of a struct per member aggregates partially on the map side, so a
    member who checks in daily costs one row per task, not one row per visit.
    """
    df = check_ins.where(F.col("memberId").isNotNull())
    if member_id is not None:
        df = df.where(F.col("memberId") == F.lit(member_id))
    first = df.groupBy("memberId").agg(
        F.min(F.struct("attendanceId", "locationId", "eventId", "attendanceDate")).alias("f"))
    return first.select("memberId", "f.attendanceId", "f.locationId", "f.eventId", "f.attendanceDate")


def lookup_values(lookups: DataFrame) -> DataFrame:
    """The pick lists of the schedule form: class durations in minutes and numbers of places."""
    duration = F.col("kind") == "duration"
    return lookups.where(F.col("kind").isin("duration", "reservationCount")).select(
        F.col("kind").alias("pick_list"),
        F.when(duration, F.col("number").cast("bigint")).otherwise(F.col("lookupId")).alias("value"),
        F.when(duration, F.col("name")).otherwise(F.col("number").cast("string")).alias("text"))


def assignable_roles(roles: DataFrame) -> DataFrame:
    """Roles a tenant may hand out, every role except SuperAdmin, with their position in display order."""
    order = W.orderBy(F.col("roleOrderId").asc_nulls_first(), "roleId")
    return roles.where(F.col("roleId") != F.lit(1)).select(
        F.row_number().over(order).cast("bigint").alias("position"), "roleId", "roleName", "roleDescription", "roleOrderId")


def upload_names(uploads: DataFrame) -> DataFrame:
    """The name that each uploaded file is stored under, with its upload time in milliseconds, and its URL."""
    stored = F.concat(F.unix_millis(F.col("uploadedAt").cast("timestamp")).cast("string"), F.lit("-"), F.col("originalName"))
    return uploads.select("uploadId", stored.alias("stored_name"), F.concat(F.lit("/uploads/"), stored).alias("url"))
