"""Changes to the timetable: add, reschedule and delete classes, and set instructors per slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classbook.functions import payload as P
from classbook.functions.calendar import utc_date
from classbook.functions.clock import end_time, parse_clock, parse_stored_clock
from classbook.operators.changes.base import (ChangeResult, Edits, INVALID, NOT_FOUND, accepted, delete_rows,
                                              first_per_key, insert, latest_per_key, mark_existing, outcomes,
                                              overwrite, replace_children, with_new_ids, with_status)
from classbook.operators.lookups import created_by, named_in
from classbook.operators.ordering import allocate_child_ids, max_id
from classbook.operators.schedule import expand_schedule_locations


def upsert_assignments(staff: DataFrame, requests: DataFrame) -> ChangeResult:
    """Set primary and alternate instructors per slot: update every row of the slot, insert when none.

    Ids come from numbers or numeric text; 'null', 'NULL' and '' clear the
    alternate. The latest accepted request per slot wins; applying a batch twice
    gives the same table.
    """
    v = F.col("v")
    r = (requests.withColumn("_slot", P.as_id(v, "scheduleLocationId"))
         .withColumn("_primary", P.as_id(v, "primaryProfileId"))
         .withColumn("_alt", P.as_id(v, "altProfileId")))
    j = with_status(r, (F.col("_slot").isNull() | F.col("_primary").isNull(), INVALID))
    edits = accepted(j).select("request_id", F.col("_slot").alias("scheduleLocationId"),
                               F.col("_primary").alias("profileId"), F.col("_alt").alias("altProfileId"))
    last = latest_per_key(edits, "scheduleLocationId", ["profileId", "altProfileId"])
    updated = overwrite(staff, "scheduleLocationId", last, ["profileId", "altProfileId"])
    assigned = named_in(staff.select("scheduleLocationId"), last.select("scheduleLocationId"))
    missing = last.join(assigned, "scheduleLocationId", "left_anti")
    return ChangeResult({"schedule_staff": insert(updated, missing)}, outcomes(j))


def _slot_id_floor(slots: DataFrame, staff: DataFrame) -> int:
    """New slot ids must exceed every id in the slots and in the assignments that may outlive them."""
    return max(max_id(slots, "scheduleLocationId"), max_id(staff, "scheduleLocationId"))


def _new_slots(rows: DataFrame, locations: DataFrame, floor: int) -> DataFrame:
    """Location rows for (request_id, scheduleMainId, accountId, locationValues) with fresh ids above ``floor``."""
    expanded = expand_schedule_locations(rows.select("request_id", "accountId", "locationValues"), locations)
    expanded = expanded.join(rows.select("request_id", "scheduleMainId"), "request_id")
    numbered = allocate_child_ids(expanded, floor, "scheduleLocationId")
    return numbered.select("scheduleLocationId", "scheduleMainId", "locationId", "isActive")


def _default(v, name, value, reader):
    """The field as read, or ``value`` when it is absent (a JSON null stays NULL)."""
    return F.when(P.field(v, name).isNull(), value).otherwise(reader(v, name))


def add_schedules(entries: DataFrame, slots: DataFrame, staff: DataFrame, locations: DataFrame,
                  requests: DataFrame) -> ChangeResult:
    """Schedule classes: derive date and times, apply defaults and create location rows (-99: every studio).

    The class is eventId, else existingClassValue (0 or NULL fall through).
    Start time is read from '6:30 PM' text, the end adds the duration (60
    minutes by default) with no day carry, and the date is the UTC date of the
    sent instant.
    """
    v = F.col("v")
    event = P.first_truthy(P.as_id(v, "eventId"), P.as_id(v, "existingClassValue"))
    start = parse_clock(P.as_text(v, "selectedTime"))
    r = (requests.withColumn("_event", event).withColumn("_start", start)
         .withColumn("_date", utc_date(P.as_text(v, "selectedDate"))))
    j = with_status(r, (F.col("_event").isNull() | F.col("_start").isNull() | F.col("_date").isNull(), INVALID))
    # Several outputs read the accepted rows and their new ids; materialise them once.
    ok = with_new_ids(accepted(j), entries, "scheduleMainId").checkpoint(eager=True)
    rows = ok.select(
        "request_id", F.col("new_id").alias("scheduleMainId"), P.as_id(v, "accountId").alias("accountId"),
        F.col("_event").alias("eventId"), P.as_int(v, "day").alias("day"), F.col("_start").alias("startTime"),
        end_time(F.col("_start"), P.duration_minutes(v)).alias("endTime"), F.col("_date").alias("selectedDate"),
        _default(v, "isRepeat", F.lit(False), P.as_bool).alias("isRepeat"),
        _default(v, "isActive", F.lit(True), P.as_bool).alias("isActive"),
        _default(v, "createdBy", F.lit("API add-schedule"), P.as_js_string).alias("createdBy"),
        F.col("receivedAt").alias("createdOn"))
    wanted = ok.select("request_id", F.col("new_id").alias("scheduleMainId"),
                       P.as_id(v, "accountId").alias("accountId"), P.as_id(v, "locationValues").alias("locationValues"))
    new_slots = _new_slots(wanted, locations, _slot_id_floor(slots, staff))
    return ChangeResult({"schedule_entries": insert(entries, rows), "schedule_locations": insert(slots, new_slots)},
                        outcomes(j, ok))


RESCHEDULE_COLUMNS = ["startTime", "endTime", "day", "selectedDate", "updatedBy"]


def read_reschedules(entries: DataFrame, requests: DataFrame, deleted: DataFrame | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """Reschedule requests with their status, and the edits of the accepted ones.

    ``deleted`` holds (scheduleMainId, request_id) of deletions; a class isn't found after its own.
    """
    v = F.col("v")
    r = (requests.withColumn("_mid", P.as_id(v, "scheduleMainId"))
         .withColumn("_start", parse_stored_clock(P.as_text(v, "startTime")))
         .withColumn("_end", parse_stored_clock(P.as_text(v, "endTime")))
         .withColumn("_date", utc_date(P.as_text(v, "selectedDate"))))
    r = mark_existing(r, entries, [("_mid", "scheduleMainId")])
    if deleted is not None:
        ends = deleted.select(F.col("scheduleMainId").alias("_mid"), F.col("request_id").alias("_gone"))
        still = F.col("_gone").isNull() | (F.col("_gone") > F.col("request_id"))
        r = r.join(ends, "_mid", "left").withColumn("_known", F.col("_known") & still).drop("_gone")
    j = with_status(r, (~F.col("_known"), NOT_FOUND),
               (F.col("_start").isNull() | F.col("_end").isNull() | F.col("_date").isNull(), INVALID))
    edits = accepted(j).select(
        "request_id", F.col("_mid").alias("scheduleMainId"), F.col("_start").alias("startTime"),
        F.col("_end").alias("endTime"), P.as_int(v, "day").alias("day"), F.col("_date").alias("selectedDate"),
        F.lit("API Update-Schedule").alias("updatedBy"), P.as_id(v, "accountId").alias("accountId"),
        P.as_id(v, "locationValues").alias("locationValues"))
    return j, edits


def update_schedules(entries: DataFrame, slots: DataFrame, staff: DataFrame, locations: DataFrame,
                     requests: DataFrame, deleted: DataFrame | None = None) -> ChangeResult:
    """Reschedule classes: overwrite times, day and date, and replace location rows with new ids.

    Times are 'HH:MM' or 'HH:MM:SS' text taken as given. The latest accepted
    request per entry decides; instructor assignments are not carried over.
    """
    j, edits = read_reschedules(entries, requests, deleted)
    last = latest_per_key(edits, "scheduleMainId",
                          RESCHEDULE_COLUMNS + ["request_id", "accountId", "locationValues"])
    new_entries = overwrite(entries, "scheduleMainId", last, RESCHEDULE_COLUMNS)
    new_slots = _new_slots(last, locations, _slot_id_floor(slots, staff))
    return ChangeResult({"schedule_entries": new_entries,
                         "schedule_locations": replace_children(slots, last, new_slots, "scheduleMainId")},
                        outcomes(j), edits={"schedule_entries": Edits("scheduleMainId", edits, RESCHEDULE_COLUMNS)})


def check_deletions(entries: DataFrame, slots: DataFrame, requests: DataFrame,
                    moves: DataFrame | None = None) -> DataFrame:
    """Deletion requests with their status and class id ``_mid``; the first one that finds the class with rooms is ok.

    ``moves`` holds (scheduleMainId, request_id, has_rooms) of reschedules that are applied in the same
    batch: a class has the rooms that the latest one before the deletion gave it.
    """
    r = requests.withColumn("_mid", P.as_id(F.col("v"), "scheduleMainId"))
    named = r.where(F.col("is_object") & F.col("_mid").isNotNull()).select(F.col("_mid").alias("scheduleMainId"), "request_id")
    wanted = named.select("scheduleMainId")
    roomy = named_in(slots.select("scheduleMainId"), wanted).distinct().withColumn("has_rooms", F.lit(True))
    found = (named_in(entries.select("scheduleMainId", created_by(entries).alias("_since")), wanted)
             .groupBy("scheduleMainId").agg(F.min("_since").alias("_since"))
             .join(roomy, "scheduleMainId", "left").withColumn("has_rooms", F.coalesce("has_rooms", F.lit(False))))
    hits = named.join(found, "scheduleMainId").where(F.col("request_id") > F.col("_since"))
    if moves is not None:
        events = hits.unionByName(moves.withColumn("_moved", F.col("has_rooms")).drop("has_rooms"), allowMissingColumns=True)
        so_far = Window.partitionBy("scheduleMainId").orderBy("request_id").rowsBetween(Window.unboundedPreceding, 0)
        hits = (events.withColumn("_now", F.last("_moved", ignorenulls=True).over(so_far)).where(F.col("_moved").isNull())
                .withColumn("has_rooms", F.coalesce("_now", "has_rooms")))
    firsts = first_per_key(hits.where("has_rooms"), "scheduleMainId").withColumnRenamed("scheduleMainId", "_fm")
    r = r.join(firsts, F.col("_mid") == F.col("_fm"), "left")
    return with_status(r, (F.col("_first").isNull() | (F.col("request_id") != F.col("_first")), NOT_FOUND))


def deletions(checked: DataFrame) -> DataFrame:
    """(scheduleMainId, request_id) of the accepted deletions."""
    return accepted(checked).select(F.col("_mid").alias("scheduleMainId"), "request_id")


def delete_schedules(entries: DataFrame, slots: DataFrame, requests: DataFrame,
                     checked: DataFrame | None = None) -> ChangeResult:
    """Delete classes with their location rows; an entry without location rows is not_found and stays.

    Requests apply in order, so only the first request for an id can succeed.
    ``checked`` is the result of ``check_deletions`` if the caller has it already.
    """
    checked = check_deletions(entries, slots, requests) if checked is None else checked
    gone = deletions(checked)
    return ChangeResult({"schedule_entries": delete_rows(entries, gone, "scheduleMainId"),
                         "schedule_locations": delete_rows(slots, gone, "scheduleMainId")},
                        outcomes(checked))


def rooms_given(reschedules: DataFrame, locations: DataFrame) -> DataFrame:
    """(scheduleMainId, request_id, has_rooms): whether a reschedule leaves its class with any location row."""
    given = expand_schedule_locations(reschedules, locations).select("request_id").distinct()
    return (reschedules.select("scheduleMainId", "request_id")
            .join(given.withColumn("has_rooms", F.lit(True)), "request_id", "left")
            .withColumn("has_rooms", F.coalesce("has_rooms", F.lit(False))))
