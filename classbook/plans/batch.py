"""A day's change requests of every route applied to every table.

Requests count in the order of their ids. The day is applied in three phases:

1. Inserts (accounts, studios, users, class types, classes, members,
   check-ins, catalogue entries). Each new row keeps the request that created it.
2. Edits. A request finds a row only if it came after the one that created the row
   and before the one that deletes it. The accepted column edits of all routes are then merged
   per table so that for each row and column the latest request wins (an edit after a
   deactivation re-activates, a deactivation after an edit deactivates). Role lists and
   location rows come from the latest request that replaces them.
3. Profile updates, instructor assignments, deletions of classes, and role reordering.

So outcomes and tables are those of applying one request after another, with one
exception: a new user is compared with the other users as they were before the day's edits.

The run writes the tables it changed, a manifest of the folders that hold each table now
(unchanged tables are never copied, and check-ins are added in a second folder), the outcomes of all requests with their route, the
day's log lines and a quarantine of bodies that are not JSON objects.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.functions import payload as P
from classbook.operators import staff as read_staff
from classbook.operators.changes import catalogue, events, locations, members, schedule, staff
from classbook.operators.changes.base import merge_edits
from classbook.operators.lookups import CREATED_BY, track_creation
from classbook.operators.schedule import DEFAULT_AS_OF
from classbook.plans.change_jobs import ROUTES
from classbook.schemas import INVALID, MEMBER_ACCOUNT_DDL, OK, TABLE_DDL
from classbook.session import prepare_session, work_dir
from classbook.sources.logs import LEVELS, LOGGER_ROUTE, log_lines
from classbook.sources.requests import quarantine_bodies, requests_for
from classbook.sources.tables import read_tables

INSERTS = ["register_accounts", "add_locations", "add_users", "add_events", "add_schedules", "enroll_members",
           "record_attendance", "add_skills", "add_plans", "append_roles"]
EDITS = ["update_locations", "update_users", "set_password_hashes", "deactivate_users", "update_events",
         "deactivate_events", "update_schedules", "update_members"]
AFTER_EDITS = ["update_profiles", "upsert_assignments", "delete_schedules"]

# Tables with rows that a later request of the day can name.
NAMED_LATER = ["locations", "users", "profiles", "class_types", "schedule_entries", "members"]

# The tables each route reads; a changed table is materialised only when a later route reads it.
READS = {
    "register_accounts": {"accounts", "users", "user_roles"},
    "add_locations": {"locations"},
    "update_locations": {"locations"},
    "add_users": {"accounts", "users", "user_roles", "profiles"},
    "update_users": {"users", "user_roles", "profiles"},
    "update_profiles": {"profiles", "skills"},
    "set_password_hashes": {"accounts", "users"},
    "deactivate_users": {"users"},
    "add_events": {"class_types"},
    "update_events": {"class_types"},
    "deactivate_events": {"class_types"},
    "add_schedules": {"schedule_entries", "schedule_locations", "schedule_staff", "locations"},
    "update_schedules": {"schedule_entries", "schedule_locations", "schedule_staff", "locations"},
    "upsert_assignments": {"schedule_staff"},
    "delete_schedules": {"schedule_entries", "schedule_locations"},
    "enroll_members": {"members", "member_accounts"},
    "update_members": {"members"},
    "record_attendance": {"check_ins"},
    "add_skills": {"skills"},
    "add_plans": {"plans"},
    "append_roles": {"roles"},
    "move_rank_sequence": {"roles"},
}


def _apply(job: str, t: dict, reqs: DataFrame, deletions: DataFrame | None):
    """One route's change on the current tables; ``deletions`` are the day's checked deletions of classes."""
    if job == "register_accounts":
        return staff.register_accounts(t["accounts"], t["users"], t["user_roles"], reqs)
    if job == "add_locations":
        return locations.add_locations(t["locations"], reqs)
    if job == "update_locations":
        return locations.update_locations(t["locations"], reqs)
    if job == "add_users":
        return staff.add_users(t["accounts"], t["users"], t["user_roles"], t["profiles"], reqs)
    if job == "update_users":
        return staff.update_users(t["users"], t["user_roles"], t["profiles"], reqs)
    if job == "update_profiles":
        return staff.update_profiles(t["profiles"], t["skills"], reqs)
    if job == "set_password_hashes":
        return staff.set_password_hashes(t["accounts"], t["users"], read_staff.password_fields(reqs))
    if job == "deactivate_users":
        return staff.deactivate_users(t["users"], reqs)
    if job == "add_events":
        return events.add_events(t["class_types"], reqs)
    if job == "update_events":
        return events.update_events(t["class_types"], reqs)
    if job == "deactivate_events":
        return events.deactivate_events(t["class_types"], reqs)
    if job == "add_schedules":
        return schedule.add_schedules(t["schedule_entries"], t["schedule_locations"], t["schedule_staff"],
                                      t["locations"], reqs)
    if job == "update_schedules":
        return schedule.update_schedules(t["schedule_entries"], t["schedule_locations"], t["schedule_staff"],
                                         t["locations"], reqs,
                                         None if deletions is None else schedule.deletions(deletions))
    if job == "upsert_assignments":
        return schedule.upsert_assignments(t["schedule_staff"], reqs)
    if job == "delete_schedules":
        return schedule.delete_schedules(t["schedule_entries"], t["schedule_locations"], reqs, deletions)
    if job == "enroll_members":
        return members.enroll_members(t["members"], t["member_accounts"], reqs)
    if job == "update_members":
        return members.update_members(t["members"], reqs)
    if job == "record_attendance":
        return members.record_attendance(t["check_ins"], reqs)
    if job == "add_skills":
        return catalogue.add_skills(t["skills"], reqs)
    if job == "add_plans":
        return catalogue.add_plans(t["plans"], reqs)
    if job == "append_roles":
        return catalogue.append_roles(t["roles"], reqs)
    raise ValueError(f"unknown change {job}")


def apply_request_batch(spark: SparkSession, tables_dir: str, out_dir: str, day=DEFAULT_AS_OF) -> DataFrame:
    """Apply the requests received on the UTC date ``day`` and write every output under ``out_dir``.

    Returns the outcomes (request_id, route, status, new_id) read back from the written files.
    """
    prepare_session(spark)
    t = read_tables(spark, tables_dir)
    api = t.pop("api_requests")
    day = dt.date.fromisoformat(str(day))
    start = dt.datetime(day.year, day.month, day.day)
    todays = api.where((F.col("receivedAt") >= F.lit(start.isoformat(sep=" ")).cast("timestamp")) &
                       (F.col("receivedAt") < F.lit((start + dt.timedelta(days=1)).isoformat(sep=" "))
                        .cast("timestamp")))
    t["skills"] = catalogue.empty_skills(spark)
    t["plans"] = catalogue.starting_plans(spark)
    t["roles"] = catalogue.starting_roles(spark)
    t["member_accounts"] = spark.createDataFrame([], MEMBER_ACCOUNT_DDL)
    for name in NAMED_LATER:
        t[name] = track_creation(t[name])
    present = {r.route for r in todays.where(F.col("route").isin(*ROUTES.values())).select("route").distinct().collect()}
    changed, outboxes, results, pending = set(), [], [], {}
    appended = deletions = None
    plan = [job for job in INSERTS + EDITS + AFTER_EDITS + ["move_rank_sequence"] if ROUTES[job] in present]

    def keep(name: str, df: DataFrame, after: str) -> None:
        # Materialise (cutting the lineage) only a table that a later route of the day reads.
        later = plan[plan.index(after) + 1:] if after in plan else []
        t[name] = df.checkpoint(eager=True) if any(name in READS[j] for j in later) else df
        changed.add(name)

    def run(job: str, defer_edits: bool) -> None:
        nonlocal appended
        res = _apply(job, t, requests_for(todays, ROUTES[job]), deletions)
        for name, df in res.tables.items():
            if name == "check_ins_appended":
                appended = df
            elif defer_edits and name in res.edits:
                pending.setdefault(name, []).append(res.edits[name])
            else:
                keep(name, df, job)
        outboxes.extend(d for k, d in res.extras.items() if k == "outbox")
        results.append(res.outcomes.withColumn("route", F.lit(ROUTES[job])))

    for job in INSERTS:
        if ROUTES[job] in present:
            run(job, defer_edits=False)
    if ROUTES["delete_schedules"] in present:
        moves = None
        if ROUTES["update_schedules"] in present:
            _, moves = schedule.read_reschedules(t["schedule_entries"], requests_for(todays, ROUTES["update_schedules"]))
            moves = schedule.rooms_given(moves, t["locations"])
        deletions = schedule.check_deletions(t["schedule_entries"], t["schedule_locations"],
                                             requests_for(todays, ROUTES["delete_schedules"]), moves)
    for job in EDITS:
        if ROUTES[job] in present:
            run(job, defer_edits=True)
    last_edit = [j for j in plan if j in EDITS]
    for name, edits in pending.items():
        keep(name, merge_edits(t[name], edits), last_edit[-1])
    for job in AFTER_EDITS:
        if ROUTES[job] in present:
            run(job, defer_edits=False)

    moves_reqs = requests_for(todays, ROUTES["move_rank_sequence"])
    if ROUTES["move_rank_sequence"] in present:
        t["roles"] = catalogue.move_rank_sequence(t["roles"], catalogue.role_moves(moves_reqs))
        changed.add("roles")
    v = F.col("v")
    move_ok = F.col("is_object") & catalogue.is_role_move(v)
    results.append(moves_reqs.select(
        "request_id", F.when(move_ok, F.lit(OK)).otherwise(F.lit(INVALID)).alias("status"),
        F.lit(None).cast("bigint").alias("new_id"), F.lit(ROUTES["move_rank_sequence"]).alias("route")))
    logs = requests_for(todays, LOGGER_ROUTE)
    level = P.as_text(v, "level")
    results.append(logs.select(
        "request_id", F.when(F.col("is_object") & level.isin(*LEVELS), F.lit(OK)).otherwise(F.lit(INVALID))
        .alias("status"), F.lit(None).cast("bigint").alias("new_id"), F.lit(LOGGER_ROUTE).alias("route")))

    # Only changed tables are written; a manifest says which folders hold each table now.
    manifest = []
    for name, df in t.items():
        paths = [os.path.join(tables_dir, f"{name}.parquet")] if name in TABLE_DDL else []
        if name in changed:
            paths = [os.path.join(out_dir, "tables", name)]
            df.drop(CREATED_BY).write.mode("errorifexists").parquet(paths[0])
        if name == "check_ins" and appended is not None:
            paths.append(os.path.join(out_dir, "tables", "check_ins_appended"))
            appended.select(*df.columns).write.mode("errorifexists").parquet(paths[-1])
            changed.add(name)
        manifest.append((name, paths, name in changed))
    # One row per table; a catalogue built by the job and left unchanged has no path.
    spark.createDataFrame(manifest, "table_name STRING, paths ARRAY<STRING>, changed BOOLEAN").coalesce(1).write.mode(
        "errorifexists").json(os.path.join(out_dir, "manifest"))
    for box in outboxes:
        box.write.mode("append").parquet(os.path.join(out_dir, "outbox"))
    log_lines(todays).write.mode("errorifexists").parquet(os.path.join(out_dir, "log_lines"))
    quarantine_bodies(todays).write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    all_outcomes = results[0] if results else None
    for r in results[1:]:
        all_outcomes = all_outcomes.unionByName(r)
    known = set(ROUTES.values()) | {LOGGER_ROUTE}
    other = todays.where(~F.col("route").isin(*known)).select(
        "request_id", F.lit(INVALID).alias("status"), F.lit(None).cast("bigint").alias("new_id"), "route")
    all_outcomes.unionByName(other).write.mode("errorifexists").parquet(os.path.join(out_dir, "outcomes"))
    return spark.read.parquet(os.path.join(out_dir, "outcomes")).select("request_id", "route", "status", "new_id")


def apply_request_batch_job(spark: SparkSession, tables_dir: str, day=DEFAULT_AS_OF) -> DataFrame:
    """Apply one day's requests of every route to every table, into a fresh folder."""
    return apply_request_batch(spark, tables_dir, work_dir(spark, "request_batch"), day)
