"""Batch change jobs: read the tables and one route's requests, write new tables, return outcomes.

Each run writes its new tables, the outcomes and any side outputs (such as an
outbox) under a fresh folder of the checkpoint root; the inputs are never
touched. The returned outcomes are read back from the written files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.operators import staff as read_staff
from classbook.operators.changes import catalogue, events, locations, members, schedule, staff, upkeep
from classbook.operators.changes.base import ChangeResult, insert
from classbook.schemas import MEMBER_ACCOUNT_DDL, OK, TABLE_DDL
from classbook.session import path_exists, prepare_session, source_dir, work_dir
from classbook.sources.requests import requests_for
from classbook.sources.tables import read_table, table_path

ROUTES = {
    "add_skills": "/skill/add-skill",
    "add_plans": "/membership-plan/add-plan",
    "update_locations": "/location/update-location",
    "update_members": "/membership/update-member",
    "deactivate_users": "/user/deactivate-user",
    "deactivate_events": "/event/deactivate-event",
    "add_events": "/event/add-event",
    "update_events": "/event/update-event",
    "add_locations": "/location/add-location",
    "register_accounts": "/account/add-account",
    "add_users": "/user/add-user",
    "update_users": "/user/update-user",
    "update_profiles": "/user/update-profile",
    "upsert_assignments": "/user/upsert-profile-assignment",
    "add_schedules": "/schedule/add-schedule",
    "update_schedules": "/schedule/update-schedule",
    "delete_schedules": "/schedule/delete-schedule-event",
    "append_roles": "/role/add-role",
    "move_rank_sequence": "/role/update-role-order",
    "enroll_members": "/membership/add-member",
    "record_attendance": "/membership-attendance/add-attendance",
    "set_password_hashes": "/user/update-user-password",
}


def write_tables(out: str, result: ChangeResult) -> None:
    """Write new tables, side outputs and outcomes to folders of ``out``."""
    for name, df in {**result.tables, **result.extras, "outcomes": result.outcomes}.items():
        df.write.mode("errorifexists").parquet(os.path.join(out, name))


def write_result(spark: SparkSession, job: str, result: ChangeResult) -> DataFrame:
    """Write new tables, side outputs and outcomes to a fresh folder; return the outcomes read back."""
    out = work_dir(spark, job)
    write_tables(out, result)
    return spark.read.parquet(os.path.join(out, "outcomes"))


def _setup(spark, tables_dir, job, *names):
    prepare_session(spark)
    reqs = requests_for(read_table(spark, tables_dir, "api_requests"), ROUTES[job])
    return reqs, [read_table(spark, tables_dir, n) for n in names]


def add_skills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append requested skills to a new skill catalogue."""
    reqs, _ = _setup(spark, tables_dir, "add_skills")
    return write_result(spark, "add_skills", catalogue.add_skills(catalogue.empty_skills(spark), reqs))


def add_plans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append requested membership plans to the plan catalogue."""
    reqs, _ = _setup(spark, tables_dir, "add_plans")
    return write_result(spark, "add_plans", catalogue.add_plans(catalogue.starting_plans(spark), reqs))


def append_roles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add requested roles at the end of the role order."""
    reqs, _ = _setup(spark, tables_dir, "append_roles")
    return write_result(spark, "append_roles", catalogue.append_roles(catalogue.starting_roles(spark), reqs))


def maintain_catalogues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the night's requests for roles, skills and plans; return the entries that result."""
    prepare_session(spark)
    roles, lookups, requests = (spark.read.parquet(table_path(tables_dir, name))
                                for name in ("roles", "lookups", "catalogue_requests"))
    result = upkeep.maintain_catalogues(roles, lookups, requests)
    out = work_dir(spark, "maintain_catalogues")
    write_tables(out, result)
    return spark.read.parquet(*[os.path.join(out, name) for name in result.tables])


def update_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply studio edit requests."""
    reqs, (loc,) = _setup(spark, tables_dir, "update_locations", "locations")
    return write_result(spark, "update_locations", locations.update_locations(loc, reqs))


def add_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create studios from requests, trimming their text fields."""
    reqs, (loc,) = _setup(spark, tables_dir, "add_locations", "locations")
    return write_result(spark, "add_locations", locations.add_locations(loc, reqs))


def update_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply member edit requests."""
    reqs, (mem,) = _setup(spark, tables_dir, "update_members", "members")
    return write_result(spark, "update_members", members.update_members(mem, reqs))


def enroll_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrol members from requests and link each to its tenant."""
    reqs, (mem,) = _setup(spark, tables_dir, "enroll_members", "members")
    links = spark.createDataFrame([], MEMBER_ACCOUNT_DDL)
    return write_result(spark, "enroll_members", members.enroll_members(mem, links, reqs))


def recorded_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check-ins recorded from requests so far, each with its request_id; the older ones are in ``check_ins``."""
    schema = f"request_id BIGINT, {TABLE_DDL['check_ins']}"
    place = source_dir(spark, "attendance", tables_dir)
    return spark.read.schema(schema).parquet(place) if path_exists(spark, place) else spark.createDataFrame([], schema)


def record_attendance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append accepted check-ins to the attendance recorded for these tables.

    A request that an earlier run recorded isn't recorded again and keeps its id.
    """
    reqs, (ci,) = _setup(spark, tables_dir, "record_attendance", "check_ins")
    before = recorded_attendance(spark, tables_dir)
    done = before.join(reqs.select("request_id"), "request_id", "left_semi").select(
        "request_id", F.lit(OK).alias("status"), F.col("attendanceId").alias("new_id"))
    result = members.record_attendance(insert(ci, before), reqs.join(done, "request_id", "left_anti"))
    result.tables["check_ins_appended"].write.mode("append").parquet(source_dir(spark, "attendance", tables_dir))
    result.outcomes = result.outcomes.unionByName(done)
    return write_result(spark, "record_attendance", result)


def deactivate_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft-delete the users named by deactivation requests."""
    reqs, (users,) = _setup(spark, tables_dir, "deactivate_users", "users")
    return write_result(spark, "deactivate_users", staff.deactivate_users(users, reqs))


def set_password_hashes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store new credential hashes for requests that pass the account check."""
    reqs, (acc, users) = _setup(spark, tables_dir, "set_password_hashes", "accounts", "users")
    return write_result(spark, "set_password_hashes",
                        staff.set_password_hashes(acc, users, read_staff.password_fields(reqs)))


def register_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign up new tenants with their first user, roles and a welcome message."""
    reqs, tabs = _setup(spark, tables_dir, "register_accounts", "accounts", "users", "user_roles")
    return write_result(spark, "register_accounts", staff.register_accounts(*tabs, reqs))


def add_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create staff users, rejecting duplicates, with roles, blank instructor profiles and mail."""
    reqs, tabs = _setup(spark, tables_dir, "add_users", "accounts", "users", "user_roles", "profiles")
    return write_result(spark, "add_users", staff.add_users(*tabs, reqs))


def update_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply staff edits, replace role sets and give new instructors a blank profile."""
    reqs, tabs = _setup(spark, tables_dir, "update_users", "users", "user_roles", "profiles")
    return write_result(spark, "update_users", staff.update_users(*tabs, reqs))


def update_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply instructor profile edits and add the skills they create."""
    reqs, (prof,) = _setup(spark, tables_dir, "update_profiles", "profiles")
    return write_result(spark, "update_profiles",
                        staff.update_profiles(prof, catalogue.empty_skills(spark), reqs))


def deactivate_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft-delete class types matched on tenant and id."""
    reqs, (ct,) = _setup(spark, tables_dir, "deactivate_events", "class_types")
    return write_result(spark, "deactivate_events", events.deactivate_events(ct, reqs))


def add_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create class types from requests."""
    reqs, (ct,) = _setup(spark, tables_dir, "add_events", "class_types")
    return write_result(spark, "add_events", events.add_events(ct, reqs))


def update_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit class types with the edit form's fallback rules."""
    reqs, (ct,) = _setup(spark, tables_dir, "update_events", "class_types")
    return write_result(spark, "update_events", events.update_events(ct, reqs))


def upsert_assignments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set the primary and alternate instructor of class slots."""
    reqs, (st,) = _setup(spark, tables_dir, "upsert_assignments", "schedule_staff")
    return write_result(spark, "upsert_assignments", schedule.upsert_assignments(st, reqs))


def add_schedules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule classes from requests, with their location rows."""
    reqs, tabs = _setup(spark, tables_dir, "add_schedules", "schedule_entries", "schedule_locations",
                        "schedule_staff", "locations")
    return write_result(spark, "add_schedules", schedule.add_schedules(*tabs, reqs))


def update_schedules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reschedule classes and replace their location rows."""
    reqs, tabs = _setup(spark, tables_dir, "update_schedules", "schedule_entries", "schedule_locations",
                        "schedule_staff", "locations")
    return write_result(spark, "update_schedules", schedule.update_schedules(*tabs, reqs))


def delete_schedules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete classes with their location rows."""
    reqs, tabs = _setup(spark, tables_dir, "delete_schedules", "schedule_entries", "schedule_locations")
    return write_result(spark, "delete_schedules", schedule.delete_schedules(*tabs, reqs))


def move_rank_sequence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every role reorder request in request order; returns (roleId, roleOrderId) at the end."""
    reqs, _ = _setup(spark, tables_dir, "move_rank_sequence")
    final = catalogue.move_rank_sequence(catalogue.starting_roles(spark), catalogue.role_moves(reqs))
    out = work_dir(spark, "move_rank_sequence")
    final.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("roleId", "roleOrderId")
