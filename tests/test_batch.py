"""The daily batch over every route."""

import json
import os
import tempfile
from collections import Counter

import duckdb

from classbook.plans.batch import apply_request_batch


def read_manifest(out_dir):
    files = [os.path.join(out_dir, "manifest", f) for f in os.listdir(os.path.join(out_dir, "manifest"))]
    return {m["table_name"]: m for f in files if f.endswith(".json") for m in map(json.loads, open(f))}


def test_every_request_of_the_day_gets_one_outcome(spark, sf001):
    day = duckdb.sql(f"SELECT CAST(receivedAt AT TIME ZONE 'UTC' AS DATE) AS d FROM read_parquet('{sf001}/api_requests.parquet') "
                     "GROUP BY d ORDER BY COUNT(*) DESC, d LIMIT 1").fetchall()[0][0]
    out_dir = os.path.join(tempfile.mkdtemp(prefix="batch-"), "run")
    outcomes = apply_request_batch(spark, sf001, out_dir, day).collect()
    want = duckdb.sql(
        f"SELECT request_id, route FROM read_parquet('{sf001}/api_requests.parquet') "
        f"WHERE CAST(receivedAt AT TIME ZONE 'UTC' AS DATE) = DATE '{day.isoformat()}'").fetchall()
    assert Counter((r.request_id, r.route) for r in outcomes) == Counter(want)
    assert {r.status for r in outcomes} <= {"ok", "invalid", "not_found", "duplicate"}
    per_route = Counter((r.route, r.new_id) for r in outcomes if r.new_id is not None)
    assert all(n == 1 for n in per_route.values())
    manifest = read_manifest(out_dir)
    paths = [p.replace("file:", "") for m in manifest.values() for p in m["paths"]]
    assert all(os.path.exists(p) for p in paths)
    assert {os.path.basename(p) for p in paths if p.startswith(out_dir)} == set(os.listdir(os.path.join(out_dir, "tables")))


def test_batch_of_a_quiet_day_changes_nothing(spark, sf001):
    out_dir = os.path.join(tempfile.mkdtemp(prefix="batch-"), "run")
    outcomes = apply_request_batch(spark, sf001, out_dir, "1990-01-01")
    assert outcomes.count() == 0
    assert not os.path.exists(os.path.join(out_dir, "tables"))


def test_edits_of_different_routes_follow_request_order(spark):
    from classbook.operators.changes.base import Edits, merge_edits

    users = spark.createDataFrame([(1, "a", 1, "x"), (2, "b", 1, "y"), (3, "c", 0, "z")],
                                  "userId BIGINT, name STRING, isActive INT, updatedBy STRING")
    update = spark.createDataFrame([(1, 10, "A", 1, "edit"), (2, 30, None, 1, "edit")],
                                   "userId BIGINT, request_id BIGINT, name STRING, isActive INT, updatedBy STRING")
    deactivate = spark.createDataFrame([(1, 20, -1, "delete"), (2, 25, -1, "delete")],
                                       "userId BIGINT, request_id BIGINT, isActive INT, updatedBy STRING")
    merged = merge_edits(users, [Edits("userId", update, ["name", "isActive", "updatedBy"]),
                                 Edits("userId", deactivate, ["isActive", "updatedBy"])])
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [(1, "A", -1, "delete"), (2, None, 1, "edit"), (3, "c", 0, "z")]


def test_requests_find_only_what_exists_when_they_arrive(spark, sf001):
    """The requests below are made up for the test."""
    tables = tempfile.mkdtemp(prefix="tables-")
    for f in os.listdir(sf001):
        if f != "api_requests.parquet":
            os.symlink(os.path.join(sf001, f), os.path.join(tables, f))

    def one(sql):
        return duckdb.sql(sql.replace("@", sf001 + "/")).fetchall()[0]

    user, = one("SELECT max(userId) + 1 FROM '@users.parquet'")
    code, = one("SELECT min(accountCode) FROM '@accounts.parquet'")
    entry, = one("SELECT max(scheduleMainId) + 1 FROM '@schedule_entries.parquet'")
    first, second = one("SELECT min(scheduleMainId), max(scheduleMainId) FROM '@schedule_entries.parquet' "
                        "SEMI JOIN '@schedule_locations.parquet' USING (scheduleMainId)")
    check_ins, = one("SELECT count(*) FROM '@check_ins.parquet'")
    move = {"startTime": "06:30", "endTime": "07:30", "selectedDate": "2025-06-18T10:00:00Z", "locationValues": 1}
    person = {c: f"made up {c}" for c in ["name", "email", "phone", "address", "city", "state", "zip"]}
    steps = [
        ("/user/update-user", {"userId": user, "name": "too early", "roleId": [3]}, "not_found"),
        ("/user/update-profile", {"userId": user, "profileSkills": []}, "not_found"),
        ("/user/add-user", person | {"accountcode": code, "roleId": [5], "passwordHash": "x"}, "ok"),
        ("/user/update-profile", {"userId": user, "profileSkills": [], "profileDescription": "new"}, "ok"),
        ("/user/update-user", {"userId": user, "name": "renamed", "roleId": [4]}, "ok"),
        ("/schedule/delete-schedule-event", {"scheduleMainId": entry}, "not_found"),
        ("/schedule/add-schedule", {"eventId": 1, "selectedTime": "6:30 PM", "selectedDate": "2025-06-18T10:00:00Z",
                                    "accountId": -5, "locationValues": 1}, "ok"),
        ("/schedule/update-schedule", move | {"scheduleMainId": second}, "ok"),
        ("/schedule/delete-schedule-event", {"scheduleMainId": first}, "ok"),
        ("/schedule/update-schedule", move | {"scheduleMainId": first}, "not_found"),
        ("/schedule/update-schedule", move | {"scheduleMainId": entry, "accountId": -5, "locationValues": -99}, "ok"),
        ("/schedule/delete-schedule-event", {"scheduleMainId": entry}, "not_found"),
        ("/schedule/delete-schedule-event", {"scheduleMainId": second}, "ok"),
        ("/membership-attendance/add-attendance", {"memberId": 1, "attendanceDate": "2025-06-18T10:00:00Z"}, "ok"),
    ]
    spark.createDataFrame([(i, route, json.dumps(body)) for i, (route, body, _) in enumerate(steps, 1)],
                          "request_id BIGINT, route STRING, body STRING").selectExpr(
        "request_id", "TIMESTAMP '2025-06-18 12:00:00' AS receivedAt", "route", "'' AS actor", "body").write.parquet(os.path.join(tables, "api_requests.parquet"))
    out_dir = os.path.join(tempfile.mkdtemp(prefix="batch-"), "run")
    got = {r.request_id: r.status for r in apply_request_batch(spark, tables, out_dir, "2025-06-18").collect()}
    assert got == {i: status for i, (_, _, status) in enumerate(steps, 1)}
    now = {name: spark.read.parquet(*m["paths"]) for name, m in read_manifest(out_dir).items() if m["paths"]}
    assert [r.name for r in now["users"].where(f"userId = {user}").collect()] == ["renamed"]
    assert [r.roleId for r in now["user_roles"].where(f"userId = {user}").collect()] == [4]
    assert [r.description for r in now["profiles"].where(f"userId = {user}").collect()] == ["new"]
    assert now["schedule_entries"].where(f"scheduleMainId IN ({first}, {second})").count() == 0
    assert now["schedule_entries"].where(f"scheduleMainId = {entry}").count() == 1
    assert now["check_ins"].count() == check_ins + 1
    assert now["users"].columns == spark.read.parquet(f"{sf001}/users.parquet").columns
