"""New tables written by the change operators against plain-Python replays of the requests."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from classbook.operators.changes import catalogue, events, schedule, staff
from classbook.sources.requests import requests_for
from classbook.sources.tables import read_table
from tests import bruteforce as B

SCALES = ["sf0.01", "odd"]


def reqs(spark, d, route):
    return requests_for(read_table(spark, d, "api_requests"), route)


def ordered(d, route):
    return sorted(((rid, at, obj) for rid, at, _, _, obj in B.requests(d, route)), key=lambda r: r[0])


def as_dicts(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def js_string(obj, name):
    v = obj.get(name)
    if v is None or isinstance(v, (list, dict)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else str(v)


@pytest.mark.parametrize("scale", SCALES)
def test_update_events_table(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    before = read_table(spark, d, "class_types")
    want = as_dicts(before, "eventId")
    for rid, at, o in ordered(d, "/event/update-event"):
        if not isinstance(o, dict):
            continue
        eid = B.as_id(o.get("eventId"))
        if eid not in want:
            continue
        count = B.leading_int(o["reservationCount"]) if "reservationCount" in o else 0
        cost = B.leading_money(o["costToAttend"]) if "costToAttend" in o else Decimal("0.00")
        if count is None or cost is None:
            continue
        if o.get("eventName") is None:
            name = js_string(o, "existingEventName")
        else:
            name = js_string(o, "eventName") if B.truthy(o, "eventName") else "defaultEventName"
        if o.get("existingEventDescription") is None:
            desc = js_string(o, "eventDescription")
        else:
            desc = js_string(o, "existingEventDescription") if B.truthy(o, "existingEventDescription") \
                else "defaultEventDescription"
        is_res, is_cost = B.truthy(o, "isReservation"), B.truthy(o, "isCostToAttend")
        want[eid].update(eventName=name, eventDescription=desc, isReservation=is_res,
                         reservationCount=count if is_res else 0, isCostToAttend=is_cost,
                         costToAttend=cost if is_cost else Decimal("0.00"),
                         isActive=B.truthy(o, "isActive", if_absent=True), updatedBy="API Event Update",
                         updatedOn=at)
    got = as_dicts(events.update_events(before, reqs(spark, d, "/event/update-event")).tables["class_types"],
                   "eventId")
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_update_profiles_tables(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    before = read_table(spark, d, "profiles")
    want = as_dicts(before, "profileId")
    first = {}
    for pid, row in want.items():
        first[row["userId"]] = min(first.get(row["userId"], pid), pid)
    new_skills = []
    for rid, at, o in ordered(d, "/user/update-profile"):
        if not isinstance(o, dict):
            continue
        skills = o.get("profileSkills")
        prim = o.get("primaryStudio")
        prim_num = B.is_number(prim)
        if not isinstance(skills, list) or (prim_num and not isinstance(o.get("altStudio"), list)):
            continue
        uid = B.as_id(o.get("userId"))
        if uid not in first:
            continue

        def name(e):
            v = e.get("skillName") if isinstance(e, dict) else None
            return v if isinstance(v, str) else ("" if v is None else str(v))

        joined = ", ".join(name(e) for e in skills)
        for e in skills:
            if isinstance(e, dict) and isinstance(e.get("skillId"), str) and e["skillId"].startswith("new-"):
                new_skills.append(e.get("skillName") if isinstance(e.get("skillName"), str) else None)
        for row in want.values():
            if row["userId"] == uid:
                row.update(description=js_string(o, "profileDescription"), skills=joined,
                           url=js_string(o, "profileURL"))
        if prim_num:
            locs = [(B.as_id(prim), True)] + [(B.as_id(a), False) for a in o["altStudio"]]
            want[first[uid]]["locations"] = locs
    res = staff.update_profiles(before, catalogue.empty_skills(spark), reqs(spark, d, "/user/update-profile"))
    got = as_dicts(res.tables["profiles"], "profileId")
    for row in got.values():
        row["locations"] = None if row["locations"] is None else [tuple(x) for x in row["locations"]]
    for row in want.values():
        row["locations"] = None if row["locations"] is None else [tuple(x) for x in row["locations"]]
    assert got == want
    skills = sorted((r.skillId, r.skillName, r.skillDescription) for r in res.tables["skills"].collect())
    assert skills == [(i + 1, n, "") for i, n in enumerate(new_skills)]


@pytest.mark.parametrize("scale", SCALES)
def test_update_users_tables(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    users, roles, profiles = (read_table(spark, d, n) for n in ("users", "user_roles", "profiles"))
    want_users = as_dicts(users, "userId")
    want_roles = Counter((r.userId, r.roleId) for r in roles.collect())
    has_profile = {r.userId for r in profiles.select("userId").collect()}
    blank_for = set()
    for rid, at, o in ordered(d, "/user/update-user"):
        if not isinstance(o, dict):
            continue
        uid = B.as_id(o.get("userId"))
        ids, ok = B.id_list(o.get("roleId", B.MISSING))
        if uid not in want_users or not ok:
            continue
        row = want_users[uid]
        for c in ["name", "email", "phone", "phone2", "address", "city", "state", "zip"]:
            row[c] = js_string(o, c)
        row["isActive"] = B.as_id(o.get("isActive"))
        row["resetPassword"] = o.get("resetPassword") if isinstance(o.get("resetPassword"), bool) else None
        up = o.get("uploadedFile")
        row["photoURL"] = "/uploads/" + up if isinstance(up, str) else js_string(o, "photoURL")
        row["updatedBy"] = "API User Update"
        for k in [k for k in want_roles if k[0] == uid]:
            del want_roles[k]
        for r in ids:
            want_roles[(uid, r)] += 1
        blank_for.discard(uid)
        if 5 in ids and uid not in has_profile:
            blank_for.add(uid)
    res = staff.update_users(users, roles, profiles, reqs(spark, d, "/user/update-user"))
    assert as_dicts(res.tables["users"], "userId") == want_users
    assert Counter((r.userId, r.roleId) for r in res.tables["user_roles"].collect()) == want_roles
    added = res.tables["profiles"].join(profiles.select("profileId"), "profileId", "left_anti").collect()
    assert sorted(r.userId for r in added) == sorted(blank_for)
    assert all((r.description, r.skills, r.url) == ("", "", "") for r in added)


@pytest.mark.parametrize("scale", SCALES)
def test_schedule_changes_tables(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    entries, slots, staff_rows, locs = (read_table(spark, d, n) for n in
                                        ("schedule_entries", "schedule_locations", "schedule_staff", "locations"))
    floor = max(r[0] or 0 for r in slots.select(F.max("scheduleLocationId")).collect() +
                staff_rows.select(F.max("scheduleLocationId")).collect())
    added = schedule.add_schedules(entries, slots, staff_rows, locs, reqs(spark, d, "/schedule/add-schedule"))
    new_slots = added.tables["schedule_locations"].join(slots.select("scheduleLocationId"), "scheduleLocationId",
                                                         "left_anti")
    new_entries = added.tables["schedule_entries"].join(entries.select("scheduleMainId"), "scheduleMainId",
                                                        "left_anti")
    ids = [r.scheduleLocationId for r in new_slots.collect()]
    assert len(ids) == len(set(ids)) and min(ids) == floor + 1 and max(ids) == floor + len(ids)
    assert new_slots.join(new_entries, "scheduleMainId", "left_anti").count() == 0
    ok = {r.new_id: r.request_id for r in added.outcomes.where("status = 'ok'").collect()}
    assert sorted(ok) == sorted(r.scheduleMainId for r in new_entries.collect())

    updated = schedule.update_schedules(entries, slots, staff_rows, locs,
                                       reqs(spark, d, "/schedule/update-schedule"))
    edited = {r.request_id for r in updated.outcomes.where("status = 'ok'").collect()}
    last = {}
    for rid, at, o in ordered(d, "/schedule/update-schedule"):
        if rid in edited:
            last[B.as_id(o["scheduleMainId"])] = o
    after = updated.tables["schedule_locations"].checkpoint(eager=True)
    by_entry = {}
    for r in after.where(F.col("scheduleMainId").isin(list(last) or [-1])).collect():
        by_entry.setdefault(r.scheduleMainId, []).append(r)
    for mid, o in last.items():
        rows = by_entry.get(mid, [])
        value = B.as_id(o.get("locationValues"))
        if value == -99:
            n = locs.where(F.col("accountId") == B.as_id(o.get("accountId"))).count()
            assert len(rows) == n
        else:
            assert [r.locationId for r in rows] == [value]
        assert all(r.scheduleLocationId > floor for r in rows)
    untouched = slots.join(F.broadcast(spark.createDataFrame([(m,) for m in last] or [(-1,)], "scheduleMainId BIGINT")),
                           "scheduleMainId", "left_anti")
    assert untouched.count() == after.where(~F.col("scheduleMainId").isin(list(last) or [-1])).count()

    deleted = schedule.delete_schedules(entries, slots, reqs(spark, d, "/schedule/delete-schedule-event"))
    gone = {B.as_id(o["scheduleMainId"]) for rid, at, o in ordered(d, "/schedule/delete-schedule-event")
            if rid in {r.request_id for r in deleted.outcomes.where("status = 'ok'").collect()}}
    left = deleted.tables["schedule_entries"]
    assert left.count() == entries.count() - len(gone)
    assert deleted.tables["schedule_locations"].where(F.col("scheduleMainId").isin(list(gone) or [-1])).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_register_accounts_share_one_code(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    acc, users, roles = (read_table(spark, d, n) for n in ("accounts", "users", "user_roles"))
    res = staff.register_accounts(acc, users, roles, reqs(spark, d, "/account/add-account"))
    new_acc = res.tables["accounts"].join(acc.select("accountId"), "accountId", "left_anti")
    new_users = res.tables["users"].join(users.select("userId"), "userId", "left_anti")
    codes = {r.accountId: r.accountCode for r in new_acc.collect()}
    assert len(set(codes.values())) == len(codes) == new_users.count()
    for m in res.extras["outbox"].collect():
        u = new_users.where(F.col("userId") == m.userId).first()
        assert m.link.endswith("&accountCode=" + codes[u.accountId]) and m.link in m.body
    assert {r.createdBy for r in new_users.collect()} <= {"API Register Insert of OWNER"}


def test_upsert_assignments_is_idempotent(spark, sf001):
    staff_rows = read_table(spark, sf001, "schedule_staff")
    batch = reqs(spark, sf001, "/user/upsert-profile-assignment")
    once = schedule.upsert_assignments(staff_rows, batch).tables["schedule_staff"].checkpoint(eager=True)
    twice = schedule.upsert_assignments(once, batch).tables["schedule_staff"]
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())
