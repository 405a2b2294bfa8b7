"""Batch change jobs against one-request-at-a-time simulations written in plain Python."""

import os
import re
from collections import Counter

import duckdb
import pytest

from classbook.plans import change_jobs
from tests import bruteforce as B

SCALES = ["sf0.01", "odd", "sf0.1"]


def table(d, name, cols="*"):
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{d}/{name}.parquet')").fetchall()


def max_key(d, name, key):
    v = duckdb.sql(f"SELECT max({key}) FROM read_parquet('{d}/{name}.parquet')").fetchall()[0][0]
    return v or 0


def outcome_rows(df):
    return Counter((r.request_id, r.status, r.new_id) for r in df.collect())


def simulate(reqs, rule, base=None):
    """Outcomes in request order; ``rule(obj)`` gives the status; ok inserts get base + 1, 2, ..."""
    out = Counter()
    n = 0
    for rid, at, body, obj in sorted(reqs, key=lambda r: r[0]):
        status = "invalid" if not isinstance(obj, dict) else rule(rid, obj)
        new_id = None
        if status == "ok" and base is not None:
            n += 1
            new_id = base + n
        out[(rid, status, new_id)] += 1
    return out


def all_requests(d, route):
    return [(rid, at, body, obj) for rid, at, _, body, obj in B.requests(d, route)]


@pytest.mark.parametrize("scale", SCALES)
def test_add_events(spark, data_root, scale):
    d = f"{data_root}/{scale}"

    def rule(rid, obj):
        count = B.leading_int(obj.get("reservationCount", B.MISSING))
        cost = B.leading_money(obj.get("costToAttend", B.MISSING))
        return "ok" if count is not None and cost is not None else "invalid"

    want = simulate(all_requests(d, "/event/add-event"), rule, max_key(d, "class_types", "eventId"))
    assert outcome_rows(change_jobs.add_events_job(spark, d)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_update_events(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    ids = {r[0] for r in table(d, "class_types", "eventId")}

    def rule(rid, obj):
        if B.as_id(obj.get("eventId")) not in ids:
            return "not_found"
        if "reservationCount" in obj and B.leading_int(obj["reservationCount"]) is None:
            return "invalid"
        if "costToAttend" in obj and B.leading_money(obj["costToAttend"]) is None:
            return "invalid"
        return "ok"

    want = simulate(all_requests(d, "/event/update-event"), rule)
    assert outcome_rows(change_jobs.update_events_job(spark, d)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_deactivate_events(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    keys = set(table(d, "class_types", "accountId, eventId"))
    want = simulate(all_requests(d, "/event/deactivate-event"),
                    lambda rid, o: "ok" if (B.as_id(o.get("accountId")), B.as_id(o.get("eventId"))) in keys
                    else "not_found")
    assert outcome_rows(change_jobs.deactivate_events_job(spark, d)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_add_locations(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    fields = ["locationName", "locationAddress", "locationCity", "locationState", "locationZip", "locationPhone",
              "locationEmail"]
    want = simulate(all_requests(d, "/location/add-location"),
                    lambda rid, o: "ok" if all(isinstance(o.get(f), str) for f in fields) else "invalid",
                    max_key(d, "locations", "locationId"))
    assert outcome_rows(change_jobs.add_locations_job(spark, d)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_update_and_deactivate_by_key(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    locs = {r[0] for r in table(d, "locations", "locationId")}
    users = {r[0] for r in table(d, "users", "userId")}
    want = simulate(all_requests(d, "/location/update-location"),
                    lambda rid, o: "ok" if B.as_id(o.get("locationId")) in locs else "not_found")
    assert outcome_rows(change_jobs.update_locations_job(spark, d)) == want
    want = simulate(all_requests(d, "/user/deactivate-user"),
                    lambda rid, o: "ok" if B.as_id(o.get("userId")) in users else "not_found")
    assert outcome_rows(change_jobs.deactivate_users_job(spark, d)) == want


def _bad_date(o, name):
    if name not in o or o[name] is None:
        return False
    v = o[name]
    return not (isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) and B.utc_date(v))


@pytest.mark.parametrize("scale", SCALES)
def test_members(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    dates = ["birthday", "signupDate", "renewalDate"]
    members = {r[0] for r in table(d, "members", "memberId")}
    want = simulate(all_requests(d, "/membership/add-member"),
                    lambda rid, o: "invalid" if any(_bad_date(o, f) for f in dates) else "ok",
                    max_key(d, "members", "memberId"))
    assert outcome_rows(change_jobs.enroll_members_job(spark, d)) == want

    def rule(rid, o):
        if B.as_id(o.get("memberId")) not in members:
            return "not_found"
        return "invalid" if any(_bad_date(o, f) for f in dates) else "ok"

    want = simulate(all_requests(d, "/membership/update-member"), rule)
    assert outcome_rows(change_jobs.update_members_job(spark, d)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_record_attendance(spark, data_root, scale):
    d = f"{data_root}/{scale}"

    def rule(rid, o):
        v = o.get("attendanceDate")
        return "ok" if isinstance(v, str) and B.utc_date(v) is not None else "invalid"

    want = simulate(all_requests(d, "/membership-attendance/add-attendance"), rule,
                    max_key(d, "check_ins", "attendanceId"))
    assert outcome_rows(change_jobs.record_attendance_job(spark, d)) == want
    assert outcome_rows(change_jobs.record_attendance_job(spark, d)) == want
    recorded = [r.attendanceId for r in change_jobs.recorded_attendance(spark, d).collect()]
    assert sorted(recorded) == sorted(w[2] for w in want if w[1] == "ok")


@pytest.mark.parametrize("scale", SCALES)
def test_add_users_first_wins(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    codes = {c.lower(): a for a, c in table(d, "accounts", "accountId, accountCode")}
    fields = ["name", "email", "phone", "address", "city", "state", "zip"]
    people = {tuple(v.lower() for v in row) for row in table(d, "users", ", ".join(fields))
              if all(v is not None for v in row)}

    def rule(rid, o):
        code = o.get("accountcode")
        if not isinstance(code, str) or code.lower() not in codes:
            return "not_found"
        roles = o.get("roleId")
        if not (isinstance(roles, list) and all(isinstance(x, int) and not isinstance(x, bool) for x in roles)):
            return "invalid"
        if not isinstance(o.get("passwordHash"), str) or o["passwordHash"] == "":
            return "invalid"
        vals = [o.get(f) for f in fields]
        if all(isinstance(v, str) for v in vals):
            key = tuple(v.lower() for v in vals)
            if key in people:
                return "duplicate"
            people.add(key)
        return "ok"

    want = simulate(all_requests(d, "/user/add-user"), rule, max_key(d, "users", "userId"))
    assert outcome_rows(change_jobs.add_users_job(spark, d)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_register_accounts(spark, data_root, scale):
    d = f"{data_root}/{scale}"

    def rule(rid, o):
        if "role" in o and not (isinstance(o["role"], list) and
                                all(isinstance(x, int) and not isinstance(x, bool) for x in o["role"])):
            return "invalid"
        return "ok" if isinstance(o.get("passwordHash"), str) and o["passwordHash"] != "" else "invalid"

    want = simulate(all_requests(d, "/account/add-account"), rule, max_key(d, "accounts", "accountId"))
    assert outcome_rows(change_jobs.register_accounts_job(spark, d)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_set_password_hashes(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    users = set(table(d, "users", "userId, accountId"))
    codes = dict(table(d, "accounts", "accountId, lower(accountCode)"))

    def rule(rid, o):
        h = o.get("passwordHash")
        if not isinstance(h, str) or h == "":
            return "invalid"
        u, a, c = B.as_id(o.get("userId")), B.as_id(o.get("accountId")), o.get("accountCode")
        ok = (u, a) in users and isinstance(c, str) and codes.get(a) == c.lower()
        return "ok" if ok else "not_found"

    want = simulate(all_requests(d, "/user/update-user-password"), rule)
    assert outcome_rows(change_jobs.set_password_hashes_job(spark, d)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_delete_schedules_in_order(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    entries = {r[0] for r in table(d, "schedule_entries", "scheduleMainId")}
    with_slots = {r[0] for r in table(d, "schedule_locations", "scheduleMainId")}
    live = entries & with_slots

    def rule(rid, o):
        m = B.as_id(o.get("scheduleMainId"))
        if m in live:
            live.discard(m)
            return "ok"
        return "not_found"

    want = simulate(all_requests(d, "/schedule/delete-schedule-event"), rule)
    assert outcome_rows(change_jobs.delete_schedules_job(spark, d)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_add_schedules(spark, data_root, scale):
    d = f"{data_root}/{scale}"

    def rule(rid, o):
        event = B.as_id(o.get("eventId")) or B.as_id(o.get("existingClassValue"))
        if not event or B.parse_clock(o.get("selectedTime")) is None or B.utc_date(o.get("selectedDate")) is None:
            return "invalid"
        return "ok"

    want = simulate(all_requests(d, "/schedule/add-schedule"), rule, max_key(d, "schedule_entries",
                                                                              "scheduleMainId"))
    assert outcome_rows(change_jobs.add_schedules_job(spark, d)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_update_schedules(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    entries = {r[0] for r in table(d, "schedule_entries", "scheduleMainId")}

    def clock(v):
        return isinstance(v, str) and re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?", v)

    def rule(rid, o):
        if B.as_id(o.get("scheduleMainId")) not in entries:
            return "not_found"
        if not clock(o.get("startTime")) or not clock(o.get("endTime")) or B.utc_date(o.get("selectedDate")) is None:
            return "invalid"
        return "ok"

    want = simulate(all_requests(d, "/schedule/update-schedule"), rule)
    assert outcome_rows(change_jobs.update_schedules_job(spark, d)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_assignments_table(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    rows = [list(r) for r in table(d, "schedule_staff")]
    reqs = sorted(all_requests(d, "/user/upsert-profile-assignment"), key=lambda r: r[0])

    def rule(rid, o):
        slot, prim = B.as_id(o.get("scheduleLocationId")), B.as_id(o.get("primaryProfileId"))
        if slot is None or prim is None:
            return "invalid"
        alt = o.get("altProfileId")
        alt = None if alt in (None, "null", "NULL", "") else B.as_id(alt)
        hit = False
        for r in rows:
            if r[0] == slot:
                r[1], r[2] = prim, alt
                hit = True
        if not hit:
            rows.append([slot, prim, alt])
        return "ok"

    want = simulate(reqs, rule)
    out = change_jobs.upsert_assignments_job(spark, d)
    assert outcome_rows(out) == want
    written = os.path.join(os.path.dirname(out.inputFiles()[0]), "..", "schedule_staff")
    got = Counter(tuple(r) for r in spark.read.parquet(written).collect())
    assert got == Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_move_rank_sequence(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    ranks = {1: 1, 2: 3, 3: 2, 4: 4, 5: 7, 6: 5}
    for rid, at, body, o in sorted(all_requests(d, "/role/update-role-order"), key=lambda r: r[0]):
        if not isinstance(o, dict):
            continue
        rid_, new = o.get("roleId"), o.get("roleOrderId")
        if not (isinstance(rid_, int) and isinstance(new, int)) or isinstance(rid_, bool) or isinstance(new, bool):
            continue
        if rid_ not in ranks:
            continue
        old = ranks[rid_]
        for k, r in list(ranks.items()):
            if old < new and old < r <= new:
                ranks[k] = r - 1
            elif new < old and new <= r < old:
                ranks[k] = r + 1
        ranks[rid_] = new
    got = {r.roleId: r.roleOrderId for r in change_jobs.move_rank_sequence_job(spark, d).collect()}
    assert got == ranks


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_add_plans_and_skills_at_larger_scale(spark, data_root, scale):
    from decimal import Decimal, ROUND_HALF_UP

    d = f"{data_root}/{scale}"

    def plan(rid, o):
        c = o.get("planCost")
        if B.is_number(c) or (isinstance(c, str) and re.fullmatch(r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*", c)):
            return "ok"
        return "invalid"

    assert outcome_rows(change_jobs.add_plans_job(spark, d)) == simulate(
        all_requests(d, "/membership-plan/add-plan"), plan, 12)
    assert outcome_rows(change_jobs.add_skills_job(spark, d)) == simulate(
        all_requests(d, "/skill/add-skill"), lambda rid, o: "ok", 0)
    out = change_jobs.add_plans_job(spark, d)
    written = os.path.join(os.path.dirname(out.inputFiles()[0]), "..", "plans")
    costs = {r.planId: r.planCost for r in spark.read.parquet(written).collect() if r.planId > 12}
    n = 12
    for rid, at, body, o in sorted(all_requests(d, "/membership-plan/add-plan"), key=lambda r: r[0]):
        if isinstance(o, dict) and plan(rid, o) == "ok":
            n += 1
            assert costs[n] == Decimal(str(o["planCost"]).strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("scale", SCALES)
def test_append_roles_outcomes(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = simulate(all_requests(d, "/role/add-role"), lambda rid, o: "ok", 6)
    assert outcome_rows(change_jobs.append_roles_job(spark, d)) == want
