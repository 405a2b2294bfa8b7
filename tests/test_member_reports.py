"""Member reports on small made-up tables, and merged members against a plain search."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from classbook.operators import visits
from classbook.operators.components import components
from classbook.operators.members import member_retention, merge_members, studio_month_report
from classbook.sources.tables import read_table
from tests.bruteforce import js_trim

MEMBER = "memberId BIGINT, email STRING, firstName STRING, phone STRING, birthday DATE"


def people(rows):
    """memberId to (personId, enrolments) by following shared keys from member to member."""
    keys, of = defaultdict(list), defaultdict(list)
    for i, email, name, phone, birthday in rows:
        email, name = ((js_trim(x) or "").lower() for x in (email, name))
        phone = "".join(c for c in phone or "" if c in "0123456789")
        found = [("e", email)] if email else []
        if name and phone and birthday and birthday != dt.date(1900, 1, 1):
            found.append((name, phone, birthday))
        for k in found:
            keys[k].append(i)
            of[i].append(k)
    out, often = {}, Counter(r[0] for r in rows)
    for start in sorted(often):
        if start in out:
            continue
        group, todo = {start}, [start]
        while todo:
            new = {m for k in of[todo.pop()] for m in keys.pop(k, [])} - group
            group |= new
            todo += new
        out.update(dict.fromkeys(group, (start, sum(often[g] for g in group))))
    return out


def merged(df):
    return {r.memberId: (r.personId, r.enrolments) for r in merge_members(df).collect()}


def test_chains_shared_keys_and_missing_values(spark):
    day = dt.date(1990, 5, 5)
    rows = [(5, "A@x.org ", "Zoe", "1-2", day), (9, "a@X.org", "Bo", "33", day), (2, None, " bo", "(3)3", day), (7, "", None, None, None),
            (8, " ", None, "", None), (20, None, "bo", "33", dt.date(1900, 1, 1)), (21, None, "BO", "33", dt.date(1900, 1, 1)),
            (22, "é@x", "n", "1", day), (23, "e@x", "n", "x", day), (24, "É@X", "n", None, day)]
    rows += [(100 + i, f"c{i // 2}@x", "chain", str((i + 1) // 2), day) for i in range(60)]
    rows += [(1000 + i, "office@gym.org", f"n{i}", "5", day) for i in range(500)]
    got = merged(spark.createDataFrame(rows, MEMBER))
    assert got == people(rows)
    assert got[5] == got[9] == got[2] == (2, 3) and got[159] == (100, 60) and got[1499] == (1000, 500) and got[20] == (20, 1) and got[24] == (22, 2)


def test_merged_members_of_the_given_tables(spark, data_root):
    for scale in ("sf0.01", "odd"):
        members = read_table(spark, f"{data_root}/{scale}", "members")
        rows = [tuple(r) for r in members.select("memberId", "email", "firstName", "phone", "birthday").collect()]
        assert merged(members) == people(rows)


def test_repeated_visits_count_once(spark):
    noon = dt.datetime(2025, 3, 1, 12)
    rows = [(1, 1, 7, 5, noon), (1, 1, 7, 5, noon), (2, 1, 7, 5, noon + dt.timedelta(seconds=4)), (3, 1, 7, None, noon),
            (4, 1, 7, None, noon + dt.timedelta(hours=1)), (5, 2, 7, 6, noon), (6, 1, 7, 5, noon + dt.timedelta(days=1)),
            (7, 1, 8, 99, noon), (8, None, 7, 5, noon), (9, 1, None, 5, noon), (10, 1, 7, 5, None)]
    check_ins = spark.createDataFrame(rows, "attendanceId BIGINT, memberId BIGINT, locationId BIGINT, eventId BIGINT, attendanceDate TIMESTAMP")
    classes = spark.sql("SELECT * FROM VALUES (5L, true, 2.50BD), (6L, false, 9.00BD), (7L, true, null) t(eventId, isCostToAttend, costToAttend)")
    report = studio_month_report(check_ins, spark.createDataFrame([(7, 3)], "locationId BIGINT, accountId BIGINT"), classes)
    assert sorted((*r[:-1], str(r.fees)) for r in report.collect()) == [
        (7, "2025-03", 3, 4, 2, 1, "5.00"), (8, "2025-03", None, 1, 1, 0, "0.00")]


def test_cohorts_include_members_who_never_came(spark):
    members = spark.createDataFrame([(1, dt.date(2024, 12, 31)), (2, dt.date(2024, 12, 1)), (3, dt.date(2025, 1, 1)), (4, None)], "memberId BIGINT, signupDate DATE")
    visits = [(1, dt.datetime(2025, 1, 1)), (1, dt.datetime(2025, 1, 9)), (2, dt.datetime(2024, 11, 30)), (1, dt.datetime(2024, 12, 1)), (4, dt.datetime(2025, 1, 1)), (9, None)]
    got = member_retention(members, spark.createDataFrame(visits, "memberId BIGINT, attendanceDate TIMESTAMP"))
    assert sorted(map(tuple, got.collect())) == [("2024-12", 0, 2, 1, 0.5), ("2024-12", 1, 2, 1, 0.5)]


def test_groups_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (5, 5)], "a long, b long")
    assert {r.id: r.root for r in components(edges).collect()} == {**dict.fromkeys(range(61), 0), 99: 99, 100: 99}


def test_tasks_that_compare_check_ins_stay_small(spark, monkeypatch):
    monkeypatch.setattr(visits, "TASK_ROWS", 100)
    feed = spark.range(4000).selectExpr("id % 1000 AS memberId", "id % 7 AS locationId", "CAST(NULL AS BIGINT) AS eventId",
                                        "TIMESTAMP '2025-06-01 12:00:00' AS attendanceDate")
    found = visits.visits_of(feed.unionAll(feed))
    assert found.count() == 4000
    sizes = found.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 300
