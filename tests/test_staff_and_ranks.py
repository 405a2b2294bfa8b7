"""Rosters, role lists and rank moves on small hand-made tables."""

from pyspark.sql import functions as F

from classbook.operators import staff
from classbook.operators.changes import catalogue
from classbook.schemas import ROLE_DDL, TABLE_DDL

USERS = TABLE_DDL["users"]
ACCOUNTS = TABLE_DDL["accounts"]
PROFILES = TABLE_DDL["profiles"]


def user(uid, acc=1, active=1):
    # Made-up staff member for the test.
    return (uid, acc, f"user{uid}", f"u{uid}@example.com", None, None, None, None, None, None, "hash", None, active,
            False, "test", None)


def setup(spark, roles, profiles=()):
    accounts = spark.createDataFrame([(1, "CODE-1", "Acme", None, None, None, None, None, None, False, "t")], ACCOUNTS)
    uids = sorted({u for u, _ in roles} | {1, 2, 3, 4})
    users = spark.createDataFrame([user(u) for u in uids], USERS)
    ur = spark.createDataFrame(list(roles), "userId BIGINT, roleId BIGINT")
    prof = spark.createDataFrame(list(profiles), PROFILES)
    return accounts, users, ur, prof


def test_roster_repeats_role_names_per_identical_profile(spark):
    loc = [(3, True)]
    accounts, users, ur, prof = setup(spark, [(1, 2), (1, 5)],
                                      [(10, 1, "d", "s", "u", loc), (11, 1, "d", "s", "u", loc)])
    got = staff.user_roster(accounts, users, ur, prof).collect()
    assert [(r.userId, r.roleNames, r.description) for r in got] == [(1, "Owner, Owner, Instructor, Instructor", "d")]


def test_account_roster_drops_super_admin_before_grouping(spark):
    accounts, users, ur, prof = setup(spark, [(1, 1), (2, 1), (2, 5), (3, 9)])
    got = {r.userId: r.roleNames for r in staff.account_roster(accounts, users, ur, prof, "code-1").collect()}
    assert got == {2: "Instructor"}
    assert staff.account_roster(accounts, users, ur, prof, "unknown").count() == 0
    everyone = {r.userId: r.roleNames for r in staff.user_roster(accounts, users, ur, prof).collect()}
    assert everyone == {1: "SuperAdmin", 2: "SuperAdmin, Instructor"}


def test_user_detail_lists(spark):
    accounts, users, ur, prof = setup(
        spark, [(1, 5), (1, 5), (1, 3), (2, 5), (3, 1)],
        [(10, 1, "b", "x", "u1", [(7, True), (10, False), (2, False), (10, False)]),
         (11, 1, "a", "y", None, [(8, True), (None, None)]),
         (12, 2, "", "", "", None)])
    got = {r.userId: r for r in staff.user_detail(users, ur, prof).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert (one.roleNames, one.roleId, one.profileId, one.profileDescription, one.profileSkills, one.profileURL,
            one.primaryLocation, one.altLocations) == ("Admin, Instructor", "3,5", 11, "b", "y", "u1", 8, "2,10")
    assert (got[2].primaryLocation, got[2].altLocations) == (None, None)


def test_users_by_status_labels(spark):
    accounts, users, ur, prof = setup(spark, [(1, 5), (1, 1), (2, 2)])
    users = users.withColumn("isActive", F.when(F.col("userId") == 2, F.lit(-1)).otherwise(F.lit(1)))
    active = {r.userId: (r.roleNames, r.roleId) for r in staff.users_by_status(users, ur, 1, "Active").collect()}
    assert active == {1: ("SuperAdmin, Instructor", "1,5")}
    assert staff.users_by_status(users, ur, 1, "Inactive").count() == 0
    assert staff.users_by_status(users, ur, 1, "InActive").count() == 0


def test_duplicate_needs_every_field(spark):
    users = spark.createDataFrame([user(1), user(2)], USERS).withColumn("phone", F.lit("555"))
    users = users.withColumn("address", F.lit("1 Main")).withColumn("city", F.lit("X")).withColumn(
        "state", F.lit("CA")).withColumn("zip", F.lit("00001"))
    req = spark.createDataFrame([
        (1, "USER1", "U1@EXAMPLE.COM", "555", "1 Main", "x", "ca", "00001"),
        (2, "user1", "u1@example.com", None, "1 Main", "X", "CA", "00001"),
        (3, "user1 ", "u1@example.com", "555", "1 Main", "X", "CA", "00001"),
    ], "request_id BIGINT, name STRING, email STRING, phone STRING, address STRING, city STRING, state STRING, "
       "zip STRING")
    got = {r.request_id: r.is_duplicate for r in staff.find_duplicate_users(users, req).collect()}
    assert got == {1: True, 2: False, 3: False}


def roles_at(spark, ranks):
    return spark.createDataFrame([(k, f"r{k}", None, v) for k, v in ranks.items()], ROLE_DDL)


def test_single_move_both_directions(spark):
    abcd = roles_at(spark, {1: 1, 2: 2, 3: 3, 4: 4})
    down = catalogue.move_rank(abcd, spark.createDataFrame([(1, 3)], "roleId BIGINT, new_rank INT"))
    assert {r.roleId: r.roleOrderId for r in down.collect()} == {1: 3, 2: 1, 3: 2, 4: 4}
    up = catalogue.move_rank(abcd, spark.createDataFrame([(4, 2)], "roleId BIGINT, new_rank INT"))
    assert {r.roleId: r.roleOrderId for r in up.collect()} == {1: 1, 2: 3, 3: 4, 4: 2}
    unknown = catalogue.move_rank(abcd, spark.createDataFrame([(9, 2)], "roleId BIGINT, new_rank INT"))
    assert {r.roleId: r.roleOrderId for r in unknown.collect()} == {1: 1, 2: 2, 3: 3, 4: 4}


def test_move_sequence_keeps_a_dense_ranking_dense(spark):
    start = roles_at(spark, {1: 1, 2: 2, 3: 3, 4: 4, 5: 5})
    moves = spark.createDataFrame([(1, 5, 1), (3, 1, 2), (5, 2, 3), (9, 1, 4), (2, 2, 5)],
                                  "roleId BIGINT, new_rank BIGINT, seq BIGINT")
    got = sorted((r.roleOrderId, r.roleId) for r in catalogue.move_rank_sequence(start, moves).collect())
    assert [rank for rank, _ in got] == [1, 2, 3, 4, 5]
    ranks = {1: 1, 2: 2, 3: 3, 4: 4, 5: 5}
    for rid, new, _ in [(1, 5, 1), (3, 1, 2), (5, 2, 3), (2, 2, 5)]:
        old = ranks[rid]
        for k, r in list(ranks.items()):
            if old < new and old < r <= new:
                ranks[k] = r - 1
            elif new < old and new <= r < old:
                ranks[k] = r + 1
        ranks[rid] = new
    assert {rid: rank for rank, rid in got} == ranks


def test_append_roles_ranks(spark):
    body = '{"roleName": "Coach", "roleDescription": "made up"}'
    reqs = spark.createDataFrame([(1, body), (2, body)], "request_id BIGINT, body STRING")
    from classbook.sources.requests import with_body

    empty = spark.createDataFrame([], ROLE_DDL)
    res = catalogue.append_roles(empty, with_body(reqs))
    assert sorted((r.roleId, r.roleOrderId) for r in res.tables["roles"].collect()) == [(1, 1), (2, 2)]
    ranked = roles_at(spark, {1: 1, 2: 2, 3: 7})
    res = catalogue.append_roles(ranked, with_body(reqs))
    new = sorted((r.roleId, r.roleOrderId) for r in res.tables["roles"].collect() if r.roleId > 3)
    assert new == [(4, 8), (5, 9)]


def test_delete_and_replace_children(spark):
    from classbook.operators.changes.base import delete_rows, replace_children

    bridge = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (3, 2)], "userId BIGINT, roleId BIGINT")
    parents = spark.createDataFrame([(1,), (3,)], "userId BIGINT")
    new = spark.createDataFrame([(1, 2)], "userId BIGINT, roleId BIGINT")
    assert sorted(tuple(r) for r in replace_children(bridge, parents, new, "userId").collect()) == [(1, 2), (2, 5)]
    keys = spark.createDataFrame([(2,), (None,)], "userId BIGINT")
    assert sorted(tuple(r) for r in delete_rows(bridge, keys, "userId").collect()) == [(1, 5), (1, 6), (3, 2)]
