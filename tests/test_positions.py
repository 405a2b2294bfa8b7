"""Global positions and id allocation against a single sorted pass."""

from pyspark.sql import functions as F

from classbook.functions.text import fold
from classbook.operators.catalog import members_by_last_name
from classbook.operators.ordering import allocate_child_ids, allocate_ids, with_position
from classbook.sources.tables import read_table


def test_position_matches_a_global_sort(spark, sf001):
    members = read_table(spark, sf001, "members")
    got = [(r.position, r.memberId) for r in members_by_last_name(members).collect()]
    ordered = members.orderBy(fold(F.col("lastName")).asc_nulls_first(), F.col("memberId")).select("memberId")
    want = [(i + 1, r.memberId) for i, r in enumerate(ordered.collect())]
    assert sorted(got) == want


def test_positions_are_dense_with_many_partitions_and_ties(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id"))
    out = with_position(df, [F.col("k").asc(), F.col("id").asc()], partitions=13).collect()
    assert sorted(r.position for r in out) == list(range(1, 5001))
    by_pos = [r for r in sorted(out, key=lambda r: r.position)]
    assert [(r.k, r.id) for r in by_pos] == sorted((r.k, r.id) for r in out)


def test_ids_do_not_depend_on_partitioning(spark):
    reqs = spark.range(0, 300).select((F.col("id") * 3 + 1).alias("request_id"))
    a = {r.request_id: r.new_id for r in allocate_ids(reqs.repartition(7), 100).collect()}
    b = {r.request_id: r.new_id for r in allocate_ids(reqs.coalesce(1), 100).collect()}
    assert a == b and sorted(a.values()) == list(range(101, 401))
    assert a[1] == 101 and a[898] == 400


def test_rows_for_keys_is_a_semi_join(spark):
    from classbook.operators.catalog import rows_for_keys

    table = spark.createDataFrame([(1, 10, "a"), (1, 11, "b"), (2, 10, "c")],
                                  "accountId BIGINT, eventId BIGINT, n STRING")
    keys = spark.createDataFrame([(1, 10), (1, 10), (2, 11), (None, 11), (2, 10)], "accountId BIGINT, eventId BIGINT")
    got = sorted(tuple(r) for r in rows_for_keys(table, keys, ["accountId", "eventId"]).collect())
    assert got == [(1, 10, "a"), (2, 10, "c")]


def test_command_line_parameters():
    from classbook.__main__ import _param

    assert _param("as_of=2025-06-18") == ("as_of", "2025-06-18")
    assert _param("account_id=7") == ("account_id", 7)
    assert _param("active=false") == ("active", False)


def test_child_ids_follow_parent_and_child_without_gaps(spark):
    rows = [(r, c) for r in (3, 40, 41, 900) for c in range(0, 60 * r % 977, 7)] + [(50, None), (40, -5)]
    df = spark.createDataFrame(rows, "request_id BIGINT, locationId BIGINT")
    got = sorted((r.n, r.request_id, r.locationId) for r in allocate_child_ids(df.repartition(5), 100, "n", width=16).collect())
    ordered = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1]))
    assert got == [(101 + i, *r) for i, r in enumerate(ordered)]
