"""Odd request bodies, made up for these tests, that once gave wrong values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from classbook.functions import payload as P
from classbook.operators import catalog
from classbook.sources.logs import parse_log_lines


def one(spark, value, function):
    return spark.createDataFrame([(value,)], "x string").select(function(F.col("x"))).first()[0]


@pytest.mark.parametrize("number,count,price", [
    ('"12.99999999999"', 12, "13.00"), ('"0.00499999999999"', 0, "0.00"), ("0.00499999999999", 0, "0.00"), ('"0.005"', 0, "0.01"),
    ('"-12.999x"', -12, "-13.00"), ('".5"', None, "0.50"), ('"-.005"', None, "-0.01"), ('"1e3"', 1, "1000.00"), ('"12.9abc"', 12, "12.90"), ("12.9", 12, "12.90"), ("1e2", 100, "100.00"),
    ('"12."', 12, "12.00"), ('""', 0, "0.00"), ('"abc"', None, None), ("null", None, None), ("7", 7, "7.00")])
def test_numbers_are_not_rounded_before_they_are_cut(spark, number, count, price):
    body = f'{{"n": {number}}}'
    assert one(spark, body, lambda x: P.leading_int(P.parse_body(x), "n")) == count
    assert one(spark, body, lambda x: P.leading_money(P.parse_body(x), "n")) == (price and Decimal(price))


def test_ids_from_any_whole_number(spark):
    assert [one(spark, f'{{"n": {n}}}', lambda x: P.as_id(P.parse_body(x), "n")) for n in ("1e2", "7", "1.5", "2.0")] == [100, 7, None, 2]


def test_only_one_whole_json_value_is_a_body(spark):
    bodies = ['{"a":1},0]', '{"a":1}', '1,"b":2', '{"a":1} x', ' {"a":[1]} ']
    assert [one(spark, b, lambda x: P.is_object(P.parse_body(x))) for b in bodies] == [False, True, False, False, True]


def test_null_keys_with_quotes_and_backslashes(spark):
    body = r'{"a\"b": null, "c\\d": null, "e": 1, "f.g": null}'
    keys = one(spark, body, lambda x: P.null_keys(x, P.parse_body(x), P.is_object(P.parse_body(x))))
    assert keys == ['a"b', "c\\d", "f.g"]


def test_log_messages_with_unusual_line_breaks(spark):
    line = "2025-06-18T01:02:03.004Z [error]: a b\u0085c"
    assert parse_log_lines(spark.createDataFrame([(line,)], "value string")).first().message == "a b\u0085c"


def test_small_catalogues(spark):
    lookups = spark.createDataFrame([(1, "duration", "1 hour", 60), (9, "reservationCount", None, 20), (2, "skill", "x", None)],
                                    "lookupId long, kind string, name string, number int")
    assert sorted(map(tuple, catalog.lookup_values(lookups).collect())) == [("duration", 60, "1 hour"), ("reservationCount", 9, "20")]
    roles = spark.createDataFrame([(1, "a", None, 1), (5, "b", None, 9), (3, "c", None, 9), (4, "d", None, 2)],
                                  "roleId long, roleName string, roleDescription string, roleOrderId int")
    assert [(r.position, r.roleId) for r in catalog.assignable_roles(roles).collect()] == [(1, 4), (2, 3), (3, 5)]
    uploads = spark.sql("SELECT 7L AS uploadId, 'me.jpg' AS originalName, TIMESTAMP'2024-01-05 05:12:28.363939' AS uploadedAt")
    assert tuple(catalog.upload_names(uploads).first()) == (7, "1704431548363-me.jpg", "/uploads/1704431548363-me.jpg")
