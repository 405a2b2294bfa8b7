"""Column functions on small hand-made inputs, odd values included."""

import datetime as dt
import json

from pyspark.sql import functions as F

from classbook.functions import payload as P
from classbook.functions.clock import end_time, format_clock, parse_clock, parse_stored_clock
from classbook.functions.text import js_trim


def one_col(spark, values, ddl="x STRING"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_clock_examples(spark):
    texts = ["12:00 AM", "12:30 PM", "1:05 PM", "13:30 PM", "18:30", "1:05 pm", "6:30PM", None, "", "ab:cd PM",
             "7:15:59 AM", "9", "6:30 PM ", "6:30  PM"]
    got = [r[0] for r in one_col(spark, texts).select(parse_clock(F.col("x"))).collect()]
    assert got == [0, 45000, 47100, 48600, 66600, 3900, None, None, None, None, 26100, None, 66600, 23400]


def test_end_time_wraps_without_day_carry(spark):
    df = spark.createDataFrame([(84600, 60), (0, 0), (3600, -120), (None, 30)], "s INT, m INT")
    got = [r[0] for r in df.select(end_time(F.col("s"), F.col("m"))).collect()]
    assert got == [1800, 0, 82800, None]


def test_format_clock(spark):
    df = one_col(spark, [0, 45000, 43199, 86399, None], "t INT")
    got = [(r[0], r[1]) for r in df.select(format_clock(F.col("t")), format_clock(F.col("t"), "stored")).collect()]
    assert got == [("12:00 AM", "00:00:00"), ("12:30 PM", "12:30:00"), ("11:59 AM", "11:59:00"),
                   ("11:59 PM", "23:59:00"), (None, None)]


def test_parse_stored_clock(spark):
    got = [r[0] for r in one_col(spark, ["16:45:00", "7:05", "24:00", "6:30 PM", None])
           .select(parse_stored_clock(F.col("x"))).collect()]
    assert got == [60300, None, None, None, None]


def test_js_trim_every_kind_of_space(spark):
    # Made-up studio names padded with the white space kinds the client trims.
    texts = ["﻿Corvo Studio  ", "\t  Flow ", " in ner ", "   ", None, "　x "]
    got = [r[0] for r in one_col(spark, texts).select(js_trim(F.col("x"))).collect()]
    assert got == ["Corvo Studio", "Flow", "in ner", "", None, "x"]


def bodies(spark, objs):
    texts = [o if isinstance(o, str) or o is None else json.dumps(o) for o in objs]
    return one_col(spark, texts, "body STRING").withColumn("v", P.parse_body(F.col("body")))


def test_truthiness_of_flags(spark):
    df = bodies(spark, [{"isActive": ""}, {}, {"isActive": "false"}, {"isActive": 0}, {"isActive": None},
                        {"isActive": [0]}, {"isActive": 2.5}, {"isActive": True}])
    got = [r[0] for r in df.select(P.truthy(F.col("v"), "isActive", if_empty=True)).collect()]
    assert got == [True, False, True, False, False, True, True, True]


def test_leading_numbers(spark):
    df = bodies(spark, [{"n": ""}, {"n": "12.9abc"}, {"n": "abc"}, {"n": 7.5}, {"n": None}, {},
                        {"n": " -3.7"}, {"n": True}, {"n": "0.125"}, {"n": "1e3x"}, {"n": ".5"}, {"n": [1]}])
    got = [(r[0], None if r[1] is None else str(r[1])) for r in df.select(
        P.leading_int(F.col("v"), "n"), P.leading_money(F.col("v"), "n")).collect()]
    assert got == [(0, "0.00"), (12, "12.90"), (None, None), (7, "7.50"), (None, None), (None, None),
                   (-3, "-3.70"), (None, None), (0, "0.13"), (1, "1000.00"), (None, "0.50"), (None, None)]


def test_id_lists(spark):
    df = bodies(spark, [{"r": [3, 4, 3]}, {"r": "2, 5"}, {"r": ""}, {"r": "2,x"}, {"r": {"a": 1}}, {"r": 5},
                        {"r": None}, {}, {"r": []}, {"r": [1, None]}, {"r": ["1"]}])
    ids, ok = P.id_list(F.col("v"), "r")
    got = [(r[0], r[1]) for r in df.select(ids, ok).collect()]
    assert got == [([3, 4, 3], True), ([2, 5], True), ([], True), (None, False), (None, False), (None, False),
                   (None, False), (None, False), ([], True), (None, False), (None, False)]


def test_ids_and_null_tokens(spark):
    df = bodies(spark, [{"a": 77}, {"a": "77"}, {"a": "null"}, {"a": "NULL"}, {"a": ""}, {"a": None}, {},
                        {"a": 7.0}, {"a": 7.5}, {"a": "x1"}])
    got = [r[0] for r in df.select(P.as_id(F.col("v"), "a")).collect()]
    assert got == [77, 77, None, None, None, None, None, 7, None, None]


def test_payload_keys_in_body_order(spark):
    df = bodies(spark, ['{"b": 1, "a": null, "c": {"x": null}}', "[1, 2]", "", '{"a": 1', "{'a': 1}",
                        '{"a": 1, "b": 2, "a": null}', '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1},0',
                        ' {"a": 1}\n', '{"a": NaN}', None])
    df = df.withColumn("o", P.is_object(F.col("v")))
    got = [(r[0], r[1], r[2]) for r in df.select(
        "o", P.object_keys(F.col("body"), F.col("o")), P.null_keys(F.col("body"), F.col("v"), F.col("o"))).collect()]
    assert got == [(True, ["b", "a", "c"], ["a"]), (False, None, None), (False, None, None), (False, None, None),
                   (False, None, None), (True, ["a", "b"], ["a"]), (False, None, None), (False, None, None),
                   (False, None, None), (True, ["a"], []), (False, None, None), (False, None, None)]


def test_first_truthy(spark):
    df = spark.createDataFrame([(0, 5), (None, 6), (3, 9), (None, None), (0, 0)], "a BIGINT, b BIGINT")
    got = [r[0] for r in df.select(P.first_truthy(F.col("a"), F.col("b"))).collect()]
    assert got == [5, 6, 3, None, None]


def test_parse_clock_reads_back_every_display_time(spark):
    minutes = spark.range(0, 24 * 60).select((F.col("id") * 60).cast("int").alias("t"))
    back = minutes.select("t", parse_clock(format_clock(F.col("t"))).alias("back"))
    assert back.where(F.col("t") != F.col("back")).count() == 0
    assert back.where(F.col("back").isNull()).count() == 0


def test_null_tokens(spark):
    got = [r[0] for r in one_col(spark, ["null", "NULL", "", "Null", "77", None]).select(P.null_token(F.col("x")))
           .collect()]
    assert got == [None, None, None, "Null", "77", None]


def test_oversized_values_give_null_not_errors(spark):
    texts = ["99999999999999:00 PM", "1:99999999999999", "2147483647:00", "9999999999999999:00",
             "99999999999999999999:00"]
    got = [r[0] for r in one_col(spark, texts).select(parse_clock(F.col("x"))).collect()]
    assert got == [None, None, None, None, None]
    df = spark.createDataFrame([(3600, 2 ** 40), (None, 5)], "s INT, m BIGINT")
    assert [r[0] for r in df.select(end_time(F.col("s"), F.col("m"))).collect()] == [(3600 + 60 * 2 ** 40) % 86400,
                                                                                       None]
    big = bodies(spark, [{"d": 2 ** 40}, {"d": "99999999999999999999"}, {"d": 3}])
    assert [r[0] for r in big.select(P.as_int(F.col("v"), "d")).collect()] == [None, None, 3]
