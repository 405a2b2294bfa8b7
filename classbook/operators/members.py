"""Reports on members: who is the same person, how busy studios are, and how many members stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classbook.functions.text import js_trim
from classbook.operators.components import components
from classbook.operators.visits import visits_of
from classbook.session import checkpoint_root

NO_BIRTHDAY = dt.date(1900, 1, 1)


def _filled(text: Column) -> Column:
    return F.when(text != "", text)


def merge_members(members: DataFrame) -> DataFrame:
    """One row per members row: memberId, personId (the lowest memberId of the person) and the person's enrolments.

    Members are one person who have the same email, or the same first name, phone and birthday, or who are linked through
    others. Case, white space at the ends and the punctuation of phones don't matter; missing values and the placeholder
    birthday equal nothing. All members with a key are tied to the lowest of them, not to each other, so a key that
    very many share costs one link for each.
    """
    checkpoint_root(members.sparkSession)
    email, name = (_filled(F.lower(js_trim(F.col(c)))) for c in ("email", "firstName"))
    phone = _filled(F.regexp_replace("phone", "[^0-9]", ""))
    birthday = F.when(F.col("birthday") != F.lit(NO_BIRTHDAY), F.col("birthday").cast("string"))
    none = F.lit(None).cast("string")
    keys = members.select("memberId", F.explode(F.array(
        F.when(email.isNotNull(), F.struct(email.alias("a"), none.alias("b"), none.alias("c"))),
        F.when(name.isNotNull() & phone.isNotNull() & birthday.isNotNull(),
               F.struct(name.alias("a"), phone.alias("b"), birthday.alias("c"))))).alias("key")).where("key IS NOT NULL")
    shared = keys.groupBy("key").agg(F.min("memberId").alias("first"), F.max("memberId").alias("last")).where("first != last")
    links = keys.join(shared, "key").select(F.col("memberId").alias("a"), F.col("first").alias("b"))
    people = components(links).select(F.col("id").alias("memberId"), F.col("root").alias("personId"))
    known = members.select("memberId").join(people, "memberId", "left").withColumn("personId", F.coalesce("personId", "memberId"))
    return known.join(known.groupBy("personId").agg(F.count(F.lit(1)).alias("enrolments")), "personId").select(
        "memberId", "personId", "enrolments")


def studio_month_report(check_ins: DataFrame, locations: DataFrame, class_types: DataFrame) -> DataFrame:
    """Visits, members, open-gym visits and class fees of every studio (locationId) in every UTC month.

    A visit is a member at a studio in a class (or none, open gym) on a date, however often it was recorded. Rows without
    member, studio or date are left out. Visits are added up by member first: that counts members without a second
    pass over the visits, and it spreads a busy studio over many tasks.
    """
    visits = visits_of(check_ins)
    fees = class_types.where(F.col("isCostToAttend") == F.lit(True)).select("eventId", "costToAttend")
    by_member = visits.join(fees, "eventId", "left").groupBy("locationId", F.date_format("day", "yyyy-MM").alias("month"), "memberId").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("eventId").isNull()).alias("open"), F.sum("costToAttend").alias("fees"))
    report = by_member.groupBy("locationId", "month").agg(
        F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("members"), F.sum("open").alias("open_gym_visits"),
        F.coalesce(F.sum("fees"), F.lit(0)).cast("decimal(20,2)").alias("fees"))
    return report.join(locations.select("locationId", "accountId"), "locationId", "left").select(
        "locationId", "month", "accountId", "visits", "members", "open_gym_visits", "fees")


def member_retention(members: DataFrame, check_ins: DataFrame) -> DataFrame:
    """Of the members who signed up in a month, how many came in that month and in each later one.

    cohort_size counts all who signed up, also those who never came. Months in which none of them came have no row.
    """
    def month(date: str) -> Column:
        return (F.year(date) * 12 + F.month(date) - 1).alias("_month")

    signed = members.where("signupDate IS NOT NULL").select("memberId", month("signupDate").alias("_cohort"))
    sizes = signed.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    came = check_ins.where("memberId IS NOT NULL AND attendanceDate IS NOT NULL").select("memberId", month("attendanceDate")).distinct()
    active = came.join(signed, "memberId").where("_month >= _cohort").groupBy("_cohort", "_month").agg(
        F.count(F.lit(1)).alias("active_members"))
    return active.join(sizes, "_cohort").select(
        F.format_string("%04d-%02d", F.floor(F.col("_cohort") / 12), F.col("_cohort") % 12 + 1).alias("cohort_month"),
        (F.col("_month") - F.col("_cohort")).cast("int").alias("months_since"), "cohort_size", "active_members",
        (F.col("active_members") / F.col("cohort_size")).alias("retention"))
