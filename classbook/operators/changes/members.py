"""Changes to members and attendance: edit, enrol and record check-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.functions import payload as P
from classbook.functions.calendar import utc_instant
from classbook.operators.changes.base import (ChangeResult, Edits, INVALID, NOT_FOUND, accepted, insert, with_status,
                                              latest_per_key, mark_existing, outcomes, overwrite,
                                              with_new_ids)

DATE_FIELDS = ["birthday", "signupDate", "renewalDate"]
MEMBER_FIELDS = ["memberPlanId", "homeLocationId", "firstName", "lastName", "phone", "email", "birthday",
                 "contactName", "contactPhone", "signupDate", "renewalDate"]


def iso_date(v, name):
    """A yyyy-MM-dd date field; NULL when absent, null or not such a date."""
    text = P.as_text(v, name)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def bad_dates(v):
    """True when a date field has a non-null value that is not a yyyy-MM-dd date."""
    bad = None
    for name in DATE_FIELDS:
        term = (P.field(v, name).isNotNull() & ~P.is_null_value(v, name) & iso_date(v, name).isNull())
        bad = term if bad is None else bad | term
    return bad


def member_values(v):
    """The editable member columns read from a body, in table order."""
    out = []
    for c in MEMBER_FIELDS:
        if c in ("memberPlanId", "homeLocationId"):
            out.append(P.as_id(v, c).alias(c))
        elif c in DATE_FIELDS:
            out.append(iso_date(v, c).alias(c))
        else:
            out.append(P.as_js_string(v, c).alias(c))
    return out


def update_members(members: DataFrame, requests: DataFrame) -> ChangeResult:
    """Overwrite every editable member column as sent; absent or null values become NULL."""
    v = F.col("v")
    r = mark_existing(requests.withColumn("_mid", P.as_id(v, "memberId")), members, [("_mid", "memberId")])
    j = with_status(r, (~F.col("_known"), NOT_FOUND), (bad_dates(v), INVALID))
    cols = MEMBER_FIELDS + ["isActive"]
    edits = accepted(j).select("request_id", F.col("_mid").alias("memberId"), *member_values(v),
                               F.when(P.kind_of(P.field(v, "isActive")) == "BOOLEAN",
                                      P.as_bool(v, "isActive")).alias("isActive"))
    last = latest_per_key(edits, "memberId", cols)
    return ChangeResult({"members": overwrite(members, "memberId", last, cols)}, outcomes(j),
                        edits={"members": Edits("memberId", edits, cols)})


def enroll_members(members: DataFrame, member_accounts: DataFrame, requests: DataFrame) -> ChangeResult:
    """Enrol members, always active whatever the request says, each linked to the body's tenant."""
    v = F.col("v")
    j = with_status(requests, (bad_dates(v), INVALID))
    ok = with_new_ids(accepted(j), members, "memberId")
    rows = ok.select("request_id", F.col("new_id").alias("memberId"), *member_values(v), F.lit(True).alias("isActive"))
    links = ok.select(F.col("new_id").alias("memberId"), P.as_id(v, "accountId").alias("accountId"))
    return ChangeResult({"members": insert(members, rows), "member_accounts": insert(member_accounts, links)},
                        outcomes(j, ok))


def record_attendance(check_ins: DataFrame, requests: DataFrame) -> ChangeResult:
    """Check-ins to append, with no duplicate or referential checks; the result table holds only new rows.

    Appending never rewrites the existing rows: callers add the returned rows to
    the attendance table in append mode.
    """
    v = F.col("v")
    r = requests.withColumn("_at", utc_instant(P.as_text(v, "attendanceDate")))
    j = with_status(r, (F.col("_at").isNull(), INVALID))
    ok = with_new_ids(accepted(j), check_ins, "attendanceId")
    rows = ok.select("request_id", F.col("new_id").alias("attendanceId"), P.as_id(v, "memberId").alias("memberId"),
                     P.as_id(v, "locationId").alias("locationId"), P.as_id(v, "eventId").alias("eventId"),
                     F.col("_at").alias("attendanceDate"))
    return ChangeResult({"check_ins_appended": rows}, outcomes(j, ok))
