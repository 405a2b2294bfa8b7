"""What members owe for a month: membership renewals and paid classes."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classbook.operators.visits import visits_of


class Billing(NamedTuple):
    """Invoices of a month, and the renewals due that no plan or price was found for."""

    invoices: DataFrame
    unpriced: DataFrame


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """The first day of a month given as yyyy-MM, and that of the next one."""
    first = dt.date.fromisoformat(f"{month}-01")
    return first, (first + dt.timedelta(days=31)).replace(day=1)


def bill_members(members: DataFrame, lookups: DataFrame, check_ins: DataFrame, class_types: DataFrame, month: str) -> Billing:
    """One invoice per members row that owes something: memberId, plan_cost, class_fees and total.

    An active member whose renewal date lies in the month owes the price of the plan. Classes that cost something are
    owed by everyone who came, once a visit. A renewal without a known plan or price is billed as 0 and listed in
    ``unpriced`` with memberId, memberPlanId and renewalDate. Check-ins of unknown members are billed to nobody.
    """
    first, after = month_bounds(month)
    paid = class_types.where("isCostToAttend AND costToAttend IS NOT NULL").select("eventId", "costToAttend")
    fees = visits_of(check_ins, first, after).join(paid, "eventId").groupBy("memberId").agg(F.sum("costToAttend").alias("_fees"))

    plans = lookups.where("kind = 'plan'").select(F.col("lookupId").alias("memberPlanId"), F.col("cost").alias("_cost"))
    due = F.coalesce(F.col("isActive") & (F.col("renewalDate") >= F.lit(first)) & (F.col("renewalDate") < F.lit(after)), F.lit(False))
    renewals = members.select("memberId", "memberPlanId", "renewalDate", due.alias("_due")).join(plans, "memberPlanId", "left")

    def money(amount: Column, digits: int) -> Column:
        return F.coalesce(amount, F.lit(0)).cast(f"decimal({digits},2)")

    owed = renewals.join(fees, "memberId", "left").select(
        "memberId", money(F.when(F.col("_due"), F.col("_cost")), 10).alias("plan_cost"), money(F.col("_fees"), 20).alias("class_fees"))
    invoices = owed.where("plan_cost != 0 OR class_fees != 0").withColumn(
        "total", (F.col("plan_cost") + F.col("class_fees")).cast("decimal(20,2)"))
    return Billing(invoices, renewals.where("_due AND _cost IS NULL").select("memberId", "memberPlanId", "renewalDate"))
