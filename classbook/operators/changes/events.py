"""Changes to class types: create, edit and deactivate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.functions import payload as P
from classbook.operators.changes.base import (ChangeResult, Edits, INVALID, NOT_FOUND, accepted, insert, with_status,
                                              latest_per_key, mark_existing, outcomes, overwrite,
                                              with_new_ids)


def add_events(class_types: DataFrame, requests: DataFrame) -> ChangeResult:
    """Create class types, reading loose flags, counts and prices with the API's loose-typing rules.

    Counts and prices must have a numeric reading ('' is 0). ``isActive`` is true
    for '' but false when absent; counts and prices are kept when their flag is off.
    """
    v = F.col("v")
    r = (requests.withColumn("_count", P.leading_int(v, "reservationCount"))
         .withColumn("_cost", P.leading_money(v, "costToAttend")))
    j = with_status(r, (F.col("_count").isNull() | F.col("_cost").isNull(), INVALID))
    ok = with_new_ids(accepted(j), class_types, "eventId")
    rows = ok.select(
        "request_id", F.col("new_id").alias("eventId"), P.as_id(v, "accountId").alias("accountId"),
        P.as_js_string(v, "eventName").alias("eventName"),
        P.as_js_string(v, "eventDescription").alias("eventDescription"),
        P.truthy(v, "isReservation", if_empty=False).alias("isReservation"),
        F.col("_count").alias("reservationCount"),
        P.truthy(v, "isCostToAttend", if_empty=False).alias("isCostToAttend"),
        F.col("_cost").alias("costToAttend"),
        P.truthy(v, "isActive", if_empty=True).alias("isActive"),
        F.lit("API event Insert").alias("createdBy"))
    return ChangeResult({"class_types": insert(class_types, rows)}, outcomes(j, ok))


def _name_rule(v, preferred: str, fallback: str, default: str, preferred_is_primary: bool):
    """The edit form's name fallback: one field wins unless absent or null, an empty value gets a default."""
    first, second = (preferred, fallback) if preferred_is_primary else (fallback, preferred)
    f = P.field(v, first)
    missing = f.isNull() | F.coalesce(F.is_variant_null(f), F.lit(False))
    chosen_empty = ~P.truthy(v, first)
    return (F.when(missing, P.as_js_string(v, second))
            .when(chosen_empty, F.lit(default))
            .otherwise(P.as_js_string(v, first)))


EDIT_COLUMNS = ["eventName", "eventDescription", "isReservation", "reservationCount", "isCostToAttend",
                "costToAttend", "isActive", "updatedBy", "updatedOn"]


def update_events(class_types: DataFrame, requests: DataFrame) -> ChangeResult:
    """Edit class types (matched on eventId alone) with the edit form's fallback rules.

    Name: eventName, or existingEventName when eventName is absent or null;
    description: existingEventDescription, or eventDescription when that is
    absent or null; an empty chosen value becomes a default text. Absent flags
    are false except isActive; absent numbers are 0; a count or price is zeroed
    when its flag is off.
    """
    v = F.col("v")
    r = mark_existing(requests.withColumn("_eid", P.as_id(v, "eventId")), class_types, [("_eid", "eventId")])
    count_present = P.field(v, "reservationCount").isNotNull()
    cost_present = P.field(v, "costToAttend").isNotNull()
    r = (r.withColumn("_count", F.when(count_present, P.leading_int(v, "reservationCount")).otherwise(F.lit(0)))
         .withColumn("_cost", F.when(cost_present, P.leading_money(v, "costToAttend"))
                     .otherwise(F.lit(0).cast("decimal(10,2)"))))
    j = with_status(r, (~F.col("_known"), NOT_FOUND),
               (F.col("_count").isNull() | F.col("_cost").isNull(), INVALID))
    ok = accepted(j)
    is_res = P.truthy(v, "isReservation")
    is_cost = P.truthy(v, "isCostToAttend")
    edits = ok.select(
        "request_id", F.col("_eid").alias("eventId"),
        _name_rule(v, "eventName", "existingEventName", "defaultEventName", True).alias("eventName"),
        _name_rule(v, "eventDescription", "existingEventDescription", "defaultEventDescription", False)
        .alias("eventDescription"),
        is_res.alias("isReservation"),
        F.when(is_res, F.col("_count")).otherwise(F.lit(0)).alias("reservationCount"),
        is_cost.alias("isCostToAttend"),
        F.when(is_cost, F.col("_cost")).otherwise(F.lit(0).cast("decimal(10,2)")).alias("costToAttend"),
        P.truthy(v, "isActive", if_absent=True).alias("isActive"),
        F.lit("API Event Update").alias("updatedBy"),
        F.col("receivedAt").alias("updatedOn"))
    last = latest_per_key(edits, "eventId", EDIT_COLUMNS)
    return ChangeResult({"class_types": overwrite(class_types, "eventId", last, EDIT_COLUMNS)}, outcomes(j),
                        edits={"class_types": Edits("eventId", edits, EDIT_COLUMNS)})


def deactivate_events(class_types: DataFrame, requests: DataFrame) -> ChangeResult:
    """Soft-delete class types matched on account and id; they vanish from every schedule."""
    v = F.col("v")
    r = requests.withColumn("_aid", P.as_id(v, "accountId")).withColumn("_eid", P.as_id(v, "eventId"))
    r = mark_existing(r, class_types, [("_aid", "accountId"), ("_eid", "eventId")])
    j = with_status(r, (~F.col("_known"), NOT_FOUND))
    ok = accepted(j).select("request_id", F.col("_eid").alias("eventId"),
                            F.lit(False).alias("isActive"), F.lit("API event Delete").alias("updatedBy"),
                            F.col("receivedAt").alias("updatedOn"))
    cols = ["isActive", "updatedBy", "updatedOn"]
    last = latest_per_key(ok, "eventId", cols)
    return ChangeResult({"class_types": overwrite(class_types, "eventId", last, cols)}, outcomes(j),
                        edits={"class_types": Edits("eventId", ok, cols)})
