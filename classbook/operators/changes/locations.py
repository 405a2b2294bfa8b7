"""Changes to studios: create (trimmed) and edit (as sent)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.functions import payload as P
from classbook.functions.text import js_trim
from classbook.operators.changes.base import (ChangeResult, Edits, INVALID, NOT_FOUND, accepted, insert, with_status,
                                              latest_per_key, mark_existing, outcomes, overwrite,
                                              with_new_ids)

LOCATION_TEXT = ["locationName", "locationAddress", "locationCity", "locationState", "locationZip",
                 "locationPhone", "locationEmail"]


def add_locations(locations: DataFrame, requests: DataFrame) -> ChangeResult:
    """Create studios; all seven text fields must be text and are trimmed of white space at both ends."""
    v = F.col("v")
    missing = None
    for c in LOCATION_TEXT:
        term = P.as_text(v, c).isNull()
        missing = term if missing is None else missing | term
    j = with_status(requests, (missing, INVALID))
    ok = with_new_ids(accepted(j), locations, "locationId")
    rows = ok.select("request_id", F.col("new_id").alias("locationId"), P.as_id(v, "accountId").alias("accountId"),
                     *[js_trim(P.as_text(v, c)).alias(c) for c in LOCATION_TEXT],
                     F.lit(True).alias("isActive"), F.lit("API Location Insert").alias("createdBy"))
    return ChangeResult({"locations": insert(locations, rows)}, outcomes(j, ok))


EDIT_COLUMNS = LOCATION_TEXT + ["isActive", "updatedBy"]


def update_locations(locations: DataFrame, requests: DataFrame) -> ChangeResult:
    """Overwrite studio text and status as sent (untrimmed); absent or null values become NULL."""
    v = F.col("v")
    r = mark_existing(requests.withColumn("_lid", P.as_id(v, "locationId")), locations, [("_lid", "locationId")])
    j = with_status(r, (~F.col("_known"), NOT_FOUND))
    edits = accepted(j).select("request_id", F.col("_lid").alias("locationId"),
                               *[P.as_js_string(v, c).alias(c) for c in LOCATION_TEXT],
                               P.as_bool(v, "isActive").alias("isActive"),
                               F.lit("API Location Update").alias("updatedBy"))
    last = latest_per_key(edits, "locationId", EDIT_COLUMNS)
    return ChangeResult({"locations": overwrite(locations, "locationId", last, EDIT_COLUMNS)}, outcomes(j),
                        edits={"locations": Edits("locationId", edits, EDIT_COLUMNS)})
