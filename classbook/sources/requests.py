"""Change requests as received: route, actor, timing and a JSON body.

``requests_for`` selects one route and parses each body once into a VARIANT
column ``v`` with an ``is_object`` flag; every reader in
``classbook.functions.payload`` works on that column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.functions.payload import is_object, null_keys, object_keys, parse_body


def with_body(requests: DataFrame) -> DataFrame:
    """Requests with the parsed body ``v`` and ``is_object``."""
    return requests.withColumn("v", parse_body(F.col("body"))).withColumn("is_object", is_object(F.col("v")))


def requests_for(api_requests: DataFrame, *routes: str) -> DataFrame:
    """Requests of the given routes with parsed bodies; the route test reaches the scan."""
    return with_body(api_requests.where(F.col("route").isin(*routes)))


def parse_payloads(api_requests: DataFrame) -> DataFrame:
    """One row per request: request_id, route, is_object, keys and null_keys.

    ``keys`` lists the body's top-level keys in body order and ``null_keys`` the
    ones whose value is JSON null; both are NULL for a body that is not an object
    (empty, cut off, single-quoted or an array).
    """
    r = with_body(api_requests.select("request_id", "route", "body"))
    return r.select(
        "request_id", "route", "is_object",
        object_keys(F.col("body"), F.col("is_object")).alias("keys"),
        null_keys(F.col("body"), F.col("v"), F.col("is_object")).alias("null_keys"),
    )


def quarantine_bodies(api_requests: DataFrame) -> DataFrame:
    """Requests whose body is not a JSON object, as received, with a reason."""
    r = with_body(api_requests)
    return r.where(~F.col("is_object")).select(
        *api_requests.columns,
        F.when(F.col("v").isNull(), F.lit("malformed json")).otherwise(F.lit("not an object")).alias("reason"),
    )
