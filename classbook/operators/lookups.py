"""Look up the rows that a batch of requests names, and only those that existed when a request arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest change sets broadcast to the tables they edit: full rows of edits, and key-only sets.
BROADCAST_ROWS = 200_000
BROADCAST_KEYS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows of a change set derived from
    a batch of requests, so it stays cheap; beyond the bound the join falls
    back to a shuffle join, planned by adaptive execution.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def named_in(table: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``table`` whose columns equal a row of ``keys`` (all its columns; rows with a NULL name nothing).

    ``keys`` comes from a batch of requests, so the large table is filtered where it is read.
    """
    return table.join(broadcast_if_small(keys.dropna().distinct(), BROADCAST_KEYS), keys.columns, "left_semi")


# In a table that several routes change: the request that created the row, NULL for older rows.
CREATED_BY = "_createdBy"
BEFORE_ALL = -(1 << 63)


def track_creation(table: DataFrame) -> DataFrame:
    """``table`` with a column for the request that creates a row, which ``insert`` fills in.

    Requests then find only rows that are older than they are.
    """
    return table.withColumn(CREATED_BY, F.lit(None).cast("bigint"))


def created_by(table: DataFrame) -> Column:
    """The request that created a row, or a number below every request id."""
    before = F.lit(BEFORE_ALL)
    return F.coalesce(F.col(CREATED_BY), before) if CREATED_BY in table.columns else before
