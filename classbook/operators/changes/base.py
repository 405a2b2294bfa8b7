"""Shared pieces of the batch changes: outcomes, latest-wins and id allocation."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classbook.operators.lookups import (BROADCAST_KEYS, CREATED_BY, broadcast_if_small, created_by, named_in)
from classbook.operators.ordering import allocate_ids, max_id
from classbook.schemas import DUPLICATE, INVALID, NOT_FOUND, OK
from classbook.session import checkpoint_root


@dataclass
class Edits:
    """Accepted column edits of one table: ``rows`` holds ``key``, request_id and the edited ``columns``."""

    key: str
    rows: DataFrame
    columns: list[str]


@dataclass
class ChangeResult:
    """New tables by name, the outcome of every request, side outputs, and the edits behind overwritten tables.

    ``edits`` lets a caller that applies several routes merge their edits of
    one table by request order (see ``merge_edits``) instead of chaining them.
    """

    tables: dict[str, DataFrame]
    outcomes: DataFrame
    extras: dict[str, DataFrame] = field(default_factory=dict)
    edits: dict[str, Edits] = field(default_factory=dict)


def status_of(*checks: tuple[Column, str]) -> Column:
    """The first failing check's status, ``ok`` when none fails; a non-object body is invalid."""
    out = F.when(~F.col("is_object"), F.lit(INVALID))
    for cond, status in checks:
        out = out.when(F.coalesce(cond, F.lit(False)), F.lit(status))
    return out.otherwise(F.lit(OK))


def with_status(requests: DataFrame, *checks: tuple[Column, str]) -> DataFrame:
    """Requests with a ``status`` column, materialised once so every output sees the same statuses."""
    checkpoint_root(requests.sparkSession)
    return requests.withColumn("status", status_of(*checks)).checkpoint(eager=True)


def outcomes(checked: DataFrame, new_ids: DataFrame | None = None) -> DataFrame:
    """(request_id, status, new_id) for every request; ``new_ids`` holds (request_id, new_id) of inserts."""
    base = checked.select("request_id", "status")
    if new_ids is None:
        return base.withColumn("new_id", F.lit(None).cast("bigint"))
    return base.join(new_ids.select("request_id", "new_id"), "request_id", "left")


def accepted(checked: DataFrame) -> DataFrame:
    """The requests whose status is ok."""
    return checked.where(F.col("status") == F.lit(OK))


def latest_per_key(df: DataFrame, key: str | list[str], cols: list[str], by: str = "request_id") -> DataFrame:
    """The row with the largest ``by`` per key: (key..., cols...).

    A ``max`` of a struct led by ``by`` aggregates partially on the map side, so
    a key with many requests costs one row per task before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.max(F.struct(F.col(by).alias("_by"), *[F.col(c) for c in cols])).alias("_last")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


def first_per_key(df: DataFrame, key: str | list[str], by: str = "request_id") -> DataFrame:
    """(key..., first) with the smallest ``by`` per key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.min(by).alias("_first"))


def overwrite(table: DataFrame, key: str, changes: DataFrame, cols: list[str]) -> DataFrame:
    """Replace ``cols`` of rows whose ``key`` appears in ``changes`` (one row per key); others unchanged.

    A matched marker decides, not ``coalesce``, so a change to NULL is kept.
    """
    ch = changes.select(F.col(key).alias("_ck"), *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn(
        "_hit", F.lit(True))
    ch = broadcast_if_small(ch)
    j = table.join(ch, table[key] == ch["_ck"], "left")
    out = []
    for c in table.columns:
        if c in cols:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(
                table.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def merge_edits(table: DataFrame, edits: list[Edits]) -> DataFrame:
    """Apply edits of several routes to ``table``: per row and column the latest request wins.

    The edits are stacked with a "set" flag per column and reduced per key with
    ``max_by`` ordered by request_id, which aggregates partially before the
    shuffle; the result replaces exactly the columns some request set.
    """
    key = edits[0].key
    columns = []
    for e in edits:
        columns += [c for c in e.columns if c not in columns]
    parts = []
    for e in edits:
        sel = [F.col(key), F.col("request_id")]
        for c in columns:
            dtype = table.schema[c].dataType
            if c in e.columns:
                sel += [F.col(c).cast(dtype).alias(c), F.lit(True).alias(f"_set_{c}")]
            else:
                sel += [F.lit(None).cast(dtype).alias(c), F.lit(False).alias(f"_set_{c}")]
        parts.append(e.rows.select(*sel))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    merged = stacked.groupBy(key).agg(
        *[F.max_by(F.col(c), F.when(F.col(f"_set_{c}"), F.col("request_id"))).alias(f"_new_{c}") for c in columns],
        *[F.max(F.col(f"_set_{c}")).alias(f"_set_{c}") for c in columns])
    merged = broadcast_if_small(merged.withColumnRenamed(key, "_ck").withColumn("_hit", F.lit(True)))
    j = table.join(merged, table[key] == merged["_ck"], "left")
    out = []
    for c in table.columns:
        if c in columns:
            out.append(F.when(F.coalesce(F.col(f"_set_{c}"), F.lit(False)), F.col(f"_new_{c}"))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def insert(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` plus ``rows`` cast to the table's schema (missing columns NULL).

    A table that tracks creation takes the rows' request_id for it.
    """
    source = {f.name: "request_id" if f.name == CREATED_BY else f.name for f in table.schema.fields}
    aligned = rows.select(*[
        (F.col(source[f.name]) if source[f.name] in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in table.schema.fields])
    return table.unionByName(aligned)


def with_new_ids(ok_requests: DataFrame, table: DataFrame, key: str, floor: int = 0) -> DataFrame:
    """Accepted requests with ``new_id`` = largest existing key + rank by request_id."""
    return allocate_ids(ok_requests, max_id(table, key, floor))


def mark_existing(requests: DataFrame, table: DataFrame, pairs: list[tuple[str, str]], flag: str = "_known"
                  ) -> DataFrame:
    """Requests with ``flag`` true when ``table`` has a row, older than the request, whose keys equal the request's.

    ``pairs`` maps request columns to table columns. Only the keys the batch
    names are looked up: the table's key columns are semi-joined to the small
    set of requested keys (which adaptive execution broadcasts), so the large
    table is filtered where it is read instead of being shuffled whole.
    """
    req_cols = [r for r, _ in pairs]
    keys = [f"_w{i}" for i in range(len(pairs))]
    wanted = requests.select(*[F.col(r).alias(f"_w{i}") for i, r in enumerate(req_cols)])
    keys = [f"_w{i}" for i in range(len(pairs))]
    rows = table.select(*[F.col(t).alias(f"_w{i}") for i, (_, t) in enumerate(pairs)], created_by(table).alias("_since"))
    found = named_in(rows, wanted).groupBy(*keys).agg(F.min("_since").alias("_since"))
    cond = None
    for i, r in enumerate(req_cols):
        term = requests[r] == found[f"_w{i}"]
        cond = term if cond is None else cond & term
    joined = requests.join(found, cond, "left")
    return joined.withColumn(flag, F.coalesce(F.col("_since") < F.col("request_id"), F.lit(False))).drop("_since", *keys)


def delete_rows(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Hard delete: ``table`` without the rows whose ``key`` is in ``keys``; no cascade, no rank compaction."""
    gone = broadcast_if_small(keys.select(key).where(F.col(key).isNotNull()).distinct(), BROADCAST_KEYS)
    return table.join(gone, key, "left_anti").select(*table.columns)


def replace_children(bridge: DataFrame, parents: DataFrame, rows: DataFrame, parent_key: str) -> DataFrame:
    """Drop every bridge row of the given parents and add their new rows (possibly none)."""
    dropped = broadcast_if_small(parents.select(parent_key).distinct(), BROADCAST_KEYS)
    kept = bridge.join(dropped, parent_key, "left_anti").select(*bridge.columns)
    return insert(kept, rows)


def empty_like(spark, ddl: str) -> DataFrame:
    """An empty DataFrame with the given DDL schema."""
    return spark.createDataFrame([], ddl)


__all__ = ["ChangeResult", "Edits", "merge_edits", "status_of", "with_status", "outcomes", "accepted",
           "latest_per_key", "first_per_key", "overwrite", "insert", "with_new_ids", "mark_existing", "delete_rows",
           "replace_children", "broadcast_if_small", "empty_like", "OK", "INVALID", "NOT_FOUND", "DUPLICATE"]
