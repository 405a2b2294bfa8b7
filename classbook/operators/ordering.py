"""Global order without a single-task window.

``with_position`` numbers rows 1, 2, ... in a total order. A plain
``row_number()`` over an unpartitioned window moves every row into one task;
here the rows are range-partitioned and sorted within partitions, each row is
tagged with its partition and its index inside it, and a small table of
per-partition counts (one row per partition, so its size is bounded by the
partition count) supplies running offsets. The tagged rows are checkpointed
once so both passes see the same partitioning, even after a lost executor.

``allocate_ids`` numbers new surrogate keys by an integer request id without
any materialisation, using fixed-width id buckets instead of range bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classbook.session import checkpoint_root

_PART, _MONO, _OFFSET = "_pos_part", "_pos_mono", "_pos_offset"


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based BIGINT column ``name`` following ``order`` (make it a total order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_MONO, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    index = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    out = tagged.join(F.broadcast(offsets), _PART)
    return out.withColumn(name, (F.col(_OFFSET) + index + 1).cast("long")).drop(_PART, _MONO, _OFFSET)


def max_id(table: DataFrame, key: str, floor: int = 0) -> int:
    """The largest key in ``table`` (at least ``floor``); one scalar aggregate."""
    value = table.agg(F.max(key)).first()[0]
    return max(int(value) if value is not None else 0, floor)


def allocate_ids(requests: DataFrame, base: int, name: str = "new_id", by: str = "request_id",
                 then: list[Column] | None = None, width: int = 1 << 20, within: list[str] | None = None) -> DataFrame:
    """New keys ``base + rank`` for rows ranked 1, 2, ... by the integer ``by`` (then by ``then``).

    Rows are bucketed by ``by // width``; a window ranks rows inside each bucket
    and a table of per-bucket counts (one row per bucket) gives running
    offsets. With a unique ``by`` a bucket holds at most ``width`` keys, so no
    window partition grows with the data, and the ranks are the same however
    the input is partitioned. Everything stays lazy: no job runs until the
    result is used. With ``within``, ranks start anew for each value of those columns.
    """
    group = list(within or [])
    order = [F.col(by).asc()] + list(then or [])
    bucketed = requests.withColumn("_bucket", F.floor(F.col(by) / F.lit(width)))
    counts = bucketed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = bucketed.withColumn("_in", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
    out = ranked.join(offsets, [*group, "_bucket"])
    return out.withColumn(name, (F.lit(base) + F.col("_offset") + F.col("_in")).cast("long")).drop(
        "_bucket", "_offset", "_in")


def allocate_child_ids(rows: DataFrame, base: int, name: str, parent: str = "request_id", child: str = "locationId",
                       width: int = 1 << 20) -> DataFrame:
    """New keys ``base + rank`` for rows ranked by ``parent``, then by ``child`` (NULL first), without gaps.

    One parent may have very many rows. Its rows are ranked inside ranges of ``width`` child values; the ranges before
    them in the parent and the parents before it are added as counts. No window holds more rows than a range or than
    ``width`` parents, unless a parent repeats a child.
    """
    first = Window.unboundedPreceding, -1
    celled = rows.withColumn("_cell", F.coalesce(F.floor(F.col(child) / width), F.lit(-1 << 62)))
    cells = celled.groupBy(parent, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    in_parent = Window.partitionBy(parent).orderBy("_cell").rowsBetween(*first)
    cells = cells.withColumn("_before", F.coalesce(F.sum("_n").over(in_parent), F.lit(0)))
    parents = cells.groupBy(parent).agg(F.sum("_n").alias("_n")).withColumn("_bucket", F.floor(F.col(parent) / width))
    buckets = parents.groupBy("_bucket").agg(F.sum("_n").alias("_n"))
    earlier = buckets.select("_bucket", F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(*first)), F.lit(0)).alias("_earlier"))
    in_bucket = Window.partitionBy("_bucket").orderBy(parent).rowsBetween(*first)
    offsets = parents.withColumn("_start", F.coalesce(F.sum("_n").over(in_bucket), F.lit(0))).join(earlier, "_bucket").select(
        parent, (F.col("_start") + F.col("_earlier")).alias("_start"))
    ranked = celled.withColumn("_in", F.row_number().over(Window.partitionBy(parent, "_cell").orderBy(F.col(child).asc_nulls_first())))
    out = ranked.join(cells.drop("_n"), [parent, "_cell"]).join(offsets, parent)
    return out.withColumn(name, (F.lit(base) + F.col("_start") + F.col("_before") + F.col("_in")).cast("long")).drop(
        "_cell", "_before", "_start", "_in")
