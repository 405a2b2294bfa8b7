"""Questions about what was there at a moment, answered for many moments at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classbook.session import checkpoint_root


def _levels(span: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(max(span - 1, 0).bit_length()))).alias("_level")


def highest_open(spans: DataFrame, moments: DataFrame, first: int, last: int) -> DataFrame:
    """(moment, value) with the greatest ``value`` of the spans that are open at each moment.

    ``spans`` has opens, closes and value: a span is open at the whole numbers after ``opens`` and before ``closes``,
    and a NULL leaves that end open. ``moments`` has distinct whole numbers from ``first`` to ``last`` in ``moment``; one
    without an open span gives no row. Each span is cut into blocks whose length is a power of two and which start at a
    multiple of it, at most two a length. A moment lies in one block of each length, so an equality join finds every
    span that covers it, and only the greatest value of a block takes part. The work is in proportion to the rows times
    the number of lengths, however many spans are open at once.
    """
    size = last - first + 1
    cut = spans.select(
        F.greatest(F.coalesce(F.col("opens") + 1 - first, F.lit(0)), F.lit(0)).alias("_from"),
        F.least(F.coalesce(F.col("closes") - first, F.lit(size)), F.lit(size)).alias("_to"),
        "value").where("_from < _to")
    ends = cut.select("value", "_from", "_to", _levels(size)).select(
        "value", "_level",
        F.expr("shiftright(_from + shiftleft(1L, _level) - 1, _level)").alias("_left"),
        F.expr("shiftright(_to, _level)").alias("_right")).where("_left < _right")
    blocks = ends.select("value", "_level", F.explode(F.array(
        F.when(F.col("_left") % 2 == 1, F.col("_left")),
        F.when(F.col("_right") % 2 == 1, F.col("_right") - 1))).alias("_block")).where("_block IS NOT NULL")
    best = blocks.groupBy("_level", "_block").agg(F.max("value").alias("value"))
    within = moments.select("moment", _levels(size)).select(
        "moment", "_level", F.expr(f"shiftright(moment - {first}L, _level)").alias("_block"))
    return within.join(best, ["_level", "_block"]).groupBy("moment").agg(F.max("value").alias("value"))


def _twice_as_far(links: DataFrame) -> DataFrame:
    up = links.select(F.col("id").alias("parent"), F.col("parent").alias("_next"), F.col("amount").alias("_more"))
    return links.join(up, "parent", "left").select(
        "id", F.col("_next").alias("parent"), (F.col("amount") + F.coalesce("_more", F.lit(0))).alias("amount"))


def add_up_links(links: DataFrame) -> DataFrame:
    """(id, total): the sum of ``amount`` over a row and all rows that its ``parent`` links lead to.

    ``links`` has distinct ids; a row without a parent ends the chain, and links must not form a circle. A row joined to
    the one that its link now leads to covers twice the distance. That is done twice a round, so the rounds are half as
    many as the binary digits in the length of the longest chain.
    """
    checkpoint_root(links.sparkSession)
    here = links.select("id", "parent", "amount").checkpoint()
    while not here.where("parent IS NOT NULL").isEmpty():
        here = _twice_as_far(_twice_as_far(here)).checkpoint()
    return here.select("id", F.col("amount").alias("total"))
