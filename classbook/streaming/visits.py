"""When and where each member was last seen, kept up to date from the check-in feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classbook.session import path_exists
from classbook.streaming.attendance import read_check_in_stream

LAST_VISIT_DDL = "memberId BIGINT, last_visit TIMESTAMP, attendanceId BIGINT, locationId BIGINT, eventId BIGINT"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def last_visits(check_ins: DataFrame) -> DataFrame:
    """One row per member: the check-in with the latest attendanceDate, ties by the highest attendanceId.

    Works on a table and on a stream. Rows without a member or a date are ignored. The order of arrival doesn't matter
    and repeated rows change nothing, so a stream needs no watermark: it keeps one row per member, however late others come.
    """
    latest = F.max(F.struct("attendanceDate", "attendanceId", "locationId", "eventId")).alias("_last")
    return (check_ins.where("memberId IS NOT NULL AND attendanceDate IS NOT NULL").groupBy("memberId").agg(latest)
            .selectExpr("memberId", "_last.attendanceDate AS last_visit", "_last.attendanceId", "_last.locationId", "_last.eventId"))


def stream_last_visits(spark: SparkSession, source_dir: str, updates_dir: str, checkpoint_dir: str,
                       file_glob: str = "*.parquet", available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start following the feed: every batch of files adds the new last visits of the members in it to ``updates_dir``.

    The state, one row per member, is kept on disk with the checkpoint, so it may outgrow the executors' memory. A batch
    that is written twice after a failure does no harm, since readers take each member's latest visit.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    rows = last_visits(read_check_in_stream(spark, source_dir, file_glob, max_files_per_trigger))

    def add(batch: DataFrame, _: int) -> None:
        batch.write.mode("append").parquet(updates_dir)

    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_last_visits(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The front-desk table as of the last finished batch, one row per member."""
    if not path_exists(spark, updates_dir):
        return spark.createDataFrame([], LAST_VISIT_DDL)
    rows = spark.read.schema(LAST_VISIT_DDL).parquet(updates_dir)
    return last_visits(rows.withColumnRenamed("last_visit", "attendanceDate"))


def publish_last_visits(spark: SparkSession, updates_dir: str, out: str) -> DataFrame:
    """Write the front-desk table, one row per member, to the new folder ``out`` and return it."""
    read_last_visits(spark, updates_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
