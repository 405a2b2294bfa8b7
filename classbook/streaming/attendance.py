"""Continuous append of the check-in feed to a month-partitioned attendance table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classbook.schemas import schema_of


def with_month(check_ins: DataFrame) -> DataFrame:
    """Check-ins with ``attendanceMonth`` (yyyy-MM of the UTC attendance time); rows are never dropped."""
    return check_ins.withColumn("attendanceMonth", F.date_format(F.col("attendanceDate"), "yyyy-MM"))


def read_check_in_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of check-ins arriving in ``source_dir`` as a stream with the declared schema."""
    reader = spark.readStream.schema(schema_of("check_ins")).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def stream_attendance(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                      file_glob: str = "*.parquet", available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending every arriving check-in to ``sink_dir``, partitioned by attendanceMonth.

    The file sink records each committed micro-batch in its own log and the
    checkpoint records the files already read, so a restart from the
    checkpoint neither loses nor repeats rows. ``available_now`` processes what
    is there and stops; otherwise the query keeps running.
    """
    rows = with_month(read_check_in_stream(spark, source_dir, file_glob, max_files_per_trigger))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).partitionBy("attendanceMonth"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink_dir)


def read_attendance(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The attendance table written by ``stream_attendance`` (committed files only)."""
    schema = "attendanceId BIGINT, memberId BIGINT, locationId BIGINT, eventId BIGINT, attendanceDate TIMESTAMP, " \
             "attendanceMonth STRING"
    return spark.read.schema(schema).parquet(sink_dir).select(
        "attendanceId", "memberId", "locationId", "eventId", "attendanceDate", "attendanceMonth")
