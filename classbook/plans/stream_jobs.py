"""Streaming jobs over the folder of gym tables: the table files are the arriving input."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from classbook.session import prepare_session, source_dir, work_dir
from classbook.streaming.attendance import read_attendance, stream_attendance
from classbook.streaming.logs import read_streamed_lines, stream_logs
from classbook.streaming.visits import publish_last_visits, stream_last_visits


def stream_source(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str]:
    """(folder, file name filter) to stream a table from: its own folder, or its single file in ``tables_dir``."""
    path = os.path.join(tables_dir, f"{table}.parquet")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, "*.parquet"
    return tables_dir, f"{table}.parquet"


def stream_attendance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the check-in files into the month-partitioned attendance table; return it."""
    prepare_session(spark)
    place = source_dir(spark, "attendance_stream", tables_dir)
    source, file_glob = stream_source(spark, tables_dir, "check_ins")
    q = stream_attendance(spark, source, os.path.join(place, "table"), os.path.join(place, "checkpoint"),
                          file_glob=file_glob)
    q.awaitTermination()
    return read_attendance(spark, os.path.join(place, "table"))


def stream_last_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the front desk's table of last visits up to date with the check-in files that arrived; return it."""
    prepare_session(spark)
    place = source_dir(spark, "last_visits", tables_dir)
    source, file_glob = stream_source(spark, tables_dir, "check_ins")
    updates = os.path.join(place, "updates")
    stream_last_visits(spark, source, updates, os.path.join(place, "checkpoint"), file_glob=file_glob).awaitTermination()
    return publish_last_visits(spark, updates, work_dir(spark, "last_visits"))


def stream_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the client log requests into log lines by sink; return the lines."""
    prepare_session(spark)
    place = source_dir(spark, "log_stream", tables_dir)
    source, file_glob = stream_source(spark, tables_dir, "api_requests")
    for q in stream_logs(spark, source, os.path.join(place, "sink"), os.path.join(place, "checkpoint"),
                         file_glob=file_glob):
        q.awaitTermination()
    return read_streamed_lines(spark, os.path.join(place, "sink"))
