"""Continuous form of log routing: client log requests read as a stream become log lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classbook.schemas import schema_of
from classbook.sources.logs import LOGGER_ROUTE, log_lines


def read_request_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of requests arriving in ``source_dir`` as a stream."""
    reader = spark.readStream.schema(schema_of("api_requests")).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def stream_logs(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                file_glob: str = "*.parquet", available_now: bool = True,
                max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start turning streamed client log requests into log lines; returns the two running queries.

    Lines depend only on their own request, so micro-batch boundaries never
    change them. One query writes the lines as text, one folder per sink
    (``<sink_dir>/text/sink=...``); the other keeps (request_id, sink, line) as
    Parquet (``<sink_dir>/rows``). Both use the file sink, whose commit log
    makes every micro-batch land exactly once across restarts.
    """
    def lines():
        reqs = read_request_stream(spark, source_dir, file_glob, max_files_per_trigger)
        return log_lines(reqs.where(F.col("route") == F.lit(LOGGER_ROUTE)))

    def start(df, fmt, path, name):
        w = (df.writeStream.format(fmt).outputMode("append").partitionBy("sink")
             .option("checkpointLocation", os.path.join(checkpoint_dir, name)))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start(path)

    text = start(lines().select("sink", F.col("line").alias("value")), "text", os.path.join(sink_dir, "text"),
                 "text")
    rows = start(lines(), "parquet", os.path.join(sink_dir, "rows"), "rows")
    return [text, rows]


def read_streamed_lines(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The (request_id, sink, line) rows written by ``stream_logs``."""
    return spark.read.schema("request_id BIGINT, line STRING, sink STRING").parquet(
        os.path.join(sink_dir, "rows")).select("request_id", "sink", "line")


def read_streamed_text(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The text log lines with their sink (committed files only)."""
    return spark.read.text(os.path.join(sink_dir, "text"))
