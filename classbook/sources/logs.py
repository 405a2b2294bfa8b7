"""Server log lines: build them from client log requests, route them to sinks, parse them back.

A line is ``<UTC instant with ms>Z [<level>]: <message>: <error as JSON>``.
info, warn and error go to the combined log, error also to the error log;
debug is accepted but below the threshold; any other level is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classbook.functions import payload as P
from classbook.sources.requests import with_body

LOGGER_ROUTE = "/api/logger"
LEVELS = ["info", "warn", "error", "debug"]
THRESHOLD_LEVELS = ["info", "warn", "error"]
LINE_PATTERN = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3})Z \[([^\]]*)\]: (.*)$"


def _printed(body: Column, v: Column, name: str, quote_text: bool) -> Column:
    """How a body field is printed in a log line: undefined when absent, null for JSON null, JSON text otherwise.

    Text is printed as is (``quote_text`` False) or JSON-quoted. Objects and
    arrays keep their keys in body order, so they are taken from the raw body.
    """
    f = P.field(v, name)
    k = P.kind_of(f)
    nested = F.get_json_object(body, f"$.{name}")
    text = F.variant_get(f, "$", "string")
    number = F.try_variant_get(f, "$", "double")
    # The client language prints a whole double such as 1e2 as 100.
    whole = (k == "DOUBLE") & (F.abs(number) < F.lit(1e21)) & ((number % 1) == 0)
    return (F.when(f.isNull(), F.lit("undefined"))
            .when(k == "VOID", F.lit("null"))
            .when(whole, number.cast("decimal(38,0)").cast("string"))
            .when(k == "STRING", F.to_json(f) if quote_text else text)
            .when(k.startswith("OBJECT") | k.startswith("ARRAY"), nested)
            .otherwise(F.to_json(f)))


def log_lines(requests: DataFrame) -> DataFrame:
    """(request_id, sink, line) for client log requests; rejected and debug requests give no row."""
    r = with_body(requests.where(F.col("route") == F.lit(LOGGER_ROUTE)))
    v, body = F.col("v"), F.col("body")
    level = P.as_text(v, "level")
    stamp = F.date_format(F.col("receivedAt"), "yyyy-MM-dd'T'HH:mm:ss.SSS")
    line = F.concat(stamp, F.lit("Z ["), level, F.lit("]: "), _printed(body, v, "message", False), F.lit(": "),
                    _printed(body, v, "error", True))
    sinks = (F.when(level == "error", F.array(F.lit("combined"), F.lit("error")))
             .when(level.isin(*THRESHOLD_LEVELS), F.array(F.lit("combined"))))
    kept = r.where(F.col("is_object") & level.isin(*THRESHOLD_LEVELS))
    return kept.select("request_id", F.explode(sinks).alias("sink"), line.alias("line"))


def write_log_lines(lines: DataFrame, path: str) -> None:
    """Write lines as text files, one folder per sink (``sink=combined``, ``sink=error``); ``path`` is new."""
    lines.select("sink", F.col("line").alias("value")).write.mode("errorifexists").partitionBy("sink").text(path)


def parse_log_lines(text: DataFrame, column: str = "value") -> DataFrame:
    """(ts, level, message, status) from log lines; lines of another shape give no row.

    ``status`` is the integer right after the first 'status code ' in the message.
    """
    raw = F.col(column)
    parts = text.where(raw.rlike(LINE_PATTERN)).select(
        F.to_timestamp(F.regexp_extract(raw, LINE_PATTERN, 1), "yyyy-MM-dd'T'HH:mm:ss.SSS").alias("ts"),
        F.regexp_extract(raw, LINE_PATTERN, 2).alias("level"),
        F.regexp_extract(raw, LINE_PATTERN, 3).alias("message"))
    at = F.locate("status code ", F.col("message"))
    after = F.expr("substring(message, locate('status code ', message) + 12)")
    digits = F.regexp_extract(after, r"^([0-9]+)", 1)
    return parts.withColumn("status", F.when((at > 0) & (digits != ""), digits.try_cast("int")))


def read_logs(spark, path: str) -> DataFrame:
    """Parse every log line under ``path`` (all sink folders, read as plain text) into (ts, level, message, status)."""
    return parse_log_lines(spark.read.option("recursiveFileLookup", "true").text(path))
