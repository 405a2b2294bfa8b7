"""JSON lines in and out, keeping NULL fields as API responses carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def row_json(df: DataFrame, key: str) -> DataFrame:
    """One JSON object per row with every column present, NULL as null; returns (key, json)."""
    return df.select(F.col(key), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def export_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write rows as JSON lines that keep NULL fields; dates as yyyy-MM-dd. ``path`` must not exist yet."""
    writer = df.write.mode("errorifexists").option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON lines written by ``export_json`` back with a declared schema."""
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)
