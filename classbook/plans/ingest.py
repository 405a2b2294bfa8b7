"""Typed ingestion of the raw gym tables with a quarantine for rows missing required values."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.schemas import REQUIRED_COLUMNS, TABLE_DDL
from classbook.sources.tables import read_table

QUARANTINE_DDL = "table_name STRING, reason STRING, row STRING"


def _failing(df: DataFrame, table: str):
    cond = None
    for c in REQUIRED_COLUMNS[table]:
        term = F.col(c).isNull()
        cond = term if cond is None else cond | term
    return cond


def ingest_tables(spark: SparkSession, tables_dir: str, out_dir: str, tables=None) -> DataFrame:
    """Check, copy and quarantine every table; returns (table_name, rows_read, rows_written, rows_quarantined).

    Every table's stored schema is checked first, so a mismatch stops the job
    before anything is written. Passing rows go unchanged to
    ``<out_dir>/tables/<table>``; failing rows go to ``<out_dir>/quarantine``
    as (table_name, reason, row as JSON), one folder per table. The required
    columns' IS NULL tests reach the Parquet scan, so the quarantine pass skips
    row groups without NULLs.
    """
    names = list(tables or TABLE_DDL)
    frames = {n: read_table(spark, tables_dir, n) for n in names}
    counts = []
    for name, df in frames.items():
        bad = _failing(df, name)
        df.where(~bad).write.mode("errorifexists").parquet(os.path.join(out_dir, "tables", name))
        missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS[name]])
        (df.where(bad)
         .select(F.lit(name).alias("table_name"), F.concat(F.lit("missing "), missing).alias("reason"),
                 F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
         .write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine", f"table_name={name}")))
        written = spark.read.parquet(os.path.join(out_dir, "tables", name)).count()
        held = spark.read.parquet(os.path.join(out_dir, "quarantine", f"table_name={name}")).count()
        counts.append((name, df.count(), written, held))
    return spark.createDataFrame(counts, "table_name STRING, rows_read BIGINT, rows_written BIGINT, "
                                         "rows_quarantined BIGINT")
