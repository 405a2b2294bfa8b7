"""Typed reads of the gym tables.

Every table is one Parquet dataset under a folder. A read checks the file's
column names and types against the declared schema and fails on any
difference instead of casting silently; the check reads only file footers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from classbook.schemas import TABLE_DDL, schema_of


class SchemaMismatch(ValueError):
    """A stored table whose columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, _type_text(f.dataType)) for f in schema.fields]


def _type_text(dt: T.DataType) -> str:
    # TIMESTAMP_NTZ and TIMESTAMP are different types for this check.
    if isinstance(dt, T.StructType):
        return "struct<" + ",".join(f"{f.name}:{_type_text(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"array<{_type_text(dt.elementType)}>"
    return dt.simpleString()


def table_path(tables_dir: str, name: str) -> str:
    """Where a table's Parquet data lives in a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(name: str, found: T.StructType) -> None:
    """Raise SchemaMismatch unless ``found`` has the declared names and types, in order."""
    want = _shape(schema_of(name))
    got = _shape(found)
    if want != got:
        raise SchemaMismatch(f"table {name}: expected {want}, found {got}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One gym table with its declared schema; a stored schema that differs is an error."""
    df = spark.read.parquet(table_path(tables_dir, name))
    check_schema(name, df.schema)
    return df


def read_tables(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    """A mapping of table name to DataFrame for the named (default: all) gym tables."""
    return {n: read_table(spark, tables_dir, n) for n in (names or TABLE_DDL)}
