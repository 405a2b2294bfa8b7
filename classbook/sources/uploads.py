"""Manifest of uploaded files: the stored name and the URL of each upload.

An upload is stored as ``<epoch ms>-<original name>`` and linked as
``/uploads/<stored name>``. Here the millisecond stamp is the file's
modification time, so the manifest can be rebuilt from the files themselves.
Only file metadata is read; the content column is pruned from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def upload_manifest(spark: SparkSession, folder: str, file_glob: str = "*") -> DataFrame:
    """(original_name, stored_name, url, size, modified) for every file under ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", file_glob)
             .option("recursiveFileLookup", "true").load(folder)
             .select("path", "modificationTime", "length"))
    original = F.url_decode(F.element_at(F.split(F.col("path"), "/"), -1))
    stored = F.concat(F.unix_millis(F.col("modificationTime")).cast("string"), F.lit("-"), original)
    return files.select(original.alias("original_name"), stored.alias("stored_name"),
                        F.concat(F.lit("/uploads/"), stored).alias("url"), F.col("length").alias("size"),
                        F.col("modificationTime").alias("modified"))
