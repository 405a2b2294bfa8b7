"""From raw documents to token files: drop poor texts, near copies and benchmark leaks, mix the sources, encode.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and returns the documents it
keeps, with the same columns; the last returns what the token files hold. ``run`` applies them to
the documents table, writing each step's result under the shared folder and reading it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classbook.llm.decontaminate import drop_leaks
from classbook.llm.mixing import repeat_by_mix
from classbook.llm.near_copies import keep_one_of_each
from classbook.llm.quality import keep_good
from classbook.llm.token_files import encode_documents
from classbook.session import work_dir

STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("source mixing", repeat_by_mix),
    ("token files", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
