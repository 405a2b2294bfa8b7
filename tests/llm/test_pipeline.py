import os

import pytest

import corpus_pipeline
from tests.llm.helpers import documents


def test_the_stages_run_over_the_smallest_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    n = spark.read.parquet(f"{tables}/documents.parquet").count()
    rows = corpus_pipeline.run(spark, tables).collect()
    assert n / 4 < len(rows) < 2 * n and all(r.n_tokens > 0 for r in rows)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_every_stage_takes_an_empty_table(spark, data_root, name, stage):
    assert stage(spark, documents(spark, [(1, None)]).limit(0), os.path.join(data_root, "sf0.001")).count() == 0
