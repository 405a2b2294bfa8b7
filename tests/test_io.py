"""Logs, JSON, ingestion, the relational connector and the weekly publication."""

import datetime as dt
import json
import os
import tempfile

import pytest

from classbook.plans import schedule_jobs
from classbook.plans.ingest import ingest_tables
from classbook.sources.logs import log_lines, parse_log_lines, write_log_lines
from classbook.sources.tables import SchemaMismatch
from tests.oracle import spark_rows

REQ = "request_id BIGINT, receivedAt TIMESTAMP, route STRING, actor STRING, body STRING"


def log_requests(spark, bodies):
    at = dt.datetime(2024, 1, 6, 2, 47, 15, 594000)
    return spark.createDataFrame([(i + 1, at, "/api/logger", "web", b) for i, b in enumerate(bodies)], REQ)


def test_log_levels_and_line_format(spark):
    # Made-up client log bodies covering each level and odd message/error shapes.
    bodies = [
        '{"level": "error", "message": "Render error", "error": {"z": 1, "a": "é\\n"}}',
        '{"level": "warn", "message": null}',
        '{"level": "info", "message": 42, "error": null}',
        '{"level": "debug", "message": "x"}',
        '{"level": "fatal", "message": "x"}',
        '{"level": "INFO", "message": "x"}',
        '{"message": "x"}',
        '{"level": "info", "message": {"b": 1, "a": [1, 2]}, "error": "boom"}',
        '{"level": "warn", "message": "n", "error": 1e2}',
        '{"level": "warn", "message": "n", "error": 1e20}',
        "not json",
    ]
    got = sorted((r.request_id, r.sink, r.line) for r in log_lines(log_requests(spark, bodies)).collect())
    stamp = "2024-01-06T02:47:15.594Z"
    assert got == [
        (1, "combined", f'{stamp} [error]: Render error: {{"z":1,"a":"é\\n"}}'),
        (1, "error", f'{stamp} [error]: Render error: {{"z":1,"a":"é\\n"}}'),
        (2, "combined", f"{stamp} [warn]: null: undefined"),
        (3, "combined", f"{stamp} [info]: 42: null"),
        (8, "combined", f'{stamp} [info]: {{"b":1,"a":[1,2]}}: "boom"'),
        (9, "combined", f"{stamp} [warn]: n: 100"),
        (10, "combined", f"{stamp} [warn]: n: 100000000000000000000"),
    ]


def test_log_lines_round_trip_through_text(spark):
    bodies = ['{"level": "error", "message": "Save failed", "error": {"errorMessage": "Request failed with '
              'status code 503"}}', '{"level": "info", "message": "status code abc then status code 7"}']
    out = tempfile.mkdtemp(prefix="logs-")
    write_log_lines(log_lines(log_requests(spark, bodies)), os.path.join(out, "logs"))
    text = spark.read.option("recursiveFileLookup", "true").text(os.path.join(out, "logs"))
    extra = spark.createDataFrame([("garbage line",), ("2024-01-06T02:47:15Z [info]: no millis",)], "value STRING")
    parsed = sorted((r.level, r.status, r.message) for r in parse_log_lines(text.unionByName(extra)).collect())
    assert parsed == [
        ("error", 503, 'Save failed: {"errorMessage":"Request failed with status code 503"}'),
        ("error", 503, 'Save failed: {"errorMessage":"Request failed with status code 503"}'),
        ("info", None, "status code abc then status code 7: undefined"),
    ]


def test_ingest_counts_and_quarantine(spark, data_root):
    d = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="ingest-")
    counts = {r.table_name: r for r in ingest_tables(spark, d, os.path.join(out, "run")).collect()}
    assert len(counts) == 12
    for name, r in counts.items():
        assert r.rows_read == r.rows_written + r.rows_quarantined
        assert r.rows_read == spark.read.parquet(os.path.join(d, f"{name}.parquet")).count()
    q = spark.read.parquet(os.path.join(out, "run", "quarantine"))
    assert q.count() == sum(r.rows_quarantined for r in counts.values())


def test_schema_mismatch_stops_ingest(spark, tmp_path):
    bad = tmp_path / "tables"
    spark.range(3).selectExpr("cast(id as int) as accountId", "'x' as accountCode").write.parquet(
        str(bad / "accounts.parquet"))
    with pytest.raises(SchemaMismatch):
        ingest_tables(spark, str(bad), str(tmp_path / "out"), tables=["accounts"])
    assert not (tmp_path / "out").exists()


def test_publish_replaces_the_week_and_reads_back(spark, sf001):
    first = spark_rows(schedule_jobs.publish_weekly_schedule_job(spark, sf001))
    again = schedule_jobs.publish_weekly_schedule_job(spark, sf001)
    direct = schedule_jobs.main_schedule_job(spark, sf001)
    assert first == spark_rows(direct) == spark_rows(again)
    files = [f for f in again.inputFiles()]
    assert any("tenant=" in f for f in files) and len({f.split("version=")[1].split("/")[0] for f in files}) == 1
    line = spark.read.text(files[0]).first().value
    assert set(json.loads(line)) == set(direct.columns)


def test_upload_manifest_names_and_urls(spark, tmp_path):
    import time

    from classbook.sources.uploads import upload_manifest

    folder = tmp_path / "uploads"
    folder.mkdir()
    # Made-up upload files for the test.
    (folder / "IMG 1.jpg").write_bytes(b"x" * 10)
    (folder / "notes.txt").write_bytes(b"abc")
    stamp = 1_700_000_000
    os.utime(folder / "IMG 1.jpg", (stamp, stamp))
    rows = {r.original_name: r for r in upload_manifest(spark, str(folder)).collect()}
    assert set(rows) == {"IMG 1.jpg", "notes.txt"}
    img = rows["IMG 1.jpg"]
    assert (img.stored_name, img.url, img.size) == ("1700000000000-IMG 1.jpg", "/uploads/1700000000000-IMG 1.jpg", 10)
    assert rows["notes.txt"].size == 3 and rows["notes.txt"].stored_name.endswith("-notes.txt")
    assert abs(int(rows["notes.txt"].stored_name.split("-")[0]) / 1000 - time.time()) < 3600
