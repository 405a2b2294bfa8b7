"""Streams give the batch result exactly once, also across a stop and restart."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from classbook.sources.logs import log_lines
from classbook.sources.tables import read_table
from classbook.streaming.attendance import read_attendance, stream_attendance, with_month
from classbook.session import source_dir
from classbook.streaming.logs import read_streamed_lines, read_streamed_text, stream_logs
from classbook.streaming.visits import last_visits, read_last_visits, stream_last_visits
from tests.oracle import spark_rows


def _split(df, folder, parts, seed_col):
    """Write ``df`` as ``parts`` separate parquet folders' files, returning the file groups in order."""
    staged = os.path.join(folder, "staged")
    df.withColumn("_part", F.pmod(F.xxhash64(seed_col), F.lit(parts))).write.partitionBy("_part").parquet(staged)
    groups = []
    for p in range(parts):
        d = os.path.join(staged, f"_part={p}")
        groups.append([os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet")] if os.path.exists(d)
                      else [])
    return groups


def _arrive(files, source, tag):
    for i, f in enumerate(files):
        os.link(f, os.path.join(source, f"{tag}-{i}.parquet"))


def test_attendance_stream_restart_gives_each_row_once(spark, data_root):
    d = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="stream-att-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    check_ins = read_table(spark, d, "check_ins")
    groups = _split(check_ins, work, 3, "attendanceId")
    sink, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    _arrive(groups[0], source, "a")
    stream_attendance(spark, source, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    first = read_attendance(spark, sink).count()
    _arrive(groups[1] + groups[2], source, "b")
    stream_attendance(spark, source, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    stream_attendance(spark, source, sink, ckpt).awaitTermination()
    got = read_attendance(spark, sink)
    assert 0 < first < got.count()
    assert spark_rows(got) == spark_rows(with_month(check_ins))


def test_last_visits_for_any_split_and_order_with_a_stop(spark, data_root):
    """Made-up check-ins beside the stored ones: ties, late and repeated rows, and rows without member or date."""
    stored = read_table(spark, f"{data_root}/odd", "check_ins")
    extra = spark.createDataFrame([(10 ** 9 + i, m, loc, None, dt.datetime(2031, 1, day)) for i, (m, loc, day) in enumerate(
        [(5, 1, 2), (5, 2, 2), (5, None, 1), (None, 1, 3), (6, 4, 9)])] + [(10 ** 9 + 9, 6, 4, 4, None)], stored.schema)
    check_ins = stored.unionByName(extra).unionByName(extra)
    for seed, per_trigger in ((1, 1), (2, 3)):
        work = tempfile.mkdtemp(prefix="stream-last-")
        source, updates, ckpt = (os.path.join(work, n) for n in ("source", "updates", "ckpt"))
        os.makedirs(source)
        groups = _split(check_ins.withColumn("_order", F.rand(seed)).orderBy("_order").drop("_order"), work, 3, F.xxhash64("attendanceId", F.lit(seed)))
        assert read_last_visits(spark, updates).isEmpty()
        for i, group in enumerate(groups[::-1] if seed == 2 else groups):
            _arrive(group, source, f"f{i}")
            stream_last_visits(spark, source, updates, ckpt, max_files_per_trigger=per_trigger).awaitTermination()
        stream_last_visits(spark, source, updates, ckpt).awaitTermination()
        got = read_last_visits(spark, updates)
        assert spark_rows(got) == spark_rows(last_visits(check_ins))
        assert got.where("memberId = 5").first()[2:] == (10 ** 9 + 1, 2, None)
        assert got.count() == got.select("memberId").distinct().count() > 2


def test_a_stream_is_found_again_from_any_folder(spark, tmp_path, monkeypatch):
    before = source_dir(spark, "x", str(tmp_path))
    assert source_dir(spark, "x", f"file:{tmp_path}/") == before
    monkeypatch.chdir(tmp_path)
    assert source_dir(spark, "x", str(tmp_path)) == before != source_dir(spark, "x", "/elsewhere")


def test_log_stream_matches_batch(spark, data_root):
    d = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="stream-log-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    api = read_table(spark, d, "api_requests")
    groups = _split(api, work, 2, "request_id")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    _arrive(groups[0], source, "a")
    for q in stream_logs(spark, source, sink, ckpt):
        q.awaitTermination()
    _arrive(groups[1], source, "b")
    for q in stream_logs(spark, source, sink, ckpt, max_files_per_trigger=1):
        q.awaitTermination()
    want = log_lines(api)
    assert spark_rows(read_streamed_lines(spark, sink)) == spark_rows(want)
    text = read_streamed_text(spark, sink)
    assert spark_rows(text.select("value", "sink")) == spark_rows(want.select("line", "sink"))
