"""Stored tables and streams must count every input exactly once across
restarts, replays and re-runs. Inputs are small files written by the tests."""

import os
import tempfile

from pyspark.sql import functions as F

from arbora.operators import dataflow as flow
from arbora.operators import profiling as prof
from arbora.plans.tables import ingest_call_records, upsert_profile
from arbora.sources import calls
from arbora.streaming.profile import read_profile, start_profile_stream
from arbora.streaming.word_count import read_word_counts, start_word_count_stream

TEXT_FILES = {
    "a.txt": ["x y x", "", "  ", "y  z "],
    "b.txt": ["z", "x\tq", " c"],
    "c.txt": ["x x x", "café café"],
}

# Made-up call export lines for the test: valid, copied, late and malformed.
CALL_FILES = {
    "traffic_20160321_n000_00.csv": [
        (1, "1;;;2016-03-21 09:00:00;0;;;;;c1;c2;voice"),
        (2, "1;;;2016-03-21 10:00:00;0;;;;;c1;c2;voice"),
        (2, "1;;;2016-03-21 10:00:00;0;;;;;c1;c2;voice"),
        (3, "cell;garbage"),
    ],
    "traffic_20160404_n000_00.csv": [
        (1, "2;;;2016-04-02 23:00:00;2;;;;;c2;c1;sms"),
        (2, "2;;;2016-04-04 08:00:00;1;;;;;zz;c1;sms"),
    ],
    "traffic_20160418_n000_00.csv": [
        (1, "1;;;2016-04-18 12:00:00;1;;;;;c1;c2;voice"),
        (2, "1;;;2016-04-18 12:00:00;1;;;;;c1;c2;voice"),
    ],
}
CELLS = [(1, "c1;3"), (2, "c2;4")]


def _tmp():
    return tempfile.mkdtemp(prefix="arbora-test-")


def _write_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_word_count_stream_survives_restarts(spark):
    base = _tmp()
    source, table, ckpt = f"{base}/in", f"{base}/counts", f"{base}/ckpt"
    for name, lines in sorted(TEXT_FILES.items()):
        _write_text(source, name, lines)
        start_word_count_stream(spark, source, table, ckpt, max_files_per_trigger=1).awaitTermination()
    start_word_count_stream(spark, source, table, ckpt).awaitTermination()
    got = {r["word"]: r["n"] for r in read_word_counts(spark, table).collect()}
    rows = [(n, i, line) for n, ls in TEXT_FILES.items() for i, line in enumerate(ls)]
    expected = {r["word"]: r["n"] for r in flow.word_count(spark.createDataFrame(rows, "file string, line_no long, line string")).collect()}
    assert got == expected


def _call_frame(spark, names):
    rows = [(n, ln, line) for n in names for ln, line in CALL_FILES[n]]
    return spark.createDataFrame(rows, calls.CALL_LINE_SCHEMA)


def _expected_profile(spark):
    lines = _call_frame(spark, sorted(CALL_FILES))
    cells = calls.cell_regions(spark.createDataFrame(CELLS, calls.CELL_LINE_SCHEMA))
    profile = prof.activity_profile(prof.lookup_region(calls.call_records(lines), cells))
    return sorted(map(tuple, profile.select(*prof.PROFILE_COLUMNS).collect()))


def test_profile_stream_survives_restarts(spark):
    base = _tmp()
    cells = calls.cell_regions(spark.createDataFrame(CELLS, calls.CELL_LINE_SCHEMA))
    for name in sorted(CALL_FILES):
        _call_frame(spark, [name]).coalesce(1).write.mode("append").parquet(f"{base}/in")
        start_profile_stream(spark, f"{base}/in", cells, f"{base}/profile", f"{base}/bad", f"{base}/ckpt").awaitTermination()
    got = sorted(map(tuple, read_profile(spark, f"{base}/profile").select(*prof.PROFILE_COLUMNS).collect()))
    assert got == _expected_profile(spark)
    assert spark.read.parquet(f"{base}/bad").count() == 1


def _write_small_exports(spark, base):
    """Made-up exports of one call each."""
    rows = [(f"traffic_{k:03d}.csv", 1, f"{k};;;2016-03-21 09:00:00;0;;;;;c1;c2;voice") for k in range(40)]
    spark.createDataFrame(rows, calls.CALL_LINE_SCHEMA).repartition(40).write.parquet(f"{base}/in")
    spark.createDataFrame(CELLS, calls.CELL_LINE_SCHEMA).write.parquet(f"{base}/cells")


def test_small_exports_share_a_micro_batch(spark):
    base = _tmp()
    _write_small_exports(spark, base)
    cells = calls.cell_regions(spark.read.parquet(f"{base}/cells"))
    start_profile_stream(spark, f"{base}/in", cells, f"{base}/profile", f"{base}/bad", f"{base}/ckpt").awaitTermination()
    assert len([d for d in os.listdir(f"{base}/profile") if d.startswith("batch_id=")]) == 1
    assert sorted((r.user_id, r.n) for r in read_profile(spark, f"{base}/profile").collect()) == [(k, 1) for k in range(40)]


def test_upsert_of_many_exports_takes_few_batches(spark):
    base = _tmp()
    _write_small_exports(spark, base)
    stored = upsert_profile(spark, f"{base}/in", f"{base}/cells", f"{base}/table", batch_files=1)
    assert len(os.listdir(f"{base}/table/profile")) <= 8
    assert sorted((r.user_id, r.n) for r in stored.collect()) == [(k, 1) for k in range(40)]


def test_upsert_resumes_without_double_counting(spark):
    base = _tmp()
    _call_frame(spark, sorted(CALL_FILES)).write.parquet(f"{base}/calls")
    spark.createDataFrame(CELLS, calls.CELL_LINE_SCHEMA).write.parquet(f"{base}/cells")
    upsert_profile(spark, f"{base}/calls", f"{base}/cells", f"{base}/table", batch_files=1, max_batches=1)
    upsert_profile(spark, f"{base}/calls", f"{base}/cells", f"{base}/table", batch_files=1, max_batches=1)
    done = upsert_profile(spark, f"{base}/calls", f"{base}/cells", f"{base}/table", batch_files=2)
    again = upsert_profile(spark, f"{base}/calls", f"{base}/cells", f"{base}/table", batch_files=2)
    assert sorted(map(tuple, done.collect())) == _expected_profile(spark)
    assert sorted(map(tuple, again.collect())) == _expected_profile(spark)


def test_ingest_is_idempotent(spark):
    base = _tmp()
    _call_frame(spark, sorted(CALL_FILES)).write.parquet(f"{base}/calls")
    first = ingest_call_records(spark, f"{base}/calls", f"{base}/records", f"{base}/bad").count()
    second = ingest_call_records(spark, f"{base}/calls", f"{base}/records", f"{base}/bad")
    assert first == second.count() == 6
    assert second.filter(F.col("call_date") == F.to_date(F.lit("2016-04-02"))).count() == 1
    assert spark.read.parquet(f"{base}/bad").count() == 1
