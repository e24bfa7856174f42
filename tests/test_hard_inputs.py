"""Long, repeated and malformed inputs made up for these tests."""

from __future__ import annotations

from arbora.operators import profiling
from arbora.operators.dataflow import top_tokens, word_count
from arbora.plans.tables import ingest_call_records
from arbora.sources import calls
from arbora.streaming.profile import read_profile, start_profile_stream

VALID = "17;h;v;2016-04-01 10:00:00;1;5;t;9;op;{cell};c2;voice"


def call_lines(spark, rows):
    return spark.createDataFrame(rows, calls.CALL_LINE_SCHEMA)


def test_very_long_lines(spark):
    line = VALID.format(cell="c1") + ";x" * 100_000
    assert calls.call_records(call_lines(spark, [("f", 1, line)])).count() == 1
    spaced = spark.createDataFrame([("a" + " " * 100_000 + "b  ",)], "line string")
    assert word_count(spaced).where("word = ''").first()["n"] == 99_999


def test_empty_cells_never_match_and_inner_line_breaks_go(spark):
    cells = calls.cell_regions(spark.createDataFrame([(1, ";5"), (2, "c2;1\r2"), (3, "c1;3\r")], "line_no long, line string"))
    assert {(r.cell, r.region) for r in cells.collect()} == {("", 5), ("c2", 12), ("c1", 3)}
    records = calls.call_records(call_lines(spark, [("f", 1, VALID.format(cell="")), ("f", 2, VALID.format(cell="c1"))]))
    assert [r.line_no for r in profiling.known_cell_records(records, cells).collect()] == [2]
    assert [r.line_no for r in profiling.lookup_region(records, cells).collect()] == [2]


def test_ingest_of_malformed_lines_alone(spark, tmp_path):
    call_lines(spark, [("f", 1, "bad"), ("f", 2, "")]).write.parquet(str(tmp_path / "in"))
    table = ingest_call_records(spark, str(tmp_path / "in"), str(tmp_path / "records"), str(tmp_path / "errors"))
    assert table.count() == 0
    assert spark.read.parquet(str(tmp_path / "errors")).count() == 2


def test_a_record_delivered_in_two_batches_counts_once(spark, tmp_path):
    cells = spark.createDataFrame([("c1", 3)], "cell string, region int")
    places = [str(tmp_path / x) for x in ("in", "profile", "errors", "checkpoint")]
    for _ in range(2):
        call_lines(spark, [("f", 1, VALID.format(cell="c1"))]).write.mode("append").parquet(places[0])
        start_profile_stream(spark, places[0], cells, *places[1:]).awaitTermination()
    assert [r.n for r in read_profile(spark, places[1]).collect()] == [1]


def test_frequent_tokens_with_more_tokens_than_are_tracked(spark):
    rare = spark.range(50_000).selectExpr("concat('r', id) as line")
    common = spark.range(10_000).selectExpr("concat('c', id % 10) as line")
    found = {r.word: r.n_est for r in top_tokens(rare.union(common), 10, 2_000).collect()}
    assert found.keys() == {f"c{k}" for k in range(10)}
    assert all(abs(n - 1_000) <= 60_000 * 3.5 / 2_000 for n in found.values())
