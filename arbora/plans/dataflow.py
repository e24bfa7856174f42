"""Dataflow benchmark jobs over the integer bags and the text tables.

Functions named after a report take ``(spark, tables_dir)`` and return a
DataFrame; ``*_SQL`` constants state the same results in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.operators import dataflow as flow
from arbora.operators import nested
from arbora.session import read_table
from arbora.sources import generators

BAG_COLUMNS = ["dataset_id", "id", "value"]


def _bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "value_bags").select(*BAG_COLUMNS)


def filter_multiples(spark: SparkSession, tables_dir: str, divisor: int = flow.DEFAULT_DIVISOR) -> DataFrame:
    return flow.filter_multiples(_bags(spark, tables_dir), divisor)


def multiples_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter-and-count over the cached bag values (the cache is filled first)."""
    cached = flow.materialize(_bags(spark, tables_dir).select("value"))
    return flow.multiples_count(cached)


def bag_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow.bag_sum(_bags(spark, tables_dir))


def collect_bag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bag row, served from a filled cache."""
    return flow.materialize(_bags(spark, tables_dir))


def dataset_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow.dataset_totals(_bags(spark, tables_dir))


def repartition_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow.repartition_roundtrip(_bags(spark, tables_dir))


def cross_product_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow.cross_product_count(_bags(spark, tables_dir))


def generate_sequence(spark: SparkSession, tables_dir: str, kind: str = "ones") -> DataFrame:
    return generators.sequence_bags(_bags(spark, tables_dir), kind)


def generate_sequence_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bags holding ``0..size-1`` in id order (the 'sequence' kind)."""
    return generate_sequence(spark, tables_dir, "sequence")


def generate_uniform_ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return generators.uniform_ints(_bags(spark, tables_dir))


def _text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines").select("file", "line_no", "line")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow.word_count(_text(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow.tokenize(_text(spark, tables_dir))


def top_tokens_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow.top_tokens(_text(spark, tables_dir), 100)


# ---------------------------------------------------------------------------
# Nested queries over the small system-style files and the text collection.

def _short(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, "short_lines").filter(F.col("file") == name).select("line_no", "line")


def cross_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "short_lines").select("file", "line_no", "line")
    left = lines.select(F.col("file").alias("left_file"), F.col("line_no").alias("left_line_no"), F.col("line").alias("l"))
    right = lines.select(F.col("file").alias("right_file"), F.col("line_no").alias("right_line_no"), F.col("line").alias("r"))
    pairs = left.crossJoin(right)
    return pairs.select("left_file", "left_line_no", "right_file", "right_line_no", F.concat("l", "r").alias("value"))


def nested_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    accounts = _short(spark, tables_dir, "accounts")
    return nested.nested_map(accounts, accounts, ["line_no", "line"], "line", "line_no", "line", nested.concat)


def nested_map_deep(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _short(spark, tables_dir, "accounts").select(F.col("line_no").alias("a_line_no"), F.col("line").alias("a"))
    b = _short(spark, tables_dir, "release").select(F.col("line_no").alias("b_line_no"), F.col("line").alias("b"))
    c = _short(spark, tables_dir, "hostname").select(F.col("line_no").alias("c_line_no"), F.col("line").alias("c"))
    bc = b.crossJoin(c)
    abc = a.crossJoin(bc)
    return abc.select("a_line_no", "b_line_no", "c_line_no", F.concat("a", "b", "c").alias("value"))


def nested_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    outer = _short(spark, tables_dir, "accounts")
    inner = _short(spark, tables_dir, "release")
    return nested.nested_map(
        outer, inner, ["line_no", "line"], "line", "line_no", "line", nested.concat, keep=nested.longer_than(3), out="matches"
    )


def nested_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.first_element(nested_filter(spark, tables_dir), ["line_no"], "matches", "first_match")


def nested_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    outer = _text(spark, tables_dir)
    inner = read_table(spark, tables_dir, "short_lines").select("line")
    return nested.length_sum(outer, inner, ["file", "line_no"], "line", "line")


def nested_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint lengths of every text line with the short lines that make it longer than three characters."""
    inner = read_table(spark, tables_dir, "short_lines").select(F.col("line").alias("inner_line"))
    length = (F.length("line") + F.length("inner_line")).cast("long")
    reductions = {"n": F.count("value"), "total": F.sum("value"), "smallest": F.min("value"), "largest": F.max("value")}
    return nested.aggregate_pairs(_text(spark, tables_dir), inner, ["file", "line_no"], length, length > 3, reductions)


# ---------------------------------------------------------------------------
# SQL statements of the same results.

FILTER_MULTIPLES_SQL = "SELECT dataset_id, id, value FROM value_bags WHERE value % 33 = 0"
MULTIPLES_COUNT_SQL = """SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE value % 33 = 0)::BIGINT AS n_multiples
FROM value_bags"""
BAG_SUM_SQL = """SELECT coalesce(sum(value), 0)::BIGINT AS total, count(value)::BIGINT AS n_values,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_nulls FROM value_bags"""
COLLECT_BAG_SQL = "SELECT dataset_id, id, value FROM value_bags"
DATASET_TOTALS_SQL = """SELECT dataset_id, count(*)::BIGINT AS n_rows, count(value)::BIGINT AS n_values,
       sum(value)::BIGINT AS total FROM value_bags GROUP BY dataset_id"""
CROSS_PRODUCT_COUNT_SQL = """WITH s AS (SELECT dataset_id, count(*) AS n FROM value_bags GROUP BY dataset_id)
SELECT l.dataset_id AS left_dataset, r.dataset_id AS right_dataset, (l.n * r.n)::BIGINT AS n_pairs
FROM s l CROSS JOIN s r"""
GENERATE_ONES_SQL = "SELECT dataset_id, id, 1 AS value FROM value_bags"
GENERATE_SEQUENCE_SQL = """SELECT dataset_id, id,
       CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY id) - 1 AS INTEGER) AS value FROM value_bags"""

TOKENS_SQL = """
    CASE WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END"""
WORD_COUNT_SQL = f"""SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({TOKENS_SQL}) AS word FROM text_lines) GROUP BY word"""
TOKENIZE_SQL = f"""SELECT file, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT file, line_no, {TOKENS_SQL} AS t FROM text_lines)"""

CROSS_PRODUCT_SQL = """SELECT l.file AS left_file, l.line_no AS left_line_no, r.file AS right_file,
       r.line_no AS right_line_no, l.line || r.line AS value
FROM short_lines l CROSS JOIN short_lines r"""
NESTED_MAP_SQL = """WITH a AS (SELECT line_no, line FROM short_lines WHERE file = 'accounts')
SELECT o.line_no, o.line, list(o.line || i.line ORDER BY i.line_no) AS joined
FROM a o CROSS JOIN a i GROUP BY o.line_no, o.line"""
NESTED_MAP_DEEP_SQL = """SELECT a.line_no AS a_line_no, b.line_no AS b_line_no, c.line_no AS c_line_no,
       a.line || b.line || c.line AS value
FROM (SELECT * FROM short_lines WHERE file = 'accounts') a
CROSS JOIN (SELECT * FROM short_lines WHERE file = 'release') b
CROSS JOIN (SELECT * FROM short_lines WHERE file = 'hostname') c"""
NESTED_FILTER_SQL = """WITH o AS (SELECT line_no, line FROM short_lines WHERE file = 'accounts'),
i AS (SELECT line_no, line FROM short_lines WHERE file = 'release')
SELECT o.line_no, o.line,
       coalesce(list(o.line || i.line ORDER BY i.line_no) FILTER (WHERE length(o.line || i.line) > 3), []) AS matches
FROM o CROSS JOIN i GROUP BY o.line_no, o.line"""
NESTED_FIRST_MATCH_SQL = """WITH o AS (SELECT line_no, line FROM short_lines WHERE file = 'accounts'),
i AS (SELECT line_no, line FROM short_lines WHERE file = 'release')
SELECT o.line_no, arg_min(o.line || i.line, i.line_no) FILTER (WHERE length(o.line || i.line) > 3) AS first_match
FROM o CROSS JOIN i GROUP BY o.line_no"""
NESTED_AGGREGATE_SQL = """SELECT t.file, t.line_no, count(s.line)::BIGINT AS n, sum(length(t.line) + length(s.line))::BIGINT AS total,
       min(length(t.line) + length(s.line))::BIGINT AS smallest, max(length(t.line) + length(s.line))::BIGINT AS largest
FROM text_lines t LEFT JOIN short_lines s ON length(t.line || s.line) > 3 GROUP BY t.file, t.line_no"""
NESTED_REDUCE_SQL = """WITH s AS (SELECT count(*) AS n, sum(length(line)) AS len FROM short_lines)
SELECT t.file, t.line_no, (s.n * length(t.line) + s.len)::BIGINT AS total FROM text_lines t CROSS JOIN s"""
