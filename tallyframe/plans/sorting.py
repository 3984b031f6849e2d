"""Sort jobs: secondary sorts of pair lines, hash-partitioned and total-order sorts of keyed rows,
and range boundaries for benchmark records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.sorting import parse_int_pairs, parse_text_pairs, split_points as choose_split_points
from tallyframe.session import scratch_dir
from tallyframe.sources.ordered import partition_sort as hash_sort, secondary_sort, total_sort
from tallyframe.sources.tables import load_table


def _secondary(df: DataFrame, out: str, partitions: int | None) -> DataFrame:
    return secondary_sort(df, out, "first", "second", partitions).select("first", "pos", "second")


def secondary_sort_text_pairs(spark: SparkSession, tables_dir: str, partitions: int | None = None, out_dir: str | None = None) -> DataFrame:
    """``word<TAB>number`` lines grouped by word with numbers ascending; ``pos`` inside each group."""
    out = out_dir or scratch_dir(spark, "secondary_sort_text_pairs")
    pairs = parse_text_pairs(load_table(spark, tables_dir, "pair_lines").filter(F.col("kind") == "text").select("line"))
    return _secondary(pairs, out, partitions)


def secondary_sort_int_pairs(spark: SparkSession, tables_dir: str, partitions: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Integer pairs grouped by the first number with second numbers ascending."""
    out = out_dir or scratch_dir(spark, "secondary_sort_int_pairs")
    pairs = parse_int_pairs(load_table(spark, tables_dir, "pair_lines").filter(F.col("kind") == "int").select("line"))
    return _secondary(pairs, out, partitions)


def partition_sort(spark: SparkSession, tables_dir: str, partitions: int = 8, out_dir: str | None = None) -> DataFrame:
    """Keyed rows in ``partitions`` hash partitions, one sorted file each."""
    out = out_dir or scratch_dir(spark, "partition_sort")
    rows = load_table(spark, tables_dir, "join_inputs")
    return hash_sort(rows, out, "join_key", partitions).select("part", "pos", "join_key", "input_name", "payload")


def total_order_sort(spark: SparkSession, tables_dir: str, files: int = 8, out_dir: str | None = None) -> DataFrame:
    """Keyed rows globally ordered by key over ``files`` files chosen from a key sample."""
    out = out_dir or scratch_dir(spark, "total_order_sort")
    rows = load_table(spark, tables_dir, "join_inputs")
    return total_sort(rows, out, ["join_key"], files).select("position", "file", "join_key", "input_name", "payload")


def split_points(spark: SparkSession, tables_dir: str, n: int = 16, sample_size: int = 100_000) -> DataFrame:
    """Equal-depth key boundaries of the benchmark records from a bounded key sample."""
    records = load_table(spark, tables_dir, "bench_records")
    return choose_split_points(records, "key", n, sample_size, seed_cols=["file_name", "record_no"])


# --- reference SQL (DuckDB) of what the jobs above return ---------------------

SECONDARY_SORT_TEXT_PAIRS_SQL = """WITH p AS (
  SELECT CASE WHEN strpos(line, chr(9)) = 0 THEN line ELSE substr(line, 1, strpos(line, chr(9)) - 1) END AS first,
         substr(line, strpos(line, chr(9)) + 1) AS rest
  FROM pair_lines WHERE kind = 'text' AND strpos(line, chr(9)) > 0),
q AS (SELECT first, TRY_CAST(rest AS INTEGER) AS second FROM p WHERE regexp_full_match(rest, '[+-]?[0-9]+'))
SELECT first, row_number() OVER (PARTITION BY first ORDER BY second)::BIGINT AS pos, second FROM q WHERE second IS NOT NULL"""
SECONDARY_SORT_INT_PAIRS_SQL = """WITH t AS (SELECT regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM pair_lines WHERE kind = 'int'),
p AS (SELECT CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS first,
             CASE WHEN len(t) < 2 THEN 0 WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS INTEGER) END AS second
      FROM t WHERE len(t) > 0)
SELECT first, row_number() OVER (PARTITION BY first ORDER BY second)::BIGINT AS pos, second
FROM p WHERE first IS NOT NULL AND second IS NOT NULL"""
SPLIT_POINTS_SQL = """WITH s AS (SELECT key, (row_number() OVER (ORDER BY key) - 1) AS i, count(*) OVER () AS m FROM bench_records),
w AS (SELECT range::INT AS idx FROM range(1, 16))
SELECT w.idx, s.key FROM w JOIN s ON s.i = (w.idx * 2 * s.m + 16) // 32"""
