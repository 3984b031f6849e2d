"""File-format jobs: key/value and tagged lines, text, SequenceFile and fixed-width round trips,
and word counts over folders of small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import text as X
from tallyframe.plans.logs import LOGINS_PER_USER_IP_SQL, LOGINS_PER_USER_SQL
from tallyframe.plans.logs import logins_per_user_frame, logins_per_user_ip_frame
from tallyframe.session import scratch_dir
from tallyframe.sources.files import key_value, read_lines_with_offsets, read_placed_lines, read_tsv, tag_by_path, write_text_gzip
from tallyframe.sources.fixed import read_fixed_records, write_fixed_records
from tallyframe.sources.sequence import read_sequence_file, write_sequence_file
from tallyframe.sources.tables import load_table

# Path given to profile lines when log and profile lines are read as one input,
# and the path substrings that choose each line's tag (first match wins).
PROFILE_PATH = "profiles/user_profiles.txt"
TAGS = {"logs/": "log", "profile": "profile"}


def key_value_lines(spark: SparkSession, tables_dir: str, sep: str = "\t") -> DataFrame:
    """Text pair lines cut into key and value at the first separator."""
    lines = load_table(spark, tables_dir, "pair_lines").filter(F.col("kind") == "text")
    return key_value(lines, sep).select("line_no", "key", "value")


def tagged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log and profile lines as one input, each with its file path and a tag chosen from the path."""
    logs = load_table(spark, tables_dir, "activity_log").select(F.col("source_file").alias("path"), "line")
    profiles = load_table(spark, tables_dir, "user_profiles").select(F.lit(PROFILE_PATH).alias("path"), "line")
    return tag_by_path(logs.unionByName(profiles), TAGS).select("path", "tag", "line")


def text_round_trip(spark: SparkSession, tables_dir: str, mode: str = "error", out_dir: str | None = None) -> DataFrame:
    """Login counts per (user, ip) written as gzip tab-separated text and read back with a schema."""
    out = out_dir or scratch_dir(spark, "text_round_trip")
    write_text_gzip(logins_per_user_ip_frame(spark, tables_dir), out, mode, cols=["user_name", "ip", "cnt"])
    return read_tsv(spark, out, "user_name string, ip string, cnt long")


def sequence_file_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Login counts written as (int cnt, text user_name) SequenceFile pairs and read back."""
    out = out_dir or scratch_dir(spark, "sequence_file_round_trip")
    write_sequence_file(logins_per_user_frame(spark, tables_dir), out, "cnt", "user_name", "int", "string")
    back = read_sequence_file(spark, out, "cnt", "user_name", "int", "string")
    return back.select("user_name", F.col("cnt").cast("long").alias("cnt"))


def fixed_record_round_trip(spark: SparkSession, tables_dir: str, partitions: int = 8, out_dir: str | None = None) -> DataFrame:
    """Benchmark records written as 100-byte fixed-width files and cut back into key and value."""
    out = out_dir or scratch_dir(spark, "fixed_record_round_trip")
    records = load_table(spark, tables_dir, "bench_records").select("key", "value").repartition(partitions)
    write_fixed_records(records, out)
    return read_fixed_records(spark, out).select("key", "value")


def file_line_offsets(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Lines of the small files under ``folder`` keyed by base name and byte offset.

    ``doc_name`` is the file path relative to ``root`` (default: ``folder``).
    """
    lines = read_lines_with_offsets(spark, folder)
    return lines.select(_relative(F.col("path"), root or folder).alias("doc_name"), "line_no", "file", "offset", "line")


def multi_file_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count over a folder of many small files, several files per task."""
    return X.word_count(read_placed_lines(spark, folder), "words")


def _relative(path: "F.Column", root: str) -> "F.Column":
    plain = root.rstrip("/")
    for prefix in ("file://", "file:"):
        if plain.startswith(prefix):
            plain = plain[len(prefix) :]
    marker = plain + "/"
    pos = F.instr(path, marker)
    return F.when(pos > 0, F.substr(path, pos + F.lit(len(marker)))).otherwise(path)


# --- reference SQL (DuckDB) of what the jobs above return ---------------------


KEY_VALUE_LINES_SQL = """SELECT line_no,
       CASE WHEN strpos(line, chr(9)) = 0 THEN line ELSE substr(line, 1, strpos(line, chr(9)) - 1) END AS key,
       CASE WHEN strpos(line, chr(9)) = 0 THEN '' ELSE substr(line, strpos(line, chr(9)) + 1) END AS value
FROM pair_lines WHERE kind = 'text'"""
TAGGED_LINES_SQL = """WITH u AS (SELECT source_file AS path, line FROM activity_log
           UNION ALL SELECT 'profiles/user_profiles.txt' AS path, line FROM user_profiles)
SELECT path, CASE WHEN contains(path, 'logs/') THEN 'log' WHEN contains(path, 'profile') THEN 'profile' END AS tag, line
FROM u"""
TEXT_ROUND_TRIP_SQL = LOGINS_PER_USER_IP_SQL
SEQUENCE_FILE_ROUND_TRIP_SQL = LOGINS_PER_USER_SQL
FIXED_RECORD_ROUND_TRIP_SQL = "SELECT key, value FROM bench_records"
