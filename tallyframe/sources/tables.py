"""Explicit schemas of the input tables and a loader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "activity_log": "log_id long, logged_at timestamp, received_at timestamp, source_file string, line string",
    "log_redeliveries": "delivery_id long, log_id long, redelivered_at timestamp",
    "user_profiles": "line_no long, line string",
    "corpus_lines": "doc_name string, line_no long, line string",
    "page_access": "url string, referrer string, access_time long",
    "bench_records": "file_name string, record_no long, key binary, value binary",
    "task_history": "job_id string, seq long, line string",
    "join_inputs": "input_name string, join_key long, payload string",
    "pair_lines": "line_no long, kind string, line string",
}


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
