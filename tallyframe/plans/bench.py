"""Sort-benchmark jobs over ``bench_records``: sort, prefix sort, validate, checksum,
write metrics, and random tables sized from the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import bench as B
from tallyframe.session import scratch_dir
from tallyframe.sources.files import write_text
from tallyframe.sources.fixed import read_fixed_records, write_fixed_records
from tallyframe.sources.tables import load_table


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "bench_records")


def range_sorted(recs: DataFrame, files: int) -> DataFrame:
    """Records in ``files`` ascending ranges, sorted by unsigned key bytes and then by value.

    The value takes part in the ranges, so a key that fills more than a file is
    spread over several.
    """
    return recs.select("key", "value").repartitionByRange(files, "key", "value").sortWithinPartitions("key", "value")


def bench_sort(
    spark: SparkSession,
    tables_dir: str,
    files: int = 8,
    replication: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Globally sort records by unsigned key bytes into ``files`` fixed-width part files.

    Boundaries come from a sample of the records; the output is read back to give each record its global ``position``.
    """
    out = out_dir or scratch_dir(spark, "bench_sort")
    sorted_recs = range_sorted(records(spark, tables_dir).select("key", "value"), files)
    write_fixed_records(sorted_recs, out, replication=replication)
    back = read_fixed_records(spark, out)
    return back.select("position", _file_number().alias("file"), "key", "value")


def _file_number():
    return F.regexp_extract(F.col("file_name"), r"part-r-(\d+)", 1).cast("int")


def sort_records(records_df: DataFrame, path: str, files: int, replication: int | None = None) -> None:
    """Write ``records_df`` (key, value) globally sorted by unsigned key bytes into ``files`` fixed-width files."""
    write_fixed_records(range_sorted(records_df.select("key", "value"), files), path, replication=replication)


def prefix_routed(records_df: DataFrame, files: int) -> DataFrame:
    """Records sent to file ``floor(P / ceil(2^24 / files))`` of their 3-byte key prefix ``P``, sorted inside."""
    recs = records_df.select("key", "value").withColumn("_file", B.prefix_file(F.col("key"), files))
    return recs.repartitionById(files, F.col("_file")).sortWithinPartitions("key").select("key", "value")


def sort_records_by_prefix(records_df: DataFrame, path: str, files: int, replication: int | None = None) -> None:
    """Write ``records_df`` into ``files`` fixed-width files chosen by key prefix, without sampling."""
    write_fixed_records(prefix_routed(records_df, files), path, replication=replication)


def bench_sort_by_prefix(spark: SparkSession, tables_dir: str, files: int = 16, out_dir: str | None = None) -> DataFrame:
    """Sort records into files chosen by the first three key bytes (no sampling), one file per number."""
    out = out_dir or scratch_dir(spark, "bench_sort_by_prefix")
    sort_records_by_prefix(records(spark, tables_dir), out, files)
    back = read_fixed_records(spark, out)
    return back.select(_file_number().alias("file"), (F.col("record_no") + 1).alias("pos"), "key", "value")


def bench_generate(spark: SparkSession, tables_dir: str, files: int = 8, out_dir: str | None = None) -> DataFrame:
    """Generate as many benchmark records as ``bench_records`` holds, written as fixed-width files.

    Rows come from the deterministic generator (the same for any
    partitioning); returns ``position, key, value`` read back from the files.
    """
    out = out_dir or scratch_dir(spark, "bench_generate")
    n = records(spark, tables_dir).count()
    generated = B.gen_sort_records(spark, n, partitions=files).select("key", "value")
    write_fixed_records(generated, out)
    return read_fixed_records(spark, out).select("position", "key", "value")


def bench_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order errors inside and between record files; the records' checksum is written beside them."""
    out = out_dir or scratch_dir(spark, "bench_validate")
    recs = records(spark, tables_dir)
    errors = B.validate_sorted(recs)
    errors.write.parquet(f"{out}/errors")
    write_text(B.checksum(recs), f"{out}/checksum", cols=["records", "checksum"])
    return spark.read.parquet(f"{out}/errors")


def bench_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-independent CRC-32 checksum of all records."""
    return B.checksum(records(spark, tables_dir))


def bench_write_metrics(spark: SparkSession, tables_dir: str, files: int = 8, out_dir: str | None = None) -> DataFrame:
    """Sort and write the records, reporting records, bytes and checksum gathered during the write."""
    out = out_dir or scratch_dir(spark, "bench_write_metrics")
    sorted_recs = range_sorted(records(spark, tables_dir).select("key", "value"), files)
    observed, obs = B.observe_write_metrics(sorted_recs)
    write_fixed_records(observed, out)
    return B.metrics_frame(spark, obs)


def random_bytes_table(spark: SparkSession, tables_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Random binary pairs whose total size matches the benchmark records' bytes."""
    out = out_dir or scratch_dir(spark, "random_bytes_table")
    budget = records(spark, tables_dir).agg(F.sum(F.octet_length("key") + F.octet_length("value"))).collect()[0][0] or 0
    B.gen_random_bytes(spark, int(budget), seed).write.parquet(out)
    return spark.read.parquet(out)


def random_text_table(spark: SparkSession, tables_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Random sentences over the corpus vocabulary, as many bytes as the corpus text."""
    from tallyframe.functions.text import tokens

    out = out_dir or scratch_dir(spark, "random_text_table")
    corpus = load_table(spark, tables_dir, "corpus_lines")
    budget = corpus.agg(F.sum(F.octet_length("line") + 1)).collect()[0][0] or 0
    vocab = corpus.select(F.explode(tokens(F.col("line"), "words")).alias("word"))
    B.gen_random_text(spark, vocab, int(budget), f"{out}/work", seed).write.parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


# --- reference SQL (DuckDB) of what the jobs above return ---------------------

BENCH_VALIDATE_SQL = """WITH r AS (SELECT file_name, record_no, key,
         lag(key) OVER (PARTITION BY file_name ORDER BY record_no) AS prev_key FROM bench_records),
e AS (SELECT file_name, min(record_no) AS first_no, arg_min(key, record_no) AS first_key,
             arg_max(key, record_no) AS last_key FROM bench_records GROUP BY file_name),
b AS (SELECT *, lag(last_key) OVER (ORDER BY file_name) AS prev_key FROM e)
SELECT 'within' AS kind, file_name, record_no, prev_key, key FROM r WHERE key < prev_key
UNION ALL
SELECT 'between' AS kind, file_name, first_no AS record_no, prev_key, first_key AS key FROM b WHERE first_key < prev_key"""


def sort_benchmark(spark: SparkSession, n: int | str, out_dir: str, files: int = 8) -> dict:
    """Generate, sort and validate ``n`` benchmark records; return timings and checks.

    Three phases, each reading the previous one's files: generation writes
    fixed-width input files; the sort samples range boundaries, then
    reads, sorts and writes ``files`` output files;
    validation reads the output back.
    Record counts and checksums are gathered while writing, so the sort's
    checksum check needs no extra pass over the data.
    """
    import time

    t0 = time.perf_counter()
    generated, gen_obs = B.observe_write_metrics(B.gen_sort_records(spark, n).select("key", "value"))
    write_fixed_records(generated, f"{out_dir}/input")
    t1 = time.perf_counter()
    recs = read_fixed_records(spark, f"{out_dir}/input").select("key", "value")
    sorted_recs, sort_obs = B.observe_write_metrics(range_sorted(recs, files))
    write_fixed_records(sorted_recs, f"{out_dir}/output")
    t2 = time.perf_counter()
    back = read_fixed_records(spark, f"{out_dir}/output")
    errors = B.validate_sorted(back.select("file_name", "record_no", "key")).count()
    t3 = time.perf_counter()
    before, after = B.metrics_frame(spark, gen_obs).first(), B.metrics_frame(spark, sort_obs).first()
    return {
        "records": int(after["records"]),
        "bytes": int(after["bytes"]),
        "generate_seconds": round(t1 - t0, 3),
        "sort_seconds": round(t2 - t1, 3),
        "validate_seconds": round(t3 - t2, 3),
        "sort_mb_per_sec": round(after["bytes"] / 1e6 / (t2 - t1), 2),
        "ordered": errors == 0,
        "checksum_kept": before["checksum"] == after["checksum"] and before["records"] == after["records"],
    }
