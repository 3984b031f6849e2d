"""Ordered part files and positions read back from them.

A globally ordered result is written as range-partitioned Parquet part files,
each sorted inside.  Reading it back, ``_metadata.row_index`` is the row's
place in its file and the part number orders the files, so a 1-based global
``position`` comes from per-file row counts (one small row per file) instead
of a single-partition window over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _cols(by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in by]


def write_range_sorted(df: DataFrame, path: str, by, partitions: int | None = None, mode: str = "error") -> None:
    """Write ``df`` as ``partitions`` Parquet files whose key ranges follow file order.

    Range boundaries come from Spark's sampling range partitioner; equal keys
    always land in the same file.  Without ``partitions`` the session's shuffle
    partitions and the size of the data set the number of files.
    """
    by = _cols(by)
    ranged = df.repartitionByRange(*by) if partitions is None else df.repartitionByRange(partitions, *by)
    ranged.sortWithinPartitions(*by).write.mode(mode).parquet(path)


def write_hash_sorted(df: DataFrame, path: str, key, partitions: int, mode: str = "error") -> None:
    """Write ``partitions`` hash-partitioned files, each sorted by ``key``; no order between files."""
    key = _cols([key] if isinstance(key, (str, Column)) else key)
    df.repartition(partitions, *key).sortWithinPartitions(*key).write.mode(mode).parquet(path)


def write_by_part_id(df: DataFrame, path: str, part_col: str, partitions: int, by, mode: str = "error") -> None:
    """Write one file per value of ``part_col`` (0..partitions-1), each sorted by ``by``."""
    by = _cols(by)
    df.repartitionById(partitions, F.col(part_col)).sortWithinPartitions(*by).write.mode(mode).parquet(path)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """Rows of part files with ``part`` (file number) and ``row_in_part`` (0-based row in file)."""
    df = spark.read.parquet(path)
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")
    return df.select("*", part.alias("part"), F.col("_metadata.row_index").alias("row_in_part"))


def with_positions(parts: DataFrame) -> DataFrame:
    """Add ``position``: 1-based over files in part order, then rows in file order.

    The offsets table has one row per file, so both its window and the
    broadcast back are bounded by the number of files written.
    """
    counts = parts.groupBy("part").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", F.coalesce(F.sum("_rows").over(w), F.lit(0)).cast("long").alias("_offset"))
    return (
        parts.join(F.broadcast(offsets), "part")
        .withColumn("position", F.col("_offset") + F.col("row_in_part") + 1)
        .drop("_offset")
    )


def read_positioned(spark: SparkSession, path: str) -> DataFrame:
    """``read_parts`` plus the global ``position``."""
    return with_positions(read_parts(spark, path))


def total_sort(df: DataFrame, path: str, by, partitions: int | None = None, mode: str = "error") -> DataFrame:
    """Globally order ``df`` by ``by`` into ``partitions`` files; return rows with ``file`` and ``position``."""
    write_range_sorted(df, path, by, partitions, mode)
    out = read_positioned(df.sparkSession, path)
    return out.withColumnRenamed("part", "file").drop("row_in_part")


def partition_sort(df: DataFrame, path: str, key: str, partitions: int, mode: str = "error") -> DataFrame:
    """Hash-partition by ``key`` into ``partitions`` sorted files; rows get ``part`` and 1-based ``pos``."""
    write_hash_sorted(df, path, key, partitions, mode)
    out = read_parts(df.sparkSession, path)
    return out.withColumn("pos", F.col("row_in_part") + 1).drop("row_in_part")


def group_positions(positioned: DataFrame, group: list[str]) -> DataFrame:
    """Add ``pos``: 1-based place of each row within its ``group`` in global order.

    Groups are contiguous in a total order, so the place is the global position
    minus the group's first position.  First positions are joined back per file
    and group, so a group that spans files is spread over as many tasks.
    """
    starts = positioned.groupBy("file", *group).agg(F.min("position").alias("_start"))
    starts = starts.withColumn("_start", F.min("_start").over(Window.partitionBy(*group)))
    return positioned.join(starts, ["file", *group]).withColumn("pos", F.col("position") - F.col("_start") + 1).drop("_start")


def secondary_sort(df: DataFrame, path: str, first: str, second: str, partitions: int | None = None, mode: str = "error") -> DataFrame:
    """Group rows by ``first`` with ``second`` ascending inside each group, written as ordered files.

    Range partitioning on (first, second) keeps every group contiguous and
    ascending while a very large group may span several files.  Returns
    ``first, pos, second`` plus the other columns, ``pos`` being the 1-based
    place inside the group.
    """
    ordered = total_sort(df, path, [first, second], partitions, mode)
    return group_positions(ordered, [first])
