"""Line-oriented readers and writers: text, typed fields, key/value, tagged and small files.

Lines are read with ``lineSep='\\n'`` so a carriage return before the newline
stays part of the line, exactly as it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.text import field, split_first, whitespace_fields
from tallyframe.operators.running import running_totals


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row ``line`` per line of the files or folders (gzip part files included)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.option("lineSep", "\n").text(paths).withColumnRenamed("value", "line")


def bind_fields(lines: DataFrame, schema: T.StructType | str, line: str = "line", drop_short: bool = True) -> DataFrame:
    """Bind whitespace-split fields of ``line`` to ``schema`` by position; extra fields are ignored.

    Numeric fields use ``try_cast`` (unparsable values become NULL); lines with
    fewer fields than the schema are dropped when ``drop_short``.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    fields = whitespace_fields(F.col(line))
    df = lines.withColumn("_f", fields)
    if drop_short:
        df = df.filter(F.size("_f") >= len(schema.fields))
    cols = []
    for i, f in enumerate(schema.fields):
        v = field(F.col("_f"), i)
        cols.append((v if isinstance(f.dataType, T.StringType) else v.try_cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def read_fields(spark: SparkSession, paths, schema) -> DataFrame:
    """``read_lines`` then ``bind_fields``."""
    return bind_fields(read_lines(spark, paths), schema)


def key_value(lines: DataFrame, sep: str = "\t", line: str = "line") -> DataFrame:
    """Add ``key`` and ``value``: ``line`` cut at the first ``sep`` ('' value when absent)."""
    k, v = split_first(F.col(line), sep)
    return lines.withColumn("key", k).withColumn("value", v)


def read_key_value(spark: SparkSession, paths, sep: str = "\t") -> DataFrame:
    """``key, value`` lines of text files."""
    return key_value(read_lines(spark, paths), sep).select("key", "value")


def tag_by_path(df: DataFrame, tags: dict[str, str], path: str = "path") -> DataFrame:
    """Add ``tag``: the first tag (in ``tags`` order) whose substring occurs in ``path``, else NULL."""
    expr = F.lit(None).cast("string")
    for needle, tag in reversed(list(tags.items())):
        expr = F.when(F.col(path).contains(needle), F.lit(tag)).otherwise(expr)
    return df.withColumn("tag", expr)


def read_tagged(spark: SparkSession, paths, tags: dict[str, str]) -> DataFrame:
    """``path, tag, line`` for every line of the files, tagged by path substring."""
    lines = read_lines(spark, paths).select(F.col("_metadata.file_path").alias("path"), "line")
    return tag_by_path(lines, tags).select("path", "tag", "line")


def read_placed_lines(spark: SparkSession, paths, glob: str | None = None) -> DataFrame:
    """``path, split, place, line``: text lines in the order of (``split``, ``place``) within their file.

    Large files are split between tasks and small ones packed together, as
    ``spark.sql.files.maxPartitionBytes`` and ``openCostInBytes`` say.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.text(paths)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return lines.select(path.alias("path"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))


def read_lines_with_offsets(spark: SparkSession, paths, glob: str | None = None) -> DataFrame:
    """Lines of text files with their place: ``path, file`` (base name), ``line_no`` (1-based), ``offset`` and ``line``.

    ``offset`` is the byte at which the line starts.  Each split of a file is
    summed by itself, so one large file is read by several tasks.  A final
    newline does not start an extra line.
    """
    totals = {"offset": F.octet_length("line") + 1, "line_no": F.lit(1)}
    placed = running_totals(read_placed_lines(spark, paths, glob), ["path"], "split", "place", totals)
    return placed.select("path", F.regexp_extract("path", r"([^/]*)$", 1).alias("file"), (F.col("line_no") + 1).alias("line_no"), "offset", "line")


def tab_joined(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One ``value`` column: the fields joined by tabs, NULL written as an empty field."""
    cols = cols or df.columns
    return df.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("value"))


def write_text(df: DataFrame, path: str, mode: str = "error", cols: list[str] | None = None, compression: str | None = None) -> None:
    """Tab-separated text without header or quoting; ``compression='gzip'`` for gzip part files."""
    if mode not in ("error", "errorifexists", "overwrite", "append", "ignore"):
        raise ValueError(f"unknown mode {mode!r}")
    data = df if (cols is None and df.columns == ["value"]) else tab_joined(df, cols)
    w = data.write.mode(mode).option("lineSep", "\n")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def write_text_gzip(df: DataFrame, path: str, mode: str = "error", cols: list[str] | None = None) -> None:
    """``write_text`` with gzip-compressed part files."""
    write_text(df, path, mode, cols, compression="gzip")


def read_tsv(spark: SparkSession, paths, schema: T.StructType | str) -> DataFrame:
    """Tab-separated lines bound to ``schema`` by position (fields cut at each tab)."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    parts = F.split(F.col("line"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        v = F.get(parts, i)
        cols.append((v if isinstance(f.dataType, T.StringType) else v.try_cast(f.dataType)).alias(f.name))
    return read_lines(spark, paths).select(*cols)
