"""SequenceFile edges: typed binary key/value files shared with Hadoop jobs.

Spark has no DataFrame SequenceFile source, so these two functions cross to
the RDD API at the file boundary only.  Supported Writable types: ``int``
(IntWritable), ``string`` (Text) and ``binary`` (BytesWritable).  Counts are
range-checked inside the plan before the write, so an overflowing count
fails the job instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INT_MAX = 2**31 - 1
INT_MIN = -(2**31)

_WRITABLES = {
    "int": "org.apache.hadoop.io.IntWritable",
    "string": "org.apache.hadoop.io.Text",
    "binary": "org.apache.hadoop.io.BytesWritable",
}


def _checked(df: DataFrame, col: str, kind: str) -> DataFrame:
    if kind == "int":
        c = F.col(col)
        bad = (c > INT_MAX) | (c < INT_MIN)
        return df.withColumn(
            col,
            F.when(bad, F.raise_error(F.concat(F.lit(f"{col} outside the 32-bit range: "), c.cast("string")))).otherwise(
                c.cast("int")
            ),
        )
    if kind == "string":
        return df.withColumn(col, F.col(col).cast("string"))
    if kind == "binary":
        return df.withColumn(col, F.col(col).cast("binary"))
    raise ValueError(f"unsupported SequenceFile type {kind!r}; use one of {sorted(_WRITABLES)}")


def write_sequence_file(df: DataFrame, path: str, key: str, value: str, key_type: str, value_type: str) -> None:
    """Write ``(key, value)`` pairs as a SequenceFile with the given Writable types.

    An ``int`` column whose value leaves the 32-bit range raises an error.
    NULL keys or values are rejected as well, since Writables cannot be NULL.
    """
    checked = _checked(_checked(df.select(key, value), key, key_type), value, value_type)
    checked = checked.withColumn(
        "_ok",
        F.when(F.col(key).isNull() | F.col(value).isNull(), F.raise_error(F.lit("NULL in a SequenceFile pair"))).otherwise(
            F.lit(True)
        ),
    ).select(key, value, "_ok")
    if key_type == "binary" or value_type == "binary":
        pairs = checked.rdd.map(lambda r: (bytearray(r[0]) if key_type == "binary" else r[0], bytearray(r[1]) if value_type == "binary" else r[1]))
    else:
        pairs = checked.rdd.map(lambda r: (r[0], r[1]))
    # Declared classes, since none can be inferred from an empty frame.
    pairs.saveAsHadoopFile(path, "org.apache.hadoop.mapred.SequenceFileOutputFormat", keyClass=_WRITABLES[key_type], valueClass=_WRITABLES[value_type])


def read_sequence_file(spark: SparkSession, path: str, key: str, value: str, key_type: str, value_type: str) -> DataFrame:
    """Read a SequenceFile of declared Writable types into columns ``key`` and ``value``."""
    sc = spark.sparkContext
    rdd = sc.sequenceFile(path, _WRITABLES[key_type], _WRITABLES[value_type])
    spark_types = {"int": "int", "string": "string", "binary": "binary"}
    schema = f"`{key}` {spark_types[key_type]}, `{value}` {spark_types[value_type]}"
    if key_type == "binary" or value_type == "binary":
        rdd = rdd.map(lambda kv: (bytes(kv[0]) if key_type == "binary" else kv[0], bytes(kv[1]) if value_type == "binary" else kv[1]))
    return spark.createDataFrame(rdd, schema)
