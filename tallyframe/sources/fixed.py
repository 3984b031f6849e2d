"""Fixed-width binary records (key bytes then value bytes, no delimiter).

Spark has no raw binary record sink, and the built-in fixed-length reader
(``binaryRecords``) drops the file and position of each record, so both sides
are a Python data source.  The reader splits every file into byte ranges
aligned to the record length and hands them out as Arrow batches; the writer
streams each partition's records into one part file.

Retries are safe: a task attempt writes under ``_temporary/`` with a name
unique to the attempt, and only the driver's commit, which sees exactly the
successful attempt of each partition, renames it to ``part-r-NNNNN``.
A file whose size is not a multiple of the record length fails the read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from tallyframe.session import qualified_path

FORMAT = "tallyframe_fixed_records"
READ_SCHEMA = "file_name string, file_index int, record_no long, position long, key binary, value binary"


def _fs(path: str, replication: int | None = None):
    from pyarrow import fs

    uri = re.sub(r"^s3[an]:", "s3:", path)
    if replication and uri.startswith("hdfs://"):
        sep = "&" if "?" in uri else "?"
        uri = f"{uri}{sep}replication={int(replication)}"
    return fs.FileSystem.from_uri(uri)


def _visible(name: str) -> bool:
    return not (name.startswith("_") or name.startswith("."))


class _Split(InputPartition):
    def __init__(self, path: str, file_name: str, file_index: int, first_record: int, file_first: int, start: int, length: int):
        self.path = path
        self.file_name = file_name
        self.file_index = file_index
        self.first_record = first_record  # record number inside the file
        self.file_first = file_first  # records in all earlier files
        self.start = start
        self.length = length


class _Reader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.key_len = int(options.get("keyLength", 10))
        self.value_len = int(options.get("valueLength", 90))
        self.split_bytes = int(options.get("splitBytes", 64 * 1024 * 1024))
        self.batch_records = int(options.get("batchRecords", 65536))
        # Sampling mode: read only the first records of a few evenly spaced splits.



    def partitions(self):
        from pyarrow import fs

        filesystem, root = _fs(self.path)
        info = filesystem.get_file_info(root)
        if info.type == fs.FileType.File:
            files = [info]
        else:
            files = [f for f in filesystem.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.File and _visible(f.base_name)]
        files.sort(key=lambda f: f.base_name)
        rec = self.key_len + self.value_len
        step = max(rec, (self.split_bytes // rec) * rec)
        splits, before = [], 0
        for idx, f in enumerate(files):
            if f.size % rec:
                raise ValueError(f"{f.path}: {f.size} bytes is not a whole number of {rec}-byte records (truncated record)")
            for start in range(0, f.size, step):
                length = min(step, f.size - start)
                splits.append(_Split(f.path, f.base_name, idx, start // rec, before, start, length))
            before += f.size // rec
        return splits or [_Split("", "", -1, 0, 0, 0, 0)]

    def read(self, split: _Split):
        import numpy as np
        import pyarrow as pa

        if split.length == 0:
            return
        filesystem, _ = _fs(self.path)
        rec = self.key_len + self.value_len
        chunk = self.batch_records * rec
        with filesystem.open_input_file(split.path) as f:
            f.seek(split.start)
            done = 0
            while done < split.length:
                data = f.read(min(chunk, split.length - done))
                if len(data) % rec:
                    raise ValueError(f"{split.path}: short read inside a record")
                n = len(data) // rec
                arr = np.frombuffer(data, dtype=np.uint8).reshape(n, rec)
                first = split.first_record + done // rec
                record_no = np.arange(first, first + n, dtype=np.int64)
                done += len(data)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([split.file_name] * n, pa.string()),
                        pa.array(np.full(n, split.file_index, dtype=np.int32)),
                        pa.array(record_no),
                        pa.array(record_no + split.file_first + 1),
                        _binary_column(arr[:, : self.key_len], self.key_len),
                        _binary_column(arr[:, self.key_len :], self.value_len),
                    ],
                    names=["file_name", "file_index", "record_no", "position", "key", "value"],
                )


def _binary_column(block, width: int):
    import numpy as np
    import pyarrow as pa

    n = block.shape[0]
    data = np.ascontiguousarray(block).tobytes()
    offsets = np.arange(0, (n + 1) * width, width, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])


class _Commit(WriterCommitMessage):
    def __init__(self, partition: int, temp_path: str, records: int):
        self.partition = partition
        self.temp_path = temp_path
        self.records = records


class _Writer(DataSourceArrowWriter):
    def __init__(self, options):
        self.path = options["path"]
        self.key_len = int(options.get("keyLength", 10))
        self.value_len = int(options.get("valueLength", 90))
        self.job = options.get("jobId", uuid.uuid4().hex)
        self.replication = int(options["replication"]) if options.get("replication") else None

    def write(self, iterator):
        import numpy as np
        import pyarrow.compute as pc
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId()
        filesystem, root = _fs(self.path, self.replication)
        temp_dir = f"{root}/_temporary/{self.job}"
        filesystem.create_dir(temp_dir, recursive=True)
        temp = f"{temp_dir}/part-r-{part:05d}.attempt-{ctx.attemptNumber()}-{uuid.uuid4().hex[:8]}"
        records = 0
        with filesystem.open_output_stream(temp) as out:
            for batch in iterator:
                keys, values = batch.column(0), batch.column(1)
                if len(keys) == 0:
                    continue
                klen = pc.binary_length(keys)
                vlen = pc.binary_length(values)
                if pc.any(pc.not_equal(klen, self.key_len)).as_py() or pc.any(pc.not_equal(vlen, self.value_len)).as_py():
                    raise ValueError(f"records must have {self.key_len}-byte keys and {self.value_len}-byte values")
                joined = pc.binary_join_element_wise(keys, values, b"")
                offs = np.frombuffer(joined.buffers()[1], dtype=np.int32)[joined.offset : joined.offset + len(joined) + 1]
                buf = joined.buffers()[2]
                out.write(memoryview(buf)[offs[0] : offs[-1]])
                records += len(keys)
        return _Commit(part, temp, records)

    def commit(self, messages):
        from pyarrow import fs

        filesystem, root = _fs(self.path)
        for m in messages:
            if m is not None:
                filesystem.move(m.temp_path, f"{root}/part-r-{m.partition:05d}")
        # Both folders were created by this write (the output did not exist).
        filesystem.delete_dir(f"{root}/_temporary/{self.job}")
        if not filesystem.get_file_info(fs.FileSelector(f"{root}/_temporary")):
            filesystem.delete_dir(f"{root}/_temporary")
        with filesystem.open_output_stream(f"{root}/_SUCCESS"):
            pass

    def abort(self, messages):
        filesystem, root = _fs(self.path)
        try:
            filesystem.delete_dir(f"{root}/_temporary/{self.job}")
        except OSError:
            pass


class FixedRecords(DataSource):
    """``spark.read.format(FORMAT).load(path)`` / ``df.write.format(FORMAT).mode("append").save(path)``."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return READ_SCHEMA

    def reader(self, schema):
        return _Reader(self.options)

    def writer(self, schema, overwrite):
        return _Writer(self.options)


def register(spark: SparkSession) -> None:
    """Make the fixed-record format available in ``spark``."""
    spark.dataSource.register(FixedRecords)


def read_fixed_records(spark: SparkSession, path: str, key_len: int = 10, value_len: int = 90, split_bytes: int | None = None) -> DataFrame:
    """Records of every file under ``path``: ``file_name, file_index, record_no, position, key, value``.

    ``file_index`` orders files by name, ``record_no`` is 0-based inside the
    file and ``position`` is 1-based over all files in name order.
    """
    register(spark)
    r = spark.read.format(FORMAT).option("keyLength", key_len).option("valueLength", value_len)
    if split_bytes:
        r = r.option("splitBytes", split_bytes)
    return r.load(qualified_path(spark, path))


def write_fixed_records(
    df: DataFrame,
    path: str,
    key: str = "key",
    value: str = "value",
    key_len: int = 10,
    value_len: int = 90,
    replication: int | None = None,
) -> None:
    """Write ``key`` then ``value`` bytes of each row, one ``part-r-NNNNN`` file per partition.

    The output folder must not exist yet (the write never replaces data).
    ``replication`` sets the HDFS replication factor of the part files (for
    example 1 for benchmark output); other file systems ignore it.
    """
    path = qualified_path(df.sparkSession, path)
    filesystem, root = _fs(path)
    if filesystem.get_file_info(root).type != 0:
        raise FileExistsError(f"output folder already exists: {path}")
    filesystem.create_dir(root, recursive=True)
    register(df.sparkSession)
    (
        df.select(df[key].alias("key"), df[value].alias("value"))
        .write.format(FORMAT)
        .option("keyLength", key_len)
        .option("valueLength", value_len)
        .option("jobId", uuid.uuid4().hex)
        .option("replication", str(replication or ""))
        .mode("append")
        .save(path)
    )
