"""Legacy ARC archives converted to WARC.

An ARC file opens with a record that names its version and the fields of its
header lines.  Each later record is one such line and as many bytes as the line
declares.  Equivalent WARC records get identifiers, ISO timestamps, types and
payload digests derived from what the ARC record holds, so converting twice
gives the same archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import scratch_dir

# Fields of a header line by version, for files that don't declare them.
FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length".split(),
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length".split(),
}
RECORDS_PER_FILE = 20_000
END = "\r\n\r\n"


class ArcRecord(NamedTuple):
    """One record: its header fields by their declared names, and its content."""

    fields: dict[str, str]
    content: bytes


def _opened(data: bytes) -> BinaryIO:
    return gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)


def parse_arc(data: bytes) -> Iterator[ArcRecord]:
    """Records of an ARC file, plain or gzip, by their declared lengths; the version record comes first.

    Raises ValueError where a header line doesn't fit its version or a record is cut short.
    """
    stream, names = _opened(data), FIELDS[1]
    while line := stream.readline():
        if not line.strip():
            continue
        text = line.decode("utf-8", "surrogateescape").rstrip("\r\n")
        opens = text.startswith("filedesc:")
        # A URL may hold spaces, the other fields don't.
        count = len(text.split(" ")) if opens else len(names)
        values = text.rsplit(" ", count - 1)
        if len(values) != count or not values[-1].isdigit():
            raise ValueError(f"no ARC header line of {count} fields: {text[:200]!r}")
        content = stream.read(int(values[-1]))
        if len(content) != int(values[-1]):
            raise ValueError(f"record of {values[0][:200]} declares {values[-1]} bytes and has {len(content)}")
        if opens:
            declared = content.decode("utf-8", "replace").split("\n")
            version = 2 if declared[0].startswith("2") else 1
            names = declared[1].split() if len(declared) > 1 and declared[1].strip() else FIELDS[version]
            values = [*values[:4], values[-1]]
            yield ArcRecord(dict(zip(FIELDS[1], values, strict=True)), content)
        else:
            yield ArcRecord(dict(zip(names, values, strict=True)), content)


def _http_header(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _iso(date: str) -> str:
    date = date.ljust(14, "0")
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def arc_records(files: DataFrame, key_header: str, with_payload: bool = True) -> DataFrame:
    """(uri, ip, date, kind, mime, record_id, key, digest, n_bytes, head, payload) of each record of ARC files (content).

    ``kind`` is the WARC type; ``key`` is the number in an HTTP header, by which
    copies are ordered; ``digest`` is the payload's SHA-1 in base 32.
    """
    names = "uri ip date kind mime record_id key digest n_bytes head payload".split()
    kinds = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.binary()]
    if not with_payload:
        names, kinds = names[5:9], kinds[5:9]

    def convert(batches):
        for batch in batches:
            for data in batch.column(0).to_pylist():
                rows, size = [], 0
                for fields, content in parse_arc(data or b""):
                    uri, mime = fields["URL"], fields["Content-type"]
                    head, payload, kind, key = b"", content, "resource", None
                    if uri.startswith("filedesc:"):
                        kind = "warcinfo"
                    elif content.startswith(b"HTTP/"):
                        head, gap, payload = content.partition(b"\r\n\r\n")
                        kind, key, head = "response", _http_header(head, key_header), head + gap
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    key = int(key) if key and key.lstrip("-").isdigit() else None
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{uri} {fields['Archive-date']} {key} {digest}")
                    row = (uri, fields["IP-address"], _iso(fields["Archive-date"]), kind, mime, f"<urn:uuid:{name}>", key, digest, len(payload), head, payload)
                    rows.append(row if with_payload else row[5:9])
                    size += len(content) if with_payload else 0
                    if size > 1 << 22 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    spark_kinds = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return files.select("content").mapInArrow(convert, ", ".join(f"`{n}` {spark_kinds[k]}" for n, k in zip(names, kinds, strict=True)))


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def convert_archives(files: DataFrame, out_dir: str, key_header: str, least_bytes: int = 1000) -> None:
    """Write the records of ARC files (rows with ``content``, as the binaryFile reader gives them) as gzip WARC files.

    Of responses with equal payloads of at least ``least_bytes``, the one with
    the largest key stays a response, and the others become revisits of it.
    Records without a key are never merged.  No file gives no record.
    """
    spark = files.sparkSession
    path = scratch_dir(spark, "repeated-payloads")
    copies = arc_records(files, key_header, False).where((F.col("n_bytes") >= least_bytes) & F.col("key").isNotNull())
    repeated = copies.groupBy("digest").agg(F.max(F.struct("key", "record_id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated.select("digest", "first").write.parquet(path)
    records = arc_records(files, key_header).join(spark.read.parquet(path), "digest", "left")
    revisit = F.coalesce((F.col("kind") == "response") & F.col("key").isNotNull() & (F.col("n_bytes") >= least_bytes) & (F.col("first.record_id") != F.col("record_id")), F.lit(False))
    body = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    mime = F.when(F.col("kind") == "response", "application/http; msgtype=response").when(F.col("kind") == "warcinfo", "application/warc-fields").otherwise(F.col("mime"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("kind"))),
        _field("WARC-Record-ID", F.col("record_id")),
        _field("WARC-Date", F.col("date")),
        F.when(F.col("kind") != "warcinfo", _field("WARC-Target-URI", F.col("uri"))),
        F.when(F.col("kind") != "warcinfo", _field("WARC-IP-Address", F.col("ip"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, _field("WARC-Refers-To", F.col("first.record_id"))),
        F.when(revisit, _field("WARC-Profile", F.lit(profile))),
        _field("Content-Type", mime),
        _field("Content-Length", F.octet_length(body).cast("string")),
    )
    # The text writer puts the end of a record after each row, and the bytes of a string column stay as they are.
    rows = records.select(F.concat(header, F.lit(END), body.cast("string")).alias("value"))
    rows.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(out_dir)


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record of a WARC file, plain or gzip."""
    stream = _opened(data)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {line[:80]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str, key_header: str) -> DataFrame:
    """(record_id, kind, uri, date, digest, refers_to, key, n_bytes) of every record but warcinfo.

    ``digest`` is hexadecimal; ``n_bytes`` is the full payload's length, which a
    revisit knows from its HTTP header.
    """
    names = "record_id kind uri date digest refers_to key n_bytes".split()

    def parse(batches):
        for batch in batches:
            for data in batch.column(0).to_pylist():
                rows = []
                for f, block in parse_warc(data):
                    if f["warc-type"] == "warcinfo":
                        continue
                    head, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    size = int(_http_header(head, "Content-Length") or 0) if f["warc-type"] == "revisit" else len(payload)
                    digest = base64.b32decode(f["warc-payload-digest"].removeprefix("sha1:")).hex()
                    key = _http_header(head, key_header)
                    rows.append((f["warc-record-id"], f["warc-type"], f.get("warc-target-uri"), f["warc-date"], digest, f.get("warc-refers-to"), int(key) if key else None, size))
                if rows:
                    kinds = [pa.string()] * 6 + [pa.int64()] * 2
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{n} string" for n in names[:6]) + ", key long, n_bytes long")


def archive_index(spark: SparkSession, path: str, key_header: str) -> DataFrame:
    """(key, n_bytes, digest, kind, refers_to) of each record, ``refers_to`` being the key of the response that a revisit names.

    Pages that repeat in full have records of one id, each of which is returned once.
    """
    records = read_warc(spark, path, key_header)
    responses = records.where("kind = 'response'").select(F.col("record_id").alias("refers_to"), F.col("key").alias("first")).dropDuplicates(["refers_to"])
    return records.join(responses, "refers_to", "left").select("key", "n_bytes", "digest", "kind", F.col("first").alias("refers_to"))
