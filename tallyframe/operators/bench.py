"""Sort-benchmark records: generation, checksum, order validation and write metrics.

Records are ``key binary, value binary``; keys compare as unsigned bytes,
which is Spark's own ordering of ``BinaryType``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.binary import checksum_hex, crc32_halves, prefix_int


# --- checksum ---------------------------------------------------------------


def checksum_aggs(key: str = "key", value: str = "value") -> list[Column]:
    """Aggregates ``records, _crc_hi, _crc_lo`` whose combination is the record checksum."""
    hi, lo = crc32_halves(F.col(key), F.col(value))
    return [
        F.count(F.lit(1)).alias("records"),
        F.sum(hi).cast("long").alias("_crc_hi"),
        F.sum(lo).cast("long").alias("_crc_lo"),
    ]


def checksum(records: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """One row ``records, checksum``: exact sum of CRC-32(key || value) as lower-case hex ('0' if empty).

    Independent of row order and partitioning; the sum is built from 16-bit
    halves so it stays exact in 64-bit partial aggregates.
    """
    agg = records.agg(*checksum_aggs(key, value))
    return agg.select("records", checksum_hex(F.col("_crc_hi"), F.col("_crc_lo")).alias("checksum"))


# --- validation -------------------------------------------------------------


def validate_sorted(records: DataFrame, file: str = "file_name", pos: str = "record_no", key: str = "key") -> DataFrame:
    """Order errors of sorted record files: ``kind, file_name, record_no, prev_key, key``.

    ``within``: a record whose key is below its predecessor's in the same file,
    found by joining each record to the one before it on (file, position) - a
    join spread by position, so one huge file is never one task.
    ``between``: a file whose first key is below the previous file's last key
    (files in name order); the per-file edge table has one row per file.
    """
    cur = records.select(F.col(file).alias("file_name"), F.col(pos).alias("record_no"), F.col(key).alias("key"))
    prev = cur.select("file_name", (F.col("record_no") + 1).alias("record_no"), F.col("key").alias("prev_key"))
    within = (
        cur.join(prev, ["file_name", "record_no"])
        .filter(F.col("key") < F.col("prev_key"))
        .select(F.lit("within").alias("kind"), "file_name", "record_no", "prev_key", "key")
    )
    edges = cur.groupBy("file_name").agg(
        F.min("record_no").alias("_first_no"),
        F.min_by("key", "record_no").alias("_first_key"),
        F.max_by("key", "record_no").alias("_last_key"),
    )
    w = Window.orderBy("file_name")
    between = (
        edges.withColumn("prev_key", F.lag("_last_key").over(w))
        .filter(F.col("prev_key").isNotNull() & (F.col("_first_key") < F.col("prev_key")))
        .select(
            F.lit("between").alias("kind"),
            "file_name",
            F.col("_first_no").alias("record_no"),
            "prev_key",
            F.col("_first_key").alias("key"),
        )
    )
    return within.unionByName(between)


# --- prefix routing -----------------------------------------------------------


def prefix_file(key: Column, files: int) -> Column:
    """File number ``floor(P / ceil(2^24 / files))`` of a key whose first three bytes read as ``P``."""
    width = -(-(1 << 24) // files)
    return F.floor(prefix_int(key, 3) / F.lit(width)).cast("int")


# --- metrics gathered during a write -------------------------------------------


def observe_write_metrics(records: DataFrame, key: str = "key", value: str = "value") -> tuple[DataFrame, Observation]:
    """Attach record, byte and checksum totals to ``records``; they fill in when it is written."""
    obs = Observation("write_metrics")
    hi, lo = crc32_halves(F.col(key), F.col(value))
    observed = records.observe(
        obs,
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length(key) + F.octet_length(value)), F.lit(0)).cast("long").alias("bytes"),
        F.coalesce(F.sum(hi), F.lit(0)).cast("long").alias("crc_hi"),
        F.coalesce(F.sum(lo), F.lit(0)).cast("long").alias("crc_lo"),
    )
    return observed, obs


def metrics_frame(spark: SparkSession, obs: Observation) -> DataFrame:
    """One row ``records, bytes, checksum`` from a completed observation."""
    m = obs.get
    row = spark.createDataFrame([(int(m["records"]), int(m["bytes"]), int(m["crc_hi"]), int(m["crc_lo"]))], "records long, bytes long, hi long, lo long")
    return row.select("records", "bytes", checksum_hex(F.col("hi"), F.col("lo")).alias("checksum"))


# --- generators -----------------------------------------------------------------

# Constants of the 128-bit linear congruential generator behind the benchmark
# records: X(n+1) = (A * X(n) + C) mod 2^128, X(0) = 0, row r uses X(r+1).
LCG_A = 0x2360ED051FC65DA44385DF649FCCF645
LCG_C = 0x4A696D47726179524950202020202001
_MASK = (1 << 128) - 1


def _jump(steps: int) -> tuple[int, int]:
    """(a, c) with X(n+steps) = a * X(n) + c, by repeated squaring of the affine step."""
    a, c = 1, 0
    ma, mc = LCG_A, LCG_C
    while steps:
        if steps & 1:
            a, c = (ma * a) & _MASK, (ma * c + mc) & _MASK
        ma, mc = (ma * ma) & _MASK, (ma * mc + mc) & _MASK
        steps >>= 1
    return a, c


def _record(row: int, state: int, ascii_form: bool) -> bytes:
    hexs = f"{state:032X}"
    rown = f"{row:032X}".encode()
    if not ascii_form:
        key = state.to_bytes(16, "big")[:10]
        filler = "".join(ch * 4 for ch in hexs[20:32]).encode()
        return key + b"\x00\x11" + rown + b"\x88\x99\xAA\xBB" + filler + b"\xCC\xDD\xEE\xFF"
    hi, lo = state >> 64, state & ((1 << 64) - 1)
    digits = []
    for _ in range(8):
        digits.append(32 + hi % 95)
        hi //= 95
    for _ in range(2):
        digits.append(32 + lo % 95)
        lo //= 95
    filler = "".join(ch * 4 for ch in hexs[19:32]).encode()
    return bytes(digits) + b"  " + rown + b"  " + filler + b"\r\n"


def gen_sort_records(spark: SparkSession, n: int | str, start: int = 0, partitions: int | None = None, ascii_form: bool = False) -> DataFrame:
    """Deterministic 100-byte benchmark records for rows ``start .. start+n-1``: ``row, key, value``.

    Each Arrow batch jumps the generator straight to its first row, so the
    output is the same for any partitioning.  ``n`` accepts k/m/b/t suffixes
    (10^3, 10^6, 10^9, 10^12).
    """
    n = parse_count(n)
    parts = partitions or max(spark.sparkContext.defaultParallelism, min(100_000, n // 250_000 + 1))
    ids = spark.range(start, start + n, numPartitions=min(parts, max(n, 1)))

    def gen(batches):
        import pyarrow as pa

        for b in batches:
            rows = b.column(0).to_pylist()
            if not rows:
                continue
            a, c = _jump(rows[0] + 1)
            state = c  # X(rows[0] + 1) from X(0) = 0
            keys, values = [], []
            prev = rows[0]
            for r in rows:
                if r != prev:
                    ja, jc = _jump(r - prev)
                    state = (ja * state + jc) & _MASK
                    prev = r
                rec = _record(r, state, ascii_form)
                keys.append(rec[:10])
                values.append(rec[10:])
                state = (LCG_A * state + LCG_C) & _MASK
                prev = r + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(keys, pa.binary()), pa.array(values, pa.binary())],
                names=["row", "key", "value"],
            )

    return ids.mapInArrow(gen, "row long, key binary, value binary")


def parse_count(n: int | str) -> int:
    """``10k`` -> 10_000, ``5m`` -> 5_000_000, ``2b`` -> 2 * 10^9, ``1t`` -> 10^12."""
    if isinstance(n, int):
        return n
    s = str(n).strip().lower()
    mult = {"k": 10**3, "m": 10**6, "b": 10**9, "t": 10**12}
    if s and s[-1] in mult:
        return int(s[:-1]) * mult[s[-1]]
    return int(s)


def _md5_bytes(*parts: Column, length: Column) -> Column:
    """``length`` pseudo-random bytes: MD5 blocks of ``parts`` and a block number, joined as hex once."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(length / 16).cast("int") - 1, F.lit(0))),
        lambda i: F.md5(F.concat_ws(":", *[p.cast("string") for p in parts], i.cast("string"))),
    )
    return F.substring(F.unhex(F.array_join(blocks, "")), 1, length)


def gen_random_bytes(
    spark: SparkSession,
    total_bytes: int,
    seed: int = 0,
    key_len: tuple[int, int] = (10, 1000),
    value_len: tuple[int, int] = (0, 20000),
    partitions: int | None = None,
) -> DataFrame:
    """Random binary ``key, value`` pairs with uniform lengths in ``[lo, hi)``, about ``total_bytes`` in all.

    Rows = ``total_bytes`` divided by the mean row size; every byte is a pure
    function of (seed, row), so reruns and retries reproduce the table.
    """
    mean = (key_len[0] + key_len[1] - 1) / 2 + (value_len[0] + value_len[1] - 1) / 2
    rows = max(1, int(total_bytes // max(mean, 1)))
    ids = spark.range(0, rows, numPartitions=partitions or max(1, rows // 100_000 + 1))

    def uniform(tag: str, lo: int, hi: int) -> Column:
        h = F.xxhash64(F.lit(seed), F.lit(tag), F.col("id"))
        return (F.lit(lo) + F.pmod(h, F.lit(max(hi - lo, 1)))).cast("int")

    return ids.select(
        _md5_bytes(F.lit(seed), F.lit("k"), F.col("id"), length=uniform("kl", *key_len)).alias("key"),
        _md5_bytes(F.lit(seed), F.lit("v"), F.col("id"), length=uniform("vl", *value_len)).alias("value"),
    )


def gen_random_text(
    spark: SparkSession,
    vocab: DataFrame,
    total_bytes: int,
    work_dir: str,
    seed: int = 0,
    key_words: tuple[int, int] = (5, 10),
    value_words: tuple[int, int] = (10, 100),
    word: str = "word",
    partitions: int | None = None,
) -> DataFrame:
    """Random sentences ``key, value`` drawn from ``vocab``; every word is followed by a space.

    The distinct vocabulary is written once under ``work_dir`` and numbered
    from its part files (per-file offsets, no single-task window); each word
    slot then picks a word by hashed index through a join, so the vocabulary
    is never collected and the table size is set by ``total_bytes``.
    """
    from tallyframe.sources.ordered import read_positioned

    vocab.select(F.col(word).alias("w")).distinct().write.parquet(f"{work_dir}/vocabulary")
    numbered = read_positioned(spark, f"{work_dir}/vocabulary").select("w", (F.col("position") - 1).alias("wid"))
    stats = numbered.agg(F.count(F.lit(1)).alias("nv"), F.avg(F.length("w")).alias("avg_len")).collect()[0]
    nv, avg_len = int(stats["nv"]), float(stats["avg_len"] or 1.0)
    if nv == 0:
        raise ValueError("empty vocabulary")
    mean_words = (key_words[0] + key_words[1] - 1) / 2 + (value_words[0] + value_words[1] - 1) / 2
    rows = max(1, int(total_bytes // max(mean_words * (avg_len + 1), 1)))
    ids = spark.range(0, rows, numPartitions=partitions or max(1, rows // 100_000 + 1))

    def uniform(tag: str, lo: int, hi: int) -> Column:
        return (F.lit(lo) + F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), F.col("id")), F.lit(max(hi - lo, 1)))).cast("int")

    slots = ids.select(
        "id",
        F.posexplode(
            F.concat(
                F.transform(F.sequence(F.lit(1), uniform("kn", *key_words)), lambda i: F.lit("k")),
                F.transform(F.sequence(F.lit(1), uniform("vn", *value_words)), lambda i: F.lit("v")),
            )
        ).alias("slot", "part"),
    ).withColumn("wid", F.pmod(F.xxhash64(F.lit(seed), F.lit("w"), F.col("id"), F.col("slot")), F.lit(nv)))
    picked = slots.join(numbered, "wid")
    words = F.transform(F.array_sort(F.collect_list(F.struct("slot", "w"))), lambda s: F.concat(s["w"], F.lit(" ")))
    sentences = picked.groupBy("id", "part").agg(F.array_join(words, "").alias("text"))
    return (
        sentences.groupBy("id")
        .agg(
            F.max(F.when(F.col("part") == "k", F.col("text"))).alias("key"),
            F.max(F.when(F.col("part") == "v", F.col("text"))).alias("value"),
        )
        .select("key", "value")
    )
