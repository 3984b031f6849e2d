"""Sort-related operators: pair parsing for secondary sorts and range boundaries.

The sorts themselves write ordered part files (``tallyframe.sources.ordered``);
this module holds what feeds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import BLANKS, field, split_first, strict_int, token_runs


def parse_text_pairs(lines: DataFrame, line: str = "line") -> DataFrame:
    """``first string, second int`` from ``word<TAB>integer`` lines; other lines are skipped.

    The rest after the first tab must be one strict decimal 32-bit integer
    (a further tab, non-digits or an out-of-range value drop the line).
    """
    has_tab = F.instr(F.col(line), "\t") > 0
    first, rest = split_first(F.col(line), "\t")
    second = strict_int(rest)
    return (
        lines.filter(has_tab)
        .select(*[c for c in lines.columns if c != line], first.alias("first"), second.alias("second"))
        .filter(F.col("second").isNotNull())
    )


def parse_int_pairs(lines: DataFrame, line: str = "line") -> DataFrame:
    """``first int, second int`` from whitespace-separated integers.

    Blank lines are skipped; a missing second number is 0; further tokens
    are ignored; a token that is not a strict 32-bit integer drops the line.
    """
    toks = token_runs(F.col(line), BLANKS)
    df = lines.withColumn("_t", toks).filter(F.size("_t") > 0)
    first = strict_int(field(F.col("_t"), 0))
    second = F.when(F.size("_t") >= 2, strict_int(field(F.col("_t"), 1))).otherwise(F.lit(0))
    return (
        df.select(*[c for c in lines.columns if c != line], first.alias("first"), second.alias("second"))
        .filter(F.col("first").isNotNull() & F.col("second").isNotNull())
    )


def sample_keys(df: DataFrame, key: str, sample_size: int, seed_cols: list[str] | None = None) -> DataFrame:
    """A repeatable sample of ``min(sample_size, rows)`` keys (all keys when the table is smaller).

    Rows are first thinned by a seeded Bernoulli sample of about three times
    ``sample_size`` rows, then ranked by a hash of ``seed_cols`` and the lowest
    ``sample_size`` kept.  The final top-k therefore merges at most a few times
    ``sample_size`` rows in one task, however many partitions the input has.
    If the thinned sample comes up short, the full input is ranked instead.
    """
    seed_cols = seed_cols or df.columns
    total = df.count()
    if total <= sample_size:
        return df.select(F.col(key).alias("key"))
    h = F.xxhash64(*[F.col(c) for c in seed_cols])
    ranked = df.select(F.col(key).alias("key"), h.alias("_h"))
    fraction = min(1.0, 3.0 * sample_size / total)
    thinned = ranked.sample(fraction=fraction, seed=20090817) if fraction < 1.0 else ranked
    picked = thinned.orderBy("_h", "key").limit(sample_size).select("key")
    if fraction < 1.0 and picked.count() < sample_size:
        picked = ranked.orderBy("_h", "key").limit(sample_size).select("key")
    return picked


def split_points(df: DataFrame, key: str, n: int, sample_size: int = 100_000, seed_cols: list[str] | None = None) -> DataFrame:
    """Equal-depth boundaries ``idx, key`` (idx 1..n-1) from a sample of ``m`` keys.

    Boundary ``idx`` is the sorted sample's key at 0-based index
    ``round(idx * m / n)`` (halves round up).  A key equal to a boundary
    belongs to the higher range.  Fails when ``n`` exceeds ``m``.
    """
    sample = sample_keys(df, key, sample_size, seed_cols)
    m = sample.count()
    if n > m:
        raise ValueError(f"cannot choose {n} ranges from a sample of {m} keys")
    w = Window.orderBy("key")
    ranked = sample.withColumn("_i", (F.row_number().over(w) - 1).cast("long"))
    idx = F.explode(F.sequence(F.lit(1), F.lit(n - 1))).alias("idx")
    wanted = ranked.sparkSession.range(1).select(idx).select(
        "idx", F.floor((F.col("idx") * F.lit(2 * m) + F.lit(n)) / F.lit(2 * n)).cast("long").alias("_i")
    )
    return wanted.join(ranked, "_i").select(F.col("idx").cast("int"), "key")
