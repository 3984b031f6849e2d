"""Text-corpus operators: tokenizing, word counts, regex matches, inverted index,
word-length statistics, declarative aggregation and copy detection.

All counting is a ``groupBy`` with partial aggregation before the shuffle, so
a very frequent word is pre-summed map-side and never piles up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import tokens


def tokenize(lines: DataFrame, mode: str = "words", line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token: ``keep... , token_no (1-based), token``."""
    keep = keep if keep is not None else [c for c in lines.columns if c != line]
    return lines.select(*keep, F.posexplode(tokens(F.col(line), mode)).alias("_pos", "token")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("token_no"), "token"
    )


def word_count(lines: DataFrame, mode: str = "words", line: str = "line") -> DataFrame:
    """``word, cnt``: occurrences of each distinct token."""
    words = lines.select(F.explode(tokens(F.col(line), mode)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def extract_matches(
    lines: DataFrame, pattern: str, group: int = 0, line: str = "line", keep: list[str] | None = None
) -> DataFrame:
    """One row per non-overlapping match, left to right: ``keep..., match_no, match``."""
    keep = keep if keep is not None else [c for c in lines.columns if c != line]
    found = F.regexp_extract_all(F.col(line), F.lit(pattern), group)
    return lines.select(*keep, F.posexplode(found).alias("_pos", "match")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("match_no"), "match"
    )


def grep_count(lines: DataFrame, pattern: str, group: int = 0, line: str = "line") -> DataFrame:
    """``match, cnt``: how often each matched string occurs."""
    found = lines.select(F.explode(F.regexp_extract_all(F.col(line), F.lit(pattern), group)).alias("match"))
    return found.groupBy("match").agg(F.count(F.lit(1)).alias("cnt"))


def inverted_index_postings(docs: DataFrame, doc: str = "doc_name", line: str = "line") -> DataFrame:
    """Flat postings ``word, doc, cnt`` under the ``index`` tokenizer (one row per word and document)."""
    words = docs.select(F.col(doc).alias("doc"), F.explode(tokens(F.col(line), "index")).alias("word"))
    return words.groupBy("word", "doc").agg(F.count(F.lit(1)).alias("cnt"))


def inverted_index(docs: DataFrame, doc: str = "doc_name", line: str = "line") -> DataFrame:
    """``word, postings``: per word the sorted array of ``struct(doc, cnt)``.

    The folded array of a word found in every document is as long as the
    document count; ``inverted_index_postings`` is the unfolded form.
    """
    flat = inverted_index_postings(docs, doc, line)
    return flat.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("doc", "cnt"))).alias("postings"))


def postings_text(index: DataFrame) -> DataFrame:
    """Text lines ``word<TAB>doc:cnt---doc:cnt`` of an inverted index."""
    packed = F.array_join(
        F.transform("postings", lambda p: F.concat(p["doc"], F.lit(":"), p["cnt"].cast("string"))), "---"
    )
    return index.select(F.concat(F.col("word"), F.lit("\t"), packed).alias("value"))


# --- word lengths ---------------------------------------------------------


def word_lengths(lines: DataFrame, mode: str = "words", line: str = "line", utf16: bool = False) -> DataFrame:
    """``length`` of every token occurrence, in code points (or UTF-16 units)."""
    from tallyframe.functions.text import utf16_length

    w = lines.select(F.explode(tokens(F.col(line), mode)).alias("w"))
    length = utf16_length(F.col("w")) if utf16 else F.length("w")
    return w.select(length.cast("int").alias("length"))


def word_length_mean(lengths: DataFrame) -> DataFrame:
    """One row ``n, total_len, mean``; with no tokens ``0, 0, NULL``."""
    return lengths.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("total_len"),
        F.try_divide(F.sum("length"), F.count(F.lit(1))).cast("double").alias("mean"),
    )


def word_length_histogram(lengths: DataFrame) -> DataFrame:
    """``length, cnt``: token occurrences per length."""
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("cnt"))


def lower_median_from_histogram(hist: DataFrame, value: str = "length", cnt: str = "cnt") -> DataFrame:
    """One row ``median``: the value at 1-based position ceil(n/2) of the sorted values.

    Works on the histogram, whose size is the number of distinct values, so the
    single running-sum window is bounded by the value domain, not the data.
    """
    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(value, F.sum(cnt).over(w).alias("_cum"), F.sum(cnt).over(Window.partitionBy()).alias("_n"))
    picked = cum.filter(F.col("_cum") >= F.ceil(F.col("_n") / 2)).agg(F.min(value).cast("long").alias("median"))
    return picked


def word_length_stddev(lengths: DataFrame) -> DataFrame:
    """One row ``n, total_len, total_sq, stddev`` (population form); NULL deviation when empty."""
    agg = lengths.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("total_len"),
        F.coalesce(F.sum(F.col("length").cast("long") * F.col("length")), F.lit(0)).cast("long").alias("total_sq"),
    )
    mean = F.col("total_len") / F.col("n")
    std = F.when(F.col("n") > 0, F.sqrt(F.col("total_sq") / F.col("n") - mean * mean))
    return agg.select("n", "total_len", "total_sq", std.cast("double").alias("stddev"))


def approx_length_quantiles(lengths: DataFrame, qs=(0.25, 0.5, 0.75, 0.99), accuracy: int = 10000) -> DataFrame:
    """``q, length`` from a mergeable quantile sketch; rank error at most ``n/accuracy``."""
    arr = lengths.agg(F.percentile_approx("length", list(qs), accuracy).alias("_v"))
    qcol = F.array(*[F.lit(float(q)) for q in qs])
    return arr.filter(F.col("_v").isNotNull()).select(
        F.explode(F.arrays_zip(qcol.alias("q"), F.col("_v").alias("length"))).alias("_z")
    ).select(F.col("_z.q").alias("q"), F.col("_z.length").cast("int").alias("length"))


def _sketch_value(col: str) -> Column:
    # The sketch skips empty strings, so every value gets the same one-character
    # prefix: the mapping stays one-to-one and '' becomes countable.
    return F.concat(F.lit("v"), F.col(col).cast("string"))


def approx_distinct(df: DataFrame, col: str, lg_k: int = 16) -> DataFrame:
    """One row ``estimate``: HyperLogLog estimate of distinct values (relative error about 0.4%)."""
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_value(col), lg_k)).cast("double").alias("estimate"))


def approx_distinct_by(df: DataFrame, key: str, col: str, lg_k: int = 16) -> DataFrame:
    """``key, estimate`` per group from mergeable sketches; small groups are counted exactly (coupon lists)."""
    sketch = F.hll_sketch_agg(_sketch_value(col), lg_k)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimate"))


TEXT_STATISTICS = ("lines", "words", "distinct_words", "mean_length", "median_length", "stddev_length")


def text_report(lines: DataFrame, statistics: tuple[str, ...] | list[str] = TEXT_STATISTICS, by: str = "doc_name", line: str = "line") -> DataFrame:
    """One row per ``by`` with the chosen ``statistics`` of its words, from one pass over the text.

    Every line gives its words and one NULL.  They are counted per word, then
    per word length, so what is left of a file is one row for each length.  The
    statistics of the lengths are NULL for a file without words.
    """
    unknown = set(statistics) - set(TEXT_STATISTICS)
    if unknown or not statistics:
        raise ValueError(f"choose from {TEXT_STATISTICS}, not {sorted(unknown)}")
    end_of_line = F.array(F.lit(None).cast("string"))
    words = lines.select(by, F.explode(F.concat(tokens(F.col(line), "words"), end_of_line)).alias("word"))
    per_word = words.groupBy(by, "word").agg(F.count(F.lit(1)).alias("cnt"))
    lengths = per_word.groupBy(by, F.length("word").cast("long").alias("length")).agg(F.count("word").alias("different"), F.sum("cnt").alias("cnt"))
    if "median_length" in statistics:
        in_file = Window.partitionBy(by)
        cnt = F.when(F.col("length").isNotNull(), F.col("cnt"))
        up_to_here = F.sum(cnt).over(in_file.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        lengths = lengths.withColumn("upper", up_to_here * 2 >= F.sum(cnt).over(in_file))
    n = F.sum(F.when(F.col("length").isNotNull(), F.col("cnt")))
    mean = F.try_divide(F.sum(F.col("length") * F.col("cnt")), n)
    variance = F.try_divide(F.sum(F.col("length") * F.col("length") * F.col("cnt")), n) - mean * mean
    found = {
        "lines": F.sum(F.when(F.col("length").isNull(), F.col("cnt"))),
        "words": F.coalesce(n, F.lit(0)),
        "distinct_words": F.sum("different"),
        "mean_length": mean,
        "median_length": F.min(F.when(F.col("upper"), F.col("length"))) if "median_length" in statistics else None,
        "stddev_length": F.when(n > 0, F.sqrt(F.greatest(variance, F.lit(0.0)))),
    }
    return lengths.groupBy(by).agg(*[found[name].alias(name) for name in statistics])


# --- declarative aggregation ----------------------------------------------


@dataclass(frozen=True)
class AggSpec:
    """One aggregator entry per input row: ``kind`` applied to ``value`` under the id ``id``.

    ``id`` and ``value`` may be arrays of equal length (one entry per element),
    which is how a per-line spec emits one entry per token.
    """

    kind: str
    id: Column
    value: Column


def long_sum(id: Column, value: Column | None = None) -> AggSpec:
    """Sum of 64-bit values per id (a value of 1 counts entries)."""
    return AggSpec("long_sum", id, value if value is not None else F.lit(1))


def value_histogram(id: Column, value: Column) -> AggSpec:
    """Per id, statistics over how often each distinct value occurs."""
    return AggSpec("value_histogram", id, value)


def _entries(df: DataFrame, spec: AggSpec) -> DataFrame:
    ids, vals = spec.id, spec.value
    exploded = df.select(ids.alias("_id"), vals.alias("_v"))
    dtypes = dict(exploded.dtypes)
    if dtypes["_id"].startswith("array") and dtypes["_v"].startswith("array"):
        return exploded.select(F.explode(F.arrays_zip("_id", "_v")).alias("_e")).select("_e._id", "_e._v")
    if dtypes["_id"].startswith("array"):
        return exploded.select(F.explode("_id").alias("_id"), "_v")
    if dtypes["_v"].startswith("array"):
        return exploded.select("_id", F.explode("_v").alias("_v"))
    return exploded


def aggregate_by_spec(df: DataFrame, spec: AggSpec) -> DataFrame:
    """Reduce the entries of one aggregator spec per id.

    ``long_sum`` gives ``id, value``; ``value_histogram`` gives ``id, n_unique,
    min, median, max, mean, stddev`` over per-value counts, with the upper median
    (0-based index floor(n_unique/2) of the ascending counts) and the population
    deviation.
    """
    entries = _entries(df, spec)
    if spec.kind == "long_sum":
        return entries.groupBy("_id").agg(F.sum(F.col("_v").cast("long")).alias("value")).withColumnRenamed("_id", "id")
    if spec.kind == "value_histogram":
        per_value = entries.groupBy("_id", "_v").agg(F.count(F.lit(1)).alias("_c"))
        return per_value.groupBy("_id").agg(
            F.count(F.lit(1)).alias("n_unique"),
            F.min("_c").alias("min"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _c DESC)").cast("long").alias("median"),
            F.max("_c").alias("max"),
            F.avg("_c").alias("mean"),
            F.stddev_pop("_c").alias("stddev"),
        ).withColumnRenamed("_id", "id")
    raise ValueError(f"unknown aggregator {spec.kind!r}")


def aggregate_by_specs(df: DataFrame, specs: dict[str, AggSpec]) -> DataFrame:
    """Reduce the entries of several aggregator specs in one pass over ``df``.

    One row per name of ``specs`` and id: ``name, id``, then ``value`` for a
    ``long_sum``, or the statistics of ``aggregate_by_spec`` for a
    ``value_histogram``; the columns of the other kind are NULL.  Ids are text.
    """
    unknown = {spec.kind for spec in specs.values()} - {"long_sum", "value_histogram"}
    if unknown:
        raise ValueError(f"unknown aggregators {sorted(unknown)}")
    listed = df.select(*[c.alias(f"_{part}{i}") for i, spec in enumerate(specs.values()) for part, c in (("id", spec.id), ("v", spec.value))])
    kinds = dict(listed.dtypes)
    entries = []
    for i, (name, spec) in enumerate(specs.items()):
        id, value = F.col(f"_id{i}"), F.col(f"_v{i}")
        many_ids, many_values = (kinds[f"_{part}{i}"].startswith("array") for part in ("id", "v"))

        def entry(id: Column, value: Column, name=name, spec=spec) -> Column:
            amount, seen = (value.cast("long"), F.lit(None)) if spec.kind == "long_sum" else (F.lit(None), value)
            return F.struct(F.lit(name).alias("name"), id.cast("string").alias("id"), amount.cast("long").alias("amount"), seen.cast("string").alias("seen"))

        if many_ids and many_values:
            entries.append(F.transform(F.arrays_zip(id.alias("id"), value.alias("v")), lambda z: entry(z["id"], z["v"])))
        elif many_ids:
            entries.append(F.transform(id, lambda x: entry(x, F.col(f"_v{i}"))))
        elif many_values:
            entries.append(F.transform(value, lambda x: entry(F.col(f"_id{i}"), x)))
        else:
            entries.append(F.array(entry(id, value)))
    rows = listed.select(F.explode(F.concat(*entries)).alias("e")).select("e.*")
    seen = rows.groupBy("name", "id", "seen").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("cnt"))
    sums = F.lit([name for name, spec in specs.items() if spec.kind == "long_sum"] or None).cast("array<string>")
    times = F.when(~F.coalesce(F.array_contains(sums, F.col("name")), F.lit(False)), F.col("cnt"))
    return seen.withColumn("cnt", times).groupBy("name", "id").agg(
        F.sum("amount").alias("value"),
        F.when(F.count("cnt") > 0, F.count("cnt")).alias("n_unique"),
        F.min("cnt").alias("min"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY cnt DESC)").cast("long").alias("median"),
        F.max("cnt").alias("max"),
        F.avg("cnt").alias("mean"),
        F.stddev_pop("cnt").alias("stddev"),
    )


def word_frequency_summary(lines: DataFrame, mode: str = "space_tab", line: str = "line") -> DataFrame:
    """One row of statistics over per-word counts (value-histogram aggregator)."""
    spec = value_histogram(F.lit("WORD_HISTOGRAM"), tokens(F.col(line), mode))
    stats = aggregate_by_spec(lines, spec)
    one = lines.sparkSession.range(1).select(F.lit("WORD_HISTOGRAM").alias("id"))
    return one.join(stats, "id", "left").select(
        F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
        "min",
        "median",
        "max",
        F.col("mean").cast("double").alias("mean"),
        F.col("stddev").cast("double").alias("stddev"),
    )


def aggregate_word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Word count as a long-sum aggregator spec: ``word, cnt``."""
    spec = long_sum(tokens(F.col(line), "words"))
    return aggregate_by_spec(lines, spec).select(F.col("id").alias("word"), F.col("value").alias("cnt"))


# --- copies ---------------------------------------------------------------


def duplicate_documents(lines: DataFrame, doc: str = "doc_name", line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Documents whose whole text equals another's: ``doc_name, original, copies``.

    A document is fingerprinted by two order-sensitive 64-bit hashes of
    (line number, text) summed over its lines, plus its line count, all
    partial aggregates; documents are grouped by
    fingerprint, and candidates are confirmed line by line with an exact join
    against the group's smallest name, so hash collisions cannot produce a
    false copy.
    """
    h1 = F.xxhash64(F.col(line_no), F.col(line))
    h2 = F.xxhash64(F.col(line), F.col(line_no), F.lit("second seed"))
    # Each 64-bit hash is summed as two 32-bit halves in longs: exact, no overflow.
    parts = {"_a": F.shiftright(h1, 32), "_b": h1.bitwiseAND(F.lit(0xFFFFFFFF)), "_c": F.shiftright(h2, 32), "_d": h2.bitwiseAND(F.lit(0xFFFFFFFF))}
    fp = lines.groupBy(doc).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(k) for k, v in parts.items()])
    keys = ["_n", *parts]
    # Candidate original per fingerprint: the smallest name.
    first = fp.groupBy(*keys).agg(F.min(doc).alias("_orig"), F.count(F.lit(1)).alias("_size"))
    cands = fp.join(first.filter(F.col("_size") > 1), keys).filter(F.col(doc) != F.col("_orig"))
    cands = cands.select(doc, "_orig", "_n")
    # Exact check: every line of the candidate equals the original's line.
    mine = lines.join(cands.select(doc, "_orig"), doc).select(doc, "_orig", line_no, line)
    theirs = lines.select(F.col(doc).alias("_orig"), line_no, F.col(line).alias("_oline"))
    matched = (
        mine.join(theirs, ["_orig", line_no])
        .filter(F.col(line) == F.col("_oline"))
        .groupBy(doc, "_orig")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    confirmed = matched.join(cands, [doc, "_orig"]).filter(F.col("_m") == F.col("_n")).select(doc, "_orig")
    # Group size: the original plus its confirmed copies.
    sizes = confirmed.groupBy("_orig").agg((F.count(F.lit(1)) + 1).alias("copies"))
    return confirmed.join(sizes, "_orig").select(doc, F.col("_orig").alias("original"), F.col("copies").cast("long"))
