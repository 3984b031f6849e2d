"""Tokenizer and field-split rules, against hand cases and a plain-Python model of Java's split."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions.text import SPLIT_DELIMITERS, WHITESPACE, delimiter_split, has_fields, leading_fields, tokens


def java_split(line: str, delims: str) -> list[str]:
    """Reference model: cut at each delimiter, drop trailing empties, '' gives ['']."""
    if line == "":
        return [""]
    parts = re.split("[" + re.escape(delims) + "]", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


CASES = [
    ("words", " a  b ", ["a", "b"]),
    ("split_nonempty", " a  b ", ["a", "b"]),
    ("split", " a  b ", ["", "a", "", "b"]),
    ("split", "", [""]),
    ("split", "  ", []),
    ("space", " a  b\tc ", ["", "a", "", "b\tc"]),
    ("space_tab", "a b\tc", ["a", "b", "c"]),
    ("index", "f(x) y", ["f", "x", "", "y"]),
    ("words", "a\x0bb c", ["a\x0bb", "c"]),
    ("split", "a\x0bb c", ["a", "b", "c"]),
    ("split", "x \r", ["x"]),
    ("space", "a  \n", ["a", "", "\n"]),
]


def test_tokenizer_modes(spark):
    df = spark.createDataFrame([(i, line) for i, (_, line, _) in enumerate(CASES)], "i int, line string")
    cols = [tokens(F.col("line"), mode).alias(f"m{i}") for i, (mode, _, _) in enumerate(CASES)]
    got = {r["i"]: r for r in df.select("i", *cols).collect()}
    for i, (mode, line, want) in enumerate(CASES):
        assert got[i][f"m{i}"] == want, (mode, line)


def test_unknown_mode():
    with pytest.raises(ValueError):
        tokens(F.col("line"), "nope")


# Lines drawn from a small alphabet of letters and every delimiter character.
line_text = st.text(alphabet=list("ab" + WHITESPACE + '"()'), max_size=12)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line_text, min_size=1, max_size=20))
def test_delimiter_split_matches_model(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    out = df.select(
        "i",
        *[delimiter_split(F.col("line"), d).alias(m) for m, d in SPLIT_DELIMITERS.items()],
        has_fields(F.col("line"), 3).alias("ok3"),
        leading_fields(F.col("line"), 3).alias("lead"),
    ).collect()
    for r in out:
        s = lines[r["i"]]
        for m, d in SPLIT_DELIMITERS.items():
            assert r[m] == java_split(s, d), (m, s)
        full = java_split(s, WHITESPACE)
        assert r["ok3"] == (len(full) >= 3), s
        assert r["lead"][:3] == full[:3], s
        assert (len(r["lead"]) >= 4) == (len(full) > 3), s
