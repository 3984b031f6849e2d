"""Column expressions for splitting lines into fields and tokens.

Every tokenizer here runs inside the JVM (regular expressions over
``StringType``), so it stays in whole-stage code generation.

Two families of splitting rules exist:

* *token runs* - maximal runs of non-delimiter characters; there are never
  empty tokens (``words``, ``split_nonempty``);
* *delimiter splits* - the line is cut at every single delimiter character.
  Leading and inner empty pieces stay, trailing empty pieces are dropped, an
  empty line gives one empty piece and a line made only of delimiters gives
  none (``split``, ``space``, ``space_tab``, ``index``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as matched by a Java regular expression's \s:
# space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"
# Delimiters of a default string tokenizer: space, tab, line feed,
# carriage return, form feed (no vertical tab).
BLANKS = " \t\n\r\f"

# Delimiter sets of the delimiter-split tokenizers, by mode name.
SPLIT_DELIMITERS = {
    "split": WHITESPACE,
    "space": " ",
    "space_tab": " \t",
    "index": WHITESPACE + '"()',
}
TOKEN_MODES = ("words", "split", "split_nonempty", "space", "space_tab", "index")

_ESCAPES = {
    " ": " ",
    "\t": "\\t",
    "\n": "\\n",
    "\x0b": "\\x0B",
    "\f": "\\f",
    "\r": "\\r",
    '"': '"',
    "(": "\\(",
    ")": "\\)",
}


def char_class(chars: str, negate: bool = False) -> str:
    """Java regular-expression character class matching exactly ``chars``."""
    body = "".join(_ESCAPES.get(c, "\\" + c if not c.isalnum() else c) for c in chars)
    return "[" + ("^" if negate else "") + body + "]"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delimiter_split(line: Column | str, delimiters: str) -> Column:
    """Split at each single delimiter character with the trailing-empty rule.

    ``" a  b "`` split at spaces gives ``["", "a", "", "b"]``; ``""`` gives
    ``[""]`` and ``"   "`` gives ``[]``.
    """
    line = _as_col(line)
    stripped = F.rtrim(line, F.lit(delimiters))
    return F.when(stripped == "", F.when(line == "", F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))).otherwise(
        F.split(stripped, char_class(delimiters), -1)
    )


def leading_fields(line: Column | str, k: int, delimiters: str | None = None) -> Column:
    """The first pieces of ``delimiter_split(line)``, at most ``k + 1`` of them.

    Pieces ``0 .. k-1`` are exact; piece ``k``, when present, is the rest of
    the line and means there are more than ``k`` pieces.  The regular
    expression stops after the ``k``-th delimiter, so a long line costs no
    more than its first fields.
    """
    delimiters = WHITESPACE if delimiters is None else delimiters
    line = _as_col(line)
    stripped = F.rtrim(line, F.lit(delimiters))
    only_delimiters = (stripped == "") & (line != "")
    return F.when(only_delimiters, F.array().cast("array<string>")).otherwise(F.split(stripped, char_class(delimiters), k + 1))


def has_fields(line: Column | str, k: int, delimiters: str | None = None) -> Column:
    """True when ``delimiter_split(line)`` has at least ``k`` pieces, without splitting the line.

    After trailing delimiters are trimmed, ``k`` pieces means ``k - 1``
    delimiters; an anchored match stops at the ``(k-1)``-th one.
    """
    delimiters = WHITESPACE if delimiters is None else delimiters
    line = _as_col(line)
    stripped = F.rtrim(line, F.lit(delimiters))
    if k <= 0:
        return F.lit(True)
    if k == 1:
        return (line == "") | (stripped != "")
    d, nd = char_class(delimiters), char_class(delimiters, negate=True)
    return stripped.rlike(f"^(?:{nd}*{d}){{{k - 1}}}")


def token_runs(line: Column | str, delimiters: str) -> Column:
    """Maximal runs of characters outside ``delimiters``; never empty."""
    return F.regexp_extract_all(_as_col(line), F.lit(char_class(delimiters, negate=True) + "+"), 0)


def tokens(line: Column | str, mode: str = "words") -> Column:
    """Array of tokens of ``line`` under one of the tokenizer modes.

    ``words``: runs of characters other than space, tab, LF, CR, FF.
    ``split``: cut at each whitespace character (also vertical tab).
    ``split_nonempty``: ``split`` without its empty tokens.
    ``space``: cut at each space only.  ``space_tab``: at each space or tab.
    ``index``: at each whitespace character, double quote and parenthesis.
    """
    if mode == "words":
        return token_runs(line, BLANKS)
    if mode == "split_nonempty":
        return token_runs(line, WHITESPACE)
    if mode in SPLIT_DELIMITERS:
        return delimiter_split(line, SPLIT_DELIMITERS[mode])
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {TOKEN_MODES}")


def whitespace_fields(line: Column | str) -> Column:
    """Positional fields of a record line: the ``split`` rule."""
    return delimiter_split(line, WHITESPACE)


def field(fields: Column, i: int) -> Column:
    """0-based field ``i`` of an array, NULL when absent (never throws)."""
    return F.get(fields, i)


def split_first(line: Column | str, sep: str = "\t") -> tuple[Column, Column]:
    """Key and value of ``line`` cut at the first ``sep``.

    Without a separator the whole line is the key and the value is ''.
    """
    line = _as_col(line)
    pos = F.instr(line, sep)
    key = F.when(pos == 0, line).otherwise(F.substr(line, F.lit(1), pos - 1))
    value = F.when(pos == 0, F.lit("")).otherwise(F.substr(line, pos + len(sep)))
    return key, value


def strict_int(text: Column) -> Column:
    """A plain decimal 32-bit signed integer (optional sign, digits only), else NULL."""
    ok = text.rlike("^[+-]?[0-9]+\\z")
    return F.when(ok, text.try_cast("int"))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units; a character above U+FFFF counts twice."""
    return F.floor(F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")
