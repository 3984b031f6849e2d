"""Column expressions shared by the operators: tokenizers, field splits, checksums."""

from tallyframe.functions.binary import checksum_hex, crc32_halves, prefix_int
from tallyframe.functions.text import (
    BLANKS,
    TOKEN_MODES,
    WHITESPACE,
    delimiter_split,
    field,
    has_fields,
    leading_fields,
    split_first,
    strict_int,
    token_runs,
    tokens,
    utf16_length,
    whitespace_fields,
)

__all__ = [
    "BLANKS",
    "TOKEN_MODES",
    "WHITESPACE",
    "checksum_hex",
    "crc32_halves",
    "delimiter_split",
    "field",
    "has_fields",
    "leading_fields",
    "prefix_int",
    "split_first",
    "strict_int",
    "token_runs",
    "tokens",
    "utf16_length",
    "whitespace_fields",
]
