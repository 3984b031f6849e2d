"""Column expressions over binary keys and record checksums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def crc32_halves(*parts: Column) -> tuple[Column, Column]:
    """CRC-32 of the concatenated bytes, as its high and low 16-bit halves.

    Summing the halves as 64-bit longs cannot overflow before 2^47 rows,
    which keeps an exact checksum sum on cheap long aggregates.
    """
    crc = F.crc32(F.concat(*parts))
    return F.shiftright(crc, 16), crc.bitwiseAND(F.lit(0xFFFF))


def checksum_hex(sum_high16: Column, sum_low16: Column) -> Column:
    """Lower-case hex, without leading zeros, of ``sum_high16 * 2^16 + sum_low16``.

    The total can pass 64 bits, so it is printed as two pieces split at bit 32
    (``conv`` works on 64-bit values only); all arithmetic stays exact on longs.
    """
    h = F.coalesce(sum_high16, F.lit(0).cast("long"))
    lo16 = F.coalesce(sum_low16, F.lit(0).cast("long"))
    s = F.shiftleft(h.bitwiseAND(F.lit(0xFFFF)), 16) + lo16
    high = F.shiftright(h, 16) + F.shiftright(s, 32)
    low = s.bitwiseAND(F.lit(0xFFFFFFFF))
    low_hex = F.lower(F.conv(low.cast("string"), 10, 16))
    return F.when(high > 0, F.concat(F.lower(F.conv(high.cast("string"), 10, 16)), F.lpad(low_hex, 8, "0"))).otherwise(
        low_hex
    )


def prefix_int(key: Column, nbytes: int = 3) -> Column:
    """The first ``nbytes`` bytes of a binary key as an unsigned big-endian integer."""
    return F.conv(F.hex(F.substring(key, 1, nbytes)), 16, 10).cast("long")
