"""8-byte counters and value rendering.

A counter is a signed 64-bit long stored as 8 big-endian two's-complement bytes.
ANSI mode rejects ``CAST(bigint AS BINARY)``, so longs go through hex:
``unhex(lpad(hex(n), 16, '0'))`` encodes and ``conv(hex(b), 16, -10)`` decodes;
both hold at the 64-bit extremes.

Rendering looks only at the length: exactly 8 bytes print as a signed long,
anything else as ``[b0,\\tb1,...]`` with each byte as a signed decimal.
"""

from pyspark.sql import Column, functions as F

from ._cols import as_col


def long_to_bytes(n) -> Column:
    """A long as 8 big-endian bytes."""
    return F.unhex(F.lpad(F.hex(as_col(n).cast("long")), 16, "0"))


def bytes_to_long(b) -> Column:
    """8 big-endian bytes as a signed long (meaningful only for 8-byte values)."""
    return F.conv(F.hex(as_col(b)), 16, -10).cast("long")


def is_long_bytes(b) -> Column:
    return F.length(as_col(b)) == F.lit(8)


def _signed_byte_list(b: Column) -> Column:
    pairs = F.regexp_extract_all(F.hex(b), F.lit(".."), 0)
    signed = F.transform(
        pairs, lambda h: ((F.conv(h, 16, 10).cast("int") + F.lit(128)) % F.lit(256) - F.lit(128)).cast("string"))
    return F.concat(F.lit("["), F.array_join(signed, ",\t"), F.lit("]"))


def render_value(b) -> Column:
    """Readable text of a cell value: a long for 8 bytes, else a signed byte list."""
    v = as_col(b)
    return F.when(v.isNull(), F.lit(None).cast("string")).when(
        is_long_bytes(v), F.conv(F.hex(v), 16, -10)).otherwise(_signed_byte_list(v))


def checked_add(a, b) -> Column:
    """``a + b`` for counters; fails the job on 64-bit overflow in any ANSI mode."""
    x, y = as_col(a), as_col(b)
    total = F.try_add(x, y)
    return F.when(x.isNotNull() & y.isNotNull() & total.isNull(),
                  F.raise_error(F.lit("counter overflow")).cast("long")).otherwise(total)
