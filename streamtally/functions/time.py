"""Epoch conversions, exact floor division and producer stamps."""

from pyspark.sql import Column, functions as F

from ._cols import as_col

BATCH_MILLIS = 2000


def epoch_millis(ts) -> Column:
    """Epoch milliseconds of a timestamp, truncated toward negative infinity."""
    return F.unix_millis(as_col(ts))


def epoch_micros(ts) -> Column:
    return F.unix_micros(as_col(ts))


def floor_div(c, n: int) -> Column:
    """Exact floor(c / n) for longs, without going through a double."""
    x = as_col(c)
    return F.call_function("div", x - F.pmod(x, F.lit(n)), F.lit(n)).cast("long")


def batch_of(ts, millis: int = BATCH_MILLIS) -> Column:
    """Id of the fixed interval of ``millis`` that holds a timestamp."""
    return floor_div(epoch_millis(ts), millis)


# A stamped key is 'timestamp:' then an optional '-' and 1 to 19 ASCII digits.
STAMP_PATTERN = r"^timestamp:-?[0-9]{1,19}\z"


def parse_stamp(key_text) -> Column:
    """Epoch milliseconds in a 'timestamp:<ms>' key, or null when not stamped."""
    k = as_col(key_text)
    return F.when(k.rlike(STAMP_PATTERN), F.substring(k, 11, 20).try_cast("long"))
