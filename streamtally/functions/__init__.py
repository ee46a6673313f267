"""Column expressions shared by all operators; all are Spark built-ins."""

from .binary import bytes_to_long, checked_add, is_long_bytes, long_to_bytes, render_value
from .text import decode_utf8, split_tokens, token_count, utf8_bytes, is_well_formed_utf8
from .time import epoch_millis, epoch_micros, floor_div, batch_of, parse_stamp

__all__ = [
    "bytes_to_long", "checked_add", "is_long_bytes", "long_to_bytes", "render_value",
    "decode_utf8", "split_tokens", "token_count", "utf8_bytes", "is_well_formed_utf8",
    "epoch_millis", "epoch_micros", "floor_div", "batch_of", "parse_stamp",
]
