"""Text decoding and the space tokenizer.

Tokenizing follows the JVM's ``String.split(" ")``: only U+0020 separates;
tabs, CR, newlines, no-break spaces, case and punctuation stay inside tokens.
Leading and inner empty pieces are kept, trailing ones dropped, ``''`` gives one
empty token and an all-space text gives none. Spark's plain ``split`` keeps
trailing empty pieces, so the text is right-trimmed of U+0020 first (Spark's
``rtrim`` removes only U+0020).
"""

from pyspark.sql import Column, functions as F

from ._cols import as_col


def _no_tokens() -> Column:
    return F.array().cast("array<string>")


def decode_utf8(c) -> Column:
    """Bytes as UTF-8 text; each maximal ill-formed subsequence becomes U+FFFD."""
    return F.make_valid_utf8(as_col(c).cast("string"))


def is_well_formed_utf8(c) -> Column:
    """Whether bytes are well-formed UTF-8; null for null."""
    return F.is_valid_utf8(as_col(c).cast("string"))


def utf8_bytes(c) -> Column:
    """A string's UTF-8 bytes."""
    return as_col(c).cast("binary")


def split_tokens(text) -> Column:
    """Array of tokens of a text column; a null text gives an empty array."""
    t = as_col(text)
    trimmed = F.rtrim(t)
    return (F.when(t.isNull(), _no_tokens())
            .when(t == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), _no_tokens())
            .otherwise(F.split(trimmed, " ", -1)))


def token_count(text) -> Column:
    """Number of tokens of a text column (0 for null)."""
    return F.size(split_tokens(text)).cast("long")
