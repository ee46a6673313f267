"""One word for all its spellings: case, Unicode form and attached punctuation."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType


def plain_word(spelling: str) -> str:
    """The word that a spelling stands for: ``(Word)`` and ``WORD,`` are ``word``.

    Compatibility forms and case are folded, and what surrounds the letters and numbers is cut
    off. Accents and inner punctuation stay; a text without letters and numbers stays whole.
    """
    text = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", spelling).casefold())
    # One letter for each character's kind: L for letters, N for numbers, M for marks.
    kinds = "".join(unicodedata.category(c)[0] for c in text)
    core = re.search("[LN](?:.*[LN])?M*", kinds)
    return text[core.start():core.end()] if core else text


@F.pandas_udf(StringType())
def _plain_words(spellings: pd.Series) -> pd.Series:
    return spellings.map(plain_word, na_action="ignore")


def merge_spellings(totals: DataFrame) -> DataFrame:
    """``word, total, spellings, main`` from one total for each spelling (``word, total``).

    ``main`` is the spelling with the greatest total; of equal ones, the first in code point order.
    """
    # As a decimal, a sum may leave the 64-bit range on the way, but fails if it ends outside.
    exact = F.col("total").cast("decimal(38,0)")
    return (totals.select(_plain_words("word").alias("_plain"), "word", "total").groupBy(F.col("_plain").alias("word"))
            .agg(F.sum(exact).cast("long").alias("total"), F.count(F.lit(1)).alias("spellings"),
                 F.min(F.struct((-exact).alias("_first"), totals["word"].alias("_spelling")))["_spelling"].alias("main")))
