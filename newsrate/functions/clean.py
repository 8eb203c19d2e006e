"""Document cleaning for dataset building.

Decoding leftover HTML entities and Unicode NFKC normalisation have no built-in Spark
expression, so those two steps run in one plain Python UDF, which holds about 100 texts at
once; every other step is a built-in regular expression.
"""

from __future__ import annotations

import html
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsrate.functions.text import NOT_WHITESPACE, normalize_whitespace
from newsrate.session import ship_package


def _decode_and_fold(text: str | None) -> str | None:
    return None if text is None else unicodedata.normalize("NFKC", html.unescape(text))


# Marked non-deterministic so that a filter on cleaned text stays after the cleaning: Spark would otherwise
# run it a second time, before the joins that choose which texts to clean.
_entities_and_nfkc = F.udf(_decode_and_fold, T.StringType(), useArrow=False).asNondeterministic()


def decode_and_fold(text: Column) -> Column:
    """Decode HTML entities once, then apply Unicode NFKC (the ligature fi becomes f, i)."""
    ship_package()
    return _entities_and_nfkc(text)


def normalize_text(text: Column) -> Column:
    """Entities, NFKC, control characters, bare URLs, citation markers, punctuation runs, white space."""
    t = decode_and_fold(text)
    t = F.regexp_replace(t, r"[\p{Cc}&&[^\n\t]]", "")
    t = F.regexp_replace(t, "https?://" + NOT_WHITESPACE + "*", "")
    t = F.regexp_replace(t, r"\[[0-9]+\]", "")
    t = F.regexp_replace(t, r"([.,;:!?])\1{2,}", "$1")
    return normalize_whitespace(t)
