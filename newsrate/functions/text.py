"""White space, truncation and word rules on text columns, all as built-in expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: Unicode white space plus U+001C..U+001F.
# Stripping with exactly this set reproduces str.strip().
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())
_WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in UNICODE_WHITESPACE) + "]"
# The same set as "[^...]" alone. Printable ASCII comes first because Java then tests most characters once, not against every member of the set.
NOT_WHITESPACE = f"[!-~[^{_WS_CLASS[1:-1]}]]"

PROMPT_CHARS = 6000


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, as ``str.strip()`` does."""
    return F.btrim(text, F.lit(UNICODE_WHITESPACE))


def normalize_whitespace(text: Column) -> Column:
    """Runs of 2+ spaces or tabs become one space, 3+ newlines become two, ends stripped."""
    collapsed = F.regexp_replace(F.regexp_replace(text, "[ \t]{2,}", " "), "\n{3,}", "\n\n")
    return strip_unicode(collapsed)


def is_blank(text: Column) -> Column:
    """True when nothing but Unicode white space is left."""
    return F.length(strip_unicode(text)) == 0


def truncate_text(text: Column, limit: int = PROMPT_CHARS) -> Column:
    """The first ``limit`` code points; Spark strings count code points, never halves of one."""
    return F.substring(text, 1, limit)


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(text, F.lit(NOT_WHITESPACE + "+")).cast("int")
