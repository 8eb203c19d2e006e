"""Finding many literal terms in texts as whole words, in any case, in one pass over each text."""

from __future__ import annotations

import unicodedata

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrate.functions.text import strip_unicode
from newsrate.session import ship_package

CHARACTERS_AT_ONCE = 4_000_000  # of terms that a task holds


class _Folds(dict):
    """Each character's form without case, found as it is needed; characters that case makes longer stay as they are."""

    def __missing__(self, code: int) -> str:
        folded = chr(code).upper().lower()
        self[code] = folded if len(folded) == 1 and len(chr(code).upper()) == 1 else chr(code)
        return self[code]


_FOLDS = _Folds()


def _in_word(character: str) -> bool:
    return character == "_" or unicodedata.category(character)[0] in "LN"


class TermFinder:
    """An automaton of all terms."""

    def __init__(self, terms: list[str]):
        self.automaton = ahocorasick.Automaton()
        for term in terms:
            self.automaton.add_word(term.translate(_FOLDS), len(term))
        self.automaton.make_automaton()

    def finds(self, text: str | None) -> bool:
        """Whether a term occurs with no letter, digit or underscore next to it."""
        if not text:
            return False
        for last, length in self.automaton.iter(text.translate(_FOLDS)):
            before, after = text[last - length : last - length + 1] if last >= length else "", text[last + 1 : last + 2]
            if not (before and _in_word(before)) and not (after and _in_word(after)):
                return True
        return False


class _HoldsTerm:
    """Whether any of some texts holds a term; a task builds the automaton at its first row."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.finder: TermFinder | None = None

    def __call__(self, *texts: str | None) -> bool:
        if self.finder is None:
            self.finder = TermFinder(self.terms)
        return any(map(self.finder.finds, texts))


def _holds(terms: list[str], columns: list[str]) -> Column:
    # A plain UDF holds about 100 rows at once, an Arrow batch thousands of long texts.
    return F.udf(_HoldsTerm(terms), "boolean", useArrow=False)(*columns)


def holds_term(terms: DataFrame, columns: list[str]) -> Column:
    """Whether one of the text ``columns`` holds one of ``terms`` (``term``), white space around them ignored.

    A list too long for one automaton is searched for in several.
    """
    ship_package(terms.sparkSession)
    wanted = terms.select(strip_unicode(F.col("term")).alias("term")).filter(F.length("term") > 0).distinct()
    parts = 1 + (wanted.agg(F.sum(F.length("term"))).first()[0] or 0) // CHARACTERS_AT_ONCE
    found = F.lit(False)
    for part in range(parts):
        some = [r.term for r in wanted.filter(F.pmod(F.xxhash64("term"), F.lit(parts)) == part).collect()]
        if some:
            found = found | _holds(some, columns)
    return found
