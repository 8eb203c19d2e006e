"""Language of a text by stop-word scores, as built-in array expressions.

The text is split once into words (maximal runs of letters, lower-cased). Each
language's function words are counted with a set lookup per word; the language with the
most hits wins, provided it has enough hits and a clear lead, else ``und``. The choice is
made inside a lambda over the four counts, so each count is computed exactly once per
row however the expression is placed in a plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common function words of each language.
STOP_WORDS = {
    "en": "the and of to in is that it for was on with as are be this by at from have or an not but they "
          "which were has their will would can been its we you he she there more also than",
    "fr": "le la les et des du un une est que qui dans pour pas sur au avec ce il elle sont par plus mais ou "
          "aux ses nous vous leur cette été être ne se en",
    "de": "der die das und ist nicht mit den dem ein eine zu von für auf sich des im es auch als wird sind bei "
          "oder nach aus wie wir aber noch werden dass",
    "es": "el la los las de y que en es un una por con para se del al lo como más pero sus su está son o ha "
          "este esta también fue",
}
MIN_HITS = 1
LANGUAGES = list(STOP_WORDS)


def words_of(text: Column) -> Column:
    """Lower-cased maximal runs of letters."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def _pick(hits: Column) -> Column:
    best = F.array_max(hits)
    clear = (best >= MIN_HITS) & (F.size(F.filter(hits, lambda h: h == best)) == 1)
    codes = F.array(*[F.lit(code) for code in LANGUAGES])
    return F.when(clear, F.element_at(codes, F.array_position(hits, best).cast("int"))).otherwise(F.lit("und"))


def _hits(words: Column, code: str) -> Column:
    stop = STOP_WORDS[code].split()
    return F.size(F.filter(words, lambda w: w.isin(stop)))


def language_of(text: Column) -> Column:
    """Two-letter language code (en, fr, de, es) or ``und`` when unsure."""
    counts = F.transform(F.array(words_of(text)), lambda ws: F.array(*[_hits(ws, code) for code in LANGUAGES]))
    return F.transform(counts, _pick)[0]
