"""Quality rules for documents: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrate.llm.common import read

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
GRAM = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for on with as are was be by this it from or "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine "
    "le la les de des et en un une du que est pour qui dans par sur au "
    "el los las y del se por con no una su para al lo"
).split()

# A document is kept if every measure lies between its bounds (None: no bound).
RULES = (
    ("mean_word_chars", 2.0, 14.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.06, 0.9),
    ("repeated_line_share", None, 0.5),
    ("stuttered_word_share", None, 0.1),
    ("shouted_word_share", None, 0.2),
)


def _count(items: Column) -> Column:
    return F.size(items).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts behind the rules, for every document; a null text has no words.

    ``n_repeat_words`` counts words inside five-word windows that occur more than once in the text.
    Windows are compared by hash: sorting them brings equal ones together, which only texts with a
    repeat need. Every step is a column of its own, so that no array is computed twice.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    steps = docs.select(F.col("doc_id"), text.alias("text")).withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(WORD))
    stop = F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))
    shouted = F.filter("words", lambda w: (F.upper(w) == w) & (F.lower(w) != w) & (F.length(w) > 1))
    steps = steps.select(
        "doc_id",
        _count(F.col("words")).alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"), _count(stop).alias("n_stop_words"), _count(shouted).alias("n_shouted_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    window = lambda _, i: F.xxhash64(*[F.get("hashes", i + k) for k in range(GRAM)])
    steps = steps.withColumn("windows", F.transform(F.slice("hashes", 1, F.greatest(F.size("hashes") - (GRAM - 1), F.lit(0))), window))
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    steps = steps.withColumn("placed", F.when(repeats, placed))
    same = F.filter("hashes", lambda h, i: h == F.get("hashes", i - 1))
    steps = steps.withColumn("n_stuttered_words", _count(same))
    twice = lambda x, k: F.when((x["h"] == F.get("placed", k - 1)["h"]) | (x["h"] == F.get("placed", k + 1)["h"]), x["i"])
    steps = steps.withColumn("starts", F.array_sort(F.array_compact(F.transform("placed", twice))))
    covered = F.transform("starts", lambda s, k: F.least(F.coalesce(F.get("starts", k + 1) - s, F.lit(GRAM)), F.lit(GRAM)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return steps.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(total, F.lit(0)).alias("n_repeat_words"),
        _count(F.col("lines")).alias("n_lines"), "n_stop_words", "n_shouted_words", "n_stuttered_words",
    )


def verdict(rules: tuple = RULES) -> Column:
    """Whether a measured document meets every rule."""
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    measures = {
        "mean_word_chars": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "stop_word_share": (F.col("n_stop_words") + 1) / F.greatest("n_words", F.lit(1)),  # short texts may have none
        "stuttered_word_share": per_word("n_stuttered_words"),
        "shouted_word_share": per_word("n_shouted_words"),
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    met = F.lit(True)
    for name, low, high in rules:
        if low is not None:
            met &= measures[name] >= low
        if high is not None:
            met &= measures[name] <= high
    return met


def judge(docs: DataFrame, rules: tuple = RULES) -> DataFrame:
    """Measures of every document, ``base_failed`` (under 10 words, or over a fifth of them repeated) and ``kept``."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measure(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    return judge(read(spark, sf_dir, "documents"))
