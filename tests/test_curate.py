"""Document cleaning, language, pair filters and the filter cascade."""

import hashlib
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from newsrate.functions.clean import normalize_text
from newsrate.functions.language import language_of
from newsrate.operators.curate import (
    StoredTexts, dedup_against_store, dedup_documents, dedup_pairs, drop_short_documents, filter_cascade, length_filter,
    profile_documents, toxicity_filter,
)

ENGLISH = "The market is open and the company said that it was ready for the new year with its partners. " * 2
FRENCH = "Le marché est ouvert et la société a dit que les résultats sont dans la moyenne pour une année. " * 2


def pairs_frame(spark, rows):
    return spark.createDataFrame(
        rows, "pair_id long, document_id long, pair_pos int, instruction string, input string, output string"
    )


def test_normalize_text(spark):
    # Texts below are made up for the tests.
    texts = ["proﬁt &amp; loss", "see https://x.example/a?b=1 now[12]!!!!", "a\x07b\tc\n\n\n\nd", "  wide   space "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(normalize_text(F.col("t")).alias("t"))
    got = [r.t for r in once.collect()]
    assert got == ["profit & loss", "see now!", "ab\tc\n\nd", "wide space"]
    twice = [r.t for r in once.select(normalize_text(F.col("t")).alias("t")).collect()]
    assert twice == got
    assert unicodedata.normalize("NFKC", "ﬁ") == "fi"


def test_language(spark):
    df = spark.createDataFrame([(ENGLISH,), (FRENCH,), ("zzz qqq",)], "t string")
    assert [r[0] for r in df.select(language_of(F.col("t"))).collect()] == ["en", "fr", "und"]


def test_length_filter(spark):
    out49, out50, out4000, out4001 = "x" * 49, "x" * 50, "x" * 4000, "x" * 4001
    rows = [(1, 1, 0, "one two three four", None, out50), (2, 1, 1, "one two three four five", "", out50),
            (3, 1, 2, "a b c d e", "", out49), (4, 1, 3, "a b c d e", "", out4000), (5, 1, 4, "a b c d e", "", out4001)]
    got = {r.pair_id: r.passed for r in length_filter(pairs_frame(spark, rows)).collect()}
    assert got == {1: False, 2: True, 3: False, 4: True, 5: False}


def test_toxicity_whole_words_and_literal_terms(spark):
    # Terms and texts below are made up for the tests.
    terms = spark.createDataFrame([("Dunce",), (" a$$hat ",), ("  ",)], "term string")
    rows = [(1, 1, 0, "You DUNCE.", "", "ok"), (2, 1, 1, "dunces", "", "ok"), (3, 1, 2, "q", "", "what an A$$HAT"),
            (4, 1, 3, "q", "", "aXXhat"), (5, 1, 4, "q", "", "_dunce")]
    got = {r.pair_id: r.toxic for r in toxicity_filter(pairs_frame(spark, rows), terms).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False}


def test_dedup_pairs(spark):
    head = "y" * 200
    rows = [(1, 2, 0, "same", "", head + "a"), (2, 1, 5, "same", "", head + "b"), (3, 1, 6, "same ", "", head)]
    got = {r.pair_id: r.duplicate for r in dedup_pairs(pairs_frame(spark, rows)).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_cascade_ranks_only_survivors(spark):
    terms = spark.createDataFrame([("dunce",)], "term string")
    rows = [
        (1, 1, 0, "explain the market for me now", "", (ENGLISH + "x" * 4000)[:4001]),
        (2, 2, 0, "explain the market for me now", "", (ENGLISH + "x" * 4000)[:200] + "tail"),
        (3, 3, 0, "short one", "", ENGLISH),
        (4, 4, 0, "explain the french text please now", "", FRENCH),
        (5, 5, 0, "explain the dunce market please now", "", ENGLISH),
        (6, 6, 0, "explain the market for me now", "", (ENGLISH + "x" * 4000)[:200] + "another tail"),
    ]
    got = {r.pair_id: (r.passed_filters, r.filter_reason) for r in filter_cascade(pairs_frame(spark, rows), terms).collect()}
    assert got[1] == (False, "length")
    assert got[2] == (True, None)
    assert got[3] == (False, "length")
    assert got[4] == (False, "language")
    assert got[5] == (False, "toxicity")
    assert got[6] == (False, "duplicate")


def test_language_accuracy_on_labelled_documents(spark, data_dir):
    import os

    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    guessed = docs.select("lang", language_of(F.col("text")).alias("guess"))
    total = guessed.count()
    right = guessed.filter(F.col("guess") == F.col("lang")).count()
    assert total > 0 and right / total >= 0.95


@pytest.mark.parametrize("at_once", [10**6, 9])
def test_terms_are_found_as_a_pattern_finds_them(spark, monkeypatch, at_once):
    """Random texts and terms, made up for the test, against one regular expression for each term."""
    monkeypatch.setattr("newsrate.functions.terms.CHARACTERS_AT_ONCE", at_once)
    rng = random.Random(7)
    letters = ["a", "A", "b", "É", "é", "ß", "_", "1", " ", "$", ".", "\\E", "K", "k", "Σ", "ς", "σ", "½", "\n"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 12))) for _ in range(300)] + [None]
    terms = ["".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(12)] + [" ", ""]
    rows = [(i, 0, 0, t, "b") for i, t in enumerate(texts)]
    pairs = spark.createDataFrame(rows, "pair_id long, document_id long, pair_pos int, instruction string, output string")
    wanted = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r.pair_id for r in toxicity_filter(pairs, wanted).filter("toxic").collect()}
    matches = F.lit(False)
    for term in {t.strip() for t in terms} - {""}:
        literal = r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"
        pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}_]){literal}(?![\p{{L}}\p{{N}}_])"
        matches = matches | F.coalesce(F.col("instruction").rlike(pattern), F.lit(False)) | F.col("output").rlike(pattern)
    assert got == {r.pair_id for r in pairs.filter(matches).collect()} and 0 < len(got) < 300


def test_no_word_is_exploded_for_a_long_term_list(spark):
    terms = spark.range(12_000).select(F.concat(F.lit("term"), F.col("id").cast("string")).alias("term"))
    pairs = spark.createDataFrame([(1, "TERM11999!", "x"), (2, "term12000", "xterm1")], "pair_id long, instruction string, output string")
    flagged = toxicity_filter(pairs, terms)
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Exchange" not in plan
    assert {r.pair_id: r.toxic for r in flagged.collect()} == {1: True, 2: False}


def test_a_stored_text_is_cleaned_once(spark, tmp_path):
    stored = StoredTexts(spark, str(tmp_path / "texts"))
    old = spark.createDataFrame([(1, "One &amp; two"), (2, None), (3, "One &amp; two")], "article_id long, article_text string")
    assert {r.content_hash for r in stored.update(old).collect()} == {hashlib.sha256(b"One & two").hexdigest()}
    rows = stored.hashes().count()
    more = old.unionByName(spark.createDataFrame([(4, "Three")], old.schema))
    hashes = stored.update(more)
    assert hashes.count() == rows + 1
    docs = spark.createDataFrame([(7, hashlib.sha256(b"Three").hexdigest()), (8, "other")], "page_id long, content_hash string")
    assert [r.page_id for r in dedup_against_store(docs, hashes).collect()] == [8]


def test_profiles_and_first_copies(spark):
    docs = spark.createDataFrame([(5, "a  b\nc"), (3, "a  b\nc"), (9, ""), (4, " ".join("x" * 40))], "page_id long, clean_text string")
    profiles = profile_documents(docs)
    got = {r.page_id: (r.word_count, r.content_hash) for r in profiles.collect()}
    assert got[5] == got[3] == (3, hashlib.sha256(b"a  b\nc").hexdigest()) and got[9][0] == 0
    assert {r.page_id for r in dedup_documents(profiles).collect()} == {3, 9, 4}
    assert [tuple(r) for r in drop_short_documents(profiles).collect()] == [(4, 40)]
