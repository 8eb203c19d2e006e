"""Curation of documents and generated instruction pairs: cleaning, profiles, dedup and filters.

De-duplication never sorts a whole group: the first member of each group is found with
a ``min`` aggregation (partial aggregation combines a hot group before the shuffle), and
rows are then flagged by joining on the group key, which adaptive execution splits when
one key holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrate.functions.clean import normalize_text
from newsrate.functions.language import language_of
from newsrate.functions.terms import holds_term
from newsrate.functions.text import word_count
from newsrate.operators.scrape import with_page_facts
from newsrate.session import cut_lineage
from newsrate.sources.crawl import final_fetches
from newsrate.sources.tables import read_or_empty


def documents(page_fetches: DataFrame) -> DataFrame:
    """One cleaned document per page whose final fetch passed: ``page_id, fetch_id, clean_text``."""
    return clean_pages(final_fetches(page_fetches).filter("passed").select("page_id", "fetch_id", "body"))


def clean_pages(pages: DataFrame) -> DataFrame:
    """The cleaned text of each of ``pages`` (``page_id, fetch_id, body``)."""
    return with_page_facts(pages).select("page_id", "fetch_id", normalize_text(F.col("article_text")).alias("clean_text"))


def profile_documents(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Word count, SHA-256 content hash and language of each cleaned document, and its text if asked."""
    return docs.select(
        "page_id",
        word_count(F.col("clean_text")).alias("word_count"),
        language_of(F.col("clean_text")).alias("language"),
        F.sha2(F.col("clean_text"), 256).alias("content_hash"),
        *[c for c in docs.columns if c == "fetch_id" or (keep_text and c == "clean_text")],
    )


def dedup_documents(profiles: DataFrame) -> DataFrame:
    """The lowest ``page_id`` of each content hash."""
    return profiles.groupBy("content_hash").agg(F.min("page_id").alias("page_id")).select("page_id", "content_hash")


class StoredTexts:
    """Content hashes of stored article texts, after the same cleaning as documents, kept in a table at ``path``.

    Cleaning is slow and the store only grows, so each text is cleaned once: the table maps the hash of a text as stored to
    that of the clean text.
    """

    SCHEMA = "text_hash string, content_hash string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def hashes(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.SCHEMA)

    def update(self, articles: DataFrame) -> DataFrame:
        """Clean the texts of ``articles`` that are new, and return the hashes of all."""
        texts = articles.filter(F.col("article_text").isNotNull()).select(F.sha2("article_text", 256).alias("text_hash"), "article_text")
        new = texts.join(self.hashes().hint("shuffle_hash"), "text_hash", "left_anti")  # sorts no texts
        new.select("text_hash", F.sha2(normalize_text(F.col("article_text")), 256).alias("content_hash")).write.mode("append").parquet(self.path)
        return self.hashes()


def dedup_against_store(unique_docs: DataFrame, stored: DataFrame) -> DataFrame:
    """Documents whose content hash no earlier run stored."""
    return unique_docs.join(stored, "content_hash", "left_anti").select("page_id", "content_hash")


def drop_short_documents(profiles: DataFrame, min_chars: int = 200) -> DataFrame:
    """Documents of at least ``min_chars / 5`` words."""
    return profiles.filter(F.col("word_count") >= F.lit(min_chars / 5)).select("page_id", "word_count")


def distinct_source_documents(processed: DataFrame, min_chars: int = 200) -> DataFrame:
    """One row per distinct clean text of at least ``min_chars / 5`` words, whatever source it came from.

    ``processed`` has ``raw_id, source_name, doc_key, url, clean_text, word_count, content_hash``. Of equal
    texts a page (whose key is its URL) comes before an API document, then the lowest source and key.
    """
    order = F.struct((~F.col("doc_key").eqNullSafe(F.col("url"))).alias("not_page"), "source_name", "doc_key", "raw_id")
    long_enough = processed.filter(F.col("word_count") >= F.lit(min_chars / 5))
    first = long_enough.groupBy("content_hash").agg(F.min(order).alias("first")).select("first.raw_id")
    return long_enough.join(first, "raw_id", "left_semi")


def length_passed(pairs: DataFrame, min_words: int = 5, min_output: int = 50, max_output: int = 4000):
    """Instruction of at least ``min_words`` words and output of ``min_output``..``max_output`` code points."""
    return (word_count(F.col("instruction")) >= min_words) & F.length("output").between(min_output, max_output)


def length_filter(pairs: DataFrame, **bounds) -> DataFrame:
    return pairs.select("pair_id", F.coalesce(length_passed(pairs, **bounds), F.lit(False)).alias("passed"))


def with_toxic(pairs: DataFrame, terms: DataFrame) -> DataFrame:
    """The pairs with ``toxic``: a term occurs in the instruction or output as a whole word, in any case, every character literal."""
    return pairs.withColumn("toxic", holds_term(terms, ["instruction", "output"]))


def toxicity_filter(pairs: DataFrame, terms: DataFrame) -> DataFrame:
    return with_toxic(pairs, terms).select("pair_id", "toxic")


def pair_key():
    """Instruction followed by the first 200 code points of the output, hashed for the shuffle."""
    return F.sha2(F.concat(F.col("instruction"), F.substring("output", 1, 200)), 256)


def duplicate_flags(pairs: DataFrame) -> DataFrame:
    """``pair_id, duplicate``: every pair that is not the lowest ``(document_id, pair_pos)`` of its key."""
    keyed = pairs.select("pair_id", "document_id", "pair_pos", pair_key().alias("k"))
    first = keyed.groupBy("k").agg(F.min(F.struct("document_id", "pair_pos")).alias("first"))
    return keyed.join(first, "k").select(
        "pair_id", (F.struct("document_id", "pair_pos") != F.col("first")).alias("duplicate")
    )


def dedup_pairs(pairs: DataFrame) -> DataFrame:
    return duplicate_flags(pairs)


def language_filter(pairs: DataFrame) -> DataFrame:
    """``pair_id, language, english``: the output's detected language and whether it is English."""
    lang = language_of(F.col("output"))
    return pairs.select("pair_id", lang.alias("language")).withColumn("english", F.col("language") == "en")


def filter_cascade(pairs: DataFrame, terms: DataFrame) -> DataFrame:
    """Length, language, toxicity, then duplicate among the survivors; the first failure is the reason.

    The first three checks read the whole texts, so they run once per pair and only the
    narrow verdicts (id, dedup key, rank and reason) are checkpointed; the duplicate rank
    and the final join then read that small table instead of repeating the checks.
    """
    first_three = (
        F.when(~F.coalesce(length_passed(pairs), F.lit(False)), F.lit("length"))
        .when(F.coalesce(language_of(F.col("output")), F.lit("und")) != "en", F.lit("language"))
        .when(F.col("toxic"), F.lit("toxicity"))
    )
    verdicts = cut_lineage(
        with_toxic(pairs, terms).select("pair_id", "document_id", "pair_pos", pair_key().alias("k"), first_three.alias("_reason"))
    )
    survivors = verdicts.filter(F.col("_reason").isNull())
    first = survivors.groupBy("k").agg(F.min(F.struct("document_id", "pair_pos")).alias("first"))
    flagged = verdicts.join(first, "k", "left").select(
        "pair_id",
        F.coalesce(
            F.col("_reason"),
            F.when(F.struct("document_id", "pair_pos") != F.col("first"), F.lit("duplicate")),
        ).alias("filter_reason"),
    )
    return flagged.select("pair_id", F.col("filter_reason").isNull().alias("passed_filters"), "filter_reason")
