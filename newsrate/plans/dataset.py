"""Instruction-dataset jobs over a folder of tables: each takes ``(spark, folder)``.

The five stages are: gather sources, clean, generate entity-aware instruction pairs,
filter, export. Generation replies are data (the ``instruction_pairs`` and
``entity_replies`` tables hold what the models returned), so every stage here is a
Spark job over recorded inputs. Jobs that write create a fresh folder under the
session's shared folder and return what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrate.functions.clean import normalize_text as normalize_text_col
from newsrate.functions.text import word_count
from newsrate.operators import curate, dataset, provenance, routing
from newsrate.session import cut_lineage, new_folder
from newsrate.sources import api
from newsrate.sources.crawl import final_fetches
from newsrate.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# -- sources ------------------------------------------------------------------------------

def forum_documents(spark: SparkSession, folder: str) -> DataFrame:
    return api.forum_documents(_t(spark, folder, "api_payloads")).drop("source_name", "fetched_at")


def paper_documents(spark: SparkSession, folder: str) -> DataFrame:
    return api.paper_documents(_t(spark, folder, "api_payloads")).drop("source_name", "fetched_at")


def preprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    return api.preprint_documents(_t(spark, folder, "api_payloads")).drop("source_name", "fetched_at")


def extract_by_selector(spark: SparkSession, folder: str) -> DataFrame:
    return routing.extract_by_selector(_t(spark, folder, "sources"), _t(spark, folder, "page_fetches"))


def route_sources(spark: SparkSession, folder: str) -> DataFrame:
    return routing.route_sources(
        _t(spark, folder, "sources"), _t(spark, folder, "api_payloads"), _t(spark, folder, "page_fetches"),
        _t(spark, folder, "feed_fetches"),
    )


# -- cleaning and documents ---------------------------------------------------------------

def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    return curate.documents(_t(spark, folder, "page_fetches"))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_documents(spark, folder).select("page_id", "clean_text")


def profile_documents(spark: SparkSession, folder: str) -> DataFrame:
    return curate.profile_documents(cleaned_documents(spark, folder)).select(
        "page_id", "word_count", "language", "content_hash"
    )


def dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    return curate.dedup_documents(profile_documents(spark, folder))


def dedup_against_store(spark: SparkSession, folder: str) -> DataFrame:
    stored = curate.StoredTexts(spark, new_folder(spark, "stored-texts")).update(_t(spark, folder, "articles"))
    return curate.dedup_against_store(dedup_documents(spark, folder), stored)


def drop_short_documents(spark: SparkSession, folder: str, min_chars: int = 200) -> DataFrame:
    return curate.drop_short_documents(profile_documents(spark, folder), min_chars)


# -- pairs and filters --------------------------------------------------------------------

def length_filter(spark: SparkSession, folder: str) -> DataFrame:
    return curate.length_filter(_t(spark, folder, "instruction_pairs"))


def language_filter(spark: SparkSession, folder: str) -> DataFrame:
    return curate.language_filter(_t(spark, folder, "instruction_pairs"))


def toxicity_filter(spark: SparkSession, folder: str) -> DataFrame:
    return curate.toxicity_filter(_t(spark, folder, "instruction_pairs"), _t(spark, folder, "toxic_terms"))


def dedup_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return curate.dedup_pairs(_t(spark, folder, "instruction_pairs"))


def filter_cascade(spark: SparkSession, folder: str) -> DataFrame:
    return curate.filter_cascade(_t(spark, folder, "instruction_pairs"), _t(spark, folder, "toxic_terms"))


def extract_entities(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.extract_entities(_t(spark, folder, "entity_replies"))


def render_pair_prompt(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.render_pair_prompt(normalize_text(spark, folder), extract_entities(spark, folder))


def dataset_records(spark: SparkSession, folder: str) -> DataFrame:
    pairs = _t(spark, folder, "instruction_pairs")
    cascade = curate.filter_cascade(pairs, _t(spark, folder, "toxic_terms"))
    return dataset.dataset_records(pairs, cascade, extract_entities(spark, folder))


# -- exports ------------------------------------------------------------------------------

def export_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    records = cut_lineage(dataset_records(spark, folder))
    return dataset.export_jsonl(records, new_folder(spark, "dataset-jsonl"))


def export_parquet(spark: SparkSession, folder: str) -> DataFrame:
    records = cut_lineage(dataset_records(spark, folder))
    return dataset.export_parquet(records, new_folder(spark, "dataset-parquet"))


def render_alpaca(spark: SparkSession, folder: str) -> DataFrame:
    rendered = cut_lineage(dataset.alpaca_text(dataset_records(spark, folder)))
    dataset.write_alpaca(rendered, new_folder(spark, "dataset-alpaca"))
    return rendered


def records_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    records = cut_lineage(dataset_records(spark, folder))
    dataset.write_by_ticker(records, new_folder(spark, "dataset-by-ticker"))
    return dataset.records_by_ticker(records)


def lineage_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw, processed and pair tables linked by key; return each pair's lineage.

    A pair is stored only if its document is, so that every stored pair leads back to a page. The
    result has a row for every pair, with nulls where there is no page or document.
    """
    out = new_folder(spark, "lineage")
    page_fetches = _t(spark, folder, "page_fetches")
    pairs = _t(spark, folder, "instruction_pairs")
    final_fetches(page_fetches).select(
        F.col("fetch_id").alias("id"), "page_id", "url", "host", F.col("body").alias("raw_html"),
        F.col("fetched_at").alias("scraped_at"), "http_status", "passed",
    ).write.parquet(f"{out}/raw_documents")
    pages = spark.read.parquet(f"{out}/raw_documents").filter("passed")
    docs = curate.clean_pages(pages.select("page_id", F.col("id").alias("fetch_id"), F.col("raw_html").alias("body")))
    curate.profile_documents(docs, keep_text=True).withColumnsRenamed({"page_id": "id", "fetch_id": "raw_id"}).write.parquet(
        f"{out}/processed_documents"
    )
    raw_ids = spark.read.parquet(f"{out}/raw_documents").select(F.col("page_id").alias("document_id"), F.col("id").alias("raw_id"))
    hashes = spark.read.parquet(f"{out}/processed_documents").select(F.col("id").alias("document_id"), "content_hash")

    cascade = cut_lineage(curate.filter_cascade(pairs, _t(spark, folder, "toxic_terms")))
    tickers = extract_entities(spark, folder).select("document_id", dataset.ticker_list(F.col("entities")).alias("tickers"))
    stored = pairs.join(cascade, "pair_id").join(hashes, "document_id", "left_semi").join(tickers, "document_id", "left")
    stored.write.parquet(f"{out}/instruction_pairs")
    return pairs.select("pair_id", "document_id").join(cascade, "pair_id").join(
        raw_ids, "document_id", "left"
    ).join(hashes, "document_id", "left").select(
        "pair_id", "document_id", "raw_id", "content_hash", "passed_filters", "filter_reason"
    )


def pair_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair with each source that reaches its page, to find or withdraw one source's pairs."""
    return provenance.pair_provenance(
        _t(spark, folder, "instruction_pairs"), _t(spark, folder, "page_fetches"), _t(spark, folder, "sources"),
        _t(spark, folder, "feed_fetches"), extract_entities(spark, folder),
    )


def funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving each curation stage, from fetched pages to pairs free of toxic terms."""
    page_fetches = _t(spark, folder, "page_fetches")
    pairs = _t(spark, folder, "instruction_pairs")
    profiles = cut_lineage(curate.profile_documents(curate.documents(page_fetches)))
    unique = curate.dedup_documents(profiles)
    long_docs = unique.join(curate.drop_short_documents(profiles), "page_id", "left_semi")
    length_ok = pairs.filter(F.coalesce(curate.length_passed(pairs), F.lit(False)))
    toxic_free = curate.with_toxic(length_ok, _t(spark, folder, "toxic_terms")).filter(~F.col("toxic"))

    def stage(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("stage"), "rows")

    parts = [
        stage("pages", page_fetches.select("url").distinct()),
        stage("documents", profiles),
        stage("unique_documents", unique),
        stage("long_documents", long_docs),
        stage("pairs", pairs),
        stage("length_passed", length_ok),
        stage("toxic_free", toxic_free),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def gather_documents(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write ``raw_documents`` and ``processed_documents`` of all enabled sources under ``out``; return the distinct ones.

    ``raw_documents`` holds each routed document's text with its source and tags, and
    ``processed_documents`` its clean text and profile, linked by ``raw_id``.
    """
    routed = cut_lineage(route_sources(spark, folder))
    texts = routing.with_source_texts(
        routed, _t(spark, folder, "sources"), _t(spark, folder, "api_payloads"), _t(spark, folder, "page_fetches")
    )
    raw_id = F.sha2(F.to_json(F.array("source_name", "doc_key")), 256)
    texts.withColumn("raw_id", raw_id).write.parquet(f"{out}/raw_documents")
    raw = spark.read.parquet(f"{out}/raw_documents").filter(F.col("text").isNotNull())
    clean = raw.select("raw_id", "source_name", "doc_key", "url", normalize_text_col(F.col("text")).alias("clean_text"))
    clean.select(
        "*", word_count(F.col("clean_text")).alias("word_count"), F.sha2("clean_text", 256).alias("content_hash")
    ).write.parquet(f"{out}/processed_documents")
    return curate.distinct_source_documents(spark.read.parquet(f"{out}/processed_documents"))


def curate_source_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct, long enough text of all enabled sources once, ready for pair generation."""
    return gather_documents(spark, folder, new_folder(spark, "sources")).select(
        "content_hash", "clean_text", "word_count", "source_name", "doc_key"
    )


def build_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """All five stages; writes JSON Lines and Parquet exports and returns the exported records.

    The texts of all enabled sources are gathered, cleaned and de-duplicated together. Pairs are the
    recorded generation output for the pages among them, with their entity tickers; the filter
    cascade decides what is exported.
    """
    out = new_folder(spark, "dataset")
    kept = gather_documents(spark, folder, out).filter(F.col("doc_key") == F.col("url")).select("url")
    pages = _t(spark, folder, "page_fetches").select("url", F.col("page_id").alias("document_id"))
    documents = pages.join(kept, "url", "left_semi").select("document_id")
    pairs = _t(spark, folder, "instruction_pairs").join(documents, "document_id", "left_semi")
    cascade = curate.filter_cascade(pairs, _t(spark, folder, "toxic_terms"))
    records = cut_lineage(dataset.dataset_records(pairs, cascade, extract_entities(spark, folder)))
    dataset.export_parquet(records, f"{out}/parquet")
    return dataset.export_jsonl(records, f"{out}/jsonl")
