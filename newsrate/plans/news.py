"""News jobs over a folder of tables: each function takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a scheduler calls. Each reads only the tables it needs, with
explicit schemas, and leaves the physical plan to Catalyst and adaptive execution.
Jobs that write (ingestion, appends) create a fresh store under the session's shared
folder, seeded read-only with the ``articles`` and ``company_impacts`` tables found in
``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrate.functions.isotime import parse_iso_time as iso_time_col
from newsrate.functions.keys import article_key, impact_key
from newsrate.functions.text import normalize_whitespace as normalize_ws_col
from newsrate.functions.text import truncate_text as truncate_col
from newsrate.operators import analysis, companies, discovery, metrics, scrape, store
from newsrate.plans import ingest, live, reanalysis
from newsrate.session import cut_lineage, new_folder
from newsrate.sources import crawl, feeds
from newsrate.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def open_store(spark: SparkSession, folder: str, label: str = "store") -> store.ArticleStore:
    """A new store under the shared folder, on top of the stored tables in ``folder``."""
    return store.ArticleStore(
        spark, new_folder(spark, label),
        base_articles=_t(spark, folder, "articles"), base_impacts=_t(spark, folder, "company_impacts"),
    )


# -- feeds and discovery ------------------------------------------------------------------

def fetch_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.fetch_feeds(_t(spark, folder, "feed_fetches"))


def parse_feed_entries(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.parse_feed_entries(_t(spark, folder, "feed_fetches"))


def feed_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed's final state (fetch status, or parse_failed for malformed XML) and entry count."""
    return feeds.feed_parse_report(_t(spark, folder, "feed_fetches"))


def linked_entries(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.drop_linkless_entries(parse_feed_entries(spark, folder))


def drop_linkless_entries(spark: SparkSession, folder: str) -> DataFrame:
    return linked_entries(spark, folder)


def dedup_urls(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.dedup_urls(linked_entries(spark, folder))


def cap_per_feed(spark: SparkSession, folder: str, k: int = discovery.DEFAULT_PER_FEED) -> DataFrame:
    return discovery.cap_per_feed(linked_entries(spark, folder), k)


def discover_articles(spark: SparkSession, folder: str, k: int = discovery.DEFAULT_PER_FEED) -> DataFrame:
    return discovery.discover_articles(linked_entries(spark, folder), k)


def feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.feed_counts(_t(spark, folder, "feed_fetches"), discover_articles(spark, folder))


# -- crawl and scraping -------------------------------------------------------------------

def fetch_pages(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.fetch_pages(_t(spark, folder, "url_drops"), _t(spark, folder, "page_fetches"))


def drop_failed_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.drop_failed_fetches(_t(spark, folder, "page_fetches"))


def strip_noise(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.strip_noise(_t(spark, folder, "page_fetches"))


def scraped(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.scrape_articles(_t(spark, folder, "page_fetches"))


def extract_text(spark: SparkSession, folder: str) -> DataFrame:
    return scraped(spark, folder).select("url", "article_text")


def meta_published_time(spark: SparkSession, folder: str) -> DataFrame:
    return scraped(spark, folder).select("url", "meta_time")


def published_time(spark: SparkSession, folder: str) -> DataFrame:
    return scraped(spark, folder).select("url", "published_time")


def scrape_articles(spark: SparkSession, folder: str) -> DataFrame:
    return scraped(spark, folder).select("url", "article_text", "published_time")


def drop_empty_articles(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.drop_empty_articles(scrape_articles(spark, folder))


def parse_iso_time(spark: SparkSession, folder: str) -> DataFrame:
    values = scrape.time_values(_t(spark, folder, "page_fetches"))
    return values.select("value", iso_time_col(F.col("value")).alias("ts"))


def normalize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "articles").select("article_id", normalize_ws_col(F.col("article_text")).alias("text"))


def truncate_text(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "articles").select("article_id", truncate_col(F.col("article_text")).alias("text"))


def skip_processed(spark: SparkSession, folder: str) -> DataFrame:
    stored = _t(spark, folder, "articles").select(F.col("source_url").alias("url")).filter(F.col("url").isNotNull())
    return _t(spark, folder, "url_drops").select("url").distinct().join(stored, "url", "left_anti")


# -- analysis -----------------------------------------------------------------------------

def render_analysis_prompt(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.render_analysis_prompt(_t(spark, folder, "articles"))


def build_llm_requests(spark: SparkSession, folder: str, provider: str = "anthropic",
                       model: str = analysis.DEFAULT_MODEL, max_tokens: int = analysis.DEFAULT_MAX_TOKENS,
                       temperature: float = analysis.DEFAULT_TEMPERATURE) -> DataFrame:
    return analysis.build_llm_requests(_t(spark, folder, "articles"), provider, model, max_tokens, temperature)


def parse_companies(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.parse_companies(_t(spark, folder, "completions"))


def analyze_articles(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.analyze_articles(_t(spark, folder, "completions"))


def explode_impacts(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.explode_impacts(analyze_articles(spark, folder))


def reply_retry_effect(spark: SparkSession, folder: str) -> DataFrame:
    """URLs the model was asked about more than once, and whether the latest reply changed the answer."""
    return analysis.reply_retry_effect(_t(spark, folder, "completions"))


def split_impact_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each URL's non-empty company list accepted or quarantined whole; quarantined lists are stored.

    The quarantined lists go, with their URL, reply and first reason, to a ``quarantine``
    table in a fresh folder under the shared folder.
    """
    batches = cut_lineage(analysis.split_impact_batches(_t(spark, folder, "completions")))
    quarantined = batches.filter(F.col("batch") == "quarantined").select("url", "reply", "reason")
    quarantined.write.parquet(f"{new_folder(spark, 'quarantine')}/quarantine")
    return batches.drop("reply")


def crawl_company_impacts(spark: SparkSession, folder: str) -> DataFrame:
    """Company impact rows for every usable page of the crawl, without touching the store."""
    impacts = cut_lineage(analysis.explode_impacts(analyze_articles(spark, folder)))
    rated = scrape.scrape_articles(_t(spark, folder, "page_fetches"), impacts)  # other pages need no parsing
    pages = scrape.drop_empty_articles(rated).select("url")
    return impacts.join(pages, "url", "left_semi").withColumnRenamed("url", "source_url")


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    rows = crawl_company_impacts(spark, folder)
    return store.assign_keys(rows, store.run_timestamp(spark)).select(
        "source_url", "pos", "article_id", "impact_id", "created_at"
    )


# -- the stored tables --------------------------------------------------------------------

def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return store.check_constraints(_t(spark, folder, "articles"), _t(spark, folder, "company_impacts"))


def committed_impacts(spark: SparkSession, folder: str) -> DataFrame:
    return store.committed_impacts(_t(spark, folder, "articles"), _t(spark, folder, "company_impacts"))


def articles_with_impacts(spark: SparkSession, folder: str) -> DataFrame:
    return store.articles_with_impacts(_t(spark, folder, "articles"), _t(spark, folder, "company_impacts"))


def impacts_with_article(spark: SparkSession, folder: str) -> DataFrame:
    return store.impacts_with_article(_t(spark, folder, "articles"), _t(spark, folder, "company_impacts"))


# -- ingestion ----------------------------------------------------------------------------

def ingest_run(spark: SparkSession, folder: str, run_id: str | None = None) -> ingest.IngestRun:
    """Evaluate and commit one run over the URL drops; returns the finished run."""
    run = ingest.IngestRun(spark, open_store(spark, folder, "ingest"), run_id)
    run.evaluate(_t(spark, folder, "url_drops"), _t(spark, folder, "page_fetches"), _t(spark, folder, "completions"))
    run.commit()
    return run


def ingest_urls(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.report(ingest_run(spark, folder).evaluated)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.run_summary(ingest_urls(spark, folder))


def append_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article rows one run appends to the store, read back from the store."""
    run = ingest_run(spark, folder)
    written = run.store.articles().filter(F.col("run_id") == run.run_id)
    return written.select("source_url", "published_time", "article_text", "analysis_status")


def append_impacts(spark: SparkSession, folder: str) -> DataFrame:
    """The impact rows one run appends, read back from the store with their URL and position."""
    run = ingest_run(spark, folder)
    stored = run.store.impacts().filter(F.col("run_id") == run.run_id)
    positions = run.evaluated.filter(F.col("analysis_status") == "ok").select(
        F.col("url").alias("source_url"), F.posexplode("companies").alias("pos", "_c")
    ).select("source_url", F.col("pos").cast("int").alias("pos"))
    keyed = positions.withColumn(
        "impact_id", impact_key(article_key(F.col("source_url"), F.lit(None).cast("string")), F.col("pos"))
    )
    return stored.join(keyed, "impact_id").select(
        "source_url", "pos", "company_name", "ticker", "impact_rating", "reasoning"
    )


def ingest_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_feeds(
        spark, _t(spark, folder, "feed_fetches"), _t(spark, folder, "page_fetches"),
        _t(spark, folder, "completions"), open_store(spark, folder, "ingest-feeds"),
    )


def live_news_run(spark: SparkSession, folder: str) -> DataFrame:
    """A live run in which recorded responses stand in for feeds, pages and the model: every call it makes."""
    feed_rows = _t(spark, folder, "feed_fetches")
    calls = live.Recorded(feed_rows, _t(spark, folder, "page_fetches"), _t(spark, folder, "completions"))
    log = live.ResponseLog(spark, new_folder(spark, "responses"))
    return live.run_news(feed_rows, calls, log, open_store(spark, folder, "live"))


def reanalyze_failed_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Judge stored articles whose analysis failed by their latest reply, and store the impacts they lacked."""
    return reanalysis.reanalyze_failed(open_store(spark, folder, "reanalysis"), _t(spark, folder, "completions"))


# -- reports ------------------------------------------------------------------------------

def feed_run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: the URLs it would contribute to a run now and how each would end; nothing is stored."""
    discovered = cut_lineage(discover_articles(spark, folder))
    stored = _t(spark, folder, "articles").select(F.col("source_url").alias("url")).filter(F.col("url").isNotNull())
    evaluated = ingest.evaluate_urls(
        discovered.select("url"), _t(spark, folder, "page_fetches"), _t(spark, folder, "completions"), stored
    )
    outcomes = discovered.select("url", "feed_order").join(ingest.report(evaluated), "url")
    return metrics.feed_outcomes(_t(spark, folder, "feed_fetches"), outcomes)


def article_stats(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.article_stats(_t(spark, folder, "articles"), _t(spark, folder, "company_impacts"))


def ticker_impact_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.ticker_impact_summary(committed_impacts(spark, folder))


def daily_impact_trend(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_impact_trend(committed_impacts(spark, folder), _t(spark, folder, "articles"))


def impact_rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean committed rating per ticker and its change from the ticker's previous week with news."""
    return metrics.impact_rating_drift(committed_impacts(spark, folder), _t(spark, folder, "articles"))


def host_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.host_fetch_health(_t(spark, folder, "page_fetches"))


def approx_distinct_urls_per_host(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_distinct_urls_per_host(_t(spark, folder, "page_fetches"))


def impact_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.impact_rating_quantiles(_t(spark, folder, "company_impacts"))


def fetch_politely(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.fetch_politely(_t(spark, folder, "page_fetches"))


def stale_feed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Feed entries that list again a page fetched long before."""
    return discovery.stale_feed_entries(_t(spark, folder, "feed_fetches"), _t(spark, folder, "page_fetches"))


def model_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the impact model costs and wastes, per day, provider and model."""
    return analysis.model_usage_report(_t(spark, folder, "completions"))


def co_affected_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Companies hit by the same news, and whether it moves them the same way."""
    return companies.co_affected_companies(committed_impacts(spark, folder))


def fill_missing_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Committed impacts, with missing tickers taken from the company's other impacts."""
    return companies.fill_missing_tickers(committed_impacts(spark, folder))


def monthly_company_digest(spark: SparkSession, folder: str) -> DataFrame:
    """The news that mattered most to each company each month."""
    return companies.monthly_company_digest(committed_impacts(spark, folder), _t(spark, folder, "articles"))
