"""Scraping: article text and publication time of each successfully fetched page.

Each page is walked once (the walk yields its text and all time candidates together);
white space rules and ISO parsing then run as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrate.functions.html import META_TIME_SELECTORS, page_facts, strip_noise_html
from newsrate.functions.isotime import parse_iso_times
from newsrate.functions.text import is_blank, normalize_whitespace
from newsrate.sources.crawl import successful_pages


def with_page_facts(pages: DataFrame, html_col: str = "body") -> DataFrame:
    """Add ``article_text``, ``meta_time`` and ``published_time`` to a frame of pages."""
    facts = pages.withColumn("_facts", page_facts(F.col(html_col)))
    n = len(META_TIME_SELECTORS)
    candidates = F.array(*[F.col(f"_facts.meta{i}") for i in range(n)], F.col("_facts.time_value"))
    times = facts.withColumn("_times", parse_iso_times(candidates))
    return (
        times.withColumn("article_text", normalize_whitespace(F.col("_facts.raw_text")))
        .withColumn("meta_time", F.coalesce(*[F.col("_times")[i] for i in range(n)]))
        .withColumn("published_time", F.coalesce(F.col("meta_time"), F.col("_times")[n]))
        .drop("_facts", "_times")
    )


def scrape_articles(page_fetches: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """One row per URL (of ``urls``, if given) whose final fetch succeeded: ``url, page_id, article_text, published_time``."""
    pages = successful_pages(page_fetches, urls)
    return with_page_facts(pages).select("url", "page_id", "fetch_id", "article_text", "meta_time", "published_time")


def drop_empty_articles(scraped: DataFrame) -> DataFrame:
    """Scraped articles whose text is not blank, before any model call."""
    return scraped.filter(~is_blank(F.col("article_text")))


def strip_noise(page_fetches: DataFrame) -> DataFrame:
    """Markup of each successful page with noise elements and comments removed."""
    return successful_pages(page_fetches).select("url", strip_noise_html(F.col("body")).alias("html"))


def time_values(page_fetches: DataFrame) -> DataFrame:
    """Distinct meta ``content`` and ``<time datetime>`` values found in the crawl's bodies."""
    found = []
    for tag, attr in (("meta", "content"), ("time", "datetime")):
        for quote in ('"', "'"):
            pattern = rf"(?is)<{tag}\b[^>]*?\s{attr}\s*=\s*{quote}([^{quote}]*){quote}"
            found.append(F.regexp_extract_all(F.col("body"), F.lit(pattern), 1))
    values = F.array_distinct(F.flatten(F.array(*found)))
    return (
        page_fetches.filter(F.col("body").isNotNull())
        .select(F.explode(values).alias("value"))
        .distinct()
    )
