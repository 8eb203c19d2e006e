"""Where instruction pairs come from: the sources that reach each pair's page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrate.operators.dataset import ticker_list
from newsrate.operators.routing import match_sources
from newsrate.schemas import TICKERS
from newsrate.sources.feeds import parse_feed_entries


def pair_provenance(pairs: DataFrame, page_fetches: DataFrame, sources: DataFrame, feed_fetches: DataFrame,
                    entities: DataFrame) -> DataFrame:
    """One row per pair and source reaching its page, or one row without a source.

    A scrape source reaches pages whose URL starts with its own, an rss source those its feed lists.
    Sources since switched off count too, because pairs made from them remain.
    """
    made = pairs.select("pair_id", "document_id")
    pages = page_fetches.select(F.col("page_id").alias("document_id"), "url").distinct()
    pages = pages.join(made, "document_id", "left_semi")
    scraped = match_sources(sources, pages.select("url"), pages).select("url", "source_name")
    feeds = sources.filter(F.col("type") == "rss").select(F.col("url").alias("feed_url"), F.col("name").alias("source_name"))
    entries = parse_feed_entries(feed_fetches).join(feed_fetches.select("feed_order", "feed_url"), "feed_order")
    listed = entries.join(feeds, "feed_url").select("url", "source_name")
    tags = sources.select(F.col("name").alias("source_name"), "tags")
    reached = scraped.unionByName(listed).distinct().join(tags, "source_name")
    tickers = entities.select("document_id", ticker_list(F.col("entities")).alias("tickers"))
    return made.join(pages.join(reached, "url", "left"), "document_id", "left").join(tickers, "document_id", "left").select(
        "pair_id", "source_name", F.col("url").alias("page_url"), "tags",
        F.coalesce("tickers", F.array().cast(TICKERS)).alias("tickers"),
    )
