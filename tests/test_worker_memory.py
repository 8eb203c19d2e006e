"""Python workers take long texts in small batches, never thousands of pages at once."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from newsrate.functions.html import selector_raw_text, strip_noise_html
from newsrate.operators import curate, scrape
from newsrate.schemas import PAGE_FETCHES
from newsrate.sources import api, feeds


@pytest.fixture
def crawl(spark):
    row = (1, 1, "https://a.example/1", "a.example", datetime(2026, 1, 1, tzinfo=timezone.utc), 1, 200, None, "<p>Some text</p>")
    return spark.createDataFrame([row], PAGE_FETCHES)


def takes_small_batches(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_page_walks_take_small_batches(crawl):
    assert takes_small_batches(scrape.scrape_articles(crawl).select("url", "article_text"))


def test_markup_and_selected_text_take_small_batches(crawl):
    assert takes_small_batches(crawl.select(strip_noise_html(crawl["body"])))
    assert takes_small_batches(crawl.select(selector_raw_text(crawl["body"], crawl["host"])))


def test_text_cleaning_takes_small_batches(crawl):
    assert takes_small_batches(curate.dedup_documents(curate.profile_documents(curate.documents(crawl))))
    assert takes_small_batches(curate.drop_short_documents(curate.profile_documents(curate.documents(crawl))))


def test_filters_on_text_parse_no_page_twice(spark, crawl, tmp_path):
    crawl.write.parquet(str(tmp_path / "log"))
    log = spark.read.schema(PAGE_FETCHES).parquet(str(tmp_path / "log"))
    for found, steps in (
        (curate.drop_short_documents(curate.profile_documents(curate.documents(log)), 10), 2),
        (scrape.drop_empty_articles(scrape.scrape_articles(log)).select("url", "article_text"), 1),
    ):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BatchEvalPython") == steps
        assert found.count() == 1


def test_term_search_takes_small_batches(spark):
    pairs = spark.createDataFrame([(1, "What is it?", "A word"), (2, None, "None here"), (3, None, None)], "pair_id long, instruction string, output string")
    found = curate.toxicity_filter(pairs, spark.createDataFrame([(" WORD ",)], "term string"))
    assert takes_small_batches(found)
    assert {tuple(r) for r in found.collect()} == {(1, True), (2, False), (3, False)}


def test_feeds_and_payloads_take_small_batches(spark):
    body = "<feed xmlns='http://www.w3.org/2005/Atom'><entry><id>7</id><title>A</title><link href='https://a.example/7'/></entry></feed>"
    fetched = spark.createDataFrame([(1, "https://a.example/feed", 200, None, body)], "feed_order int, feed_url string, http_status int, error string, body string")
    entries = feeds.parse_feed_entries(fetched)
    assert takes_small_batches(entries)
    assert [tuple(r) for r in entries.collect()] == [(1, 0, "https://a.example/7", "A")]
    payloads = spark.createDataFrame([(1, "preprints_qfin", "atom", datetime(2026, 1, 1), body)], "payload_id long, source_name string, format string, fetched_at timestamp, payload string")
    preprints = api.preprint_documents(payloads)
    assert takes_small_batches(preprints)
    assert [(r.entry_id, r.title, r.authors) for r in preprints.collect()] == [("7", "A", [])]
