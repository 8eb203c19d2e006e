"""Company, usage, feed and source reports against values worked out by hand on small made-up rows."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

from newsrate import schemas
from newsrate.operators import analysis, companies, provenance


def frame(spark, table, *rows):
    """Rows given as dicts; columns left out are null."""
    schema = schemas.TABLES[table]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def at(day: str) -> datetime:
    return datetime.fromisoformat(day).replace(tzinfo=UTC)


def impacts(spark):
    rows = [(1, 1, "Acme", " ac ", 8.0), (2, 1, "Bolt", "BO", 2.0), (3, 1, "acme ", None, 9.0), (4, 2, "Acme", "AC", 7.0),
            (5, 2, "Bolt", "bo", 6.0), (6, 3, "Bolt", "BX", 5.0), (7, 3, "Bolt", " ", 4.0), (8, 1, "Acme", "AC", 10.0)]
    return frame(spark, "company_impacts", *[
        {"impact_id": i, "article_id": a, "company_name": n, "ticker": t, "impact_rating": r} for i, a, n, t, r in rows
    ])


def test_co_affected_companies(spark):
    got = companies.co_affected_companies(impacts(spark)).collect()
    assert [tuple(r) for r in got] == [("AC", "BO", 2, 1, 1)]


def test_missing_tickers_are_filled_only_when_the_company_has_one(spark):
    got = {r.impact_id: (r.ticker, r.filled) for r in companies.fill_missing_tickers(impacts(spark)).collect()}
    assert len(got) == 8
    assert got[3] == ("AC", True) and got[1] == ("AC", False)
    assert got[7] == (None, False)  # Bolt has two tickers


def test_monthly_digest_takes_each_article_once_in_its_utc_month(spark):
    articles = frame(spark, "articles", *[
        {"article_id": 1, "source_url": "a", "created_at": at("2026-01-31T23:30")},
        {"article_id": 2, "source_url": "b", "created_at": at("2026-03-05"), "published_time": at("2026-01-02")},
        {"article_id": 3, "source_url": "c", "created_at": at("2026-02-01T00:10")},
    ])
    got = companies.monthly_company_digest(impacts(spark), articles).collect()
    january = date(2026, 1, 1)
    assert sorted((r.month, r.ticker, r.side, r["rank"], r.article_id, r.impact_rating) for r in got) == [
        (january, "AC", "positive", 1, 1, 10.0), (january, "AC", "positive", 2, 2, 7.0),
        (january, "BO", "negative", 1, 1, 2.0), (january, "BO", "positive", 1, 2, 6.0),
    ]
    assert companies.monthly_company_digest(impacts(spark), articles, k=1).count() == 3


def test_model_usage_counts_replaced_and_failed_requests_as_waste(spark):
    good = json.dumps({"companies": []})
    common = {"url": "u", "provider": "p", "model": "m", "prompt_tokens": 10}
    completions = frame(spark, "completions", *[
        common | {"request_id": 1, "requested_at": at("2026-01-01T23:59"), "reply": good, "output_tokens": 1},
        common | {"request_id": 2, "requested_at": at("2026-01-02T00:01"), "reply": good, "output_tokens": 2},
        common | {"request_id": 3, "requested_at": at("2026-01-02"), "url": "v", "error": "timeout"},
    ])
    got = {r.day.day: r for r in analysis.model_usage_report(completions).collect()}
    assert (got[1].requests, got[1].wasted_tokens) == (1, 11)
    assert (got[2].requests, got[2].call_failed, got[2].prompt_tokens, got[2].output_tokens, got[2].wasted_tokens) == (2, 1, 20, 2, 10)


FEED = "<rss><channel><item><title>x</title><link>https://a.example/1</link></item></channel></rss>"


def feeds(spark):
    return frame(spark, "feed_fetches", {
        "feed_id": 1, "feed_order": 0, "feed_url": "https://a.example/rss", "fetched_at": at("2026-03-01"), "http_status": 200, "body": FEED,
    })


def page(number, url, day, **more):
    row = {"fetch_id": number, "page_id": number, "url": url, "host": "a.example", "fetched_at": at(day), "attempt": 1, "http_status": 200}
    return row | {"body": "<p>" + "word " * 50 + "</p>"} | more


def sources(spark):
    return frame(
        spark, "sources",
        {"name": "site", "url": "https://a.example/", "type": "scrape", "tags": ["t"], "enabled": True},
        {"name": "feed", "url": "https://a.example/rss", "type": "rss", "tags": [], "enabled": True},
        {"name": "stories", "url": "https://api.example", "type": "api", "fetcher": "forum", "tags": [], "enabled": True},
    )


def test_provenance_names_every_source_of_a_pair(spark):
    pages = frame(spark, "page_fetches", page(1, "https://a.example/1", "2026-01-01"), page(2, "https://b.example/2", "2026-01-01"))
    pairs = frame(spark, "instruction_pairs", *[{"pair_id": i, "document_id": i} for i in (1, 2, 3)])
    replies = spark.createDataFrame([], "document_id long, status string, entities array<struct<name:string,ticker:string,exchange:string>>")
    got = provenance.pair_provenance(pairs, pages, sources(spark), feeds(spark), replies).collect()
    assert sorted((r.pair_id, r.source_name or "", r.page_url, r.tickers) for r in got) == [
        (1, "feed", "https://a.example/1", []), (1, "site", "https://a.example/1", []), (2, "", "https://b.example/2", []), (3, "", None, []),
    ]
