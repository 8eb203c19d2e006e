"""Live news runs with in-process clients: what is called, saved, stored and never called twice. All responses are made up for the test."""

from __future__ import annotations

import json
import sys

import pytest
from pyspark import cloudpickle

from newsrate.operators.store import ArticleStore
from newsrate.plans import news
from newsrate.sources.tables import read_table

# Workers cannot import this test module, so its clients travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEEDS = {
    "https://a.example/feed": ["https://a.example/1", "https://b.example/down", "https://b.example/empty"],
    "https://c.example/feed": ["https://a.example/1", "https://c.example/unrated", "https://C.example/2"],
    "https://d.example/broken": None,
}


class Web:
    """Feeds and pages; notes each call in a file, as tasks run in other processes."""

    def __init__(self, calls: str):
        self.calls = calls

    def note(self, what: str) -> None:
        with open(self.calls, "a") as f:
            f.write(f"{what}\n")

    def get(self, url, timeout):
        self.note(url)
        if url in FEEDS:
            items = "".join(f"<item><link>{u}</link></item>" for u in FEEDS[url] or [])
            return (404, None) if FEEDS[url] is None else (200, f"<rss><channel>{items}</channel></rss>")
        if "down" in url:
            return 404, "gone"
        return 200, "<nav>menu</nav>" if "empty" in url else f"<p>Story of {url}</p>"


class Model(Web):
    def send(self, provider, request):
        text = json.loads(request)["messages"][0]["content"]
        url = next(w for w in text.split() if w.startswith("https://"))
        self.note(f"model {url}")
        if "unrated" in url:
            raise TimeoutError("no answer")
        return json.dumps({"companies": [{"company_name": "Acme", "ticker": None, "impact_rating": 7}]}), 10, 5


def read_empty(spark, name):
    from newsrate.schemas import TABLES

    return spark.createDataFrame([], TABLES[name])


def test_calls_of_a_recorded_run_agree_with_ingestion(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    calls = news.live_news_run(spark, folder).collect()
    outcomes = {r.url: r for r in news.ingest_feeds(spark, folder).collect()}
    pages = {r.url: r.ok for r in calls if r.kind == "page"}
    assert pages == {u: r.outcome != "scrape_failed" for u, r in outcomes.items() if r.outcome != "already_processed"}
    asked = {r.url: r.ok for r in calls if r.kind == "model"}
    assert asked == {u: r.analysis_status != "call_failed" for u, r in outcomes.items() if r.outcome == "processed"}
    assert sum(r.kind == "feed" for r in calls) == read_table(spark, folder, "feed_fetches").count()
