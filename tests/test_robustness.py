"""Single bad values, reruns and session settings: none of them may end a job or change its answer.

All pages, replies and feeds here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsrate.functions.clean import normalize_text
from newsrate.functions.html import raw_text
from newsrate.functions.isotime import parse_iso_time
from newsrate.functions.replies import numeric_value
from newsrate.operators.curate import toxicity_filter
from newsrate.operators.store import ArticleStore
from newsrate.sources.feeds import parse_feed_document


def test_a_time_that_ends_in_a_newline_is_null(spark):
    df = spark.createDataFrame([("2024-03-05\n",), ("2024-03-05",)], "t string").select(parse_iso_time(F.col("t")).alias("ts"))
    assert [r.ts is None for r in df.collect()] == [True, False]


@pytest.mark.parametrize("page, text", [
    ("<span><aside>x</span>LEAK</aside>z", "z"),
    ("<button>a<button>b</button>REST OF ARTICLE<p>more</p>", "REST OF ARTICLE\nmore"),
    ("<p>a<button>x</p>LEAK</button>z", "a\nz"),
    ("<table><tr><td><div>a</td><td>b</td></tr></table>c", "a\nb\nc"),
])
def test_end_tags_close_what_a_browser_would_close(page, text):
    assert raw_text(page) == text


def test_more_toxic_terms_than_a_pattern_could_hold(spark):
    terms = spark.createDataFrame([(f"word{i}",) for i in range(12_000)] + [("$cam art",), ("***",)], "term string")
    pairs = spark.createDataFrame(
        [(1, "a WORD11999 here", "x"), (2, "word11999s", "x"), (3, "the $CAM art!", "x"), (4, "ok", "now *** this"), (5, None, None)],
        "pair_id long, instruction string, output string",
    )
    assert {r.pair_id for r in toxicity_filter(pairs, terms).filter("toxic").collect()} == {1, 3, 4}


def test_a_rerun_without_impacts_leaves_none(spark, tmp_path):
    store = ArticleStore(spark, str(tmp_path / "store"))
    columns = "impact_id long, article_id long, company_name string, ticker string, impact_rating double, reasoning string"
    rows = spark.createDataFrame([(1, 1, "Acme", "ACM", 5.0, "r")], columns)
    store.write_impacts("run-1", rows)
    assert store.impacts().count() == 1
    store.write_impacts("run-1", rows.limit(0))
    assert store.impacts().count() == 0


def test_only_decimal_strings_are_ratings(spark):
    df = spark.createDataFrame([('"7d"',), ('"0x1p2"',), ('"8"',), ("7.5",), ('"1e0"',)], "j string")
    got = [r[0] for r in df.select(numeric_value(F.parse_json("j"))).collect()]
    assert got == [None, None, 8.0, 7.5, 1.0]


def test_cdata_and_urls_keep_their_neighbours(spark):
    feed = "<rss><channel><item><link>u</link><title><![CDATA[Caf&eacute; & co]]></title></item></channel></rss>"
    assert parse_feed_document(feed) == (True, [(0, "u", "Caf&eacute; & co")])
    df = spark.createDataFrame([("see https://a.b/c next word",)], "t string")
    assert df.select(normalize_text(F.col("t"))).first()[0] == "see  next word"


def test_page_bodies_are_read_from_their_place(spark, small):
    """Bodies are neither sorted nor aggregated, and a log in memory gives the same pages."""
    from newsrate.operators.scrape import scrape_articles
    from newsrate.sources.tables import read_table

    log = read_table(spark, small, "page_fetches")
    plan = scrape_articles(log)._jdf.queryExecution().sparkPlan().toString()
    for line in plan.splitlines():
        if "Sort" in line or "Aggregate" in line:
            assert "body#" not in line
    in_memory = spark.createDataFrame(log.collect(), log.schema)
    assert sorted(map(str, scrape_articles(log).collect())) == sorted(map(str, scrape_articles(in_memory).collect()))
