"""Ingestion runs over a store: outcomes, reruns, interrupted runs and the readers' view."""

import pytest
from pyspark.sql import functions as F

from newsrate.operators.store import ArticleStore, check_constraints, committed_impacts
from newsrate.schemas import ARTICLES, COMPANY_IMPACTS, COMPLETIONS, PAGE_FETCHES
from newsrate.session import new_folder

# Pages and replies below are made up for the tests.
PAGE = "<html><body><nav>menu</nav><p>Acme rose.</p></body></html>"
EMPTY_PAGE = "<html><body><footer>only footer</footer></body></html>"
OK_REPLY = '{"companies": [{"company_name": "Acme", "ticker": "ACM", "impact_rating": 8}, {"company_name": "Acme", "impact_rating": 7}]}'
BAD_REPLY = '{"companies": [{"company_name": "Acme", "impact_rating": 11}]}'


@pytest.fixture()
def inputs(spark):
    ts = "2026-01-01 00:00:00"
    fetches = [
        (1, 1, "http://a/ok", "a", ts, 1, 200, None, PAGE),
        (2, 2, "http://a/empty", "a", ts, 1, 200, None, EMPTY_PAGE),
        (3, 3, "http://a/gone", "a", ts, 1, 404, None, "<h1>404</h1>"),
        (4, 4, "http://a/bad", "a", ts, 1, 200, None, PAGE),
        (5, 5, "http://a/noreply", "a", ts, 1, 200, None, PAGE),
        (6, 6, "http://a/stored", "a", ts, 1, 200, None, PAGE),
        (7, 7, "http://a/retry", "a", ts, 1, 200, None, PAGE),
        (8, 7, "http://a/retry", "a", "2026-01-02 00:00:00", 2, None, "timeout", None),
    ]
    pages = spark.createDataFrame(fetches, PAGE_FETCHES.simpleString().replace("fetched_at:timestamp", "fetched_at:string"))
    pages = pages.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")).select(*PAGE_FETCHES.fieldNames())
    replies = [
        (10, "http://a/ok", "anthropic", "m", "2026-01-01 00:00:00", "not json", None, None, None),
        (11, "http://a/ok", "anthropic", "m", "2026-01-02 00:00:00", OK_REPLY, 1, 1, None),
        (12, "http://a/bad", "anthropic", "m", "2026-01-01 00:00:00", BAD_REPLY, 1, 1, None),
    ]
    completions = spark.createDataFrame(replies, COMPLETIONS.simpleString().replace("requested_at:timestamp", "requested_at:string"))
    completions = completions.withColumn("requested_at", F.col("requested_at").cast("timestamp"))
    stored = spark.createDataFrame(
        [(99, "http://a/stored", None, "old text", None, None, None)],
        ARTICLES.simpleString().replace("timestamp", "string"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in ARTICLES.fields])
    urls = spark.createDataFrame([(u,) for u in ["http://a/ok", "http://a/ok", "http://a/empty", "http://a/gone", "http://a/bad",
                                                  "http://a/noreply", "http://a/stored", "http://a/retry", "http://a/never"]], "url string")
    return urls, pages, completions, stored


def store_of(spark, stored):
    return ArticleStore(spark, new_folder(spark, "test-store"), base_articles=stored,
                        base_impacts=spark.createDataFrame([], COMPANY_IMPACTS))


def test_committed_view_hides_orphans_and_other_runs(spark):
    articles = spark.createDataFrame([(1, "u", None, "t", None, "r1", "ok"), (2, "v", None, "t", None, None, None)],
                                     ARTICLES.simpleString().replace("timestamp", "string"))
    impacts = spark.createDataFrame(
        [(10, 1, "A", None, 5.0, None, "r1"), (11, 1, "A", None, 5.0, None, "r2"), (12, 3, "B", None, 5.0, None, "r1"),
         (13, 2, "C", None, 5.0, None, None)], COMPANY_IMPACTS)
    assert sorted(r.impact_id for r in committed_impacts(articles, impacts).collect()) == [10, 13]


def test_an_unfinished_compaction_is_not_seen(spark, inputs, monkeypatch):
    from newsrate.operators import store as module

    store = store_of(spark, inputs[3])
    monkeypatch.setattr(module, "create_marker", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.compact()
    assert store._copy() is None and store.articles().count() == 1


def test_a_run_id_that_cannot_name_a_folder_is_refused(spark, inputs):
    with pytest.raises(ValueError, match="run ids"):
        store_of(spark, inputs[3]).write_articles("a/b", inputs[3])
