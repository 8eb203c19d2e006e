"""Analysing failed articles again, and saving live replies. All articles and replies are made up for the tests."""

import json

from pyspark.sql import functions as F

from newsrate.operators.analysis import analyze_articles, save_replies
from newsrate.operators.store import ArticleStore, check_constraints
from newsrate.plans.reanalysis import reanalyze_failed
from newsrate.schemas import ARTICLES, COMPANY_IMPACTS, COMPLETIONS
from newsrate.session import new_folder

TWICE = json.dumps({"companies": [{"company_name": "Acme", "impact_rating": 8}] * 2})
OUT_OF_RANGE = json.dumps({"companies": [{"company_name": "Acme", "impact_rating": 11}]})


def timed(spark, rows, schema):
    """Rows without times, as a table of ``schema``."""
    return spark.createDataFrame(rows, schema.simpleString().replace("timestamp", "string")).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )


def test_failed_articles_get_another_chance(spark):
    articles = timed(spark, [
        (1, "u/ok", None, "a", None, "r1", "call_failed"),
        (2, "u/bad", None, "b", None, "r1", "parse_failed"),
        (3, "u/silent", None, "c", None, None, "invalid"),
        (4, None, None, "d", None, None, "invalid"),
        (5, "u/fine", None, "e", None, None, "ok"),
        (6, "u/ok", None, "f", None, None, "invalid"),
    ], ARTICLES)
    impacts = spark.createDataFrame([
        (11, 1, "Old", None, 5.0, None, "r1"), (12, 2, "Stays", None, 5.0, None, "r1"), (13, 5, "Fine", None, 5.0, None, None),
    ], COMPANY_IMPACTS)
    completions = timed(spark, [
        (1, "u/ok", "p", "m", "2026-01-01", "not json", 1, 1, None),
        (2, "u/ok", "p", "m", "2026-01-02", TWICE, 1, 1, None),
        (3, "u/bad", "p", "m", "2026-01-01", OUT_OF_RANGE, 1, 1, None),
        (4, "u/fine", "p", "m", "2026-01-01", OUT_OF_RANGE, 1, 1, None),
    ], COMPLETIONS)
    store = ArticleStore(spark, new_folder(spark, "test-reanalysis"), base_articles=articles, base_impacts=impacts)

    got = {r.article_id: tuple(r)[2:] for r in reanalyze_failed(store, completions).collect()}
    assert got == {1: ("call_failed", "ok", 2), 2: ("parse_failed", "invalid", 0), 3: ("invalid", "invalid", 0),
                   4: ("invalid", "invalid", 0), 6: ("invalid", "ok", 2)}

    def stored():
        return sorted((r.article_id, r.company_name) for r in store.committed_impacts().collect())

    expected = [(1, "Acme"), (1, "Acme"), (2, "Stays"), (5, "Fine"), (6, "Acme"), (6, "Acme")]
    assert stored() == expected
    assert {r.article_id: r.analysis_status for r in store.articles().collect()} == {
        1: "ok", 2: "invalid", 3: "invalid", 4: "invalid", 5: "ok", 6: "ok"}
    assert [r.url for r in store.quarantine().collect()] == ["u/bad"]
    assert {r.rule for r in check_constraints(store.articles(), store.impacts()).collect()} == {"source_url_duplicate"}

    assert {r.article_id for r in reanalyze_failed(store, completions).collect()} == {2, 3, 4}
    assert stored() == expected


def test_live_replies_are_saved_as_completions(spark):
    class Transport:
        def send(self, provider, request):
            if "broken" in request:
                raise TimeoutError("no answer")
            return '{"companies": [{"company_name": "Acme", "impact_rating": 3}]}', 7, 5

    articles = spark.createDataFrame([("u/1", "Acme fell."), ("u/2", "broken line")], "source_url string, article_text string")
    folder = new_folder(spark, "test-replies")
    saved = save_replies(articles, Transport, folder)
    assert saved.schema == COMPLETIONS
    assert {r.url: (r.prompt_tokens, r.error) for r in saved.collect()} == {"u/1": (7, None), "u/2": (None, "TimeoutError: no answer")}
    assert {r.url: r.analysis_status for r in analyze_articles(saved).collect()} == {"u/1": "ok", "u/2": "call_failed"}
    assert save_replies(articles, Transport, folder).select("request_id").distinct().count() == 4
