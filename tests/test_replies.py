"""Strict parsing of model replies into company and entity lists."""

import json

import pytest

from newsrate.functions.replies import with_company_reply
from newsrate.operators.analysis import build_llm_requests, render_analysis_prompt
from newsrate.operators.dataset import extract_entities

# Replies below are made up for the tests.
REPLIES = [
    ('{"companies": [{"company_name": "A", "ticker": "AA", "impact_rating": 1}, '
     '{"company_name": "B", "impact_rating": 10, "extra": 1}]}', "ok", [("A", "AA", 1.0, None), ("B", None, 10.0, None)]),
    ('{"companies": [{"company_name": "A", "impact_rating": 7.5}, {"company_name": "A", "impact_rating": "8"}]}', "ok",
     [("A", None, 7.5, None), ("A", None, 8.0, None)]),
    ("{}", "ok", []),
    ('{"companies": []}', "ok", []),
    ('{"companies": {}}', "ok", []),
    ('{"companies": ""}', "ok", []),
    ('```json\n{"companies": []}\n```', "parse_failed", []),
    ("{'companies': []}", "parse_failed", []),
    ('{"companies": []} and more', "parse_failed", []),
    ("", "parse_failed", []),
    ("[1]", "parse_failed", []),
    ('{"companies": null}', "parse_failed", []),
    ('{"companies": [{"company_name": "A", "impact_rating": 1}, {"company_name": "B", "impact_rating": 0}]}', "invalid", []),
    ('{"companies": [{"company_name": "A", "impact_rating": 11}]}', "invalid", []),
    ('{"companies": [{"company_name": "A", "impact_rating": null}]}', "invalid", []),
    ('{"companies": [{"company_name": "A", "impact_rating": "high"}]}', "invalid", []),
    ('{"companies": [{"company_name": "A", "impact_rating": true}]}', "invalid", []),
    ('{"companies": [{"impact_rating": 3}]}', "invalid", []),
    ('{"companies": {"name": "x"}}', "invalid", []),
    ('{"companies": ["x"]}', "invalid", []),
    (None, "call_failed", []),
]


def test_company_replies(spark):
    df = spark.createDataFrame([(r, None) for r, _, _ in REPLIES], "reply string, error string")
    rows = with_company_reply(df).collect()
    for row, (_, status, companies) in zip(rows, REPLIES):
        assert row._p.status == status, row.reply
        assert [tuple(c) for c in row._p.companies] == companies


def test_reasons(spark):
    replies = [
        ('{"companies": {"a": 1}}', "not_a_list", 1),
        ('{"companies": [{"company_name": "A", "impact_rating": 2}, 5]}', "not_an_object", 2),
        ('{"companies": [{"company_name": 3, "impact_rating": 2}]}', "name_missing", 1),
        ('{"companies": [{"company_name": "A"}]}', "rating_missing", 1),
        ('{"companies": [{"company_name": "A", "impact_rating": [1]}]}', "rating_type", 1),
        ('{"companies": [{"company_name": "A", "impact_rating": 10.5}]}', "rating_range", 1),
    ]
    df = spark.createDataFrame([(r, None) for r, _, _ in replies], "reply string, error string")
    for row, (_, reason, elements) in zip(with_company_reply(df).collect(), replies):
        assert (row._p.problem, row._p.elements, row._p.nonempty) == (reason, elements, True)


def test_call_error_wins(spark):
    df = spark.createDataFrame([('{"companies": []}', "timeout")], "reply string, error string")
    assert with_company_reply(df).first()._p.status == "call_failed"


def test_prompt_holds_cut_text_once(spark):
    text = "α" * 5990 + "𝔘" * 20
    df = spark.createDataFrame([(1, text)], "article_id long, article_text string")
    prompt = render_analysis_prompt(df).first().user_prompt
    assert prompt.count(text[:6000]) == 1 and text[:6001] not in prompt
    for phrase in ("very negative", "neutral", "very positive", "mergers and acquisitions", '"companies"'):
        assert phrase in prompt


def test_requests(spark):
    df = spark.createDataFrame([(1, "news")], "article_id long, article_text string")
    anthropic = json.loads(build_llm_requests(df, "anthropic", "m").first().request)
    assert set(anthropic) == {"model", "max_tokens", "system", "messages"} and anthropic["max_tokens"] == 2048
    openai = json.loads(build_llm_requests(df, "openai", "m").first().request)
    assert openai["temperature"] == 0.7 and [m["role"] for m in openai["messages"]] == ["system", "user"]
    with pytest.raises(ValueError):
        build_llm_requests(df, "other")


def test_entities_latest_reply(spark):
    rows = [
        (1, "m", "2026-01-01 00:00:00", '{"entities": [{"name": "Old", "ticker": "O"}]}', None),
        (1, "m", "2026-01-02 00:00:00", '{"entities": [{"name": "New", "ticker": null}, 7, {"ticker": "X"}]}', None),
        (2, "m", "2026-01-01 00:00:00", '```json {"entities": []}```', None),
        (3, "m", "2026-01-01 00:00:00", None, "timeout"),
        (4, "m", "2026-01-01 00:00:00", "{}", None),
    ]
    df = spark.createDataFrame(rows, "document_id long, model string, requested_at string, reply string, error string")
    df = df.withColumn("requested_at", df.requested_at.cast("timestamp"))
    got = {r.document_id: (r.status, [tuple(e) for e in r.entities]) for r in extract_entities(df).collect()}
    assert got == {
        1: ("ok", [("New", None, None, None)]),
        2: ("parse_failed", []),
        3: ("call_failed", []),
        4: ("ok", []),
    }
