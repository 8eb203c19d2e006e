"""The jobs against plain-Python versions of the same rules, over whole tables.

Run on the sf0.01 tables and on the odd copy (nulls, repeated rows and keys).
"""

from __future__ import annotations

import math
import os

import pytest

import brute as B
from newsrate.plans import dataset, news


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def plain(rows):
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=repr)


def _plain(v):
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "asDict") or isinstance(v, tuple):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return B.value(v)


def same(df, expected):
    assert plain(df.collect()) == plain(expected)


def test_feeds(spark, folder):
    feeds = B.records(B.table(folder, "feed_fetches"))
    same(news.fetch_feeds(spark, folder), [(f["feed_order"], f["feed_url"], f["http_status"], B.feed_status(f))
                                           for f in feeds])
    entries = B.parse_feed_entries(folder)
    same(news.parse_feed_entries(spark, folder), entries)
    linked = sorted(e for e in entries if e[2])
    same(news.drop_linkless_entries(spark, folder), linked)
    first, capped, seen = {}, [], {}
    for e in linked:
        first.setdefault(e[2], e)
        seen[e[0]] = seen.get(e[0], 0) + 1
        if seen[e[0]] <= 5:
            capped.append(e)
    same(news.dedup_urls(spark, folder), list(first.values()))
    same(news.cap_per_feed(spark, folder), capped)
    taken = B.discover(linked)
    same(news.discover_articles(spark, folder), taken)
    per_feed = {}
    for e in taken:
        per_feed[e[0]] = per_feed.get(e[0], 0) + 1
    same(news.feed_counts(spark, folder),
         [(f["feed_order"], f["feed_url"], per_feed.get(f["feed_order"], 0)) for f in feeds] + [(None, None, len(taken))])


def test_replies(spark, folder):
    parsed = []
    for r in B.records(B.table(folder, "completions")):
        status, companies, _, _ = B.parse_reply(r["error"], r["reply"])
        parsed.append((r["request_id"], r["url"], status, companies))
    same(news.parse_companies(spark, folder), parsed)
    analysed, exploded, batches = [], [], []
    for url, r in B.latest_replies(folder).items():
        status, companies, reason, n = B.parse_reply(r["error"], r["reply"])
        analysed.append((url, status, companies))
        exploded += [(url, i, *c) for i, c in enumerate(companies)]
        if n is not None:
            batches.append((url, "accepted" if status == "ok" else "quarantined", n, reason))
    same(news.analyze_articles(spark, folder), analysed)
    same(news.explode_impacts(spark, folder), exploded)
    same(news.split_impact_batches(spark, folder), batches)


def test_iso_times(spark, folder):
    got = news.parse_iso_time(spark, folder).collect()
    assert plain(got) == plain((r["value"], B.iso_instant(r["value"])) for r in got)


def test_api_documents(spark, folder):
    same(dataset.forum_documents(spark, folder), B.forum_documents(folder))
    same(dataset.paper_documents(spark, folder), B.paper_documents(folder))
    same(dataset.preprint_documents(spark, folder), B.preprint_documents(folder))


def test_pair_filters(spark, folder):
    pairs = B.records(B.table(folder, "instruction_pairs"))
    terms = B.toxic_terms(folder)
    same(dataset.toxicity_filter(spark, folder),
         [(p["pair_id"], B.has_term(p["instruction"], terms) or B.has_term(p["output"], terms)) for p in pairs])
    same(dataset.length_filter(spark, folder), [(p["pair_id"], B.length_ok(p["instruction"], p["output"])) for p in pairs])
    firsts = B.dedup_key_firsts(pairs)
    same(dataset.dedup_pairs(spark, folder),
         [(p["pair_id"], firsts[p["instruction"] + p["output"][:200]] != p["pair_id"]) for p in pairs])


def test_entities_and_records(spark, folder):
    ents = B.extract_entities(folder)
    same(dataset.extract_entities(spark, folder), [(d, s, e) for d, (s, e) in ents.items()])
    by_id = {p["pair_id"]: p for p in B.records(B.table(folder, "instruction_pairs"))}
    records = dataset.dataset_records(spark, folder).collect()
    expected = []
    for r in records:
        p = by_id[r["pair_id"]]
        tickers = [e[:3] for e in ents.get(p["document_id"], ("", []))[1] if e[1] is not None]
        expected.append((p["pair_id"], p["instruction"], p["input"], p["output"], tickers))
    assert plain(records) == plain(expected)
    texts = dataset.render_alpaca(spark, folder).collect()
    assert plain(texts) == plain(
        (pid, B.alpaca_text(by_id[pid]["instruction"], by_id[pid]["input"], by_id[pid]["output"])) for pid, _ in texts
    )


def test_store_reports(spark, folder):
    committed = B.committed(folder)
    per_ticker, per_day = {}, {}
    articles = {a["article_id"]: a for a in B.records(B.table(folder, "articles"))}
    for i in committed:
        t = B.clean_ticker(i["ticker"])
        if t is None:
            continue
        a = per_ticker.setdefault(t, [0, set(), []])
        a[0] += 1
        a[1].add(i["article_id"])
        a[2].append(i["impact_rating"])
        art = articles[i["article_id"]]
        per_day.setdefault(((art["published_time"] or art["created_at"]).date(), t), []).append(i["impact_rating"])
    same(news.ticker_impact_summary(spark, folder),
         [(t, a[0], len(a[1]), sum(a[2]) / len(a[2]), min(a[2]), max(a[2])) for t, a in per_ticker.items()])
    same(news.daily_impact_trend(spark, folder),
         [(d, t, len(x), sum(x) / len(x), sum(v > 5 for v in x), sum(v < 5 for v in x)) for (d, t), x in per_day.items()])


def test_approximate_reports_stay_within_bounds(spark, folder):
    ratings = {}
    for i in B.records(B.table(folder, "company_impacts")):
        t = B.clean_ticker(i["ticker"])
        if t is not None:
            ratings.setdefault(t, []).append(i["impact_rating"])
    got = news.impact_rating_quantiles(spark, folder).collect()
    assert {r["ticker"] for r in got} == set(ratings)
    for r in got:
        xs = sorted(ratings[r["ticker"]])
        assert r["n"] == len(xs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact = max(1, math.ceil(q * len(xs)))
            ranks = [k + 1 for k, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= math.ceil(0.01 * len(xs))
    urls = {}
    for p in B.records(B.table(folder, "page_fetches")):
        urls.setdefault(p["host"], set()).add(p["url"])
    got = news.approx_distinct_urls_per_host(spark, folder).collect()
    assert {r["host"] for r in got} == set(urls)
    for r in got:
        n = len(urls[r["host"]])
        assert abs(r["urls"] - n) <= (1 if n < 100 else 0.05 * n)


def test_reply_retry_effect(spark, folder):
    by_url = {}
    for r in B.records(B.table(folder, "completions")):
        by_url.setdefault(r["url"], []).append(r)
    expected = []
    for url, rows in by_url.items():
        if len(rows) < 2:
            continue
        rows.sort(key=lambda r: (r["requested_at"], r["request_id"]))
        first, last = rows[0], rows[-1]
        fs, fc, _, _ = B.parse_reply(first["error"], first["reply"])
        ls, lc, _, _ = B.parse_reply(last["error"], last["reply"])
        expected.append((url, len(rows), first["request_id"], last["request_id"], fs, ls, len(fc), len(lc),
                         fs != ls or fc != lc))
    same(news.reply_retry_effect(spark, folder), expected)


def test_feed_run_outcomes_match_an_ingestion_run(spark, folder):
    from pyspark.sql import functions as F

    dry = news.feed_run_outcomes(spark, folder)
    run = news.ingest_feeds(spark, folder)
    per_feed = run.groupBy("feed_order").agg(
        F.count("*").alias("discovered"),
        F.count(F.when(F.col("outcome") == "processed", 1)).alias("processed"),
        F.sum("impacts").alias("impacts"),
    ).collect()
    got = {r["feed_order"]: (r["discovered"], r["processed"], r["impacts"]) for r in dry.collect()}
    for r in per_feed:
        assert got[r["feed_order"]] == (r["discovered"], r["processed"], r["impacts"])
    feeds = B.records(B.table(folder, "feed_fetches"))
    assert set(got) == {f["feed_order"] for f in feeds}
    assert sum(v[0] for v in got.values()) == len(B.discover(B.parse_feed_entries(folder)))


def test_feed_parse_report(spark, folder):
    expected = []
    for f in B.records(B.table(folder, "feed_fetches")):
        status = B.feed_status(f)
        entries = B.feed_entries(f["body"]) if status == "ok" else None
        if status == "ok" and entries is None:
            status = "parse_failed"
        expected.append((f["feed_order"], f["feed_url"], status, len(entries or [])))
    same(news.feed_parse_report(spark, folder), expected)


def test_pair_prompts(spark, folder):
    from newsrate.operators.dataset import PAIR_PROMPT_HEAD, PAIR_PROMPT_PASSAGE, PAIR_PROMPT_TAIL, PAIR_PROMPT_TICKERS

    ents = B.extract_entities(folder)
    docs = {r["page_id"]: r["clean_text"] for r in dataset.normalize_text(spark, folder).collect()}
    prompts = {r["page_id"]: r["prompt"] for r in dataset.render_pair_prompt(spark, folder).collect()}
    assert set(prompts) == {d for d in docs if d in ents}
    for page_id, prompt in prompts.items():
        text = docs[page_id]
        assert prompt.count(PAIR_PROMPT_PASSAGE + text + PAIR_PROMPT_TAIL) == 1
        named = [f"{e[0]} ({e[1]})" for e in ents[page_id][1] if e[1] is not None]
        listing = PAIR_PROMPT_TICKERS + ", ".join(named) + "\n\n" if named else ""
        assert prompt == PAIR_PROMPT_HEAD + listing + PAIR_PROMPT_PASSAGE + text + PAIR_PROMPT_TAIL


def test_records_by_ticker_counts_each_record_once_per_ticker(spark, folder):
    records = dataset.dataset_records(spark, folder).collect()
    expected = {}
    for r in records:
        for ticker in {t["ticker"] for t in r["tickers"]}:
            expected[ticker] = expected.get(ticker, 0) + 1
    got = {r["ticker"]: r["records"] for r in dataset.records_by_ticker(spark, folder).collect()}
    assert got == expected


def test_funnel_counts_only_shrink(spark, folder):
    rows = {r["stage"]: r["rows"] for r in dataset.funnel_counts(spark, folder).collect()}
    order = ["pages", "documents", "unique_documents", "long_documents"]
    assert [rows[s] for s in order] == sorted((rows[s] for s in order), reverse=True)
    assert rows["pairs"] >= rows["length_passed"] >= rows["toxic_free"]
    assert rows["pages"] == len({p["url"] for p in B.records(B.table(folder, "page_fetches"))})
    assert rows["pairs"] == len(B.table(folder, "instruction_pairs"))


def test_lineage_links_pairs_to_pages(spark, folder):
    import hashlib

    final = {}
    for p in B.records(B.table(folder, "page_fetches")):
        key = (p["attempt"], p["fetched_at"], p["fetch_id"])
        if p["page_id"] not in final or key > final[p["page_id"]][0]:
            final[p["page_id"]] = (key, p["fetch_id"])
    hashes = {r["page_id"]: hashlib.sha256(r["clean_text"].encode("utf-8")).hexdigest()
              for r in dataset.normalize_text(spark, folder).collect()}
    pairs = B.records(B.table(folder, "instruction_pairs"))
    got = {r["pair_id"]: r for r in dataset.lineage_tables(spark, folder).collect()}
    assert set(got) == {p["pair_id"] for p in pairs}
    for p in pairs:
        row = got[p["pair_id"]]
        assert row["document_id"] == p["document_id"]
        assert row["raw_id"] == (final[p["document_id"]][1] if p["document_id"] in final else None)
        assert row["content_hash"] == hashes.get(p["document_id"])
        assert row["passed_filters"] == (row["filter_reason"] is None)


def test_normalize_text_steps(spark, folder):
    page_of = {p["url"]: p["page_id"] for p in B.records(B.table(folder, "page_fetches"))}
    extracted = {page_of[r["url"]]: r["article_text"] for r in news.extract_text(spark, folder).collect()}
    got = {r["page_id"]: r["clean_text"] for r in dataset.normalize_text(spark, folder).collect()}
    assert set(got) == set(extracted)
    for page_id, text in extracted.items():
        assert got[page_id] == B.clean_text(text), page_id


def test_impact_rating_drift(spark, folder):
    import datetime as dt

    articles = {a["article_id"]: a for a in B.records(B.table(folder, "articles"))}
    weekly = {}
    for i in B.committed(folder):
        t = B.clean_ticker(i["ticker"])
        if t is None:
            continue
        a = articles[i["article_id"]]
        day = (a["published_time"] or a["created_at"]).date()
        week = day - dt.timedelta(days=day.weekday())
        weekly.setdefault((t, week), []).append(i["impact_rating"])
    expected, last = [], {}
    for (t, week), xs in sorted(weekly.items()):
        mean = sum(xs) / len(xs)
        prev = last.get(t)
        expected.append((t, week, len(xs), mean, prev, None if prev is None else mean - prev))
        last[t] = mean
    same(news.impact_rating_drift(spark, folder), expected)


def test_crawl_impacts_are_those_of_pages_with_text(spark, folder):
    usable = {r.url for r in news.drop_empty_articles(spark, folder).select("url").collect()}
    rated = news.explode_impacts(spark, folder).collect()
    got = news.crawl_company_impacts(spark, folder).collect()
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(repr(tuple(r)) for r in rated if r.url in usable)
    assert got
