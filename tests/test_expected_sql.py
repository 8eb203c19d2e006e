"""Queries against SQL that states what they return, run by DuckDB over the same tables."""

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pytest

from newsrate.plans import dataset, news

SQL_DIR = Path(__file__).resolve().parent.parent / "newsrate" / "sql"
TABLES = ["page_fetches", "feed_fetches", "completions", "articles", "company_impacts", "url_drops",
          "entity_replies", "instruction_pairs", "api_payloads", "sources", "toxic_terms"]


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value.isoformat()
    if hasattr(value, "item"):
        return norm(value.item())
    return value


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(small, name)}.parquet')")
    return con


@pytest.mark.parametrize("sql_file", sorted(SQL_DIR.glob("*.sql")), ids=lambda p: p.stem)
def test_matches_expected_sql(spark, small, duck, sql_file):
    query = getattr(news, sql_file.stem, None) or getattr(dataset, sql_file.stem)
    got = query(spark, small)
    expected = duck.execute(sql_file.read_text()).fetchall()
    assert rows_of(r for r in got.collect()) == rows_of(expected)
