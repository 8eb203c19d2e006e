"""Dataset exports: what the written files hold. The records are made up for the test."""

from __future__ import annotations

import json

import pytest

from newsrate.operators.dataset import RECORD_SCHEMA, export_jsonl, export_parquet, write_by_ticker


@pytest.fixture
def records(spark):
    acme, nil = ("Acme", "ACM", "NYSE"), ("Nil", "NIL", None)
    rows = [(i, f"Ask {i}", "" if i % 2 else None, 'Say "é"\n', [acme, acme] if i else [acme, nil]) for i in range(40)]
    return spark.createDataFrame([*rows, (99, "Ask", None, "none", [])], "pair_id long, instruction string, input string, output string, tickers array<struct<name string, ticker string, exchange string>>")


def test_exports_hold_every_record(records, tmp_path):
    want = sorted(map(str, records.select(*RECORD_SCHEMA.fieldNames()).collect()))
    assert sorted(map(str, export_jsonl(records, str(tmp_path / "json")).collect())) == want
    assert sorted(map(str, export_parquet(records, str(tmp_path / "parquet")).collect())) == want
    lines = [json.loads(line) for p in (tmp_path / "json").glob("part-*") for line in p.read_text().splitlines()]
    assert len(lines) == 41 and all(list(line) == ["instruction", "input", "output", "tickers"] for line in lines)
    assert {"instruction": "Ask", "input": None, "output": "none", "tickers": []} in lines


def test_files_of_a_ticker_follow_its_size(spark, records, tmp_path):
    folder = tmp_path / "tickers"
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put these few rows into one task again
    spark.conf.set(merging, "false")
    try:
        write_by_ticker(records.repartition(7), str(folder), per_file=10)
    finally:
        spark.conf.unset(merging)
    files = {p.name: len(list(p.glob("*.parquet"))) for p in folder.glob("ticker=*")}
    assert files["ticker=NIL"] == 1 and 2 <= files["ticker=ACM"] <= 4
    assert {r.ticker: r["count"] for r in spark.read.parquet(str(folder)).groupBy("ticker").count().collect()} == {"ACM": 40, "NIL": 1}
