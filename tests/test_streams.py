"""Streams over folders of small files."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path

from newsrate.operators.store import ArticleStore
from newsrate.schemas import COMPLETIONS, PAGE_FETCHES, URL_DROPS
from newsrate.sources.by_url import TableByUrl
from newsrate.streaming.first_seen import first_seen_result, start_first_seen_stream
from newsrate.streaming.ingest import start_ingest_stream, stream_outcomes

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def drop_files(spark, folder: str, files: int) -> None:
    """Small URL files, each with a URL of its own and one that all share."""
    for i in range(files):
        at = START + timedelta(days=i)
        rows = [(2 * i, f"https://a.example/{i}", f"drop-{i}", at, at), (2 * i + 1, "https://a.example/all", f"drop-{i}", at, at)]
        spark.createDataFrame(rows, URL_DROPS).coalesce(1).write.mode("append").parquet(folder)


def test_small_url_files_are_ingested_together(spark, tmp_path):
    drop_files(spark, f"{tmp_path}/drops", 4)
    store = ArticleStore(spark, f"{tmp_path}/store")
    pages, completions = TableByUrl(spark, f"{tmp_path}/pages", PAGE_FETCHES), TableByUrl(spark, f"{tmp_path}/replies", COMPLETIONS)
    start_ingest_stream(spark, f"{tmp_path}/drops", pages, completions, store, f"{tmp_path}/checkpoint").awaitTermination()
    assert len(list(Path(f"{tmp_path}/store/outcomes").glob("run_id=*"))) == 1
    found = {r.url: r.outcome for r in stream_outcomes(spark, store).collect()}
    assert found == {f"https://a.example/{name}": "scrape_failed" for name in (0, 1, 2, 3, "all")}


def test_first_arrivals_do_not_depend_on_how_files_are_batched(spark, tmp_path):
    drop_files(spark, f"{tmp_path}/drops", 3)
    found = []
    for name, options, batches in (("together", {}, 1), ("apart", {"bytes_per_batch": 1}, 3)):
        out = f"{tmp_path}/{name}"
        start_first_seen_stream(spark, f"{tmp_path}/drops", out, f"{out}-checkpoint", **options).awaitTermination()
        assert len(list(Path(out).glob("batch_id=*"))) == batches
        found.append({r.url: (r.first_file, r.drops) for r in first_seen_result(spark, out).collect()})
    own = {f"https://a.example/{i}": (f"drop-{i}", 1) for i in range(3)}
    assert found[0] == found[1] == own | {"https://a.example/all": ("drop-0", 3)}
