"""Tables laid out by URL: a look-up reads only the parts its URLs fall in and misses no row."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsrate.operators.scrape import scrape_articles
from newsrate.schemas import PAGE_FETCHES
from newsrate.sources.by_url import TableByUrl
from newsrate.sources.tables import read_table


def test_lookup_reads_the_parts_of_its_urls(spark, small, tmp_path):
    log = read_table(spark, small, "page_fetches")
    table = TableByUrl(spark, str(tmp_path / "log"), PAGE_FETCHES, parts=8)
    assert table.around(log.select("url")).count() == 0
    half = F.pmod(F.col("fetch_id"), F.lit(2)) == 0
    table.append(log.filter(half)).append(log.filter(~half))
    assert table.read().count() == log.count()

    urls = log.select("url").distinct().orderBy("url").limit(2)
    found = table.around(urls)
    scans = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert len(scans) == 1 and "PartitionFilters: []" not in scans[0]
    assert found.select("url_part").distinct().count() <= 2 < table.read().select("url_part").distinct().count()
    columns = ("url", "article_text", "published_time")
    assert set(scrape_articles(found, urls).select(*columns).collect()) == set(scrape_articles(log, urls).select(*columns).collect())
