"""The crawl log: one row per fetch attempt. Every job judges a URL on its final attempt.

The final attempt of a URL is the one with the highest ``attempt``, then the latest
``fetched_at``, then the highest ``fetch_id``. Rows logged twice share a ``fetch_id`` and
are identical, so they never change which attempt is final; attempts are counted as
distinct ``fetch_id`` values.

The final attempt is chosen from the narrow columns alone. Where the log is read from files, each
choice keeps its file and row, and the page bodies are then read from there, so none is sorted or
aggregated. A log that exists only in memory carries its bodies along.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINAL_ORDER = ("attempt", "fetched_at", "fetch_id")


def fetch_passed(error: Column, status: Column, body: Column) -> Column:
    """A fetch succeeded: no transport error, a 2xx status and a body."""
    return error.isNull() & status.between(200, 299) & body.isNotNull()


def fetch_reason(error: Column, status: Column, body: Column) -> Column:
    """Why a fetch failed: the transport error, else ``http_<status>``, else ``no_body``."""
    return (
        F.when(fetch_passed(error, status, body), F.lit(None).cast("string"))
        .when(error.isNotNull(), error)
        .when(status.isNotNull() & ~status.between(200, 299), F.concat(F.lit("http_"), status.cast("string")))
        .otherwise(F.lit("no_body"))
    )


def _with_places(page_fetches: DataFrame) -> DataFrame | None:
    """The log with the file and row of each record, or None if it does not come from files."""
    try:
        place = page_fetches.metadataColumn("_metadata")
    except AnalysisException:
        return None
    return page_fetches.withColumns({"_file": place["file_path"], "_row": place["row_index"]})


def final_fetches(page_fetches: DataFrame, urls: DataFrame | None = None, count_attempts: bool = False, late: bool = True) -> DataFrame:
    """One row per URL with its final attempt, plus ``passed`` and ``reason``.

    ``urls`` limits them to its ``url`` values. Without ``late``, bodies are carried along; for logs whose ``body``
    was replaced by something short.
    """
    cols = ["page_id", "host", "fetch_id", "fetched_at", "attempt", "http_status", "error"]
    log = _with_places(page_fetches) if late else None
    carried = ["body"] if log is None else ["_file", "_row"]
    rows = page_fetches if log is None else log
    if urls is not None:
        rows = rows.join(urls.select("url").distinct(), "url", "left_semi")
    aggs = [F.max_by(F.struct(*cols, *carried), F.struct(*FINAL_ORDER)).alias("f")]
    if count_attempts:
        aggs.append(F.size(F.collect_set("fetch_id")).cast("long").alias("attempts"))
    more = ["attempts"] if count_attempts else []
    out = rows.groupBy("url").agg(*aggs).select("url", "f.*", *more)
    if log is not None:
        # Hashing the choices leaves the bodies unsorted, and parsing gets as many tasks as a shuffle has.
        out = log.select("_file", "_row", "body").join(out.hint("shuffle_hash"), ["_file", "_row"]).select("url", *cols, "body", *more)
    return out.withColumn("passed", fetch_passed(F.col("error"), F.col("http_status"), F.col("body"))).withColumn(
        "reason", fetch_reason(F.col("error"), F.col("http_status"), F.col("body"))
    )


def successful_pages(page_fetches: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """URLs whose final attempt succeeded, with ``page_id`` and the HTML ``body``."""
    return final_fetches(page_fetches, urls).filter("passed").select("url", "page_id", "fetch_id", "host", "body")


def drop_failed_fetches(page_fetches: DataFrame) -> DataFrame:
    """Every distinct URL with ``passed`` and, for rejects, the reason of its final attempt."""
    present = page_fetches.withColumn("body", F.when(F.col("body").isNotNull(), F.lit("")))
    return final_fetches(present, late=False).select("url", "passed", "reason")


def fetch_pages(urls: DataFrame, page_fetches: DataFrame) -> DataFrame:
    """Crawl result of each requested URL; a URL never fetched has the error ``not_fetched``."""
    finals = final_fetches(page_fetches, urls, count_attempts=True).select(
        "url", "attempts", "http_status", "error", "body"
    )
    return (
        urls.select("url").distinct()
        .join(finals, "url", "left")
        .select(
            "url",
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
            "http_status",
            F.when(F.col("attempts").isNull(), F.lit("not_fetched")).otherwise(F.col("error")).alias("error"),
            "body",
        )
    )
