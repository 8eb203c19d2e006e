"""Streaming running count of company mentions per ticker, corrected when a reply is replaced.

Replies are parsed as they arrive (built-in expressions, no state). A stateful operator
keyed by URL remembers the reply currently in force (latest ``requested_at``, then
highest ``request_id``) and its tickers; when a newer reply arrives it emits the
difference per ticker: mentions removed and added, and whether the URL stops or starts
naming the ticker. Per-ticker totals are the sum of those differences, appended per
batch id (a replayed batch overwrites its own partition), so the running counts stay
exact however replies are ordered across batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsrate.operators.analysis import with_parsed_reply
from newsrate.schemas import COMPLETIONS
from newsrate.operators.store import overwrite_partition
from newsrate.session import ship_package, use_disk_state
from newsrate.sources.tables import BYTES_PER_BATCH, read_or_empty, stream_files

DELTA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("d_mentions", T.LongType()),
    T.StructField("d_urls", T.LongType()),
])
STATE = T.StructType([
    T.StructField("requested_us", T.LongType()), T.StructField("request_id", T.LongType()),
    T.StructField("tickers", T.ArrayType(T.StringType())),
])
DELTAS_SCHEMA = "ticker string, d_mentions bigint, d_urls bigint, batch_id long"


def reply_tickers(completions: DataFrame) -> DataFrame:
    """Per reply: URL, order key and the non-null tickers of its accepted companies (with repeats)."""
    parsed = with_parsed_reply(completions)
    tickers = F.transform(F.filter(F.col("_p.companies"), lambda c: c.ticker.isNotNull()), lambda c: c.ticker)
    return parsed.select(
        "url", F.unix_micros("requested_at").alias("requested_us"), "request_id", tickers.alias("tickers")
    )


def ticker_deltas(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Differences per ticker when a URL's reply in force changes."""
    best = None
    for pdf in batches:
        for us, rid, tickers in zip(pdf["requested_us"], pdf["request_id"], pdf["tickers"]):
            cand = (int(us), int(rid), list(tickers) if tickers is not None else [])
            if best is None or cand[:2] > best[:2]:
                best = cand
    old = None
    if state.exists:
        us, rid, tickers = state.get
        old = (us, rid, list(tickers))
    if best is None or (old is not None and best[:2] <= old[:2]):
        return
    state.update((best[0], best[1], best[2]))
    before = Counter(old[2]) if old else Counter()
    after = Counter(best[2])
    rows = []
    for ticker in set(before) | set(after):
        d_mentions = after[ticker] - before[ticker]
        d_urls = int(ticker in after) - int(ticker in before)
        if d_mentions or d_urls:
            rows.append((ticker, d_mentions, d_urls))
    if rows:
        yield pd.DataFrame(rows, columns=["ticker", "d_mentions", "d_urls"])


def start_mentions_stream(spark: SparkSession, completions_dir: str, out_dir: str, checkpoint: str,
                          bytes_per_batch: int = BYTES_PER_BATCH) -> StreamingQuery:
    use_disk_state(spark)
    ship_package()
    replies = stream_files(spark, completions_dir, COMPLETIONS, bytes_per_batch)
    deltas = reply_tickers(replies).groupBy("url").applyInPandasWithState(
        ticker_deltas, DELTA, STATE, "append", GroupStateTimeout.NoTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partition(
            batch.groupBy("ticker").agg(F.sum("d_mentions").alias("d_mentions"), F.sum("d_urls").alias("d_urls")),
            out_dir, "batch_id", batch_id,
        )

    return (
        deltas.writeStream.outputMode("append").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def mention_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running totals per ticker: the sum of all differences so far."""
    rows = read_or_empty(spark, out_dir, DELTAS_SCHEMA)
    totals = rows.groupBy("ticker").agg(
        F.sum("d_mentions").cast("long").alias("mentions"), F.sum("d_urls").cast("long").alias("urls")
    )
    return totals.filter(F.col("mentions") > 0)
