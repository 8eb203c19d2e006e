"""Incremental ingestion: URL files arriving over time, each handled once across restarts.

Files are read as a stream in arrival order; a micro-batch takes all small files that wait. Every batch runs
the same ingestion as a batch job with ``run_id = stream-<batch id>``: the stored
``articles`` table is the state (a URL stays processed for good), so no watermark is
used and late rows are handled like any other. A batch replayed after a failure has
the same ``run_id``, ignores its own partitions when checking what is stored, and
overwrites them, so replays never duplicate rows. Each batch's outcomes are written to
an ``outcomes`` table partitioned the same way.

The crawl log and the model's replies are laid out by URL, and a batch reads only the parts
its URLs fall in, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsrate.operators.store import ArticleStore, overwrite_partition
from newsrate.plans.ingest import IngestRun, report
from newsrate.schemas import URL_DROPS
from newsrate.sources.by_url import TableByUrl
from newsrate.sources.tables import BYTES_PER_BATCH, read_or_empty, stream_files

OUTCOMES_SCHEMA = "url string, outcome string, analysis_status string, impacts bigint, run_id string"


def start_ingest_stream(spark: SparkSession, drops_dir: str, page_fetches: TableByUrl, completions: TableByUrl,
                        store: ArticleStore, checkpoint: str, bytes_per_batch: int = BYTES_PER_BATCH) -> StreamingQuery:
    """Start the stream over the URL files in ``drops_dir``; it stops once they are all handled."""
    drops = stream_files(spark, drops_dir, URL_DROPS, bytes_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = IngestRun(spark, store, f"stream-{batch_id:08d}")
        urls = batch.select("url")
        run.evaluate(urls, page_fetches.around(urls), completions.around(urls))
        run.commit()
        overwrite_partition(report(run.evaluated), f"{store.path}/outcomes", "run_id", run.run_id)

    return (
        drops.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_outcomes(spark: SparkSession, store: ArticleStore) -> DataFrame:
    """Each URL's final outcome over all batches: its processed batch if any, else its first."""
    rows = read_or_empty(spark, f"{store.path}/outcomes", OUTCOMES_SCHEMA)
    # A URL is processed at most once; other outcomes repeat unchanged, so any copy will do.
    rank = F.struct((F.col("outcome") == "processed").alias("p"), F.col("run_id").alias("r"))
    best = rows.groupBy("url").agg(
        F.max_by(F.struct("outcome", "analysis_status", "impacts"), rank).alias("b")
    )
    return best.select("url", "b.outcome", "b.analysis_status", "b.impacts")
