"""Streaming first arrival of each URL across dropped files, late rows included.

A streaming aggregation keyed by URL keeps, in the checkpointed state store, the
earliest arrival (``arrived_at``, then file name, then drop id), the earliest
``seen_at`` and the number of drops. Nothing is dropped for lateness, so there is no
watermark. Each micro-batch's updated rows are appended under their batch id; a
replayed batch overwrites its own partition, and readers take each URL's latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsrate.schemas import URL_DROPS
from newsrate.operators.store import overwrite_partition
from newsrate.session import use_disk_state
from newsrate.sources.tables import BYTES_PER_BATCH, read_or_empty, stream_files

UPDATES_SCHEMA = (
    "url string, first_file string, first_arrived_at timestamp, first_seen_at timestamp, drops bigint, batch_id long"
)


def first_seen_aggregate(drops: DataFrame) -> DataFrame:
    first = F.min(F.struct("arrived_at", "file_name", "drop_id")).alias("first")
    return drops.groupBy("url").agg(first, F.min("seen_at").alias("first_seen_at"), F.count(F.lit(1)).alias("drops"))


def start_first_seen_stream(spark: SparkSession, drops_dir: str, out_dir: str, checkpoint: str,
                            bytes_per_batch: int = BYTES_PER_BATCH) -> StreamingQuery:
    use_disk_state(spark)
    drops = stream_files(spark, drops_dir, URL_DROPS, bytes_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partition(
            batch.select(
                "url", F.col("first.file_name").alias("first_file"), F.col("first.arrived_at").alias("first_arrived_at"),
                "first_seen_at", F.col("drops").cast("long").alias("drops"),
            ),
            out_dir, "batch_id", batch_id,
        )

    return (
        first_seen_aggregate(drops).writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def first_seen_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current row of every URL: its update from the latest batch."""
    rows = read_or_empty(spark, out_dir, UPDATES_SCHEMA)
    latest = rows.groupBy("url").agg(
        F.max_by(F.struct("first_file", "first_arrived_at", "first_seen_at", "drops"), "batch_id").alias("r")
    )
    return latest.select("url", "r.first_file", "r.first_arrived_at", "r.first_seen_at", "r.drops")
