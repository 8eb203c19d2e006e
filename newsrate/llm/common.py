"""Helpers shared by the corpus jobs: reading tables, whole-partition Arrow functions, splitting large groups."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrate.session import ship_package


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``, on any file system Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def release_memory() -> None:
    """Give freed memory back to the system, as Python workers live on after a task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library keeps what numpy and Python free
    if trim:
        trim(0)


def map_batches(df: DataFrame, func: Callable[[pa.RecordBatch], pa.Table | pa.RecordBatch | None], schema: str, rows: int | None = None) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df``, or to parts of up to ``rows`` rows; it returns the output rows or None."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows or batch.num_rows or 1):
                yield from _batches(func(batch.slice(start, rows)))
        release_memory()

    return df.mapInArrow(run, schema)


def map_partitions(df: DataFrame, func: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``func`` to each whole partition of ``df`` as one Arrow table.

    For narrow rows only, on partitions that a shuffle has sized.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if found:
            yield from _batches(func(pa.Table.from_batches(found)))
        del found
        release_memory()

    return df.mapInArrow(run, schema)


def _batches(out: pa.Table | pa.RecordBatch | None) -> list[pa.RecordBatch]:
    if out is None:
        return []
    found = out.to_batches(max_chunksize=50_000) if isinstance(out, pa.Table) else [out]
    return [b for b in found if b.num_rows]


def longs(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of integers without nulls as a numpy array."""
    return column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()


def as_bytes(column: pa.Array) -> list[bytes]:
    """Each text's UTF-8 bytes; a null text is empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def split_large_groups(rows: DataFrame, key: str, member: Column, size: int) -> DataFrame:
    """Deal each key's rows to tasks of bounded size in which every pair of rows of the key still meets.

    Adds ``chunk``, a row's own, and ``chunk_a`` and ``chunk_b``, the part it is dealt to. A key of up to ``size`` rows has the one part (0, 0). A
    larger one is cut into m chunks by a hash of ``member`` and gets a part for every pair of
    chunks, so each task compares about two chunks however many rows the key has.
    """
    large = rows.groupBy(key).agg(F.count("*").alias("_n")).filter(F.col("_n") > size)
    chunks = F.coalesce(F.ceil(F.col("_n") / size), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_m")).cast("int")
    return (
        rows.join(F.broadcast(large), key, "left")  # few keys are large, and their rows stay where they are
        .withColumn("_m", chunks)
        .withColumn("chunk", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_m") - 1)))
        .withColumn("chunk_a", F.least("chunk", "_other"))
        .withColumn("chunk_b", F.greatest("chunk", "_other"))
        .drop("_n", "_m", "_other")
    )


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins in sorted arrays."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    change = np.zeros(len(keys[0]) - 1, bool)
    for k in keys:
        change |= k[1:] != k[:-1]
    return np.concatenate([[0], np.flatnonzero(change) + 1])


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of a[i] and b[i] for all i, in place; each set's root is its smallest index."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent[:] = up
