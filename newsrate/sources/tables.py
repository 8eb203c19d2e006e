"""Readers for the Parquet tables the jobs consume, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsrate.schemas import TABLES

BYTES_PER_BATCH = 256 * 1024 * 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_files(spark: SparkSession, folder: str, schema, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """The Parquet files that arrive in ``folder`` as a stream, oldest first.

    A micro-batch takes the files that wait, up to ``bytes_per_batch`` and at least one. Each has fixed costs, so
    many small files must not make as many batches.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, in order."""
    fs, hpath = _file_system(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, at once and only if there is none."""
    fs, hpath = _file_system(spark, path)
    fs.create(hpath, False).close()


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when it does not exist yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
