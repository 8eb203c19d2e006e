"""Tables laid out by URL, so that looking up a few URLs reads a few folders and not the whole history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from newsrate.sources.tables import read_or_empty

PARTS = 256


class TableByUrl:
    """A table with a ``url`` column, in one folder under ``path`` for each of ``parts`` hash values of the URL.

    ``parts`` must stay the same for the life of the table. Choose it so that a part holds a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, parts: int = PARTS):
        self.spark, self.path, self.schema, self.parts = spark, path.rstrip("/"), schema, parts

    def _part(self) -> Column:
        return F.pmod(F.xxhash64("url"), F.lit(self.parts)).cast("int")

    def append(self, rows: DataFrame) -> TableByUrl:
        """Add rows; each part gets one file more."""
        placed = rows.select(*self.schema.fieldNames()).withColumn("url_part", self._part())
        placed.repartition("url_part").write.mode("append").partitionBy("url_part").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, StructType([*self.schema.fields, StructField("url_part", IntegerType())]))

    def around(self, urls: DataFrame) -> DataFrame:
        """The rows of every part that one of ``urls`` falls in, which include all rows of these URLs."""
        parts = [r.part for r in urls.select(self._part().alias("part")).distinct().collect()]  # at most ``parts`` numbers
        return self.read().filter(F.col("url_part").isin(parts))
