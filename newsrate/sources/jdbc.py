"""The article and impact tables in a relational database chosen by a JDBC URL.

Reads are split into parallel range scans on the table's id column, so a large table is
read by many tasks at once instead of through one connection. The id bounds come from a
one-row ``min``/``max`` query that the database answers. Writes append in batches, one
connection per task; the number of partitions caps the connections the database sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsrate.schemas import ARTICLES, COMPANY_IMPACTS

# The id column of each stored table: the column reads are split on.
ID_COLUMNS = {"articles": "article_id", "company_impacts": "impact_id"}
SCHEMAS = {"articles": ARTICLES, "company_impacts": COMPANY_IMPACTS}


def read_store_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                     partitions: int = 64) -> DataFrame:
    """Read ``table`` (``articles`` or ``company_impacts``) with ``partitions`` range scans on its id."""
    props = dict(properties or {})
    id_col = ID_COLUMNS[table]
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) bounds", properties=props
    ).first()
    columns = ", ".join(SCHEMAS[table].fieldNames())
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, f"(SELECT {columns} FROM {table}) t", properties=props)
    else:
        df = spark.read.jdbc(
            url, f"(SELECT {columns} FROM {table}) t", column=id_col, lowerBound=int(bounds["lo"]),
            upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props,
        )
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def write_store_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                      connections: int = 16, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table``, creating it if absent, through at most ``connections`` connections."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    rows = df.select(*SCHEMAS[table].fieldNames())
    rows.coalesce(connections).write.jdbc(url, table, mode="append", properties=props)
