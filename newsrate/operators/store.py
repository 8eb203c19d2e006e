"""The article store: keys, constraint checks, readers' views and run-partitioned appends.

Parquet has neither transactions nor ``MERGE``, so each run writes its own ``run_id``
partition of every table, impacts first and articles last. An article row is the commit
marker of its run: readers keep impacts only when an article with the same
``(article_id, run_id)`` exists, which hides output of a run that stopped half-way. A
rerun with the same ``run_id`` overwrites exactly its own partitions.

Every run adds files, so ``ArticleStore.compact`` merges them from time to time. It writes a whole new
copy in few files, and a marker makes it the state that readers see. Later runs write beside that copy, and a rerun
of an earlier run hides the run's rows in it. Old files stay until their owner deletes them, so a reader
that began before the switch ends undisturbed.

Articles analysed again go to a table of their own, which also names the run they replace.
Readers then leave out the replaced article and its impacts.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrate.functions.keys import article_key, impact_key
from newsrate.schemas import ARTICLES, COMPANY_IMPACTS, QUARANTINE, REANALYZED
from newsrate.sources.tables import create_marker, matching_paths, path_exists, read_or_empty

ARTICLE_COLUMNS = ARTICLES.fieldNames()
IMPACT_COLUMNS = COMPANY_IMPACTS.fieldNames()
STORED = {"articles": ARTICLES, "company_impacts": COMPANY_IMPACTS, "quarantine": QUARANTINE, "reanalyzed": REANALYZED}
FINISHED = "FINISHED"


def assign_keys(rows: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Add ``article_id`` (from ``source_url``), ``impact_id`` (from article and ``pos``) and ``created_at``.

    ``created_at`` is one instant for the whole run, taken once on the driver.
    """
    created = created_at if created_at is not None else F.lit(F.current_timestamp())
    out = rows.withColumn("article_id", article_key(F.col("source_url"), F.lit(None).cast("string")))
    if "pos" in rows.columns:
        out = out.withColumn("impact_id", impact_key(F.col("article_id"), F.col("pos")))
    return out.withColumn("created_at", created)


def run_timestamp(spark: SparkSession) -> Column:
    """The run's creation instant as a literal, so every row and every retry carries the same one."""
    now = spark.range(1).select(F.unix_micros(F.current_timestamp()).alias("t")).first()["t"]
    return F.timestamp_micros(F.lit(now))


def committed_impacts(articles: DataFrame, impacts: DataFrame) -> DataFrame:
    """Impacts whose article was committed by the same run (null run ids count as equal)."""
    heads = articles.select(F.col("article_id").alias("_aid"), F.col("run_id").alias("_rid"))
    cond = (impacts["article_id"] == heads["_aid"]) & impacts["run_id"].eqNullSafe(heads["_rid"])
    return impacts.join(heads, cond, "left_semi").select(*IMPACT_COLUMNS)


def impacts_with_article(articles: DataFrame, impacts: DataFrame) -> DataFrame:
    """Each impact with its article's URL and publication time; orphans are dropped."""
    heads = articles.select("article_id", "source_url", "published_time")
    return impacts.join(heads, "article_id").select(
        "impact_id", "article_id", "company_name", "ticker", "impact_rating", "source_url", "published_time"
    )


def articles_with_impacts(articles: DataFrame, impacts: DataFrame) -> DataFrame:
    """Each article with its impacts ordered by ``impact_id``; an empty list when it has none."""
    item = F.struct("impact_id", "company_name", "ticker", "impact_rating", "reasoning")
    lists = (
        impacts.join(articles.select("article_id"), "article_id", "left_semi")
        .groupBy("article_id")
        .agg(F.array_sort(F.collect_list(item)).alias("impacts"))
    )
    empty = F.array().cast(lists.schema["impacts"].dataType)
    return articles.select("article_id", "source_url").join(lists, "article_id", "left").select(
        "article_id", "source_url", F.coalesce("impacts", empty).alias("impacts")
    )


def _duplicates(df: DataFrame, key: str) -> DataFrame:
    dups = df.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1).select(key)
    return df.join(dups, key, "left_semi")


def check_constraints(articles: DataFrame, impacts: DataFrame) -> DataFrame:
    """One row per (table, row id, rule) broken: not-null, unique, range and foreign-key rules."""

    def rule(df: DataFrame, table: str, id_col: str, name: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"), F.lit(name).alias("rule"))

    parts = [
        rule(articles.filter(F.col("article_text").isNull()), "articles", "article_id", "article_text_null"),
        rule(_duplicates(articles, "source_url"), "articles", "article_id", "source_url_duplicate"),
        rule(_duplicates(articles, "article_id"), "articles", "article_id", "article_id_duplicate"),
        rule(impacts.filter(F.col("company_name").isNull()), "company_impacts", "impact_id", "company_name_null"),
        rule(impacts.filter(F.col("impact_rating").isNull()), "company_impacts", "impact_id", "rating_null"),
        rule(impacts.filter(~F.col("impact_rating").between(1.0, 10.0)), "company_impacts", "impact_id", "rating_range"),
        rule(
            impacts.join(articles.select("article_id"), "article_id", "left_anti"),
            "company_impacts", "impact_id", "article_missing",
        ),
        rule(_duplicates(impacts, "impact_id"), "company_impacts", "impact_id", "impact_id_duplicate"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def overwrite_partition(rows: DataFrame, table: str, column: str, value: str | int) -> None:
    """Replace one partition of a table by ``rows``, also when there are none."""
    rows.write.mode("overwrite").parquet(f"{table}/{column}={value}")


def without_replaced(rows: DataFrame, reanalyzed: DataFrame) -> DataFrame:
    """Rows of articles or impacts whose article was not replaced by a later analysis."""
    replaced = reanalyzed.select(F.col("article_id").alias("_aid"), F.col("replaced_run_id").alias("_rid"))
    cond = (F.col("article_id") == F.col("_aid")) & F.col("run_id").eqNullSafe(F.col("_rid"))
    return rows.join(replaced, cond, "left_anti")


class ArticleStore:
    """Article, impact and quarantine tables under ``path``, partitioned by ``run_id``.

    ``base_articles`` and ``base_impacts`` are rows stored before this store was created
    (for example by an earlier system); they are read, never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, base_articles: DataFrame | None = None,
                 base_impacts: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base_articles = base_articles
        self.base_impacts = base_impacts

    def _copy(self) -> str | None:
        """The folder of the latest finished compaction."""
        finished = matching_paths(self.spark, f"{self.path}/compacted/*/{FINISHED}")
        return finished[-1].removesuffix(f"/{FINISHED}") if finished else None

    def _runs(self, name: str, copy: str | None) -> str:
        """Where runs write a table now."""
        return f"{copy}/runs/{name}" if copy else f"{self.path}/{name}"

    def _table(self, name: str, exclude_run: str | None = None) -> DataFrame:
        schema, copy = STORED[name], self._copy()
        rows = read_or_empty(self.spark, self._runs(name, copy), schema).select(*schema.fieldNames())
        if copy:
            again = [p.rpartition("run_id=")[2] for p in matching_paths(self.spark, f"{self._runs(name, copy)}/run_id=*")]
            merged = self.spark.read.schema(schema).parquet(f"{copy}/{name}")
            rows = merged.filter(~F.coalesce(F.col("run_id").isin(again), F.lit(False))).unionByName(rows)
        if exclude_run is not None:
            rows = rows.filter(~F.col("run_id").eqNullSafe(F.lit(exclude_run)))
        base = {"articles": self.base_articles, "company_impacts": self.base_impacts}.get(name)
        return rows if base is None or copy else base.select(*schema.fieldNames()).unionByName(rows)

    def compact(self) -> None:
        """Merge the files of all runs, and the rows stored before this store, into as many files as their size needs.

        No run may write meanwhile. Every row stays as it is, so readers see no difference.
        """
        number = len(matching_paths(self.spark, f"{self.path}/compacted/*/{FINISHED}")) + 1
        copy = f"{self.path}/compacted/{number:06d}-{uuid.uuid4().hex[:8]}"
        for name in STORED:
            self._table(name).hint("rebalance").write.parquet(f"{copy}/{name}")
        create_marker(self.spark, f"{copy}/{FINISHED}")

    def _reanalyzed(self, exclude_run: str | None) -> DataFrame | None:
        if not self._copy() and not path_exists(self.spark, f"{self.path}/reanalyzed"):
            return None
        return self._table("reanalyzed", exclude_run)

    def articles(self, exclude_run: str | None = None) -> DataFrame:
        rows = self._table("articles", exclude_run)
        again = self._reanalyzed(exclude_run)
        return rows if again is None else without_replaced(rows.unionByName(again.select(*ARTICLE_COLUMNS)), again)

    def impacts(self, exclude_run: str | None = None) -> DataFrame:
        rows = self._table("company_impacts", exclude_run)
        again = self._reanalyzed(exclude_run)
        return rows if again is None else without_replaced(rows, again)

    def quarantine(self) -> DataFrame:
        return self._table("quarantine")

    def committed_impacts(self) -> DataFrame:
        return committed_impacts(self.articles(), self.impacts())

    def run_sizes(self) -> DataFrame:
        """Rows of each run in the article and impact tables: ``table_name, run_id, rows``."""
        parts = [self._table(name).groupBy("run_id").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "run_id", "rows") for name in ("articles", "company_impacts")]
        return parts[0].unionByName(parts[1])

    def stored_urls(self, exclude_run: str | None = None) -> DataFrame:
        """Distinct non-null ``source_url`` values, ignoring the partition of ``exclude_run``."""
        return self.articles(exclude_run).select(F.col("source_url").alias("url")).filter(F.col("url").isNotNull())

    def _write(self, name: str, df: DataFrame, columns: list[str], run_id: str) -> None:
        if not re.fullmatch(r"[\w.-]+", run_id, re.ASCII):  # it names a folder
            raise ValueError(f"run ids consist of letters, digits, '.', '_' and '-', got {run_id!r}")
        overwrite_partition(df.select(*[c for c in columns if c != "run_id"]), self._runs(name, self._copy()), "run_id", run_id)

    def write_impacts(self, run_id: str, impacts: DataFrame) -> None:
        self._write("company_impacts", impacts, IMPACT_COLUMNS, run_id)

    def write_quarantine(self, run_id: str, rows: DataFrame) -> None:
        self._write("quarantine", rows, QUARANTINE.fieldNames(), run_id)

    def write_articles(self, run_id: str, articles: DataFrame) -> None:
        self._write("articles", articles, ARTICLE_COLUMNS, run_id)

    def write_reanalyzed(self, run_id: str, articles: DataFrame) -> None:
        self._write("reanalyzed", articles, REANALYZED.fieldNames(), run_id)
