"""Reports on companies over the committed impacts: what moves them, together and month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrate.functions.text import strip_unicode
from newsrate.operators.metrics import clean_ticker, utc_date


def co_affected_companies(committed: DataFrame) -> DataFrame:
    """Pairs of tickers rated in the same articles, and how often news moves them alike or apart.

    Impacts are reduced to one mean rating per article and ticker first, so only the few
    companies of one article meet each other.
    """
    rated = committed.withColumn("ticker", clean_ticker(F.col("ticker"))).filter(F.col("ticker").isNotNull())
    rated = rated.groupBy("article_id", "ticker").agg(F.signum(F.avg("impact_rating") - 5).alias("side"))
    a = rated.select("article_id", F.col("ticker").alias("ticker_a"), F.col("side").alias("side_a"))
    b = rated.select("article_id", F.col("ticker").alias("ticker_b"), F.col("side").alias("side_b"))
    both = a.join(b, "article_id").filter(F.col("ticker_a") < F.col("ticker_b"))
    product = F.col("side_a") * F.col("side_b")
    return both.groupBy("ticker_a", "ticker_b").agg(
        F.count(F.lit(1)).alias("articles"), F.count_if(product > 0).alias("same_direction"), F.count_if(product < 0).alias("opposite")
    )


def fill_missing_tickers(committed: DataFrame) -> DataFrame:
    """Committed impacts with a missing ticker filled from the company's other impacts, if these agree."""
    name = F.upper(strip_unicode(F.col("company_name")))
    rows = committed.select("impact_id", "article_id", "company_name", clean_ticker(F.col("ticker")).alias("own"), name.alias("_name"))
    known = rows.filter(F.col("own").isNotNull()).groupBy("_name").agg(F.min("own").alias("known"), F.max("own").alias("_last"))
    known = known.filter(F.col("known") == F.col("_last")).drop("_last")
    return rows.join(known, "_name", "left").select(
        "impact_id", "article_id", "company_name", F.coalesce("own", "known").alias("ticker"),
        (F.col("own").isNull() & F.col("known").isNotNull()).alias("filled"),
    )


def monthly_company_digest(committed: DataFrame, articles: DataFrame, k: int = 5) -> DataFrame:
    """Each company's ``k`` most positive and most negative articles of each UTC month, with the reasoning.

    An article counts once, with its most extreme impact. Ties go to later news, then the lowest
    impact id. The rank filter lets Spark drop all but ``k`` rows of a group before the shuffle.
    """
    time = F.coalesce("published_time", "created_at")
    dated = articles.select("article_id", "source_url", F.trunc(utc_date(time), "month").alias("month"), F.unix_micros(time).alias("_at"))
    rows = committed.withColumn("ticker", clean_ticker(F.col("ticker"))).filter(
        F.col("ticker").isNotNull() & (F.col("impact_rating") != 5)
    )
    side = F.when(F.col("impact_rating") > 5, "positive").otherwise("negative")
    order = F.struct((-F.abs(F.col("impact_rating") - 5)).alias("mild"), (-F.col("_at")).alias("age"), "impact_id")
    rows = rows.join(dated, "article_id").withColumn("side", side).withColumn("_order", order)
    group = ["month", "ticker", "side"]
    firsts = rows.groupBy(*group, "article_id").agg(
        F.min("_order").alias("_order"), F.min_by(F.struct("source_url", "impact_rating", "reasoning"), "_order").alias("_i")
    )
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("_order"))
    return firsts.withColumn("rank", rank).filter(F.col("rank") <= k).select(*group, "rank", "article_id", "_i.*")
