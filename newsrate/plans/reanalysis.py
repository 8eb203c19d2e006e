"""A second chance for stored articles whose impact analysis failed.

Each is judged again by the latest reply to its URL. New impacts are written first and the
articles with their new status last; until then readers see the store as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrate.functions.keys import impact_key
from newsrate.operators.analysis import latest_replies, with_parsed_reply
from newsrate.operators.store import ARTICLE_COLUMNS, IMPACT_COLUMNS, ArticleStore
from newsrate.plans.ingest import new_run_id
from newsrate.session import cut_lineage

FAILED = ("call_failed", "parse_failed", "invalid")


def reanalyze_failed(store: ArticleStore, completions: DataFrame, run_id: str | None = None) -> DataFrame:
    """Analyse failed articles again; returns ``article_id, source_url, old_status, new_status, impacts``.

    An accepted reply replaces the article's impacts. Otherwise they stay, and so does the status
    of an article without a URL or a reply.
    """
    run_id = run_id or new_run_id()
    failed = store.articles(exclude_run=run_id).filter(F.col("analysis_status").isin(*FAILED))
    urls = failed.select(F.col("source_url").alias("url"))
    replies = with_parsed_reply(latest_replies(completions.join(urls, "url", "left_semi"))).select(
        F.col("url").alias("source_url"), "reply", F.col("_p.status").alias("reply_status"),
        F.col("_p.companies").alias("companies"), F.col("_p.problem").alias("problem"),
    )
    judged = cut_lineage(failed.join(replies, "source_url", "left").withColumn(
        "new_status", F.coalesce("reply_status", "analysis_status")
    ))
    changed = judged.filter(F.col("new_status") != F.col("analysis_status"))

    accepted = changed.filter(F.col("new_status") == "ok").select("article_id", F.posexplode("companies").alias("pos", "c")).select(
        impact_key(F.col("article_id"), F.col("pos")).alias("impact_id"), "article_id", "c.*", F.lit(run_id).alias("run_id")
    )
    still_failed = changed.filter(F.col("new_status") != "ok").select("article_id", F.col("run_id").alias("_run"))
    kept = store.impacts(exclude_run=run_id).join(still_failed, "article_id").filter(F.col("run_id").eqNullSafe(F.col("_run")))
    store.write_impacts(run_id, accepted.select(IMPACT_COLUMNS).unionByName(kept.select(IMPACT_COLUMNS)))
    store.write_quarantine(run_id, judged.filter(F.col("reply_status") == "invalid").select(
        F.col("source_url").alias("url"), "reply", F.col("problem").alias("reason")
    ))
    store.write_reanalyzed(run_id, changed.withColumn("replaced_run_id", F.col("run_id")).withColumn(
        "analysis_status", F.col("new_status")
    ).select(*ARTICLE_COLUMNS, "replaced_run_id"))
    return judged.select(
        "article_id", "source_url", F.col("analysis_status").alias("old_status"), "new_status",
        F.when(F.col("new_status") == "ok", F.size("companies")).otherwise(0).cast("long").alias("impacts"),
    )
