"""Run the live news job once: ``python -m newsrate FOLDER --feeds FEEDS.csv``, or with article URLs instead of ``--feeds``.

FOLDER keeps the store and all responses between runs. FEEDS.csv has the columns ``feed_order`` and ``feed_url``. The key of the model's provider
is read from ANTHROPIC_API_KEY or OPENAI_API_KEY.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from newsrate.operators.analysis import DEFAULT_MODEL, PROVIDERS, HttpTransport
from newsrate.operators.store import ArticleStore
from newsrate.plans import live


def main() -> None:
    parser = argparse.ArgumentParser(prog="newsrate", description=__doc__)
    parser.add_argument("folder")
    parser.add_argument("urls", nargs="*", metavar="URL")
    parser.add_argument("--feeds")
    parser.add_argument("--provider", choices=PROVIDERS, default=PROVIDERS[0])
    parser.add_argument("--model", default=DEFAULT_MODEL)
    options = parser.parse_args()
    if bool(options.urls) == bool(options.feeds):
        parser.error("give either article URLs or --feeds")
    key = os.environ[f"{options.provider.upper()}_API_KEY"]

    spark = SparkSession.builder.appName("newsrate").getOrCreate()
    calls = live.Network(lambda: HttpTransport(key), provider=options.provider, model=options.model)
    log, store = live.ResponseLog(spark, f"{options.folder}/responses"), ArticleStore(spark, f"{options.folder}/store")
    if options.feeds:
        feeds = spark.read.schema("feed_order int, feed_url string").csv(options.feeds, header=True)
        made = live.run_news(feeds, calls, log, store)
    else:
        made = live.run_urls(spark.createDataFrame([(u,) for u in options.urls], "url string"), calls, log, store)
    made.groupBy("kind", "ok").count().orderBy("kind", "ok").show()


if __name__ == "__main__":
    main()
