"""Ordered discovery against a sequential model, and the simpler feed operators."""

import random

import pytest
from newsrate.sources.feeds import parse_feed_document


def sequential(feeds, k):
    """The discovery loop, one feed and one entry at a time."""
    seen, taken = set(), []
    for order, urls in enumerate(feeds):
        count = 0
        for pos, url in enumerate(urls):
            if not url or url in seen:
                continue
            seen.add(url)
            taken.append((order, pos, url))
            count += 1
            if count >= k:
                break
    return sorted(taken)


def frame(spark, feeds):
    rows = [(o, p, u, None) for o, urls in enumerate(feeds) for p, u in enumerate(urls)]
    return spark.createDataFrame(rows, "feed_order int, entry_pos int, url string, title string")


def test_feed_documents():
    # Feed documents below are made up for the tests.
    rss = (
        "<rss><channel><item><title><![CDATA[A & B]]></title><link> http://x/a </link></item>"
        "<item><title>C & D</title><guid isPermaLink='true'>http://x/g</guid></item>"
        "<item><guid isPermaLink='false'>id-1</guid></item><item><link></link></item></channel></rss>"
    )
    assert parse_feed_document(rss) == (True, [(0, "http://x/a", "A & B"), (1, "http://x/g", "C & D"),
                                              (2, None, None), (3, "", None)])
    atom = ('<feed xmlns="http://www.w3.org/2005/Atom"><entry><title>t</title>'
            '<link rel="enclosure" href="http://e"/><link href=" http://p "/></entry></feed>')
    assert parse_feed_document(atom) == (True, [(0, "http://p", "t")])
    assert parse_feed_document("<rss><channel><item><title>cut") == (False, [])
