"""RSS and Atom feeds: fetch outcomes and ordered entry rows.

Feed documents are parsed with the standard library's strict XML parser inside a plain
Python UDF (one document per call), because a truncated or otherwise
malformed document must be recognised as such and count as failed. Before parsing,
bare ampersands that start no entity are escaped (outside CDATA sections), and HTML
named entities are rewritten as numeric references, which XML knows.
"""

from __future__ import annotations

import html.entities
import re
import xml.etree.ElementTree as ET

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsrate.session import ship_package

ATOM = "{http://www.w3.org/2005/Atom}"
_XML_ENTITIES = frozenset({"amp", "lt", "gt", "quot", "apos"})
_NAMED_REF = re.compile(r"&([A-Za-z][A-Za-z0-9]*);")
_BARE_AMPERSAND = re.compile(r"&(?!(?:[A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);)")
_CDATA = re.compile(r"(<!\[CDATA\[.*?\]\]>)", re.S)

ENTRY = T.StructType(
    [T.StructField("entry_pos", T.IntegerType()), T.StructField("url", T.StringType()), T.StructField("title", T.StringType())]
)
PARSED_FEED = T.StructType(
    [T.StructField("parsed", T.BooleanType()), T.StructField("entries", T.ArrayType(ENTRY))]
)


def feed_status(error, status, body):
    return (
        F.when(error.isNotNull() | status.isNull(), F.lit("transport_error"))
        .when(~status.between(200, 299), F.lit("http_error"))
        .when(body.isNull(), F.lit("transport_error"))
        .otherwise(F.lit("ok"))
    )


def fetch_feeds(feed_fetches: DataFrame) -> DataFrame:
    """Outcome of every feed fetch: ``ok``, ``http_error`` or ``transport_error``."""
    return feed_fetches.select(
        "feed_order", "feed_url", "http_status",
        feed_status(F.col("error"), F.col("http_status"), F.col("body")).alias("status"),
    )


def escape_bare_ampersands(doc: str) -> str:
    """Read a bare ``&`` that starts no entity as a literal ``&``; CDATA sections stay as they are."""
    parts = _CDATA.split(doc)
    return "".join(part if i % 2 else _BARE_AMPERSAND.sub("&amp;", part) for i, part in enumerate(parts))


def _html_refs_to_numeric(doc: str) -> str:
    def repl(m):
        name = m.group(1)
        if name in _XML_ENTITIES:
            return m.group(0)
        text = html.entities.html5.get(name + ";")
        return "".join(f"&#{ord(ch)};" for ch in text) if text else m.group(0)

    return _NAMED_REF.sub(repl, doc)


def parseable_xml(doc: str) -> str:
    """The document with bare ampersands and HTML references made valid XML; CDATA sections stay as they are."""
    parts = _CDATA.split(doc)
    parts[::2] = [_html_refs_to_numeric(escape_bare_ampersands(p)) for p in parts[::2]]
    return "".join(parts)


def _text(el) -> str | None:
    return None if el is None else "".join(el.itertext())


def _rss_url(item):
    link = item.find("link")
    if link is not None:
        return (link.text or "").strip()
    for guid in item.findall("guid"):
        if (guid.get("isPermaLink") or "").strip().lower() != "false":
            return (guid.text or "").strip()
    return None


def _atom_url(entry):
    for link in entry.findall(f"{ATOM}link"):
        if link.get("rel") in (None, "alternate"):
            return (link.get("href") or "").strip()
    return None


def parse_feed_document(doc: str | None):
    """``(parsed, entries)`` of one feed document; ``parsed`` is False when it is not valid XML."""
    if doc is None:
        return (False, [])
    try:
        root = ET.fromstring(parseable_xml(doc))
    except ET.ParseError:
        return (False, [])
    if root.tag == f"{ATOM}feed":
        items = [(_atom_url(e), _text(e.find(f"{ATOM}title"))) for e in root.iter(f"{ATOM}entry")]
    else:
        items = [(_rss_url(i), _text(i.find("title"))) for i in root.iter("item")]
    return (True, [(pos, url, title) for pos, (url, title) in enumerate(items)])


_parse_feeds = F.udf(parse_feed_document, PARSED_FEED, useArrow=False)


def parse_feeds(feed_fetches: DataFrame) -> DataFrame:
    """Every ok feed with ``parsed`` (False for malformed XML) and its ordered ``entries``."""
    ship_package()
    docs = feed_fetches.filter(feed_status(F.col("error"), F.col("http_status"), F.col("body")) == "ok")
    return docs.select("feed_order", "feed_url", _parse_feeds(F.col("body")).alias("p")).select(
        "feed_order", "feed_url", "p.parsed", "p.entries"
    )


def feed_parse_report(feed_fetches: DataFrame) -> DataFrame:
    """Every feed with its final state: fetch status, or ``parse_failed`` for malformed XML."""
    parsed = parse_feeds(feed_fetches).select("feed_order", "parsed", F.size("entries").alias("entries"))
    return fetch_feeds(feed_fetches).join(parsed, "feed_order", "left").select(
        "feed_order", "feed_url",
        F.when((F.col("status") == "ok") & ~F.col("parsed"), F.lit("parse_failed")).otherwise(F.col("status")).alias(
            "status"
        ),
        F.coalesce("entries", F.lit(0)).alias("entries"),
    )


def parse_feed_entries(feed_fetches: DataFrame) -> DataFrame:
    """One row per RSS item or Atom entry of each usable feed, in document order."""
    return parse_feeds(feed_fetches).filter("parsed").select("feed_order", F.explode("entries").alias("e")).select(
        "feed_order", "e.entry_pos", "e.url", "e.title"
    )
