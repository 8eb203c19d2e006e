"""Documents from API sources: forum stories, paper search results and preprint Atom entries.

Each payload row holds one API response. JSON responses are parsed with ``from_json``
and an explicit schema; Atom responses with the standard library's XML parser inside a
plain Python UDF. A document fetched in several responses keeps its latest copy (latest
``fetched_at``, then highest ``payload_id``), chosen with a ``max_by`` aggregation.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsrate.functions.isotime import parse_iso_time
from newsrate.session import ship_package
from newsrate.sources.feeds import ATOM, parseable_xml

LITTLE_TEXT = 200

FORUM = T.StructType([T.StructField("stories", T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("points", T.LongType()), T.StructField("time", T.LongType()),
    T.StructField("comments", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), T.StructField("pos", T.IntegerType()), T.StructField("text", T.StringType()),
    ]))),
])))])

PAPERS = T.StructType([
    T.StructField("total", T.LongType()),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("paperId", T.StringType()), T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()), T.StructField("venue", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("authors", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    ]))),
])

PREPRINT = T.StructType([
    T.StructField("entry_id", T.StringType()), T.StructField("published", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("summary", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
])


def _latest(items: DataFrame, key: str) -> DataFrame:
    """Latest copy of each item per source, from rows of ``source_name, key, fetched_at, payload_id, item``."""
    order = F.struct("fetched_at", "payload_id")
    return items.groupBy("source_name", key).agg(
        F.max_by("item", order).alias("item"), F.max_by("fetched_at", order).alias("fetched_at")
    )


def _of_source(payloads: DataFrame, source_name: str | None) -> DataFrame:
    """Rows of one source, or all rows given when ``source_name`` is None."""
    return payloads if source_name is None else payloads.filter(F.col("source_name") == source_name)


def _items(payloads: DataFrame, source_name: str | None, schema, field: str) -> DataFrame:
    rows = _of_source(payloads, source_name)
    parsed = rows.select("source_name", "payload_id", "fetched_at", F.from_json("payload", schema).alias("p"))
    return parsed.select("source_name", "payload_id", "fetched_at", F.explode(f"p.{field}").alias("item"))


def forum_documents(payloads: DataFrame, source_name: str | None = "forum_front_page") -> DataFrame:
    """Stories as documents; a story with little text gets its comments appended in order."""
    stories = _items(payloads, source_name, FORUM, "stories").withColumn("story_id", F.col("item.id"))
    latest = _latest(stories, "story_id")
    s = F.col("item")
    comments = F.transform(
        F.filter(F.array_sort(s.comments, lambda a, b: F.when(a.pos < b.pos, -1).when(a.pos > b.pos, 1).otherwise(0)),
                 lambda c: c.text.isNotNull()),
        lambda c: c.text,
    )
    own = F.when(s.text.isNotNull() & (s.text != ""), F.array(s.text)).otherwise(F.array().cast("array<string>"))
    short_text = F.array_join(F.concat(own, F.coalesce(comments, F.array().cast("array<string>"))), "\n\n")
    text = F.when(F.length(s.text) >= LITTLE_TEXT, s.text).otherwise(short_text)
    return latest.select(
        "source_name", "story_id", s.title.alias("title"), s.url.alias("url"), F.timestamp_seconds(s.time).alias("posted_at"),
        text.alias("text"), "fetched_at",
    )


def paper_documents(payloads: DataFrame, source_name: str | None = "papers_finance") -> DataFrame:
    """Papers as documents: title, authors, abstract, venue, year and their text."""
    papers = _items(payloads, source_name, PAPERS, "data").withColumn("paper_id", F.col("item.paperId"))
    latest = _latest(papers, "paper_id")
    p = F.col("item")
    authors = F.coalesce(F.array_join(F.transform(p.authors, lambda a: a["name"]), ", "), F.lit(""))
    text = F.when(p.abstract.isNull(), p.title).otherwise(F.concat(p.title, F.lit("\n\n"), p.abstract))
    return latest.select(
        "source_name", "paper_id", p.title.alias("title"), authors.alias("authors"), p.abstract.alias("abstract"),
        F.when(p.venue != "", p.venue).alias("venue"), p.year.alias("year"), text.alias("text"), "fetched_at",
    )


def parse_atom_entries(doc: str | None) -> list:
    """``(id, published, title, summary, authors)`` of each Atom entry; nothing for malformed XML."""
    if doc is None:
        return []
    try:
        root = ET.fromstring(parseable_xml(doc))
    except ET.ParseError:
        return []

    def text(el, name):
        child = el.find(f"{ATOM}{name}")
        return None if child is None else "".join(child.itertext())

    out = []
    for entry in root.iter(f"{ATOM}entry"):
        authors = [text(a, "name") for a in entry.findall(f"{ATOM}author")]
        out.append((text(entry, "id"), text(entry, "published"), text(entry, "title"), text(entry, "summary"),
                    [a for a in authors if a is not None]))
    return out


_atom_entries = F.udf(parse_atom_entries, T.ArrayType(PREPRINT), useArrow=False)


def preprint_documents(payloads: DataFrame, source_name: str | None = "preprints_qfin") -> DataFrame:
    """Preprint Atom entries as documents, whether or not the source is enabled."""
    ship_package()
    rows = _of_source(payloads, source_name).filter(F.col("format") == "atom")
    entries = rows.select(
        "source_name", "payload_id", "fetched_at", F.explode(_atom_entries(F.col("payload"))).alias("item")
    )
    latest = _latest(entries.withColumn("entry_id", F.col("item.entry_id")), "entry_id")
    e = F.col("item")
    return latest.select(
        "source_name", "entry_id", parse_iso_time(e.published).alias("published"), e.title.alias("title"), e.summary.alias("summary"),
        e.authors.alias("authors"), F.concat(e.title, F.lit("\n\n"), e.summary).alias("text"), "fetched_at",
    )
