"""Ranked lexical search: documents in strata of equal length normaliser, visited by the best score each could hold."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsrate.llm.common import group_starts, longs, map_batches, read
from newsrate.session import cut_lineage, ship_package

HITS = 20
QUERY_BYTES = 16_000_000  # of query texts that are searched for at once
FIRST_VISIT = 512  # documents to score before strata are left out
UNNAMED = 2**63 - 1

# Terms are runs of ASCII letters, digits and all other than ASCII characters; only A to Z are lower-cased.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def find_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it holds those of ``vocabulary``: ``doc_id, n, terms, tfs``."""
    size = len(vocabulary)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, found = [], []
        for k, text in enumerate(batch["text"].to_pylist()):
            words = terms_of(text)
            ids = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
            counts.append(len(words)), found.append(ids[ids >= 0] + k * size)
        keys, tfs = np.unique(np.concatenate(found), return_counts=True)
        ends = np.searchsorted(keys, np.arange(len(counts) + 1) * size).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (keys % max(size, 1), tfs)]
        return pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()), *lists], ["doc_id", "n", "terms", "tfs"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, "doc_id long, n long, terms array<int>, tfs array<int>")


def normaliser(n: str, documents: int, total: int) -> Column:
    """75 plus 25 times the length in column ``n`` over the mean length, rounded down."""
    return F.expr(f"75L + (CAST({n} AS DECIMAL(18, 0)) * CAST({25 * documents} AS DECIMAL(18, 0))) DIV CAST({max(total, 1)} AS DECIMAL(18, 0))")


class Stratum:
    """Postings of documents sorted by their normaliser ``m``, for scoring one query after the other.

    Postings are ordered by term, stratum and term frequency. A posting's score depends on nothing else,
    so it is computed once for each of these, and the last of a term in a stratum bounds the others.
    """

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray) -> None:
        m, lists = longs(batch["m"]), batch["terms"]
        self.docs = longs(batch["doc_id"])
        self.first_docs = group_starts(m)
        sizes = np.diff(np.append(self.first_docs, len(m)))
        self.sizes = sizes
        stratum = np.repeat(np.arange(len(sizes)), sizes)
        doc = np.repeat(np.arange(len(m)), lists.value_lengths().to_numpy())
        term, tf = lists.flatten().to_numpy(), batch["tfs"].flatten().to_numpy().astype(np.int64)
        order = np.lexsort((tf, stratum[doc], term))
        self.doc, term, tf = doc[order], term[order], tf[order]
        place = stratum[self.doc]
        runs = group_starts(term, place, tf)
        once = weights[term[runs]] * (10**9 * tf[runs] // (1000 * tf[runs] + 12 * m[self.doc[runs]]))
        self.score = np.repeat(once, np.diff(np.append(runs, len(tf))))
        # One slice of postings for every term and stratum.
        self.slices = group_starts(term, place)
        self.slice_ends = np.append(self.slices[1:], len(tf))[: len(self.slices)]
        self.slice_strata = place[self.slices]
        self.bounds = self.score[self.slice_ends - 1]
        self.term_slices = np.searchsorted(term[self.slices], np.arange(len(weights) + 1))

    def best(self, terms: np.ndarray, times: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and documents that could be among the best, given that ``HITS`` others have ``least`` or more."""
        begin, end = self.term_slices[terms], self.term_slices[terms + 1]
        of = np.repeat(np.arange(len(terms)), end - begin)
        at = np.arange(len(of)) + np.repeat(begin - np.concatenate([[0], np.cumsum(end - begin)[:-1]]), end - begin)
        bound = np.zeros(len(self.sizes), np.int64)
        np.add.at(bound, self.slice_strata[at], self.bounds[at] * times[of])
        order = np.argsort(-bound, kind="stable")
        first = order[: np.searchsorted(np.cumsum(self.sizes[order]), FIRST_VISIT) + 1]
        scores, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for k in range(2):
            visit = np.zeros(len(bound), bool)
            visit[first] = True
            if k:
                visit = ~visit & (bound >= least)
            visit &= bound >= max(least, 1)
            chosen = visit[self.slice_strata[at]]
            start, n = self.slices[at[chosen]], self.slice_ends[at[chosen]] - self.slices[at[chosen]]
            posts = np.arange(n.sum()) + np.repeat(start - np.concatenate([[0], np.cumsum(n)[:-1]])[: len(n)], n)
            total = np.bincount(self.doc[posts], self.score[posts] * np.repeat(times[of[chosen]], n), len(self.docs))
            hits = np.flatnonzero(total >= max(least, 1))
            scores, docs = top(np.append(scores, total[hits].astype(np.int64)), np.append(docs, self.docs[hits]))
            if len(scores) == HITS:
                least = max(least, int(scores[-1]))
        return scores, docs


def top(scores: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:HITS]
    return scores[order], docs[order]


def search(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """The ``HITS`` best documents (``doc_id, text``) for each of ``queries`` (``item_id, text``): ``item_id, rank, doc_id, score``.

    Equal scores rank by ascending ``doc_id``, documents without an id last; repeated rows are documents of their own. Equal
    query rows count once, and different texts under one ``item_id`` are ranked apart. A null text has no terms, and a
    query without a hit no rows. Queries are taken in blocks of bounded size, each searched in all documents.
    """
    items = cut_lineage(queries.select("item_id", F.col("text").cast("string")).distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    found = None
    for block in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        hits = search_block(docs, some)
        found = hits if found is None else found.unionByName(hits)
    return found


def search_block(docs: DataFrame, items: pa.Table) -> DataFrame:
    spark = docs.sparkSession
    texts = [terms_of(t) for t in items["text"].to_pylist()]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*texts)))}
    wanted = [np.unique([vocabulary[t] for t in text], return_counts=True) for text in texts]

    index = cut_lineage(find_terms(docs, vocabulary))
    documents, total = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term
        df[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(d) + 1))) for d in df], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for batch in batches:
            if batch.num_rows:
                part = Stratum(batch, weights)
                for i, (terms, times) in enumerate(wanted):
                    if len(terms):
                        scores, names = best[i]
                        more = part.best(terms, times, int(scores[-1]) if len(scores) == HITS else 0)
                        best[i] = top(np.append(scores, more[0]), np.append(names, more[1]))
        item = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        if len(item):
            scores, names = (np.concatenate([b[k] for b in best]) for k in range(2))
            yield pa.record_batch({"item": item, "doc_id": names, "score": scores})

    ship_package(spark)
    strata = index.filter(F.size("terms") > 0).select(
        F.coalesce("doc_id", F.lit(UNNAMED)).alias("doc_id"), normaliser("n", documents, total).alias("m"), "terms", "tfs",
    ).repartitionByRange("m", "doc_id").sortWithinPartitions("m")  # a common length may fill several tasks
    hits = strata.mapInArrow(run, "item long, doc_id long, score long")
    order = [F.desc("score"), "doc_id"]
    parts = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    fewer = hits.withColumn("rank", F.row_number().over(parts)).filter(F.col("rank") <= HITS)
    ranked = fewer.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).filter(F.col("rank") <= HITS)
    names = spark.createDataFrame(pa.table({"item": np.arange(len(items)), "item_id": items["item_id"]}))
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(UNNAMED)).alias("doc_id"), "score")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
