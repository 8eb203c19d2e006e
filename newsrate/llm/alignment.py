"""Aligning two tokenizers over the same texts: where their tokens end together, and which tokens overlap how often.

Everything after encoding is Arrow columns over many documents at once. Byte ends are running sums, and as both
tokenizers spell each document in the same number of bytes, one such sum names a document and a place in it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrate.llm.common import map_batches, read
from newsrate.llm.packing import Encoder
from newsrate.session import new_folder, ship_package

CHUNK_BYTES = 4_000_000  # of text that is aligned at once
MEMO_SIZE = 300_000

DOCUMENT = pa.struct([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links", "n_pairs")), ("groups_sha256", pa.string())])
CHUNK = """chunk long, documents array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, n_pairs: long, groups_sha256: string>>,
    uses binary, times binary, pairs array<long>, holders array<long>"""


class PieceEncoder:
    """Ids of whole texts as packed 32-bit integers, remembering the ids of words already seen.

    No piece but a run of spaces reaches over the start of a word, so texts without such runs are encoded word by word.
    """

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.seen: dict[str, bytes] = {}
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.spelling = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self.model.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [None if "  " in t or t[:1] == " " or t[-1:] == " " else t.split(" ") for t in texts]
        words = set().union(*(p for p in parts if p))
        new = words - self.seen.keys()
        if len(self.seen) + len(new) > MEMO_SIZE:
            self.seen, new = {}, words
        new = list(new)
        self.seen.update(zip(new, self._ids(new), strict=True))
        whole = iter(self._ids([t for t, p in zip(texts, parts, strict=True) if p is None]))
        return [next(whole) if p is None else b"".join(map(self.seen.__getitem__, p)) for p in parts]

    def spells(self, ids: bytes, text: bytes) -> bool:
        return b"".join(map(self.spelling.__getitem__, np.frombuffer(ids, "<u4").tolist())) == text


class Vocabulary:
    """Token lengths in bytes and ids in decimal, by id."""

    def __init__(self, lengths: list[int]) -> None:
        self.lengths = np.array(lengths, np.int64)
        self.decimals = pa.array([str(i) for i in range(len(lengths))])


@cache
def load(a: str, b: str) -> tuple[Encoder, PieceEncoder, Vocabulary, Vocabulary]:
    first, second = Encoder(a), PieceEncoder(b)
    tokens = first.encoding.token_byte_values()
    lengths = [0] * first.encoding.n_vocab
    for token in tokens:
        lengths[first.encoding.encode_single_token(token)] = len(token)
    return first, second, Vocabulary(lengths), Vocabulary([len(x) for x in second.spelling])


def tokens(ids: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, pa.Table]:
    """The flattened ids of documents, and where each token ends."""
    flat = np.frombuffer(b"".join(ids), "<u4")
    return flat, pa.table({"end": np.cumsum(vocabulary.lengths[flat]), "token": np.arange(len(flat))})


def lists_of(values: pa.Array, ends: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into lists that end before ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


def align(doc_ids: list[int | None], texts: list[str], a: str, b: str) -> dict[str, list]:
    """Align the tokens of some documents: one row of ``CHUNK``, but for its number.

    Each document's numbers, then which id pairs it holds (``uses``, places in ``pairs``) and how many ``times``, one
    document after the other; and for each pair how many of these documents hold it.
    """
    first, second, vocabulary_a, vocabulary_b = load(a, b)
    spaced = [" " + t if t else "" for t in texts]
    ids_a, ids_b = first.encode(spaced), second.encode(texts)
    # The byte-level vocabulary spells every text; the other one replaces some characters.
    spelt = [second.spells(ids, t.encode()) for ids, t in zip(ids_b, spaced, strict=True)]
    ids_a, ids_b = ([x if ok else b"" for x, ok in zip(ids, spelt, strict=True)] for ids in (ids_a, ids_b))
    n_a, n_b = (np.array([len(x) // 4 for x in ids]) for ids in (ids_a, ids_b))
    flat_a, ends_a = tokens(ids_a, vocabulary_a)
    flat_b, ends_b = tokens(ids_b, vocabulary_b)

    # Tokens that end together close a group.
    both = ends_a.join(ends_b, "end", join_type="inner", right_suffix="_b", use_threads=False)
    closes_a, closes_b = (np.sort(both[c].to_numpy()) + 1 for c in ("token", "token_b"))
    groups = [pc.binary_join(lists_of(v.decimals.take(pa.array(flat)), ends), ",") for v, flat, ends in ((vocabulary_a, flat_a, closes_a), (vocabulary_b, flat_b, closes_b))]
    group_ends = np.searchsorted(closes_a, np.cumsum(n_a), "right")
    written = pc.binary_join(lists_of(pc.binary_join_element_wise(*groups, "|"), group_ends), ";").to_pylist()

    # Between two neighbouring ends of either tokenizer lies the overlap of one token with one other.
    end_a, end_b = ends_a["end"].to_numpy(), ends_b["end"].to_numpy()
    ends = np.union1d(end_a, end_b)
    at_a, at_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
    document = np.repeat(np.arange(len(texts)), n_a)[at_a]
    links = pa.table({"document": document, "pair": flat_a[at_a].astype(np.int64) << 32 | flat_b[at_b]})
    held = links.group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("document")
    pairs = held.group_by("pair", use_threads=False).aggregate([("document", "count")])

    n_groups, n_links, n_pairs = np.diff(group_ends, prepend=0), np.bincount(document, minlength=len(texts)), np.bincount(held["document"].to_numpy(), minlength=len(texts))
    digests = [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written]
    columns = [pa.array(doc_ids, pa.int64()), *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, n_links, n_pairs)), pa.array(digests)]
    rows = pa.StructArray.from_arrays(columns, fields=list(DOCUMENT))
    return {
        "documents": pa.ListArray.from_arrays([0, len(texts)], rows),
        "uses": pa.array([pc.index_in(held["pair"], pairs["pair"].combine_chunks()).to_numpy().astype("<u4").tobytes()]),
        "times": pa.array([held["count_all"].to_numpy().astype("<u4").tobytes()]),
        "pairs": pa.ListArray.from_arrays([0, len(pairs)], pairs["pair"].combine_chunks()),
        "holders": pa.ListArray.from_arrays([0, len(pairs)], pairs["document_count"].combine_chunks()),
    }


def aligned_chunks(docs: DataFrame, a: str, b: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, names, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def emit() -> pa.RecordBatch:
            return pa.record_batch({"chunk": pa.array([chunk]), **align(names, texts, a, b)})

        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                names.append(name), texts.append(text or "")
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield emit()
                    chunk, names, texts, size = chunk + 1, [], [], 0
        if names:
            yield emit()

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, CHUNK)


def sums(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Sums over consecutive stretches of n values each."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(n)
    return total[ends] - total[ends - n]


def align_tokenizers(docs: DataFrame, a: str | None = None, b: str | None = None) -> DataFrame:
    """Align two tokenizers over every document.

    ``a`` is a rank file of a byte-level vocabulary, ``b`` a SentencePiece model; both read the text after a space. Returns
    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``. Groups lie between places where tokens of both end.
    A link is a token of ``a`` and one of ``b`` that share bytes, and its count is the number of documents that link the
    same two ids; ``n_best`` links have the highest count of their ``a`` id. Null and empty texts, and those that ``b`` does not spell as they
    are, have no tokens. Repeated rows are documents of their own.

    Counts go back to chunks of documents rather than to links: a chunk holds a pair of ids many times, but asks for it once.
    """
    spark, models = docs.sparkSession, os.environ.get("TOKENIZER_DIR", "")
    a, b = a or os.path.join(models, "byte_bpe_50k.tiktoken"), b or os.path.join(models, "piece_bpe_32k.model")
    folder = new_folder(spark, "alignment")
    aligned_chunks(docs, a, b).write.parquet(folder)
    chunks = spark.read.parquet(folder)

    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "x")).select("chunk", "place", "x.pairs", "x.holders")
    counts = held.groupBy("pairs").agg(F.sum("holders").alias("count")).withColumn("a", F.shiftright("pairs", 32))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    judged = counts.join(most, "a").select("pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = held.select("chunk", "place", "pairs").join(judged, "pairs").groupBy("chunk").agg(F.collect_list(F.struct("place", "count", "best")).alias("answers"))

    def run(batch: pa.RecordBatch) -> pa.Table:
        tables = []
        for k in range(batch.num_rows):
            rows = pa.table(dict(zip(DOCUMENT.names, batch["documents"][k].values.flatten(), strict=True)))
            n_best = count_sum = np.zeros(len(rows), np.int64)
            if batch["answers"][k].is_valid:
                place, counted, leads = batch["answers"][k].values.flatten()
                order = np.argsort(place.to_numpy())
                counted, leads = counted.to_numpy()[order], leads.to_numpy(zero_copy_only=False)[order]
                uses, times = (np.frombuffer(batch[c][k].as_buffer(), "<u4") for c in ("uses", "times"))
                n = rows["n_pairs"].to_numpy()
                n_best, count_sum = sums(times * leads[uses], n), sums(times * counted[uses], n)
            tables.append(rows.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64())))
        return pa.concat_tables(tables).select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    whole = chunks.select("chunk", "documents", "uses", "times").join(answers, "chunk", "left").drop("chunk")
    return map_batches(whole, run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two public tokenizers aligned over all documents."""
    return align_tokenizers(read(spark, sf_dir, "documents"))
