"""Token ids in flat binary files: each id in the fewest bits its vocabulary allows, readable by numpy from any position.

A file is a row of little-endian 64-bit words, closed by one line end (Spark's text writer, which puts
files on any file system and commits them task by task, adds it):

- 7 words: format number, bits per id, part, ids of the part before this file, ids, documents, and how many of
  these have no id of their own (they come first);
- one word per document with its id, then one per document with the place of its first id in this file, and the number of ids;
- the ids, in blocks. 64 ids fill exactly as many words as an id has bits, so block b begins b times that many words in.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from newsrate.llm.common import map_batches, read
from newsrate.session import cut_lineage, new_folder, ship_package

FORMAT = 0x31534E454B4F54  # "TOKENS1"
HEADER = 7
BLOCK = 64
END_OF_DOCUMENT = 1
IDS_PER_FILE = 4_000_000
MEMO_SIZE = 650_000
# Simple words are Latin letters that have no other way of writing them, then marks that a tokenizer takes together.
LETTER, MARKS = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]", "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
OTHER_WORD = re.compile(rf"(?<![^ ])(?!{LETTER}+[{re.escape(MARKS)}]*(?: |$))[^ ]+")
# Byte-level vocabularies write bytes that are no printable Latin-1 characters as letters from code point 256 on.
BYTE_LETTERS = np.arange(256, dtype="<u2")
BYTE_LETTERS[[*range(127, 161), 173]] = np.arange(256 + 33, 256 + 33 + 35)


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Ids below 2**bits as 64-bit words, in blocks of 64; the last block is filled up with zeros."""
    blocks = np.zeros((-(-len(ids) // BLOCK), BLOCK), np.uint64)
    blocks.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(blocks), bits), np.uint64)
    for i in range(BLOCK):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= blocks[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= blocks[:, i] >> np.uint64(64 - shift)
    return words.reshape(-1)


def unpack(words: np.ndarray, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` - 1 of packed words, touching only the blocks that hold them."""
    first, last = start // BLOCK, -(-stop // BLOCK)
    some = words[first * bits : last * bits].reshape(-1, bits)
    ids = np.empty((len(some), BLOCK), np.uint32)
    for i in range(BLOCK):
        word, shift = divmod(i * bits, 64)
        value = some[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (some[:, word + 1] << np.uint64(64 - shift))
        ids[:, i] = value & np.uint64((1 << bits) - 1)
    return ids.reshape(-1)[start - first * BLOCK : stop - first * BLOCK]


class TokenFile:
    """One file, from its bytes or a memory map of them."""

    def __init__(self, data: bytes | np.ndarray) -> None:
        words = np.frombuffer(data, "<u8", len(data) // 8)
        if words[0] != FORMAT:
            raise ValueError("not a token file")
        self.bits, self.part, self.before, self.n_ids, n, self.nameless = map(int, words[1:HEADER])
        self.doc_ids = words[HEADER : HEADER + n].view("<i8")
        self.starts = words[HEADER + n : HEADER + 2 * n + 1].astype(np.int64)
        self.words = words[HEADER + 2 * n + 1 :]

    def ids(self, start: int, stop: int) -> np.ndarray:
        return unpack(self.words, self.bits, start, stop)

    def document(self, k: int) -> np.ndarray:
        """The ids of the file's k-th document."""
        return self.ids(self.starts[k], self.starts[k + 1])


def file_bytes(part: int, before: int, doc_ids: list[int | None], ids: list[bytes], bits: int) -> bytes:
    starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype("<u8")
    named = np.array([x or 0 for x in doc_ids], "<i8").view("<u8")
    head = np.array([FORMAT, bits, part, before, starts[-1], len(ids), sum(x is None for x in doc_ids)], "<u8")
    return np.concatenate([head, named, starts, pack(np.frombuffer(b"".join(ids), "<u4"), bits)]).astype("<u8").tobytes()


class WordEncoder:
    """Ids of whole texts as packed 32-bit integers, remembering the ids of words already seen.

    For vocabularies that lower-case and drop white space: no token reaches over a space,
    so the words between spaces can be encoded by themselves. Most are a Latin word with some marks after it. These need no
    normalising and no pattern to split them. Letters and marks are remembered apart, so a word is encoded once whatever
    marks follow it, and many are encoded together, in one text.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer, self.simple = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.simple.normalizer = None
        self.simple.pre_tokenizer = CharDelimiterSplit(" ")
        self.bits = (self.tokenizer.get_vocab_size() - 1).bit_length()
        self.closes = np.zeros(1 << self.bits, bool)  # the last token of a word
        self.closes[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
        self.seen: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {"": b""}

    def _learn_parts(self, parts: list[str]) -> None:
        joined = [" ".join(parts[i : i + 1000]).encode() for i in range(0, len(parts), 1000)]
        joined = [BYTE_LETTERS[np.frombuffer(t, np.uint8)].tobytes().decode("utf-16-le") for t in joined]
        encoded = self.simple.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, "<u4"), *(np.array(e.ids, "<u4") for e in encoded)])
        ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
        packed = ids.tobytes()
        self.parts.update(zip(parts, [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))

    def _learn(self, words: set[str]) -> None:
        other = OTHER_WORD.findall(" ".join(words))
        simple = list(words.difference(other))
        letters = [w.rstrip(MARKS) for w in simple]
        marks = [w[len(x) :] for w, x in zip(simple, letters, strict=True)]
        letters = [x.lower() for x in letters]
        parts = {*letters, *marks}
        if len(self.parts) + len(parts) > MEMO_SIZE:
            self.parts = {"": b""}
        self._learn_parts(list(parts.difference(self.parts)))
        known = self.parts
        self.seen.update((w, known[x] + known[m]) for w, x, m in zip(simple, letters, marks, strict=True))
        encoded = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.seen.update((w, array("I", e.ids).tobytes()) for w, e in zip(other, encoded, strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), 1000):
            some = [t.replace("\n", " ") for t in texts[start : start + 1000]]
            parts = [(t.lower() if t.isascii() and "<|" not in t else t).split(" ") for t in some]
            words = set().union(*parts)
            if len(self.seen) + len(words) > MEMO_SIZE:
                self.seen = {"": b""}
            self._learn(words.difference(self.seen))  # looks up these words only, not all seen ones
            for p in parts:
                yield b"".join(map(self.seen.__getitem__, p))


@cache
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Write the token ids of all documents, each closed by an end token, to ``folder`` in ascending order of ``doc_id``.

    Documents without an id come first; rows with the same id follow each other in an order that depends on
    their texts alone. A null text is empty. A document is never divided between files.
    """
    tokenizer = tokenizer or default_tokenizer()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        names, ids, size, before = [], [], 0, 0
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for name, packed in zip(batch["doc_id"].to_pylist(), encode.encode(texts), strict=True):
                names.append(name), ids.append(packed + end)
                size += len(packed) // 4 + 1
                if size >= IDS_PER_FILE:
                    yield pa.record_batch({"file": [file_bytes(part, before, names, ids, encode.bits)]})
                    names, ids, size, before = [], [], 0, before + size
        if names:
            yield pa.record_batch({"file": [file_bytes(part, before, names, ids, encode.bits)]})

    ship_package(docs.sparkSession)
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("tie", F.xxhash64("text"))
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    files = ordered.mapInArrow(run, "file binary").select(F.col("file").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What the files in ``folder`` hold, one row per document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    def run(batch: pa.RecordBatch) -> pa.Table:
        tables = []
        for content in batch["content"]:
            file = TokenFile(content.as_buffer())
            ids, starts = file.ids(0, file.n_ids), file.starts
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, starts[1:], strict=False)]
            names = pa.array(file.doc_ids, mask=np.arange(len(file.doc_ids)) < file.nameless)
            part = np.full(len(crc), file.part)
            tables.append(pa.table({"part": part, "doc_id": names, "place": file.before + starts[:-1], "n_tokens": np.diff(starts), "ids_crc32": pa.array(crc, pa.int64())}))
        return pa.concat_tables(tables)

    files = spark.read.format("binaryFile").load(folder).select("content")
    found = cut_lineage(map_batches(files, run, "part long, doc_id long, place long, n_tokens long, ids_crc32 long"))
    parts = found.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # as many rows as the files had writing tasks
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return found.join(parts.select("part", before.alias("before")), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32",
    )


def tokenised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, then list them as read back."""
    folder = new_folder(spark, "tokens")
    write_token_files(read(spark, sf_dir, "documents"), folder)
    return read_token_files(spark, folder)
