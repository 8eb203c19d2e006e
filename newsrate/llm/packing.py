"""Packing tokenised documents into fixed-length training sequences by a linear grouping scheme."""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsrate.llm.common import longs, map_batches, read
from newsrate.session import cut_lineage

END_OF_DOCUMENT = 2
CAPACITY = 1024
SPECIAL_TOKEN = "<|endoftext|>"  # one token where a text holds it
# How the vocabulary's tokenizer cuts a text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE_BEFORE_SPACE = re.compile(r"\s ")
MEMO_SIZE = 300_000
ROWS_PER_RANKING = 200_000


class Encoder:
    """Token ids as packed little-endian 32-bit integers, remembering the ids of words already seen.

    A byte-level BPE vocabulary never merges across the start of a run of white space, so a text can be
    cut before every space that follows a visible character and each part encoded by itself.
    """

    def __init__(self, path: str, special: str | None = None) -> None:
        """``special`` is one token in a text, with the first id after the vocabulary; without it, that string is ordinary text."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = {special: len(ranks)} if special else {}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=tokens)
        self.special = special
        self.seen: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        encode = self.encoding.encode_ordinary
        return [array("I", encode(t)).tobytes() for t in texts]

    def _whole(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all", disallowed_special=())).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        out = []
        for start in range(0, len(texts), 256):
            some = texts[start : start + 256]
            special = {i for i, t in enumerate(some) if self.special in t} if self.special else ()
            plain = [WHITE_BEFORE_SPACE.search(t) is None for t in some]
            parts = [t.split(" ") if p else [t] for t, p in zip(some, plain, strict=True)]
            new = set().union(*(p[1:] for p in parts)) - self.seen.keys()
            if len(self.seen) + len(new) > MEMO_SIZE:
                self.seen = {}
                new = set().union(*(p[1:] for p in parts))
            new = list(new)
            self.seen.update(zip(new, self._ids([" " + w for w in new]), strict=True))
            heads = self._ids([p[0] for p in parts])
            look = self.seen.__getitem__
            own = [head + b"".join(map(look, p[1:])) for head, p in zip(heads, parts, strict=True)]
            for i in special:
                own[i] = self._whole(some[i])
            out += own
        return out


@cache
def encoder(path: str) -> Encoder:
    return Encoder(path, SPECIAL_TOKEN)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's tokens and an end token as pieces of at most ``capacity``: ``doc_id, piece, start, length, ids_crc32``.

    Only longer documents are cut; all their pieces but the first are full. A null text is empty.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batch: pa.RecordBatch) -> pa.Table:
        ids = encoder(tokenizer).encode([t or "" for t in batch["text"].to_pylist()])
        row, piece, start, length, crc = [], [], [], [], []
        for i, packed in enumerate(ids):
            packed += end
            n = len(packed) // 4
            cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                row.append(i), piece.append(k), start.append(a), length.append(b - a), crc.append(zlib.crc32(packed[4 * a : 4 * b]))
        return pa.table({"doc_id": batch["doc_id"].take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": start, "length": length, "ids_crc32": crc})

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(columns, run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_configurations(sizes: list[int], demand: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Ways to fill a sequence with few sizes, and how often to use each: the rounded-down optimum of the linear programme.

    Columns are generated as needed: the dual prices of the current basis make finding the most
    valuable configuration a knapsack problem over ``capacity``.
    """
    k = len(sizes)
    span = np.array(sizes)
    basis = np.diag(capacity // span).astype(float)
    inverse = np.diag(1 / (capacity // span))
    amount = demand / (capacity // span)
    for _ in range(40 * k):
        price = inverse.sum(axis=0)
        worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(min(sizes), capacity + 1):
            gain = np.where(span <= room, price + worth[room - np.minimum(span, room)], -1.0)
            best = int(gain.argmax())
            worth[room], choice[room] = (gain[best], best) if gain[best] > worth[room - 1] else (worth[room - 1], -1)
        if worth[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(k), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                column[choice[room]] += 1
                room -= sizes[choice[room]]
        direction = (inverse * column).sum(axis=1)
        entering = direction > 1e-9
        ratio = np.where(entering, np.maximum(amount, 0) / np.where(entering, direction, 1), np.inf)
        out = int(ratio.argmin())
        # Exchange one column of the basis: a pivot on its row in the inverse.
        basis[:, out] = column
        inverse[out] /= direction[out]
        amount[out] = ratio[out]
        others = np.arange(k) != out
        inverse[others] -= direction[others, None] * inverse[out]
        amount[others] -= direction[others] * amount[out]
    return [([g for g in range(k) for _ in range(int(basis[g, p]))], int(amount[p] + 1e-6)) for p in range(k) if amount[p] + 1e-6 >= 1]


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY, groups: int = 100, small: int = 3) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length in as few sequences as possible.

    Returns runs ``(length, first, n, sequence, offset)``: the pieces of that length ranked first to
    first + n - 1 go to n sequences from ``sequence`` on, each at ``offset``. Lengths over 1/``small``
    of the capacity are dealt, longest first, into groups of equal cardinality and rounded up to
    their group's longest. Configurations for these few sizes are optimised, then filled with actual
    lengths, the last of each sequence being the longest that fits. What is left goes where it fits best. The work depends
    on the number of lengths, not of pieces.
    """
    left = {s: n for s, n in counts.items() if n > 0}
    used: dict[int, int] = defaultdict(int)
    runs: list[tuple[int, int, int, int, int]] = []
    bins: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs of (sequence, number)
    rooms: list[int] = []
    opened = 0

    def put(size: int, sequence: int, n: int, room: int) -> None:
        runs.append((size, used[size], n, sequence, capacity - room))
        used[size] += n
        left[size] -= n

    def leave(sequence: int, n: int, room: int) -> None:
        if room:
            if not bins[room]:
                insort(rooms, room)
            bins[room].append((sequence, n))

    large = sorted((s for s in left if s * small > capacity), reverse=True)
    total = sum(left[s] for s in large)
    members: list[list[int]] = []
    seen = 0
    for s in large:
        if not members or seen >= len(members) * total / groups:
            members.append([])
        members[-1].append(s)
        seen += left[s]
    if members:
        demand = np.array([sum(left[s] for s in m) for m in members], float)
        for slots, times in best_configurations([m[0] for m in members], demand, capacity):
            open_runs = [(opened, times, capacity)]
            opened += times
            for k, g in enumerate(slots, 1):
                after = []
                for sequence, n, room in open_runs:
                    while n:
                        choice = members[g] if k < len(slots) else range(room, 0, -1)  # the last one fits best
                        size = next((s for s in choice if left.get(s)), None)
                        if size is None:
                            after.append((sequence, n, room))
                            break
                        take = min(n, left[size])
                        put(size, sequence, take, room)
                        after.append((sequence, take, room - size))
                        sequence, n = sequence + take, n - take
                open_runs = after
            for x in open_runs:
                leave(*x)
    for size in sorted(left, reverse=True):
        while left[size]:
            k = bisect_left(rooms, size)
            if k == len(rooms):
                fresh = -(-left[size] // (capacity // size))
                leave(opened, fresh, capacity)
                opened += fresh
                continue
            room = rooms[k]
            sequence, n = bins[room].pop()
            if not bins[room]:
                rooms.pop(k)
            take = min(n, left[size])
            put(size, sequence, take, room)
            leave(sequence, take, room - size)
            if take < n:
                leave(sequence + take, n - take, room)
    return runs


def rank_by_length(pieces: DataFrame, n: int) -> DataFrame:
    """Number the pieces of each length from 0 (``rank``), without gathering a common length in one task."""
    salts = max(1, -(-n // ROWS_PER_RANKING))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    sums = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    ranked = salted.withColumn("within", within)
    return ranked.join(sums.select("length", "salt", before.alias("before")), ["length", "salt"]).withColumn("rank", F.col("before") + F.col("within"))


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. The
    driver plans from the number of pieces of each length alone; ranks within a length then give every
    piece its place. Null and empty texts are one end token; repeated rows are packed each.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer or default_tokenizer(), capacity))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = np.array(sorted(plan_packing(counts, capacity)), np.int64).reshape(-1, 5)

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        size, rank = longs(batch["length"]), longs(batch["rank"])
        order = np.lexsort((rank, size))
        start = np.searchsorted(runs[:, 0], size[order])
        at = np.empty(len(size), np.int64)
        for s in np.unique(start):  # one step per length
            rows = order[start == s]
            end = np.searchsorted(runs[:, 0], size[rows[0]], "right")
            at[rows] = s + np.searchsorted(runs[s:end, 1], rank[rows], "right") - 1
        kept = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
        sequence = runs[at, 3] + rank - runs[at, 1]
        return pa.record_batch([*kept, pa.array(sequence), pa.array(runs[at, 4])], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = rank_by_length(pieces, sum(counts.values())).select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
    return map_batches(ranked, place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read(spark, sf_dir, "documents"))
