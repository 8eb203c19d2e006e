"""Near-duplicate documents by SimHash fingerprints, compared as vertical bit planes."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrate.llm.common import as_bytes, group_starts, longs, map_batches, map_partitions, read, split_large_groups, unite
from newsrate.llm.components import connected_components
from newsrate.session import cut_lineage

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEED = 42
MAX_GROUP = 8192
LANES = 64


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if it is set in over half of the shingles' XXH64 values.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text of fewer words is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-shingle_words]]).tolist()
    ends = (ends[shingle_words - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends, strict=True)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp`` for every document; fp holds the 64 bits as a signed long."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(t, shingle_words) for t in as_bytes(batch["text"])], np.uint64)
        return pa.record_batch({"doc_id": batch["doc_id"], "fp": found.view(np.int64)})

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, "doc_id long, fp long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Blocks of 64 values stored vertically: plane b of a block has bit b of each of its values, one lane each."""
    blocks = -(-len(values) // LANES)
    padded = np.zeros(blocks * LANES, "<u8")
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(blocks, LANES, 8), axis=2, bitorder="little")
    packed = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8").reshape(blocks, 64)


def within(planes: np.ndarray, blocks: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """For each i, the lanes of ``blocks[i]`` that differ from ``queries[i]`` in at most ``radius`` bits, as a 64-bit mask.

    Distances of 64 lanes are counted at once: each plane's differing lanes are added to bitwise
    counters with carries. A comparison is given up once all its lanes have exceeded the radius.
    """
    everything = ~np.uint64(0)
    out = np.zeros(len(blocks), np.uint64)
    left = np.arange(len(blocks))
    width = max(1, radius.bit_length())
    counters = np.zeros((width, len(blocks)), np.uint64)
    over = np.zeros(len(blocks), np.uint64)
    for plane in range(64):
        asked = np.uint64(0) - ((queries >> np.uint64(plane)) & np.uint64(1))
        carry = planes[blocks, plane] ^ asked
        for c in counters:
            c[:], carry = c ^ carry, c & carry
        over |= carry
        if plane % 8 == 7 or plane == 63:
            above, equal = np.zeros_like(over), np.full_like(over, everything)
            for bit in reversed(range(width)):
                if radius >> bit & 1:
                    equal &= counters[bit]
                else:
                    above |= equal & counters[bit]
                    equal &= ~counters[bit]
            beyond = over | above
            if plane == 63:
                out[left] = ~beyond
                break
            keep = beyond != everything
            if not keep.all():
                left, blocks, queries, over, counters = left[keep], blocks[keep], queries[keep], over[keep], counters[:, keep]
                if not len(left):
                    break
    return out


def link_groups(sizes: np.ndarray, values: np.ndarray, radius: int, at_once: int = 50_000) -> np.ndarray:
    """Link values of the same group (consecutive runs of ``sizes``) within ``radius``; return each value's root index."""
    firsts = np.cumsum(sizes) - sizes
    blocks_of = -(-sizes // LANES)
    first_block = np.cumsum(blocks_of) - blocks_of
    group = np.repeat(np.arange(len(sizes)), sizes)
    lane = np.arange(len(values)) - firsts[group]
    slot = first_block[group] * LANES + lane  # every group begins a block of its own
    laid = np.zeros(int(blocks_of.sum()) * LANES, np.uint64)
    laid[slot] = values
    planes = bit_planes(laid)
    parent = np.arange(len(values))
    per_query = blocks_of[group]
    upto = np.cumsum(per_query)
    start = 0
    while start < len(values):
        end = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + at_once, "right")))
        query = np.repeat(np.arange(start, end), per_query[start:end])
        step = np.arange(len(query)) - np.repeat(np.cumsum(per_query[start:end]) - per_query[start:end], per_query[start:end])
        block = first_block[group[query]] + step
        mask = within(planes, block, values[query], radius)
        hit = np.flatnonzero(mask)
        bits = np.unpackbits(mask[hit].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, in_block = np.nonzero(bits)
        other = step[hit[row]] * LANES + in_block
        q = query[hit[row]]
        real = other < sizes[group[q]]
        unite(parent, q[real], (firsts[group[q]] + other)[real])
        start = end
    return parent


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges ``a, b`` between the ids of distinct fingerprints (``id, fp``) that connect all within ``radius`` bits.

    The 64 bits are cut into radius + 2 parts. Two fingerprints within the radius agree in at least
    two parts, so comparing those that share any two parts misses none. Inside a group only
    enough edges to connect it are returned, never all pairs.
    """
    parts = radius + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(cuts, cuts[1:], strict=False)]
    signed = [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(masks, 2)]
    keys = F.array(*[F.xxhash64(F.lit(t), F.col("fp").bitwiseAND(F.lit(m))) for t, m in enumerate(signed)])
    rows = prints.select("id", "fp", F.explode(keys).alias("key"))
    dealt = split_large_groups(rows, "key", F.col("id"), MAX_GROUP).repartition("key", "chunk_a", "chunk_b")

    def run(table: pa.Table) -> pa.Table | None:
        cols = [longs(table[c]) for c in ("key", "chunk_a", "chunk_b", "id")]
        order = np.lexsort(cols[::-1])
        key, a, b, ids = (c[order] for c in cols)
        values = longs(table["fp"])[order].view(np.uint64)
        starts = group_starts(key, a, b)
        sizes = np.diff(np.append(starts, len(key)))
        together = np.repeat(sizes > 1, sizes)
        if not together.any():
            return None
        ids, values = ids[together], values[together]
        root = link_groups(sizes[sizes > 1], values, radius)
        linked = root != np.arange(len(root))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return map_partitions(dealt.select("key", "chunk_a", "chunk_b", "id", "fp"), run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` differing bits.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id
    reachable. Equal fingerprints are compared once, however many documents share them. Null texts
    count as empty. A document without an id belongs to the group of its fingerprint, and has a null
    component_id if only such documents have it. Other columns of ``docs`` are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("id"))
    groups = connected_components(fingerprint_links(distinct.filter("id is not null"), radius))
    component = distinct.join(groups, distinct.id == groups.node, "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(component, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read(spark, sf_dir, "documents"), shingle_words=3, radius=2)
