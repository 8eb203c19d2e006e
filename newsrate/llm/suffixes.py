"""Exact repeated byte strings, by suffix sorting of the stretches that can repeat."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrate.llm.common import as_bytes, group_starts, longs, map_batches, map_partitions, read, shuffle_partitions, split_large_groups
from newsrate.llm.seeds import gram_hashes, mixed, window_minima
from newsrate.session import cut_lineage

STRETCH = 100
GRAM = 40
SCANNED_BYTES = 4_000_000
SORTED_BYTES = 1_500_000
MAX_GROUP = 50_000


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """At every position, the next eight bytes as a number that compares as they do (zeros follow the end)."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    out = np.zeros(len(text), np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k : k + len(text)]
    return out


def suffix_order(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of their suffixes' first ``depth`` bytes, and a number for each that equal ones share.

    Eight bytes are sorted at a time, and from the second time on only suffixes that are still tied. A
    suffix of fewer bytes counts as followed by zeros.
    """
    words = np.append(eight_bytes(text), np.zeros(depth, np.uint64))
    first = words[starts]
    by_first = np.argsort(first, kind="stable")
    order = starts[by_first]
    new = np.append(True, np.diff(first[by_first]) != 0)[: len(order)]  # where a suffix differs from the one before it
    rows = np.arange(len(order))
    for at in range(8, depth, 8):
        alone = new[rows] & np.append(new[rows[1:]], True)
        rows = rows[~alone]
        if not len(rows):
            break
        value = words[order[rows] + at]
        if depth - at < 8:
            value >>= np.uint64(8 * (8 - depth + at))
        group = np.cumsum(new[rows])
        again = np.lexsort((value, group))
        order[rows], value = order[rows[again]], value[again]
        new[rows[1:]] |= value[1:] != value[:-1]
    return order, np.cumsum(new)


def stretches(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut all 100-byte strings of some concatenated documents into runs that share an anchor: (hash, first start, number).

    A string's anchor is the gram of smallest hash in it. Equal strings have equal anchors at equal places.
    """
    if len(text) < STRETCH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = gram_hashes(text, GRAM)
    anchor = window_minima(hashes, STRETCH - GRAM + 1)[: len(text) - STRETCH + 1]
    start = np.arange(len(anchor))
    inside = np.repeat(ends, np.diff(ends, prepend=0))[: len(anchor)] >= start + STRETCH
    start, anchor = start[inside], anchor[inside]
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = group_starts(anchor, start - np.arange(len(start)))
    return hashes[anchor[first]], start[first], np.diff(np.append(first, len(start)))


def _parts(texts: list[bytes]) -> list[tuple[int, int]]:
    """Consecutive texts of about 4 MB together."""
    cuts = [*group_starts(np.cumsum([len(t) for t in texts]) // SCANNED_BYTES), len(texts)]
    return list(zip(cuts, cuts[1:], strict=False))


def repeated_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id, hash`` of the anchors that occur more than once.

    Each batch sends one document per anchor, packed, and reports those it has itself seen twice.
    """
    parts = shuffle_partitions(docs.sparkSession)

    def gather(batch: pa.RecordBatch) -> pa.Table:
        ids, texts = longs(batch["doc_id"]), as_bytes(batch["text"])
        hashes, owners = [], []
        for a, b in _parts(texts):
            ends = np.cumsum([len(t) for t in texts[a:b]])
            found, start, _ = stretches(np.frombuffer(b"".join(texts[a:b]), np.uint8), ends)
            hashes.append(found), owners.append(ids[a + np.searchsorted(ends, start, "right")])
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], owners[order]
        first = group_starts(hashes)
        often = np.repeat(np.diff(np.append(first, len(hashes))) > 1, np.diff(np.append(first, len(hashes))))
        rows = [(int(owners[0]) % parts if len(owners) else 0, True, hashes[often].tobytes(), owners[often].tobytes())]
        hashes, owners = hashes[first], owners[first]
        part = (hashes % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((owners, part))
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        rows += [(p, False, hashes[order[a:b]].tobytes(), owners[order[a:b]].tobytes()) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
        part, known, hashes, owners = zip(*rows, strict=True)
        return pa.table({"part": pa.array(part, pa.int32()), "known": known, "hash": pa.array(hashes, pa.binary()), "doc": pa.array(owners, pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        known = np.array(table["known"].to_pylist())
        hashes, owners = ([np.frombuffer(x, np.int64) for x in table[c].to_pylist()] for c in ("hash", "doc"))
        sizes = np.array([len(h) for h in hashes])
        known, hashes, owners = np.repeat(known, sizes), np.concatenate(hashes), np.concatenate(owners)
        order = np.lexsort((hashes, known))
        known, hashes, owners = known[order], hashes[order], owners[order]
        first = group_starts(known, hashes)
        sizes = np.diff(np.append(first, len(hashes)))
        kept = known | np.repeat(sizes > 1, sizes)
        return pa.table({"doc_id": owners[kept], "hash": hashes[kept]})

    packed = map_batches(docs, gather, "part int, known boolean, hash binary, doc binary")
    return map_partitions(packed.repartitionById(parts, F.col("part")), meet, "doc_id long, hash long")


def later_copies(anchor: np.ndarray, doc: np.ndarray, start: np.ndarray, number: np.ndarray, context: list[bytes]) -> list[tuple[int, int, int]]:
    """Byte ranges (document, from, to) covered by 100-byte strings that also begin earlier in these stretches."""
    out = []
    firsts: dict[bytes, int] = {}
    for i in np.lexsort((start, doc)).tolist():  # equal stretches need no sorting
        k = firsts.setdefault(context[i], i)
        if (doc[k], start[k]) < (doc[i], start[i]):
            out.append((int(doc[i]), int(start[i]), int(start[i]) + len(context[i])))
    own = np.array(list(firsts.values()))
    _, group, different = np.unique(anchor[own], return_inverse=True, return_counts=True)
    own = own[different[group] > 1]  # strings of one stretch have its anchor at different places, so none are equal
    if not len(own):
        return out
    text = np.frombuffer(b"".join(context[i] for i in own), np.uint8)
    sizes, number = number[own] + STRETCH - 1, number[own]
    owner = np.repeat(np.arange(len(own)), number)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    begin = np.cumsum(sizes) - sizes
    place, string = suffix_order(text, begin[owner] + offset, STRETCH)  # only where whole 100-byte strings begin
    owner = np.searchsorted(begin, place, "right") - 1
    d, s = doc[own][owner], start[own][owner] + place - begin[owner]
    by_place = np.lexsort((s, d, string))
    string, d, s = string[by_place], d[by_place], s[by_place]
    first = np.searchsorted(string, string)
    later = (d > d[first]) | ((d == d[first]) & (s > s[first]))
    d, s = d[later], s[later]
    again = np.lexsort((s, d))
    d, s = d[again], s[again]
    runs = group_starts(d, s - np.arange(len(s)))
    last = np.append(runs[1:], len(s)) - 1
    return out + [(int(a), int(b), int(c) + STRETCH) for a, b, c in zip(d[runs], s[runs], s[last], strict=True)] if len(s) else out


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end``: byte ranges covered by 100-byte strings that begin earlier too; they may overlap."""
    digests = cut_lineage(docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), F.octet_length("text").alias("end")))
    copies = digests.filter(F.col("end") >= STRETCH).join(digests.groupBy("digest").agg(F.min("doc_id").alias("first")), "digest").filter("doc_id > first")
    whole = copies.select("doc_id", F.lit(0).cast("long").alias("start"), F.col("end").cast("long"))
    marks = cut_lineage(repeated_anchors(docs).join(copies.select("doc_id"), "doc_id", "left_anti"))
    dealt = split_large_groups(marks, "hash", F.col("doc_id"), MAX_GROUP)
    wanted = dealt.groupBy("doc_id").agg(F.collect_set(F.struct("hash", "chunk_a", "chunk_b")).alias("marks"))

    def cut(batch: pa.RecordBatch) -> pa.Table:
        ids, texts = longs(batch["doc_id"]), as_bytes(batch["text"])
        columns: dict[str, list] = {c: [] for c in ("hash", "chunk_a", "chunk_b", "doc_id", "start", "number", "context")}
        asked, part_a, part_b = (longs(x) for x in batch["marks"].flatten().flatten())
        place = lambda doc, hashes: mixed(hashes.view(np.uint64) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        asked_at = place(np.repeat(np.arange(len(ids)), np.array(batch["marks"].value_lengths().to_pylist())), asked)
        order = np.argsort(asked_at)
        asked_at = asked_at[order]
        firsts: dict[bytes, tuple[int, int]] = {}
        known: list[list[int]] = []  # ranges known to repeat, of which only the places go on; overlapping ones are joined
        for from_doc, to_doc in _parts(texts):
            text = b"".join(texts[from_doc:to_doc])
            ends = np.cumsum([len(t) for t in texts[from_doc:to_doc]])
            hashes, starts, numbers = stretches(np.frombuffer(text, np.uint8), ends)
            owner = np.searchsorted(ends, starts, "right")
            wanted_at = place(from_doc + owner, hashes)
            low, high = np.searchsorted(asked_at, wanted_at), np.searchsorted(asked_at, wanted_at, "right")
            begin = np.append(0, ends)
            for k in np.flatnonzero(high > low).tolist():
                at, n = int(starts[k]), int(numbers[k])
                stretch = text[at : at + n - 1 + STRETCH]
                doc, s = int(ids[from_doc + owner[k]]), at - int(begin[owner[k]])
                if firsts.setdefault(stretch, (doc, s)) < (doc, s):
                    if known and known[-1][0] == doc and known[-1][1] <= s <= known[-1][2]:
                        known[-1][2] = max(known[-1][2], s + len(stretch))
                    else:
                        known.append([doc, s, s + len(stretch)])
                    continue
                for m in order[low[k] : high[k]].tolist():
                    for values, x in zip(columns.values(), (int(asked[m]), int(part_a[m]), int(part_b[m]), doc, s, n, stretch), strict=True):
                        values.append(x)
        for doc, s, end in known:
            for values, x in zip(columns.values(), (doc, -1, -1, doc, s, end - s, None), strict=True):
                values.append(x)
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
        return pa.table({c: pa.array(v, t) for (c, v), t in zip(columns.items(), kinds, strict=True)})

    def compare(table: pa.Table) -> pa.Table | None:
        known = table.filter(pc.is_null(table["context"]))
        table = table.filter(pc.is_valid(table["context"]))
        out = list(zip(longs(known["doc_id"]), longs(known["start"]), longs(known["start"]) + longs(known["number"]), strict=True))
        keys = [longs(table[c]) for c in ("hash", "chunk_a", "chunk_b")]
        doc, start, number = (longs(table[c]) for c in ("doc_id", "start", "number"))
        order = np.lexsort(keys[::-1])
        first = group_starts(*(k[order] for k in keys))
        size = np.cumsum((number + STRETCH)[order])
        batches = group_starts(size[first] // SORTED_BYTES)  # whole groups, about 1.5 MB at a time
        for rows in np.split(order, first[batches[1:]]) if len(order) else ():
            out += later_copies(keys[0][rows], doc[rows], start[rows], number[rows], table["context"].take(pa.array(rows)).to_pylist())
        if not out:
            return None
        doc, start, end = (np.array(x, np.int64) for x in zip(*out, strict=True))
        return pa.table({"doc_id": doc, "start": start, "end": end})

    schema = "hash long, chunk_a int, chunk_b int, doc_id long, start long, number int, context binary"
    contexts = map_batches(docs.join(wanted, "doc_id"), cut, schema)
    return map_partitions(contexts.repartition("hash", "chunk_a", "chunk_b"), compare, "doc_id long, start long, end long").union(whole)


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier, in a smaller doc_id or the same document.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` (the bytes left) for every document.
    Strings are judged on the input and never span documents. A null text is empty. Documents without an
    id are returned whole and not searched; rows that repeat an id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = texts.filter("doc_id is not null")
    spans = repeated_ranges(known).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def remove(batch: pa.RecordBatch) -> pa.Table:
        rows = []
        for text, own in zip(as_bytes(batch["text"]), batch["spans"].to_pylist(), strict=True):
            kept, at, gone, n = [], 0, 0, 0
            for s in sorted((x["start"], x["end"]) for x in own or ()):
                if s[0] > at or not n:
                    kept.append(text[at : s[0]])
                    n, gone, at = n + 1, gone + s[1] - s[0], s[1]
                elif s[1] > at:
                    gone, at = gone + s[1] - at, s[1]
            left = b"".join([*kept, text[at:]])
            rows.append((len(text), gone, n, hashlib.sha256(left).hexdigest(), left))
        return pa.table([batch["doc_id"], *map(pa.array, zip(*rows, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    unknown = texts.filter("doc_id is null").withColumn("spans", F.lit(None).cast("array<struct<start:long,end:long>>"))
    # Spark keeps redundant aliases in a union's first part only. In the second, this join's shuffle of the
    # texts is planned just like that of the search, so both read the same one.
    return map_batches(unknown.union(known.join(spans, "doc_id", "left")), remove, schema)


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated 100-byte strings."""
    return drop_repeated_bytes(read(spark, sf_dir, "documents")).drop("kept")
