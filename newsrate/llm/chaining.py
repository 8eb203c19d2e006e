"""Fuzzy repeated passages: shared word seeds, chained in order with gap costs and aligned."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrate.llm.common import as_bytes, group_starts, longs, map_batches, map_partitions, read, shuffle_partitions
from newsrate.llm.seeds import gram_hashes, mixed, window_minima
from newsrate.llm.simhash import LOWER
from newsrate.llm.toxicity import maximal_segments
from newsrate.session import cut_lineage, ship_package

SEED_WORDS = 5
WINDOW = 16
MARGIN = 64  # words before and after a chain that are aligned with it
BAND = 16  # words by which an alignment may leave the chain's own shifts
JOINED = 2 * WINDOW + SEED_WORDS  # seeds of equal shift up to so many words apart are one run
CODE_BYTES = 3
CELLS = 4_000_000  # bounds the arrays of alignments made together
ANCHORS = 10_000  # repeated anchors whose windows are compared together, more only where they are equal
COMPARED = 500_000  # bounds the arrays of windows compared in one step
SCANNED_BYTES = 1_000_000  # of texts whose seeds are found together
LINKED_BYTES = 4_000_000  # of seeds or anchors that are linked together, more only where they are equal
ALIGNED = 2_000  # pairs of texts whose shared words are counted together
SPANS_TO_SEND = 500_000  # documents to shorten whose spans are sent to every task, under 100 MB
MIN_WORDS = 50
MIN_IDENTITY = 0.8
SEED = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("at", "<i4")])
LINK = np.dtype([("doc_id", "<i8"), ("at", "<i4"), ("source_doc_id", "<i8"), ("source_at", "<i4")])
SEEDS, WINDOWS, LINKED = range(3)  # what a packed row holds
CHAINS = "doc_id long, source_doc_id long, first int, last int, low int, high int"
PASSAGES = "doc_id long, first_word int, n_words int, source_doc_id long, source_first_word int, identity double"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def anchor_type(length: int) -> np.dtype:
    """A seed with four-bit codes of all words that share a window of ``length`` words with it; 0 is outside the text."""
    return np.dtype([*((n, SEED[n]) for n in SEED.names), ("around", "u1", length - SEED_WORDS // 2)])


def as_bytes_side_by_side(rows: np.ndarray) -> bytes:
    """Records as all their first bytes, then all their second bytes and so on, which compresses better."""
    return np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1).T.tobytes()


def as_records(data: bytes, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T).view(kind)[:, 0]


def seeds(ids: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The chosen five-word seeds of some documents, and the anchors of their windows of ``length`` words.

    Any 20 equal words in a row of two documents hold a seed chosen in both. Each two seeds in a row count as one more
    seed. A window's anchor is its seed of smallest hash, so equal windows have equal anchors.
    """
    words = [t.translate(LOWER).split() for t in texts]
    pad = max(WINDOW + SEED_WORDS, length)  # so that no window reaches into another document
    sizes = np.array([len(w) for w in words])
    starts = pad + np.cumsum(sizes + pad) - sizes - pad
    codes = np.zeros(int(sizes.sum()) + pad * (len(words) + 1), np.uint64)
    owner = np.full(len(codes), -1)
    for i, (w, s) in enumerate(zip(words, starts.tolist(), strict=True)):
        codes[s : s + len(w)] = np.fromiter(map(crc32, w), np.uint64, len(w))
        owner[s : s + len(w)] = i
    hashes = gram_hashes(codes, SEED_WORDS)
    whole = (owner >= 0) & (np.roll(owner, 1 - SEED_WORDS) == owner)
    hashes[~whole] = ~np.uint64(0)
    chosen = np.unique(window_minima(hashes, WINDOW))
    inside = np.flatnonzero((owner[: 1 - length] >= 0) & (owner[: 1 - length] == owner[length - 1 :]))
    anchors = np.unique(window_minima(hashes, length - SEED_WORDS + 1)[inside])
    out = []
    for at, kind in ((chosen[whole[chosen]], SEED), (anchors, anchor_type(length))):
        found = np.zeros(len(at), kind)
        found["hash"], found["doc"], found["at"] = hashes[at], ids[owner[at]], at - starts[owner[at]]
        out.append(found)
    own = out[0]
    pairs = own[:-1][own["doc"][:-1] == own["doc"][1:]].copy()
    pairs["hash"] = mixed((own["hash"][:-1] * np.uint64(3) + own["hash"][1:])[own["doc"][:-1] == own["doc"][1:]])
    small = np.where(owner >= 0, mixed(codes) % np.uint64(15) + np.uint64(1), np.uint64(0)).astype(np.uint8)
    around = small[anchors[:, None] + np.arange(SEED_WORDS - length, length + 1)]  # one word more, for an even number
    out[1]["around"] = around[:, ::2] | around[:, 1::2] << 4
    return np.concatenate([own, pairs]), out[1]


def link_to_first(found: np.ndarray) -> tuple[np.ndarray, pa.Table]:
    """Link every seed to its first document's; return the seeds of the first documents, and the links.

    Where documents hold a seed several times, the n-th occurrence is linked to the n-th.
    """
    found = found[np.lexsort((found["at"], found["doc"], found["hash"]))]
    starts = group_starts(found["hash"])
    first = np.repeat(starts, np.diff(np.append(starts, len(found))))
    own = found["doc"] == found["doc"][first]
    by_doc = group_starts(found["hash"], found["doc"])
    sizes = np.diff(np.append(by_doc, len(found)))
    rank = np.arange(len(found)) - np.repeat(by_doc, sizes)
    in_first = sizes[np.searchsorted(by_doc, first)]
    a, b = found[~own], found[(first + np.minimum(rank, in_first - 1))[~own]]
    columns = {"doc_id": a["doc"], "at": a["at"], "source_doc_id": b["doc"], "source_at": b["at"]}
    return found[own], pa.table({k: pa.array(np.ascontiguousarray(v)) for k, v in columns.items()})


def link_windows(found: np.ndarray, length: int) -> tuple[np.ndarray, pa.Table]:
    """Link every window of ``length`` words to the first document that holds it whole.

    Returns the anchors with a window that no earlier document holds, and the links: the first and
    last seed of the words that two documents share around an anchor.
    """
    found = found[np.lexsort((found["at"], found["doc"], found["hash"]))]
    starts = group_starts(found["hash"])
    sizes = np.diff(np.append(starts, len(found)))
    several = np.repeat(found["doc"][starts] != found["doc"][starts + sizes - 1], sizes)
    kept, rows = [found[~several]], np.flatnonzero(several)
    n = length - SEED_WORDS + 1
    links = [np.zeros((0, 4), np.int64)]
    groups = group_starts(found["hash"][rows])
    cuts = groups[group_starts(groups // ANCHORS)]  # whole groups, in parts of bounded size
    for own in np.split(found[rows], cuts[1:]) if len(rows) else ():
        around, docs = np.stack([own["around"] & 15, own["around"] >> 4], 2).reshape(len(own), -1)[:, : 2 * length - SEED_WORDS], own["doc"]
        parts = np.split(around, range(COMPARED // (2 * length) + 1, len(own), COMPARED // (2 * length) + 1))
        keys = np.concatenate([gram_hashes(x.ravel(), length).reshape(len(x), -1)[:, :n] for x in parts]) + mixed(np.arange(n, dtype=np.uint64))
        keys += own["hash"][:, None]  # only windows with the same anchor are compared
        whole = (around[:, :n] > 0) & (around[:, length - 1 :] > 0)
        new, pairs, step = np.zeros(len(own), bool), [np.zeros(0, np.int64)], COMPARED // len(own) + 1
        for place in range(0, n, step):  # equal windows have their anchor at the same place
            row, k = np.nonzero(whole[:, place : place + step])
            key = keys[row, place + k]
            order = np.argsort(key, kind="stable")
            row, key = row[order], key[order]
            starts = group_starts(key)
            first = np.repeat(starts, np.diff(np.append(starts, len(key))))
            by_doc = group_starts(key, docs[row])
            sizes = np.diff(np.append(by_doc, len(key)))
            rank = np.arange(len(key)) - np.repeat(by_doc, sizes)  # the n-th occurrence is linked to the n-th
            holder = row[first + np.minimum(rank, sizes[np.searchsorted(by_doc, first)] - 1)]
            earlier = docs[holder] != docs[row]
            new[row[~earlier]] = True
            pairs.append(np.unique(row[earlier] * len(own) + holder[earlier]))
        kept.append(own[new])
        a, b = np.divmod(np.unique(np.concatenate(pairs)), len(own))
        left, right = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for x in range(0, len(a), COMPARED // length + 1):
            some = slice(x, x + COMPARED // length + 1)
            equal = (around[a[some]] == around[b[some]]) & (around[a[some]] > 0)
            left[some] = np.logical_and.accumulate(equal[:, n - 2 :: -1], 1).sum(1)
            right[some] = np.logical_and.accumulate(equal[:, n - 1 :], 1).sum(1) - SEED_WORDS
        # Of several places in one source, those that share no more words than another are left out.
        order = np.lexsort((-right, -left, docs[b], a))
        a, b, left, right = a[order], b[order], left[order], right[order]
        group = np.cumsum(np.append(0, (a[1:] != a[:-1]) | (docs[b][1:] != docs[b][:-1]))[: len(a)]) * 4 * length
        new = np.append(True, np.diff(np.maximum.accumulate(group + right)) > 0)[: len(a)]
        a, b, left, right = a[new], b[new], left[new], right[new]
        links += [np.stack([docs[a], own["at"][a] + x, docs[b], own["at"][b] + x], 1) for x in (-left, right)]
    doc, at, source, source_at = np.concatenate(links).T
    columns = {"doc_id": doc, "at": at.astype(np.int32), "source_doc_id": source, "source_at": source_at.astype(np.int32)}
    return np.concatenate(kept), pa.table({k: pa.array(np.ascontiguousarray(v)) for k, v in columns.items()})


def link_in_shares(found: np.ndarray, by: np.ndarray, link: Callable[[np.ndarray], tuple[np.ndarray, pa.Table]]) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """What ``link`` returns for each share of ``found``. Seeds of equal hash have an equal ``by`` and so meet in one share."""
    shares = found.nbytes // LINKED_BYTES + 1
    own = by % np.uint64(shares)
    for k in range(shares):
        yield link(found[own == k])


def seed_links(docs: DataFrame, length: int = MIN_WORDS) -> DataFrame:
    """Each repeated seed with its occurrence in the document of smallest id that holds it, packed by document: ``part, data``.

    An early document may hold the seeds but only a part of the passage. So two seeds in a row are also linked to the
    first document that holds both in a row, which joins parts that different documents hold. And seeds at the ends of
    repeated windows of ``length`` words are linked to the first document that holds the whole window.

    Seeds travel packed, one row for each batch and shuffle partition. Repeats within a batch are
    linked there and only the first document's go on, so a passage that very many documents share
    stays spread.
    """
    parts = shuffle_partitions(docs.sparkSession)
    linkers = {SEEDS: link_to_first, WINDOWS: lambda found: link_windows(found, length)}

    def gather(batch: pa.RecordBatch) -> pa.Table:
        ids, texts = longs(batch["doc_id"]), batch["text"]
        upto = np.cumsum(longs(pc.fill_null(pc.binary_length(texts), 0)), dtype=np.int64) // SCANNED_BYTES
        cuts = [*group_starts(upto), len(texts)]
        scanned = [seeds(ids[a:b], as_bytes(texts[a:b]), length) for a, b in zip(cuts, cuts[1:], strict=False)]
        whole = [np.concatenate(x) for x in zip(*scanned, strict=True)]
        del scanned
        packed = []
        for kind in (WINDOWS, SEEDS):
            found, local = whole.pop(), []
            for first, links in link_in_shares(found, found["hash"] % np.uint64(parts), linkers[kind]):
                part = (first["hash"] % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                packed += [(p, kind, as_bytes_side_by_side(first[order[a:b]])) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
                local += [links] if links.num_rows else []
            # Local links go along to any partition, packed as well.
            packed += [(int(longs(local[0]["doc_id"])[0]) % parts, LINKED, _frame(pa.concat_tables(local)))] if local else []
        part, kind, data = zip(*packed, strict=True) if packed else ((), (), ())
        return pa.table({"part": pa.array(part, pa.int32()), "kind": pa.array(kind, pa.int32()), "data": pa.array(data, pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        found: tuple[list[bytes], ...] = [], [], []
        for kind, data in zip(table["kind"].to_pylist(), table["data"].to_pylist(), strict=True):
            found[kind].append(data)
        out = [pa.ipc.open_stream(x).read_all() for x in found[LINKED]]
        for kind, record in ((SEEDS, SEED), (WINDOWS, anchor_type(length))):
            if found[kind]:
                met = np.concatenate([as_records(x, record) for x in found[kind]])
                out += [links for _, links in link_in_shares(met, met["hash"] // np.uint64(parts), linkers[kind])]
        found_links = pa.concat_tables(out)
        links = np.zeros(found_links.num_rows, LINK)
        for name in LINK.names:
            links[name] = longs(found_links[name])
        part = links["doc_id"] % parts
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        rows = [(p, as_bytes_side_by_side(links[order[a:b]])) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
        part, data = zip(*rows, strict=True) if rows else ((), ())
        return pa.table({"part": pa.array(part, pa.int32()), "data": pa.array(data, pa.binary())})

    packed = map_batches(docs, gather, "part int, kind int, data binary")
    return map_partitions(packed.repartitionById(parts, F.col("part")), meet, "part int, data binary").repartitionById(parts, F.col("part"))


def _frame(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def diagonal_runs(doc: np.ndarray, at: np.ndarray, source: np.ndarray, source_at: np.ndarray) -> np.ndarray:
    """Join links of equal shift that lie close into runs: rows of doc, source, start, end, source start, words in seeds.

    Sorted by doc, source and start.
    """
    shift = source_at.astype(np.int64) - at
    order = np.lexsort((at, shift, source, doc))
    doc, at, source, shift = doc[order], at[order].astype(np.int64), source[order], shift[order]
    apart = np.diff(at, prepend=at[0])
    new = np.ones(len(at), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (source[1:] != source[:-1]) | (shift[1:] != shift[:-1]) | (apart[1:] > JOINED)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    words = np.add.reduceat(np.where(new, SEED_WORDS, np.minimum(apart, SEED_WORDS)), first)
    out = np.stack([doc[first], source[first], at[first], at[last] + SEED_WORDS, at[first] + shift[first], words], 1)
    return out[np.lexsort((out[:, 2], out[:, 1], out[:, 0]))]


def best_chains(runs: np.ndarray, gap_cost: float = 0.05) -> list[tuple[int, int, int, int]]:
    """Chain runs of one pair of documents that follow each other in both: (start, end, least shift, greatest shift).

    A chain scores its words in seeds less ``gap_cost`` for each word skipped on either side. A Fenwick
    tree over the source positions holds the best chain that ends before any of them, so all runs are
    chained in n log n steps.
    """
    ends = np.unique(runs[:, 4] + runs[:, 3] - runs[:, 2])
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ends) + 1)
    starts, stops, sources, words = runs[:, 2].tolist(), runs[:, 3].tolist(), runs[:, 4].tolist(), runs[:, 5].tolist()
    slot_from = np.searchsorted(ends, runs[:, 4], "right").tolist()
    slot_own = (np.searchsorted(ends, runs[:, 4] + runs[:, 3] - runs[:, 2]) + 1).tolist()
    waiting = sorted(range(len(runs)), key=stops.__getitem__)
    score, back, done = [0.0] * len(runs), [-1] * len(runs), 0
    for i in range(len(runs)):  # by start
        while done < len(runs) and stops[waiting[done]] <= starts[i]:
            j = waiting[done]
            value = score[j] + gap_cost * (stops[j] + sources[j] + stops[j] - starts[j])
            k = slot_own[j]
            while k <= len(ends):
                tree[k] = max(tree[k], (value, j))
                k += k & -k
            done += 1
        best, k = (-np.inf, -1), slot_from[i]
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - gap_cost * (starts[i] + sources[i])
        score[i], back[i] = (words[i] + gain, best[1]) if gain > 0 else (float(words[i]), -1)
    out, used = [], [False] * len(runs)
    for i in sorted(range(len(runs)), key=lambda x: -score[x]):
        if not used[i]:
            end, shifts = stops[i], []
            while True:
                used[i] = True
                shifts.append(sources[i] - starts[i])
                if back[i] < 0 or used[back[i]]:
                    break
                i = back[i]
            out.append((starts[i], end, min(shifts), max(shifts)))
    return out


def join_chains(chains: list[tuple[int, int, int, int]]) -> list[list[int]]:
    """Join chains whose surroundings overlap in both documents, so that no passage is aligned twice."""
    out: list[list[int]] = []
    for start, end, low, high in sorted(chains):
        if out and start - out[-1][1] <= 2 * MARGIN and low - out[-1][3] <= 2 * BAND and out[-1][2] - high <= 2 * BAND:
            own = out[-1]
            own[1:] = max(own[1], end), min(own[2], low), max(own[3], high)
        else:
            out.append([start, end, low, high])
    return out


def align_in_band(a: list[np.ndarray], b: list[np.ndarray], width: int) -> np.ndarray:
    """For each word of every a[x], the place in b[x] of the equal word it is aligned with, else -1.

    Word i can meet the words i to i + width - 1 of b[x]. An equal pair scores 2; unequal pairs and
    skipped words on either side cost 1. All texts are aligned in step, row by row.
    """
    n = max(map(len, a))
    left, right = np.full((n, len(a)), -2, np.int32), np.full((n + width - 1, len(a)), -1, np.int32)
    for x, (u, v) in enumerate(zip(a, b, strict=True)):
        left[: len(u), x], right[: min(len(v), len(right)), x] = u, v[: len(right)]
    number = np.int16 if 2 * (n + width) < 2**15 else np.int32
    steps = np.arange(width, dtype=number)[:, None]
    score = np.zeros((width, len(a)), number)
    came, kind = np.zeros((n, width, len(a)), number), np.zeros((n, width, len(a)), np.uint8)
    for i in range(n):
        equal = left[i] == right[i : i + width]
        best = score + equal * number(3) - number(1)
        skip = score[1:] - number(1) > best[:-1]  # this word of a has no partner
        np.maximum(best[:-1], score[1:] - number(1), out=best[:-1])
        kind[i] = equal
        kind[i, :-1][skip] = 2
        best += steps
        score = np.maximum.accumulate(best, 0)
        np.maximum.accumulate((best == score) * steps, 0, out=came[i])  # after words of b without partner
        score = score - steps
    out, rows, at = np.full((len(a), n), -1), np.arange(len(a)), score.argmax(0)
    for i in range(n - 1, -1, -1):
        at = came[i, at, rows].astype(np.int64)
        how = kind[i, at, rows]
        out[:, i] = np.where(how == 1, i + at, -1)
        at += how == 2
    return out


def hopeful(a: list[np.ndarray], b: list[np.ndarray], min_words: int, min_identity: float) -> np.ndarray:
    """The x for which a[x] may hold a close stretch of b[x], by the words they share in any order.

    A stretch of q to q + 1 times ``min_words`` words holds q windows of that size side by side, one of
    which has at most a q-th of the unequal words: never more than twice the share allowed.
    """
    keys = [np.concatenate(s).astype(np.int64) + (np.repeat(np.arange(len(s)), [len(x) for x in s]) << 8 * CODE_BYTES) for s in (a, b)]
    shared = np.append(0, np.cumsum(np.isin(*keys)))
    owner = keys[0] >> 8 * CODE_BYTES
    if len(owner) < min_words:
        return np.zeros(0, np.int64)
    enough = shared[min_words:] - shared[:-min_words] >= min_words * (2 * min_identity - 1) - 1e-6
    return np.unique(owner[: len(enough)][enough & (owner[: len(enough)] == owner[min_words - 1 :])])


def close_stretches(equal: np.ndarray, min_words: int, min_identity: float) -> list[tuple[int, int]]:
    """The longest stretches of enough words, enough of them equal, that begin and end with an equal word.

    Stretches end where more unequal than equal words follow.
    """
    at, out = np.flatnonzero(equal).tolist(), []
    parts = [(a, b) for a, b, _ in maximal_segments(at, [1.0] * len(at), -1.0)]
    while parts:
        a, b = parts.pop()
        if b - a < min_words:
            continue
        own = equal[a:b]
        total = np.append(0, np.cumsum(own - min_identity))
        ahead = np.maximum.accumulate(np.where(np.append(False, own), total, -np.inf)[::-1])[::-1]
        size = np.where(own, np.searchsorted(-ahead, 1e-6 - total[:-1], "right") - 1 - np.arange(len(own)), 0)
        start = int(size.argmax())
        if size[start] >= min_words:
            end = start + int(size[start])
            out.append((a + start, a + end))
            parts += [(a, a + start), (a + end, b)]
    return sorted(out)


def word_codes(docs: DataFrame) -> DataFrame:
    """``id, codes``: the words of each document as codes of three bytes."""

    def run(batch: pa.RecordBatch) -> pa.Table:
        found = []
        for text in as_bytes(batch["text"]):
            words = text.translate(LOWER).split()
            codes = np.fromiter(map(crc32, words), "<u4", len(words))
            found.append(codes.view(np.uint8).reshape(-1, 4)[:, :CODE_BYTES].tobytes())
        return pa.table({"id": batch["doc_id"], "codes": pa.array(found, pa.binary())})

    return map_batches(docs, run, "id long, codes binary")


def _codes(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // CODE_BYTES, 4), np.uint8)
    out[:, :CODE_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, CODE_BYTES)
    return out.view("<i4")[:, 0]


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY) -> DataFrame:
    """Passages that also stand, exactly or nearly, in a document of smaller id.

    Returns ``doc_id, first_word, n_words, source_doc_id, source_first_word, identity``, one row for
    each passage of at least ``min_words`` words of which at least ``min_identity`` equal the source's, in
    order. Words are runs of anything but ASCII white space, A-Z in lower case. Null and short texts
    have none; rows without an id are ignored, and rows that repeat an id count as one document.

    Shared seeds are chained, and every chain is aligned with the source's words, in its gaps and up to
    ``MARGIN`` words (or ``min_words``, if more) on either side. A passage without any shared seed is not found. Nor is one
    made up of parts that earlier documents hold, if it differs from its whole source just where these parts meet.
    """
    known = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    margin = max(MARGIN, min_words)

    def chain(table: pa.Table) -> pa.Table:
        links = np.concatenate([as_records(x, LINK) for x in table["data"].to_pylist()])
        runs = diagonal_runs(*(links[name] for name in LINK.names))
        starts = group_starts(runs[:, 0], runs[:, 1])
        out = []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(runs)], strict=True):
            doc, source, start, end, source_start, _ = runs[a].tolist()
            shift = source_start - start
            found = join_chains(best_chains(runs[a:b])) if b - a > 1 else [(start, end, shift, shift)]
            out += [(doc, source, max(0, x - margin), y + margin, low - BAND, high + BAND) for x, y, low, high in found]
        doc, source, first, last, low, high = np.array(out).T
        narrow = {k: v.astype(np.int32) for k, v in {"first": first, "last": last, "low": low, "high": high}.items()}
        return pa.table({"doc_id": doc, "source_doc_id": source, **narrow})

    def align(batch: pa.RecordBatch) -> pa.Table | None:
        a, b = ([_codes(x) for x in batch[c].to_pylist()] for c in ("words", "source_words"))
        doc, source, first, low, high = (longs(batch[c]) for c in ("doc_id", "source_doc_id", "first", "low", "high"))
        rows = hopeful(a, b, min_words, min_identity)
        before = np.maximum(0, -(first + low))  # places before the source's first word
        b = [np.append(np.full(k, -1, np.int32), x) for k, x in zip(before.tolist(), b, strict=True)]
        width, size = high - low + 1, np.array([len(x) for x in a])
        out, rows = [], rows[np.lexsort((size[rows], width[rows]))].tolist()
        while rows:
            n, w, own = 0, 0, []
            while rows and (not own or max(n, size[rows[-1]]) * max(w, width[rows[-1]]) * (len(own) + 1) <= CELLS):
                n, w = max(n, size[rows[-1]]), max(w, width[rows[-1]])
                own.append(rows.pop())
            places = align_in_band([a[r] for r in own], [b[r] for r in own], int(w))
            equal = places >= 0
            for x in np.flatnonzero(equal.sum(1) >= min_words * min_identity - 1e-6).tolist():
                r = own[x]
                for start, end in close_stretches(equal[x], min_words, min_identity):
                    at = first[r] + low[r] + places[x, start]
                    out.append((doc[r], first[r] + start, end - start, source[r], at, float(equal[x, start:end].mean())))
        if not out:
            return None
        doc, start, n, source, at, identity = zip(*out, strict=True)
        return pa.table({"doc_id": doc, "first_word": pa.array(start, pa.int32()), "n_words": pa.array(n, pa.int32()), "source_doc_id": source, "source_first_word": pa.array(at, pa.int32()), "identity": identity})

    codes = word_codes(known)
    part = lambda start, end: F.expr(f"substring(codes, {CODE_BYTES} * ({start}) + 1, {CODE_BYTES} * (({end}) - ({start})))")
    chains = map_partitions(seed_links(known, max(min_words, SEED_WORDS)), chain, CHAINS)
    own = chains.join(codes, F.col("doc_id") == F.col("id")).select("doc_id", "source_doc_id", "first", "low", "high", part("first", "last").alias("words"))
    source_words = part("greatest(0, first + low)", f"greatest(0, first + high + length(words) div {CODE_BYTES})")
    both = own.join(codes, F.col("source_doc_id") == F.col("id")).select("doc_id", "source_doc_id", "first", "low", "high", "words", source_words.alias("source_words"))
    return map_batches(both, align, PASSAGES, ALIGNED).distinct()


def repeated_document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All passages of 50 or more words that repeat an earlier document's, at least four in five words alike."""
    return repeated_passages(read(spark, sf_dir, "documents"))


def cut_words(text: str | None, spans: list[tuple[int, int]]) -> str:
    """The text without the words of ``spans`` (first word, number of words) and the white space after them."""
    data = (text or "").encode()
    found = [m.start() for m in WORD.finditer(data)] + [len(data)]
    gone = np.zeros(len(found), bool)
    for first, n in spans:
        gone[first : first + n] = True
    out, keep_from = [], 0
    for a, b in zip(*(np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0) == s).tolist() for s in (1, -1)), strict=True):
        out.append(data[keep_from : found[a]])
        keep_from = found[min(b, len(found) - 1)]
    return b"".join([*out, data[keep_from:]]).decode()


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without passages that an earlier document holds; documents left without words go."""
    ship_package(docs.sparkSession)
    spans = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words")).alias("_spans"))
    spans = cut_lineage(spans)
    if spans.count() <= SPANS_TO_SEND:
        spans = F.broadcast(spans)  # so that no text moves

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, [(s["first_word"], s["n_words"]) for s in own]) for t, own in zip(texts, spans, strict=True)])

    joined = docs.join(spans, "doc_id", "left")
    whole = joined.filter("_spans is null")
    shorter = joined.filter("_spans is not null").withColumn("text", cut(F.col("text").cast("string"), "_spans"))
    return whole.union(shorter.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))).select(docs.columns)
