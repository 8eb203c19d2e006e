"""Token files, tokenizer alignment and ranked search against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from newsrate.llm import alignment, search, token_files

WORDS = "the market rose after Zürich's bank said 12,000 shares of 株式 were sold; it's naïve \n to\tsell I'LL".split(" ")
ODD = [
    None, "", " ", "  two  spaces ", "end ", " start", "a\n\n b", "\x00 \x7f", "▁ sign", "<s> </s> <unk> <|endoftext|>", "<|startoftext|>x", "é ́e ﬁ",
    "ΣΑΣ ΟΔΟΣ", "x" * 5000, " " * 300, "🙂🙃 ​  ﻿",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ODD + [" ".join(rng.choices(WORDS, k=rng.randint(1, 200))) for _ in range(60)] + ["the market"] * 30


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Texts under ids in no order, one row twice, and one without an id; with a column that the jobs also use."""
    rows = [((i * 37) % 1000, t, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], (None, "no id", 1)], "doc_id long, text string, n long").repartition(5)


def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_every_job_takes_an_empty_table(spark, docs, tmp_path):
    empty, queries = docs.limit(0), spark.createDataFrame([(1, "market")], "item_id long, text string")
    token_files.write_token_files(empty, str(tmp_path / "tokens"))
    assert token_files.read_token_files(spark, str(tmp_path / "tokens")).count() == 0
    assert alignment.align_tokenizers(empty).count() == 0
    assert search.search(empty, queries).count() == search.search(docs, queries.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_packed_ids_are_read_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000, dtype=np.uint64)
    words = token_files.pack(ids, bits)
    assert len(words) == 16 * bits
    for start, stop in ((0, 1000), (0, 0), (63, 65), (333, 777), (999, 1000)):
        assert token_files.unpack(words, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_token_files_come_back_in_order(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "IDS_PER_FILE", 500)
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs, folder)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    encode = tokenizer("word_bpe_49k.json").encode
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    start = 0
    for r, row in zip(got, rows, strict=True):
        ids = np.array([*encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(r) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_are_learned_anew_when_the_memory_is_full(texts, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, texts = token_files.WordEncoder(path), [t or "" for t in texts]
    monkeypatch.setattr(token_files, "MEMO_SIZE", 20)
    for _ in range(2):
        assert list(encoder.encode(texts)) == [np.array(tokenizer("word_bpe_49k.json").encode(t).ids, "<u4").tobytes() for t in texts]


def test_a_word_is_encoded_once_whatever_marks_follow_it():
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    simple, given = encoder.simple, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            given.extend(w for t in texts for w in t.split(" "))
            return simple.encode_batch_fast(texts, **options)

    encoder.simple = Recorder()
    text = "market market, Market. market?! MARKET..."
    assert list(encoder.encode([text])) == [np.array(tokenizer("word_bpe_49k.json").encode(text).ids, "<u4").tobytes()]
    assert given.count("market") == 1


def test_one_document_of_a_mapped_file(spark, tmp_path):
    folder = tmp_path / "tokens"
    token_files.write_token_files(spark.createDataFrame([(7, "a b c"), (3, "market shares")], "doc_id long, text string").coalesce(1), str(folder))
    files = [token_files.TokenFile(np.memmap(p, np.uint8)) for p in folder.glob("part-*") if p.stat().st_size]
    found = {int(i): f.document(k).tolist() for f in files for k, i in enumerate(f.doc_ids)}
    assert found[3] == [*tokenizer("word_bpe_49k.json").encode("market shares").ids, 1] and len(found) == 2


def byte_level(token: str) -> bytes:
    """The bytes that a byte-level token stands for: printable ones as themselves, the others from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return bytes(table[c] for c in token)


def aligned_by_walking(text: str | None, a: Tokenizer, b: sentencepiece.SentencePieceProcessor):
    """Groups and links of one text, by walking over both lists of tokens."""
    if not text:
        return [], []
    encoded, ids = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    first = [(i, byte_level(t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
    second = [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in ids]
    if not b"".join(t for _, t in first) == b"".join(t for _, t in second) == (" " + text).encode():
        return [], []
    owners = [[i for i, t in side for _ in t] for side in (first, second)]
    places = [[k for k, (_, t) in enumerate(side) for _ in t] for side in (first, second)]
    overlaps = dict.fromkeys(zip(*places, strict=True))
    links = [(first[i][0], second[j][0]) for i, j in overlaps]
    assert len(owners[0]) == len(owners[1])
    groups, left, right = [], [], []
    for k, (i, j) in enumerate(zip(*places, strict=True)):
        if i not in left:
            left.append(i)
        if j not in right:
            right.append(j)
        if all(k + 1 == len(p) or p[k + 1] != p[k] for p in places):
            groups.append((left, right))
            left, right = [], []
    return [([first[i][0] for i in x], [second[j][0] for j in y]) for x, y in groups], links


def test_tokenizers_align_as_a_walk_over_their_tokens(docs, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 3000)
    a, b = tokenizer("byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    a.encode_special_tokens = True
    rows = [(r.doc_id, *aligned_by_walking(r.text, a, b)) for r in docs.collect()]
    counts = Counter(pair for _, _, links in rows for pair in set(links))
    most: dict[int, int] = {}
    for (i, _), n in counts.items():
        most[i] = max(n, most.get(i, 0))
    want = []
    for doc_id, groups, links in rows:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        n_a, n_b = (sum(len(g[k]) for g in groups) for k in range(2))
        best = sum(counts[p] == most[p[0]] for p in links)
        want.append((doc_id, n_a, n_b, len(groups), len(links), best, sum(counts[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in alignment.align_tokenizers(docs).collect())
    assert sum(not groups for _, groups, _ in rows) == 3  # null, empty, and the sign that stands for a space


@pytest.mark.parametrize("block", [search.QUERY_BYTES, 20])
def test_ranks_match_scores_of_all_documents(spark, docs, monkeypatch, block):
    monkeypatch.setattr(search, "QUERY_BYTES", block)
    monkeypatch.setattr(search, "FIRST_VISIT", 4)
    queries = [(1, "The market market"), (2, "株式 naïve, shares"), (3, None), (4, "nothing-found"), (5, "it S 12"), (5, "it S 12")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    rows = [(r.doc_id, Counter(t.translate(lower) for t in pattern.findall(r.text or ""))) for r in docs.collect()]
    total, n = sum(sum(c.values()) for _, c in rows), sum(bool(c) for _, c in rows)
    df = Counter(t for _, c in rows for t in c)
    want = set()
    for item, text in dict(queries).items():
        scores = []
        for doc_id, held in rows:
            m = 75 + 25 * sum(held.values()) * n // total
            terms = [t.translate(lower) for t in pattern.findall(text or "")]
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * m)) for t in terms if held[t])
            scores.append((-score, doc_id is None, doc_id))
        want |= {(item, rank, doc_id, -s) for rank, (s, _, doc_id) in enumerate(sorted(scores)[:20], 1) if s}
    got = search.search(docs, spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
