"""Corpus jobs against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsrate.llm import archive, chaining, licenses, mixing, neighbours, packing, quality, simhash, suffixes, toxicity
from newsrate.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, taken long, fp long, component string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary documents, copies, a shared passage, and null, empty, short, very long and repeated texts."""
    shared = prose(1000, 80)
    texts = [prose(i, 60 + 10 * i) for i in range(12)]
    texts += [texts[3], texts[3], texts[4] + " end", prose(50, 30) + " " + shared, prose(51, 30) + "\n" + shared + "\n" + prose(52, 9)]
    texts += [None, "", " \n\t", "one", "a b c", "é" * 150 + " ñ", "x " * 3000, prose(60, 15_000), "#*$ " * 30, "<|endoftext|> a  b \n c"]
    rows = [(i, t, None, f"s{i % 4}" if i % 5 else None, None, 1, 2, "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: (r.text or "").encode() for r in docs.collect()}


def test_every_job_takes_an_empty_table_and_null_ids(spark, docs):
    empty = docs.limit(0)
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long")).limit(3)
    model = toxicity.PassageModel()
    jobs = [
        lambda d: toxicity.score(d, model), licenses.license_notices, packing.pack, suffixes.drop_repeated_bytes,
        mixing.mix, simhash.near_duplicates, quality.judge, chaining.repeated_passages,
    ]
    for job in jobs:
        assert job(empty).count() == 0
        assert job(nameless).count() in (0, 3)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in random.Random(1).sample(range(200), 200)]
    edges = spark.createDataFrame([*path, *((500, i) for i in range(501, 700)), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(201)} | {i: 500 for i in range(500, 700)}


def test_fingerprints_link_as_brute_force_says(spark, docs):
    got = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.component_id for r in got} == root


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_count_distances(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 2**63, 130, dtype=np.uint64)
    values[1:90] = values[0] ^ (np.uint64(1) << rng.integers(0, 64, 89, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 89, dtype=np.uint64))
    planes = simhash.bit_planes(values)
    mask = simhash.within(planes, np.arange(3), np.full(3, values[5]), radius)
    got = np.unpackbits(mask.view(np.uint8), bitorder="little")[:130]
    assert got.tolist() == (np.bitwise_count(values ^ values[5]) <= radius).astype(int).tolist()


def test_repeated_bytes_go_and_only_they(docs, texts):
    got = {r.doc_id: r for r in suffixes.drop_repeated_bytes(docs).collect()}
    seen: set[bytes] = set()
    for i, text in sorted(texts.items()):
        gone = np.zeros(len(text), bool)
        for s in range(len(text) - 99):
            if text[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(text[s : s + 100])
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        assert (got[i].n_removed, got[i].kept_sha256) == (int(gone.sum()), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("depth", [8, 20, 100])
def test_chosen_suffixes_are_sorted_and_equal_ones_numbered_alike(depth):
    text = bytes(random.Random(depth).choices(b"ab", k=300)) * 3 + b"a" * 300
    starts = np.arange(0, len(text) - depth, 3)
    order, number = suffixes.suffix_order(np.frombuffer(text, np.uint8), starts, depth)
    got = [text[i : i + depth] for i in order]
    assert sorted(order) == starts.tolist() and got == sorted(got)
    assert [a == b for a, b in zip(got, got[1:], strict=False)] == (number[1:] == number[:-1]).tolist()


def test_large_groups_are_split_without_losing_a_repeat(docs, monkeypatch):
    whole = {(r.doc_id, r.n_removed, r.kept_sha256) for r in suffixes.drop_repeated_bytes(docs).collect()}
    monkeypatch.setattr(suffixes, "MAX_GROUP", 1)
    assert {(r.doc_id, r.n_removed, r.kept_sha256) for r in suffixes.drop_repeated_bytes(docs).collect()} == whole


def test_shared_passages_are_found_and_cut(docs):
    found = {(r.doc_id, r.source_doc_id): r for r in chaining.repeated_passages(docs).collect()}
    assert {12, 13, 14, 16} <= {d for d, _ in found} and not any(d < 12 or s >= d for d, s in found)
    assert found[16, 15].first_word == 30 and found[16, 15].n_words == 80
    left = {r.doc_id: r.text for r in chaining.drop_repeated_passages(docs).collect()}
    assert 12 not in left and left[16].split() == (prose(51, 30) + " " + prose(52, 9)).split()


def test_passages_with_changed_and_added_words_are_aligned(spark):
    passage, long = prose(2000, 54).split(), prose(2001, 240).split()
    changed = [w if i not in (4, 50) else "changed" for i, w in enumerate(passage)]
    longer = [w for i, x in enumerate(long) for w in ([x, "added"] if i % 12 == 11 else [x])]
    texts = [passage, long, prose(2002, 30).split() + changed + prose(2003, 30).split(), prose(2004, 9).split() + longer[:-1]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = sorted(tuple(r)[:5] for r in chaining.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(2, 30, 54, 0, 0), (3, 9, 259, 1, 0)]


def test_a_passage_keeps_a_whole_source_behind_a_partial_one(spark):
    passage = prose(2010, 60).split()
    texts = [passage[:49] + prose(2011, 30).split(), prose(2012, 20).split() + passage, prose(2013, 40).split() + passage]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts, 1)]
    got = {tuple(r) for r in chaining.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(3, 40, 60, 2, 20, 1.0)}


@pytest.mark.parametrize("changed", [12, 20, 47])
def test_a_passage_whose_parts_are_known_keeps_its_source(spark, changed):
    passage = prose(2020, 60).split()
    near = [w if i != changed else "changed" for i, w in enumerate(passage)]
    texts = [passage[:30], passage[30:], passage, near]
    rows = [(i, " ".join(prose(2020 + i, 25).split() + t + prose(2030 + i, 25).split())) for i, t in enumerate(texts, 1)]
    got = {tuple(r)[:5] for r in chaining.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(4, 25, 60, 3, 25)}


def test_packing_keeps_every_token_and_leaves_no_gap(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = sorted(packing.pack(docs).collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text.decode(), add_special_tokens=False).ids, 2], "<u4")
        own = [r for r in rows if r.doc_id == i]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 1024 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024 and len(ends) <= -(-sum(ends.values()) // 1024) + 2


def test_sources_reach_their_targets(docs, texts):
    rows = mixing.mix(docs).collect()
    assert all(r.size == len(texts[r.doc_id].split()) and r.taken <= 3 * r.size for r in rows)
    sizes, taken, target = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (5, 2, 1, 5, 2), strict=True))
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        want = {s: 3 * sizes[s] if s in full else rest * w / sum(v for k, v in weights.items() if k not in full) for s, w in weights.items()}
        if not (over := {s for s in want if s not in full and want[s] > 3 * sizes[s]}):
            break
        full |= over
    assert target == pytest.approx(want) and taken == pytest.approx(want, abs=2)


def test_documents_without_an_id_stay_in_the_mix(spark):
    docs = spark.createDataFrame([(None, "a b c", "s"), (1, "d e f", "s")], "doc_id long, text string, source string")
    assert {r.text for r in mixing.repeat_documents(docs).collect()} == {"a b c", "d e f"}


def test_quality_measures(docs, texts):
    for r in quality.judge(docs).collect():
        words = texts[r.doc_id].split()
        places: dict[tuple, list[int]] = {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i : i + 5]), []).append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(words), len(repeated), len(b"".join(words).decode()))


def test_archived_records_come_back_whole(spark, tmp_path):
    page = "<p>é</p>" * 30
    rows = [(3, "u3", page), (1, "u1\r\nX: y", page), (2, "u2", "short"), (4, "u4", "short"), (5, None, None), (6, "u6", "")]
    folder = str(tmp_path / "archive")
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in archive.read_archive(spark, folder).withColumn("record", archive.record_bytes()).collect()}
    assert {i: bytes(r.payload).decode() for i, r in got.items()} == {i: h or "" for i, _, h in rows}
    assert (got[3].record_type, got[3].refers_to, got[1].record_type, got[4].record_type) == ("revisit", 1, "response", "response")
    for r in got.values():
        warc, rest = bytes(r.record).split(b"\r\n\r\n", 1)
        length = int(warc.rpartition(b"Content-Length: ")[2])
        assert warc.startswith(b"WARC/1.1\r\n") and rest[length:] == b"\r\n\r\n"
    assert spark.read.parquet(f"{folder}/payloads").count() == 3


def test_licence_notices_are_aligned(spark):
    rows = [(1, prose(1, 40) + " Released under the MIT\n License. " + prose(2, 9) + " Released under the MIT License."),
            (2, "licensed under the Apache software License, version 2.0"), (3, "the license under the table"), (4, None), (5, "")]
    got = sorted((r.doc_id, r.license, r.first_word) for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, "MIT", 40), (1, "MIT", 54), (2, "Apache-2.0", 0)]
    assert licenses.align("a b c d e".split(), "x a c b d e".split())[-2:] == [(3, 4), (4, 5)]


@pytest.mark.parametrize(("text", "license"), [
    ("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ("Licensed under CC BY-NC-ND 3.0", "CC-BY-NC-ND-3.0"),
    ("licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"),
    ("Licensed under the Mozilla Public License, version 2.0", "MPL-2.0"),
    ("// SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1"),
    ("# you can redistribute it and/or modify it under the terms of\n# the GNU Affero General Public License as published by\n"
     "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.", "AGPL-3.0"),
    ("This is unlike the MIT License.", None),
    ("Licensed under the Public License, version 2.0", None),
])
def test_licences_are_told_apart(text, license):
    notices = [licenses.Notice(*n) for n in licenses.all_notices()]
    found = licenses.scan(f"{prose(3, 30)} {text} {prose(4, 30)}", notices, licenses.MIN_COVERAGE)
    assert [x[0] for x in found] == ([license] if license else [])


def test_whole_licence_texts_are_told_apart():
    notices = [licenses.Notice(*n) for n in licenses.all_notices()]
    for license, text in licenses.TEXTS:
        plain = text.replace("{", "").replace("}", "")
        assert [x[:1] + x[3:] for x in licenses.scan(f"{prose(5, 30)} {plain} {prose(6, 30)}", notices, 0.85)] == [(license, 1.0)]


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 16))
    x[100:160] = x[5] + 0.1 * rng.standard_normal((60, 16))
    x[200:210] = x[6]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (904, [])]
    got = {r.vec_id: r for r in neighbours.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [got[i].n_links for i in range(300)] == links.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 905))


def test_tight_groups_that_fill_their_lists_are_linked(spark):
    rng = np.random.default_rng(4)
    centres = np.eye(16)[0], 0.93 * np.eye(16)[0] + (1 - 0.93**2) ** 0.5 * np.eye(16)[1]
    x = np.concatenate([c + 0.001 * rng.standard_normal((14, 16)) for c in centres])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = neighbours.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(27, 0)}


@pytest.fixture(scope="module")
def pairs_beside_a_large_group(spark):
    """1,500 near copies, and 2,500 pairs just above the threshold."""
    rng = np.random.default_rng(8)
    x = rng.standard_normal((2501, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = rng.standard_normal((2500, 32))
    aside -= (aside * x[:2500]).sum(1)[:, None] * x[:2500]
    partner = 0.905 * x[:2500] + (1 - 0.905**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1)[:, None]
    copies = x[2500] + 0.005 * rng.standard_normal((1500, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x[:2500], partner, copies]))]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)


@pytest.mark.parametrize("attempts", [4, 0])
def test_separate_pairs_are_found_beside_a_large_group(pairs_beside_a_large_group, monkeypatch, attempts):
    monkeypatch.setattr(neighbours, "GROUP", 8)  # as many planes as a table of half a million vectors has
    monkeypatch.setattr(neighbours, "ATTEMPTS", attempts)
    got = {r.vec_id: r for r in neighbours.near_duplicate_vectors(pairs_beside_a_large_group).collect()}
    linked = sum(got[i + 2500].component_id == i for i in range(2500))
    assert linked >= 0.97 * 2500 if attempts else linked == 2500
    assert all(got[i].n_links >= 1499 for i in range(5000, 6500))


def test_a_vector_just_below_the_threshold_joins_no_group(spark):
    rows = [(1, [0.89995, (1 - 0.89995**2) ** 0.5, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [0.99, 0.0, -(1 - 0.99**2) ** 0.5])]
    got = neighbours.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.component_id, r.kept) for r in got) == [(1, 1, True), (2, 2, True), (3, 2, False)]


def test_segments_are_maximal():
    assert toxicity.maximal_segments([0, 1, 5], [2.0, 3.0, 1.0], -0.5) == [(0, 2, 5.0), (5, 6, 1.0)]
    assert toxicity.maximal_segments([0, 2], [2.0, 3.0], -0.5) == [(0, 3, 4.5)]


def test_every_toxic_passage_is_listed():
    """The words stand in for insults, and are made up for the test."""
    model = toxicity.PassageModel(scores=toxicity.TokenScores({w: (3.0, 9.0) for w in ("bada", "badb", "badc", "badd")}))
    passage, filler = "bada badb badc badd".split(), [f"w{i}" for i in range(200)]
    once, twice = filler + passage + filler, filler + passage + filler + passage + filler
    one, spans = toxicity._evidence(" ".join(once), model)
    two, both = toxicity._evidence(" ".join(twice), model)
    assert [(p["first_token"], p["n_tokens"]) for p in spans] == [(200, 4)]
    assert [(p["first_token"], p["n_tokens"]) for p in both] == [(200, 4), (404, 4)] and two == pytest.approx(one, abs=0.5)
    apart = [w for bad in passage for w in [bad, *filler]] + passage
    assert [(p["first_token"], p["n_tokens"]) for p in toxicity._evidence(" ".join(apart), model)[1]] == [(804, 4)]
    assert toxicity._evidence(" ".join(["bada"] * 50), model)[1] == []  # one word, however often


def test_toxicity_on_documents_held_out(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    held = toxicity.toxic_documents(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = held.select("predicted", "toxic").collect()
    caught = sum(r.predicted and r.toxic for r in rows)
    assert caught >= 0.85 * sum(r.toxic for r in rows) and sum(r.predicted and not r.toxic for r in rows) <= 0.02 * len(rows)


def test_a_line_repeated_everywhere_takes_little_memory(monkeypatch):
    line = prose(2100, 40) + " "
    texts = [(line * 12 + prose(2200 + i, 20)).encode() for i in range(5000)]
    anchors = chaining.seeds(np.arange(5000), texts, 50)[1]
    tracemalloc.start()
    first, links = chaining.link_windows(anchors, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
    monkeypatch.setattr(chaining, "COMPARED", 10**9)
    again = chaining.link_windows(anchors, 50)
    assert np.array_equal(first, again[0]) and links.equals(again[1]) and links.num_rows


def test_a_long_repeat_is_passed_on_as_one_range(spark):
    docs = spark.createDataFrame([(1, f"{prose(2300, 600)} " * 4)], "doc_id long, text string")
    assert 0 < suffixes.repeated_ranges(docs).count() < 20


def test_search_and_removal_of_repeats_share_one_shuffle_of_the_texts(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # tables this small would be broadcast
    try:
        left = suffixes.deduplicated_documents(spark, str(tmp_path))
        assert len(left.collect()) == docs.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = left._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    reused = [line for line in plan.splitlines() if "ReusedExchange" in line]
    assert len(reused) == 1 and "text#" in reused[0]


def test_seeds_are_linked_in_shares_of_bounded_size(monkeypatch):
    rng, found = np.random.default_rng(3), np.zeros(5000, chaining.SEED)
    found["hash"], found["doc"], found["at"] = rng.integers(0, 1000, 5000), rng.integers(0, 50, 5000), np.arange(5000)
    monkeypatch.setattr(chaining, "LINKED_BYTES", 10_000)
    sizes = []

    def link(rows):
        sizes.append(len(rows))
        return chaining.link_to_first(rows)

    shares = [links.to_pylist() for _, links in chaining.link_in_shares(found, found["hash"], link)]
    assert sum(sizes) == 5000 and max(sizes) < 1000
    assert sorted(map(str, sum(shares, []))) == sorted(map(str, chaining.link_to_first(found)[1].to_pylist()))
