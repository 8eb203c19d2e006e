"""Near-duplicate embeddings by NN-descent on a neighbour graph."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrate.llm.common import group_starts, longs, map_batches, map_partitions, read, split_large_groups, unite
from newsrate.llm.components import connected_components
from newsrate.session import cut_lineage

NEIGHBOURS = 10
GROUP = 512
BLOCK = 2048
ATTEMPTS = 4  # before all vectors are compared with all
EDGES = "a long, b long, s double"


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, unit`` (float64 bytes) of every vector that can be compared: no null or non-finite part, not zero."""

    def run(batch: pa.RecordBatch) -> pa.Table | None:
        ids, units = [], []
        for i, v in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist(), strict=True):
            if i is None or not v or None in v:
                continue
            x = np.array(v, np.float64)
            top = np.abs(x).max()
            if np.isfinite(top) and top > 0:
                x /= top  # so that squares neither overflow nor vanish
                ids.append(i), units.append((x / math.sqrt(float((x * x).sum()))).tobytes())
        return pa.table({"vec_id": pa.array(ids, pa.int64()), "unit": pa.array(units, pa.binary())}) if ids else None

    return map_batches(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")), run, "vec_id long, unit binary")


def _matrix(units: pa.ChunkedArray, rows: np.ndarray, kind: type = np.float32) -> np.ndarray:
    return np.array([np.frombuffer(u, np.float64) for u in units.take(pa.array(rows)).to_pylist()], kind)


def _closest_in_groups(dealt: DataFrame, keys: list[str], floor: float, k: int) -> DataFrame:
    """Compare the vectors (``id, dim, unit``) of each group; every vector's ``k`` closest there, above ``floor``.

    If ``dealt`` has a column ``component``, vectors of the same component are not compared.
    """
    apart = ["component"] if "component" in dealt.columns else []

    def run(table: pa.Table) -> pa.Table | None:
        cols = [longs(table[c]) for c in keys]
        ids = longs(table["id"])
        order = np.lexsort(cols[::-1])
        bounds = np.append(group_starts(*(c[order] for c in cols)), len(order))
        a, b, s = [], [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            for at in range(start, end, 2 * BLOCK):
                rows = order[at : min(end, at + 2 * BLOCK)]
                if len(rows) < 2:
                    continue
                x = _matrix(table["unit"], rows)
                near = x @ x.T
                for own in (longs(table[c])[rows] for c in ("id", *apart)):
                    near[own[:, None] == own[None, :]] = -1
                top = np.argpartition(-near, min(k, len(rows)) - 1, axis=1)[:, :k]
                value = np.take_along_axis(near, top, 1)
                i, j = np.nonzero(value >= floor)
                a.append(ids[rows][i]), b.append(ids[rows][top[i, j]]), s.append(value[i, j].astype(np.float64))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b), "s": np.concatenate(s)}) if a else None

    return map_partitions(dealt.select(*keys, "id", "unit", *apart), run, EDGES)


def planes_for(n: int) -> int:
    """How many random planes cut n vectors into cells of moderate size."""
    return max(0, min(48, int(math.log2(max(1, n / GROUP * 4)))))


def tables_for(n: int, threshold: float, missed: float = 0.01) -> int:
    """How often to deal n vectors into cells, so that all but a share ``missed`` of the pairs at the threshold meet."""
    together = (1 - math.acos(threshold) / math.pi) ** planes_for(n)
    return 1 if together == 1 else math.ceil(math.log(missed) / math.log(1 - together))


def first_graph(points: DataFrame, n: int, tables: range, floor: float, k: int) -> DataFrame:
    """A starting graph: neighbours among the vectors on the same side of some random planes, several times over."""
    bits = planes_for(n)

    def run(batch: pa.RecordBatch) -> pa.Table:
        units = batch["unit"].to_pylist()
        dims = np.array([len(u) // 8 for u in units])
        keys = np.zeros((len(tables), len(units)), np.int64)
        for dim in np.unique(dims).tolist():
            rows = np.flatnonzero(dims == dim)
            x = np.array([np.frombuffer(units[r], np.float64) for r in rows])
            for t, table in enumerate(tables):
                planes = np.random.default_rng([table, dim]).standard_normal((dim, bits))
                sides = (x @ planes > 0) @ (np.int64(1) << np.arange(bits, dtype=np.int64))
                keys[t, rows] = (sides * 1000 + table) * 5000 + dim
        return pa.table({"key": keys.ravel(), "id": np.tile(longs(batch["id"]), len(tables))})

    keyed = map_batches(points.select("id", "unit"), run, "key long, id long")
    # Crowded cells are cut at random, differently in each table; only a few neighbours are needed here.
    cells = keyed.groupBy("key").agg(F.ceil(F.count("*") / GROUP).alias("cuts"))
    dealt = keyed.join(cells, "key").withColumn("part", F.pmod(F.xxhash64("id", "key"), F.col("cuts")))
    return _closest_in_groups(dealt.join(points, "id").repartition("key", "part"), ["key", "part"], floor, k)


def _lists(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` closest neighbours of every vector."""
    best = F.slice(F.sort_array(F.collect_set(F.struct("s", "b")), asc=False), 1, k)
    return edges.withColumn("s", F.round("s", 5)).groupBy("a").agg(best.alias("e")).select("a", F.explode("e").alias("e")).select("a", "e.b", "e.s")


def descend(points: DataFrame, graph: DataFrame, floor: float, k: int, rounds: int = 4) -> DataFrame:
    """Refine neighbour lists: vectors that share a neighbour are compared, until hardly any list improves."""
    graph = cut_lineage(_lists(graph, k))
    before = graph.agg(F.count("*"), F.sum("s")).first()
    for _ in range(rounds):
        if not before[0]:
            break
        around = graph.select(F.col("a").alias("owner"), F.col("b").alias("id")).union(graph.select(F.col("b"), F.col("a"))).distinct()
        dealt = split_large_groups(around, "owner", F.col("id"), GROUP).join(points, "id").repartition("owner", "chunk_a", "chunk_b")
        graph = cut_lineage(_lists(graph.union(_closest_in_groups(dealt, ["owner", "chunk_a", "chunk_b"], floor, k)), k))
        after = graph.agg(F.count("*"), F.sum("s")).first()
        if after[0] + after[1] <= 1.001 * (before[0] + before[1]):
            break
        before = after
    return graph


def join_crowded(points: DataFrame, graph: DataFrame, near: float, k: int) -> DataFrame:
    """Components of the graph's edges from ``near`` on, also joined where full lists hide the links between them.

    Two vectors miss each other only if both have ``k`` closer neighbours. Such vectors are compared
    with those of other components, until no two components are that close.
    """
    edges = graph.filter(F.col("s") >= near).select("a", "b")
    full = cut_lineage(edges.groupBy("a").count().filter(F.col("count") >= k).select(F.col("a").alias("id")))
    n, first = full.count(), 1000
    tables = tables_for(n, near)
    while True:
        groups = cut_lineage(connected_components(edges))
        if not n:
            return groups
        crowded = cut_lineage(points.join(full, "id").join(groups, F.col("id") == F.col("node")).select("id", "unit", "component"))
        found = cut_lineage(first_graph(crowded, n, range(first, first + tables), near, 1).select("a", "b"))
        if found.isEmpty():
            return groups
        edges, first = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found), first + tables


def count_links(points: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Complete the lists inside each component exactly, in blocks of bounded size: ``id, links, root``.

    A vector has a row for each of its blocks. ``links`` counts copies; ``root`` is a vector that true
    links within the block connect it with, or itself, so the pairs of id and root connect what is linked.
    """
    members = groups.select(F.col("node").alias("id"), F.col("component").alias("key"))
    dealt = split_large_groups(members, "key", F.col("id"), BLOCK).join(points, "id").repartition("key", "chunk_a", "chunk_b")

    def run(table: pa.Table) -> pa.Table:
        cols = [longs(table[c]) for c in ("key", "chunk_a", "chunk_b")]
        ids, chunk, copies = (longs(table[c]) for c in ("id", "chunk", "copies"))
        order = np.lexsort(cols[::-1])
        starts = group_starts(*(c[order] for c in cols))
        out, root = np.zeros(len(ids), np.int64), ids.copy()
        for rows in np.split(order, starts[1:]):
            a = rows[chunk[rows] == cols[1][rows]]
            b = a if cols[1][rows[0]] == cols[2][rows[0]] else rows[chunk[rows] == cols[2][rows]]
            if not len(a) or not len(b):
                continue
            x = _matrix(table["unit"], a, np.float64)
            y = x if a is b else _matrix(table["unit"], b, np.float64)
            linked = x @ y.T >= threshold
            if a is b:
                np.fill_diagonal(linked, False)
                out[a] += linked @ copies[a]
            else:
                out[a] += linked @ copies[b]
                out[b] += copies[a] @ linked
            both, (i, j) = a if a is b else np.append(a, b), np.nonzero(linked)
            parent = np.arange(len(both))
            unite(parent, i, j if a is b else j + len(a))
            root[both] = ids[both[parent]]
        return pa.table({"id": ids, "links": out, "root": root})

    return map_partitions(dealt.select("key", "chunk_a", "chunk_b", "chunk", "id", "copies", "unit"), run, "id long, links long, root long")


def audit_recall(points: DataFrame, links: DataFrame, threshold: float, n: int, queries: int = 256) -> float:
    """The share of a vector's true links that were found, on average over a bounded random set of vectors compared with all others.

    Each vector counts alike, so that one large group does not hide what small ones miss.
    """
    asked = points.filter(F.pmod(F.xxhash64("id"), F.lit(max(1, n // queries))) == 0).limit(4 * queries).select("id", "unit").toPandas()
    by_dim = {d: (own["id"].to_numpy(), np.array([np.frombuffer(u, np.float64) for u in own["unit"]])) for d, own in asked.groupby(asked["unit"].str.len())}

    def run(batch: pa.RecordBatch) -> pa.Table:
        found_ids, found = [], []
        units = batch["unit"].to_pylist()
        dims, ids, copies = np.array([len(u) for u in units]), longs(batch["id"]), longs(batch["copies"])
        for dim, (query, x) in by_dim.items():
            rows = np.flatnonzero(dims == dim)
            if len(rows):
                linked = x @ np.array([np.frombuffer(units[r], np.float64) for r in rows]).T >= threshold
                linked &= query[:, None] != ids[rows][None, :]
                found_ids.append(query), found.append(linked @ copies[rows])
        return pa.table({"id": np.concatenate(found_ids), "true": np.concatenate(found)}) if found else None

    true = map_batches(points, run, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
    share = F.least(F.coalesce("links", F.lit(0)), "true") / F.col("true")
    found = true.filter(F.col("true") > 0).join(links, "id", "left").agg(F.avg(share)).first()[0]
    return 1.0 if found is None else found


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, k: int = NEIGHBOURS, recall: float = 0.97) -> DataFrame:
    """Link vectors (``vec_id, embedding``) whose cosine is at least ``threshold``.

    Returns ``vec_id, n_links, component_id, kept``. Equal directions are compared once. A neighbour graph
    is refined by NN-descent; its edges near the threshold give candidate groups, in which all vectors
    are compared exactly, and those links alone make components. Recall is then audited against brute force for a
    bounded set of vectors, and more starting neighbours are added while it is below ``recall``; if that does not help, all
    vectors are compared exactly.
    Vectors that can't be compared link with nothing; rows without an id are left out; vectors of
    different lengths never link.
    """
    units = cut_lineage(unit_vectors(vectors))
    points = cut_lineage(units.groupBy("unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).select("id", "copies", "unit"))
    n = points.count()
    floor = max(0.0, 2 * threshold * threshold - 1)  # vectors further apart share no neighbour at the threshold
    graph, tables = None, tables_for(n, threshold)
    for attempt in range(ATTEMPTS + 1):
        if attempt < ATTEMPTS:
            found = first_graph(points, n, range(tables * attempt, tables * (attempt + 1)), floor, k)
            graph = descend(points, found if graph is None else graph.union(found), floor, k)
            groups = join_crowded(points, graph, threshold - 1e-4, k)
        else:
            groups = points.select(F.col("id").alias("node"), F.lit(0).cast("long").alias("component"))
        counted = cut_lineage(count_links(points, groups, threshold))
        links = cut_lineage(counted.groupBy("id").agg(F.sum("links").alias("links")))
        if attempt == ATTEMPTS or audit_recall(points, links, threshold, n) >= recall:
            break
    groups = connected_components(counted.select("id", "root"))  # by exact links alone
    own = points.join(links, "id", "left").join(groups, points.id == groups.node, "left").select(
        "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.when(F.col("links") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
    )
    linked = units.join(own, "unit").select("vec_id", "n_links", "component_id")
    every = vectors.select(F.col("vec_id").cast("long")).filter("vec_id is not null")
    alone = every.join(units, "vec_id", "left_anti").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.9 or more."""
    return near_duplicate_vectors(read(spark, sf_dir, "embeddings"))
