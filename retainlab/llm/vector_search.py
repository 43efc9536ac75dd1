"""Approximate nearest neighbours with robustly pruned directed graphs, one per shard.

Each shard of the vectors gets a graph with few edges per vector. A greedy search for a vector
proposes its neighbours; an edge is kept unless a kept, nearer neighbour is also much nearer to the
edge's end, so edges point in diverse directions and lead far in few steps. A query is answered by a
beam search in every shard, and the shards' answers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainlab.llm.vectors import valid_vectors
from retainlab.session import cut_lineage

EDGES, BEAM, RELAXED = 32, 64, 1.2


def distances(x: np.ndarray, ids: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``to`` to its row of candidates."""
    gap = x[ids] - to[:, None, :]
    return np.einsum("abc,abc->ab", gap, gap)


def beam_search(x: np.ndarray, edges: np.ndarray, start: int, to: np.ndarray, beam: int = BEAM, wide: int = 4):
    """The ``beam`` nearest vectors found for each row of ``to``, nearest first, with their distances."""
    beam = min(beam, len(x))
    rows = np.arange(len(to))[:, None]
    ids = np.full((len(to), beam), start)
    far = np.full((len(to), beam), np.inf)
    far[:, 0] = distances(x, ids[:, :1], to)[:, 0]
    done = ~np.isfinite(far)
    seen = np.zeros((len(to), len(x)), bool)
    seen[:, start] = True
    while not done.all():
        pick = np.argsort(np.where(done, np.inf, far), axis=1)[:, :wide]
        fresh = ~np.take_along_axis(done, pick, 1)
        np.put_along_axis(done, pick, True, 1)
        new = np.where(fresh[:, :, None], edges[np.take_along_axis(ids, pick, 1)], start).reshape(len(to), -1)
        new = np.sort(new, axis=1)
        known = seen[rows, new] | np.c_[np.zeros(len(to), bool), new[:, 1:] == new[:, :-1]]
        seen[rows, new] = True
        gap = np.where(known, np.inf, distances(x, new, to))
        ids, far = np.c_[ids, new], np.c_[far, gap]
        done = np.c_[done, known]
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        ids, far, done = (np.take_along_axis(a, order, 1) for a in (ids, far, done))
    return ids, far


def prune(x: np.ndarray, own: np.ndarray, ids: np.ndarray, relaxed: float) -> np.ndarray:
    """At most ``EDGES`` diverse neighbours of each vector in ``own`` among its candidates."""
    far = distances(x, ids, x[own])
    ids = np.where(far == 0, own[:, None], ids)
    order = np.argsort(far, axis=1, kind="stable")
    ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
    c = x[ids]
    norm = np.einsum("abc,abc->ab", c, c)
    between = norm[:, :, None] + norm[:, None, :] - 2 * c @ c.transpose(0, 2, 1)
    open_, kept = ids != own[:, None], np.repeat(own[:, None], EDGES, 1)
    for k in range(EDGES):
        some = open_.any(axis=1)
        if not some.any():
            break
        at = open_.argmax(axis=1)
        rows = np.arange(len(own))
        kept[some, k] = ids[rows, at][some]
        open_ &= relaxed**2 * between[rows, at] > far
        open_[rows, at] = False
    return kept


def build(x: np.ndarray, seed: int = 1, batch: int = 512) -> tuple[np.ndarray, int]:
    """Edges of each vector (itself where it has fewer) and the vector where searches start."""
    rng, n = np.random.default_rng(seed), len(x)
    start = int(((x - x.mean(axis=0)) ** 2).sum(axis=1).argmin())
    edges = rng.integers(0, n, (n, EDGES))
    for relaxed in (1.0, RELAXED):
        order = rng.permutation(n)
        for at in range(0, n, batch):
            own = order[at : at + batch]
            near, _ = beam_search(x, edges, start, x[own])
            edges[own] = prune(x, own, np.c_[near, edges[own]], relaxed)
            # The chosen neighbours learn of the edge, too.
            end, source = edges[own].reshape(-1), np.repeat(own, EDGES)
            real = end != source
            by = np.argsort(end[real], kind="stable")
            end, source = end[real][by], source[real][by]
            to, first, count = np.unique(end, return_index=True, return_counts=True)
            for most in (EDGES, len(own)):
                some = (count <= most) if most == EDGES else (count > EDGES)
                if some.any():
                    place = np.minimum(np.arange(count[some].max()), count[some][:, None] - 1) + first[some][:, None]
                    edges[to[some]] = prune(x, to[some], np.c_[edges[to[some]], source[place]], relaxed)
    return edges, start


def nearest_vectors(
    rows: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, shard_rows: int = 4000
) -> DataFrame:
    """``query_id``, ``rank`` from 1, the neighbour's id and ``score``, its Euclidean distance.

    Searches every vector of ``rows`` for each of ``queries``; a row is no neighbour of its own id.
    Ties go to the smaller id. Unusable vectors (null, zero, or with a null or non-finite component)
    and rows without id take no part, and vectors of another length are not compared. Equal vectors
    are indexed once; of their ids, the ``k + 1`` smallest can be among the nearest.
    """

    def parsed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            at, found = valid_vectors(f.vector)
            yield pd.DataFrame({"id": f.id.to_numpy()[at], "vector": [x.tobytes() for x in found]})

    def usable(table: DataFrame) -> DataFrame:
        given = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return given.where("id is not null").mapInPandas(parsed, "id long, vector binary")

    ordered = Window.partitionBy("vector").orderBy("id")
    members = usable(rows).withColumn("place", F.row_number().over(ordered)).where(F.col("place") <= k + 1)
    members = cut_lineage(members.withColumn("node", F.min("id").over(Window.partitionBy("vector"))))
    nodes = members.where("place = 1").select("node", "vector", F.length("vector").alias("width"))
    sizes = cut_lineage(nodes.groupBy("width").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards")))
    # Graphs are small tables of much work: Spark would join them into few tasks if not told a number.
    tasks = 2 * (sizes.agg(F.sum("shards")).first()[0] or 1)
    nodes = nodes.join(sizes, "width").withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))

    def index(f: pd.DataFrame) -> pd.DataFrame:
        f = f.sort_values("node")
        x = np.frombuffer(b"".join(f.vector)).reshape(len(f), -1)
        edges, start = build(x.astype("float32"))
        return pd.DataFrame(
            {"width": [int(f.width.iloc[0])], "shard": [int(f.shard.iloc[0])], "nodes": [f.node.to_numpy("int64").tobytes()], "vectors": [x.tobytes()], "edges": [edges.astype("int32").tobytes()], "start": [start]}
        )

    dealt = nodes.repartition(tasks, "width", "shard").groupBy("width", "shard")
    graphs = cut_lineage(dealt.applyInPandas(index, "width int, shard int, nodes binary, vectors binary, edges binary, start int"))
    asked = usable(queries).select("id", "vector", F.length("vector").alias("width"))
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-queries.count() // 1000))))
    asked = asked.groupBy("width", block.alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("asked"))
    asked = cut_lineage(asked.select("width", "asked.id", F.col("asked.vector").alias("vector")))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for r in f.itertuples():
                node, x = np.frombuffer(r.nodes, "int64"), np.frombuffer(r.vectors).reshape(-1, r.width // 8)
                to, edges = np.frombuffer(b"".join(r.vector)).reshape(len(r.id), -1), np.frombuffer(r.edges, "int32").reshape(-1, EDGES)
                small = x.astype("float32")
                for at in range(0, len(to), 500):
                    part = to[at : at + 500]
                    ids, far = beam_search(small, edges, r.start, part.astype("float32"))
                    exact = np.where(np.isfinite(far), np.sqrt(distances(x, ids, part)), np.inf)
                    best = np.lexsort((node[ids], exact), axis=1)[:, : k + 1]
                    ids, exact = np.take_along_axis(ids, best, 1), np.take_along_axis(exact, best, 1)
                    real = np.isfinite(exact)
                    asked_by = np.repeat(np.asarray(r.id)[at : at + 500, None], best.shape[1], 1)
                    yield pd.DataFrame({"query_id": asked_by[real], "node": node[ids][real], "score": exact[real]})

    # Every block of queries visits every shard of its width.
    visits = asked.join(sizes, "width").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).drop("shards")
    pairs = graphs.repartition(tasks, "width", "shard").join(visits.repartition(tasks, "width", "shard"), ["width", "shard"])
    found = cut_lineage(pairs.mapInPandas(search, "query_id long, node long, score double"))
    nearest = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        found.join(members.select("node", "id"), "node")
        .where("id <> query_id")
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
