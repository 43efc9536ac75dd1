"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by rounds of random signs and a fast Hadamard transform; its hash is the axis it
then lies nearest to. A table joins several such hashes into one bucket, and each vector is also put
into the buckets of its next best axes. Pairs that meet in a bucket are checked by their cosine and
counted once, in the first bucket they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.llm.graph import Forest, components, in_blocks, pairs_within, whole_groups
from retainlab.llm.vectors import valid_vectors
from retainlab.session import cut_lineage

TABLES, HASHES, PROBES = 14, 2, 3


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
        x = x.reshape(len(x), width)
    return x / np.sqrt(width)


def bucket_keys(x: np.ndarray, seed: int = 3) -> np.ndarray:
    """``PROBES`` bucket numbers in each of ``TABLES`` tables for each row, table by table.

    The first is the row's nearest bucket; the others replace the axis that was chosen by the
    smallest margin.
    """
    width = 1 << max(0, (x.shape[1] - 1).bit_length())
    padded = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng, keys = np.random.default_rng([seed, width]), []
    for table in range(TABLES):
        axes, margins = [], []
        for _ in range(HASHES):
            y = padded
            for _ in range(3):
                y = hadamard(y * rng.choice([-1.0, 1.0], width))
            size = np.abs(y)
            best = np.argsort(-size, axis=1, kind="stable")[:, :PROBES]
            value = np.take_along_axis(size, best, 1)
            axes.append(2 * best + (np.take_along_axis(y, best, 1) < 0))
            margins.append(value[:, :1] - value)
        # Every choice of one axis per hash, cheapest first.
        choice = np.stack(np.meshgrid(*[np.arange(axes[0].shape[1])] * HASHES, indexing="ij"), -1).reshape(-1, HASHES)
        cost = sum(m[:, choice[:, h]] ** 2 for h, m in enumerate(margins))
        order = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
        key = np.full(order.shape, table, np.int64)
        for h, a in enumerate(axes):
            key = key * (2 * width) + np.take_along_axis(a, choice[order, h], 1)
        keys.append(key)
    return np.stack(keys, axis=1)


def similar_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.93
) -> DataFrame:
    """Per row: id, ``n_links``, ``component_id`` and ``kept``.

    Rows with equal labels and a cosine of at least ``least`` are linked. ``n_links`` counts the
    other rows a row is linked with; a component is named by its smallest id, and that row is kept.
    Rows with a null label or an unusable vector (null, zero, or with a null or non-finite
    component), and vectors of different lengths, are linked with nothing. Equal vectors are
    compared as one. Ids are integers; a row without id stands alone.
    """

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            at, found = valid_vectors(f.vector)
            for width in {len(x) for x in found}:
                own = [k for k, x in enumerate(found) if len(x) == width]
                x = np.stack([found[k] for k in own])
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
                keys = bucket_keys(x).reshape(len(x), -1)
                yield pd.DataFrame(
                    {"id": f.id.to_numpy()[at[own]], "label": f.label.to_numpy()[at[own]], "unit": [v.tobytes() for v in x], "keys": list(keys)}
                )

    source = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))
    usable = source.where("id is not null and label is not null")
    vectors = cut_lineage(usable.mapInPandas(hashed, "id long, label string, unit binary, keys array<long>"))
    classes = vectors.groupBy("label", "unit").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("keys").alias("keys"))
    classes = cut_lineage(classes)
    buckets = classes.select("node", "copies", "unit", "keys", F.explode(F.array_distinct("keys")).alias("number"), "label")
    buckets = buckets.withColumn("key", F.xxhash64("label", "number", F.length("unit"))).drop("label")

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in whole_groups(frames):
            order = np.lexsort((f.unit.str.len(), f.group))
            f = f.iloc[order]
            for _, g in f.groupby(f.unit.str.len()):
                x = np.frombuffer(b"".join(g.unit)).reshape(len(g), -1)
                keys = np.stack(g["keys"].to_numpy()).reshape(len(g), TABLES, -1)
                number, copies, node = g.number.to_numpy(), g.copies.to_numpy(), g.node.to_numpy()
                n, forest = np.zeros(len(g), np.int64), Forest(len(g))
                for i, j in pairs_within(g.group.to_numpy(), g.block.to_numpy()):
                    near = np.einsum("ij,ij->i", x[i], x[j]) >= least
                    i, j = i[near], j[near]
                    if not len(i):
                        continue
                    a, b = keys[i], keys[j]
                    shared = (a[:, :, :, None] == b[:, :, None, :]).any(axis=3)
                    first = np.where(shared, a, np.iinfo(np.int64).max).min(axis=(1, 2)) == number[i]
                    i, j = i[first], j[first]
                    np.add.at(n, i, copies[j])
                    np.add.at(n, j, copies[i])
                    forest.tie(i, j)
                some = n > 0
                yield pd.DataFrame({"node": node[some], "links": n[some], "root": node[forest.root[some]]})

    found = cut_lineage(in_blocks(buckets, "key", "node", 2048).mapInPandas(links, "node long, links long, root long"))
    tied = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    per_node = cut_lineage(
        found.groupBy("node").agg(F.sum("links").alias("links")).join(tied, "node", "left")
    )
    named = cut_lineage(
        classes.join(per_node, "node", "left").select(
            "label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")
        )
    )
    linked = cut_lineage(vectors.select("id", "label", "unit").join(named, ["label", "unit"]).select("id", "links", "component"))
    return source.select("id").join(linked.dropDuplicates(["id"]), "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )
