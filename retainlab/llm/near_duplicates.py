"""Near-duplicate documents by SetSketch registers, banding and exact checks.

A document is the set of its five-word shingles. Each shingle draws one exponentially distributed
value per register, in ascending strata, and each register keeps its smallest value on an
exponential scale. Registers are equal with about the probability that the sets' similarity states,
so documents that agree on a band of registers are candidates. The counts of larger, smaller and
equal registers and both set sizes give the joint likelihood of the similarity; pairs it does not
rule out are checked on the full sets.

Groups of copies never become all pairs. Equal sets are one node. In each round the members of a
bucket are compared with one member of another component, and found links merge components, until
only buckets that still hold several components are left; those are searched in full. That search
compares the smallest hashes of both sets as well, so the many documents around a large group that
are not quite similar enough do not become pairs either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.llm.graph import components, in_blocks, pairs_within, whole_groups
from retainlab.llm.words import MIX, in_portions, mixed, word_hashes
from retainlab.session import cut_lineage, only_result

SHINGLE = 5
#: Registers; a prime, so that each shingle visits them in an order of its own.
REGISTERS = 131
#: 32 bands of 4: sets of similarity 0.75 share none with a probability of 5 in a million.
BANDS, BAND = 32, 4
#: Ratio of neighbouring register values.
BASE = 1.001
#: Smallest hashes of a set that the full search carries; smaller sets are carried whole.
LEAST = 256


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text.

    A text of fewer than five words is one shingle, one without words has none.
    """
    words, text = word_hashes(texts)
    n = np.bincount(text, minlength=len(texts))
    size = np.minimum(n, SHINGLE)
    first = np.cumsum(n) - n
    at = np.arange(len(words))
    at = at[at - first[text] <= (n - size)[text]]
    total = size[text[at]].astype(np.uint64)
    for k in range(SHINGLE):
        use = size[text[at]] > k
        total[use] = mixed(total[use] * np.uint64(MIX) + words[at[use] + k])
    sets = []
    for own in np.split(total, np.cumsum(n - size + (n > 0))[:-1]):
        own = np.sort(own)
        sets.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own)
    return sets


def registers(hashes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Registers of ``n`` sets given as the hashes of their members and the set each belongs to."""
    least = np.full((n, REGISTERS), 1.0)
    flat, active = least.reshape(-1), np.arange(len(hashes))
    step = hashes % np.uint64(REGISTERS - 1) + np.uint64(1)
    first = (hashes >> np.uint64(20)) % np.uint64(REGISTERS)
    for k in range(REGISTERS):
        own = active
        draw = mixed(hashes[own] + np.uint64((k + 1) * MIX % 2**64)) >> np.uint64(11)
        value = (k + draw.astype(float) * 2.0**-53) / REGISTERS
        at = ((first[own] + np.uint64(k) * step[own]) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(flat, doc[own] * REGISTERS + at, value)
        open_sets = least.max(axis=1) > (k + 1) / REGISTERS
        active = own[open_sets[doc[own]]]
        if not len(active):
            break
    smallest = -np.log1p(-np.minimum(least, 1 - 2.0**-53))
    # From 394 for an empty set to 43163, so two bytes hold each.
    return np.floor(4000 - np.log(np.maximum(smallest, 1e-17)) / np.log(BASE)).astype("<u2")


def may_reach(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the likeliest similarity of each pair of register rows is at least ``similarity``.

    The log-likelihood is concave in the similarity, so its slope there tells.
    """
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    u = n_a / (n_a + n_b)
    v, shrink = 1 - u, (BASE - 1) / BASE
    x, y = np.maximum(u - v * similarity, 1e-9), np.maximum(v - u * similarity, 1e-9)
    p, q = -np.log1p(-x * shrink) / np.log(BASE), -np.log1p(-y * shrink) / np.log(BASE)
    dp, dq = (-k * shrink / (np.log(BASE) * (1 - z * shrink)) for k, z in ((v, x), (u, y)))
    return more * dp / p + less * dq / q - (a.shape[1] - more - less) * (dp + dq) / np.maximum(1 - p - q, 1e-9) >= 0


def part_reaches(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets may be similar enough by their ``LEAST`` smallest members.

    Hashes that differ may be equal in their upper halves, which only adds to what both share. Never rules
    out smaller sets that are similar enough. For others the members up to the smaller end of both parts are a random
    sample of the union, of at least ``LEAST`` members; 12 points are over four standard deviations.
    """
    ends = [part[-1] for part in (x, y) if len(part) == LEAST]
    if ends:
        x, y = x[x <= min(ends)], y[y <= min(ends)]
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= (percent - 12 * bool(ends)) * (len(x) + len(y) - both)


def sketches(docs: DataFrame) -> DataFrame:
    """``id``, ``n`` (set size), ``set_a`` and ``set_b`` (128 bits naming the set) and ``registers``."""

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for part in in_portions(f.text):
                sets = shingle_sets(list(f.text[part]))
                n = np.array([len(s) for s in sets])
                rows = registers(np.concatenate(sets), np.repeat(np.arange(len(sets)), n), len(sets))
                names = b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets)
                a, b = np.frombuffer(names, "<i8").reshape(-1, 2).T
                yield pd.DataFrame(
                    {"id": f.id[part], "n": n, "set_a": a, "set_b": b, "registers": [r.tobytes() for r in rows]}
                )

    return docs.mapInPandas(sketch, "id long, n long, set_a long, set_b long, registers binary")


def band_keys(rows: DataFrame) -> DataFrame:
    """``id``, ``band`` and ``key`` for each band of each sketch."""
    parts = [F.substring("registers", 2 * BAND * k + 1, 2 * BAND) for k in range(BANDS)]
    keys = F.array(*(F.xxhash64(F.lit(k), part) for k, part in enumerate(parts)))
    return rows.select("id", F.posexplode(keys).alias("band", "key"))


def least_hashes(texts: DataFrame) -> DataFrame:
    """``id`` and ``part``, the upper halves of the ``LEAST`` smallest shingle hashes of a text as bytes."""

    def least(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for part in in_portions(f.text):
                hashes = [(s[:LEAST] >> np.uint64(32)).astype("<u4").tobytes() for s in shingle_sets(list(f.text[part]))]
                yield pd.DataFrame({"id": f.id[part], "part": hashes})

    return texts.mapInPandas(least, "id long, part binary")


def verified(pairs: DataFrame, rows: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The (``a``, ``b``) rows whose full sets are similar enough.

    The sets are made anew from the texts, which take less than half of their room on the way.
    """

    def likely(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                x, y = (np.frombuffer(b"".join(f[c]), "<u2").reshape(len(f), -1) for c in ("regs_a", "regs_b"))
                yield f.loc[may_reach(x, y, f.n_a, f.n_b, percent / 100 - 0.17), ["a", "b"]]

    def exact(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for part in in_portions(f.text_a):
                sets = (shingle_sets(list(f[c][part])) for c in ("text_a", "text_b"))
                keep = []
                for x, y in zip(*sets, strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield f[["a", "b"]][part][keep]

    def side(c: str) -> DataFrame:
        return rows.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("registers").alias(f"regs_{c}"))

    def text(c: str) -> DataFrame:
        return texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}"))

    near = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    pairs = cut_lineage(pairs.join(side("a"), "a").join(side("b"), "b").where(near).mapInPandas(likely, "a long, b long"))
    return cut_lineage(pairs.join(text("a"), "a").join(text("b"), "b").mapInPandas(exact, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, rounds: int = 2) -> DataFrame:
    """Per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when 100 times the shingles they share are at least ``percent`` times those
    of either; a component is named by its smallest id, and that document is kept. Null, empty and
    blank texts have no shingles and are linked with nothing. Ids are integers that name one
    document each; repeated rows give repeated results. A row without id stands alone.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return only_result(lambda: linked_texts(texts, percent, rounds)).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def linked_texts(texts: DataFrame, percent: int, rounds: int) -> DataFrame:
    """``id``, ``n`` (set size) and ``component`` of each (``id``, ``text``) row."""
    all_rows = cut_lineage(sketches(texts))
    linkable = all_rows.where("n > 0 and id is not null")
    head = F.min(F.struct("id", "n", "registers")).alias("head")
    classes = linkable.groupBy("set_a", "set_b").agg(head).select("set_a", "set_b", "head.*")
    classes = cut_lineage(classes.withColumnRenamed("id", "node"))
    bands = band_keys(classes.withColumnRenamed("node", "id"))
    shared = cut_lineage(bands.groupBy("key").count().where("count > 1").select("key"))
    members = cut_lineage(bands.join(shared, "key", "left_semi"))

    # Only the sets that share a bucket with another are looked at again.
    labels = cut_lineage(members.select(F.col("id").alias("node"), F.col("id").alias("component")).distinct())
    nodes = classes.join(labels, "node", "left_semi").select(F.col("node").alias("id"), "n", "registers")
    nodes = cut_lineage(nodes.dropDuplicates(["id"]))
    texts = cut_lineage(texts.join(labels.select(F.col("node").alias("id")), "id", "left_semi").dropDuplicates(["id"]))

    def merged(labels: DataFrame, pairs: DataFrame) -> DataFrame:
        """``labels`` after the components that the linked ``pairs`` touch have become one."""
        a, b = (labels.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab")
        ties = pairs.join(a, "a").join(b, "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
        new = components(ties).select(F.col("node").alias("component"), F.col("component").alias("new"))
        joined = labels.join(new, "component", "left")
        return cut_lineage(joined.select("node", F.coalesce("new", "component").alias("component")))

    def labelled() -> DataFrame:
        """Members of the buckets that still hold several components."""
        own = members.join(labels.withColumnRenamed("node", "id"), "id")
        open_keys = own.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
        return own.join(cut_lineage(open_keys.select("key")), "key", "left_semi")

    for k in range(rounds):
        rows = cut_lineage(labelled())
        if rows.isEmpty():
            break
        place = F.xxhash64(F.lit(k), "key", "id")
        per_component = rows.groupBy("key", "component").agg(F.count("*").alias("n"), F.min(F.struct(place.alias("p"), "id")).alias("one"))
        size = F.struct("n", "component", "one.id")
        ends = cut_lineage(per_component.groupBy("key").agg(F.max(size).alias("most"), F.min(size).alias("fewest")))
        other = F.when(F.col("component") != F.col("most.component"), F.col("most.id")).otherwise(F.col("fewest.id"))
        pairs = rows.join(ends, "key").select(F.least("id", other).alias("a"), F.greatest("id", other).alias("b")).distinct()
        labels = merged(labels, verified(pairs, nodes, texts, percent))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in whole_groups(frames):
            regs = np.frombuffer(b"".join(f.registers), "<u2").reshape(len(f), -1)
            bands = regs[:, : BANDS * BAND].reshape(len(f), BANDS, BAND)
            parts = [np.frombuffer(p, "<u4") for p in f.part]
            ids, comp, n, band = f.id.to_numpy(), f.component.to_numpy(), f.n.to_numpy(), f.band.to_numpy()
            for i, j in pairs_within(f.group.to_numpy(), f.block.to_numpy()):
                apart = (comp[i] != comp[j]) & (100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j]))
                i, j = i[apart], j[apart]
                for at in range(0, len(i), 50_000):
                    x, y = i[at : at + 50_000], j[at : at + 50_000]
                    first = (bands[x] == bands[y]).all(axis=2).argmax(axis=1) == band[x]
                    x, y = x[first], y[first]
                    near = may_reach(regs[x], regs[y], n[x], n[y], percent / 100 - 0.17)
                    x, y = x[near], y[near]
                    near = np.array([part_reaches(parts[k], parts[m], percent) for k, m in zip(x, y, strict=True)], bool)
                    yield pd.DataFrame({"a": np.minimum(ids[x], ids[y])[near], "b": np.maximum(ids[x], ids[y])[near]})

    rows = cut_lineage(labelled())
    if not rows.isEmpty():
        dealt = in_blocks(rows, "key", "id", carried=nodes.join(least_hashes(texts), "id"))
        labels = merged(labels, verified(dealt.mapInPandas(search, "a long, b long"), nodes, texts, percent))
    linked = cut_lineage(
        classes.join(labels, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    )
    named = linkable.select("id", "n", "set_a", "set_b").join(linked, ["set_a", "set_b"]).select("id", "n", "component")
    alone = all_rows.where("n = 0 or id is null").select("id", "n", F.col("id").alias("component"))
    return named.union(alone)
