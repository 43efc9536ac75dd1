"""Removing byte strings that already occurred, by merging sorted suffixes.

Sorting every suffix of a corpus would exchange many times its size. Equal strings of ``length``
bytes, however, hold the same anchor, the 32-byte gram with the smallest hash, so the suffixes at
anchors that occur more than once are enough. Each task sorts its suffixes and sends them as runs in
which every suffix states how many bytes it shares with the one before. The runs are merged by a
loser tree that decides by these shared lengths and looks at bytes only beyond them. Suffixes that
share an anchor come out together, and the strings around it are then told apart exactly.

An anchor that very many documents hold would be too much for one task. What stands around such an
anchor becomes rows, one for all places where a task meets the same bytes, and the first place of each
string is found by an aggregation over all tasks.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.llm.words import MIX, in_portions, mixed
from retainlab.session import cut_lineage

GRAM = 32
#: An anchor that occurs more often is not left to a single task.
HOT = 2_000


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The chosen extreme of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    return choose(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are the smallest of some ``length`` bytes of a text."""
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    gram, reach = mixed(data * np.uint64(MIX)), 1
    while reach < GRAM:
        gram = mixed(gram[:-reach] * np.uint64(MIX) + gram[reach:])
        reach *= 2
    width = length - GRAM + 1
    least = sliding(gram, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    found = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == gram)
    return found, gram[found].astype(np.int64)


def shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    if a == b:
        return len(a)
    return known + len(commonprefix([a[known:], b[known:]]))


def front_coded(rows: list[tuple]) -> bytes:
    """A sorted run of (suffix, ...) rows, each without the bytes it shares with the one before."""
    out, before = [], b""
    for suffix, *rest in rows:
        n = shared(before, suffix, 0)
        out.append((n, suffix[n:], *rest))
        before = suffix
    return zstandard.compress(pickle.dumps(out, protocol=5), 1)


def decoded(run: bytes) -> Iterator[tuple]:
    """(shared length, suffix, ...) rows of a front-coded run."""
    suffix = b""
    for n, tail, *rest in pickle.loads(zstandard.decompress(run)):
        suffix = suffix[:n] + tail
        yield n, suffix, *rest


def merged(runs: list[bytes]) -> Iterator[tuple]:
    """Merges front-coded runs into one sorted stream of (shared length, suffix, ...) rows.

    A loser tree holds in each node the row that lost there and the length it shares with the row
    that beat it. All rows on the winner's path are thus measured against the last row given out: of
    two, the one sharing more with it comes first, and only equal lengths need a look at the bytes
    beyond them.
    """
    size = 1 << max(0, (len(runs) - 1).bit_length())
    streams = [decoded(r) for r in runs] + [iter(())] * (size - len(runs))
    losers: list[tuple | None] = [None] * size

    def play(a: tuple | None, b: tuple | None) -> tuple[tuple | None, tuple | None]:
        """Winner and loser of two (shared length, row, stream) entries; None has ended."""
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        x, y = a[1][1], b[1][1]
        n = shared(x, y, a[0])
        return (a, (n, b[1], b[2])) if x[n:] <= y[n:] else (b, (n, a[1], a[2]))

    def entry(k: int) -> tuple | None:
        row = next(streams[k], None)
        return row and (row[0], row, k)

    def start(node: int) -> tuple | None:
        if node >= size:
            return entry(node - size)
        winner, losers[node] = play(start(2 * node), start(2 * node + 1))
        return winner

    winner = start(1)
    while winner:
        n, row, k = winner
        yield n, *row[1:]
        winner, node = entry(k), (k + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_ranges(group: list[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    """(document, start, end) of the strings around one anchor that occurred before.

    ``group`` holds (suffix, bytes before the anchor, document, place) rows.
    """
    half = (length - GRAM) // 2
    seen: dict[bytes, tuple[int, int]] = {}
    whole: set[tuple[bytes, bytes]] = set()
    # A string holds this much before the anchor or behind it, so others must share one of the two.
    different = {(before, suffix) for suffix, before, *_ in group}
    if len(different) == 1:
        first = min(row[2:] for row in group)
        yield from ((doc, at - len(before), at + len(suffix)) for suffix, before, doc, at in group
                    if (doc, at) > first and len(before) + len(suffix) >= length)
        return
    before_anchor = Counter(before[-half:] for before, _ in different)
    behind_anchor = Counter(suffix[: half + GRAM] for _, suffix in different)
    last = None
    for suffix, before, doc, place in sorted(group, key=lambda r: r[2:]):
        if (doc, place) == last:
            continue
        last, text = (doc, place), before + suffix
        n = len(text) - length + 1
        if n <= 0:
            continue
        if (before, suffix) in whole:
            yield doc, place - len(before), place - len(before) + len(text)
            continue
        whole.add((before, suffix))
        first = end = -1
        middle = min(n, max(0, len(before) - half + 1))
        low = 0 if before_anchor[before[-half:]] > 1 else middle
        high = n if behind_anchor[suffix[: half + GRAM]] > 1 else middle
        for k in range(low, high):
            # The strings around two anchors of one document can be the same ones.
            at = place - len(before) + k
            if seen.setdefault(text[k : k + length], (doc, at)) != (doc, at):
                if at > end:
                    if end >= 0:
                        yield doc, first, end
                    first = at
                end = at + length
        if end >= 0:
            yield doc, first, end


def spread_ranges(around: DataFrame, length: int) -> DataFrame:
    """``id``, ``start`` and ``end`` of the strings in ``around`` that occurred before.

    ``around`` has ``text``, the bytes around an anchor, ``lead``, how many of them stand before it, and
    the places where they start: document ``ids`` and, in the same order, ``starts``. Equal texts are
    settled as a whole. Of the others, strings are taken only from the side of the anchor that another
    text shares.
    """
    half = (length - GRAM) // 2
    places = F.arrays_zip(F.col("ids").alias("id"), F.col("starts").alias("at"))
    least, most = F.min(F.array_min(places)).alias("first"), F.max(F.array_max(places)).alias("last")
    texts = cut_lineage(around.groupBy("text", "lead").agg(least, most))
    copies = around.join(texts.where("first < last"), ["text", "lead"])
    copies = copies.select("first", F.length("text").alias("size"), F.inline(places)).where(F.struct("id", "at") > F.col("first"))
    copies = copies.select("id", F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end"))
    last, middle = F.length("text") - length, F.col("lead") - half
    before = F.struct(F.lit(0).alias("low"), F.least(middle, last).alias("high"),
                      F.xxhash64(F.lit(0), F.substring("text", middle + 1, F.lit(half + GRAM))).alias("side"))
    behind = F.struct(F.greatest(middle + 1, F.lit(0)).alias("low"), last.alias("high"),
                      F.xxhash64(F.lit(1), F.substring("text", F.col("lead") + 1, F.lit(half + GRAM))).alias("side"))
    sides = texts.select("text", "first", F.inline(F.array(before, behind))).where("low <= high")
    common = sides.groupBy("side").count().where("count > 1").select("side")
    each = sides.join(common, "side").select("text", "first", F.explode(F.sequence("low", "high")).alias("k"))
    string = F.unhex(F.md5(F.substring("text", F.col("k") + 1, F.lit(length)))).alias("string")
    strings = cut_lineage(each.select(string, F.col("first.id").alias("id"), (F.col("first.at") + F.col("k")).alias("at")))
    first = F.min(F.struct("id", "at")).alias("first")
    known = strings.groupBy("string").agg(first, F.count("*").alias("n")).where("n > 1").drop("n")
    later = strings.join(known, "string").where(F.struct("id", "at") > F.col("first"))
    return copies.union(later.select("id", "at", F.col("at") + length))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Removes every byte covered by a ``length``-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one. Texts are compared as
    UTF-8 bytes, and strings are judged on the texts as given. Returns the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the remaining bytes. A null
    text is empty. Ids are integers that name one document each; a repeated row is no repetition of
    itself, and a row without id is left as it is. ``length`` is at least 64.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("bytes"))
    named = texts.where(F.col("id").isNotNull() & (F.length("bytes") >= length))

    # A copy of a whole text goes as a whole, so only the first of its kind is searched.
    keys = cut_lineage(named.select("id", F.length("bytes").alias("end"), F.sha2("bytes", 256).alias("digest")))
    firsts = keys.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = cut_lineage(keys.join(firsts, "digest").where("id > first").select("id", F.lit(0).cast("long").alias("start"), F.col("end").cast("long")).distinct())
    named = named.join(copies, "id", "left_anti")

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for part in in_portions(f.bytes, 3_000_000):
                places, grams = zip(*(anchors(t, length) for t in f.bytes[part]), strict=True)
                yield pd.DataFrame({"id": f.id[part].to_numpy(), "places": places, "grams": grams})

    marks = cut_lineage(named.mapInPandas(found, "id long, places array<long>, grams array<long>"))
    often = marks.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    often = cut_lineage(often.select("gram", (F.col("n") > HOT).alias("hot")))
    parts = max(8, docs.sparkSession.sparkContext.defaultParallelism, -(-often.count() // 40_000))
    each = marks.select("id", F.inline(F.arrays_zip(F.col("places").alias("place"), F.col("grams").alias("gram"))))
    part = F.when(~F.col("hot"), F.pmod("gram", F.lit(parts)))
    wanted = each.join(often, "gram").groupBy("id").agg(F.collect_set(F.struct("place", part.alias("part"))).alias("use"))
    wanted = wanted.select("id", F.col("use.place").alias("places"), F.transform("use.part", lambda p: F.coalesce(p, F.lit(-1))).alias("parts"))

    def suffixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sorted runs of suffixes, one per part, and the different bytes around hot anchors with their places."""
        held: dict[int, list[tuple]] = {}
        around: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
        n = 0

        def sent() -> pd.DataFrame:
            rows = [(part, front_coded(sorted(r)), None, None, None, None) for part, r in held.items()]
            rows += [(None, None, *key, *map(list, zip(*places, strict=True))) for key, places in around.items()]
            return pd.DataFrame(rows, columns=["part", "run", "lead", "text", "ids", "starts"]).astype({"part": "Int64", "lead": "Int64"})

        for f in frames:
            for doc, text, places, of in zip(f.id, f.bytes, f.places, f.parts, strict=True):
                for at, part in zip(places.tolist(), of.tolist(), strict=True):
                    start = max(0, at - length + GRAM)
                    if part < 0:
                        around.setdefault((at - start, text[start : at + length]), []).append((doc, start))
                    else:
                        held.setdefault(part, []).append((text[at : at + length], text[start:at], doc, at))
                    n += 1
                    if n >= 200_000:
                        yield sent()
                        held, around, n = {}, {}, 0
        yield sent()

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_part: dict[int, list[bytes]] = {}
        for f in frames:
            for part, run in zip(f.part, f.run, strict=True):
                by_part.setdefault(part, []).append(run)
        out: list[tuple[int, int, int]] = []
        for part in list(by_part):
            group: list[tuple] = []
            for n, *row in merged(by_part.pop(part)):
                if n < GRAM and group:
                    out += repeated_ranges(group, length) if len(group) > 1 else ()
                    group = []
                    if len(out) > 100_000:
                        yield pd.DataFrame(out, columns=["id", "start", "end"])
                        out = []
                group.append(tuple(row))
            out += repeated_ranges(group, length) if len(group) > 1 else ()
        yield pd.DataFrame(out, columns=["id", "start", "end"])

    taken = cut_lineage(named.join(wanted, "id").mapInPandas(suffixes, "part long, run binary, lead int, text binary, ids array<long>, starts array<long>"))
    sorted_runs = taken.where("part is not null").select("part", "run").repartition(parts, "part")
    ranges = sorted_runs.mapInPandas(merge, "id long, start long, end long")
    if not often.where("hot").isEmpty():
        ranges = ranges.union(spread_ranges(taken.where("part is null").select("text", "lead", "ids", "starts"), length))
    ranges = ranges.union(copies)
    ranges = cut_lineage(ranges.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges")))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = []
            for doc, text, starts, ends in zip(f.id, f.bytes, f.start, f.end, strict=True):
                kept, spans, at = [], 0, 0
                removed_to = -1
                for a, b in zip(starts if starts is not None else (), ends if ends is not None else (), strict=True):
                    if a > removed_to:
                        kept.append(text[at:a])
                        spans += 1
                    removed_to = max(removed_to, b)
                    at = removed_to
                kept.append(text[at:])
                left = b"".join(kept)
                rows.append((doc, len(text), len(text) - len(left), spans, left))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"id": "Int64"})

    joined = texts.join(ranges, "id", "left").select("id", "bytes", F.col("ranges.start").alias("start"), F.col("ranges.end").alias("end"))
    done = joined.mapInPandas(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumnRenamed("id", id_col)
