"""Exact quantiles of a column at any scale, without holding all values in one task.

Spark's exact ``percentile`` merges a value-to-count map of every distinct value into one task,
which does not scale for continuous values such as scores. Here each wanted rank is located by
narrowing: a histogram of the current value range (one aggregation; its size is the bucket count,
not the row count) tells which bucket holds the rank, and the next round looks only inside that
bucket's [min, max]. Once a bucket holds few rows its values are read in order. Every step is
exact: a bucket's rows are all greater than those of lower buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def kth_values(values: DataFrame, ranks: list[int], buckets: int = 4096, small: int = 20000) -> dict[int, float]:
    """Values at the given 0-based ranks of the non-null column ``v`` in ascending order."""
    stats = values.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = stats["n"]
    if n == 0:
        return {}
    bad = [k for k in ranks if not 0 <= k < n]
    if bad:
        raise ValueError(f"ranks out of range: {bad}")
    # each pending rank: (lo, hi, rows below lo)
    pending = {k: (stats["lo"], stats["hi"], 0) for k in set(ranks)}
    found: dict[int, float] = {}
    while pending:
        for k, (lo, hi, below) in list(pending.items()):
            if lo == hi:
                found[k] = lo
                del pending[k]
        ranges = sorted(set(pending.values()))
        if not ranges:
            break
        hist = _histograms(values, ranges, buckets)
        to_read: dict[int, tuple[float, float, int]] = {}
        for k, (lo, hi, below) in list(pending.items()):
            seen = below
            for b, cnt, bmin, bmax in hist[ranges.index((lo, hi, below))]:
                if k < seen + cnt:
                    if bmin == bmax:
                        found[k] = bmin
                        del pending[k]
                    elif cnt <= small:
                        to_read[k] = (bmin, bmax, seen)
                        del pending[k]
                    else:
                        pending[k] = (bmin, bmax, seen)
                    break
                seen += cnt
        if to_read:
            # one job reads every small bucket still needed (at most ``small`` values each)
            spans = sorted(set((lo, hi) for lo, hi, _ in to_read.values()))
            cond = None
            for lo, hi in spans:
                c = (F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi))
                cond = c if cond is None else cond | c
            got = sorted(r["v"] for r in values.filter(cond).select("v").collect())
            for k, (lo, hi, seen) in to_read.items():
                inside = [v for v in got if lo <= v <= hi]
                found[k] = inside[k - seen]
    return found


def _histograms(values: DataFrame, ranges: list[tuple[float, float, int]], buckets: int) -> list[list[tuple]]:
    """For each range, the non-empty buckets as (bucket, count, min, max) in ascending order."""
    hits = []
    for i, (lo, hi, _) in enumerate(ranges):
        width = hi - lo
        inside = (F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi))
        b = F.least(F.lit(buckets - 1), F.floor((F.col("v") - F.lit(lo)) / F.lit(width) * buckets).cast("int"))
        hits.append(F.when(inside, F.struct(F.lit(i).alias("r"), b.alias("b"))))
    exploded = values.select("v", F.explode(F.array_compact(F.array(*hits))).alias("h"))
    rows = exploded.groupBy("h.r", "h.b").agg(
        F.count(F.lit(1)).alias("c"), F.min("v").alias("mn"), F.max("v").alias("mx")
    ).collect()
    out: list[list[tuple]] = [[] for _ in ranges]
    for r in rows:
        out[r["r"]].append((r["b"], r["c"], r["mn"], r["mx"]))
    for lst in out:
        lst.sort()
    return out


def exact_percentiles(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Linear-interpolation quantiles: for level q, position (n - 1) q in the ascending values."""
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if not df.isLocal():
        values = cut_lineage(values)
    n = values.count()
    if n == 0:
        return [None for _ in probs]
    wanted = []
    for q in probs:
        pos = (n - 1) * q
        wanted += [math.floor(pos), min(math.floor(pos) + 1, n - 1)]
    vals = kth_values(values, wanted)
    out = []
    for q in probs:
        pos = (n - 1) * q
        lo = math.floor(pos)
        a, b = vals[lo], vals[min(lo + 1, n - 1)]
        out.append(a + (b - a) * (pos - lo))
    return out
