"""Judging web addresses by rules on a host with its subdomains and the start of the path.

A key is the host with its labels reversed, then the path: ``com.example#/en/``. A rule fits an address if the
rule's key begins the key of the address or of one of its parent domains, so each rule covers an
interval of the sorted keys, and intervals are nested or apart. Rules and keys are dealt into ranges of
the sort order, a rule into every range that it reaches, and each range is swept once with a stack of
the rules that are open.
"""

from __future__ import annotations

import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys sampled per range, and the characters of them that count.
SAMPLED, SAMPLED_CHARS = 20, 200


def host_and_path(url: str) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case, and the
    path from there up to ``?``, ``#`` or the end. Without ``://`` both are empty."""
    found = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(found[0], string.ascii_uppercase, string.ascii_lowercase), found[1]


def key(labels: Column, path: Column | str) -> Column:
    """The sort key of a host, given as its labels from the last to the first, and a path."""
    return F.concat(F.concat_ws(".", labels), F.lit("#"), path)


def range_ends(keys: DataFrame, ranges: int) -> list[str]:
    """Keys that cut the sort order into ranges of about equal size, from a sample by hash.

    The sample's size depends on the number of ranges alone. A key that many rows share can end
    several ranges.
    """
    sample = keys.select(F.substring("key", 1, SAMPLED_CHARS).alias("key"), F.xxhash64(*keys.columns).alias("order"))
    found = sorted(r.key for r in sample.orderBy("order", "key").limit(SAMPLED * ranges).collect())
    return found[SAMPLED - 1 :: SAMPLED]


def place_in_ranges(ends: list[str]):
    """Two functions of a key: a rule's ranges, and the one range of an address.

    Where several ranges end with one key, a number spreads the addresses that have it over them.
    """

    @F.pandas_udf("array<int>")
    def of_rule(keys: pd.Series) -> pd.Series:
        reached = [bisect_right(ends, k, key=lambda end: end[: len(k)]) for k in keys]
        return pd.Series([[*range(bisect_left(ends, k[:SAMPLED_CHARS]), to + 1)] for k, to in zip(keys, reached, strict=True)])

    @F.pandas_udf("int")
    def of_address(keys: pd.Series, numbers: pd.Series) -> pd.Series:
        cut = keys.str[:SAMPLED_CHARS]
        first, last = ([find(ends, k) for k in cut] for find in (bisect_left, bisect_right))
        return pd.Series(first, dtype="int64") + numbers % (pd.Series(last, dtype="int64") - first + 1)

    return of_rule, of_address


SWEPT = "id {}, host string, path string, original boolean, rule string, verdict string, host_chars int"


def sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gives each address of a sorted range the innermost rule open at its key."""
    within, open_rules = None, []
    for frame in frames:
        found = []
        for row in frame.itertuples(index=False):
            if row.range != within:
                within, open_rules = row.range, []
            while open_rules and not row.key.startswith(open_rules[-1].key):
                open_rules.pop()
            if row.is_address:
                best = open_rules[-1] if open_rules else None
                if best or row.original:
                    rule = (best.host + best.path, best.verdict, len(best.host)) if best else (None, None, None)
                    found.append((row.id, row.host, row.path, row.original, *rule))
            else:
                open_rules.append(row)
        yield pd.DataFrame(found, columns=["id", "host", "path", "original", "rule", "verdict", "host_chars"])


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """One row per page: the id column, ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains, in either
    case, if the address's path starts with the rule's. The longest rule decides; of equally long ones
    that with the longer host, and of equal rules the verdict last in the alphabet (block before
    allow). Without a rule, ``rule`` is null and the verdict is ``otherwise``. A null address and one
    without ``://`` have an empty host and path. Rules without a host are ignored. Repeated rows are
    judged each; other columns are not read.
    """
    kind = pages.schema[id_col].dataType.simpleString()
    rules = rules.where("host is not null").select(
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), "verdict",
    )
    labels = F.reverse(F.split("host", r"\."))
    rules = rules.withColumn("key", key(labels, "path"))
    most = rules.agg(F.max(F.size(labels))).first()[0] or 1

    host, path = host_and_path(url_col)
    parent = F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))))
    keys = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("depth", parent)
    keys = keys.select("id", "host", "path", (F.col("depth") == 1).alias("original"), key(F.slice(labels, 1, F.col("depth")), "path").alias("key"))

    ends = range_ends(keys, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    of_rule, of_address = place_in_ranges(ends)
    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 31))
    addresses = keys.withColumns({"range": of_address("key", spread), "is_address": F.lit(True)})
    opened = rules.withColumns({"range": F.explode(of_rule("key")), "is_address": F.lit(False)})
    dealt = addresses.unionByName(opened, allowMissingColumns=True).repartitionById(len(ends) + 1, F.col("range"))
    swept = dealt.sortWithinPartitions("range", "key", "is_address", "verdict").mapInPandas(sweep, SWEPT.format(kind))

    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule"), "host_chars", "verdict", "rule")))
    judged = swept.groupBy("id", "host", "path").agg(best.alias("best"), F.sum(F.col("original").cast("int")).alias("rows"))
    return judged.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        F.col("id").alias(id_col), "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
