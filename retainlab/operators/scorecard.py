"""Linear scorecards: encode inputs by term kind, score in log-odds, attribute per term.

A scorecard is a fitted model of a few dozen terms. It is read once to the driver and compiled
into column expressions, so scoring a table is a single projection inside whole-stage codegen:
no join, no shuffle, no Python per row.

Term kinds:
  onehot   1.0 when the source equals levels[0] exactly, else 0.0
  binary   0.0 for levels[0], 1.0 for levels[1], -1.0 for anything else
  ordinal  the value as is
  scaled   (value - center) / scale
A null source gives a null encoded value, which makes the log-odds null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import local_direction, risk_tier, sigmoid
from .features import add_clamp, build_features


@dataclass(frozen=True)
class Term:
    position: int
    feature: str
    source: str
    kind: str
    levels: tuple[str, ...] | None
    center: float | None
    scale: float | None
    coefficient: float


@dataclass(frozen=True)
class Scorecard:
    model_name: str
    config_id: int
    intercept: float
    threshold: float
    terms: tuple[Term, ...]


KINDS = ("onehot", "binary", "ordinal", "scaled")


def _term(t) -> Term:
    d = t.asDict() if hasattr(t, "asDict") else dict(t)
    if d["kind"] not in KINDS:
        raise ValueError(f"unknown term kind {d['kind']!r}")
    levels = tuple(d["levels"]) if d.get("levels") is not None else None
    return Term(int(d["position"]), d["feature"], d["source"], d["kind"], levels, d.get("center"), d.get("scale"),
                float(d["coefficient"]))


def load_scorecards(scorecards: DataFrame, names: list[str] | None = None) -> list[Scorecard]:
    """Reads the named scorecards (all when ``names`` is None) to the driver, terms in position order."""
    df = scorecards if names is None else scorecards.filter(F.col("model_name").isin(list(names)))
    cards = []
    for r in df.orderBy("model_name").collect():
        terms = tuple(sorted((_term(t) for t in r["terms"]), key=lambda t: t.position))
        cards.append(Scorecard(r["model_name"], int(r["config_id"]), float(r["intercept"]), float(r["threshold"]), terms))
    if names is not None:
        missing = set(names) - {c.model_name for c in cards}
        if missing:
            raise ValueError(f"scorecards not found: {sorted(missing)}")
    return cards


def load_scorecard(scorecards: DataFrame, name: str) -> Scorecard:
    return load_scorecards(scorecards, [name])[0]


def encode(term: Term) -> Column:
    """The encoded value of one term, as a double column."""
    src = F.col(term.source)
    if term.kind == "onehot":
        return F.when(src.isNull(), F.lit(None).cast("double")).otherwise(
            (src.cast("string") == F.lit(term.levels[0])).cast("double"))
    if term.kind == "binary":
        s = src.cast("string")
        return (
            F.when(src.isNull(), F.lit(None).cast("double"))
            .when(s == F.lit(term.levels[0]), F.lit(0.0))
            .when(s == F.lit(term.levels[1]), F.lit(1.0))
            .otherwise(F.lit(-1.0))
        )
    if term.kind == "ordinal":
        return src.cast("double")
    return (src.cast("double") - F.lit(float(term.center))) / F.lit(float(term.scale))


def scoring_frame(df: DataFrame) -> DataFrame:
    """Adds the engineered features and the clamped role tenure that scorecard terms read."""
    return add_clamp(build_features(df))


def log_odds(card: Scorecard) -> Column:
    z = F.lit(card.intercept)
    for t in card.terms:
        z = z + F.lit(t.coefficient) * encode(t)
    return z


def probability(card: Scorecard) -> Column:
    return sigmoid(log_odds(card))


def x_name(t: Term, tag: str = "") -> str:
    return f"_x{tag}_{t.position}"


def scored(df: DataFrame, card: Scorecard, tag: str = "") -> DataFrame:
    """Adds the encoded value of every term (``_x<tag>_<position>``), then ``_z<tag>`` (log-odds)
    and ``_p<tag>`` (probability), each stage its own projection: the encodings are computed once
    and shared by the score and the attributions, and the probability once for every tier test."""
    enc = df.select("*", *[encode(t).alias(x_name(t, tag)) for t in card.terms])
    z = F.lit(card.intercept)
    for t in card.terms:
        z = z + F.lit(t.coefficient) * F.col(x_name(t, tag))
    with_z = enc.withColumn(f"_z{tag}", z)
    return with_z.withColumn(f"_p{tag}", sigmoid(F.col(f"_z{tag}")))


@dataclass(frozen=True)
class Baseline:
    """Background mean of each encoded term and the resulting base value in log-odds."""

    model_name: str
    means: tuple[float | None, ...]
    base_value: float


def _mean_key(t: Term) -> tuple:
    """Terms whose background mean comes from the same aggregate share a key. Ordinal and scaled
    terms of one source share the source's mean: the mean of (x - c) / s is (mean(x) - c) / s."""
    if t.kind in ("ordinal", "scaled"):
        return ("num", t.source)
    return (t.kind, t.source, t.levels)


def baseline_means(background: DataFrame, cards: list[Scorecard]) -> DataFrame:
    """One row: the mean encoded value of every term of every card (nulls skipped). One
    aggregation computes each distinct input mean once, however many cards share it."""
    keys: dict[tuple, str] = {}
    aggs = []
    for c in cards:
        for t in c.terms:
            k = _mean_key(t)
            if k not in keys:
                keys[k] = f"a{len(keys)}"
                expr = F.col(t.source).cast("double") if k[0] == "num" else encode(t)
                aggs.append(F.avg(expr).alias(keys[k]))
    stats = scoring_frame(background).agg(*aggs)
    cols = []
    for i, c in enumerate(cards):
        for t in c.terms:
            a = F.col(keys[_mean_key(t)])
            m = (a - F.lit(float(t.center))) / F.lit(float(t.scale)) if t.kind == "scaled" else a
            cols.append(m.alias(f"m{i}_{t.position}"))
    return stats.select(*cols)


def fit_baselines(background: DataFrame, cards: list[Scorecard]) -> list[Baseline]:
    """Background means and base values for each card. The one-row aggregate comes to the driver."""
    row = baseline_means(background, cards).first()
    out = []
    for i, c in enumerate(cards):
        means = tuple(row[f"m{i}_{t.position}"] for t in c.terms)
        base = c.intercept + sum(t.coefficient * (m if m is not None else 0.0) for t, m in zip(c.terms, means))
        out.append(Baseline(c.model_name, means, base))
    return out


def contributions(card: Scorecard, base: Baseline, tag: str = "") -> Column:
    """Per row of a ``scored`` frame, an array over terms of struct(position, feature, value,
    contribution, coef, mean), where contribution = coefficient x (encoded value - background mean)."""
    items = []
    for t, m in zip(card.terms, base.means):
        x = F.col(x_name(t, tag))
        mean = F.lit(m).cast("double")
        items.append(F.struct(
            F.lit(t.position).alias("position"), F.lit(t.feature).alias("feature"), x.alias("value"),
            (F.lit(t.coefficient) * (x - mean)).alias("contribution"),
            F.lit(t.coefficient).alias("coef"), mean.alias("mean"),
        ))
    return F.array(*items)


def ranked(items: Column, n: int | None = None) -> Column:
    """The non-null contributions sorted by |contribution| descending, ties by position; the first
    ``n`` when given. Sorting happens inside the row: no explode and no shuffle."""
    kept = F.filter(items, lambda e: e["contribution"].isNotNull())
    keyed = F.transform(kept, lambda e: F.struct(
        (-F.abs(e["contribution"])).alias("k"), e["position"].alias("position"), e.alias("e")))
    ordered = F.transform(F.sort_array(keyed), lambda e: e["e"])
    return F.slice(ordered, 1, n) if n else ordered


def top_features(card: Scorecard, base: Baseline, n: int = 10, tag: str = "") -> Column:
    """The ``n`` largest contributions as struct(feature, contribution, direction)."""
    return F.transform(ranked(contributions(card, base, tag), n), lambda e: F.struct(
        e["feature"].alias("feature"), e["contribution"].alias("contribution"),
        local_direction(e["contribution"]).alias("direction")))


def tier(card: Scorecard, tag: str = "") -> Column:
    """Risk tier from the ``_p<tag>`` column of a ``scored`` frame."""
    return risk_tier(F.col(f"_p{tag}"), card.threshold)
