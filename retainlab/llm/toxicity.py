"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Labels confirm some toxic documents; every other text, labelled clean or not, counts as unlabelled.
With the share of toxic text (the class prior) the unlabelled risk is corrected for the toxic
documents hidden in it, and the corrected negative part is kept from going below zero:

    prior * mean(loss(toxic, 1)) + max(0, mean(loss(unlabelled, 0)) - prior * mean(loss(toxic, 0)))

The classifier is linear over the distinct words of a whole text. It is trained with numpy on a
bounded sample and applied to every document where the document lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")


def word_set(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def numbered(words: set[str]) -> np.ndarray:
    """32-bit numbers of words, ascending; the sample travels and is counted in this form."""
    return np.unique(np.array([crc32(w.encode("utf-8", "surrogatepass")) for w in words], "<u4"))


@dataclass(frozen=True)
class Classifier:
    """Log-odds of toxicity: ``bias`` plus the weights of the distinct words a text holds."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = sorted(w for w in word_set(text) if w in self.weights)
        return float(1 / (1 + np.exp(-self.bias - sum(map(self.weights.get, found)))))


def evidence(a: np.ndarray, n: int, b: np.ndarray, m: int) -> np.ndarray:
    """Likelihood-ratio statistic of words in ``a`` of n toxic and ``b`` of m unlabelled texts.

    Words that are not more frequent in toxic texts get 0.
    """
    share = (a + b) / (n + m)

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-300)), 0.0)

    total = part(a, share * n) + part(b, share * m) + part(n - a, (1 - share) * n) + part(m - b, (1 - share) * m)
    return np.where(a * m > b * n, 2 * total, 0.0)


def fit(
    texts: list[np.ndarray],
    toxic: np.ndarray,
    prior: float,
    least_evidence: float = 12.0,
    shrinkage: float = 0.035,
    steps: int = 1000,
    rate: float = 0.05,
) -> tuple[dict[int, float], float]:
    """Weights of word numbers and the bias, by non-negative positive-unlabelled training in Adam steps.

    ``texts`` holds the distinct word numbers of each text. The words used are those seen in at least two toxic texts with ``least_evidence`` for being more
    frequent there. ``shrinkage`` over the number of toxic texts is the penalty on squared weights.
    Without toxic or without unlabelled texts every text scores the prior.
    """
    n, n_toxic = len(texts), int(toxic.sum())
    start = float(np.clip(prior, 1e-4, 1 - 1e-4))
    if n_toxic in (0, n):
        return {}, float(np.log(start / (1 - start)))
    words, at = np.unique(np.concatenate(texts), return_inverse=True)
    row = np.repeat(np.arange(n), [len(t) for t in texts])
    in_toxic = np.bincount(at[toxic[row]], minlength=len(words)).astype(float)
    in_rest = np.bincount(at[~toxic[row]], minlength=len(words)).astype(float)
    kept = (in_toxic > 1) & (evidence(in_toxic, n_toxic, in_rest, n - n_toxic) >= least_evidence)
    place = np.cumsum(kept) - 1
    row, at = row[kept[at]], place[at[kept[at]]]
    size = int(kept.sum())

    share = np.where(toxic, 1 / n_toxic, 1 / (n - n_toxic))
    w, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, w[at], n) + w[-1]
        p, as_clean = 1 / (1 + np.exp(-z)), np.logaddexp(0, z)
        clean_risk = as_clean[~toxic].mean() - prior * as_clean[toxic].mean()
        if clean_risk >= 0:
            slope = share * np.where(toxic, -prior, p)
        else:
            slope = share * np.where(toxic, prior * p, -p)
        grad = np.append(np.bincount(at, slope[row], size) + shrinkage / n_toxic * w[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return dict(zip(words[kept].tolist(), w[:-1].tolist(), strict=True)), float(w[-1])


def train(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_toxic: int = 3000,
    most_unlabelled: int = 12000,
    seed: int = 5,
) -> Classifier:
    """Trains on a bounded sample of ``docs``: about ``most_toxic`` and ``most_unlabelled`` texts.

    ``usable`` is a condition on the id column; other rows are read neither as texts nor as labels.
    The class prior is the share of toxic rows among all usable labels. Null labels and labels of
    no document count as absent; several labels of one id count as toxic if one is.
    """
    key = F.col(id_col).alias("id")
    keep = F.lit(True) if usable is None else usable
    marks = labels.where(keep & F.col(label_col).isNotNull()).groupBy(key).agg(F.max(label_col).alias("toxic"))
    known = marks.agg(F.count("*").alias("n"), F.sum((F.col("toxic") == 1).cast("long")).alias("toxic")).first()
    n_toxic, prior = known["toxic"] or 0, (known["toxic"] or 0) / max(1, known["n"])
    usable_docs = docs.where(keep)
    rest = usable_docs.count() - n_toxic
    draw = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000)) / 1_000_000
    ids = usable_docs.select(key).join(marks.where("toxic = 1"), "id", "left")
    ids = ids.where(draw < F.when(F.col("toxic") == 1, most_toxic / max(1, n_toxic)).otherwise(most_unlabelled / max(1, rest)))
    rows = usable_docs.select(key, F.col(text_col).alias("text")).join(F.broadcast(ids.distinct()), "id")

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            sets, toxic = [word_set(t) for t in f.text], f.toxic == 1
            spelled = [" ".join(sorted(w)) if t else "" for w, t in zip(sets, toxic, strict=True)]
            numbers = [numbered(w).tobytes() for w in sets]
            yield pd.DataFrame({"id": f.id.astype(str), "toxic": toxic, "numbers": numbers, "words": spelled})

    sample = rows.mapInPandas(split, "id string, toxic boolean, numbers binary, words string").toPandas()
    sample = sample.sort_values(["id", "numbers"])
    weights, bias = fit([np.frombuffer(n, "<u4") for n in sample.numbers], sample.toxic.to_numpy(bool), prior)
    spelled = {w for words in sample.words for w in words.split()}
    named = ((w, weights.get(crc32(w.encode("utf-8", "surrogatepass")))) for w in sorted(spelled))
    return Classifier({w: x for w, x in named if x is not None}, bias)


def score_documents(docs: DataFrame, model: Classifier, text_col: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1, higher is likelier toxic) from the whole text; null counts as empty.

    An input column named ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return docs.withColumn("score", score(F.col(text_col)))
