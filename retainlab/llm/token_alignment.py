"""Aligning the tokens of two tokenizers on the same texts.

Both tokenizers cut a text's bytes into tokens. Wherever a token of each ends at the same byte, the
text can be cut for both, so the tokens between two such places form a group, and the two tokens
that end a group are linked. Most groups are one token to one token. The end offsets are therefore
compared along a diagonal, at the current difference between the two token indices, in slices that
double while they agree. At a disagreement the ends are followed one by one to the next common end,
which sets the new difference.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainlab.llm.packing import PIECES, byte_signs
from retainlab.llm.words import in_portions


class ByteTokens:
    """A byte-level BPE file of ``tokenizers``; the strings of its special tokens are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        signs, special = byte_signs(), {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(signs.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.bpe = tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.bpe.encode_ordinary(" " + text)


class PieceTokens:
    """A ``sentencepiece`` model, which puts the space before a text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


def common_ends(a: bytes, b: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The indices of the tokens in ``a`` and in ``b`` that end together.

    Both hold the sizes of tokens that cut the same bytes, so where two tokens end together, the
    next ends agree as long as the sizes do.
    """
    i = j = 0
    starts, shifts, lengths = [], [], []
    while i < len(a):
        first, shift, size = i, j - i, 4
        while i < len(a) and a[i : i + size] == b[j : j + size]:
            i, j, size = i + size, j + size, 2 * size
        while i < len(a) and size > 1:
            size //= 2
            if a[i : i + size] == b[j : j + size]:
                i, j = i + size, j + size
        starts.append(first)
        shifts.append(shift)
        lengths.append(min(i, len(a)) - first)
        if i < len(a):
            ahead = a[i] - b[j]
            while ahead:
                if ahead < 0:
                    i += 1
                    ahead += a[i]
                else:
                    j += 1
                    ahead -= b[j]
            starts.append(i)
            shifts.append(j - i)
            lengths.append(1)
            i, j = i + 1, j + 1
    n = np.array(lengths, int)
    in_a = np.arange(n.sum()) + np.repeat(np.array(starts, int) - n.cumsum() + n, n)
    return in_a, in_a + np.repeat(np.array(shifts, int), n)


class Aligner:
    """Groups and links of one text after another. No token may be longer than 255 bytes."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = ByteTokens(byte_path), PieceTokens(piece_path)
        sizes = [np.array([len(t) for t in side.tokens]) for side in (self.a, self.b)]
        if max(s.max() for s in sizes) > 255:
            raise ValueError("a token is longer than 255 bytes")
        self.a_sizes, self.b_sizes = (s.astype("u1") for s in sizes)
        self.most = max(map(len, sizes))
        self.id_type = "<u2" if self.most <= 1 << 16 else "<u4"
        #: Every id as text with the sign after it: within a side, between the sides, after a group.
        written = np.array([f"{i}{sign}".encode() for sign in ",|;" for i in range(self.most)])
        self.written = written.view("u1").reshape(len(written), -1)

    def align(self, text: str | None) -> tuple[int, int, int, bytes, str]:
        """Numbers of tokens and groups, the linked ids, and the groups as text."""
        pieces = self.b.encode(text) if text else []
        # Byte-level tokens always join to the text; pieces do unless the model normalises it.
        if not pieces or b"".join(map(self.b.tokens.__getitem__, pieces)) != (" " + text).encode("utf-8", "surrogatepass"):
            return 0, 0, 0, b"", ""
        a, b = (np.frombuffer(array("i", ids), "i4") for ids in (self.a.encode(text), pieces))
        a_ends, b_ends = common_ends(self.a_sizes[a].tobytes(), self.b_sizes[b].tobytes())
        links = np.column_stack([a[a_ends], b[b_ends]]).astype(self.id_type).tobytes()
        return len(a), len(b), len(a_ends), links, self.write(a, b, a_ends, b_ends)

    def write(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, the first tokenizer's before the second's."""
        a_at = np.arange(len(a)) + np.repeat(np.r_[0, b_ends[:-1] + 1], np.diff(a_ends, prepend=-1))
        b_at = np.arange(len(b)) + np.repeat(a_ends + 1, np.diff(b_ends, prepend=-1))
        line = np.empty(len(a) + len(b), int)
        line[a_at], line[b_at] = a, b
        line[a_at[a_ends]] += self.most
        line[b_at[b_ends]] += 2 * self.most
        signs = self.written[line]
        return signs[signs > 0][:-1].tobytes().decode("ascii")


def align_tokens(
    docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with its two tokenizations aligned.

    Columns: the id column, ``n_a`` and ``n_b`` (tokens by the byte-level BPE file and by the
    sentencepiece model), ``n_groups``, ``links`` (the two ids that end each group together, as
    unsigned little-endian integers of equal width) and ``groups`` (all ids, as
    ``a1,a2|b1;a3|b2,b3``). The text is encoded with a space before it. A null or empty text, and one
    that the model does not keep byte for byte, has no tokens: zeros and empty values. Long texts are
    aligned whole. Rows with equal or null ids are separate documents; input columns other than the
    two named are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(byte_path, piece_path)
        for frame in frames:
            for part in in_portions(frame.text):
                found = [aligner.align(t) for t in frame.text.iloc[part]]
                out = pd.DataFrame(found, columns=["n_a", "n_b", "n_groups", "links", "groups"])
                out.insert(0, "id", frame.id.iloc[part].to_numpy())
                yield out

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = rows.mapInPandas(align, f"id {kind}, n_a long, n_b long, n_groups long, links binary, groups string")
    return aligned.withColumnRenamed("id", id_col)


def linked_pairs(links: pd.Series, n_groups: pd.Series) -> np.ndarray:
    """The links of many texts as one number each: the first id times 2 ** 32 plus the second."""
    raw, n = b"".join(links), max(int(n_groups.sum()), 1)
    a, b = np.frombuffer(raw, f"<u{len(raw) // n // 2 or 2}").reshape(-1, 2).astype(int).T
    return a << 32 | b


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each two ids are linked: ``pair`` (as in ``linked_pairs``), ``n``, and ``best``, whether
    the second id has no more frequent partner.

    One of two linked tokens ends with the other's bytes. There are therefore at most as many pairs
    as the tokens of both vocabularies have bytes, however many texts there are.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pair, n = np.unique(linked_pairs(frame.links, frame.n_groups), return_counts=True)
            yield pd.DataFrame({"pair": pair, "n": n})

    parts = aligned.select("links", "n_groups").mapInPandas(count, "pair long, n long")
    counts = parts.groupBy("pair").agg(F.sum("n").alias("n"))
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(second)))


def measure_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``n_best``, the links to a token's most frequent partner, and ``count_sum``, the sum of the
    links' counts. ``counts`` is what ``link_counts`` gives; its bounded table goes to every task."""
    known = counts.toPandas().sort_values("pair")
    pairs, n, best = (known[c].to_numpy(int) for c in ("pair", "n", "best"))

    @F.pandas_udf("n_best long, count_sum long")
    def measure(links: pd.Series, n_groups: pd.Series) -> pd.DataFrame:
        at, ends = np.searchsorted(pairs, linked_pairs(links, n_groups)), np.r_[0, n_groups.cumsum()]
        sums = [np.diff(np.r_[0, x[at].cumsum()][ends]) for x in (best, n)]
        return pd.DataFrame({"n_best": sums[0], "count_sum": sums[1]})

    return aligned.withColumn("found", measure("links", "n_groups")).select(*aligned.columns, "found.*")
