"""Packing tokenised documents into fixed-length training sequences of balanced cost.

A piece of n tokens costs ``n + n * n / quadratic`` units: a linear part for the dense layers and a
quadratic part for attention inside the piece. Whole sequences are cut from long documents first;
the remaining pieces are assigned in descending length to the cheapest sequence that has room for
them. A piece that fits nowhere is cut to fill the emptiest sequence. Only the last sequence of a
group of documents can be left part empty.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The pre-tokeniser pattern of byte-level BPE files: contractions, then letters, digits or other
#: signs with the space before them, then white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for signs from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Token ids of texts as little-endian 32-bit bytes, by a byte-level BPE file of ``tokenizers``.

    A text that holds one of the file's special tokens is encoded by ``tokenizers``, which gives the
    token its own id and is loaded only then. The file's ids must follow the order of its merges.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        signs, special = byte_signs(), [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(map(signs.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bpe = tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.path = path
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    @cached_property
    def whole(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> bytes:
        if self.special.search(text):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.bpe.encode_ordinary(text)).tobytes()


def assign(lengths: np.ndarray, capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces as (document, start, length, sequence, offset) of one group of documents."""
    full, rest = np.divmod(lengths, capacity)
    pieces, sequence = [], 0
    for doc in np.flatnonzero(full):
        for k in range(full[doc]):
            pieces.append((int(doc), k * capacity, capacity, sequence, 0))
            sequence += 1
    n = -(-int(rest.sum()) // capacity)
    room, cost = np.full(n, capacity), np.zeros(n)
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(full[doc]) * capacity, int(rest[doc])
        while left:
            fits = room >= left
            to = int(np.where(fits, cost, np.inf).argmin() if fits.any() else room.argmax())
            put = min(left, int(room[to]))
            pieces.append((int(doc), start, put, sequence + to, capacity - int(room[to])))
            room[to] -= put
            cost[to] += put + put * put / quadratic
            start, left = start + put, left - put
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = 1024,
    end_id: int = 0,
    quadratic: float = 4096.0,
    group_tokens: int = 500_000,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document placed in a sequence.

    Columns: the id column, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence; ``with_ids`` adds the ids themselves. Each document ends with
    ``end_id``; a null or empty text is that id alone. Rows with equal ids are separate documents.
    Input columns other than the two named are not read.

    Documents are packed where they are read, in groups of about ``group_tokens`` tokens, so nothing
    is shuffled and a worker holds one group. A sequence is numbered by its task and its place
    there; a recomputed task numbers alike as long as its input rows come in the same order, which
    they do from stored files.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = Encoder(tokenizer_path), array("I", [end_id]).tobytes()
        base = TaskContext.get().partitionId() << 33
        ids, tokens, held = [], [], 0

        def placed() -> pd.DataFrame:
            nonlocal base
            lengths = np.array([len(t) // 4 for t in tokens])
            out = pd.DataFrame(
                assign(lengths, sequence_tokens, quadratic),
                columns=["doc", "start", "length", "sequence_id", "offset"],
            )
            cut = [tokens[d][4 * s : 4 * (s + n)] for d, s, n in zip(out.doc, out.start, out.length, strict=True)]
            out["id"], out["doc_tokens"] = [ids[d] for d in out.doc], lengths[out.doc]
            out["ids_crc32"] = [zlib.crc32(c) for c in cut]
            if with_ids:
                out["ids"] = [np.frombuffer(c, "<u4").astype("int32") for c in cut]
            out["sequence_id"] += base
            base = int(out.sequence_id.max()) + 1
            return out.drop(columns="doc")

        for frame in frames:
            for doc, text in zip(frame.id, frame.text, strict=True):
                ids.append(doc)
                tokens.append(encoder.encode(text or "") + end)
                held += len(tokens[-1]) // 4
                if held >= group_tokens:
                    yield placed()
                    ids, tokens, held = [], [], 0
        if tokens:
            yield placed()

    schema = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        pack, schema + (", ids array<int>" if with_ids else "")
    )
    return packed.withColumnRenamed("id", id_col)
