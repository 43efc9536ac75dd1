"""Aligned tokens against the tokenizers' own libraries and a plain search for common ends."""

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from retainlab.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "\n", "a", "The unbelievable naïveté of tokenisation.", "  two  spaces\tand\r\nlines \n\n", "Straße 日本語 🙂 <s> <|endoftext|> </s>",
         "e\u0301 ﬁ Ａ", "x" * 3000, "Word and word again, " * 4000, "a\u0000b", "def f(x):\n    return x\n"]


def plain(text):
    """Token ids and the ends of each side, or nothing."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    a, b = byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    signs = token_alignment.byte_signs()
    a_bytes = [bytes(signs[c] for c in byte_level.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not (b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode()):
        return [], [], [], []
    return a, b, np.cumsum([len(t) for t in a_bytes]).tolist(), np.cumsum([len(t) for t in b_bytes]).tolist()


def test_groups_and_links_match_a_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("links", F.lit(1))
    aligned = token_alignment.align_tokens(docs.union(docs.where("doc_id = 5")), *FILES)
    got = {r.doc_id: r for r in token_alignment.measure_links(aligned, token_alignment.link_counts(aligned)).collect()}
    links, counts = {}, Counter()
    for doc, text in enumerate(TEXTS):
        a, b, a_ends, b_ends = plain(text) if text else ([], [], [], [])
        common = sorted(set(a_ends) & set(b_ends))
        groups, last = [], (0, 0)
        for end in common:
            now = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[last[0] : now[0]])) + "|" + ",".join(map(str, b[last[1] : now[1]])))
            last = now
        links[doc] = [(a[a_ends.index(e)], b[b_ends.index(e)]) for e in common]
        counts.update(links[doc] * (2 if doc == 5 else 1))
        assert (got[doc].n_a, got[doc].n_b, got[doc].n_groups) == (len(a), len(b), len(common)), text
        assert got[doc].groups == ";".join(groups)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for doc, pairs in links.items():
        assert got[doc].count_sum == sum(counts[p] for p in pairs)
        assert got[doc].n_best == sum(counts[p] == highest[p[1]] for p in pairs)
    assert aligned.count() == len(TEXTS) + 1 and sum(map(len, links.values())) > 4000


def test_common_ends_of_random_cuts():
    rng = np.random.default_rng(5)
    for size in rng.integers(1, 250, 500):
        sides = [np.unique(np.r_[rng.choice(size, rng.integers(0, size)), size - 1]) + 1 for _ in range(2)]
        a, b = token_alignment.common_ends(*(np.diff(s, prepend=0).astype("u1").tobytes() for s in sides))
        assert sides[0][a].tolist() == sides[1][b].tolist() == np.intersect1d(*sides).tolist()


def test_empty_table(spark):
    aligned = token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert token_alignment.measure_links(aligned, token_alignment.link_counts(aligned)).count() == 0
