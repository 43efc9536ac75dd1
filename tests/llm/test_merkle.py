"""The hash tree against a plain recursion over made-up documents."""

import hashlib

import pytest
from pyspark.sql import functions as F

from retainlab.llm import merkle

SCHEMA = "doc_id long, lang string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rise(nodes):
    """The last node over ``nodes``, and the siblings of each first node as (before, after) steps."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                step = "".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])
                for leaf in owners[k]:
                    paths[leaf].append(step)
        owners = [[leaf for k in run for leaf in owners[k]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append((row[0], digest("".join(map(written, row)))))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    risen = {g: rise([leaf for _, leaf in groups[g]]) for g in langs}
    root, upper = rise([risen[g][0] for g in langs])
    return {
        doc: (leaf, risen[g][0], root, digest("".join(a + b for a, b in [*path, *up])))
        for g, up in zip(langs, upper, strict=True)
        for (doc, leaf), path in zip(groups[g], risen[g][1], strict=True)
    }


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {"en": 700, "dé": 64, "de": 65, None: 3, "": 8}, {f"l{i}": i for i in range(1, 12)}])
def test_equals_a_plain_tree(spark, sizes):
    names = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [((i * 7919) % 10_007, lang, None if i % 5 == 0 else "Täxt " * (i % 4)) for i, lang in enumerate(names)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"leaf": merkle.row_hash("doc_id", "lang", "text"), "place": F.lit("x")})
    tree = merkle.hash_tree(docs, "lang", ["doc_id"], "leaf")
    got = tree.select("*", merkle.proof_hash().alias("proof"), merkle.folded("leaf").alias("again"), merkle.folded(F.lit("other")).alias("wrong")).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in got} == expected(rows) and len(got) == len(rows)
    assert all(r.again == r.root and (r.wrong != r.root) and r.place == "x" for r in got)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "en", "a")] * 10 + [(None, "en", None)], SCHEMA).withColumn("leaf", merkle.row_hash("text"))
    got = merkle.hash_tree(docs, "lang", ["doc_id"], "leaf").withColumn("again", merkle.folded("leaf")).collect()
    assert len(got) == 11 and all(r.again == r.root for r in got)
    assert merkle.hash_tree(docs.limit(0), "lang", ["doc_id"], "leaf").count() == 0
