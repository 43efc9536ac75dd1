"""Connected components against a plain union of sets."""

import random

from retainlab.llm import graph


def test_components_across_many_tasks(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(0, 120)]
    star = [(500, 501 + i) for i in range(200)]
    loose = [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(180)]
    edges = chain + star + loose + star[:20] + [(7, 7)]
    rng.shuffle(edges)
    root = {n: n for e in edges if e[0] != e[1] for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if root.get(a) != root.get(b):
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    table = spark.createDataFrame(edges, "a long, b long")
    for share in (100, 20_000):
        found = graph.components(table, share).collect()
        assert len(found) == len(root) and {r.node: r.component for r in found} == root
    assert graph.components(table.limit(0)).count() == 0
