"""Address rules against a plain search through all rules, on made-up addresses."""

import random

from pyspark.sql import functions as F

from retainlab.llm import url_rules


def judged_plainly(url, rules, otherwise="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fitting = [
        (len(h + p), len(h), v, h + p)
        for h, p, v in ((h.lower(), p or "", v) for h, p, v in rules if h is not None)
        if ("." + host).endswith("." + h) and path.startswith(p)
    ]
    _, _, verdict, rule = max(fitting, default=(0, 0, otherwise, None))
    return host, path, rule, verdict


def test_judges_like_a_search_through_all_rules(spark):
    rng = random.Random(3)
    names, parts = ["a", "b", "ab", "com", "Net", "x-1"], ["a", "ab", "b/", "/", "é", ""]
    host = lambda: ".".join(rng.choices(names, k=rng.randint(1, 4)))
    path = lambda: "/" + "".join(rng.choices(parts, k=rng.randint(0, 4)))
    rules = [(host(), path(), rng.choice(["allow", "block"])) for _ in range(300)]
    rules += [("com", "/", "allow"), ("com", "/", "block"), ("a.com", None, "block"), (None, "/", "block")]
    urls = [f"http://{host()}{path()}{rng.choice(['', '?q=/a', '#a/b'])}" for _ in range(900)] + ["http://b.a.com/a"] * 300
    urls += [None, "", "a.com/a", "http://", "http://com", "x://y://a.com/b", "http://com?/a", "http://a.com/" + "ab" * 9000, "http://" + "a." * 3000 + "com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages = pages.union(pages.where("page_id = 4")).withColumns({"host": F.lit("other"), "key": F.lit(1)})
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted(r.page_id for r in got) == sorted([*range(len(urls)), 4])
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == judged_plainly(urls[r.page_id], rules)


def test_without_rules_or_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/b")], "page_id long, url string")
    got = url_rules.judge_urls(pages, rules, otherwise="block").collect()
    assert [tuple(r) for r in got] == [(1, "a.com", "/b", None, "block")]
    assert url_rules.judge_urls(pages.where("page_id = 0"), rules).count() == 0
