"""Main text of web pages by the container paths that the pages of a host agree on.

Every page proposes the path of the smallest container that holds most of its text. The proposals of
a host are summed, weighted by the text behind them, and each page is read again from the container
at its host's winning path. Paths are tag names with classes whose numbers are generalised, so pages
made by one template share them. An article's title and lead often stand beside the container of its
body, so a page proposes the article around that container.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.session import cut_lineage

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|button|title|object)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][\w:-]*)([^>]*)>"
    r"|<[!?][^>]*>",
    re.I | re.S,
)
NAME = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset("article main section div td body".split())
#: Elements that are closed by the next one of their kind in the same list or table.
ITEMS = {"li": "ul ol", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "fieldset form"}
#: Elements and words of class, id and role names that mark what is not the article.
ASIDE = frozenset("nav footer aside head".split())
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer login masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo promotion related search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Marks that leave no doubt, also on a paragraph.
NEVER = frozenset("advert adverts advertisement advertising consent cookie cookies sponsored".split())
#: Marks of what readers wrote.
READERS = frozenset("comment comments disqus".split())
#: Elements that are text themselves; few marks say that they are beside the article.
TEXTS = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote".split())


def blocks(page: str | None) -> list[tuple[tuple[str, ...], str, bool]]:
    """Path and text of each text block of a page that is not beside the article, and whether it is a title.

    A form or a container with a marked name is beside the article unless it holds most of the
    page's text and no title stands outside it. Readers' comments can be longer than an article, so a
    container named after them is beside it whenever there is text without any mark.
    """
    found = list(all_blocks(page))
    held: dict[tuple[int, bool], int] = defaultdict(int)
    unmarked = any(not marks for _, _, _, marks in found)
    for _, text, _, marks in found:
        for mark in marks:
            held[mark] += len(text)
    most, around = sum(len(text) for _, text, _, _ in found) / 2, set()
    for mark in sorted(held):
        if held[mark] > most and not (mark[1] and unmarked) and not any(title and around.issuperset(marks) for _, _, title, marks in found):
            around.add(mark)
    return [(path, text, title) for path, text, title, marks in found if around.issuperset(marks)]


def all_blocks(page: str | None) -> Iterator[tuple[tuple[str, ...], str, bool, tuple[tuple[int, bool], ...]]]:
    """Path and text of each text block outside navigation and the like, whether it is a title, and
    the forms and marked elements around it, outermost first: their place, and whether they are named
    after readers' comments."""
    stack: list[tuple[str, str, tuple[tuple[int, bool], ...] | None]] = []
    parts: list[str] = []
    at, page = 0, page or ""

    def block() -> Iterator[tuple[tuple[str, ...], str, bool, tuple[tuple[int, bool], ...]]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        marks = stack[-1][2] if stack else ()
        if text and marks is not None:
            path = tuple(label for tag, label, _ in stack if tag in CONTAINERS)
            yield path, text, any(tag == "h1" for tag, _, _ in stack), marks

    def close(tag: str, inside: str = "") -> None:
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] == tag:
                del stack[k:]
                return
            if stack[k][0] in inside.split():
                return

    for token in TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        yield from block()
        if token[2] or token[5]:
            close(tag)
            continue
        close("p", "article main section div td body li blockquote")
        if tag in ITEMS:
            close(tag, ITEMS[tag])
        if tag == "hr":
            continue
        named = {k.lower(): a or b or c for k, a, b, c in NAME.findall(token[4] or token[7] or "")}
        words = re.split(r"[\W_]+", " ".join(named.values()).lower())
        marked = tag not in ("html", "body") and not (NEVER if tag in TEXTS else MARKS).isdisjoint(words)
        site_header = tag == "header" and not any(t in ("article", "main") for t, _, _ in stack)
        marks = stack[-1][2] if stack else ()
        if tag in ASIDE or site_header:
            marks = None
        elif marks is not None and (tag == "form" or marked):
            marks = (*marks, (token.start(), not READERS.isdisjoint(words)))
        label = ".".join([tag, *sorted(re.sub(r"\d+", "#", named.get("class", "")).split())])
        stack.append((tag, label, marks))
    parts.append(page[at:])
    yield from block()


def proposal(page: str | None, share: float = 0.7) -> tuple[str, int]:
    """Path of the article around the smallest container with ``share`` of a page's text, and the
    length of the text in that container."""
    held: dict[tuple[str, ...], int] = defaultdict(int)
    titled: set[tuple[str, ...]] = set()
    for path, text, title in blocks(page):
        for k in range(len(path) + 1):
            held[path[:k]] += len(text)
            if title:
                titled.add(path[:k])
    enough = [p for p, n in held.items() if n >= share * held[()]]
    best = max(enough, key=lambda p: (len(p), held[p], p), default=())
    return ">".join(article_around(best, titled)), held[best]


def article_around(path: tuple[str, ...], titled: set[tuple[str, ...]]) -> tuple[str, ...]:
    """The outermost article or else main element on a path, or else the nearest container below the
    body that has a title; the path itself if there is none."""
    tags = [label.split(".")[0] for label in path]
    for tag in ("article", "main"):
        if tag in tags:
            return path[: tags.index(tag) + 1]
    least = tags.index("body") + 1 if "body" in tags else 0
    return next((path[:k] for k in range(len(path), least, -1) if path[:k] in titled), path)


def text_at(page: str | None, path: str | None) -> str:
    """Blocks inside the container at ``path``, one per line; all of them if the page has no such text."""
    want = tuple((path or "").split(">")) if path else ()
    found = blocks(page)
    return "\n".join([t for p, t, _ in found if p[: len(want)] == want] or [t for _, t, _ in found])


def main_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Adds ``text``, the page's article, and replaces a column of that name.

    Blocks stand in page order, one per line, with character references decoded and white space
    turned into single spaces. A null or empty page has an empty text. Pages without a URL, or whose
    URL names no host, form a host of their own.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))

    @F.pandas_udf("path string, weight long")
    def propose(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([proposal(p) for p in column], columns=["path", "weight"])

    @F.pandas_udf("string")
    def extract(column: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([text_at(p, q) for p, q in zip(column, paths, strict=True)], dtype=object)

    votes = pages.select(host.alias("host"), propose(html_col).alias("vote")).where("vote.weight > 0")
    votes = votes.groupBy("host", "vote.path").agg(F.sum("vote.weight").alias("weight"))
    winner = F.max_by("path", F.struct("weight", "path")).alias("path")
    winners = cut_lineage(votes.groupBy("host").agg(winner).select(F.struct("host", "path").alias("host_winner")))
    return (
        pages.join(winners, host == F.col("host_winner.host"), "left")
        .withColumn("text", extract(html_col, F.col("host_winner.path")))
        .drop("host_winner")
    )
