"""Dropping lines that recur across documents, by their log templates.

A tree of fixed depth sorts lines by their number of words and then by their leading words; words
with a digit are variable fields from the start. Lines of very few words have no such fields and are
templates of their own. Inside a leaf, lines that have their leading words and at least half of the others
in common share a template, whose differing words are variable too. How often each word stands at its place
in the leaf tells which words those are, so a template depends neither on the order of the lines nor
on how many there are. A template that turns up in many unrelated documents is boilerplate, and its
lines are dropped.

Copies of one document are not evidence of boilerplate, or all of them would lose their text.
Documents are therefore counted by family. Each draws a few of its five-word shingles, those with the
smallest hashes, and is named by one that only a quarter of them are rarer than. Near copies share
that one; documents that merely have a passage in common do not, so they count one by one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from retainlab.llm.near_duplicates import shingle_sets
from retainlab.llm.words import in_portions
from retainlab.session import cut_lineage, only_result

FIELD = "<*>"
#: Shingles that tell the family of a document.
DRAWN = 8


@F.pandas_udf(ArrayType(LongType()))
def drawn_shingles(texts: pd.Series) -> pd.Series:
    """The ``DRAWN`` smallest shingle hashes of each text, or all it has."""
    return pd.Series([s[:DRAWN].astype("int64") for part in in_portions(texts) for s in shingle_sets(list(texts[part]))], dtype=object)


def families(texts: DataFrame) -> DataFrame:
    """``doc`` and ``family`` of each (``doc``, ``text``) row with words; near copies share a family."""
    drawn = cut_lineage(texts.select("doc", F.explode(drawn_shingles("text")).alias("shingle")))
    shared = cut_lineage(drawn.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"))
    spread = F.struct(F.coalesce("n", F.lit(1)), "shingle")
    ranked = drawn.join(shared, "shingle", "left").groupBy("doc").agg(F.sort_array(F.collect_set(spread), asc=False).alias("ranked"))
    return ranked.select("doc", F.element_at("ranked.shingle", F.ceil(0.75 * F.size("ranked")).cast("int")).alias("family"))


def parsed_lines(rows: DataFrame, text: Column, keep: list[str], least_words: int, depth: int) -> DataFrame:
    """One row per line that is not blank: its number, leaf, masked line and hash.

    A line of fewer than ``least_words`` words is not masked and has a leaf for itself.
    """
    short = F.size(F.split("plain", " ", least_words)) < least_words
    # Looks for a digit from the start of each word only, so the time is linear in the line.
    fields = F.regexp_replace("plain", r"(?<!\S)[^\s\d]*+\d\S*+", FIELD)
    return (
        rows.select(*keep, F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
        .withColumn("plain", F.trim(F.regexp_replace("line", r"\s+", " ")))
        .where("plain != ''")
        .withColumn("masked", F.when(short, F.col("plain")).otherwise(fields))
        .withColumn("words", F.split("masked", " "))
        .withColumn("leaf", F.xxhash64(F.size("words"), F.when(short, F.col("words")).otherwise(F.slice("words", 1, depth))))
        .select(*keep, "line_no", "leaf", F.xxhash64("masked").alias("line"), "masked")
    )


def templates(rows: DataFrame, depth: int) -> DataFrame:
    """``line`` and ``template`` of each (``leaf``, ``masked``, ``n`` occurrences) row.

    A template is made of its leading ``depth`` words and half of the others: those that stand at their
    place in most lines of the leaf. Words that the lines of a template have in common outnumber the varying
    ones, unless one of these is commoner still in other lines of the leaf.
    """
    words = rows.select("leaf", "masked", "n", F.posexplode(F.split("masked", " ")).alias("at", "word"))
    words = cut_lineage(words.select("leaf", F.xxhash64("masked").alias("line"), "n", "at", F.xxhash64("word").alias("word")))
    common = words.groupBy("leaf", "at", "word").agg(F.sum("n").alias("lines"))
    ranked = words.join(common, ["leaf", "at", "word"]).groupBy("leaf", "line").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("lines")).alias("lines"), "at", "word"))).alias("words"))
    constant = F.slice("words", F.lit(1), (depth + F.ceil((F.size("words") - depth) / 2)).cast("int"))
    named = F.sort_array(F.transform(constant, lambda w: F.struct(w["at"], w["word"])))
    return ranked.select("line", F.xxhash64("leaf", named).alias("template"))


def recurring_lines(texts: DataFrame, least_documents: int, least_share: float, least_words: int, depth: int) -> DataFrame:
    """``lines_doc`` and ``lines_numbers``, the lines of recurring templates, of (``doc``, ``text``) rows that have any."""
    lines = cut_lineage(parsed_lines(texts, keep=["doc"], text=F.col("text"), least_words=least_words, depth=depth))
    leaves = cut_lineage(lines.select("leaf", "doc").distinct().groupBy("leaf").count()
                         .where(F.col("count") >= least_documents).select("leaf"))
    distinct = lines.join(leaves, "leaf", "left_semi").groupBy("leaf", "masked").agg(F.count("*").alias("n"))
    lines = lines.drop("masked")
    of_line = cut_lineage(templates(distinct, depth))
    holders = cut_lineage(lines.join(of_line, "line").select("template", "doc").distinct())
    recurring = cut_lineage(
        holders.join(families(texts), "doc")
        .groupBy("template", "family").agg(F.count("*").alias("n"))
        .groupBy("template").agg(F.count("*").alias("families"), F.sum("n").alias("n"))
        .where((F.col("families") >= least_documents) & (F.col("families") >= least_share * F.col("n")))
        .select("template")
    )
    bad = cut_lineage(of_line.join(recurring, "template", "left_semi").select("line"))
    return (
        lines.join(bad, "line", "left_semi")
        .groupBy(F.col("doc").alias("lines_doc"))
        .agg(F.collect_set("line_no").alias("lines_numbers"))
    )


def drop_recurring_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_documents: int = 10,
    least_share: float = 0.2,
    least_words: int = 3,
    depth: int = 3,
) -> DataFrame:
    """``docs`` with the lines of recurring templates taken out of ``text_col``; all rows stay.

    A template recurs if its lines stand in documents of at least ``least_documents`` families, and
    these are at least ``least_share`` of the documents that hold it. Lines of fewer than
    ``least_words`` words recur only as they are, blank lines always stay. A null text stays null, a text of recurring lines only
    becomes empty. Adds ``lines_dropped`` (replacing a column of that name); rows equal in id and
    text are treated alike.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.select(key.alias("doc"), F.col(text_col).alias("text"))
    drop = only_result(lambda: recurring_lines(texts, least_documents, least_share, least_words, depth))
    kept = F.filter(F.split(F.col(text_col), "\n"), lambda _, i: ~F.array_contains("lines_numbers", i))
    return (
        docs.join(drop.hint("shuffle_merge"), key == F.col("lines_doc"), "left")
        .withColumn(text_col, F.when(F.col("lines_doc").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
        .withColumn("lines_dropped", F.when(F.col("lines_doc").isNull(), 0).otherwise(F.size("lines_numbers")))
        .drop("lines_doc", "lines_numbers")
    )
