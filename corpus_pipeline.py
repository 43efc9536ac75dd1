"""Turns raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept and returns documents again, until the
last one returns the packed pieces. Stages are written as Parquet, so a lost executor never reaches
back over more than one of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.llm import lines, mixing, near_duplicates, packing, toxicity
from retainlab.llm.queries import read, source_weight
from retainlab.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the classifier, trained on all labels, finds likelier toxic than not."""
    model = toxicity.train(docs, read(spark, sf_dir, "labels"))
    return toxicity.score_documents(docs, model).where("score < 0.5").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes recurring lines out of the texts and counts their characters anew; keeps every document."""
    left = lines.drop_recurring_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, and rows without an id."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(cut_lineage(copies), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their weights; a repeat is a row."""
    sized = cut_lineage(docs.withColumn("size", mixing.words(F.col("text"))))
    taken = mixing.mix_sources(sized, source_weight()).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every token of the mix in sequences of at most 1,024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a data folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
