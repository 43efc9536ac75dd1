"""The corpus jobs over a data folder: each reads its whole tables and returns its whole result."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.llm import (
    chats,
    lines,
    merkle,
    mixing,
    near_duplicates,
    packing,
    repeats,
    similar_vectors,
    token_alignment,
    toxicity,
    url_rules,
    vector_search,
    web_text,
)
from retainlab.session import cut_lineage


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_weight():
    """Weights 5, 2, 1, repeating over the sources in code point order."""
    return F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("source_rank") % 3 + 1).cast("int"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes, at most three epochs."""
    docs = read(spark, data_dir, "documents")
    sized = cut_lineage(docs.select("doc_id", "source", mixing.words(F.col("text")).alias("size")))
    mix = mixing.mix_sources(sized, source_weight())
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of at most 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read(spark, data_dir, "documents"), path)


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, chosen by id, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document by a classifier trained on four fifths of the labels."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.train(docs, read(spark, data_dir, "labels"), ~held_out())
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across unrelated documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_recurring_lines(docs).select("doc_id", "lines_dropped", "text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return similar_vectors.similar_vectors(read(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding."""
    rows = read(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(rows, rows.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = web_text.main_texts(read(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations without earlier snapshots of themselves, rendered for training."""
    return chats.maximal_conversations(read(spark, data_dir, "conversations"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occurred before."""
    left = repeats.remove_repeats(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: Which addresses to keep, as (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page's address may be used, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, data_dir, "pages"), rules)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(read(spark, data_dir, "documents"), *paths)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    kept = cut_lineage(aligned.select("doc_id", "n_a", "n_b", "n_groups", "links", digest))
    measured = token_alignment.measure_links(kept, token_alignment.link_counts(kept))
    return measured.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def in_lower_case(column: str):
    """A-Z as a-z; other letters stay."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document checked against the root of its data set's hash tree.

    To show that changes are found, the check reads a third of the texts in lower case.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = merkle.row_hash(*fields, "text")
    found = F.when(changed, merkle.row_hash(*fields, in_lower_case("text"))).otherwise(leaf)
    docs = read(spark, data_dir, "documents").select("doc_id", "lang", leaf.alias("leaf"), found.alias("found"))
    tree = merkle.hash_tree(cut_lineage(docs), "lang", ["doc_id"], "leaf")
    checked = tree.withColumn("folded_root", merkle.folded("found"))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_hash().alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
