"""All pipeline stages on a small table with odd rows, and on an empty one."""

from pathlib import Path

import corpus_pipeline
from pyspark.sql import functions as F

from retainlab.llm import lines, near_duplicates
from retainlab.session import cut_lineage, shared_root


def test_every_stage_keeps_what_it_should(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    odd = docs.orderBy("doc_id").limit(1)
    docs = docs.union(odd).union(odd.withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit(None).cast("string")}))
    sizes, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, tiny))
        sizes.append(docs.count())
        assert docs.columns == columns or name == "packing"
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > 0 and sizes[5] > 0
    lengths = docs.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert lengths.agg(F.max("n")).first()[0] <= 1024


def test_empty_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, tiny))
        assert docs.count() == 0


def test_working_tables_go_once_the_result_is_written(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    folder = Path(shared_root(spark).removeprefix("file:"), "lineage")
    for step in (near_duplicates.near_duplicates, lines.drop_recurring_lines):
        before = set(folder.glob("*"))
        found = step(docs)
        assert len(set(folder.glob("*")) - before) == 1
        assert found.count() == docs.count()
