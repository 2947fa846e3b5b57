import os

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_works_on_odd_tables(spark, odd_tables):
    result = corpus_pipeline.run(spark, odd_tables)
    assert result.count() > 0 and result.where("not decodes_to_text").isEmpty()
    before = spark.read.parquet(f"{odd_tables}/documents.parquet")
    assert result.join(before, "doc_id", "left_anti").isEmpty()
    assert result.select(F.countDistinct("doc_id")).first()[0] < before.select(F.countDistinct("doc_id")).first()[0]


def test_empty_documents_give_an_empty_corpus(spark, odd_tables, scratch):
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{odd_tables}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
