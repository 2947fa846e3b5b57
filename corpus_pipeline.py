"""Prepare a training corpus from the documents table, stage by stage.

Every stage takes (spark, docs, tables_dir).  Its result is written to the shared folder and read
back as the next stage's documents, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.llm import bpe, jaccard_join, mixing, personal_data, quality_classifier
from txnwatch.session import read_table, run_folder

STAGES = [
    ("quality classifier", quality_classifier.keep_good),
    ("near duplicates", jaccard_join.keep_one_of_each),
    ("personal data", personal_data.redact_stage),
    ("source mixture", mixing.mix_stage),
    ("tokens", bpe.tokenize_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
