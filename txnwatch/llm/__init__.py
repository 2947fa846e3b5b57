"""Preparation of text corpora for language-model training.

Each module holds one operator with its general interface and, below it, a report job
``(spark, tables_dir) -> DataFrame`` that applies the operator to a whole table.
"""
