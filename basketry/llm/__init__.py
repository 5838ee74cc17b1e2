"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator that takes and returns DataFrames;
`basketry.llm.jobs` applies them to a folder of tables.
"""
