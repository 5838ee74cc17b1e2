"""A text corpus made ready for training, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables.  `run` writes every stage's documents to the
cluster's shared folder and reads them back, so a lost executor never takes
the work of earlier stages with it.

All stages take empty tables, and columns beside those of the documents pass
through.  Repeated rows are judged alike.  What happens to documents without text is said for
each stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import decontaminate, jaccard, line_dedup, mixing, weak_quality
from basketry.llm.jobs import table, toxic_terms
from basketry.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps; those without a word go."""
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    return weak_quality.classify(packed, toxic_terms(spark, sf_dir, docs)).where("kept").select("document.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier passage covers; ``n_chars`` follows the text, which may become empty."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, the one with the smallest id.

    Documents without words or without an id stay.  Rows that share an id go or stay together.
    """
    groups = jaccard.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; those without text stay."""
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, one row for each time; ``taken`` is the words of that row.

    Documents without words are never taken; NULL is a source like others.  Columns
    named size, source_size, target and taken are replaced.
    """
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    mix = mixing.mix_sources(sized, "size").where("taken > 0")
    return mix.withColumn("taken", F.explode(F.array_repeat("size", (F.col("taken") / F.col("size")).cast("int"))))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
