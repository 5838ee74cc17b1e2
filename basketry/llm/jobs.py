"""The operators applied to a folder of corpus tables.

Each job takes the session and the folder and returns one row for each
document or page.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    boosted_rules,
    decontaminate,
    flagged_terms,
    jaccard,
    lexical_search,
    line_dedup,
    mixing,
    repeated_text,
    token_counts,
    url_filter,
    vector_search,
    warc,
    weak_quality,
)
from basketry.llm.storage import stored
from basketry.llm.text_stats import text_stats
from basketry.session import run_dir

URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def table(spark: SparkSession, data: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data}/{name}.parquet")


def document_tokens(spark: SparkSession, data: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document under ``vocabulary``, by default a file in folder TOKENIZER_DIR."""
    ranks = token_counts.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_counts.with_token_counts(table(spark, data, "documents"), ranks).select("doc_id", "n_tokens")


def page_verdicts(spark: SparkSession, data: str, listed: DataFrame) -> DataFrame:
    """Whether each page's URL may be used, by `URL_RULES` and the listed URLs."""
    judged = url_filter.judge_urls(table(spark, data, "pages").select("page_id", "url"), listed, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def toxic_terms(spark: SparkSession, data: str, docs: DataFrame) -> np.ndarray:
    """Codes of insults and of words that only documents labelled toxic use."""
    return flagged_terms.flagged_terms(docs, table(spark, data, "labels"), F.col("toxic") == 1)


def classified_documents(spark: SparkSession, data: str) -> DataFrame:
    """Whether each document is good enough to keep, learned from heuristic labellers."""
    docs = table(spark, data, "documents")
    return weak_quality.classify(docs, toxic_terms(spark, data, docs)).select("doc_id", "badness", "kept")


def documents_by_quality_rules(spark: SparkSession, data: str) -> DataFrame:
    """Statistics of each document and whether base rules and boosted trees keep it.

    The trees learn from table ``labels`` what is of good quality and not toxic.
    """
    docs = table(spark, data, "documents")
    stats = stored(docs.select("doc_id", text_stats(F.col("text"), toxic_terms(spark, data, docs)).alias("s"))
                   .select("doc_id", "s.*"), "document-stats")
    good = (F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
    trees = boosted_rules.train(stats, table(spark, data, "labels"), good)
    return boosted_rules.judge_documents(stats, trees).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "goodness")


def benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """Every place where a document holds a benchmark item, exactly or with small edits."""
    return decontaminate.find_passages(table(spark, data, "documents"), table(spark, data, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to: 85 % of 4-word shingles shared."""
    return jaccard.near_duplicates(table(spark, data, "documents"), words=4, percent=85)


def documents_without_repeated_text(spark: SparkSession, data: str) -> DataFrame:
    """How much of each document remains without 200-byte strings that occur more than once."""
    return repeated_text.cut_repeated_text(table(spark, data, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data: str) -> DataFrame:
    """Every document with its remaining text and the number of lines removed from it."""
    return line_dedup.drop_repeated_lines(table(spark, data, "documents"), into="n_removed_lines")


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    docs = table(spark, data, "documents")
    sized = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document-sizes")
    return mixing.mix_sources(sized, "size").select("doc_id", "size", "source_size", "target", "taken")


def page_archive(spark: SparkSession, data: str) -> DataFrame:
    """Archive all pages, read the archives back and return what each record holds."""
    path = run_dir(spark, "archives")
    warc.write_archives(table(spark, data, "pages"), path)
    records = warc.read_archives(spark, path, payload=False)
    page = lambda c: F.when(F.col(c) != warc.RECORD_NAME, F.substring(F.col(c), len(warc.RECORD_NAME) + 1, 40).cast("bigint"))
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def benchmark_sources(spark: SparkSession, data: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, word for word."""
    return lexical_search.best_documents(table(spark, data, "documents"), table(spark, data, "benchmark"))


def nearest_vectors(spark: SparkSession, data: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th vector among all."""
    vectors = table(spark, data, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
