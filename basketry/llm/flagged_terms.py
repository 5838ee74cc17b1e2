"""Words that only flagged documents use, learned from labelled ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm import textbytes as tb
from basketry.llm.storage import stored
from basketry.llm.text_stats import INSULTS, word_codes

MOST_LABELLED = 20_000
LEAST_TEXTS = 8
LEAST_PART = 0.01
LEAST_SHARE = 0.9


def labelled_sample(labels: DataFrame, flag: Column, doc_id: str = "doc_id", most: int = MOST_LABELLED) -> DataFrame:
    """At most ``most`` rows of ``labelled`` id and ``flag``, chosen by a hash of the id; NULLs are left out."""
    return (labels.select(F.col(doc_id).alias("labelled"), flag.alias("flag"))
            .where("flag is not null and labelled is not null")
            .orderBy(F.xxhash64("labelled"), "labelled", "flag").limit(most))


def _plain_words(text: Column) -> Column:
    """Codes of the distinct words of each text, in any case."""
    @F.arrow_udf("array<bigint>")
    def codes(texts: pa.Array) -> pa.Array:
        out = []
        for part in tb.slices(texts):
            found = tb.words(part, tb.IS_NOT_LETTER)
            all_codes = tb.span_codes(tb.prefix_codes(part.data, tb.FOLDED_CODES), found.starts, found.ends)
            out += [np.unique(x).view(np.int64) for x in np.split(all_codes, found.bounds[1:-1])]
        return pa.array(out, pa.list_(pa.int64()))

    return codes(text)


def flagged_terms(docs: DataFrame, labels: DataFrame, flag: Column, doc_id: str = "doc_id", text: str = "text",
                  most: int = MOST_LABELLED) -> np.ndarray:
    """Sorted codes of `INSULTS` and of words typical of flagged documents.

    A word counts if nearly all labelled texts that use it are flagged, and if
    those are at least `LEAST_TEXTS` and `LEAST_PART` of all flagged texts:
    copies of one flagged text share rare words that say nothing.  Equal texts
    count once, in both numbers.  At most ``most`` labelled documents are read.
    """
    sample = F.broadcast(labelled_sample(labels, flag, doc_id, most))  # bounded by ``most``
    texts = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(sample, F.col("id") == F.col("labelled"))
             .groupBy(F.xxhash64("text").alias("code")).agg(F.first("text").alias("text"), F.max("flag").alias("flag")))
    texts = stored(texts.select("flag", _plain_words(F.col("text")).alias("words")), "labelled-words")
    flagged = texts.where("flag").count()
    used = texts.select("flag", F.explode("words").alias("word"))
    learned = (used.groupBy("word").agg(F.count("*").alias("n"), F.count_if("flag").alias("flagged"))
               .where((F.col("flagged") >= max(LEAST_TEXTS, LEAST_PART * flagged)) & (F.col("flagged") >= LEAST_SHARE * F.col("n"))))
    found = np.array([r.word for r in learned.select("word").collect()], np.int64).view(np.uint64)
    return np.union1d(word_codes(INSULTS), found)
