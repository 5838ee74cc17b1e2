"""Running user code over tables: per-row function calls and map-reduce.

User code runs on Arrow batches inside the tasks; everything Spark can express
itself (payload encoding, response decoding, the reduce step) stays in
built-in expressions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T


def invoke_function(df: DataFrame, handler_factory: Callable, payload_cols: Sequence[str],
                    response_schema: T.DataType | str) -> DataFrame:
    """Send each row's ``payload_cols`` as a JSON object to a function.

    ``handler_factory()`` is called once per task and returns a callable
    taking the JSON text and returning the reply (JSON text or a
    JSON-serialisable value).  Adds ``response`` (the reply decoded with
    ``response_schema``) and ``error`` (the failure, if the call raised);
    one failing row never fails the job.  Calls may repeat when a task is
    retried, so handlers should be idempotent.
    """
    staged = df.withColumn("__payload", F.to_json(F.struct(*[F.col(c) for c in payload_cols])))
    out_schema = T.StructType(staged.schema.fields + [
        T.StructField("__reply", T.StringType()), T.StructField("error", T.StringType())])

    def call(batches):
        handler = handler_factory()
        for batch in batches:
            replies, errors = [], []
            for payload in batch.column("__payload").to_pylist():
                try:
                    reply = handler(payload)
                    replies.append(reply if isinstance(reply, str) or reply is None else json.dumps(reply))
                    errors.append(None)
                except Exception as exc:
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            # The row's own columns pass through untouched.
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(replies, pa.string()), pa.array(errors, pa.string())],
                                             names=out_schema.names)

    called = staged.mapInArrow(call, out_schema)
    return called.select(*df.columns, F.from_json("__reply", response_schema).alias("response"), "error")


def map_reduce(df: DataFrame, mapper, key: Sequence[str], aggregations: Sequence[Column],
               map_schema: T.StructType | str | None = None) -> DataFrame:
    """Run a mapper over every row, then reduce per key.

    ``mapper`` is either a pandas iterator function (run with
    ``mapInPandas`` and ``map_schema``) or a function from DataFrame to
    DataFrame built from Spark expressions.  The reduce step is a list of
    Spark aggregate expressions, so it combines map-side before the shuffle
    and a key holding a large share of the pairs never sits whole in one
    task.
    """
    mapped = df.mapInPandas(mapper, map_schema) if map_schema is not None else mapper(df)
    return mapped.groupBy(*key).agg(*aggregations)


# The Unicode White_Space characters, written as one regex class that both
# Java and RE2 read the same way.
UNICODE_WHITESPACE = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")


def split_words(df: DataFrame, text_col: str, word_col: str = "word") -> DataFrame:
    """Mapper: one row per word of ``text_col``, words being maximal runs of
    non-white-space characters, kept exactly as written."""
    words = df.select(F.explode(F.split(F.col(text_col), UNICODE_WHITESPACE)).alias(word_col))
    return words.where(F.col(word_col) != F.lit(""))
