"""Publishing rows as messages to a queue or topic."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

RECEIPT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("error", T.StringType()),
])


def publish_messages(spark: SparkSession, df: DataFrame, client_factory: Callable,
                     destination: str, key_cols, receipts_path: str) -> DataFrame:
    """Send each row of ``df`` as a JSON message and save one receipt per row.

    ``client_factory()`` is called once per task and returns an object with
    ``send(destination, body, key) -> message_id``; the destination names a
    queue or a topic.  The key is built from ``key_cols`` and is the same on
    every retry, so receivers can drop repeats of an at-least-once delivery.
    A failed send is recorded in ``error`` and does not stop the others.
    The receipts are written in the same job that sends.
    """
    keys = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    # A NULL part stays an empty slot, so (1, NULL) and (NULL, 1) keep distinct keys.
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in keys]
    staged = df.select(F.concat_ws(":", *parts).alias("key"),
                       F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("body"))

    def send(batches):
        client = client_factory()
        for pdf in batches:
            ids, errors = [], []
            for key, body in zip(pdf["key"], pdf["body"]):
                try:
                    ids.append(str(client.send(destination, body, key)))
                    errors.append(None)
                except Exception as exc:
                    ids.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"key": pdf["key"], "message_id": ids, "error": errors})

    staged.mapInPandas(send, RECEIPT_SCHEMA).write.mode("overwrite").parquet(receipts_path)
    return spark.read.schema(RECEIPT_SCHEMA).parquet(receipts_path)
