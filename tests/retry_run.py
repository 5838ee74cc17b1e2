"""Run analyses in a fresh local Spark whose input tasks fail on their first
attempt; print a digest of each result.  Used by test_retries."""

import hashlib
import json
import sys

from pyspark import TaskContext
from pyspark.sql import functions as F, types as T

from basketry.plans import purchases


def failing_first_attempt(df):
    """The rows of ``df``, read by tasks that raise on their first attempt."""
    @F.udf(T.BooleanType())
    def passes(_):
        ctx = TaskContext.get()
        if ctx is not None and ctx.attemptNumber() == 0:
            raise RuntimeError("made-up task failure for the retry test")
        return True
    return df.where(passes(F.lit(1)))


def digest(df):
    rows = sorted(json.dumps([str(v) for v in r]) for r in df.collect())
    return hashlib.sha256("\n".join(rows).encode()).hexdigest()
