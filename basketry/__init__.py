"""basketry: retail customer analytics on Spark.

The package turns the raw retail feeds (transactions, order lines,
point-of-sale receipts, customer profiles, staff and vehicle listings) into
the customer analyses a retail data team runs: high-value orders, category
sales, repeat buyers, spending tiers, purchase intervals, inactivity, spending
anomalies, favorite categories and churn, plus the data movement around them
(CSV ingest, Parquet and JDBC sinks, keyed profile updates, replication,
message publishing, user functions and incremental streaming refresh).

Every analysis is a pure function from DataFrames to a DataFrame; nothing
runs until the caller writes or collects the result.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

# Functions handed to mapInPandas / applyInPandas / Python data sources are
# pickled by value, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["operators", "sources", "functions", "plans", "streaming", "jobs"]
