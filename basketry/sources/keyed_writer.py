"""Writing to an external keyed item store that may refuse requests.

Every task writes its rows through a client of its own, so the items never
pass through the driver.  A request that the store refuses or takes only in
part is sent again, at once the first time, then after ever longer waits while
it takes nothing: short at first, as most refusals pass quickly.  Puts and
updates state values, not changes to values, so a task that runs again after a
lost executor does no harm.

The store is reached through a caller-supplied ``client_factory``: a
picklable callable returning an object with

    put(items: list[dict]) -> list[dict]           the items that were not taken
    update(key: dict, attributes: dict) -> None    sets attributes, keeps others, creates a missing item

Both may raise `Refused`.  Dates and times are ISO-8601 text, numbers with a
fraction are ``Decimal``.
"""

from __future__ import annotations

import json
import random
import time
from collections.abc import Callable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from basketry.operators.keyed import reject_null_keys, unique_per_key

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class Refused(Exception):
    """The store is too busy for a request."""


def send_all(requests: list, send: Callable[[list], list], attempts: int = 10, wait: float = 0.05) -> None:
    """Repeat ``send``, which returns what was not taken, until nothing is left.

    Fails once the store has taken nothing in ``attempts`` tries in a row.
    """
    idle = 0
    while requests:
        try:
            left = send(requests)
        except Refused:
            left = requests
        idle = 0 if len(left) < len(requests) else idle + 1
        if idle >= attempts:
            raise RuntimeError(f"the store took none of {len(left)} requests in {attempts} tries")
        if idle > 1:
            time.sleep(wait * min(4 ** (idle - 2) / 4, 256) * random.uniform(0.5, 1))
        requests = left


def _json(columns: list, keep_nulls: bool) -> Column:
    return F.to_json(F.struct(*columns), {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": str(not keep_nulls).lower()})


def _write(requests: DataFrame, client_factory, send: Callable, batch_size: int, attempts: int, wait: float, writers: int | None) -> int:
    """Send the rows of JSON ``requests`` in batches; returns how many there were.

    Requests take longer than their few bytes suggest, so they are spread over ``writers`` tasks, by default one for each core.
    ``item`` differs in all of them, so a hash of it spreads them evenly; without it Spark would sort them first.
    """
    requests = requests.repartition(writers or requests.sparkSession.sparkContext.defaultParallelism, "item")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client, sent = client_factory(), 0
        for batch in batches:
            rows = [tuple(text and json.loads(text, parse_float=Decimal) for text in row.values()) for row in batch.to_pylist()]
            for first in range(0, len(rows), batch_size):
                send_all(rows[first:first + batch_size], lambda left: send(client, left), attempts, wait)
            sent += len(rows)
        yield pa.RecordBatch.from_pydict({"sent": [sent]})

    return requests.mapInArrow(write, "sent bigint").agg(F.sum("sent")).first()[0] or 0


def put_items(items: DataFrame, client_factory, key, batch_size: int = 25, attempts: int = 10, wait: float = 0.05,
              writers: int | None = None) -> int:
    """Put every row as one whole item, without its NULL attributes; returns the number of items.

    ``key`` names the columns that identify an item; they are never NULL and no
    two rows share them.  This is looked up before anything is sent, in a first pass over
    ``items`` that reads and shuffles only the key columns.
    """
    items = reject_null_keys(items, key)
    unique_per_key(items.select(key) if isinstance(key, str) else items.select(*key), key).count()

    def put(client, left: list) -> list:
        return [(item,) for item in client.put([item for item, in left])]

    return _write(items.select(_json(items.columns, False).alias("item")), client_factory, put, batch_size, attempts, wait, writers)


def update_items(changes: DataFrame, client_factory, key, names: str | None = None,
                 batch_size: int = 25, attempts: int = 10, wait: float = 0.05,
              writers: int | None = None) -> int:
    """Set attributes of items, NULL included, and leave their others; returns the number of changed items.

    Every column beside ``key`` is an attribute to set.  With ``names``, that column
    lists which of them to set in each row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    changes = unique_per_key(reject_null_keys(changes, keys, "change"), keys, "change")
    attributes = [c for c in changes.columns if c not in keys and c != names]

    def update(client, left: list) -> list:
        refused = []
        for change in left:
            item, values, chosen = change
            try:
                client.update(item, {n: values[n] for n in (values if chosen is None else chosen)})
            except Refused:
                refused.append(change)
        return refused

    chosen = F.to_json(names) if names else F.lit(None).cast("string")
    return _write(changes.select(_json(keys, True).alias("item"), _json(attributes, True).alias("values"), chosen.alias("chosen")),
                  client_factory, update, batch_size, attempts, wait, writers)
