"""Parallel scan of a paged keyed item store as a Spark data source.

Key-value stores answer a scan one page at a time and let a scan be split
into independent segments.  Each segment becomes one Spark input partition;
the task pages through its segment until the store reports no next key, so
every item of every page of every segment is read exactly once, on the
executors, and never passes through the driver.

The store is reached through a caller-supplied ``client_factory``: a
picklable callable returning an object with

    scan(segment: int, total_segments: int, start_key, limit: int)
        -> (items: list[dict], next_key or None)
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, Context, Decimal
from itertools import accumulate, chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

# Items that are turned into columns at once.
BATCH_SIZE = 1000

# Values of these Python types need no conversion.
_PLAIN = {T.StringType: str, T.LongType: int, T.IntegerType: int, T.DoubleType: float, T.BooleanType: bool}


def _convert(value, dtype: T.DataType):
    """An item attribute as the Python value Spark expects for ``dtype``."""
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        return Row(**{f.name: _convert(value.get(f.name), f.dataType) for f in dtype.fields})
    if isinstance(dtype, T.ArrayType):
        return [_convert(v, dtype.elementType) for v in value]
    if isinstance(dtype, T.MapType):
        return {k: _convert(v, dtype.valueType) for k, v in value.items()}
    if isinstance(dtype, T.TimestampType):
        if isinstance(value, str):
            value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        return value.astimezone(dt.timezone.utc)
    if isinstance(dtype, T.DateType):
        if isinstance(value, str):
            value = dt.date.fromisoformat(value[:10])
        elif isinstance(value, dt.datetime):
            value = value.date()
        return value
    if isinstance(dtype, T.DecimalType):
        value = Decimal(str(value))
        return None if value.is_nan() else value.quantize(Decimal(1).scaleb(-dtype.scale), context=Context(dtype.precision, ROUND_HALF_EVEN))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return int(value)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(value)
    if isinstance(dtype, T.BooleanType):
        if isinstance(value, str):
            return {"true": True, "false": False}[value.strip().lower()]
        return bool(value)
    if isinstance(dtype, T.StringType):
        return str(value)
    return value


def _column(values: list, dtype: T.DataType, arrow: pa.DataType) -> pa.Array:
    """One attribute of many items as a column; nested attributes become columns of their own."""
    if isinstance(dtype, T.StructType):
        parts = [_column([None if v is None else v.get(f.name) for v in values], f.dataType, arrow.field(i).type)
                 for i, f in enumerate(dtype.fields)]
        return pa.StructArray.from_arrays(parts, fields=list(arrow), mask=pa.array([v is None for v in values], pa.bool_()))
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        starts = list(accumulate((len(v or ()) for v in values), initial=0))
        offsets = pa.array([None if v is None else at for v, at in zip(values, starts)] + starts[-1:], pa.int32())
        if isinstance(dtype, T.ArrayType):
            elements = _column(list(chain.from_iterable(v or () for v in values)), dtype.elementType, arrow.value_type)
            return pa.ListArray.from_arrays(offsets, elements, type=arrow)
        keys = _column([k for v in values for k in v or ()], dtype.keyType, arrow.key_type)
        return pa.MapArray.from_arrays(offsets, keys, _column([x for v in values for x in (v or {}).values()], dtype.valueType, arrow.item_type),
                                       type=arrow)
    plain = _PLAIN.get(type(dtype))
    return pa.array([v if v is None or type(v) is plain else _convert(v, dtype) for v in values], arrow)


def _segment_items(client_factory, segment: int, total: int, page_size: int):
    client = client_factory()
    start = None
    while True:
        items, start = client.scan(segment, total, start, page_size)
        yield from items
        if start is None:
            return


def keyed_store_source(client_factory, schema: T.StructType, name: str = "keyed_store") -> type:
    """A data source class reading the store behind ``client_factory``."""

    class _Reader(DataSourceReader):
        def __init__(self, options, read_schema):
            self.segments = int(options.get("segments", "1"))
            self.page_size = int(options.get("page_size", "100"))
            self.read_schema = read_schema

        def partitions(self):
            return [InputPartition(i) for i in range(self.segments)]

        def read(self, partition):
            arrow = to_arrow_schema(self.read_schema)
            items = _segment_items(client_factory, partition.value, self.segments, self.page_size)
            while batch := list(islice(items, BATCH_SIZE)):
                yield pa.RecordBatch.from_arrays([_column([item.get(f.name) for item in batch], f.dataType, arrow.field(i).type)
                                                  for i, f in enumerate(self.read_schema.fields)], schema=arrow)

    class _Source(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return schema

        def reader(self, schema):
            return _Reader(self.options, schema)

    return _Source


def keyed_store_scan(spark: SparkSession, client_factory, schema: T.StructType,
                     segments: int = 8, page_size: int = 100, name: str = "keyed_store") -> DataFrame:
    """Every item of the store as one table typed by ``schema``."""
    spark.dataSource.register(keyed_store_source(client_factory, schema, name))
    return (spark.read.format(name).option("segments", str(segments))
            .option("page_size", str(page_size)).load())
