"""File readers and writers: declared-schema CSV with quarantine, JSON items,
and Parquet writes in either save mode."""

from __future__ import annotations

from contextlib import ExitStack
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

CORRUPT = "_raw_line"

# Text formats of the CSV feeds: dates as yyyy-MM-dd, timestamps as ISO-8601
# with a UTC offset and up to microseconds.
CSV_DATE_FORMAT = "yyyy-MM-dd"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, **options) -> DataFrame:
    """Read CSV with a header.  With ``schema`` nothing is inferred."""
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.options(**options).csv(path)


def _header_lines(lines: DataFrame, header: str) -> None:
    """Fail if a file lacks the line that names the declared columns in order."""
    wrong = lines.groupBy("_file").agg(F.max("_header").alias("found")).where(~F.col("found")).first()
    if wrong is not None:
        raise ValueError(f"{wrong._file} has no header {header}")


class QuarantineSplit(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def read_csv_with_quarantine(spark: SparkSession, path: str, schema: T.StructType,
                             date_format: str = CSV_DATE_FORMAT,
                             timestamp_format: str = CSV_TIMESTAMP_FORMAT,
                             kept: ExitStack | None = None) -> QuarantineSplit:
    """Parse CSV lines against a declared schema and split good ones from bad.

    Every file has a header with the schema's column names.  Each other line is either
    accepted or quarantined with its raw text and a reason: it is blank, its
    number of fields differs from the schema, or a non-empty field doesn't parse as its
    column's type.  A decimal with more digits than its type holds is bad too, not rounded.

    Each part reads and parses the files when it is used.  With ``kept`` this happens
    once for both: the parsed lines stay on the executors' disks until ``kept`` closes.
    """
    header = ",".join(schema.names)
    decimals = [f for f in schema.fields if isinstance(f.dataType, T.DecimalType)]
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f in decimals else f.dataType) for f in schema.fields])
    fields = F.from_csv("value", F.lit(as_text.add(CORRUPT, T.StringType()).toDDL()), {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "nullValue": "", "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "dateFormat": date_format, "timestampFormat": timestamp_format})
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("_file"), (F.rtrim("value") == header).alias("_header"))
    # A row of one exploded element is parsed once, however many conditions look at it.
    parsed = lines.select("*", F.explode(F.array(fields)).alias("row"))

    def exact(f: T.StructField) -> F.Column:
        text = F.col("row").getField(f.name)
        typed, wide = text.try_cast(f.dataType), text.try_cast(T.DecimalType(38, 38 - f.dataType.precision + f.dataType.scale))
        return text.isNull() | F.coalesce(typed == wide, F.lit(False))

    # Commas outside double quotes separate fields; without quotes all do.
    found = (F.when(F.instr("value", '"') == 0, F.length("value") - F.length(F.replace("value", F.lit(","), F.lit(""))) + 1)
             .otherwise(F.size(F.split("value", ',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1))))
    typed = F.col(f"row.{CORRUPT}").isNull()
    for f in decimals:
        typed &= exact(f)
    reason = (F.when(F.trim("value") == "", "blank line")
              .when(found != len(schema), F.format_string(f"expected {len(schema)} fields, found %d", found))
              .when(~typed, "a value does not parse as its column type"))
    # Kept rows hold their values in one struct: it costs less to keep than a column for each value.
    marked = parsed.withColumn("_reason", reason).select(
        "_file", "_header", "_reason", F.when(F.col("_reason").isNotNull(), F.col("value")).alias("_line"), "row")
    if kept is not None:
        kept.callback(marked.persist(StorageLevel.DISK_ONLY).unpersist)
    _header_lines(lines if kept is None else marked, header)
    return QuarantineSplit(
        marked.where("not _header and _reason is null").select(*[F.col("row").getField(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]),
        marked.where("not _header and _reason is not null").select(F.col("_line").alias("raw_line"), F.col("_reason").alias("reason")))


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, output: str,
               quarantine: str, **formats) -> DataFrame:
    """Read CSV files with ``schema``, write accepted rows as Parquet to
    ``output`` and malformed lines to ``quarantine``; return the accepted rows
    as written."""
    with ExitStack() as kept:
        split = read_csv_with_quarantine(spark, path, schema, kept=kept, **formats)
        split.accepted.write.mode("overwrite").parquet(output)
        split.quarantined.write.mode("overwrite").parquet(quarantine)
    return spark.read.schema(schema).parquet(output)


def items_to_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   timestamp_format: str | None = None, extra_attributes: bool = False,
                   mode: str = "FAILFAST") -> DataFrame:
    """Schemaless items (one JSON object per line) as one table.

    Columns are the union of attribute names; an attribute an item lacks is
    NULL.  With ``schema`` the attributes get those types and an empty input
    gives an empty table with those columns; without it types are inferred.
    With both ``schema`` and ``extra_attributes``, attributes the schema does
    not name are inferred (one extra pass over the items) and appended after
    the declared ones.  A damaged line fails the job; ``mode='PERMISSIVE'`` reads
    what it can of it and ``'DROPMALFORMED'`` leaves it out.
    """
    reader = spark.read.option("mode", mode)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is not None and extra_attributes:
        inferred = reader.json(path).schema
        declared = {f.name for f in schema.fields}
        schema = T.StructType(schema.fields + [f for f in inferred.fields if f.name not in declared])
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if schema is not None:
        df = df.select(*[F.col(f.name) for f in schema.fields])
    return df


def parquet_write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet to a folder that must not exist; fails without change if it does."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet, replacing whatever an earlier run left in the folder.

    ``df`` must not be read from ``path`` itself: Spark deletes the folder
    before the new files are complete.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
