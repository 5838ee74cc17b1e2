"""Whole-table copies between stores, with row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from basketry.sources.connectors import connector_bounds, connector_read, connector_write


class ParquetStore:
    """Tables as ``<root>/<name>.parquet`` folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(self.path(name))


class JdbcStore:
    """Tables in a database reached over JDBC.

    ``slices`` maps a table to a numeric column; such tables are read in
    ``num_partitions`` parallel range slices between the column's bounds.
    """

    def __init__(self, spark: SparkSession, url: str, slices: dict[str, str] | None = None,
                 num_partitions: int = 8, **options):
        self.spark, self.url, self.slices = spark, url, slices or {}
        self.num_partitions, self.options = num_partitions, options

    def read(self, name: str) -> DataFrame:
        column = self.slices.get(name)
        if column is None:
            return connector_read(self.spark, name, self.url, **self.options)
        lo, hi = connector_bounds(self.spark, name, self.url, column, **self.options)
        if lo is None:
            return connector_read(self.spark, name, self.url, **self.options)
        return connector_read(self.spark, name, self.url, partition_column=column,
                              lower_bound=lo, upper_bound=hi,
                              num_partitions=self.num_partitions, **self.options)

    def write(self, df: DataFrame, name: str) -> None:
        connector_write(df, name, self.url, mode="overwrite", **self.options)


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("source_rows", T.LongType()),
    T.StructField("target_rows", T.LongType()),
])


def replicate_tables(spark: SparkSession, source, target, tables: list[str]) -> DataFrame:
    """Copy each table in full from ``source`` to ``target`` and report counts.

    The target table is replaced, so nothing from an earlier copy remains;
    no filtering, cleaning or change capture is applied.  Both counts are
    plain count jobs (Parquet answers them from row-group metadata).
    """
    report = []
    for name in tables:
        target.write(source.read(name), name)
        report.append((name, source.read(name).count(), target.read(name).count()))
    return spark.createDataFrame(report, REPORT_SCHEMA)
