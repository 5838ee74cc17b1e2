"""Late and corrected transactions merged into a table by sales month."""

import os

from pyspark.sql import functions as F

from basketry.jobs import etl
from basketry.schemas import PURCHASES
from basketry.sources.tables import read_table

from tests.conftest import data_dir, rows_of

NAMES = PURCHASES.names


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def purchases(spark, *rows):
    """Rows of id, date, price and day of loading in June 2024."""
    df = spark.createDataFrame(list(rows), "transaction_id bigint, transaction_date string, total_price int, day int")
    given = {"ingested_at": F.make_timestamp(F.lit(2024), F.lit(6), "day", F.lit(0), F.lit(0), F.lit(0))}
    return df.select(*[given.get(f.name, F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in PURCHASES])


def test_equals_a_table_of_all_rows_and_repeats_change_nothing(spark, scratch):
    for folder in ("sf0.001", "odd"):
        feed = read_table(spark, data_dir(folder), "purchases").select(*NAMES)
        late, step, whole = "ingested_at >= timestamp '2024-12-01 00:00:00 UTC'", f"{scratch}/{folder}-step", f"{scratch}/{folder}-whole"
        etl.merge_purchases(spark, feed.where(f"not {late}"), step)
        changed = etl.merge_purchases(spark, feed.where(late), step)
        etl.merge_purchases(spark, feed, whole)
        key = ["transaction_id", "ingested_at", "transaction_date", "sale_year", "sale_month"]
        assert rows_of(etl.purchase_table(spark, step).read().select(*key)) == rows_of(etl.purchase_table(spark, whole).read().select(*key))
        before = files(step)
        assert changed.count() > 0 and etl.merge_purchases(spark, feed.where(late), step).count() == 0
        assert files(step) == before


def test_rows_move_between_months_and_other_months_keep_their_files(spark, scratch):
    root = f"{scratch}/table"
    etl.merge_purchases(spark, purchases(spark, (1, "2024-01-05", 10, 1), (2, "2024-02-05", 20, 1), (3, None, 30, 1), (4, "2024-03-05", 40, 1),
                                         (5, "2024-03-06", 50, 1)), root)
    paths = lambda: {r.f: (r.sale_year, r.sale_month) for r in etl.purchase_table(spark, root).read().select(
        F.input_file_name().alias("f"), "sale_year", "sale_month").distinct().collect()}
    before = paths()
    load = purchases(spark, (2, "2024-01-09", 21, 2), (3, None, 31, 2), (4, "2024-03-05", 99, 1), (6, "2024-01-07", 60, 2), (6, "2024-01-07", 60, 2),
                     (5, "2023-01-01", 1, 0 + 1))
    assert rows_of(etl.merge_purchases(spark, load, root)) == rows_of(spark.createDataFrame(
        [(2024, 1, 2, 0, 0, 3), (2024, 2, 0, 0, 1, 0), (None, None, 0, 1, 0, 1)], "a int, b int, c bigint, d bigint, e bigint, f bigint"))
    now = etl.purchase_table(spark, root).read()
    assert rows_of(now.select("transaction_id", F.col("total_price").cast("int"))) == [(1, 10), (2, 21), (3, 31), (4, 40), (5, 50), (6, 60)]
    assert {f for f, m in before.items() if m == (2024, 3)} == {f for f, m in paths().items() if m == (2024, 3)}


def test_empty_load(spark, scratch):
    assert etl.merge_purchases(spark, purchases(spark, (1, None, 1, 1)).limit(0), f"{scratch}/t").count() == 0
    assert etl.purchase_table(spark, f"{scratch}/t").read().count() == 0
