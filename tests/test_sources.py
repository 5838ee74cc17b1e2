"""Readers and writers: CSV quarantine, JSON items, keyed store, JDBC, Parquet modes."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import Row

from basketry.schemas import PURCHASES, SHOPPERS
from basketry.sources import files
from basketry.sources.files import (items_to_table, parquet_overwrite, parquet_write_new,
                                    read_csv_with_quarantine)
from basketry.sources.keyed_store import keyed_store_scan
from basketry.sources.replication import JdbcStore, ParquetStore, replicate_tables

from tests.conftest import rows_of

HEADER = ("transaction_id,customer_id,transaction_date,total_price,product_category,"
          "payment_method,store_code,channel,ingested_at")
# Made-up feed lines; those in BAD are deliberately malformed.
GOOD = [
    "1,10,2024-01-02,12.50, Toys ,card,ST-1,web,2024-01-03T10:00:00.123456Z",
    "2,,2024-01-02,,,cash,ST-2,store,2024-01-03T10:00:00+02:00",
    '3,11,,-4.00,"Books, used",card,ST-1,app,2024-01-03T10:00:00.000001Z',
    "1,10,2024-01-02,12.50, Toys ,card,ST-1,web,2024-01-03T10:00:00.123456Z",
]
BAD = [
    "4,12,2024-01-02,1.00,Toys,card,ST-1,web",
    "5x,12,2024-01-02,1.00,Toys,card,ST-1,web,2024-01-03T10:00:00Z",
    "6,12,2024-01-02,99999999999999999999.99,Toys,card,ST-1,web,2024-01-03T10:00:00Z",
    "7,12,2024-13-45,1.00,Toys,card,ST-1,web,2024-01-03T10:00:00Z",
    "8,12,2024-01-02,1.005,Toys,card,ST-1,web,2024-01-03T10:00:00Z",
    "",
    "  ",
]


def test_csv_quarantine_splits_lines(spark, scratch):
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([HEADER] + GOOD + BAD) + "\n")
    accepted, quarantined = read_csv_with_quarantine(spark, path, PURCHASES)
    rows = accepted.collect()
    bad = quarantined.collect()
    assert len(rows) == len(GOOD) and len(bad) == len(BAD)
    assert sorted(r.raw_line for r in bad) == sorted(BAD)
    reasons = {r.raw_line: r.reason for r in bad}
    assert reasons[BAD[0]] == "expected 9 fields, found 8"
    assert reasons[BAD[1]] == "a value does not parse as its column type"
    assert reasons[""] == reasons["  "] == "blank line"
    first = [r for r in rows if r.transaction_id == 1][0]
    assert first.product_category == " Toys " and first.total_price == Decimal("12.50")
    assert first.ingested_at.replace(tzinfo=None) == dt.datetime(2024, 1, 3, 10, 0, 0, 123456) or \
        first.ingested_at.astimezone(dt.timezone.utc).microsecond == 123456
    second = [r for r in rows if r.transaction_id == 2][0]
    assert second.customer_id is None and second.total_price is None and second.product_category is None
    third = [r for r in rows if r.transaction_id == 3][0]
    assert third.product_category == "Books, used" and third.transaction_date is None


def test_csv_lines_are_parsed_once(spark, scratch):
    path = os.path.join(scratch, "feed")
    spark.createDataFrame([(",".join(PURCHASES.names),)], "value string").write.text(path)
    for part in read_csv_with_quarantine(spark, path, PURCHASES):
        assert part._jdf.queryExecution().executedPlan().toString().count("from_csv") == 1


def test_ingest_parses_files_once(spark, scratch, monkeypatch):
    src = os.path.join(scratch, "feed")
    os.makedirs(src)
    for name, lines in (("a", [HEADER, *GOOD, *BAD]), ("b", [HEADER, *GOOD[:2]]), ("empty", [])):
        with open(os.path.join(src, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.writelines(f"{line}\n" for line in lines)
    read, plans = files.read_csv_with_quarantine, []

    def planned(*args, **kwargs):
        split = read(*args, **kwargs)
        plans.extend(part._jdf.queryExecution().executedPlan().toString() for part in split)
        return split

    monkeypatch.setattr(files, "read_csv_with_quarantine", planned)
    kept = set(spark.sparkContext._jsc.getPersistentRDDs())
    accepted = files.ingest_csv(spark, src, PURCHASES, f"{scratch}/accepted", f"{scratch}/bad")
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= kept
    again = read(spark, src, PURCHASES)
    assert rows_of(accepted) == rows_of(again.accepted) and accepted.count() == len(GOOD) + 2
    assert rows_of(spark.read.parquet(f"{scratch}/bad")) == rows_of(again.quarantined) and again.quarantined.count() == len(BAD)


def test_csv_files_need_their_header(spark, scratch):
    for name, header in (("a", HEADER), ("b", HEADER.replace("customer_id,transaction_date", "transaction_date,customer_id"))):
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join([header, GOOD[0]]) + "\n")
    assert read_csv_with_quarantine(spark, os.path.join(scratch, "a.csv"), PURCHASES).accepted.count() == 1
    with pytest.raises(ValueError, match="b.csv has no header"):
        read_csv_with_quarantine(spark, scratch, PURCHASES)


def test_items_union_and_empty_input(spark, scratch):
    path = os.path.join(scratch, "items")
    os.makedirs(path)
    with open(os.path.join(path, "a.json"), "w") as fh:
        fh.write('{"customer_id": 1, "email": "a@example.com"}\n{"customer_id": 2, "tags": ["x", "x"]}\n')
    df = items_to_table(spark, path, SHOPPERS)
    got = {r.customer_id: r for r in df.collect()}
    assert df.columns == [f.name for f in SHOPPERS.fields]
    assert got[1].email == "a@example.com" and got[1].tags is None and got[2].tags == ["x", "x"]
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    out = items_to_table(spark, empty, SHOPPERS)
    assert out.columns == [f.name for f in SHOPPERS.fields] and out.count() == 0
    inferred = items_to_table(spark, path)
    assert set(inferred.columns) == {"customer_id", "email", "tags"}
    with open(os.path.join(path, "b.json"), "w") as fh:
        fh.write('{"customer_id": 3, "loyalty_points": 12}\n')
    wider = items_to_table(spark, path, SHOPPERS, extra_attributes=True)
    assert wider.columns == [f.name for f in SHOPPERS.fields] + ["loyalty_points"]
    assert {r.customer_id: r.loyalty_points for r in wider.collect()} == {1: None, 2: None, 3: 12}


def test_damaged_items_are_not_taken_for_empty_ones(spark, scratch):
    path = os.path.join(scratch, "items.json")
    with open(path, "w") as fh:
        fh.write('{"customer_id": 1}\n{"customer_id": 2, "ema\n')
    with pytest.raises(Exception):
        items_to_table(spark, path, SHOPPERS).collect()
    assert [r.customer_id for r in items_to_table(spark, path, SHOPPERS, mode="DROPMALFORMED").collect()] == [1]


class MemoryStore:
    """Items split over segments by key; pages of ``limit`` items."""

    def __init__(self, items, segments):
        self.items, self.segments = items, segments

    def scan(self, segment, total, start, limit):
        mine = sorted((i for i in self.items if i["customer_id"] % total == segment),
                      key=lambda i: i["customer_id"])
        if start is not None:
            mine = [i for i in mine if i["customer_id"] > start]
        page = mine[:limit]
        return page, (page[-1]["customer_id"] if len(mine) > limit else None)


def test_keyed_store_reads_every_page_once(spark):
    items = [{"customer_id": i, "full_name": f"n{i}", "signup_date": "2024-01-0%d" % (1 + i % 9),
              "address": {"city": "c"} if i % 2 else None, "tags": ["a"] * (i % 3),
              "updated_at": "2024-01-01T00:00:00.000007+00:00"} for i in range(1, 1001)]
    df = keyed_store_scan(spark, lambda: MemoryStore(items, 3), SHOPPERS, segments=3, page_size=37)
    rows = df.collect()
    assert len(rows) == 1000 and len({r.customer_id for r in rows}) == 1000
    r7 = [r for r in rows if r.customer_id == 7][0]
    assert r7.address.city == "c" and r7.tags == ["a"] and r7.signup_date == dt.date(2024, 1, 8)
    assert r7.updated_at.microsecond == 7 and r7.email is None


def _derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_parquet_modes(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id int, v string")
    new = os.path.join(scratch, "new")
    parquet_write_new(df, new)
    before = sorted(os.listdir(new))
    with pytest.raises(Exception):
        parquet_write_new(df.limit(1), new)
    assert sorted(os.listdir(new)) == before and rows_of(spark.read.parquet(new)) == rows_of(df)
    over = os.path.join(scratch, "over")
    parquet_overwrite(df, over)
    parquet_overwrite(df, over)
    assert rows_of(spark.read.parquet(over)) == rows_of(df)


def test_replicate_between_stores(spark, scratch):
    df = spark.createDataFrame([(i, f"s{i % 3}") for i in range(40)] * 2, "id int, s string")
    src = ParquetStore(spark, os.path.join(scratch, "src"))
    src.write(df, "t")
    url = _derby()
    db = JdbcStore(spark, url, slices={"t": "id"}, num_partitions=4, **DRIVER)
    report = replicate_tables(spark, src, db, ["t"]).collect()
    assert [tuple(r) for r in report] == [("t", 80, 80)]
    back = ParquetStore(spark, os.path.join(scratch, "back"))
    assert [tuple(r) for r in replicate_tables(spark, db, back, ["t"]).collect()] == [("t", 80, 80)]
    assert rows_of(back.read("t")) == rows_of(df)


def test_vehicle_filter_command_line(spark, scratch, capsys):
    from basketry.jobs import etl
    from basketry.schemas import VEHICLES
    src = os.path.join(scratch, "export")
    rows = [(i, "V" * 17, "Make", "M", y, Decimal("1.00"), None, "red ", None)
            for i, y in enumerate([2017, 2018, 2019, None, 2018])]
    (spark.createDataFrame(rows, VEHICLES).write.option("header", True)
     .option("ignoreTrailingWhiteSpace", False).csv(src))
    out = os.path.join(scratch, "out")
    for _ in range(2):
        etl._main(["vehicles", "--input", src, "--output", out, "--min-year", "2018", "--format", "csv"])
    assert "wrote 3 listings" in capsys.readouterr().out
    # A listing with a mistyped year is reported, not dropped.
    with open(os.path.join(src, "part-more.csv"), "w") as fh:
        fh.write(",".join(VEHICLES.names) + "\n9,V,Make,M,2O19,1.00,,red,\n")
    assert etl.filter_vehicle_export(spark, src, out, fmt="csv", quarantine=f"{scratch}/bad").count() == 3
    assert spark.read.parquet(f"{scratch}/bad").first().raw_line.startswith("9,V")
    got = spark.read.parquet(out)
    assert sorted(r.Year for r in got.collect()) == [2018, 2018, 2019]
    assert got.first().color == "red "


def test_command_line_runs_a_job(spark, scratch, capsys):
    from basketry.jobs import etl
    from basketry.sources.versions import VersionedTable
    from tests.conftest import data_dir
    out = os.path.join(scratch, "status")
    etl._main(["run", "inactivity_status_refresh", "--data", data_dir("sf0.001"), "--output", out,
               "--as-of", "2024-06-30"])
    assert "inactivity_status_refresh:" in capsys.readouterr().out
    assert VersionedTable(spark, out).read(None).count() == spark.read.parquet(f"{data_dir('sf0.001')}/shoppers.parquet").count()


def test_store_item_values_take_the_declared_types():
    from pyspark.sql import types as T
    from basketry.sources.keyed_store import _convert
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    assert _convert("2024-03-01T10:00:00Z", T.TimestampType()) == \
        dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)
    assert _convert("2024-03-01", T.DateType()) == dt.date(2024, 3, 1)
    assert _convert(dt.datetime(2024, 3, 1, 5), T.DateType()) == dt.date(2024, 3, 1)
    assert _convert({"a": "x"}, schema) == (Row(a="x", b=None))
    assert _convert(["1", 2], T.ArrayType(T.LongType())) == [1, 2]
    assert _convert({"k": "1.5"}, T.MapType(T.StringType(), T.DoubleType())) == {"k": 1.5}
    assert _convert(12.5, T.DecimalType(18, 2)) == Decimal("12.5")
    assert _convert(None, T.LongType()) is None


def test_store_items_arrive_as_columns(spark):
    import pyarrow as pa
    from pyspark.sql import types as T
    from pyspark.sql.datasource import InputPartition
    from basketry.sources.keyed_store import keyed_store_source
    schema = T.StructType.fromDDL("customer_id bigint, price decimal(18,2), seen timestamp, code string, "
                                   "lines array<struct<sku:string,n:int>>, notes map<string,array<double>>, place struct<city:string,at:struct<x:double>>")
    items = [{"customer_id": 0, "price": "1.005", "seen": "2024-03-01T10:00:00+02:00", "code": 7, "lines": [{"sku": "a", "n": "2"}, None, {}],
              "notes": {"k": [1, None], "l": None}, "place": {"at": {"x": 1}}},
             {"customer_id": 1},
             {"customer_id": 2, "price": "NaN", "lines": [], "notes": {}, "place": {}}]
    reader = keyed_store_source(lambda: MemoryStore(items, 1), schema)({"page_size": "2"}).reader(schema)
    assert [(type(b), b.num_rows) for b in reader.read(InputPartition(0))] == [(pa.RecordBatch, 3)]

    rows = keyed_store_scan(spark, lambda: MemoryStore(items, 1), schema, segments=1, page_size=2, name="nested_items").orderBy("customer_id")
    seen = rows.selectExpr("unix_seconds(seen)").first()[0]
    assert seen == dt.datetime(2024, 3, 1, 8, tzinfo=dt.timezone.utc).timestamp()
    assert [tuple(r) for r in rows.drop("seen").collect()] == [
        (0, Decimal("1.00"), "7", [Row(sku="a", n=2), None, Row(sku=None, n=None)], {"k": [1.0, None], "l": None}, Row(city=None, at=Row(x=1.0))),
        (1, None, None, None, None, None),
        (2, None, None, [], {}, Row(city=None, at=None))]
