"""Write-backs meet in one profile table and lose none of its columns."""

from basketry.jobs import etl
from basketry.sources.replication import ParquetStore, replicate_tables
from basketry.sources.tables import read_table
from basketry.sources.versions import VersionedTable

from tests.conftest import data_dir, rows_of


def test_profile_jobs_chain_and_repeat(spark, scratch):
    data, table = data_dir("sf0.001"), f"{scratch}/profiles"
    sold = etl.update_last_sale(spark, data, table)
    last_sales = rows_of(sold.where("last_sale_at is not null").select("customer_id", "last_sale_at"))
    etl.inactivity_status_refresh(spark, data, table)
    both = etl.favorite_category_refresh(spark, data, table)
    assert last_sales and rows_of(both.where("last_sale_at is not null").select("customer_id", "last_sale_at")) == last_sales
    assert both.where("status in ('active', 'inactive')").count() and both.where("favorite_category is not null").count()
    # Buyers whose profile the first runs created are known from now on, and get a status too.
    known = etl.inactivity_status_refresh(spark, data, table)
    before = rows_of(known.select("customer_id", "status", "inactive", "favorite_category", "last_sale_at"))
    etl.inactivity_status_refresh(spark, data, table)
    again = etl.favorite_category_refresh(spark, data, table)
    assert rows_of(again.select("customer_id", "status", "inactive", "favorite_category", "last_sale_at")) == before
    current = VersionedTable(spark, table).read(read_table(spark, data, "shoppers"))
    assert current.count() == again.count()


def test_replication_keeps_added_columns(spark, scratch):
    source, target = ParquetStore(spark, f"{scratch}/a"), ParquetStore(spark, f"{scratch}/b")
    source.write(read_table(spark, data_dir("sf0.001"), "shoppers").selectExpr("*", "customer_id * 2 as added"), "shoppers")
    replicate_tables(spark, source, target, ["shoppers"])
    assert target.read("shoppers").schema == source.read("shoppers").schema
    assert rows_of(target.read("shoppers").select("customer_id", "added")) == rows_of(source.read("shoppers").select("customer_id", "added"))
