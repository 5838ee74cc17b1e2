"""Declared schemas of the retail tables.

Reading with a declared schema skips footer sampling and schema inference,
which matters when a table is spread over many thousands of files.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(28, 2)   # what Spark's sum of MONEY yields

ADDRESS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("country", T.StringType()),
])

SHOPPERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("segment", T.StringType()),
    T.StructField("address", ADDRESS),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("inactive", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("favorite_category", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

PURCHASES = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("total_price", MONEY),
    T.StructField("product_category", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("amount", MONEY),
    T.StructField("discount_code", T.StringType()),
    T.StructField("line_note", T.StringType()),
    T.StructField("ordered_at", T.TimestampType()),
])

RECEIPTS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("purchase_amount", MONEY),
    T.StructField("purchase_date", T.TimestampType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

VEHICLES = T.StructType([
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("vin", T.StringType()),
    T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("price", MONEY),
    T.StructField("mileage", T.IntegerType()),
    T.StructField("color", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

STAFF = T.StructType([
    T.StructField("emp_id", T.IntegerType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("joining_date", T.DateType()),
    T.StructField("Attribute1", T.StringType()),
    T.StructField("Attribute2", T.StringType()),
])

ANOMALY_LOG = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("purchase_amount", MONEY),
    T.StructField("avg_spending", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("logged_at", T.TimestampType()),
])

TABLES = {
    "shoppers": SHOPPERS,
    "purchases": PURCHASES,
    "order_lines": ORDER_LINES,
    "receipts": RECEIPTS,
    "vehicles": VEHICLES,
    "staff": STAFF,
    "anomaly_log": ANOMALY_LOG,
}
