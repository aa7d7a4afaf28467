"""Typed readers for the operational extracts and the landed change topic.

Every reader declares its schema, so nothing is inferred from data and a
column type change in the files fails loudly instead of silently shifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.messages import BROKER_RECORD_SCHEMA

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)
RESTAURANTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)
MENU_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
    ]
)
ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("menu_item_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
SEARCHES_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("q", T.StringType()),
    ]
)

# Table names in a tables folder, by role.
CUSTOMERS = "diners"
RESTAURANTS = "eateries"
MENU_ITEMS = "dishes"
ORDERS = "food_orders"
CHANGES = "order_changes"
REQUESTS = "order_requests"
SEARCHES = "searches"

# The operational table that each extract was taken from.
OPERATIONAL_NAMES = {CUSTOMERS: "customers", RESTAURANTS: "restaurants", MENU_ITEMS: "menu_items", ORDERS: "orders"}

SCHEMAS = {
    CUSTOMERS: CUSTOMERS_SCHEMA,
    RESTAURANTS: RESTAURANTS_SCHEMA,
    MENU_ITEMS: MENU_ITEMS_SCHEMA,
    ORDERS: ORDERS_SCHEMA,
    CHANGES: BROKER_RECORD_SCHEMA,
    REQUESTS: REQUESTS_SCHEMA,
    SEARCHES: SEARCHES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed change topic: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, tables_dir, CHANGES)


def customers_dim(customers: DataFrame) -> DataFrame:
    """Customer lookup: ``customer_id, customer``."""
    return customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer"))


def restaurants_dim(restaurants: DataFrame) -> DataFrame:
    """Restaurant lookup: ``restaurant_id, restaurant, category``."""
    return restaurants.select(
        F.col("id").alias("restaurant_id"),
        F.col("name").alias("restaurant"),
        F.col("category").alias("category"),
    )


def menu_items_dim(menu_items: DataFrame) -> DataFrame:
    """Menu item lookup: ``menu_item_id, menu_item``."""
    return menu_items.select(F.col("id").alias("menu_item_id"), F.col("name").alias("menu_item"))


class Dimensions:
    """The three lookups used for enrichment, read afresh on each call."""

    def __init__(self, customers: DataFrame, restaurants: DataFrame, menu_items: DataFrame):
        self.customers = customers_dim(customers)
        self.restaurants = restaurants_dim(restaurants)
        self.menu_items = menu_items_dim(menu_items)

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Dimensions":
        return cls(
            read_table(spark, tables_dir, CUSTOMERS),
            read_table(spark, tables_dir, RESTAURANTS),
            read_table(spark, tables_dir, MENU_ITEMS),
        )

    @classmethod
    def read_jdbc(cls, spark: SparkSession, url: str, properties: dict, tables=("customers", "restaurants", "menu_items")) -> "Dimensions":
        """Read the dimensions from a database; ``properties`` may carry
        ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` for
        parallel reads of large tables."""
        frames = [spark.read.jdbc(url, t, properties=properties) for t in tables]
        return cls(*frames)


def dimension_extract(customers: DataFrame, restaurants: DataFrame, menu_items: DataFrame) -> DataFrame:
    """All three extracts as ``kind, id, name, category`` rows, unchanged."""
    null_text = F.lit(None).cast("string")
    return (
        customers.select(F.lit("customer").alias("kind"), "id", "name", null_text.alias("category"))
        .unionByName(restaurants.select(F.lit("restaurant").alias("kind"), "id", "name", "category"))
        .unionByName(menu_items.select(F.lit("menu_item").alias("kind"), "id", "name", null_text.alias("category")))
    )
