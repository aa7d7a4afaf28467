"""Daily backfill jobs: silver history, last-batch gold and batch metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.timestamps import micros_to_timestamp
from larder.operators import batches, cdc, history
from larder.operators.enrich import enrich_orders, with_restaurant
from larder.plans import inputs
from larder.sources.storage import run_folder
from larder.sources.tables import (
    CUSTOMERS,
    MENU_ITEMS,
    OPERATIONAL_NAMES,
    RESTAURANTS,
    Dimensions,
    read_changes,
    read_table,
    restaurants_dim,
)

SILVER_COLUMNS = (
    "batch_date", "order_id", "customer_id", "customer", "restaurant_id", "restaurant", "category",
    "menu_item_id", "menu_item", "quantity", "description", "event_ts_ms", "created_at",
)


#: Extract, the order column that refers to it, and the columns it gives to an order.
NAMED_BY = (
    (CUSTOMERS, "customer_id", {"name": "customer"}),
    (RESTAURANTS, "restaurant_id", {"name": "restaurant", "category": "category"}),
    (MENU_ITEMS, "menu_item_id", {"name": "menu_item"}),
)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.dated_events(inputs.order_records(spark, tables_dir))


def _silver_rows(events: DataFrame) -> DataFrame:
    return batches.silver_rows(events).withColumn("created_at", micros_to_timestamp("created_us"))


def _stored_by_day(silver: DataFrame, path: str) -> DataFrame:
    """Write each day as its own ``batch_date=...`` directory, and read all back.

    A rerun of a day replaces that directory only (dynamic partition
    overwrite). Rows are gathered by day before the write, large days over
    several tasks, so that no task leaves a small file in every directory.
    """
    silver = silver.select(*SILVER_COLUMNS)
    silver.hint("rebalance", "batch_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(path)
    # With the schema given, a topic without upserts gives an empty table.
    return silver.sparkSession.read.schema(silver.schema).parquet(path).select(*SILVER_COLUMNS)


def silver_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """One enriched row per day and order with an upsert event."""
    rows = _silver_rows(_events(spark, tables_dir))
    return _stored_by_day(enrich_orders(rows, Dimensions.read(spark, tables_dir)), path or f"{run_folder(spark, 'silver-backfill')}/silver")


def silver_names_as_of(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The silver history with customer, restaurant and dish named as at the time of the order event.

    The versions of each dimension, with start and end of validity, are stored
    under ``<path>/versions`` and the history under ``<path>/silver``.
    """
    path = path or run_folder(spark, "silver-as-of")
    changes = read_changes(spark, tables_dir)
    rows = _silver_rows(_events(spark, tables_dir))
    for name, key, columns in NAMED_BY:
        table = OPERATIONAL_NAMES[name]
        versions = history.row_versions(read_table(spark, tables_dir, name), changes, table, list(columns))
        versions.write.parquet(f"{path}/versions/{table}")
        stored = spark.read.parquet(f"{path}/versions/{table}")
        rows = history.as_of(rows, stored.withColumnsRenamed(columns), key)
    return _stored_by_day(rows, f"{path}/silver")


def _last_batch_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``restaurant`` and ``category`` of each order upserted on the last day with a valid event."""
    events = cdc.flat_events(batches.last_batch_records(inputs.order_records(spark, tables_dir)))
    latest = cdc.latest_events(cdc.upsert_events(events).select("order_id", *cdc.STATE_ORDER, "restaurant_id"))
    return with_restaurant(latest, restaurants_dim(read_table(spark, tables_dir, RESTAURANTS)))


def gold_last_batch_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per restaurant, counted over the last day's upserts only."""
    return _last_batch_orders(spark, tables_dir).groupBy("restaurant").agg(F.count(F.lit(1)).alias("total_orders"))


def gold_last_batch_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per category, counted over the last day's upserts only."""
    return _last_batch_orders(spark, tables_dir).groupBy("category").agg(F.count(F.lit(1)).alias("total_orders"))


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: orders upserted and live orders afterwards."""
    return batches.batch_metrics(_events(spark, tables_dir))


def gold_changes_by_day(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Live orders that each restaurant and category gained and lost per day, and its new total.

    Days are stored apart under ``path``, so running one again replaces it. The
    gold tables as of any day are the last total of each name up to then
    (``operators.batches.gold_totals``), without counting the orders again.
    """
    path = path or f"{run_folder(spark, 'gold-changes')}/changes"
    restaurants = restaurants_dim(read_table(spark, tables_dir, RESTAURANTS))
    changes = batches.gold_changes(_events(spark, tables_dir), restaurants)
    changes.hint("rebalance", "batch_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)
