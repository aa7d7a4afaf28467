"""Write-path and operational-table jobs: validation, ids, constraints, listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.messages import WIDE_ORDER_IMAGE_SCHEMA
from larder.operators import capture, cdc, ingest
from larder.operators.enrich import order_details as details
from larder.operators.ranking import with_position
from larder.sources import sinks
from larder.sources.orders_table import OrdersTable
from larder.sources.storage import run_folder
from larder.sources.tables import (
    CUSTOMERS,
    MENU_ITEMS,
    OPERATIONAL_NAMES,
    ORDERS,
    REQUESTS,
    RESTAURANTS,
    SCHEMAS,
    Dimensions,
    dimension_extract,
    read_table,
)


def _extracts(spark: SparkSession, tables_dir: str) -> dict:
    return {name: read_table(spark, tables_dir, name) for name in (CUSTOMERS, RESTAURANTS, MENU_ITEMS, ORDERS)}


def validate_requests_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request checked against the API rules."""
    return ingest.validate(read_table(spark, tables_dir, REQUESTS), "api")


def validate_requests_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request checked against the stricter web-form rules."""
    return ingest.validate(read_table(spark, tables_dir, REQUESTS), "form")


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with the column defaults applied."""
    return ingest.apply_defaults(ingest.parsed_requests(read_table(spark, tables_dir, REQUESTS)))


def assign_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New order ids for valid requests, above all existing ids, in arrival order."""
    parsed = ingest.parsed_requests(read_table(spark, tables_dir, REQUESTS))
    new = parsed.filter(F.size("errors") == 0).select("request_id", "received_at")
    start = ingest.id_high_water_mark(read_table(spark, tables_dir, ORDERS))
    ided = ingest.assign_ids(new, start, [F.asc("received_at"), F.asc("request_id")])
    return ided.select("request_id", "order_id")


def checked_requests(requests: DataFrame, dims: Dimensions) -> DataFrame:
    """Parsed requests with all reasons against inserting them in ``errors``: API rules, then missing parents."""
    parsed = ingest.parsed_requests(requests)
    checks = []
    for column, dim, dim_key in (
        ("customer_id", dims.customers, "customer_id"),
        ("restaurant_id", dims.restaurants, "restaurant_id"),
        ("menu_item_id", dims.menu_items, "menu_item_id"),
    ):
        known = dim.select(F.col(dim_key).alias(f"_known_{column}")).distinct().withColumn(f"_has_{column}", F.lit(True))
        parsed = parsed.join(known, parsed[column] == known[f"_known_{column}"], "left").drop(f"_known_{column}")
        checks.append(
            F.when((F.size("errors") == 0) & F.col(f"_has_{column}").isNull(), F.lit(f"{column}:no_parent"))
        )
    all_errors = F.array_sort(F.array_union(F.col("errors"), F.array_compact(F.array(*checks))))
    return parsed.withColumn("errors", all_errors).drop(*[c for c in parsed.columns if c.startswith("_has_")])


def store_checked(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Check all logged requests once and keep the result for the loads that follow."""
    path = path or f"{run_folder(spark, 'checked-requests')}/requests"
    checked_requests(read_table(spark, tables_dir, REQUESTS), Dimensions.read(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def orders_bulk_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, reject with reasons, assign ids and append accepted orders to the orders table."""
    root = run_folder(spark, "orders-bulk-insert")
    table = OrdersTable(spark, f"{root}/orders")
    table.seed(read_table(spark, tables_dir, ORDERS))
    checked = store_checked(spark, tables_dir, f"{root}/checked")
    inserted = table.load(checked, 1).select("request_id", F.col("id").alias("order_id"))
    status = F.when(F.size("errors") == 0, F.lit("inserted")).otherwise(F.lit("rejected"))
    return checked.join(inserted, "request_id", "left").select("request_id", status.alias("status"), "order_id", "errors")


def insert_then_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert accepted requests, capture the net change and emit its messages.

    The returned rows flatten the emitted messages parsed back by the same
    reader the stream uses.
    """
    root = run_folder(spark, "insert-then-capture")
    orders = read_table(spark, tables_dir, ORDERS)
    table = OrdersTable(spark, f"{root}/orders")
    table.seed(orders)
    table.load(store_checked(spark, tables_dir, f"{root}/checked"), 1)
    messages = capture.change_messages(capture.capture_changes(orders, table.rows().select(*orders.columns)))
    messages.write.parquet(f"{root}/messages")
    parsed = cdc.flat_events(spark.read.parquet(f"{root}/messages"), keep=(), schema=WIDE_ORDER_IMAGE_SCHEMA)
    return parsed.select("order_id", "op", "quantity", "description")


def change_log_from_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot read messages for every exported order, parsed back."""
    messages = capture.snapshot_messages(read_table(spark, tables_dir, ORDERS))
    return cdc.flat_events(messages, keep=()).select("order_id", "op", "quantity", "description", "created_us")


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT NULL, length, precision and primary key violations of the extracts."""
    return ingest.constraint_violations(_extracts(spark, tables_dir))


def foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL foreign keys without a parent row."""
    return ingest.foreign_key_orphans(_extracts(spark, tables_dir))


def operational_tables_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the extracts as typed tables and count rows breaking a constraint."""
    root = run_folder(spark, "operational-load")
    loaded = {}
    for name, table in _extracts(spark, tables_dir).items():
        path = f"{root}/{OPERATIONAL_NAMES[name]}"
        sinks.overwrite_table(ingest.typed_table(table, SCHEMAS[name]), path)
        loaded[name] = spark.read.parquet(path)
    report = ingest.load_report(loaded)
    names = F.create_map(*[x for k, v in OPERATIONAL_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return report.select(names[F.col("table_name")].alias("table_name"), "rows", "violating")


def order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose three parents exist, with their names."""
    return details(read_table(spark, tables_dir, ORDERS), Dimensions.read(spark, tables_dir))


def list_orders_recent(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """All order details, newest first (NULL times first), with positions."""
    order = [F.col("created_at").desc_nulls_first(), F.asc("id")]
    ranked = with_position(order_details(spark, tables_dir), order)
    if limit is not None:
        ranked = ranked.filter(F.col("position") <= limit)
    return ranked.select("position", "id", "customer", "restaurant", "menu_item", "quantity", "description", "created_at")


def list_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All restaurants by name (binary order), then id, with positions."""
    ranked = with_position(read_table(spark, tables_dir, RESTAURANTS), [F.asc("name"), F.asc("id")])
    return ranked.select("position", "id", "name", "category")


def dimension_extract_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three lookup extracts as ``kind, id, name, category`` rows."""
    return dimension_extract(
        read_table(spark, tables_dir, CUSTOMERS),
        read_table(spark, tables_dir, RESTAURANTS),
        read_table(spark, tables_dir, MENU_ITEMS),
    )
