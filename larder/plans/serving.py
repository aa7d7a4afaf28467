"""Serving-table jobs: keyed upsert and delete, documents and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.timestamps import micros_to_timestamp
from larder.operators import cdc, serving
from larder.plans import inputs
from larder.sources import sinks
from larder.sources.storage import run_folder
from larder.sources.tables import read_changes, read_table, ORDERS

STATE_COLUMNS = ("order_id", "customer_id", "restaurant_id", "menu_item_id", "quantity", "description", "created_at")


def _orders_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDERS).withColumnRenamed("id", "order_id").select(*STATE_COLUMNS)


def serving_upsert(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The orders export with every order's latest upsert event applied.

    The new state is written to a new path and becomes visible (is read back)
    only once the write has committed.
    """
    events = cdc.upsert_events(cdc.order_events(read_changes(spark, tables_dir)))
    latest = cdc.latest_events(events.select("order_id", *cdc.STATE_ORDER, *cdc.IMAGE_COLUMNS, "created_us"))
    rows = latest.select(
        "order_id", *cdc.IMAGE_COLUMNS, micros_to_timestamp("created_us").alias("created_at")
    )
    path = path or f"{run_folder(spark, 'serving-upsert')}/state"
    serving.upsert(_orders_state(spark, tables_dir), rows).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def serving_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders export without orders that have a delete event."""
    events = cdc.order_events(read_changes(spark, tables_dir)).select("order_id", "op")
    return serving.delete(_orders_state(spark, tables_dir), cdc.delete_keys(events))


def serving_documents_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON serving document of each live enriched order."""
    return serving.documents_json(inputs.live_documents(spark, tables_dir))


def change_directory_rows(changes: DataFrame) -> DataFrame:
    """Serving change rows of a change topic: latest state event per order."""
    events = cdc.state_events(cdc.order_events(changes))
    latest = cdc.latest_events(events.select("order_id", *cdc.STATE_ORDER, "op", *cdc.IMAGE_COLUMNS, "created_us"))
    rows = latest.select(
        "order_id", *cdc.STATE_ORDER, "op", *cdc.IMAGE_COLUMNS, micros_to_timestamp("created_us").alias("created_at")
    )
    return serving.change_rows(rows)


def compact(spark: SparkSession, snapshot_path: str, changes_root: str, out_path: str) -> DataFrame:
    """Fold a snapshot and all change directories into a new snapshot at ``out_path``;
    return the live rows of the new snapshot.

    ``out_path`` must be new: the plan reads the old snapshot and the change
    directories, and never writes over them.
    """
    if out_path.rstrip("/") in (snapshot_path.rstrip("/"), changes_root.rstrip("/")):
        raise ValueError("the new snapshot must go to a new path")
    snapshot = spark.read.parquet(snapshot_path)
    changes = sinks.read_batches(spark, changes_root).drop("batch_id")
    # The new snapshot keeps delete markers with their log positions, so an
    # older update replayed after compaction cannot revive a deleted order.
    latest = serving.latest_rows(snapshot.unionByName(changes.select(*snapshot.columns)))
    latest.select(*snapshot.columns).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path).filter(~F.col("deleted")).drop("deleted")


def serving_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed a snapshot from the orders export, land the topic's changes and compact."""
    root = run_folder(spark, "serving-compaction")
    orders = read_table(spark, tables_dir, ORDERS)
    serving.snapshot_rows(orders).write.parquet(f"{root}/snapshot-0")
    rows = change_directory_rows(read_changes(spark, tables_dir))
    snapshot_cols = spark.read.parquet(f"{root}/snapshot-0").columns
    sinks.write_batch(rows.select(*snapshot_cols), f"{root}/changes", 0)
    new = compact(spark, f"{root}/snapshot-0", f"{root}/changes", f"{root}/snapshot-1")
    return new.select("order_id", "customer_id", "restaurant_id", "menu_item_id", "quantity", "description", "created_at", "lsn")

