"""Jobs over the change topic itself: decoding, parsing, flattening, folding."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.timestamps import iso_text, micros_to_timestamp
from larder.operators import cdc
from larder.operators.batches import utc_date
from larder.operators.enrich import enrich_orders
from larder.plans import inputs
from larder.sources import sinks
from larder.sources.storage import run_folder
from larder.sources.tables import Dimensions, read_changes

# Default processing time stamped on a batch when none is injected.
DEFAULT_BATCH_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)


def decode_message_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each orders-topic record once, its value as UTF-8 text."""
    records = cdc.distinct_records(inputs.order_records(spark, tables_dir).select("partition", "offset", "value"))
    return cdc.decoded_records(records)


def stamp_batch(decoded: DataFrame, now: datetime) -> DataFrame:
    """Add one processing time shared by every row of the batch."""
    epoch_us = int(now.timestamp() * 1_000_000)
    return decoded.withColumn("processed_at", F.timestamp_micros(F.lit(epoch_us)))


def bronze_processing_stamp(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Decoded orders-topic records taken as one batch, stamped with ``now``."""
    return stamp_batch(decode_message_value(spark, tables_dir), now)


def parse_change_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed envelope fields for each orders-topic record."""
    return cdc.parsed_envelopes(inputs.order_records(spark, tables_dir))


def cdc_flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat order event per orders-topic record."""
    return inputs.order_events(spark, tables_dir)


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat events that carry an order key."""
    return cdc.valid_events(inputs.order_events(spark, tables_dir))


def upsert_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events that insert, update or snapshot-read an order."""
    return cdc.upsert_events(inputs.order_events(spark, tables_dir)).select(
        "partition", "offset", "op", "order_id", "quantity", "description", "created_us", "lsn"
    )


def delete_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids with a delete event."""
    events = cdc.order_events(read_changes(spark, tables_dir)).select("order_id", "op")
    return cdc.delete_keys(events)


def op_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per op, unreadable records under NULL."""
    flat = cdc.order_events(read_changes(spark, tables_dir)).select("partition", "offset", "op")
    return cdc.op_counts(cdc.distinct_records(flat))


def latest_event_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest upsert event of each order by (lsn, offset, partition)."""
    events = cdc.upsert_events(cdc.order_events(read_changes(spark, tables_dir)))
    latest = cdc.latest_events(events.select("order_id", "partition", "offset", "lsn", "op", "quantity", "description", "created_us"))
    return latest.select("order_id", "partition", "offset", "op", "quantity", "description", "created_us", "lsn")


def live_orders_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders and their current values, folded from all events."""
    return inputs.live(spark, tables_dir).select(
        "order_id", "customer_id", "restaurant_id", "menu_item_id", "quantity", "description", "created_at", "lsn"
    )


def micros_to_timestamp_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation times of valid events as whole-second and exact timestamps."""
    events = cdc.valid_events(inputs.order_events(spark, tables_dir)).filter(F.col("created_us").isNotNull())
    return events.select(
        "partition",
        "offset",
        "created_us",
        micros_to_timestamp("created_us").alias("created_at"),
        micros_to_timestamp("created_us", whole_seconds=False).alias("created_at_exact"),
    )


def timestamp_iso_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation time of each live order as ISO-8601 text without zone."""
    return inputs.live(spark, tables_dir, ("created_at",)).select("order_id", iso_text("created_at").alias("created_at_iso"))


def corrupt_message_quarantine(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Orders-topic records whose value cannot be read, with the reason.

    The flagged records are written to the quarantine table at ``path`` and
    read back; bronze keeps them as they came.
    """
    path = path or f"{run_folder(spark, 'quarantine')}/orders"
    sinks.overwrite_table(cdc.quarantine_reasons(inputs.order_records(spark, tables_dir)), path)
    return spark.read.parquet(path)


def topic_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, tombstones, unparsable values and routed records per topic."""
    return cdc.topic_record_counts(read_changes(spark, tables_dir))


def enrich_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upsert record with customer, restaurant, category and menu item names."""
    events = cdc.upsert_events(inputs.order_events(spark, tables_dir))
    rows = events.withColumn("created_at", micros_to_timestamp("created_us"))
    return enrich_orders(rows, Dimensions.read(spark, tables_dir)).select(
        "partition", "offset", "order_id", "customer_id", "customer", "restaurant_id", "restaurant", "category",
        "menu_item_id", "menu_item", "quantity", "description", "created_at",
    )


def capture_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from an order's creation to its insert message, per UTC day.

    For each day of broker time: insert events (op 'c' or 'create'), and the
    median, 95th percentile and maximum of ``ts_ms - created_at`` in seconds.
    Percentiles are approximate (a bounded sketch per group), the maximum and
    counts exact. Back-filled orders show up as long lags.
    """
    records = inputs.order_records(spark, tables_dir).withColumn("batch_date", utc_date("timestamp"))
    events = cdc.distinct_records(cdc.flat_events(records, keep=("partition", "offset", "batch_date")))
    inserts = cdc.valid_events(events).filter(F.col("op").isin("c", "create") & F.col("created_us").isNotNull())
    lag = (F.col("event_ts_ms") * 1000 - F.col("created_us")) / F.lit(1_000_000.0)
    return inserts.groupBy(F.col("batch_date").alias("day")).agg(
        F.count(F.lit(1)).alias("inserts"),
        F.percentile_approx(lag, 0.5, 10000).alias("p50_seconds"),
        F.percentile_approx(lag, 0.95, 10000).alias("p95_seconds"),
        F.max(lag).alias("max_seconds"),
    )
