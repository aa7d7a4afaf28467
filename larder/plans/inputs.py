"""Shared inputs of the named jobs: the change topic folded into live orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder import config
from larder.operators import cdc
from larder.operators.enrich import enrich_orders, with_restaurant
from larder.sources.tables import Dimensions, read_changes, read_table, restaurants_dim, RESTAURANTS


def order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records of the orders topic, copies not yet removed."""
    return cdc.topic_records(read_changes(spark, tables_dir), config.ORDERS_TOPIC)


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat order events, one per distinct record."""
    return cdc.flatten_events(order_records(spark, tables_dir))


def live(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Live orders folded from the whole change topic, with all or the named order columns."""
    return cdc.live_orders(cdc.order_events(read_changes(spark, tables_dir)), columns=columns)


def live_named(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Live orders with ``restaurant`` and ``category`` from the restaurant extract.

    Only the order columns named in ``columns`` come along.
    """
    restaurants = restaurants_dim(read_table(spark, tables_dir, RESTAURANTS))
    return with_restaurant(live(spark, tables_dir, ("restaurant_id", *columns)), restaurants)


def live_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders enriched with all names: the serving documents."""
    return enrich_orders(live(spark, tables_dir), Dimensions.read(spark, tables_dir))
