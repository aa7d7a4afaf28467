"""Audit jobs over the change topic and the orders export."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from larder.operators import audit, history
from larder.plans import inputs
from larder.sources.tables import ORDERS, read_table

# When the orders export was taken.
EXPORT_TIME = datetime(2025, 6, 27, 2, tzinfo=timezone.utc)


def order_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column change of every order, with its old and new value."""
    return audit.update_trail(audit.committed_events(inputs.order_records(spark, tables_dir)))


def order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order with its start and end, to read the orders as of any past moment."""
    return history.order_versions(audit.committed_events(inputs.order_records(spark, tables_dir)))


def serving_reconciliation(spark: SparkSession, tables_dir: str, as_of: datetime = EXPORT_TIME) -> DataFrame:
    """Orders that the export and the change messages up to its time disagree on."""
    orders = read_table(spark, tables_dir, ORDERS).withColumnRenamed("id", "order_id")
    return audit.disagreements(orders, audit.live_orders_as_of(inputs.order_records(spark, tables_dir), as_of))
