"""Erasing customers from the raw change messages and from all that is built from these."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import erasure
from larder.sources.releases import Releases
from larder.sources.storage import run_folder
from larder.sources.tables import CHANGES, CUSTOMERS, ORDERS, read_changes, read_table


def erase_customers(
    spark: SparkSession, tables_dir: str, customers: DataFrame, derived: dict[str, DataFrame], path: str | None = None
) -> Releases:
    """Write the tables anew without the ``customers`` (column ``customer_id``) and their orders.

    ``derived`` names tables with an ``order_id``, such as the silver history and the
    live documents, which lose the same orders. All of them become visible
    together, as one release under ``path``. Erasing again removes nothing more.
    """
    work = run_folder(spark, "erasure")
    changes, orders = read_changes(spark, tables_dir), read_table(spark, tables_dir, ORDERS)
    erasure.references(changes).write.parquet(f"{work}/references")
    refs = spark.read.parquet(f"{work}/references")
    erasure.orders_of(customers, orders, refs).write.parquet(f"{work}/erased_orders")
    gone = spark.read.parquet(f"{work}/erased_orders")
    releases = Releases(spark, path or f"{work}/releases")
    releases.publish(
        {
            CHANGES: erasure.remaining_records(changes, refs, customers, gone),
            CUSTOMERS: read_table(spark, tables_dir, CUSTOMERS).join(customers.withColumnRenamed("customer_id", "id"), "id", "left_anti"),
            ORDERS: orders.join(gone.withColumnRenamed("order_id", "id"), "id", "left_anti"),
            **{name: rows.join(gone, "order_id", "left_anti") for name, rows in derived.items()},
        }
    )
    return releases
