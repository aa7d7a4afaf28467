"""Enrichment of order rows with customer, restaurant and menu-item names.

The lookups are small dimension tables joined by key. No broadcast hint is
forced: Catalyst broadcasts a side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a shuffle join,
and adaptive execution re-checks the real size at run time and splits skewed
partitions (one restaurant can hold a large share of all orders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.sources.tables import Dimensions


def enrich_orders(orders: DataFrame, dims: Dimensions) -> DataFrame:
    """Left-join the three lookups; a NULL or unknown key keeps the row with NULL names."""
    return (
        orders.join(dims.customers, "customer_id", "left")
        .join(dims.restaurants, "restaurant_id", "left")
        .join(dims.menu_items, "menu_item_id", "left")
    )


def with_restaurant(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add only ``restaurant`` and ``category`` (for counts that need nothing else)."""
    return orders.join(restaurants, "restaurant_id", "left")


def order_details(orders: DataFrame, dims: Dimensions) -> DataFrame:
    """Orders whose three parents all exist, with their names (inner joins).

    Columns: id, customer, restaurant, menu_item, quantity, description,
    created_at.
    """
    joined = (
        orders.join(dims.customers, orders["customer_id"] == dims.customers["customer_id"], "inner")
        .join(dims.restaurants, orders["restaurant_id"] == dims.restaurants["restaurant_id"], "inner")
        .join(dims.menu_items, orders["menu_item_id"] == dims.menu_items["menu_item_id"], "inner")
    )
    return joined.select(
        orders["id"],
        "customer",
        "restaurant",
        "menu_item",
        orders["quantity"],
        orders["description"],
        orders["created_at"],
    )
