"""Finding all that is held about customers who asked to be erased.

A change message can name an order or a customer in its key, in the row before
and in the row after; tombstones, deletes and unreadable values only in the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import config
from larder.operators import cdc

RECORD = ("topic", "partition", "offset")
CUSTOMERS_TOPIC = config.table_topic("customers")


def references(changes: DataFrame) -> DataFrame:
    """What each record of the customer and order topics refers to.

    ``key_id`` is the id in its key; ``images`` holds the id and the customer of the
    rows before and after, NULL where a row is missing or the value is unreadable.
    """
    records = changes.filter(F.col("topic").isin(CUSTOMERS_TOPIC, config.ORDERS_TOPIC)).select("key", "value", *RECORD)
    payload = F.col("env.payload")
    images = F.array(*[F.struct(payload[side]["id"].alias("id"), payload[side]["customer_id"].alias("customer_id")) for side in ("before", "after")])
    key_id = F.from_json(F.col("key").cast("string"), "id bigint")["id"]
    return cdc.envelopes(records).select(*RECORD, key_id.alias("key_id"), images.alias("images"))


def mentions(refs: DataFrame) -> DataFrame:
    """``kind, id`` (``customer`` or ``order``) of all that each record names."""
    own = F.when(F.col("topic") == CUSTOMERS_TOPIC, "customer").otherwise("order")
    ids = F.concat(F.array("key_id"), F.col("images.id"))
    named = F.concat(
        F.transform(ids, lambda i: F.struct(own.alias("kind"), i.alias("id"))),
        F.transform("images.customer_id", lambda i: F.struct(F.lit("customer").alias("kind"), i.alias("id"))),
    )
    return refs.select(*RECORD, F.inline(F.array_distinct(named))).filter(F.col("id").isNotNull())


def orders_of(customers: DataFrame, orders: DataFrame, refs: DataFrame) -> DataFrame:
    """``order_id`` of every order that the table or any message, however old, links to one of the ``customers``."""
    captured = refs.filter(F.col("topic") == config.ORDERS_TOPIC).select(F.inline("images"))
    linked = orders.select("id", "customer_id").unionByName(captured).filter(F.col("id").isNotNull())
    return linked.join(customers, "customer_id", "left_semi").select(F.col("id").alias("order_id")).distinct()


def remaining_records(changes: DataFrame, refs: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The raw records that name none of the ``customers`` and ``orders``, unchanged."""
    erased = customers.select(F.lit("customer").alias("kind"), F.col("customer_id").alias("id")).unionByName(
        orders.select(F.lit("order").alias("kind"), F.col("order_id").alias("id"))
    )
    doomed = mentions(refs).join(erased, ["kind", "id"], "left_semi").select(*RECORD).distinct()
    return changes.join(doomed, list(RECORD), "left_anti").select(*changes.columns)
