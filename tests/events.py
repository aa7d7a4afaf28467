"""Builders of made-up change messages for tests."""

import json

from pyspark.sql import functions as F

from larder.functions.messages import BROKER_RECORD_SCHEMA

TOPIC = "kitchen.public.orders"


def message(op, order_id, lsn, quantity=1, description="x", restaurant_id=1, created_us=1_700_000_000_000_000, wrapped=False):
    image = {
        "id": order_id,
        "customer_id": 1,
        "restaurant_id": restaurant_id,
        "menu_item_id": 1,
        "quantity": quantity,
        "description": description,
        "created_at": created_us,
    }
    if op == "d":
        before, after = {"id": order_id, "customer_id": None, "restaurant_id": None, "menu_item_id": None,
                         "quantity": 0, "description": None, "created_at": None}, None
    else:
        before, after = None, image
    payload = {"before": before, "after": after, "source": {"lsn": lsn, "table": "orders", "schema": "public"},
               "op": op, "ts_ms": lsn}
    body = {"schema": {}, "payload": payload} if wrapped else payload
    return json.dumps(body).encode("utf-8")


def records_frame(spark, rows):
    """rows: (partition, offset, value bytes or None)."""
    data = [(b"{}", v, TOPIC, p, o, None) for p, o, v in rows]
    return spark.createDataFrame(data, BROKER_RECORD_SCHEMA).withColumn(
        "timestamp", F.lit("2025-06-10 12:00:00").cast("timestamp")
    )
