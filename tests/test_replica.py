"""The replica of the operational tables against a fold in Python."""

import datetime
import json
import random

from larder.functions.messages import BROKER_RECORD_SCHEMA
from larder.sources.tables import CUSTOMERS, MENU_ITEMS, ORDERS, RESTAURANTS, SCHEMAS, table_path
from larder.streaming.replica import DatabaseReplica

NOON = datetime.datetime(2025, 6, 10, 12, tzinfo=datetime.timezone.utc)
FIRST = {
    CUSTOMERS: [(1, "Ann", None), (2, "Bo", "bo@example.com")],
    RESTAURANTS: [(1, "One", "A")],
    MENU_ITEMS: [],
    ORDERS: [(1, 1, 1, 1, 2, "hot", datetime.datetime(2025, 6, 1, 10, 0, 0, 250000))],
}


def change(offset, table, op, lsn, ts_ms=None, **row):
    """A made-up message about one row."""
    body = {"before": row if op == "d" else None, "after": None if op == "d" else row, "source": {"lsn": lsn, "ts_ms": ts_ms}, "op": op}
    return (b"{}", json.dumps(body).encode(), f"kitchen.public.{table}", 0, offset, NOON)


MESSAGES = [
    change(0, "customers", "u", 10, id=1, name="Anna", email="a@example.com"),
    change(1, "customers", "d", 20, id=1, name=None, email=None),
    change(2, "customers", "u", 15, id=1, name="late", email=None),
    change(3, "customers", "u", 12, id=2, name="Bob"),
    change(4, "restaurants", "x", 30, id=1, name="lost"),
    change(5, "restaurants", "u", None, id=1, name="lost"),
    change(6, "menu_items", "c", 5, id=7, restaurant_id=1, name="Soup", price="4.5"),
    change(7, "menu_items", "c", 5, id=8, restaurant_id=1, name="Stew", price="no price"),
    change(8, "orders", "u", 6, ts_ms=1_000, id=1, quantity=9),
    change(9, "orders", "c", 7, ts_ms=3_000, id=2, customer_id=2, quantity=1, created_at=1_000_001),
    (b"{}", b"{broken", "kitchen.public.orders", 0, 10, NOON),
    (b"{}", None, "kitchen.public.customers", 0, 11, NOON),
]


def test_any_split_late_copies_and_reruns_give_the_same_tables(spark, tmp_path):
    extracts = str(tmp_path / "extracts")
    for name, rows in FIRST.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(extracts, name))
    want = {
        CUSTOMERS: [(2, "Bob", None)],
        RESTAURANTS: [(1, "One", "A")],
        MENU_ITEMS: [(7, 1, "Soup", "4.50"), (8, 1, "Stew", "None")],
        ORDERS: [(1, 1, 1, 1, 2, "hot", "2025-06-01 10:00:00.250000"), (2, 2, None, None, 1, None, "1970-01-01 00:00:01.000001")],
    }
    shuffled = MESSAGES * 2
    random.Random(3).shuffle(shuffled)
    for i, batches in enumerate(([MESSAGES], [shuffled[:5], shuffled[5:9], shuffled[9:]])):
        replica = DatabaseReplica(spark, str(tmp_path / f"replica{i}"), {ORDERS: datetime.datetime.fromtimestamp(2, datetime.timezone.utc)}, fold_every=2)
        replica.start(extracts)
        for batch_id, rows in enumerate(batches):
            for _ in range(1 + batch_id % 2):
                replica.process_batch(spark.createDataFrame(rows, BROKER_RECORD_SCHEMA), batch_id)
        replica.export(str(tmp_path / f"tables{i}"))
        for name in FIRST:
            table = spark.read.parquet(table_path(str(tmp_path / f"tables{i}"), name))
            assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in SCHEMAS[name]]
            got = [tuple(v if isinstance(v, (int, str, type(None))) else str(v) for v in r) for r in table.orderBy("id").collect()]
            assert got == [tuple(None if v == "None" else v for v in r) for r in want[name]], name
