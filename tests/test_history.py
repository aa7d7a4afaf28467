"""Dimension versions and names as of the order event, against Python."""

import datetime
import json

from larder.functions.messages import BROKER_RECORD_SCHEMA
from larder.operators import history
from larder.plans import batches, feeds
from larder.sources.tables import CHANGES, CUSTOMERS, MENU_ITEMS, ORDERS, RESTAURANTS, SCHEMAS, read_table, table_path
from tests import events

DAY = datetime.datetime(2025, 6, 10, 12, tzinfo=datetime.timezone.utc)


def change(offset, op, id, lsn, name=None, category=None, table="restaurants", **extra):
    """A made-up message about a restaurant."""
    image = {"id": id, "name": name, "category": category, **extra}
    body = {"before": image if op == "d" else None, "after": None if op == "d" else image, "source": {"lsn": lsn}, "op": op}
    return (b"{}", json.dumps(body).encode(), f"kitchen.public.{table}", 0, offset, DAY)


def made_up_changes():
    """Renames, deletes, replays, an old message late, one position twice, an unknown op, broken values."""
    return [
        change(0, "u", 1, 100, "Uno", "A"),
        change(1, "u", 1, 300, "Due", "A"),
        change(2, "u", 1, 200, "Uno", "A", email="x"),
        change(2, "u", 1, 200, "Uno", "A", email="x"),
        change(3, "d", 1, 400),
        change(4, "u", 1, 100, "Uno", "A"),
        change(5, "c", 2, 250, "Zwei"),
        change(6, "u", 2, 250, "Zwo"),
        change(7, "x", 2, 260, "lost"),
        change(8, "u", 2, None, "lost"),
        change(9, "c", 1, 500, "Again", None),
        change(10, "u", 1, 350, "elsewhere", table="customers"),
        (b"{}", b"{broken", "kitchen.public.restaurants", 0, 11, DAY),
        (b"{}", None, "kitchen.public.restaurants", 0, 12, DAY),
    ]


def test_versions_have_start_and_end(spark):
    first = spark.createDataFrame([(1, "One", "A"), (3, "Three", None)], SCHEMAS[RESTAURANTS])
    changes = spark.createDataFrame(made_up_changes(), BROKER_RECORD_SCHEMA)
    got = sorted((tuple(r) for r in history.row_versions(first, changes, "restaurants", ["name", "category"]).collect()), key=repr)
    want = [
        (1, None, 100, "One", "A"),
        (1, 100, 300, "Uno", "A"),
        (1, 300, 400, "Due", "A"),
        (1, 500, None, "Again", None),
        (2, 250, None, "Zwo", None),
        (3, None, None, "Three", None),
    ]
    assert got == sorted(want, key=repr)
    empty = history.row_versions(first.limit(0), changes.limit(0), "restaurants", ["name"])
    assert empty.count() == 0


def test_silver_names_orders_as_of_their_event(spark, tmp_path):
    """Made-up orders at positions before, between and after the changes of their restaurant."""
    lsns = {10: 50, 11: 100, 12: 299, 13: 350, 14: 450, 15: 600, 16: None, 17: 240, 18: 255}
    orders = [(b"{}", events.message("c", i, lsn, restaurant_id=1 if i < 17 else 2), events.TOPIC, 0, 100 + i, DAY) for i, lsn in lsns.items()]
    folder = str(tmp_path)
    spark.createDataFrame(made_up_changes() + orders, BROKER_RECORD_SCHEMA).write.parquet(table_path(folder, CHANGES))
    spark.createDataFrame([(1, "One", "A")], SCHEMAS[RESTAURANTS]).write.parquet(table_path(folder, RESTAURANTS))
    for name in (CUSTOMERS, MENU_ITEMS):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(table_path(folder, name))
    got = {r.order_id: r.restaurant for r in batches.silver_names_as_of(spark, folder).collect()}
    assert got == {10: "One", 11: "Uno", 12: "Uno", 13: "Due", 14: None, 15: "Again", 16: "One", 17: None, 18: "Zwo"}


def test_names_as_of_equal_present_names_without_dimension_messages(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    for name in (CUSTOMERS, RESTAURANTS, MENU_ITEMS):
        read_table(spark, sf0001, name).write.parquet(table_path(folder, name))
    read_table(spark, sf0001, CHANGES).filter(f"topic = '{events.TOPIC}'").write.parquet(table_path(folder, CHANGES))
    got, want = batches.silver_names_as_of(spark, folder), batches.silver_history(spark, folder)
    assert got.columns == want.columns and got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_a_topic_without_upserts_gives_an_empty_history(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    for name in (CUSTOMERS, RESTAURANTS, MENU_ITEMS):
        read_table(spark, sf0001, name).write.parquet(table_path(folder, name))
    read_table(spark, sf0001, CHANGES).filter("value is null").write.parquet(table_path(folder, CHANGES))
    assert batches.silver_history(spark, folder).count() == 0


def test_applying_the_orders_feed_gives_the_changed_table(spark, sf0001, tmp_path):
    tables = {name: read_table(spark, sf0001, name) for name in (CUSTOMERS, RESTAURANTS, MENU_ITEMS, ORDERS)}
    orders = tables[ORDERS]
    changed = orders.filter("id % 3 > 0").selectExpr("if(id % 5 = 0, id + 1000000, id) id", *orders.columns[1:5], "if(id % 4 = 0, null, description) description", "created_at")
    feeds.publish(tables, {ORDERS: changed}, str(tmp_path / "topics"))
    records = feeds.published_records(spark, str(tmp_path / "topics")).orderBy("topic", "key", "position").collect()
    state = {}
    for r in records:
        if r.op is None:
            assert last == "d" and r.after is None
        else:
            state.setdefault(r.topic, {})[r.key] = r.after and {v.name: v.value for v in r.after}
        last = r.op

    def text(name, value):
        if isinstance(value, datetime.datetime):
            return str((value - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1))
        return None if value is None else str(value)

    for name, table in (("customers", tables[CUSTOMERS]), ("restaurants", tables[RESTAURANTS]), ("menu_items", tables[MENU_ITEMS]), ("orders", changed)):
        want = {f'{{"id":{r.id}}}': {c: text(c, v) for c, v in r.asDict().items()} for r in table.collect()}
        assert {k: v for k, v in state[f"kitchen.public.{name}"].items() if v} == want, name
