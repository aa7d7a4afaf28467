"""Erasing customers, against Python over every message."""

import json

import pytest

from larder.plans import batches, inputs, privacy
from larder.sources.releases import Releases
from larder.sources.tables import CHANGES, CUSTOMERS, ORDERS, read_table, table_path


def _images(value):
    """The rows before and after that a message holds; none if it is unreadable."""
    try:
        body = json.loads(value.decode("utf-8"))
    except (AttributeError, ValueError):
        return []
    body = body.get("payload") or body if isinstance(body, dict) else {}
    return [r for r in (body.get("before"), body.get("after")) if isinstance(r, dict)]


def test_nothing_is_left_about_erased_customers(spark, sf0001, tmp_path):
    changes = [(r.topic, r.partition, r.offset, json.loads(r.key)["id"], _images(r.value)) for r in read_table(spark, sf0001, CHANGES).collect()]
    orders = read_table(spark, sf0001, ORDERS).collect()
    on_orders = [c for c in changes if c[0].endswith(".orders")]
    gone = {i for i in {o.customer_id for o in orders} | {r.id for r in read_table(spark, sf0001, CUSTOMERS).collect()} if i and i % 5 == 0}
    gone_orders = {o.id for o in orders if o.customer_id in gone} | {r["id"] for c in on_orders for r in c[4] if r.get("customer_id") in gone}

    def names_erased(topic, key, images):
        if topic.endswith(".customers"):
            return key in gone or any(r["id"] in gone for r in images)
        if topic.endswith(".orders"):
            return key in gone_orders or any(r["id"] in gone_orders or r.get("customer_id") in gone for r in images)
        return False

    want = {c[:3] for c in changes if not names_erased(c[0], *c[3:])}
    assert gone and len(want) < len({c[:3] for c in changes})
    customers = spark.createDataFrame([(i,) for i in gone], "customer_id bigint")
    derived = {"silver": batches.silver_history(spark, sf0001), "live": inputs.live_documents(spark, sf0001)}
    left = privacy.erase_customers(spark, sf0001, customers, derived, str(tmp_path / "first")).folder()
    records = read_table(spark, left, CHANGES)
    assert {(r.topic, r.partition, r.offset) for r in records.collect()} == want
    assert records.exceptAll(read_table(spark, sf0001, CHANGES)).count() == 0
    assert {r.id for r in read_table(spark, left, ORDERS).collect()} == {o.id for o in orders} - gone_orders
    for name, rows in derived.items():
        ids = {r.order_id for r in spark.read.parquet(table_path(left, name)).collect()}
        assert ids == {r.order_id for r in rows.collect()} - gone_orders

    again = privacy.erase_customers(spark, left, customers, {}, str(tmp_path / "second")).folder()
    assert read_table(spark, again, CHANGES).count() == records.count()


def test_a_release_that_failed_is_never_seen(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    with pytest.raises(LookupError):
        releases.folder()
    first = releases.publish({"a": spark.range(2), "b": spark.range(3)})
    broken = spark.range(1).selectExpr("raise_error('made up') id")
    with pytest.raises(Exception, match="made up"):
        releases.publish({"a": spark.range(5), "b": broken})
    assert releases.folder() == first
    assert releases.publish({"a": spark.range(7)}) == releases.folder() != first
