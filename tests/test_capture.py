"""Change capture and snapshot messages: round trips and the apply law."""

from pyspark.sql import functions as F

from larder.functions.timestamps import timestamp_to_micros
from larder.operators import capture, cdc, serving
from larder.plans import ingest
from larder.sources.tables import ORDERS, read_table


def test_snapshot_messages_parse_back_to_the_export(spark, sf0001):
    orders = read_table(spark, sf0001, ORDERS)
    parsed = cdc.flat_events(capture.snapshot_messages(orders), keep=())
    back = parsed.select(
        F.col("order_id").alias("id"), "customer_id", "restaurant_id", "menu_item_id", "quantity", "description",
        F.col("created_us"),
    )
    want = orders.select("id", "customer_id", "restaurant_id", "menu_item_id", "quantity", "description",
                         timestamp_to_micros("created_at").alias("created_us"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert {r.op for r in parsed.select("op").distinct().collect()} == {"r"}


def test_applying_captured_changes_gives_the_new_version(spark, sf0001):
    old = read_table(spark, sf0001, ORDERS)
    new = (
        old.filter(F.col("id") % 7 != 0)
        .withColumn("quantity", F.when(F.col("id") % 5 == 0, F.col("quantity") + 1).otherwise(F.col("quantity")))
        .withColumn("description", F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.col("description")))
    )
    new = new.unionByName(new.filter(F.col("id") % 11 == 0).withColumn("id", F.col("id") + 10**12))
    changes = capture.capture_changes(old, new)
    ops = {r.op: r["count"] for r in changes.groupBy("op").count().collect()}
    assert set(ops) <= {"c", "u", "d"}
    state = old.withColumnRenamed("id", "order_id")
    upserts = changes.filter(F.col("op") != "d").select("order_id", *[F.col(f"after.{c}").alias(c) for c in old.columns if c != "id"])
    deletes = changes.filter(F.col("op") == "d").select("order_id")
    applied = serving.delete(serving.upsert(state, upserts), deletes)
    target = new.withColumnRenamed("id", "order_id").select(*applied.columns)
    assert applied.exceptAll(target).count() == 0 and target.exceptAll(applied).count() == 0


def test_inserted_orders_fold_to_the_inserted_rows(spark, sf0001):
    msgs = ingest.insert_then_capture(spark, sf0001)
    accepted = ingest.orders_bulk_insert(spark, sf0001).filter(F.col("status") == "inserted")
    assert msgs.count() == accepted.count()
    assert {r.op for r in msgs.select("op").distinct().collect()} <= {"c"}
    assert msgs.select("order_id").exceptAll(accepted.select("order_id")).count() == 0
