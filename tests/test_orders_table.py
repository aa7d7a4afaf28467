"""The lasting orders table: ids across loads, deletes and retries."""

from pyspark.sql import functions as F

from larder.sources.orders_table import OrdersTable
from larder.sources.tables import ORDERS, SCHEMAS


def checked(spark, ids):
    """Made-up checked requests; those with odd ids are rejected."""
    rows = [(i, f"2025-07-01 10:00:{i % 60:02d}", 1, 2, 3, 2**40, f" note {i}", ["quantity:type"] if i % 2 else []) for i in ids]
    names = "request_id long, received string, customer_id long, restaurant_id long, menu_item_id long, quantity long, description string, errors array<string>"
    return spark.createDataFrame(rows, names).withColumn("received_at", F.col("received").cast("timestamp"))


def test_ids_are_never_given_twice(spark, tmp_path):
    table = OrdersTable(spark, str(tmp_path / "orders"))
    table.seed(spark.createDataFrame([(5, 1, 1, 1, 1, "old", None), (9, 1, 1, 1, 1, None, None)], SCHEMAS[ORDERS]))
    assert [r.id for r in table.load(checked(spark, [4, 3, 2]), 1).orderBy("request_id").collect()] == [10, 11]
    table.delete(spark.createDataFrame([(11,)], "id long"), 1)
    assert {r.id for r in table.rows().collect()} == {5, 9, 10}
    # A load that accepts nothing, then the newest order goes too.
    assert table.load(checked(spark, [7]), 2).count() == 0
    table.delete(spark.createDataFrame([(10,)], "id long"), 2)
    for _ in range(2):  # running a load again gives the same ids and no second copy
        assert [r.id for r in table.load(checked(spark, [8, 6]), 3).orderBy("id").collect()] == [12, 13]
    rows = {r.id: r for r in table.rows().collect()}
    assert set(rows) == {5, 9, 12, 13} and rows[12].description == " note 6" and rows[12].quantity == 2**40
    assert table.highest_id() == 13


def test_a_load_without_its_mark_is_not_seen(spark, tmp_path):
    table = OrdersTable(spark, str(tmp_path / "orders"))
    table.seed(spark.createDataFrame([], SCHEMAS[ORDERS]))
    table._commit = lambda load, highest: None  # the job dies before it commits
    table.load(checked(spark, [2]), 1)
    again = OrdersTable(spark, table.root)
    assert again.rows().count() == 0 and again.highest_id() == 0
    assert [r.id for r in again.load(checked(spark, [2, 4]), 1).orderBy("id").collect()] == [1, 2]
