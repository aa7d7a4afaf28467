"""One lasting orders table that loads append to, with ids that are never given out twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.ingest import assign_ids, id_high_water_mark, utc_wall_clock
from larder.sources.sinks import batch_path, write_batch

ROW_SCHEMA = (
    "id bigint, customer_id bigint, restaurant_id bigint, menu_item_id bigint, quantity bigint, "
    "description string, created_at timestamp_ntz, request_id bigint"
)
COLUMNS = ("id", "customer_id", "restaurant_id", "menu_item_id", "quantity", "description", "created_at")


class OrdersTable:
    """Orders under ``root``, changed by numbered loads and by deletes.

    A load writes its rows, its rejected requests, and last the highest id used
    so far. That mark commits the load: until it is there, readers see nothing
    of the load. Running a load again starts from the mark before it, so it
    gives the same ids and replaces its own folders. The mark never falls, so
    deleting the newest order does not free its id.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _marks(self) -> DataFrame:
        return self.spark.read.schema("highest_id bigint, batch_id int").parquet(f"{self.root}/marks")

    def highest_id(self, before: int | None = None) -> int:
        """The highest id ever used, or used before the load ``before``."""
        marks = self._marks() if before is None else self._marks().filter(F.col("batch_id") < before)
        return id_high_water_mark(marks, "highest_id")

    def _commit(self, load: int, highest: int) -> None:
        write_batch(self.spark.range(1).select(F.lit(highest).cast("bigint").alias("highest_id")), f"{self.root}/marks", load)

    def seed(self, orders: DataFrame) -> None:
        """Start the table with existing orders, as load 0."""
        rows = orders.select(*COLUMNS[:4], F.col("quantity").cast("bigint").alias("quantity"), *COLUMNS[5:], F.lit(None).cast("bigint").alias("request_id"))
        write_batch(rows, f"{self.root}/rows", 0)
        self.delete(rows.limit(0), 0)
        self._commit(0, id_high_water_mark(self._load(0)))

    def _load(self, load: int) -> DataFrame:
        return self.spark.read.schema(ROW_SCHEMA).parquet(batch_path(f"{self.root}/rows", load))

    def load(self, checked: DataFrame, load: int) -> DataFrame:
        """Append the checked requests without errors, and keep the others with their reasons.

        Ids follow the highest one used, without gaps, by arrival time and then
        request. ``load`` numbers rise from 1. Returns the rows appended.
        """
        start = self.highest_id(before=load)
        accepted = checked.filter(F.size("errors") == 0).select(
            "request_id", "received_at", *COLUMNS[1:6], utc_wall_clock("received_at").alias("created_at")
        )
        rows = assign_ids(accepted, start, [F.asc("received_at"), F.asc("request_id")], "id")
        write_batch(rows.select(*COLUMNS, "request_id"), f"{self.root}/rows", load)
        write_batch(checked.filter(F.size("errors") > 0).select("request_id", "errors"), f"{self.root}/rejected", load)
        written = self._load(load)
        self._commit(load, max(start, id_high_water_mark(written)))
        return written

    def delete(self, ids: DataFrame, load: int) -> None:
        """Remove the orders whose ``id`` is given; what a load deletes is kept with it."""
        write_batch(ids.select("id"), f"{self.root}/deleted", load)

    def rows(self) -> DataFrame:
        """The orders of all committed loads that have not been deleted since."""
        last = self._marks().agg(F.max("batch_id")).first()[0]
        rows = self.spark.read.schema(f"{ROW_SCHEMA}, batch_id int").parquet(f"{self.root}/rows").filter(F.col("batch_id") <= last)
        deleted = self.spark.read.schema("id bigint, batch_id int").parquet(f"{self.root}/deleted").filter(F.col("batch_id") <= last)
        return rows.join(deleted.select("id"), "id", "left_anti").select(*COLUMNS)
