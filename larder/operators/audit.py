"""Audits of captured changes: what an update changed, and agreement with the orders table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder import config
from larder.functions.timestamps import iso_text, millis_to_instant
from larder.operators import cdc


def committed_events(records: DataFrame) -> DataFrame:
    """State-changing order events with ``committed_ms``, the database's own time of the change."""
    committed = F.col("env.payload.source.ts_ms").alias("committed_ms")
    return cdc.state_events(cdc.flat_events(records, keep=("partition", "offset", committed)))


def update_trail(events: DataFrame) -> DataFrame:
    """One row per column that an event changed against the order's event before it.

    Update messages carry only the new row, so the old values come from the
    previous event by log position. Replayed messages fall together, as they
    have the same position. A first event, a delete and the event after a
    delete change no column. Values are text; times are epoch microseconds.
    """
    columns = {**{c: c for c in cdc.IMAGE_COLUMNS}, "created_at": "created_us"}
    state = F.struct("offset", "partition", "op", "committed_ms", *columns.values())
    versions = events.filter(F.col("lsn").isNotNull()).groupBy("order_id", "lsn").agg(F.max(state).alias("new"))
    pairs = versions.withColumn("old", F.lag("new").over(Window.partitionBy("order_id").orderBy("lsn")))
    updates = pairs.filter((F.col("old.op") != config.DELETE_OP) & (F.col("new.op") != config.DELETE_OP))
    compared = [
        F.when(
            ~F.col(f"old.{field}").eqNullSafe(F.col(f"new.{field}")),
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"old.{field}").cast("string").alias("old_value"),
                F.col(f"new.{field}").cast("string").alias("new_value"),
            ),
        )
        for name, field in columns.items()
    ]
    changed = updates.select(
        "order_id", "lsn", millis_to_instant("new.committed_ms").alias("changed_at"), F.inline(F.array_compact(F.array(*compared)))
    )
    return changed.select("order_id", "lsn", "column_name", "changed_at", "old_value", "new_value")


def live_orders_as_of(records: DataFrame, as_of: datetime) -> DataFrame:
    """Live orders from the changes committed up to ``as_of``; changes without a time are left out."""
    events = committed_events(records)
    return cdc.live_orders(events.filter(F.col("committed_ms") <= int(as_of.timestamp() * 1000)))


def disagreements(orders: DataFrame, live: DataFrame) -> DataFrame:
    """Orders on which the orders table and the live orders differ.

    ``status`` is ``missing`` (only in the table), ``extra`` (only live) or
    ``stale``, with the names of the ``differing`` columns. Times are compared
    in whole seconds, and NULL equals only NULL.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("order_id", F.struct(*cdc.IMAGE_COLUMNS, iso_text("created_at").alias("created_at")).alias(name))

    both = side(orders, "stored").join(side(live, "captured"), "order_id", "full")
    names = sorted([*cdc.IMAGE_COLUMNS, "created_at"])
    unequal = [F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"captured.{c}")), F.lit(c)) for c in names]
    present = F.col("stored").isNotNull() & F.col("captured").isNotNull()
    judged = both.select(
        "order_id",
        F.when(F.col("captured").isNull(), "missing").when(F.col("stored").isNull(), "extra").otherwise("stale").alias("status"),
        F.when(present, F.array_compact(F.array(*unequal))).otherwise(F.array().cast("array<string>")).alias("differing"),
    )
    return judged.filter((F.col("status") != "stale") | (F.size("differing") > 0))
