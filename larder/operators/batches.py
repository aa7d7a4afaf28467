"""Daily batches over the change topic: silver history, last-batch gold, metrics.

A backfill replays the landed topic one UTC day at a time. These operators
compute, for every day at once, what the streaming job writes batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder import config
from larder.operators import cdc

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str = "timestamp") -> F.Column:
    """The UTC calendar date of a TIMESTAMP, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def dated_events(records: DataFrame) -> DataFrame:
    """Flat events with ``batch_date``; copies of a record are not removed."""
    dated = records.withColumn("batch_date", utc_date("timestamp"))
    return cdc.flat_events(dated, keep=("partition", "offset", "batch_date"))


def silver_rows(events: DataFrame) -> DataFrame:
    """Per batch date and order, the latest upsert event by (lsn, offset, partition)."""
    upserts = cdc.upsert_events(events)
    packed = F.struct("lsn", "offset", "partition", *cdc.IMAGE_COLUMNS, "created_us", "event_ts_ms")
    latest = upserts.groupBy("batch_date", "order_id").agg(F.max(packed).alias("_l"))
    return latest.select(
        "batch_date",
        "order_id",
        *[F.col("_l")[c].alias(c) for c in cdc.IMAGE_COLUMNS],
        F.col("_l.created_us").alias("created_us"),
        F.col("_l.event_ts_ms").alias("event_ts_ms"),
        F.col("_l.lsn").alias("lsn"),
    )


def last_batch_records(records: DataFrame) -> DataFrame:
    """Records of the latest UTC day with a valid event; none if there is no such day.

    The day is looked up at once, so the scan of the result skips all others.
    """
    valid = cdc.valid_events(cdc.flat_events(records, keep=("timestamp",)))
    newest = valid.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    if newest is None:
        return records.filter(F.lit(False))
    start = newest - newest % _MICROS_PER_DAY
    ends = [F.timestamp_micros(F.lit(t)) for t in (start, start + _MICROS_PER_DAY - 1)]
    return records.filter(F.col("timestamp").between(*ends))


def batch_metrics(events: DataFrame) -> DataFrame:
    """``batch_date, upserted, live_orders`` for every batch date with a record.

    ``live_orders`` is the live count after applying all batches up to the
    date. Each order's state is computed only on the dates it has events
    (a window per order bounded by the number of batches); the changes of the
    live count are summed per date and accumulated over the dates. Copies of
    records change nothing. Records without an order form one group per date,
    so that a date with no others still has its row.
    """
    valid = F.col("order_id").isNotNull()
    version = F.when(valid & F.col("op").isin(*config.STATE_OPS), F.struct("lsn", "offset", "partition", "op"))
    upsert = F.when(valid & F.col("op").isin(*config.UPSERT_OPS), 1).otherwise(0)
    per_day = events.groupBy("order_id", "batch_date").agg(F.max(version).alias("_version"), F.max(upsert).alias("_upserted"))
    by_date = Window.partitionBy("order_id").orderBy("batch_date")
    latest = F.max("_version").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = per_day.withColumn("_latest", latest)
    live_now = F.coalesce(F.col("_latest.op") != config.DELETE_OP, F.lit(False)).cast("int")
    change = live_now - F.lag(live_now, 1, 0).over(by_date)
    timeline = (
        running.select("batch_date", "_upserted", change.alias("_change"))
        .groupBy("batch_date")
        .agg(F.sum("_upserted").alias("upserted"), F.sum("_change").alias("_change"))
    )
    cumulative = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return timeline.select(
        "batch_date",
        F.col("upserted").cast("bigint").alias("upserted"),
        F.sum("_change").over(cumulative).cast("bigint").alias("live_orders"),
    )


def gold_changes(events: DataFrame, restaurants: DataFrame) -> DataFrame:
    """What each restaurant and category gained and lost per batch date, and its new total.

    ``events`` have a ``batch_date``; ``restaurants`` name each ``restaurant_id``
    with ``restaurant`` and ``category``. An order counts for the names of its
    restaurant while it is live. Only orders whose counting changed reach the
    sums: ``batch_date, level, name, gained, lost, total_orders``, with NULL as a
    name of its own. Copies of records change nothing.
    """
    state = F.col("order_id").isNotNull() & F.col("op").isin(*config.STATE_OPS)
    per_day = events.filter(state).groupBy("order_id", "batch_date").agg(F.max(F.struct("lsn", "offset", "partition", "op", "restaurant_id")).alias("last"))
    by_date = Window.partitionBy("order_id").orderBy("batch_date")
    latest = F.max("last").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = F.when(latest["op"] != config.DELETE_OP, F.struct(latest["restaurant_id"].alias("id")))
    moves = (
        per_day.select("batch_date", "order_id", counted.alias("after"))
        .withColumn("before", F.lag("after").over(by_date))
        .filter(~F.col("after").eqNullSafe(F.col("before")))
    )
    for side in ("before", "after"):
        names = restaurants.select(F.col("restaurant_id").alias(f"{side}_id"), F.struct("restaurant", "category").alias(f"{side}_names"))
        moves = moves.join(names, F.col(f"{side}.id") == F.col(f"{side}_id"), "left")

    def level(name: str):
        sides = [F.when(F.col(side).isNotNull(), F.struct(F.col(f"{side}_names.{name}").alias("name"))).alias(side) for side in ("before", "after")]
        return F.struct(F.lit(name).alias("level"), *sides)

    renamed = moves.select("batch_date", F.inline(F.array(level("restaurant"), level("category")))).filter(~F.col("before").eqNullSafe(F.col("after")))
    signed = [F.when(F.col(side).isNotNull(), F.struct(F.col(f"{side}.name").alias("name"), F.lit(up).alias("up"))) for side, up in (("before", 0), ("after", 1))]
    counts = (
        renamed.select("batch_date", "level", F.inline(F.array_compact(F.array(*signed))))
        .groupBy("batch_date", "level", "name")
        .agg(F.sum("up").alias("gained"), F.sum(1 - F.col("up")).alias("lost"))
    )
    so_far = Window.partitionBy("level", "name").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("total_orders", F.sum(F.col("gained") - F.col("lost")).over(so_far))


def gold_totals(changes: DataFrame, level: str) -> DataFrame:
    """The gold table of one level (``restaurant`` or ``category``) as the last of ``gold_changes`` leave it."""
    latest = changes.filter(F.col("level") == level).groupBy("name").agg(F.max_by("total_orders", "batch_date").alias("total_orders"))
    return latest.filter("total_orders > 0").withColumnRenamed("name", level)
