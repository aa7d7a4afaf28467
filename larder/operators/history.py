"""Versions of table rows over the change log, and lookups as of a position in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder import config
from larder.functions import messages as M
from larder.functions.timestamps import micros_to_timestamp, millis_to_instant
from larder.operators import cdc


def row_versions(first: DataFrame, changes: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``id, valid_from, valid_to`` and the named ``columns`` for each version of each row.

    The versions of a row are that in ``first`` (the table as extracted), valid
    from the beginning, then one per change message of the ``table``, each valid
    from its log position to the next one's. ``valid_from`` is NULL at the
    beginning, ``valid_to`` for the newest. A delete leaves a gap. Of messages at one
    position the latest offset counts. Neighbouring versions that agree in
    ``columns`` are one, so a row changed often in other ways has few. Messages
    without id or position, or with an unknown op, are ignored.
    """
    payload = F.col("env.payload")
    image = M.row_image(payload)
    events = (
        cdc.envelopes(cdc.topic_records(changes, config.table_topic(table)), M.image_schema(first.schema))
        .select(
            image["id"].alias("id"),
            payload["source"]["lsn"].alias("valid_from"),
            "offset",
            payload["op"].alias("op"),
            F.struct(*[image[c].alias(c) for c in columns]).alias("row"),
        )
        .filter(F.col("id").isNotNull() & F.col("valid_from").isNotNull() & F.col("op").isin(*config.STATE_OPS))
    )
    unknown = F.lit(None).cast("bigint")
    start = first.select("id", unknown.alias("valid_from"), unknown.alias("offset"), F.lit("r").alias("op"), F.struct(*columns).alias("row"))
    latest = start.unionByName(events).groupBy("id", "valid_from").agg(F.max(F.struct("offset", "op", "row")).alias("last"))
    by_position = Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from"))
    held = latest.select("id", "valid_from", F.when(F.col("last.op") != config.DELETE_OP, F.col("last.row")).alias("row"))
    changed = held.withColumn("before", F.lag("row").over(by_position)).filter(~F.col("row").eqNullSafe(F.col("before")))
    ranged = changed.withColumn("valid_to", F.lead("valid_from").over(by_position))
    return ranged.filter(F.col("row").isNotNull()).select("id", "valid_from", "valid_to", "row.*")


def as_of(rows: DataFrame, versions: DataFrame, key: str, position: str = "lsn") -> DataFrame:
    """Add the columns of the version that was valid at each row's log ``position``.

    ``key`` is the column of ``rows`` that refers to the versions' ``id``. Rows
    without a position take the version from the beginning. Where no version
    was valid, the columns are NULL.
    """
    at = F.col(position)
    begun = F.coalesce(F.col("valid_from") <= at, F.col("valid_from").isNull())
    open_ = F.coalesce(at < F.col("valid_to"), F.lit(True))
    joined = rows.join(versions.withColumnRenamed("id", "_version_of"), (F.col(key) == F.col("_version_of")) & begun & open_, "left")
    return joined.drop("_version_of", "valid_from", "valid_to")


ORDER_COLUMNS = (*cdc.IMAGE_COLUMNS, "created_at")


def order_versions(events: DataFrame) -> DataFrame:
    """Every version of every order, with its start and end by log position and by commit time.

    ``events`` are those of ``audit.committed_events``. A version lasts until the
    order's next event (``to_lsn``, ``valid_to``: NULL for the version in force);
    a delete ends one and starts none. Events that leave all columns as they
    were start no version. Of events at one position the latest offset counts, and
    events without a position are left out, so copies change nothing.
    """
    last = F.max(F.struct("offset", "partition", "op", "committed_ms", *cdc.IMAGE_COLUMNS, "created_us")).alias("last")
    latest = events.filter(F.col("lsn").isNotNull()).groupBy("order_id", "lsn").agg(last)
    row = F.struct(*[F.col(f"last.{c}").alias(c) for c in cdc.IMAGE_COLUMNS], micros_to_timestamp("last.created_us").alias("created_at"))
    held = latest.select("order_id", "lsn", "last.committed_ms", F.when(F.col("last.op") != config.DELETE_OP, row).alias("row"))
    by_position = Window.partitionBy("order_id").orderBy("lsn")
    changed = held.withColumn("before", F.lag("row").over(by_position)).filter(~F.col("row").eqNullSafe(F.col("before")))
    ends = {"to_lsn": F.lead("lsn").over(by_position), "to_ms": F.lead("committed_ms").over(by_position)}
    return changed.withColumns(ends).filter(F.col("row").isNotNull()).select(
        "order_id",
        F.col("lsn").alias("from_lsn"),
        "to_lsn",
        millis_to_instant("committed_ms").alias("valid_from"),
        millis_to_instant("to_ms").alias("valid_to"),
        *[F.col(f"row.{c}").alias(c) for c in ORDER_COLUMNS],
    )


def orders_at(versions: DataFrame, lsn: int) -> DataFrame:
    """The orders that were live at a log position, as they were then."""
    in_force = (F.col("from_lsn") <= lsn) & (F.col("to_lsn").isNull() | (F.col("to_lsn") > lsn))
    return versions.filter(in_force).select("order_id", *ORDER_COLUMNS)
