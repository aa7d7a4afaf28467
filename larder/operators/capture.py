"""Producing change messages from tables and their versions.

``snapshot_messages`` emits one read event per existing row, as a connector
does on its initial snapshot; ``capture_changes`` compares two versions of a
table and emits the net insert, update and delete per key; ``change_messages``
encodes these. All three take any table with an ``id``: the row images follow
the table's own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import config
from larder.functions.messages import image_schema
from larder.functions.timestamps import timestamp_to_micros


def wire_image(schema: T.StructType, value) -> F.Column:
    """The wire image of a row: times as epoch microseconds, decimals as text with their scale.

    ``value`` gives the column of each field name.
    """

    def encoded(field: T.StructField) -> F.Column:
        if isinstance(field.dataType, T.TimestampNTZType):
            return timestamp_to_micros(value(field.name))
        return value(field.name).cast("string") if isinstance(field.dataType, T.DecimalType) else value(field.name)

    return F.struct(*[encoded(f).alias(f.name) for f in schema])


def row_texts(rows: DataFrame) -> F.Column:
    """One ``name`` and ``value`` per column of ``rows``, the values as text in their wire form."""
    image = wire_image(rows.schema, F.col)
    return F.array(*[F.struct(F.lit(c).alias("name"), image[c].cast("string").alias("value")) for c in rows.columns])


def _message(table: str, op: F.Column, before: F.Column, after: F.Column, key: F.Column, lsn: F.Column, ts_ms: F.Column, snapshot: str) -> list:
    source = F.struct(
        F.lit(config.TOPIC_PREFIX).alias("name"),
        F.lit(snapshot).alias("snapshot"),
        F.lit("public").alias("schema"),
        F.lit(table).alias("table"),
        lsn.cast("bigint").alias("lsn"),
        ts_ms.cast("bigint").alias("ts_ms"),
    )
    payload = F.struct(before.alias("before"), after.alias("after"), source.alias("source"), op.alias("op"), ts_ms.cast("bigint").alias("ts_ms"))
    opts = {"ignoreNullFields": "false"}
    return [
        F.to_json(F.struct(key.alias("id"))).cast("binary").alias("key"),
        F.to_json(payload, opts).cast("binary").alias("value"),
        F.lit(config.table_topic(table)).alias("topic"),
    ]


def snapshot_messages(rows: DataFrame, table: str = "orders", lsn: int = 0, ts_ms: int = 0) -> DataFrame:
    """One ``op='r'`` message per row of a table: ``key, value, topic`` (UTF-8 JSON)."""
    before = F.lit(None).cast(image_schema(rows.schema))
    return rows.select(*_message(table, F.lit("r"), before, wire_image(rows.schema, F.col), F.col("id"), F.lit(lsn), F.lit(ts_ms), "true"))


def capture_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Net changes turning ``old`` into ``new``: ``order_id, op, before, after``.

    A full outer join on the key with NULL-safe comparison of every column;
    unchanged keys give no row. ``op`` is 'c' for new keys, 'd' for removed
    keys and 'u' for changed rows; ``before``/``after`` are the row structs.
    """
    cols = [c for c in old.columns]
    o = old.select(*[F.col(c).alias("o_" + c) for c in cols])
    n = new.select(*[F.col(c).alias("n_" + c) for c in cols])
    joined = o.join(n, F.col("o_" + key) == F.col("n_" + key), "full_outer")
    same = None
    for c in cols:
        eq = F.col("o_" + c).eqNullSafe(F.col("n_" + c))
        same = eq if same is None else (same & eq)
    op = (
        F.when(F.col("o_" + key).isNull(), F.lit("c"))
        .when(F.col("n_" + key).isNull(), F.lit("d"))
        .when(~same, F.lit("u"))
    )
    before = F.when(F.col("o_" + key).isNotNull(), F.struct(*[F.col("o_" + c).alias(c) for c in cols]))
    after = F.when(F.col("n_" + key).isNotNull(), F.struct(*[F.col("n_" + c).alias(c) for c in cols]))
    return joined.select(
        F.coalesce(F.col("n_" + key), F.col("o_" + key)).alias("order_id"),
        op.alias("op"),
        before.alias("before"),
        after.alias("after"),
    ).filter(F.col("op").isNotNull())


def change_messages(changes: DataFrame, table: str = "orders", lsn_start: int = 1, ts_ms: int = 0) -> DataFrame:
    """Change rows from ``capture_changes`` as ``key, value, topic`` messages.

    All rows share one log position, as changes committed together do.
    """

    def wire(side: str) -> F.Column:
        row = F.col(side)
        return F.when(row.isNotNull(), wire_image(changes.schema[side].dataType, lambda name: row[name]))

    return changes.select(*_message(table, F.col("op"), wire("before"), wire("after"), F.col("order_id"), F.lit(lsn_start), F.lit(ts_ms), "false"))


def tombstones(changes: DataFrame, table: str = "orders") -> DataFrame:
    """For each delete in ``changes``, the message without a value that lets the broker forget its key."""
    deleted = changes.filter(F.col("op") == config.DELETE_OP)
    key = F.to_json(F.struct(F.col("order_id").alias("id"))).cast("binary")
    return deleted.select(key.alias("key"), F.lit(None).cast("binary").alias("value"), F.lit(config.table_topic(table)).alias("topic"))
