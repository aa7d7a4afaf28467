"""The serving table: one current document per live order.

Keyed updates without MERGE: each batch writes its ranked changes, delete
markers included, to its own directory; the current state is the latest row
per key over the last snapshot plus those directories; a compaction job folds
them into a new snapshot written to a new path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import config
from larder.functions.timestamps import iso_text
from larder.operators.cdc import latest_by_key

DOCUMENT_FIELDS = (
    "order_id",
    "customer_id",
    "customer",
    "restaurant_id",
    "restaurant",
    "category",
    "menu_item_id",
    "menu_item",
    "quantity",
    "description",
)

ORDER_COLUMNS = ("customer_id", "restaurant_id", "menu_item_id", "quantity", "description", "created_at")


def upsert(state: DataFrame, rows: DataFrame, key: str = "order_id") -> DataFrame:
    """Insert or wholly replace rows of ``state`` by ``key``.

    An anti join drops replaced rows; when the incoming keys are few, Catalyst
    broadcasts them and the state is scanned without a shuffle.
    """
    kept = state.join(rows.select(key).distinct(), key, "left_anti")
    return kept.unionByName(rows.select(*state.columns))


def delete(state: DataFrame, keys: DataFrame, key: str = "order_id") -> DataFrame:
    """Remove rows whose key is in ``keys``; unknown keys change nothing."""
    return state.join(keys.select(key).distinct(), key, "left_anti")


def change_rows(latest_events: DataFrame) -> DataFrame:
    """Per-batch serving changes: the latest event per order, deletes as markers.

    Columns: order_id, lsn, offset, partition, deleted, and the order columns.
    """
    return latest_events.select(
        "order_id",
        "lsn",
        "offset",
        "partition",
        (F.col("op") == config.DELETE_OP).alias("deleted"),
        *[c for c in latest_events.columns if c not in ("order_id", "lsn", "offset", "partition", "op")],
    )


def snapshot_rows(orders: DataFrame, lsn: int = 0) -> DataFrame:
    """An orders table as serving rows at log position ``lsn`` (before any change)."""
    return orders.select(
        F.col("id").alias("order_id"),
        F.lit(lsn).cast("bigint").alias("lsn"),
        F.lit(-1).cast("bigint").alias("offset"),
        F.lit(-1).cast("int").alias("partition"),
        F.lit(False).alias("deleted"),
        *ORDER_COLUMNS,
    )


def latest_rows(rows: DataFrame) -> DataFrame:
    """The latest row per key by (lsn, offset, partition), delete markers kept.

    This is what a compacted snapshot stores: a marker must outlive the fold,
    or an older update replayed later would bring the deleted order back.
    """
    value_columns = [c for c in rows.columns if c not in ("order_id", "lsn", "offset", "partition")]
    return latest_by_key(rows, "order_id", ("lsn", "offset", "partition"), value_columns)


def fold(rows: DataFrame) -> DataFrame:
    """Current state from snapshot and change rows: latest per key, markers removed."""
    return latest_rows(rows).filter(~F.col("deleted")).drop("deleted")


def documents_json(docs: DataFrame) -> DataFrame:
    """``order_id, document``: the JSON serving document of each order.

    The ten document fields are always present (JSON null when NULL);
    ``created_at`` is added as ISO text only when it is not NULL.
    """
    opts = {"ignoreNullFields": "false"}
    base = [F.col(c) for c in DOCUMENT_FIELDS]
    with_time = F.to_json(F.struct(*base, iso_text("created_at").alias("created_at")), opts)
    without_time = F.to_json(F.struct(*base), opts)
    doc = F.when(F.col("created_at").isNull(), without_time).otherwise(with_time)
    return docs.select("order_id", doc.alias("document"))
