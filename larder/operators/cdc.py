"""Change-data-capture operators: from broker records to live order state.

Records are identified by ``(partition, offset)``; a record landed twice
carries the same bytes, so copies are dropped by that key. Ordering between
versions of one order uses the log position ``source.lsn`` and then the
broker offset, so an old message replayed late never wins.

Folding to the latest version per order is an aggregation (``max`` of a
struct led by the ordering columns), not a window: Spark combines partial
maxima on the map side, so an order with millions of replays still sends one
row per map task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import config
from larder.functions.json_text import is_json
from larder.functions import messages as M
from larder.functions.timestamps import micros_to_timestamp

RECORD_KEY = ("partition", "offset")

EVENT_COLUMNS = (
    "op",
    "order_id",
    "customer_id",
    "restaurant_id",
    "menu_item_id",
    "quantity",
    "description",
    "created_us",
    "event_ts_ms",
    "lsn",
)

IMAGE_COLUMNS = ("customer_id", "restaurant_id", "menu_item_id", "quantity", "description")


def topic_records(changes: DataFrame, topic: str = config.ORDERS_TOPIC) -> DataFrame:
    """Broker records of one topic (filter pushed down to the scan)."""
    return changes.filter(F.col("topic") == F.lit(topic))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per broker record: copies share ``(partition, offset)``."""
    return df.dropDuplicates(list(RECORD_KEY))


def decoded_records(records: DataFrame) -> DataFrame:
    """``partition, offset, json``: the value as UTF-8 text, NULL for tombstones."""
    return records.select("partition", "offset", M.decode_value("value").alias("json"))


def envelopes(records: DataFrame, image=M.ORDER_IMAGE_SCHEMA) -> DataFrame:
    """Records with the parsed envelope in column ``env`` (narrow, no shuffle).

    The parse runs in a projection (code-generated, shared subexpressions),
    and the finished struct then passes through a one-element generator.
    Catalyst would otherwise push later filters on event columns below the
    projection and copy the JSON parse into them, parsing every message
    twice; a filter is never pushed below the generator that produces its
    columns.
    """
    parsed = records.select(*records.columns, M.parse_envelope("value", image).alias("_env"))
    return parsed.select(*records.columns, F.inline(F.array(F.struct(F.col("_env").alias("env")))))


def parsed_envelopes(records: DataFrame) -> DataFrame:
    """Typed envelope fields per distinct record.

    Columns: partition, offset, wrapped, op, ts_ms, lsn, tx_id, snapshot,
    table_name, has_before, has_after. Unreadable values give NULLs.
    """
    p = F.col("env.payload")
    out = envelopes(records).select(
        "partition",
        "offset",
        F.col("env.wrapped").alias("wrapped"),
        p["op"].alias("op"),
        p["ts_ms"].alias("ts_ms"),
        p["source"]["lsn"].alias("lsn"),
        p["source"]["txId"].alias("tx_id"),
        p["source"]["snapshot"].alias("snapshot"),
        p["source"]["table"].alias("table_name"),
        F.when(p.isNotNull(), p["before"].isNotNull()).alias("has_before"),
        F.when(p.isNotNull(), p["after"].isNotNull()).alias("has_after"),
    )
    return distinct_records(out)


def flat_events(records: DataFrame, keep=("partition", "offset"), schema=M.ORDER_IMAGE_SCHEMA) -> DataFrame:
    """One flat order event per record (copies not yet removed).

    The row image is ``after`` when it is an object, else ``before``; the
    image's ``id`` becomes ``order_id``. Unreadable records and tombstones
    give a row whose event columns are all NULL.
    """
    p = F.col("env.payload")
    image = M.row_image(p)
    return envelopes(records, schema).select(
        *keep,
        p["op"].alias("op"),
        image["id"].alias("order_id"),
        *[image[c].alias(c) for c in IMAGE_COLUMNS],
        image["created_at"].alias("created_us"),
        p["ts_ms"].alias("event_ts_ms"),
        p["source"]["lsn"].alias("lsn"),
    )


def flatten_events(records: DataFrame) -> DataFrame:
    """Flat events, one per distinct ``(partition, offset)`` record.

    Parsing happens before the de-duplication shuffle so that only the flat
    columns, not the raw JSON, cross the network.
    """
    return distinct_records(flat_events(records))


def valid_events(events: DataFrame) -> DataFrame:
    """Events that carry an order key: drops tombstones and unreadable values."""
    return events.filter(F.col("order_id").isNotNull())


def upsert_events(events: DataFrame) -> DataFrame:
    """Valid events whose op is an insert, update or snapshot read."""
    return valid_events(events).filter(F.col("op").isin(*config.UPSERT_OPS))


def state_events(events: DataFrame) -> DataFrame:
    """Valid events that change state: upserts and short-name deletes."""
    return valid_events(events).filter(F.col("op").isin(*config.STATE_OPS))


def delete_keys(events: DataFrame) -> DataFrame:
    """Distinct order ids with a delete event (op exactly 'd')."""
    return valid_events(events).filter(F.col("op") == config.DELETE_OP).select("order_id").distinct()


def op_counts(events: DataFrame) -> DataFrame:
    """Records per op before any validity filter; unreadable records are NULL."""
    return events.groupBy("op").agg(F.count(F.lit(1)).alias("count"))


def latest_by_key(df: DataFrame, key: str, order_by, columns) -> DataFrame:
    """The row with the greatest ``order_by`` tuple per ``key``.

    Implemented as ``max(struct(order_by..., columns...))`` so the fold is a
    partial aggregation: every map task pre-reduces its rows per key before
    the shuffle, which keeps hot keys cheap. NULL sorts lowest.
    """
    order_by = list(order_by)
    columns = [c for c in columns if c not in order_by and c != key]
    packed = F.struct(*[F.col(c) for c in order_by + columns])
    return df.groupBy(key).agg(F.max(packed).alias("_latest")).select(
        key, *[F.col("_latest")[c].alias(c) for c in order_by + columns]
    )


STATE_ORDER = ("lsn", "offset", "partition")


def latest_events(events: DataFrame, columns=None) -> DataFrame:
    """Latest event per order by (lsn, offset, partition) among the given rows.

    Copies of a record are identical, so this needs no prior de-duplication.
    """
    if columns is None:
        columns = [c for c in events.columns if c not in STATE_ORDER and c != "order_id"]
    return latest_by_key(events, "order_id", STATE_ORDER, columns)


def live_orders(events: DataFrame, whole_seconds: bool = True, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Fold snapshot, insert, update and delete events into the live orders.

    The latest state-changing event per order wins; a final delete removes the
    order even when the insert is in the same batch, and a later insert
    revives it. Output: order_id, image columns, created_at (TIMESTAMP_NTZ),
    lsn, offset, partition, op. Name the image ``columns`` that are needed, and
    the fold sorts and shuffles no others.
    """
    wanted = [*IMAGE_COLUMNS, "created_at"] if columns is None else list(columns)
    carried = ["created_us" if c == "created_at" else c for c in wanted]
    latest = latest_events(state_events(events).select("order_id", *STATE_ORDER, "op", *carried))
    created = micros_to_timestamp("created_us", whole_seconds).alias("created_at") if "created_at" in wanted else None
    return latest.filter(F.col("op") != config.DELETE_OP).select(
        "order_id",
        *[created if c == "created_at" else F.col(c) for c in wanted],
        *STATE_ORDER,
        "op",
    )


def order_events(changes: DataFrame, topic: str = config.ORDERS_TOPIC) -> DataFrame:
    """Flat events of the orders topic without record de-duplication.

    Use for folds that are insensitive to copies (latest per key); use
    ``flatten_events`` where each record must count once.
    """
    return flat_events(topic_records(changes, topic))


def unreadable_reason(text: F.Column, utf8: F.Column, env: F.Column) -> F.Column:
    """Why a non-NULL message value cannot be read as a change message, else NULL.

    Reasons, first that applies: ``not_utf8``, ``not_json``, ``not_object``,
    ``no_op`` (its payload, or the object itself, has no text as op). Readable
    messages with a known op take the first branch, so the strict checks only
    run for the rare remaining rows.
    """
    ops = F.from_json(text, "op variant, payload struct<op: variant>")
    op = F.when(env["wrapped"], ops["payload"]["op"]).otherwise(ops["op"])
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(~utf8, F.lit("not_utf8"))
        .when(env["readable"] & env["payload"]["op"].isin(*config.STATE_OPS), F.lit(None).cast("string"))
        .when(~is_json(text), F.lit("not_json"))
        .when(~text.rlike(r"^[ \t\n\r]*\{"), F.lit("not_object"))
        .when(~F.coalesce(F.schema_of_variant(op) == "STRING", F.lit(False)), F.lit("no_op"))
    )


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """``partition, offset, reason`` for each record whose value cannot be read.

    Tombstones and readable records give no row.
    """
    text = F.col("value").cast("string")
    flagged = envelopes(records.filter(F.col("value").isNotNull())).select(
        "partition", "offset", unreadable_reason(text, F.is_valid_utf8(text), F.col("env")).alias("reason")
    )
    return distinct_records(flagged.filter(F.col("reason").isNotNull()))


def staged_records(records: DataFrame) -> DataFrame:
    """Everything a micro-batch needs from its records, from one parse.

    Columns: partition, offset, json (decoded text), reason (why the value is
    unreadable, NULL otherwise) and the flat event columns.
    """
    text = F.col("value").cast("string")
    parsed = envelopes(records.select("partition", "offset", "value"))
    p = F.col("env.payload")
    image = M.row_image(p)
    return parsed.select(
        "partition",
        "offset",
        M.decode_value("value").alias("json"),
        unreadable_reason(text, F.coalesce(F.is_valid_utf8(text), F.lit(True)), F.col("env")).alias("reason"),
        p["op"].alias("op"),
        image["id"].alias("order_id"),
        *[image[c].alias(c) for c in IMAGE_COLUMNS],
        image["created_at"].alias("created_us"),
        p["ts_ms"].alias("event_ts_ms"),
        p["source"]["lsn"].alias("lsn"),
    )


def topic_record_counts(changes: DataFrame, prefix: str = config.TOPIC_PREFIX) -> DataFrame:
    """Per topic: distinct records, tombstones, unparsable values and routed records.

    A record is routed when its payload's ``source.schema`` and
    ``source.table`` name the topic it arrived on.
    """
    env = M.parse_envelope("value")
    source = env["payload"]["source"]
    routed = F.concat(F.lit(prefix + "."), source["schema"], F.lit("."), source["table"]) == F.col("topic")
    flags = changes.select(
        "topic",
        "partition",
        "offset",
        F.col("value").isNull().alias("tombstone"),
        (F.col("value").isNotNull() & ~env["readable"]).alias("unparsable"),
        F.coalesce(routed, F.lit(False)).alias("routed"),
    ).dropDuplicates(["topic", "partition", "offset"])
    return flags.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.sum(F.col(c).cast("bigint")).alias(n) for c, n in [("tombstone", "tombstones"), ("unparsable", "unparsable"), ("routed", "routed")]],
    )
