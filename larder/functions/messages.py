"""Change messages: decoding, envelope parsing and flattening.

A change message value is UTF-8 JSON. It is either a bare payload
``{before, after, source, transaction, op, ts_ms, ts_us, ts_ns}`` or the same
payload wrapped as ``{"schema": {...}, "payload": {...}}``. Everything here is
a built-in Spark expression, so parsing runs inside whole-stage code
generation and bad input yields NULLs instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.json_text import OBJECT_START

# Broker record layout (the columns Spark's Kafka source produces).
BROKER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Row image of an order as carried in a change message; created_at is epoch
# microseconds on the wire.
ORDER_IMAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("menu_item_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("created_at", T.LongType()),
    ]
)

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("ts_ns", T.LongType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("txId", T.LongType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("xmin", T.LongType()),
    ]
)


def image_schema(table: T.StructType) -> T.StructType:
    """Row image of a table as carried in its messages: decimals are text, times epoch microseconds."""
    on_the_wire = {T.DecimalType: T.StringType(), T.TimestampNTZType: T.LongType()}
    return T.StructType([T.StructField(f.name, on_the_wire.get(type(f.dataType), f.dataType)) for f in table])


# The same image for row values of any 64-bit quantity.
WIDE_ORDER_IMAGE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.LongType() if f.name == "quantity" else f.dataType) for f in ORDER_IMAGE_SCHEMA.fields]
)


def payload_schema(image: T.StructType = ORDER_IMAGE_SCHEMA) -> T.StructType:
    """The change payload for a table whose row image is ``image``."""
    return T.StructType(
        [
            T.StructField("before", image),
            T.StructField("after", image),
            T.StructField("source", SOURCE_SCHEMA),
            T.StructField("transaction", T.StringType()),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("ts_us", T.LongType()),
            T.StructField("ts_ns", T.LongType()),
        ]
    )


def _message_schema(image: T.StructType) -> T.StructType:
    payload = payload_schema(image)
    # The top level accepts both shapes: a wrapped payload and the bare fields.
    return T.StructType([T.StructField("payload", payload), *payload.fields])


def decode_value(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text; each invalid sequence becomes U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def is_utf8(value: Column | str = "value") -> Column:
    """True when the message bytes are valid UTF-8 (NULL for a tombstone)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.is_valid_utf8(v.cast("string"))


def parse_envelope(value: Column | str = "value", image: T.StructType = ORDER_IMAGE_SCHEMA) -> Column:
    """Parse message bytes into ``struct<readable, wrapped, payload>``.

    ``readable`` is true for valid UTF-8 text that is one whole JSON object. The
    payload is the object under ``payload`` when that is an object, otherwise
    the top-level object itself. Unreadable input gives a NULL payload.
    Type mismatches inside the payload null only the mismatched field.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    # Spark's parser stops after the first whole value. As the first of two array
    # elements, the text must end where it should for the second to be found.
    # That carries the text's length, so a message can't supply it by chance.
    size = F.octet_length(text)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_size":'), size, F.lit("}]")), T.ArrayType(_message_schema(image).add("_size", "integer")))
    parsed = F.get(elements, F.lit(0))
    whole = (F.size(elements) == 2) & (F.get(elements, F.lit(1))["_size"] == size)
    payload_fields = payload_schema(image).fieldNames()
    readable = F.coalesce(F.is_valid_utf8(text) & text.rlike(OBJECT_START) & whole, F.lit(False))
    wrapped = parsed["payload"].isNotNull()
    bare = F.struct(*[parsed[name].alias(name) for name in payload_fields])
    payload = F.when(readable, F.when(wrapped, parsed["payload"]).otherwise(bare))
    return F.struct(
        readable.alias("readable"),
        F.when(readable, wrapped).alias("wrapped"),
        payload.alias("payload"),
    )


def row_image(payload: Column) -> Column:
    """The whole ``after`` image when it is an object, else ``before``.

    Columns are never mixed between the two images, so setting a column to
    NULL in an update keeps it NULL.
    """
    return F.when(payload["after"].isNotNull(), payload["after"]).otherwise(payload["before"])
