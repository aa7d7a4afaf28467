"""Change-message decoding, parsing and flattening on made-up and landed rows."""

import json

from pyspark.sql import functions as F

from larder.functions.messages import BROKER_RECORD_SCHEMA
from larder.operators import cdc
from larder.plans import changes
from tests import brute

# Made-up change messages covering both envelope shapes and broken values.
WRAPPED = b'{"schema": {"type": "struct"}, "payload": {"op": "c", "ts_ms": 5, "source": {"lsn": 61, "txId": 9, "snapshot": "false", "table": "orders", "schema": "public"}, "before": null, "after": {"id": 6, "customer_id": 1, "restaurant_id": 2, "menu_item_id": 4, "quantity": 3, "description": "no onions", "created_at": 1704067207179575}}}'
BARE_DELETE = b'{"op": "d", "source": {"lsn": 70}, "before": {"id": 6, "customer_id": null, "quantity": 0}, "after": null}'
PAYLOAD_NULL = b'{"payload": null}'
ARRAY = b"[]"
TRUNCATED = b'{"op": "u", "after": {"id": 7, "quantity": 2'
NOT_UTF8 = b'{"op": "c", "after": {"id": 8, "description": "caf\xe9"}}'
AFTER_NOT_OBJECT = b'{"op": "u", "after": [1, 2], "before": {"id": 9, "quantity": 4}}'
PAYLOAD_STRING = b'{"payload": "x", "op": "r", "after": {"id": 10}}'

ROWS = [
    (0, 0, WRAPPED),
    (0, 1, BARE_DELETE),
    (0, 2, PAYLOAD_NULL),
    (1, 0, ARRAY),
    (1, 1, TRUNCATED),
    (1, 2, NOT_UTF8),
    (2, 0, AFTER_NOT_OBJECT),
    (2, 1, None),
    (2, 2, PAYLOAD_STRING),
    (2, 2, PAYLOAD_STRING),
]


def records(spark, rows=ROWS):
    data = [(b'{"id": 1}', v, "kitchen.public.orders", p, o, None) for p, o, v in rows]
    return spark.createDataFrame(data, BROKER_RECORD_SCHEMA).withColumn("timestamp", F.current_timestamp())


def test_flatten_matches_python_rules(spark):
    got = {(r.partition, r.offset): tuple(r)[2:] for r in cdc.flatten_events(records(spark)).collect()}
    assert len(got) == 9  # the repeated record counts once
    for p, o, v in ROWS:
        assert got[(p, o)] == brute.flat_event(v), (p, o)


def test_flatten_cases(spark):
    got = {(r.partition, r.offset): r for r in cdc.flatten_events(records(spark)).collect()}
    assert got[(0, 0)].order_id == 6 and got[(0, 0)].lsn == 61 and got[(0, 0)].created_us == 1704067207179575
    assert got[(0, 1)].op == "d" and got[(0, 1)].order_id == 6 and got[(0, 1)].quantity == 0
    assert got[(0, 2)].order_id is None and got[(0, 2)].op is None
    assert got[(1, 1)].order_id is None  # truncated JSON keeps nothing
    assert got[(1, 2)].order_id is None  # invalid UTF-8 is unreadable
    assert got[(2, 0)].order_id == 9 and got[(2, 0)].quantity == 4  # whole before image
    assert got[(2, 2)].op == "r" and got[(2, 2)].order_id == 10  # payload not an object


def test_decode_replaces_invalid_bytes(spark):
    got = {(r.partition, r.offset): r.json for r in cdc.decoded_records(records(spark)).collect()}
    for p, o, v in ROWS:
        want = None if v is None else v.decode("utf-8", "replace")
        assert got[(p, o)] == want


def test_envelope_fields(spark):
    got = {(r.partition, r.offset): r for r in cdc.parsed_envelopes(records(spark)).collect()}
    w = got[(0, 0)]
    assert (w.wrapped, w.op, w.ts_ms, w.lsn, w.tx_id, w.snapshot, w.table_name, w.has_before, w.has_after) == (
        True, "c", 5, 61, 9, "false", "orders", False, True,
    )
    assert got[(0, 2)].wrapped is False and got[(0, 2)].has_after is False
    for key in [(1, 0), (1, 1), (1, 2), (2, 1)]:
        assert got[key].wrapped is None and got[key].op is None


def test_quarantine_reasons(spark):
    got = {(r.partition, r.offset): r.reason for r in cdc.quarantine_reasons(records(spark)).collect()}
    assert got == {
        (0, 2): "no_op",
        (1, 0): "not_object",
        (1, 1): "not_json",
        (1, 2): "not_utf8",
    }


def test_flatten_matches_python_on_landed_topic(spark, sf001):
    raw = changes.read_changes(spark, sf001).filter(F.col("topic") == "kitchen.public.orders")
    expected = {(r.partition, r.offset): brute.flat_event(r.value) for r in raw.select("partition", "offset", "value").collect()}
    got = {(r.partition, r.offset): tuple(r)[2:] for r in changes.cdc_flatten_events(spark, sf001).collect()}
    assert got == expected


def test_live_state_matches_python_on_landed_topic(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        raw = changes.read_changes(spark, d).filter(F.col("topic") == "kitchen.public.orders")
        expected = brute.live_state((r.partition, r.offset, r.value) for r in raw.select("partition", "offset", "value").collect())
        got = {r.order_id: r for r in changes.live_orders_state(spark, d).collect()}
        assert set(got) == set(expected)
        for order_id, e in expected.items():
            row = got[order_id]
            assert (row.customer_id, row.restaurant_id, row.menu_item_id, row.quantity, row.description, row.lsn) == (
                e[2], e[3], e[4], e[5], e[6], e[9],
            )


def _py_reason(value):
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    p = obj["payload"] if isinstance(obj.get("payload"), dict) else obj
    return None if isinstance(p.get("op"), str) else "no_op"


def test_quarantine_and_topic_counts_match_python(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        raw = {}
        for r in changes.read_changes(spark, d).collect():
            raw[(r.topic, r.partition, r.offset)] = r.value
        want = {(p, o): _py_reason(v) for (t, p, o), v in raw.items() if t == "kitchen.public.orders" and _py_reason(v)}
        got = {(r.partition, r.offset): r.reason for r in changes.corrupt_message_quarantine(spark, d).collect()}
        assert got == want, folder
        counts = {}
        for (t, p, o), v in raw.items():
            c = counts.setdefault(t, [0, 0, 0, 0])
            c[0] += 1
            c[1] += v is None
            payload = brute.payload_of(v)
            c[2] += v is not None and payload is None
            src = payload.get("source") if payload else None
            if isinstance(src, dict) and isinstance(src.get("schema"), str) and isinstance(src.get("table"), str):
                c[3] += f"kitchen.{src['schema']}.{src['table']}" == t
        got_counts = {r.topic: [r.records, r.tombstones, r.unparsable, r.routed] for r in changes.topic_record_counts(spark, d).collect()}
        assert got_counts == counts, folder


def test_every_cut_of_a_message_is_unreadable(spark):
    """Made-up messages, cut after every byte or followed by other text."""
    image = '{"id":7,"quantity":2,"description":"a } b"}'
    bare = '{"before":null,"after":%s,"source":{"version":"1","lsn":5},"op":"c","ts_ms":1}' % image
    op_first = '{"op":"c","after":%s,"source":{"version":"1","lsn":5}}' % image
    wrapped = '{"schema":{"type":"struct"},"payload":%s}' % bare
    texts = [m[:cut] for m in (bare, op_first, wrapped) for cut in range(1, len(m))]
    texts += [m + tail for m in (bare, wrapped) for tail in (" trailing", "}", "]", "} x", "] x", ",{}")]
    rows = [(None, bytearray(t.encode()), "t", 0, i, None) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, BROKER_RECORD_SCHEMA)
    events = cdc.flat_events(records).filter("op is not null or order_id is not null or lsn is not null")
    assert events.collect() == []
    assert {r.reason for r in cdc.quarantine_reasons(records).collect()} == {"not_json"}
    assert cdc.quarantine_reasons(records).count() == len(texts)


def test_repeated_keys_are_readable(spark):
    value = bytearray(b'{"op":"u","op":"c","after":{"id":7}}')
    records = spark.createDataFrame([(None, value, "t", 0, 0, None)], BROKER_RECORD_SCHEMA)
    assert [(r.op, r.order_id) for r in cdc.flat_events(records).collect()] == [("c", 7)]
