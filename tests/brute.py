"""Plain-Python statements of the job rules, used as brute-force oracles."""

import json
import re

import regex

UPSERT_OPS = {"c", "u", "r", "create", "update", "read"}
STATE_OPS = UPSERT_OPS | {"d"}
STOP_WORDS = {"and", "the", "please", "with", "no", "add", "make", "it"}
IMAGE_INT_FIELDS = ("id", "customer_id", "restaurant_id", "menu_item_id")


def payload_of(value):
    """The payload dict of a message value, or None when unreadable."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    payload = obj.get("payload")
    return payload if isinstance(payload, dict) else obj


def _int(v, bits=64):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    return v if lo <= v <= hi else None


def flat_event(value):
    """(op, order_id, customer_id, restaurant_id, menu_item_id, quantity,
    description, created_us, event_ts_ms, lsn) of a message value."""
    p = payload_of(value)
    if p is None:
        return (None,) * 10
    after, before = p.get("after"), p.get("before")
    image = after if isinstance(after, dict) else before
    image = image if isinstance(image, dict) else {}
    source = p.get("source") if isinstance(p.get("source"), dict) else {}
    op = p.get("op")
    desc = image.get("description")
    return (
        op if isinstance(op, str) else (None if op is None else json.dumps(op)),
        *[_int(image.get(f)) for f in IMAGE_INT_FIELDS],
        _int(image.get("quantity"), 32),
        desc if isinstance(desc, str) or desc is None else json.dumps(desc),
        _int(image.get("created_at")),
        _int(p.get("ts_ms")),
        _int(source.get("lsn")),
    )


def live_state(records):
    """{order_id: event} of live orders from (partition, offset, value) records."""
    best = {}
    for partition, offset, value in records:
        e = flat_event(value)
        op, order_id, lsn = e[0], e[1], e[9]
        if order_id is None or op not in STATE_OPS:
            continue
        rank = (lsn is not None, lsn if lsn is not None else 0, offset, partition)
        if order_id not in best or rank > best[order_id][0]:
            best[order_id] = (rank, e)
    return {k: v[1] for k, v in best.items() if v[1][0] != "d"}


def word_cloud_words(text):
    """Lower-cased a-z words of a text, split on non letter/digit/underscore runs."""
    if text is None:
        return []
    pieces = regex.split(r"[^\p{L}\p{N}_]+", text.lower())
    return [w for w in pieces if re.fullmatch(r"[a-z]+", w)]


def search_terms(text):
    """Terms of a search text field."""
    return regex.findall(r"[\p{L}\p{N}_]+(?:['.’][\p{L}\p{N}_]+)*", text.lower())
