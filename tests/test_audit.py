"""The update trail and the reconciliation against Python over the landed topic."""

from datetime import datetime, timedelta

from larder.plans import audits
from larder.plans.inputs import order_records
from tests import brute

FIELDS = {"customer_id": 2, "restaurant_id": 3, "menu_item_id": 4, "quantity": 5, "description": 6, "created_at": 7}


def _events(spark, folder):
    """(event, offset, partition, commit time) of each distinct record that changes state."""
    out = {}
    for r in order_records(spark, folder).select("partition", "offset", "value").collect():
        event = brute.flat_event(r.value)
        if event[1] is not None and event[0] in brute.STATE_OPS:
            source = brute.payload_of(r.value).get("source")
            out[(r.partition, r.offset)] = (event, r.offset, r.partition, source.get("ts_ms") if isinstance(source, dict) else None)
    return list(out.values())


def test_update_trail_matches_python(spark, sf001):
    versions = {}
    for event, offset, partition, at in _events(spark, sf001):
        if event[9] is not None:
            key = (event[1], event[9])
            versions[key] = max(versions.get(key, (-1,)), (offset, partition, event, at), key=lambda v: v[:2])
    want, before = {}, {}
    for (order, lsn), (_, _, event, at) in sorted(versions.items()):
        old = before.get(order)
        before[order] = event
        if old is None or "d" in (old[0], event[0]):
            continue
        for name, i in FIELDS.items():
            if old[i] != event[i]:
                text = [None if e[i] is None else str(e[i]) for e in (old, event)]
                want[(order, lsn, name)] = (at, *text)
    got = {}
    for r in audits.order_audit_trail(spark, sf001).collect():
        at = None if r.changed_at is None else round(r.changed_at.timestamp() * 1000)
        got[(r.order_id, r.lsn, r.column_name)] = (at, r.old_value, r.new_value)
    assert want and got == want


def test_reconciliation_matches_python(spark, sf001):
    limit = audits.EXPORT_TIME.timestamp() * 1000
    best = {}
    for event, offset, partition, at in _events(spark, sf001):
        if at is not None and at <= limit:
            rank = (event[9] is not None, event[9] or 0, offset, partition)
            best[event[1]] = max(best.get(event[1], ((False, -1),)), (rank, event), key=lambda v: v[0])
    epoch = datetime(1970, 1, 1)
    live = {}
    for order, (_, e) in best.items():
        if e[0] != "d":
            live[order] = (*e[2:7], None if e[7] is None else epoch + timedelta(seconds=e[7] // 1_000_000))
    want = {}
    stored = {r.id: r for r in spark.read.parquet(f"{sf001}/food_orders.parquet").collect()}
    for order in stored.keys() | live.keys():
        if order not in live or order not in stored:
            want[order] = ("extra" if order in live else "missing", [])
            continue
        row = stored[order]
        at = None if row.created_at is None else row.created_at.replace(microsecond=0)
        values = (row.customer_id, row.restaurant_id, row.menu_item_id, row.quantity, row.description, at)
        differing = sorted(n for n, a, b in zip(FIELDS, values, live[order]) if a != b)
        if differing:
            want[order] = ("stale", differing)
    got = {r.order_id: (r.status, r.differing) for r in audits.serving_reconciliation(spark, sf001).collect()}
    assert got == want
