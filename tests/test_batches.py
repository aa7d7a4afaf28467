"""Daily backfill jobs and compaction against Python over the landed topic."""

import datetime
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from larder.operators import batches as daily
from larder.plans import batches, changes, dashboard, serving
from larder.sources.tables import read_table
from tests import brute


def _records(spark, folder):
    raw = changes.read_changes(spark, folder).filter(F.col("topic") == "kitchen.public.orders")
    seen = {}
    for r in raw.select("partition", "offset", "value", "timestamp").collect():
        day = r.timestamp.astimezone(datetime.timezone.utc).date()
        seen[(r.partition, r.offset)] = (day, r.value)
    return seen


def test_batch_metrics_match_python(spark, sf001):
    records = _records(spark, sf001)
    by_day = defaultdict(list)
    for (p, o), (day, value) in records.items():
        by_day[day].append((p, o, value))
    expected, so_far = {}, []
    for day in sorted(by_day):
        so_far.extend(by_day[day])
        upserted = {brute.flat_event(v)[1] for p, o, v in by_day[day]
                    if brute.flat_event(v)[1] is not None and brute.flat_event(v)[0] in brute.UPSERT_OPS}
        expected[day] = (len(upserted), len(brute.live_state(so_far)))
    got = {r.batch_date: (r.upserted, r.live_orders) for r in batches.batch_metrics(spark, sf001).collect()}
    assert got == expected


def test_silver_and_last_batch_gold_match_python(spark, sf001):
    records = _records(spark, sf001)
    latest = {}
    for (p, o), (day, value) in records.items():
        e = brute.flat_event(value)
        if e[1] is None or e[0] not in brute.UPSERT_OPS:
            continue
        rank = (e[9] is not None, e[9] or 0, o, p)
        key = (day, e[1])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, e)
    silver = {(r.batch_date, r.order_id): r for r in batches.silver_history(spark, sf001).collect()}
    assert set(silver) == set(latest)
    for key, (_, e) in latest.items():
        assert (silver[key].quantity, silver[key].description, silver[key].event_ts_ms) == (e[5], e[6], e[8])
    last_day = max(day for day, value in records.values() if brute.flat_event(value)[1] is not None)
    counts = defaultdict(int)
    for (day, _), (_, e) in latest.items():
        if day == last_day:
            counts[silver[(day, e[1])].restaurant] += 1
    got = {r.restaurant: r.total_orders for r in batches.gold_last_batch_by_restaurant(spark, sf001).collect()}
    assert got == dict(counts)


def test_compaction_equals_upsert_then_delete_of_final_state(spark, sf001):
    compacted = {r.order_id: r for r in serving.serving_compaction(spark, sf001).collect()}
    records = _records(spark, sf001)
    events = brute.live_state((p, o, v) for (p, o), (_, v) in records.items())
    best = {}
    for (p, o), (_, v) in records.items():
        e = brute.flat_event(v)
        if e[1] is None or e[0] not in brute.STATE_OPS:
            continue
        rank = (e[9] is not None, e[9] or 0, o, p)
        if e[1] not in best or rank > best[e[1]][0]:
            best[e[1]] = (rank, e)
    deleted = {k for k, (_, e) in best.items() if e[0] == "d"}
    export = {r.id: r for r in spark.read.parquet(f"{sf001}/food_orders.parquet").collect()}
    expected_ids = (set(export) - set(best)) | set(events)
    assert set(compacted) == expected_ids
    assert not (set(compacted) & deleted)
    for oid in set(export) - set(best):
        assert compacted[oid].quantity == export[oid].quantity and compacted[oid].lsn == 0
    for oid, e in events.items():
        assert compacted[oid].quantity == e[5] and compacted[oid].lsn == e[9]


def test_capture_lag_matches_python(spark, sf001):
    import math

    records = _records(spark, sf001)
    lags = defaultdict(list)
    for (p, o), (day, value) in records.items():
        e = brute.flat_event(value)
        if e[1] is not None and e[0] in ("c", "create") and e[7] is not None and e[8] is not None:
            lags[day].append((e[8] * 1000 - e[7]) / 1_000_000.0)
    got = {r.day: r for r in changes.capture_lag_by_day(spark, sf001).collect()}
    assert set(got) == set(lags)
    for day, values in lags.items():
        values.sort()
        row = got[day]
        assert row.inserts == len(values)
        assert row.max_seconds == values[-1]
        assert row.p50_seconds == values[math.ceil(0.5 * len(values)) - 1]
        assert row.p95_seconds == values[math.ceil(0.95 * len(values)) - 1]


def test_serving_upsert_matches_python(spark, sf001):
    records = _records(spark, sf001)
    best = {}
    for (p, o), (_, v) in records.items():
        e = brute.flat_event(v)
        if e[1] is None or e[0] not in brute.UPSERT_OPS:
            continue
        rank = (e[9] is not None, e[9] or 0, o, p)
        if e[1] not in best or rank > best[e[1]][0]:
            best[e[1]] = (rank, e)
    export = {r.id: r for r in spark.read.parquet(f"{sf001}/food_orders.parquet").collect()}
    got = {r.order_id: r for r in serving.serving_upsert(spark, sf001).collect()}
    assert set(got) == set(export) | set(best)
    for oid, row in got.items():
        if oid in best:
            e = best[oid][1]
            assert (row.customer_id, row.quantity, row.description) == (e[2], e[5], e[6])
        else:
            assert (row.customer_id, row.quantity, row.description, row.created_at) == (
                export[oid].customer_id, export[oid].quantity, export[oid].description, export[oid].created_at,
            )


def test_gold_changes_add_up_to_the_gold_tables(spark, sf001):
    """Differences per day against full recounts in Python after every day."""
    changed = batches.gold_changes_by_day(spark, sf001)
    for level, job in (("restaurant", dashboard.gold_by_restaurant), ("category", dashboard.gold_by_category)):
        got = {r[level]: r.total_orders for r in daily.gold_totals(changed, level).collect()}
        assert got == {r[level]: r.total_orders for r in job(spark, sf001).collect()}
    names = {r.id: r.name for r in read_table(spark, sf001, "eateries").collect()}
    by_day, so_far, before, want = defaultdict(list), [], {}, {}
    for (p, o), (day, value) in _records(spark, sf001).items():
        by_day[day].append((p, o, value))
    for day in sorted(by_day):
        so_far.extend(by_day[day])
        after = {i: names.get(e[3]) for i, e in brute.live_state(so_far).items()}
        moved = [i for i in before.keys() | after.keys() if i not in before or i not in after or before[i] != after[i]]
        gained, lost = Counter(after[i] for i in moved if i in after), Counter(before[i] for i in moved if i in before)
        total = Counter(after.values())
        want |= {(day, name): (gained[name], lost[name], total[name]) for name in gained.keys() | lost.keys()}
        before = after
    assert {(r.batch_date, r.name): (r.gained, r.lost, r.total_orders) for r in changed.filter("level = 'restaurant'").collect()} == want
