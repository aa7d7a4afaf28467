"""Folding change events into live orders: scenarios and batch-split invariance."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.operators import cdc, serving
from larder.plans.serving import change_directory_rows
from tests.events import message, records_frame


def live(spark, rows):
    return {r.order_id: r for r in cdc.live_orders(cdc.order_events(records_frame(spark, rows))).collect()}


def test_older_version_replayed_late_loses(spark):
    rows = [(0, 0, message("u", 1, lsn=9, quantity=9)), (0, 1, message("u", 1, lsn=5, quantity=5))]
    assert live(spark, rows)[1].quantity == 9


def test_delete_in_same_batch_as_insert_wins(spark):
    rows = [(0, 0, message("c", 1, lsn=1)), (0, 1, message("d", 1, lsn=2)), (0, 2, None)]
    assert live(spark, rows) == {}


def test_insert_after_delete_revives(spark):
    rows = [(0, 0, message("c", 1, lsn=1)), (0, 1, message("d", 1, lsn=2)), (1, 0, message("c", 1, lsn=3, quantity=7))]
    assert live(spark, rows)[1].quantity == 7


def test_long_delete_name_is_ignored_and_unknown_delete_is_noop(spark):
    rows = [(0, 0, message("c", 1, lsn=1)), (0, 1, message("delete", 1, lsn=2)), (0, 2, message("d", 99, lsn=3))]
    assert set(live(spark, rows)) == {1}


def test_update_to_null_keeps_null(spark):
    rows = [(0, 0, message("c", 1, lsn=1, description="old")), (0, 1, message("u", 1, lsn=2, description=None))]
    assert live(spark, rows)[1].description is None


def test_equal_lsn_breaks_on_offset_then_partition(spark):
    rows = [(0, 5, message("u", 1, lsn=3, quantity=1)), (0, 6, message("u", 1, lsn=3, quantity=2)),
            (1, 6, message("u", 1, lsn=3, quantity=3))]
    assert live(spark, rows)[1].quantity == 3


def test_created_at_truncated_to_seconds(spark):
    rows = [(0, 0, message("c", 1, lsn=1, created_us=1704067207179575))]
    assert str(live(spark, rows)[1].created_at) == "2024-01-01 00:00:07"


EVENT = st.tuples(
    st.sampled_from(["c", "u", "r", "d", "update", "delete", "x"]),
    st.integers(min_value=1, max_value=4),
    st.integers(min_value=0, max_value=6),
    st.integers(min_value=-2, max_value=5),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(EVENT, min_size=1, max_size=12), cuts=st.lists(st.integers(min_value=0, max_value=12), max_size=3))
def test_any_batch_split_gives_the_same_state(spark, events, cuts):
    rows = [(i % 3, i, message(op, oid, lsn, quantity=q)) for i, (op, oid, lsn, q) in enumerate(events)]
    whole = {k: (v.quantity, v.lsn) for k, v in live(spark, rows).items()}
    bounds = sorted(set([0, len(rows)] + [c for c in cuts if c <= len(rows)]))
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        batch = records_frame(spark, rows[lo:hi])
        parts.append(change_directory_rows(batch))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    folded = {r.order_id: (r.quantity, r.lsn) for r in serving.fold(union).collect()}
    assert folded == whole


def test_marker_survives_compaction_against_late_replay(spark):
    first = change_directory_rows(records_frame(spark, [(0, 0, message("c", 1, lsn=1)), (0, 1, message("d", 1, lsn=5))]))
    snapshot = serving.latest_rows(first)
    late = change_directory_rows(records_frame(spark, [(1, 0, message("u", 1, lsn=3, quantity=9))]))
    assert serving.fold(snapshot.unionByName(late)).count() == 0
