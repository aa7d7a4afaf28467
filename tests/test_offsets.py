"""Landed offset ranges against plain sets, with late copies, gaps and repeated batches."""

import random
from collections import Counter

from pyspark.sql import functions as F

from larder.streaming.offsets import BLOCK, OffsetLedger, offset_ranges


def ranges_of(offsets):
    """[first, last, records] of each unbroken range."""
    out = []
    for offset, n in sorted(Counter(offsets).items()):
        if out and out[-1][1] == offset - 1:
            out[-1][1:] = [offset, out[-1][2] + n]
        else:
            out.append([offset, offset, n])
    return [tuple(r) for r in out]


def frame(spark, offsets, topic="t"):
    return spark.createDataFrame([(topic, 0, o, b"v") for o in offsets], "topic string, partition int, offset long, value binary")


def test_ranges_join_across_blocks(spark):
    offsets = [BLOCK - 1, BLOCK, BLOCK + 1, BLOCK + 1, 3, 4, 4, 9]
    got = offset_ranges(frame(spark, offsets).unionByName(frame(spark, [5], "T")))
    assert sorted(tuple(r)[2:] for r in got.filter("topic = 't'").collect()) == ranges_of(offsets)
    assert [tuple(r) for r in got.filter("topic = 'T'").collect()] == [("T", 0, 5, 5, 1)]


def test_each_record_is_new_once_however_late_its_copy(spark, tmp_path):
    draw = random.Random(6)
    offsets = [o for o in range(60) if o % 13] + draw.choices(range(1, 12), k=20)
    draw.shuffle(offsets)
    ledger = OffsetLedger(str(tmp_path / "offsets"))
    ledger.create(spark)
    seen = set()
    for batch_id in range(4):
        part = offsets[batch_id::4]
        for _ in range(2):  # as after a failure between writing and committing
            batch = frame(spark, part)
            assert sorted(r.offset for r in ledger.unseen(batch, batch_id).collect()) == sorted(set(part) - seen)
            ledger.record(batch, batch_id)
        seen |= set(part)
    assert sorted(tuple(r)[2:] for r in ledger.ranges(spark).collect()) == ranges_of(offsets)


def test_many_gaps_are_not_compared_with_every_record(spark, tmp_path):
    ledger = OffsetLedger(str(tmp_path / "offsets"))
    ledger.record(frame(spark, [0, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK]), 0)
    found = ledger.unseen(frame(spark, [0, 1, 1, BLOCK - 2, BLOCK + 1, BLOCK + 2, 3 * BLOCK, 3 * BLOCK + 1]), 1)
    assert sorted(r.offset for r in found.collect()) == [1, BLOCK - 2, BLOCK + 2, 3 * BLOCK + 1]
    # A join on the partition alone would pair each record with all of its ranges.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_a_busy_partition_is_dealt_evenly(spark, tmp_path):
    ledger = OffsetLedger(str(tmp_path / "offsets"))
    # A stream runs without adaptive execution, which would join the partitions again.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    records = session.range(200_000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset")
    sizes = ledger.unseen(records, 0).groupBy(F.spark_partition_id()).count().collect()
    sizes = [r["count"] for r in sizes]
    assert sum(sizes) == 200_000 and max(sizes) < 2 * 200_000 / 8


def test_records_of_one_topic_are_dealt_once(spark):
    """Once by block, and their ranges once more to be joined."""
    records = spark.range(5000).selectExpr("'orders' topic", "cast(id % 3 as int) partition", "id offset")
    plan = offset_ranges(records)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
