"""Positions over a full sort equal a Python sort, across many partitions."""

import random

from pyspark.sql import functions as F

from larder.operators.ranking import top_k, with_position


def test_with_position_matches_python(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, "a", "b", "B", "é"]), rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, name string, n int").repartition(7)
    order = [F.col("name").asc_nulls_first(), F.desc("n"), F.asc("id")]
    got = [(r.position, r.id) for r in with_position(df, order, partitions=5).collect()]

    def key(r):
        return (r[1] is not None, (r[1] or "").encode("utf-8"), -r[2], r[0])

    want = [(i + 1, r[0]) for i, r in enumerate(sorted(rows, key=key))]
    assert sorted(got) == want


def test_with_position_is_stable_on_many_rows(spark):
    rng = random.Random(11)
    rows = [(i, rng.randint(0, 50)) for i in range(20000)]
    df = spark.createDataFrame(rows, "id long, n int").repartition(9)
    order = [F.desc("n"), F.asc("id")]
    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    for _ in range(2):
        got = {r.id: r.position for r in with_position(df, order, partitions=8).collect()}
        assert got == want


def test_top_k_positions(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", 1)], "name string, count long")
    got = [tuple(r) for r in top_k(df, [F.desc("count"), F.asc("name")], 3).collect()]
    assert sorted(got, key=lambda r: r[2]) == [("b", 5, 1), ("c", 5, 2), ("a", 3, 3)]
