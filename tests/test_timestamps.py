"""Time conversions give the same result under any session time zone."""

import datetime

from pyspark.sql import functions as F

from larder.functions import timestamps

# Instants that some zones skip or repeat, and the ends of the range.
TEXTS = ["2025-03-09 02:30:00", "2025-11-02 01:30:00.5", "1969-12-31 23:59:59.999999", "0001-01-01 00:00:00", "9999-12-31 23:59:59.999999"]


def test_round_trip_in_every_zone(spark):
    epoch = datetime.datetime(1970, 1, 1)
    want = [(datetime.datetime.fromisoformat(t) - epoch) // datetime.timedelta(microseconds=1) for t in TEXTS]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata", "Australia/Lord_Howe"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))
            micros = timestamps.timestamp_to_micros("t")
            back = timestamps.micros_to_timestamp(micros, whole_seconds=False)
            rows = df.select("i", micros.alias("m"), timestamps.iso_text("t").alias("s"), (back == F.col("t")).alias("same")).orderBy("i").collect()
            assert [r.m for r in rows] == want, zone
            assert [r.s for r in rows] == [t[:19].replace(" ", "T") for t in TEXTS], zone
            assert all(r.same for r in rows), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_values_out_of_range_are_null(spark):
    df = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "m long")
    assert [r[0] for r in df.select(timestamps.micros_to_timestamp("m")).collect()] == [None, None]
