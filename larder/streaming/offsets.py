"""Which broker offsets have landed, kept as ranges instead of single records.

A topic delivers offsets mostly in order, so the offsets seen so far are a few
long ranges per partition, however long the stream runs. They tell a late copy
of a record from a new one, and show which offsets never came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.sources.sinks import batch_path, write_batch

PARTITION = ("topic", "partition")
RANGE_SCHEMA = "topic string, partition int, first_offset bigint, last_offset bigint, records bigint"
#: Offsets of one partition are first gathered in blocks of this many, so that a busy partition is spread evenly over tasks.
BLOCK = 1 << 11


def offset_ranges(records: DataFrame) -> DataFrame:
    """Unbroken ranges of offsets per topic and partition; ``records`` counts copies too."""
    # Dealt by block once; the steps up to its ranges need no further shuffle. The topic is left
    # out: where it is a constant, Spark groups without it and would deal the records again each time.
    dealt = records.select(*PARTITION, "offset", F.floor(F.col("offset") / BLOCK).alias("block")).repartition("partition", "block")
    single = dealt.groupBy(*PARTITION, "block", "offset").agg(F.count(F.lit(1)).alias("records"))
    place = F.row_number().over(Window.partitionBy(*PARTITION, "block").orderBy("offset"))
    # Neighbouring offsets keep the same distance from their rank.
    runs = single.withColumn("run", F.col("offset") - place)
    blocks = runs.groupBy(*PARTITION, "block", "run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum("records").alias("records")
    )
    return merged_ranges(blocks)


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges that overlap or touch."""
    ordered = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    reach = F.max("last_offset").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_offset") > reach + 1, F.lit(True)).cast("int")
    grouped = ranges.withColumn("apart", apart).withColumn("run", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (
        grouped.groupBy(*PARTITION, "run")
        .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("records").alias("records"))
        .drop("run")
    )


class OffsetLedger:
    """The landed ranges after each micro-batch, one directory per batch under ``root``.

    A batch is compared with the ranges of the batches before it only, so
    running it again finds the same records new and replaces its own ranges.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._batches: set[int] | None = None

    def create(self, spark: SparkSession) -> None:
        """Start an empty ledger unless there is one, and look up once which batches it holds."""
        if self._batches is None:
            spark.createDataFrame([], RANGE_SCHEMA).write.mode("ignore").parquet(batch_path(self.root, -1))
            files = spark.read.schema(RANGE_SCHEMA).parquet(self.root).inputFiles()
            self._batches = {int(name.split("/batch_id=")[-1].split("/")[0]) for name in files}

    def ranges(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The landed ranges, now or before a batch."""
        self.create(spark)
        newest = max(b for b in self._batches if before is None or b < before)
        return spark.read.schema(RANGE_SCHEMA).parquet(batch_path(self.root, newest))

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The records of a batch that no earlier one held, each once.

        Ranges and records are put in one order of offsets, so that a record needs
        only the last range that starts before it, however many there are.
        """
        landed = self.ranges(batch.sparkSession, before=batch_id)
        blocks = F.sequence(F.floor(F.col("first_offset") / BLOCK), F.floor(F.col("last_offset") / BLOCK))
        starts = landed.select(*PARTITION, "first_offset", "last_offset", F.explode(blocks).alias("block")).select(
            *PARTITION, "block", F.greatest("first_offset", F.col("block") * BLOCK).alias("offset"), "last_offset"
        )
        records = batch.select(*PARTITION, F.floor(F.col("offset") / BLOCK).alias("block"), "offset", F.struct(*batch.columns).alias("record"))
        ordered = Window.partitionBy(*PARTITION, "block").orderBy("offset", F.col("record").isNotNull())
        reach = F.last("last_offset", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        previous = F.lag(F.when(F.col("record").isNotNull(), F.struct("offset"))).over(ordered)
        placed = records.unionByName(starts, allowMissingColumns=True).select("record", "offset", reach.alias("reach"), previous.alias("previous"))
        landed_before = F.coalesce(F.col("offset") <= F.col("reach"), F.lit(False))
        copied = F.col("previous").eqNullSafe(F.struct("offset"))
        return placed.filter(F.col("record").isNotNull() & ~landed_before & ~copied).select("record.*")

    def record(self, records: DataFrame, batch_id: int) -> None:
        """Add the offsets of ``records`` to the ranges known before the batch."""
        before = self.ranges(records.sparkSession, before=batch_id)
        write_batch(merged_ranges(before.unionByName(offset_ranges(records))), self.root, batch_id)
        self._batches.add(batch_id)


class BronzeTopics:
    """Lands all topics of a stream raw, each record once, with its ledger of offsets."""

    def __init__(self, root: str):
        self.bronze = f"{root.rstrip('/')}/bronze"
        self.checkpoint = f"{root.rstrip('/')}/_checkpoint"
        self.ledger = OffsetLedger(f"{root.rstrip('/')}/offsets")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch; safe to run again for the same ``batch_id``."""
        write_batch(self.ledger.unseen(batch, batch_id), self.bronze, batch_id)
        self.ledger.record(batch.select(*PARTITION, "offset"), batch_id)

    def run_available(self, stream: DataFrame) -> None:
        """Land everything that the stream holds now."""
        query = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
