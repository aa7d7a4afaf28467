"""Ordering helpers: top-k with positions, and positions over a full sort.

A window with no partition runs in one task, so it is only used after a
limit has bounded the rows. Full listings get their positions from a range
partitioned sort, checkpointed once, plus per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.storage import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``position``.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps
    its own k best rows and only those are merged, so the input size does not
    matter. The order must be total for a stable answer.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_position(df: DataFrame, order: list[Column], position: str = "position", partitions: int | None = None) -> DataFrame:
    """Add the 1-based rank of every row in a total order, for unbounded input.

    Rows are range-partitioned and sorted by ``order``, then checkpointed to
    the shared checkpoint folder: range bounds come from sampling, so two
    executions could split the rows differently, and the ranks and the
    per-partition counts must come from the same split. Each row's rank
    within its partition comes from ``monotonically_increasing_id``; the
    partition offsets from a count per partition (one row per partition,
    broadcast back). The order must be total (end it with a unique key).
    """
    spark = df.sparkSession
    shared_root(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = (
        sorted_rows.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        position, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") + 1).cast("bigint")
    )
    return ranked.drop("_mid", "_part", "_local", "_before")


def share_of_max(df: DataFrame, value: str, out: str, scale: float = 100.0, base: float = 0.0) -> DataFrame:
    """``base + value / max(value) * scale`` over a bounded (top-k) frame."""
    peak = F.max(F.col(value)).over(Window.partitionBy())
    return df.withColumn(out, (F.lit(base) + F.col(value).cast("double") / peak.cast("double") * F.lit(scale)).cast("double"))
