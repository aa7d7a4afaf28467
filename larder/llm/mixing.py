"""Repeat or thin out sources so that a corpus follows target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.rows import column, packed, unpacked
from larder.sources.storage import run_folder


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... for ``rate``, far into the tail.

    Terms are built from logarithms, so large rates don't underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 12).cast("int")

    def step(state: Column, k: Column) -> Column:
        term = state["term"] + F.ln(rate) - F.ln(k.cast("double"))
        total = state["total"] + F.exp(term)
        return F.struct(term.alias("term"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps"))

    none = F.exp(-rate)
    start = F.struct((-rate).alias("term"), none.alias("total"), F.array(none).alias("steps"))
    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["steps"])).otherwise(F.array(F.lit(1.0)))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    id: str = "doc_id",
    source: str = "source",
    smoothing: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each document a Poisson-distributed number of times, then shuffle all.

    A source's share of the result tends to its share of ``weights``. Sources
    not named get weight 0; without ``weights``, a source of n documents
    weighs ``n ** smoothing``, which lifts small sources. The expected size of
    the result is ``epochs`` times the input. A document's number of copies is
    the inverse Poisson distribution at a hash of its id and ``seed``, so it
    does not change from run to run or with the partitioning.

    Returns the columns of ``docs`` and ``copy``, from 1. Rows without a source
    are a source of their own, named by the key None. Rows repeating an id get
    equal numbers of copies; rows with a NULL id are drawn by their content.
    """
    spark = docs.sparkSession
    source_rows = packed(docs, id=column(id), source=column(source).cast("string"))
    sizes = source_rows.groupBy("source").agg(F.count(F.lit(1)).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(smoothing))
    else:
        named = [F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(w))) for name, w in weights.items()]
        weight = F.coalesce(*named, F.lit(0.0))
    sizes = sizes.withColumn("weight", weight)
    # Stored first, so that its true size decides how it is joined.
    path = f"{run_folder(spark, 'mixing')}/sources"
    sizes.write.parquet(path)
    sizes = spark.read.parquet(path)
    total, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.lit(epochs * (total or 0.0)) * F.col("weight") / F.lit(total_weight or 1.0) / F.col("size")
    steps = sizes.select(F.col("source").alias("name"), poisson_steps(rate).alias("steps"))

    key = F.when(F.col("id").isNotNull(), F.xxhash64(F.lit(seed), "id")).otherwise(F.xxhash64(F.lit(seed), "row"))
    draw = F.pmod(key, F.lit(1 << 53)) / float(1 << 53)
    drawn = (
        source_rows.withColumn("key", key)
        .withColumn("draw", draw)
        .join(steps, F.col("source").eqNullSafe(F.col("name")))
        .select("row", "key", F.size(F.filter("steps", lambda s: s <= F.col("draw"))).alias("copies"))
        .filter("copies > 0")
        .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("order", F.xxhash64("key", "copy"))
    )
    return unpacked(drawn.repartition("order").sortWithinPartitions("order"), docs.columns, copy=F.col("copy"))
