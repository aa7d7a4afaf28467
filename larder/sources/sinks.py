"""Writers for the lake layers and the serving table.

Per-batch layers (bronze, silver, serving changes, quarantine) write one
directory per batch id and overwrite it as a whole, so a retried batch
replaces its own output instead of appending twice. Gold is overwritten as a
whole. Any Hadoop URI works as a root (``s3a://``, ``abfss://``, ``hdfs://``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as the whole content of the batch's own directory."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All committed batch directories under ``root`` with a ``batch_id`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a table as a whole."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a table."""
    df.write.mode("append").parquet(path)


def write_postings(postings: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store postings range-partitioned and sorted by (field, term).

    Files then hold disjoint term ranges, so a lookup of a few terms skips
    most row groups through Parquet min/max statistics.
    """
    if partitions is None:
        partitions = postings.sparkSession.sparkContext.defaultParallelism
    (
        postings.repartitionByRange(partitions, "field", "term")
        .sortWithinPartitions("field", "term", "order_id")
        .write.mode("overwrite")
        .parquet(path)
    )
