"""Publishing tables as change feeds, one topic per table, and reading them back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import config
from larder.functions import messages as M
from larder.operators import capture, cdc
from larder.sources.tables import OPERATIONAL_NAMES, SCHEMAS

#: Records of one key share a partition of their topic, and so keep their order.
PARTITIONS = 16


def publish(tables: dict[str, DataFrame], changed: dict[str, DataFrame], path: str) -> None:
    """Publish all rows of ``tables``, then what turns some of them into their ``changed`` versions.

    Tables are named as their extracts. First every row is a read event; then
    follow inserts, updates and deletes, each delete with a tombstone. Records
    go to their table's topic under ``path``, a folder each, by partition and
    in publishing order (``sequence``), which is also the order in the files. The
    columns ``topic, partition, key, value`` are those that a broker sink needs.
    """
    parts = []
    for name, rows in tables.items():
        table = OPERATIONAL_NAMES[name]
        parts.append((capture.snapshot_messages(rows, table), 0))
        if name in changed:
            changes = capture.capture_changes(rows, changed[name])
            parts += [(capture.change_messages(changes, table), 1), (capture.tombstones(changes, table), 2)]
    records = reduce(DataFrame.unionByName, [messages.withColumn("sequence", F.lit(step)) for messages, step in parts])
    placed = records.withColumn("partition", F.pmod(F.hash("key"), F.lit(PARTITIONS)))
    placed.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "sequence").write.partitionBy("topic").parquet(path)


def published_records(spark: SparkSession, path: str) -> DataFrame:
    """What a feed says, record by record: ``topic, key, position, op`` and the new row ``after``.

    ``position`` counts the records of one key in publishing order. ``after`` has
    one name and value, as text, per column of the table; it is NULL for deletes
    and tombstones.
    """
    feed = spark.read.schema("key binary, value binary, sequence int, partition int, topic string").parquet(path)

    def parsed(name: str) -> DataFrame:
        schema = SCHEMAS[name]
        payload = F.col("env.payload")
        row = payload["after"]
        values = F.array(*[F.struct(F.lit(f.name).alias("name"), row[f.name].cast("string").alias("value")) for f in schema])
        records = cdc.envelopes(cdc.topic_records(feed, config.table_topic(OPERATIONAL_NAMES[name])), M.image_schema(schema))
        return records.select("topic", F.col("key").cast("string").alias("key"), "sequence", payload["op"].alias("op"), F.when(row.isNotNull(), values).alias("after"))

    records = reduce(DataFrame.unionByName, [parsed(name) for name in OPERATIONAL_NAMES])
    order = Window.partitionBy("topic", "key").orderBy("sequence")
    return records.select("topic", "key", F.row_number().over(order).alias("position"), "op", "after")
