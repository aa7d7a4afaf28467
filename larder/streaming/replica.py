"""Copies of the operational tables in the lake, kept current from their change topics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import config
from larder.functions import messages as M
from larder.functions.timestamps import micros_to_timestamp
from larder.operators import cdc
from larder.sources.sinks import batch_path, write_batch
from larder.sources.tables import OPERATIONAL_NAMES, SCHEMAS, read_table, table_path


def typed_row(schema: T.StructType, image: Column) -> Column:
    """A row image from a message with the column types of its table; values that don't fit become NULL."""

    def typed(field: T.StructField) -> Column:
        value = image[field.name]
        if isinstance(field.dataType, T.TimestampNTZType):
            return micros_to_timestamp(value, whole_seconds=False)
        return value.try_cast(field.dataType)

    return F.struct(*[typed(f).alias(f.name) for f in schema])


class DatabaseReplica:
    """The tables of a database under ``root``, started from extracts and fed by micro-batches.

    Every row is held with the log position of its last change, and a delete
    stays as a row without values. So a message that comes late or twice changes
    nothing, and the split into batches doesn't matter. A batch stores only
    what it changes; every ``fold_every`` batches the changes are folded into a new
    snapshot, so reading a table never takes more than that many of them.

    ``exported`` gives the time at which a table was extracted, where its topic also
    holds older changes: messages committed up to then are skipped.
    """

    def __init__(self, spark: SparkSession, root: str, exported: dict[str, datetime] | None = None, fold_every: int = 20):
        self.spark, self.root, self.fold_every = spark, root.rstrip("/"), fold_every
        self.exported = exported or {}

    def start(self, tables_dir: str) -> None:
        """Take the extracts in ``tables_dir`` as the first snapshot."""
        unknown = F.lit(None).cast("bigint")
        for name in OPERATIONAL_NAMES:
            rows = read_table(self.spark, tables_dir, name)
            held = rows.select("id", unknown.alias("lsn"), unknown.alias("offset"), F.struct(*rows.columns).alias("row"))
            write_batch(held, f"{self.root}/snapshots/{name}", 0)
        self._commit(-1)

    def _commit(self, batch_id: int) -> None:
        write_batch(self.spark.range(1), f"{self.root}/applied", batch_id)

    def _changes(self, batch: DataFrame, name: str) -> DataFrame:
        """The newest change of each row in a batch; ``row`` is NULL for a delete."""
        payload = F.col("env.payload")
        records = cdc.envelopes(cdc.topic_records(batch, config.table_topic(OPERATIONAL_NAMES[name])), M.image_schema(SCHEMAS[name]))
        source = payload["source"]
        events = records.select(
            M.row_image(payload)["id"].alias("id"),
            source["lsn"].alias("lsn"),
            "offset",
            source["ts_ms"].alias("committed_ms"),
            payload["op"].alias("op"),
            F.when(payload["op"] != config.DELETE_OP, typed_row(SCHEMAS[name], M.row_image(payload))).alias("row"),
        ).filter(F.col("id").isNotNull() & F.col("lsn").isNotNull() & F.col("op").isin(*config.STATE_OPS))
        if name in self.exported:
            known = F.col("committed_ms") <= int(self.exported[name].timestamp() * 1000)
            events = events.filter(~F.coalesce(known, F.lit(False)))
        return cdc.latest_by_key(events, "id", ("lsn", "offset"), ("row",))

    def _state(self, name: str, fold: int, before: int) -> DataFrame:
        """Every row, deleted ones included: the snapshot ``fold`` with the changes up to the batch ``before``."""
        snapshot = self.spark.read.parquet(batch_path(f"{self.root}/snapshots/{name}", fold))
        first = fold * self.fold_every
        if before == first:
            return snapshot
        stored = self.spark.read.parquet(*[batch_path(f"{self.root}/changes/{name}", b) for b in range(first, before)])
        return cdc.latest_by_key(snapshot.unionByName(stored), "id", ("lsn", "offset"), ("row",))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch with records of any topics; safe to run again for the same ``batch_id``."""
        fold, rest = divmod(batch_id + 1, self.fold_every)
        for name in OPERATIONAL_NAMES:
            write_batch(self._changes(batch, name), f"{self.root}/changes/{name}", batch_id)
            if rest == 0:
                write_batch(self._state(name, fold - 1, batch_id + 1), f"{self.root}/snapshots/{name}", fold)
        self._commit(batch_id)

    def run_available(self, stream: DataFrame) -> None:
        """Apply everything that the stream holds now."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.root}/_checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()

    def table(self, name: str) -> DataFrame:
        """The present rows of a table, named as its extract, after the last batch applied."""
        applied = self.spark.read.schema("id bigint, batch_id int").parquet(f"{self.root}/applied").agg(F.max("batch_id")).first()[0]
        return self._state(name, (applied + 1) // self.fold_every, applied + 1).filter(F.col("row").isNotNull()).select("row.*")

    def export(self, folder: str) -> None:
        """Write the four tables as new extracts, which every job here can take as its tables folder."""
        for name in OPERATIONAL_NAMES:
            self.table(name).write.parquet(table_path(folder, name))
