"""Sets of tables that readers see only as a whole."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import table_path

RELEASED_SCHEMA = "number bigint, folder string"


class Releases:
    """Releases of a tables folder under ``root``, each in a folder of its own.

    The tables of a release are written first, and last one small file that names
    their folder. So a reader of ``folder`` gets either all new tables or all earlier
    ones, and a release that failed half-way is never seen.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _newest(self):
        self.spark.createDataFrame([], RELEASED_SCHEMA).write.mode("ignore").parquet(f"{self.root}/released")
        return self.spark.read.schema(RELEASED_SCHEMA).parquet(f"{self.root}/released").agg(F.max(F.struct("number", "folder"))).first()[0]

    def publish(self, tables: dict[str, DataFrame]) -> str:
        """Write all ``tables`` and then make them the present ones."""
        name, newest = uuid.uuid4().hex, self._newest()
        folder = f"{self.root}/tables/{name}"
        for table, rows in tables.items():
            rows.write.parquet(table_path(folder, table))
        release = self.spark.createDataFrame([(newest.number + 1 if newest else 0, name)], RELEASED_SCHEMA)
        release.coalesce(1).write.mode("append").parquet(f"{self.root}/released")
        return folder

    def folder(self) -> str:
        """The tables folder of the newest whole release."""
        newest = self._newest()
        if newest is None:
            raise LookupError(f"nothing was released under {self.root}")
        return f"{self.root}/tables/{newest.folder}"
