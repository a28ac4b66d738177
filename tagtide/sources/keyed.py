"""Tables with one row per key that batches update, as plain Parquet files.

A batch adds one part with its newest row per key.  Parts of one size are merged
into a larger one when there are enough of them, so a row is rewritten only a
few times however large the table gets.  Readers take the newest row per key
over all live parts, which a manifest names.  Which row is newest depends on the
rows alone, so neither the order of batches nor a repeated one changes the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.sources import fs
from tagtide.sources.manifest import Manifest

#: Parts of one size that are merged into one of the next.
MERGED_PARTS = 8


class KeyedTable:
    """The table at ``path``: per ``key`` the row that is greatest in ``newest``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, newest: tuple[str, ...]) -> None:
        self.spark, self.path, self.key, self.newest = spark, path, key, newest
        self.schema = T.StructType.fromDDL(schema)
        self.record = Manifest(spark, f"{path}/live", {"parts": {}, "last_batch": -1})

    def read(self, *columns: str) -> DataFrame:
        """The newest row per key; only the named columns beside the key, if any are named."""
        return self._newest([*self.record.load()["parts"]], columns or tuple(self.schema.names))

    def _newest(self, parts: list[str], columns: tuple[str, ...]) -> DataFrame:
        rows = (self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{p}" for p in parts)) if parts
                else self.spark.createDataFrame([], self.schema))
        return self._latest(rows, columns)

    def _latest(self, rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        values = [c for c in columns if c != self.key]
        found = rows.groupBy(self.key).agg(F.max_by(F.struct(F.lit(1).alias("_"), *values), F.struct(*self.newest)).alias("row"))
        return found.select(self.key, *(F.col(f"row.{c}").alias(c) for c in values))

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Add a batch; one that is in the table already changes nothing."""
        record = self.record.load()
        if batch <= record["last_batch"]:
            return
        columns, parts = tuple(self.schema.names), record["parts"]
        self._write(self._latest(rows, columns), f"batch-{batch}")
        parts[f"batch-{batch}"] = level = 0
        while len(same := [p for p, x in parts.items() if x == level]) >= MERGED_PARTS:
            level += 1
            self._write(self._newest(same, columns), f"merged-{level}-{batch}")
            parts = {p: x for p, x in parts.items() if p not in same} | {f"merged-{level}-{batch}": level}
        self.record.save({"parts": parts, "last_batch": batch})

    def _write(self, rows: DataFrame, part: str) -> None:
        fs.write_once(rows.select(*self.schema.names), self.path, f"{self.path}/{part}")


class TallyTable(KeyedTable):
    """A table of counts: each batch adds its ``n`` to what the key has; keys that come to 0 are left out."""

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        super().__init__(spark, path, f"{key}, n bigint", "", ())

    def _latest(self, rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        return rows.groupBy(*(c for c in self.schema.names if c != "n")).agg(F.sum("n").alias("n")).where("n <> 0")
