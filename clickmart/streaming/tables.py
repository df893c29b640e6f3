"""Tables kept current by a stream, written once per micro-batch.

Each micro-batch writes only its own rows, to
``<folder>/batch-<number>-<writer>-<id>/``.  The writer names a checkpoint and
the id is that checkpoint's batch id, so a batch replayed after a failure is
recognised and applied once, while a stream started on a new checkpoint, whose
ids begin at 0 again, adds batches of its own.  The number counts all batches
of the table.  Every ``compact_every`` batches the rows up to that batch are
merged into ``<folder>/base-<number>/``.  Readers take the newest complete base
and the batch folders after it and merge them by key:

* ``add``      sums the value columns (running counts),
* ``replace``  keeps the row of the newest batch (latest window values),
* ``first``    keeps the row of the oldest batch; a key that is already in the
  table is not stored again.

Writes cost the size of the batch, not of the table; a read or a compaction
costs the base plus the batches since it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.sources import fs

_BATCH = "batch-"
_BASE = "base-"
_ORDER = "_batch_id"


@dataclass(frozen=True)
class StreamTable:
    folder: str
    schema: str
    keys: tuple[str, ...]
    mode: str = "add"
    compact_every: int = 20

    def _folders(self, spark: SparkSession, prefix: str) -> list[tuple[int, str]]:
        """Numbers and names of the folders with a prefix, in order."""
        return sorted((int(name.split("-")[1]), name) for name, is_dir in fs.list_children(spark, self.folder)
                      if is_dir and name.startswith(prefix) and name.split("-")[1].isdigit())

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def _is_complete(self, spark: SparkSession, name: str) -> bool:
        return fs.exists(spark, f"{self._path(name)}/_SUCCESS")

    def _newest_base(self, spark: SparkSession, upto: int | None = None) -> tuple[int, str] | None:
        return next((base for base in reversed(self._folders(spark, _BASE))
                     if (upto is None or base[0] <= upto) and self._is_complete(spark, base[1])), None)

    def _columns(self, spark: SparkSession) -> list[str]:
        return spark.createDataFrame([], self.schema).columns

    def _parts(self, spark: SparkSession, upto: int | None) -> DataFrame:
        """Rows of the newest base at or before batch number ``upto`` and of
        the batches after it, each tagged with its batch number."""
        base = self._newest_base(spark, upto)
        start = base[0] if base else -1
        batches = [name for number, name in self._folders(spark, _BATCH)
                   if number > start and (upto is None or number <= upto) and self._is_complete(spark, name)]
        paths = [self._path(name) for name in ([base[1]] if base else []) + batches]
        if not paths:
            return spark.createDataFrame([], self.schema + f", {_ORDER} BIGINT")
        return spark.read.schema(self.schema + f", {_ORDER} BIGINT").parquet(*paths)

    def _merge(self, rows: DataFrame, spark: SparkSession) -> DataFrame:
        keys = list(self.keys)
        values = [c for c in self._columns(spark) if c not in keys]
        if self.mode == "add":
            return rows.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values],
                                           F.max(_ORDER).alias(_ORDER))
        pick = F.max_by if self.mode == "replace" else F.min_by
        order = F.max(_ORDER) if self.mode == "replace" else F.min(_ORDER)
        merged = rows.groupBy(*keys).agg(pick(F.struct(*values), F.col(_ORDER)).alias("_v"), order.alias(_ORDER))
        return merged.select(*keys, *[F.col("_v")[v].alias(v) for v in values], _ORDER)

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The table's content (after batch ``upto`` when given)."""
        return self._merge(self._parts(spark, upto), spark).select(*self._columns(spark))

    def write_batch(self, batch: DataFrame, batch_id: int, writer: str = "main") -> None:
        """Store one micro-batch of a writer; readers and compactions merge
        the rows by key.  A batch that is already part of a base is not
        written again."""
        spark = batch.sparkSession
        known = self._folders(spark, _BATCH)
        number, name = next((found for found in known if found[1].endswith(f"-{writer}-{batch_id}")), (None, None))
        base = self._newest_base(spark)
        if number is None:
            number = max([-1, *(found for found, _ in known[-1:]), *([base[0]] if base else [])]) + 1
            name = f"{_BATCH}{number:012d}-{writer}-{batch_id}"
        elif base and number <= base[0]:
            return
        rows = batch.select(*self._columns(spark))
        if self.mode == "first":
            stored = self._parts(spark, number - 1).select(*self.keys)
            rows = rows.dropDuplicates(list(self.keys)).join(stored, list(self.keys), "left_anti").select(*rows.columns)
        rows.withColumn(_ORDER, F.lit(number).cast("bigint")).write.mode("overwrite").parquet(self._path(name))
        if (number + 1) % self.compact_every == 0:
            self.compact(spark, number)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Merge everything up to batch number ``upto`` into a new base."""
        merged = self._merge(self._parts(spark, upto), spark)
        merged.write.mode("overwrite").parquet(self._path(f"{_BASE}{upto:012d}"))


def writer_name(spark: SparkSession, checkpoint: str) -> str:
    """The id of the started stream that keeps its progress in ``checkpoint``.

    Spark makes up a new id for an empty folder, so a stream that begins anew at
    an old path is another writer."""
    metadata = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return json.loads(metadata)["id"].replace("-", "")


def append_batches(folder: str):
    """A ``foreachBatch`` function keeping each batch's rows with its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{folder.rstrip('/')}/{_BATCH}{batch_id:012d}")
    return write


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All rows kept by ``append_batches``."""
    root = folder.rstrip("/")
    paths = [f"{root}/{n}" for n, is_dir in fs.list_children(spark, root) if is_dir and n.startswith(_BATCH)]
    return spark.read.parquet(*paths)
