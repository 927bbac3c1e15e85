"""A stored table with one current row per key, merged from batches in any order.

Each batch is written once, reduced to one row per key, into a folder of its own.
Readers merge the folders: the latest row of a key wins, totals add up, and a key
deleted in any batch stays deleted. ``compact`` writes the merged rows, so readers
go on from there; a compaction costs one pass over the table, a batch only its own
rows. Folders from before a compaction are left to the owner of the store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.sources.store import path_exists


class KeyedStore:
    """Rows of ``values`` and ``totals`` by ``key``.

    A batch also has the column ``at``, which orders the versions of a row, and
    may have ``gone``, true where it deletes its key for good.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, values: Sequence[str], totals: Sequence[str] = ()):
        self.spark, self.path = spark, path.rstrip("/")
        self.key, self.values, self.totals = key, list(values), list(totals)

    def _merged(self, rows: DataFrame) -> DataFrame:
        # Combined before the shuffle, so a key with very many versions is no burden.
        merged = rows.groupBy(self.key).agg(
            F.max_by(F.struct(*self.values), "at").alias("_row"),
            F.max("at").alias("at"),
            F.coalesce(F.bool_or("gone"), F.lit(False)).alias("gone"),
            *[F.sum(c).alias(c) for c in self.totals],
        )
        kept = [F.when(~F.col("gone"), F.col(f"_row.{c}")).alias(c) for c in self.values]
        return merged.select(self.key, *kept, *self.totals, "at", "gone")

    def _write(self, rows: DataFrame, kind: str, batch: int) -> None:
        numbered = self._merged(rows).withColumn("batch", F.lit(batch).cast("long"))
        numbered.write.mode("overwrite").parquet(f"{self.path}/{kind}/batch_id={batch}")

    def _read(self, kind: str) -> DataFrame | None:
        path = f"{self.path}/{kind}"
        return self.spark.read.option("recursiveFileLookup", "true").parquet(path) if path_exists(self.spark, path) else None

    def _all(self) -> DataFrame:
        batches, merged = self._read("batches"), self._read("merged")
        if batches is None:
            raise ValueError(f"no batch was ever merged into {self.path}")
        upto = merged.agg(F.max("batch")).first()[0] if merged is not None else None
        if upto is None:
            return batches
        return merged.where(F.col("batch") == upto).unionByName(batches.where(F.col("batch") > upto))

    def merge(self, batch: DataFrame, number: int) -> None:
        """Merge a batch. Numbers rise from 0; a batch merged again under its number changes nothing."""
        if "gone" not in batch.columns:
            batch = batch.withColumn("gone", F.lit(False))
        self._write(batch, "batches", number)

    def compact(self) -> None:
        """Write the merged rows, without the values of deleted keys. No batch may be merged meanwhile."""
        rows = self._all()
        self._write(rows, "merged", rows.agg(F.max("batch")).first()[0] or 0)

    def rows(self) -> DataFrame:
        """The current row of every key that wasn't deleted."""
        return self._merged(self._all()).where(~F.col("gone")).select(self.key, *self.values, *self.totals)
