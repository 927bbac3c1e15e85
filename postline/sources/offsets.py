"""Which topic records were taken before, kept as ranges of offsets.

Remembering every record for ever costs one entry each. Offsets of a topic partition
are handed out in order, so ranges say the same with one entry per gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.schema import RECORD_KEY
from postline.sources.store import read_if_written

#: Ranges are matched with records in blocks of so many offsets.
BLOCK = 1 << 16
PARTITION = ("topic", "kafka_partition")
SCHEMA = "topic STRING, kafka_partition INT, first BIGINT, last BIGINT, batch BIGINT"


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Overlapping and adjoining ranges ``first`` to ``last`` made one."""
    order = Window.partitionBy(*PARTITION).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_new", F.when(F.col("first") <= before + 1, 0).otherwise(1))
    numbered = starts.withColumn("_range", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PARTITION, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as ranges; blocks of offsets are sorted apart, so partitions may be huge."""
    offsets = records.select(*RECORD_KEY).distinct().withColumn("_block", F.expr(f"kafka_offset div {BLOCK}"))
    order = Window.partitionBy(*PARTITION, "_block").orderBy("kafka_offset")
    runs = offsets.withColumn("_run", F.col("kafka_offset") - F.row_number().over(order))
    within = runs.groupBy(*PARTITION, "_block", "_run").agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"))
    return joined_ranges(within.select(*PARTITION, "first", "last"))


class OffsetLedger:
    """The offsets that numbered batches of records have brought so far.

    Each batch writes the ranges known after it to a folder of its own, and reads
    those of lower numbers only. A batch that runs again finds what it found before.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def before(self, batch: int) -> DataFrame:
        """Ranges known before batch number ``batch``."""
        ranges = read_if_written(self.spark, self.path, SCHEMA).where(F.col("batch") < batch)
        latest = ranges.agg(F.max("batch")).first()[0]
        return ranges.where(F.col("batch") == F.lit(latest)).drop("batch")

    def unseen(self, records: DataFrame, batch: int) -> DataFrame:
        """Records that no earlier batch had; copies within ``records`` stay."""
        blocks = F.explode(F.sequence(F.expr(f"first div {BLOCK}"), F.expr(f"last div {BLOCK}")))
        known = self.before(batch).withColumn("_block", blocks).alias("known")
        new = records.alias("new")
        same = [F.col(f"new.{c}") == F.col(f"known.{c}") for c in PARTITION]
        at = F.col("new.kafka_offset")
        inside = (F.expr(f"new.kafka_offset div {BLOCK}") == F.col("known._block")) & at.between(F.col("known.first"), F.col("known.last"))
        return new.join(known, same[0] & same[1] & inside, "left_anti")

    def add(self, records: DataFrame, batch: int) -> None:
        """Note the offsets of ``records`` as brought by batch number ``batch``."""
        ranges = joined_ranges(self.before(batch).unionByName(offset_ranges(records)))
        ranges.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch}")
