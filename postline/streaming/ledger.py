"""Streaming jobs for long runs, whose memory of past records doesn't grow with them.

Copies of a record may arrive at any later time. Instead of one state row per record,
these jobs keep ranges of offsets (``OffsetLedger``). Each micro-batch writes its
results under its own number, so one that runs again replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postline.operators import messages as M
from postline.operators import reports as R
from postline.schema import POST_COLUMNS, RECORD_KEY
from postline.sources.offsets import OffsetLedger
from postline.sources.store import read_if_written
from postline.streaming.ingest import DEFAULT_TRIGGER, run, with_trigger, write_batch_dir

LATE_COUNTS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, late_posts BIGINT"
PROGRESS_SCHEMA = "batch_id BIGINT, read BIGINT, kept BIGINT, rejected BIGINT"


def _start(records: DataFrame, per_batch, checkpoint: str, trigger: str) -> StreamingQuery:
    writer = records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return run(with_trigger(writer, trigger).start(), trigger)


def late_counts_stream(
    records: DataFrame, out_path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER, late_after_seconds: int = 3600
) -> StreamingQuery:
    """Count late posts per UTC hour of arrival.

    The stream holds no windows. A micro-batch adds its own counts to the stored ones,
    so a record for an hour long past corrects that hour like any other.
    """

    def per_batch(batch: DataFrame, number: int) -> None:
        ledger = OffsetLedger(batch.sparkSession, f"{checkpoint.rstrip('/')}-offsets")
        posts = M.valid_posts(ledger.unseen(batch, number), keep=[*RECORD_KEY, "broker_ts"], clean=False)
        hours = R.late_posts(posts, late_after_seconds).groupBy(F.window("broker_ts", "1 hour").alias("w"))
        counts = hours.agg(F.count("*").alias("late_posts")).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "late_posts")
        write_batch_dir(counts, out_path, number, fmt="parquet")
        ledger.add(batch, number)

    return _start(records, per_batch, checkpoint, trigger)


def read_late_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The current count of every hour that has a late post."""
    parts = read_if_written(spark, out_path, LATE_COUNTS_SCHEMA)
    return parts.groupBy("window_start", "window_end").agg(F.sum("late_posts").alias("late_posts"))


def ingest_with_progress(
    records: DataFrame, out_path: str, progress_path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Store clean posts, one folder per micro-batch, and one row of counts for each micro-batch.

    ``read`` counts records with copies, ``kept`` and ``rejected`` distinct new ones. The rows
    stay however long the stream runs.
    """

    def per_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        ledger = OffsetLedger(spark, f"{checkpoint.rstrip('/')}-offsets")
        read = batch.count()
        classified = M.classify_records(ledger.unseen(batch, number), with_value=False, with_fields=True)
        distinct = classified.distinct().persist()
        try:
            kept, rejected = distinct.agg(F.count_if(F.col("outcome") == "kept"), F.count_if(F.col("outcome") != "kept")).first()
            write_batch_dir(M.strip_emoji(distinct.where("outcome = 'kept'")).select(*POST_COLUMNS), out_path, number)
        finally:
            distinct.unpersist()
        row = spark.createDataFrame([(number, read, kept, rejected)], PROGRESS_SCHEMA)
        row.write.mode("overwrite").parquet(f"{progress_path}/batch_id={number}")
        ledger.add(batch, number)

    return _start(records, per_batch, checkpoint, trigger)


def read_progress(spark: SparkSession, progress_path: str) -> DataFrame:
    """One row of counts for every micro-batch so far."""
    return read_if_written(spark, progress_path, PROGRESS_SCHEMA)
