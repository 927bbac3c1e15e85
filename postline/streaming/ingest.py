"""Structured Streaming jobs: ingest, per-window counts, redelivery removal, publish.

Every job shares the batch transforms of ``postline.operators``, so a stream
and a backfill over the same records store the same rows. Progress lives in
the checkpoint folder: restarting a job on its checkpoint neither loses nor
repeats a record, and one output folder stays paired with one checkpoint.

Triggers: ``"5 seconds"`` style processing-time intervals for live ingest, or
``"available_now"`` to drain what is there and stop (backfills and tests).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postline.operators import messages as M
from postline.operators import reports as R
from postline.operators.numbering import number_rows
from postline.operators.terms import track_terms
from postline.schema import POST_COLUMNS, RECORD_KEY
from postline.sources import store
from postline.sources.feed import drop_keepalives, message_text

DEFAULT_TRIGGER = "5 seconds"
AVAILABLE_NOW = "available_now"


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run(query: StreamingQuery, trigger: str) -> StreamingQuery:
    """Wait for an ``available_now`` query to drain its input; live queries keep running."""
    if trigger == AVAILABLE_NOW:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


_LOG_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
_PLAIN_RENAMES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def quick_local_logs(spark: SparkSession, *folders: str) -> Iterator[None]:
    """Queries run inside write their logs faster if all ``folders`` are on a mounted disk.

    By default Spark runs a ``readlink`` command several times for each log file there, which
    takes longer than the work of a small micro-batch. A plain rename is as atomic on
    such a disk. Other file systems, and a session that chose a writer itself, are left alone.
    """
    conf = spark._jsc.hadoopConfiguration()
    paths = [spark._jvm.org.apache.hadoop.fs.Path(folder) for folder in folders]
    local = all(path.getFileSystem(conf).getScheme() == "file" for path in paths)
    if not local or spark.conf.get(_LOG_WRITER, None) is not None:
        yield
        return
    spark.conf.set(_LOG_WRITER, _PLAIN_RENAMES)
    try:
        yield
    finally:
        spark.conf.unset(_LOG_WRITER)


def ingest_rows(records: DataFrame) -> DataFrame:
    """Stream of topic records to stream of clean posts, with rejected counts observed.

    Copies of a record are dropped by identity in checkpointed state. Each
    micro-batch reports in its progress how many records it ``read``, copies
    included, and how many distinct ones it ``kept`` and ``rejected``.
    """
    records = records.observe("topic", F.count(F.lit(1)).alias("read"))
    classified = M.classify_records(records, with_value=False, with_fields=True)
    distinct = M.dedupe_records(classified)
    observed = distinct.observe(
        "ingest",
        F.count_if(F.col("outcome") == "kept").alias("kept"),
        F.count_if(F.col("outcome") != "kept").alias("rejected"),
    )
    return M.strip_emoji(observed.where(F.col("outcome") == "kept")).select(*POST_COLUMNS)


def ingest_stream(
    records: DataFrame,
    store_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append clean posts of a topic stream to the checkpointed JSON-lines store.

    The file sink commits each micro-batch's files in its metadata log
    together with the source offsets, so a failed write fails the batch, the
    batch is replayed on restart and readers never see half of it.
    """
    writer = (
        ingest_rows(records)
        .writeStream.format("json")
        .option("path", store_path)
        .option("checkpointLocation", checkpoint)
        .option("lineSep", store.LINE_END)
        .outputMode("append")
    )
    return run(with_trigger(writer, trigger).start(), trigger)


def write_batch_dir(batch: DataFrame, root: str, batch_id: int, fmt: str = "json", persisted: bool = False) -> bool:
    """Overwrite ``root/batch_id=N`` with ``batch`` when it has rows; write nothing otherwise.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    With ``persisted``, what ``batch`` is derived from is kept by the caller, and no second copy is made.
    Returns whether anything was written.
    """
    if not persisted:
        batch.persist()
    try:
        if batch.isEmpty():
            return False
        writer = batch.write.mode("overwrite")
        target = f"{root}/batch_id={batch_id}"
        if fmt == "json":
            writer.option("lineSep", store.LINE_END).json(target)
        else:
            writer.format(fmt).save(target)
        return True
    finally:
        if not persisted:
            batch.unpersist()


def ingest_nonempty_batches(
    records: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Ingest that gives each micro-batch with surviving posts its own folder, named for its id."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_dir(batch, out_path, batch_id)

    writer = ingest_rows(records).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return run(with_trigger(writer, trigger).start(), trigger)


#: Columns of the posts that ``ingest_with_late_side_output`` writes to the side.
LATE_SCHEMA = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, created_at STRING, broker_ts TIMESTAMP, lag_seconds BIGINT"
)


def ingest_with_late_side_output(
    records: DataFrame,
    out_path: str,
    side_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    late_after_seconds: int = 3600,
) -> StreamingQuery:
    """Ingest to ``out_path`` and also write posts that reached the broker late to ``side_path``.

    Both outputs are written per micro-batch into folders named for the batch
    id, so a replay replaces rather than repeats them.
    """
    classified = M.classify_records(records, keep=[*RECORD_KEY, "broker_ts"], with_value=False, with_fields=True)
    kept = M.dedupe_records(classified).where(F.col("outcome") == "kept")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch_dir(M.strip_emoji(batch).select(*POST_COLUMNS), out_path, batch_id, persisted=True)
            late = R.late_posts(batch, late_after_seconds)
            write_batch_dir(late, side_path, batch_id, fmt="parquet", persisted=True)
        finally:
            batch.unpersist()

    writer = kept.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return run(with_trigger(writer, trigger).start(), trigger)


def window_counts_stream(
    records: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    window: str = "5 minutes",
) -> StreamingQuery:
    """Valid posts per aligned window of broker time, updated every micro-batch.

    Window counts live in checkpointed state (one small row per window), so a
    record arriving out of broker-time order still counts in its own window.
    Each batch writes the windows it changed to its own folder; the latest
    value per window is the count (``read_window_counts``).
    """
    classified = M.classify_records(records, keep=[*RECORD_KEY, "broker_ts"], with_value=False)
    kept = M.dedupe_records(classified).where(F.col("outcome") == "kept")
    counts = kept.groupBy(F.window("broker_ts", window)).agg(F.count(F.lit(1)).alias("posts"))
    rows = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "posts"
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_dir(batch.withColumn("batch", F.lit(batch_id)), out_path, batch_id, fmt="parquet")

    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
    )
    return run(with_trigger(writer, trigger).start(), trigger)


def read_window_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current count of every window: its value from the latest batch that changed it."""
    schema = "window_start TIMESTAMP, window_end TIMESTAMP, posts BIGINT, batch INT"
    updates = store.read_if_written(spark, out_path, schema)
    latest = updates.groupBy("window_start").agg(
        F.max_by(F.struct("window_end", "posts"), F.col("batch")).alias("_v")
    )
    return latest.select("window_start", "_v.window_end", "_v.posts")


def dedupe_stream(records: DataFrame, out_path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Pass each record identity on once, however far apart its copies arrive."""
    writer = (
        M.dedupe_records(records)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return run(with_trigger(writer, trigger).start(), trigger)


def topic_stream_from_latest(spark: SparkSession, src, checkpoint: str) -> DataFrame:
    """A topic stream that, on its first start, skips the records already in the topic.

    Kafka does this itself with ``startingOffsets=latest``. For a Parquet
    topic the latest offset of every partition is recorded beside the
    checkpoint at the first start, and only later offsets pass; a restart
    reuses the recorded offsets. Partitions first seen later start at their
    beginning. The recorded table has one row per topic partition.
    """
    from postline.sources.topic import TopicSource, subscribe_topic

    if src.fmt == "kafka":
        return subscribe_topic(spark, src)
    marker = f"{checkpoint.rstrip('/')}-start-offsets"
    if not store.path_exists(spark, marker):
        existing = spark.read.schema(subscribe_topic(spark, src).schema).parquet(src.location)
        existing.groupBy("topic", "kafka_partition").agg(
            F.max("kafka_offset").alias("start_offset")
        ).write.parquet(marker)
    start = spark.read.parquet(marker)
    stream = subscribe_topic(spark, TopicSource("parquet", src.location, max_per_trigger=src.max_per_trigger))
    joined = stream.join(F.broadcast(start), ["topic", "kafka_partition"], "left")
    passed = joined.where(F.col("start_offset").isNull() | (F.col("kafka_offset") > F.col("start_offset")))
    return passed.drop("start_offset")


# --- feed file streams ------------------------------------------------------


def read_feed_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed feed files as a stream of ``file_name, landed_at, line_no, value``.

    Files are taken oldest first by the time they became visible, one per
    trigger by default; a file that lands late is still read once. Each file
    is read whole and split on LF so lines keep their numbers.
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .load(landing)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("_content"),
        )
    )
    body = F.regexp_replace(F.col("_content"), r"\n\z", "")
    lines = files.where(F.length("_content") > 0).select(
        "file_name", "landed_at", F.posexplode(F.split(body, "\n", -1)).alias("_pos", "value")
    )
    return lines.select(
        "file_name",
        "landed_at",
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        message_text(F.col("value")).alias("value"),
    )


def read_feed_lines_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed feed files as a stream of messages (``value``), read in parallel line splits.

    For jobs that need no line numbers; files are taken oldest first, one per
    trigger by default, and a late file is still read once.
    """
    lines = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .load(landing)
    )
    return lines.select(message_text(F.col("value")).alias("value"))


def feed_ingest_stream(
    spark: SparkSession,
    landing: str,
    store_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Landed feed files to clean posts in the store, one file per trigger.

    Feed lines carry no record identity, so equal lines give equal rows.
    """
    lines = drop_keepalives(read_feed_lines_stream(spark, landing))
    posts = M.strip_emoji(M.parsed_posts(lines, keep=[])).select(*POST_COLUMNS)
    writer = (
        posts.writeStream.format("json")
        .option("path", store_path)
        .option("checkpointLocation", checkpoint)
        .option("lineSep", store.LINE_END)
    )
    with quick_local_logs(spark, store_path, checkpoint):
        return run(with_trigger(writer, trigger).start(), trigger)


FEED_ORDER = ("landed_at", "file_name", "line_no")


#: So many messages of a micro-batch are sorted in one task when they are numbered.
RANGE_ROWS = 50_000

LEDGER_SCHEMA = "batch_id BIGINT, first_key BIGINT, rows BIGINT"


def _first_key(spark: SparkSession, ledger: str, batch_id: int) -> tuple[int, bool]:
    """A micro-batch's first key, and whether the ledger holds it already."""
    entries = store.read_if_written(spark, ledger, LEDGER_SCHEMA)
    own, last = entries.agg(
        F.min(F.when(F.col("batch_id") == batch_id, F.col("first_key"))),
        F.max(F.when(F.col("batch_id") < batch_id, F.col("first_key") + F.col("rows") - 1)),
    ).first()
    return (own, True) if own is not None else ((last or 0) + 1, False)


def publish_stream(
    spark: SparkSession,
    landing: str,
    terms: list[str],
    topic_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    send: Callable[[DataFrame, str], None] | None = None,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Number tracked feed messages as files land and send them as ``key, value`` records.

    Each micro-batch records its first key and row count under its batch id
    in a ledger beside the checkpoint. A batch's first key comes from the
    entries of lower ids only, so a replayed batch re-sends the same keys
    and a new batch never reuses one. By default records go to a Parquet
    topic folder, one sub-folder per batch; ``send`` can publish elsewhere.
    """
    if not [t for t in terms if t.split()]:
        raise ValueError("no active tracked term")
    lines = drop_keepalives(read_feed_stream(spark, landing, files_per_trigger))
    ledger = f"{checkpoint.rstrip('/')}-ledger"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        first, recorded = _first_key(spark, ledger, batch_id)
        tracked = track_terms(batch, terms).persist()
        try:
            n = tracked.count()
            numbered = number_rows(tracked, FEED_ORDER, start=first, ranges=-(-n // RANGE_ROWS) or 1, out="_seq")
            records = numbered.select(F.col("_seq").cast("string").alias("key"), "value")
            if send is not None:
                send(records, f"{topic_path}/batch_id={batch_id}")
            elif n:
                records.write.mode("overwrite").parquet(f"{topic_path}/batch_id={batch_id}")
            if not recorded:
                spark.createDataFrame([(batch_id, first, n)], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger)
        finally:
            tracked.unpersist()

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return run(with_trigger(writer, trigger).start(), trigger)


def progress_metrics(query: StreamingQuery) -> list[dict]:
    """Per micro-batch ``batch_id, read, kept, rejected`` from a query's recent progress."""
    out = []
    for p in query.recentProgress:
        observed = p.observedMetrics or {}
        m, topic = observed.get("ingest"), observed.get("topic")
        if m is None or topic is None:
            continue
        out.append(
            {"batch_id": p.batchId, "read": int(topic["read"]), "kept": int(m["kept"]), "rejected": int(m["rejected"])}
        )
    return out
