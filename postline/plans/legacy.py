"""Registered jobs over the legacy post store and the landed feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postline.operators import legacy as L
from postline.operators import terms as T
from postline.operators.numbering import sequence_keys as number_keys
from postline.plans.ingest import clean_posts, table, topic_records
from postline.schema import POST_COLUMNS
from postline.sources import catalog, store
from postline.sources.feed import drop_keepalives, feed_messages
from postline.sources.topic import publish_topic

FEED_ORDER = ("landed_at", "file_name", "line_no")


def store_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "stored_lines")


def scan_legacy_store(spark: SparkSession, folder: str) -> DataFrame:
    return L.scan_lines(store_lines(spark, folder))


def legacy_store_line_status(spark: SparkSession, folder: str) -> DataFrame:
    return L.line_status_counts(store_lines(spark, folder))


def migrate_lines(spark: SparkSession, lines: DataFrame, new_store: str, quarantine: str) -> dict[str, int]:
    """Write readable lines to ``new_store`` and other non-blank lines, raw, to ``quarantine``.

    The line statuses are computed and persisted to the shared work folder
    once, so both writes and the counts read the same classification.
    """
    statused = L.with_line_status(lines)
    staged_path = store.new_work_dir(spark, "migrate-staged")
    obs = Observation("migrate")
    statused.observe(
        obs,
        F.count_if(F.col("status") == "readable").alias("kept"),
        F.count_if(~F.col("status").isin("readable", "blank")).alias("quarantined"),
        F.count_if(F.col("status") == "blank").alias("blank"),
    ).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    store.append_json_lines(staged.where(F.col("status") == "readable"), new_store)
    bad = staged.where(~F.col("status").isin("readable", "blank"))
    bad.select("file_name", "line_no", "line", "status").write.mode("append").parquet(quarantine)
    return {k: int(v) for k, v in obs.get.items()}


def migrate_legacy_store(spark: SparkSession, folder: str) -> DataFrame:
    """Readable legacy rows moved into a UTF-8 store, values unchanged; the rest quarantined."""
    new_store = store.new_work_dir(spark, "migrated")
    quarantine = store.new_work_dir(spark, "legacy-quarantine")
    migrate_lines(spark, store_lines(spark, folder), new_store, quarantine)
    return store.scan_posts(spark, new_store)


def backfill_legacy_into_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One posts table over the readable legacy rows plus the ingested topic posts."""
    path = store.new_work_dir(spark, "backfill")
    readable = L.with_line_status(store_lines(spark, folder)).where(F.col("status") == "readable")
    combined = readable.select(*POST_COLUMNS).unionByName(clean_posts(topic_records(spark, folder)))
    store.append_json_lines(combined, path)
    name = f"posts_backfill_{path.rsplit('-', 1)[-1]}"
    return catalog.recreate_table(spark, path, name)


# --- feed files -------------------------------------------------------------


def feed_messages_of(spark: SparkSession, folder: str) -> DataFrame:
    return drop_keepalives(feed_messages(table(spark, folder, "feed_files")))


# Reference SQL: the numbering of non-empty feed messages in arrival order.
FEED_KEYS_SQL = r"""
SELECT file_name, line_no,
       CAST(row_number() OVER (ORDER BY landed_at, file_name, line_no) AS VARCHAR) AS key
FROM feed_files
WHERE length(regexp_replace(value, '\r$', '')) > 0
"""


def sequence_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty feed messages numbered from 1 in (landed_at, file_name, line_no) order."""
    numbered = number_keys(feed_messages_of(spark, folder).select(*FEED_ORDER), FEED_ORDER)
    return numbered.select("file_name", "line_no", "key")


def publish_feed_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Number the tracked feed messages in arrival order and publish them as topic records."""
    terms = [t for _, t in T.active_terms(table(spark, folder, "tracked_terms"))]
    tracked = T.track_terms(feed_messages_of(spark, folder), terms)
    records = number_keys(tracked, FEED_ORDER).select("key", "value")
    target = store.new_work_dir(spark, "topic")
    publish_topic(records, "parquet", target)
    return spark.read.parquet(target)
