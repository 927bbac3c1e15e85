"""Batch jobs from the topic to the post store and the posts table.

Each job takes the folder that holds the input tables (``topic_records``,
``feed_files``, ``stored_lines``, ``tracked_terms``, one Parquet table each)
and returns a DataFrame. Jobs that write put their output under the shared
work folder named by ``spark.checkpoint.dir``, in a fresh sub-folder per run,
and the DataFrame they return reads that output back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postline.operators import messages as M
from postline.schema import RECORD_KEY
from postline.sources import catalog, store
from postline.sources.topic import read_topic_archive


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic_archive(spark, f"{folder.rstrip('/')}/topic_records.parquet")


def unique_table_name(base: str = "posts") -> str:
    return f"{base}_{uuid.uuid4().hex[:10]}"


def clean_posts(records: DataFrame) -> DataFrame:
    """The seven stored columns of every distinct record that the ingest keeps, emoji removed."""
    return M.posts_only(kept_posts(records))


def kept_posts(records: DataFrame, keep: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Every distinct record that the ingest keeps, with the columns ``keep``; feed notices are no posts."""
    classified = M.classify_records(records, keep=keep, with_value=False, with_fields=True)
    return M.strip_emoji(M.dedupe_records(classified).where(F.col("outcome") == "kept"))


class IngestCounts:
    """Kept and rejected record counts of one ingest run, filled in by its write."""

    def __init__(self) -> None:
        self.kept = 0
        self.rejected = 0


def ingest_records(records: DataFrame, store_path: str) -> IngestCounts:
    """Append the valid posts of ``records`` to the store and count what was rejected.

    One job parses each record once, removes copies, counts kept and rejected
    records with an ``observe`` and writes the kept posts, emoji removed, so
    rejected records leave a trace without a second scan.
    """
    classified = M.classify_records(records, with_value=False, with_fields=True)
    obs = Observation("ingest")
    counted = M.dedupe_records(classified).observe(
        obs,
        F.count_if(F.col("outcome") == "kept").alias("kept"),
        F.count_if(F.col("outcome") != "kept").alias("rejected"),
    )
    kept = M.strip_emoji(counted.where(F.col("outcome") == "kept"))
    store.append_json_lines(kept, store_path)
    metrics = obs.get
    counts = IngestCounts()
    counts.kept = int(metrics.get("kept", 0))
    counts.rejected = int(metrics.get("rejected", 0))
    return counts


def ingest_to_store(spark: SparkSession, folder: str) -> str:
    """Run the batch ingest of ``folder``'s topic records into a fresh store; return its path."""
    path = store.new_work_dir(spark, "store")
    ingest_records(topic_records(spark, folder), path)
    return path


def posts_table(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Ingest the topic into a store, register the external posts table, read it whole."""
    path = ingest_to_store(spark, folder)
    return catalog.recreate_table(spark, path, name or unique_table_name())


# --- registered jobs ------------------------------------------------------


def ingest_topic_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records to the JSON-lines store; returns the stored rows read back."""
    path = store.new_work_dir(spark, "store")
    ingest_records(topic_records(spark, folder), path)
    return store.scan_posts(spark, path)


def recreate_posts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Drop and re-create the external table over the ingested store, then read it whole."""
    path = ingest_to_store(spark, folder)
    name = unique_table_name()
    catalog.recreate_table(spark, path, name)
    return catalog.recreate_table(spark, path, name)


def append_json_lines_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Append the cleaned posts twice to a new folder and read it back: every row twice."""
    path = store.new_work_dir(spark, "appended")
    posts = clean_posts(topic_records(spark, folder))
    store.append_json_lines(posts, path)
    store.append_json_lines(posts, path)
    return store.scan_posts(spark, path)


def read_table_after_append(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table, append a later batch to its store, refresh and read it again.

    The records are split at the median broker time; copies of a record share
    a broker time and so fall on one side.
    """
    records = topic_records(spark, folder)
    cut = records.agg(F.percentile_approx("broker_ts", 0.5).alias("c")).first()["c"]
    path = store.new_work_dir(spark, "store")
    store.append_json_lines(clean_posts(records.where(F.col("broker_ts") <= F.lit(cut))), path)
    name = unique_table_name()
    first = catalog.recreate_table(spark, path, name)
    first.count()
    store.append_json_lines(clean_posts(records.where(F.col("broker_ts") > F.lit(cut))), path)
    return catalog.read_table(spark, name)


def export_posts_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a Parquet snapshot of the posts table and register it by name.

    The export runs twice to show that a re-run replaces the snapshot.
    """
    posts = posts_table(spark, folder)
    name = unique_table_name("posts_snapshot")
    path = store.new_work_dir(spark, "snapshot")
    catalog.export_table(spark, posts, name, path)
    return catalog.export_table(spark, posts, name, path)


def posts_sql_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Caller SQL with named parameters against the refreshed posts table."""
    name = unique_table_name()
    posts_table(spark, folder, name)
    sql = (
        f"SELECT name, count(*) AS posts, max(followers_count) AS followers_count "
        f"FROM {name} WHERE followers_count > :threshold GROUP BY name"
    )
    return catalog.query_table(spark, sql, {"threshold": 100}, tables=(name,))
