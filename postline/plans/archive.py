"""Jobs that keep one current row per post or author, and follow replies and retweets.

Each job takes the folder of input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.operators import archive as A
from postline.operators import graphs as G
from postline.operators import messages as M
from postline.operators import reports as R
from postline.plans.ingest import topic_records
from postline.schema import RECORD_KEY
from postline.sources import store
from postline.sources.keyed import KeyedStore
from postline.sources.offsets import OffsetLedger


def _halves(records: DataFrame) -> list[DataFrame]:
    """Two batches cut by broker time, the later one first."""
    cut = F.lit(records.agg(F.percentile_approx("broker_ts", 0.5)).first()[0])
    return [records.where(F.col("broker_ts") > cut), records.where(F.col("broker_ts") <= cut)]


def archive_store(spark: SparkSession, path: str) -> KeyedStore:
    """The stored archive of posts at ``path``."""
    return KeyedStore(spark, path, "post_id", A.ARCHIVE_COLUMNS)


def post_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every post that wasn't deleted, merged into a stored archive in two batches."""
    archive = archive_store(spark, store.new_work_dir(spark, "post-archive"))
    for number, batch in enumerate(_halves(topic_records(spark, folder))):
        archive.merge(A.archive_changes(batch), number)
    archive.compact()
    return archive.rows()


class ProfileStore:
    """Stored author profiles, and the offsets of the records that are in them."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedStore(spark, f"{path}/profiles", "user_id", ("name", "followers_count", "friends_count", "last_seen"), ("posts",))
        self.ledger = OffsetLedger(spark, f"{path}/offsets")

    def merge(self, records: DataFrame, number: int) -> None:
        """Merge a batch of topic records; records that an earlier batch had don't count again."""
        new = self.ledger.unseen(records, number)
        posts = M.valid_posts(new, keep=[*RECORD_KEY, "broker_ts"], extra=R.AUTHOR_ID)
        self.table.merge(R.author_profiles(posts).withColumnRenamed("_order", "at"), number)
        self.ledger.add(records, number)


def author_latest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One current profile per author, merged into a stored table in two batches."""
    profiles = ProfileStore(spark, store.new_work_dir(spark, "author-profiles"))
    for number, batch in enumerate(_halves(topic_records(spark, folder))):
        profiles.merge(batch, number)
    return profiles.table.rows()


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """The thread, depth and thread size of every post."""
    return G.reply_threads(A.reply_links(topic_records(spark, folder)))


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Authors scored by who retweets them."""
    return G.influence(A.retweet_edges(topic_records(spark, folder)))


def retweet_share_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of arrival, how many valid posts are retweets."""
    return A.retweet_share(topic_records(spark, folder))
