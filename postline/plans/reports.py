"""Registered report jobs over the topic, the feed files and the posts table.

Each job takes the folder of input tables and returns a DataFrame. Jobs on
raw records count each record identity (topic, partition, offset) once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.operators import messages as M
from postline.operators import reports as R
from postline.operators import terms as T
from postline.plans.ingest import posts_table, table, topic_records
from postline.schema import POST_COLUMNS, RECORD_KEY


def _terms(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    return T.active_terms(table(spark, folder, "tracked_terms"))


# --- straight from the topic --------------------------------------------


def raw_to_followers_above(spark: SparkSession, folder: str, threshold: int = 100, limit: int = 5) -> DataFrame:
    """From raw records to up to ``limit`` clean posts with more than ``threshold`` followers.

    Qualifying rows are narrowed first; each task then keeps only its first
    ``limit`` distinct records, so the job never shuffles the whole topic.
    """
    posts = M.parsed_posts(topic_records(spark, folder))
    qualifying = posts.where(F.col("followers_count") > F.lit(threshold))
    picked = R.first_k_distinct(qualifying, limit, RECORD_KEY)
    return M.strip_emoji(picked).select(*POST_COLUMNS)


def subscribe_topic_values(spark: SparkSession, folder: str) -> DataFrame:
    """Record identity and value as text, one row per record."""
    return M.dedupe_records(M.record_values(topic_records(spark, folder)))


def drop_empty_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose value is neither NULL nor empty, value unchanged."""
    return M.dedupe_records(M.drop_empty(M.record_values(topic_records(spark, folder))))


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each record's value is one standard JSON value."""
    parsed = M.parse_messages(M.record_values(topic_records(spark, folder)))
    flags = parsed.select(*RECORD_KEY, F.col(M.JSON_COL).isNotNull().alias("parsed"))
    return M.dedupe_records(flags)


def flatten_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The seven post fields of every record, NULL where missing or mistyped."""
    msgs = M.parse_messages(M.record_values(topic_records(spark, folder)))
    return M.dedupe_records(M.flatten_posts(msgs))


def drop_invalid_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose value is a valid post, fields uncleaned."""
    return M.valid_posts(topic_records(spark, folder), clean=False)


def strip_emoji(spark: SparkSession, folder: str) -> DataFrame:
    """Valid posts with emoji removed from text and name."""
    return M.valid_posts(topic_records(spark, folder))


def to_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean post as one compact JSON object in table column order."""
    posts = M.to_json_lines(M.valid_posts(topic_records(spark, folder)))
    return posts.select(*RECORD_KEY, "json")


def track_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records whose message text matches an active tracked term."""
    values = M.record_values(topic_records(spark, folder))
    return M.dedupe_records(T.matched_term_ids(values, _terms(spark, folder)).drop("term_id"))


def validation_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records per validation outcome."""
    classified = M.classify_records(topic_records(spark, folder), with_value=False)
    return M.dedupe_records(classified).groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))


def quarantine_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct rejected record with its value and outcome, written to a quarantine table."""
    from postline.sources import store

    classified = M.classify_records(topic_records(spark, folder))
    rejected = M.dedupe_records(classified.where(F.col("outcome") != "kept"))
    path = store.new_work_dir(spark, "quarantine")
    rejected.write.mode("append").parquet(path)
    return spark.read.parquet(path)


RECORD_COLUMNS = (*RECORD_KEY, "key", "value", "broker_ts", "timestamp_type")

# Reference SQL over the input tables, for checking the jobs above it.
DISTINCT_RECORDS_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, key, value, broker_ts, timestamp_type
FROM topic_records
"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM topic_records
"""

NONEMPTY_VALUES_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM topic_records
WHERE value IS NOT NULL AND length(value) > 0
"""

OFFSET_GAPS_SQL = """
SELECT topic, kafka_partition,
       min(kafka_offset) AS min_offset,
       max(kafka_offset) AS max_offset,
       count(DISTINCT kafka_offset) AS records,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing,
       count(*) - count(DISTINCT kafka_offset) AS repeated_rows
FROM topic_records
GROUP BY topic, kafka_partition
"""

PRODUCER_STARTS_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts FROM topic_records WHERE key = '1'
"""

LATE_FILES_SQL = """
WITH files AS (
  SELECT file_name, min(landed_at) AS landed_at, count(*) AS lines FROM feed_files GROUP BY file_name
)
SELECT f.file_name, f.landed_at, f.lines, count(*) AS overtaken_by
FROM files f JOIN files g ON g.file_name > f.file_name AND g.landed_at < f.landed_at
GROUP BY f.file_name, f.landed_at, f.lines
"""


def dedupe_redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record identity with all its columns."""
    return M.dedupe_records(topic_records(spark, folder).select(*RECORD_COLUMNS))


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, missing offsets and repeated rows, to spot lost or redelivered records."""
    return R.offset_gaps(topic_records(spark, folder))


def producer_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Records keyed exactly "1": where the producer's counter restarted, bounding windows of possibly lost messages."""
    return R.producer_restarts(topic_records(spark, folder))


def created_at_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid post's created_at text as a UTC timestamp, NULL when it is not a date."""
    return R.created_at_ts(M.valid_posts(topic_records(spark, folder), clean=False))


def late_post_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of arrival: valid posts, those that reached the broker over an hour after creation, unreadable times, late share."""
    posts = M.valid_posts(topic_records(spark, folder), keep=[*RECORD_KEY, "broker_ts"], clean=False)
    return R.late_post_share(posts)


def most_retweeted_posts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k distinct valid posts with most retweets, emoji-free, ties by partition then offset."""
    posts = M.parsed_posts(topic_records(spark, folder))
    top = R.most_retweeted(posts, k)
    return M.strip_emoji(top).select(*RECORD_KEY, "rank", "text", "name", "retweet_count")


def approx_distinct_authors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors (user.id) per UTC day of arrival, within about 2% relative error."""
    posts = M.parsed_posts(topic_records(spark, folder), keep=["broker_ts"], extra=R.AUTHOR_ID)
    return R.distinct_authors_per_day(posts)


def approx_heavy_hitter_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Authors writing at least 1% of the distinct valid posts (bots and the like), with their share."""
    posts = M.valid_posts(topic_records(spark, folder), keep=list(RECORD_KEY), clean=False, extra=R.AUTHOR_ID)
    return R.heavy_hitter_authors(posts.select(*RECORD_KEY, "user_id"))


def term_mentions_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Records per active tracked term and UTC day whose message text matches the term."""
    terms = _terms(spark, folder)
    values = topic_records(spark, folder).select(*RECORD_KEY, "broker_ts", "value")
    matches = T.matched_term_ids(values, terms).drop("value")
    return R.term_mentions_per_day(M.dedupe_records(matches), terms)


def feed_filter_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: valid posts, those whose own text matches an active term, and the ratio, to check the feed's filter."""
    terms = [t for _, t in _terms(spark, folder)]
    flag = {"tracked": lambda j: T.is_tracked(j, terms)}
    posts = M.valid_posts(topic_records(spark, folder), keep=[*RECORD_KEY, "broker_ts"], clean=False, extra=flag)
    return R.filter_precision(posts)


# --- over the posts table -------------------------------------------------


def followers_above(spark: SparkSession, folder: str, threshold: int = 100, limit: int = 5) -> DataFrame:
    """Up to ``limit`` posts of the posts table whose author has more than ``threshold`` followers."""
    return R.followers_above(posts_table(spark, folder), threshold, limit)


def retweets_above(spark: SparkSession, folder: str, threshold: int = 50, limit: int = 5) -> DataFrame:
    """Up to ``limit`` posts of the posts table with more than ``threshold`` retweets."""
    return R.retweets_above(posts_table(spark, folder), threshold, limit)


def preview_posts(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Any ``limit`` rows of the posts table, as a first look at stored data."""
    return R.preview(posts_table(spark, folder), limit)


def top_authors_by_posts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k author names with most stored posts, ranked, ties by name."""
    return R.top_authors_by_posts(posts_table(spark, folder), k)


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts per lower-cased hashtag."""
    return R.hashtag_counts(posts_table(spark, folder))


def duplicate_post_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty texts stored at least twice, with post and author counts: reposts, campaigns, bots."""
    return R.duplicate_texts(posts_table(spark, folder))


def posts_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts per UTC hour of creation (NULL hour for unreadable times), for time charts."""
    return R.posts_per_hour(posts_table(spark, folder))


def approx_follower_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of stored follower counts, within 0.0001 rank error."""
    return R.follower_quantiles(posts_table(spark, folder))


def sample_posts(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of the posts table for quick inspection."""
    return R.sample(posts_table(spark, folder), fraction, seed)


# --- feed files -------------------------------------------------------------


def late_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed files overtaken by files with greater names that landed earlier, with how many."""
    return R.late_files(table(spark, folder, "feed_files"))


def hashtag_trends_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag mentions per day of arrival over distinct valid posts."""
    posts = M.valid_posts(topic_records(spark, folder), keep=[*RECORD_KEY, "broker_ts"])
    return R.hashtag_trends(posts)


def author_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Authors posting under more than one (emoji-free) name, with when each name was seen."""
    posts = M.valid_posts(topic_records(spark, folder), keep=[*RECORD_KEY, "broker_ts"], extra=R.AUTHOR_ID)
    return R.name_changes(posts)
