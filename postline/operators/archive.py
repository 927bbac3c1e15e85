"""Posts by their own id: versions, deletions, and who answers and retweets whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions import json as J
from postline.functions.text import created_at_timestamp, strip_emoji
from postline.operators import messages as M
from postline.operators.reports import utc_day
from postline.schema import RECORD_KEY

ARCHIVE_COLUMNS = (
    "user_id", "created_ts", "lang", "text", "reply_to_post_id", "retweet_of_post_id", "retweet_count", "reply_count"
)

_LINKS = {
    "post_id": lambda j: J.integer_id(j, "$.id"),
    "user_id": lambda j: J.integer_id(j, "$.user.id"),
    "reply_to_post_id": lambda j: J.integer_id(j, "$.in_reply_to_status_id"),
    "retweet_of_post_id": lambda j: J.integer_id(j, "$.retweeted_status.id"),
    "lang": lambda j: J.string_field(j, "$.lang"),
    "full_text": lambda j: J.string_field(j, "$.extended_tweet.full_text"),
    "deleted_id": lambda j: J.integer_id(j, "$.delete.status.id"),
}
_ORDER = ("broker_ts", *RECORD_KEY)


def archive_changes(records: DataFrame) -> DataFrame:
    """What each record changes in an archive of posts: a version of a post, or its deletion.

    Gives ``post_id``, ``ARCHIVE_COLUMNS``, ``at`` (the order of versions) and ``gone``. Valid posts without
    an integer id change nothing. Texts are whole where the message holds them whole.
    """
    messages = M.parse_messages(M.drop_empty(records.select(*_ORDER, "value")))
    read = M.flatten_posts(messages, _ORDER, _LINKS)
    text = strip_emoji(F.coalesce("full_text", "text"))
    values = {"created_ts": created_at_timestamp(F.col("created_at")), "text": text}
    version = F.struct("post_id", *[values.get(c, F.col(c)).alias(c) for c in ARCHIVE_COLUMNS], F.struct(*_ORDER).alias("at"), F.lit(False).alias("gone"))
    blank = read.select(version.alias("v")).schema["v"].dataType
    nothing = [F.lit(None).cast(blank[c].dataType).alias(c) for c in (*ARCHIVE_COLUMNS, "at")]
    deletion = F.struct(F.col("deleted_id").alias("post_id"), *nothing, F.lit(True).alias("gone"))
    # One message can hold both, and is parsed once for both.
    changes = F.array(F.when(M.all_present(), version), F.when(F.col("deleted_id").isNotNull(), deletion))
    return read.select(F.explode(changes).alias("_change")).select("_change.*").where("post_id is not null")


def reply_links(records: DataFrame) -> DataFrame:
    """One row per post: ``post_id`` and ``parent_id``, the post it answers, as its latest record says."""
    links = {name: _LINKS[name] for name in ("post_id", "reply_to_post_id")}
    posts = M.parsed_posts(records, _ORDER, links).where("post_id is not null")
    latest = F.max_by(F.struct("reply_to_post_id"), F.struct(*_ORDER))
    return posts.groupBy("post_id").agg(latest.alias("_l")).select("post_id", F.col("_l.reply_to_post_id").alias("parent_id"))


def retweet_edges(records: DataFrame) -> DataFrame:
    """How often each author (``source``) retweeted each other author (``target``): ``retweets``."""
    authors = {"source": _LINKS["user_id"], "target": lambda j: J.integer_id(j, "$.retweeted_status.user.id")}
    found = M.parsed_posts(records, RECORD_KEY, authors).where("source <> target")
    return found.select(*RECORD_KEY, "source", "target").distinct().groupBy("source", "target").agg(F.count("*").alias("retweets"))


def retweet_share(records: DataFrame) -> DataFrame:
    """Per UTC day of arrival: valid ``posts``, those that are ``retweets``, and ``retweet_share``."""
    embeds = {"retweet": lambda j: F.coalesce(J.json_type(j, "$.retweeted_status").startswith("OBJECT"), F.lit(False))}
    posts = M.parsed_posts(records, [*RECORD_KEY, "broker_ts"], embeds).select(*RECORD_KEY, "broker_ts", "retweet").distinct()
    counts = posts.groupBy(utc_day(F.col("broker_ts")).alias("day")).agg(F.count("*").alias("posts"), F.count_if("retweet").alias("retweets"))
    return counts.withColumn("retweet_share", F.col("retweets") / F.col("posts"))
