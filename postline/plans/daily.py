"""The posts table stored by day of arrival, so that one day can be replaced alone."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.operators.reports import utc_day
from postline.plans.ingest import kept_posts
from postline.schema import POST_COLUMNS, POST_DDL, RECORD_KEY

DAY = datetime.timedelta(days=1)


def daily_posts(records: DataFrame) -> DataFrame:
    """Stored posts of topic records, with ``day``, the UTC date of their arrival."""
    posts = kept_posts(records, [*RECORD_KEY, "broker_ts"])
    return posts.select(*POST_COLUMNS, utc_day(F.col("broker_ts")).alias("day"))


def create_daily_table(spark: SparkSession, name: str, path: str) -> None:
    """An empty posts table at ``path`` with one folder per day."""
    spark.sql(f"CREATE TABLE {name} ({POST_DDL}, day DATE) USING parquet PARTITIONED BY (day) LOCATION '{path}'")


def append_days(posts: DataFrame, name: str) -> None:
    """Add posts to their days. Each task writes few days, as rows are dealt by day and text."""
    posts.repartition("day", F.pmod(F.xxhash64("text"), F.lit(8))).select(*POST_COLUMNS, "day").write.mode("append").insertInto(name)


def reingest_day(spark: SparkSession, name: str, records: DataFrame, day: datetime.date) -> DataFrame:
    """Replace what the table holds for ``day`` by that day's topic records, and read the table.

    Only the day's records are read, and only its folder is written, even if no post is
    left for it. Running this again gives the same table.
    """
    start = datetime.datetime.combine(day, datetime.time(), datetime.timezone.utc)
    of_day = records.where((F.col("broker_ts") >= F.lit(start)) & (F.col("broker_ts") < F.lit(start + DAY)))
    columns = ", ".join(POST_COLUMNS)
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION (day = DATE'{day.isoformat()}') SELECT {columns} FROM {{posts}}",
        posts=daily_posts(of_day),
    )
    spark.catalog.refreshTable(name)
    return spark.table(name).select("day", *POST_COLUMNS)
