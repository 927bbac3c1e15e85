"""Reading corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.sources.store import new_work_dir

#: So many ids at most are sent whole to every executor, where they take about 100 MB.
SENT_IDS = 2_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of the folder that holds the corpus."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This cuts the lineage: if an executor is lost later, its tasks read these
    files instead of computing everything before them again. ``options`` go to the Parquet writer.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few_sent(ids: DataFrame) -> DataFrame:
    """The one-column table ``ids``, sent to every executor in joins if its count allows it.

    Larger tables are left to Spark, which then shuffles both sides of the join.
    """
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids
