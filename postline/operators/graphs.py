"""Work on the graphs that posts and authors form, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.sources.store import new_work_dir

DAMPING = 0.85
#: Rounds go on until the last one added less than this share to every author's score.
SETTLED = 1e-5
#: Steps of the ranking between two written tables.
STEPS = 4


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reply_threads(links: DataFrame) -> DataFrame:
    """The thread of every post: ``root_id``, ``depth`` and ``thread_posts``.

    ``links`` has one row per ``post_id`` with its ``parent_id`` or null. A parent that isn't
    among the posts is a root too. Each round doubles how far every post looks up its
    chain, so a chain of 10,000 replies takes 14 rounds. Posts whose chain runs in
    a circle never arrive and have null in all three columns.
    """
    at = F.coalesce("parent_id", "post_id").alias("at")
    steps = F.when(F.col("parent_id").isNull(), 0).otherwise(1).cast("long").alias("steps")
    first = stored(links.select("post_id", at, steps, F.col("parent_id").isNull().alias("arrived")), "thread-links")
    arrived, looking = first.where("arrived"), first.where("not arrived")
    while True:
        known = arrived.union(looking).select(
            F.col("post_id").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"), F.col("arrived").alias("ends")
        )
        moved = looking.drop("arrived").join(known, "at", "left").select(
            "post_id",
            F.coalesce("next", "at").alias("at"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.coalesce("ends", F.lit(True)).alias("arrived"),
        )
        moved = stored(moved, "thread-round")
        new = moved.where("arrived")
        # The nearest of those still on their way arrive in every round, unless all run in circles.
        if new.isEmpty():
            break
        arrived, looking = arrived.union(new), moved.where("not arrived")
    sizes = arrived.groupBy("at").agg(F.count("*").alias("thread_posts"))
    found = arrived.join(sizes, "at").select("post_id", F.col("at").alias("root_id"), F.col("steps").cast("int").alias("depth"), "thread_posts")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("root_id", "long"), ("depth", "int"), ("thread_posts", "long"))]
    return found.union(looking.select("post_id", *nothing))


def influence(edges: DataFrame) -> DataFrame:
    """Each author's share of attention, where retweets by influential authors weigh more.

    ``edges`` has ``source``, ``target`` and ``retweets``. The score is that of a reader who follows a
    random retweet of the author at hand, and starts again at a random author with a
    chance of 15 %, or if the author retweets nobody. Starting again adds the same to
    every author, so only the walks between are summed up, and scaled to 1 at the end.
    Returns ``user_id``, ``influence``, and the ``retweets`` and ``retweeters`` that the author had.
    """
    edges = stored(edges, "influence-edges")
    given = edges.groupBy("source").agg(F.sum("retweets").alias("given"))
    shares = stored(edges.join(given, "source").select("source", "target", (DAMPING * F.col("retweets") / F.col("given")).alias("share")), "influence-shares")
    authors = edges.select(F.explode(F.array("source", "target")).alias("user_id")).distinct()
    scores = authors.withColumns({"walk": F.lit(1.0), "total": F.lit(1.0)})
    while True:
        for _ in range(STEPS):
            passed = shares.join(scores.select(F.col("user_id").alias("source"), "walk"), "source")
            arriving = passed.groupBy(F.col("target").alias("user_id")).agg(F.sum(F.col("share") * F.col("walk")).alias("arriving"))
            walk = F.coalesce("arriving", F.lit(0.0))
            scores = scores.join(arriving, "user_id", "left").select("user_id", walk.alias("walk"), (F.col("total") + walk).alias("total"))
        scores = stored(scores, "influence-scores")
        left = scores.agg(F.max(F.col("walk") / F.col("total"))).first()[0]
        if left is None or left < SETTLED:
            break
    whole = scores.agg(F.sum("total")).first()[0]
    received = edges.groupBy(F.col("target").alias("user_id")).agg(F.sum("retweets").alias("retweets"), F.count("*").alias("retweeters"))
    return scores.join(received, "user_id", "left").select(
        "user_id", (F.col("total") / F.lit(whole)).alias("influence"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("retweets", "retweeters")],
    )
