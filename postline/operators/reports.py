"""Reports over stored posts and raw topic records.

Aggregations use built-in aggregate functions, which combine map-side before
the shuffle, so a single author holding a large share of the posts does not
overload one task. Day and hour buckets are computed from epoch seconds and
are therefore UTC whatever the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postline.functions import json as J
from postline.functions.text import created_at_timestamp, hashtags
from postline.schema import POST_COLUMNS, RECORD_KEY


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


# Readers of author fields that only some reports need.
AUTHOR_ID = {"user_id": lambda j: J.integer_id(j, "$.user.id")}


# --- limits and rankings -------------------------------------------------


def above(df: DataFrame, column: str, threshold: int, limit: int | None = 5) -> DataFrame:
    """Up to ``limit`` rows with ``column`` strictly above ``threshold``; NULL never qualifies.

    Any qualifying rows are a correct answer; ``limit=None`` returns them all.
    """
    out = df.where(F.col(column) > F.lit(threshold))
    return out if limit is None else out.limit(limit)


def preview(df: DataFrame, limit: int | None = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any ``limit`` rows, as a first look; no order is implied unless ``order_by`` is given."""
    return _limited(df, limit, order_by)


def _limited(df: DataFrame, limit: int | None, order_by: Sequence[str] | None) -> DataFrame:
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df if limit is None else df.limit(limit)


def followers_above(
    posts: DataFrame, threshold: int = 100, n: int | None = 5, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Up to ``n`` posts whose author has strictly more than ``threshold`` followers.

    Rows are posts, not distinct authors. ``order_by`` makes the answer
    repeatable (a top-n instead of any n); ``n=None`` returns every match.
    """
    return _limited(posts.where(F.col("followers_count") > F.lit(threshold)), n, order_by)


def retweets_above(
    posts: DataFrame, threshold: int = 50, n: int | None = 5, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Up to ``n`` posts with strictly more than ``threshold`` retweets; see ``followers_above``."""
    return _limited(posts.where(F.col("retweet_count") > F.lit(threshold)), n, order_by)


def first_k_distinct(df: DataFrame, k: int, keys: Sequence[str]) -> DataFrame:
    """Any ``k`` rows that are distinct in ``keys``, without shuffling the input.

    Each task keeps the first ``k`` distinct rows it meets (copies of a record
    are equal, so which copy survives does not matter) and stops reading; only
    those few rows per task are shuffled to remove copies met by two tasks.
    """
    keys = list(keys)

    def local(batches):
        kept = None
        for pdf in batches:
            kept = pdf if kept is None else pd.concat([kept, pdf], ignore_index=True)
            kept = kept.drop_duplicates(subset=keys).head(k)
            if len(kept) >= k:
                break
        if kept is not None and len(kept):
            yield kept

    return df.mapInPandas(local, df.schema).distinct().limit(k)


def top_k_distinct(df: DataFrame, k: int, order: Sequence[tuple[str, bool]], keys: Sequence[str]) -> DataFrame:
    """The ``k`` first rows in ``order`` ((column, ascending) pairs), one per distinct ``keys``.

    ``order`` must end with the key columns so ties are broken the same way
    everywhere. Every task keeps its own top ``k`` distinct rows; a record in
    the global top ``k`` is in the top ``k`` of every task that holds a copy,
    so merging those few rows is exact and the input is never shuffled.
    """
    keys = list(keys)
    cols = [c for c, _ in order]
    asc = [a for _, a in order]

    def local(batches):
        best = None
        for pdf in batches:
            best = pdf if best is None else pd.concat([best, pdf], ignore_index=True)
            best = (
                best.drop_duplicates(subset=keys)
                .sort_values(cols, ascending=asc, kind="mergesort")
                .head(k)
            )
        if best is not None and len(best):
            yield best

    candidates = df.mapInPandas(local, df.schema).distinct()
    sort_cols = [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in order]
    return candidates.orderBy(*sort_cols).limit(k)


def with_rank(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Number a small, already limited result 1..n in ``order``."""
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_authors_by_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` author names with the most posts; ties by name in code-point order."""
    counts = posts.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("posts"))
    order = [F.col("posts").desc(), F.col("name").asc()]
    top = counts.orderBy(*order).limit(k)
    return with_rank(top, order).select("rank", "name", "posts")


def most_retweeted(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` distinct records with most retweets; ties by partition then offset."""
    narrow = posts.select(*RECORD_KEY, "retweet_count", "text", "name")
    order = [("retweet_count", False), ("kafka_partition", True), ("kafka_offset", True), ("topic", True)]
    top = top_k_distinct(narrow, k, order, RECORD_KEY)
    ranked = with_rank(
        top, [F.col("retweet_count").desc(), F.col("kafka_partition"), F.col("kafka_offset"), F.col("topic")]
    )
    return ranked.select(*RECORD_KEY, "rank", "text", "name", "retweet_count")


# --- counts over stored posts -------------------------------------------


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Posts per lower-cased hashtag; a post counts once per tag however often it repeats it."""
    tags = posts.select(F.explode(hashtags(F.col("text"))).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))


def duplicate_texts(posts: DataFrame) -> DataFrame:
    """Non-empty texts held by at least two posts, with their post and distinct-name counts."""
    grouped = posts.where(F.length("text") > 0).groupBy("text")
    out = grouped.agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("name").alias("authors"))
    return out.where(F.col("posts") >= 2)


def posts_per_hour(posts: DataFrame) -> DataFrame:
    """Posts per UTC hour of creation; unreadable times count under a NULL hour."""
    hour = utc_hour(created_at_timestamp(F.col("created_at")))
    return posts.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("posts"))


def follower_quantiles(posts: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate follower-count quantiles; rank error is at most 1/``accuracy`` of the rows."""
    qs = [float(q) for q in quantiles]
    est = posts.agg(F.percentile_approx("followers_count", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias("followers_count"))
    return est.select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("followers_count").cast("int")
    )


def sample(posts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``; the same seed gives the same rows.

    A hash of the row, the seed and the number of the copy decides, so the sample
    doesn't depend on how the rows are stored or split.
    """
    columns = posts.columns
    copies = posts.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    row = F.xxhash64(F.lit(seed), *columns)
    draw = lambda k: F.pmod(F.xxhash64(row, k), F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40)))
    kept = F.filter(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")), draw)
    return copies.select(*columns, F.explode(kept).alias("_copy")).drop("_copy")


# --- reports over raw records -------------------------------------------


def created_at_ts(posts: DataFrame) -> DataFrame:
    """Record identity, ``created_at`` text and its parsed UTC timestamp (NULL when unreadable)."""
    return posts.select(*RECORD_KEY, "created_at", created_at_timestamp(F.col("created_at")).alias("created_ts"))


def late_post_share(posts: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of arrival: posts, late posts, unreadable times and the late share.

    ``posts`` holds one row per distinct record with ``broker_ts``.
    """
    created = created_at_timestamp(F.col("created_at"))
    lag = F.unix_micros(F.col("broker_ts")) - F.unix_micros(created)
    flagged = posts.select(
        utc_day(F.col("broker_ts")).alias("day"),
        F.coalesce(lag > F.lit(late_after_seconds * 1_000_000), F.lit(False)).alias("_late"),
        created.isNull().alias("_unparsed"),
    )
    out = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if("_late").alias("late_posts"),
        F.count_if("_unparsed").alias("unparsed"),
    )
    return out.withColumn("late_share", F.col("late_posts") / F.col("posts"))


def late_posts(posts: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Posts created more than ``late_after_seconds`` before they reached the broker.

    ``lag_seconds`` is the whole seconds between the two, rounded down.
    """
    created = created_at_timestamp(F.col("created_at"))
    lag_micros = F.unix_micros(F.col("broker_ts")) - F.unix_micros(created)
    out = posts.select(
        *RECORD_KEY,
        "created_at",
        "broker_ts",
        F.floor(lag_micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
        (lag_micros > F.lit(late_after_seconds * 1_000_000)).alias("_late"),
    )
    return out.where("_late").drop("_late")


def distinct_authors_per_day(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per UTC day of arrival (HyperLogLog++, relative error ``rsd``).

    Copies of a record share author and day, so they need not be removed first.
    """
    return (
        posts.where(F.col("user_id").isNotNull())
        .groupBy(utc_day(F.col("broker_ts")).alias("day"))
        .agg(F.approx_count_distinct("user_id", rsd=rsd).alias("authors"))
    )


def heavy_hitter_authors(posts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Authors writing at least ``min_share`` of the distinct posts, with their exact share.

    Counting per author combines map-side, so a bot holding a large share
    costs no more than any other author. The grand total is a one-row
    aggregate broadcast back for the division.
    """
    authored = posts.where(F.col("user_id").isNotNull())
    per_author = authored.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    total = authored.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    shares = per_author.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    out = shares.select("user_id", (F.col("_n") / F.col("_total")).alias("share"))
    return out.where(F.col("share") >= F.lit(min_share))


def author_profiles(posts: DataFrame) -> DataFrame:
    """One profile per author id from a batch of distinct valid posts.

    The latest record (greatest broker time, then partition, then offset)
    gives name and counts; ``posts`` counts the author's records.
    """
    authored = posts.where(F.col("user_id").isNotNull())
    order = F.struct("broker_ts", "kafka_partition", "kafka_offset")
    latest = F.struct(
        F.col("name"), F.col("followers_count"), F.col("friends_count"), F.col("broker_ts").alias("last_seen")
    )
    out = authored.groupBy("user_id").agg(
        F.max_by(latest, order).alias("_p"), F.max(order).alias("_order"), F.count(F.lit(1)).alias("posts")
    )
    return out.select("user_id", "_p.*", "posts", "_order")


def term_mentions_per_day(matches: DataFrame, terms: Sequence[tuple[int, str]]) -> DataFrame:
    """Records per (term_id, UTC day) from one row per (record, matched term)."""
    spark = matches.sparkSession
    names = spark.createDataFrame(list(terms), "term_id BIGINT, term STRING")
    counts = matches.groupBy("term_id", utc_day(F.col("broker_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return counts.join(F.broadcast(names), "term_id").select("term_id", "day", "term", "records")


def filter_precision(flagged: DataFrame) -> DataFrame:
    """Per UTC day: valid posts, those mentioning an active term, and their ratio."""
    out = flagged.groupBy(utc_day(F.col("broker_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("tracked").alias("tracked")
    )
    return out.withColumn("precision", F.col("tracked") / F.col("posts"))


# --- topic health ---------------------------------------------------------


def producer_restarts(records: DataFrame) -> DataFrame:
    """Records whose key is exactly ``"1"``: the producer's counter started again."""
    return records.where(F.col("key") == "1").select(*RECORD_KEY, "broker_ts").distinct()


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, missing offsets and repeated rows."""
    out = records.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.count_distinct("kafka_offset").alias("records"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return out.select(
        "topic",
        "kafka_partition",
        "min_offset",
        "max_offset",
        "records",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("_rows") - F.col("records")).alias("repeated_rows"),
    )


def late_files(lines: DataFrame, group_rows: int = 100_000) -> DataFrame:
    """Landed files overtaken by files with greater names that landed earlier, with how many.

    Counting, for every file, the files with a greater name and an earlier
    landing is a two-dimensional dominance count, done without comparing all
    pairs. Files are numbered by name (``p``) and by landing time, ties by
    name (``q``), and cut into name strips ``s`` and landing blocks ``L`` of
    at most ``group_rows`` files each. For a file f the overtaking files are:

    * those in higher strips and earlier blocks, from a strip-by-block count
      table (one cell per strip and block, so its size is bounded by the
      group size chosen);
    * those in higher strips and f's own block, counted inside the block;
    * those in f's own strip with a greater name, counted inside the strip.

    The two in-group counts sweep a group of bounded size with a Fenwick tree
    in an Arrow-batched task.
    """
    import numpy as np

    from postline.operators.numbering import number_rows

    spark = lines.sparkSession
    files = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"))
    g = int(group_rows)
    ranked = number_rows(files, ["file_name"], start=0, out="p")
    ranked = number_rows(ranked, ["landed_at", "file_name"], start=0, out="q")
    ranked = ranked.withColumns(
        {"s": (F.col("p") / F.lit(g)).cast("long"), "L": (F.col("q") / F.lit(g)).cast("long")}
    )
    cells = ranked.groupBy("s", "L").count().collect()
    strips = 1 + max((r["s"] for r in cells), default=0)
    blocks = 1 + max((r["L"] for r in cells), default=0)
    grid = np.zeros((strips, blocks), dtype=np.int64)
    for r in cells:
        grid[r["s"], r["L"]] = r["count"]
    # above[s, L]: files in strips > s and blocks < L.
    higher = np.cumsum(grid[::-1], axis=0)[::-1]
    higher = np.vstack([higher[1:], np.zeros((1, blocks), dtype=np.int64)])
    earlier = np.cumsum(higher, axis=1)
    earlier = np.hstack([np.zeros((strips, 1), dtype=np.int64), earlier[:, :-1]])
    table = [(int(s_), int(l_), int(earlier[s_, l_])) for s_ in range(strips) for l_ in range(blocks)]
    across = spark.createDataFrame(table, "s BIGINT, L BIGINT, across BIGINT")

    def count_earlier_greater(order, value, size):
        """For each row, how many rows earlier in ``order`` have a greater ``value`` (0..size-1)."""
        tree = np.zeros(size + 1, dtype=np.int64)
        seen = 0
        out = np.zeros(len(order), dtype=np.int64)
        for i in np.argsort(order.to_numpy(), kind="stable"):
            v = int(value.iat[i]) + 1
            le, j = 0, v
            while j > 0:
                le += tree[j]
                j -= j & -j
            out[i] = seen - le
            j = v
            while j <= size:
                tree[j] += 1
                j += j & -j
            seen += 1
        return out.tolist()

    def in_block(pdf: pd.DataFrame) -> pd.DataFrame:
        cnt = count_earlier_greater(pdf["q"], pdf["s"], strips)
        return pd.DataFrame({"file_name": pdf["file_name"], "in_block": cnt})

    def in_strip(pdf: pd.DataFrame) -> pd.DataFrame:
        local = pdf["p"] - pdf["p"].min()
        cnt = count_earlier_greater(pdf["q"], local, int(local.max()) + 1)
        return pd.DataFrame({"file_name": pdf["file_name"], "in_strip": cnt})

    keyed = ranked.select("file_name", "landed_at", "lines", "p", "q", "s", "L")
    by_block = keyed.groupBy("L").applyInPandas(in_block, "file_name string, in_block long")
    by_strip = keyed.groupBy("s").applyInPandas(in_strip, "file_name string, in_strip long")
    total = (
        keyed.join(F.broadcast(across), ["s", "L"])
        .join(by_block, "file_name")
        .join(by_strip, "file_name")
        .select(
            "file_name",
            "landed_at",
            "lines",
            (F.col("across") + F.col("in_block") + F.col("in_strip")).alias("overtaken_by"),
        )
    )
    return total.where(F.col("overtaken_by") > 0)


def hashtag_trends(posts: DataFrame) -> DataFrame:
    """Posts per (UTC day of arrival, lower-cased hashtag); a post counts once per tag."""
    tagged = posts.select(utc_day(F.col("broker_ts")).alias("day"), F.explode(hashtags(F.col("text"))).alias("tag"))
    return tagged.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("posts"))


def name_changes(posts: DataFrame) -> DataFrame:
    """Authors seen under more than one name, one row per (author, name) with its time span.

    Rows are first reduced to one per (author, name), so the window that
    counts an author's names sees a handful of rows even for a prolific bot.
    """
    per_name = (
        posts.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "name")
        .agg(
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
            F.count(F.lit(1)).alias("posts"),
        )
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    return per_name.withColumn("_names", names).where(F.col("_names") > 1).drop("_names")
