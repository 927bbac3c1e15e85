"""Near-duplicate documents by MinHash over word shingles.

Documents with equal shingle sets are merged first. The others are put into
buckets, one per band of their sketch. Each document is compared with the one that
it meets most often as the smallest of a bucket, which makes most groups whole.
Buckets that still hold several groups compare their members with a few centres
instead of with each other, so a bucket of m documents gives at most
``len(CENTRES) + 2`` times m candidate pairs. Every candidate is confirmed on the
full sets, and the confirmed links give connected components. Buckets that then
still hold several components may hide a link between two members that are no
centres; their documents are compared by the rarest shingles that they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.llm import sketches, words
from postline.llm.components import components
from postline.llm.tables import few_sent, stored, table
from postline.llm.worker import forget

SHINGLE_WORDS = 5
#: So often at most may two documents that are just alike enough share no band.
MISSED = 1e-6
#: Seeds of the orders in which a bucket's smallest member is a centre, besides
#: its smallest and largest id. Orders differ between bands, so two documents
#: that meet in several buckets meet several sets of centres.
CENTRES = (1, 2)


def _bands(percent: int) -> tuple[int, int]:
    """Number of bands and values in each: the longest bands that find documents ``percent`` alike.

    At 85 % that is 25 bands of 5 values, at 80 % 32 bands of 4.
    """
    for rows in range(sketches.BINS, 1, -1):
        bands = sketches.BINS // rows
        if (1 - (percent / 100) ** rows) ** bands <= MISSED:
            return bands, rows
    return sketches.BINS, 1


def _sketch(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    forget()
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for begin, end in sketches.set_slices(texts):
            shingles, first = sketches.shingle_sets(texts.slice(begin, end - begin), SHINGLE_WORDS)
            count = np.diff(first)
            sums = []
            for salt in (1, 2):
                total = np.concatenate(([0], np.cumsum(words.mix(shingles + np.uint64(salt << 60))))).astype(np.uint64)
                sums.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
            keys = sketches.band_keys(sketches.min_hashes(shingles, first), bands, rows)
            offsets = pa.array(np.arange(0, (end - begin) * bands + 1, bands, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(begin, end - begin),
                    pa.array(count.astype(np.int64)),
                    pa.array(sums[0]),
                    pa.array(sums[1]),
                    pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel())),
                ],
                ["id", "n", "sum1", "sum2", "keys"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget()
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for begin, end in sketches.set_slices(texts):
            shingles, first = sketches.shingle_sets(texts.slice(begin, end - begin), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(begin, end - begin),
                    pa.array(np.diff(first).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64))),
                ],
                ["id", "n", "shingles"],
            )


def _buckets(banded: DataFrame) -> DataFrame:
    """Buckets of several documents: their ``centres``, and whether a pair without a centre is left ``open``."""
    # XOR with a constant permutes the ids, so its minimum names one member.
    orders = [F.xxhash64("band", F.lit(seed)) for seed in CENTRES]
    firsts = [F.min(F.col("id").bitwiseXOR(x)).alias(f"x{i}") for i, x in enumerate(orders)]
    buckets = banded.groupBy("band", "key").agg(F.count("*").alias("size"), F.min("id").alias("low"), F.max("id").alias("high"), *firsts)
    named = [F.col(f"x{i}").bitwiseXOR(x) for i, x in enumerate(orders)]
    buckets = buckets.filter("low <> high").withColumn("centres", F.array_distinct(F.array("low", "high", *named)))
    return buckets.select("band", "key", "centres", (F.col("size") > F.size("centres") + 1).alias("open"))


def _nearest(shared: DataFrame) -> DataFrame:
    """Pairs of each document ``b`` and the one, ``a``, that it meets most often as a bucket's smallest."""
    met = shared.filter("id <> low").groupBy("id", "low").agg(F.count("*").alias("met"))
    return met.groupBy(F.col("id").alias("b")).agg(F.max_by("low", F.struct("met", "low")).alias("a"))


def _candidates(shared: DataFrame, buckets: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of a bucket's centre and another member, from different groups.

    ``placed`` has the size ``n`` and the ``group`` of every document. A bucket whose members
    are all in one group gives no pairs.
    """
    members = shared.join(placed, "id")
    several = members.groupBy("band", "key").agg(F.min("group").alias("first"), F.max("group").alias("last")).filter("first <> last")
    open_to = buckets.join(several.select("band", "key"), ["band", "key"])
    pairs = members.join(open_to, ["band", "key"]).select("id", "n", "group", F.explode("centres").alias("centre"))
    pairs = pairs.join(placed.select(F.col("id").alias("centre"), F.col("n").alias("m"), F.col("group").alias("other")), "centre")
    # A set much smaller than the other can't reach the similarity.
    fits = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    return pairs.filter(fits & (F.col("group") != F.col("other"))).select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def _unsettled(shared: DataFrame, buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents, with their ``group``, of open buckets that hold several groups."""
    members = shared.join(buckets.filter("open").select("band", "key"), ["band", "key"])
    members = members.join(groups, F.col("id") == F.col("node"), "left")
    members = stored(members.select("band", "key", "id", F.coalesce("component", "id").alias("group")), "near-open")
    several = members.groupBy("band", "key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low <> high")
    return members.join(several, ["band", "key"], "left_semi").select("id", "group").distinct()


def _rare_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that can be alike, by the first shingle that they share.

    Each document's shingles are put in one order for all: first those that no
    other group has, then from rare to common. Two documents share at most the
    shingles from their first common one on, so a pair that is alike meets at
    a shingle with enough others after it in both.
    """
    shingles = sets.select("id", "n", "group", F.explode(F.array_distinct("shingles")).alias("shingle"))
    found = shingles.groupBy("shingle").agg(F.count("*").alias("found"), F.min("group").alias("low"), F.max("group").alias("high"))
    order = Window.partitionBy("id").orderBy(F.desc("found"), F.desc("shingle"))
    places = shingles.join(found.filter("low <> high"), "shingle").withColumn("rest", F.row_number().over(order))
    places = stored(places.filter(100 * F.col("rest") >= percent * F.col("n")).select("shingle", "id", "n", "group", "rest"), "near-places")
    a, b = (places.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "group", "rest")]) for side in "ab")
    # The smaller document needs more of its shingles to be shared, so it has fewer places.
    a = a.filter((100 + percent) * F.col("rest_a") >= 2 * percent * F.col("n_a"))
    enough = (100 + percent) * F.least("rest_a", "rest_b") >= percent * (F.col("n_a") + F.col("n_b"))
    pairs = a.join(b, "shingle").filter("group_a <> group_b and n_a <= n_b").filter(enough)
    return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that the full sets confirm."""
    for side in ("a", "b"):
        named = sets.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("shingles").alias(f"set_{side}"))
        pairs = pairs.join(named, side)
    pairs = pairs.withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
    return pairs.filter(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked if their sets of distinct five-word shingles have
    a Jaccard similarity of at least ``percent`` / 100; ASCII letter case is ignored, and a
    text of one to four words is one shingle. Returns one row per input row
    that has an integer id: ``id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links) and ``kept`` (whether that is the document itself).
    Null and empty texts have no shingles and no links. Rows that repeat an id
    count as one document for links.
    """
    bands, rows = _bands(percent)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).filter("id is not null")
    sketched = stored(
        texts.mapInArrow(lambda batches: _sketch(batches, bands, rows), "id long, n long, sum1 long, sum2 long, keys array<long>"),
        "near-sketches",
    )
    same = ["n", "sum1", "sum2"]
    firsts = stored(sketched.filter("n > 0").groupBy(*same).agg(F.min("id").alias("first")), "near-firsts")
    members = stored(
        sketched.join(firsts, same, "left").select(
            "id", "n", F.coalesce("first", "id").alias("first"), F.when(F.col("first") == F.col("id"), F.col("keys")).alias("keys")
        ),
        "near-members",
    )
    sizes = members.filter("keys is not null").select("id", "n")
    banded = members.select("id", F.posexplode("keys").alias("band", "key"))
    buckets = stored(_buckets(banded), "near-buckets")
    lows = buckets.select("band", "key", F.col("centres")[0].alias("low"))
    shared = stored(banded.join(lows, ["band", "key"]).select("band", "key", "id", "low"), "near-shared")
    compared = texts.join(few_sent(stored(shared.select("id").distinct(), "near-wanted")), "id", "left_semi")
    sets = stored(compared.mapInArrow(_sets, "id long, n long, shingles array<long>"), "near-sets")
    # First each document is compared with one other. Most groups are then whole,
    # and only pairs from different ones are left to compare.
    nearest = stored(_links(_nearest(shared), sets, percent), "near-links")
    groups = stored(components(nearest), "near-components")
    placed = sizes.join(groups, F.col("id") == F.col("node"), "left").select("id", "n", F.coalesce("component", "id").alias("group"))
    apart = stored(_candidates(shared, buckets, placed, percent), "near-pairs-apart")
    others = _links(apart, sets, percent)
    links = stored(nearest.union(others), "near-links")
    groups = stored(components(links), "near-components")
    unsettled = stored(_unsettled(shared, buckets, groups), "near-unsettled")
    compared = texts.join(few_sent(unsettled.select("id")), "id", "left_semi")
    sets = stored(compared.mapInArrow(_sets, "id long, n long, shingles array<long>"), "near-sets")
    rest = _links(stored(_rare_pairs(sets.join(unsettled, "id"), percent), "near-pairs-rare"), sets, percent)
    groups = stored(components(links.union(rest)), "near-components")
    found = members.join(groups, F.col("first") == F.col("node"), "left")
    component = F.coalesce("component", "first")
    return found.select(
        "id", F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups, 85 % alike or more, over the whole table ``documents``."""
    return near_duplicates(table(spark, folder, "documents"), 85).withColumnRenamed("id", "doc_id")
