"""Similarity join of documents on their word shingles, pruned by a count-vector R-tree.

A document is a set of shingles. Hashing the shingles into groups and counting
them gives a point with one coordinate per group, and the sum of the smaller
coordinates of two points is never less than what the sets share. A box around
several points bounds their overlap with another box in the same way, so whole
leaves of the tree are ruled out by one comparison, then pairs of points, and
only what is left is compared on the full sets.

The tree doesn't start at one root, where every leaf would meet every other.
Its roots are cells. First these are blocks of groups in which documents agree
entirely, content included, as two documents that are alike enough do in some
block. There each document is compared with one other, which joins most groups.
Cells that then still hold several groups may hide further links. Their documents
are put into new cells, one for each of their rarest shared shingles, so that a
passage that very many documents share brings none of them together.
"""

from __future__ import annotations

import math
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
#: So often at most do two documents that are just alike enough agree in no block.
MISSED = 1e-7
#: A block holds from so many to twice as many shingles on average.
BLOCK_SHINGLES = 3
#: Bits of a cell's name. Cells that share one by chance only bring more documents together to compare.
CELL_BITS = 48
#: Newer Parquet pages hold the differences of numbers, which takes less room for hashes.
AS_DIFFERENCES = {"parquet.writer.version": "v2"}
#: Coordinates of a point, and points of a leaf.
GROUPS = 128
LEAF = 32
#: Counts are kept in 16 bits; documents with more shingles are never ruled out.
_MOST_COUNTED = (1 << 16) - 1


def _blocks(percent: int) -> int:
    """Blocks to look at so that documents ``percent`` alike agree in one, but for ``MISSED``."""
    alike = percent / 100
    agree = math.exp(-4 * BLOCK_SHINGLES * (1 - alike) / (1 + alike))
    return math.ceil(math.log(MISSED) / math.log(1 - agree))


def _level(n: np.ndarray) -> np.ndarray:
    """Log2 of the number of blocks that sets of ``n`` shingles are cut into."""
    return np.floor(np.log2(np.maximum(n / BLOCK_SHINGLES, 2))).astype(np.int64)


def cells(shingles: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the filled blocks of every set, and where each set's begin.

    The number of blocks depends on the size of a set. Sets near the lower end
    of a size class are also cut as the smaller class is, so that a set meets
    all partners that are large enough. Few blocks are dealt several times.
    """
    blocks = _blocks(percent)
    n = np.diff(first)
    level, lower = _level(n), _level(np.ceil(n * (percent / 100)))
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for t in np.unique(np.concatenate((level[n > 0], lower[n > 0]))).tolist():
        sets = np.flatnonzero((n > 0) & ((level == t) | (lower == t)))
        size = n[sets]
        begin = np.concatenate(([0], np.cumsum(size)))
        mine = shingles[np.arange(begin[-1]) + np.repeat(first[:-1][sets] - begin[:-1], size)]
        owner = np.repeat(np.arange(len(sets)), size)
        width = min(1 << t, blocks)
        for deal in range(-(-blocks // (1 << t))):
            mixed = words.mix(mine + np.uint64((deal + 1) << sketches.SHINGLE_BITS))
            group = (mixed & np.uint64((1 << t) - 1)).astype(np.int64)
            used = group < width
            place = owner[used] * width + group[used]
            total = np.zeros(len(sets) * width, dtype=np.uint64)
            np.add.at(total, place, words.mix(mixed[used] ^ np.uint64(0xA0761D6478BD642F)))
            filled = np.flatnonzero(np.bincount(place, minlength=len(total)))
            block = words.mix((filled % width + (deal << 16) + (t << 40)).astype(np.uint64))
            keys.append(words.mix(total[filled] + block) >> np.uint64(64 - CELL_BITS))
            owners.append(sets[filled // width])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(keys)[order], np.searchsorted(owner[order], np.arange(len(n) + 1))


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, shingles and set bounds of slices of (id, text) batches."""
    forget()
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for begin, end in sketches.set_slices(texts):
            yield ids.slice(begin, end - begin), *sketches.shingle_sets(texts.slice(begin, end - begin), SHINGLE_WORDS)


def _index(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for ids, shingles, first in _shingled(batches):
        sums = []
        for salt in (1, 2):
            total = np.zeros(len(shingles) + 1, dtype=np.uint64)
            np.cumsum(words.mix(shingles + np.uint64(salt << 60)), out=total[1:])
            sums.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
        keys, begin = cells(shingles, first, percent)
        lists = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(keys.view(np.int64)))
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(first)), *sums, lists], ["id", "n", "sum1", "sum2", "cells"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, shingles, first in _shingled(batches):
        lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(first)), lists], ["id", "n", "shingles"])


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves of up to ``LEAF`` neighbouring documents, from rows (id, n, part, shingles)."""
    for batch in batches:
        for begin in range(0, len(batch), LEAF):
            ids, n, part, sets = batch.slice(begin, LEAF).columns
            count = np.asarray(n)
            owner = np.repeat(np.arange(len(ids)), count)
            group = np.asarray(sets.flatten()).view(np.uint64) % np.uint64(GROUPS)
            points = np.bincount(owner * GROUPS + group.astype(np.int64), minlength=len(ids) * GROUPS)
            points = np.minimum(points, _MOST_COUNTED).astype("<u2")
            parts = np.unique(np.asarray(part))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[0].as_py()]),
                    pa.array([int(parts[0]) if len(parts) == 1 else None], pa.int64()),
                    pa.array([ids.to_pylist()]),
                    pa.array([n.to_pylist()]),
                    pa.array([part.to_pylist()]),
                    pa.array([points.tobytes()]),
                ],
                ["leaf", "only", "ids", "ns", "parts", "points"],
            )


def may_reach(points_a, n_a, points_b, n_b, percent: int) -> np.ndarray:
    """Whether each point or box of one side can be alike enough to each of the other.

    A box has the largest coordinates of its points, and their smallest size.
    """
    bound = np.minimum(points_a[:, None, :], points_b[None, :, :]).sum(axis=2, dtype=np.int64)
    large = np.maximum(n_a[:, None], n_b[None, :]) >= _MOST_COUNTED
    return large | ((100 + percent) * bound >= percent * (n_a[:, None] + n_b[None, :]))


def _descend(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of documents that the bounds leave, from pairs of leaves."""
    for batch in batches:
        found = [np.zeros((0, 2), np.int64)]
        for row in batch.to_pylist():
            sides = []
            for side in "ab":
                n = np.array(row[f"ns_{side}"])
                points = np.frombuffer(row[f"points_{side}"], dtype="<u2").reshape(len(n), GROUPS)
                sides.append((points, n, np.array(row[f"ids_{side}"]), np.array(row[f"parts_{side}"])))
            (points_a, n_a, ids_a, parts_a), (points_b, n_b, ids_b, parts_b) = sides
            boxes = [(p.max(axis=0)[None], np.where(n.max() >= _MOST_COUNTED, n.max(), n.min())[None]) for p, n, *_ in sides]
            if not may_reach(*boxes[0], *boxes[1], percent)[0, 0]:
                continue
            near = may_reach(points_a, n_a, points_b, n_b, percent) & (parts_a[:, None] != parts_b[None, :])
            a, b = np.nonzero(near)
            found.append(np.stack((np.minimum(ids_a[a], ids_b[b]), np.maximum(ids_a[a], ids_b[b])), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that the full sets confirm."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    alike = pairs.select("a", "b", "n_a", "n_b", shared.alias("shared"))
    return alike.filter((100 + percent) * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _rare_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Cells of documents of different parts: the rarest shingles that they share.

    ``sets`` has the columns ``id``, ``n``, ``part`` and ``shingles``. All shingles have one order, from
    rare to common. Two documents that are alike share so many that the first one
    they share has enough others after it in both, so they meet in its cell.
    """
    shingles = sets.select("id", "part", F.explode("shingles").alias("shingle"))
    shingles = shingles.select("id", "part", F.expr(f"shingle & {(1 << CELL_BITS) - 1}").alias("cell"))
    # One exchange by shingle serves both the count and the choice.
    in_cell = Window.partitionBy("cell")
    counted = shingles.select(
        "*", F.count("*").over(in_cell).alias("found"), F.min("part").over(in_cell).alias("low"), F.max("part").over(in_cell).alias("high")
    )
    order = Window.partitionBy("id").orderBy(F.desc("found"), F.desc("cell"))
    places = counted.filter("low <> high").select("cell", "id", F.row_number().over(order).alias("rest"))
    # What only depends on the document is added after the shuffles.
    placed = places.join(sets.groupBy("id", "part").agg(F.min("n").alias("n")), "id")
    return placed.filter(100 * F.col("rest") >= percent * F.col("n")).select("cell", "id", "part")


def _leaf_pairs(in_cell: DataFrame) -> DataFrame:
    """Leaves that share a cell and may hold documents of different parts, each pair once for a cell.

    ``in_cell`` has the columns ``cell``, ``leaf`` and ``only``, the leaf's part or null if it holds several.
    """
    # Most leaves of a large cell belong to one part. They needn't meet each other.
    sizes = in_cell.groupBy("cell", "only").agg(F.count("*").alias("leaves"))
    main = sizes.groupBy("cell").agg(F.max_by("only", "leaves").alias("main"))
    sides = in_cell.join(main, "cell").withColumn("other", F.expr("main is null or only is null or only <> main"))
    x = sides.filter("other").select("cell", F.col("leaf").alias("x"), F.col("only").alias("only_x"))
    y = sides.select("cell", F.col("leaf").alias("y"), F.col("only").alias("only_y"), F.col("other").alias("other_y"))
    # Two of the other leaves would meet from both sides.
    both = x.join(y, (x["cell"] == y["cell"]) & (~F.col("other_y") | (F.col("x") <= F.col("y"))))
    both = both.filter("only_x is null or only_y is null or only_x <> only_y")
    return both.select(F.least("x", "y").alias("leaf_a"), F.greatest("x", "y").alias("leaf_b"))


def _tree_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different parts that share a cell and that the tree can't rule out.

    ``members`` has the columns ``cell``, ``id`` and ``part``.
    """
    near = members.groupBy("id", "part").agg(F.min("cell").alias("near"))
    # Neighbours in a cell and a part go to the same leaf, which keeps its box tight.
    placed = sets.join(near, "id").repartitionByRange("near", "part", "id").sortWithinPartitions("near", "part", "id")
    leaves = stored(
        placed.select("id", "n", "part", "shingles").mapInArrow(
            _leaves, "leaf long, only long, ids array<long>, ns array<long>, parts array<long>, points binary"
        ),
        "join-leaves",
    )
    of = leaves.select("leaf", "only", F.explode("ids").alias("id"))
    in_cell = stored(members.join(of, "id").select("cell", "leaf", "only").distinct(), "join-cell-leaves")
    pairs = _leaf_pairs(in_cell).distinct()
    for side in "ab":
        pairs = pairs.join(leaves.drop("only").toDF(*[f"{c}_{side}" for c in ("leaf", "ids", "ns", "parts", "points")]), f"leaf_{side}")
    return pairs.mapInArrow(lambda batches: _descend(batches, percent), "a long, b long").distinct()


def similarity_join(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    A document is its set of distinct five-word shingles, ASCII letter case
    ignored; a text of one to four words is one shingle. ``percent`` is 50 or more.
    Returns one row per input row that has an integer id: ``id``, ``n_shingles``
    and ``component_id``, the smallest id reachable over links. Null and empty
    texts have no shingles and no links. Rows that repeat an id count as one
    document for links. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).filter("id is not null")
    indexed = stored(
        texts.mapInArrow(lambda batches: _index(batches, percent), "id long, n long, sum1 long, sum2 long, cells array<long>"),
        "join-index",
        **AS_DIFFERENCES,
    )
    same = ["n", "sum1", "sum2"]
    firsts = indexed.filter("n > 0").groupBy(*same).agg(F.min("id").alias("first"))
    found = indexed.select("id", *same).join(firsts, same, "left").select("id", *same, F.coalesce("first", "id").alias("first"))
    members = stored(found, "join-members")
    # Only the first of equal documents is placed in cells. The copies are few, so that cells needn't be shuffled here.
    copies = members.filter("first <> id").select("id", *same).distinct()
    in_order = Window.partitionBy("cell").orderBy("id")
    placed = indexed.join(few_sent(copies), ["id", *same], "left_anti").select("id", F.explode("cells").alias("cell")).select(
        "cell", "id", F.first("id").over(in_order).alias("low"), F.lead("id").over(in_order).alias("next")
    )
    shared = stored(placed.filter("low <> id or next <> id").select("cell", "id", "low"), "join-cells")
    wanted = stored(shared.select("id").distinct(), "join-wanted")
    sets = stored(texts.join(few_sent(wanted), "id", "left_semi").mapInArrow(_sets, "id long, n long, shingles array<long>"), "join-sets", **AS_DIFFERENCES)
    # First each document is compared with the one it meets as a cell's first most often.
    # Most groups are then whole, and only cells that hold several parts are left.
    meetings = shared.filter("low <> id").groupBy("id", "low").agg(F.count("*").alias("met"))
    nearest = meetings.groupBy(F.col("id").alias("b")).agg(F.max_by("low", F.struct("met", "low")).alias("a"))
    links = stored(_links(nearest, sets, percent), "join-links")
    groups = stored(components(links), "join-groups")
    parted = shared.join(groups, F.col("id") == F.col("node"), "left").select("cell", "id", F.coalesce("component", "id").alias("part"))
    several = parted.groupBy("cell").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low <> high")
    apart = stored(parted.join(several, "cell", "left_semi").select("id", "part").distinct(), "join-apart")
    open_members = stored(_rare_cells(sets.join(apart, "id"), percent), "join-open")
    # Few documents are left by now, so only their sets are shuffled from here on.
    open_sets = sets.join(few_sent(open_members.select("id").distinct()), "id", "left_semi")
    pairs = stored(_tree_pairs(open_members, open_sets, percent), "join-pairs")
    groups = stored(components(links.union(_links(pairs, open_sets, percent))), "join-groups")
    grouped = members.join(groups, F.col("first") == F.col("node"), "left")
    return grouped.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))


def document_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are 80 % alike or more, over the whole table ``documents``."""
    return similarity_join(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
