"""The prefix tree of a collection of conversations, and totals over its subtrees.

Conversations that begin with the same turns share the nodes of those turns. A
node is known by the XOR of one hash per turn and place, so the prefixes of a very
long conversation are computed in blocks instead of by one task.

Subtree totals come from a centroid decomposition. A large part of the tree is cut
at the node that holds just over half of its weight. The total below the cut is
added along the path from there to the part's top, and the pieces go on as parts of
their own. No piece has more than half the weight, so a tree of any depth needs few
rounds. Parts of bounded size are then added up within one task each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.llm.tables import few_sent, stored, table

#: Parts of up to so many nodes are added up within one task.
LARGEST_PART = 10_000
#: About so many nodes are dealt to one such task.
DEALT_NODES = 50_000
#: Turns of one conversation that are hashed in one sequence.
BLOCK_TURNS = 1024
#: Every conversation takes its first turns from that of its family of so many ids.
FAMILY = 5
MOST_SHARED = 8
KEY = ["depth", "x1", "x2"]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their place ``pos`` in their conversation, from 1, and its number of turns ``n``.

    Texts are reduced to two hashes and their length. Conversations are sorted by
    ranges, so a very long one is spread over several tasks.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    placed = rows.filter("conv_id is not null").repartitionByRange(*order).sortWithinPartitions(*order)
    narrow = stored(
        placed.select(
            "conv_id",
            F.monotonically_increasing_id().alias("at"),
            F.xxhash64(F.lit(1), "role", "text").alias("c1"),
            F.xxhash64(F.lit(2), "role", "text").alias("c2"),
            F.octet_length("text").cast("long").alias("bytes"),
        ),
        "tree-turns",
    ).withColumn("range", F.shiftright("at", 33))
    in_range = narrow.groupBy("conv_id", "range").agg(F.min("at").alias("first"), F.count("*").alias("count"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = in_range.select(
        "conv_id", "range", "first", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"), F.sum("count").over(whole).alias("n")
    )
    found = narrow.join(starts, ["conv_id", "range"])
    return found.select("conv_id", (F.expr("at - first + before") + 1).alias("pos"), "n", "c1", "c2", "bytes")


def with_shared_openings(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations that begin with turns of the first one of their family.

    The first ``h`` turns of conversation c are those of c - c % ``FAMILY``, where
    ``h`` is crc32(c) % 9; its own turns follow after its first ``h``. Returns the turns
    with their new place ``depth``, and one row per conversation with its ``length``.
    """
    sizes = turns.filter("pos = 1").select("conv_id", "n")
    shared = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(MOST_SHARED + 1))
    family = sizes.select(F.col("conv_id").alias("family"), F.col("n").alias("n_family"))
    convs = sizes.withColumn("h", shared).withColumn("family", F.expr(f"conv_id - conv_id % {FAMILY}")).join(family, "family", "left")
    convs = convs.withColumn("taken", F.least("h", F.coalesce("n_family", F.lit(0))))
    convs = stored(convs.withColumn("length", F.expr("taken + greatest(n - h, 0)")).select("conv_id", "family", "h", "taken", "length"), "tree-conversations")
    own = turns.join(convs, "conv_id").filter("pos > h").withColumn("depth", F.expr("pos - h + taken"))
    openings = turns.filter((F.col("pos") <= MOST_SHARED) & (F.expr(f"conv_id % {FAMILY}") == 0)).withColumnRenamed("conv_id", "family")
    openings = openings.join(convs, "family").filter("pos <= taken").withColumn("depth", F.col("pos"))
    columns = ["conv_id", "depth", "length", "c1", "c2", "bytes"]
    return own.select(*columns).union(openings.select(*columns)), convs.select("conv_id", "length")


def prefixes(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0, with the node (``x1``, ``x2``) and its parent's (``p1``, ``p2``)."""
    terms = turns.select(
        "conv_id", "depth", "length", "bytes", F.xxhash64("depth", "c1").alias("t1"), F.xxhash64("depth", "c2").alias("t2"),
        F.expr(f"depth div {BLOCK_TURNS}").alias("block"),
    )
    blocks = terms.filter(F.col("length") >= BLOCK_TURNS).groupBy("conv_id", "block").agg(F.bit_xor("t1").alias("b1"), F.bit_xor("t2").alias("b2"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", *[F.bit_xor(b).over(earlier).alias(b) for b in ("b1", "b2")])
    upto = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    within = terms.select("*", *[F.bit_xor(f"t{i}").over(upto).alias(f"w{i}") for i in (1, 2)])
    found = within.join(before, ["conv_id", "block"], "left")
    for i in "12":
        found = found.withColumn(f"x{i}", F.col(f"w{i}").bitwiseXOR(F.coalesce(f"b{i}", F.lit(0))))
        found = found.withColumn(f"p{i}", F.col(f"x{i}").bitwiseXOR(F.col(f"t{i}")))
    columns = ["conv_id", *KEY, "p1", "p2", "length", "bytes"]
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    roots = convs.select("conv_id", zero.alias("depth"), zero.alias("x1"), zero.alias("x2"), none.alias("p1"), none.alias("p2"), "length", zero.alias("bytes"))
    return stored(found.select(*columns).union(roots.select(*columns)), "tree-prefixes")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each run of equal keys (depth, x1, x2, conv_id)."""
    now, digest = None, None
    for batch in batches:
        out = []
        *keys, ids = (column.to_pylist() for column in batch.columns)
        for key, conv_id in zip(zip(*keys), ids):
            if key == now:
                digest.update(b",%d" % conv_id)
            else:
                if now is not None:
                    out.append((*now, digest.hexdigest()))
                now, digest = key, hashlib.sha256(b"%d" % conv_id)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [*KEY, "ends_sha256"])
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*now, digest.hexdigest())], [*KEY, "ends_sha256"])


def tree_nodes(paths: DataFrame) -> DataFrame:
    """The nodes of the tree: members, children, parent, and what each adds to the totals over subtrees."""
    nodes = paths.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.first("p1").alias("p1"),
        F.first("p2").alias("p2"),
        F.first("bytes").alias("bytes"),
        F.sum(F.expr("length - depth + 1")).alias("weight"),
    )
    nodes = stored(nodes, "tree-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x1").alias("p1"), F.col("x2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("x1"), F.col("p2").alias("x2")).agg(F.count("*").alias("n_children"))
    found = nodes.join(parents, ["depth", "p1", "p2"], "left").join(children, KEY, "left")
    return found.select(
        *KEY, "p1", "p2", "conv_id", "parent_conv_id", "n_convs", "weight",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        F.expr("(n_convs - 1) * bytes").alias("saved_tokens"),
    )


TOTALS = ("n_leaves", "saved_tokens")


def _add_up(nodes: pa.Table) -> pa.Table:
    """Totals over the subtree of every node within its part, plus what cuts further down brought it."""
    get = {name: np.asarray(nodes[name].fill_null(0)) for name in (*KEY, "p1", "p2", "part")}
    pair = np.dtype([("a", "<i8"), ("b", "<i8")])
    own, up = np.zeros(len(nodes), pair), np.zeros(len(nodes), pair)
    own["a"], own["b"], up["a"], up["b"] = get["x1"], get["x2"], get["p1"], get["p2"]
    order = np.argsort(own)
    parent = order[np.minimum(np.searchsorted(own[order], up), len(nodes) - 1)]
    inside = (own[parent] == up) & (get["part"][parent] == get["part"]) & (get["depth"] > 0)
    sums = {name: np.array(nodes[name]) for name in TOTALS}
    deepest = np.argsort(-get["depth"], kind="stable")
    levels = np.flatnonzero(np.diff(get["depth"][deepest])) + 1
    for level in np.split(deepest, levels):
        level = level[inside[level]]
        for total in sums.values():
            np.add.at(total, parent[level], total[level])
    for name, total in sums.items():
        nodes = nodes.set_column(nodes.column_names.index(name), name, pa.array(total + np.asarray(nodes[f"more_{name}"])))
    return nodes


def _cut(nodes: DataFrame, large: DataFrame, paths: DataFrame) -> DataFrame:
    """Every large part cut at its centroid, with what lies below added along the path to its top."""
    heavy = nodes.join(few_sent(large), "part").filter(2 * F.col("weight") >= F.col("total"))
    centre = F.struct(F.col("depth").alias("z_depth"), F.col("x1").alias("z1"), F.col("x2").alias("z2"), F.col("conv_id").alias("z_conv"), F.col("weight").alias("z_weight"))
    centres = stored(heavy.groupBy("part").agg(F.min_by(centre, "weight").alias("z")).select("part", "z.*"), "tree-centres")
    # Conversations that go on below a centre, and the child through which they do.
    below = paths.join(few_sent(centres), F.expr("depth = z_depth + 1 and p1 = z1 and p2 = z2")).select(
        "part", "conv_id", F.xxhash64(*KEY).alias("child")
    )
    placed = nodes.join(few_sent(centres), "part").join(below, ["part", "conv_id"], "left")
    is_centre = F.expr("depth = z_depth and x1 = z1 and x2 = z2")
    placed = stored(
        placed.withColumn("child", F.when(is_centre, F.xxhash64(F.lit("centre"), *KEY)).when(F.col("depth") > F.col("z_depth"), F.col("child"))).withColumn("centre", is_centre),
        "tree-placed",
    )
    totals = placed.filter("child is not null").groupBy("part").agg(*[F.sum(c).alias(f"t_{c}") for c in TOTALS])
    above = paths.join(few_sent(centres), F.expr("conv_id = z_conv and depth < z_depth")).select("part", *KEY, F.lit(True).alias("above"))
    found = placed.join(few_sent(stored(totals, "tree-totals")), "part").join(above, ["part", *KEY], "left")
    changes = {"part": F.coalesce("child", "part"), "weight": F.col("weight") - F.when(F.col("above"), F.col("z_weight")).otherwise(0)}
    for c in TOTALS:
        changes[f"more_{c}"] = F.col(f"more_{c}") + F.when(F.col("above") | F.col("centre"), F.col(f"t_{c}")).otherwise(0)
        changes[c] = F.when(F.col("centre"), F.lit(0).cast("long")).otherwise(F.col(c))
    return stored(found.withColumns(changes).select(*nodes.columns), "tree-parts")


def subtree_totals(nodes: DataFrame, paths: DataFrame, largest: int = LARGEST_PART) -> DataFrame:
    """``nodes`` with ``TOTALS`` summed over each node's subtree, itself included.

    ``paths`` names the node of every conversation at every depth.
    """
    state = nodes.withColumns({"part": F.lit(0).cast("long"), **{f"more_{c}": F.lit(0).cast("long") for c in TOTALS}})
    state, settled = stored(state, "tree-parts"), []
    count = state.count()
    while True:
        sizes = state.groupBy("part").agg(F.count("*").alias("nodes"), F.max("weight").alias("total"))
        large = stored(sizes.filter(F.col("nodes") > largest).select("part", "total"), "tree-large")
        if large.isEmpty():
            break
        sent = few_sent(large.select("part"))
        settled.append(state.join(sent, "part", "left_anti").select(*state.columns))
        state = _cut(state.join(sent, "part", "left_semi").select(*state.columns), large, paths)
    for part in settled:
        state = state.union(part)
    group = F.pmod(F.xxhash64("part"), F.lit(count // DEALT_NODES + 1))
    return state.groupBy(group).applyInArrow(_add_up, state.schema).select(*nodes.columns)


def conversation_tree(turns: DataFrame, largest: int = LARGEST_PART) -> DataFrame:
    """One row per distinct opening of the conversations, with totals over what follows it.

    Conversations are ordered by turn (null first), then role and text, and then
    rebuilt by ``with_shared_openings``. A node is a distinct sequence of turns; null
    roles and texts are empty, and repeated rows are turns of their own. Returns
    ``conv_id`` (the smallest conversation that begins so), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes that needn't be stored
    again) and ``ends_sha256`` of the conversations that end there. Rows without a
    ``conv_id`` are left out. An empty table has no nodes.
    """
    rebuilt, convs = with_shared_openings(ordered_turns(turns))
    paths = prefixes(rebuilt, convs)
    ends = paths.filter("depth = length").select(*KEY, "conv_id").repartition("x1", "x2").sortWithinPartitions(*KEY, "conv_id")
    digests = ends.mapInArrow(_digests, "depth long, x1 long, x2 long, ends_sha256 string")
    found = subtree_totals(tree_nodes(paths), paths, largest).join(digests, KEY, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of the whole table ``conversations``."""
    return conversation_tree(table(spark, folder, "conversations"))
