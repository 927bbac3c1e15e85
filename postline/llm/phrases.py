"""Phrases whose words go together, counted on a weighted de Bruijn graph.

Each word starts one edge: the longest run of up to four words of its piece of
text. An edge of four words joins two overlapping runs of three, and a shorter one
ends with its piece. So only edges are counted over the corpus. How often a
shorter run occurs is the flow through its node, the sum over all edges that begin
with it, and the short edges correct for the ends of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.llm.tables import stored, table
from postline.llm.words import mix, slices, text_bytes
from postline.llm.worker import forget

LONGEST = 4
LEAST = 30
#: A phrase goes if a longer one that holds it has so many percent of its count.
COVERED_PERCENT = 80
SCORE_UNIT = 2_000_000
MOST_RANKED = 2000
SLICE_BYTES = 2_000_000
#: Strings copied at a time.
COPIED = 50_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD, _SPACE, _BREAK = range(3)
_KIND = np.full(256, _WORD, dtype=np.uint8)
_KIND[[32, 9]] = _SPACE
_KIND[[*b".,;:!?", *range(10, 14)]] = _BREAK
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _spans(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The strings ``raw[begin:end]``, which may overlap."""
    size = end - begin
    offsets = np.concatenate(([0], np.cumsum(size)))
    out = np.empty(offsets[-1], dtype=np.uint8)
    # In parts, as the places of all bytes would take many times the room of the bytes.
    for first in range(0, len(size), COPIED):
        part = slice(first, first + COPIED)
        low, high = offsets[first], offsets[min(first + COPIED, len(size))]
        out[low:high] = raw[np.arange(low, high) + np.repeat(begin[part] - offsets[:-1][part], size[part])]
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out))


def text_edges(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """One edge per word, its words joined by one space, and the number of its text."""
    packed, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    # A line feed after each text keeps words and pieces of neighbours apart.
    raw = np.full(len(packed) + len(texts), 10, dtype=np.uint8)
    raw[np.arange(len(packed)) + np.repeat(np.arange(len(texts)), sizes)] = _LOWER[packed]
    kind = _KIND[raw]
    word = kind == _WORD
    before = np.concatenate(([False], word[:-1]))
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(before & ~word)
    breaks = np.cumsum(kind == _BREAK)
    joined = np.zeros(len(starts) + LONGEST, dtype=bool)
    if len(starts):
        joined[: len(starts) - 1] = breaks[starts[:-1]] == breaks[starts[1:]]
    last, going = np.arange(len(starts)), np.ones(len(starts), dtype=bool)
    for step in range(LONGEST - 1):
        going &= joined[step : step + len(starts)]
        last += going
    kept = word | before
    place = np.cumsum(kept) - 1
    raw[ends] = 32
    text = np.searchsorted(offsets[1:] + np.arange(1, len(texts) + 1), starts, side="right")
    return _spans(raw[kept], place[starts], place[ends[last]]), text


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges of (lang, text) batches, counted per slice of texts."""
    forget()
    for batch in batches:
        langs = batch.column(0)
        for begin, end in slices(batch.column(1), SLICE_BYTES):
            edges, text = text_edges(batch.column(1).slice(begin, end - begin))
            rows = pa.table({"lang": langs.slice(begin, end - begin).take(pa.array(text)), "edge": edges})
            counted = rows.group_by(["lang", "edge"], use_threads=False).aggregate([([], "count_all")])
            # In order, neighbours begin alike, so they compress better and are sorted faster later.
            counted = counted.rename_columns(["lang", "edge", "f"]).sort_by("edge")
            yield from counted.combine_chunks().to_batches()


def node_flows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Counts of all runs of words that begin an edge of the batch, which is sorted by edge.

    Runs that can't be frequent are left out if the batch holds all their edges.
    Single words always stay, as their edges are spread over many batches.
    """
    lang = batch.column(0).dictionary_encode()
    code = np.asarray(lang.indices)
    raw, offsets = text_bytes(batch.column(1))
    begin, size = offsets[:-1], np.diff(offsets)
    place = np.arange(len(raw)) - np.repeat(begin, size)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[raw] * (mix(place.astype(np.uint64)) | np.uint64(1)), out=sums[1:])
    # The ends of the first, second, ... word of every edge; an edge's end counts as a space.
    spaces = np.flatnonzero(np.concatenate((raw == 32, [False])))
    first = np.searchsorted(spaces, offsets)
    words = np.diff(first) + 1
    order = np.argsort(code, kind="stable")
    counts = np.asarray(batch.column(2))
    for length in range(1, LONGEST + 1):
        rows = order[words[order] >= length]
        if not len(rows):
            continue
        inner = np.minimum(first[:-1][rows] + length - 1, max(len(spaces) - 1, 0))
        end = np.where(words[rows] == length, offsets[1:][rows], spaces[inner] if len(spaces) else 0)
        run = mix(sums[end] - sums[begin[rows]])
        lead = np.flatnonzero(np.concatenate(([True], (run[1:] != run[:-1]) | (code[rows][1:] != code[rows][:-1]))))
        total = np.add.reduceat(counts[rows], lead)
        at_edge = np.isin(run[lead], run[[int(np.argmin(rows)), int(np.argmax(rows))]])
        keep = (total >= LEAST) | at_edge | (length == 1)
        kept = rows[lead[keep]]
        phrases = _spans(raw, begin[kept], end[lead[keep]])
        langs = lang.dictionary.take(pa.array(code[kept]))
        words_in = pa.array(np.full(len(kept), length, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([langs, phrases, words_in, pa.array(total[keep])], ["lang", "phrase", "words", "f"])


def _flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield from node_flows(batch)


def run_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Runs of one to four words: ``lang``, ``phrase``, ``words`` and ``f``, the number of occurrences.

    Holds every single word and every longer run that occurs at least ``LEAST`` times.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text")
    )
    edges = texts.mapInArrow(_edges, "lang string, edge string, f long")
    # All edges that begin with the same two words meet in one task, in order.
    dealt = edges.repartition("lang", F.substring_index("edge", " ", 2)).sortWithinPartitions("edge", "lang")
    parts = dealt.mapInArrow(_flows, "lang string, phrase string, words int, f long")
    return parts.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).filter((F.col("words") == 1) | (F.col("f") >= LEAST))


def _parts(frequent: DataFrame) -> DataFrame:
    """All shorter runs of at least two words inside each phrase, with the phrase's count."""
    within = F.expr("""flatten(transform(sequence(2, words - 1), size ->
        transform(sequence(1, words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))""")
    return frequent.filter("words > 2").select("lang", "f", F.explode(within).alias("phrase"))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The highest-scoring phrases of two to four words in each language.

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line ends, and
    into words at spaces and tabs. A phrase occurs at least ``LEAST`` times. Its score
    compares its count ``a`` with the counts ``l`` and ``r`` of its two parts, at the
    cut where that is lowest. Phrases that mostly occur inside one longer phrase
    are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. Null texts are empty and a null language is ``und``;
    repeated rows count as often as they occur. No texts give no rows.
    """
    runs = stored(run_counts(docs, lang_col, text_col), "phrase-counts")
    frequent = runs.filter(F.col("f") >= LEAST)
    total = runs.filter("words = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    cuts = frequent.filter("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    for name, count in (("l", F.col("k")), ("r", F.col("k") - F.col("words"))):
        part = frequent.select("lang", F.col("phrase").alias("part"), F.col("f").alias(name))
        cuts = cuts.withColumn("part", F.call_function("substring_index", "phrase", F.lit(" "), count)).join(part, ["lang", "part"]).drop("part")
    score = F.expr(f"(cast(a as decimal(20, 0)) * {SCORE_UNIT}) div (cast(l as decimal(20, 0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    covered = _parts(frequent).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    apart = lowest.join(covered, ["lang", "phrase"], "left").filter(
        F.expr(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {COVERED_PERCENT}")
    )
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # Each share of a language is cut first, so that no task ranks a whole language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    leading = apart.withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= MOST_RANKED)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.filter(F.col("rank") <= MOST_RANKED).join(total, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 highest-scoring phrases of each language in the table ``documents``."""
    return collocations(table(spark, folder, "documents"))
