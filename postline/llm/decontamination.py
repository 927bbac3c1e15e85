"""Benchmark text in training documents, found by winnowing.

Both sides keep the smallest hash among every six consecutive five-word grams.
Six such grams span ten words, so any ten words that a document shares with a
benchmark item leave a common fingerprint. Fingerprints only nominate places;
the ten words there are then compared as text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.tables import stored, table

WINDOW = 10
GRAM = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def benchmark_words(text: Column) -> Column:
    """Runs of digits, lower-cased ASCII letters and all non-ASCII characters."""
    spaced = F.regexp_replace(F.translate(text.cast("string"), UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    cut = F.trim(spaced)
    return F.when(F.length(cut) > 0, F.split(cut, " ")).otherwise(F.array().cast("array<string>"))


def _positions(words: Column, size: int) -> Column:
    """The 0-based starts of all runs of ``size`` words."""
    last = F.size(words) - size
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _grams(words: Column, size: int) -> Column:
    return F.transform(_positions(words, size), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(size)]))


def _fingerprints(words: Column, short: list[int]) -> Column:
    """Winnowed fingerprints, and all grams of the lengths in ``short``."""
    span = WINDOW - GRAM + 1
    winnowed = _bind(
        _grams(words, GRAM),
        lambda g: F.transform(_positions(g, span), lambda i: F.least(*[F.get(g, i + j) for j in range(span)])),
    )
    return F.array_distinct(F.concat(winnowed, *[_grams(words, size) for size in short]))


def _window(words: Column, start: Column, size: int) -> Column:
    return F.array_join(F.slice(words, start + 1, size), " ")


def _steps(hits: Column) -> Column:
    """The powers of two below the number of ``hits``, falling: the strides of a binary search."""
    return F.filter(F.array(*[F.lit(1 << k) for k in range(30, -1, -1)]), lambda stride: stride < F.size(hits))


def _found(value: Column, hits: Column, steps: Column) -> Column:
    """Whether ``value`` is in the sorted array ``hits``, in time that grows with the logarithm of its size."""
    last = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(hits, at + step) <= value, at + step).otherwise(at))
    return F.get(hits, last) == value


def _near_hits(words: Column, hits: Column, steps: Column, short: list[int]) -> Column:
    """Start, length and words of each window that holds a shared fingerprint."""

    def of(size: int, gram: int) -> Column:
        span = size - gram + 1
        marked = F.transform(_grams(words, gram), lambda g: _found(g, hits, steps))
        starts = _bind(
            marked,
            lambda m: F.filter(_positions(m, span), lambda i: F.greatest(*[F.get(m, i + j) for j in range(span)], F.lit(False))),
        )
        return F.transform(
            starts, lambda i: F.struct(i.alias("start"), F.lit(size).alias("size"), _window(words, i, size).alias("window"))
        )

    return F.concat(of(WINDOW, GRAM), *[of(size, size) for size in short])


def contaminated_words(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    least_words: int = 1,
) -> DataFrame:
    """How many words of each document lie in passages of benchmark items.

    A passage is ten consecutive words of an item, or a whole item of one to nine
    words. Returns one row per document with an integer id: ``id``, ``n_words``,
    ``n_hit`` (words inside any passage) and ``items`` (ids of items with a
    passage in the document, sorted as strings). Null and empty texts have no
    words and match nothing; items with a null id or fewer than ``least_words``
    words are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), benchmark_words(F.col("text")).alias("words"))
    items = stored(items.filter(F.col("item").isNotNull() & (F.size("words") >= max(least_words, 1))), "benchmark-items")
    length = F.size("words")
    # At most nine lengths, whatever the number of items.
    short = sorted(r[0] for r in items.filter(length < WINDOW).select(length).distinct().collect())
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")

    own = F.when(length >= WINDOW, _fingerprints(F.col("words"), []))
    for size in short:
        own = own.when(length == size, _grams(F.col("words"), size))
    known = stored(items.select(F.explode(own).alias("print")).distinct(), "benchmark-prints").withColumn("known", F.lit(True))

    # The leading null keeps one row for documents without a shared fingerprint.
    prints = _bind(
        benchmark_words(F.col("text")),
        lambda w: F.struct(F.size(w).alias("n"), F.concat(F.array(F.lit(None).cast("long")), _fingerprints(w, short)).alias("prints")),
    )
    marked = texts.select("id", F.inline(F.array(prints))).select("id", "n", F.explode("prints").alias("print"))
    marked = marked.join(known, "print", "left").filter("known or print is null")
    found = stored(marked.groupBy("id").agg(F.max("n").alias("n_words"), F.collect_set("print").alias("hits")), "benchmark-hits")

    near = texts.join(found.filter("size(hits) > 0").select("id", F.array_sort("hits").alias("hits"), _steps(F.col("hits")).alias("steps")), "id")
    places = _bind(benchmark_words(F.col("text")), lambda w: _near_hits(w, F.col("hits"), F.col("steps"), short))
    near = near.select("id", F.inline(places))
    windows = items.select(
        "item",
        F.explode(
            F.when(length < WINDOW, F.array(F.array_join("words", " "))).otherwise(
                F.transform(_positions(F.col("words"), WINDOW), lambda i: _window(F.col("words"), i, WINDOW))
            )
        ).alias("window"),
    )
    windows = windows.groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))
    # Windows of the same items share one key, so that a hit carries the key and not a long list.
    windows = stored(windows.withColumn("owners", F.sha2(F.to_json("items").cast("binary"), 256)), "benchmark-windows")
    owners = windows.groupBy("owners").agg(F.first("items").alias("items"))
    covered = F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["size"] - 1))
    passages = (
        near.join(windows.select("window", "owners"), "window")
        .groupBy("id")
        .agg(F.collect_set(F.struct("start", "size")).alias("places"), F.collect_set("owners").alias("owners"))
        .select("id", F.size(F.array_distinct(F.flatten(covered))).alias("n_hit"), "owners")
    )
    passages = stored(passages, "benchmark-passages")
    named = passages.select("id", F.explode("owners").alias("owners")).join(owners, "owners").groupBy("id").agg(F.collect_set("items").alias("items"))
    named = named.select("id", F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    return found.join(passages.select("id", "n_hit"), "id", "left").join(named, "id", "left").select(
        "id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the table ``benchmark`` in the whole table ``documents``."""
    found = contaminated_words(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
