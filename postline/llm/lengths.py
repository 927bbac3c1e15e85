"""How many tokens a corpus has under every possible context limit.

Documents are counted once by their exact encoded length. Sums over longer and
shorter lengths then answer, for each limit, how many documents fit, how many
are cut, and how many tokens remain, without reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.llm.tables import stored, table
from postline.llm.tokens import vocabulary_path, worker_encoder

#: Lengths are summed in blocks of so many, so no task gets all of them.
BLOCK = 512


def token_counts(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``n_tokens`` of each text; null and empty texts have none."""
    path = vocabulary_path(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(path)
        for batch in batches:
            sizes = [len(encoder.encode(text.as_py())) // 4 for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per length that occurs in ``n_tokens``, as a context limit.

    ``documents`` have exactly this length and ``fitting`` at most this length,
    which is the share ``quantile`` of all. ``longer`` would be cut.
    ``fitting_tokens`` are the tokens of those that fit, and
    ``truncated_tokens`` what is left of the corpus if every text is cut to the
    limit. Null lengths are left out; no rows give no rows.
    """
    exact = stored(
        counts.filter("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("documents")), "length-counts"
    ).withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    blocks = exact.groupBy("block").agg(
        F.sum("documents").alias("in_block"), F.sum(F.col("documents") * F.col("n_tokens")).alias("tokens_in_block")
    )
    # One row per 512 lengths: a few thousand even for texts of a million tokens.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("in_block").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum("tokens_in_block").over(earlier), F.lit(0)).alias("tokens_before"),
        F.sum("in_block").over(everything).alias("total"),
    )
    within = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    sums = exact.join(blocks, "block").select(
        "n_tokens",
        "documents",
        (F.col("before") + F.sum("documents").over(within)).alias("fitting"),
        (F.col("tokens_before") + F.sum(F.col("documents") * F.col("n_tokens")).over(within)).alias("fitting_tokens"),
        "total",
    )
    longer = F.col("total") - F.col("fitting")
    return sums.select(
        "n_tokens",
        "documents",
        "fitting",
        (F.col("fitting") / F.col("total")).alias("quantile"),
        longer.alias("longer"),
        "fitting_tokens",
        (F.col("fitting_tokens") + longer * F.col("n_tokens")).alias("truncated_tokens"),
    )


def document_token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The length histogram of the whole table ``documents``."""
    return length_histogram(token_counts(table(spark, folder, "documents")))
