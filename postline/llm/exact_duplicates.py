"""Exact duplicate documents by progressive refinement.

Texts are grouped by length, then by a hash of their beginning, and only texts
that still share a group are compared by a hash of their full content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.tables import stored, table

PREFIX_CHARS = 64


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", all_digests: bool = False) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Texts are equal when they are identical after ``normalised``. Returns one row
    per input row that has an integer id: ``id``, ``keep_id`` (the smallest id
    of the group), ``group_size`` (rows in it), ``kept`` and ``digest``, the
    SHA-256 of the normalised text in lower-case hex. Without ``all_digests`` the
    digest is null for texts whose length and beginning no other text shares,
    and their full content is never hashed. Null and empty texts are equal.
    Rows that repeat an id and a text are all kept or all dropped. Rows that
    repeat an id with different texts each belong to the group of their own text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), normalised(F.col(text_col)).alias("text")).filter("id is not null")
    digest = F.sha2(F.col("text").cast("binary"), 256)
    start = [F.length("text").alias("chars"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix")]
    keys = stored(rows.select("id", *start, (digest if all_digests else F.lit(None).cast("string")).alias("digest")), "exact-keys")
    begins = keys.groupBy("chars", "prefix").agg(F.count("*").alias("rows"))
    # Lengths that one text has alone drop out here with their beginnings.
    shared = stored(begins.filter("rows > 1").select("chars", "prefix"), "exact-shared")
    alone = keys.join(shared, ["chars", "prefix"], "left_anti")
    alike = keys.join(shared, ["chars", "prefix"], "left_semi").select("id", "digest")
    if not all_digests:
        read = rows.join(alike.select("id").distinct(), "id", "left_semi").select("id", *start, digest.alias("digest"))
        alike = stored(read.join(shared, ["chars", "prefix"], "left_semi").select("id", "digest"), "exact-digests")
    groups = stored(alike.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("size")), "exact-groups")
    same = F.col("first") == F.col("id")
    grouped = alike.join(groups, "digest").select("id", F.col("first").alias("keep_id"), F.col("size").alias("group_size"), same.alias("kept"), "digest")
    single = alone.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return grouped.union(single)


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the whole table ``documents``, with every digest."""
    found = exact_duplicates(table(spark, folder, "documents"), all_digests=True)
    return found.withColumnsRenamed({"id": "doc_id", "digest": "text_sha256"})
