"""Turns a raw document corpus into packed training sequences.

Each stage takes the documents that the stage before it kept, as a written
table, and returns those that stay. The last stage returns the pieces of all
remaining documents with their places in the training sequences.

Documents with a null or empty text are equal to each other, so one of them
stays. Of rows that repeat a ``doc_id``, either all stay or none. Rows without a
``doc_id`` can't be named as copies and pass the filters. An empty table gives
an empty one, and further columns of the documents are kept up to packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.decontamination import contaminated_words
from postline.llm.exact_duplicates import exact_duplicates
from postline.llm.near_duplicates import near_duplicates
from postline.llm.packing import pack_documents
from postline.llm.tables import few_sent, stored, table
from postline.llm.toxicity import document_model, score


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in the column ``id`` of ``ids``."""
    gone = few_sent(stored(ids.select("id").distinct(), "dropped-documents"))
    return docs.join(gone, docs["doc_id"] == gone["id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model of the corpus's labels doesn't reject."""
    rated = score(docs, document_model(spark, sf_dir), out="toxic by the model")
    return rated.filter(F.col("toxic by the model") < 0.5).drop("toxic by the model")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which are 80 % alike or more."""
    return _without(docs, near_duplicates(docs, 80).filter("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the table ``benchmark``.

    Items of fewer than five words are everyday phrases and reject no document.
    """
    found = contaminated_words(docs, table(spark, sf_dir, "benchmark"), least_words=5)
    return _without(docs, found.filter(F.col("n_hit") > 0))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents in sequences of at most 2048."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
