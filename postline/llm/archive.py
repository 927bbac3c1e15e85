"""A content-addressed web archive of WARC records.

Payload bytes are stored once under their SHA-256 digest. Record headers are
stored apart, exactly as written, and a join on the digest gives back every
record in full. Pages with a payload seen before become revisit records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.tables import stored, table
from postline.sources.store import new_work_dir

#: Base-32 digits as ``conv`` writes them, and as RFC 4648 does.
CONV_DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in base 32: each five hex digits are four base-32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), CONV_DIGITS, BASE32)


def _header(date: str) -> Column:
    name = lambda page: F.concat(F.lit("<urn:page:"), page, F.lit(">"))
    # A line break or space in a URL would end the header field.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    revisit = F.col("refers_to").isNotNull()
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name(F.col("page_id"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        ("WARC-Refers-To", F.when(revisit, name(F.col("refers_to")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{k}: "), v) for k, v in fields]
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines), F.lit(END + END))


def write_archive(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Write a record for every page with a ``page_id`` to a new archive.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty
    payload and a null url an empty field. Of pages with equal payloads of at
    least ``least_bytes``, the one with the smallest id holds the response and the
    others refer to it. Rows that repeat an id give a record each.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    pages = pages.filter("page_id is not null")
    keys = pages.select("page_id", "url", F.length("payload").alias("bytes"), F.sha2("payload", 256).alias("address"), sha1_base32(F.col("payload")).alias("sha1"))
    keys = stored(keys, "archive-keys")
    firsts = stored(keys.groupBy("address").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).filter("pages > 1"), "archive-firsts")
    refers = F.when((F.col("bytes") >= least_bytes) & (F.col("first") < F.col("page_id")), F.col("first"))
    headers = keys.join(firsts.select("address", "first"), "address", "left").withColumn("refers_to", refers)
    headers.select(F.encode(_header(date), "utf-8").alias("header"), "address").write.parquet(f"{path}/headers")
    # Repeated payloads are looked up by digest; all others stay where they are read.
    pages = pages.select("page_id", F.sha2("payload", 256).alias("address"), "payload")
    alone = pages.join(firsts, "address", "left_anti").select("address", "payload")
    shared = pages.join(firsts.select("address", F.col("first").alias("page_id")), ["address", "page_id"], "left_semi")
    once = alone.union(shared.select("address", "payload").dropDuplicates(["address"]))
    once.write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive: ``header``, ``payload`` and what they say.

    A payload whose bytes don't match its address stops the job. Columns that
    are not used are not read; the digest columns are measured on the payload.
    """
    checked = F.when(F.sha2("payload", 256) == F.col("address"), F.col("address")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match its digest "), "address"))
    )
    payloads = spark.read.parquet(f"{path}/payloads").select(
        checked.alias("address"), "payload", F.length("payload").cast("long").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest")
    )
    text = F.decode("header", "utf-8")
    field = lambda name, value: F.regexp_extract(text, rf"\r\n{name}: {value}\r\n", 1)
    refers = field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>")
    headers = spark.read.parquet(f"{path}/headers").select(
        "address",
        "header",
        field("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"),
    )
    return headers.join(payloads, "address")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole table ``pages`` written as an archive and read back."""
    path = new_work_dir(spark, "archive")
    write_archive(table(spark, folder, "pages"), path, date="2026-03-01T00:00:00Z")
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
