"""Credentials in documents, with the parts of multipart ones linked.

Assignments, access identifiers and long hexadecimal strings are reported on
their own. A bare key-like string or a service endpoint proves little alone, so
it is reported only where the parts that complete it stand nearby.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.llm.tables import table

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Weak parts: a run of base64 characters as long as a secret key, and a URL.
KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}+"
ENDPOINT = r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?"
KINDS = ["assign", "access", "hex", "key", "endpoint"]
LEAST_VALUE = 12
#: Parts belong together if they start within so many characters.
SCOPE = 400


def _matches(text: Column, kind: int, pattern: str, least_value: int | None = None) -> Column:
    """For each match in order: the characters before it since the last one, and its own."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if least_value else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), value.alias("value"))
    return F.transform(
        F.filter(parts, lambda p: p["match"].isNotNull()),
        lambda p, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("nth"),
            F.length(p["gap"]).alias("gap"),
            F.length(p["match"]).alias("size"),
            (F.length(p["value"]) >= (least_value or 0)).alias("valid"),
        ),
    )


def credential_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The credentials in each text, one row per input row.

    Returns the id and ``spans``, an array of ``start``, ``kind`` (position in
    ``KINDS``) and ``end`` in code points, sorted. A weak key needs an access
    identifier within ``SCOPE`` characters; an endpoint needs that and a secret.
    Weak parts inside other spans are not repeated. Null and empty texts, and
    rows without any match, have an empty array.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    text = F.col("text")
    # Weak parts count only near an access identifier.
    none = F.filter(_matches(F.lit(""), 0, HEX), lambda p: F.lit(False))
    weak = F.when(text.contains("AKIA"), F.concat(_matches(text, 3, KEY), _matches(text, 4, ENDPOINT))).otherwise(none)
    parts = F.concat(_matches(text, 0, ASSIGN, LEAST_VALUE), _matches(text, 1, ACCESS), _matches(text, 2, HEX), weak)
    parts = rows.select("row", "id", F.inline_outer(parts))

    in_order = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(in_order))
    placed = placed.withColumn("start", F.col("end") - F.col("size")).filter("valid or kind is null")

    scope = Window.partitionBy("row").orderBy("start").rangeBetween(-SCOPE, SCOPE)
    before = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    linked = placed.select(
        "*",
        F.max(F.col("kind") == 1).over(scope).alias("access_near"),
        F.max(F.col("kind").isin(0, 3)).over(scope).alias("secret_near"),
        F.max(F.when(F.col("kind") < 3, F.col("end"))).over(before).alias("covered_to"),
    )
    apart = F.coalesce(F.col("covered_to") < F.col("end"), F.lit(True))
    reported = (F.col("kind") < 3) | (apart & F.col("access_near") & ((F.col("kind") == 3) | F.col("secret_near")))
    span = F.when(reported, F.struct("start", "kind", "end"))
    return linked.groupBy("row").agg(F.first("id").alias(id_col), F.array_sort(F.collect_list(span)).alias("spans")).drop("row")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the whole table ``documents``: counts, a digest and the spans."""
    found = credential_spans(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
