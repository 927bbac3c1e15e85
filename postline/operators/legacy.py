"""The legacy post store: one flattened post per line, written by an older job.

The old writer kept only the low byte of each UTF-16 unit, so non-ASCII text
became invalid UTF-8 bytes, stray quotes or even line breaks that split an
object over two lines. Lines are therefore handled as bytes: each gets one
status, and only lines that are valid UTF-8 and one complete JSON object with
all seven typed fields are readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.functions import json as J
from postline.schema import POST_COLUMNS, POST_FIELDS

# Line statuses, in the order they are tested.
STATUSES = ("blank", "bad_bytes", "malformed", "incomplete", "readable")


def _field(j: Column, name: str, kind: str) -> Column:
    path = f"$.{name}"
    return (J.string_field(j, path) if kind == "string" else J.strict_int_field(j, path)).alias(name)


def with_line_status(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``status`` and the seven columns read by exact key name (NULL where absent or mistyped).

    Fields are only read from lines that are valid UTF-8 and one JSON object,
    optionally followed by white space (such as the CR of a CR LF ending).
    """
    raw = F.col(line)
    text = raw.cast("string")
    blank = (F.length(raw) == 0) | (raw == F.lit(bytearray(b"\r")))
    utf8 = F.is_valid_utf8(text)
    staged = lines.withColumn("_text", F.when(~blank & utf8, text))
    parsed = J.with_strict_json(staged, "_text", "_json")
    is_object = F.col("_text").rlike(r"^[ \t\r\n]*\{") & F.col("_json").isNotNull()
    fields = F.struct(*[_field(F.col("_json"), f.name, f.kind) for f in POST_FIELDS])
    flat = J.evaluate_once(parsed.withColumn("_object", is_object), "_post", fields)
    complete = None
    for c in POST_COLUMNS:
        present = F.col(f"_post.{c}").isNotNull()
        complete = present if complete is None else (complete & present)
    status = (
        F.when(blank, F.lit("blank"))
        .when(~utf8, F.lit("bad_bytes"))
        .when(~F.col("_object"), F.lit("malformed"))
        .when(~complete, F.lit("incomplete"))
        .otherwise(F.lit("readable"))
    )
    out = flat.withColumn("status", status)
    object_fields = [F.when(F.col("_object"), F.col(f"_post.{c}")).alias(c) for c in POST_COLUMNS]
    keep = [c for c in lines.columns]
    return out.select(*keep, "status", *object_fields)


def scan_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line as a post row read by key name; an unreadable line is all NULL."""
    return with_line_status(lines).where(F.col("status") != "blank").select(*POST_COLUMNS)


def line_status_counts(lines: DataFrame) -> DataFrame:
    """Lines per file and status."""
    return (
        with_line_status(lines)
        .groupBy("file_name", "status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
