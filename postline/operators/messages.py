"""Record-level transforms from raw topic messages to flat, validated posts.

Every function takes and returns a DataFrame and works the same on batch and
streaming input, so the batch backfill and the streaming ingest share one
definition of a valid post.

A post is valid when its message is one standard JSON object (white space may
follow it, no object repeats a key), ``created_at``, ``text`` and
``user.name`` are JSON strings, and ``user.followers_count``,
``user.friends_count``, ``retweet_count`` and ``reply_count`` are JSON numbers
or signed digit strings that fit 32 bits once truncated toward zero. Keys are
case-sensitive. A record is kept whole or not at all.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.functions import json as J
from postline.functions.text import strip_emoji as strip_emoji_expr
from postline.schema import POST_COLUMNS, POST_FIELDS, RECORD_KEY

JSON_COL = "_json"

# Validation outcomes, in the order they are tested.
OUTCOMES = ("empty", "unparsable", "not_object", "notice", "invalid", "kept")


def dedupe_records(df: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per record identity ``keys``.

    Redelivered copies of a record are equal in every column, and so is
    everything derived from them, so on a batch this is a ``distinct()``: a
    hash aggregate with map-side combining, below which later filters can
    still be pushed. On a stream it is ``dropDuplicates`` on the identity, whose
    checkpointed state drops a copy however late it arrives.
    """
    if df.isStreaming:
        return df.dropDuplicates(list(keys))
    return df.distinct()


def record_values(df: DataFrame, keep: Sequence[str] = RECORD_KEY) -> DataFrame:
    """The record value as text; the message key and broker metadata are dropped."""
    return df.select(*keep, F.col("value").cast("string").alias("value"))


def drop_empty(df: DataFrame, value: str = "value") -> DataFrame:
    """Drop records whose value is NULL or has no characters; white space counts."""
    return df.where(F.col(value).isNotNull() & (F.length(value) > 0))


def parse_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed message as a Variant column ``_json`` (NULL when it is not one standard JSON value)."""
    return J.with_strict_json(df, value, JSON_COL)


def post_field_columns(j: Column) -> list[Column]:
    """The seven post columns read from a parsed message; NULL where missing or mistyped."""
    cols = []
    for f in POST_FIELDS:
        read = J.string_field if f.kind == "string" else J.int_field
        cols.append(read(j, f.json_path).alias(f.name))
    return cols


Extra = Mapping[str, Callable[[Column], Column]]


def flatten_posts(df: DataFrame, keep: Sequence[str] = RECORD_KEY, extra: Extra | None = None) -> DataFrame:
    """Lift the seven post fields out of ``_json`` next to the ``keep`` columns.

    ``extra`` maps further column names to readers of the parsed message, such
    as the author id. Each field is read once; filters on the result do not
    re-read the message.
    """
    j = F.col(JSON_COL)
    more = [fn(j).alias(name) for name, fn in (extra or {}).items()]
    fields = F.struct(*post_field_columns(j), *more)
    out = J.evaluate_once(df.select(*keep, JSON_COL), "_post", fields)
    return out.select(*keep, "_post.*")


def all_present(cols: Sequence[str] = POST_COLUMNS) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else (cond & F.col(c).isNotNull())
    return cond


def drop_invalid(df: DataFrame) -> DataFrame:
    """Keep only rows whose seven post columns are all present."""
    return df.where(all_present())


def strip_emoji(df: DataFrame, columns: Sequence[str] = ("text", "name")) -> DataFrame:
    """Delete emoji sequences from ``columns``; every other character stays, untrimmed."""
    return df.withColumns({c: strip_emoji_expr(F.col(c)) for c in columns})


def to_json_lines(df: DataFrame, out: str = "json") -> DataFrame:
    """Add ``out``: each post as one compact JSON object, keys in table column order."""
    return df.withColumn(out, F.to_json(F.struct(*POST_COLUMNS)))


def parsed_posts(records: DataFrame, keep: Sequence[str] = RECORD_KEY, extra: Extra | None = None) -> DataFrame:
    """Flattened, validated, uncleaned posts; copies of a record are not yet removed."""
    messages = drop_empty(records.select(*keep, "value"))
    if extra:
        return drop_invalid(flatten_posts(parse_messages(messages), keep, extra))
    return drop_invalid(_with_fields(messages).where("_parsed")).select(*keep, *POST_COLUMNS)


#: What is read of a message, all in one pass. Of all JSON values only strings can be read as binary.
_PARTS = """struct<created_at: binary, text: binary, retweet_count: string, reply_count: string, delete: variant,
    limit: variant, user: struct<name: binary, followers_count: string, friends_count: string>>"""


def _with_fields(df: DataFrame) -> DataFrame:
    """Add the seven post columns, and whether ``value`` is ``_parsed`` and a ``_notice``.

    The fields are read in place, without a copy of the parsed message.
    """
    w = F.col("_wrapped")
    read = F.struct(J.is_strict(w, F.col("value")).alias("parsed"), F.try_variant_get(w, J.MESSAGE, _PARTS).alias("of"))
    fields = []
    for f in POST_FIELDS:
        part = F.col(f.json_path.replace("$", "_read.of", 1))
        path = f.json_path.replace("$", J.MESSAGE, 1)
        fields.append((part.cast("string") if f.kind == "string" else J.int_field(w, path, part)).alias(f.name))
    notice = F.col("_read.of.delete").isNotNull() | F.col("_read.of.limit").isNotNull()
    parsed = J.evaluate_once(df, "_wrapped", J.wrapped(F.col("value")))
    post = F.struct(F.col("_read.parsed").alias("_parsed"), notice.alias("_notice"), *fields)
    return J.evaluate_once(J.evaluate_once(parsed, "_read", read), "_post", post).select(*df.columns, "_post.*")


def valid_posts(
    records: DataFrame,
    keep: Sequence[str] = RECORD_KEY,
    clean: bool = True,
    dedupe: bool = True,
    extra: Extra | None = None,
) -> DataFrame:
    """One row per distinct topic record whose value is a valid post.

    Copies are removed after the message has been narrowed to the seven
    columns, so the shuffle that removes them moves flat rows rather than raw
    messages. Emoji are removed after that, once per record.
    """
    keep = list(keep)
    for k in RECORD_KEY:
        if dedupe and k not in keep:
            keep.append(k)
    posts = parsed_posts(records, keep, extra)
    if dedupe:
        posts = dedupe_records(posts)
    return strip_emoji(posts) if clean else posts


def posts_only(df: DataFrame) -> DataFrame:
    return df.select(*POST_COLUMNS)


def outcome() -> Column:
    """Validation outcome of a record with its fields, the first of ``OUTCOMES`` that applies."""
    value = F.col("value")
    # For a value that parsed, its first non-blank character tells an object.
    is_object = value.rlike(r"^[ \t\r\n]*\{")
    # Most records are kept. Only objects have the fields, so these needn't be tested further.
    return (
        F.when(F.col("_parsed") & ~F.col("_notice") & all_present(), F.lit("kept"))
        .when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
        .when(~F.coalesce("_parsed", F.lit(False)), F.lit("unparsable"))
        .when(~is_object, F.lit("not_object"))
        .when(F.col("_notice"), F.lit("notice"))
        .otherwise(F.lit("invalid"))
    )


def classify_records(
    records: DataFrame,
    keep: Sequence[str] = RECORD_KEY,
    with_value: bool = True,
    with_fields: bool = False,
) -> DataFrame:
    """Every record with its validation ``outcome``; copies are not removed.

    ``with_fields`` also returns the seven (uncleaned) post columns, NULL for
    records that are not kept; ``with_value`` returns the raw value.
    """
    keep = [k for k in keep if k != "value"]
    out = _with_fields(records.select(*keep, "value")).withColumn("outcome", outcome())
    cols = [*keep, *(["value"] if with_value else []), *(POST_COLUMNS if with_fields else []), "outcome"]
    if with_fields:
        out = out.withColumns(
            {c: F.when(F.col("outcome") == "kept", F.col(c)) for c in POST_COLUMNS}
        )
    return out.select(*cols)
