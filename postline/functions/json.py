"""Strict JSON parsing and typed field reads, built on Spark's Variant type.

Spark's ``try_parse_json`` already rejects single quotes, ``NaN``, leading
zeros, comments, raw control characters and any object that repeats a key, at
every depth. It does, however, stop at the end of the first JSON value and
ignore whatever follows, so ``{"a":1} junk`` would pass. Parsing strictly
closes that gap without a second parse for almost every row:

* The message is parsed with a fixed number after it, ``[[[value,number]]]``. Text after
  the first value must then break the parse, close the inner array early or come
  before the number, so that the number isn't the second element there.
* A message could only pass with text after its value if it brought that number
  itself. Messages that hold its digits, which a post almost never does, are parsed a
  second time inside an object, where a closing bracket after the value is an error.

Expressions here are plain Column builders. Because Catalyst copies a
projected expression into every filter that is pushed below the projection,
callers that filter on parsed fields should materialise the parse with
``evaluate_once``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "918273645546372819"
#: Path of the message in the Variant that ``wrapped`` gives.
MESSAGE = "$[0][0][0]"
_AFTER = "$[0][0][1]"

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
# A count given as text: optional sign and ASCII digits, nothing else.
_DIGIT_STRING = r"^[+-]?[0-9]+\z"


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append ``expr`` as column ``name``, computed exactly once per row.

    A generator is a barrier for filter pushdown, so later filters read the
    column instead of re-evaluating a costly expression such as a JSON parse.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _exists(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant").isNotNull()


def wrapped(value: Column) -> Column:
    """Variant with ``value`` at ``MESSAGE``, for ``is_strict``. Fields are best read from it in place."""
    return F.try_parse_json(F.concat(F.lit("[[["), value, F.lit(f",{_END}]]]")))


def is_strict(w: Column, value: Column) -> Column:
    """Whether ``value``, whose ``wrapped`` form is ``w``, is exactly one standard JSON value.

    White space may surround the value. NULL, empty text, non-standard JSON,
    an object that repeats a key, or anything after the value gives false.
    """
    end = F.try_variant_get(w, _AFTER, "string")
    # Text can spell the digits with escapes, so it doesn't count as the number.
    whole = F.coalesce(end == _END, F.lit(False)) & string_field(w, _AFTER).isNull()
    object_ok = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull()
    return whole & (~F.contains(value, F.lit(_END)) | object_ok)


def with_strict_json(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the Variant of column ``value``, NULL unless it ``is_strict``.

    The parse runs once per row, however many fields and filters read ``out``.
    """
    df = evaluate_once(df, "_wrapped", wrapped(F.col(value)))
    w = F.col("_wrapped")
    # Looking the message itself up copies it whole, so that is only done for the result.
    strict = F.when(is_strict(w, F.col(value)), F.variant_get(w, MESSAGE, "variant"))
    return evaluate_once(df, out, strict).drop("_wrapped")


def json_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path``: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def string_field(v: Column, path: str) -> Column:
    """The field when it is a JSON string, else NULL (numbers, objects, null, missing)."""
    # Of all JSON values only strings can be read as bytes.
    return F.try_variant_get(v, path, "binary").cast("string")


def int_field(v: Column, path: str, as_text: Column | None = None) -> Column:
    """A 32-bit count: a JSON number, or a signed digit string, truncated toward zero.

    Booleans, padded or fractional strings, objects and values that do not fit
    32 bits after truncation give NULL. ``as_text`` is the field as a string, if it has been read already.
    """
    t = json_type(v, path)
    as_text = F.try_variant_get(v, path, "string") if as_text is None else as_text
    # Plain digits are accepted as a number and as text, so most counts need no look at their type.
    return F.when(as_text.rlike(_DIGIT_STRING), as_text.try_cast("int")).when(
        t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL"), F.try_variant_get(v, path, "int")
    )


def integer_id(v: Column, path: str) -> Column:
    """A JSON integer that fits 64 bits (an author or post id), else NULL."""
    return F.when(json_type(v, path) == "BIGINT", F.try_variant_get(v, path, "bigint"))


def strict_int_field(v: Column, path: str) -> Column:
    """A JSON integer (no fraction, exponent or quotes) within 32 bits, else NULL."""
    return F.when(json_type(v, path) == "BIGINT", F.try_variant_get(v, path, "int"))
