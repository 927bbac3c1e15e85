"""Plain-Python statements of the validation, emoji and term rules.

They share nothing with the Spark code under test (no Variant, no Java
regex) and work one message at a time, so they are only used on small tables.
"""

from __future__ import annotations

import decimal
import json
import math

import regex

INT_TEXT = regex.compile(r"[+-]?[0-9]+\Z")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class Invalid(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("repeated key")
    return dict(pairs)


def _no_constants(_):
    raise Invalid("non-standard constant")


def strict_json(text):
    """The one JSON value in ``text`` (white space around it allowed), else raise."""
    if text is None or text == "":
        raise Invalid("empty")
    try:
        return json.loads(
            text, object_pairs_hook=_no_repeats, parse_float=decimal.Decimal, parse_constant=_no_constants
        )
    except (ValueError, RecursionError) as e:
        raise Invalid(str(e)) from e


def utf8_text(s):
    """A string as Spark stores it: lone surrogates become '?'."""
    return s.encode("utf-8", "replace").decode("utf-8")


def as_count(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, decimal.Decimal):
        if not v.is_finite():
            return None
        n = int(v.to_integral_value(rounding=decimal.ROUND_DOWN))
    elif isinstance(v, str) and INT_TEXT.match(v):
        n = int(v)
    else:
        return None
    return n if INT_MIN <= n <= INT_MAX else None


def as_string(v):
    return utf8_text(v) if isinstance(v, str) else None


def post_fields(value):
    """The seven fields of a message (None where missing or mistyped); None if not an object."""
    try:
        obj = strict_json(value)
    except Invalid:
        return None
    if not isinstance(obj, dict):
        return None
    user = obj.get("user")
    user = user if isinstance(user, dict) else {}
    return (
        as_string(obj.get("created_at")),
        as_string(obj.get("text")),
        as_string(user.get("name")),
        as_count(user.get("followers_count")),
        as_count(user.get("friends_count")),
        as_count(obj.get("retweet_count")),
        as_count(obj.get("reply_count")),
    )


def valid_post(value):
    fields = post_fields(value)
    if fields is None or any(f is None for f in fields):
        return None
    return fields


def outcome(value):
    if value is None or value == "":
        return "empty"
    try:
        obj = strict_json(value)
    except Invalid:
        return "unparsable"
    if not isinstance(obj, dict):
        return "not_object"
    if "delete" in obj or "limit" in obj:
        return "notice"
    return "kept" if valid_post(value) is not None else "invalid"


_MODS = r"[️\U0001F3FB-\U0001F3FF\U000E0020-\U000E007F]*"
_PICT = r"(?:\p{Extended_Pictographic}|[\U0001F3FB-\U0001F3FF])"
EMOJI = regex.compile(
    r"[#*0-9]️?⃣|[\U0001F1E6-\U0001F1FF]{2}|" + _PICT + _MODS + r"(?:‍" + _PICT + _MODS + ")*"
)


def strip_emoji(s):
    return EMOJI.sub("", s)


def term_match(text, term):
    words = term.split()
    if not words:
        return False
    for w in words:
        pat = r"(?<![\p{L}\p{N}_])" + regex.escape(w) + r"(?![\p{L}\p{N}_])"
        if not regex.search(pat, text, flags=regex.IGNORECASE):
            return False
    return True


def tracked(value, terms):
    try:
        obj = strict_json(value)
    except Invalid:
        return False
    if not isinstance(obj, dict) or not isinstance(obj.get("text"), str):
        return False
    return any(term_match(obj["text"], t) for t in terms)


def isfinite(x):
    return x is not None and math.isfinite(x)
