"""Text expressions: emoji removal, tracked-term matching, hashtags, post times.

All of them compile to Java regular expressions or built-in datetime parsing,
so they run inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode Extended_Pictographic code points (emoji-data property), as ranges
# in hexadecimal, in code point order, from the ICU data bundled with Spark.
EXTENDED_PICTOGRAPHIC = """
A9 AE 203C 2049 2122 2139 2194-2199 21A9-21AA 231A-231B 2328 2388 23CF 23E9-23F3 23F8-23FA 24C2
25AA-25AB 25B6 25C0 25FB-25FE 2600-2605 2607-2612 2614-2685 2690-2705 2708-2712 2714 2716 271D
2721 2728 2733-2734 2744 2747 274C 274E 2753-2755 2757 2763-2767 2795-2797 27A1 27B0 27BF
2934-2935 2B05-2B07 2B1B-2B1C 2B50 2B55 3030 303D 3297 3299 1F000-1F0FF 1F10D-1F10F 1F12F
1F16C-1F171 1F17E-1F17F 1F18E 1F191-1F19A 1F1AD-1F1E5 1F201-1F20F 1F21A 1F22F 1F232-1F23A
1F23C-1F23F 1F249-1F3FA 1F400-1F53D 1F546-1F64F 1F680-1F6FF 1F774-1F77F 1F7D5-1F7FF 1F80C-1F80F
1F848-1F84F 1F85A-1F85F 1F888-1F88F 1F8AE-1F8FF 1F90C-1F93A 1F93C-1F945 1F947-1FAFF 1FC00-1FFFD
"""


def _java_class(ranges: Iterable[str]) -> str:
    parts = []
    for r in ranges:
        lo, _, hi = r.partition("-")
        parts.append(f"\\x{{{lo}}}" + (f"-\\x{{{hi}}}" if hi else ""))
    return "".join(parts)


def emoji_pattern() -> str:
    """Java regex matching one emoji sequence.

    A sequence is a keycap (``#``, ``*`` or a digit, optional VS16, U+20E3), a
    pair of regional indicators (a flag), or a pictographic character (or a
    lone skin tone) followed by skin-tone, VS16 and tag modifiers, possibly
    chained to more of those with zero-width joiners. A joiner between two
    letters, as in Indic scripts, is never touched. The leading lookahead
    skips, in one class test, every character that cannot start a sequence.
    """
    pict = "[" + _java_class(EXTENDED_PICTOGRAPHIC.split()) + r"\x{1F3FB}-\x{1F3FF}]"
    mods = r"[\x{FE0F}\x{1F3FB}-\x{1F3FF}\x{E0020}-\x{E007F}]*"
    guard = r"(?=[#*0-9\x{A9}\x{AE}\x{203C}-\x{3299}\x{1F000}-\x{1FFFD}])"
    keycap = r"[#*0-9]\x{FE0F}?\x{20E3}"
    flag = r"[\x{1F1E6}-\x{1F1FF}]{2}"
    chain = f"{pict}{mods}(?:\\x{{200D}}{pict}{mods})*"
    return f"{guard}(?:{keycap}|{flag}|{chain})"


EMOJI_PATTERN = emoji_pattern()


def strip_emoji(c: Column) -> Column:
    """``c`` with every emoji sequence deleted; nothing is trimmed or added."""
    return F.regexp_replace(c, EMOJI_PATTERN, "")


# Characters that make up a word for term and hashtag matching.
WORD_CHARS = r"\p{L}\p{N}_"

def term_words(term: str) -> list[str]:
    """A tracked term's words: split on any white space; a blank term has none."""
    return term.split()


def _quote(word: str) -> str:
    return "\\Q" + word.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def word_pattern(word: str) -> str:
    """Java regex: ``word`` as a whole word, ignoring case."""
    return f"(?iu)(?<![{WORD_CHARS}]){_quote(word)}(?![{WORD_CHARS}])"


def word_key(word: str) -> str:
    """Equal for words that the matcher takes as equal: letters fold one by one."""
    return "".join(c.lower() if len(c.lower()) == 1 else c for c in word)


def any_of(conditions: Sequence[Column]) -> Column:
    """True when any condition is, as a balanced tree, so thousands don't nest deeply."""
    level = list(conditions)
    while len(level) > 1:
        level = [level[i] | level[i + 1] if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
    return level[0]


def term_matches(text: Column, term: str) -> Column | None:
    """True when every word of ``term`` occurs in ``text`` as a whole word; None for a blank term."""
    words = list({word_key(w): w for w in term_words(term)}.values())
    if not words:
        return None
    cond = None
    for w in words:
        m = text.rlike(word_pattern(w))
        cond = m if cond is None else (cond & m)
    return F.coalesce(cond, F.lit(False))


def tracked(text: Column, terms: Sequence[str]) -> Column:
    """True when ``text`` matches any of ``terms``; blank terms are ignored.

    Raises when no usable term is given, as the feed refuses an empty filter.
    """
    seen: dict[tuple[str, ...], Column] = {}
    for t in terms:
        key = tuple(sorted({word_key(w) for w in term_words(t)}))
        if key and key not in seen:
            seen[key] = term_matches(text, t)
    if not seen:
        raise ValueError("no active tracked term")
    return any_of(list(seen.values()))


HASHTAG_PATTERN = f"(?<![{WORD_CHARS}])#([{WORD_CHARS}]+)"


def hashtags(text: Column) -> Column:
    """Distinct lower-cased hashtags of ``text`` (the characters after ``#``)."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1), F.lower))


# Feed time format: weekday, month, day, time, UTC offset, year, e.g.
# "Sun Mar 01 00:05:34 +0000 2026". The weekday is checked for shape only.
CREATED_AT_SHAPE = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
)


def created_at_timestamp(c: Column) -> Column:
    """Parse feed time text into a TIMESTAMP (UTC instant); NULL when not a valid date."""
    parsed = F.try_to_timestamp(F.substr(c, F.lit(5)), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(c.rlike(CREATED_AT_SHAPE), parsed)
