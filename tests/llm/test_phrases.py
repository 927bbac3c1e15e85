import random
import re
from collections import Counter

import pyarrow as pa

from postline.llm.phrases import collocations, node_flows
from tests.llm.test_duplicates import LOWER


def expected(rows):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts.update((lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    frequent = {key: f for key, f in counts.items() if f >= 30 and len(key[1]) > 1}
    found = {}
    for (lang, words), a in frequent.items():
        inside = any(
            l2 == lang and len(w2) > len(words) and 100 * f >= 80 * a
            and any(w2[i : i + len(words)] == words for i in range(len(w2) - len(words) + 1))
            for (l2, w2), f in frequent.items()
        )
        if not inside:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[lang, words[:k]], counts[lang, words[k:]]
                cuts.append((2000000 * a // (left + right), k, left, right))
            score, _, left, right = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:2000], 1)
    }


def rows():
    pick = random.Random(11)
    words = "The of and to in river Stone été 漢字 x\x85y \x1cq".split(" ")
    ends = [" ", "  ", "\t", " ", " ", ", ", ".", "\n", "! ?", " ;"]
    out = [(None, None), ("en", ""), ("en", " \t.\n"), ("en", "one"), ("en", "the " * 4000), (None, "a b c d e " * 40)]
    for i in range(300):
        text = "".join(pick.choice(words) + pick.choice(ends) for _ in range(pick.randrange(1, 60)))
        out.append((pick.choice(["en", "de", None]), text + "once upon a time there was" * (i % 3)))
    return out + out[20:40]


def test_phrases_equal_plain_counts(spark):
    given = rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in given], "lang string, text string, f long, phrase string")
    found = collocations(docs).collect()
    assert {tuple(r) for r in found} == expected(given)
    assert len(found) == len(expected(given))


def test_no_texts_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_counts_of_small_batches_add_up():
    edges = sorted(f"{a} {b} {c} {d}" for a in "ab" for b in "abc" for c in "ab" for d in "abcd")
    rows = [(lang, edge, 7) for edge in edges for lang in ("en", "de")]
    columns = [pa.array(c) for c in zip(*rows)]
    whole, parts = Counter(), Counter()
    for count, size in ((whole, len(rows)), (parts, 5)):
        for begin in range(0, len(rows), size):
            batch = pa.RecordBatch.from_arrays([c.slice(begin, size) for c in columns], ["lang", "edge", "f"])
            for found in node_flows(batch):
                for row in found.to_pylist():
                    count[row["lang"], row["phrase"]] += row["f"]
    frequent = {key: f for key, f in whole.items() if f >= 30}
    assert frequent["en", "a b"] == 56
    assert {key: f for key, f in parts.items() if f >= 30} == frequent
