import re

from postline.llm import repeated_spans
from postline.llm.repeated_spans import without_repeats
from tests.llm.rows import documents, frame, prose


def expected(rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][s : s + 13]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - 12):
            if first[tuple(w[s : s + 13])] < i:
                gone |= set(range(s, s + 13))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_repeats_equal_every_window(spark, monkeypatch):
    shared = prose(7, 40)
    rows = documents() + [(200 - i, " ".join(prose(50 + i, 20) + shared + prose(80 + i, 9))) for i in range(60)]
    rows += [(300, "short"), (301, " ".join(shared[5:18])), (302, " ".join(shared[5:17]))]
    # Small buckets and slices make every path of the exchange work.
    for size in (24_000_000, 20_000):
        monkeypatch.setattr(repeated_spans, "BUCKET_BYTES", size)
        monkeypatch.setattr(repeated_spans, "SLICE_BYTES", size // 4)
        found = without_repeats(frame(spark, rows).repartition(3)).collect()
        assert len(found) == len(rows)
        assert {r.id: (r.n_words, r.n_removed, r.kept) for r in found} == expected(rows)


def test_rows_that_repeat_an_id(spark):
    a, b = " ".join(prose(1, 30)), " ".join(prose(2, 30))
    found = without_repeats(frame(spark, [(2, a), (2, a), (2, a + " " + b), (1, b), (None, a)]).repartition(2)).collect()
    assert sorted((r.id, r.n_words, r.n_removed) for r in found) == [(1, 30, 0), (2, 30, 0), (2, 30, 0), (2, 60, 30)]
    assert without_repeats(frame(spark, [])).count() == 0
