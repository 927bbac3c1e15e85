import base64
import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from postline.llm import tokens
from postline.llm.archive import read_archive, write_archive
from postline.llm.lengths import length_histogram, token_counts
from postline.llm.packing import pack_documents
from postline.llm.tokens import VOCABULARY
from tests.llm.rows import documents, frame

PAGES = [
    (1, "http://a.example/", "<p>é</p>"),
    (2, None, None),
    (3, "http://b.example/x y\r\nWARC-Type: resource", "<p>é</p>"),
    (4, "", ""),
    (5, "http://c.example/", "<p>é</p>"),
    (6, "http://d.example/", "x" * 300_000),
    (6, "http://d.example/", "x" * 300_000),
    (None, "http://e.example/", "lost"),
]


def test_archive_gives_back_every_record(spark, tmp_path):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, address int")
    for least, refers in ((0, {3: 1, 5: 1, 4: 2}), (5, {3: 1, 5: 1})):
        path = str(tmp_path / str(least))
        write_archive(pages, path, date="2026-01-01T00:00:00Z", least_bytes=least)
        found = read_archive(spark, path).collect()
        assert sorted(r.page_id for r in found) == [1, 2, 3, 4, 5, 6, 6]
        html = {i: (h or "").encode() for i, _, h in PAGES}
        for r in found:
            assert bytes(r.payload) == html[r.page_id]
            assert r.payload_bytes == len(r.payload)
            assert r.payload_digest == base64.b32encode(hashlib.sha1(r.payload).digest()).decode()
            assert (r.record_type, r.refers_to) == (("revisit", refers[r.page_id]) if r.page_id in refers else ("response", None))
            assert bytes(r.header).endswith(b"\r\n\r\n") and bytes(r.header).count(b"\r\nWARC-Type: ") == 1
        stored = spark.read.parquet(f"{path}/payloads")
        assert stored.count() == stored.select("address").distinct().count() == 3


def reference_ids(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows}


ODD = [(900, "It's the dogs' <|endoftext|> 'tis ΣΑΣ İx 12ab3 ,,a a,b. \x85z Å ﬁ 👍🏽 we'LL"), (901, None)]


def test_packing_places_every_id_once(spark):
    rows = documents() + ODD
    want = {i: [*ids, 1] for i, ids in reference_ids(rows).items()}
    for capacity in (2048, 100):
        pieces = pack_documents(frame(spark, rows).repartition(2), capacity=capacity).collect()
        for doc, ids in want.items():
            own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
            assert [x for p in own for x in np.frombuffer(p.ids, "<u4").tolist()] == ids
            assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
            assert all(p.length == len(p.ids) // 4 and p.doc_tokens == len(ids) for p in own)
        sequences = {}
        for p in pieces:
            sequences.setdefault(p.sequence_id, []).append(p)
        padding = 0
        for own in sequences.values():
            own.sort(key=lambda p: p.offset)
            assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
            size = sum(p.length for p in own)
            assert size <= capacity
            padding += capacity - size if size & (size - 1) else 0
        assert padding <= 0.03 * sum(map(len, want.values()))
    assert pack_documents(frame(spark, [])).count() == 0


def test_length_histogram_equals_a_loop(spark):
    rows = documents() + ODD
    sizes = [len(ids) for ids in reference_ids(rows).values()]
    found = length_histogram(token_counts(frame(spark, rows))).collect()
    assert sorted(r.n_tokens for r in found) == sorted(set(sizes))
    for r in found:
        fitting = [s for s in sizes if s <= r.n_tokens]
        assert (r.documents, r.fitting, r.longer) == (sizes.count(r.n_tokens), len(fitting), len(sizes) - len(fitting))
        assert r.fitting_tokens == sum(fitting) and r.truncated_tokens == sum(min(s, r.n_tokens) for s in sizes)
        assert r["quantile"] == len(fitting) / len(sizes)
    assert length_histogram(token_counts(frame(spark, []))).count() == 0


def test_forgotten_words_are_encoded_alike(monkeypatch):
    text = " ".join(f"word{i % 7} Plain, letters{i % 3}!" for i in range(40))
    whole = tokens.WordEncoder(tokens.vocabulary_path()).encode(text)
    monkeypatch.setattr(tokens, "MOST_WORDS", 3)
    monkeypatch.setattr(tokens, "MOST_NEW_WORDS", 4)
    assert tokens.WordEncoder(tokens.vocabulary_path()).encode(text) == whole


def test_words_of_any_letters_are_encoded_as_the_tokenizer_does():
    plain, encoder = Tokenizer.from_file(tokens.vocabulary_path()), tokens.WordEncoder(tokens.vocabulary_path())
    pick = random.Random(8)
    letters = [chr(c) for c in range(33, 0x600) if chr(c).isprintable() and not chr(c).isspace()] + list("İıßẞǅŉ漢字한😀")
    words = ["".join(pick.choice(letters) for _ in range(pick.randrange(1, 6))) + pick.choice(["", ".", ",", "!?", "'s"]) for _ in range(20000)]
    words += ["ALİ.", "ALİ,", "İ", "Straße.", "x" * 5000]
    wrong = [w for w in words if encoder.encode(w) != np.array(plain.encode(w, add_special_tokens=False).ids, dtype="<u4").tobytes()]
    assert wrong == []
