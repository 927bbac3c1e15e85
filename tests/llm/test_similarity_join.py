import glob
import os

import numpy as np
import pyarrow as pa

from postline.llm.similarity_join import GROUPS, _leaf_pairs, may_reach, similarity_join
from postline.llm.words import Words
from postline.sources.store import work_root
from tests.llm.rows import documents, frame
from tests.llm.test_duplicates import expected_components, template_family


def expected(rows):
    return {i: (n, group) for i, (n, group, _) in expected_components(rows, 80).items()}


def test_groups_equal_all_pairs(spark):
    rows = documents()
    found = similarity_join(frame(spark, rows)).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == expected(rows)
    assert len(found) == len(rows)


def test_short_texts_equal_all_pairs(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(words[i % 7 : i % 7 + 5 + i // 7])) for i in range(140)]
    found = similarity_join(frame(spark, rows)).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == expected(rows)


def test_family_whose_members_are_just_not_alike(spark):
    rows = template_family(120)
    found = similarity_join(frame(spark, rows)).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == expected(rows)


def test_cells_are_stored_once(spark):
    folder = f"{work_root(spark).removeprefix('file:')}/postline"
    before = set(glob.glob(f"{folder}/*"))
    similarity_join(frame(spark, documents())).collect()
    new = set(glob.glob(f"{folder}/*")) - before
    assert len([path for path in new if "cells" in spark.read.parquet(path).columns]) == 1


def test_stored_shingles_take_less_than_seven_bytes(spark):
    rng = np.random.default_rng(5)
    common = " ".join(f"w{i}" for i in rng.integers(0, 10**6, 20_000))
    folder = f"{work_root(spark).removeprefix('file:')}/postline"
    before = set(glob.glob(f"{folder}/join-sets-*"))
    similarity_join(frame(spark, [(i, f"{common} end{i}") for i in range(4)])).collect()
    (new,) = set(glob.glob(f"{folder}/join-sets-*")) - before
    shingles = sum(len(r.shingles) for r in spark.read.parquet(new).collect())
    assert shingles >= 40_000
    assert sum(os.path.getsize(f) for f in glob.glob(f"{new}/*.parquet")) < 7 * shingles


def test_leaves_of_a_cell_meet_once(spark):
    rows = [(1, 10, 7), (1, 11, 7), (1, 12, 8), (1, 13, None), (1, 14, 9), (2, 20, None), (3, 30, 5)]
    found = [tuple(r) for r in _leaf_pairs(spark.createDataFrame(rows, "cell long, leaf long, only long")).collect()]
    want = [(10, 12), (10, 13), (10, 14), (11, 12), (11, 13), (11, 14), (12, 13), (12, 14), (13, 13), (13, 14), (20, 20)]
    assert sorted(found) == want


def test_no_documents(spark):
    assert similarity_join(frame(spark, [])).collect() == []


def test_bound_never_rules_out_a_pair_that_is_alike():
    rng = np.random.default_rng(4)
    for _ in range(200):
        union = rng.integers(0, 1 << 50, rng.integers(2, 400))
        only = rng.permutation(len(union))[: len(union) // 5]
        cut = rng.integers(0, len(only) + 1)
        sets = [np.delete(union, only[:cut]), np.delete(union, only[cut:])]
        points = [np.bincount(s % GROUPS, minlength=GROUPS)[None] for s in sets]
        sizes = [np.array([len(s)]) for s in sets]
        assert may_reach(points[0], sizes[0], points[1], sizes[1], 80)[0, 0]


def test_words_of_mirrored_letters_have_different_hashes():
    # Made-up words that cancel out in a plain polynomial hash.
    word = "a"
    for _ in range(12):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    hashes = Words(pa.array([word, other, word])).hashes()
    assert hashes[0] != hashes[1] and hashes[0] == hashes[2]
