import hashlib
import random
import re

from corpus_pipeline import drop_near_copies
from postline.llm.components import components
from postline.llm.exact_duplicates import exact_duplicates
from postline.llm.near_duplicates import _candidates, near_duplicates
from tests.llm.rows import documents, frame, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_components(rows, percent=85):
    number = {}
    sets = {i: {number.setdefault(s, len(number)) for s in shingles(t)} for i, t in rows}
    links = []
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                links.append((a, b))
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[b] > group[a]:
                group[b] = group[a]
                changed = True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_equal_all_pairs(spark):
    rows = documents()
    found = near_duplicates(frame(spark, rows), 85).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected_components(rows)
    assert len(found) == len(rows)


def test_only_buckets_of_several_groups_give_pairs(spark):
    shared = spark.createDataFrame([(band, 7, i) for band in (0, 1) for i in range(1, 6)], "band int, key long, id long")
    buckets = spark.createDataFrame([(0, 7, [1, 5, 3]), (1, 7, [1, 5, 2])], "band int, key long, centres array<long>")

    def pairs(groups):
        placed = spark.createDataFrame([(i, 100, g) for i, g in groups.items()], "id long, n long, group long")
        return {tuple(r) for r in _candidates(shared, buckets, placed, 85).collect()}

    assert pairs(dict.fromkeys(range(1, 6), 1)) == set()
    assert pairs({1: 1, 2: 1, 3: 1, 4: 1, 5: 5}) == {(1, 5), (2, 5), (3, 5), (4, 5)}


def template_family(pairs):
    """Documents of one template, about 0.78 alike, in pairs that are about 0.86 alike."""
    pick, template, rows = random.Random(5), prose(7, 404), []
    for i in range(pairs):
        places = pick.sample(range(4, 400, 6), 8)
        for own in (places[2:5], places[5:8]):
            text = list(template)
            for at in places[:2]:
                text[at] = f"pair{i}"
            for at in own:
                text[at] = f"own{len(rows)}"
            rows.append((len(rows), " ".join(text)))
    pick.shuffle(rows)
    return [(i, text) for i, (_, text) in enumerate(rows)]


def test_near_duplicates_within_a_large_template_family(spark):
    rows = template_family(200)
    want = expected_components(rows)
    assert 150 < sum(kept for *_, kept in want.values()) <= 200
    found = near_duplicates(frame(spark, rows), 85).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in found} == want


def test_pipeline_drops_copies_that_are_80_percent_alike(spark):
    base = prose(11, 204)
    near = [f"new{i}" if i in (20, 60, 100, 140) else word for i, word in enumerate(base)]
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(prose(12, 204)))]
    assert [group for _, group, _ in expected_components(rows).values()] == [1, 2, 3]
    assert [group for _, group, _ in expected_components(rows, 80).values()] == [1, 1, 3]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3]


def test_near_duplicates_without_rows_or_ids(spark):
    assert near_duplicates(frame(spark, []), 85).count() == 0
    assert near_duplicates(frame(spark, [(None, "a b")]), 85).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 199), (199, 200), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 130), 100) | {199: 199, 200: 199}
    assert found == want


def test_exact_duplicates_equal_a_dictionary(spark):
    rows = documents()
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    groups = {}
    for i, text in normal.items():
        groups.setdefault(text, []).append(i)
    for all_digests in (True, False):
        found = exact_duplicates(frame(spark, rows), all_digests=all_digests).collect()
        assert len(found) == len(rows)
        for r in found:
            group = groups[normal[r.id]]
            assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.id == min(group))
            if all_digests or len(group) > 1:
                assert r.digest == hashlib.sha256(normal[r.id].encode()).hexdigest()
    assert exact_duplicates(frame(spark, [])).count() == 0


def test_exact_duplicates_of_rows_that_repeat_an_id(spark):
    start = "the same beginning of both texts, longer than what is hashed first: "
    rows = [(1, "one"), (1, start + "a"), (1, start + "b"), (2, start + "b"), (2, "one"), (2, "other"), (None, "one")]
    for all_digests in (True, False):
        found = exact_duplicates(frame(spark, rows), all_digests=all_digests).collect()
        assert sorted((r.id, r.keep_id, r.group_size) for r in found) == [(1, 1, 1), (1, 1, 2), (1, 1, 2), (2, 1, 2), (2, 1, 2), (2, 2, 1)]
