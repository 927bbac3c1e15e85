import hashlib
import random
from zlib import crc32

import pytest

from postline.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, part long"


def expected(rows):
    turns = {}
    for conv, turn, role, text in rows:
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    nodes, ends = {}, {}
    for c in own:
        h = crc32(str(c).encode()) % 9
        built = own.get(c - c % 5, [])[:h] + own[c][h:]
        for d in range(len(built) + 1):
            nodes.setdefault(tuple(built[:d]), []).append(c)
        ends.setdefault(tuple(built), []).append(c)
    children, leaves, saved = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0)
    for node in sorted(nodes, key=len, reverse=True):
        leaves[node] += children[node] == 0
        saved[node] += (len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {
        (
            min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), children[node], leaves[node],
            saved[node], hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
        for node, members in nodes.items()
    }


def conversations():
    """Made-up chats: shared openings, ties, null fields, one very long and one that ends early."""
    pick = random.Random(3)
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", pick.choice(["hi", "été", "漢", "yes"])) for c in range(60) for t in range(pick.randrange(1, 7))]
    rows += [(7, None, None, None), (7, None, "user", None), (8, 1, "user", "b"), (8, 1, "user", "a"), (8, 1, "user", "a"), (1003, 0, "user", "alone")]
    rows += [(70 + c, t, "user", "the same") for c in range(30) for t in range(12)]
    rows += [(205, t, "user", f"line {t % 3}") for t in range(2500)] + [(206, t, "user", f"line {t % 3}") for t in range(2300)]
    return rows


@pytest.mark.parametrize("largest", [10_000, 60])
def test_nodes_equal_plain_tree(spark, largest):
    rows = conversations()
    random.Random(1).shuffle(rows)
    found = conversation_tree(spark.createDataFrame([(*r, "x", 5) for r in rows], SCHEMA), largest).collect()
    assert {tuple(r) for r in found} == expected(rows)
    assert len(found) == len(expected(rows))


def test_no_conversations_have_no_nodes(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).collect() == []
