"""Small invented documents with odd rows, shared by the tests."""

import random

WORDS = "the of and to in river stone cloud Lamp paper été green walk seven 漢字 house".split()


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return [pick.choice(WORDS) + str(pick.randrange(60)) for _ in range(n)]


def documents() -> list[tuple]:
    """(doc_id, text): copies, near copies, chains of them, and odd texts."""
    base, other = prose(1, 120), prose(2, 60)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "One",
        "two short words",
        "two  short\nwords",
        " ".join(base),
        " ".join(base).upper(),
        "\n".join(base),
        " ".join(base + ["tail"]),
        " ".join(other),
        " ".join(other[:30] + base[40:80] + other[30:]),
        "x " * 5000,
        " ".join(prose(3, 9000)),
        " ".join(prose(3, 9000)[:8800]),
        "a b \x1c c\x0bd",
    ]
    step = list(base)
    for i in range(12):
        step = step[:10 * i] + [f"new{i}"] + step[10 * i + 1 :]
        texts.append(" ".join(step))
    texts += ["the same line of seven common words"] * 5
    return [(i * 3 + 1, text) for i, text in enumerate(texts)]


def frame(spark, rows, name="doc_id"):
    """The rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(*r, "x", 7, None) for r in rows], f"{name} long, text string, id string, n long, kept string"
    )
