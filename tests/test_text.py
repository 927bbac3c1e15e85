import json

import pytest
from pyspark.sql import functions as F

from postline.functions.text import created_at_timestamp, hashtags, strip_emoji, tracked
from postline.operators import messages as M
from tests import oracles

EMOJI_CASES = [
    ("a 😀 b", "a  b"),
    ("👍🏽ok", "ok"),
    ("x👨‍👩‍👧y", "xy"),
    ("🇺🇸 go", " go"),
    ("1️⃣ #1 100%", " #1 100%"),
    ("❤️", ""),
    ("© ™", " "),
    ("café 日本語 5°", "café 日本語 5°"),
    ("क्‍ष", "क्‍ष"),
    (":) :smile:", ":) :smile:"),
    ("🏴󠁧󠁢󠁳󠁣󠁴󠁿 flag", " flag"),
    ("", ""),
]


def test_emoji_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in EMOJI_CASES], "s string")
    got = [r[0] for r in df.select(strip_emoji(F.col("s"))).collect()]
    assert got == [b for _, b in EMOJI_CASES]


def test_emoji_removal_is_idempotent_and_matches_unicode_property(spark, small, odd):
    for folder in (small, odd):
        posts = M.valid_posts(spark.read.parquet(f"{folder}/topic_records.parquet"), clean=False)
        rows = posts.select(
            "text", "name", strip_emoji(F.col("text")).alias("t1"), strip_emoji(strip_emoji(F.col("text"))).alias("t2"),
            strip_emoji(F.col("name")).alias("n1"),
        ).collect()
        for r in rows:
            assert r["t1"] == r["t2"]
            assert r["t1"] == oracles.strip_emoji(r["text"]), r["text"]
            assert r["n1"] == oracles.strip_emoji(r["name"]), r["name"]


MATCH = ["Vaccination", "#vaccination", "@vaccination", "VACCINATION,", "anti-vaccination", "vaccination😀"]
NO_MATCH = ["vaccinations", "antivaccination", "vaccination_day", "évaccination"]


def test_term_cases(spark):
    texts = MATCH + NO_MATCH
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(tracked(F.col("s"), ["  vaccination "])).collect()]
    assert got == [True] * len(MATCH) + [False] * len(NO_MATCH)


def test_multi_word_terms_need_all_words_in_any_order(spark):
    df = spark.createDataFrame([("shot after the booster",), ("booster only",), ("BOOSTER\tSHOT",)], "s string")
    got = [r[0] for r in df.select(tracked(F.col("s"), ["booster shot"])).collect()]
    assert got == [True, False, True]


def test_empty_term_list_is_an_error():
    with pytest.raises(ValueError):
        tracked(F.col("s"), ["", "   "])


def test_hashtags(spark):
    df = spark.createDataFrame([("#Vax and #vax, a#b #ok_1 #", )], "s string")
    assert sorted(df.select(hashtags(F.col("s"))).first()[0]) == ["ok_1", "vax"]


def test_created_at(spark):
    df = spark.createDataFrame(
        [("Sun Mar 01 00:05:34 +0000 2026",), ("Mon Mar 01 02:05:34 +0200 2026",), ("not a date",), ("Sun Feb 30 00:00:00 +0000 2026",)],
        "s string",
    )
    got = [r[0] for r in df.select(F.date_format(created_at_timestamp(F.col("s")), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2026-03-01 00:05:34", "2026-03-01 00:05:34", None, None]


def test_a_thousand_terms_and_words_that_fold_alike(spark):
    terms = [f"term{i} word{i}" for i in range(1000)] + ["straße", "strasse"]
    texts = ["Word7 and TERM7", "term7 word8", "die strasse", "DIE STRAßE", "strassen"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(tracked(F.col("s"), terms)).collect()] == [True, False, True, True, False]
