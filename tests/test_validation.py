import pytest
from pyspark.sql import functions as F

from postline.functions import json as J
from postline.operators import messages as M
from postline.schema import POST_COLUMNS, RECORD_KEY
from tests import oracles

BASE = (
    '{"created_at":"Mon Jan 01 00:22:14 +0000 2024","text":"got my #vaccination today",'
    '"user":{"name":"user_87","followers_count":116,"friends_count":131},'
    '"retweet_count":346,"reply_count":9}'
)


def with_field(raw_field, replacement):
    return BASE.replace(raw_field, replacement)


# Made-up messages, each paired with whether its record should be kept and,
# when kept, its followers_count.
CASES = [
    (BASE, 116),
    (BASE + "\r\n", 116),
    (BASE + "  \t", 116),
    (BASE + " x", None),
    (BASE + '{"a":1}', None),
    (BASE + "]]] x", None),
    (BASE + "]", None),
    (BASE + ",1", None),
    (BASE[:40], None),
    ("", None),
    (None, None),
    ("[1,2]", None),
    ("42", None),
    ('{"limit":{"track":7}}', None),
    (BASE.replace('"', "'"), None),
    (with_field('"followers_count":116', '"followers_count":"116"'), 116),
    (with_field('"followers_count":116', '"followers_count":"+116"'), 116),
    (with_field('"followers_count":116', '"followers_count":" 116"'), None),
    (with_field('"followers_count":116', '"followers_count":"116.7"'), None),
    (with_field('"followers_count":116', '"followers_count":116.7'), 116),
    (with_field('"followers_count":116', '"followers_count":-116.7'), -116),
    (with_field('"followers_count":116', '"followers_count":1e2'), 100),
    (with_field('"followers_count":116', '"followers_count":true'), None),
    (with_field('"followers_count":116', '"followers_count":3000000000'), None),
    (with_field('"followers_count":116', '"followers_count":2147483647'), 2147483647),
    (with_field('"followers_count":116', '"followers_count":2147483647.9'), 2147483647),
    (with_field('"followers_count":116', '"followers_count":null'), None),
    (with_field('"followers_count":116', '"Followers_count":116'), None),
    (with_field('"followers_count":116', '"followers_count":116,"followers_count":117'), None),
    (with_field('"text":"got my #vaccination today"', '"text":5'), None),
    (with_field('"text":"got my #vaccination today"', '"text":""'), 116),
    (with_field('"created_at":"Mon Jan 01 00:22:14 +0000 2024"', '"created_at":"not a date"'), 116),
    (with_field('"retweet_count":346', '"retweet_count":-3'), 116),
    (with_field('"retweet_count":346,', ""), None),
    (with_field('"user":{"name":"user_87","followers_count":116,"friends_count":131},', '"user":"someone",'), None),
    (with_field('"user":{"name":"user_87","followers_count":116,"friends_count":131},', '"user":[1],'), None),
    (with_field('"name":"user_87"', '"name":{"first":"a"}'), None),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [("t", 0, i, v) for i, (v, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value string")


def test_validation_cases(cases):
    kept = {r["kafka_offset"]: r["followers_count"] for r in M.valid_posts(cases, clean=False).collect()}
    for i, (value, followers) in enumerate(CASES):
        assert kept.get(i) == followers, (i, value)


def test_kept_plus_rejected_is_input(cases):
    classified = M.classify_records(cases).groupBy("outcome").count().collect()
    assert sum(r["count"] for r in classified) == len(CASES)
    for r in M.classify_records(cases).collect():
        assert r["outcome"] == oracles.outcome(r["value"]), r["value"]


def test_a_message_sent_twice_gives_two_rows(spark):
    rows = [("t", 0, 1, BASE), ("t", 0, 2, BASE), ("t", 0, 1, BASE)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value string")
    assert M.posts_only(M.valid_posts(df)).count() == 2


@pytest.mark.parametrize("which", ["small", "odd"])
def test_valid_posts_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    records = spark.read.parquet(f"{folder}/topic_records.parquet")
    got = {
        tuple(r[c] for c in (*RECORD_KEY, *POST_COLUMNS))
        for r in M.valid_posts(records, clean=False).collect()
    }
    want = set()
    for r in records.select(*RECORD_KEY, "value").collect():
        fields = oracles.valid_post(r["value"])
        if fields is not None:
            want.add((r["topic"], r["kafka_partition"], r["kafka_offset"], *fields))
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_outcomes_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    records = spark.read.parquet(f"{folder}/topic_records.parquet")
    got = {tuple(r) for r in M.classify_records(records, with_value=False).distinct().collect()}
    want = {
        (r["topic"], r["kafka_partition"], r["kafka_offset"], oracles.outcome(r["value"]))
        for r in records.select(*RECORD_KEY, "value").collect()
    }
    assert got == want


def test_parse_runs_once_per_row(spark, small):
    records = spark.read.parquet(f"{small}/topic_records.parquet")
    plan = M.valid_posts(records).where(F.col("followers_count") > 100)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson(concat([[[") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_message_is_copied_out_of_the_parse_once(spark):
    df = J.with_strict_json(spark.createDataFrame([('{"a":1}',)], "value string"), "value", "parsed")
    plan = df._jdf.queryExecution().analyzed().toString()
    assert plan.count("$[0][0][0],") == 1


def test_fields_are_read_without_a_copy_of_the_message(spark):
    df = spark.createDataFrame([("t", 0, 1, '{"a":1}')], "topic string, kafka_partition int, kafka_offset bigint, value string")
    for read in (M.classify_records(df), M.parsed_posts(df)):
        plan = read._jdf.queryExecution().analyzed().toString()
        assert "$[0][0][0], VariantType" not in plan and "schema_of_variant($[0][0][0]" not in plan
        assert plan.count("$[0][0][0],") == 1


def test_text_after_the_value_never_passes(spark):
    # Made-up messages that bring the number or the brackets that the parse adds itself.
    end = J._END
    escaped = "".join(f"\\u003{d}" for d in end)
    junk = ["]", "]]]", "]]] x", f",{end}", f",{end}]]] x", f",{end}]]]", f',"{end}"]]] x', f',"{escaped}"]]] x', f",{end}.0]]]", ",1", "}"]
    rows = [('{"a":1}' + j, False) for j in junk] + [(f'{{"a":{end}}}', True), (f'["{end}"] ', True), ('[[[1]]]', True)]
    df = J.with_strict_json(spark.createDataFrame(rows, "value string, good boolean"), "value", "parsed")
    assert [r.value for r in df.where("(parsed is not null) <> good").collect()] == []
    assert df.count() == len(rows)


def test_counts_as_numbers_and_text(spark):
    values = ["12", '"12"', '"+5"', '"-7"', "1.9", "-1.9", "1e2", '"1.5"', '" 12"', "true", '"true"', "null", "2147483648", '"2147483648"', "[1]", '{"b":1}', "12.0"]
    want = [12, 12, 5, -7, 1, -1, 100, None, None, None, None, None, None, None, None, None, 12]
    df = spark.createDataFrame([(i, f'{{"a":{v}}}') for i, v in enumerate(values)], "i int, value string")
    read = J.with_strict_json(df, "value", "j").select("i", J.int_field(F.col("j"), "$.a").alias("n"), J.string_field(F.col("j"), "$.a").alias("s"))
    rows = sorted(read.collect())
    assert [r.n for r in rows] == want
    assert [r.s for r in rows if r.s is not None] == [v[1:-1] for v in values if v.startswith('"')]
