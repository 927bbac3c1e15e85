import collections
import datetime as dt

import duckdb
import pytest

from postline.operators import messages as M
from postline.operators import reports as R
from postline.plans import legacy as LP
from postline.plans import reports as RP
from postline.plans.archive import ProfileStore
from postline.plans.ingest import topic_records
from postline.schema import POST_COLUMNS, RECORD_KEY
from tests import oracles

SQL_CHECKS = [
    (RP.dedupe_redelivered_records, RP.DISTINCT_RECORDS_SQL),
    (RP.subscribe_topic_values, RP.DISTINCT_VALUES_SQL),
    (RP.drop_empty_messages, RP.NONEMPTY_VALUES_SQL),
    (RP.offset_gap_report, RP.OFFSET_GAPS_SQL),
    (RP.producer_restarts, RP.PRODUCER_STARTS_SQL),
    (RP.late_feed_files, RP.LATE_FILES_SQL),
    (LP.sequence_keys, LP.FEED_KEYS_SQL),
]


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("topic_records", "feed_files", "stored_lines", "tracked_terms"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("job,sql", SQL_CHECKS, ids=[j.__name__ for j, _ in SQL_CHECKS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_equals_its_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = collections.Counter(tuple(_norm(v) for v in r) for r in job(spark, folder).collect())
    want = collections.Counter(tuple(_norm(v) for v in r) for r in _duck(folder, sql))
    assert got == want


@pytest.fixture(scope="module")
def small_posts(spark, small):
    records = spark.read.parquet(f"{small}/topic_records.parquet")
    return records, M.valid_posts(records, keep=[*RECORD_KEY, "broker_ts"], extra=R.AUTHOR_ID).cache()


def test_heavy_hitters_and_profiles_match_plain_python(spark, small_posts):
    records, posts = small_posts
    seen = {}
    for r in records.collect():
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        fields = oracles.valid_post(r["value"])
        if fields is None:
            continue
        obj = oracles.strict_json(r["value"])
        uid = obj["user"].get("id")
        if isinstance(uid, int) and not isinstance(uid, bool):
            seen[key] = (uid, r["broker_ts"], fields)
    per_user = collections.Counter(u for u, _, _ in seen.values())
    total = sum(per_user.values())
    want = {u: n / total for u, n in per_user.items() if n / total >= 0.01}
    got = {r["user_id"]: r["share"] for r in R.heavy_hitter_authors(posts.select(*RECORD_KEY, "user_id")).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[u] - want[u]) < 1e-9 for u in want)

    latest = {}
    for key, (uid, ts, fields) in seen.items():
        order = (ts, key[1], key[2])
        if uid not in latest or order > latest[uid][0]:
            latest[uid] = (order, fields)
    profiles = {r["user_id"]: r for r in R.author_profiles(posts).collect()}
    assert profiles.keys() == latest.keys()
    for uid, (order, fields) in latest.items():
        p = profiles[uid]
        assert (p["name"], p["followers_count"], p["friends_count"]) == (oracles.strip_emoji(fields[2]), fields[3], fields[4])
        assert p["posts"] == per_user[uid]


def test_merging_batches_in_any_order_gives_same_profiles(spark, small, small_posts, tmp_path):
    _, posts = small_posts
    whole = {tuple(r) for r in R.author_profiles(posts).drop("_order").collect()}
    records = topic_records(spark, small)
    a = records.where("kafka_partition % 2 = 0")
    b = records.where("kafka_partition % 2 = 1 or kafka_offset % 3 = 0")
    for name, batches in (("ab", (a, b, a)), ("ba", (b, a))):
        profiles = ProfileStore(spark, str(tmp_path / name))
        for number, batch in enumerate(batches):
            profiles.merge(batch, number)
        assert {tuple(r) for r in profiles.table.rows().collect()} == whole


def test_rankings_and_counts(spark, small_posts):
    _, posts = small_posts
    rows = [r.asDict() for r in posts.collect()]
    names = collections.Counter(r["name"] for r in rows)
    want = sorted(names.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = [(r["name"], r["posts"]) for r in R.top_authors_by_posts(posts).orderBy("rank").collect()]
    assert got == want

    top = sorted(rows, key=lambda r: (-r["retweet_count"], r["kafka_partition"], r["kafka_offset"]))[:10]
    got = R.most_retweeted(posts, 10).orderBy("rank").collect()
    assert [(r["kafka_partition"], r["kafka_offset"], r["rank"]) for r in got] == [
        (r["kafka_partition"], r["kafka_offset"], i + 1) for i, r in enumerate(top)
    ]

    texts = collections.defaultdict(list)
    for r in rows:
        if r["text"]:
            texts[r["text"]].append(r["name"])
    want = {t: (len(n), len(set(n))) for t, n in texts.items() if len(n) >= 2}
    got = {r["text"]: (r["posts"], r["authors"]) for r in R.duplicate_texts(posts).collect()}
    assert got == want


def test_top_k_distinct_ignores_copies(spark):
    rows = [("t", 0, i, 100 - i, "x", "n") for i in range(20)]
    df = spark.createDataFrame(rows * 3, "topic string, kafka_partition int, kafka_offset bigint, retweet_count int, text string, name string")
    top = R.most_retweeted(df.repartition(5), 4).orderBy("rank").collect()
    assert [r["kafka_offset"] for r in top] == [0, 1, 2, 3]
    firsts = R.first_k_distinct(df.repartition(4), 7, RECORD_KEY).collect()
    assert len(firsts) == 7 and len({r["kafka_offset"] for r in firsts}) == 7


def test_quantiles_sample_and_limits(spark, small_posts):
    _, posts = small_posts
    values = sorted(r[0] for r in posts.select("followers_count").collect())
    n = len(values)
    for r in R.follower_quantiles(posts).collect():
        q, v = r["quantile"], r["followers_count"]
        assert v in values
        assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
        assert sum(1 for x in values if x >= v) >= (1 - q - 0.01) * n
    s1 = sorted(map(tuple, R.sample(posts.select(*POST_COLUMNS), 0.1, 7).collect()))
    s2 = sorted(map(tuple, R.sample(posts.select(*POST_COLUMNS), 0.1, 7).collect()))
    assert s1 == s2 and abs(len(s1) - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5
    above = R.above(posts, "followers_count", 100, None).collect()
    assert all(r["followers_count"] > 100 for r in above)
    assert len(R.above(posts, "followers_count", 100, 5).collect()) == min(5, len(above))


BOUNDARY = [(99, 49), (100, 50), (101, 51), (None, None)]


def test_threshold_boundaries(spark):
    df = spark.createDataFrame(
        [("c", "t", "n", f, 1, r, 1) for f, r in BOUNDARY],
        "created_at string, text string, name string, followers_count int, friends_count int, retweet_count int, reply_count int",
    )
    assert [r["followers_count"] for r in R.above(df, "followers_count", 100, None).collect()] == [101]
    assert [r["retweet_count"] for r in R.above(df, "retweet_count", 50, None).collect()] == [51]
    assert R.above(df.limit(0), "retweet_count", 50).count() == 0
    assert R.preview(df, 10).count() == 4


def test_hashtag_trends_and_name_changes_match_plain_python(spark, small_posts):
    _, posts = small_posts
    rows = [r.asDict() for r in posts.collect()]
    trends = collections.Counter()
    for r in rows:
        day = dt.datetime.fromtimestamp(r["broker_ts"].timestamp(), dt.timezone.utc).date()
        for tag in set(t.lower() for t in oracles.regex.findall(r"(?<![\p{L}\p{N}_])#([\p{L}\p{N}_]+)", r["text"])):
            trends[(day, tag)] += 1
    got = {(r["day"], r["tag"]): r["posts"] for r in R.hashtag_trends(posts).collect()}
    assert got == dict(trends)

    names = collections.defaultdict(collections.Counter)
    for r in rows:
        if r["user_id"] is not None:
            names[r["user_id"]][r["name"]] += 1
    want = {(u, n, c) for u, ns in names.items() if len(ns) > 1 for n, c in ns.items()}
    got = {(r["user_id"], r["name"], r["posts"]) for r in R.name_changes(posts).collect()}
    assert got == want


@pytest.mark.parametrize("group_rows", [3, 17, 10_000])
def test_late_files_equal_pairwise_count(spark, group_rows):
    import random

    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(120):
        landed = base + dt.timedelta(minutes=i + rnd.choice([0, 0, -rnd.randint(0, 40), rnd.randint(0, 60)]))
        for line in range(rnd.randint(1, 3)):
            rows.append((f"feed-{i:04d}", line + 1, landed, "x"))
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at timestamp, value string")
    files = {}
    for name, _, landed, _ in rows:
        files.setdefault(name, [landed, 0])[1] += 1
    want = {}
    for f, (tf, lines) in files.items():
        c = sum(1 for g, (tg, _) in files.items() if g > f and tg < tf)
        if c:
            want[f] = (lines, c)
    got = {r["file_name"]: (r["lines"], r["overtaken_by"]) for r in R.late_files(df, group_rows).collect()}
    assert got == want


def test_ordered_limits_are_repeatable(spark):
    df = spark.createDataFrame(
        [("c", f"t{i}", "n", 100 + i, 1, 40 + i, 1) for i in range(20)],
        "created_at string, text string, name string, followers_count int, friends_count int, retweet_count int, reply_count int",
    )
    top = R.followers_above(df.repartition(4), 105, 3, order_by=["followers_count"]).collect()
    assert [r["followers_count"] for r in top] == [106, 107, 108]
    assert R.retweets_above(df, 50, None).count() == 9
    assert [r["text"] for r in R.preview(df, 2, order_by=["text"]).collect()] == ["t0", "t1"]


def test_sample_ignores_how_rows_are_split(spark):
    rows = spark.range(3000).selectExpr("id % 1500 AS a", "CAST(NULL AS STRING) AS b")
    one, two = (sorted(map(tuple, R.sample(rows.repartition(n), 0.1, 7).collect())) for n in (1, 5))
    assert one == two and 200 < len(one) < 400


def test_lateness_counts_fractions_of_a_second(spark):
    posts = spark.sql(
        "SELECT 'Sun Mar 01 00:00:00 +0000 2026' AS created_at, timestamp'2026-03-01 01:00:00' + make_dt_interval(0, 0, 0, s) AS broker_ts"
        " FROM VALUES (0.0), (0.5) AS t(s)"
    )
    row = R.late_post_share(posts).first()
    assert (row.posts, row.late_posts, row.unparsed) == (2, 1, 0)
