"""Stored archives, reply threads, author ranking and the daily table against plain Python."""

import datetime
import json
import os
import random

import numpy as np

from postline.operators import archive as A
from postline.operators import graphs as G
from postline.plans.archive import archive_store
from postline.plans.daily import append_days, create_daily_table, daily_posts, reingest_day
from postline.plans.ingest import clean_posts, ingest_records, unique_table_name
from postline.schema import TOPIC_SCHEMA
from postline.sources import store
from postline.sources.offsets import OffsetLedger, offset_ranges
from postline.sources.topic import TopicSource, subscribe_topic
from postline.streaming import ledger as L
from postline.streaming.ingest import AVAILABLE_NOW

START = datetime.datetime(2026, 3, 1, 12, tzinfo=datetime.timezone.utc)


def post(number, **more):
    """A made-up feed message."""
    user = {"id": 5, "name": "Ann", "followers_count": 1, "friends_count": 2}
    return {"created_at": "Sun Mar 01 10:00:00 +0000 2026", "id": number, "text": "hello", "user": user, "retweet_count": 0, "reply_count": 0} | more


def topic(spark, messages):
    """Made-up topic records, one per message, each ten minutes after the one before."""
    rows = [
        (str(i), m if m is None or isinstance(m, str) else json.dumps(m), "t", i % 2, i // 2, START + datetime.timedelta(minutes=10 * i), 0)
        for i, m in enumerate(messages)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_archive_is_the_same_for_any_batches(spark, tmp_path):
    pick = random.Random(2)
    messages = [post(pick.randrange(12), text=f"v{i} 😀", lang=pick.choice(["en", None, 7])) for i in range(60)]
    messages += [{"delete": {"status": {"id": i}}} for i in (3, 4, 99)] + [post(3, text="again"), post("x"), post(1.5), None, "no json"]
    messages.append(post(6, extended_tweet={"full_text": "the whole text"}, in_reply_to_status_id=8, retweeted_status={"id": 2}))
    want = {}
    for m in messages:
        if isinstance(m, dict) and type(m.get("id")) is int and m["id"] not in (3, 4):
            lang = m.get("lang") if isinstance(m.get("lang"), str) else None
            text = m.get("extended_tweet", {}).get("full_text", m["text"]).replace("😀", "")
            want[m["id"]] = (lang, text, m.get("in_reply_to_status_id"), m.get("retweeted_status", {}).get("id"))
    records = topic(spark, messages)
    for name, parts in (("one", ["true"]), ("three", ["kafka_offset > 25", "kafka_offset % 3 = 0", "kafka_offset <= 26"])):
        archive = archive_store(spark, str(tmp_path / name))
        for number, part in enumerate(parts):
            archive.merge(A.archive_changes(records.where(part)), number)
            if number == 1:
                archive.compact()
        found = archive.rows().collect()
        assert {r.post_id: (r.lang, r.text, r.reply_to_post_id, r.retweet_of_post_id) for r in found} == want
        assert len(found) == len(want)


def test_threads_of_long_chains_circles_and_unseen_posts(spark):
    links = [(i, i - 1 if i else None) for i in range(10_000)]
    links += [(20_000, 20_001), (20_001, 20_000), (20_002, 20_001), (20_003, 20_003), (30_000, 5_000_000), (30_001, 5_000_000)]
    found = {r.post_id: (r.root_id, r.depth, r.thread_posts) for r in G.reply_threads(spark.createDataFrame(links, "post_id long, parent_id long")).collect()}
    want = {i: (0, i, 10_000) for i in range(10_000)} | {i: (None, None, None) for i in range(20_000, 20_004)}
    assert found == want | {30_000: (5_000_000, 1, 2), 30_001: (5_000_000, 1, 2)}


def test_no_links_have_no_threads(spark):
    assert G.reply_threads(spark.createDataFrame([], "post_id long, parent_id long")).collect() == []
    assert G.influence(spark.createDataFrame([], "source long, target long, retweets long")).collect() == []


def test_influence_equals_exact_solution(spark):
    pick = random.Random(6)
    edges = {(pick.randrange(30), pick.randrange(40)): pick.randrange(1, 9) for _ in range(120)}
    edges = {(u, v): w for (u, v), w in edges.items() if u != v}
    ids = sorted({i for e in edges for i in e})
    n, at = len(ids), {i: k for k, i in enumerate(ids)}
    step = np.zeros((n, n))
    for (u, v), w in edges.items():
        step[at[v], at[u]] = w / sum(x for (s, _), x in edges.items() if s == u)
    step[:, step.sum(axis=0) == 0] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    found = G.influence(spark.createDataFrame([(u, v, w) for (u, v), w in edges.items()], "source long, target long, retweets long")).collect()
    assert {r.user_id for r in found} == set(ids)
    for r in found:
        assert abs(r.influence / exact[at[r.user_id]] - 1) < 0.001
        had = [w for (_, v), w in edges.items() if v == r.user_id]
        assert (r.retweets, r.retweeters) == (sum(had), len(had))


def test_offset_ledger_keeps_one_range_per_gap(spark, tmp_path):
    offsets = [*range(65_000, 66_500), *range(70_000, 70_100)]
    records = spark.createDataFrame([("t", 0, o) for o in offsets + offsets[:9]], "topic string, kafka_partition int, kafka_offset long")
    assert sorted((r["first"], r["last"]) for r in offset_ranges(records).collect()) == [(65_000, 66_499), (70_000, 70_099)]
    ledger = OffsetLedger(spark, str(tmp_path / "ledger"))
    ledger.add(records, 0)
    later = spark.createDataFrame([("t", 0, 66_499), ("t", 0, 66_500), ("t", 1, 65_000)], records.schema)
    for _ in range(2):
        assert sorted(tuple(r) for r in ledger.unseen(later, 1).collect()) == [("t", 0, 66_500), ("t", 1, 65_000)]
        ledger.add(later, 1)
    assert ledger.before(2).count() == 3


def test_one_definition_of_a_stored_post(spark, tmp_path):
    records = topic(spark, [post(1), post(2, limit={"track": 3}), {"limit": {"track": 4}}, post(3, text=5)])
    ingest_records(records, str(tmp_path / "store"))
    stored = store.scan_posts(spark, str(tmp_path / "store")).collect()
    assert len(stored) == 1 and stored == clean_posts(records).collect()


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_one_day_is_replaced_alone(spark, tmp_path):
    records = topic(spark, [post(i, text=f"t{i % 9}") for i in range(200)])
    name, path, day = unique_table_name(), str(tmp_path / "daily"), START.date() + datetime.timedelta(days=1)
    posts = daily_posts(records)
    create_daily_table(spark, name, path)
    append_days(posts, name)
    append_days(posts.where(posts.day == day), name)
    before = _files(path)
    whole = sorted(posts.select("day", "text", "name").collect())
    for _ in range(2):
        found = reingest_day(spark, name, records, day)
        assert sorted(found.select("day", "text", "name").collect()) == whole
        after = _files(path)
        assert all(after.get(f) == t for f, t in before.items() if str(day) not in f)
    # A day without any post left becomes empty.
    assert reingest_day(spark, name, records.limit(0), day).where(f"day = '{day}'").count() == 0


def test_late_counts_and_progress_survive_restarts_and_copies(spark, tmp_path):
    records = topic(spark, [post(i) if i % 5 else "no json" for i in range(60)]).coalesce(1)
    folders = {k: str(tmp_path / k) for k in ("landing", "late", "late-c", "store", "progress", "store-c")}
    source = TopicSource("parquet", folders["landing"], max_per_trigger=1)
    for part in ("kafka_offset > 15", "kafka_offset <= 20", "kafka_offset % 2 = 0"):
        records.where(part).write.mode("append").parquet(folders["landing"])
        L.late_counts_stream(subscribe_topic(spark, source), folders["late"], folders["late-c"], AVAILABLE_NOW)
        L.ingest_with_progress(subscribe_topic(spark, source), folders["store"], folders["progress"], folders["store-c"], AVAILABLE_NOW)
    want = {}
    for i in range(60):
        if i % 5:
            hour = (START + datetime.timedelta(minutes=10 * i)).replace(minute=0)
            want[hour.replace(tzinfo=None)] = want.get(hour.replace(tzinfo=None), 0) + 1
    counts = L.read_late_counts(spark, folders["late"]).selectExpr("cast(window_start as string) as s", "late_posts").collect()
    assert {datetime.datetime.fromisoformat(r.s): r.late_posts for r in counts} == want
    progress = sorted(tuple(r) for r in L.read_progress(spark, folders["progress"]).collect())
    assert [p[0] for p in progress] == [0, 1, 2]
    assert sum(p[2] for p in progress) == 48 and sum(p[3] for p in progress) == 12
    assert sum(p[1] for p in progress) == sum(records.where(p).count() for p in ("kafka_offset > 15", "kafka_offset <= 20", "kafka_offset % 2 = 0"))


def test_only_embedded_posts_make_a_retweet(spark):
    embeds = [{"id": 1}, {}, None, "RT", 7, [1]]
    messages = [post(i, retweeted_status=embeds[i % 6]) if i % 7 else post(i, text="RT @ann") for i in range(150)] + ["no json"]
    records = topic(spark, messages)
    want = {}
    for i, m in enumerate(messages[:-1]):
        day = want.setdefault((START + datetime.timedelta(minutes=10 * i)).date(), [0, 0])
        day[0] += 1
        day[1] += isinstance(m.get("retweeted_status"), dict)
    found = A.retweet_share(records.union(records.limit(20))).collect()
    assert {r.day: [r.posts, r.retweets] for r in found} == want
    assert all(r.retweet_share == r.retweets / r.posts for r in found)
