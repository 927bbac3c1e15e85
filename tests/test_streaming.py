import os

import pytest
from pyspark.sql import functions as F

from postline.operators import messages as M
from postline.sources import store
from postline.sources.topic import TopicSource, subscribe_topic
from postline.streaming import ingest as S

ONCE = S.AVAILABLE_NOW


def _land(records, folder, files):
    records.repartitionByRange(files, "broker_ts", "kafka_offset").write.mode("append").parquet(folder)


def _records(spark, folder):
    return spark.read.parquet(f"{folder}/topic_records.parquet")


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_equals_batch_and_restarts_are_exact(spark, small, tmp_path):
    records = _records(spark, small)
    cut = records.agg(F.percentile_approx("broker_ts", 0.5)).first()[0]
    landing, out, ckpt = (str(tmp_path / d) for d in ("landing", "store", "ckpt"))
    src = TopicSource("parquet", landing, max_per_trigger=1)
    _land(records.where(F.col("broker_ts") <= F.lit(cut)), landing, 3)
    S.ingest_stream(subscribe_topic(spark, src), out, ckpt, ONCE)
    _land(records.where(F.col("broker_ts") > F.lit(cut)), landing, 3)
    S.ingest_stream(subscribe_topic(spark, src), out, ckpt, ONCE)
    first = _bag(store.scan_posts(spark, out))
    S.ingest_stream(subscribe_topic(spark, src), out, ckpt, ONCE)
    assert _bag(store.scan_posts(spark, out)) == first
    assert first == _bag(M.posts_only(M.valid_posts(records)))


def test_nonempty_batches_skip_batches_without_posts(spark, small, tmp_path):
    records = _records(spark, small)
    landing, out, ckpt = (str(tmp_path / d) for d in ("landing", "out", "ckpt"))
    # A made-up batch of records that are all rejected.
    bad = records.limit(20).withColumns(
        {"value": F.lit("{'not': 'json'}"), "kafka_offset": F.col("kafka_offset") + 10**12}
    )
    bad.coalesce(1).write.parquet(landing)
    src = TopicSource("parquet", landing, max_per_trigger=1)
    S.ingest_nonempty_batches(subscribe_topic(spark, src), out, ckpt, ONCE)
    assert not os.path.exists(out) or os.listdir(out) == []
    _land(records, landing, 2)
    S.ingest_nonempty_batches(subscribe_topic(spark, src), out, ckpt, ONCE)
    dirs = sorted(os.listdir(out))
    assert dirs and all(d.startswith("batch_id=") for d in dirs)
    back = spark.read.schema(store.POST_SCHEMA).option("recursiveFileLookup", "true").json(out)
    assert _bag(back) == _bag(M.posts_only(M.valid_posts(records)))


def test_late_posts_are_written_from_one_kept_copy_of_the_batch(spark, small, tmp_path, monkeypatch):
    topic, out, side, ckpt = (str(tmp_path / name) for name in ("topic", "out", "side", "ckpt"))
    _land(_records(spark, small), topic, 2)
    frames, kept = type(spark.range(1)), []
    persist = frames.persist
    monkeypatch.setattr(frames, "persist", lambda df, *level: kept.append(1) or persist(df, *level))
    source = subscribe_topic(spark, TopicSource("parquet", topic, max_per_trigger=1))
    S.ingest_with_late_side_output(source, out, side, ckpt, S.AVAILABLE_NOW)
    batches = [name for name in os.listdir(out) if name.startswith("batch_id=")]
    assert len(kept) == len(batches) == 2
    assert spark.read.json(out).count() == M.classify_records(_records(spark, small)).where("outcome = 'kept'").distinct().count()


def test_window_counts_equal_batch_counts(spark, small, tmp_path):
    records = _records(spark, small)
    landing, out, ckpt = (str(tmp_path / d) for d in ("landing", "out", "ckpt"))
    _land(records, landing, 4)
    S.window_counts_stream(subscribe_topic(spark, TopicSource("parquet", landing)), out, ckpt, ONCE)
    got = {(r["window_start"], r["posts"]) for r in S.read_window_counts(spark, out).collect()}
    posts = M.valid_posts(records, keep=["topic", "kafka_partition", "kafka_offset", "broker_ts"], clean=False)
    want = posts.groupBy(F.window("broker_ts", "5 minutes").start.alias("w")).count()
    assert got == {(r["w"], r["count"]) for r in want.collect()}


def test_dedupe_stream_keeps_first_copy_only(spark, small, tmp_path):
    records = _records(spark, small)
    landing, out, ckpt = (str(tmp_path / d) for d in ("landing", "out", "ckpt"))
    _land(records, landing, 3)
    _land(records.limit(50), landing, 1)
    S.dedupe_stream(subscribe_topic(spark, TopicSource("parquet", landing)), out, ckpt, ONCE)
    assert _bag(spark.read.parquet(out).select(*records.columns)) == _bag(records.distinct())


def test_publish_stream_numbers_like_batch_and_replays_keep_keys(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    lines = [
        '{"text":"vaccination today"}',
        "",
        '{"text":"nothing"}\r',
        '{"text":"Vaccination again"}\r',
    ]
    for i in range(3):
        p = landing / f"feed-{i}.jsonl"
        p.write_text("\n".join(lines) + "\n")
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
    out, ckpt = str(tmp_path / "topic"), str(tmp_path / "ckpt")
    S.publish_stream(spark, str(landing), ["vaccination"], out, ckpt, ONCE)
    S.publish_stream(spark, str(landing), ["vaccination"], out, ckpt, ONCE)
    got = sorted((int(r["key"]), r["value"]) for r in spark.read.option("recursiveFileLookup", "true").parquet(out).collect())
    assert [k for k, _ in got] == list(range(1, 7))
    assert [v for _, v in got] == ['{"text":"vaccination today"}', '{"text":"Vaccination again"}'] * 3


def test_a_small_published_batch_is_numbered_in_one_range(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "feed.jsonl").write_text("".join(f'{{"text":"vaccination {i}"}}\n' for i in range(40)))
    sent = []

    def send(records, _path):
        sent.append((records.rdd.getNumPartitions(), sorted(int(r["key"]) for r in records.collect())))

    S.publish_stream(spark, str(landing), ["vaccination"], str(tmp_path / "out"), str(tmp_path / "ckpt"), ONCE, send)
    assert sent == [(1, list(range(1, 41)))]


def test_unreadable_state_stops_the_job(spark, small, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    _land(_records(spark, small).limit(50), landing, 1)
    src = TopicSource("parquet", landing, max_per_trigger=1)
    S.topic_stream_from_latest(spark, src, ckpt)
    for name in ("start-offsets", "ledger"):
        folder = tmp_path / f"ckpt-{name}"
        folder.mkdir(exist_ok=True)
        # A made-up damaged file.
        (folder / "part-00000.parquet").write_bytes(b"damaged")
    with pytest.raises(Exception):
        S.topic_stream_from_latest(spark, src, ckpt).sparkSession.read.parquet(f"{ckpt}-start-offsets").collect()
    with pytest.raises(Exception):
        S._first_key(spark, f"{ckpt}-ledger", 3)
    assert S._first_key(spark, f"{ckpt}-none", 3) == (1, False)


def test_streams_that_stored_nothing_have_no_rows(spark, tmp_path):
    nothing = str(tmp_path / "nothing")
    assert S.read_window_counts(spark, nothing).collect() == []
    late = store.read_if_written(spark, nothing, S.LATE_SCHEMA)
    assert late.count() == 0 and late.columns[-1] == "lag_seconds"


def test_logs_on_a_disk_are_written_by_plain_renames(spark, tmp_path):
    setting = "spark.sql.streaming.checkpointFileManagerClass"
    with S.quick_local_logs(spark, str(tmp_path / "store"), f"file:{tmp_path}/ckpt"):
        assert spark.conf.get(setting).endswith("FileSystemBasedCheckpointFileManager")
    assert spark.conf.get(setting, None) is None


def test_feed_files_are_read_once_each_also_when_late(spark, tmp_path):
    # Made-up posts, one to a file.
    post = '{"created_at":"c","text":"t%d","user":{"name":"n","followers_count":1,"friends_count":1},"retweet_count":0,"reply_count":0}\n'
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "store"), str(tmp_path / "ckpt")
    landing.mkdir()
    triggers = []
    for files in ([3, 4, 5], [1], []):
        for i in files:
            (landing / f"{i}.txt").write_text(post % i)
            os.utime(landing / f"{i}.txt", (1_000_000 + i, 1_000_000 + i))
        query = S.feed_ingest_stream(spark, str(landing), out, ckpt, ONCE)
        triggers.append(sum(p.numInputRows > 0 for p in query.recentProgress))
    assert triggers == [3, 1, 0]
    assert sorted(r.text for r in store.scan_posts(spark, out).collect()) == ["t1", "t3", "t4", "t5"]
