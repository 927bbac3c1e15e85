import glob
import os

from pyspark.sql import functions as F

from postline.operators import legacy as L
from postline.schema import POST_COLUMNS
from postline.sources import catalog, store

ROW = ("Mon Jan 01 00:22:14 +0000 2024", "got my #vaccination  today\nline 2", "user_87", 116, 131, 346, 9)
SCHEMA = "created_at string, text string, name string, followers_count int, friends_count int, retweet_count int, reply_count int"


def test_append_twice_creates_then_appends_crlf_utf8(spark, tmp_path):
    path = str(tmp_path / "store")
    df = spark.createDataFrame([ROW, ROW[:1] + ("café 日本語",) + ROW[2:]], SCHEMA)
    store.append_json_lines(df, path)
    store.append_json_lines(df, path)
    back = store.scan_posts(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted([ROW, ROW[:1] + ("café 日本語",) + ROW[2:]] * 2)
    raw = b"".join(open(f, "rb").read() for f in glob.glob(os.path.join(path, "part-*")))
    assert raw.count(b"\r\n") == 4 and "café".encode() in raw
    first = raw.split(b"\r\n")[0].decode()
    assert [k.split('"')[1] for k in first[1:].split(',"')][:1] == ["created_at"]
    assert first.index('"text"') < first.index('"name"') < first.index('"followers_count"')


def test_table_drop_keeps_files_and_refresh_sees_appends(spark, tmp_path):
    path = str(tmp_path / "store")
    df = spark.createDataFrame([ROW], SCHEMA)
    store.append_json_lines(df, path)
    name = "posts_test_table"
    first = catalog.recreate_table(spark, path, name)
    assert first.count() == 1
    store.append_json_lines(df, path)
    assert catalog.read_table(spark, name).count() == 2
    catalog.drop_table(spark, name)
    catalog.drop_table(spark, name)
    assert store.scan_posts(spark, path).count() == 2
    again = catalog.recreate_table(spark, path, name)
    assert again.columns == list(POST_COLUMNS)
    assert catalog.query_table(spark, f"SELECT * FROM {name} WHERE followers_count > :t", {"t": 100}, (name,)).count() == 2


def test_damaged_legacy_lines(spark):
    good = b'{"reply_count":6,"friends_count":990,"name":"W","followers_count":3703,"created_at":"c","retweet_count":98,"text":"a \\/ b"}\r'
    lines = [
        good,
        good[:40],
        b"",
        b"\r",
        good.replace(b'"name"', b'"Name"'),
        good.replace(b":3703", b':"x"'),
        good.replace(b'"text"', b'"lang":"en","text"'),
        good.replace(b'"W"', b'"\xe9"'),
    ]
    df = spark.createDataFrame([("f", i + 1, bytearray(b)) for i, b in enumerate(lines)], "file_name string, line_no bigint, line binary")
    rows = L.with_line_status(df).orderBy("line_no").collect()
    assert [r["status"] for r in rows] == [
        "readable", "malformed", "blank", "blank", "incomplete", "incomplete", "readable", "bad_bytes"
    ]
    assert rows[0]["text"] == "a / b" and rows[0]["followers_count"] == 3703
    assert rows[4]["name"] is None and rows[4]["text"] == "a / b"
    assert rows[5]["followers_count"] is None and rows[5]["friends_count"] == 990
    scanned = L.scan_lines(df).collect()
    assert len(scanned) == 6
    assert sum(1 for r in scanned if all(r[c] is None for c in POST_COLUMNS)) == 2


def test_export_overwrites_snapshot(spark, tmp_path):
    df = spark.createDataFrame([ROW, ROW], SCHEMA)
    path = str(tmp_path / "snap")
    catalog.export_table(spark, df, "posts_snapshot_test", path)
    out = catalog.export_table(spark, df, "posts_snapshot_test", path)
    assert out.count() == 2 and out.schema.simpleString() == df.schema.simpleString()
    assert out.where(F.col("followers_count") == 116).count() == 2
