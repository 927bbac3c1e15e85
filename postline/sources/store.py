"""The JSON-lines post store: append, scan, compact, and the shared work folder.

The store is a directory of JSON-lines part files, one UTF-8 object per line
ending in CR LF, keys in table column order. Executors write their own part
files, so nothing is gathered on the driver, and an append job either commits
all of its files or none of them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from postline.schema import POST_COLUMNS, POST_SCHEMA

LINE_END = "\r\n"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stores, checkpoints and snapshots made by the jobs live under it, so they
    survive the loss of any executor.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
        # A single-machine session has no shared folder to name: use a fresh
        # folder of its own.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under ``work_root`` for one run of job ``name``."""
    return f"{work_root(spark)}/postline/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; any other trouble with it raises an error."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def read_if_written(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """The rows under ``path`` and its sub-folders, or none if nothing was ever written there."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").format(fmt).load(path)


def append_json_lines(df: DataFrame, path: str) -> None:
    """Append posts to the store at ``path``, creating it when absent.

    Rows are written as UTF-8 JSON objects in table column order, each line
    ending in CR LF. The write is one Spark job; a failed job leaves no
    partial files visible to readers.
    """
    (
        df.select(*POST_COLUMNS)
        .write.mode("append")
        .option("lineSep", LINE_END)
        .option("encoding", "UTF-8")
        .option("ignoreNullFields", "true")
        .json(path)
    )


def scan_posts(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read a post store by key name with the fixed schema; a malformed line is an all-NULL row."""
    reader = spark.read.schema(POST_SCHEMA).option("mode", "PERMISSIVE")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.json(path)


def store_size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the data files under ``path`` (from file metadata, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def compact_store(spark: SparkSession, path: str, target_file_bytes: int = 128 << 20) -> str:
    """Rewrite the store at ``path`` into files of about ``target_file_bytes``.

    The rows are copied into a new sibling version directory and the new path
    is returned; the old files are left in place for readers that still hold
    them. Switching a table to the returned location (``ALTER TABLE ... SET
    LOCATION``) is a single catalog update, so a reader sees all rows before
    compaction or all rows after it, never a mix.
    """
    size = store_size_bytes(spark, path)
    files = max(1, -(-size // max(1, target_file_bytes)))
    out = f"{path.rstrip('/')}-compacted-{uuid.uuid4().hex[:8]}"
    rows = scan_posts(spark, path)
    append_json_lines(rows.repartition(files), out)
    return out
