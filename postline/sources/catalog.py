"""The posts table: drop, re-create over the store, query, and export a snapshot.

The table is external: it names the store directory and its schema, and
dropping it never touches the files. Because Spark caches a table's file
listing once it has been read, every read here refreshes the table first so
that appends made since are visible.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from postline.schema import POST_COLUMNS, POST_DDL

DEFAULT_TABLE = "posts"


def _quote_ident(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_table(spark: SparkSession, name: str = DEFAULT_TABLE) -> None:
    """Remove the table definition if it exists; an external table keeps its files."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote_ident(name)}")


def create_external_table(
    spark: SparkSession,
    path: str,
    name: str = DEFAULT_TABLE,
    recursive: bool = False,
) -> None:
    """Register the seven-column post schema over the store at ``path``, unpartitioned.

    Lines are read by key name; a malformed line reads as an all-NULL row.
    ``recursive`` reads a store made of one sub-directory per micro-batch.
    """
    options = ["mode 'PERMISSIVE'"]
    if recursive:
        options.append("recursiveFileLookup 'true'")
    spark.sql(
        f"CREATE TABLE {_quote_ident(name)} ({POST_DDL}) USING json "
        f"OPTIONS ({', '.join(options)}) LOCATION {_quote_str(path)}"
    )


def recreate_table(spark: SparkSession, path: str, name: str = DEFAULT_TABLE, recursive: bool = False) -> DataFrame:
    """Drop and re-create the table over ``path``, then read all of it."""
    drop_table(spark, name)
    create_external_table(spark, path, name, recursive)
    return read_table(spark, name)


def set_location(spark: SparkSession, name: str, path: str) -> None:
    """Point the table at another store directory in one catalog update."""
    spark.sql(f"ALTER TABLE {_quote_ident(name)} SET LOCATION {_quote_str(path)}")


def read_table(spark: SparkSession, name: str = DEFAULT_TABLE) -> DataFrame:
    """A full read of the table after refreshing its file listing."""
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*POST_COLUMNS)


def query_table(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any] | None = None,
    tables: tuple[str, ...] = (DEFAULT_TABLE,),
) -> DataFrame:
    """Run caller-supplied SQL, with named parameters, after refreshing ``tables``."""
    for t in tables:
        spark.catalog.refreshTable(t)
    return spark.sql(sql, args=dict(args) if args else None)


def export_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace the columnar snapshot ``name`` at ``path`` with ``df`` and register it.

    The snapshot is Parquet, typed and vectorised for reporting tools, and is
    overwritten as a whole, so running the export twice gives the same table.
    """
    (
        df.select(*POST_COLUMNS)
        .write.format("parquet")
        .mode("overwrite")
        .option("path", path)
        .saveAsTable(name)
    )
    spark.catalog.refreshTable(name)
    return spark.table(name)
