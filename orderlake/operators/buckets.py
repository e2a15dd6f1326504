"""Tables kept in hash buckets of their key, so that a sync rewrites only the buckets it changes.

A state folder holds the bucket files and append-only marks. Each sync writes its
buckets into a new folder and then appends one mark, with the version it
reached and the buckets that folder replaces. Files without a mark don't
count: a sync that stops between two buckets leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.changes import CHANGE_COLUMNS, ORDER_LINE_KEY, apply_decided, changes_between, decisive_changes
from orderlake.session import path_exists

# ``replaced`` are the buckets that a step wrote anew, ``filled`` those of them that still have rows.
MARK_SCHEMA = "version bigint, n_buckets int, folder string, replaced array<int>, filled array<int>, columns string"
DEFAULT_BUCKETS = 64


def bucket_of(keys: tuple[str, ...], n_buckets: int) -> Column:
    """The bucket of a key, from 0 to ``n_buckets - 1``; keys with the same null parts share one."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def _marks(spark: SparkSession, state_path: str) -> list:
    """The stored marks by version: one per sync, so few."""
    path = f"{state_path}/marks"
    if not path_exists(spark, path):
        return []
    return spark.read.schema(MARK_SCHEMA).parquet(path).orderBy("version").collect()


def _write(table: DataFrame, state_path: str, version: int, n_buckets: int, replaced: list[int]) -> None:
    """Write the rows of the replaced buckets, one file per bucket and task, and then their mark."""
    spark = table.sparkSession
    folder = f"{state_path}/buckets/v{version:09d}-{uuid.uuid4().hex}"
    table.withColumn("_bucket", F.col("bucket")).repartition("_bucket").write.partitionBy("_bucket").parquet(folder)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
    written = spark.read.schema(f"{columns}, _bucket int").parquet(folder).select("_bucket").distinct()
    filled = sorted(row[0] for row in written.collect())
    mark = [(version, n_buckets, folder, replaced, filled, columns)]
    spark.createDataFrame(mark, MARK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state_path}/marks")


def start_buckets(
    spark: SparkSession, state_path: str, table: DataFrame, version: int, n_buckets: int = DEFAULT_BUCKETS, keys=ORDER_LINE_KEY
) -> None:
    """Store a table in buckets as it stands after ``version``, unless the state folder has one."""
    if n_buckets < 2:
        raise ValueError("a table in buckets needs two of them at least")
    if not _marks(spark, state_path):
        _write(table.withColumn("bucket", bucket_of(keys, n_buckets)), state_path, version, n_buckets, list(range(n_buckets)))


def bucket_files(spark: SparkSession, state_path: str) -> dict[int, str]:
    """The folder with the current rows of each bucket that has any."""
    found: dict[int, str] = {}
    for mark in _marks(spark, state_path):
        for bucket in mark.replaced:
            found.pop(bucket, None)
        found |= {bucket: f"{mark.folder}/_bucket={bucket}" for bucket in mark.filled}
    return found


def read_buckets(spark: SparkSession, state_path: str, buckets: list[int] | None = None) -> DataFrame:
    """The table's rows with their ``bucket``; of the given buckets only, if any are given."""
    marks = _marks(spark, state_path)
    if not marks:
        raise RuntimeError(f"no table has been stored under {state_path}")
    files = bucket_files(spark, state_path)
    paths = [path for bucket, path in sorted(files.items()) if buckets is None or bucket in buckets]
    if not paths:
        return spark.createDataFrame([], marks[-1].columns)
    return spark.read.schema(marks[-1].columns).parquet(*paths)


def sync_buckets(
    spark: SparkSession,
    state_path: str,
    log: DataFrame,
    shape: Callable[[DataFrame], DataFrame],
    up_to: int | None = None,
    keys=ORDER_LINE_KEY,
) -> list[int]:
    """Apply the change versions above the stored one and return the buckets that were rewritten.

    The changes are decided once and written beside the buckets. Only buckets
    with a changed key are read and written; ``shape`` turns change rows into
    rows of the table.
    """
    marks = _marks(spark, state_path)
    if not marks:
        raise RuntimeError(f"no table has been stored under {state_path}")
    version, n_buckets = marks[-1].version, marks[-1].n_buckets
    pending = changes_between(log, version + 1, up_to)
    top = pending.agg(F.max("_commit_version")).first()[0]
    if top is None:
        return []
    path = f"{state_path}/decided/v{top:09d}-{uuid.uuid4().hex}"
    decided = decisive_changes(pending, keys).select(*CHANGE_COLUMNS, bucket_of(keys, n_buckets).alias("bucket"))
    decided.write.parquet(path)
    decided = spark.read.schema(decided.schema).parquet(path)
    changed = sorted(row.bucket for row in decided.select("bucket").distinct().collect())

    def with_bucket(rows: DataFrame) -> DataFrame:
        return shape(rows).withColumn("bucket", bucket_of(keys, n_buckets))

    after = apply_decided(read_buckets(spark, state_path, changed), decided, keys, with_bucket)
    _write(after, state_path, top, n_buckets, changed)
    return changed
