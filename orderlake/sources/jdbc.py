"""Remote tables through Spark's JDBC source: table scans, pushed-down subqueries, parallel range
reads and catalog links that keep the rows in the remote database.

Credentials are always supplied by the caller, as a mapping of JDBC
properties (``user``, ``password``, ``driver`` ...); nothing here reads them
from code or the environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, credentials: dict | None = None, **options) -> dict:
    """The option map of one JDBC read: URL, caller credentials, then read options."""
    merged = {"url": url}
    merged.update({k: str(v) for k, v in (credentials or {}).items()})
    merged.update({k: str(v) for k, v in options.items() if v is not None})
    return merged


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    credentials: dict | None = None,
    fetch_size: int = 10000,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a remote table; with a partition column, bounds and a count, as parallel range reads.

    The bounds only split the range into ``num_partitions`` strides: rows
    outside them, and rows with a null partition value, are still read by
    the first and last partitions. The four range settings go together; a
    partition count alone would read one partition.
    """
    ranged = [partition_column, lower_bound, upper_bound, num_partitions]
    if any(v is not None for v in ranged) and not all(v is not None for v in ranged):
        raise ValueError("a parallel read needs partition_column, lower_bound, upper_bound and num_partitions")
    options = jdbc_options(
        url,
        credentials,
        dbtable=table,
        fetchsize=fetch_size,
        partitionColumn=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
    )
    return spark.read.format("jdbc").options(**options).load()


def read_jdbc_query(
    spark: SparkSession, url: str, query: str, credentials: dict | None = None, fetch_size: int = 1000
) -> DataFrame:
    """Run a subquery in the remote database and read only its result rows.

    The subquery should fix its own order before any row limit, since a
    remote limit without an order returns arbitrary rows.
    """
    options = jdbc_options(url, credentials, dbtable=f"({query}) remote_query", fetchsize=fetch_size)
    return spark.read.format("jdbc").options(**options).load()


def link_table(
    spark: SparkSession,
    name: str,
    url: str,
    table: str,
    credentials: dict | None = None,
    replace: bool = False,
    **options,
) -> DataFrame:
    """Register a remote table in the catalog without copying it, keeping an earlier link unless ``replace``.

    Extra options (such as ``tablelock``) are passed through to the link.
    Queries on the linked table push filters and columns to the remote side.
    """
    settings = jdbc_options(url, credentials, dbtable=table, **options)
    rendered = ", ".join(f"{k} '{_quote(v)}'" for k, v in settings.items())
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING jdbc OPTIONS ({rendered})")
    return spark.table(name)


def _quote(value: str) -> str:
    return str(value).replace("\\", "\\\\").replace("'", "\\'")
