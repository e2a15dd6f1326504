"""Reading the lake's input tables: one parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import configure

# The input tables of the order and product lakehouse.
LAKE_TABLES = (
    "order_events",
    "product_catalog",
    "product_categories",
    "silver_orders",
    "order_changes",
    "order_batches",
    "job_errors",
    "quality_rules",
)


def read_lake_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    Parquet keeps column pruning and filter pushdown in the scan, so later
    projections and predicates reach the files.
    """
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def register(df: DataFrame, name: str) -> DataFrame:
    """Name a frame as a session view, so SQL text can select from it (CTEs included)."""
    df.createOrReplaceTempView(name)
    return df
