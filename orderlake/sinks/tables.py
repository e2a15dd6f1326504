"""Table sinks: layer databases, replacing and appending parquet tables.

Tables are parquet datasets registered in the session catalog. A write
that replaces a table always targets a location that the written frame
does not read from: a path has no guard against being overwritten while
it is read, so callers pass a fresh location for each new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import path_exists, run_folder


def create_layer(spark: SparkSession, layer: str, root: str, comment: str | None = None) -> str:
    """Create the database of a layer (bronze, silver, gold ...) under ``root`` if missing."""
    note = comment or f"{layer} layer"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{layer}` COMMENT '{note}' LOCATION '{root.rstrip('/')}/{layer}.db'"
    )
    return layer


def publish(df: DataFrame, layer: str, table: str, root: str, mode: str = "overwrite") -> str:
    """Write a frame as ``layer.table``, creating the layer's database first; returns the name."""
    spark = df.sparkSession
    create_layer(spark, layer, root)
    name = f"`{layer}`.`{table}`"
    path = f"{root.rstrip('/')}/{layer}.db/{table}"
    if mode == "append":
        append_table(df, name, path)
    else:
        overwrite_table(df, name, path)
    return name


def overwrite_table(df: DataFrame, name: str, path: str) -> None:
    """Replace the rows and schema of the table ``name`` stored at ``path``."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)


def replace_table(df: DataFrame, name: str) -> None:
    """Create or replace a managed table from a frame."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def attach_table(spark: SparkSession, name: str, path: str, schema_ddl: str | None = None) -> None:
    """Register the parquet files at ``path`` as table ``name`` if the catalog lacks it.

    The session catalog does not outlive its session, while the files do;
    attaching them first makes a later append add to them instead of
    replacing them.
    """
    columns = f"({schema_ddl}) " if schema_ddl else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {columns}USING parquet LOCATION '{path}'")


def append_table(df: DataFrame, name: str, path: str) -> None:
    """Append to the table ``name`` at ``path``, creating it on first use, across sessions."""
    spark = df.sparkSession
    if path_exists(spark, path) and not spark.catalog.tableExists(name.replace("`", "")):
        attach_table(spark, name, path)
    df.write.mode("append").format("parquet").option("path", path).saveAsTable(name)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write a parquet dataset at ``path``, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame into a new folder below the cluster's shared folder and read it back.

    What follows starts from the written files, so a lost executor repeats only
    the work since then, and values such as generated ids stay as they are.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
