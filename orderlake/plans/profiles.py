"""Reports on the tables themselves: a profile of every column, and references that point nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.catalog import type_products
from orderlake.operators.events import type_events
from orderlake.operators.gold import gold_orders
from orderlake.operators.quality import FAILED, PASSED
from orderlake.session import run_folder
from orderlake.sources.lake import read_lake_table

# Sketches of 2^14 bytes count distinct values with a standard error of 0.8 %.
LG_SKETCH = 14


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table, all from a single pass over it.

    Distinct values are counted by sketches that tasks merge, so the pass
    shuffles one row per task, whatever the columns hold. Lengths and blanks
    are given for text, ranges for numbers.
    """

    def profile(position: int, column: str, kind: str) -> Column:
        value = F.col(f"`{column}`")
        text, number = kind == "string", kind in ("bigint", "double")
        none = F.lit(None)
        return F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(position).alias("position"),
            F.count("*").alias("rows"),
            F.count_if(value.isNull()).alias("nulls"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(LG_SKETCH))).alias("distinct_values"),
            (F.count_if(F.trim(value) == "") if text else none).cast("bigint").alias("blanks"),
            (F.min(F.length(value)) if text else none).cast("int").alias("min_length"),
            (F.max(F.length(value)) if text else none).cast("int").alias("max_length"),
            (F.min(value) if number else none).cast("double").alias("min_number"),
            (F.max(value) if number else none).cast("double").alias("max_number"),
        )

    columns = [profile(k + 1, column, kind) for k, (column, kind) in enumerate(table.dtypes)]
    return table.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def layer_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the silver and gold tables, to see where quality rules are missing."""
    orders = read_lake_table(spark, folder, "silver_orders")
    tables = {
        "silver_order_events": type_events(read_lake_table(spark, folder, "order_events")),
        "silver_products": type_products(read_lake_table(spark, folder, "product_catalog")),
        "silver_orders": orders,
        "gold_orders": gold_orders(orders),
    }
    return reduce(DataFrame.unionAll, (column_profile(table, name) for name, table in tables.items()))


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str, plain=lambda value: value) -> DataFrame:
    """Rows of ``child``, those with a null ``column``, and those whose value ``parent`` lacks; one row, also without children.

    Child rows are counted by value before the join, so a frequent value is one
    row of it. ``plain`` makes values comparable that are written differently.
    """
    counts = child.groupBy(plain(F.col(column)).alias("value")).agg(F.count("*").alias("n"))
    known = parent.select(plain(F.col(key)).alias("value")).distinct().withColumn("known", F.lit(True))
    orphan = F.col("known").isNull() & F.col("value").isNotNull()

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return counts.join(known, "value", "left").agg(
        total(F.lit(True)).alias("rows"),
        total(F.col("value").isNull()).alias("null_rows"),
        total(orphan).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
    )


def relationship_report(spark: SparkSession, folder: str, log_path: str) -> DataFrame:
    """Append the orphans of each relation between the tables to the log at ``log_path``, and return the log."""
    catalog, categories = (read_lake_table(spark, folder, name) for name in ("product_catalog", "product_categories"))

    def report(child: str, column: str, parent: str, found: DataFrame) -> DataFrame:
        names = [F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table")]
        return found.select(*names, "*", F.when(F.col("orphan_rows") == 0, PASSED).otherwise(FAILED).alias("status"))

    reports = [
        report(name, "product_id", "product_catalog", orphans(read_lake_table(spark, folder, name), "product_id", catalog, "product_id"))
        for name in ("order_events", "silver_orders", "order_changes", "order_batches")
    ]
    named = orphans(catalog, "category", categories, "category_name", lambda value: F.lower(F.trim(value)))
    reports.append(report("product_catalog", "category", "product_categories", named))
    result = reduce(DataFrame.unionAll, reports)
    result.coalesce(1).write.mode("append").parquet(log_path)
    return spark.read.schema(result.schema).parquet(log_path)


def layer_relationship_report(spark: SparkSession, folder: str) -> DataFrame:
    """Check that products and categories exist in the table they refer to, and log the orphans per relation."""
    return relationship_report(spark, folder, f"{run_folder(spark, 'checks')}/relationship_log")


def _orphans_sql(child: str, column: str, parent: str, key: str, plain: str = "{}") -> str:
    value, known = plain.format(f"c.{column}"), plain.format(key)
    orphan = f"{value} IS NOT NULL AND {value} NOT IN (SELECT {known} FROM {parent} WHERE {key} IS NOT NULL)"
    return f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {value} IS NULL) AS null_rows, COUNT(*) FILTER (WHERE {orphan}) AS orphan_rows,
       COUNT(DISTINCT {value}) FILTER (WHERE {orphan}) AS orphan_values,
       CASE WHEN COUNT(*) FILTER (WHERE {orphan}) = 0 THEN 'PASSED' ELSE 'FAILED' END AS status
FROM {child} c"""


LAYER_RELATIONSHIP_REPORT_SQL = " UNION ALL ".join(
    [
        *(_orphans_sql(t, "product_id", "product_catalog", "product_id") for t in ("order_events", "silver_orders", "order_changes", "order_batches")),
        _orphans_sql("product_catalog", "category", "product_categories", "category_name", "lower(trim({}))"),
    ]
)
