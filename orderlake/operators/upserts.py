"""Merging incoming batches of order lines into silver, with the change rows that tell what happened.

What a batch does to a key depends only on that key's earlier rows, so all
waiting batches are worked out in one pass over the keys they touch; silver
is read once, however many batches wait.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.changes import CHANGE_COLUMNS
from orderlake.operators.incremental import ORDER_LINE_KEY, SILVER_COLUMNS, invalid_line
from orderlake.operators.joins import lookup_join


def decided_lines(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The line that each batch sets for each of its keys, and the batch rows that are set aside, with the reason.

    The row exported last decides. Rows that can't be used are ``invalid``; if
    differing rows share the last export time, all rows of the key are a
    ``conflict`` in that batch. Rows without a batch id belong to no batch.
    """
    key = ["batch_id", *ORDER_LINE_KEY]
    unusable = invalid_line() | F.col("batch_id").isNull()
    line = F.struct(*SILVER_COLUMNS)
    by_time = batches.where(~unusable).groupBy(*key, "exported_at").agg(F.min(line).alias("low"), F.max(line).alias("high"))
    last = by_time.groupBy(*key).agg(F.max(F.struct("exported_at", "low", "high")).alias("last"))
    agreed = F.col("last.low").eqNullSafe(F.col("last.high"))
    conflicts = lookup_join(batches.where(~unusable), last.where(~agreed).select(*key), key, "left_semi")
    aside = batches.where(unusable).withColumn("reason", F.lit("invalid")).unionByName(
        conflicts.withColumn("reason", F.lit("conflict"))
    )
    return last.where(agreed).select(*key, F.col("last.low").alias("line")), aside


def upsert_steps(silver: DataFrame, decided: DataFrame) -> DataFrame:
    """Per batch and key that changes: the new ``line``, how many lines it replaces (``replaced``) and the one ``before``.

    After its first batch a key holds one line, the one decided last. Only
    for the first batch are silver's lines of the key counted; ``before`` is
    one of them if there are several.
    """
    keys = decided.select(*ORDER_LINE_KEY).distinct()
    stored = (
        lookup_join(silver.select(*SILVER_COLUMNS), keys, ORDER_LINE_KEY, "left_semi")
        .groupBy(*ORDER_LINE_KEY)
        .agg(F.count("*").alias("stored"), F.min(F.struct(*SILVER_COLUMNS)).alias("stored_line"))
    )
    in_order = Window.partitionBy(*ORDER_LINE_KEY).orderBy("batch_id")
    steps = decided.withColumn("earlier", F.lag("line").over(in_order)).join(stored, ORDER_LINE_KEY, "left")
    first = F.col("earlier").isNull()
    steps = steps.select(
        "batch_id",
        *ORDER_LINE_KEY,
        "line",
        F.when(first, F.coalesce("stored", F.lit(0))).otherwise(1).alias("replaced"),
        F.when(first, F.col("stored_line")).otherwise(F.col("earlier")).alias("before"),
    )
    return steps.where(~((F.col("replaced") == 1) & F.col("before").eqNullSafe(F.col("line"))))


def upsert_changes(silver: DataFrame, steps: DataFrame, batches: DataFrame) -> DataFrame:
    """Change rows of :func:`upsert_steps`; batch ``b`` is version ``b + 1``, committed at its last export."""
    new = F.struct("line", F.when(F.col("replaced") == 0, "insert").otherwise("update_postimage").alias("_change_type"))
    old = F.struct(F.col("before").alias("line"), F.lit("update_preimage").alias("_change_type"))
    rows = steps.select("batch_id", F.inline(F.when(F.col("replaced") == 1, F.array(old, new)).otherwise(F.array(new))))
    repeated = lookup_join(
        silver.select(*SILVER_COLUMNS), steps.where("replaced > 1").select("batch_id", *ORDER_LINE_KEY), ORDER_LINE_KEY
    ).select("batch_id", F.struct(*SILVER_COLUMNS).alias("line"), F.lit("update_preimage").alias("_change_type"))
    commits = batches.groupBy("batch_id").agg(F.max("exported_at").alias("_commit_timestamp"))
    return (
        lookup_join(rows.unionByName(repeated), commits, "batch_id")
        .withColumn("_commit_version", F.col("batch_id") + 1)
        .select("line.*", "_change_type", "_commit_version", "_commit_timestamp")
        .select(*CHANGE_COLUMNS)
    )


def upserted(silver: DataFrame, steps: DataFrame) -> DataFrame:
    """Silver after all steps: each changed key holds the line decided last."""
    final = steps.groupBy(*ORDER_LINE_KEY).agg(F.max_by("line", "batch_id").alias("line"))
    kept = lookup_join(silver.select(*SILVER_COLUMNS), final.select(*ORDER_LINE_KEY), ORDER_LINE_KEY, "left_anti")
    return kept.unionByName(final.select("line.*"))
