"""Sorting with positions: top-n previews and a full numbered sort.

A window with no partition moves every row into one task. The full
numbered sort avoids that: it range-partitions and sorts the rows, tags
each row with its partition and its place inside the partition, counts
rows per partition (one small row per partition) and adds the running
count of earlier partitions as an offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def preview(df: DataFrame, n: int, order: list[Column], name: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` with their position 1..n.

    ``order`` should be a total order; Spark plans the sort and limit as a
    single top-n, and numbers the at most ``n`` rows afterwards.
    """
    top = df.orderBy(*order).limit(n)
    numbered = top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(name, *df.columns)


def with_positions(df: DataFrame, order: list[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order``, computed without a single-task window.

    The sorted, tagged rows are checkpointed into the session's checkpoint
    folder, so the counting pass and the numbering pass see the same rows
    in the same places and an executor loss recomputes nothing upstream.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + local + F.lit(1)).cast("bigint")
    return numbered.select(position.alias(name), *df.columns)


def rows_below(df: DataFrame, column: str, name: str = "below", partitions: int | None = None) -> DataFrame:
    """Each distinct value of ``column`` with the number of rows of ``df`` that have a smaller one; nulls come first.

    Rows are counted per value first, so a very common value is one row here. The
    values are then added up within ranges, and the ranges' totals across them.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows")).repartitionByRange(n, column)
    ranged = counts.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part").agg(F.sum("_rows").alias("_total"))
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = F.sum("_rows").over(Window.partitionBy("_part").orderBy(column)) - F.col("_rows")
    return ranged.withColumn("_inside", inside).join(F.broadcast(offsets), "_part").select(
        column, (F.col("_offset") + F.col("_inside")).alias(name)
    )
