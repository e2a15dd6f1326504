"""Incoming order-line batches: typing raw text and appending only what is new.

Two notions of "new" exist and differ: a new key (no existing line has the
same order number and product) and a new row (the bag difference of the
batch minus the existing lines). A known key that returns with another
quantity is new as a row but not as a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import from_epoch, parse_date
from orderlake.functions.text import integer_or_null, number_or_null
from orderlake.operators.joins import lookup_join, new_keys

SILVER_COLUMNS = (
    "order_number",
    "order_date",
    "qty_ordered",
    "unit_price",
    "status",
    "product_id",
    "product_line_id",
    "country",
)
ORDER_LINE_KEY = ["order_number", "product_id"]


def typed_batch_columns():
    """Silver types from batch text: integers and prices from trimmed text, other text unchanged."""
    return [
        integer_or_null("order_number").alias("order_number"),
        F.col("order_date"),
        integer_or_null("qty_ordered").alias("qty_ordered"),
        number_or_null("unit_price").alias("unit_price"),
        F.col("status"),
        F.col("product_id"),
        integer_or_null("product_line_id").alias("product_line_id"),
        F.col("country"),
    ]


def type_batches(raw: DataFrame) -> DataFrame:
    """Typed batch rows: batch id, export time, then the eight silver columns; bad text gives null."""
    return raw.select(
        "batch_id", from_epoch("exported_epoch").alias("exported_at"), *typed_batch_columns(),
        F.col("exported_epoch"),
    )


def append_new_by_key(base: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows whose key is neither in ``base`` nor in an earlier batch; null key parts always count as new.

    All batches are decided in one pass: a new key enters with the first batch that has it.
    """
    fresh = new_keys(batches, base, ORDER_LINE_KEY)
    first = fresh.dropna(subset=ORDER_LINE_KEY).groupBy(*ORDER_LINE_KEY).agg(F.min("batch_id").alias("_first"))
    entered = F.col("_first").isNull() | (F.col("batch_id") == F.col("_first"))
    return lookup_join(fresh, first, ORDER_LINE_KEY, "left").where(entered).select(*batches.columns)


def append_new_by_row(
    base: DataFrame, batches: DataFrame, columns=SILVER_COLUMNS, stamp: str = "exported_epoch"
) -> DataFrame:
    """Rows of each batch that the table before it lacks, as bags over ``columns``.

    A row k times in the table and m times in the batch adds max(m-k, 0), after
    which the table has it max(k, m) times. So what a batch adds follows from the
    copies in ``base`` and the most copies in an earlier batch, and all batches
    are decided in one pass.

    ``stamp`` isn't compared; each row keeps its own. Of equal rows, those with
    the latest stamps are the new ones. Equal rows are counted before they are
    numbered, so a row with very many copies stays one row per batch and stamp
    until the result, and only base rows that the batches have are counted.
    """
    rows = batches.groupBy(*columns, "batch_id", stamp).agg(F.count(F.lit(1)).alias("_copies"))
    wanted = batches.select(*[F.col(c).alias(f"_w_{c}") for c in columns]).distinct()
    known = (
        lookup_join(base.select(*columns), wanted, [F.col(c).eqNullSafe(F.col(f"_w_{c}")) for c in columns], "left_semi")
        .groupBy(*[F.col(c).alias(f"_b_{c}") for c in columns])
        .agg(F.count(F.lit(1)).alias("_known"))
    )
    in_batch = Window.partitionBy(*columns, "batch_id").orderBy(stamp).rowsBetween(Window.unboundedPreceding, 0)
    before_batch = Window.partitionBy(*columns).orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1)
    table = F.greatest(F.coalesce("_known", F.lit(0)), F.coalesce("_earlier", F.lit(0)))
    return (
        rows.withColumn("_so_far", F.sum("_copies").over(in_batch))
        .withColumn("_earlier", F.max("_so_far").over(before_batch))
        .join(known, [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in columns], "left")
        .withColumn("_new", F.least(F.col("_copies"), F.col("_so_far") - table))
        .filter("_new > 0")
        .select(*columns, "batch_id", stamp, F.explode(F.sequence(F.lit(1), F.col("_new"))).alias("_copy"))
        .drop("_copy")
    )


def batch_export_window(raw: DataFrame) -> DataFrame:
    """Per batch: rows, first and last export time and the span between them in seconds."""
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        from_epoch(F.min("exported_epoch")).alias("first_export"),
        from_epoch(F.max("exported_epoch")).alias("last_export"),
        (F.max("exported_epoch") - F.min("exported_epoch")).cast("bigint").alias("span_seconds"),
    )


def invalid_line() -> Column:
    """Whether a typed line lacks a part of its key, its quantity, its price or a readable date."""
    return (
        F.col("order_number").isNull()
        | F.col("product_id").isNull()
        | F.col("qty_ordered").isNull()
        | F.col("unit_price").isNull()
        | parse_date("order_date").isNull()
    )


def batch_quality(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Per batch: rows that are invalid, exact copies of silver rows, new keys, altered copies, and repeats.

    Exact copies and known keys are found with two joins against distinct
    silver rows and distinct silver keys, keyed on the whole row and on the
    order-line key; each batch row is classified once.
    """
    typed = raw.select("batch_id", *typed_batch_columns())
    flagged = typed.withColumn("_invalid", invalid_line())
    rows_known = silver.select(*SILVER_COLUMNS).distinct().withColumn("_copy", F.lit(True))
    exact_cond = [flagged[c].eqNullSafe(rows_known[c]) for c in SILVER_COLUMNS]
    with_copy = flagged.join(rows_known, exact_cond, "left").select(flagged["*"], rows_known["_copy"])
    keys_known = silver.select(*[F.col(k).alias(f"_k_{k}") for k in ORDER_LINE_KEY]).distinct().withColumn(
        "_known", F.lit(True)
    )
    key_cond = [with_copy[k] == keys_known[f"_k_{k}"] for k in ORDER_LINE_KEY]
    classified = with_copy.join(keys_known, key_cond, "left").select(with_copy["*"], keys_known["_known"])
    valid = ~F.col("_invalid")
    is_copy = valid & F.col("_copy").isNotNull()
    is_new = valid & ~is_copy & F.col("_known").isNull()
    is_altered = valid & ~is_copy & F.col("_known").isNotNull()
    per_batch = classified.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_invalid"), 1)).alias("invalid"),
        F.count(F.when(is_copy, 1)).alias("exact_copies"),
        F.count(F.when(is_new, 1)).alias("new_keys"),
        F.count(F.when(is_altered, 1)).alias("altered"),
    )
    raw_cols = ["batch_id", *SILVER_COLUMNS]
    distinct_rows = raw.select(*raw_cols).distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("_distinct"))
    return per_batch.join(distinct_rows, "batch_id").select(
        "batch_id",
        "rows",
        "invalid",
        "exact_copies",
        "new_keys",
        "altered",
        (F.col("rows") - F.col("_distinct")).alias("repeated"),
    )
