"""Jobs over incoming order-line batches: typing, export windows, quality, and appends.

The appends add batches to an order-lines table that is partitioned by
batch id. Each batch counts as compared with the table as it stood before
it, but all waiting batches are decided in one pass, so the table is read
once however many there are. Their new rows replace their partitions, so a
rerun after a stop rewrites the same rows instead of adding them twice. A
record of applied batch ids lets a restart skip finished batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import with_load_stamp
from orderlake.operators.incremental import (
    SILVER_COLUMNS,
    append_new_by_key,
    append_new_by_row,
    batch_export_window,
    batch_quality,
    type_batches,
)
from orderlake.operators.changes import read_change_log, write_change_version
from orderlake.operators.upserts import decided_lines, upsert_changes, upsert_steps, upserted
from orderlake.session import path_exists, run_folder
from orderlake.sinks.tables import stored, write_parquet
from orderlake.sources.lake import read_lake_table

ORDER_LINES_SCHEMA = (
    "order_number bigint, order_date string, qty_ordered bigint, unit_price double, status string, "
    "product_id string, product_line_id bigint, country string, batch_id bigint, created_date bigint"
)
ORDER_LINES_COLUMNS = (*SILVER_COLUMNS, "batch_id", "created_date")

# DuckDB text of the batch typing shared by the reference SQL below.
TYPED_BATCHES_SQL = r"""
WITH typed AS (
  SELECT batch_id, make_timestamp(exported_epoch * 1000000) AS exported_at,
    CASE WHEN regexp_matches(trim(order_number), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(order_number) AS BIGINT) END
      AS order_number,
    order_date,
    CASE WHEN regexp_matches(trim(qty_ordered), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(qty_ordered) AS BIGINT) END
      AS qty_ordered,
    CASE WHEN regexp_matches(trim(unit_price), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(unit_price) AS DOUBLE) END AS unit_price,
    status, product_id,
    CASE WHEN regexp_matches(trim(product_line_id), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(product_line_id) AS BIGINT) END AS product_line_id,
    country, exported_epoch
  FROM order_batches
)
"""


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake_table(spark, folder, "order_batches")


def order_batches_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw batch text cast to the silver types without failing on bad text."""
    return type_batches(_raw(spark, folder)).drop("exported_epoch")


ORDER_BATCHES_TYPED_SQL = TYPED_BATCHES_SQL + """
SELECT * EXCLUDE (exported_epoch) FROM typed
"""


def batch_export_epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: rows and the export window as timestamps, with its span in seconds."""
    return batch_export_window(_raw(spark, folder))


BATCH_EXPORT_EPOCH_TO_TIMESTAMP_SQL = """
SELECT batch_id, COUNT(*) AS rows, make_timestamp(MIN(exported_epoch) * 1000000) AS first_export,
       make_timestamp(MAX(exported_epoch) * 1000000) AS last_export,
       MAX(exported_epoch) - MIN(exported_epoch) AS span_seconds
FROM order_batches GROUP BY batch_id
"""


def batch_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: invalid rows, exact copies of silver rows, new keys, altered copies and repeats."""
    return batch_quality(_raw(spark, folder), read_lake_table(spark, folder, "silver_orders"))


BATCH_QUALITY_REPORT_SQL = TYPED_BATCHES_SQL + """
, flagged AS (
  SELECT t.*,
    (order_number IS NULL OR product_id IS NULL OR qty_ordered IS NULL OR unit_price IS NULL
     OR NOT COALESCE(regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     AND TRY_CAST(order_date AS DATE) IS NOT NULL, FALSE)) AS invalid,
    EXISTS (SELECT 1 FROM silver_orders s
            WHERE s.order_number IS NOT DISTINCT FROM t.order_number
              AND s.order_date IS NOT DISTINCT FROM t.order_date
              AND s.qty_ordered IS NOT DISTINCT FROM t.qty_ordered
              AND s.unit_price IS NOT DISTINCT FROM t.unit_price
              AND s.status IS NOT DISTINCT FROM t.status
              AND s.product_id IS NOT DISTINCT FROM t.product_id
              AND s.product_line_id IS NOT DISTINCT FROM t.product_line_id
              AND s.country IS NOT DISTINCT FROM t.country) AS copy,
    EXISTS (SELECT 1 FROM silver_orders s
            WHERE s.order_number = t.order_number AND s.product_id = t.product_id) AS known
  FROM typed t
)
SELECT f.batch_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE invalid) AS invalid,
       COUNT(*) FILTER (WHERE NOT invalid AND copy) AS exact_copies,
       COUNT(*) FILTER (WHERE NOT invalid AND NOT copy AND NOT known) AS new_keys,
       COUNT(*) FILTER (WHERE NOT invalid AND NOT copy AND known) AS altered,
       COUNT(*) - ANY_VALUE(d.n) AS repeated
FROM flagged f
JOIN (SELECT batch_id, COUNT(*) AS n FROM (SELECT DISTINCT batch_id, order_number, order_date, qty_ordered,
        unit_price, status, product_id, product_line_id, country FROM order_batches) GROUP BY batch_id) d
  ON f.batch_id = d.batch_id
GROUP BY f.batch_id
"""


def apply_batches(
    spark: SparkSession, folder: str, state: str, pick_new: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Apply all batches not yet applied to the order-lines table below ``state`` and return the table.

    ``pick_new(table, batches)`` chooses the waiting batches' new rows. The table
    starts as the silver order lines; a record of applied batches beside it, in
    which null stands for that start, lets a later call with the same ``state`` go
    on where this one ended or stopped. Batches come with rising ids.
    """
    table_path = f"{state}/order_lines"
    applied_path = f"{state}/applied_batches"

    def record(batch_ids: list[int | None]) -> None:
        marks = spark.createDataFrame([(b,) for b in batch_ids], "batch_id bigint")
        marks.coalesce(1).write.mode("append").parquet(applied_path)

    applied = set()
    if path_exists(spark, applied_path):
        applied = {r[0] for r in spark.read.schema("batch_id bigint").parquet(applied_path).collect()}
    if None not in applied:
        base = read_lake_table(spark, folder, "silver_orders").select(
            *SILVER_COLUMNS, F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("bigint").alias("created_date")
        )
        base.write.mode("overwrite").partitionBy("batch_id").parquet(table_path)
        record([None])
    typed = type_batches(_raw(spark, folder))
    last = max((b for b in applied if b is not None), default=None)
    waiting = typed if last is None else typed.filter(F.col("batch_id") > last)
    batch_ids = [r[0] for r in waiting.where("batch_id is not null").select("batch_id").distinct().collect()]
    table = spark.read.schema(ORDER_LINES_SCHEMA).parquet(table_path)
    if batch_ids:
        before = F.col("batch_id").isNull() if last is None else F.col("batch_id").isNull() | (F.col("batch_id") <= last)
        chosen = pick_new(table.filter(before), waiting.where("batch_id is not null"))
        (
            with_load_stamp(chosen, "created_date", F.col("exported_epoch"))
            .select(*ORDER_LINES_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )
        record(sorted(batch_ids))
    return spark.read.schema(ORDER_LINES_SCHEMA).parquet(table_path).select(*ORDER_LINES_COLUMNS)


def order_batches_append_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Append each batch's lines whose key is not yet in the order-lines table, stamped with the export time."""
    return apply_batches(spark, folder, run_folder(spark, "append-new-keys"), append_new_by_key)


def order_batches_append_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append each batch's lines that differ from existing lines in some column, keeping multiplicity."""
    return apply_batches(spark, folder, run_folder(spark, "append-new-rows"), append_new_by_row)


APPEND_NEW_KEYS_SQL = TYPED_BATCHES_SQL + """
SELECT order_number, order_date, qty_ordered, unit_price, status, product_id, product_line_id, country,
       CAST(NULL AS BIGINT) AS batch_id, CAST(NULL AS BIGINT) AS created_date
FROM silver_orders
UNION ALL
SELECT order_number, order_date, qty_ordered, unit_price, status, product_id, product_line_id, country,
       batch_id, exported_epoch
FROM typed t
WHERE order_number IS NULL OR product_id IS NULL
   OR (NOT EXISTS (SELECT 1 FROM silver_orders s
                   WHERE s.order_number = t.order_number AND s.product_id = t.product_id)
       AND t.batch_id = (SELECT MIN(batch_id) FROM typed u
                         WHERE u.order_number = t.order_number AND u.product_id = t.product_id))
"""

APPEND_NEW_ROWS_SQL = TYPED_BATCHES_SQL + """
, counts AS (
  SELECT order_number, order_date, qty_ordered, unit_price, status, product_id, product_line_id, country,
         batch_id, COUNT(*) AS m
  FROM typed GROUP BY ALL
), base AS (
  SELECT order_number, order_date, qty_ordered, unit_price, status, product_id, product_line_id, country,
         COUNT(*) AS k
  FROM silver_orders GROUP BY ALL
), seen AS (
  SELECT c.*, COALESCE(b.k, 0) AS k,
         COALESCE(MAX(m) OVER (PARTITION BY c.order_number, c.order_date, c.qty_ordered, c.unit_price,
                                            c.status, c.product_id, c.product_line_id, c.country
                               ORDER BY c.batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM counts c LEFT JOIN base b
    ON c.order_number IS NOT DISTINCT FROM b.order_number AND c.order_date IS NOT DISTINCT FROM b.order_date
   AND c.qty_ordered IS NOT DISTINCT FROM b.qty_ordered AND c.unit_price IS NOT DISTINCT FROM b.unit_price
   AND c.status IS NOT DISTINCT FROM b.status AND c.product_id IS NOT DISTINCT FROM b.product_id
   AND c.product_line_id IS NOT DISTINCT FROM b.product_line_id AND c.country IS NOT DISTINCT FROM b.country
)
SELECT order_number, order_date, qty_ordered, unit_price, status, product_id, product_line_id, country,
       CAST(NULL AS BIGINT) AS batch_id
FROM silver_orders
UNION ALL
SELECT order_number, order_date, qty_ordered, unit_price, status, product_id, product_line_id, country, batch_id
FROM seen, range(CAST(GREATEST(m - GREATEST(k, before), 0) AS BIGINT)) r
"""


def upsert_batches(spark: SparkSession, silver: DataFrame, batches: DataFrame, state: str) -> None:
    """Merge all batches that wait into silver, keeping everything below ``state``.

    ``silver`` is what the first batch meets; later calls go on from the last
    snapshot. Batches come with rising ids. ``changes`` holds the change rows by
    version, ``set_aside`` the rows that could not be used by batch, and
    ``silver/after=N`` the snapshot after batch N. The last batch is marked when
    all three are written, so a call after a stop repeats the same batches and
    replaces what the stopped one left.
    """
    marks = f"{state}/merged_batches"
    if path_exists(spark, marks):
        last = spark.read.schema("batch_id bigint").parquet(marks).agg(F.max("batch_id")).first()[0]
        silver = spark.read.schema(silver.select(*SILVER_COLUMNS).schema).parquet(f"{state}/silver/after={last}")
        batches = batches.where(F.col("batch_id") > last)
    newest = batches.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return
    decided, aside = decided_lines(batches)
    steps = stored(upsert_steps(silver, decided), "upsert-steps")
    write_change_version(upsert_changes(silver, steps, batches), f"{state}/changes")
    by_batch = aside.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
    by_batch.parquet(f"{state}/set_aside")
    write_parquet(upserted(silver, steps), f"{state}/silver/after={newest}")
    write_parquet(spark.createDataFrame([(newest,)], "batch_id bigint").coalesce(1), marks, "append")


def silver_batch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all incoming batches into silver and return the change rows, from which gold can be synced."""
    state = run_folder(spark, "batch-upsert")
    upsert_batches(spark, read_lake_table(spark, folder, "silver_orders"), type_batches(_raw(spark, folder)), state)
    return read_change_log(spark, f"{state}/changes")


SILVER_BATCH_UPSERT_SQL = TYPED_BATCHES_SQL + """
, usable AS (
  SELECT batch_id, exported_at, order_number, product_id,
         {'order_number': order_number, 'order_date': order_date, 'qty_ordered': qty_ordered,
          'unit_price': unit_price, 'status': status, 'product_id': product_id,
          'product_line_id': product_line_id, 'country': country} AS line
  FROM typed
  WHERE batch_id IS NOT NULL AND order_number IS NOT NULL AND product_id IS NOT NULL AND qty_ordered IS NOT NULL
    AND unit_price IS NOT NULL AND regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND TRY_CAST(order_date AS DATE) IS NOT NULL
), newest AS (
  SELECT *, rank() OVER (PARTITION BY batch_id, order_number, product_id ORDER BY exported_at DESC NULLS LAST) AS age
  FROM usable
), decided AS (
  SELECT batch_id, order_number, product_id, ANY_VALUE(line) AS line
  FROM newest WHERE age = 1 GROUP BY ALL HAVING COUNT(DISTINCT line) = 1
), steps AS (
  SELECT *, LAG(line) OVER in_order AS earlier, row_number() OVER in_order AS step FROM decided
  WINDOW in_order AS (PARTITION BY order_number, product_id ORDER BY batch_id)
), held AS (
  SELECT batch_id, order_number, product_id, earlier AS old FROM steps WHERE step > 1
  UNION ALL
  SELECT p.batch_id, p.order_number, p.product_id,
         {'order_number': s.order_number, 'order_date': s.order_date, 'qty_ordered': s.qty_ordered,
          'unit_price': s.unit_price, 'status': s.status, 'product_id': s.product_id,
          'product_line_id': s.product_line_id, 'country': s.country}
  FROM steps p JOIN silver_orders s ON s.order_number = p.order_number AND s.product_id = p.product_id
  WHERE p.step = 1
), counted AS (
  SELECT p.batch_id, p.order_number, p.product_id, ANY_VALUE(p.line) AS line, COUNT(h.batch_id) AS n,
         COUNT(h.batch_id) FILTER (WHERE h.old IS NOT DISTINCT FROM p.line) AS equal
  FROM steps p LEFT JOIN held h USING (batch_id, order_number, product_id) GROUP BY ALL
), changed AS (SELECT * FROM counted WHERE NOT (n = 1 AND equal = 1)
), changes AS (
  SELECT batch_id, line, CASE WHEN n = 0 THEN 'insert' ELSE 'update_postimage' END AS kind FROM changed
  UNION ALL
  SELECT batch_id, old, 'update_preimage' FROM changed JOIN held USING (batch_id, order_number, product_id)
)
SELECT line.order_number, line.order_date, line.qty_ordered, line.unit_price, line.status, line.product_id,
       line.product_line_id, line.country, kind AS _change_type, batch_id + 1 AS _commit_version,
       committed AS _commit_timestamp
FROM changes JOIN (SELECT batch_id, MAX(exported_at) AS committed FROM typed GROUP BY batch_id) USING (batch_id)
"""
