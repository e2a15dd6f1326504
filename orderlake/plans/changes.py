"""Change-feed jobs: reading and summarising silver's change rows, rebuilding snapshots,
producing new change versions, and keeping gold in step with silver.

Gold is kept under a state folder holding table versions and append-only
marks; every sync writes a new table version and only then its mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import buckets, summaries
from orderlake.operators import changes as cdc
from orderlake.operators.events import exact_sum
from orderlake.operators.gold import GOLD_COLUMNS, gold_orders
from orderlake.operators.incremental import type_batches
from orderlake.operators.joins import lookup_join, new_keys
from orderlake.session import run_folder
from orderlake.sinks.tables import write_parquet
from orderlake.sources.lake import read_lake_table

# Commit times of the versions these jobs write.
DELETE_COMMIT = (2, dt.datetime(2025, 1, 6, 2, 0, 0))
UPDATE_COMMIT = (2, dt.datetime(2025, 1, 6, 2, 0, 0))
INSERT_COMMIT = (26, dt.datetime(2025, 1, 7, 2, 0, 0))
REVERT_COMMIT = (26, dt.datetime(2025, 1, 7, 2, 0, 0))
# Silver version 0 is the snapshot; version 1 enabled the feed and holds no rows.
FIRST_PROCESSED_VERSION = 1


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake_table(spark, folder, "silver_orders")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake_table(spark, folder, "order_changes").select(*cdc.CHANGE_COLUMNS)


def changes_between_versions(spark: SparkSession, folder: str, start: int = 5, end: int | None = 12) -> DataFrame:
    """Change rows of an inclusive version range, unchanged, repeats kept."""
    return cdc.changes_between(_log(spark, folder), start, end)


CHANGES_BETWEEN_VERSIONS_SQL = """
SELECT * REPLACE (timezone('UTC', _commit_timestamp) AS _commit_timestamp)
FROM order_changes WHERE _commit_version BETWEEN 5 AND 12
"""


def change_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per version with its commit time, operation and distinct changed-row counts."""
    return cdc.history(_log(spark, folder))


CHANGE_HISTORY_SQL = """
WITH folded AS (SELECT *, COUNT(*) AS copies FROM order_changes GROUP BY ALL)
SELECT version, timestamp,
       CASE WHEN inserted = n THEN 'INSERT' WHEN updated + pre = n THEN 'UPDATE'
            WHEN deleted = n THEN 'DELETE' ELSE 'MERGE' END AS operation,
       inserted, updated, deleted, rows_stored
FROM (SELECT _commit_version AS version, timezone('UTC', MAX(_commit_timestamp)) AS timestamp,
             COUNT(*) FILTER (WHERE _change_type = 'insert') AS inserted,
             COUNT(*) FILTER (WHERE _change_type = 'update_postimage') AS updated,
             COUNT(*) FILTER (WHERE _change_type = 'update_preimage') AS pre,
             COUNT(*) FILTER (WHERE _change_type = 'delete') AS deleted,
             COUNT(*) AS n, CAST(SUM(copies) AS BIGINT) AS rows_stored
      FROM folded GROUP BY _commit_version)
"""


def change_replay_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Versions whose change rows were written more than once."""
    return cdc.replayed_versions(_log(spark, folder))


CHANGE_REPLAY_DETECTION_SQL = """
WITH folded AS (SELECT *, COUNT(*) AS copies FROM order_changes GROUP BY ALL)
SELECT version, rows, distinct_rows, rows - distinct_rows AS repeated_rows
FROM (SELECT _commit_version AS version, CAST(SUM(copies) AS BIGINT) AS rows,
             COUNT(*) AS distinct_rows, MAX(copies) AS most
      FROM folded GROUP BY _commit_version)
WHERE most > 1
"""


def latest_table_version(spark: SparkSession, folder: str) -> DataFrame:
    """The highest committed version of the silver order table."""
    return cdc.latest_version(_log(spark, folder))


LATEST_TABLE_VERSION_SQL = """
SELECT MAX(_commit_version) AS latest_version FROM order_changes
"""


def latest_change_per_country(spark: SparkSession, folder: str, start: int = 2, end: int = 25) -> DataFrame:
    """Without preimages, each country's change rows of its newest version, ties included."""
    return cdc.latest_changes(cdc.changes_between(_log(spark, folder), start, end), ["country"])


LATEST_CHANGE_PER_COUNTRY_SQL = """
WITH kept AS (SELECT * FROM order_changes
              WHERE _commit_version BETWEEN 2 AND 25 AND _change_type <> 'update_preimage')
SELECT k.* REPLACE (timezone('UTC', k._commit_timestamp) AS _commit_timestamp) FROM kept k
JOIN (SELECT country, MAX(_commit_version) AS top FROM kept GROUP BY country) t
  ON k.country IS NOT DISTINCT FROM t.country AND k._commit_version = t.top
"""


def _silver_shape(changes: DataFrame) -> DataFrame:
    return changes.select(*cdc.SILVER_COLUMNS)


def snapshot_as_of(silver: DataFrame, log: DataFrame, version: int) -> DataFrame:
    """Silver as it stood after ``version``: the change rule applied to the version-0 snapshot."""
    applied = cdc.changes_between(log, 0, version)
    return cdc.apply_changes(silver.select(*cdc.SILVER_COLUMNS), applied, cdc.ORDER_LINE_KEY, _silver_shape)


def silver_snapshot_as_of_version(spark: SparkSession, folder: str, version: int = 12) -> DataFrame:
    """The silver order lines after a given version."""
    return snapshot_as_of(_silver(spark, folder), _log(spark, folder), version)


def snapshot_sql(version: int) -> str:
    """DuckDB text of the silver snapshot after ``version``, as a ``snapshot`` CTE."""
    return f"""
WITH decisive AS (
  SELECT DISTINCT * FROM order_changes
  WHERE _change_type IN ('insert', 'update_postimage', 'delete')
    AND order_number IS NOT NULL AND product_id IS NOT NULL AND _commit_version <= {int(version)}
), latest AS (
  SELECT * FROM decisive
  QUALIFY _commit_version = MAX(_commit_version) OVER (PARTITION BY order_number, product_id)
), snapshot AS (
  SELECT s.* FROM silver_orders s
  WHERE NOT EXISTS (SELECT 1 FROM latest l
                    WHERE l.order_number = s.order_number AND l.product_id = s.product_id)
  UNION ALL
  SELECT order_number, order_date, qty_ordered, unit_price, status, product_id, product_line_id, country
  FROM latest WHERE _change_type <> 'delete'
)
"""


SILVER_SNAPSHOT_AS_OF_VERSION_SQL = snapshot_sql(12) + "SELECT * FROM snapshot"

GOLD_OF_SNAPSHOT_SQL = """
SELECT order_number, product_id,
       CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(order_date AS DATE) END
         AS order_date,
       qty_ordered * unit_price AS Total_Order_Value, status, country AS Country
FROM snapshot
"""


def start_gold(spark: SparkSession, silver: DataFrame, state_path: str) -> str:
    """Store gold built from the version-0 silver snapshot, with version 1 marked processed."""
    return cdc.initialise(spark, state_path, gold_orders(silver), FIRST_PROCESSED_VERSION)


def gold_orders_incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Bring gold up to date from the unprocessed change versions, keeping a high-water mark."""
    state = run_folder(spark, "gold-sync")
    start_gold(spark, _silver(spark, folder), state)
    gold, _ = cdc.sync(spark, state, _log(spark, folder), cdc.ORDER_LINE_KEY, gold_orders)
    return gold.select(*GOLD_COLUMNS)


GOLD_ORDERS_INCREMENTAL_SYNC_SQL = snapshot_sql(10**9) + GOLD_OF_SNAPSHOT_SQL


def gold_sync_by_bucket(spark: SparkSession, folder: str, n_buckets: int = buckets.DEFAULT_BUCKETS) -> DataFrame:
    """Gold kept in hash buckets of the order-line key and synced by rewriting only the buckets with changed keys."""
    state = run_folder(spark, "gold-buckets")
    buckets.start_buckets(spark, state, gold_orders(_silver(spark, folder)), FIRST_PROCESSED_VERSION, n_buckets)
    buckets.sync_buckets(spark, state, _log(spark, folder), gold_orders)
    return buckets.read_buckets(spark, state)


def order_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every order line and the versions between which it held."""
    return cdc.line_history(_silver(spark, folder).select(*cdc.SILVER_COLUMNS), _log(spark, folder))


ORDER_LINE_HISTORY_SQL = """
WITH changes AS (
  SELECT DISTINCT * FROM order_changes
  WHERE _change_type IN ('insert', 'update_postimage', 'delete') AND order_number IS NOT NULL AND product_id IS NOT NULL
), states AS (
  SELECT *, CAST(0 AS BIGINT) AS valid_from_version FROM silver_orders
  UNION ALL
  SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp), _commit_version FROM changes WHERE _change_type <> 'delete'
), ended AS (
  SELECT order_number, order_date, qty_ordered, unit_price, status, product_id, product_line_id, country, valid_from_version,
         (SELECT MIN(_commit_version) FROM changes c WHERE c.order_number = s.order_number AND c.product_id = s.product_id
            AND c._commit_version > s.valid_from_version) AS valid_to_version
  FROM states s
)
SELECT *, valid_to_version IS NULL AS is_current FROM ended
"""


def gold_sync_stepwise(spark: SparkSession, folder: str) -> DataFrame:
    """Apply change versions to gold one at a time, reporting gold's size and key changes after each."""
    state = run_folder(spark, "gold-stepwise")
    start_gold(spark, _silver(spark, folder), state)
    return apply_stepwise(spark, state, _log(spark, folder))


def apply_stepwise(spark: SparkSession, state: str, log: DataFrame) -> DataFrame:
    """Apply each version above the stored mark alone, in order, storing a mark and report per version.

    The loop runs over version numbers only; every step reads gold and earlier
    changes for its own keys alone, in a few distributed jobs: the write of the version's decisive rows, the report
    aggregate over them, and the append of the mark, which carries the
    report. Gold itself isn't rewritten. A stopped run resumes after its
    last stored mark.
    """
    marks = f"{state}/marks"
    version, table_path = cdc.read_mark(spark, marks)
    pending = log.filter(F.col("_commit_version") > version).select("_commit_version").distinct()
    versions = [r[0] for r in pending.orderBy("_commit_version").collect()]
    last = cdc.read_marks(spark, marks).filter(F.col("version") == version).select("rows").first()
    if last is not None and last["rows"] is not None:
        gold_rows = last["rows"]
    else:
        gold_rows = cdc.current_table(spark, state, cdc.ORDER_LINE_KEY, gold_orders).count()
    for step_version in versions:
        step = cdc.changes_between(log, step_version, step_version)
        decided = cdc.store_decided(spark, state, f"v{int(step_version):09d}", step)
        changed = decided.select(*cdc.ORDER_LINE_KEY)
        before = cdc.current_table(spark, state, cdc.ORDER_LINE_KEY, gold_orders, only=changed)
        stats = step_report(before, decided, gold_rows)
        cdc.store_mark(spark, marks, int(step_version), table_path, stats)
        gold_rows = stats["rows"]
    reports = cdc.read_marks(spark, marks).filter(F.col("inserted").isNotNull())
    return reports.select(
        "version", F.col("rows").alias("gold_rows"), "inserted", "updated", "deleted"
    )


def step_report(before: DataFrame, decided: DataFrame, rows_before: int) -> dict:
    """Keys one version inserts, updates and deletes in gold, and gold's size after it.

    A key is updated when it is present before and after and its row is
    rewritten by a postimage or replaced by a different row; the size
    follows from the rows each decided key had and gets.
    """
    keys = list(cdc.ORDER_LINE_KEY)
    new_rows = gold_orders(decided.filter(F.col("_change_type") != "delete")).select(
        *keys, F.struct(*GOLD_COLUMNS).alias("_new")
    )
    old = (
        lookup_join(before, decided.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_old_rows"),
            F.min(F.struct(*GOLD_COLUMNS)).alias("_old_min"),
            F.max(F.struct(*GOLD_COLUMNS)).alias("_old_max"),
        )
    )
    joined = lookup_join(decided.select(*keys, "_change_type"), old, keys, "left").join(new_rows, keys, "left")
    present_before = F.col("_old_rows").isNotNull()
    kind = F.col("_change_type")
    same_row = (F.col("_old_rows") == 1) & (F.col("_old_min") == F.col("_new")) & (F.col("_old_max") == F.col("_new"))
    row = joined.agg(
        F.count(F.when(~present_before & (kind != "delete"), 1)).alias("inserted"),
        F.count(
            F.when(present_before & ((kind == "update_postimage") | ((kind == "insert") & ~same_row)), 1)
        ).alias("updated"),
        F.count(F.when(present_before & (kind == "delete"), 1)).alias("deleted"),
        F.coalesce(F.sum("_old_rows"), F.lit(0)).alias("_removed"),
        F.count(F.when(kind != "delete", 1)).alias("_added"),
    ).first()
    return {
        "rows": rows_before - row["_removed"] + row["_added"],
        "inserted": row["inserted"],
        "updated": row["updated"],
        "deleted": row["deleted"],
    }


def gold_orders_reference_merge(spark: SparkSession, folder: str, start: int = 2, end: int = 3) -> DataFrame:
    """Merge the latest changes per key of versions 2 to 3 into gold with two clauses.

    A matched postimage sets the status and nothing else; a change row that
    matches no gold row is inserted whatever its type.
    """
    target = gold_orders(_silver(spark, folder))
    source = cdc.latest_changes(cdc.changes_between(_log(spark, folder), start, end), list(cdc.ORDER_LINE_KEY))
    return cdc.reference_merge(target, source, cdc.ORDER_LINE_KEY, gold_orders)


GOLD_ORDERS_REFERENCE_MERGE_SQL = """
WITH target AS (
  SELECT order_number, product_id,
         CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(order_date AS DATE) END AS order_date,
         qty_ordered * unit_price AS Total_Order_Value, status, country AS Country
  FROM silver_orders
), kept AS (
  SELECT * FROM order_changes WHERE _commit_version BETWEEN 2 AND 3 AND _change_type <> 'update_preimage'
), source AS (
  SELECT k.* FROM kept k
  JOIN (SELECT order_number, product_id, MAX(_commit_version) AS top FROM kept GROUP BY ALL) t
    ON k.order_number IS NOT DISTINCT FROM t.order_number
   AND k.product_id IS NOT DISTINCT FROM t.product_id AND k._commit_version = t.top
), posts AS (
  SELECT order_number, product_id, MAX(status) AS new_status FROM source
  WHERE _change_type = 'update_postimage' GROUP BY ALL
)
SELECT t.order_number, t.product_id, t.order_date, t.Total_Order_Value,
       CASE WHEN p.order_number IS NOT NULL THEN p.new_status ELSE t.status END AS status, t.Country
FROM target t LEFT JOIN posts p ON t.order_number = p.order_number AND t.product_id = p.product_id
UNION ALL
SELECT order_number, product_id,
       CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(order_date AS DATE) END,
       qty_ordered * unit_price, status, country
FROM source s
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.order_number = s.order_number AND t.product_id = s.product_id)
"""


def synced_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after applying every change version incrementally."""
    return gold_orders_incremental_sync(spark, folder)


def gold_rebuild_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that differs, as bags, between incrementally synced gold and gold rebuilt from silver."""
    synced = synced_gold(spark, folder).select(*GOLD_COLUMNS)
    latest = cdc.latest_version(_log(spark, folder)).first()[0] or FIRST_PROCESSED_VERSION
    rebuilt = gold_orders(snapshot_as_of(_silver(spark, folder), _log(spark, folder), latest)).select(*GOLD_COLUMNS)
    only_synced = synced.exceptAll(rebuilt).select(F.lit("synced_only").alias("side"), *GOLD_COLUMNS)
    only_rebuilt = rebuilt.exceptAll(synced).select(F.lit("rebuilt_only").alias("side"), *GOLD_COLUMNS)
    return only_synced.unionByName(only_rebuilt)


def gold_country_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Gold lines, distinct orders and order value per country and status after all changes."""
    gold = synced_gold(spark, folder)
    return gold.groupBy("Country", "status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        exact_sum("Total_Order_Value").alias("total_value"),
    )


GOLD_COUNTRY_STATUS_SUMMARY_SQL = snapshot_sql(10**9) + """
, gold AS (""" + GOLD_OF_SNAPSHOT_SQL + """)
SELECT Country, status, COUNT(*) AS lines, COUNT(DISTINCT order_number) AS orders,
       CAST(SUM(CAST(Total_Order_Value AS DECIMAL(38,6))) AS DOUBLE) AS total_value
FROM gold GROUP BY Country, status
"""


def gold_summary_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Gold lines, orders and order value per country and status after every change version, kept by differences."""
    log = _log(spark, folder)
    state = run_folder(spark, "gold-summary")
    summaries.start_summary(spark, state, gold_orders(_silver(spark, folder)), FIRST_PROCESSED_VERSION)
    summaries.sync_summary(spark, state, log)
    versions = log.filter(F.col("_commit_version") > FIRST_PROCESSED_VERSION).select("_commit_version").distinct().collect()
    return summaries.summary_by_version(spark, state, sorted(r[0] for r in versions))


# Values become decimals through their text, which keeps all their digits; many totals end in half a cent.
GOLD_SUMMARY_BY_VERSION_SQL = "WITH history AS (" + ORDER_LINE_HISTORY_SQL + """)
SELECT version, country AS Country, status, COUNT(*) AS lines, COUNT(DISTINCT order_number) AS orders,
       CAST(CAST(SUM(CAST(CAST(qty_ordered * unit_price AS VARCHAR) AS DECIMAL(38,18))) AS VARCHAR) AS DOUBLE) AS total_value
FROM history JOIN (SELECT DISTINCT _commit_version AS version FROM order_changes WHERE _commit_version > 1)
  ON valid_from_version <= version AND (valid_to_version IS NULL OR valid_to_version > version)
GROUP BY version, country, status
"""


def _write_version(spark: SparkSession, purpose: str, snapshot: DataFrame, changes: DataFrame) -> str:
    root = run_folder(spark, purpose)
    write_parquet(snapshot, f"{root}/silver_orders")
    cdc.write_change_version(changes, f"{root}/order_changes")
    return root


def cdc_update_status(spark: SparkSession, folder: str) -> DataFrame:
    """Set status 'In Process' where it is 'On Hold'; write the new snapshot; return pre- and postimages."""
    snapshot, changes = cdc.update_rows(
        _silver(spark, folder), F.col("status") == "On Hold", {"status": "In Process"}, UPDATE_COMMIT
    )
    root = _write_version(spark, "cdc-update", snapshot, changes)
    return cdc.read_change_log(spark, f"{root}/order_changes")


CDC_UPDATE_STATUS_SQL = """
SELECT *, 'update_preimage' AS _change_type, CAST(2 AS BIGINT) AS _commit_version,
       TIMESTAMP '2025-01-06 02:00:00' AS _commit_timestamp
FROM silver_orders WHERE status = 'On Hold'
UNION ALL
SELECT * REPLACE ('In Process' AS status), 'update_postimage', CAST(2 AS BIGINT), TIMESTAMP '2025-01-06 02:00:00'
FROM silver_orders WHERE status = 'On Hold'
"""


def cdc_delete_cancelled(spark: SparkSession, folder: str) -> DataFrame:
    """Delete 'Cancelled' lines; write the new snapshot; return the delete change rows."""
    snapshot, changes = cdc.delete_rows(_silver(spark, folder), F.col("status") == "Cancelled", DELETE_COMMIT)
    root = _write_version(spark, "cdc-delete", snapshot, changes)
    return cdc.read_change_log(spark, f"{root}/order_changes")


CDC_DELETE_CANCELLED_SQL = """
SELECT *, 'delete' AS _change_type, CAST(2 AS BIGINT) AS _commit_version,
       TIMESTAMP '2025-01-06 02:00:00' AS _commit_timestamp
FROM silver_orders WHERE status = 'Cancelled'
"""


def cdc_insert_batch(spark: SparkSession, folder: str, batch_id: int = 1) -> DataFrame:
    """Insert a batch's lines with new, fully known keys into current silver as version 26.

    A retried commit replaces its version's partition of change rows.
    """
    log = _log(spark, folder)
    current = snapshot_as_of(_silver(spark, folder), log, 25)
    batch = type_batches(read_lake_table(spark, folder, "order_batches")).filter(F.col("batch_id") == batch_id)
    batch = batch.filter(F.col("order_number").isNotNull() & F.col("product_id").isNotNull())
    fresh = new_keys(batch, current, list(cdc.ORDER_LINE_KEY)).select(*cdc.SILVER_COLUMNS)
    snapshot, changes = cdc.insert_rows(current, fresh, INSERT_COMMIT)
    root = run_folder(spark, "cdc-insert")
    changes_path = f"{root}/order_changes"
    staged = changes.checkpoint(eager=True)
    cdc.write_change_version(staged, changes_path)
    write_parquet(snapshot, f"{root}/silver_orders")
    return cdc.read_change_log(spark, changes_path)


def cdc_revert_version(spark: SparkSession, folder: str, version: int = 12) -> DataFrame:
    """Undo one change version as version 26, keeping later changes.

    Keys that can't be undone are written to a table of their own beside the change rows.
    """
    undone, conflicts = cdc.revert_version(_log(spark, folder), version, REVERT_COMMIT)
    root = run_folder(spark, "cdc-revert")
    cdc.write_change_version(undone, f"{root}/order_changes")
    write_parquet(conflicts, f"{root}/conflicts")
    return cdc.read_change_log(spark, f"{root}/order_changes")


CDC_REVERT_VERSION_SQL = """
WITH later AS (
  SELECT DISTINCT * FROM order_changes WHERE _commit_version >= 12 AND order_number IS NOT NULL AND product_id IS NOT NULL
), undone AS (
  SELECT order_number, product_id FROM later GROUP BY ALL
  HAVING MAX(_commit_version) = 12
     AND string_agg(_change_type, ' ' ORDER BY _change_type) IN ('insert', 'delete', 'update_postimage update_preimage')
)
SELECT * REPLACE (CASE _change_type WHEN 'insert' THEN 'delete' WHEN 'delete' THEN 'insert'
                                    WHEN 'update_preimage' THEN 'update_postimage' ELSE 'update_preimage' END AS _change_type,
                  CAST(26 AS BIGINT) AS _commit_version, TIMESTAMP '2025-01-07 02:00:00' AS _commit_timestamp)
FROM later SEMI JOIN undone USING (order_number, product_id)
"""
