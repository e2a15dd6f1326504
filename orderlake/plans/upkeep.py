"""Upkeep of the event tables: repairing quarantined events and erasing inactive buyers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_event_time
from orderlake.operators.events import SILVER_EVENT_SCHEMA, type_events
from orderlake.operators.repairs import repaired_events
from orderlake.operators.retention import erase_inactive_buyers
from orderlake.plans.events import TYPED_EVENTS_SQL
from orderlake.plans.layers import BRONZE_EVENT_QUARANTINE_SQL, QUARANTINE_COLUMNS, quarantine_reasons
from orderlake.session import run_folder
from orderlake.sinks.tables import write_parquet
from orderlake.sources.lake import read_lake_table

RETENTION_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def repair_quarantine(events: DataFrame, catalog_ids: DataFrame, root: str) -> DataFrame:
    """Check raw events, repair the invalid ones and store all of them; returns one row per invalid event.

    Below ``root``, ``silver_order_events`` holds the valid events in one
    partition and the repaired ones in another, ``order_events_quarantine`` those
    that are still invalid, and ``repairs`` all invalid ones with what became of
    them. Each of them is replaced as a whole, so a rerun adds no event twice.
    """
    spark = events.sparkSession
    marked = quarantine_reasons(events, catalog_ids)
    write_parquet(marked, f"{root}/checked")
    marked = spark.read.schema(marked.schema).parquet(f"{root}/checked")
    filled = repaired_events(marked.where("size(reasons) > 0").drop("reasons"), events, catalog_ids)
    outcome = type_events(quarantine_reasons(filled, catalog_ids), keep=("source_file", "repaired", "reasons"))
    write_parquet(outcome, f"{root}/repairs")
    repairs = spark.read.schema(outcome.schema).parquet(f"{root}/repairs")
    silver = f"{root}/silver_order_events"
    write_parquet(type_events(marked.where("size(reasons) = 0")), f"{silver}/origin=valid")
    write_parquet(repairs.where("size(reasons) = 0").drop("source_file", "repaired", "reasons"), f"{silver}/origin=repaired")
    write_parquet(repairs.where("size(reasons) > 0"), f"{root}/order_events_quarantine")
    return repairs


def event_quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined events with values filled in from their orders, and the rules that they still break."""
    events = read_lake_table(spark, folder, "order_events").select(*[c for c in QUARANTINE_COLUMNS if c != "reasons"])
    catalog = read_lake_table(spark, folder, "product_catalog").select("product_id")
    return repair_quarantine(events, catalog, run_folder(spark, "repair"))


def inactive_buyer_erasure(spark: SparkSession, folder: str, cutoff: dt.datetime = RETENTION_CUTOFF) -> DataFrame:
    """Silver events after erasing the ids of buyers without an event since ``cutoff`` from bronze and silver."""
    root = run_folder(spark, "retention")
    bronze, silver = f"{root}/bronze_order_events", f"{root}/silver_order_events"
    events = read_lake_table(spark, folder, "order_events")
    write_parquet(events, bronze)
    write_parquet(type_events(events), silver)
    tables = {"bronze": (bronze, parse_event_time("event_timestamp")), "silver": (silver, F.col("event_timestamp"))}
    erase_inactive_buyers(spark, tables, cutoff, f"{root}/erasure")
    return spark.read.schema(SILVER_EVENT_SCHEMA).parquet(silver)


INACTIVE_BUYER_ERASURE_SQL = TYPED_EVENTS_SQL + """
SELECT * EXCLUDE (ingested_at, source_file, copy_rank) REPLACE (
  CASE WHEN COALESCE(MAX(event_timestamp) OVER (PARTITION BY user_id) >= TIMESTAMP '2024-07-01', TRUE)
       THEN user_id END AS user_id)
FROM typed_all
"""

EVENT_QUARANTINE_REPAIR_SQL = (
    "WITH wanted AS (" + BRONZE_EVENT_QUARANTINE_SQL
    + r""")
, valid AS (
  SELECT order_id, user_id,
         CASE WHEN product_id IN (SELECT product_id FROM product_catalog) THEN product_id END AS product_id,
         CASE WHEN upper(trim(region)) IN ('SP', 'RJ', 'MG', 'RS', 'BA') THEN upper(trim(region)) END AS region,
         CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(price) AS DOUBLE) END AS price
  FROM order_events
), agreed AS (
  SELECT order_id, CASE WHEN COUNT(DISTINCT user_id) = 1 THEN MIN(user_id) END AS user_id,
         CASE WHEN COUNT(DISTINCT product_id) = 1 THEN MIN(product_id) END AS product_id,
         CASE WHEN COUNT(DISTINCT region) = 1 THEN MIN(region) END AS region,
         CASE WHEN COUNT(DISTINCT price) = 1 THEN MIN(price) END AS price
  FROM valid GROUP BY order_id
), filled AS (
  SELECT w.*, w.user_id IS NULL AND a.user_id IS NOT NULL AS fill_user, a.user_id AS order_user,
         list_contains(reasons, 'unknown_product') AND a.product_id IS NOT NULL AS fill_product, a.product_id AS order_product,
         list_contains(reasons, 'bad_region') AND a.region IS NOT NULL AS fill_region, a.region AS order_region,
         list_contains(reasons, 'bad_price') AND a.price IS NOT NULL AS fill_price, a.price AS order_price
  FROM wanted w LEFT JOIN agreed a ON w.order_id = a.order_id
)
SELECT event_id, CASE WHEN fill_user THEN order_user ELSE user_id END AS user_id, order_id,
       CASE WHEN fill_product THEN order_product ELSE product_id END AS product_id, event_type,
       CASE WHEN fill_price THEN order_price WHEN list_contains(reasons, 'bad_price') THEN NULL
            ELSE TRY_CAST(trim(price) AS DOUBLE) END AS price,
       CASE WHEN fill_region THEN order_region ELSE upper(trim(region)) END AS region,
       CASE WHEN NOT list_contains(reasons, 'bad_timestamp')
            THEN TRY_CAST(replace(replace(event_timestamp, '+00:00', ''), 'Z', '') AS TIMESTAMP) END AS event_timestamp,
       CASE is_delayed WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_delayed,
       CASE is_returned WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_returned, source_file,
       list_filter([CASE WHEN fill_price THEN 'price' END, CASE WHEN fill_product THEN 'product_id' END,
                    CASE WHEN fill_region THEN 'region' END, CASE WHEN fill_user THEN 'user_id' END],
                   lambda x: x IS NOT NULL) AS repaired,
       list_filter(reasons, lambda x: NOT (x = 'bad_price' AND fill_price OR x = 'bad_region' AND fill_region
         OR x = 'unknown_product' AND fill_product
         OR x = 'null_key' AND fill_user AND event_id IS NOT NULL AND order_id IS NOT NULL AND event_type IS NOT NULL)) AS reasons
FROM filled
"""
)
