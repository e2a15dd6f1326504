"""Bronze, silver and quality jobs of the lakehouse.

Bronze tables hold landed records as text; silver tables hold typed rows;
the quality suite checks the layer tables against the rules table and
appends its report to a check log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.catalog import PRODUCT_COLUMNS, type_products
from orderlake.operators.events import BRONZE_EVENT_COLUMNS, earliest_copies, type_events
from orderlake.functions.dates import parse_event_time
from orderlake.functions.text import normalize_region, number_or_null
from orderlake.operators.joins import lookup_join
from orderlake.plans.events import TYPED_EVENTS_SQL
from orderlake.operators.quality import RESULT_SCHEMA, checks_from_rules, metric_check, run_checks
from orderlake.session import run_folder
from orderlake.sinks.tables import publish
from orderlake.sources.files import read_csv_raw, read_jsonl_raw
from orderlake.sources.lake import read_lake_table

EVENT_TYPES = (
    "ORDER_CREATED",
    "PAYMENT_CONFIRMED",
    "ORDER_PACKED",
    "ORDER_SHIPPED",
    "ORDER_DELIVERED",
    "ORDER_RETURNED",
)
REGIONS = ("SP", "RJ", "MG", "RS", "BA")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake_table(spark, folder, "order_events")


def load_bronze_events(spark: SparkSession, landing: str, root: str, layer: str = "bronze") -> DataFrame:
    """Load landed JSON Lines event files into the all-text bronze events table, replacing it.

    The schema is declared as ten text fields, so nothing is inferred; a
    missing field is null and unknown fields are ignored.
    """
    bronze = read_jsonl_raw(spark, landing, BRONZE_EVENT_COLUMNS)
    return spark.table(publish(bronze, layer, "bronze_order_events", root))


def load_bronze_products(spark: SparkSession, landing: str, root: str, layer: str = "bronze") -> DataFrame:
    """Load the catalog CSV (header, fields bound by name) into the all-text bronze products table."""
    bronze = read_csv_raw(spark, landing, PRODUCT_COLUMNS)
    return spark.table(publish(bronze, layer, "bronze_products", root))


def promote_events(spark: SparkSession, bronze: DataFrame, root: str, layer: str = "silver") -> DataFrame:
    """Type bronze events into the silver events table (replacing it) and return the table."""
    return spark.table(publish(type_events(bronze), layer, "silver_order_events", root))


def silver_order_events_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Typed silver events of every raw event row: double price, UTC timestamp, boolean flags."""
    return promote_events(spark, _events(spark, folder), run_folder(spark, "silver"))


SILVER_ORDER_EVENTS_PROMOTE_SQL = TYPED_EVENTS_SQL + """
SELECT * EXCLUDE (ingested_at, source_file, copy_rank) FROM typed_all
"""


def event_dedup_silver(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event id, the earliest ingested copy, with the number of copies.

    The table is written to a fixed location below its run folder, replacing
    it, so rerunning over the same input gives the same table.
    """
    deduped = earliest_copies(_events(spark, folder), copies="copies")
    root = run_folder(spark, "dedup")
    return spark.table(publish(deduped, "silver", "silver_order_events_dedup", root))


EVENT_DEDUP_SILVER_SQL = """
SELECT * EXCLUDE (copy_rank) REPLACE (timezone('UTC', ingested_at) AS ingested_at) FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY event_id) AS copies,
         row_number() OVER (PARTITION BY event_id
           ORDER BY ingested_at ASC NULLS LAST, source_file ASC NULLS LAST) AS copy_rank
  FROM order_events) WHERE copy_rank = 1
"""


def quarantine_reasons(raw: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Raw events, unchanged, with the sorted names of the rules each one breaks (empty when valid).

    The catalog ids are joined once as a lookup, keyed on product id.
    """
    known = catalog_ids.select(F.col("product_id").alias("_known_id")).distinct().withColumn("_known", F.lit(True))
    joined = lookup_join(raw, known, raw["product_id"] == known["_known_id"], "left")
    null_key = (
        F.col("event_id").isNull() | F.col("order_id").isNull() | F.col("event_type").isNull() | F.col("user_id").isNull()
    )
    rules = [
        ("bad_event_type", ~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))),
        ("bad_price", number_or_null("price").isNull()),
        ("bad_region", ~F.coalesce(normalize_region("region").isin(*REGIONS), F.lit(False))),
        ("bad_timestamp", parse_event_time("event_timestamp").isNull()),
        ("null_key", null_key),
        ("unknown_product", F.col("_known").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return joined.select(*[raw[c] for c in raw.columns], reasons.alias("reasons"))


QUARANTINE_COLUMNS = (
    "event_id",
    "event_type",
    "event_timestamp",
    "order_id",
    "user_id",
    "product_id",
    "region",
    "price",
    "is_delayed",
    "is_returned",
    "source_file",
    "reasons",
)


def bronze_event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid raw events with their reasons; valid ones go to silver, invalid ones to quarantine.

    The raw rows are marked once and checkpointed, so the valid and the
    invalid writes read the same marked rows and together equal the input.
    """
    raw = _events(spark, folder).select(*[c for c in QUARANTINE_COLUMNS if c != "reasons"])
    catalog = read_lake_table(spark, folder, "product_catalog").select("product_id")
    marked = quarantine_reasons(raw, catalog).checkpoint(eager=True)
    root = run_folder(spark, "quarantine")
    publish(type_events(marked.filter(F.size("reasons") == 0).drop("reasons")), "silver", "silver_order_events", root)
    name = publish(marked.filter(F.size("reasons") > 0), "quarantine", "order_events_quarantine", root)
    return spark.table(name).select(*QUARANTINE_COLUMNS)


BRONZE_EVENT_QUARANTINE_SQL = r"""
WITH t AS (
  SELECT o.event_id, o.event_type, o.event_timestamp, o.order_id, o.user_id, o.product_id, o.region, o.price,
         o.is_delayed, o.is_returned, o.source_file,
         list_filter([
           CASE WHEN o.event_type IS NULL OR o.event_type NOT IN ('ORDER_CREATED', 'PAYMENT_CONFIRMED',
                 'ORDER_PACKED', 'ORDER_SHIPPED', 'ORDER_DELIVERED', 'ORDER_RETURNED') THEN 'bad_event_type' END,
           CASE WHEN NOT COALESCE(regexp_matches(trim(o.price), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 AND TRY_CAST(trim(o.price) AS DOUBLE) IS NOT NULL, FALSE) THEN 'bad_price' END,
           CASE WHEN upper(trim(o.region)) IS NULL OR upper(trim(o.region)) NOT IN ('SP', 'RJ', 'MG', 'RS', 'BA')
                THEN 'bad_region' END,
           CASE WHEN NOT COALESCE(regexp_matches(o.event_timestamp,
             '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\+00:00|[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z|[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})$')
             AND TRY_CAST(replace(replace(o.event_timestamp, '+00:00', ''), 'Z', '') AS TIMESTAMP) IS NOT NULL, FALSE)
             THEN 'bad_timestamp' END,
           CASE WHEN o.event_id IS NULL OR o.order_id IS NULL OR o.event_type IS NULL OR o.user_id IS NULL
                THEN 'null_key' END,
           CASE WHEN o.product_id IS NULL OR o.product_id NOT IN (SELECT product_id FROM product_catalog)
                THEN 'unknown_product' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM order_events o
)
SELECT * FROM t WHERE len(reasons) > 0
"""


def returned_orders_metric_check(
    spark: SparkSession, folder: str, expected: float = 0.02, tolerance: float = 0.01
) -> DataFrame:
    """Check that the share of orders with a return is ``expected`` within ``tolerance``."""
    return metric_check(_events(spark, folder), "returned_orders_rate", expected, tolerance)


RETURNED_ORDERS_METRIC_CHECK_SQL = """
SELECT 'returned_orders_rate' AS test_name,
       CASE WHEN observed IS NOT NULL AND abs(observed - 0.02) <= 0.01 + 1e-12 THEN 'PASSED' ELSE 'FAILED' END
         AS status,
       observed, CAST(0.02 AS DOUBLE) AS expected
FROM (SELECT CASE WHEN n > 0 THEN CAST((200 * r + n) // (2 * n) AS DOUBLE) / 100 END AS observed
      FROM (SELECT COUNT(DISTINCT order_id) AS n,
                   COUNT(DISTINCT CASE WHEN is_returned = 'true' THEN order_id END) AS r
            FROM order_events))
"""


def layer_tables(spark: SparkSession, folder: str, gold: DataFrame | None = None) -> dict[str, DataFrame]:
    """The layer tables the quality rules name, derived from the input tables.

    Bronze events are the ten raw event fields as text, bronze products the
    catalog with empty names as null (what their loads produce), silver the
    typed forms and gold the synced gold table.
    """
    events = _events(spark, folder)
    catalog = read_lake_table(spark, folder, "product_catalog")
    if gold is None:
        from orderlake.plans.changes import gold_orders_incremental_sync

        gold = gold_orders_incremental_sync(spark, folder)
    return {
        "silver_orders": read_lake_table(spark, folder, "silver_orders"),
        "silver_order_events": type_events(events),
        "silver_products": type_products(catalog),
        "bronze_order_events": events.select(*BRONZE_EVENT_COLUMNS),
        "bronze_products": catalog.select(
            "product_id",
            F.when(F.col("product_name") != "", F.col("product_name")).alias("product_name"),
            "category",
            "price",
        ),
        "gold_orders": gold,
    }


def quality_suite_run(spark: SparkSession, folder: str) -> DataFrame:
    """PASSED, FAILED or ERROR per enabled quality rule, appended to a new check log."""
    rules = read_lake_table(spark, folder, "quality_rules")
    log_path = f"{run_folder(spark, 'checks')}/check_log"
    report = run_checks(spark, checks_from_rules(rules), layer_tables(spark, folder))
    report.write.mode("append").parquet(log_path)
    return spark.read.schema(RESULT_SCHEMA).parquet(log_path)
