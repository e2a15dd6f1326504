"""Jobs over the silver order lines: filters, status totals, listings, dates, gold and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import calendar_fields, parse_date, quarter_fields
from orderlake.operators.changes import store_mark
from orderlake.operators.filters import where_in, where_sql, where_text
from orderlake.operators.gold import gold_orders
from orderlake.operators.joins import lookup_join
from orderlake.operators.ordering import preview, with_positions
from orderlake.operators.quality import duplicate_keys, unique_check
from orderlake.session import run_folder
from orderlake.sinks.files import write_csv
from orderlake.sinks.tables import publish
from orderlake.sources.files import from_rows, read_csv_exact
from orderlake.sources.lake import read_lake_table

SILVER_ORDER_SCHEMA = (
    "order_number bigint, order_date string, qty_ordered bigint, unit_price double, "
    "status string, product_id string, product_line_id bigint, country string"
)
SILVER_ORDER_COLUMNS = (
    "order_number",
    "order_date",
    "qty_ordered",
    "unit_price",
    "status",
    "product_id",
    "product_line_id",
    "country",
)


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake_table(spark, folder, "silver_orders")


def order_lines_status_country_in(
    spark: SparkSession,
    folder: str,
    statuses=("Shipped", "Resolved"),
    countries=("USA", "France", "Spain"),
) -> DataFrame:
    """Order lines whose status and country are each in a list, by exact text."""
    return where_in(_silver(spark, folder), status=statuses, country=countries)


ORDER_LINES_STATUS_COUNTRY_IN_SQL = """
SELECT * FROM silver_orders
WHERE status IN ('Shipped', 'Resolved') AND country IN ('USA', 'France', 'Spain')
"""


def order_lines_status_contains(spark: SparkSession, folder: str, text: str = "put") -> DataFrame:
    """Order lines whose status contains a literal substring, case-sensitive."""
    return where_text(_silver(spark, folder), "status", contains=text)


def order_lines_status_like(spark: SparkSession, folder: str, pattern: str = "%put%") -> DataFrame:
    """The same selection stated as a SQL ``LIKE`` pattern."""
    return where_text(_silver(spark, folder), "status", like=pattern)


ORDER_LINES_STATUS_CONTAINS_SQL = """
SELECT * FROM silver_orders WHERE status LIKE '%put%'
"""


def order_lines_status_regex(spark: SparkSession, folder: str, pattern: str = "In") -> DataFrame:
    """Order lines whose status matches an unanchored regular expression."""
    return where_text(_silver(spark, folder), "status", regex=pattern)


ORDER_LINES_STATUS_REGEX_SQL = """
SELECT * FROM silver_orders WHERE regexp_matches(status, 'In')
"""


def order_lines_country_not_equal(spark: SparkSession, folder: str, country: str = "España") -> DataFrame:
    """Order lines whose country differs from a Unicode text; null countries drop out."""
    literal = country.replace("'", "''")
    return where_sql(_silver(spark, folder), f"country != '{literal}'")


ORDER_LINES_COUNTRY_NOT_EQUAL_SQL = """
SELECT * FROM silver_orders WHERE country != 'España'
"""

# Status totals in Spark SQL over a frame bound to a placeholder.
STATUS_TOTALS_SPARK_SQL = """
SELECT status, COUNT(order_number) AS orders, CAST(SUM(qty_ordered) AS BIGINT) AS total_qty
FROM {orders}
GROUP BY status
HAVING orders > {min_exclusive}
"""


def status_summary_having(spark: SparkSession, folder: str, min_exclusive: int = 1) -> DataFrame:
    """Per exact status: lines with an order number and total quantity, keeping counts above a minimum."""
    return spark.sql(
        STATUS_TOTALS_SPARK_SQL, orders=_silver(spark, folder), min_exclusive=int(min_exclusive)
    )


STATUS_SUMMARY_HAVING_SQL = """
SELECT status, COUNT(order_number) AS orders, CAST(SUM(qty_ordered) AS BIGINT) AS total_qty
FROM silver_orders GROUP BY status HAVING COUNT(order_number) > 1
"""


def status_summary(orders: DataFrame, min_orders: int) -> DataFrame:
    """Status totals with at least ``min_orders`` order numbers, ranked by total quantity."""
    totals = orders.groupBy("status").agg(
        F.count("order_number").alias("orders"), F.sum("qty_ordered").cast("bigint").alias("total_qty")
    )
    kept = totals.filter(F.col("orders") >= min_orders)
    order = [F.col("total_qty").desc_nulls_last(), F.col("status").asc_nulls_first()]
    # One row per status: the ranked frame is small, so numbering it in one task is cheap.
    ranked = kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "status", "orders", "total_qty").orderBy("rank")


def status_summary_sorted(spark: SparkSession, folder: str, min_orders: int = 4) -> DataFrame:
    """Status totals with a minimum order count, ordered by total quantity."""
    return status_summary(_silver(spark, folder), min_orders)


STATUS_SUMMARY_SORTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_qty DESC NULLS LAST, status ASC NULLS FIRST) AS INT) AS rank,
       status, orders, total_qty
FROM (SELECT status, COUNT(order_number) AS orders, CAST(SUM(qty_ordered) AS BIGINT) AS total_qty
      FROM silver_orders GROUP BY status HAVING COUNT(order_number) >= 4)
ORDER BY rank
"""


def listing_order():
    """Quantity descending with nulls last, then the other columns ascending with nulls first."""
    rest = ("order_number", "product_id", "unit_price", "order_date", "status", "country", "product_line_id")
    return [F.col("qty_ordered").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]


def order_lines_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` order lines in a fixed total order, with their position."""
    return preview(_silver(spark, folder), n, listing_order())


LISTING_ORDER_SQL = (
    "qty_ordered DESC NULLS LAST, order_number ASC NULLS FIRST, product_id ASC NULLS FIRST, "
    "unit_price ASC NULLS FIRST, order_date ASC NULLS FIRST, status ASC NULLS FIRST, "
    "country ASC NULLS FIRST, product_line_id ASC NULLS FIRST"
)

ORDER_LINES_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {LISTING_ORDER_SQL}) AS INT) AS pos, *
FROM silver_orders ORDER BY pos LIMIT 20
"""


def order_lines_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """All order lines in the listing order with their position, numbered without a single-task window."""
    return with_positions(_silver(spark, folder), listing_order())


ORDER_LINES_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY {LISTING_ORDER_SQL}) AS pos, * FROM silver_orders
"""


def duplicate_order_line_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line keys (nulls alike) that occur in more than one row, with their counts.

    Their number goes to a check log, as PASSED if there are none.
    """
    found, _ = report_duplicate_keys(_silver(spark, folder), f"{run_folder(spark, 'checks')}/check_log")
    return found


def report_duplicate_keys(lines: DataFrame, log_path: str) -> tuple[DataFrame, DataFrame]:
    """The duplicated order-line keys, and the check log at ``log_path`` with their number appended."""
    keys = ["order_number", "product_id"]
    unique_check(lines, keys, "order_line_keys_unique").write.mode("append").parquet(log_path)
    return duplicate_keys(lines, keys, "occurrences"), lines.sparkSession.read.parquet(log_path)


DUPLICATE_ORDER_LINE_KEYS_SQL = """
SELECT order_number, product_id, COUNT(*) AS occurrences
FROM silver_orders GROUP BY order_number, product_id HAVING COUNT(*) > 1
"""


def order_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line dates parsed, with calendar and quarter fields."""
    lines = _silver(spark, folder).select(
        "order_number", "product_id", "order_date", parse_date("order_date").alias("order_date_parsed")
    )
    return lines.select("*", *calendar_fields("order_date_parsed"), *quarter_fields("order_date_parsed"))


ORDER_DATE_PARTS_SQL = """
SELECT order_number, product_id, order_date, d AS order_date_parsed,
       strftime(d, '%Y') AS year, strftime(d, '%m') AS month_number, strftime(d, '%B') AS month_name,
       CAST(day(d) AS VARCHAR) AS day, strftime(d, '%a') AS weekday_short,
       strftime(d, '%A') AS weekday_long, CAST((day(d) - 1) % 7 + 1 AS VARCHAR) AS aligned_day_of_week,
       CAST(dayofweek(d) + 1 AS INT) AS day_of_week,
       CAST(quarter(d) AS VARCHAR) AS quarter, lpad(CAST(quarter(d) AS VARCHAR), 2, '0') AS quarter_2,
       'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_short,
       CASE quarter(d) WHEN 1 THEN '1st quarter' WHEN 2 THEN '2nd quarter' WHEN 3 THEN '3rd quarter'
                       WHEN 4 THEN '4th quarter' END AS quarter_long
FROM (SELECT *, CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     THEN TRY_CAST(order_date AS DATE) END AS d FROM silver_orders)
"""


def gold_orders_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold from the silver snapshot, publish it at a new path and mark silver version 1 processed."""
    root = run_folder(spark, "gold-build")
    name = publish(gold_orders(_silver(spark, folder)), "gold", "gold_orders", root)
    store_mark(spark, f"{root}/gold_mark", 1)
    return spark.table(name)


GOLD_ORDERS_SQL = """
SELECT order_number, product_id,
       CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(order_date AS DATE) END
         AS order_date,
       qty_ordered * unit_price AS Total_Order_Value, status, country AS Country
FROM silver_orders
"""


def order_lines_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order lines as CSV with a header, replacing an earlier export, and read them back."""
    lines = _silver(spark, folder)
    target = f"{run_folder(spark, 'csv-export')}/order_lines"
    write_csv(lines, target)
    return read_csv_exact(spark, target, SILVER_ORDER_SCHEMA)


SILVER_ORDERS_SQL = "SELECT * FROM silver_orders"



# Countries that order lines name in the local language, and their standard names.
COUNTRY_NAMES = [("España", "Spain"), ("Österreich", "Austria"), ("Suomi", "Finland"), ("Brasil", "Brazil")]
ORDER_STATUSES = ("Shipped", "In Process", "On Hold", "Resolved", "Disputed", "Cancelled")


def conformed_orders(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Order lines with one standard spelling of status and country; all else stays as given.

    ``names`` has a ``local_name`` and its ``standard_name``. Case and surrounding
    spaces are ignored, accents aren't. Values that no rule knows are only trimmed.
    """
    known = names.groupBy(F.lower(F.trim("local_name")).alias("_local")).agg(F.min("standard_name").alias("_standard"))
    country, status = F.trim("country"), F.trim("status")
    standard = F.coalesce(*(F.when(F.lower(status) == name.lower(), name) for name in ORDER_STATUSES), status)
    joined = lookup_join(lines, known, F.lower(country) == F.col("_local"), "left")
    new = {"status": standard, "country": F.coalesce("_standard", country)}
    return joined.select(*(new[c].alias(c) if c in new else F.col(c) for c in lines.columns))


def silver_orders_conformed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order lines with standard status and country names, through a table of country names.

    That table, ``silver.country_names``, is written on first use; replace its rows to conform other names.
    """
    root = run_folder(spark, "conformed")
    if not spark.catalog.tableExists("silver.country_names"):
        publish(from_rows(spark, COUNTRY_NAMES, "local_name string, standard_name string"), "silver", "country_names", root)
    conformed = conformed_orders(read_lake_table(spark, folder, "silver_orders"), spark.table("silver.country_names"))
    return spark.table(publish(conformed, "silver", "orders_conformed", root))


SILVER_ORDERS_CONFORMED_SQL = """
WITH names(local_name, standard_name) AS (
  VALUES ('españa', 'Spain'), ('österreich', 'Austria'), ('suomi', 'Finland'), ('brasil', 'Brazil')
), statuses(name) AS (
  VALUES ('Shipped'), ('In Process'), ('On Hold'), ('Resolved'), ('Disputed'), ('Cancelled')
)
SELECT order_number, order_date, qty_ordered, unit_price, COALESCE(name, trim(status)) AS status, product_id, product_line_id,
       COALESCE(standard_name, trim(country)) AS country
FROM silver_orders LEFT JOIN names ON lower(trim(country)) = local_name LEFT JOIN statuses ON lower(trim(status)) = lower(name)
"""
