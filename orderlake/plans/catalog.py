"""Product catalog jobs: text filters, duplicate names, category summaries, promotion, row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.catalog import category_summary, duplicate_names, type_products
from orderlake.operators.filters import where_null, where_text
from orderlake.session import run_folder
from orderlake.sinks.tables import publish
from orderlake.sources.lake import LAKE_TABLES, read_lake_table


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake_table(spark, folder, "product_catalog")


def catalog_id_prefix_suffix(spark: SparkSession, folder: str, prefix: str = "PRD-000", suffix: str = "7") -> DataFrame:
    """Catalog products whose id starts with one text and ends with another, case-sensitive."""
    return where_text(_catalog(spark, folder), "product_id", prefix=prefix, suffix=suffix)


CATALOG_ID_PREFIX_SUFFIX_SQL = """
SELECT * FROM product_catalog WHERE starts_with(product_id, 'PRD-000') AND ends_with(product_id, '7')
"""


def catalog_missing_names(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose product name is null; empty or blank names are not null."""
    return where_null(_catalog(spark, folder), "product_name")


CATALOG_MISSING_NAMES_SQL = """
SELECT * FROM product_catalog WHERE product_name IS NULL
"""


def catalog_name_like(spark: SparkSession, folder: str, pattern: str = "%Desk%") -> DataFrame:
    """Catalog products whose name matches a SQL wildcard pattern, case-sensitive."""
    return where_text(_catalog(spark, folder), "product_name", like=pattern)


CATALOG_NAME_LIKE_SQL = """
SELECT * FROM product_catalog WHERE product_name LIKE '%Desk%'
"""


def catalog_duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names, ignoring case and surrounding spaces, used by more than one product."""
    return duplicate_names(_catalog(spark, folder))


CATALOG_DUPLICATE_NAMES_SQL = """
SELECT name_key, COUNT(*) AS products, list_sort(list(product_id)) AS product_ids
FROM (SELECT lower(trim(product_name)) AS name_key, product_id FROM product_catalog)
WHERE name_key IS NOT NULL AND name_key <> ''
GROUP BY name_key HAVING COUNT(*) >= 2
"""


def catalog_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Products, priced products and price statistics per matched category and parent."""
    products = type_products(_catalog(spark, folder))
    return category_summary(products, read_lake_table(spark, folder, "product_categories"))


TYPED_PRODUCTS_SQL = r"""
WITH products AS (
  SELECT product_id, product_name, category,
         CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(price) AS DOUBLE) END AS price
  FROM product_catalog
)
"""

CATALOG_CATEGORY_SUMMARY_SQL = TYPED_PRODUCTS_SQL + """
SELECT c.category_name AS category, c.parent_name, COUNT(*) AS products, COUNT(p.price) AS priced,
       CAST(SUM(CAST(p.price AS DECIMAL(38,6))) AS DOUBLE) / COUNT(p.price) AS avg_price,
       MIN(p.price) AS min_price, MAX(p.price) AS max_price
FROM products p LEFT JOIN product_categories c ON lower(trim(p.category)) = lower(c.category_name)
GROUP BY c.category_name, c.parent_name
"""


def silver_products_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Type the catalog into the silver products table (double price) and read it back."""
    name = publish(type_products(_catalog(spark, folder)), "silver", "silver_products", run_folder(spark, "silver"))
    return spark.table(name)


SILVER_PRODUCTS_PROMOTE_SQL = TYPED_PRODUCTS_SQL + "SELECT * FROM products"


def table_row_counts(spark: SparkSession, folder: str, tables=LAKE_TABLES) -> DataFrame:
    """Row count of every input table, repeats included."""
    counts = [
        read_lake_table(spark, folder, name)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in tables
    ]
    return reduce(DataFrame.unionByName, counts)


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in LAKE_TABLES
)
