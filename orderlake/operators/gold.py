"""The gold shape of order lines: parsed date and line total per silver row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_date

GOLD_COLUMNS = ("order_number", "product_id", "order_date", "Total_Order_Value", "status", "Country")
GOLD_SCHEMA = (
    "order_number bigint, product_id string, order_date date, Total_Order_Value double, "
    "status string, Country string"
)


def gold_columns():
    """Gold columns computed from silver columns; a row-wise projection, no shuffle."""
    return [
        F.col("order_number").cast("bigint").alias("order_number"),
        F.col("product_id"),
        parse_date("order_date").alias("order_date"),
        (F.col("qty_ordered") * F.col("unit_price")).cast("double").alias("Total_Order_Value"),
        F.col("status"),
        F.col("country").alias("Country"),
    ]


def gold_orders(silver: DataFrame) -> DataFrame:
    """Gold rows of silver rows: date parsed from ``yyyy-MM-dd`` text, quantity times unit price."""
    return silver.select(*gold_columns())
