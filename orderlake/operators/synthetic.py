"""Reproducible synthetic catalogs and order events, generated as distributed Spark jobs.

Every random choice is a draw: the first eight hex digits of
``md5("<seed>:<field>:<id>")`` read as a fraction of 2^32. A draw depends
only on the seed, the field and the row id, never on partitioning, so the
same parameters give the same rows on any cluster and in any engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.ordering import with_positions

# Product base names of each category, three per category.
CATEGORY_BASE_NAMES = {
    "Peripherals": ["Keyboard", "Mouse", "Trackpad"],
    "Computers": ["Laptop", "Desktop", "Monitor"],
    "Accessories": ["USB Cable", "Adapter", "Laptop Stand"],
    "Gaming": ["Gaming Chair", "Controller", "Gaming Desk"],
    "Storage": ["SSD Drive", "Hard Drive", "Memory Card"],
    "Home Office": ["Standing Desk", "Desk Lamp", "Monitor Arm"],
    "Audio": ["Speaker", "Headphones", "Earbuds"],
    "Networking": ["Router", "Network Switch", "Mesh System"],
    "Smart Home": ["Smart Plug", "Motion Sensor", "Security Camera"],
    "Printing": ["Printer", "Ink Cartridge", "Label Maker"],
    "Power": ["Charger", "Power Bank", "Power Strip"],
    "Cameras": ["Webcam", "Action Camera", "Camera Mount"],
}
# Brand words placed between the base name and the model number.
BRANDS = ["Orrin", "Mistral", "Vela", "Kestrel", "Nimbus", "Aurora", "Quill", "Tessera"]
# Lifecycle steps: event name and minutes after creation.
LIFECYCLE = [
    ("ORDER_CREATED", 0),
    ("PAYMENT_CONFIRMED", 5),
    ("ORDER_PACKED", 60),
    ("ORDER_SHIPPED", 120),
    ("ORDER_DELIVERED", 240),
    ("ORDER_RETURNED", 360),
]
DELAYED_DELIVERY_MINUTES = 1440
REGIONS = ["SP", "RJ", "MG", "RS", "BA"]


def draw(seed: int, field: str, row_id: Column) -> Column:
    """A uniform fraction in [0, 1) fixed by the seed, the field name and the row id."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(float(2**32))


def pick(u: Column, n: int) -> Column:
    """An index in 0..n-1 from a uniform fraction."""
    return F.least(F.floor(u * F.lit(n)).cast("int"), F.lit(n - 1))


def product_catalog(spark: SparkSession, categories: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` products with ids PRD-001 upward, a category from ``categories``, a fitting name and a price.

    Names are a base name of the category, a brand and a model number
    from 1 to 100; prices have two decimals, uniform in [20, 5000].
    """
    names = categories.select("category_name").orderBy("category_name")
    count = names.count()
    indexed = with_positions(names, [F.col("category_name")], "_cat").withColumn("_cat", F.col("_cat") - 1)
    base_map = F.create_map(
        *[item for name, bases in CATEGORY_BASE_NAMES.items() for item in (F.lit(name), F.array(*map(F.lit, bases)))]
    )
    ids = spark.range(1, n + 1).withColumnRenamed("id", "_id")
    drawn = ids.select(
        "_id",
        pick(draw(seed, "category", F.col("_id")), count).alias("_cat"),
        pick(draw(seed, "base", F.col("_id")), 3).alias("_base"),
        pick(draw(seed, "brand", F.col("_id")), len(BRANDS)).alias("_brand"),
        (pick(draw(seed, "model", F.col("_id")), 100) + 1).alias("_model"),
        (F.lit(2000) + pick(draw(seed, "price", F.col("_id")), 500000 - 2000 + 1)).alias("_cents"),
    )
    joined = drawn.join(indexed, "_cat")
    bases = F.coalesce(base_map[F.col("category_name")], F.array(F.col("category_name")))
    base = F.element_at(bases, (F.col("_base") % F.size(bases)) + 1)
    brand = F.element_at(F.array(*map(F.lit, BRANDS)), F.col("_brand") + 1)
    return joined.select(
        F.format_string("PRD-%03d", F.col("_id")).alias("product_id"),
        F.concat_ws(" ", base, brand, F.col("_model").cast("string")).alias("product_name"),
        F.col("category_name").alias("category"),
        (F.col("_cents") / F.lit(100.0)).alias("price"),
    )


def order_events(
    catalog: DataFrame,
    n: int,
    seed: int,
    start: dt.datetime = dt.datetime(2024, 6, 1),
    p_delay: float = 0.10,
    p_return: float = 0.02,
    span_days: int = 180,
) -> DataFrame:
    """Expand ``n`` orders into lifecycle events of catalog products with a price.

    Each order gets a product by a draw over the catalog's positions, which
    are numbered without gathering the catalog into one task; the orders
    then meet their products in an equi-join on that position.
    """
    spark = catalog.sparkSession
    products = catalog.filter(F.col("price").isNotNull()).select("product_id", "price")
    numbered = with_positions(products, [F.col("product_id")], "_pos").withColumn("_pos", F.col("_pos") - 1)
    count = numbered.count()
    if count == 0:
        raise ValueError("the catalog has no product with a price")
    orders = spark.range(1, n + 1).withColumnRenamed("id", "_order")
    oid = F.col("_order")
    drawn = orders.select(
        oid,
        F.format_string("ORD-%010d", oid).alias("order_id"),
        (F.lit(1000) + pick(draw(seed, "user", oid), 9000)).cast("string").alias("user_id"),
        pick(draw(seed, "product", oid), count).cast("bigint").alias("_pos"),
        F.element_at(F.array(*map(F.lit, REGIONS)), pick(draw(seed, "region", oid), len(REGIONS)) + 1).alias("region"),
        (draw(seed, "delay", oid) < F.lit(p_delay)).alias("_delayed"),
        (draw(seed, "return", oid) < F.lit(p_return)).alias("_returned"),
        (F.lit(start).cast("timestamp") + F.make_dt_interval(
            F.lit(0), F.lit(0), F.lit(0), pick(draw(seed, "created", oid), span_days * 86400).cast("decimal(18,6)")
        )).alias("_created"),
    )
    with_product = drawn.join(numbered, "_pos")
    last_step = F.when(F.col("_returned"), F.lit(5)).otherwise(F.lit(4))
    steps = with_product.withColumn("_step", F.explode(F.sequence(F.lit(0), last_step)))
    names = F.array(*[F.lit(name) for name, _ in LIFECYCLE])
    minutes = F.array(*[F.lit(m) for _, m in LIFECYCLE])
    delivery = F.when(F.col("_delayed"), F.lit(DELAYED_DELIVERY_MINUTES)).otherwise(F.lit(LIFECYCLE[4][1]))
    offset = (
        F.when(F.col("_step") == 4, delivery)
        .when(F.col("_step") == 5, delivery + F.lit(LIFECYCLE[5][1]))
        .otherwise(F.element_at(minutes, F.col("_step") + 1))
    )
    return steps.select(
        F.concat_ws("-", F.col("order_id"), F.col("_step").cast("string")).alias("event_id"),
        "user_id",
        "order_id",
        "product_id",
        F.element_at(names, F.col("_step") + 1).alias("event_type"),
        F.col("price").cast("double").alias("price"),
        "region",
        (F.col("_created") + F.make_dt_interval(F.lit(0), F.lit(0), offset)).alias("event_timestamp"),
        F.when(F.col("_step") == 4, F.col("_delayed")).alias("is_delayed"),
        F.when(F.col("_step") == 5, F.lit(True)).alias("is_returned"),
    )
