"""A delivery-delay model: the chance that an order's delivery is late, from what is known at creation.

Features are the order's region and its product's catalog category,
one-hot encoded; the model is Spark MLlib's logistic regression, trained
and applied as distributed jobs. The hour and weekday of creation are
kept on each example, but they carry no delay signal in the order data
and only add noise to the fit, so the model does not use them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup_join
from orderlake.sinks.tables import stored

CATEGORICAL = ("region", "category")


def delivery_examples(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per order with a delivery whose delay flag is known: features from creation time and the label.

    ``events`` are typed events with copies counted once; ``catalog`` is the
    typed catalog. Only the order's region, product, category and creation
    time are used, never a later event.
    """
    kind = F.col("event_type")
    per_order = events.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(F.when(kind == "ORDER_CREATED", F.col("event_timestamp"))).alias("created_at"),
        F.min(F.when(kind == "ORDER_CREATED", F.col("region"))).alias("region"),
        F.min(F.when(kind == "ORDER_CREATED", F.col("product_id"))).alias("product_id"),
        F.max(F.when(kind == "ORDER_DELIVERED", F.col("is_delayed").cast("int"))).alias("label"),
    )
    labelled = per_order.filter(F.col("label").isNotNull() & F.col("created_at").isNotNull())
    categories = catalog.select("product_id", F.lower(F.trim("category")).alias("category"))
    joined = lookup_join(labelled, categories, "product_id", "left")
    return joined.select(
        "order_id",
        "created_at",
        F.coalesce("region", F.lit("unknown")).alias("region"),
        F.coalesce("category", F.lit("unknown")).alias("category"),
        F.hour("created_at").cast("string").alias("created_hour"),
        F.dayofweek("created_at").cast("string").alias("created_weekday"),
        F.col("label").cast("double").alias("label"),
    )


def delay_pipeline(reg_param: float = 0.05) -> Pipeline:
    """Index and one-hot encode the categorical features, then fit a logistic regression."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def score_delays(examples: DataFrame, split: dt.datetime = dt.datetime(2024, 11, 1)) -> DataFrame:
    """Train on orders created before ``split`` and score every example order created on or after it.

    The fit reads its rows several times, so the examples are written once, not derived from the events each time.
    """
    examples = stored(examples, "delay-examples")
    boundary = F.lit(split).cast("timestamp")
    train = examples.filter(F.col("created_at") < boundary)
    held_out = examples.filter(F.col("created_at") >= boundary)
    fitted = delay_pipeline().fit(train)
    scored = fitted.transform(held_out)
    return scored.select("order_id", vector_to_array("probability")[1].alias("p_delayed"))
