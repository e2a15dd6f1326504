"""Group totals of gold that are kept up to date by differences, without summing gold again.

The summary lies beside gold, under the same state folder and marks. A sync
reads the lines of the orders that changed, turns each line that came or went into
a difference of its group, and stores a group's new totals only for the versions
that changed them. A part of the summary counts once a mark names its version, so a
stopped sync can be repeated.

Sums are kept as decimals as far as values fit one, so that a removed line leaves
no rounding behind; the rest is kept as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators import changes as cdc
from orderlake.operators.gold import GOLD_COLUMNS, gold_columns, gold_orders
from orderlake.sinks.tables import write_parquet

GROUP = ("Country", "status")
TOTALS = ("lines", "orders", "fixed", "fixed_lines", "rest", "rest_lines")
SUMMARY_SCHEMA = (
    "version bigint, Country string, status string, lines bigint, orders bigint, "
    "fixed decimal(38,18), fixed_lines bigint, rest double, rest_lines bigint, part bigint"
)


def _differences(moves: DataFrame, since: int) -> DataFrame:
    """What ``moves`` after version ``since`` add to each group's totals, per version.

    A move is a gold line with its ``version`` and a ``sign``, 1 if it came and -1 if
    it went. The lines that an order had at ``since`` belong to the moves too:
    they tell whether an order is new to its group.
    """
    later = F.col("version") > since
    value = F.col("Total_Order_Value")
    decimal = value.try_cast("decimal(28,18)")
    fixed = F.when(decimal.cast("double") == value, decimal)
    rest = F.when(fixed.isNull(), value)
    gone = F.col("sign") < 0
    values = moves.where(later).groupBy("version", *GROUP).agg(
        F.sum("sign").alias("lines"),
        F.lit(0).cast("bigint").alias("orders"),
        F.sum(F.when(gone, -fixed).otherwise(fixed)).alias("fixed"),
        F.sum(F.when(fixed.isNotNull(), F.col("sign"))).alias("fixed_lines"),
        F.sum(F.when(gone, -rest).otherwise(rest)).alias("rest"),
        F.sum(F.when(rest.isNotNull(), F.col("sign"))).alias("rest_lines"),
    )
    tallies = moves.where("order_number is not null").groupBy("version", *GROUP, "order_number").agg(F.sum("sign").alias("change"))
    held = F.sum("change").over(Window.partitionBy(*GROUP, "order_number").orderBy("version"))
    counted = tallies.withColumn("held", held).where(later)
    appeared = (F.col("held") > 0).cast("bigint") - (F.col("held") > F.col("change")).cast("bigint")
    orders = counted.groupBy("version", *GROUP).agg(F.sum(appeared).alias("orders"))
    return values.unionByName(orders, allowMissingColumns=True)


def _stored(spark: SparkSession, state_path: str) -> DataFrame:
    """The totals of each group after every version that changed them."""
    marks = cdc.read_marks(spark, f"{state_path}/marks").select(F.col("version").alias("part"))
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{state_path}/summary").join(marks, "part", "left_semi")


def _store(differences: DataFrame, since: int, state_path: str, part: int) -> None:
    """Add the differences up, version by version, and write the totals after ``since`` as one part."""
    sums = differences.groupBy("version", *GROUP).agg(*(F.sum(name).alias(name) for name in TOTALS))
    so_far = Window.partitionBy(*GROUP).orderBy("version")
    totals = [F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(_type_of(name)).alias(name) for name in TOTALS]
    write_parquet(sums.select("version", *GROUP, *totals).where(F.col("version") > since), f"{state_path}/summary/part={int(part)}")


def _type_of(name: str) -> str:
    return {"fixed": "decimal(38,18)", "rest": "double"}.get(name, "bigint")


def start_summary(spark: SparkSession, state_path: str, gold: DataFrame, version: int) -> None:
    """Store gold as of ``version`` with its summary, unless gold is already there."""
    if cdc.read_mark(spark, f"{state_path}/marks") is None:
        moves = gold.select(*GOLD_COLUMNS, F.lit(version).cast("bigint").alias("version"), F.lit(1).cast("bigint").alias("sign"))
        _store(_differences(moves, version - 1), version - 1, state_path, version)
    cdc.initialise(spark, state_path, gold, version)


def sync_summary(spark: SparkSession, state_path: str, log: DataFrame, up_to: int | None = None) -> None:
    """Bring the summary and gold up to date with the unprocessed versions of ``log``.

    All waiting versions take one pass, and only orders with a change are read from gold.
    """
    since, _ = cdc.read_mark(spark, f"{state_path}/marks")
    pending = cdc.changes_between(log, since + 1, up_to) if up_to is None or up_to > since else log.limit(0)
    top = pending.agg(F.max("_commit_version")).first()[0]
    if top is None:
        return
    decided = cdc.decided_by_version(pending).select(*gold_columns(), *cdc.META_COLUMNS)
    lines = cdc.current_table(spark, state_path, shape=gold_orders, only=decided.select("order_number").distinct())
    came = F.struct(F.greatest("valid_from_version", F.lit(since)).alias("version"), F.lit(1).cast("bigint").alias("sign"))
    went = F.struct(F.col("valid_to_version").alias("version"), F.lit(-1).cast("bigint").alias("sign"))
    moves = cdc.line_history(lines.select(*GOLD_COLUMNS), decided).select(*GOLD_COLUMNS, F.inline(F.array(came, went)))
    path = f"{state_path}/moves/part={int(top)}"
    write_parquet(moves.where("version is not null"), path)
    latest = _stored(spark, state_path).groupBy(*GROUP).agg(F.max_by(F.struct(*TOTALS), "version").alias("totals"))
    before = latest.select(F.lit(since).cast("bigint").alias("version"), *GROUP, "totals.*")
    _store(before.unionByName(_differences(spark.read.parquet(path), since), allowMissingColumns=True), since, state_path, top)
    cdc.sync(spark, state_path, log, shape=gold_orders, up_to=int(top))


def summary_by_version(spark: SparkSession, state_path: str, versions: list[int]) -> DataFrame:
    """The summary after each of the given versions: one row per version and group that has lines then."""
    until = F.lead("version").over(Window.partitionBy(*GROUP).orderBy("version"))
    asked = F.array(*map(F.lit, versions)).cast("array<bigint>")
    rows = _stored(spark, state_path).withColumn("until", until).where("lines > 0")
    held = F.filter(asked, lambda v: (v >= F.col("version")) & (F.col("until").isNull() | (v < F.col("until"))))
    value = F.col("fixed").cast("double") + F.when(F.col("rest_lines") > 0, F.col("rest")).otherwise(0.0)
    return rows.select(
        F.explode(held).alias("version"),
        *GROUP,
        "lines",
        "orders",
        F.when(F.col("fixed_lines") + F.col("rest_lines") > 0, value).alias("total_value"),
    )
