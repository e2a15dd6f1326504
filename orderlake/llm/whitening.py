"""Whitening of embeddings: uncorrelated components of equal variance.

Rows with equal vectors are grouped first, with their number. The covariance is
summed over the groups, each weighing one or as much as it has rows: in every
task as one product of centred matrices, then over the tasks. Each distinct
vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.frames import stored
from orderlake.llm.vectors import map_matrices, whole_numbers

FACTOR = 64
OFFSET = 1_000_000
# Components with less than this part of the largest variance have none but rounding errors.
NO_VARIANCE = 1e-11
# Squared deviations up to here are exact in 64 bits.
LARGEST_SUM = 9.2e18


@dataclass
class Covariance:
    """Total weight, the sums of the vectors less ``base``, and the covariance, divided by the weight."""

    weight: int
    sums: np.ndarray
    matrix: np.ndarray


def products(groups: DataFrame, centre: np.ndarray) -> np.ndarray:
    """The weighted sum of ``[1, v - centre]`` times itself over rows of ``weight`` and a vector ``v``.

    Its first row has the weight and the sums. Tasks return a matrix each, whose
    rows are added up by other tasks, so only the sum reaches the driver.
    """
    size = len(centre) + 1

    def multiply(batches: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
        total = np.zeros((size, size))
        for weight, vectors in batches:
            rows = np.column_stack([np.ones(len(vectors)), vectors - centre])
            total += (rows * weight[:, None]).T @ rows
        yield [np.arange(size), total]

    def add(batches: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
        total, met = np.zeros((size, size)), np.zeros(size, bool)
        for row, values in batches:
            np.add.at(total, row, values)
            met[row] = True
        yield [np.flatnonzero(met), total[met]]

    parts = map_matrices(groups, multiply, "row int, sums array<double>").repartition("row")
    found = map_matrices(parts, add, "row int, sums array<double>").toArrow()  # in one job, however many tasks add
    total = np.zeros((size, size))
    total[found["row"].to_numpy()] = found["sums"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    return total


def covariance(groups: DataFrame, base: np.ndarray) -> Covariance:
    """The covariance of the vectors, centred by their mean before they are multiplied.

    Sums of whole numbers near ``base`` are exact.
    """
    first = products(groups, base)[0]
    weight, sums = first[0], first[1:]
    matrix = products(groups, base + sums / max(weight, 1))[1:, 1:] / max(weight, 1)
    return Covariance(int(weight), sums, matrix)


def whiten(rows: DataFrame, most_components: int = 16, by_count: bool = False) -> DataFrame:
    """``vec_id`` and its whitened components, in one row per component.

    The components of ``embedding`` are first made whole numbers ``x``: 64 times
    their value, rounded down, plus 1,000,000. Columns: ``component`` (from 1, by
    falling variance), ``n`` (distinct vectors, or rows if ``by_count``), ``deviation``
    (squared distance of ``n x`` from the sum of all vectors; null past 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of what comes out is from the identity).

    Incomplete vectors are left out, and shorter ones filled up with zeros, as
    in ``whole_numbers``. Components without variance are left out: a table of
    one distinct vector gives no rows, like an empty one. Repeated rows and
    rows without ``vec_id`` stay. Other columns are not looked at.
    """
    numbers = whole_numbers(rows, FACTOR).withColumn("x", F.transform("vector", lambda v: v + OFFSET)).select("vec_id", "x")
    weight = F.count("*") if by_count else F.lit(1).cast("long")
    groups = stored(numbers.groupBy("x").agg(weight.alias("weight")).select("weight", "x"), "distinct-vectors")
    size = (groups.agg(F.max(F.size("x"))).first()[0]) or 0
    base = np.full(size, OFFSET, float)
    fitted = covariance(groups, base)
    values, axes = np.linalg.eigh(fitted.matrix)
    kept = np.argsort(-values)[:most_components]
    kept = kept[values[kept] > NO_VARIANCE * values.max(initial=0)]
    axes, scales = axes[:, kept], np.sqrt(values[kept])
    n, sums = fitted.weight, fitted.sums.astype(np.int64)

    def project(batches: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
        for weight, x in batches:
            off = (x.astype(np.int64) - OFFSET) * n - sums
            exact = (off.astype(float) ** 2).sum(axis=1) < LARGEST_SUM
            deviation = np.where(exact, (off**2).sum(axis=1).astype(object), None)
            yield [weight, x, deviation, off / n @ axes / scales]

    schema = "weight long, x array<int>, deviation long, whitened array<double>"
    whitened = stored(map_matrices(groups, project, schema), "whitened-vectors") if len(kept) else None
    if whitened is None:
        whitened = rows.sparkSession.createDataFrame([], schema)
    after = covariance(whitened.select("weight", "whitened"), np.zeros(len(kept))).matrix
    error = float(abs(after - np.eye(len(kept))).max(initial=0))
    explained = F.array(*(F.lit(float(v)) for v in values[kept] / np.trace(fitted.matrix)))
    return (
        numbers.join(whitened, "x")
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            (explained[F.col("place")] if len(kept) else F.lit(None).cast("double")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
