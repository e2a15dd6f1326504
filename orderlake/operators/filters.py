"""Row filters: equalities, list membership, text matching, SQL predicates and nulls.

Each filter is a Catalyst predicate, so it is pushed into parquet scans
where the format allows it. Comparisons use SQL semantics: a null value
never matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def where_equal(df: DataFrame, **values) -> DataFrame:
    """Rows where every named column equals its value (text, number or boolean)."""
    return df.filter(_all([F.col(name) == F.lit(value) for name, value in values.items()]))


def where_in(df: DataFrame, **lists) -> DataFrame:
    """Rows where every named column is in its list."""
    return df.filter(_all([F.col(name).isin(list(values)) for name, values in lists.items()]))


def where_text(
    df: DataFrame,
    column: str,
    contains: str | None = None,
    like: str | None = None,
    regex: str | None = None,
    prefix: str | None = None,
    suffix: str | None = None,
) -> DataFrame:
    """Rows whose text column matches every given test, case-sensitively.

    ``contains`` is a literal substring, ``like`` a SQL wildcard pattern over
    the whole value, ``regex`` an unanchored regular expression, ``prefix``
    and ``suffix`` literal starts and ends.
    """
    c = F.col(column)
    tests = []
    if contains is not None:
        tests.append(c.contains(contains))
    if like is not None:
        tests.append(c.like(like))
    if regex is not None:
        tests.append(c.rlike(regex))
    if prefix is not None:
        tests.append(c.startswith(prefix))
    if suffix is not None:
        tests.append(c.endswith(suffix))
    return df.filter(_all(tests))


def where_sql(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a SQL predicate is true; null counts as false."""
    return df.filter(predicate)


def where_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is null."""
    return df.filter(F.col(column).isNull())


def project(df: DataFrame, columns: list[str] | dict[str, str] | None = None) -> DataFrame:
    """Choose, reorder and rename columns; ``None`` keeps all of them."""
    if columns is None:
        return df.select("*")
    if isinstance(columns, dict):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)
