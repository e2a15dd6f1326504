"""Data-quality checks on tables, and a suite runner that reports PASSED, FAILED or ERROR.

A check never raises on bad data: it returns a result row. A check that
cannot run (a missing table or column, a failing query) is ERROR, never
FAILED, and does not stop the other checks. Scalar checks on one table
(null counts, metrics) are fused into a single aggregate so the table is
scanned once for all of them; if that shared job fails, the checks are
rerun one by one so that only the culprit is marked ERROR.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.events import ratio_half_up

RESULT_SCHEMA = (
    "rule_id bigint, test_name string, status string, observed double, message string, "
    "duration double, timestamp timestamp"
)

PASSED, FAILED, ERROR = "PASSED", "FAILED", "ERROR"


def duplicate_keys(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Key values occurring in more than one row, with their counts; nulls compare equal."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return counted.filter(F.col(name) > 1)


def null_count(column: str) -> Column:
    """Rows whose column is null."""
    return F.count(F.when(F.col(column).isNull(), 1))


def order_rate(flag: str) -> Column:
    """Distinct orders with a true flag over distinct orders, rounded half up to 2 decimals."""
    flagged = F.count_distinct(F.when(F.col(flag) == F.lit(True), F.col("order_id")))
    return ratio_half_up(flagged, F.count_distinct("order_id"), 2)


def schema_mismatches(df: DataFrame, names: list[str], types: list[str]) -> int:
    """0 when the ordered column names and type names equal the expected ones, else 1."""
    actual = [(n, t) for n, t in df.dtypes]
    return 0 if actual == list(zip(names, types)) else 1


@dataclass
class Check:
    """One rule against one table."""

    rule_id: int
    name: str
    kind: str
    table: str
    columns: list[str]
    expected: str | None = None
    tolerance: float | None = None
    extra: dict = field(default_factory=dict)


def _result(check: Check, status: str, observed, message: str, duration: float) -> tuple:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    value = None if observed is None else float(observed)
    return (int(check.rule_id), check.name, status, value, message, float(duration), now)


def _outcome(check: Check, observed) -> tuple[str, str]:
    if check.kind == "metric":
        if observed is None:
            return FAILED, "no orders to measure"
        expected = float(check.expected)
        tolerance = float(check.tolerance or 0.0)
        ok = round(abs(observed - expected), 9) <= tolerance
        return (PASSED if ok else FAILED), f"observed {observed} against {expected} +/- {tolerance}"
    ok = observed == 0
    what = {"unique": "duplicated key values", "not_null": "null values", "schema": "schema mismatches"}
    return (PASSED if ok else FAILED), f"{int(observed)} {what.get(check.kind, 'findings')}"


def _scalar_expression(check: Check) -> Column:
    if check.kind == "not_null":
        return null_count(check.columns[0])
    if check.kind == "metric":
        return order_rate(check.columns[0])
    raise ValueError(check.kind)


def _missing_columns(df: DataFrame, check: Check) -> list[str]:
    if check.kind == "schema":
        return []
    needed = list(check.columns) + (["order_id"] if check.kind == "metric" else [])
    return [c for c in needed if c not in df.columns]


def _run_unique(df: DataFrame, check: Check) -> int:
    return duplicate_keys(df, check.columns).count()


def run_checks(spark: SparkSession, checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """Run checks against named tables and return one result row per check."""
    results: list[tuple] = []
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        by_table.setdefault(check.table, []).append(check)
    for table_name, table_checks in by_table.items():
        df = tables.get(table_name)
        if df is None:
            for check in table_checks:
                results.append(_result(check, ERROR, None, f"table {table_name} not found", 0.0))
            continue
        scalar: list[Check] = []
        for check in table_checks:
            missing = _missing_columns(df, check)
            if missing:
                results.append(_result(check, ERROR, None, f"column not found: {', '.join(missing)}", 0.0))
            elif check.kind in ("not_null", "metric"):
                scalar.append(check)
            elif check.kind == "schema":
                start = time.perf_counter()
                types = [t.strip() for t in (check.expected or "").split(",")]
                observed = schema_mismatches(df, list(check.columns), types)
                status, message = _outcome(check, observed)
                results.append(_result(check, status, observed, message, time.perf_counter() - start))
            elif check.kind == "unique":
                start = time.perf_counter()
                try:
                    observed = _run_unique(df, check)
                    status, message = _outcome(check, observed)
                    results.append(_result(check, status, observed, message, time.perf_counter() - start))
                except Exception as exc:
                    results.append(_result(check, ERROR, None, _error_text(exc), time.perf_counter() - start))
            else:
                results.append(_result(check, ERROR, None, f"unknown check type {check.kind}", 0.0))
        if scalar:
            results.extend(_run_fused(df, scalar))
    return spark.createDataFrame(results, RESULT_SCHEMA)


def _error_text(exc: Exception) -> str:
    return (str(exc).strip().splitlines() or [type(exc).__name__])[0][:500]


def _run_fused(df: DataFrame, checks: list[Check]) -> list[tuple]:
    """One aggregate for all scalar checks of a table; on failure, each check alone."""
    start = time.perf_counter()
    try:
        row = df.agg(*[_scalar_expression(c).alias(f"c{i}") for i, c in enumerate(checks)]).first()
        duration = time.perf_counter() - start
        out = []
        for i, check in enumerate(checks):
            observed = row[f"c{i}"]
            status, message = _outcome(check, observed)
            out.append(_result(check, status, observed, message, duration))
        return out
    except Exception:
        out = []
        for check in checks:
            start = time.perf_counter()
            try:
                observed = df.agg(_scalar_expression(check).alias("c")).first()["c"]
                status, message = _outcome(check, observed)
                out.append(_result(check, status, observed, message, time.perf_counter() - start))
            except Exception as exc:
                out.append(_result(check, ERROR, None, _error_text(exc), time.perf_counter() - start))
        return out


def checks_from_rules(rules: DataFrame) -> list[Check]:
    """The enabled rules of a rules table as checks; the rules table is small reference data."""
    enabled = rules.filter(F.col("enabled") == F.lit(True)).orderBy("rule_id")
    return [
        Check(
            rule_id=r["rule_id"],
            name=r["check_name"],
            kind=r["check_type"],
            table=r["table_name"],
            columns=list(r["column_names"] or []),
            expected=r["expected"],
            tolerance=r["tolerance"],
        )
        for r in enabled.collect()
    ]


def metric_check(events: DataFrame, name: str, expected: float, tolerance: float) -> DataFrame:
    """Share of orders with a return, checked against an expected value within a tolerance.

    The flag is compared as text ``'true'``, so raw and typed events give the same result.
    """
    flagged = F.count_distinct(F.when(F.col("is_returned").cast("string") == "true", F.col("order_id")))
    observed = events.agg(ratio_half_up(flagged, F.count_distinct("order_id"), 2).alias("observed"))
    ok = F.col("observed").isNotNull() & (
        F.abs(F.col("observed").cast("decimal(20,6)") - F.lit(expected).cast("decimal(20,6)"))
        <= F.lit(tolerance).cast("decimal(20,6)")
    )
    return observed.select(
        F.lit(name).alias("test_name"),
        F.when(ok, F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("status"),
        F.col("observed"),
        F.lit(float(expected)).alias("expected"),
    )


def unique_check(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number of duplicated key values as a check result: PASSED at zero."""
    observed = duplicate_keys(df, keys).agg(F.count(F.lit(1)).cast("double").alias("observed"))
    return observed.select(
        F.lit(name).alias("test_name"),
        F.when(F.col("observed") == 0, F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("status"),
        "observed",
        F.lit(0.0).alias("expected"),
    )
