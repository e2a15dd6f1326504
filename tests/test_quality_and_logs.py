"""Quality checks and error logs: all three statuses, fused checks, payload parsing and appends."""

from __future__ import annotations

import os

from orderlake.operators.errorlog import parse_error_records, split_error_records
from orderlake.operators.quality import Check, run_checks
from orderlake.plans import layers
from orderlake.sinks.tables import append_table


def test_suite_reports_passed_failed_and_error(spark, sf001):
    report = {r.rule_id: r for r in layers.quality_suite_run(spark, sf001).collect()}
    statuses = {r.status for r in report.values()}
    assert {"PASSED", "FAILED", "ERROR"} <= statuses
    # The rule naming a missing column is an error, never a failure.
    missing = [r for r in report.values() if r.test_name == "gold_missing_column"]
    assert missing and missing[0].status == "ERROR" and missing[0].observed is None
    # Disabled rules do not run.
    assert 118 not in report


def test_checks_on_hand_made_table(spark):
    # Made-up rows: one key three times, two null keys, a null name.
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, None), (None, "c"), (None, "d")], "k bigint, name string"
    )
    checks = [
        Check(1, "unique_k", "unique", "t", ["k"]),
        Check(2, "name_not_null", "not_null", "t", ["name"]),
        Check(3, "schema", "schema", "t", ["k", "name"], expected="bigint,string"),
        Check(4, "swapped", "schema", "t", ["name", "k"], expected="string,bigint"),
        Check(5, "absent", "not_null", "t", ["nope"]),
        Check(6, "no_table", "not_null", "other", ["k"]),
    ]
    report = {r.rule_id: r for r in run_checks(spark, checks, {"t": df}).collect()}
    assert report[1].observed == 2.0 and report[1].status == "FAILED"
    assert report[2].observed == 1.0 and report[2].status == "FAILED"
    assert report[3].status == "PASSED" and report[4].status == "FAILED"
    assert report[5].status == "ERROR" and report[6].status == "ERROR"


def test_empty_table_metric_fails(spark):
    df = spark.createDataFrame([], "order_id string, is_returned boolean")
    report = run_checks(spark, [Check(1, "rate", "metric", "t", ["is_returned"], "0.02", 0.01)], {"t": df})
    assert report.first().status == "FAILED"


def test_payload_parsing(spark):
    # Made-up error payloads: escaped text, a string line number, a truncated record and a non-object.
    rows = [
        (1, '{"asctime": "2024-01-01 10:00:00", "levelname": "ERROR", "function_name": "f", '
            '"line_number": 12, "error_message": "Falha na conex\\u00e3o\\nlinha 2", "notebook_path": "/a"}'),
        (2, '{"levelname": "WARNING", "line_number": "34", "function_name": null}'),
        (3, '{"levelname": "ERROR", "line_number": "x1"'),
        (4, '[1, 2]'),
    ]
    df = spark.createDataFrame(rows, "error_id bigint, payload string")
    parsed, bad = split_error_records(df)
    got = {r.error_id: r for r in parsed.collect()}
    assert set(got) == {1, 2} and {r.error_id for r in bad.collect()} == {3, 4}
    assert got[1].error_message == "Falha na conexão\nlinha 2" and got[1].line_number == 12
    assert got[2].line_number == 34 and got[2].function_name is None and got[2].notebook_path is None
    assert parse_error_records(df).count() == 2


def test_append_survives_a_dropped_catalog_entry(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    path = os.path.join(scratch, "log")
    append_table(df, "append_probe_log", path)
    # A new session starts with an empty catalog: dropping the external table keeps its files.
    spark.sql("DROP TABLE append_probe_log")
    append_table(df, "append_probe_log", path)
    assert spark.table("append_probe_log").count() == 4
    spark.sql("DROP TABLE append_probe_log")


def test_jdbc_range_read_needs_all_four_settings(spark):
    import pytest

    from orderlake.sources.jdbc import jdbc_options, read_jdbc

    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://unused", "products", num_partitions=8)
    # Made-up credentials; no connection is opened.
    options = jdbc_options("jdbc:none://unused", {"user": "reader", "password": "not-a-secret"}, fetchsize=10000)
    assert options == {"url": "jdbc:none://unused", "user": "reader", "password": "not-a-secret",
                       "fetchsize": "10000"}
