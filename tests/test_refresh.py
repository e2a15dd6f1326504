"""The lakehouse refresh: resuming after a stop, repeating a run, and a second run with new rows only."""

from __future__ import annotations

import pytest

from orderlake.plans import changes
from orderlake.plans.refresh import arrivals, lakehouse_repeated_refresh, refresh


def counts(report, run):
    return {r.step: (r.rows, r.total, r.version) for r in report.collect() if r.run == run}


def test_stopped_refresh_resumes_in_a_new_session(spark, sf0001, scratch):
    cut = "2024-12-15 00:00:00"
    whole = counts(refresh(spark, f"{scratch}/whole", "a", arrivals(spark, sf0001, None, cut)), "a")
    # Without its table, a step fails; the next call starts with that step.
    for done, missing in ((1, "product_catalog"), (4, "quality_rules"), (5, "order_changes"), (6, "job_errors")):
        session = spark.newSession()
        tables = arrivals(session, sf0001, None, cut)
        del tables[missing]
        with pytest.raises(KeyError, match=missing):
            refresh(session, f"{scratch}/state", "a", tables)
        assert session.read.parquet(f"{scratch}/state/report").count() == done
    for _ in range(2):
        report = refresh(spark, f"{scratch}/state", "a", arrivals(spark, sf0001, None, cut))
        assert report.count() == 7 and counts(report, "a") == whole


def test_each_run_loads_only_what_is_new(spark, sf0001):
    runs = sorted(lakehouse_repeated_refresh(spark, sf0001).collect())
    events = spark.read.parquet(f"{sf0001}/order_events.parquet").count()
    rules = spark.read.parquet(f"{sf0001}/quality_rules.parquet").filter("enabled").count()
    versions = spark.read.parquet(f"{sf0001}/order_changes.parquet").filter("_commit_version > 1")
    assert [r.run for r in runs] == [1, 2, 3] and {r.checks for r in runs} == {rules}
    assert sum(r.new_events for r in runs) == runs[-1].silver_events == events
    assert sum(r.new_versions for r in runs) == versions.select("_commit_version").distinct().count()
    assert runs[-1].gold_rows == changes.gold_orders_incremental_sync(spark, sf0001).count()
    errors = spark.read.parquet(f"{sf0001}/job_errors.parquet")
    readable = errors.filter("schema_of_variant(try_parse_json(payload)) LIKE 'OBJECT%'").count()
    assert runs[-1].error_rows == readable
