"""Message templates against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from orderlake.operators.templates import message_templates
from orderlake.plans import errors

DAY = dt.datetime(2025, 1, 1)
SCHEMA = "error_message string, job_name string, received_at timestamp"


def _expected(records) -> set[tuple]:
    """Compare every message with every other and merge the groups of alike ones."""
    groups: list[dict] = []
    for message, job, received in records:
        lines = [line for line in re.split(r"[\r\n]", message or "") if line.strip(" \t")]
        if not lines:
            continue
        words = tuple(None if re.search("[0-9]", w) else w for w in re.split(r"[ \t]+", lines[-1].strip(" \t")))
        merged = {"words": {words}, "rows": [(job, received)]}
        apart = []
        for group in groups:
            alike = any(len(o) == len(words) and 5 * sum(a != b for a, b in zip(o, words)) <= len(words) for o in group["words"])
            if alike:
                merged = {key: merged[key] | group[key] if key == "words" else merged[key] + group[key] for key in merged}
            else:
                apart.append(group)
        groups = [*apart, merged]
    templates: dict[str, list] = {}
    for group in groups:
        columns = [set(column) for column in zip(*group["words"])]
        template = " ".join("<*>" if len(c) > 1 or None in c else next(iter(c)) for c in columns)
        templates.setdefault(template, []).extend(group["rows"])
    return {
        (t, len(rows), len({job for job, _ in rows if job is not None}), min(r for _, r in rows), max(r for _, r in rows))
        for t, rows in templates.items()
    }


@pytest.mark.parametrize("group_messages", [2000, 2])
def test_made_up_messages_equal_a_comparison_of_all_pairs(spark, group_messages):
    # Made-up messages of 1 to 16 words from a small vocabulary, so that many are alike, some only through others.
    draw = random.Random(7)
    bases = [[draw.choice("abcdef") for _ in range(n)] for n in (1, 4, 5, 7, 10, 11, 16) for _ in range(2)]
    records = []
    for i in range(160):
        words = [draw.choice("uvwxyz") + draw.choice(["", "1"]) if draw.random() < 0.15 else w for w in draw.choice(bases)]
        records.append((draw.choice([" ", "\t"]).join(words), draw.choice(["load", "sync", None]), DAY + dt.timedelta(i)))
    records += [(None, "load", DAY), (" \n\t\r\n", "load", DAY), ("Traceback:\n  at line 3\nlost file /tmp/a1 again\n \n", "x", DAY)]
    found = message_templates(spark.createDataFrame(records, SCHEMA).repartition(3), group_messages)
    assert {tuple(r) for r in found.collect()} == _expected(records)


def test_no_messages_give_no_templates(spark):
    assert message_templates(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_error_log_templates(spark, sf001):
    log = errors.error_log_collect(spark, sf001).select("error_message", "job_name", "received_at")
    found = errors.error_message_templates(spark, sf001)
    assert {tuple(r) for r in found.collect()} == _expected([tuple(r) for r in log.collect()])
