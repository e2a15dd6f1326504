"""Error records sent by jobs: JSON payloads parsed into the typed error-log shape.

Payloads are parsed once into Spark's VARIANT type, and each field is read
from it; nothing is inferred and no Python runs per record. A payload that
is not a JSON object is quarantined instead of parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of an error record, in the order of the error-log table.
ERROR_FIELDS = ("asctime", "levelname", "function_name", "line_number", "error_message", "notebook_path")
ERROR_LOG_COLUMNS = ("error_id", "job_name", "received_at", *ERROR_FIELDS)
ERROR_LOG_SCHEMA = (
    "error_id bigint, job_name string, received_at timestamp, asctime string, levelname string, "
    "function_name string, line_number bigint, error_message string, notebook_path string"
)
QUARANTINE_SCHEMA = "error_id bigint, job_name string, received_at timestamp, payload string"


def _is_object(payload: Column, parsed: Column) -> Column:
    return parsed.isNotNull() & payload.rlike(r"^\s*\{")


def json_integer(parsed: Column, path: str) -> Column:
    """A JSON integer, or a JSON string of digits, as a bigint; anything else null."""
    text = F.to_json(F.try_variant_get(parsed, path, "variant"))
    digits = F.regexp_extract(text, r'^"([0-9]+)"$', 1)
    return (
        F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))
        .when(digits != "", digits.try_cast("bigint"))
    )


def parsed_fields(payload: Column) -> tuple[Column, list[Column]]:
    """The object test and the six typed fields of a payload column."""
    parsed = F.try_parse_json(payload)
    fields = []
    for name in ERROR_FIELDS:
        path = f"$.{name}"
        if name == "line_number":
            fields.append(json_integer(parsed, path).alias(name))
        else:
            fields.append(F.try_variant_get(parsed, path, "string").alias(name))
    return _is_object(payload, parsed), fields


def parse_error_records(records: DataFrame, column: str = "payload") -> DataFrame:
    """Records whose payload is a JSON object, with its six fields typed; other records drop out."""
    ok, fields = parsed_fields(F.col(column))
    passthrough = [c for c in records.columns if c != column]
    return records.filter(ok).select(*passthrough, *fields)


def split_error_records(records: DataFrame, column: str = "payload") -> tuple[DataFrame, DataFrame]:
    """Parsed records and the quarantine of records whose payload is not a JSON object."""
    parsed = F.try_parse_json(F.col(column))
    bad = records.filter(~_is_object(F.col(column), parsed))
    return parse_error_records(records, column), bad
