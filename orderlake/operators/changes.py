"""Change capture and merge over plain tables: a snapshot and its change rows.

A change row is a snapshot row plus ``_change_type`` (``insert``,
``update_preimage``, ``update_postimage`` or ``delete``),
``_commit_version`` and ``_commit_timestamp``. The operators here produce
change rows for inserts, updates and deletes, read and summarise them, and
apply them to a snapshot by key.

Applying changes follows one rule everywhere: per key, the change with the
highest version among inserts, postimages and deletes decides. An insert
or postimage gives the key's row, a delete removes the key, preimages never
decide, and exactly repeated change rows count once. Keys with a null part
cannot be addressed, so their change rows are ignored and their snapshot
rows stay. Because only the latest decisive change per key matters, the
result is the same whether versions are applied together, one at a time,
or again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import path_exists

SILVER_COLUMNS = (
    "order_number",
    "order_date",
    "qty_ordered",
    "unit_price",
    "status",
    "product_id",
    "product_line_id",
    "country",
)
META_COLUMNS = ("_change_type", "_commit_version", "_commit_timestamp")
CHANGE_COLUMNS = SILVER_COLUMNS + META_COLUMNS
CHANGE_SCHEMA = (
    "order_number bigint, order_date string, qty_ordered bigint, unit_price double, status string, "
    "product_id string, product_line_id bigint, country string, _change_type string, "
    "_commit_version bigint, _commit_timestamp timestamp"
)
ORDER_LINE_KEY = ("order_number", "product_id")
DECISIVE_TYPES = ("insert", "update_postimage", "delete")


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _predicate(where) -> Column:
    condition = F.expr(where) if isinstance(where, str) else where
    return F.coalesce(condition, F.lit(False))


def commit_columns(change_type: str, commit: tuple[int, dt.datetime | str]) -> list[Column]:
    """The three metadata columns of one commit."""
    version, stamp = commit
    return [
        F.lit(change_type).alias("_change_type"),
        F.lit(int(version)).cast("bigint").alias("_commit_version"),
        F.lit(stamp).cast("timestamp").alias("_commit_timestamp"),
    ]


def _payload(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in META_COLUMNS]


def insert_rows(snapshot: DataFrame, rows: DataFrame, commit) -> tuple[DataFrame, DataFrame]:
    """Insert rows by column name; returns the new snapshot and the ``insert`` change rows."""
    aligned = rows.select(*[F.col(c) for c in snapshot.columns])
    changes = aligned.select(*snapshot.columns, *commit_columns("insert", commit))
    return snapshot.unionByName(aligned), changes


def update_rows(snapshot: DataFrame, where, assignments: dict, commit) -> tuple[DataFrame, DataFrame]:
    """Assign columns where a predicate holds on the old values.

    Returns the new snapshot and, per changed row, an ``update_preimage``
    with the old values and an ``update_postimage`` with the new ones. A
    null predicate counts as false.
    """
    flagged = snapshot.withColumn("_hit", _predicate(where))
    new_values = {c: F.when(F.col("_hit"), _as_column(v)).otherwise(F.col(c)) for c, v in assignments.items()}
    updated = flagged.withColumns(new_values).drop("_hit")
    hits = flagged.filter(F.col("_hit")).drop("_hit")
    pre = hits.select(*snapshot.columns, *commit_columns("update_preimage", commit))
    post_values = [(_as_column(assignments[c]).alias(c) if c in assignments else F.col(c)) for c in snapshot.columns]
    post = hits.select(*post_values).select(*snapshot.columns, *commit_columns("update_postimage", commit))
    return updated, pre.unionByName(post)


def delete_rows(snapshot: DataFrame, where, commit) -> tuple[DataFrame, DataFrame]:
    """Remove rows where a predicate holds; returns the new snapshot and the ``delete`` change rows."""
    hit = _predicate(where)
    kept = snapshot.filter(~hit)
    changes = snapshot.filter(hit).select(*snapshot.columns, *commit_columns("delete", commit))
    return kept, changes


def changes_between(log: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Change rows with ``start <= _commit_version <= end``; an end past the newest version is allowed.

    When the log is stored partitioned by version, the range prunes whole
    partitions; otherwise it is pushed into the parquet scan as a filter.
    """
    if end is not None and start > end:
        raise ValueError(f"start version {start} is after end version {end}")
    version = F.col("_commit_version")
    condition = version >= F.lit(start)
    if end is not None:
        condition = condition & (version <= F.lit(end))
    return log.filter(condition)


def history(log: DataFrame) -> DataFrame:
    """One row per version present: commit time, operation and distinct changed-row counts.

    Exactly repeated rows are folded first by an aggregate over all columns,
    so the counts per type are of distinct rows while ``rows_stored`` keeps
    every stored row.
    """
    folded = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_copies"))
    kind = F.col("_change_type")
    per_version = folded.groupBy(F.col("_commit_version").alias("version")).agg(
        F.max("_commit_timestamp").alias("timestamp"),
        F.count(F.when(kind == "insert", 1)).alias("inserted"),
        F.count(F.when(kind == "update_postimage", 1)).alias("updated"),
        F.count(F.when(kind == "update_preimage", 1)).alias("_pre"),
        F.count(F.when(kind == "delete", 1)).alias("deleted"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum("_copies").cast("bigint").alias("rows_stored"),
    )
    distinct = F.col("_distinct")
    operation = (
        F.when(F.col("inserted") == distinct, F.lit("INSERT"))
        .when((F.col("updated") + F.col("_pre")) == distinct, F.lit("UPDATE"))
        .when(F.col("deleted") == distinct, F.lit("DELETE"))
        .otherwise(F.lit("MERGE"))
    )
    return per_version.select(
        "version", "timestamp", operation.alias("operation"), "inserted", "updated", "deleted", "rows_stored"
    )


def replayed_versions(log: DataFrame) -> DataFrame:
    """Versions holding at least one row stored more than once, with row and distinct-row counts."""
    folded = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_version = folded.groupBy(F.col("_commit_version").alias("version")).agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_copies").alias("_most"),
    )
    return per_version.filter(F.col("_most") > 1).select(
        "version", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")
    )


def latest_version(log: DataFrame) -> DataFrame:
    """The highest committed version; null for an empty log."""
    return log.agg(F.max("_commit_version").cast("bigint").alias("latest_version"))


def latest_changes(changes: DataFrame, partition_by: list[str]) -> DataFrame:
    """Drop preimages, then keep each partition's rows of its highest version, ties included.

    The highest version per partition is an aggregate, combined before its
    shuffle, and is joined back with null-safe equality, so a null partition
    value is its own group. Unlike a rank window, no partition's rows are
    ever gathered into one task, however large the partition.
    """
    kept = changes.filter(F.col("_change_type") != "update_preimage")
    tops = kept.groupBy(*partition_by).agg(F.max("_commit_version").alias("_top"))
    tops = tops.select(*[F.col(c).alias(f"_p_{c}") for c in partition_by], "_top")
    cond = [kept[c].eqNullSafe(tops[f"_p_{c}"]) for c in partition_by]
    cond.append(kept["_commit_version"] == tops["_top"])
    return kept.join(tops, cond, "left_semi")


def decided_by_version(changes: DataFrame, keys=ORDER_LINE_KEY) -> DataFrame:
    """Per version and key without null parts, its one decisive change row.

    Fails when one version holds two different decisive rows for one key.
    Repeated rows are folded first, so an exact replay of a version is harmless.
    """
    keyed = changes.filter(F.col("_change_type").isin(*DECISIVE_TYPES))
    for k in keys:
        keyed = keyed.filter(F.col(k).isNotNull())
    payload = [c for c in CHANGE_COLUMNS if c in changes.columns and c not in keys and c != "_commit_version"]
    distinct = keyed.select(*keys, "_commit_version", *payload).distinct()
    per_version = distinct.groupBy(*keys, "_commit_version").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.struct(*payload)).alias("_row")
    )
    checked = per_version.filter(
        F.when(
            F.col("_rows") > 1,
            F.raise_error(F.lit("two different decisive change rows for one key in one version")),
        ).otherwise(F.lit(True))
    )
    return checked.select(*keys, "_commit_version", "_row.*")


def decisive_changes(changes: DataFrame, keys=ORDER_LINE_KEY) -> DataFrame:
    """Per key without null parts, the one decisive change row of its highest version; see :func:`decided_by_version`."""
    decided = decided_by_version(changes, keys)
    payload = [c for c in decided.columns if c not in keys]
    latest = decided.groupBy(*keys).agg(F.max(F.struct(*payload)).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    keys=ORDER_LINE_KEY,
    shape: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply change rows to a snapshot by key; ``shape`` turns change rows into snapshot rows.

    Snapshot rows of decided keys are dropped with an anti join and the
    decisive rows that are not deletes are added back. Rows whose key has a
    null part never match and stay.
    """
    return apply_decided(snapshot, decisive_changes(changes, keys), keys, shape)


def apply_decided(
    snapshot: DataFrame,
    decided: DataFrame,
    keys=ORDER_LINE_KEY,
    shape: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply already decided change rows (one per key, from :func:`decisive_changes`) to a snapshot.

    The decided keys of an incremental step are usually far fewer than the
    snapshot rows; while they are few they are broadcast, so the snapshot is
    filtered where it is read and never shuffled.
    """
    from orderlake.operators.joins import lookup_join

    key_cols = decided.select(*[F.col(k).alias(f"_d_{k}") for k in keys])
    cond = [snapshot[k] == key_cols[f"_d_{k}"] for k in keys]
    kept = lookup_join(snapshot, key_cols, cond, "left_anti", count_rows=True)
    survivors = decided.filter(F.col("_change_type") != "delete")
    reshaped = shape(survivors) if shape else survivors.select(*snapshot.columns)
    return kept.unionByName(reshaped.select(*snapshot.columns))


def reference_merge(target: DataFrame, source: DataFrame, keys=ORDER_LINE_KEY, shape=None) -> DataFrame:
    """Merge with two clauses: a matched postimage sets ``status``; an unmatched source row is inserted.

    Matching needs equal, non-null keys. A matched row of another change
    type changes nothing, other target columns (including totals) keep their
    values, repeated target rows are each updated, and unmatched target
    rows stay. Several postimages with different statuses for one target
    key make the merge fail, as an ambiguous update would.
    """
    posts = source.filter(F.col("_change_type") == "update_postimage").groupBy(*keys).agg(
        F.count_distinct(F.coalesce(F.col("status"), F.lit("\u0000null"))).alias("_statuses"),
        F.max("status").alias("_new_status"),
    )
    posts = posts.filter(
        F.when(F.col("_statuses") > 1, F.raise_error(F.lit("ambiguous status update for one key"))).otherwise(
            F.lit(True)
        )
    ).select(*[F.col(k).alias(f"_s_{k}") for k in keys], "_new_status", F.lit(True).alias("_matched"))
    cond = [target[k] == posts[f"_s_{k}"] for k in keys]
    updated = target.join(posts, cond, "left").select(
        *[
            F.when(F.col("_matched"), F.col("_new_status")).otherwise(F.col("status")).alias("status")
            if c == "status"
            else F.col(c)
            for c in target.columns
        ]
    )
    target_keys = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    unmatched = source.join(target_keys, [source[k] == target_keys[f"_t_{k}"] for k in keys], "left_anti")
    inserted = shape(unmatched) if shape else unmatched.select(*target.columns)
    return updated.unionByName(inserted.select(*target.columns))


# Marks: the last applied version and the location of the table it produced.
MARK_SCHEMA = (
    "version bigint, table_path string, written_at timestamp, "
    "rows bigint, inserted bigint, updated bigint, deleted bigint"
)


def store_mark(
    spark: SparkSession, marks_path: str, version: int, table_path: str | None = None, stats: dict | None = None
) -> None:
    """Record that ``version`` has been applied, with optional row statistics; marks are only appended."""
    stats = stats or {}
    row = [
        (
            int(version),
            table_path,
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            *[None if stats.get(k) is None else int(stats[k]) for k in ("rows", "inserted", "updated", "deleted")],
        )
    ]
    spark.createDataFrame(row, MARK_SCHEMA).coalesce(1).write.mode("append").parquet(marks_path)


def read_marks(spark: SparkSession, marks_path: str) -> DataFrame:
    """Every stored mark."""
    return spark.read.schema(MARK_SCHEMA).parquet(marks_path)


def read_mark(spark: SparkSession, marks_path: str):
    """The newest mark as ``(version, table_path)``, or ``None`` when none was stored."""
    if not path_exists(spark, marks_path):
        return None
    marks = read_marks(spark, marks_path)
    top = marks.agg(F.max(F.struct("version", "written_at", "table_path")).alias("m")).first()["m"]
    return None if top is None else (int(top["version"]), top["table_path"])


def store_decided(spark: SparkSession, state_path: str, part: str, changes: DataFrame, keys=ORDER_LINE_KEY) -> DataFrame:
    """Keep the decisive rows of ``changes`` beside the table under ``state_path``, and return them as read from there.

    A repeated step replaces its ``part``. The rows count once a mark names their version.
    """
    path = f"{state_path}/decided/part={part}"
    decisive_changes(changes, keys).select(*CHANGE_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.schema(CHANGE_SCHEMA).parquet(path)


def current_table(
    spark: SparkSession,
    state_path: str,
    keys=ORDER_LINE_KEY,
    shape: Callable[[DataFrame], DataFrame] | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """The table under ``state_path`` at its mark: the base as last written, with the rows decided since then applied.

    With ``only``, a small frame of keys or of parts of keys, just their rows are read and decided.
    """
    from orderlake.operators.joins import lookup_join

    def wanted(rows: DataFrame) -> DataFrame:
        return rows if only is None else lookup_join(rows, only, only.columns, "left_semi", count_rows=True).select(*rows.columns)

    mark = read_mark(spark, f"{state_path}/marks")
    if mark is None:
        raise RuntimeError(f"no table has been initialised under {state_path}")
    version, table_path = mark
    base = wanted(spark.read.parquet(table_path))
    if not path_exists(spark, f"{state_path}/decided"):
        return base
    marks = read_marks(spark, f"{state_path}/marks").filter(F.col("table_path") == table_path)
    written_at = marks.agg(F.min("version")).first()[0]
    # Rows of the base's own version count too: a stream may bring the rest of that version later.
    since = F.col("_commit_version").between(written_at, version)
    decided = spark.read.schema(CHANGE_SCHEMA).parquet(f"{state_path}/decided").select(*CHANGE_COLUMNS).filter(since)
    return apply_changes(base, wanted(decided), keys, shape)


def fold_changes(
    spark: SparkSession, state_path: str, keys=ORDER_LINE_KEY, shape: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Write the table under ``state_path`` anew with all applied changes in it, so that reads needn't apply them.

    Syncs never need it. Call it when the changed rows have grown to a good part of the table.
    """
    version, _ = read_mark(spark, f"{state_path}/marks")
    target = f"{state_path}/tables/v{int(version):09d}-{uuid.uuid4().hex}"
    current_table(spark, state_path, keys, shape).write.mode("errorifexists").parquet(target)
    store_mark(spark, f"{state_path}/marks", version, target)
    return spark.read.parquet(target)


def sync(
    spark: SparkSession,
    state_path: str,
    log: DataFrame,
    keys=ORDER_LINE_KEY,
    shape: Callable[[DataFrame], DataFrame] | None = None,
    up_to: int | None = None,
    stats: dict | None = None,
) -> tuple[DataFrame, int]:
    """Bring the table kept under ``state_path`` up to date with the unprocessed versions of ``log``.

    Reads only versions above the stored mark (up to ``up_to`` if given),
    writes their decisive rows below ``state_path`` and then appends the new
    mark; the table itself is not rewritten, whatever its size
    (see :func:`fold_changes`). A stop before the mark is written leaves the old
    mark in place, so a rerun repeats the same step and gets the same table.
    Returns the table and the version it reflects. ``stats`` are stored
    with the mark.
    """
    marks = f"{state_path}/marks"
    mark = read_mark(spark, marks)
    if mark is None:
        raise RuntimeError(f"no table has been initialised under {state_path}")
    version, table_path = mark
    pending = changes_between(log, version + 1, up_to)
    top = pending.agg(F.max("_commit_version")).first()[0]
    if top is not None:
        store_decided(spark, state_path, f"v{int(top):09d}", pending, keys)
        version = int(top)
        store_mark(spark, marks, version, table_path, stats)
    return current_table(spark, state_path, keys, shape), version


def initialise(spark: SparkSession, state_path: str, table: DataFrame, version: int) -> str:
    """Store the starting table under ``state_path`` with its processed version, unless already there."""
    marks = f"{state_path}/marks"
    if read_mark(spark, marks) is not None:
        return state_path
    target = f"{state_path}/tables/v{int(version):09d}-{uuid.uuid4().hex}"
    table.write.mode("errorifexists").parquet(target)
    store_mark(spark, marks, int(version), target)
    return state_path


def line_history(snapshot: DataFrame, log: DataFrame, keys=ORDER_LINE_KEY) -> DataFrame:
    """Every state that a row of the snapshot or an insert or postimage of the log gave its key, with its versions.

    A state holds from ``valid_from_version`` until the next version that changes
    or deletes its key, ``valid_to_version``, which is null for current ones. Exact
    repeats of a change count once. Rows of the snapshot whose key has a null
    part can't be changed and stay current; such change rows are left out.
    """
    payload = snapshot.columns
    full = F.lit(True)
    for key in keys:
        full = full & F.col(key).isNotNull()
    first = snapshot.select(*payload, F.lit(0).cast("bigint").alias("_version"), F.lit(True).alias("_state"))
    changed = log.filter(F.col("_change_type").isin(*DECISIVE_TYPES) & full).distinct()
    later = changed.select(*payload, F.col("_commit_version").alias("_version"), (F.col("_change_type") != "delete").alias("_state"))
    by_key = Window.partitionBy(*keys).orderBy("_version").rangeBetween(1, Window.unboundedFollowing)
    states = first.filter(full).unionAll(later).withColumn("_next", F.min("_version").over(by_key)).filter("_state")
    unkeyed = first.filter(~full).withColumn("_next", F.lit(None).cast("bigint"))
    return states.unionAll(unkeyed).select(
        *payload,
        F.col("_version").alias("valid_from_version"),
        F.col("_next").alias("valid_to_version"),
        F.col("_next").isNull().alias("is_current"),
    )


def revert_version(log: DataFrame, version: int, commit, keys=ORDER_LINE_KEY) -> tuple[DataFrame, DataFrame]:
    """Undo one version by a new one; returns the new change rows and the keys that can't be undone.

    A key can be undone if no later version changed it and if the version holds just
    one insert, one delete, or one preimage with its postimage for it. Repeated
    change rows count once; rows whose key has a null part are left out.
    """
    rows = changes_between(log, version).distinct()
    for key in keys:
        rows = rows.filter(F.col(key).isNotNull())
    payload = _payload(log)
    here = F.col("_commit_version") == version
    kinds = ("insert", "delete", "update_preimage", "update_postimage")
    changed = rows.groupBy(*keys).agg(
        F.max(~here).alias("_later"),
        F.count(F.when(here, 1)).alias("_rows"),
        *(F.max(F.when(here & (F.col("_change_type") == kind), F.struct(*payload))).alias(kind) for kind in kinds),
    )

    def written(kind: str, values: str) -> Column:
        return F.struct(F.lit(kind).alias("_change_type"), F.col(values).alias("_values"))

    one, two = F.col("_rows") == 1, F.col("_rows") == 2
    pair = F.col("update_preimage").isNotNull() & F.col("update_postimage").isNotNull()
    undo = (
        F.when(F.col("_later"), None)
        .when(one & F.col("insert").isNotNull(), F.array(written("delete", "insert")))
        .when(one & F.col("delete").isNotNull(), F.array(written("insert", "delete")))
        .when(two & pair, F.array(written("update_preimage", "update_postimage"), written("update_postimage", "update_preimage")))
    )
    decided = changed.filter(F.col("_rows") > 0).select(*keys, undo.alias("_undo"))
    new_version, stamp = commit_columns("", commit)[1:]
    undone = decided.select(F.inline("_undo")).select("_values.*", "_change_type", new_version, stamp)
    return undone, decided.filter(F.col("_undo").isNull()).select(*keys)


def write_change_version(changes: DataFrame, log_path: str) -> None:
    """Store change rows partitioned by version, replacing any earlier attempt of those versions.

    Dynamic partition overwrite replaces only the versions present in
    ``changes``; other versions stay as they are.
    """
    (
        changes.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_commit_version")
        .parquet(log_path)
    )


def read_change_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read a stored change log with its declared schema, columns in change-row order."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(log_path).select(*CHANGE_COLUMNS)
