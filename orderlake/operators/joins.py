"""Join helpers: size-checked broadcast lookups, key-based new-row detection, and a filter that keeps wide rows out of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a side that is broadcast to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Largest filter of ``part_by_hash``, in numbers of 64 bits: 8 MB.
FILTER_WORDS = 1 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a frame's optimized plan, without running it."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def counted_bytes(df: DataFrame) -> int:
    """Size of a frame from its counted rows and the usual width of its column types; runs the frame's plan."""
    return df.count() * df._jdf.schema().defaultSize()


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on,
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
    count_rows: bool = False,
) -> DataFrame:
    """Join a large frame with a lookup frame, broadcasting the lookup only when it is small.

    The lookup is broadcast when Catalyst estimates it below ``limit_bytes``
    (a frame without size statistics, such as rows from an RDD, counts as
    large); otherwise the join is a shuffle join, and adaptive execution splits any
    partition that a hot key makes much larger than the rest, so one product
    holding a large share of the facts does not end up in a single task.

    The estimate doesn't know what a filter or an aggregate leaves, so a few
    rows of a large table count as large. With ``count_rows``, such a lookup is
    counted before it is given up for a broadcast. This suits lookups that are
    cheap to read, next to a shuffle of the facts.
    """
    small = estimated_bytes(lookup) <= limit_bytes
    if small or (count_rows and counted_bytes(lookup) <= limit_bytes):
        lookup = F.broadcast(lookup)
    return facts.join(lookup, on, how)


def new_keys(incoming: DataFrame, base: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose key equals no key of ``base``.

    A key with a null part never equals anything, so such rows always count
    as new; this matches ``NOT EXISTS`` with an equality predicate. Only base
    keys that the incoming rows have are compared: with few incoming rows, the
    base is filtered where it is read and not shuffled.
    """
    wanted = incoming.select(*[F.col(k).alias(f"_wanted_{i}") for i, k in enumerate(keys)]).distinct()
    stored = base.select(*[F.col(k).alias(f"_known_{i}") for i, k in enumerate(keys)])
    same = [stored[f"_known_{i}"] == wanted[f"_wanted_{i}"] for i in range(len(keys))]
    known = lookup_join(stored, wanted, same, "left_semi", count_rows=True).distinct()
    cond = [incoming[k] == known[f"_known_{i}"] for i, k in enumerate(keys)]
    return incoming.join(known, cond, "left_anti")


def part_by_hash(facts: DataFrame, hashed: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``hashed`` number may be among ``hashes``, and those where it surely isn't.

    For wide rows of which few have a match: only the first part has to go
    through a join. Every task gets a Bloom filter of 16 bits per hash, which
    lets about one in 70 other rows into the first part, and more once the
    filter has its largest size. ``hashes`` has one column of longs and is read twice.
    """
    words = min(FILTER_WORDS, hashes.count() // 4 + 1)

    def places(number: Column) -> list[Column]:
        return [F.pmod(part, F.lit(64 * words)) for part in (number, F.shiftright(number, 32))]

    place = hashes.select(F.explode(F.array(*places(F.col(hashes.columns[0])))).alias("place"))
    marks = place.select(
        F.shiftright("place", 6).alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(63).cast("int")).alias("bits"),
    )
    blank = facts.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    filled = marks.unionAll(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bloom = F.broadcast(filled.agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("_filter")))
    first, second = (
        F.getbit(F.get("_filter", F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int")) == 1
        for place in places(hashed)
    )
    return facts.join(bloom, first & second, "left_semi"), facts.join(bloom, first & second, "left_anti")
