"""Near-duplicate documents by 64-bit SimHash fingerprints, through an index in Gray order.

Two fingerprints that differ in at most ``max_bits`` bits agree on at least one
of ``max_bits + 1`` bands of bits. Those shared bands are the top nodes of the
index: Spark deals each fingerprint to one node per band. Below such a node the
fingerprints are sorted by Gray rank, which puts patterns that differ in few
bits side by side; each run of neighbours forms a node that holds the bits they
all share, and a search adds up differences from node to node and leaves a whole
group once they exceed the limit.

A node that gets too many fingerprints is dealt again by parts of their other
bits, one of which must agree too. Copies share a fingerprint, and only distinct
fingerprints are searched. Each node reports its groups as links to one member, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.frames import documents, map_partitions, map_slices, stored
from orderlake.operators.components import connected_components
from orderlake.operators.joins import part_by_hash

BITS = 64
FAN = 16
HASH_SEED = 42
# Fingerprints that one top node may hold before it is dealt again.
FULL_NODE = 20_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    ASCII letters are lower-cased and words end at ASCII white space. A bit is
    set if more than half of the shingle hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65536):  # a bit per byte: keep the unpacked part small
        bits = np.unpackbits(hashes[start : start + 65536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits``, the fingerprint as a signed long, of every row."""

    def take(rows: dict[str, list]) -> dict[str, list]:
        return {**rows, "bits": [fingerprint(text, shingle_words) for text in rows.pop("text")]}

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return map_slices(texts, take, "doc_id long, text_hash long, bits long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each bit pattern in the reflected Gray order."""
    ranks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """Distinct fingerprints in Gray order under nodes that hold the bits their members share.

    ``levels`` runs from the fingerprints up. A level has, per node, the shared
    bits that the node above doesn't hold yet, as a mask and a pattern.
    """

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(gray_rank(values), kind="stable")
        ones = zeros = values[self.order]
        shared = [(np.full(len(ones), ~np.uint64(0)), ones)]
        while len(ones) > FAN:
            starts = np.arange(0, len(ones), FAN)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(zeros, starts)
            shared.append((~(ones ^ zeros), ones))
        self.levels = [
            (mask & ~np.repeat(shared[k + 1][0], FAN)[: len(mask)] if k + 1 < len(shared) else mask, pattern)
            for k, (mask, pattern) in enumerate(shared)
        ]
        self.left = [np.ones(len(values), np.int64)]
        for _ in shared[1:]:
            self.left.append(np.add.reduceat(self.left[-1], np.arange(0, len(self.left[-1]), FAN)))

    def take(self, value: np.uint64, max_bits: int) -> np.ndarray:
        """Remove and return the places, in Gray order, of all members within ``max_bits`` of ``value``."""
        nodes = np.arange(len(self.levels[-1][0]))
        before = np.zeros(len(nodes), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            mask, pattern = self.levels[k]
            differing = before + np.bitwise_count((pattern[nodes] ^ value) & mask[nodes])
            near = (differing <= max_bits) & (self.left[k][nodes] > 0)
            nodes, before = nodes[near], differing[near]
            if k and len(nodes):
                below = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
                inside = below < len(self.levels[k - 1][0])
                nodes, before = below[inside], np.repeat(before, FAN)[inside]
        places = nodes
        for left in self.left:
            np.subtract.at(left, nodes, 1)
            nodes = nodes // FAN
        return places


def linked_groups(values: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Positions of the groups of two or more values that are linked by steps of at most ``max_bits`` bits."""
    index = GrayIndex(values)
    ordered = values[index.order]
    for first in range(len(values)):
        if not index.left[0][first]:
            continue
        group, done = list(index.take(ordered[first], max_bits)), 0
        while done < len(group):
            group.extend(index.take(ordered[group[done]], max_bits))
            done += 1
        if len(group) > 1:
            yield index.order[group]


def _bands(bits: Column, size: int, max_bits: int) -> Column:
    """The lowest ``size`` bits in ``max_bits + 1`` bands, as an array of numbered patterns."""
    edges = [size * k // (max_bits + 1) for k in range(max_bits + 2)]
    return F.array(
        *(
            F.struct(F.lit(k).alias("band"), F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("pattern"))
            for k, (low, high) in enumerate(zip(edges, edges[1:]))
        )
    )


def _rest(band: int, max_bits: int) -> Column:
    """The bits outside of a band, the band's own place closed up."""
    low, high = BITS * band // (max_bits + 1), BITS * (band + 1) // (max_bits + 1)
    below = F.col("bits").bitwiseAND(F.lit((1 << low) - 1))
    return below if high == BITS else F.shiftleft(F.shiftrightunsigned("bits", high), low).bitwiseOR(below)


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between the ``representative`` numbers of fingerprints; enough to connect each group."""

    def search(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for bits, ids in whole_nodes(slices):
            left: list[int] = []
            right: list[int] = []
            for group in linked_groups(bits, max_bits):
                members = ids[group]
                least = members.min()
                left.extend(members[members != least].tolist())
                right.extend([int(least)] * (len(members) - 1))
            if left:
                yield {"a": left, "b": right}

    dealt = distinct.select("bits", "representative", F.explode(_bands(F.col("bits"), BITS, max_bits)).alias("node"))
    dealt = dealt.select("bits", "representative", "node.*")
    full = dealt.groupBy("band", "pattern").count().where(F.col("count") > FULL_NODE).select("band", "pattern", F.lit(True).alias("full"))
    # What differs in max_bits bits outside of a band agrees on one of max_bits + 1 parts there.
    rest = F.coalesce(*(F.when(F.col("band") == k, _rest(k, max_bits)) for k in range(max_bits + 1)))
    parts = _bands(rest, BITS - -(-BITS // (max_bits + 1)), max_bits)
    whole = F.array(F.struct(F.lit(-1).alias("band"), F.lit(0).cast("long").alias("pattern")))
    nodes = (
        dealt.join(full, ["band", "pattern"], "left")
        .withColumn("part", F.explode(F.when(F.col("full"), parts).otherwise(whole)))
        # Nodes that meet in one hash are searched together, which links nothing else.
        .select(F.xxhash64("band", "pattern", "part.band", "part.pattern").alias("node"), "bits", "representative")
        .repartition("node")
        .sortWithinPartitions("node")
    )
    return map_partitions(nodes, search, "a long, b long")


def whole_nodes(slices: Iterator[dict[str, list]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints and representatives of each top node with two or more members, from rows sorted by node."""
    kept: list[np.ndarray] = []
    node = None

    def whole() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = np.concatenate(kept) if kept else np.zeros((0, 2), np.int64)
        if len(rows) > 1:
            yield rows[:, 0].copy().view(np.uint64), rows[:, 1]

    for rows in slices:
        keys = np.array(rows["node"], np.int64)
        values = np.column_stack([np.array(rows["bits"], np.int64), np.array(rows["representative"], np.int64)])
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if node != keys[start]:
                yield from whole()
                kept, node = [], keys[start]
            kept.append(values[start:end])
    yield from whole()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash``, ``bits`` and ``group`` of every row; rows of one group are near duplicates."""
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.select("bits").distinct(), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.withColumn("representative", F.col("bits")), max_bits))
    named = distinct.join(groups, distinct["bits"] == groups["node"], "left").select("bits", F.coalesce("component", "bits").alias("group"))
    return marked.join(named, "bits").select("doc_id", "text_hash", "bits", "group")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.

    Null and empty texts have fingerprint zero and are linked like any other.
    Rows that repeat a ``doc_id`` stay, each with its own fingerprint and group.
    A group without any ``doc_id`` has a null ``component_id``. An empty table gives
    an empty result; other columns are not looked at. Texts of any length are
    read whole.
    """
    rows = stored(near_duplicate_groups(docs, shingle_words, max_bits), "near-duplicates")
    smallest = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "group").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents, less all but the smallest ``doc_id`` of each group of near duplicates.

    Rows are told apart by ``doc_id`` and text, so a clean text stays under an id
    that a copy has too, and of equal rows one stays. Rows without ``doc_id`` come
    last in their group. An empty table gives an empty result.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text_hash")
    rows = stored(near_duplicate_groups(docs, shingle_words, max_bits).select("group", key.alias("row")), "near-duplicates")
    first = rows.groupBy("group").agg(F.min("row").alias("first"))
    marked = rows.join(first, "group").groupBy("row").agg(F.max(F.col("row") == F.col("first")).alias("kept"), F.count("*").alias("n"))
    others = stored(marked.where("not kept or n > 1").select("row", "kept"), "spare-rows")
    named = docs.withColumns({"_hash": F.xxhash64("text")}).withColumn(
        "_row", F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("_hash").alias("text_hash"))
    )
    # Texts stay where they are, but for those of spare rows and a few that the filter can't tell from them.
    doubtful, once = part_by_hash(named, F.xxhash64("_row"), others.select(F.xxhash64("row")))
    checked = doubtful.join(others, doubtful["_row"] == others["row"], "left").where("kept is null or kept")
    return once.unionByName(checked.select(*once.columns).dropDuplicates(["_row"])).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, folder))
