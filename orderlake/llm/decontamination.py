"""Passages of benchmark items in documents, found by a prefix-filtered set join.

An item is cut into windows of consecutive words. A document that contains a
window contains all of its shingles, so looking for the rarest one is enough to
meet every occurrence. The join therefore takes one shingle per window, the
rarest over all documents; its place in the window tells where the window must
begin, which rules out most matches by length and position, and the rest are
compared word by word.

Items are the query side. They are taken in blocks of bounded size, each sent to
all tasks, which read the documents once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.frames import documents, map_partitions, map_slices, stored

SHINGLE_WORDS = 3
# Words of the items in a block: about 100 MB in each task at most, and few enough for a shingle to fit 63 bits.
BLOCK_WORDS = 500_000

# ASCII letters in lower case, digits and all other characters make words; the rest of ASCII parts them.
LOWER = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in (ord(chr(b).lower()) if b < 0x80 else b for b in range(256))
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text; null has none."""
    return (text or "").encode().translate(LOWER).split()


class WindowIndex:
    """The distinct windows of a block of items, by their rarest shingles."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], dict[str, None]] = {}
        for item_id, words in items:
            ids = [self.vocabulary.setdefault(word, len(self.vocabulary) + 1) for word in words]
            for start in range(max(1, len(ids) - window + 1)):
                windows.setdefault(tuple(ids[start : start + window]), {})[item_id] = None
        self.items = [list(owners) for owners in windows.values()]
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.words = np.array([w + (0,) * (window - len(w)) for w in windows], np.int64).reshape(-1, window)
        # Shingles are shorter than usual only for items that are.
        self.sizes = sorted({min(SHINGLE_WORDS, int(n)) for n in self.lengths})
        places = [
            (w, offset, self._code(self.words[w, offset : offset + size]))
            for w, n in enumerate(self.lengths.tolist())
            for size in [min(SHINGLE_WORDS, n)]
            for offset in range(n - size + 1)
        ]
        self.places = np.array(places, np.int64).reshape(-1, 3)
        self.shingles = np.unique(self.places[:, 2])

    def _code(self, ids: np.ndarray) -> int:
        base = len(self.vocabulary) + 1
        return sum(int(word) * base ** (SHINGLE_WORDS - 1 - k) for k, word in enumerate(ids))

    def keep_rarest(self, counts: np.ndarray) -> None:
        """Keep one shingle per window, the one with the smallest count; ``counts`` go with ``shingles``."""
        windows, offsets, codes = self.places.T
        order = np.lexsort((offsets, counts[np.searchsorted(self.shingles, codes)], windows))
        rarest = order[np.unique(windows[order], return_index=True)[1]]
        self.places = self.places[rarest[np.argsort(codes[rarest], kind="stable")]]
        self.shingles = np.unique(self.places[:, 2])

    def shingles_in(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in a document, and places in ``shingles``, of the index's shingles."""
        base = len(self.vocabulary) + 1
        found = []
        for size in self.sizes:
            parts = [ids[k : len(ids) - size + 1 + k] for k in range(size)] if len(ids) >= size else []
            at = np.flatnonzero(np.logical_and.reduce([part > 0 for part in parts])) if parts else np.zeros(0, np.int64)
            codes = sum((part[at] * base ** (SHINGLE_WORDS - 1 - k) for k, part in enumerate(parts)), np.zeros(len(at), np.int64))
            near = np.minimum(np.searchsorted(self.shingles, codes), len(self.shingles) - 1)
            equal = self.shingles[near] == codes
            found.append((at[equal], near[equal]))
        return tuple(np.concatenate(column) for column in zip(*found))

    def ids_of(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers; 0 for words that no item has."""
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Where windows begin in a document, each with the window's number."""
        ids = self.ids_of(words)
        positions, shingles = self.shingles_in(ids)
        codes = self.places[:, 2]
        low = np.searchsorted(codes, self.shingles[shingles], "left")
        many = np.searchsorted(codes, self.shingles[shingles], "right") - low
        for step in range(int(many.max(initial=0))):  # windows with the same rarest shingle, one at a time
            more = many > step
            windows, offsets, _ = self.places[low[more] + step].T
            starts = positions[more] - offsets
            fits = (starts >= 0) & (starts + self.lengths[windows] <= len(ids))
            starts, windows = starts[fits], windows[fits]
            for k in range(self.words.shape[1]):
                wanted = self.words[windows, k]
                equal = (wanted == 0) | (ids[np.minimum(starts + k, len(ids) - 1)] == wanted)
                starts, windows = starts[equal], windows[equal]
            yield from zip(starts.tolist(), windows.tolist())


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items with words, in blocks of up to ``BLOCK_WORDS`` words; only one block is held at a time."""
    block: list[tuple[str, list[bytes]]] = []
    n_words = 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        words = words_of(row[1])
        if block and n_words + len(words) > BLOCK_WORDS:
            yield block
            block, n_words = [], 0
        if words:
            block.append((row[0], words))
            n_words += len(words)
    if block:
        yield block


def _rarity(docs: DataFrame, index: WindowIndex) -> np.ndarray:
    """How often each shingle of the index occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        index = shared.value
        totals = np.zeros(len(index.shingles), np.int64)
        for rows in slices:
            for text in rows["text"]:
                np.add.at(totals, index.shingles_in(index.ids_of(words_of(text)))[1], 1)
        met = np.flatnonzero(totals)
        yield {"place": met.tolist(), "n": totals[met].tolist()}

    counts = np.zeros(len(index.shingles), np.int64)
    for place, n in map_partitions(docs.select("text"), count, "place int, n long").groupBy("place").sum("n").collect():
        counts[place] = n
    return counts


def _block_hits(docs: DataFrame, items: list[tuple[str, list[bytes]]], window: int) -> DataFrame:
    """Documents with windows of these items: the items, and the spans of words that lie in them."""
    index = WindowIndex(items, window)
    index.keep_rarest(_rarity(docs, index))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(rows: dict[str, list]) -> dict[str, list]:
        index = shared.value
        out: dict[str, list] = {"doc_id": [], "text_hash": [], "spans": [], "items": []}
        for doc_id, text_hash, text in zip(rows["doc_id"], rows["text_hash"], rows["text"]):
            found = set(index.occurrences(words_of(text)))
            if found:
                spans: list[list[int]] = []
                for start, w in sorted(found):
                    end = start + int(index.lengths[w])
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    else:
                        spans.append([start, end])
                owners = sorted({item for _, w in found for item in index.items[w]})
                for values, value in zip(out.values(), (doc_id, text_hash, spans, owners)):
                    values.append(value)
        return out

    return map_slices(docs, search, "doc_id long, text_hash long, spans array<array<int>>, items array<string>")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document, its words that lie in windows of benchmark items.

    Columns: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``n_items``
    (items with a window in the text), ``items_sha256`` (of their ids, sorted
    as text and joined by commas), ``contaminated`` and ``items``.

    An item of fewer than ``window`` words is one window; an item without words
    has none. Null and empty texts have no words and no hits. Rows equal in
    ``doc_id`` and text are one document. Items that repeat an id count as one,
    and items without an id share the empty one. Empty tables give no rows, or
    rows without hits. Other columns are not looked at.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def count(rows: dict[str, list]) -> dict[str, list]:
        lengths = [len(words_of(text)) for text in rows["text"]]
        return {"doc_id": rows["doc_id"], "text_hash": rows["text_hash"], "n_words": lengths}

    none = F.expr("cast(null as array<array<int>>)"), F.expr("cast(null as array<string>)")
    found = map_slices(docs, count, "doc_id long, text_hash long, n_words long").select(
        "*", none[0].alias("spans"), none[1].alias("items")
    )
    for items in item_blocks(benchmark):
        hits = _block_hits(docs, items, window)
        found = found.unionByName(hits.withColumn("n_words", F.lit(0).cast("long")))
    # A document has a row per block at most, and equal rows once.
    found = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_set("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    places = F.expr("array_distinct(flatten(transform(spans, s -> sequence(s[0], s[1] - 1))))")
    return found.select(
        "doc_id",
        "text_hash",
        "n_words",
        F.size(places).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
        "items",
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no window of a benchmark item, with all of their columns."""
    leaks = stored(benchmark_hits(docs, benchmark, window).where("contaminated").select("doc_id", "text_hash"), "leaks")
    same = docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (F.xxhash64(docs["text"]) == leaks["text_hash"])
    return docs.join(leaks, same, "left_anti")


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words, items and verdict of every document."""
    return benchmark_hits(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
