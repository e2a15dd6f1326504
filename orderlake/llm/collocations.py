"""Phrases whose words belong together, from two sorted streams of phrase counts.

A phrase is scored by how much of the use of its parts it makes up, which takes
the counts of all its beginnings and endings. Kept in the order of their words,
the counts of phrases follow those of their beginnings; in the order of their
words read backwards, those of their endings. Each stream is merged with itself,
then both with each other, step by step in sorted order and without lookup tables.

Counting comes first, and most phrases of a corpus occur once. A first pass over
the texts sums the pairs of words in a fixed number of bins. No frequent phrase
has a pair from a bin that stays below the least count, so the second pass counts
the other phrases only. Pairs that share a bin cost time, but change no count.
"""

from __future__ import annotations

import itertools
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import documents, map_partitions, stored

# Words that a task counts at a time. Counting takes some 50 bytes a word.
CHUNK_WORDS = 1_000_000
# The bins of word pairs take 2^27 bits, 16 MB, in every task.
BIN_BITS = 27

# A-Z in lower case; the marks that end a piece of text become a byte that no text has.
PIECE_END = b"\xff"
PLAIN = bytes(0xFF if chr(b) in ".,;:!?\n\v\f\r" else ord(chr(b).lower()) if b < 0x80 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, with ``PIECE_END`` where a piece ends."""
    return (text or "").encode().translate(PLAIN).replace(PIECE_END, b" \xff ").split()


class _Numbers(dict):
    """Gives each new word of a language the next number."""

    def __init__(self, numbers: Iterator[int]):
        super().__init__({PIECE_END: 0})
        self.numbers = numbers

    def __missing__(self, word: bytes) -> int:
        self[word] = number = next(self.numbers)
        return number


class Chunk:
    """The words of some texts as numbers, with 0 between pieces; equal words of two languages differ.

    A text's words are numbered as it is added, so only distinct words are kept.
    """

    def __init__(self):
        self.numbers = itertools.count(1)
        self.known: dict[str, _Numbers] = defaultdict(lambda: _Numbers(self.numbers))
        self.places = array("i", [0])

    def add(self, lang: str, text: str | None) -> None:
        self.places.extend(map(self.known[lang].__getitem__, words_of(text)))
        self.places.append(0)

    def finish(self) -> Chunk:
        """List the words and languages by number, once all texts are added."""
        self.ids = np.frombuffer(self.places, np.int32)
        size = next(self.numbers)
        self.words: list[bytes] = [b""] * size
        self.langs: list[str] = [""] * size
        for lang, found in self.known.items():
            for word, number in found.items():
                if number:
                    self.words[number], self.langs[number] = word, lang
        self.known.clear()
        return self

    def pair_bins(self) -> np.ndarray:
        """The bin of the pair that begins at each word; -1 where a piece ends."""
        seeds = {lang: xxhash.xxh64_intdigest(lang.encode()) for lang in set(self.langs)}
        hashes = np.array([xxhash.xxh64_intdigest(w, seeds[lang]) for w, lang in zip(self.words, self.langs)], np.uint64)
        first, second = self.ids[:-1], self.ids[1:]
        mixed = hashes[first]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[second]
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed >>= np.uint64(64 - BIN_BITS)
        return np.where((first > 0) & (second > 0), mixed.astype(np.int32), np.int32(-1))

    def phrases(self, frequent: np.ndarray, most_words: int) -> Iterator[dict[str, pa.Array]]:
        """Counts of the words, and of the longer phrases whose pairs all lie in frequent bins."""
        ids, size = self.ids, len(self.words)
        bins = self.pair_bins()
        joined = (bins >= 0) & ((frequent[bins >> 3] >> (bins & 7).astype(np.uint8)) & 1).astype(bool)
        words, langs = pa.array(self.words, pa.binary()).cast(pa.string()), pa.array(self.langs)
        count = np.bincount(ids, minlength=size)[1:]
        yield {"lang": langs[1:], "phrase": words[1:], "a": pa.array(count)}
        places = np.flatnonzero(joined)
        codes = ids[places].astype(np.int64) * size + ids[places + 1]
        for n in range(2, most_words + 1):
            _, first, place, count = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
            starts = places[first]
            columns = [words.take(pa.array(ids[starts + k])) for k in range(n)]
            phrase = pc.binary_join_element_wise(*columns, " ")
            yield {"lang": langs.take(pa.array(ids[starts])), "phrase": phrase, "a": pa.array(count)}
            longer = joined[places + n - 1]
            places = places[longer]
            codes = place[longer] * size + ids[places + n]


def _chunks(slices: Iterator[dict[str, list]]) -> Iterator[Chunk]:
    chunk = Chunk()
    for rows in slices:
        for lang, text in zip(rows["lang"], rows["text"]):
            chunk.add(lang, text)
            if len(chunk.places) >= CHUNK_WORDS:
                yield chunk.finish()
                chunk = Chunk()
    yield chunk.finish()


def frequent_bins(texts: DataFrame, least: int) -> np.ndarray:
    """A bit per bin of word pairs, set if its pairs occur ``least`` times or more together; a fixed 16 MB."""

    def count(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, np.ndarray]]:
        for chunk in _chunks(slices):
            bins, n = np.unique(chunk.pair_bins(), return_counts=True)
            yield {"bin": bins[bins >= 0].astype(np.int32), "n": n[bins >= 0]}

    sums = map_partitions(texts, count, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    octets = sums.groupBy(F.shiftright("bin", 3).alias("octet")).agg(F.bit_or(F.expr("shiftleft(1, bin & 7)")).alias("bits"))
    found = octets.toArrow()
    bits = np.zeros(1 << (BIN_BITS - 3), np.uint8)
    bits[found["octet"].to_numpy()] = found["bits"].to_numpy()
    return bits


def phrase_counts(docs: DataFrame, most_words: int, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``a``, its occurrences, of the phrases found ``least`` times; the empty phrase counts all words."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    shared = docs.sparkSession.sparkContext.broadcast(frequent_bins(texts, least))

    def count(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, pa.Array]]:
        for chunk in _chunks(slices):
            yield from chunk.phrases(shared.value, most_words)

    found = map_partitions(texts, count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    found = stored(found.where((F.col("a") >= least) | ~F.contains("phrase", F.lit(" "))), "phrase-counts")
    words = found.where(~F.contains("phrase", F.lit(" "))).groupBy("lang").agg(F.lit("").alias("phrase"), F.sum("a").alias("a"))
    return found.where(F.col("a") >= least).unionByName(words)


def with_beginnings(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a sorted stream of ``lang``, ``words`` and ``a`` with itself, phrases with their beginnings.

    Returns the phrases once per beginning, with its number of words ``cut`` and
    its count ``part``; and per phrase the largest count ``longer`` of those that
    have one word more.
    """
    cuts = stream.where(F.size("words") > 1).withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumn("begin", F.slice("words", F.lit(1), F.col("cut")))
    begins = stream.select("lang", F.col("words").alias("begin"), F.col("a").alias("part"))
    merged = cuts.join(begins.hint("merge"), ["lang", "begin"])
    longer = merged.where(F.col("cut") == F.size("words") - 1).groupBy("lang", F.col("begin").alias("words"))
    return merged.select("lang", "words", "cut", "a", "part"), longer.agg(F.max("a").alias("longer"))


def _exact(count: str) -> Column:
    """A count that can be multiplied beyond 64 bits."""
    return F.col(count).cast("decimal(20,0)")


def collocations(
    docs: DataFrame, most_words: int = 4, least: int = 30, top: int = 2000, covered_percent: int = 80
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are parted at punctuation and line ends, and a phrase is up to
    ``most_words`` words in a row that occur ``least`` times (``a``) within such
    pieces. Cut in two, its parts occur ``l`` and ``r`` times; the score is 2,000,000
    ``a / (l + r)`` without its fraction, at the cut where it is smallest, the first of
    equal ones. ``n`` is the number of all words of the language. Phrases that
    stand mostly, to ``covered_percent``, inside of one longer phrase are left out.
    Equal scores rank by ``a``, then by the phrase's bytes.

    A null language is ``und``. Null and empty texts have no words, and repeated
    rows count again. An empty table gives an empty result; other columns are
    not looked at. Texts of any length are counted whole.
    """
    counts = phrase_counts(docs, most_words, least)
    streams = counts.where("phrase != ''").select("lang", F.split("phrase", " ").alias("words"), "a")
    by_prefix = stored(streams.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words"), "prefix-order")
    turned = streams.withColumn("words", F.reverse("words"))
    by_suffix = stored(turned.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words"), "suffix-order")

    lefts, right_extended = with_beginnings(by_prefix)
    rights, left_extended = with_beginnings(by_suffix)
    lefts = lefts.withColumnRenamed("part", "l")
    rights = rights.select("lang", F.reverse("words").alias("words"), (F.size("words") - F.col("cut")).alias("cut"), F.col("part").alias("r"))
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (l + r)")
    weakest = lefts.join(rights.hint("merge"), ["lang", "words", "cut"]).groupBy("lang", "words", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    )
    # Any longer phrase around this one holds it with one word more, which is at least as frequent.
    extended = right_extended.unionByName(left_extended.withColumn("words", F.reverse("words")))
    inside = extended.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    kept = weakest.join(inside.hint("merge"), ["lang", "words"], "left").where(
        F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * covered_percent)
    )
    phrases = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "weakest.l", "weakest.r", "weakest.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language of the documents."""
    return collocations(documents(spark, folder))
