"""Toxicity by compression distance.

Text compresses better with a dictionary of text like it. Two zstandard
dictionaries are made from labelled documents: both hold the words that are
common anywhere, and the toxic one also the words that mark toxic documents. A
document is cut into windows of two or three words; where a window gets shorter
with the toxic dictionary by more than a threshold, it speaks for toxicity. The
threshold and the curve that turns the sum into a probability are fitted on
labelled documents that the dictionaries weren't made from.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.frames import documents, map_slices, stored
from orderlake.llm.ngrams import fit_probability, order_quality, probability, sample_rows

WORD = re.compile(r"[^\W\d_]+")
WINDOW_BYTES = 15
# Both dictionaries end with this, and each window begins with it. A block of so few
# bytes is otherwise stored as it is when a single word would be shortened.
LEAD = b"0123456789!?;:/()[]{}=+~^ "
COMMON_WORDS = 50
TELLING_WORDS = 400
# Telling words per document that the dictionary should hold, and documents that make a word worth a place.
COVER = 5
LEAST_DOCUMENTS = 5
THRESHOLDS = range(1, 9)


@dataclass
class ToxicityModel:
    """Dictionaries of ordinary and toxic text, the threshold per window and the fitted curve."""

    ordinary: bytes
    toxic: bytes
    threshold: int = 4
    curve: tuple[float, float] = (0.0, 0.0)
    _compress: list = field(default_factory=list)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_compress": []}

    def gains(self, text: str | None) -> np.ndarray:
        """Bytes that each window saves with the toxic dictionary over the ordinary one."""
        if not self._compress:
            options = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_BTOPT, window_log=13, hash_log=10, chain_log=11, search_log=5,
                min_match=3, target_length=32, write_content_size=0, write_checksum=0, write_dict_id=0,
            )
            for content in (self.ordinary, self.toxic):
                words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                self._compress.append(zstandard.ZstdCompressor(dict_data=words, compression_params=options).compress)
        ordinary, toxic = self._compress
        return np.array([len(ordinary(w)) - len(toxic(w)) for w in windows(text)], np.int64)

    def score(self, text: str | None) -> float:
        return probability(evidence(self.gains(text), self.threshold), self.curve)


def windows(text: str | None) -> list[bytes]:
    """All words of a text in lower case, in windows of at least ``WINDOW_BYTES`` bytes where enough are left."""
    data = " ".join(WORD.findall((text or "").lower())).encode()
    found, start = [], 0
    while start < len(data):
        end = data.find(b" ", start + WINDOW_BYTES)
        end = len(data) if end < 0 else end
        found.append(LEAD + data[start:end] + b" ")
        start = end + 1
    return found


def evidence(gains: np.ndarray, threshold: int) -> float:
    """The gains over the threshold per window, on a logarithmic scale; a few windows more keep short texts from extremes."""
    return math.log(0.01 + gains[gains >= threshold].sum() / (len(gains) + 3))


def telling_words(examples: DataFrame) -> list[str]:
    """Words that mark toxic documents, the most telling last.

    A word counts once per document. Greedy covering takes the word that most
    toxic documents still lack, until each has ``COVER`` of them; copies of one
    document, which share all of their words, thus bring in a few only.
    """
    words = examples.select(
        "doc_id", "toxic", F.explode(F.array_distinct(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)"))).alias("word")
    )
    n_toxic, n = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not n_toxic or n_toxic == n:
        return []
    share = F.col("n") / n
    error = F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / (n - n_toxic))) + 1e-9
    marks = (
        words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
        .where((F.col("bad") / n_toxic - (F.col("n") - F.col("bad")) / (n - n_toxic)) / error > 5)
    )
    holders: dict[str, list[int]] = defaultdict(list)
    for row in words.where("toxic = 1").join(marks, "word", "left_semi").select("word", "doc_id").toLocalIterator():
        holders[row.word].append(row.doc_id)
    lacking: dict[int, int] = defaultdict(lambda: COVER)
    waiting = [(-len(ids), word) for word, ids in holders.items()]
    heapq.heapify(waiting)
    chosen: list[str] = []
    while waiting and len(chosen) < TELLING_WORDS:
        _, word = heapq.heappop(waiting)
        now = sum(lacking[doc_id] > 0 for doc_id in holders[word])
        if now < LEAST_DOCUMENTS:
            continue
        if waiting and -waiting[0][0] > now:
            heapq.heappush(waiting, (-now, word))
            continue
        chosen.append(word)
        for doc_id in holders[word]:
            lacking[doc_id] -= 1
    return chosen[::-1]


def common_words(examples: DataFrame) -> list[str]:
    """The words that most ordinary documents have, the most common last."""
    words = examples.where("toxic = 0").select(
        F.explode(F.array_distinct(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)"))).alias("word")
    )
    rows = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(COMMON_WORDS).collect()
    return [row.word for row in rows][::-1]


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Make the dictionaries from most of a bounded sample of ``doc_id``, ``text``, ``toxic``; calibrate on a fifth.

    Texts count once, however often they are copied, and as toxic if any copy
    is labelled so. Without both labels the model gives every text the same score.
    """
    complete = labelled.where("text is not null and toxic is not null")
    labelled = complete.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    parts = stored(labelled.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(5))), "toxicity-examples")
    making, fitting = parts.where("part > 0"), parts.where("part = 0")
    telling = telling_words(making)
    common = [word for word in common_words(making) if word not in set(telling)]
    model = ToxicityModel(
        ordinary=" ".join(["", *common, ""]).encode() + LEAD, toxic=" ".join(["", *telling, *common, ""]).encode() + LEAD
    )
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def weigh(rows: dict[str, list]) -> dict[str, list]:
        gains = [shared.value.gains(text) for text in rows["text"]]
        return {"toxic": rows["toxic"], "sums": [[evidence(g, t) for t in THRESHOLDS] for g in gains]}

    found = map_slices(fitting.select("text", "toxic"), weigh, "toxic int, sums array<double>").collect()
    if not found:
        return model
    labels, sums = np.array([row.toxic for row in found]), np.array([row.sums for row in found])
    best = int(np.argmax([order_quality(column, labels) for column in sums.T]))
    return ToxicityModel(model.ordinary, model.toxic, THRESHOLDS[best], fit_probability(sums[:, best], labels))


def score_toxicity(docs: DataFrame, model: ToxicityModel, limit: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``limit`` on) of every row; only ``text`` decides.

    Null, empty and wordless texts get the score of a text without evidence.
    Repeated rows get equal results, and an empty table gives none. Texts of any
    length are scored whole; other columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows: dict[str, list]) -> dict[str, list]:
        scores = [shared.value.score(text) for text in rows["text"]]
        return {"doc_id": rows["doc_id"], "score": scores, "predicted": [int(s >= limit) for s in scores]}

    return map_slices(docs.select("doc_id", "text"), score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str, sample_docs: int = 12_000) -> DataFrame:
    """The toxicity of every document, learned from about ``sample_docs`` labelled ones.

    A quarter of the documents, by the CRC-32 of their id as text, is never learned from; ``held_out`` marks it.
    """
    docs = documents(spark, folder)
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    examples = docs.select("doc_id", "text").join(sample_rows(labels.where(part != 2), sample_docs), "doc_id")
    model = fit_toxicity(examples)
    held_out = F.coalesce(part == 2, F.lit(False)).alias("held_out")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")
