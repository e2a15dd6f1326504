"""Language identification by error-correcting output codes.

Each language has a codeword of bits. For each bit, a linear classifier over
byte n-grams tells the languages with a 1 from those with a 0. A text takes the
language whose codeword loses least against all classifiers together, so a few
of them may be wrong. If a second language loses hardly more, the text is
flagged as ambiguous. If even the best codeword loses more than it would for a
text in two of the languages, the text is in none of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.frames import documents, map_slices, put_back, set_aside, stored
from orderlake.llm.ngrams import BINS, class_profiles, hashed_ngrams

UNDETERMINED = "und"
RESULT = "lang_pred string, score double, ambiguous boolean, known boolean"
# A text in two languages leaves open the bits in which their codewords differ, and each open bit loses log 2.
# A text that loses this many times as much fits no codeword.
SLACK = 1.1


def codewords(n: int) -> np.ndarray:
    """One row of bits per language, far apart from the others.

    Up to seven languages get all the ways to part them in two. For more, the
    best of many random codes of about ten bits per doubling is taken.
    """
    if not n:
        return np.zeros((0, 0), int)
    if n <= 7:
        columns = np.arange(1, 1 << max(0, n - 1))
        return np.array([[(c >> k) & 1 for c in columns] for k in range(n)]).reshape(n, -1)
    draw = np.random.default_rng(0)
    best, apart = None, -1
    for _ in range(200):
        code = draw.integers(0, 2, (n, int(10 * np.log2(n))))
        code = code[:, (code.min(axis=0) == 0) & (code.max(axis=0) == 1)]
        distances = (code[:, None] != code[None]).sum(axis=2) + np.eye(n, dtype=int) * code.shape[1]
        if distances.min() > apart:
            best, apart = code, distances.min()
    return best


@dataclass
class LanguageModel:
    """``weights`` and ``offsets`` of the classifier of each bit; ``code`` has a row per language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def losses(self, text: str) -> np.ndarray:
        """What each language's codeword loses against all classifiers."""
        grams = np.bincount(hashed_ngrams(text.lower()), minlength=BINS)
        margins = self.weights @ (grams / grams.sum()) - self.offsets
        signs = 2 * self.code - 1
        return np.logaddexp(0, -4 * signs * margins).sum(axis=1)

    def fits(self, losses: np.ndarray) -> bool:
        """Whether the best codeword loses no more than a text in two of the languages would."""
        differing = (self.code[:, None] != self.code[None]).sum(axis=2).max()
        return bool(losses.min() <= SLACK * np.log(2) * differing)

    def predict(self, text: str | None, ambiguous_below: float) -> tuple[str, float, bool, bool]:
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, False, False
        losses = self.losses(text)
        score = float(1 / np.exp(losses.min() - losses).sum())
        return self.languages[int(losses.argmin())], score, score < ambiguous_below, self.fits(losses)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def fit_languages(labelled: DataFrame, sample_docs: int = 2000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``sample_docs`` documents per language, chosen by a hash of ``doc_id``.

    A bit's weights are the log ratios of n-gram frequencies between its two
    groups of languages. They are scaled so that the nearest languages of the
    groups lie at 1 and -1.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    n = len(languages)
    code = codewords(n)
    if not n:
        return LanguageModel([], code, np.zeros((0, BINS)), np.zeros(0))
    rates = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, sample_docs / counts[lang]))))
    chosen = labelled.where(F.pmod(F.xxhash64(F.lit("lang"), "doc_id"), F.lit(1_000_000)) < rates[F.col("lang")] * 1e6)
    weights = F.array(*(F.when(F.col("lang") == lang, 1.0).otherwise(0.0) for lang in languages))
    examples = stored(chosen.select(F.lower("text").alias("text"), weights.alias("weights")), "language-examples")
    profiles, _ = class_profiles(examples, n)
    bits, offsets = [], []
    for column in code.T:
        ones, zeros = profiles[column == 1], profiles[column == 0]
        ratio = np.log((ones.mean(axis=0) + 1e-5) / (zeros.mean(axis=0) + 1e-5))
        low, high = (zeros @ ratio).max(), (ones @ ratio).min()
        half = max((high - low) / 2, 1e-3)
        bits.append(ratio / half)
        offsets.append((high + low) / 2 / half)
    return LanguageModel(languages, code, np.array(bits).reshape(-1, BINS), np.array(offsets))


def identify(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.6) -> DataFrame:
    """The documents with ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``known``; only ``text`` decides.

    Every text with a letter gets the nearest language; ``known`` tells whether it
    fits that one at all. Null and empty texts and those without a letter are
    ``und`` with score 0, and so is every text if no language could be learned.
    Texts are judged whole, whatever their length. All rows and columns stay;
    columns with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [part.split()[0] for part in RESULT.split(", ")]
    kept = docs.drop(*names)

    def predict(rows: dict[str, list]) -> dict[str, list]:
        found = [shared.value.predict(text, ambiguous_below) for text in rows["text"]]
        return {**rows, **{name: [row[k] for row in found] for k, name in enumerate(names)}}

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return map_slices(kept, predict, f"{columns}, {RESULT}")


def _fifth(name: str = "doc_id"):
    """One of five parts of the documents, by the CRC-32 of their id as text."""
    return F.crc32(F.col(name).cast("string")) % 5


def with_language(docs: DataFrame) -> DataFrame:
    """Documents in one of the languages that the documents' own ``lang`` names; those without letters go.

    If ``lang`` names none, all texts with letters stay. Null and empty texts go,
    repeated rows are judged alike, and an empty table gives an empty result.
    """
    model = fit_languages(docs.where(_fifth() != 0))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(set_aside(docs, ["lang_pred", "score", "ambiguous", "known"]), model)
    return put_back(found.where("known"), docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; ``held_out`` marks the others."""
    docs = documents(spark, folder)
    model = fit_languages(docs.where(_fifth() != 0))
    held_out = F.coalesce(_fifth() == 0, F.lit(False)).alias("held_out")
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out, "lang_pred", "score", "ambiguous", "known")
