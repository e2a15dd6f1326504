"""Token ids as files of bit or byte planes.

Ids below a few ten thousand waste most of a 32-bit number. Within a block of
ids, the first bytes of all ids stand together, then the second bytes, and so
on; each such plane is compressed by itself, so the empty ones cost nothing and
the full ones compress well.

The files are Parquet, written by Spark, one row per chunk of whole documents:
``shard`` and ``first`` (ids of the shard before the chunk) place the chunk,
``doc_ids`` and ``lengths`` index its documents, and ``planes`` holds the
compressed planes of each block. A chunk can be read without any other, and a
reader that wants a document reads the index columns first.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from orderlake.llm.frames import documents, map_partitions, map_slices
from orderlake.session import run_folder

ID_BYTES = 4
BLOCK_IDS = 16384
CHUNK_IDS = 262144
END_ID = 1
ZSTD_LEVEL = 3
# Encoded words that a process remembers from its latest texts, and as many from those before.
KNOWN_WORDS = 300_000
JOINED_WORDS = 50
# Punctuation between a letter or digit and white space.
LAST_MARKS = r"([a-z0-9])([!-/:-@\[-`{-~]+)(\s|$)"

CHUNKS = (
    "shard int, first long, n_ids long, plane_bits int, doc_ids array<long>, lengths array<long>, "
    "planes array<array<binary>>"
)


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """Split a block of ids into 4 byte planes or, with ``plane_bits`` 1, into 32 bit planes."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, ID_BYTES)
    if plane_bits == 1:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        return [np.packbits(plane, bitorder="little").tobytes() for plane in rows.T]
    return [plane.tobytes() for plane in rows.T]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int = 8) -> np.ndarray:
    """The ids of a block, from its planes."""
    rows = np.stack([np.frombuffer(plane, np.uint8) for plane in planes])
    if plane_bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n_ids, bitorder="little"), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class WordEncoder:
    """Token ids of texts, where each distinct word is encoded once for many texts.

    For tokenizers that drop white space and case and part letters from
    punctuation before they look at words: there, a text's ids are those of its
    words, one after the other.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Ids that tell where a word ends part the ids of joined words at little cost.
        # Words of a-z alone go straight to the merge rules then: normalising and splitting don't change them.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.plain = None
        if suffix:
            self.plain = Tokenizer(self.tokenizer.model)
            self.plain.pre_tokenizer = WhitespaceSplit()
            self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = self._words(texts)
        words = split.values.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, distinct))
        new = [k for k, found in enumerate(ids) if found is None]
        self._learn([distinct[k] for k in new])
        for k in new:
            ids[k] = self.known[distinct[k]]
        ids = pa.array(ids, pa.large_binary()).take(words.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()] // ID_BYTES
        found = np.frombuffer(data or b"", "<u4", ends[-1])
        if len(self.known) > KNOWN_WORDS:  # common words come back from the older ones
            self.known, self.older = {}, self.known
        return [found[low:high] for low, high in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def _learn(self, words: list[str]) -> None:
        """Add words to the known ones, each by the cheapest way that gives its ids."""
        letters, plain, others = [], [], []
        for word in words:
            if word in self.older:
                self.known[word] = self.older[word]
            elif not self.plain or not word.isalpha():
                others.append(word)
            elif word.isascii() and word.islower():
                plain.append(word)
            else:
                letters.append(word)
        others += self._learn_joined(self.plain, plain)
        others += self._learn_joined(self.tokenizer, letters)
        self._learn_by_place(others)

    def _learn_joined(self, tokenizer: Tokenizer, words: list[str]) -> list[str]:
        """Encode words of letters, joined to longer texts; give back those whose last ids don't part them."""
        parts = [words[k : k + JOINED_WORDS] for k in range(0, len(words), JOINED_WORDS)]
        texts, left = [" ".join(part) for part in parts], []
        for part, found in zip(parts, tokenizer.encode_batch_fast(texts, add_special_tokens=False) if parts else ()):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(part):
                self._keep(part, ids, ends)
            else:  # lower case or normal form added a mark that is no letter, which parts a word
                left += part
        return left

    def _learn_by_place(self, words: list[str]) -> None:
        """Encode words as longer texts, and part the ids by their place in them."""
        for k in range(0, len(words), JOINED_WORDS):
            part = words[k : k + JOINED_WORDS]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ends = np.cumsum([len(word) + 1 for word in part])
            starts = np.array([start for start, _ in found.offsets], np.int64)
            self._keep(part, np.array(found.ids, "<u4"), np.searchsorted(starts, ends))

    def _keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        data, low = ids.tobytes(), 0
        for word, high in zip(words, (ends * ID_BYTES).tolist()):
            self.known[word] = data[low:high]
            low = high

    @staticmethod
    def _words(texts: list[str | None]) -> pa.ListArray:
        whole = pa.array([text or "" for text in texts], pa.large_string())
        parted = pc.replace_substring_regex(pc.ascii_lower(whole), LAST_MARKS, r"\1 \2\3")
        # A marker such as <|endoftext|> is one token only as it is written.
        return pc.ascii_split_whitespace(pc.if_else(pc.match_substring(whole, "<|"), whole, parted))


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python process, so that the tasks it runs share the known words."""
    return WordEncoder(path)


def write_token_planes(
    docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID, plane_bits: int = 8
) -> None:
    """Write the ids of all texts, in ascending order of ``doc_id``, as files of planes at ``path``.

    ``end_id`` follows each document. A null or empty text has only that id.
    Rows without ``doc_id`` come first, and rows that repeat one follow each
    other in the order of their texts' hashes. An empty table gives files
    without chunks. Other columns are not looked at. The tokenizer's file must
    be readable on every executor.
    """

    def encode(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        encoder = word_encoder(tokenizer_path)
        end = np.array([end_id], "<u4")
        first, n, shard, doc_ids, lengths, parts = 0, 0, None, [], [], []

        def chunk() -> dict[str, list]:
            ids = np.concatenate(parts)
            press = zstandard.ZstdCompressor(level=ZSTD_LEVEL).compress
            blocks = [
                [press(plane) for plane in to_planes(ids[k : k + BLOCK_IDS], plane_bits)]
                for k in range(0, len(ids), BLOCK_IDS)
            ]
            row = (shard, first, len(ids), plane_bits, doc_ids, lengths, blocks)
            return {name.split()[0]: [value] for name, value in zip(CHUNKS.split(", "), row)}

        for rows in slices:
            for k, ids in enumerate(encoder.encode(rows["text"])):
                shard = rows["shard"][k]
                parts += [ids, end]
                doc_ids.append(rows["doc_id"][k])
                lengths.append(len(ids) + 1)
                n += len(ids) + 1
                if n >= CHUNK_IDS:
                    yield chunk()
                    first, n, doc_ids, lengths, parts = first + n, 0, [], [], []
        if parts:
            yield chunk()

    order = ["doc_id", "text_hash"]
    ranged = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text", F.spark_partition_id().alias("shard"))
    )
    map_partitions(ranged, encode, CHUNKS).write.option("compression", "none").parquet(path)


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document in the files."""
    return _read(spark, path, lambda ids: ids.tolist(), "ids array<long>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_planes``, with the CRC-32 of the ids as little-endian 32-bit numbers in place of the ids."""
    return _read(spark, path, lambda ids: zlib.crc32(ids.tobytes()), "ids_crc32 long")


def _read(spark: SparkSession, path: str, take, column: str) -> DataFrame:
    name = column.split()[0]

    def decode(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"shard": [], "doc_id": [], "place": [], "n_tokens": [], name: []}
        for k, planes in enumerate(rows["planes"]):
            n_ids = rows["n_ids"][k]
            expand = zstandard.ZstdDecompressor().decompress
            ids = np.concatenate(
                [
                    from_planes([expand(p) for p in block], min(BLOCK_IDS, n_ids - b * BLOCK_IDS), rows["plane_bits"][k])
                    for b, block in enumerate(planes)
                ]
            )
            ends = np.cumsum(rows["lengths"][k])
            for doc_id, n, end in zip(rows["doc_ids"][k], rows["lengths"][k], ends.tolist()):
                row = (rows["shard"][k], doc_id, rows["first"][k] + end - n, n, take(ids[end - n : end]))
                for values, value in zip(out.values(), row):
                    values.append(value)
        return out

    chunks = spark.read.schema(CHUNKS).parquet(path)
    # One row per shard, and there are as many shards as tasks that wrote: small for a broadcast and a single window.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    read = map_slices(chunks, decode, f"shard int, doc_id long, place long, n_tokens long, {column}")
    return read.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", name
    )


def stored_token_planes(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents' ids below the shared folder; read back where each one starts, its length and checksum.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names, unless a path is given.
    """
    path = run_folder(docs.sparkSession, "token-planes")
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_planes(docs, tokenizer_path, path)
    return token_checksums(docs.sparkSession, path)


def document_token_planes(spark: SparkSession, folder: str) -> DataFrame:
    """Start, length and checksum of every document in newly written files."""
    return stored_token_planes(documents(spark, folder))
