"""Exact search for the vectors with the highest inner products, by a uniform threshold in three phases.

The dimensions are split into lists that are scored apart from each other, in
tasks of their own; a score is the sum of its parts in all lists.

1. Each list gives its highest parts per query. The exact scores of what they
   name have the wanted number of results at or above a cutoff.
2. A score can reach that cutoff only if one of its parts has an even share of it.
   The cutoffs are broadcast, and the lists give all parts that do.
3. Scores of which a part is still missing are computed from the whole vectors.

Queries are taken in blocks of bounded size. Equal vectors are searched once, so
copies don't multiply; large groups of vectors that are nearly equal, searched by
many of their own members, do make many parts in the second phase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import stored
from orderlake.llm.vectors import map_matrices, whole_numbers

FACTOR = 256
LISTS = 2
# Distinct query vectors that are searched for at a time.
BLOCK_QUERIES = 8192
# Parts that a list gives per query in the first phase. More make the cutoff sharper.
FIRST_PARTS = 32
# Scores that a task computes at a time.
TILE = 1 << 22
# Below all scores.
NONE = -(1 << 62)


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices of whole numbers."""
    largest = float(abs(a).max(initial=0)) * float(abs(b).max(initial=0)) * a.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64  # only floats are multiplied fast
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _tiles(batches: Iterator[list[np.ndarray]], queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some rows and their scores with all queries, a row per query."""
    step = max(1, TILE // len(queries))
    for ids, vectors in batches:
        for k in range(0, len(ids), step):
            yield ids[k : k + step], multiply(queries, vectors[k : k + step])


def _highest(queries: np.ndarray, most: int):
    """A function that gives the ``most`` highest scores of a task's rows for each query."""

    def gather(batches: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
        best = np.full((len(queries), 0), NONE)
        nodes = best.copy()
        for ids, scores in _tiles(batches, queries):
            best = np.hstack([best, scores])
            nodes = np.hstack([nodes, np.broadcast_to(ids, scores.shape)])
            if best.shape[1] > most:
                top = np.argpartition(-best, most - 1, axis=1)[:, :most]
                best, nodes = np.take_along_axis(best, top, 1), np.take_along_axis(nodes, top, 1)
        yield [np.repeat(np.arange(len(queries)), best.shape[1]), nodes.ravel(), best.ravel()]

    return gather


def _reaching(queries: np.ndarray, cutoffs: np.ndarray):
    """A function that gives all parts with an even share of their query's cutoff."""

    def collect(batches: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
        for ids, scores in _tiles(batches, queries):
            query, place = np.nonzero(scores >= cutoffs[:, None])
            yield [query, ids[place], scores[query, place]]

    return collect


def _leading(frame: DataFrame, by: list[str], order: list[Column | str], most: int) -> DataFrame:
    """The first ``most`` rows per value of ``by``; tasks drop the others before rows are shuffled."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return frame.withColumn("place", place).where(F.col("place") <= most).drop("place")


def search_block(vectors: DataFrame, queries: np.ndarray, most: int) -> DataFrame:
    """``query`` (its row number), ``node`` and ``score`` of the ``most`` best of ``vectors`` for each query.

    ``vectors`` has a ``vector`` per ``node``; ties go to the smaller node.
    """
    edges = [queries.shape[1] * k // LISTS for k in range(LISTS + 1)]
    parts = [(low, high) for low, high in zip(edges, edges[1:]) if high > low]
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def scored(function, *arguments) -> DataFrame:
        lists = [
            map_matrices(
                vectors.select("node", F.slice("vector", low + 1, high - low)),
                lambda batches, low=low, high=high: function(shared.value[:, low:high], *arguments)(batches),
                "query int, node long, part long",
            ).withColumn("list", F.lit(k))
            for k, (low, high) in enumerate(parts)
        ]
        return reduce(DataFrame.unionAll, lists)

    def resolve(batches: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
        for query, nodes, found in batches:
            yield [query, nodes, np.einsum("ij,ij->i", shared.value[query].astype(np.int64), found.astype(np.int64))]

    def exact(pairs: DataFrame) -> DataFrame:
        whole = pairs.select("query", "node").join(vectors, "node").select("query", "node", "vector")
        return map_matrices(whole, resolve, "query int, node long, score long")

    first = _leading(scored(_highest, FIRST_PARTS), ["list", "query"], [F.desc("part")], FIRST_PARTS)
    gathered = exact(first.select("query", "node").distinct()).groupBy("query").agg(F.sort_array(F.collect_list("score"), False).alias("scores"))
    cutoffs = np.full(len(queries), NONE)
    for row in gathered.where(F.size("scores") >= most).select("query", F.col("scores")[most - 1].alias("cutoff")).toLocalIterator():
        cutoffs[row.query] = row.cutoff
    shares = -(-cutoffs // len(parts))

    reaching = scored(_reaching, shares).groupBy("query", "node").agg(F.sum("part").alias("score"), F.count("*").alias("n"))
    reaching = stored(reaching, "reaching-parts")
    known = reaching.where(F.col("n") == len(parts)).select("query", "node", "score")
    return _leading(known.unionByName(exact(reaching.where(F.col("n") < len(parts)))), ["query"], [F.desc("score"), "node"], most)


def top_scores(rows: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest scores for each row where ``asked`` holds.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product of both ``embedding`` columns with components times 256, rounded down.
    Every other row is searched; with fewer than ``k`` of them, all are given. Ties
    go to the smaller ``vec_id``.

    Incomplete vectors take no part, and shorter ones are filled up with zeros, as in
    ``whole_numbers``; nor do rows without ``vec_id``. Equal rows count once, and
    rows that share an id don't find each other. An empty table gives an empty
    result; other columns are not looked at.
    """
    vectors = stored(whole_numbers(rows.where("vec_id is not null"), FACTOR), "search-vectors")
    # A query skips its own id, so one more is kept of everything.
    most = k + 1
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = vectors.withColumn("place", place).where(F.col("place") <= most).groupBy("vector").agg(F.collect_set("vec_id").alias("ids"))
    distinct = stored(copies.select(F.array_min("ids").alias("node"), "ids", "vector"), "distinct-vectors")
    queries = stored(vectors.where(asked).distinct().join(distinct, "vector").select(F.col("vec_id").alias("query_id"), "node"), "queries")
    wanted = stored(distinct.join(queries.select("node").distinct(), "node", "left_semi").select("node", "vector"), "query-vectors")

    blocks = -(-wanted.count() // BLOCK_QUERIES)
    schema = "query_node long, node long, score long"
    found = [rows.sparkSession.createDataFrame([], schema)]
    for block in range(blocks):
        taken = wanted.where(F.pmod(F.xxhash64("node"), F.lit(blocks)) == block).toArrow()
        if not taken.num_rows:
            continue
        nodes = taken["node"].to_numpy()
        matrix = taken["vector"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        best = search_block(distinct.select("node", "vector"), matrix, most)
        names = rows.sparkSession.createDataFrame(list(enumerate(nodes.tolist())), "query int, query_node long")
        found.append(stored(best.join(names, "query").select("query_node", "node", "score"), "best-scores"))

    pairs = reduce(DataFrame.unionAll, found).join(distinct.select("node", "ids"), "node")
    own = queries.withColumnRenamed("node", "query_node")
    ranked = own.join(pairs, "query_node").select("query_id", "query_node", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
    order = Window.partitionBy("query_id", "query_node").orderBy(F.desc("score"), "vec_id")
    return ranked.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest scores among all other embeddings, for every fiftieth one."""
    return top_scores(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
