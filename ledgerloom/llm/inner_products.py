"""Exact top-k search by inner product.

Vectors are visited by descending length.  Once the product of the lengths of
query and candidate is below the query's k-th score, no later candidate can
enter.  Before that, the leading components after a rotation to the sample's
singular vectors give a partial sum, and the Cauchy-Schwarz inequality bounds
what the remaining ones can add; only pairs whose bound reaches the k-th score
get their exact integer product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_table

SAMPLE = 5_000          # vectors that the rotation is fitted on; any rotation gives exact results
LONGEST = 256           # the longest vectors, which give every query a first k-th score
QUERY_VALUES = 4_000_000  # vector components in one broadcast block of queries
LEADING = 16            # rotated components in the partial sum
TILE = 512

FOUND = "query_id long, vec_id long, score long"


class Best:
    """The k highest scores of each query so far; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, k: int):
        self.k = k
        self.rows = np.empty((0, 3), np.int64)
        self.least = np.full(len(queries), -np.inf)

    def add(self, query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([query, vector, score], 1)])
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        start = np.searchsorted(rows[:, 0], rows[:, 0])
        rank = np.arange(len(rows)) - start
        self.rows = rows[rank < self.k]
        last = rows[rank == self.k - 1]
        self.least[last[:, 0]] = last[:, 2]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 rotation: np.ndarray, k: int, best: Best) -> None:
    """Add to ``best`` what a block of candidates offers to each query; equal ids are never paired."""
    length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-length, kind="stable")
    ids, vectors, length = ids[order], vectors[order], length[order]
    turned, asked = vectors @ rotation, queries @ rotation
    rest = np.sqrt((turned[:, LEADING:] ** 2).sum(axis=1))
    asked_rest = np.sqrt((asked[:, LEADING:] ** 2).sum(axis=1))
    asked_length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    slack = 1e-6 * asked_length * (length[0] if len(length) else 0) + 1e-3
    for low in range(0, len(ids), TILE):
        tile = slice(low, low + TILE)
        live = np.flatnonzero(asked_length * length[low] + slack >= best.least)
        if not len(live):
            break
        bound = asked[live, :LEADING] @ turned[tile, :LEADING].T + np.outer(asked_rest[live], rest[tile])
        q, v = np.nonzero(bound + slack[live, None] >= best.least[live, None])
        q, v = live[q], v + low
        other = query_ids[q] != ids[v]
        q, v = q[other], v[other]
        for part in range(0, len(q), 1 << 16):
            a, b = q[part:part + (1 << 16)], v[part:part + (1 << 16)]
            score = np.einsum("ij,ij->i", queries[a], vectors[b])
            good = score >= best.least[a]
            best.add(a[good], ids[b][good], score[good])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, width)


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both inputs have vec_id and values (an array of longs without nulls).  A
    query isn't matched with the vector of its own id; ties go to the smaller
    id; fewer candidates give fewer rows.  Repeated rows count once.  A query is
    compared with vectors of its own length only; empty vectors take no part.
    """
    lengths = queries.where("vec_id IS NOT NULL AND size(values) > 0").groupBy(F.size("values").alias("width")).count().orderBy("width").collect()
    parts = [_top_of_length(vectors, queries, k, width, count) for width, count in lengths]
    if not parts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionByName, parts)


def _top_of_length(vectors: DataFrame, queries: DataFrame, k: int, width: int, count: int) -> DataFrame:
    """The same among vectors of one length; ``count`` is the number of queries."""
    spark = vectors.sparkSession
    whole = F.size("values") == width
    vectors = vectors.select("vec_id", "values").where(whole & F.col("vec_id").isNotNull()).distinct()
    queries = queries.select("vec_id", "values").where(whole & F.col("vec_id").isNotNull()).distinct()
    squares = F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    rows = _matrix(sample["values"].combine_chunks(), width).astype(float)
    # The right singular vectors, by falling singular value.
    axes = np.linalg.eigh(rows.T @ rows)[1][:, ::-1]
    longest = vectors.orderBy(squares.desc(), "vec_id").limit(max(LONGEST, k + 1)).toArrow()
    first_ids, first = longest["vec_id"].to_numpy(), _matrix(longest["values"].combine_chunks(), width)
    blocks = -(-count * width // QUERY_VALUES)
    found = None
    for n in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == n).orderBy("vec_id").toArrow()
        if not asked.num_rows:
            continue
        query_ids, matrix = asked["vec_id"].to_numpy(), _matrix(asked["values"].combine_chunks(), width)
        start = Best(query_ids, k)
        search_block(first_ids, first, query_ids, matrix, axes, k, start)
        shared = spark.sparkContext.broadcast((query_ids, matrix, axes, start.least))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, matrix, rotation, least = shared.value
            best = Best(query_ids, k)
            best.least[:] = least
            for batch in batches:
                if batch.num_rows:
                    search_block(batch.column(0).to_numpy(), _matrix(batch.column(1), width), query_ids, matrix,
                                 rotation, k, best)
                    best.least = np.maximum(best.least, least)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[best.rows[:, 0]]), pa.array(best.rows[:, 1]), pa.array(best.rows[:, 2])],
                names=["query_id", "vec_id", "score"])

        part = vectors.mapInArrow(search, FOUND)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, tables_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """The ten best partners of every hundredth embedding, in units of 1/1024."""
    rows = read_table(spark, tables_dir, "embeddings")
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = rows.where(F.col("embedding").isNotNull() & sound).select("vec_id", values.alias("values"))
    return top_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
