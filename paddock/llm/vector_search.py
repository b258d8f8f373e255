"""Exact nearest vectors by inner product, with a uniform threshold in three phases.

A vector's components are split into a few lists; a score is the sum of its parts in the
lists. (1) Every block of vectors reports its best entries of each list per query, with
their whole scores; the k-th best of these is a score that the answer reaches at least.
(2) That cutoff goes back to all blocks: an entry can only matter if one of its parts
reaches the cutoff's equal share. (3) The scores of those entries are resolved exactly.

Queries and vectors meet in blocks of bounded size, so no task holds a whole side, and
a block returns at most k rows a query, however many vectors tie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import written

_FOUND = "query_id long, vec_id long, score long"


def whole_number_vectors(vectors: DataFrame, id_col: str, vector: str, scale: int = 256) -> DataFrame:
    """(vec_id, v): components times ``scale``, rounded down.

    Rows without an id or vector, and vectors that hold a null or non-finite component
    or none at all, are left out. Of rows that repeat an id, the smallest vector counts.
    """
    bound = F.lit(float("inf"))
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < bound), F.lit(False)))
    return (
        vectors.filter(F.col(id_col).isNotNull() & (F.size(vector) > 0) & usable)
        .select(
            F.col(id_col).cast("long").alias("vec_id"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"),
        )
        .groupBy("vec_id")
        .agg(F.min("v").alias("v"))
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= floor)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.arange(len(scores))


def _block_scorer(k: int, lists: int):
    """A function for one block of queries and one of vectors: phase 1 without, phases 2 and 3 with cutoffs."""

    def score(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and vectors.num_rows:
            q_ids, v_ids = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy()
            q, v = _matrix(queries["q"]), _matrix(vectors["v"])
            largest = float(np.abs(q.astype(float)).max()) * float(np.abs(v.astype(float)).max()) * q.shape[1]
            if largest < 2**53:  # then sums of doubles are exact, and much faster
                q, v = q.astype(float), v.astype(float)
            cutoffs = queries["cutoff"].to_pylist()
            slices = [s for s in np.array_split(np.arange(q.shape[1]), lists) if len(s)]
            for first in range(0, len(q), 128):
                parts = [q[first : first + 128, s] @ v[:, s].T for s in slices]
                total = sum(parts)
                for i in range(len(total)):
                    at, cutoff = first + i, cutoffs[first + i]
                    other = v_ids != q_ids[at]
                    if cutoff is None:
                        rows = np.unique(np.concatenate([_best(np.where(other, p[i], -np.inf), v_ids, k) for p in parts]))
                        rows = rows[other[rows]]
                    else:
                        enough = np.zeros(len(v_ids), bool)
                        for p in parts:
                            enough |= p[i] * len(parts) >= cutoff
                        rows = np.flatnonzero(enough & other)
                        rows = rows[total[i, rows] >= cutoff]
                    rows = rows[_best(total[i, rows], v_ids[rows], k)]
                    found.append((np.full(len(rows), q_ids[at]), v_ids[rows], total[i, rows].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    return score


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, lists: int = 2, block_rows: int = 4096
) -> DataFrame:
    """The ``k`` vectors with the highest inner product per query, never the query itself.

    Both sides are (vec_id, v) as ``whole_number_vectors`` returns them. Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id. Only vectors of the
    query's length are compared; a query without any has no rows.
    """
    n_blocks = max(1, -(-vectors.count() // block_rows))
    n_query_blocks = max(1, -(-queries.count() // block_rows))
    width = F.size("v").alias("width")
    spread = vectors.select(
        "vec_id", "v", width, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1))).alias("query_block"),
    )

    def found(with_cutoffs: DataFrame) -> DataFrame:
        asked = with_cutoffs.select(
            F.col("vec_id").alias("query_id"), F.col("v").alias("q"), "cutoff", width,
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"),
            F.pmod(F.xxhash64("vec_id"), F.lit(n_query_blocks)).cast("int").alias("query_block"),
        )
        keys = ["width", "block", "query_block"]
        return asked.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(_block_scorer(k, lists), _FOUND)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = found(queries.withColumn("cutoff", F.lit(None).cast("long"))).withColumn("rank", F.row_number().over(order))
    cutoffs = first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    lowest = F.coalesce("cutoff", F.lit(-(2**62)))
    second = found(queries.join(cutoffs, "vec_id", "left").withColumn("cutoff", lowest))
    return second.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest other embeddings of every embedding whose id is divisible by 50."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    vectors = written(whole_number_vectors(table, "vec_id", "embedding"), "vectors")
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"))
