"""Exact nearest vectors by inner product, with columnar branch and bound.

Rows are dealt into blocks, and every block of queries meets every block of
candidates once. Within a pair of blocks the candidates lie column by column.
A query adds up its scores a few columns at a time. After each step, what the
remaining columns can still add is at most the product of the remaining
lengths of the two vectors. Candidates that can no longer reach the query's
best scores are dropped, and the rest are moved together.

Every query first meets one block. The scores found there are a bound for all
other blocks, which give back only candidates that reach it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeout_engine.llm.common import read_table, stored

CANDIDATES_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 4_096
COLUMNS_AT_ONCE = 16


def remaining_lengths(columns: np.ndarray, cuts: range) -> list[np.ndarray]:
    """For each cut, the length of every vector from that column on."""
    return [np.sqrt((columns[c + COLUMNS_AT_ONCE:] ** 2).sum(axis=0)) for c in cuts]


def best_in_block(query: np.ndarray, query_rest: list[float], columns: np.ndarray, rest: list[np.ndarray],
                  allowed: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that score ``least`` and may be among the query's ``k`` best, and their full scores."""
    alive, scores = allowed, np.zeros(len(allowed))
    for step, start in enumerate(range(0, len(query), COLUMNS_AT_ONCE)):
        block = columns[start:start + COLUMNS_AT_ONCE]
        scores += query[start:start + COLUMNS_AT_ONCE] @ (block if len(alive) == block.shape[1] else block[:, alive])
        # The small excess covers the rounding of the lengths.
        room = query_rest[step] * rest[step][alive] * (1 + 1e-9)
        enough = least
        if len(alive) > k:
            enough = max(enough, np.partition(scores - room, len(alive) - k)[len(alive) - k])
        keep = scores + room >= enough
        if not keep.all():
            alive, scores = alive[keep], scores[keep]
    return alive, scores


def nearest(vectors: DataFrame, is_query, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which the condition
    ``is_query`` holds are the queries, and every row but those with the query's
    own id is a candidate. Components x count as ``floor(scale * x)``. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``. Null vectors and those with null or non-finite
    components take no part, and vectors of different length don't meet. Scores
    are exact below 2**53. A repeated row is a candidate, and a query, each time.
    Other columns are not read.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = stored(vectors.select(vectors["vec_id"], vectors["embedding"], is_query.alias("is_query")).where(usable)
                  .select("vec_id", whole.alias("v"), F.size("embedding").alias("width"), "is_query"), "vectors")
    counted = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries")).first()
    n_blocks = max(1, math.ceil(counted.rows / CANDIDATES_PER_BLOCK))
    n_query_blocks = max(1, math.ceil(counted.queries / QUERIES_PER_BLOCK))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["width", "query_block", "block"]
    queries = rows.where("is_query").select(
        F.col("vec_id").alias("query_id"), F.col("v").alias("asked"), F.col("width").alias("width"),
        block(n_query_blocks).alias("query_block"), every(n_blocks).alias("block"))
    candidates = rows.select("vec_id", "v", "width", block(n_blocks).alias("block"),
                             every(n_query_blocks).alias("query_block"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids, asked = right.column("vec_id").to_numpy(), left.column("query_id").to_numpy()
            table, asking = (t.column(c).combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
                             for t, c in ((right, "v"), (left, "asked")))
            columns = np.ascontiguousarray(table.T)
            cuts = range(0, columns.shape[0], COLUMNS_AT_ONCE)
            rest, asking_rest = remaining_lengths(columns, cuts), remaining_lengths(asking.T, cuts)
            least = left.column("least").to_numpy()
            for i, query_id in enumerate(asked):
                alive, scores = best_in_block(asking[i], [r[i] for r in asking_rest], columns, rest,
                                              np.flatnonzero(ids != query_id), k, least[i])
                best = np.lexsort((ids[alive], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[alive][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0)] * 3
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["query_id", "vec_id", "score"])

    def met(asking: DataFrame, blocks) -> DataFrame:
        return (asking.where(blocks).groupBy(*keys).cogroup(candidates.where(blocks).groupBy(*keys))
                .applyInArrow(compare, "query_id long, vec_id long, score long"))

    first = F.col("block") == F.col("query_block") % n_blocks
    found = stored(met(queries.withColumn("least", F.lit(float("-inf"))), first), "vectors-first-block")
    # With k scores at hand, the k best of all are no lower than the lowest of them.
    bounds = (found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").cast("double").alias("least"))
              .where(F.col("n") >= k).select("query_id", "least"))
    bounded = queries.join(bounds, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.union(met(bounded, ~first)).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
