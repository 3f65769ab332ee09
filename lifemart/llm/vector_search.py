"""Exact nearest vectors by inner product with the threshold algorithm.

Candidates are split into shards, queries into blocks, and each task answers
one block of queries over one shard. There, every dimension has a list of the
candidates sorted by that component. A query walks all lists from the end that
helps its score, a few steps further each time, scores every candidate that it
meets in any list, and stops once the components at its present depth could
not add up to its k-th best score. When the next steps would pass more
components than the candidates it has not met hold, it scores these instead.
The answers of all shards are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_QUERIES = 1024
FIRST_DEPTH = 16


class SortedLists:
    """Candidates of one shard with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.largest = float(np.abs(vectors.astype(float)).max(initial=0))
        # Single precision holds whole numbers up to 2**24, in half the space.
        self.exact = vectors.astype(np.float32 if self.largest <= 2**24 else float)

    def search(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id), ties to smaller ids, leaving out candidates with the id ``own_id``."""
        n, dims = self.vectors.shape
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        # Sums below 2**53 are exact in floating point, those below 2**24 in single precision too. Others need
        # integers, and no bound on them is safe.
        most = self.largest * float(np.abs(query.astype(float)).max(initial=0)) * dims
        small, kind = most < 2**53, np.float32 if most < 2**24 else float
        vectors, weights = (self.exact, query.astype(kind)) if small else (self.vectors, query)
        seen = np.zeros(n, bool)
        best: list[tuple[int, int]] = []
        done, depth = 0, min(n, FIRST_DEPTH) if small and (len(up) or len(down)) else n
        while done < n:
            met = np.zeros(n, bool)
            if depth == n:
                met[:] = True
            else:
                met[self.order[up, n - depth : n - done]] = True
                met[self.order[down, done:depth]] = True
            new = np.flatnonzero(met & ~seen & (self.ids != own_id))
            seen |= met
            scores = vectors.take(new, axis=0) @ weights
            if len(best) == k:
                near = scores >= best[-1][0]
                new, scores = new[near], scores[near]
            first = np.lexsort((self.ids[new], -scores))[:k]
            found = zip(scores[first].tolist(), self.ids[new[first]].tolist())
            best = sorted([*best, *found], key=lambda hit: (-hit[0], hit[1]))[:k]
            if depth < n and len(best) == k:
                bound = vectors[self.order[up, n - 1 - depth], up] @ weights[up]
                bound += vectors[self.order[down, depth], down] @ weights[down]
                if bound < best[-1][0]:
                    break
            done, depth = depth, min(n, 4 * depth)
            if np.count_nonzero(~seen) < depth - done:
                depth = n
        return [(int(score), found) for score, found in best]


def whole_vectors(embeddings: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """id and vector with components floor(scale * x); vectors that are null or hold null or non-finite ones go."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return embeddings.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("vector")
    )


def nearest_vectors(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, fewer if there are no more.

    Both tables have an id and a vector of whole numbers. Only vectors of equal
    length are compared and a query never finds candidates with its own id. Of
    queries that share an id the smallest vector counts; repeated candidates are
    found as often as they occur. Returns query_id, rank (from 1), vec_id and
    score, ties to smaller vec_ids.
    """
    shards = max(1, -(-candidates.count() // SHARD_ROWS))
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    number = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Every block of queries meets every shard: the search is over all rows.
    asked = queries.select("id", "vector", number(blocks).alias("block"), every(shards).alias("shard"))
    held = candidates.select("id", "vector", every(blocks).alias("block"), number(shards).alias("shard"))

    def answer(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        ids = group["id"].to_numpy()
        vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        lists = SortedLists(ids[~asks], vectors[~asks])
        hits = [
            (own, found, score)
            for own, query in zip(ids[asks].tolist(), vectors[asks])
            for score, found in lists.search(own, query, k)
        ]
        columns = zip(*hits) if hits else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    both = asked.withColumn("asks", F.lit(True)).unionByName(held.withColumn("asks", F.lit(False)))
    cells = both.groupBy("shard", "block", F.size("vector"))
    found = cells.applyInArrow(answer, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
