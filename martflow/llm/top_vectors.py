"""Exact nearest vectors by inner product: the threshold algorithm over sorted dimension lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
# Vectors per block of candidates and of queries; a task holds one of each.
CANDIDATES, QUERIES = 8192, 512
# Queries that are searched together; their scores of a block of candidates are held at once.
TOGETHER = 64


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of some scored vectors in order, ties to the smaller id."""
    if len(ids) > k:
        good = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[good], scores[good]
    top = np.lexsort((ids, -scores))[:k]
    return ids[top], scores[top]


def _best(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, ids and scores of the k best vectors of a block (ties to the smaller id), without its ``own``.

    ``order`` lists the vectors of the block by each dimension, ascending. The lists are read from both ends for
    all queries together, some deeper each time, and the vectors met are scored in full by one matrix product. No
    unseen vector can score more than the values at that depth together, at the end of each list that suits the
    query, so a query is done once that is less than its kth score.
    """
    size, dims = vectors.shape
    columns = np.arange(dims)
    found = [(ids[:0], np.empty(0))] * len(queries)
    unseen = np.ones(size, bool)
    searching = np.arange(len(queries))
    depth, last = 0, 64
    while len(searching) and unseen.any():
        last = min(last, size)
        met = np.zeros(size, bool)
        met[order[depth:last]] = True
        met[order[size - last:size - depth]] = True
        new = np.flatnonzero(met & unseen)
        unseen[new] = False
        asked, new_ids = queries[searching], ids[new]
        scores = asked @ vectors[new].T
        lowest, highest = vectors[order[last - 1], columns], vectors[order[size - last], columns]
        bounds = np.minimum(asked, 0) @ lowest + np.maximum(asked, 0) @ highest
        more = np.ones(len(searching), bool)
        for i, q in enumerate(searching):
            other = new_ids != own[q]
            near, best = found[q]
            near, best = _first(np.concatenate((near, new_ids[other])), np.concatenate((best, scores[i, other])), k)
            found[q] = near, best
            more[i] = len(near) < k or bounds[i] >= best[-1]
        searching = searching[more]
        depth, last = last, last * 4
    return found


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best vectors for each query: ``(query_id, rank, vec_id, score)``, ranks from 1.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Every component x counts
    as the integer floor(1024 x), and a score is the inner product of those integers. A query never
    finds its own vec_id, equal scores go to the smaller vec_id, and a query with fewer than k other
    vectors gets them all. Vectors that are NULL or hold NULL, NaN or infinity take no part. Vectors
    of different lengths are only compared with those of their own. Repeated rows count once.

    Candidates and queries are packed into blocks, every block of queries meets every block of
    candidates in a task of its own, and the best of all blocks are merged per query.
    """

    def usable(df: DataFrame) -> DataFrame:
        scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        whole = df.where(F.col("embedding").isNotNull() & fine & (F.size("embedding") > 0)).dropDuplicates(["vec_id"])
        return whole.select("vec_id", scaled.alias("vector"), F.size("embedding").alias("dims"))

    def packed(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        blocks = max(1, -(-df.count() // size))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(f"{name}_block")
        listed = df.groupBy("dims", block).agg(F.collect_list(F.struct("vec_id", "vector")).alias(name))
        return listed.select("dims", f"{name}_block", F.col(f"{name}.vec_id").alias(f"{name}_ids"), F.flatten(f"{name}.vector").alias(name)), blocks

    candidates, blocks = packed(usable(vectors), CANDIDATES, "candidates")
    asked, _ = packed(usable(queries), QUERIES, "queries")
    # each block of queries is sent once to each block of candidates
    asked = asked.withColumn("candidates_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, flat, query_ids, query_flat = (
                    batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("candidates_ids", "candidates", "queries_ids", "queries")
                )
                # doubles hold these sums exactly and multiply faster than integers
                block, asked = (x.reshape(len(n), -1).astype(np.float64) for x, n in ((flat, ids), (query_flat, query_ids)))
                order = np.argsort(block, axis=0)
                found = [
                    (q, *near)
                    for i in range(0, len(asked), TOGETHER)
                    for q, near in zip(query_ids[i:i + TOGETHER], _best(asked[i:i + TOGETHER], query_ids[i:i + TOGETHER], ids, block, order, k))
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([np.full(len(near), q) for q, near, _ in found]).astype(np.int64)),
                        pa.array(np.concatenate([near for _, near, _ in found]).astype(np.int64)),
                        pa.array(np.concatenate([scores for _, _, scores in found]).astype(np.int64)),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    pairs = candidates.join(asked, ["dims", "candidates_block"]).select("candidates_ids", "candidates", "queries_ids", "queries")
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
