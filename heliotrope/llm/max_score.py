"""Exact top-k search by inner product, with the MaxScore method.

A vector is a document whose terms are its components.  Candidates are packed
into shards that hold one posting row per term.  For a query, each term's
largest contribution in the shard is known.  Once ``k`` scores are found, the
terms whose bounds together can't lift a candidate above the lowest of them
are non-essential: postings of the others are summed, and only candidates that
are still competitive are probed in the rest.  The best of each shard are
merged.  Queries go to all shards in turns of a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotrope.session import run_dir, write_table

SHARD_VECTORS = 8192
QUERY_VECTORS = 4096
TURN_BYTES = 1 << 24
STEP = 1024
PROBE = 8


def whole_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, or null if the vector or any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packed(size: int):
    """Rows (id, vector) to blocks of at most ``size``: ids, and a matrix with a row for each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), size):
                part = batch.slice(lo, size)
                lengths = np.diff(part["vector"].offsets.to_numpy())
                matrix = np.zeros((len(part), int(lengths.max(initial=0))), np.int64)
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = part["vector"].flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["id"].to_numpy().tobytes()], pa.binary()), pa.array([matrix.T.tobytes()], pa.binary())],
                    names=["ids", "postings"])
    return run


def best_in_shard(query: np.ndarray, query_id: int, ids: np.ndarray, postings: np.ndarray, low: np.ndarray,
                  high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best ``k`` candidates; ties go to the smaller id.

    ``low`` and ``high`` are the extremes of each posting row.  The smallest
    contributions of all terms add up to a score that every candidate has, so
    a term's bound is what it can add beyond its smallest contribution.
    """
    least, most = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
    order = np.argsort(least - most, kind="stable")  # by falling bound
    above = np.append(np.cumsum((most - least)[order][::-1])[::-1], 0)  # what the terms from here on can add
    left = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, postings.dtype)
    for lo in range(0, len(ids), STEP):
        at = lo + np.flatnonzero(ids[lo:lo + STEP] != query_id)
        if len(best) < k:
            score = query @ postings[:, at]
        else:
            essential = int(np.count_nonzero(above[:-1] + least.sum() >= best[-1]))
            first = order[:essential]
            score = query[first] @ postings[first][:, at]
            for done in range(essential, len(order) + PROBE, PROBE):
                keep = score + left[min(done, len(order))] >= best[-1]
                at, score = at[keep], score[keep]
                terms = order[done:done + PROBE]
                if not len(at) or not len(terms):
                    break
                score = score + query[terms] @ postings[np.ix_(terms, at)]
        best_ids, best = np.append(best_ids, ids[at]), np.append(best, score)
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
    return best_ids, best


def _matrix(ids: np.ndarray, raw: bytes, terms: int) -> np.ndarray:
    """Postings with ``terms`` rows at least; missing components are 0."""
    matrix = np.frombuffer(raw, np.int64).reshape(-1, len(ids))
    return np.pad(matrix, ((0, max(0, terms - len(matrix))), (0, 0)))


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_raw, ids, raw in zip(*[[x.as_py() for x in batch[c]] for c in ("q_ids", "q_postings", "ids", "postings")]):
                q_ids, ids = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64)
                queries = _matrix(q_ids, q_raw, len(raw) // 8 // len(ids))
                postings = _matrix(ids, raw, len(queries))
                largest = float(np.abs(queries).max(initial=0)) * float(np.abs(postings).max(initial=0)) * len(queries)
                kind = np.float64 if largest < 2**52 else np.int64  # whole numbers are exact in either
                queries, postings = queries.T.astype(kind), postings.astype(kind)
                low, high = postings.min(1), postings.max(1)
                found = [best_in_shard(q, i, ids, postings, low, high, k) for q, i in zip(queries, q_ids)]
                sizes = [len(x) for x, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(q_ids, sizes)), pa.array(np.concatenate([x for x, _ in found])),
                     pa.array(np.concatenate([x for _, x in found]).astype(np.int64))], names=["query_id", "id", "score"])
    return run


def turns(parts: int, size: int) -> list[range]:
    """Runs of the ``parts`` equal parts of all queries, ``size`` bytes together, that are sent to every shard at a time.

    A run has about ``TURN_BYTES``, however many queries or shards there are."""
    step = max(1, parts * TURN_BYTES // max(size, 1))
    return [range(lo, min(lo + step, parts)) for lo in range(0, parts, step)]


def search_vectors(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` highest inner products.

    Both frames have an ``id`` and a ``vector`` of whole numbers; rows where
    either is null take no part, and a candidate with the query's own id is
    passed over.  Missing components count as 0.  Scores must fit in 64 bits.
    """
    folder = run_dir(candidates.sparkSession, "max-score")

    def packed(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        """Blocks of the rows, dealt evenly to as many parts as there are blocks, and that number."""
        rows = rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"))
        rows = rows.filter("id is not null and vector is not null")
        parts = 1 + rows.count() // size
        blocks = rows.repartition(parts).mapInArrow(_packed(size), "ids binary, postings binary")
        return write_table(blocks.withColumn("part", F.spark_partition_id()), f"{folder}/{name}"), parts

    shards, _ = packed(candidates, SHARD_VECTORS, "shards")
    blocks, parts = packed(queries, QUERY_VECTORS, "queries")
    size = blocks.agg(F.sum(F.length("postings"))).first()[0] or 0
    for turn in turns(parts, size):
        some = blocks.filter(F.col("part").between(turn.start, turn.stop - 1)).select(
            F.col("ids").alias("q_ids"), F.col("postings").alias("q_postings"))
        pairs = shards.crossJoin(F.broadcast(some)).select("q_ids", "q_postings", "ids", "postings")
        found = write_table(pairs.mapInArrow(_search(k), "query_id long, id long, score long"), f"{folder}/found", "append")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
