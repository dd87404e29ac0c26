"""Exact top-k search by inner product with a uniform threshold, in three phases.

A vector's score is a sum over blocks of its components, and every block
keeps a score list of its own.

1. Each block's best candidates per query are gathered and scored in full.  The
   k-th best of them is a score that the true top k reaches: a safe cutoff.
2. A candidate whose block scores all lie under cutoff / blocks can't reach
   the cutoff.  The cutoffs go to all tasks, which collect the other
   candidates' numbers.
3. Those candidates are scored in full, and the k best remain.

Queries are taken in blocks of bounded size, each against all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.storage import written

BLOCKS = 2
QUERY_BLOCK = 2048


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` best vectors: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector`` (array of long).  A query never
    finds a vector with its own vec_id; ties go to the smaller vec_id.
    Shorter vectors count as filled up with zeros.  Rows that are null or
    hold a null take no part.  Scores are exact below 2^53.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors = written(vectors.where(usable).select("vec_id", "vector").distinct(), "vectors")
    queries = queries.where(usable).select("vec_id", "vector").distinct()
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    found = None
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        best = _search(vectors, some.collect(), k)
        found = best if found is None else found.unionByName(best)
    return found


def _matrix(rows: list, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        out[i, :min(width, len(r))] = r[:width]
    return out


def _search(vectors: DataFrame, queries: list, k: int) -> DataFrame:
    """The three phases for one block of queries."""
    spark = vectors.sparkSession
    width = max([len(q.vector) for q in queries], default=1) or 1
    ids = np.array([q.vec_id for q in queries], np.int64)
    asked = spark.sparkContext.broadcast((ids, _matrix([q.vector for q in queries], width)))
    parts = np.array_split(np.arange(width), min(BLOCKS, width))
    schema = "query_id long, vec_id long, score long"

    def scan(choose):
        """Apply ``choose`` to each batch's block scores; it marks (candidate, query) entries to pass on."""
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, q = asked.value
            for batch in batches:
                if not batch.num_rows or not len(query_ids):
                    continue
                vec_ids = batch["vec_id"].to_numpy()
                rows = _matrix(batch["vector"].to_numpy(zero_copy_only=False), width)
                order = np.argsort(vec_ids, kind="stable")
                vec_ids, rows = vec_ids[order], rows[order]
                # Of equal vectors, only the k + 1 smallest ids can be among a query's best.
                _, same = np.unique(rows, axis=0, return_inverse=True)
                by_class = np.argsort(same.ravel(), kind="stable")
                classes = same.ravel()[by_class]
                nth = np.arange(len(classes)) - np.searchsorted(classes, classes)
                keep = np.sort(by_class[nth <= k])
                vec_ids, rows = vec_ids[keep], rows[keep]
                partial = [rows[:, p] @ q[:, p].T for p in parts]
                chosen = choose(partial) & (vec_ids[:, None] != query_ids[None, :])
                r, c = np.nonzero(chosen)
                score = np.zeros(len(r))
                for s in partial:
                    score += s[r, c]
                yield pa.RecordBatch.from_arrays([query_ids[c], vec_ids[r], score.astype(np.int64)],
                                                 ["query_id", "vec_id", "score"])
        return task

    def local_lists(partial: list[np.ndarray]) -> np.ndarray:
        chosen = np.zeros(partial[0].shape, bool)
        for s in partial:
            best = min(k + 1, len(s))  # one more, as the query itself may be among them
            np.put_along_axis(chosen, np.argpartition(-s, best - 1, axis=0)[:best], True, axis=0)
        return chosen

    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id"))
    # Distinct, as a candidate listed twice would push the k-th score too high.
    listed = (vectors.mapInArrow(scan(local_lists), schema).distinct().withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") == k).select("query_id", "score").collect())
    reach = {r.query_id: r.score for r in listed}
    # With fewer than k candidates gathered there are no more to find than those: everything passes.
    cutoff = spark.sparkContext.broadcast(np.array([reach.get(i, -np.inf) for i in ids.tolist()]) / len(parts))

    def sufficient(partial: list[np.ndarray]) -> np.ndarray:
        return np.logical_or.reduce([s >= cutoff.value[None, :] for s in partial])

    return (vectors.mapInArrow(scan(sufficient), schema).distinct()
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
