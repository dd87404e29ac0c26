"""Packing tokenized documents into training sequences of a fixed length, best fit first.

Documents are sorted by length and placed in bulk steps, longest first.  In a
step all documents of one length look for the smallest gap that holds them,
documents and gaps are matched by their ranks, and the gaps shrink; the step
repeats while gaps fit, and the rest opens new sequences.  Pieces of one
length, and sequences with one gap, are alike, so a sweep works on runs of
ranks: its size depends on the sequence length, not on the number of
documents.  Ranks are dealt out and looked up by distributed joins.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zlib
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.encoding import in_slices, worker_encoder
from cabflow.llm.storage import written

CAPACITY = 2048

PIECES = ("doc_id long, piece int, start long, length int, checksum long, tokens binary, "
          "part int, nth long")


def token_pieces(documents: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode ``documents`` (doc_id, text; null text: empty) and cut those of over ``capacity`` tokens.

    Every document ends with ``end_id``.  Only the first piece of a document
    may be shorter than ``capacity``.  ``tokens`` holds a piece's ids as
    little-endian unsigned integers of the vocabulary's width, ``checksum``
    the CRC-32 of the ids as 32-bit integers; ``part`` and ``nth`` number the
    pieces of one length within the task that wrote them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = None, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64).tolist()
        for batch in batches:
            encoder = encoder or worker_encoder(shared.value)
            ids = batch["doc_id"].to_pylist()
            for first, texts in in_slices(batch["text"]):
                rows = []
                for doc_id, tokens in zip(ids[first:], encoder.encode(texts)):
                    tokens = np.append(tokens, encoder.dtype.type(end_id))
                    start, stop = 0, len(tokens) % capacity or capacity
                    for piece in range(-(-len(tokens) // capacity)):
                        own = tokens[start:stop]
                        rows.append((doc_id, piece, start, len(own), zlib.crc32(own.astype("<u4").tobytes()),
                                     own.tobytes(), part, seen[len(own)]))
                        seen[len(own)] += 1
                        start, stop = stop, stop + capacity
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "checksum", "tokens", "part", "nth"])

    return written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES),
                   "token-pieces")


def best_fit(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of every length.

    Returns runs (length, first_rank, pieces, first_sequence, offset,
    per_sequence): of the pieces of that length, those from ``first_rank`` on
    go to consecutive sequences, ``per_sequence`` to each from ``offset`` on.
    """
    runs, opened = [], 0
    gaps: list[int] = []  # sorted sizes of gaps
    sequences: dict[int, list[tuple[int, int]]] = {}  # by gap: runs of sequences (first, number)

    def free(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in sequences:
                sequences[gap] = []
                insort(gaps, gap)
            sequences[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)  # the successor: the smallest gap that holds the length
            if at < len(gaps):
                gap = gaps[at]
                first, number = sequences[gap].pop()
                if not sequences[gap]:
                    del sequences[gap], gaps[at]
            else:
                gap, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = min(gap // length, left)
            full = min(number, left // each)
            runs.append((length, rank, full * each, first, capacity - gap, each))
            free(gap - each * length, first, full)
            free(gap, first + full, number - full)
            rank, left = rank + full * each, left - full * each
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each; sequences fill without gaps from offset 0.

    A piece's rank among those of its length is its number within its task
    plus the counts of the tasks before.  No piece is shuffled for its rank;
    the counts and runs looked up are bounded by tasks and lengths.
    """
    counts = written(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = pieces.sparkSession.createDataFrame(
        best_fit(totals, capacity),
        "length int, first_rank long, pieces long, first_sequence long, run_offset int, per_sequence int")
    rank = F.col("base") + F.col("nth")
    within = F.col("rank") - F.col("first_rank")
    return (pieces.join(bases, ["length", "part"]).withColumn("rank", rank)
            .join(F.broadcast(runs), "length").where((within >= 0) & (within < F.col("pieces")))
            .select(*[c for c in pieces.columns if c not in ("part", "nth")],
                    (F.col("first_sequence") + F.floor(within / F.col("per_sequence"))).cast("long").alias("sequence_id"),
                    (F.col("run_offset") + within % F.col("per_sequence") * F.col("length")).cast("long").alias("offset")))


def sequences_of(packed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, its ``tokens`` in order, and its ``pieces`` (doc_id, piece, offset, length).

    A sequence gathers at most ``capacity`` tokens.
    """
    piece = F.struct("offset", "length", "doc_id", "piece", "tokens")
    return (packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(piece)).alias("all"))
            .select("sequence_id",
                    F.aggregate("all", F.lit(b""), lambda done, p: F.concat(done, p["tokens"])).alias("tokens"),
                    F.transform("all", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["piece"].alias("piece"),
                                                          p["offset"].alias("offset"), p["length"].alias("length")))
                    .alias("pieces")))
