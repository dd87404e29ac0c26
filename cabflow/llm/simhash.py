"""SimHash near-duplicates: fingerprints of word shingles, linked at a few differing bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.components import connected_components
from cabflow.llm.storage import written

SEED = 42
MAX_DISTANCE = 3
_LOWER_BITS = 0x55555555  # of each two-bit segment in half a fingerprint


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if it is set in over half of its shingles' XXH64 values.

    Words are split at ASCII white space after lower-casing A-Z; repeated
    shingles count each time.  A shorter text is one shingle; a text without
    words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
    set_bits, count = np.zeros(64, np.int64), 0
    while block := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, 1 << 15)]:
        hashes = np.array(block, "<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(hashes, axis=1, bitorder="little").sum(0, dtype=np.int64)
        count += len(block)
    return int(np.packbits(set_bits * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([simhash(t.as_py(), shingle_words) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, fingerprint long")


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of different ``fingerprint`` values with at most three differing bits.

    Each fingerprint is embedded as the bit counts of its 32 two-bit
    segments.  The Manhattan distance of two embeddings is at most their
    number of differing bits, so one half of the embeddings of a pair lies
    within distance 1.  Either half is a grid cell: every fingerprint is
    stored in its two cells, looks into those cells and the 16 next ones
    upwards in each, and what meets there is verified on the bits.
    """
    value = F.col("fingerprint")
    counts = [F.shiftrightunsigned(value, 32 * half).bitwiseAND(F.lit(_LOWER_BITS))
              + F.shiftrightunsigned(value, 32 * half + 1).bitwiseAND(F.lit(_LOWER_BITS)) for half in (0, 1)]
    halves = F.explode(F.array(*[F.struct(F.lit(half).alias("half"), counts[half].cast("long").alias("cell"))
                                 for half in (0, 1)]))
    cells = prints.select("fingerprint", halves.alias("at")).select("fingerprint", "at.half", "at.cell")
    # A segment counted 2 steps up to 3, which no cell has, so it meets nothing.
    steps = F.explode(F.array(F.lit(0).cast("long"), *[F.lit(1 << 2 * i).cast("long") for i in range(16)]))
    looks = (cells.select(F.col("fingerprint").alias("b"), "half", "cell", steps.alias("step"))
             .select("b", "half", (F.col("cell") + F.col("step")).alias("cell"), "step"))
    a, b = F.col("a"), F.col("b")
    # Spark sizes the looks as if each fingerprint had one, and would broadcast them all.
    return (cells.withColumnRenamed("fingerprint", "a").join(looks.hint("merge"), ["half", "cell"])
            .where(((F.col("step") > 0) | (a < b)) & (F.bit_count(a.bitwiseXOR(b)) <= MAX_DISTANCE))
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())


def as_hex(fingerprint: Column) -> Column:
    """Sixteen lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id reachable over near fingerprints.

    One row per row of ``documents`` (doc_id, text).  Equal fingerprints are
    reduced to their smallest doc_id before the search, so any number of
    copies costs one entry.  A null text has no words.  Rows with a null
    doc_id take part; their component is null only if nothing else is near.
    """
    prints = written(fingerprints(documents, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_fingerprints(classes))
    # A group's smallest doc_id, for the few fingerprints that have others near.
    members = groups.select(F.col("node").alias("fingerprint"), "component").join(classes, "fingerprint")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("group_id"))
    linked = members.join(smallest, "component").select("fingerprint", "group_id")
    # Written, so that Spark can split the join below where one fingerprint has very many documents.
    named = written(classes.join(linked, "fingerprint", "left")
                    .select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id")), "groups")
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One document of each group: that with the smallest doc_id, with all its columns.

    Rows with a null doc_id can't be named and are kept.
    """
    extra = (near_duplicates(documents, shingle_words).where("doc_id != component_id")
             .select(F.col("doc_id").alias("__dropped_id")).distinct())
    return documents.join(extra, documents["doc_id"] == extra["__dropped_id"], "left_anti")
