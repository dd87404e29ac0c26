"""Fuzzy line deduplication: MinHash over character shingles, exact check, union-find.

Of every group of near-equal lines in the whole corpus the first occurrence
stays and all others go.  Lines of under ``min_chars`` characters (blank
lines, "Yes.", list marks) repeat by chance and are left alone.

Lines that share a MinHash band are compared.  Neighbours in a band come first
and join most similar lines to groups.  Of bands that hold more lines than that
covers and more than one group, an exact prefix-filter join finds what is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.components import connected_components
from cabflow.llm.storage import written

SHINGLE = 8
SIMILARITY = 0.8
MIN_CHARS = 24
# Two lines at similarity s share a band with probability 1 - (1 - s^4)^8: 0.985 at 0.8, over 0.999 at 0.9.
BANDS, ROWS = 8, 4
NEIGHBOURS = 8
SIEVE_BITS = 26
COUNT_BITS = 18

_PLACE = ["doc_id", "text_hash", "line_no"]


def _mixed(h: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, line after line, and each line's number of them (``SHINGLE`` characters at least)."""
    sizes = np.array([len(x) for x in lines])
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    h, width = chars, 1
    while width < SHINGLE:  # a shingle's hash from those of its halves
        h = _mixed(h[:-width] * np.uint64(0x9E3779B97F4A7C15) + h[width:])
        width *= 2
    starts = np.cumsum(sizes) - sizes
    shingles = sizes - SHINGLE + 1
    within = np.repeat(starts - (np.cumsum(shingles) - shingles), shingles) + np.arange(shingles.sum())
    return h[within], shingles


def band_keys(lines: list[str]) -> np.ndarray:
    """A row of ``BANDS`` 64-bit keys for each line of at least ``SHINGLE`` characters.

    One-permutation MinHash: every shingle is hashed once and falls into one
    of the signature's slots, which keeps its smallest value; an empty slot
    borrows from the next filled one.
    """
    slots = BANDS * ROWS
    h, shingles = shingle_hashes(lines)
    slot = np.repeat(np.arange(len(lines)) * slots, shingles) + (h >> np.uint64(59)).astype(np.int64) % slots
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    signature = np.full(len(lines) * slots, empty)
    np.minimum.at(signature, slot, h)
    signature = signature.reshape(-1, slots)
    while (gaps := signature == empty).any():
        nearest = np.roll(signature, -1, axis=1)
        signature = np.where(gaps & (nearest != empty), nearest + np.uint64(0x9E3779B97F4A7C15), signature)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(lines), 1))
    for row in range(ROWS):
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, row::ROWS])
    return keys.view(np.int64)


def _long_lines(text: str | None, min_chars: int) -> list[tuple[int, str]]:
    return [(i, x) for i, x in enumerate((text or "").split("\n")) if len(x) >= min_chars]


def _line_ids(lines: list[str]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(x.encode()) - (1 << 63) for x in lines]


def _with_hash(documents: DataFrame) -> DataFrame:
    """Rows are told apart by doc_id and text, so rows that share only one of them don't mix."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def sketch_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Place, 64-bit ``line`` id and MinHash ``bands`` of every line of at least ``min_chars`` characters."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("line_no", pa.int32()),
                        ("line", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [(row, i, x) for row, t in enumerate(part["text"]) for i, x in _long_lines(t.as_py(), min_chars)]
                if not found:
                    continue
                rows, numbers, lines = map(list, zip(*found))
                keys = band_keys(lines)
                ends = pa.array(np.arange(len(lines) + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].take(pa.array(rows)), part["text_hash"].take(pa.array(rows)),
                    pa.array(numbers, pa.int32()), pa.array(_line_ids(lines), pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))], schema=schema)

    return _with_hash(documents).mapInArrow(
        scan, "doc_id long, text_hash long, line_no int, line long, bands array<long>")


def candidate_pairs(lines: DataFrame, neighbours: int = NEIGHBOURS) -> tuple[DataFrame, DataFrame]:
    """Pairs (``a``, ``b``) of different lines that share a band of ``lines`` (line, bands), and the open bands.

    Band entries are sorted over the whole cluster, and each is paired with
    the ``neighbours`` entries before it.  That gives all pairs of smaller
    bands.  Larger ones, and those at the ends of a task, which may go on in
    the next, are open: all their entries (``line``, ``band``) are returned
    too, and are paired with the band's smallest line.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("band", pa.int64())])

    def opened(lines: np.ndarray, bands: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([lines, pa.nulls(len(lines), pa.int64()), bands], schema=schema)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = lines = np.empty(0, np.int64)  # the last entries, from batch to batch
        first = None
        for batch in batches:
            if not batch.num_rows:
                continue
            old = len(bands)
            bands, lines = np.append(bands, batch["band"].to_numpy()), np.append(lines, batch["line"].to_numpy())
            first = bands[0] if first is None else first
            a, b = [lines[:0]], [lines[:0]]
            for back in range(1, min(neighbours, len(bands) - 1) + 1):
                at = np.arange(max(old, back), len(bands))
                at = at[bands[at] == bands[at - back]]
                a.append(lines[at])
                b.append(lines[at - back])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([a, b, pa.nulls(len(a), pa.int64())], schema=schema)
            # An entry and the one neighbours + 1 further on were not paired: their band is open.
            apart = np.flatnonzero(bands[neighbours + 1:] == bands[:-neighbours - 1])
            steps = np.zeros(len(bands) + 1, np.int64)
            steps[apart] += 1
            steps[apart + neighbours + 2] -= 1
            large = (np.cumsum(steps)[:-1] > 0) | (bands == first)
            yield opened(lines[large], bands[large])
            bands, lines = bands[-neighbours - 1:], lines[-neighbours - 1:]
        if len(bands):
            yield opened(lines[bands == bands[-1]], bands[bands == bands[-1]])

    entries = lines.select("line", F.explode("bands").alias("band"))
    found = written(entries.repartitionByRange("band", "line").sortWithinPartitions("band", "line")
                    .mapInArrow(pair, "a long, b long, band long"), "line-pairs")
    still_open = found.where("band is not null").select(F.col("a").alias("line"), "band").distinct()
    lowest = still_open.groupBy("band").agg(F.min("line").alias("b"))
    pairs = found.where("band is null").select("a", "b").unionByName(
        still_open.join(lowest, "band").where("line != b").select(F.col("line").alias("a"), "b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), still_open


def ungrouped_lines(still_open: DataFrame, groups: DataFrame) -> DataFrame:
    """``line`` and ``component`` of the entries of ``still_open`` bands that hold more than one of ``groups``."""
    named = (still_open.join(groups.withColumnRenamed("node", "line"), "line", "left")
             .select("band", "line", F.coalesce("component", "line").alias("component")))
    mixed = named.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return named.join(mixed, "band", "left_semi").select("line", "component").distinct()


def pairs_between_groups(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (``a``, ``b``) of ``lines`` (line, component, content) of two components that may reach ``similarity``.

    None that reaches it is missing.  Shingles are ordered by how often they
    occur, rarest first.  Similar lines share one of their first few (prefix
    filter), have enough shingles left from there on (position filter), and
    differ in few bits of a 256-bit parity signature, as each shingle that
    only one of them has flips one bit.
    """
    bucket_of = lambda h: (h >> np.uint64(64 - COUNT_BITS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                h, _ = shingle_hashes(batch["content"].slice(start, 1024).to_pylist())
                total += np.bincount(bucket_of(h), minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([held, total[held]], ["bucket", "times"])

    # Bounded by the number of buckets; shingles that share one only make the order less sharp.
    counted = (lines.select("content").mapInArrow(count, "bucket long, times long")
               .groupBy("bucket").agg(F.sum("times").alias("times")).toArrow())
    times = np.zeros(1 << COUNT_BITS, np.int64)
    times[counted["bucket"].to_numpy()] = counted["times"].to_numpy()
    shared = lines.sparkSession.sparkContext.broadcast(times)
    kept = ["line", "component", "size", "s0", "s1", "s2", "s3"]

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures, tokens = [], [], []
            for content in batch["content"]:
                h = np.unique(shingle_hashes([content.as_py()])[0])
                first = len(h) - math.ceil(similarity * len(h) - 1e-9) + 1
                tokens.append(h[np.lexsort((h, shared.value[bucket_of(h)]))[:first]].view(np.int64))
                odd = np.bincount((h & np.uint64(255)).astype(np.int64), minlength=256) & 1
                signatures.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                sizes.append(len(h))
            if sizes:
                yield pa.RecordBatch.from_arrays(
                    [batch["line"], batch["component"], pa.array(sizes, pa.int64()),
                     *map(pa.array, np.array(signatures).T.copy()), pa.array(tokens, pa.list_(pa.int64()))],
                    [*kept, "tokens"])

    schema = "line long, component long, size long, s0 long, s1 long, s2 long, s3 long, tokens array<long>"
    entries = written(lines.select("line", "component", "content").mapInArrow(prefixes, schema)
                      .select(*kept, F.posexplode("tokens").alias("at", "token")), "line-prefixes")
    x, y = entries.alias("x"), entries.alias("y")
    both = F.col("x.size") + F.col("y.size")
    left = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    flipped = sum((F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(4)), F.lit(0))
    return (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.line") < F.col("y.line"))
                   & (F.col("x.component") != F.col("y.component"))
                   & (left >= both * (similarity / (1 + similarity)) - 1e-6)
                   & (flipped <= both * ((1 - similarity) / (1 + similarity)) + 1e-6))
            .select(F.col("x.line").alias("a"), F.col("y.line").alias("b")).distinct())


def texts_of(documents: DataFrame, wanted: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(``line``, ``content``) for the lines in ``wanted`` (line, without repeats).

    A bitmap of 2^26 bits (8 MB at any input size) marks the wanted ids'
    first bits; a scan of the documents passes on only lines it marks, and
    the join drops those marked by chance.
    """
    top = F.shiftrightunsigned("line", 64 - SIEVE_BITS)
    marks = wanted.groupBy(F.bitmap_bucket_number(top).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(top)).alias("bits")).collect()
    # Bucket n of Spark's bitmaps holds the positions from (n - 1) * 32768 + 1 on, bucket 0 only position 0.
    sieve = np.zeros((1 << SIEVE_BITS - 15) + 1, f"V{1 << 12}")
    for m in marks:
        sieve[m.bucket] = bytes(m.bits)
    shared = documents.sparkSession.sparkContext.broadcast(sieve.tobytes())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            for text in batch["text"]:
                lines = [x for _, x in _long_lines(text.as_py(), min_chars)]
                if not lines:
                    continue
                ids = np.array(_line_ids(lines), np.int64)
                position = (ids.view(np.uint64) >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)
                bucket = np.where(position > 0, 1 + (position - 1) // 32768, 0)
                bit = np.where(position > 0, (position - 1) % 32768, 0)
                hit = np.flatnonzero(bits[bucket * 4096 + bit // 8] >> (bit % 8).astype(np.uint8) & 1)
                if len(hit):
                    yield pa.RecordBatch.from_arrays([ids[hit], [lines[i] for i in hit]], ["line", "content"])

    found = documents.select("text").mapInArrow(scan, "line long, content string")
    return found.join(wanted, "line", "left_semi").dropDuplicates(["line"])


def _shingles(line: str) -> frozenset[str]:
    return frozenset(line[i:i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1)))


# A line meets several others in a row.  Its set takes about 100 bytes a character.
_of_short, _of_long = lru_cache(maxsize=512)(_shingles), lru_cache(maxsize=4)(_shingles)


def shingles_of(line: str) -> frozenset[str]:
    """A line's set of character shingles."""
    return _of_short(line) if len(line) <= 512 else _of_long(line)


def forget_shingles() -> None:
    _of_short.cache_clear()
    _of_long.cache_clear()


def reaches(a: str, b: str, similarity: float) -> bool:
    """Whether the exact similarity of two lines' sets of character shingles is at least ``similarity``."""
    x, y = sorted((shingles_of(a), shingles_of(b)), key=len)
    if len(x) < similarity * len(y) - 1e-9:  # even if all of x were in y
        return False
    common = len(x & y)
    return common / (len(x) + len(y) - common) >= similarity


def similar_lines(texts: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those of ``pairs`` whose exact similarity reaches ``similarity``; ``texts`` has ``line`` and ``content``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [reaches(x, y, similarity) for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
        forget_shingles()

    both = (pairs.join(texts.select(F.col("line").alias("a"), F.col("content").alias("x")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("content").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY, min_chars: int = MIN_CHARS) -> DataFrame:
    """Place of every line to remove: each occurrence of a near-equal group but the first.

    Occurrences are ordered by doc_id (null first), text hash and line
    number.  Columns: ``doc_id``, ``text_hash``, ``line_no``, and the first
    occurrence's ``kept_doc_id``.
    """
    sketches = written(sketch_lines(documents, min_chars), "line-sketches")
    distinct = sketches.select("line", "bands").dropDuplicates(["line"])
    pairs, still_open = candidate_pairs(distinct)
    pairs = written(pairs, "line-candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    texts = written(texts_of(documents, wanted, min_chars), "line-texts")
    groups = connected_components(similar_lines(texts, pairs, similarity))
    rest = written(texts.join(ungrouped_lines(still_open, groups), "line"), "ungrouped-lines")
    more = written(similar_lines(rest, pairs_between_groups(rest, similarity), similarity), "more-links")
    if not more.isEmpty():
        groups = connected_components(more.unionByName(
            groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    place = F.struct(*_PLACE)
    first = sketches.groupBy("line").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
    members = groups.withColumnRenamed("node", "line").join(first, "line")
    leads = members.groupBy("component").agg(F.min("first").alias("lead"))
    linked = members.join(leads, "component").select("line", "lead")
    # Written, so that Spark can split the join below where one line occurs very often.
    kept = written(first.join(linked, "line", "left").where("copies > 1 or lead is not null")
                   .select("line", F.coalesce("lead", "first").alias("lead")), "kept-lines")
    return (sketches.select("line", *_PLACE).join(kept, "line").where(~place.eqNullSafe(F.col("lead")))
            .select(*_PLACE, F.col("lead.doc_id").alias("kept_doc_id")))


def drop_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY,
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """``documents`` with repeated lines cut from ``text``; every row and other column stays.

    Adds ``removed_lines``, their number.  A null text stays null; a text
    that loses all its lines becomes empty.  Rows equal in doc_id and text
    are one document and keep the same lines.
    """
    cuts = (repeated_lines(documents, similarity, min_chars).distinct().groupBy("doc_id", "text_hash")
            .agg(F.collect_list("line_no").alias("__cut"))
            .select(F.col("doc_id").alias("__cut_id"), F.col("text_hash").alias("__cut_hash"), "__cut"))
    lines = F.split("text", "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__cut"))
    text = F.when(F.col("__cut").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("__lines", i)), "\n"))
    joined = documents.join(cuts, documents["doc_id"].cast("long").eqNullSafe(cuts["__cut_id"])
                            & (F.xxhash64(documents["text"]) == cuts["__cut_hash"]), "left")
    others = [text.alias("text") if c == "text" else F.col(c) for c in documents.columns if c != "removed_lines"]
    return (joined.withColumn("__lines", F.when(F.col("__cut").isNotNull(), lines))
            .select(*others, F.greatest(F.size("__cut"), F.lit(0)).alias("removed_lines")))
