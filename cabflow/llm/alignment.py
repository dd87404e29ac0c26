"""Alignment of two tokenizers: the places of a text where tokens of both end.

Between two such places lies a group, some tokens of either that cover the
same bytes.  Long texts are read in byte ranges.  A range gives a fragment:
tokens up to its first common end (an open prefix), closed groups, and tokens
after its last common end (an open suffix).  Fragments compose, however they
are bracketed, so those of a long text are joined in a tree of Spark tasks.
Closed groups stay where they are; only open ends travel up the tree.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.encoding import TextEncoder, WordMemo, free_memory, in_slices
from cabflow.llm.storage import written

# Bytes of a text that one fragment covers, and fragments that a task of the tree joins.
RANGE = 1 << 16
FAN_IN = 8

# Neither tokenizer has a token that goes on from a letter or digit over a space.
_CUT = re.compile(rb"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
# Around other spaces, pieces may hold several.
_UNCUT = r"  | $|[\x00\x{2581}]"

GROUPS = "doc_id long, row long, part long, nth int, a binary, a_last binary, b binary, b_last binary"
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("part", pa.int64()), ("nth", pa.int32()),
                     ("a", pa.binary()), ("a_last", pa.binary()), ("b", pa.binary()), ("b_last", pa.binary())])


def byte_level_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_pieces(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default the one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class TokenPair:
    """A byte-level tokenizer (a) and a piece tokenizer (b), with the bytes of every token."""

    def __init__(self, vocabulary: str, pieces: bytes):
        self.encoder = TextEncoder(vocabulary)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        byte_of = byte_level_characters()
        names = {i: t for t, i in self.encoder.whole.get_vocab(with_added_tokens=True).items()}
        self.a_bytes = [bytes(byte_of.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)]
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode()
                        for i, n in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        by_word = not any("▁" in n.lstrip("▁") for n in names)
        self.known = WordMemo(self._learn) if by_word else None

    def _learn(self, words: list[str]) -> list[bytes]:
        # The tokenizer adds the space before a word itself.
        return [np.array(ids, "<u4").tobytes() for ids in self.pieces.encode([w[1:] for w in words], num_threads=1)]

    def _pieces_of(self, spaced: pa.Array) -> list[np.ndarray]:
        uncut = pc.match_substring_regex(spaced, _UNCUT) if self.known else pa.array([True] * len(spaced))
        # An empty text becomes a lone space, which has no pieces once that is taken off.
        data, starts = self.known(pc.if_else(uncut, " ", spaced)) if self.known else (np.empty(0, np.uint8), np.zeros(len(spaced) + 1, int))
        ids, starts = data.view("<u4"), (starts // 4).tolist()
        return [np.array(self.pieces.encode(spaced[i].as_py()[1:], num_threads=1), "<u4") if alone else ids[starts[i]:starts[i + 1]]
                for i, alone in enumerate(uncut.to_pylist())]

    def encode(self, spaced: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of both for texts that begin with the added space; None where the tokens don't spell the text."""
        for text, a, b in zip(spaced, self.encoder.encode(spaced), self._pieces_of(spaced)):
            data = text.as_buffer().to_pybytes()
            spelled = (b"".join(map(names.__getitem__, ids.tolist())) for names, ids in ((self.a_bytes, a), (self.b_bytes, b)))
            yield (a, b) if all(s == data for s in spelled) else None


@lru_cache(maxsize=1)
def worker_pair(vocabulary: str, pieces: bytes) -> TokenPair:
    """The tokenizers of this Python worker, kept from task to task."""
    return TokenPair(vocabulary, pieces)


def forget_tokenizers() -> None:
    """Free this worker's tokenizers before a task that only reads ids."""
    if worker_pair.cache_info().currsize:
        worker_pair.cache_clear()
        free_memory()


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of either, whether one of the other ends in the same place; places ascend."""
    marks = []
    for own, other in ((a_ends, b_ends), (b_ends, a_ends)):
        at = np.minimum(np.searchsorted(other, own), max(0, len(other) - 1))
        marks.append(other[at] == own if len(other) else np.zeros(len(own), bool))
    return marks[0], marks[1]


def _groups(place: tuple, a: np.ndarray, a_last: np.ndarray, b: np.ndarray, b_last: np.ndarray) -> tuple:
    """A row of ``GROUPS``: ids as unsigned 32-bit integers, and a bit for each token that ends a group."""
    return *place, a.astype("<u4").tobytes(), np.packbits(a_last).tobytes(), b.astype("<u4").tobytes(), np.packbits(b_last).tobytes()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def byte_ranges(data: bytes, size: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, low, high, end) of every range: to tokenize ``low`` to ``high`` as in the whole text, read ``start`` to ``end``."""
    edges = np.array([0, *(m.start() for m in _CUT.finditer(data)), len(data)])
    for low in range(0, len(data), size):
        high = min(low + size, len(data))
        yield (int(edges[np.searchsorted(edges, low, "right") - 1]), low, high, int(edges[np.searchsorted(edges, high)]))


def align_short(documents: DataFrame, vocabulary: str, pieces: bytes) -> DataFrame:
    """``GROUPS`` of texts that are read whole, one row each."""
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for first, texts in in_slices(batch["text"], 1 << 20):
                pair, rows = worker_pair(*shared.value), []
                spaced = pc.binary_join_element_wise(space, texts, nothing)
                for doc_id, text, found in zip(ids[first:], texts, pair.encode(spaced)):
                    a, b = found if found and len(text.as_buffer()) else (np.empty(0, int), np.empty(0, int))
                    marks = common_ends(np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b]))
                    rows.append(_groups((doc_id, None, 0, 0), a, marks[0], b, marks[1]))
                yield _batch(rows, _SCHEMA)

    return documents.select("doc_id", "text").mapInArrow(align, GROUPS)


def align_long(documents: DataFrame, vocabulary: str, pieces: bytes, size: int) -> DataFrame:
    """``GROUPS`` of long texts, several rows each in the order of ``part`` and ``nth``; ranges are spread over tasks."""
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, pieces))
    rows = written(documents.withColumn("row", F.monotonically_increasing_id()), "long-texts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*[(c, pa.int64()) for c in ("row", "doc_id", "part", "low", "high")], ("text", pa.string())])
        for batch in batches:
            for i in range(batch.num_rows):
                data = b" " + batch["text"][i].as_py().encode()
                for part, (start, low, high, end) in enumerate(byte_ranges(data, size)):
                    yield pa.RecordBatch.from_pylist([{
                        "row": batch["row"][i].as_py(), "doc_id": batch["doc_id"][i].as_py(), "part": part,
                        "low": low - start, "high": high - start, "text": data[start:end].decode()}], schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*_SCHEMA, ("ended", pa.bool_()), *[(c, pa.binary()) for c in ("a0", "b0", "a1", "b1")]])
        for batch in batches:
            for r in (x for i in range(batch.num_rows) for x in batch.slice(i, 1).to_pylist()):
                pair, place = worker_pair(*shared.value), (r["doc_id"], r["row"], r["part"], 1)
                found = next(pair.encode(pa.array([r["text"]], pa.large_string())))
                if not found:  # a null instead of open ends
                    yield _batch([(*place, None, None, None, None, False, None, None, None, None)], schema)
                    continue
                tokens, ends = [], []
                for ids, sizes in zip(found, (pair.a_sizes, pair.b_sizes)):
                    at = np.cumsum(sizes[ids])
                    own = (at > r["low"]) & (at <= r["high"])
                    tokens.append(ids[own])
                    ends.append(at[own])
                marks = common_ends(*ends)
                closed, outside = [], []
                for ids, last in zip(tokens, marks):
                    common = np.flatnonzero(last)
                    first, final = (common[0] + 1, common[-1] + 1) if len(common) else (len(ids), len(ids))
                    closed += [ids[first:final], last[first:final]]
                    outside.append((ids[:first].astype("<u4").tobytes(), ids[final:].astype("<u4").tobytes()))
                (a0, a1), (b0, b1) = outside
                yield _batch([(*_groups(place, *closed), bool(marks[0].any()), a0, b0, a1, b1)], schema)

    ranges = rows.mapInArrow(cut, "row long, doc_id long, part long, low long, high long, text string")
    fragments = written(ranges.repartition("row", "part").mapInArrow(
        align, GROUPS + ", ended boolean, a0 binary, b0 binary, a1 binary, b1 binary"), "fragments")
    odd = fragments.where("a0 is null").select("row").distinct()
    spelled = fragments.join(odd, "row", "left_anti")
    groups = [spelled.select(_SCHEMA.names), odd.join(rows, "row").select(
        "doc_id", "row", F.lit(0).cast("long").alias("part"), F.lit(0).alias("nth"), *[F.lit(b"").alias(c) for c in _SCHEMA.names[4:]])]
    ends = spelled.select("row", "doc_id", "part", F.col("part").alias("at"), "ended", "a0", "b0", "a1", "b1")
    parts = fragments.agg(F.max("part")).first()[0] or 0
    while True:
        joined = written(ends.groupBy("row", F.floor(F.col("at") / FAN_IN).alias("above")).applyInArrow(
            compose, "row long, doc_id long, part long, at long, ended boolean, a0 binary, b0 binary, a1 binary, b1 binary, closed boolean"),
            "open-ends")
        groups.append(joined.where("closed").mapInArrow(_bridges, GROUPS))
        ends, parts = joined.where("not closed").drop("closed"), parts // FAN_IN
        if not parts:
            break
    # What stands before the first common end of the whole text is its first group.
    groups.append(ends.where("octet_length(a0) > 0").mapInArrow(_bridges, GROUPS))
    whole = groups[0]
    for more in groups[1:]:
        whole = whole.unionByName(more)
    return whole


def compose(key: tuple, table: pa.Table) -> pa.Table:
    """Join neighbouring fragments of a text: one fragment, and the groups that close between them (``closed``).

    A fragment without a common end has all its tokens in its prefix.  ``part`` is where the prefix ends.
    """
    done, out = None, []
    for x in sorted(table.to_pylist(), key=lambda r: r["at"]):
        if done is None:
            done = x
        elif not done["ended"]:
            done = x | {"a0": done["a0"] + x["a0"], "b0": done["b0"] + x["b0"]}
        elif not x["ended"]:
            done |= {"a1": done["a1"] + x["a0"], "b1": done["b1"] + x["b0"]}
        else:
            out.append(x | {"a0": done["a1"] + x["a0"], "b0": done["b1"] + x["b0"], "closed": True})
            done |= {"a1": x["a1"], "b1": x["b1"]}
    out.append(done | {"closed": False})
    schema = pa.schema([*[(c, pa.int64()) for c in ("row", "doc_id", "part", "at")], ("ended", pa.bool_()),
                        *[(c, pa.binary()) for c in ("a0", "b0", "a1", "b1")], ("closed", pa.bool_())])
    return pa.Table.from_pylist([r | {"at": key[1].as_py()} for r in out], schema)


def _bridges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A single group from each prefix; it stands before the closed groups of its part."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            a, b = np.frombuffer(r["a0"], "<u4"), np.frombuffer(r["b0"], "<u4")
            rows.append(_groups((r["doc_id"], r["row"], r["part"], 0), a, np.arange(len(a)) == len(a) - 1, b, np.arange(len(b)) == len(b) - 1))
        yield _batch(rows, _SCHEMA)


def align_tokens(documents: DataFrame, vocabulary: str, pieces: bytes, size: int = RANGE) -> DataFrame:
    """Groups of tokens of two tokenizers for every row of ``documents`` (doc_id, text).

    Columns: ``doc_id``; ``row``, which tells long texts apart (null for others); ``part`` and ``nth``, the order
    of a long text's rows; ``a`` and ``b``, token ids; ``a_last`` and ``b_last``, a bit for each token that ends a
    group.  A null or empty text, or one that the tokens don't spell, has one row without tokens.  Repeated rows
    and doc_ids stay separate; other columns are dropped.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    long = F.coalesce(F.octet_length("text"), F.lit(0)) > size
    return written(align_short(texts.where(~long), vocabulary, pieces).unionByName(
        align_long(texts.where(long), vocabulary, pieces, size)), "aligned-tokens")


def _read(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    a, b = (np.frombuffer(batch[c][i].as_buffer(), "<u4").astype(np.int64) for c in "ab")
    a_last, b_last = (np.unpackbits(np.frombuffer(batch[c][i].as_buffer(), np.uint8), count=len(ids)).astype(bool)
                      for c, ids in (("a_last", a), ("b_last", b)))
    return a, a_last, b, b_last


def linked_pairs(groups: DataFrame) -> DataFrame:
    """How often tokens ``a`` and ``b`` end together, over all texts; ``pair`` is a * 2^32 + b."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_tokenizers()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                found = [_read(batch, i) for i in range(start, min(start + 512, batch.num_rows))]
                pairs, times = np.unique(np.concatenate([(a[x] << 32) + b[y] for a, x, b, y in found]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pairs, times], ["pair", "times"])

    return groups.select("a", "a_last", "b", "b_last").mapInArrow(count, "pair long, times long").groupBy("pair").agg(
        F.sum("times").alias("times"))


def _numbers(count: int, ends: str) -> list[bytes]:
    return [f"{i}{end}".encode() for i in range(count) for end in ends]


def alignment_report(groups: DataFrame) -> DataFrame:
    """One row per document of ``align_tokens``.

    Columns: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` (tokens that end together); ``n_best``, links
    that are their b token's most frequent ones in the corpus; ``count_sum``, the sum of the links' frequencies; and
    ``groups_sha256`` of all groups as ``a,a|b;a|b,b``.

    Of two tokens that end together one ends with the other's bytes, so the table of pairs is bounded by the
    vocabularies (under a million pairs for two of 50,000 tokens) and is broadcast.
    """
    table = linked_pairs(groups).orderBy("pair").toArrow()
    pairs, times = table["pair"].to_numpy(), table["times"].to_numpy()
    tokens, of = np.unique(pairs & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(tokens), np.int64)
    np.maximum.at(highest, of, times)
    shared = groups.sparkSession.sparkContext.broadcast((pairs, times, times == highest[of]))
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in counts], ("groups_sha256", pa.string())])

    def spell(a: np.ndarray, a_last: np.ndarray, b: np.ndarray, b_last: np.ndarray, names: pa.Array, shift: int) -> memoryview:
        a_ends, b_ends = np.append(0, np.flatnonzero(a_last) + 1), np.append(0, np.flatnonzero(b_last) + 1)
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + b_ends[np.cumsum(a_last) - a_last]] = a * 2 + a_last
        codes[np.arange(len(b)) + a_ends[np.cumsum(b_last) - b_last + 1]] = shift + b * 2 + b_last
        return memoryview(names.take(pa.array(codes)).buffers()[2])[:-1]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_tokenizers()
        pairs, times, best = shared.value
        names, shift, total, before, out = None, 0, None, None, []
        for batch in batches:
            for i, (doc_id, row) in enumerate(zip(batch["doc_id"].to_pylist(), batch["row"].to_pylist())):
                if total is None or row is None or row != before:
                    if total:
                        out.append((*total, digest.hexdigest() if total[1] else ""))
                    total, digest, before = [doc_id, *[0] * 6], hashlib.sha256(), row
                a, a_last, b, b_last = _read(batch, i)
                if len(a):
                    if names is None or max(a.max() * 2 + 1, 0) >= shift or shift + b.max() * 2 + 1 >= len(names):
                        sizes = [1 << int(x.max()).bit_length() for x in (a, b)]
                        sizes = [max(sizes[0], shift // 2), max(sizes[1], (len(names) - shift) // 2 if names else 0)]
                        names, shift = pa.array(_numbers(sizes[0], ",|") + _numbers(sizes[1], ",;"), pa.large_binary()), 2 * sizes[0]
                    link = np.searchsorted(pairs, (a[a_last] << 32) + b[b_last])
                    new = [len(a), len(b), len(link), len(link), int(best[link].sum()), int(times[link].sum())]
                    digest.update(b";" if total[1] else b"")
                    digest.update(spell(a, a_last, b, b_last, names, shift))
                    total[1:] = [x + y for x, y in zip(total[1:], new)]
            if out:
                yield _batch(out, schema)
                out = []
        if total:
            yield _batch([(*total, digest.hexdigest() if total[1] else "")], schema)

    result = "doc_id long, " + ", ".join(f"{c} long" for c in counts) + ", groups_sha256 string"
    long = groups.where("row is not null").repartition("row").sortWithinPartitions("row", "part", "nth")
    return groups.where("row is null").mapInArrow(fold, result).unionByName(long.mapInArrow(fold, result))
