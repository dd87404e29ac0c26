"""Token-id files: flat unsigned integers plus 64-bit document offsets.

A corpus is a set of shards in ascending document order.  A shard is three
flat little-endian files that can be memory-mapped:

* ``<shard>.ids``: the ids of its documents one after another, as unsigned
  16-bit integers, or 32-bit ones where the vocabulary needs them;
* ``<shard>.offsets``: where each document starts in the shard, and the end
  (documents + 1 unsigned 64-bit integers);
* ``<shard>.documents``: the document ids (signed 64-bit integers; the
  smallest one stands for a null id).

The shard table holds each shard's place in the whole corpus, the prefix sums
of the shards' sizes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabflow.llm.encoding import id_type, in_slices, worker_encoder
from cabflow.llm.storage import open_output, open_random_access, written
from cabflow.session import run_folder

NULL_ID = np.iinfo(np.int64).min

SHARDS = "shard string, first_id long, documents long, tokens long"


def write_token_files(documents: DataFrame, vocabulary: str, end_id: int | None = None,
                      folder: str | None = None) -> DataFrame:
    """Encode ``documents`` (doc_id, text; null text: empty) and write their shards below ``folder``.

    Returns one row per shard: ``shard`` (its files' common path),
    ``documents``, ``tokens``, and ``first_document`` and ``first_token``, its
    place in the corpus.  ``end_id`` is appended to every document.  Rows are
    ranged over tasks by doc_id (one shuffle of the texts) and each task
    writes its shard as a stream.  A task that runs again writes new files;
    only those in the table count.  Rows that share a doc_id stay separate
    documents, ordered by text.  An empty table gives no shard.
    """
    spark = documents.sparkSession
    folder = folder or run_folder(spark, "token-files")
    shared = spark.sparkContext.broadcast(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if encoder is None:
                encoder, shard = worker_encoder(shared.value), f"{folder}/{uuid.uuid4().hex}"
                tail = np.array([] if end_id is None else [end_id], encoder.dtype).tobytes()
                ids, places, names = (open_output(f"{shard}.{x}") for x in ("ids", "offsets", "documents"))
                places.write(np.zeros(1, "<u8").tobytes())
                first, count, end = batch["doc_id"][0].as_py(), 0, 0
            names.write(batch["doc_id"].fill_null(NULL_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            for _, texts in in_slices(batch["text"]):
                encoded = [e.tobytes() + tail for e in encoder.encode(texts)]
                ends = end + np.cumsum([len(e) // encoder.dtype.itemsize for e in encoded])
                ids.write(b"".join(encoded))
                places.write(ends.astype("<u8").tobytes())
                count, end = count + len(texts), int(ends[-1])
        if encoder is not None:
            for f in (ids, places, names):
                f.close()
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "first_id": first, "documents": count, "tokens": end}],
                pa.schema([("shard", pa.string()), ("first_id", pa.int64()), ("documents", pa.int64()),
                           ("tokens", pa.int64())]))

    ordered = (documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    shards = sorted(written(ordered.mapInArrow(write, SHARDS), "token-shards").collect(),
                    key=lambda s: NULL_ID if s.first_id is None else s.first_id)
    before = accumulate(shards, lambda a, s: (a[0] + s.documents, a[1] + s.tokens), initial=(0, 0))
    return spark.createDataFrame(
        [(s.shard, s.documents, s.tokens, *b) for s, b in zip(shards, before)],
        "shard string, documents long, tokens long, first_document long, first_token long")


def read_token_files(shards: DataFrame, vocabulary: str) -> DataFrame:
    """The documents of ``shards``: doc_id, ``start`` in the corpus and ``token_ids`` (binary, unsigned 32-bit).

    Files are memory-mapped where the storage allows, so a task holds only
    the documents of one output batch.
    """
    dtype = id_type(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with open_random_access(f"{shard['shard']}.offsets") as f:
                offsets = np.frombuffer(f.read_buffer(), "<u8").astype(np.int64)
            with open_random_access(f"{shard['shard']}.documents") as f:
                names = np.frombuffer(f.read_buffer(), "<i8")
            with open_random_access(f"{shard['shard']}.ids") as f:
                first = 0
                while first < len(names):  # about a million ids at a time
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 20), "right")) - 1)
                    last = min(last, len(names))
                    f.seek(int(offsets[first]) * dtype.itemsize)
                    ids = np.frombuffer(f.read_buffer(int(offsets[last] - offsets[first]) * dtype.itemsize), dtype)
                    data = pa.py_buffer(ids.astype("<u4"))
                    places = pa.py_buffer(((offsets[first:last + 1] - offsets[first]) * 4).astype("<i8"))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(names[first:last], mask=names[first:last] == NULL_ID),
                        pa.array(offsets[first:last] + shard["first_token"]),
                        pa.Array.from_buffers(pa.large_binary(), last - first, [None, places, data]).cast(pa.binary()),
                    ], ["doc_id", "start", "token_ids"])
                    first = last

    return shards.select("shard", "first_token").mapInArrow(read, "doc_id long, start long, token_ids binary")
