"""Quality scores by compression: which of two Zstandard dictionaries fits a text better.

One dictionary is built from good labelled text, one from bad.  A text is
compressed with either; the difference of the sizes, divided by their sum, is
turned into a probability by a logistic curve fitted on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.storage import hashed_share

# Texts are compressed in blocks, so that the dictionary counts throughout a long text.
BLOCK = 1024
DICTIONARY_BYTES = 110 << 10
# Bounds of the labelled sample: documents of each label, and blocks taken from each (about 20 MB in all).
SAMPLE_DOCUMENTS = 2400
SAMPLE_BLOCKS = 4


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve ``1 / (1 + exp(-(slope * difference + bias)))``."""

    bad: bytes
    good: bytes
    slope: float
    bias: float


class SizeDifference:
    """The normalised difference of a text's sizes under the bad and the good dictionary, from -1 to 1."""

    def __init__(self, bad: bytes, good: bytes):
        self.compressors = []
        for data in (bad, good):
            known = zstandard.ZstdCompressionDict(data) if data else None
            if known:
                known.precompute_compress(level=3)
            self.compressors.append(zstandard.ZstdCompressor(
                level=3, dict_data=known, write_checksum=False, write_content_size=False, write_dict_id=False))

    def __call__(self, text: str | None) -> float:
        data = (text or "").encode()
        bad, good = (sum(len(c.compress(data[i:i + BLOCK])) for i in range(0, len(data), BLOCK))
                     for c in self.compressors)
        return (bad - good) / max(1, bad + good)


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; few samples serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and bias of a logistic curve, by Newton's method with a slight pull to zero."""
    features, weights = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        pull = np.array([1e-3, 1e-3])
        hessian = features.T @ (features * (p * (1 - p))[:, None]) + np.diag(pull)
        step = np.linalg.solve(hessian, features.T @ (y - p) - pull * weights)
        weights += np.clip(step, -20, 20)
    return float(weights[0]), float(weights[1])


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Learn from ``labelled`` (doc_id, text, label 0 or 1); rows with a null take no part.

    Of each label, the ``SAMPLE_DOCUMENTS`` documents with the smallest
    hashed doc_id are used: two thirds for the dictionaries, the rest for the
    curve.  Without any sample the score is 0.5 throughout.
    """
    rows = labelled.where("label is not null and text is not null and doc_id is not null")
    counts = {int(r["label"]): r["count"] for r in rows.groupBy("label").count().collect()}
    ids = None
    for label in (0, 1):
        near = hashed_share(F.col("doc_id"), SAMPLE_DOCUMENTS, counts.get(label, 0))
        some = (rows.where((F.col("label") == label) & near).select("doc_id", F.xxhash64("doc_id").alias("at"))
                .orderBy("at").limit(SAMPLE_DOCUMENTS))
        ids = some if ids is None else ids.unionByName(some)
    step = F.greatest(F.octet_length("text") / SAMPLE_BLOCKS, F.lit(BLOCK))
    data = F.col("text").cast("binary")
    blocks = F.array(*[F.substring(data, (step * i + 1).cast("int"), F.lit(BLOCK)) for i in range(SAMPLE_BLOCKS)])
    sample = (rows.join(F.broadcast(ids), "doc_id").select("at", "label", blocks.alias("blocks")).orderBy("at").collect())
    texts: dict[int, list[list[bytes]]] = {0: [], 1: []}
    for row in sample:
        texts[int(row.label)].append([bytes(b) for b in row.blocks if b])
    split = {k: -(-2 * len(v) // 3) for k, v in texts.items()}
    bad, good = (_dictionary([b for t in texts[k][:split[k]] for b in t]) for k in (0, 1))
    difference = SizeDifference(bad, good)
    held = [(difference(b"".join(t).decode(errors="replace")), k) for k in (0, 1) for t in texts[k][split[k]:]]
    if not held:
        return QualityModel(bad, good, 0.0, 0.0)
    x, y = np.array(held, float).T
    share = counts.get(1, 0) / max(1, counts.get(0, 0) + counts.get(1, 0))
    slope, bias = _logistic(x, y)
    if 0 < share < 1 and 0 < y.mean() < 1:  # the sample holds the labels in equal parts, the corpus doesn't
        bias += np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))
    return QualityModel(bad, good, slope, float(bias))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        difference = SizeDifference(m.bad, m.good)
        for batch in batches:
            x = np.array([difference(t.as_py()) for t in batch["text"]], float)
            scores = 1 / (1 + np.exp(-np.clip(m.slope * x + m.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, score double")


def drop_poor(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``documents`` scored ``threshold`` or more, as they are; rows without a doc_id are kept."""
    poor = score_quality(documents, model).where(F.col("score") < threshold).select(F.col("doc_id").alias("__poor_id"))
    return documents.join(poor, documents["doc_id"] == poor["__poor_id"], "left_anti")
