"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

Subwords are runs of three and four bytes, lower-cased in ASCII and hashed
into a table of embeddings.  Embeddings and softmax are trained together by
stochastic gradient descent; afterwards they fold into one table of class
scores per subword, so scoring is one lookup per subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.storage import hashed_share

BUCKETS = 1 << 14
DIMENSIONS = 16
# Bounds of the training sample: documents, and characters taken from the middle of each.
SAMPLE_DOCUMENTS = 4000
SAMPLE_CHARACTERS = 600
PRECISION = 0.98

UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether any character is a letter; numbers such as a half or a superscript two are not."""
    return any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """Class scores per subword, a temperature and the probability below which a prediction is unsure."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float


def subwords(text: str) -> np.ndarray:
    """Hashed subwords of a text, repeats included; a text of under three bytes is one."""
    b = np.frombuffer(f" {text} ".encode().lower(), np.uint8).astype(np.uint32)
    three = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35))
    four = three[:-1] * np.uint32(0x27D4EB2F) + b[3:]
    h = np.concatenate([three, four])
    return ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - 14)).astype(np.int64)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_language(labelled: DataFrame, epochs: int = 6, rate: float = 2.0) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows with a null, or without a letter, take no part.

    The ``SAMPLE_DOCUMENTS`` documents with the smallest hashed doc_id are
    used, four fifths for training and the rest for calibration: the
    temperature that fits their probabilities best, and the smallest
    probability from which predictions reach ``PRECISION``.
    """
    from_char = F.greatest(F.floor((F.char_length("text") - SAMPLE_CHARACTERS) / 2), F.lit(0)).cast("int") + 1
    usable = labelled.where("lang is not null and text is not null")
    rows = (usable.where(hashed_share(F.col("doc_id"), SAMPLE_DOCUMENTS, usable.count()))
            .withColumn("at", F.xxhash64("doc_id"))
            .select("at", "lang", F.substring(F.col("text"), from_char, F.lit(SAMPLE_CHARACTERS)).alias("text"))
            .orderBy("at", "text").limit(SAMPLE_DOCUMENTS).collect())
    rows = [r for r in rows if has_letter(r.text)]
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 1.0)
    x, y = [subwords(r.text) for r in rows], np.array([languages.index(r.lang) for r in rows])
    random = np.random.default_rng(0)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    train = np.arange(len(rows)) < max(1, len(rows) * 4 // 5)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(np.flatnonzero(train)):
            average = embeddings[x[i]].mean(0)
            error = _softmax(average @ weights + bias)
            error[y[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(average, error)
            bias -= 0.01 * step * error
            np.subtract.at(embeddings, x[i], step / len(x[i]) * back)
    table = (embeddings @ weights).astype(np.float32)
    rest = np.flatnonzero(~train) if (~train).any() else np.flatnonzero(train)
    logits = np.array([table[x[i]].mean(0) + bias for i in rest])
    temperatures = np.geomspace(0.1, 10, 41)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(rest)), y[rest]] + 1e-12).mean() for t in temperatures]
    temperature = float(temperatures[int(np.argmin(loss))])
    best = _softmax(logits / temperature)
    sure, right = best.max(1), best.argmax(1) == y[rest]
    order = np.argsort(-sure)
    good = np.flatnonzero(np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= PRECISION)
    return LanguageModel(languages, table, bias, temperature, float(sure[order][good[-1]]) if len(good) else 1.0)


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (its probability) and ``sure`` of every row.

    A text that is null or has no letter is ``und`` with score 0.  ``sure``
    is false where the probability lies below the calibrated limit.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(text: str | None) -> tuple[str, float]:
        m = shared.value
        if not m.languages or not text or not has_letter(text):
            return UNKNOWN, 0.0
        total, count = np.zeros(len(m.languages)), 0
        for start in range(0, len(text), 1 << 20):
            own = subwords(text[start:start + (1 << 20)])
            total += m.table[own].sum(0, dtype=float)
            count += len(own)
        p = _softmax((total / count + m.bias) / m.temperature)
        return m.languages[int(p.argmax())], float(p.max())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(t.as_py()) for t in batch["text"]]
            names, scores = [f[0] for f in found], np.array([f[1] for f in found], float)
            sure = (scores >= shared.value.reject_below) & np.array([n != UNKNOWN for n in names], bool)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores), pa.array(sure)],
                ["doc_id", "lang_pred", "score", "sure"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, lang_pred string, score double, sure boolean")
