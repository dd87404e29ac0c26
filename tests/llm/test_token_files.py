"""Token files against the tokenizers library, as an exact round trip."""

from collections import Counter
from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cabflow.llm.encoding import TextEncoder
from cabflow.llm.packing import best_fit, pack, sequences_of, token_pieces
from cabflow.llm.token_files import read_token_files, write_token_files
from tests.llm.conftest import ODD_TEXTS


@lru_cache(maxsize=1)
def library(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_ids(vocabulary, text):
    return library(vocabulary).encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_library(vocabulary):
    random = Random(1)
    texts = [t or "" for t in ODD_TEXTS] * 2
    texts += ["".join(random.choices(" \n\t\x0b\r\x85\xa0\u2003\u3000\x1cab.,'s1½é", k=random.randint(1, 12))) for _ in range(5000)]
    for text, ids in zip(texts, TextEncoder(vocabulary).encode(pa.array(texts)), strict=True):
        assert ids.tolist() == library_ids(vocabulary, text)


def test_files_hold_all_documents_in_order(vocabulary, odd_documents):
    shards = write_token_files(odd_documents, vocabulary, end_id=2)
    rows = sorted(read_token_files(shards, vocabulary).collect(), key=lambda r: r.start)
    want = sorted(odd_documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    start = 0
    for got, row in zip(rows, want, strict=True):
        ids = np.frombuffer(got.token_ids, "<u4").tolist()
        assert (got.doc_id, got.start, ids) == (row.doc_id, start, library_ids(vocabulary, row.text) + [2])
        start += len(ids)


def test_no_documents(vocabulary, no_documents):
    assert read_token_files(write_token_files(no_documents, vocabulary, 2), vocabulary).count() == 0
    assert pack(token_pieces(no_documents, vocabulary, 0)).count() == 0


def test_packed_sequences_hold_every_token(vocabulary, odd_documents):
    capacity = 64
    packed = pack(token_pieces(odd_documents, vocabulary, 0, capacity), capacity)
    sequences = sequences_of(packed).collect()
    pieces = packed.collect()
    tokens = Counter()
    for s in sequences:
        ids = np.frombuffer(s.tokens, "<u2").tolist()
        end = 0
        for p in s.pieces:
            assert p.offset == end
            end += p.length
        assert end == len(ids) <= capacity
        tokens.update(ids)
    want = Counter()
    for row in odd_documents.collect():
        want.update(library_ids(vocabulary, row.text) + [0])
    assert tokens == want
    assert all(p.length == capacity or p.piece == 0 for p in pieces)


def test_best_fit_fills_sequences():
    random = np.random.default_rng(5)
    counts = Counter(random.integers(1, 101, 5000).tolist())
    runs = best_fit(counts, 100)
    filled = Counter()
    for length, _, pieces, first, offset, each in runs:
        for i in range(pieces):
            assert filled[first + i // each] == offset + i % each * length
            filled[first + i // each] += length
    assert max(filled.values()) <= 100
    total = sum(k * v for k, v in counts.items())
    assert sum(filled.values()) == total
    assert len(filled) <= 1.02 * -(-total // 100)
