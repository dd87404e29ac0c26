"""Alignments against the libraries' own tokens of whole texts; the texts are made up for the test."""

import hashlib
import os
from collections import Counter, defaultdict
from random import Random

import pytest
import sentencepiece

from cabflow.llm.alignment import align_tokens, alignment_report, byte_level_characters, read_pieces
from tests.llm.conftest import ODD_TEXTS
from tests.llm.test_token_files import library


def groups_of(vocabulary, texts):
    """Each text's groups as lists of (a ids, b ids)."""
    a_library = library(vocabulary)
    b_library = sentencepiece.SentencePieceProcessor(model_proto=read_pieces())
    byte_of = byte_level_characters()
    for text in texts:
        data = (" " + (text or "")).encode()
        sides = []
        for ids, name in ((a_library.encode(data.decode(), add_special_tokens=False).ids,
                           lambda i: bytes(byte_of[c] for c in a_library.id_to_token(i))),
                          (b_library.encode(text or ""), lambda i: bytes([int(b_library.id_to_piece(i)[3:5], 16)]) if b_library.is_byte(i)
                           else b_library.id_to_piece(i).replace("▁", " ").encode())):
            spelled, ends = b"", []
            for i in ids:
                spelled += name(i)
                ends.append((len(spelled), i))
            sides.append((spelled, ends))
        if not text or any(s != data for s, _ in sides):
            yield []
            continue
        found, own = [], ([], [])
        for end in sorted({e for _, ends in sides for e, _ in ends}):
            for side, (_, ends) in zip(own, sides):
                side += [i for e, i in ends if e == end]
            if all(end in {e for e, _ in ends} for _, ends in sides):
                found.append(own)
                own = ([], [])
        yield found


@pytest.mark.parametrize("size", [7, 40, 1 << 16])
def test_groups_of_whole_texts(spark, vocabulary, size):
    if not os.path.exists(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")):
        pytest.skip("no piece tokenizer")
    random = Random(6)
    texts = [t if t is None or len(t) < 1000 else t[:600] for t in ODD_TEXTS]
    texts += ["a▁b", "</s> <0x41>", "中文 字符", " lead", "trail ", "same text twice", "same text twice", "\U0001f600 hm"]
    texts += ["".join(random.choices(["  ", " ", "ing", "tion", "Q", "7", ".", "\n", "é", "un"], k=random.randint(1, 40))) for _ in range(60)]
    want = list(groups_of(vocabulary, texts))
    count = Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    rows = spark.createDataFrame([(i if i % 9 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = alignment_report(align_tokens(rows.repartition(3), vocabulary, read_pieces(), size)).collect()
    expected = []
    for i, groups in enumerate(want):
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        expected.append((i if i % 9 else None, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                         sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
                         hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    order = lambda r: (r[0] is None, r[0] or 0, r[-1])
    assert sorted(map(tuple, got), key=order) == sorted(expected, key=order)


def test_no_documents(vocabulary, no_documents):
    assert alignment_report(align_tokens(no_documents, vocabulary, read_pieces())).count() == 0
