"""Encoding many texts with a ``tokenizers`` vocabulary inside Spark tasks."""

from __future__ import annotations

import ctypes
import gc
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Size of the words and ids that one Python worker remembers, and of the longest word among them.
MEMO_BYTES = 32 << 20
MEMO_WORD_BYTES = 64
# Words without punctuation that are remembered while new words are learned.
MEMO_PARTS = 1 << 17
# Parts that the library encodes in one call; it needs about a kilobyte for each meanwhile.
CALL_PARTS = 1 << 14

# Where a byte-level vocabulary always starts a new token; letters and digits stay together.
_PARTS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W_]+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
# Texts that can't be cut at every space: a run of white space goes on before and after one, a text
# ends in one, or a control character stands there that only some patterns count as white space.
_UNCUT = r"[\s\pZ\x0B\x{85}] (?:[\s\pZ\x0B\x{85}]|$)|[\x00\x1C-\x1F]"


def read_vocabulary(path: str | None = None) -> str:
    """The JSON text of a vocabulary file, by default the byte-level BPE in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def id_type(vocabulary: str) -> np.dtype:
    """The smallest little-endian unsigned type that holds every id of the vocabulary."""
    size = Tokenizer.from_str(vocabulary).get_vocab_size(with_added_tokens=True)
    return np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")


class WordMemo:
    """Remembers what ``learn`` returns for words, in Arrow arrays of bounded size.

    When they are full, words not met since the last time are forgotten.
    """

    def __init__(self, learn: Callable[[list[str]], list[bytes]]):
        self.learn = learn
        self._keep(pa.array([], pa.large_string()), pa.array([], pa.large_binary()))

    def _keep(self, words: pa.Array, learned: pa.Array) -> None:
        self.words, self.learned, self.met = words, learned, np.zeros(len(words), bool)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """What was learned for all words of ``texts`` (cut before every space), joined, and where each text starts in it."""
        words = pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")
        coded = words.flatten().dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.words)
        new = coded.dictionary.filter(place.is_null())
        known = pa.concat_arrays([self.learned, pa.array(self.learn(new.to_pylist()) if len(new) else [], pa.large_binary())])
        place = place.to_numpy(zero_copy_only=False)
        unknown = np.isnan(place) if place.dtype.kind == "f" else np.zeros(len(place), bool)
        place = np.where(unknown, len(self.words) + np.cumsum(unknown) - 1, place).astype(np.int64)
        joined = known.take(pa.array(place[coded.indices.to_numpy()]))
        self._remember(pa.concat_arrays([self.words, new]), known, place)
        _, ends, data = joined.buffers()
        ends = np.frombuffer(ends, np.int64, len(joined) + 1)
        return np.frombuffer(data or b"", np.uint8), ends[words.offsets.to_numpy() - words.offsets[0].as_py()]

    def _remember(self, words: pa.Array, learned: pa.Array, place: np.ndarray) -> None:
        met = np.append(self.met, np.zeros(len(words) - len(self.met), bool))
        met[place] = True
        if words.nbytes + learned.nbytes > MEMO_BYTES:
            stay = pa.array(met & (pc.binary_length(words).to_numpy() <= MEMO_WORD_BYTES))
            words, learned = words.filter(stay), learned.filter(stay)
            if words.nbytes + learned.nbytes > MEMO_BYTES // 2:
                words, learned = words[:0], learned[:0]
            self._keep(words, learned)
        else:
            self.words, self.learned, self.met = words, learned, met


class TextEncoder:
    """Encodes texts as the ``tokenizers`` library does, without special tokens.

    Special tokens' strings inside a text are ordinary text.  Under a
    byte-level vocabulary no token spans two words, so each distinct word of
    many texts is encoded once, and frequent words are remembered.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        spec = json.loads(vocabulary)
        split = spec.get("pre_tokenizer") or {}
        special = [t for t in spec.get("added_tokens", []) if t["special"] and not t["lstrip"] and not t["rstrip"]]
        self.dtype = id_type(vocabulary)
        self.whole = Tokenizer.from_str(vocabulary)
        self.whole.encode_special_tokens = True
        self.by_word = bool(
            special and spec.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space")
        )
        if self.by_word:
            self.separator, self.separator_id = special[0]["content"], special[0]["id"]
            # A byte-level token has one character for each byte.
            names = self.whole.get_vocab(with_added_tokens=True)
            self.sizes = np.zeros(max(names.values()) + 1, np.int64)
            self.sizes[list(names.values())] = list(map(len, names))
            self.known, self.parts = WordMemo(self._learn), {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text of a string array without nulls."""
        texts = texts.cast(pa.large_string())
        if not self.by_word:
            return [self._whole(t.as_py()) for t in texts]
        uncut = pc.or_(pc.match_substring(texts, self.separator), pc.match_substring_regex(texts, _UNCUT))
        data, starts = self.known(pc.if_else(uncut, "", texts))
        ids, starts = data.view(self.dtype), (starts // self.dtype.itemsize).tolist()
        return [self._whole(texts[i].as_py()) if alone else ids[starts[i]:starts[i + 1]]
                for i, alone in enumerate(uncut.to_pylist())]

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, self.dtype)

    def _learn(self, words: list[str]) -> list[bytes]:
        """Encode the parts of words that are new too, many in one call."""
        parts = list(map(_PARTS.findall, words))
        if len(self.parts) > MEMO_PARTS:
            self.parts.clear()
        new = set(chain.from_iterable(parts)).difference(self.parts)
        spaced = [part for part in new if part[0] == " " and not part.isspace()]
        for some in (spaced[i:i + CALL_PARTS] for i in range(0, len(spaced), CALL_PARTS)):
            self._learn_spaced(some)
        others = list(new.difference(self.parts))
        for some in (others[i:i + CALL_PARTS] for i in range(0, len(others), CALL_PARTS)):
            self._learn_separated(some)
        return [b"".join(map(self.parts.__getitem__, own)) for own in parts]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.whole.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _learn_spaced(self, parts: list[str]) -> None:
        """Parts that begin with a space start a new token wherever they stand; the tokens' sizes tell where they end."""
        ids = self._ids("".join(parts))
        ends = np.cumsum(pc.binary_length(pa.array(parts, pa.large_string())).to_numpy())
        token_ends = np.cumsum(self.sizes[ids])
        at = np.searchsorted(token_ends, ends)
        if token_ends[-1] == ends[-1] and (token_ends[at] == ends).all():  # else they are learned apart
            self._remember(parts, ids, at + 1, 0)

    def _learn_separated(self, parts: list[str]) -> None:
        """Any parts, kept apart by a special token."""
        self.whole.encode_special_tokens = False
        ids = self._ids(self.separator.join(parts))
        self.whole.encode_special_tokens = True
        self._remember(parts, ids, np.append(np.flatnonzero(ids == self.separator_id), len(ids)), 1)

    def _remember(self, parts: list[str], ids: np.ndarray, ends: np.ndarray, between: int) -> None:
        """Keep the ids of ``parts``, which end at ``ends`` and have ``between`` ids between them."""
        step, raw = self.dtype.itemsize, ids.tobytes()
        starts = [0, *((ends[:-1] + between) * step).tolist()]
        self.parts.update((part, raw[start:end]) for part, start, end in zip(parts, starts, (ends * step).tolist()))


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return TextEncoder(vocabulary)


def in_slices(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Runs of ``texts`` (null: empty) of about ``size`` bytes, or one longer text, with the index of their first."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends, first = np.cumsum(pc.binary_length(texts).to_numpy()), 0
    while first < len(texts):
        last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, "right"))
        last = max(first + 1, last)
        yield first, texts.slice(first, last - first)
        first = last
    pa.default_memory_pool().release_unused()  # workers that wait for a task keep what they hold


def free_memory() -> None:
    """Give what this Python worker no longer refers to back to the system, as Spark keeps workers for later stages."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries need it
    if trim:
        trim(0)
