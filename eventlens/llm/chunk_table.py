"""Tokenizer results for repeated chunks of text, looked up in numpy.

Running text repeats its words, so most of a tokenizer's work can be looked up.
Texts are cut only where byte-pair tokenizers cut anyway: before a single ASCII
white-space character that no other white space touches, no-break and other wide
spaces included, and before a punctuation mark that follows a letter. Each distinct chunk is computed once and kept under its 64-bit
hash; the table starts anew when it holds ``KEPT`` chunks, which bounds memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np

from .byte_hash import SPACE, slice_hashes

KEPT = 3_000_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[ord(x) for x in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]] = True
#: White space beyond ASCII, as UTF-8 read as one number, by length in bytes.
_WIDE_SPACE = {2: [0xC285, 0xC2A0],
               3: [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]}


def _white(raw: np.ndarray) -> np.ndarray:
    """Which bytes belong to white-space characters, of ASCII or beyond."""
    white = SPACE[raw]
    for size, codes in _WIDE_SPACE.items():
        lead = np.zeros(256, dtype=bool)
        lead[[code >> 8 * (size - 1) for code in codes]] = True
        at = np.flatnonzero(lead[raw[:max(0, len(raw) - size + 1)]])
        found = sum(raw[at + k].astype(np.int64) << 8 * (size - 1 - k) for k in range(size))
        at = at[np.isin(found, codes)]
        for k in range(size):
            white[at + k] = True
    return white


class ChunkTable:
    """``compute`` maps a list of chunks to a list of integer lists, one for each."""

    def __init__(self, compute: Callable[[list[str]], list[Sequence[int]]], intact: Sequence[str] = ()):
        self._compute = compute
        #: Strings that the tokenizer treats as one token; texts with one are not cut.
        self._intact = tuple(intact)
        self._clear()

    def _clear(self) -> None:
        self._known = np.full(1, ~np.uint64(0))
        self._at, self._size = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self._values = np.empty(0, np.uint32)

    def lookup(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' values in order, and how many belong to each text; null has none."""
        coded = [(x or "").encode("utf-8", "surrogatepass") for x in texts]
        raw = np.frombuffer(b"".join(coded), dtype=np.uint8)
        bounds = np.cumsum([0, *map(len, coded)])
        if not len(raw):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        white, letter = _white(raw), _LETTER[raw]
        cut = np.zeros(len(raw), dtype=bool)
        cut[1:-1] = SPACE[raw[1:-1]] & ~white[:-2] & ~white[2:]
        cut[1:] |= _MARK[raw[1:]] & letter[:-1]
        for i, text in enumerate(texts):
            if text and any(x in text for x in self._intact):
                cut[bounds[i]:bounds[i + 1]] = False
        filled = bounds[:-1][np.diff(bounds) > 0]
        cut[filled] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(raw))
        distinct, first, which = np.unique(slice_hashes(raw, start, end), return_index=True, return_inverse=True)
        row = self._rows(distinct, lambda i: raw[start[first[i]]:end[first[i]]].tobytes().decode("utf-8", "surrogatepass"))
        sizes = self._size[row][which]
        upto = np.concatenate(([0], np.cumsum(sizes)))
        source = np.repeat(self._at[row][which] - upto[:-1], sizes)
        source += np.arange(len(source))
        per_text = np.diff(upto[np.searchsorted(start, bounds)])
        return self._values[source], per_text

    def _rows(self, distinct: np.ndarray, chunk: Callable[[int], str]) -> np.ndarray:
        """The table's row of each hash; new chunks are computed and added."""
        if len(self._known) > KEPT:
            self._clear()
        row = np.searchsorted(self._known, distinct)
        new = np.flatnonzero(self._known[np.minimum(row, len(self._known) - 1)] != distinct)
        if len(new):
            values = self._compute([chunk(i) for i in new])
            sizes = np.fromiter(map(len, values), np.int64, len(new))
            at = len(self._values) + np.cumsum(sizes) - sizes
            self._values = np.concatenate((self._values, np.array([x for v in values for x in v], np.uint32)))
            self._at, self._size = np.insert(self._at, row[new], at), np.insert(self._size, row[new], sizes)
            self._known = np.insert(self._known, row[new], distinct[new])
            row = np.searchsorted(self._known, distinct)
        return row


def blocks(texts: Sequence[str | None], most: int = 1 << 22):
    """Slices of ``texts`` of about ``most`` characters each."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def id_table(path: str) -> ChunkTable:
    """Token ids as the tokenizers library gives them, without added special tokens.
    A Python worker keeps the table for its later tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    compute = lambda chunks: [x.ids for x in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
    return ChunkTable(compute, [x.content for x in tokenizer.get_added_tokens_decoder().values()])
