"""Word shingles of many texts at once, as 64-bit hashes in numpy.

Words are runs of non-white-space (space, tab and the four line breaks of
ASCII); A-Z are lower-cased and nothing else is changed. A text's set holds the
hashes of its distinct runs of ``width`` words. A text of fewer words has one
shingle, the whole sequence; a text without words, or null, has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from .byte_hash import SPACE, mix, slice_hashes


def shingle_sets(texts: Iterable[str | None], width: int, block_bytes: int = 1 << 20) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order. Texts are
    hashed in blocks of about ``block_bytes``, which bounds the memory."""
    block: list[bytes] = []
    size = 0
    for text in texts:
        block.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(block[-1]) + 1
        if size >= block_bytes:
            yield from _block_sets(block, width)
            block, size = [], 0
    yield from _block_sets(block, width)


def _block_sets(block: list[bytes], width: int) -> Iterator[np.ndarray]:
    raw = np.frombuffer(b" ".join(block), dtype=np.uint8)
    edge = np.flatnonzero(np.diff(SPACE[raw], prepend=True, append=True))
    words = slice_hashes(raw, edge[0::2], edge[1::2])
    upto = np.searchsorted(edge[0::2], np.cumsum([len(x) + 1 for x in block]))
    runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        runs = mix(runs + words[k:k + len(runs)])
    begin = 0
    for end in upto:
        n = end - begin
        if n >= width:
            yield np.unique(runs[begin:end - width + 1])
        elif n:
            whole = np.full(1, n, dtype=np.uint64)
            for k in range(begin, end):
                whole = mix(whole + words[k])
            yield whole
        else:
            yield np.empty(0, dtype=np.uint64)
        begin = end
