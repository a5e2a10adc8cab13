"""64-bit hashes of many slices of one byte buffer, computed together in numpy."""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15  # odd, so powers of it can be divided out again
_INVERSE = pow(_STEP, -1, 1 << 64)
_SEGMENT = 1 << 20

#: True for space, tab and the four line breaks of ASCII.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_LETTER = mix(np.arange(1, 257, dtype=np.uint64))
_UP, _DOWN = _powers(_STEP, _SEGMENT), _powers(_INVERSE, _SEGMENT)


def slice_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each ``raw[start:end]``; equal bytes have equal hashes.

    Slices are ascending and do not overlap. The buffer is read in segments, so
    scratch memory does not grow with it unless one slice alone is longer.
    """
    out = np.empty(len(start), dtype=np.uint64)
    first = 0
    while first < len(start):
        base = start[first]
        last = max(first + 1, int(np.searchsorted(end, base + _SEGMENT, side="right")))
        size = int(end[last - 1] - base)
        up, down = (_UP, _DOWN) if size <= _SEGMENT else (_powers(_STEP, size), _powers(_INVERSE, size))
        # Prefix sums of letter * step^position; a slice's part, divided by
        # step^start, does not depend on where the slice stands.
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_LETTER[raw[base:base + size]] * up[:size], out=total[1:])
        a, b = start[first:last] - base, end[first:last] - base
        out[first:last] = mix((total[b] - total[a]) * down[np.minimum(a, size - 1)] + (b - a).astype(np.uint64))
        first = last
    return out
