"""Quality scores from a small convolutional network over the bytes of a text.

Filters with a weight for every place slide over the text, eight bytes at a time, and
see each byte by its bits and its kind. Their responses are averaged over chunks of
128 bytes, each overlapping the next by half, together with how many bytes of the
chunk come again 1 to 16 places on, which shows repeated words. A second layer of
filters reads the chunks; the strongest response of each in the whole document is
kept, and a logistic unit combines those maxima into one probability.

Long texts are read in pieces with a running maximum, so memory does not grow with them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read
from .text_map import map_texts

WIDTH, STRIDE = 8, 4  # bytes that a filter sees, and from one place to the next
CELL = 64  # bytes; a chunk is two neighbouring cells
LAGS = range(1, 17)
REPEAT_SCALE = np.float32(8)  # brings the shares of repeats to the size of the filters' responses
SEQUENCES, FILTERS = 16, 16
#: Bytes of a text read at once, and characters of several texts scored together.
PIECE, BLOCK_CHARS = 1 << 18, 1 << 20
#: Most labelled documents that are brought to the driver for fitting, and their most characters each.
FIT_DOCUMENTS, FIT_CHARS = 2000, 1 << 15
_NONE = 256  # stands where there is no byte


def _seen_as() -> np.ndarray:
    """What filters see of each byte: its bits as -1 and 1, and whether it is upper case, lower
    case, a digit, white space, another ASCII character or beyond ASCII; nothing for ``_NONE``."""
    byte = np.arange(256)
    bits = (byte[:, None] >> np.arange(8) & 1) * 2 - 1
    kinds = [(65 <= byte) & (byte <= 90), (97 <= byte) & (byte <= 122), (48 <= byte) & (byte <= 57), np.isin(byte, [9, 10, 11, 12, 13, 32]), byte >= 128]
    other = ~np.any(kinds, axis=0)
    return np.concatenate((np.column_stack((bits, *kinds, other)), np.zeros((1, 14)))).astype(np.float32)


SEEN = _seen_as()


class Layout(NamedTuple):
    """Texts side by side in cells of bytes, with empty bytes after each."""

    raw: np.ndarray
    #: Cell at which each chunk starts, whether the next cell belongs to it too, and each piece's first chunk.
    start: np.ndarray
    double: np.ndarray
    first: np.ndarray


def laid_out(pieces: Sequence[bytes], sizes: Sequence[int]) -> Layout:
    """``sizes`` are the pieces' own bytes; what follows them is only looked at from there."""
    cells = np.maximum(1, -(-np.asarray(sizes) // CELL))
    begin = np.concatenate(([0], np.cumsum(cells + 1)))
    raw = np.full(begin[-1] * CELL, _NONE, np.int64)
    for at, data in zip(begin * CELL, pieces):
        raw[at:at + len(data)] = np.frombuffer(data, np.uint8)
    chunks = np.maximum(1, cells - 1)
    first = np.concatenate(([0], np.cumsum(chunks)))
    start = np.arange(first[-1]) + np.repeat(begin[:-1] - first[:-1], chunks)
    return Layout(raw, start, np.repeat(cells > 1, chunks), first[:-1])


def _by_chunk(cells: np.ndarray, at: Layout) -> np.ndarray:
    return cells[at.start] + np.where(at.double[:, None], cells[at.start + 1], 0)


def _repeats(at: Layout) -> tuple[np.ndarray, np.ndarray]:
    """Per chunk the share of bytes that come again at each lag, and per cell the filters' places."""
    raw, real = at.raw, at.raw != _NONE
    cells = np.zeros((len(raw) // CELL, len(LAGS) + 1), np.float32)
    for k, lag in enumerate(LAGS):
        cells[:, k] = np.append((raw[:-lag] == raw[lag:]) & real[:-lag], np.zeros(lag, bool)).reshape(-1, CELL).sum(axis=1)
    cells[:, -1] = real.reshape(-1, CELL).sum(axis=1)
    chunks = _by_chunk(cells, at)
    return REPEAT_SCALE * chunks[:, :-1] / np.maximum(1, chunks[:, -1:]), real[::STRIDE]


def _windows(raw: np.ndarray) -> np.ndarray:
    """The bytes that each place's filters see."""
    return np.lib.stride_tricks.sliding_window_view(np.append(raw, [_NONE] * (WIDTH - STRIDE)), WIDTH)[::STRIDE]


class ByteNetwork(NamedTuple):
    sequences: np.ndarray  # (place, what is seen of a byte, filter)
    offsets: np.ndarray
    filters: np.ndarray
    levels: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def _strongest(self, at: Layout, table: np.ndarray) -> np.ndarray:
        shares, real = _repeats(at)
        response = np.broadcast_to(self.offsets, (len(real), SEQUENCES)).copy()
        padded = np.append(at.raw, [_NONE] * WIDTH)
        for place in range(WIDTH):
            response += table[place].take(padded[place:place + len(at.raw):STRIDE], axis=0)
        response = np.maximum(response, 0) * real[:, None]
        mean = _mean_response(response, real, at)
        return np.maximum.reduceat(np.maximum(np.concatenate((mean, shares), axis=1) @ self.filters + self.levels, 0), at.first)

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The probability of each whole text; it does not depend on the texts beside it."""
        strongest = np.zeros((len(texts), FILTERS), np.float32)
        table = np.einsum("bs,psf->pbf", SEEN, self.sequences).astype(np.float32)
        for owners, pieces, sizes in _in_pieces(texts):
            np.maximum.at(strongest, owners, self._strongest(laid_out(pieces, sizes), table))
        return _logistic(strongest @ self.weights + self.bias)


def _mean_response(response: np.ndarray, real: np.ndarray, at: Layout) -> np.ndarray:
    cells = np.column_stack((response, real)).reshape(-1, CELL // STRIDE, SEQUENCES + 1).sum(axis=1)
    chunks = _by_chunk(cells, at)
    return (chunks[:, :-1] / np.maximum(1, chunks[:, -1:])).astype(np.float32)


def _in_pieces(texts: Sequence[str | None]) -> Iterator[tuple[list[int], list[bytes], list[int]]]:
    """Texts in pieces of at most ``PIECE`` bytes, about as many at once. A piece shares a cell with the
    next one, so every chunk lies in one, and brings the bytes that its last places look at."""
    owners, pieces, sizes, total = [], [], [], 0
    for owner, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        for at in range(0, max(1, len(data) - CELL), PIECE):
            piece = data[at:at + PIECE + 2 * CELL]
            owners.append(owner)
            pieces.append(piece)
            sizes.append(min(len(piece), PIECE + CELL))
            total += len(piece)
            if total >= PIECE:
                yield owners, pieces, sizes
                owners, pieces, sizes, total = [], [], [], 0
    if owners:
        yield owners, pieces, sizes


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30), dtype=np.float64))


def _slopes(network: ByteNetwork, texts: Sequence[bytes], wanted: np.ndarray) -> ByteNetwork:
    """How the loss over ``texts`` changes with each weight."""
    at = laid_out(texts, [len(x) for x in texts])
    shares, real = _repeats(at)
    seen = SEEN[_windows(at.raw)].reshape(len(real), -1)
    response = np.maximum(seen @ network.sequences.reshape(-1, SEQUENCES) + network.offsets, 0) * real[:, None]
    inputs = np.concatenate((_mean_response(response, real, at), shares), axis=1)
    levels = np.maximum(inputs @ network.filters + network.levels, 0)
    strongest = np.maximum.reduceat(levels, at.first)
    error = ((_logistic(strongest @ network.weights + network.bias) - wanted) / len(wanted)).astype(np.float32)
    # Only the chunk with a text's strongest response passes its error on.
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(at.first, len(levels))))
    back = np.zeros_like(levels)
    for f in range(FILTERS):
        top = np.flatnonzero((levels[:, f] == strongest[owner, f]) & (levels[:, f] > 0))
        top = top[np.unique(owner[top], return_index=True)[1]]
        back[top, f] = error[owner[top]] * network.weights[f]
    count = _by_chunk(real.reshape(-1, CELL // STRIDE).sum(axis=1, keepdims=True), at)
    to_mean = (back @ network.filters[:SEQUENCES].T) / np.maximum(1, count)
    cells = np.zeros((len(at.raw) // CELL, SEQUENCES), np.float32)
    np.add.at(cells, at.start, to_mean)
    np.add.at(cells, at.start[at.double] + 1, to_mean[at.double])
    to_response = np.repeat(cells, CELL // STRIDE, axis=0) * (response > 0)
    return ByteNetwork((seen.T @ to_response).reshape(network.sequences.shape), to_response.sum(axis=0), inputs.T @ back, back.sum(axis=0),
                       strongest.T @ error, np.array(error.sum()))


def untrained(seed: int = 7) -> ByteNetwork:
    random = np.random.default_rng(seed)
    normal = lambda spread, *shape: random.normal(0, spread, shape).astype(np.float32)
    return ByteNetwork(normal(0.1, WIDTH, SEEN.shape[1], SEQUENCES), np.zeros(SEQUENCES, np.float32), normal(0.3, SEQUENCES + len(LAGS), FILTERS),
                       np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32), np.array(0, np.float32))


def fit(texts: Sequence[str | None], labels: Sequence[int], steps: int = 300, together: int = 48, rate: float = 0.02) -> ByteNetwork:
    """Train the network on whole texts, some at a time, with Adam; the same rows give the same network."""
    coded = [(x or "").encode("utf-8", "surrogatepass") for x in texts]
    wanted, random, network = np.asarray(labels, np.float32), np.random.default_rng(11), untrained()
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in network]
    order = np.empty(0, np.int64)
    for step in range(1, steps + 1):
        if len(order) < together:
            order = np.concatenate((order, random.permutation(len(coded))))
        batch, order = order[:together], order[together:]
        slopes = _slopes(network, [coded[i] for i in batch], wanted[batch])
        values, pace = [], rate * min(1, 2 * (1 - step / (steps + 1)))
        for i, (value, slope) in enumerate(zip(network, slopes)):
            a, b = moments[i]
            moments[i] = a, b = 0.9 * a + 0.1 * slope, 0.999 * b + 0.001 * slope ** 2
            values.append((value - pace * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32))
        network = ByteNetwork(*values)
    return network


def held_out(key: Column) -> Column:
    """Whether a document is kept from fitting, to measure the scores on."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def fit_on(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
           label: str = "quality", most: int = FIT_DOCUMENTS) -> ByteNetwork:
    """Fit on up to ``most`` labelled documents of up to ``FIT_CHARS`` characters that are not
    held out, picked by a hash of their key. Without any, every text scores one half."""
    # Distinct keys of a bounded number, so this side may be broadcast.
    picked = (labels.where(F.col(label).isin(0, 1) & ~held_out(F.col(key))).groupBy(key).agg(F.min(label).alias("__label"))
              .orderBy(F.xxhash64(key), key).limit(most))
    fitting = documents.where(F.coalesce(F.length(text), F.lit(0)) <= FIT_CHARS).select(key, F.col(text).alias("__text"))
    rows = fitting.join(F.broadcast(picked), key).select("__text", "__label", key).orderBy(F.xxhash64(key), key, "__text").limit(most)
    rows = sorted(rows.collect(), key=lambda r: (r[2], r[0] or ""))
    if not rows:
        return untrained()
    return fit([r[0] for r in rows], [r[1] for r in rows])


def with_quality(documents: DataFrame, keep: list, text: str, network: ByteNetwork, name: str = "score") -> DataFrame:
    """``keep`` columns and, as column ``name``, the score of every whole text, 0 (poor) to 1 (good)."""
    return map_texts(documents, keep, text, f"{name} double", lambda: lambda texts: [network.score(texts)],
                     BLOCK_CHARS)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a network fitted on the labels that are not held out."""
    documents = read(spark, tables_dir, "documents")
    network = fit_on(documents, read(spark, tables_dir, "labels"))
    scored = with_quality(documents, ["doc_id", held_out(F.col("doc_id")).alias("held_out")], "text", network)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
