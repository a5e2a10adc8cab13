"""Counts of word sequences as weighted acyclic automata.

A machine spells every counted sequence along a path from its root, one word an arc;
the arc that ends a sequence carries its count. Sequences share the states of common
beginnings, and states from which the same words follow with the same counts are one,
so the many rare sequences that end alike are stored once.

A table of sequences (``Grams``) and a machine say the same thing: ``build`` makes the
machine from the sorted table and ``spelled`` reads the table back.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from .byte_hash import mix, slice_hashes


class Grams(NamedTuple):
    """Distinct sequences in order: rows of word numbers, ended by -1s, and their counts."""

    words: pa.BinaryArray
    codes: np.ndarray
    counts: np.ndarray


class Level(NamedTuple):
    """The arcs that read the n-th word: those of state s lie at ``first[s]`` to ``first[s + 1]``, by label."""

    first: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    target: np.ndarray


class Machine(NamedTuple):
    words: pa.BinaryArray
    levels: list[Level]


def in_order(words: pa.BinaryArray, codes: np.ndarray, counts: np.ndarray) -> Grams:
    """Sort the sequences and add up the counts of equal ones."""
    span = len(words) + 1
    key, size = codes[:, 0].astype(np.int64) + 1, span
    for column in codes.T[1:]:
        if size > 2 ** 62 // span:
            key = np.unique(key, return_inverse=True)[1]
            size = len(key)
        key = key * span + column + 1
        size *= span
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    return Grams(words, codes[order[starts]], np.add.reduceat(counts[order], starts) if len(key) else counts)


def _letters(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All letters of the words, and where each word starts and the last one ends."""
    edges = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    return np.frombuffer(words.buffers()[2] or b"", np.uint8)[:edges[-1]], edges


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def _arcs(first: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The arcs of all ``states`` in turn: for each its place in ``states``, and its number."""
    sizes = first[states + 1] - first[states]
    place = np.repeat(np.arange(len(states)), sizes)
    return place, np.arange(len(place)) + (first[states] - _offsets(sizes)[:-1])[place]


def _joined_states(level: Level) -> tuple[Level, np.ndarray]:
    """One state for all that have the same arcs, and the new number of every old state."""
    first, label, weight, target = level
    sizes, every = np.diff(first), np.arange(len(first) - 1)
    arcs = mix(label.astype(np.uint64) + mix(weight.astype(np.uint64) + mix(target.astype(np.uint64))))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(arcs, dtype=np.uint64)))
    _, seen, same = np.unique(mix(total[first[1:]] - total[first[:-1]] + sizes.astype(np.uint64)), return_index=True, return_inverse=True)
    twin = seen[same]
    # Equal hashes are only a hint: states join if their arcs are equal one by one.
    of = np.repeat(every, sizes)
    other = np.minimum(first[twin[of]] + np.arange(len(of)) - first[of], max(len(of) - 1, 0))
    equal = sizes == sizes[twin]
    equal[of[(label != label[other]) | (weight != weight[other]) | (target != target[other])]] = False
    twin = np.where(equal, twin, every)
    kept = np.unique(twin)
    _, arc = _arcs(first, kept)
    return Level(_offsets(sizes[kept]), label[arc], weight[arc], target[arc]), np.searchsorted(kept, twin)


def build(grams: Grams) -> Machine:
    """The machine of sorted, distinct sequences. Words are read level by level: a new arc
    starts wherever the sequence so far differs from the row before."""
    codes, counts = grams.codes, grams.counts
    levels, nodes = [], 1
    fresh, node = np.arange(len(codes)) == 0, np.zeros(len(codes), np.int64)
    for k, label in enumerate(codes.T):
        fresh = fresh | (np.diff(label, prepend=-2) != 0)
        arc = fresh & (label >= 0)
        rows = np.flatnonzero(arc)
        ends = codes[rows, k + 1] < 0 if k + 1 < codes.shape[1] else np.ones(len(rows), bool)
        levels.append(Level(_offsets(np.bincount(node[rows], minlength=nodes)), label[rows], np.where(ends, counts[rows], 0), np.arange(len(rows))))
        node, nodes = np.maximum(np.cumsum(arc) - 1, 0), len(rows)
    levels[-1] = levels[-1]._replace(target=np.zeros(nodes, np.int64))
    for k in range(len(levels) - 1, 0, -1):
        levels[k], state = _joined_states(levels[k])
        levels[k - 1] = levels[k - 1]._replace(target=state[levels[k - 1].target])
    return Machine(grams.words, levels)


def _table(words: pa.BinaryArray, found: list[tuple[np.ndarray, np.ndarray]]) -> Grams:
    longest = len(found)
    codes = [np.pad(path, ((0, 0), (0, longest - path.shape[1])), constant_values=-1) for path, _ in found]
    return Grams(words, np.concatenate(codes), np.concatenate([counts for _, counts in found]))


def spelled(machine: Machine) -> Grams:
    """All sequences of the machine, short ones first."""
    found, state, path = [], np.zeros(1, np.int64), np.empty((1, 0), np.int32)
    for level in machine.levels:
        place, arc = _arcs(level.first, state)
        path, state, weight = np.column_stack((path[place], level.label[arc])), level.target[arc], level.weight[arc]
        found.append((path[weight > 0], weight[weight > 0]))
    return _table(machine.words, found)


def union(machines: Sequence[Machine]) -> Grams:
    """The sequences of all machines with their counts added up."""
    words = pc.unique(pa.chunked_array([m.words for m in machines], pa.binary()))
    words = words.take(pc.sort_indices(words))
    codes, counts = [], []
    for machine in machines:
        own = spelled(machine)
        number = np.append(pc.index_in(own.words, value_set=words).to_numpy(zero_copy_only=False), -1).astype(np.int32)
        codes.append(number[own.codes])
        counts.append(own.counts)
    return in_order(words, np.concatenate(codes), np.concatenate(counts))


def compose(asked: Machine, counts: Machine) -> Grams:
    """The sequences that both machines spell, with the counts of the second. The machines
    are walked in step, so what either lacks is left at its first missing word."""
    span = len(counts.words)
    number = np.append(pc.index_in(asked.words, value_set=counts.words).fill_null(-1).to_numpy(zero_copy_only=False), -1).astype(np.int64)
    found, path = [], np.empty((1, 0), np.int32)
    mine = theirs = np.zeros(1, np.int64)
    for own, other in zip(asked.levels, counts.levels):
        place, arc = _arcs(own.first, mine)
        label = number[own.label[arc]]
        known = np.repeat(np.arange(len(other.first) - 1), np.diff(other.first)) * span + other.label
        wanted = theirs[place] * span + label
        at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
        both = np.flatnonzero((label >= 0) & (known[at] == wanted)) if len(known) else np.empty(0, np.int64)
        place, arc, at = place[both], arc[both], at[both]
        path, mine, theirs = np.column_stack((path[place], own.label[arc])), own.target[arc], other.target[at]
        ends = (own.weight[arc] > 0) & (other.weight[at] > 0)
        found.append((path[ends], other.weight[at][ends]))
    return _table(asked.words, found)


def prefix_ranges(words: pa.BinaryArray, codes: np.ndarray, ranges: int) -> np.ndarray:
    """The range, 0 to ``ranges - 1``, of each sequence's first two words. Ranges divide the
    hashes of these beginnings evenly; more ranges subdivide fewer ones."""
    letters, edges = _letters(words)
    hashes = slice_hashes(letters, edges[:-1], edges[1:])
    begin = mix(hashes[codes[:, 0]])
    second = codes[:, 1] if codes.shape[1] > 1 else np.full(len(codes), -1)
    begin = np.where(second >= 0, mix(begin + hashes[second]), begin)
    return (((begin >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)


def select(grams: Grams, rows: np.ndarray) -> Grams:
    """Some of the sequences, with no more words than they need."""
    codes = grams.codes[rows]
    used = np.zeros(len(grams.words) + 1, bool)
    used[codes] = True
    used[-1] = False
    number = np.where(used, np.cumsum(used) - 1, -1).astype(np.int32)
    return Grams(grams.words.take(pa.array(np.flatnonzero(used))), number[codes], grams.counts[rows])


def cut(grams: Grams, ranges: int) -> Iterator[tuple[int, Machine]]:
    """A machine for every prefix range that has sequences."""
    if not len(grams.codes):
        return
    # Few, small numbers are sorted in one pass over their digits.
    own = _small(prefix_ranges(grams.words, grams.codes, ranges))
    order = np.argsort(own, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(own[order]) != 0) + 1):
        yield int(own[rows[0]]), build(select(grams, rows))


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def packed(machine: Machine) -> bytes:
    letters, edges = _letters(machine.words)
    arrays = [[_small(x) for x in (np.diff(v.first), v.label, v.weight, v.target)] for v in machine.levels]
    return zstandard.compress(pickle.dumps((_small(np.diff(edges)), letters[edges[0]:].tobytes(), arrays), 5))


def unpacked(data: bytes) -> Machine:
    lengths, letters, arrays = pickle.loads(zstandard.decompress(data))
    edges = pa.py_buffer(_offsets(lengths).astype(np.int32))
    words = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, edges, pa.py_buffer(letters)])
    return Machine(words, [Level(_offsets(size), label.astype(np.int32), weight.astype(np.int64), target.astype(np.int64))
                           for size, label, weight, target in arrays])
