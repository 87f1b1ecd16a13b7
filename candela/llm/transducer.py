"""Minimal acyclic transducers that number sorted keys."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from candela.llm.batches import buffer_of


@dataclass(frozen=True)
class Transducer:
    """Arcs in order of state and byte, each with the number of keys that it skips.

    Several automata may share the arrays.  Each has a root, the first key that
    it covers, and the ordinal of that key.
    """

    arcs: np.ndarray  # state * 256 + byte
    targets: np.ndarray
    skipped: np.ndarray
    final: np.ndarray
    roots: np.ndarray
    firsts: list[bytes]
    ordinals: np.ndarray

    def ordinals_of(self, keys: pa.Array) -> np.ndarray:
        """Lexicographic ordinal of every key, or -1 for one that isn't held."""
        ends, data = buffer_of(keys)
        automaton = np.array([bisect_right(self.firsts, k) - 1 for k in keys.cast(pa.binary()).to_pylist()], np.int64)
        found = np.full(len(keys), -1, np.int64)
        row = np.flatnonzero(automaton >= 0)
        state, ordinal, at = self.roots[automaton[row]], self.ordinals[automaton[row]], ends[row]
        while len(row):
            done = at == ends[row + 1]
            hit = done & self.final[state]
            found[row[hit]] = ordinal[hit]
            row, state, ordinal, at = (x[~done] for x in (row, state, ordinal, at))
            wanted = state * 256 + data[at]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            known = self.arcs[arc] == wanted if len(self.arcs) else np.zeros(len(row), bool)
            row, arc = row[known], arc[known]
            state, ordinal, at = self.targets[arc], ordinal[known] + self.skipped[arc], at[known] + 1
        return found


def build(keys: Iterable[bytes], first_ordinal: int = 0) -> Transducer:
    """The minimal automaton of distinct keys in ascending order.

    The nodes after the common part of two neighbouring keys can't change any
    more: each becomes the state that has the same arcs, or a new one.
    """
    states: dict[tuple[bool, tuple[tuple[int, int], ...]], int] = {}
    open_arcs: list[list[tuple[int, int]]] = [[]]
    final = [False]
    before = first = None

    def close(depth: int) -> None:
        while len(open_arcs) > depth + 1:
            node = (final.pop(), tuple(open_arcs.pop()))
            open_arcs[-1][-1] = (open_arcs[-1][-1][0], states.setdefault(node, len(states)))

    for key in keys:
        shared = len(commonprefix((before, key))) if before is not None else 0
        close(shared)
        for byte in key[shared:]:
            open_arcs[-1].append((byte, -1))
            open_arcs.append([])
            final.append(False)
        final[-1] = True
        first, before = key if first is None else first, key
    close(0)
    root = states.setdefault((final[0], tuple(open_arcs[0])), len(states))

    held, arcs, targets, skipped = [], [], [], []  # a state's targets come before it
    for state, (ends, own) in enumerate(states):
        keys_below = int(ends)
        for byte, target in own:
            arcs.append(state * 256 + byte), targets.append(target), skipped.append(keys_below)
            keys_below += held[target]
        held.append(keys_below)
    return Transducer(
        np.array(arcs, np.int64), np.array(targets, np.int64), np.array(skipped, np.int64), np.array([f for f, _ in states]),
        np.array([root], np.int64), [first if first is not None else b""], np.array([first_ordinal], np.int64),
    )


def joined(parts: list[Transducer]) -> Transducer:
    """One transducer for consecutive ranges of keys."""
    offsets = np.cumsum([0, *[len(p.final) for p in parts]])[:-1]
    return Transducer(
        np.concatenate([p.arcs + 256 * o for p, o in zip(parts, offsets)]), np.concatenate([p.targets + o for p, o in zip(parts, offsets)]),
        np.concatenate([p.skipped for p in parts]), np.concatenate([p.final for p in parts]),
        np.concatenate([p.roots + o for p, o in zip(parts, offsets)]), [f for p in parts for f in p.firsts],
        np.concatenate([p.ordinals for p in parts]),
    )
