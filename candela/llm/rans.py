"""Range asymmetric numeral coding of token ids.

Tokens are cut into blocks that share one static frequency table.  Every block
is a stream of its own, coded by ``LANES`` interleaved states, so any block
can be decoded alone from its checkpoint (stream bounds and states).  All
blocks move in step here, which turns the coder's loop into vector operations.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 64
BLOCK_TOKENS = 1 << 16
SCALE = 20
LOW = np.uint64(1) << np.uint64(31)
WORD = np.uint64(32)


class CorruptBlock(ValueError):
    """Decoded tokens do not match their checksum."""


@dataclass(frozen=True)
class Packed:
    """Coded tokens: table (symbols and frequencies), streams with their ends, states and checksums."""

    n_tokens: int
    symbols: np.ndarray
    frequencies: np.ndarray
    streams: np.ndarray
    ends: np.ndarray
    states: np.ndarray
    checksums: np.ndarray


def frequency_table(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of ``tokens`` and frequencies that add up to ``2 ** SCALE``, each at least 1."""
    counts = np.bincount(tokens)
    symbols = np.flatnonzero(counts)
    if len(symbols) > 1 << SCALE:
        raise ValueError(f"more than {1 << SCALE} different tokens")
    counts = counts[symbols]
    frequencies = 1 + counts * ((1 << SCALE) - len(symbols)) // counts.sum()
    frequencies[counts.argmax()] += (1 << SCALE) - frequencies.sum()
    return symbols, frequencies


def pack(tokens: np.ndarray) -> Packed:
    """Code a non-empty array of token ids."""
    symbols, frequencies = frequency_table(tokens)
    blocks = -(-len(tokens) // BLOCK_TOKENS)
    steps = -(-len(tokens) // (blocks * LANES))
    index = np.zeros(int(symbols[-1]) + 1, np.int32)
    index[symbols] = np.arange(len(symbols))
    padded = np.full(blocks * LANES * steps, frequencies.argmax(), np.int32)
    padded[: len(tokens)] = index[tokens]
    grid = padded.reshape(blocks, steps, LANES).transpose(1, 0, 2)
    f_table = frequencies.astype(np.uint64)
    c_table = np.cumsum(f_table) - f_table
    state = np.full((blocks, LANES), LOW)
    words, owners = [], []
    block_of = np.repeat(np.arange(blocks, dtype=np.int32), LANES).reshape(blocks, LANES)
    for step in range(steps - 1, -1, -1):
        f, c = f_table[grid[step]], c_table[grid[step]]
        full = state >> np.uint64(63 - SCALE) >= f
        words.append(state[full].astype(np.uint32))
        owners.append(block_of[full])
        state = np.where(full, state >> WORD, state)
        whole = state // f
        state = (whole << np.uint64(SCALE)) + (state - whole * f) + c
    owner = np.concatenate(owners)
    streams = np.concatenate(words)[np.argsort(owner, kind="stable")]
    ends = np.cumsum(np.bincount(owner, minlength=blocks))
    return Packed(len(tokens), symbols, frequencies, streams, ends, state, _checksums(symbols[padded].reshape(blocks, -1)))


def _checksums(tokens: np.ndarray) -> np.ndarray:
    """Checksum of every block's tokens, the padding at the end included."""
    return np.array([zlib.crc32(block.astype("<u4").tobytes()) for block in tokens], np.int64)


def unpack(packed: Packed) -> np.ndarray:
    """The token ids of ``packed``; raises ``CorruptBlock`` if any part of it was damaged."""
    blocks = len(packed.ends)
    if packed.frequencies.sum() != 1 << SCALE or packed.frequencies.min() < 1 or len(packed.symbols) != len(packed.frequencies):
        raise CorruptBlock("the frequency table is damaged")
    steps = -(-packed.n_tokens // (blocks * LANES))
    f_table = packed.frequencies.astype(np.uint64)
    c_table = np.cumsum(f_table) - f_table
    symbol_at = np.repeat(np.arange(len(f_table), dtype=np.int32), packed.frequencies)
    state, at = packed.states.copy(), packed.ends.astype(np.int64)
    out = np.empty((steps, blocks, LANES), np.int32)
    for step in range(steps):
        slot = state & np.uint64((1 << SCALE) - 1)
        symbol = symbol_at[slot.astype(np.int64)]
        out[step] = symbol
        state = f_table[symbol] * (state >> np.uint64(SCALE)) + slot - c_table[symbol]
        empty = state < LOW
        order = np.cumsum(empty, axis=1)
        at -= order[:, -1]
        from_word = (at[:, None] + order - 1)[empty]
        if len(from_word) and not 0 <= from_word.min() <= from_word.max() < len(packed.streams):
            raise CorruptBlock("a block reads beyond its stream")
        state[empty] = state[empty] << WORD | packed.streams[from_word]
    tokens = packed.symbols[out.transpose(1, 0, 2).reshape(blocks, -1)]
    wrong = np.flatnonzero(_checksums(tokens) != packed.checksums)
    if len(wrong):
        raise CorruptBlock(f"blocks {wrong.tolist()} do not match their checksums")
    return tokens.reshape(-1)[: packed.n_tokens]
