"""Static range asymmetric numeral coding of token ids, many lanes at a time.

A coder's state is one 64-bit number per lane.  Token i belongs to lane
i mod lanes, and one step codes a token of every lane with array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LOW = np.uint64(1 << 31)
HALF = np.uint64(32)
MOST_LANES = 4096
STEPS_PER_CHECKPOINT = 256


class Frequencies:
    """Shares of a range of 2^bits slots; every id has one slot at least, so any text can be coded."""

    def __init__(self, counts: np.ndarray) -> None:
        self.bits = max(20, len(counts).bit_length() + 3)
        spare = (1 << self.bits) - len(counts)
        shares = 1 + (counts.astype(np.float64) * (spare / max(1.0, float(counts.sum())))).astype(np.int64)
        shares[np.argmax(shares)] += (1 << self.bits) - shares.sum()
        self.shares = shares.astype(np.uint64)
        self.begins = np.append(0, np.cumsum(shares))[:-1].astype(np.uint64)
        self.ids = np.repeat(np.arange(len(counts), dtype=np.uint32), shares)


class Block(NamedTuple):
    n: int
    lanes: int
    #: Renormalisation words of 32 bits, in reading order.
    words: np.ndarray
    #: Per checkpoint, the words read before it.
    positions: np.ndarray
    #: Per checkpoint, every lane's state.
    states: np.ndarray


def encode(ids: np.ndarray, table: Frequencies) -> Block:
    """Code a block from its last token to its first, keeping the states at every checkpoint."""
    lanes = int(np.clip(len(ids) // 64, 1, MOST_LANES))
    steps, shift = -(-len(ids) // lanes), np.uint64(63 - table.bits)
    state = np.full(lanes, LOW, dtype=np.uint64)
    words: list[np.ndarray] = []
    marks = []
    written = 0
    for step in range(steps - 1, -1, -1):
        now = ids[step * lanes : (step + 1) * lanes]
        share, begin, x = table.shares[now], table.begins[now], state[: len(now)]
        full = x >= share << shift
        words.append(x[full].astype(np.uint32))
        written += len(words[-1])
        x = np.where(full, x >> HALF, x)
        whole = x // share
        state[: len(now)] = (whole << np.uint64(table.bits)) + (x - whole * share) + begin
        if step % STEPS_PER_CHECKPOINT == 0:
            marks.append((written, state.copy()))
    marks.reverse()
    return Block(
        len(ids),
        lanes,
        np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32),
        np.array([written - w for w, _ in marks], dtype=np.int64),
        np.concatenate([s for _, s in marks]) if marks else np.zeros(0, np.uint64),
    )


def decode(block: Block, table: Frequencies, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of checkpoints `first` up to `last`; each can be read without those before it."""
    steps = -(-block.n // block.lanes)
    last = len(block.positions) if last is None else last
    if first >= last:
        return np.zeros(0, dtype=np.uint32)
    state = block.states[first * block.lanes : (first + 1) * block.lanes].copy()
    at, low = int(block.positions[first]), np.uint64((1 << table.bits) - 1)
    out = []
    for step in range(first * STEPS_PER_CHECKPOINT, min(last * STEPS_PER_CHECKPOINT, steps)):
        x = state[: min(block.lanes, block.n - step * block.lanes)]
        slot = x & low
        ids = table.ids[slot]
        x = table.shares[ids] * (x >> np.uint64(table.bits)) + slot - table.begins[ids]
        short = np.flatnonzero(x < LOW)
        x[short] = (x[short] << HALF) | block.words[at : at + len(short)]
        at += len(short)
        state[: len(x)] = x
        out.append(ids)
    return np.concatenate(out)
