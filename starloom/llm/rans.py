"""A range asymmetric numeral system over one static frequency table, vectorised over lanes.

Symbol i of a block belongs to lane i modulo ``LANES``. All lanes of a step are coded
together, so the work per symbol is a share of a few numpy calls. Every ``STRIDE`` steps
the lane states and the position in the word stream are kept as a checkpoint: a block
can be decoded from any checkpoint on, and so in parallel parts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 1024
STRIDE = 256
#: Frequencies sum to 2**PRECISION.
PRECISION = 20
_LOW = np.uint64(1 << 31)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to 2**PRECISION, at least 1 for every symbol that occurs."""
    total, room = int(counts.sum()), 1 << PRECISION
    if total == 0:
        return np.zeros(len(counts), dtype=np.uint64)
    if np.count_nonzero(counts) > room:
        raise ValueError("more symbols occur than the table has room for")
    out = np.maximum(np.floor(counts / total * room).astype(np.int64), counts > 0)
    while (excess := int(out.sum()) - room) > 0:  # what the rare symbols were given comes from the frequent ones
        spare = np.argsort(-out, kind="stable")[:excess]
        out[spare[out[spare] > 1]] -= 1
    out[np.argmax(out)] -= excess
    return out.astype(np.uint64)


@dataclass
class EncodedBlock:
    """``words`` is the stream; row i of ``states`` and ``positions[i]`` start step i * STRIDE."""

    size: int
    words: np.ndarray
    states: np.ndarray
    positions: np.ndarray


class RangeCoder:
    def __init__(self, frequencies: np.ndarray):
        self._freq = frequencies.astype(np.uint64)
        self._start = np.concatenate([[0], np.cumsum(self._freq)[:-1]]).astype(np.uint64)
        self._symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> EncodedBlock:
        state = np.full(LANES, _LOW, dtype=np.uint64)
        steps = -(-len(symbols) // LANES)
        emitted, total, marks = [], 0, []
        for step in reversed(range(steps)):
            part = symbols[step * LANES:(step + 1) * LANES]
            freq, x = self._freq[part], state[:len(part)]
            full = x >= freq << np.uint64(63 - PRECISION)
            out = x[full]
            emitted.append(out.astype(np.uint32))  # the lower half
            total += len(out)
            x[full] = out >> np.uint64(32)
            quotient = x // freq
            x[:] = (quotient << np.uint64(PRECISION)) + (x - quotient * freq) + self._start[part]
            if step % STRIDE == 0:
                marks.append((state.copy(), total))
        marks.reverse()
        words = np.concatenate(emitted[::-1]) if emitted else np.zeros(0, dtype=np.uint32)
        return EncodedBlock(len(symbols), words, np.array([s for s, _ in marks], dtype=np.uint64).reshape(-1, LANES),
                            np.array([total - t for _, t in marks], dtype=np.int64))

    def decode(self, block: EncodedBlock, first: int = 0, last: int | None = None) -> np.ndarray:
        """Symbols from checkpoint ``first`` up to checkpoint ``last`` (by default all)."""
        last = len(block.positions) if last is None else min(last, len(block.positions))
        if first >= last:
            return np.zeros(0, dtype=np.uint32)
        begin, end = first * STRIDE * LANES, min(last * STRIDE * LANES, block.size)
        out = np.empty(end - begin, dtype=np.uint32)
        state, at = block.states[first].copy(), int(block.positions[first])
        for offset in range(0, len(out), LANES):
            x = state[:min(LANES, len(out) - offset)]
            slot = x & np.uint64((1 << PRECISION) - 1)
            found = self._symbol[slot]
            out[offset:offset + len(x)] = found
            x[:] = self._freq[found] * (x >> np.uint64(PRECISION)) + slot - self._start[found]
            low = np.flatnonzero(x < _LOW)
            x[low] = x[low] << np.uint64(32) | block.words[at:at + len(low)]
            at += len(low)
        return out
