"""Range asymmetric numeral system coding of integer symbols with a shared static table.

Symbols are dealt to lanes in turn.  Every lane has a coder state of its own,
so that all lanes advance together as one array, and all lanes' words go to
one stream.  At checkpoints the states are kept, so that decoding can start
there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: States lie in [2^31, 2^63) between symbols and move 32 bits at a time.
LOW = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)


@dataclass
class FrequencyTable:
    """Shares of the symbols in 2^bits parts; every symbol that occurs has one at least."""

    bits: int
    frequency: np.ndarray
    start: np.ndarray
    symbol: np.ndarray

    @classmethod
    def from_frequencies(cls, frequency: np.ndarray) -> FrequencyTable:
        frequency = frequency.astype(np.uint64)
        total = int(frequency.sum())
        return cls(max(total, 1).bit_length() - 1, frequency, np.cumsum(frequency) - frequency,
                   np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency.astype(np.int64)))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale ``counts`` to a power of two that leaves room for rare symbols."""
        counts = counts.astype(np.float64)
        seen = counts > 0
        parts = 1 << max(12, int(seen.sum()).bit_length() + 2)
        shares = np.where(seen, np.maximum(1, np.floor(counts / max(counts.sum(), 1) * parts)), 0).astype(np.int64)
        while seen.any() and (rest := parts - int(shares.sum())):
            top = int(shares.argmax())
            shares[top] += rest if rest > 0 else -min(-rest, int(shares[top]) // 2)
        return cls.from_frequencies(shares)


def encode(symbols: np.ndarray, table: FrequencyTable, lanes: int, every: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, and of each checkpoint the place in the words and the lanes' states.

    There is a checkpoint before every ``every`` * ``lanes`` symbols.
    """
    bits, limit = np.uint64(table.bits), np.uint64(63 - table.bits)
    state = np.full(lanes, LOW, np.uint64)
    chunks, written, places, states = [], 0, [], []
    for step in range(-(-len(symbols) // lanes) - 1, -1, -1):
        now = symbols[step * lanes:(step + 1) * lanes]
        x, frequency = state[:len(now)], table.frequency[now]
        full = x >= frequency << limit
        chunks.append(x[full].astype(np.uint32))
        written += len(chunks[-1])
        x[full] >>= WORD_BITS
        quotient = x // frequency
        x[:] = (quotient << bits) + (x - quotient * frequency) + table.start[now]
        if step % every == 0:
            places.append(written)
            states.append(state.copy())
    words = np.concatenate(chunks[::-1]) if chunks else np.zeros(0, np.uint32)
    return words, written - np.array(places[::-1], np.int64), np.array(states[::-1], np.uint64).reshape(-1, lanes)


def decode(words: np.ndarray, state: np.ndarray, count: int, table: FrequencyTable) -> np.ndarray:
    """The ``count`` symbols that follow a checkpoint; ``words`` begin at its place."""
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    state, lanes, at = state.copy(), len(state), 0
    symbols = np.empty(count, np.uint32)
    for start in range(0, count, lanes):
        x = state[:count - start]
        slot = x & mask
        now = table.symbol[slot]
        symbols[start:start + lanes] = now
        x[:] = table.frequency[now] * (x >> bits) + slot - table.start[now]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD_BITS) | words[at:at + len(low)]
        at += len(low)
    return symbols
