"""Range asymmetric numeral system (rANS) for integer symbols, in NumPy.

Many coder states ("lanes") take turns over a block's symbols, so one array
operation codes a symbol in every lane. Checkpoints keep all lanes' states at
fixed steps; the segments between them decode side by side.

State invariant: 2**31 <= state < 2**63, renormalised by 32-bit words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


@dataclass(frozen=True)
class FrequencyTable:
    """Symbols in ascending order, with frequencies that add up to ``2**bits``."""

    symbols: np.ndarray
    freqs: np.ndarray
    bits: int

    @staticmethod
    def from_counts(symbols: np.ndarray, counts: np.ndarray, min_bits: int = 16) -> "FrequencyTable":
        order = np.argsort(symbols)
        symbols, counts = np.asarray(symbols)[order].astype("<u4"), np.asarray(counts, float)[order]
        bits = max(min_bits, int(len(symbols)).bit_length() + 1)
        if not len(symbols):
            return FrequencyTable(symbols, np.zeros(0, np.uint64), bits)
        freqs = np.maximum(1, np.floor(counts / counts.sum() * (1 << bits))).astype(np.int64)
        rest = (1 << bits) - int(freqs.sum())
        if rest > 0:
            freqs[np.argmax(freqs)] += rest
        while rest < 0:
            top = int(np.argmax(freqs))
            taken = min(-rest, int(freqs[top]) // 2)
            freqs[top] -= taken
            rest += taken
        return FrequencyTable(symbols, freqs.astype(np.uint64), bits)



@dataclass(frozen=True)
class Coded:
    n: int
    lanes: int
    every: int
    states: np.ndarray  # (checkpoints, lanes)
    offsets: np.ndarray  # words read before each checkpoint
    words: np.ndarray


class Coder:
    def __init__(self, table: FrequencyTable):
        self.table = table
        self.starts = np.concatenate([[0], np.cumsum(table.freqs)[:-1]]).astype(np.uint64) if len(table.freqs) else table.freqs
        self.slots = np.repeat(np.arange(len(table.freqs), dtype=np.uint32), table.freqs.astype(np.int64))
        size = int(table.symbols.max()) + 1 if len(table.symbols) else 0
        self.places = np.full(size, -1, np.int32)
        self.places[table.symbols] = np.arange(len(table.symbols))

    def encode(self, ids: np.ndarray, lanes: int = 1024, every: int = 128) -> Coded:
        n, bits = len(ids), np.uint64(self.table.bits)
        if n and int(ids.max()) >= len(self.places):
            raise ValueError("a symbol is missing from the frequency table")
        at = self.places[ids]
        if n and at.min() < 0:
            raise ValueError("a symbol is missing from the frequency table")
        lanes = max(1, min(lanes, n))
        steps = -(-n // lanes)
        # A symbol of the full range leaves a state as it is, and so pads the last step.
        freqs = np.full(steps * lanes, 1 << self.table.bits, np.uint64)
        starts = np.zeros(steps * lanes, np.uint64)
        freqs[:n], starts[:n] = self.table.freqs[at], self.starts[at]
        freqs, starts = freqs.reshape(steps, lanes), starts.reshape(steps, lanes)
        limits = freqs << np.uint64(63 - self.table.bits)
        x = np.full(lanes, LOW, np.uint64)
        words, states = [], []
        for step in range(steps - 1, -1, -1):
            full = x >= limits[step]
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> WORD, x)
            whole, part = np.divmod(x, freqs[step])
            x = (whole << bits) + part + starts[step]
            if step % every == 0:
                states.append(x)
        read = np.concatenate([[0], np.cumsum([len(w) for w in words[::-1]])]).astype("<i8")
        return Coded(
            n, lanes, every, np.array(states[::-1], "<u8").reshape(-1, lanes), read[:steps:every] if steps else read[:0],
            np.concatenate(words[::-1]) if words else np.zeros(0, "<u4"),
        )

    def decode(self, coded: Coded) -> np.ndarray:
        """All whole segments side by side, then the last one, which may be short."""
        segment = coded.every * coded.lanes
        whole = coded.n // segment
        parts = [self._segments(coded, 0, whole, segment)] if whole else []
        if coded.n % segment:
            parts.append(self._segments(coded, whole, whole + 1, coded.n % segment))
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")

    def _segments(self, coded: Coded, first: int, end: int, size: int) -> np.ndarray:
        bits, lanes = np.uint64(self.table.bits), coded.lanes
        mask = np.uint64((1 << self.table.bits) - 1)
        x, at = coded.states[first:end].astype(np.uint64), coded.offsets[first:end].copy()
        out = np.empty((end - first, size), np.uint32)
        for start in range(0, size, lanes):
            now = x[:, : min(lanes, size - start)]
            low = now & mask
            found = self.slots[low]
            out[:, start : start + lanes] = found
            now = self.table.freqs[found] * (now >> bits) + low - self.starts[found]
            short = now < LOW
            taken = np.cumsum(short, axis=1)
            rows, columns = np.nonzero(short)
            now[rows, columns] = (now[rows, columns] << WORD) | coded.words[at[rows] + taken[rows, columns] - 1]
            at += taken[:, -1]
            x[:, : now.shape[1]] = now
        return self.table.symbols[out.ravel()]
