"""A causal self-attention language model that copies, trained and run in NumPy.

At each position a text's next token comes from one softmax over the tokens that
followed earlier positions of its window and one more slot, the bigram prior. So
probabilities add up to 1 without a sum over the vocabulary. Queries and keys
are the learned vectors of the current and the previous token.

Texts are cut into blocks. A block's tokens attend to those before them in it
and to all of the block before it: windows overlap, and each token is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

BLOCK = 128
CHUNK = 64
#: Blocks whose weights are held at once.
CACHED = 4
#: Larger exponents would leave the range of single precision.
MOST_EXPONENT = 80
DISCOUNT = 0.7


@dataclass
class Prior:
    """Bigram probabilities with absolute discounting; what the discount leaves goes to all tokens by their frequency."""

    listed: tuple[tuple[np.ndarray, np.ndarray], ...]  # sorted pairs (first token * 2**32 + second token) and their chances
    begins: np.ndarray  # by first token: how many pairs it begins
    rest: np.ndarray  # by first token
    single: np.ndarray  # by token

    @classmethod
    def from_counts(cls, pairs: np.ndarray, counts: np.ndarray, singles: np.ndarray, followers: np.ndarray | None = None) -> "Prior":
        """``singles``: how often each token occurs, which is also how often it begins a pair.

        ``followers``: how many distinct tokens follow each one, needed if ``pairs`` are not all there are.
        """
        if followers is None:
            followers = np.bincount(pairs >> 32, minlength=len(singles))
        begins = np.maximum(singles, 1)
        rest = np.where(singles > 0, DISCOUNT * followers / begins, 1)
        return cls((), begins, rest, (singles + 0.1) / (singles.sum() + 0.1 * len(singles))).also(pairs, counts)

    def also(self, pairs: np.ndarray, counts: np.ndarray) -> "Prior":
        """This prior with more pairs listed, none of them listed before."""
        if not len(pairs):
            return self
        pairs, at = np.unique(pairs, return_index=True)
        chance = (counts[at] - DISCOUNT) / self.begins[pairs >> 32]
        return replace(self, listed=(*self.listed, (pairs, chance.astype(np.float32))))

    def __call__(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        found = self.rest[x] * self.single[y]
        pair = x.astype(np.int64) << 32 | y
        for pairs, chance in self.listed:
            at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
            found += np.where(pairs[at] == pair, chance[at], 0)
        return found


@dataclass
class Attention:
    now: np.ndarray  # (tokens, width): vectors of the current token
    before: np.ndarray  # of the previous one
    none: np.ndarray  # (tokens,): weight of the prior
    distance: np.ndarray  # (BLOCK, 2 * BLOCK); -inf where a key isn't earlier than the query

    @classmethod
    def fresh(cls, tokens: int, width: int = 12, seed: int = 42) -> "Attention":
        """Random vectors of length 2, so equal tokens attend to each other from the start."""
        vectors = np.random.default_rng(seed).standard_normal((2, tokens, width))
        vectors *= 2 / np.linalg.norm(vectors, axis=2, keepdims=True)
        earlier = np.arange(2 * BLOCK) < np.arange(BLOCK)[:, None] + BLOCK
        return cls(*vectors.astype(np.float32), np.full(tokens, 9, np.float32), np.where(earlier, 0, -np.inf).astype(np.float32))

    def _attend(self, x: np.ndarray, w: np.ndarray, y: np.ndarray, opens: np.ndarray, prior: np.ndarray) -> Iterator[tuple]:
        """Unscaled softmax weights, totals, hits and probabilities for all blocks but the first, which is context only.

        They come for few blocks at a time, whose weights fit a core's cache.
        """
        h, none, prior = np.concatenate([self.now[x], self.before[w]], axis=-1), self.none[x[1:]], prior.astype(np.float32)
        # No product is larger than the greatest squared length, so mostly the prior's weight can serve as the largest one.
        bounded = np.square(h).sum(axis=-1).max() - none.min() < MOST_EXPONENT
        one, earlier = np.ones((*x.shape, 1), np.float32), np.exp(self.distance[:, BLOCK:])
        keys = np.ascontiguousarray(np.concatenate([h, one], axis=-1).transpose(0, 2, 1))
        keys = np.concatenate([keys[:-1], keys[1:]], axis=2)
        # Powers of two are quicker than those of e.
        queries = np.concatenate([h[1:], -none[..., None]], axis=-1) * np.float32(np.log2(np.e))
        rows, places = _repeats(y, opens)
        ends = np.searchsorted(rows, np.arange(0, none.size + CACHED * BLOCK, CACHED * BLOCK))
        for i, at in enumerate(range(0, len(none), CACHED)):
            part = slice(at, at + CACHED)
            weight = queries[part] @ keys[part]
            own = np.float32(1)
            if not bounded:
                weight[..., BLOCK:] += self.distance[:, BLOCK:]
                weight[opens[1:][part], :, :BLOCK] = -np.inf
                top = np.maximum(weight.max(axis=-1), 0)
                weight -= top[..., None]
                own = np.exp2(-top)
            np.exp2(weight, out=weight)
            weight[..., BLOCK:] *= earlier
            weight[opens[1:][part], :, :BLOCK] = 0
            total = np.einsum("bij->bi", weight) + own
            row = rows[ends[i] : ends[i + 1]] - at * BLOCK
            hits = row * (2 * BLOCK) + places[ends[i] : ends[i + 1]]
            copied = np.bincount(row, weight.ravel()[hits], total.size).reshape(total.shape).astype(np.float32)
            yield part, h[at : at + CACHED + 1], weight, own / total, total, hits, row, (copied + own * prior[part]) / total

    def scores(self, texts: list[np.ndarray], end_id: int, prior: Prior) -> np.ndarray:
        """log10 probability of each text, given as ids with ``end_id`` last."""
        owner = np.repeat(np.arange(len(texts)), [-(-len(t) // BLOCK) for t in texts])
        total = np.zeros(len(texts))
        for at, x, w, y, opens in _chunks(texts, end_id):
            real = y[1:] >= 0
            chance = np.concatenate([part[-1] for part in self._attend(x, w, y, opens, prior(x[1:], np.maximum(y[1:], 0)))])
            logs = np.log10(np.where(real, chance, 1), dtype=np.float64).sum(axis=1)
            total += np.bincount(owner[at : at + len(logs)], logs, len(texts))
        return total

    def train(self, texts: list[np.ndarray], end_id: int, prior: Prior, rate: float = 0.05) -> np.ndarray:
        """One pass of Adagrad; returns how often each token was met."""
        met = np.zeros(len(self.none))
        past = [np.full_like(p, 1e-6) for p in (self.now, self.before, self.none)]
        width = self.now.shape[1]
        for _, x, w, y, opens in _chunks(texts, end_id):
            base = prior(x[1:], np.maximum(y[1:], 0))
            step, by_none = np.zeros((*x.shape, 2 * width), np.float32), np.zeros(base.shape)
            for part, h, weight, none, total, hits, rows, chance in self._attend(x, w, y, opens, base):
                real = y[1:][part] >= 0
                # Slope of the log probability by each logit: weight / total * (hit / chance - 1). The factor of the row is left to the small side.
                weight.ravel()[hits] *= 1 - 1 / chance.ravel()[rows]
                share = np.where(real, -1 / total, 0).astype(np.float32)[..., None]
                back = ((h[1:] * share).transpose(0, 2, 1) @ weight).transpose(0, 2, 1)
                keys = np.concatenate([h[:-1], h[1:]], axis=1)
                step[1:][part] += weight @ keys * share + back[:, BLOCK:]
                step[:-1][part] += back[:, :BLOCK]
                by_none[part] = none * (base[part] - chance) * real / chance
            rows = x.ravel(), w.ravel(), x[1:].ravel()
            steps = step[..., :width].reshape(-1, width), step[..., width:].reshape(-1, width), by_none.reshape(-1, 1)
            for table, squares, at, change in zip((self.now, self.before, self.none[:, None]), (past[0], past[1], past[2][:, None]), rows, steps):
                order = np.argsort(at, kind="stable")
                starts = np.flatnonzero(np.diff(at[order], prepend=-1))
                tokens = at[order[starts]]
                mean = np.add.reduceat(change[order], starts, axis=0, dtype=np.float64) / np.sqrt(len(at))
                past_squares = squares[tokens] + mean**2
                squares[tokens] = past_squares
                table[tokens] += rate * mean / np.sqrt(past_squares)
            met += np.bincount(rows[2], minlength=len(met))
        return met


def _repeats(y: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each next token stood before in its window: its place after the first block, in order, and the earlier place in the window."""
    places = np.arange(y.size)
    block = places // BLOCK
    first = np.maximum(block - 1 + opens[block], 0) * BLOCK
    found = np.sort(y.ravel().astype(np.int64) << 32 | places)
    at = found & 0xFFFFFFFF
    start, n = np.zeros((2, y.size), np.int64)
    start[at] = np.searchsorted(found, found - at + first[at])
    n[at] = places
    n -= start
    n[:BLOCK] = 0
    n[y.ravel() < 0] = 0
    rows = np.repeat(places, n)
    earlier = at[np.arange(len(rows)) + np.repeat(start - np.cumsum(n) + n, n)]
    return rows - BLOCK, earlier - (block[rows] - 1) * BLOCK


def _chunks(texts: list[np.ndarray], end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of blocks: where they start, current, previous and next tokens (-1: none), and which blocks open a text.

    Each run begins with the block before it, for context.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    blocks = -(-sizes // BLOCK)
    starts = BLOCK * (1 + np.cumsum(blocks) - blocks)
    y = np.full(BLOCK * (1 + blocks.sum()), -1, np.int32)
    if sizes.sum():
        y[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)] = np.concatenate(texts)
    starts = starts[sizes > 0]
    x = np.append(np.int32(end_id), y[:-1])
    x[starts] = end_id
    x[x < 0] = end_id
    w = np.append(np.int32(end_id), x[:-1])
    w[starts] = end_id
    opens = np.zeros(len(y) // BLOCK, bool)
    opens[starts // BLOCK] = True
    x, w, y = (v.reshape(-1, BLOCK) for v in (x, w, y))
    for at in range(0, len(y) - 1, CHUNK):
        part = slice(at, at + CHUNK + 1)
        yield at, x[part], w[part], y[part], opens[part]
