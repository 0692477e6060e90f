"""A small causal self-attention model over subword ids, trained and run in numpy.

One attention layer corrects a table of next-id probabilities.  Queries, keys and
values are looked up by id; a learned bias depends on the distance.  Texts are
scored in blocks of ``BLOCK`` positions.  A block attends to itself and to the block
before, so contexts overlap and each position is scored once, with at least
``BLOCK`` ids of context behind it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 32
WIDTH = 16
SLAB = 256  # blocks computed together
LIMIT = np.float32(60)  # exponents of a softmax
TINY = np.float32(1e-30)


@dataclass
class Blocks:
    """Positions cut into blocks: ids seen (two blocks), ids to predict, and which count."""

    seen: np.ndarray     # int, blocks x 2 BLOCK; the number of ids marks an empty place
    target: np.ndarray   # int, blocks x BLOCK
    counts: np.ndarray   # bool, blocks x BLOCK
    text: np.ndarray     # the text of each block


def cut(ids: np.ndarray, first: np.ndarray, n_ids: int) -> Blocks:
    """Blocks over texts laid end to end; ``first`` has one entry more than texts.

    Each text is preceded and followed by the last id, the mark for an end.
    """
    end = n_ids - 1
    size = np.diff(first) + 1
    start = np.concatenate([[0], np.cumsum(size)])
    seen = np.full(start[-1] + 2 * BLOCK, end)
    at = np.arange(len(ids)) + np.repeat(np.arange(len(size)), size - 1)
    seen[at + 1] = ids
    seen[start[:-1]] = end
    target = np.full(start[-1] + BLOCK, end)
    target[at] = ids
    blocks = -(-size // BLOCK)
    text = np.repeat(np.arange(len(size)), blocks)
    base = start[text] + BLOCK * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    back = base[:, None] + np.arange(-BLOCK, BLOCK)
    inside = (back >= start[text][:, None]) & (back < start[text + 1][:, None])
    here = base[:, None] + np.arange(BLOCK)
    return Blocks(np.where(inside, seen[np.maximum(back, 0)], n_ids), target[here], inside[:, BLOCK:], text)


def _exp(x: np.ndarray) -> np.ndarray:
    """Replace ``x`` by its exponential, with exponents held to ``LIMIT`` so that no sum can overflow or vanish."""
    np.clip(x, -LIMIT, LIMIT, out=x)
    return np.exp(x, out=x)


def _totals(x: np.ndarray) -> np.ndarray:
    """Sums along the last axis, which is kept (a product is faster than adding up many short rows)."""
    return x @ np.ones((x.shape[-1], 1), np.float32)


def _sums_by_id(ids: np.ndarray, grads: np.ndarray, n_ids: int) -> np.ndarray:
    """Add up the rows of ``grads`` that belong to the same id."""
    order = np.argsort(ids.ravel().astype(np.uint16), kind="stable")
    ids = ids.ravel()[order]
    runs = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    out = np.zeros((n_ids, grads.shape[-1]), np.float32)
    out[ids[runs]] = np.add.reduceat(grads.reshape(-1, grads.shape[-1])[order], runs, axis=0)
    return out


class AttentionModel:
    """``pairs`` holds log-probabilities of the next id given the last one; training adds the rest."""

    def __init__(self, pairs: np.ndarray, seed: int = 1):
        n = len(pairs)
        rng = np.random.default_rng(seed)
        self.pairs = np.vstack([pairs, np.zeros((1, n))]).astype(np.float32)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {"query": draw(n + 1, WIDTH), "key": draw(n + 1, WIDTH), "value": draw(n + 1, WIDTH),
                        "out": np.zeros((WIDTH, n), np.float32), "distance": np.zeros(2 * BLOCK, np.float32)}
        distance = BLOCK + np.arange(BLOCK)[:, None] - np.arange(2 * BLOCK)
        self.distance, self.earlier = np.maximum(distance, 0), (distance >= 0).astype(np.float32)

    def _forward(self, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        query, key, value = w["query"][seen[:, BLOCK:]], w["key"][seen], w["value"][seen]
        a = np.matmul(query, key.transpose(0, 2, 1)) / np.float32(WIDTH ** 0.5)
        a += w["distance"][self.distance]
        a = _exp(a)
        a *= self.earlier
        a *= (seen != len(self.pairs) - 1).astype(np.float32)[:, None, :]
        a[:, range(BLOCK), range(BLOCK, 2 * BLOCK)] += TINY  # places after a text's end see only themselves
        a /= _totals(a)
        mixed = np.matmul(a, value)
        logits = (mixed.reshape(-1, WIDTH) @ w["out"]).reshape(*mixed.shape[:2], -1)
        logits += self.pairs[seen[:, BLOCK:]]
        return query, key, value, a, mixed, logits

    def log_probabilities(self, blocks: Blocks) -> np.ndarray:
        """Natural logarithm of each counting position's probability, summed per block."""
        out = np.zeros(len(blocks.text))
        for i in range(0, len(out), SLAB):
            part = slice(i, i + SLAB)
            logits = self._forward(blocks.seen[part])[-1]
            hit = np.take_along_axis(logits, blocks.target[part][:, :, None], 2)
            hit = np.clip(hit, -LIMIT, LIMIT) - np.log(_totals(_exp(logits)))
            out[part] = (hit[:, :, 0] * blocks.counts[part]).sum(axis=1, dtype=np.float64)
        return out

    def _gradients(self, blocks: Blocks, rows: np.ndarray) -> dict[str, np.ndarray]:
        seen, w = blocks.seen[rows], self.weights
        query, key, value, a, mixed, p = self._forward(seen)
        share = blocks.counts[rows][:, :, None] / np.float32(max(1, blocks.counts[rows].sum()))
        p *= share / _totals(_exp(p))
        target = blocks.target[rows][:, :, None]
        np.put_along_axis(p, target, np.take_along_axis(p, target, 2) - share, 2)
        d_mixed = p @ w["out"].T
        d_s = np.matmul(d_mixed, value.transpose(0, 2, 1))
        d_s -= (d_mixed * mixed).sum(axis=2, keepdims=True)
        d_s *= a
        scale, n = np.float32(WIDTH ** -0.5), len(self.pairs)
        pulls = np.concatenate([np.matmul(d_s.transpose(0, 2, 1), query) * scale, np.matmul(a.transpose(0, 2, 1), d_mixed)], axis=2)
        keys_values = _sums_by_id(seen, pulls, n)
        return {"query": _sums_by_id(seen[:, BLOCK:], np.matmul(d_s, key) * scale, n),
                "key": keys_values[:, :WIDTH],
                "value": keys_values[:, WIDTH:],
                "out": mixed.reshape(-1, WIDTH).T @ p.reshape(-1, p.shape[2]),
                "distance": np.bincount(self.distance.ravel(), d_s.sum(axis=0).ravel(), 2 * BLOCK).astype(np.float32)}

    def train(self, blocks: Blocks, epochs: int = 3, batch: int = 64, rate: float = 0.01, seed: int = 1) -> None:
        """Adam steps over shuffled blocks."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, steps = 0, epochs * -(-len(blocks.text) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(blocks.text))
            for i in range(0, len(order), batch):
                step += 1
                now = rate * (1 - step / (steps + 1))
                for k, g in self._gradients(blocks, order[i:i + batch]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] -= np.float32(now) * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.99 ** step)) + np.float32(1e-6))
