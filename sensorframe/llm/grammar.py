"""A run-length grammar of a sequence, built by recompression.

Each level rewrites the one below it. Block compression turns every run of
one symbol into a single symbol; pair compression splits the alphabet in two
and turns each symbol of the one half, followed by one of the other, into a
single symbol. Equal stretches are rewritten alike except at their edges, so
how far two places agree is found by comparing a few symbols per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class Level:
    """Symbols of one level and the blocks that the next level's symbols stand for."""

    symbols: np.ndarray
    block: np.ndarray  # the block each symbol lies in
    starts: np.ndarray  # where each block starts, and the end
    above: np.ndarray  # the next level's symbols, one per block
    pairs: bool

    def steps(self, a: np.ndarray, b: np.ndarray, back: bool) -> tuple[np.ndarray, np.ndarray]:
        """How many equal symbols follow the borders ``a`` and ``b`` within
        their blocks, and whether they fill the rest of both blocks."""
        i, j = a - back, b - back
        in_a, in_b = self.block[i], self.block[j]
        if back:
            left_a, left_b = a - self.starts[in_a], b - self.starts[in_b]
        else:
            left_a, left_b = self.starts[in_a + 1] - a, self.starts[in_b + 1] - b
        equal = self.symbols[i] == self.symbols[j]
        steps = np.where(equal, np.minimum(left_a, left_b), 0)
        whole = equal & (left_a == left_b)
        if self.pairs:  # the first symbols are equal, the second need not be
            half = whole & (left_a == 2) & (self.above[in_a] != self.above[in_b])
            steps[half] = 1
            whole &= ~half
        return steps, whole


class Grammar:
    """Answers how far places of ``symbols`` agree. The sequence starts and
    ends with symbols that occur nowhere else, so every comparison ends."""

    def __init__(self, symbols: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.levels: list[Level] = []
        now = pd.factorize(symbols)[0]
        while (size := int(now.max(initial=-1)) + 1) < len(now):
            same = now[1:] == now[:-1]
            if runs := bool(same.any()):
                inner = np.r_[False, same]
            else:
                left = rng.random(size) < 0.5
                inner = np.r_[False, left[now[:-1]] & ~left[now[1:]]]
            starts = np.append(np.flatnonzero(~inner), len(now))
            lengths = np.diff(starts)
            if runs:
                rest = lengths
            else:
                rest = np.where(lengths == 2, now[starts[1:] - 1] + 1, 0)
            above = pd.factorize(now[starts[:-1]] * (int(rest.max()) + 1) + rest)[0]
            block = np.cumsum(~inner) - 1
            self.levels.append(Level(now, block, starts, above, not runs))
            now = above

    def agree(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols from the borders ``a`` and ``b`` on are equal, pair
        by pair; with ``back``, how many before them. ``a`` and ``b`` differ."""
        if not self.levels:
            return np.zeros(len(a), np.int64)
        sign = -1 if back else 1
        start, rows, waiting = a, np.arange(len(a)), []
        for level in self.levels:
            steps, whole = level.steps(a, b, back)
            a, b = a + sign * steps, b + sign * steps
            waiting.append((rows[~whole], a[~whole], b[~whole]))
            rows, a, b = rows[whole], a[whole], b[whole]
            if not len(rows):
                break
            # A border between blocks is the start of the block after it.
            a, b = level.block[a], level.block[b]
        else:  # the top level repeats no symbol
            waiting.append((rows, a, b))
        while len(waiting) > 1:
            above, up_a, up_b = waiting.pop()
            level = self.levels[len(waiting) - 1]
            a, b = level.starts[up_a], level.starts[up_b]
            steps, _ = level.steps(a, b, back)
            known = waiting.pop()
            waiting.append(
                tuple(
                    np.concatenate(x)
                    for x in zip(known, (above, a + sign * steps, b + sign * steps))
                )
            )
        rows, a, _ = waiting[0]
        found = np.empty(len(start), np.int64)
        found[rows] = sign * (a - start[rows])
        return found
