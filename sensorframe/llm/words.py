"""Hash the words of a text with array operations instead of one by one."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# ASCII except letters and digits.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256)
LOWER[0x41:0x5B] += 32
RANDOM = np.random.default_rng(20240229)
OF_BYTE = RANDOM.integers(1, 2**63, 256, np.uint64)[LOWER]
OF_PLACE = RANDOM.integers(1, 2**63, 64, np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
SEGMENT = 1 << 18
PIECE = 64


def powers(base: int, n: int) -> np.ndarray:
    row = np.full(n, base, np.uint64)
    row[:1] = 1
    return np.multiply.accumulate(row)


POWERS, BACK = powers(BASE, SEGMENT), powers(INVERSE, SEGMENT)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str, apart: np.ndarray = SPACE) -> np.ndarray:
    """A 64-bit hash of each word, A-Z counting as a-z. ``apart`` marks the
    bytes between words: ASCII white space, or all signs with ``SIGNS``.

    Long words are hashed in pieces: a polynomial modulo 2**64 gives some
    different words of about a thousand letters the same value.
    """
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = ~apart[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if (ends - starts).max(initial=0) <= PIECE:
        return piece_hashes(raw, starts, ends)
    count = -(-(ends - starts) // PIECE)
    first = np.cumsum(count) - count
    number = np.arange(count.sum()) - np.repeat(first, count)
    starts = np.repeat(starts, count) + number * PIECE
    found = piece_hashes(raw, starts, np.minimum(starts + PIECE, np.repeat(ends, count)))
    later = number > 0
    found[later] = mixed(found[later] + mixed(number[later].astype(np.uint64)))
    return np.add.reduceat(found, first)


def piece_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end, at most ``PIECE`` of them."""
    out, at = [], 0
    while at < len(starts):  # segments keep the tables of powers short
        origin = starts[at]
        upto = int(np.searchsorted(ends, origin + SEGMENT, side="right"))
        part = OF_BYTE[raw[origin : ends[upto - 1]]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * POWERS[: len(part)], out=sums[1:])
        s, e = starts[at:upto] - origin, ends[at:upto] - origin
        out.append(mixed((sums[e] - sums[s]) * BACK[s]))
        at = upto
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words; none if there are fewer."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total += hashes[i : i + count] * OF_PLACE[i]
    return mixed(total)
