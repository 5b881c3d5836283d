"""Hashed word shingles of whole texts, computed with NumPy over the UTF-8 bytes.

Words are runs of bytes other than space and tab to carriage return, with A-Z lower-cased.
Each word gets a 64-bit polynomial hash (odd random base, random value per byte, then a
mixing step), and each run of ``width`` successive words a 64-bit hash of its word hashes.
A text with fewer words is one shingle of its whole sequence; one without words has none.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 20
_U64 = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C55
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


class _Powers:
    """Powers of the base and of its inverse modulo 2^64, extended when a longer block comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 1 << 14)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _blocks(data: bytes):
    """Cut long data at white space, so that no word is divided."""
    start = 0
    while len(data) - start > _BLOCK:
        end = start + _BLOCK
        while end < len(data) and not _WHITE[data[end]]:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:] if start else data


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    out = []
    for block in _blocks(data):
        raw = np.frombuffer(block, np.uint8)
        edge = np.flatnonzero(np.diff(_WHITE[raw], prepend=True, append=True))
        if not len(edge):
            continue
        starts, ends = edge[::2], edge[1::2]
        up, down = _POWERS.upto(len(raw))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_VALUES[raw] * up[: len(raw)], out=sums[1:])
        out.append(mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def all_shingles(text: str | None, width: int) -> np.ndarray:
    """Shingle hashes of a text in order, repeats included (a null text has none)."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return words
    n = min(width, len(words))
    count = len(words) - n + 1
    total = np.full(count, n * 0x632BE59BD9B4E019 & _U64, np.uint64)
    for k in range(n):
        total += words[k : k + count] * _FACTORS[k]
    return mix(total)


def distinct_shingles(text: str | None, width: int) -> np.ndarray:
    """Distinct shingle hashes of a text, ascending."""
    return np.unique(all_shingles(text, width))
