"""Hashes of all windows of consecutive words of a text, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

#: Multiplier of the polynomial over word hashes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C17
INVERSE = pow(BASE, -1, 1 << 64)
#: Word hashes that one process remembers before it starts afresh.
REMEMBERED = 500_000
#: Which bytes separate words: space and tab to carriage return.
SEPARATES = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes of a text that are hashed together; only a longer word takes more.
BLOCK = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


#: A fixed, evenly spread number for each byte.
BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class WindowHasher(dict):
    """64-bit hashes of word windows; equal windows have equal hashes on every machine."""

    def __init__(self) -> None:
        super().__init__()
        self._grow(1 << 12)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(BASE, n), _powers(INVERSE, n)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def totals(self, words: list[bytes]) -> np.ndarray:
        """Running sums from which ``windows`` takes windows of any length."""
        return self._sums(np.array([self[word] for word in words], dtype=np.uint64))

    def text_totals(self, text: bytes) -> np.ndarray:
        """The same for the words of a text, hashed from its bytes without splitting it."""
        data = np.frombuffer(text, dtype=np.uint8)
        inside = np.concatenate([[False], ~SEPARATES[data], [False]])
        borders = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = borders[::2], borders[1::2]
        blocks = np.searchsorted(starts, np.arange(BLOCK, len(data), BLOCK))
        hashes = [np.zeros(0, np.uint64)]
        for first, after in zip(np.split(starts, blocks), np.split(ends, blocks)):
            if len(first):
                sums = self._sums(BYTES[data[first[0] : after[-1]]])
                at = first - first[0]
                hashes.append(mix((sums[after - first[0]] - sums[at]) * self.down[at]))
        return self._sums(np.concatenate(hashes))

    def _sums(self, hashes: np.ndarray) -> np.ndarray:
        n = len(hashes)
        if n > len(self.up):
            self._grow(2 * n)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.up[:n], dtype=np.uint64)])

    def windows(self, totals: np.ndarray, length: int, starts: np.ndarray | None = None) -> np.ndarray:
        """The hash of the window of ``length`` words at each start (by default at all)."""
        if starts is None:
            starts = np.arange(max(0, len(totals) - length))
        return mix((totals[starts + length] - totals[starts]) * self.down[starts])
