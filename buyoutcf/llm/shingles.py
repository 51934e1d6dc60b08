"""Word shingles of texts as 64-bit hashes, many texts at a time."""

from __future__ import annotations

import numpy as np

#: Words of a shingle.
SHINGLE = 5
#: Bytes of text that are hashed together; the arrays for it take many times that memory.
TOGETHER = 250_000

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_runs(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` bytes."""
    total = np.zeros(len(data) - length + 1, np.uint64)
    done, power, part = 0, np.uint64(_BASE), _BYTE[data]
    # Runs double in length; those for the set bits of ``length`` are joined.
    width = 1
    while True:
        if length & width:
            ahead = part[done : done + len(total)]
            total = total * power + ahead
            done += width
        if 2 * width > length:
            return mix(total)
        part = part[:-width] * power + part[width:]
        power, width = np.uint64(int(power) ** 2 % 2**64), 2 * width


class Shingler:
    """Distinct shingles of texts; keeps tables between calls."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def _words(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each word."""
        raw = np.frombuffer(data, np.uint8)
        if len(raw) >= len(self.up):
            self.up, self.down = _powers(_BASE, len(raw) + 1), _powers(_BACK, len(raw) + 1)
        space = np.concatenate(([True], _SPACE[raw], [True]))
        edge = np.flatnonzero(space[1:] != space[:-1])
        start, end = edge[::2], edge[1::2]
        upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * self.up[: len(raw)], dtype=np.uint64)))
        return start, mix((upto[end] - upto[start]) * self.down[start] + (end - start).astype(np.uint64))

    def _some(self, texts: list[bytes]) -> list[np.ndarray]:
        start, word = self._words(b" ".join(texts))
        ends = np.cumsum([len(t) + 1 for t in texts])
        upto = np.concatenate(([0], np.searchsorted(start, ends)))
        run = word.copy()
        runs = [run]
        for k in range(1, SHINGLE):
            run = mix(run[:-1] * np.uint64(_BASE) + word[k:]) if len(run) > 1 else run[:0]
            runs.append(run)
        out = []
        for a, b in zip(upto[:-1].tolist(), upto[1:].tolist(), strict=True):
            if b - a >= SHINGLE:
                found = np.sort(runs[-1][a : b - SHINGLE + 1])
                out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
            else:
                out.append(runs[b - a - 1][a : a + 1] if b > a else word[:0])
        return out

    def sets(self, texts: list[str | None]) -> list[np.ndarray]:
        """Sorted distinct shingles of each text, letter case of A-Z aside.

        Fewer words than a shingle has count as one shingle; none, as no shingle.
        """
        out: list[np.ndarray] = []
        part: list[bytes] = []
        size = 0
        for text in texts:
            part.append((text or "").encode().translate(_LOWER))
            size += len(part[-1])
            if size >= TOGETHER:
                out += self._some(part)
                part, size = [], 0
        return out + self._some(part) if part else out
