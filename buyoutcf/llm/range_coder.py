"""Adaptive context-mixing range coder for token ids.

A block codes its ids on many lanes side by side, each lane a stretch of the block
with a range coder of its own; one array operation advances all of them. They share a
model that starts afresh with every block, so each block can be read on its own.

Three orders predict an id. Order 2 and order 1 each name the id that they expect
after the last two or the last one; order 0 knows how often every id occurred. They
are mixed by how often each was right where both were about as reliable as now, so an
id costs one step of the coder. The model learns from all lanes after 1, 4, 16, 64, ...
steps, which the reader can follow.

A block is a head (ids, CRC-32 of the ids as 32-bit integers, 16-bit words), the
number of words of each lane as 16-bit integers, and the words lane by lane; all
little-endian.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids of a block at most, and of a lane at least and at most.
BLOCK, SHORT, LONG = 1 << 21, 64, 256
_HEAD = struct.Struct("<3I")
_IDS = 1 << 16
#: Bits of the shares of the orders, and of the shares of ids within order 0.
_MIX, _ZERO = np.uint64(12), np.uint64(20)
#: The range is cut into 2**32 shares; it never stays below 2**48, and the coder emits its settled top 16 bits.
_SHARES, _WORD, _SETTLED = np.uint64(32), np.uint64(16), np.uint64(48)
_LEAST = np.uint64(1 << 48)
_LEVELS = 4
_PAIRS = 1 << 18


class _Model:
    """What the ids of a block so far say about the next ones."""

    def __init__(self) -> None:
        # By context: the id expected, with its reliability from bit 16 on; how often one was expected, and rightly.
        self.expected = [np.zeros(size, np.uint32) for size in (_PAIRS, _IDS)]
        self.tried, self.right = ([np.zeros(size, np.uint32) for size in (_PAIRS, _IDS)] for _ in range(2))
        self.ways, self.seen = np.ones((_LEVELS**2, 3)), np.zeros(_IDS, np.int64)
        self._share()

    def _share(self) -> None:
        """Cut the range by the counts so far; everything possible keeps a share."""
        room = (1 << int(_MIX)) - 3
        widths = 1 + np.floor(self.ways / self.ways.sum(axis=1, keepdims=True) * room).astype(np.uint64)
        widths[:, 2] += np.uint64(1 << int(_MIX)) - widths.sum(axis=1)
        self.width, self.edge = widths.ravel(), (np.cumsum(widths, axis=1) - widths).ravel()
        room = (1 << int(_ZERO)) - _IDS
        often = 1 + self.seen * room // max(1, int(self.seen.sum()))
        often[often.argmax()] += (1 << int(_ZERO)) - often.sum()
        self.often, self.below = often.astype(np.uint64), (np.cumsum(often) - often).astype(np.uint64)
        self.id_at = np.repeat(np.arange(_IDS, dtype=np.uint16), often)

    @staticmethod
    def _contexts(before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (before * np.uint32(0x9E3779B1) + last * np.uint32(0x85EBCA6B)) >> np.uint32(14), last

    def predict(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids that order 2 and order 1 expect, and the place of their shares."""
        two, one = (cells.take(at) for cells, at in zip(self.expected, self._contexts(before, last), strict=True))
        place = (two >> np.uint32(16)) * np.uint32(3 * _LEVELS) + (one >> np.uint32(16)) * np.uint32(3)
        return two & np.uint32(0xFFFF), one & np.uint32(0xFFFF), place

    def span(self, place: np.ndarray, way: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the share of an id begins, and its size, if it is coded the given way."""
        at, by_count = place + way, way == 2
        width = self.width.take(at)
        first = (self.edge.take(at) << _ZERO) + width * (self.below.take(ids) * by_count)
        return first, width * np.where(by_count, self.often.take(ids), np.uint64(1 << int(_ZERO)))

    @staticmethod
    def way(two: np.ndarray, one: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """0 if order 2 expected the id, 1 if only order 1 did, else 2."""
        return (two != ids) * (np.uint32(1) + (one != ids))

    def learn(self, before: np.ndarray, last: np.ndarray, ids: np.ndarray) -> None:
        two, one, place = self.predict(before, last)
        self.ways += np.bincount(place + self.way(two, one, ids), minlength=self.ways.size).reshape(self.ways.shape)
        for order, (at, expected) in enumerate(zip(self._contexts(before, last), (two, one), strict=True)):
            tried, right = self.tried[order], self.right[order]
            tried += np.bincount(at, minlength=len(tried)).astype(np.uint32)
            right += np.bincount(at[expected == ids], minlength=len(tried)).astype(np.uint32)
            latest = self.expected[order] & np.uint32(0xFFFF)
            kept = 2 * right > tried
            follows = latest.copy()
            follows[at] = ids  # of several, the last
            level = (tried > 0) * np.uint32(1) + (4 * right > tried) + (4 * right > 3 * tried)
            self.expected[order] = np.where(kept, latest, follows) | (level.astype(np.uint32) << np.uint32(16))
        self.seen += np.bincount(ids, minlength=_IDS)
        self._share()


class _Lanes:
    """The range coders of all lanes of a block."""

    def __init__(self, lanes: int) -> None:
        self.low, self.wide = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
        self.used = np.zeros(lanes, np.int64)

    def narrow(self, first: np.ndarray, share: np.ndarray, move) -> None:
        """Go on with a share of each range; ``move(lanes)`` writes or reads one word for each lane given."""
        part = self.wide >> _SHARES
        self.low += part * first
        self.wide = part * share
        who = np.arange(len(part))
        low, wide = self.low, self.wide
        while True:
            settled = ((low ^ (low + wide)) >> _SETTLED) == 0
            go = np.flatnonzero(settled | (wide < _LEAST))
            if not len(go):
                return
            low, wide, settled, who = low[go], wide[go], settled[go], who[go]
            # a thin range across a change of the top bits is cut off there
            wide = np.where(settled, wide, (~low + np.uint64(1)) & (_LEAST - np.uint64(1)))
            move(who)
            low, wide = low << _WORD, wide << _WORD
            self.low[who], self.wide[who] = low, wide
            self.used[who] += 1


def _shape(ids: int) -> tuple[int, int]:
    """Steps and lanes of a block."""
    steps = min(max(SHORT, -(-ids // (BLOCK // LONG))), ids)
    return steps, -(-ids // steps)


def _learning_steps(steps: int) -> list[tuple[int, int]]:
    """Runs of steps after which the model learns."""
    ends = [0] + [1 << i for i in range(0, steps.bit_length(), 2) if 1 << i < steps] + [steps]
    return list(zip(ends, ends[1:]))


def _encode_block(ids: np.ndarray) -> bytes:
    steps, lanes = _shape(len(ids))
    # two rows of zeros in front stand for the ids before the first
    table = np.zeros((lanes, steps + 2), np.uint32)
    padded = np.zeros(lanes * steps, np.uint32)
    padded[: len(ids)] = ids
    table[:, 2:] = padded.reshape(lanes, steps)
    table = np.ascontiguousarray(table.T)
    model, coder, words = _Model(), _Lanes(lanes), np.zeros((3 * steps + 1, lanes), np.uint16)

    def write(who: np.ndarray) -> None:
        words[coder.used[who], who] = coder.low[who] >> _SETTLED

    for start, end in _learning_steps(steps):
        for step in range(start, end):
            before, last, now = table[step], table[step + 1], table[step + 2]
            two, one, place = model.predict(before, last)
            coder.narrow(*model.span(place, model.way(two, one, now), now), write)
        if end < steps:
            model.learn(table[start:end].ravel(), table[start + 1 : end + 1].ravel(), table[start + 2 : end + 2].ravel())
    # one more word names a number within the last range
    words[coder.used, np.arange(lanes)] = (coder.low + (_LEAST - np.uint64(1))) >> _SETTLED
    used = coder.used + 1
    written = words.T[np.arange(len(words)) < used[:, None]]
    return _HEAD.pack(len(ids), zlib.crc32(ids.astype("<u4")), len(written)) + used.astype("<u2").tobytes() + written.astype("<u2").tobytes()


def encode(ids: np.ndarray) -> bytes:
    """Blocks of the given ids (below 65536), one behind the other."""
    if len(ids) and ids.max() >= _IDS:
        raise ValueError("ids above 65535 can't be coded")
    return b"".join(_encode_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK))


def _decode_block(n: int, used: np.ndarray, written: np.ndarray) -> np.ndarray:
    steps, lanes = _shape(n)
    starts = np.cumsum(used) - used
    written = np.concatenate([written, np.zeros(1, np.uint16)]).astype(np.uint64)
    table = np.zeros((steps + 2, lanes), np.uint32)
    model, coder, code = _Model(), _Lanes(lanes), np.zeros(lanes, np.uint64)

    def word(who: np.ndarray, ahead: np.ndarray) -> np.ndarray:
        """Words of the given lanes; zeros follow the last one."""
        return written[np.where(ahead < used[who], starts[who] + ahead, len(written) - 1)]

    def read(who: np.ndarray) -> None:
        code[who] = (code[who] << _WORD) | word(who, coder.used[who] + 4)

    for ahead in range(4):
        code = (code << _WORD) | word(np.arange(lanes), np.full(lanes, ahead))
    top = np.uint64((1 << int(_SHARES)) - 1)
    for start, end in _learning_steps(steps):
        for step in range(start, end):
            two, one, place = model.predict(table[step], table[step + 1])
            value = np.minimum((code - coder.low) // (coder.wide >> _SHARES), top)
            mix, edge = value >> _ZERO, model.edge.take(place + 2)
            way = (mix >= model.edge.take(place + 1)) + (mix >= edge).astype(np.uint32)
            by_count = (value - (edge << _ZERO)) // model.width.take(place + 2)
            counted = model.id_at.take(by_count.astype(np.int64), mode="clip")
            now = np.where(way == 2, counted, np.where(way == 1, one, two)).astype(np.uint32)
            table[step + 2] = now
            coder.narrow(*model.span(place, way, now), read)
        if end < steps:
            model.learn(table[start:end].ravel(), table[start + 1 : end + 1].ravel(), table[start + 2 : end + 2].ravel())
    return table[2:].T.reshape(-1)[:n].astype("<u4")


def decode(data: bytes) -> np.ndarray:
    """Ids of the given blocks; raises ValueError if a block is damaged."""
    blocks, at = [np.zeros(0, "<u4")], 0
    while at < len(data):
        n, crc, size = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        if not 0 < n <= BLOCK or len(data) < at + 2 * (_shape(n)[1] + size):
            raise ValueError(f"block {len(blocks) - 1} is damaged")
        used = np.frombuffer(data, "<u2", _shape(n)[1], at).astype(np.int64)
        at += 2 * len(used)
        if used.sum() != size:
            raise ValueError(f"block {len(blocks) - 1} is damaged")
        blocks.append(_decode_block(n, used, np.frombuffer(data, "<u2", size, at)))
        at += 2 * size
        if zlib.crc32(blocks[-1]) != crc:
            raise ValueError(f"block {len(blocks) - 2} is damaged")
    return np.concatenate(blocks)
