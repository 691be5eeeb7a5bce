"""Adaptive context-mixing range coder for token ids.

Ids are cut into blocks. Each block starts from a fresh model, so it can be
decoded alone. The model predicts the next id from the last one (order 1) and
the last two (order 2); how often such predictions held so far, for each pair
of confidences, weighs them against an order-0 distribution over ranges of ids.
The mixed distribution drives a range coder with 64-bit arithmetic.

All blocks of a call advance together, one id at a time, as lanes of numpy
arrays: the cost of a step is shared by thousands of blocks.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 4096
MAX_ID = (1 << 20) - 2

_NONE = (1 << 20) - 1  # an id that never occurs
_GROUPS = 9  # log2 of the groups of a lane's context table
_LEVELS = 3  # confidences 0 to 3
_SURER, _SUREST = 1 << 20, _LEVELS << 20  # a context table holds an id and, above it, its confidence
_HIT2, _HIT1, _RANGES = 0, 1, 2  # symbols: the guess of order 2, that of order 1, then the ranges
# Order-0 ranges of ids: each is twice as wide as the last, but for the outermost ones.
_BITS = np.array([0, 0, 6, *range(6, 16), 19, 19], np.uint64)  # log2 of a symbol's width
_BASE = np.array([0, 0, 0, *(1 << k for k in range(6, 17)), (1 << 16) + (1 << 19)], np.int64)
_RANGE = np.searchsorted(_BASE[_RANGES:], np.arange(0, 1 << 20, 64), side="right") + _RANGES - 1  # of 64 ids each

# A distribution is a row of 16 cumulative frequencies; symbol s lies between entries s and s + 1.
_TOTAL = 13  # log2 of the sum of frequencies
_LEAST = 4  # frequencies don't fall below it
_SPLIT = np.arange(16)
_EVEN = (_SPLIT << _TOTAL) // 15
_ONLY = _SPLIT * _LEAST + (_SPLIT > np.arange(15)[:, None]) * ((1 << _TOTAL) - 15 * _LEAST)  # all for one symbol
_ONLY = _ONLY.astype(np.int16)

_ONE, _32, _56 = np.uint64(1), np.uint64(32), np.uint64(56)
_LOW = np.uint64((1 << 32) - 1)
_WORD = np.uint64(1 << 32)
_BYTES = np.uint64(0x0101010101010101)  # times it, the top byte is the sum of all bytes


class _Model:
    """The predictions of all lanes and what they have learned."""

    def __init__(self, lanes: int):
        self.step = 0
        self.cells = np.arange(lanes) * 16  # a lane's first row; also where its row starts in ``mixed``
        self.rows = np.tile(_EVEN.astype(np.int16), (lanes * 16, 1))
        # The last id chooses a group of four slots, of which the first is for order 1. The id before it
        # chooses one of the others, for order 2. So both are found in one place of the memory.
        self.table = np.full(lanes * 4 << _GROUPS, _NONE, np.int32)
        self.groups = np.arange(lanes) * 4 << _GROUPS
        self.slots = np.stack([self.groups, self.groups + 1])
        self.other = np.ones(lanes, np.int64)

    def predict(self) -> np.ndarray:
        """Each lane's distribution of the next symbol."""
        self.seen = self.table.take(self.slots)
        self.guess1, self.guess2 = self.guesses = self.seen & _NONE
        sure1, sure2 = self.seen >> 20
        self.row = self.cells + (sure2 * (_LEVELS + 1) + sure1)
        self.mixed = self.rows.take(self.row, axis=0)
        return self.mixed

    def learn(self, symbol: np.ndarray, ids: np.ndarray) -> None:
        self.step += 1
        new = _ONLY.take(symbol, axis=0)
        new -= self.mixed
        new >>= 3 if self.step < 24 else 4 if self.step < 200 else 5  # early ids count for more
        new += self.mixed
        self.rows.view("V32")[self.row, 0] = new.view("V32")[:, 0]
        ids = ids.astype(np.int32)
        entries = np.minimum(self.seen + _SURER, ids | _SUREST)
        np.copyto(entries, ids, where=self.guesses != ids)
        self.table[self.slots] = entries
        mixed = ids * np.int32(40503)
        np.add(self.groups, (mixed >> 2) & ((4 << _GROUPS) - 4), out=self.slots[0])
        np.add(self.slots[0], self.other, out=self.slots[1])
        self.other = ((mixed >> 4 & 0xFFFF) * 3 >> 16) + 1


def _narrow(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Narrow intervals to one leading word each: what to skip, then the new width."""
    left = _WORD - (low & _LOW)
    within = np.minimum(width, left)
    right = width - within
    return left * (right > left), np.maximum(within, right)


def encode_blocks(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """The codes of consecutive blocks of ``block_ids`` ids (the last may be shorter)."""
    if not len(ids):
        return []
    if int(ids.min()) < 0 or int(ids.max()) > MAX_ID:
        raise ValueError(f"token ids must be from 0 to {MAX_ID}")
    lanes = -(-len(ids) // block_ids)
    length = min(block_ids, len(ids))
    padded = np.zeros(lanes * length, np.int32)  # zeros fill up the last block
    padded[: len(ids)] = ids
    steps = np.ascontiguousarray(padded.reshape(lanes, length).T)
    model = _Model(lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    words = np.zeros((length + 2) * lanes, np.uint32)  # an id takes one at most
    at = np.arange(lanes)  # where a lane's next word goes
    for step in steps:
        now = step.astype(np.int64)
        mixed = model.predict().reshape(-1)
        symbol = _RANGE.take(now >> 6)
        np.copyto(symbol, _HIT1, where=now == model.guess1)
        np.copyto(symbol, _HIT2, where=now == model.guess2)
        cell = model.cells + symbol
        first = mixed.take(cell)
        count = mixed.take(cell + 1) - first
        unit = width >> np.uint64(_TOTAL)
        width = unit * count.astype(np.uint64) >> _BITS.take(symbol)
        inner = (now - _BASE.take(symbol)) * (symbol >= _RANGES)
        low += unit * first.astype(np.uint64) + width * inner.astype(np.uint64)
        small = np.flatnonzero(width < _WORD)
        if small.size:
            start = low[small]
            skip, span = _narrow(start, width[small])
            start += skip
            to = at[small]
            words[to] = start >> _32
            at[small] = to + lanes
            low[small], width[small] = start << _32, span << _32
        model.learn(symbol, now)
    last = low + (width - _ONE)
    words[at] = last >> _32
    words[at + lanes] = last & _LOW
    codes = np.ascontiguousarray(words.reshape(-1, lanes).T, "<u4")
    return [row[: k + 2].tobytes() for row, k in zip(codes, at // lanes)]


def decode_blocks(codes: list[bytes], n_ids: int, block_ids: int = BLOCK_IDS) -> np.ndarray:
    """The ids that ``encode_blocks`` was given; ``n_ids`` is their number."""
    if not n_ids:
        return np.zeros(0, np.int32)
    lanes = len(codes)
    steps = np.zeros((min(block_ids, n_ids), lanes), np.int32)
    longest = max(map(len, codes)) + 8
    words = np.frombuffer(b"".join(c.ljust(longest, b"\0") for c in codes), "<u4")
    words = np.ascontiguousarray(words.reshape(lanes, -1).T, np.uint32).reshape(-1)
    model = _Model(lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    offset = words[:lanes].astype(np.uint64) << _32 | words[lanes : 2 * lanes]  # the code less ``low``
    at = np.arange(lanes) + 2 * lanes  # where a lane's next word is
    for step in steps:
        mixed = model.predict()
        unit = width >> np.uint64(_TOTAL)
        value = np.minimum(offset // unit, np.uint64((1 << _TOTAL) - 1)).astype(np.int16)
        below = (mixed <= value[:, None]).view(np.uint64)
        symbol = ((below[:, 0] + below[:, 1]) * _BYTES >> _56).astype(np.int64) - 1
        cell, mixed = model.cells + symbol, mixed.reshape(-1)
        first = mixed.take(cell)
        count = mixed.take(cell + 1) - first
        bits = _BITS.take(symbol)
        width = unit * count.astype(np.uint64) >> bits
        start = unit * first.astype(np.uint64)
        inner = np.minimum((offset - start) // width, (_ONE << bits) - _ONE)
        start += width * inner
        low += start
        offset -= start
        now = _BASE.take(symbol) + inner.astype(np.int64)
        np.copyto(now, model.guess1, where=symbol == _HIT1)
        np.copyto(now, model.guess2, where=symbol == _HIT2)
        small = np.flatnonzero(width < _WORD)
        if small.size:
            start = low[small]
            skip, span = _narrow(start, width[small])
            of = at[small]
            offset[small] = (offset[small] - skip) << _32 | words[of]
            at[small] = of + lanes
            low[small], width[small] = (start + skip) << _32, span << _32
        step[:] = now
        model.learn(symbol, now)
    return steps.T.reshape(-1)[:n_ids]
