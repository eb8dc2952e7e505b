"""Lossless coding of token ids in blocks that can be read on their own.

Ids are predicted by orders 2, 1 and 0: what followed the last two ids, what followed the last one, and which id leads by
majority.  A step's symbol says which prediction was right, or else the id's bit length, after which its lower bits follow.
Symbols are counted after the last two symbols.  The distribution after two symbols is mixed with that after one, and this
with that of all, each weighing as much as it has seen; the mixtures are renewed ever less often and drive a range coder.
All arithmetic is on integers, so that every machine reads what any other wrote.

Blocks share nothing.  Many are coded side by side, one array element each, so that numpy does the work.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

BLOCK_IDS = 4_096
SIDE_BY_SIDE = 1_024
ID_BITS = 18
SYMBOLS = 3 + ID_BITS + 1
TABLE_BITS = 10
#: Of the symbol before the last, only hits are told apart.
EARLIER = 4
U = np.uint64
WORD, HALF = U(32), U(16)


class Model:
    """What every block has seen so far: predictions for its next id, and frequencies of its next symbol."""

    def __init__(self, blocks: int):
        self.row = np.arange(blocks)
        self.after_one, self.after_two = (np.zeros(blocks << TABLE_BITS, np.int32) for _ in range(2))
        self.leader, self.lead = np.zeros(blocks, np.int32), np.zeros(blocks, np.int32)
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
        self.counts = np.zeros((blocks, SYMBOLS, EARLIER, SYMBOLS), np.int32)
        self.seen = self.counts.reshape(-1)  # the same numbers in one row
        self.context = self.row * (SYMBOLS * EARLIER)
        self.symbol, self.steps = np.zeros(blocks, np.int64), 0
        self.renew()

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids predicted by orders 2, 1 and 0."""
        mask, own = (1 << TABLE_BITS) - 1, self.row << TABLE_BITS
        self.one = own | (self.last * 40_503 >> 4) & mask
        self.two = own | (self.last * 40_503 + self.before * 30_011 >> 4) & mask
        return self.after_two.take(self.two), self.after_one.take(self.one), self.leader

    def renew(self) -> None:
        """Mix the counts to cumulative frequencies from 0 to 65,536, one row per block and context."""
        def mixed(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
            return ((counts << 16) + prior * 8) // (counts.sum(axis=-1, keepdims=True) + 8)

        one = self.counts.sum(axis=2, dtype=np.int32)
        share = mixed(one.sum(axis=1, dtype=np.int32), np.int32(65_536 // SYMBOLS))
        share = mixed(self.counts, mixed(one, share[:, None])[:, :, None])
        self.bounds = np.zeros((len(self.row) * SYMBOLS * EARLIER, SYMBOLS + 1), np.int32)
        np.cumsum(((share.reshape(-1, SYMBOLS) >> 1) * (65_536 - SYMBOLS - 1) >> 15) + 1, axis=1, out=self.bounds[:, 1:])
        self.bounds[:, -1] = 65_536

    def learn(self, ids: np.ndarray, symbol: np.ndarray) -> None:
        self.seen[self.context * SYMBOLS + symbol] += 1
        self.context = (self.row * SYMBOLS + symbol) * EARLIER + np.minimum(self.symbol, EARLIER - 1)
        self.symbol = symbol
        self.after_two[self.two] = self.after_one[self.one] = ids
        self.lead += np.where(ids == self.leader, np.int32(1), np.int32(-1))
        lost = self.lead < 0
        if lost.any():
            self.leader, self.lead = np.where(lost, ids, self.leader), np.where(lost, np.int32(1), self.lead)
        self.before, self.last = self.last, ids.astype(np.int64)
        self.steps += 1
        if self.steps % 1_024 == 0 or self.steps in (16, 64, 256):
            self.renew()


class Interval:
    """A range coder's interval per block, in 64 bits; its upper half is settled whenever the range fits the lower half."""

    def __init__(self, blocks: int):
        self.low, self.range = np.zeros(blocks, U), np.full(blocks, ~U(0))

    def narrow(self, part: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take ``size`` parts from ``start``; returns the blocks that are done with a 32-bit word, and these words."""
        self.low += part * start
        self.range = part * size
        done = np.flatnonzero(self.range < U(1) << WORD)
        low, width = self.low[done], self.range[done]
        edge = low + width - U(1) >> WORD << WORD  # an interval across a word's edge keeps its larger side
        left = np.where(edge > low, edge - low, width)
        right = width - left
        keep_right = right > left
        low, width = np.where(keep_right, edge, low), np.where(keep_right, right, left)
        self.low[done], self.range[done] = low << WORD, width << WORD
        return done, low >> WORD


def bit_length(x: np.ndarray) -> np.ndarray:
    return np.frexp(x.astype(np.float64))[1].astype(np.int64)


def _encode(blocks: np.ndarray) -> list[bytes]:
    """Code blocks of equal length, one per row."""
    count, steps = blocks.shape
    model, interval = Model(count), Interval(count)
    words, used = np.zeros((count, steps * 2 + 4), np.uint32), np.zeros(count, np.int64)

    def put(done: np.ndarray, word: np.ndarray) -> None:
        words[done, used[done]] = word
        used[done] += 1

    for ids in np.ascontiguousarray(blocks.T):
        two, one, zero = model.predict()
        length = bit_length(ids)
        symbol = np.where(ids == two, 0, np.where(ids == one, 1, np.where(ids == zero, 2, 3 + length)))
        at = model.context * (SYMBOLS + 1) + symbol
        start = model.bounds.take(at)
        put(*interval.narrow(interval.range >> HALF, start.astype(U), (model.bounds.take(at + 1) - start).astype(U)))
        free = np.where(symbol > 3, length - 1, 0)
        put(*interval.narrow(interval.range >> free.astype(U), np.where(symbol > 3, ids - (1 << free), 0).astype(U), U(1)))
        model.learn(ids, symbol)
    for shift in (WORD, U(0)):
        put(model.row, interval.low >> shift & U(0xFFFFFFFF))
    return [words[k, :n].astype("<u4").tobytes() for k, n in enumerate(used)]


def _decode(coded: list[bytes], steps: int) -> np.ndarray:
    count = len(coded)
    model, interval = Model(count), Interval(count)
    longest = max(len(c) for c in coded) // 4
    words = np.zeros((count, longest + 4), U)
    for k, c in enumerate(coded):
        words[k, :len(c) // 4] = np.frombuffer(c, "<u4")
    code, used = words[:, 0] << WORD | words[:, 1], np.full(count, 2)
    out = np.empty((steps, count), np.int32)

    def take(done: np.ndarray, _: np.ndarray) -> None:
        code[done] = code[done] << WORD | words[done, np.minimum(used[done], longest)]
        used[done] += 1

    for step in range(steps):
        predicted = model.predict()
        bounds = model.bounds.take(model.context, axis=0)
        part = interval.range >> HALF
        slot = np.minimum((code - interval.low) // part, U(65_535)).astype(np.int64)
        symbol = (bounds[:, 1:] <= slot[:, None]).sum(axis=1)
        at = model.row * (SYMBOLS + 1) + symbol
        start = bounds.take(at)
        take(*interval.narrow(part, start.astype(U), (bounds.take(at + 1) - start).astype(U)))
        free = np.where(symbol > 3, symbol - 4, 0)
        part = interval.range >> free.astype(U)
        rest = np.minimum((code - interval.low) // part, (U(1) << free.astype(U)) - U(1))
        take(*interval.narrow(part, rest, U(1)))
        ids = np.where(symbol > 3, (1 << free) + rest.astype(np.int64), 0)
        for k, guess in enumerate(predicted):
            ids = np.where(symbol == k, guess, ids)
        out[step] = ids
        model.learn(out[step], symbol)
    return out.T


def encode_blocks(ids: np.ndarray) -> list[dict]:
    """Blocks of up to ``BLOCK_IDS`` ids: their number, their crc32 as little-endian 32-bit integers, and the code."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << ID_BITS:
        raise ValueError(f"ids must lie from 0 to {(1 << ID_BITS) - 1}")
    whole = len(ids) // BLOCK_IDS
    rows = ids[:whole * BLOCK_IDS].astype(np.int32).reshape(whole, BLOCK_IDS)
    parts = [rows[k:k + SIDE_BY_SIDE] for k in range(0, whole, SIDE_BY_SIDE)] + [ids[whole * BLOCK_IDS:].astype(np.int32)[None]] * (len(ids) % BLOCK_IDS > 0)
    return [{"n": part.shape[1], "crc32": crc32(row.astype("<u4").tobytes()), "code": code} for part in parts for row, code in zip(part, _encode(part))]


def decode_blocks(blocks: list[dict]) -> np.ndarray:
    """The ids of consecutive blocks; raises if one does not match its checksum."""
    out: list = [np.zeros(0, np.int32)] * len(blocks)
    for n in sorted({b["n"] for b in blocks}):
        alike = [k for k, b in enumerate(blocks) if b["n"] == n]
        for at in range(0, len(alike), SIDE_BY_SIDE):
            some = alike[at:at + SIDE_BY_SIDE]
            for k, ids in zip(some, _decode([blocks[k]["code"] for k in some], n)):
                if crc32(ids.astype("<u4").tobytes()) != blocks[k]["crc32"]:
                    raise ValueError(f"block {k} is damaged")
                out[k] = ids
    return np.concatenate(out) if out else np.zeros(0, np.int32)
