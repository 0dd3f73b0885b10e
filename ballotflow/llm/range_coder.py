"""Adaptive range coding of token ids, many blocks side by side.

A block is coded on its own, from a fresh model, so blocks need no order and
run as the lanes of numpy arrays: each step codes one id of every block.

The model mixes three contexts. Given the last two ids, the last one, or none,
each context predicts an id: the one that followed there before, or the
block's most frequent one. Its confidence is how often predictions of its
standing came true. For each predicted id, the confidences of all contexts
are mixed into one chance by adding up their log odds, for or against, with
weights that learn from every id coded. An id that no context predicts is
coded by its place in a small table of the block's latest ids, or else by its
bit length, whose counts adapt too, and its remaining bits.

All tables that decide a chance hold whole steps, and sums are taken in a fixed
order, so every machine decodes what another one coded.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
SLOT_BITS = 10
#: Size of the table of latest ids.
RECENT_BITS = 8
#: Steps after which new counts of bit lengths take effect.
REFRESH = 16
#: How fast the weights of the contexts learn.
RATE = np.float32(0.02)
#: Log odds of a chance in 4096ths, and the chance for log odds in 256ths from -8 to 8.
_ODDS = np.round(256 * np.log((np.arange(4096) + 0.5) / (4095.5 - np.arange(4096)))).astype(np.float32) / np.float32(256)
_CHANCE = np.round(65536 / (1 + np.exp(-np.arange(-2048, 2049) / 256))).astype(np.float32) / np.float32(65536)
_U = np.uint64
_WORD, _MASK = _U(32), _U(0xFFFFFFFF)
_SCALE_BITS = 12
_SCALE = 1 << _SCALE_BITS
_LENGTHS = 33
_HEADER = np.dtype([("ids", "<u4"), ("words", "<u4"), ("crc32", "<u4")])


class _Model:
    """Predicted ids and their chances for every lane."""

    def __init__(self, lanes: int) -> None:
        slots = lanes << SLOT_BITS
        self.lane = np.arange(lanes)
        self.guess = np.zeros((2, slots), np.uint32)
        self.standing = np.zeros((2, slots), np.uint8)
        self.often, self.lead = np.zeros(lanes, np.uint32), np.zeros(lanes, np.int64)
        self.last, self.before = np.zeros(lanes, np.uint32), np.zeros(lanes, np.uint32)
        # How often each context was right, by standing; it starts as if a few predictions had been seen.
        self.seen = np.full((3, lanes * 4), 4, np.float32)
        self.right = np.tile(np.array([[0.1, 1, 2, 3.4], [0.1, 0.6, 1.4, 2.6], [0.1, 0.1, 0.2, 0.2]], np.float32), lanes)
        # For each predicted id, the weights of the three contexts and of a constant.
        start = np.array([[0.8, 0.4, 0.2, 0], [0, 0.9, 0.2, 0], [0, 0, 1, 0]], np.float32)
        self.weights = np.repeat(start[:, :, None], lanes, axis=2)
        self.evidence = np.zeros((3, 4, lanes), np.float32)
        self.evidence[:, 3] = 0.5
        self.recent = np.zeros((lanes, 1 << RECENT_BITS), np.uint32)
        self.tried, self.found = np.full(lanes, 2, np.float32), np.ones(lanes, np.float32)
        self.lengths, self.steps = np.ones((lanes, _LENGTHS), np.int32), 0

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The three predicted ids, and the upper bounds of the scale's shares for them, a recent id and any other."""
        if self.steps % REFRESH == 0:
            full = self.lengths.sum(axis=1) > 1 << 14
            self.lengths[full] = (self.lengths[full] + 1) // 2
            self.shares, self.sums = self.lengths.copy(), np.cumsum(self.lengths, axis=1, dtype=np.int32)
        self.steps += 1
        high = np.uint32(32 - SLOT_BITS)
        one = self.last * np.uint32(0x9E3779B1)
        two = (one ^ (self.before * np.uint32(0x85EBCA6B))) * np.uint32(0xC2B2AE35)
        self.slot = (self.lane << SLOT_BITS) + np.stack([two >> high, one >> high])
        guesses = np.stack([self.guess[0][self.slot[0]], self.guess[1][self.slot[1]], self.often])
        self.record = self.lane * 4 + np.stack([
            self.standing[0][self.slot[0]], self.standing[1][self.slot[1]], np.minimum(self.lead, 12) >> 2]).astype(np.int64)
        confidence = np.take_along_axis(self.right, self.record, 1) / np.take_along_axis(self.seen, self.record, 1)
        odds = _ODDS[(confidence * np.float32(4095)).astype(np.int64)]
        against = -np.maximum(odds, 0)
        second_first, second_often, first_often = guesses[0] == guesses[1], guesses[0] == guesses[2], guesses[1] == guesses[2]
        x = self.evidence
        x[0, 0], x[1, 1], x[2, 2] = odds
        x[0, 1] = np.where(second_first, odds[1], against[1])
        x[0, 2] = np.where(second_often, odds[2], against[2])
        x[1, 2] = np.where(first_often, odds[2], against[2])
        y = self.weights * x
        mixed = y[:, 0] + y[:, 1] + y[:, 2] + y[:, 3]
        self.chance = _CHANCE[(np.clip(mixed, -8, 8) * np.float32(256)).astype(np.int64) + 2048]
        self.chance[1][second_first] = 0
        self.chance[2][second_often | first_often] = 0
        left, upper = np.float32(1), []
        for k, chance in enumerate((*self.chance, self.found / self.tried)):
            left = left * (1 - chance)
            upper.append(((1 - left) * (_SCALE - 16)).astype(np.int64) + 2 * (k + 1))
        return guesses, np.stack([*upper, np.full(len(self.lane), _SCALE)])

    def place(self, ids: np.ndarray) -> np.ndarray:
        """Where the table of latest ids holds each of ``ids``, or would: in one of two places, the second if the first is taken."""
        first, second = (((ids * np.uint32(x)) >> np.uint32(32 - RECENT_BITS)).astype(np.int64) for x in (0x9E3779B1, 0x85EBCA6B))
        there = self.recent[self.lane, first]
        return np.where((there == ids) | ((there == 0) & (self.recent[self.lane, second] != ids)), first, second)

    def update(self, ids: np.ndarray, guesses: np.ndarray, case: np.ndarray) -> None:
        hit = guesses == ids
        self.tried += case >= 3
        self.found += case == 3
        self.recent[self.lane, self.place(ids)] = ids
        # An id is tried only if those before it were wrong, and once.
        error = (hit - self.chance) * (self.chance > 0)
        error[1][hit[0]] = 0
        error[2][hit[0] | hit[1]] = 0
        self.weights += (RATE * error.astype(np.float32))[:, None] * self.evidence
        for k in range(3):
            seen, right = self.seen[k], self.right[k]
            at = self.record[k]
            keep = np.where(seen[at] > 250, np.float32(0.5), np.float32(1))
            seen[at] = seen[at] * keep + 1
            right[at] = right[at] * keep + hit[k]
        for k in range(2):
            at, standing = self.slot[k], self.standing[k][self.slot[k]]
            replaced = ~hit[k] & (standing <= 1)
            self.guess[k][at] = np.where(replaced, ids, guesses[k])
            self.standing[k][at] = np.where(hit[k], np.minimum(standing + 1, 3), np.where(replaced, 1, standing - 1))
        self.lead += np.where(hit[2], 1, -1)
        lost = self.lead < 0
        self.often[lost], self.lead[lost] = ids[lost], 1
        self.before, self.last = self.last, ids


def _settle(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes whose upper word is settled, and all spans, cut where a narrow one straddles two upper words."""
    same = (low ^ (low + span - _U(1))) >> _WORD == 0
    narrow = ~same & (span <= _MASK)
    return same | narrow, np.where(narrow, (~low + _U(1)) & _MASK, span)


class _Encoder:
    def __init__(self, lanes: int, steps: int) -> None:
        self.low, self.span = np.zeros(lanes, _U), np.full(lanes, ~_U(0))
        self.out, self.size = np.zeros((lanes, 3 * steps + 2), np.uint32), np.zeros(lanes, np.int64)

    def put(self, at: np.ndarray, start: np.ndarray, share: np.ndarray, total) -> None:
        unit = self.span[at] // total
        low, span = self.low[at] + unit * start, unit * share
        done, span = _settle(low, span)
        lanes = at[done]
        self.out[lanes, self.size[lanes]] = low[done] >> _WORD
        self.size[lanes] += 1
        shift = done * _WORD
        self.low[at], self.span[at] = low << shift, span << shift

    def finish(self) -> None:
        lanes = np.arange(len(self.low))
        for word in (self.low >> _WORD, self.low & _MASK):
            self.out[lanes, self.size] = word
            self.size += 1


class _Decoder:
    def __init__(self, words: np.ndarray) -> None:
        self.words, self.at = words, np.full(len(words), 2)
        self.low, self.span = np.zeros(len(words), _U), np.full(len(words), ~_U(0))
        self.code = words[:, 0].astype(_U) << _WORD | words[:, 1].astype(_U)

    def peek(self, at: np.ndarray, total) -> np.ndarray:
        self.unit = self.span[at] // total
        return np.minimum((self.code[at] - self.low[at]) // self.unit, total - _U(1))

    def take(self, at: np.ndarray, start: np.ndarray, share: np.ndarray) -> None:
        low, span = self.low[at] + self.unit * start, self.unit * share
        done, span = _settle(low, span)
        shift, code, lanes = done * _WORD, self.code[at], at[done]
        code <<= shift
        code[done] |= self.words[lanes, self.at[lanes]]
        self.at[lanes] += 1
        self.code[at], self.low[at], self.span[at] = code, low << shift, span << shift


def _bit_length(x: np.ndarray) -> np.ndarray:
    return np.frexp(x.astype(np.float64))[1].astype(np.int64)


def encode_blocks(ids: np.ndarray, block: int = BLOCK_IDS) -> bytes:
    """Coded blocks of up to ``block`` ids each, each with its length and checksum in front."""
    ids = np.ascontiguousarray(ids, dtype=np.uint32)
    lanes = -(-len(ids) // block)
    sizes = np.full(lanes, block)
    sizes[-1:] = len(ids) - block * (lanes - 1)
    grid = np.zeros(lanes * block, np.uint32)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, block).T)
    model, coder, everyone = _Model(lanes), _Encoder(lanes, block), np.arange(lanes)
    zero = np.zeros((1, lanes), np.int64)
    for now in grid[:max(sizes, default=0)]:
        guesses, upper = model.predict()
        bounds = np.concatenate([zero, upper])
        place = model.place(now)
        case = np.select([*(guesses == now), model.recent[everyone, place] == now], range(4), 4)
        start = bounds[case, everyone]
        coder.put(everyone, start.astype(_U), (bounds[case + 1, everyone] - start).astype(_U), _U(_SCALE))
        at = np.flatnonzero(case == 3)
        coder.put(at, place[at].astype(_U), np.ones(len(at), _U), _U(1 << RECENT_BITS))
        at = np.flatnonzero(case == 4)
        if len(at):
            rest = now[at]
            size = _bit_length(rest)
            own = model.shares[at, size]
            coder.put(at, (model.sums[at, size] - own).astype(_U), own.astype(_U), model.sums[at, -1].astype(_U))
            bits = np.maximum(size - 1, 0).astype(_U)
            coder.put(at, rest.astype(_U) & ((_U(1) << bits) - _U(1)), np.ones(len(at), _U), _U(1) << bits)
            model.lengths[at, size] += 24
        model.update(now, guesses, case)
    coder.finish()
    parts = []
    for k in range(lanes):
        own = ids[k * block:k * block + sizes[k]]
        parts += [np.array([(len(own), coder.size[k], zlib.crc32(own.astype("<u4").tobytes()))], _HEADER).tobytes(),
                  coder.out[k, :coder.size[k]].astype("<u4").tobytes()]
    return b"".join(parts)


def decode_blocks(coded: bytes) -> np.ndarray:
    """The ids of all blocks in a row; a block that does not match its checksum raises an error."""
    heads, words, at = [], [], 0
    while at < len(coded):
        head = np.frombuffer(coded, _HEADER, 1, at)[0]
        at += _HEADER.itemsize
        heads.append(head)
        words.append(np.frombuffer(coded, "<u4", int(head["words"]), at))
        at += 4 * int(head["words"])
    if not heads:
        return np.zeros(0, np.uint32)
    sizes = np.array([int(h["ids"]) for h in heads])
    padded = np.zeros((len(heads), max(map(len, words)) + 3 * int(sizes.max()) * int(sizes.min() < sizes.max()) + 2), np.uint32)
    for k, own in enumerate(words):
        padded[k, :len(own)] = own
    lanes = len(heads)
    model, coder, everyone = _Model(lanes), _Decoder(padded), np.arange(lanes)
    grid = np.zeros((sizes.max(), lanes), np.uint32)
    zero = np.zeros((1, lanes), np.int64)
    for step in range(len(grid)):
        guesses, upper = model.predict()
        bounds = np.concatenate([zero, upper])
        case = (coder.peek(everyone, _U(_SCALE)).astype(np.int64) >= upper[:4]).sum(axis=0)
        start = bounds[case, everyone]
        coder.take(everyone, start.astype(_U), (bounds[case + 1, everyone] - start).astype(_U))
        now = guesses[np.minimum(case, 2), everyone]
        at = np.flatnonzero(case == 3)
        place = coder.peek(at, _U(1 << RECENT_BITS))
        coder.take(at, place, np.ones(len(at), _U))
        now[at] = model.recent[at, place.astype(np.int64)]
        at = np.flatnonzero(case == 4)
        if len(at):
            sums = model.sums[at]
            size = (coder.peek(at, sums[:, -1].astype(_U)).astype(np.int32)[:, None] >= sums).sum(axis=1)
            own = model.shares[at, size]
            coder.take(at, (sums[np.arange(len(at)), size] - own).astype(_U), own.astype(_U))
            bits = np.maximum(size - 1, 0).astype(_U)
            rest = coder.peek(at, _U(1) << bits)
            coder.take(at, rest, np.ones(len(at), _U))
            now[at] = np.where(size > 0, rest | (_U(1) << bits), 0)
            model.lengths[at, size] += 24
        model.update(now, guesses, case)
        grid[step] = now
    ids = np.concatenate([grid[:n, k] for k, n in enumerate(sizes)])
    edge = 0
    for head, n in zip(heads, sizes, strict=True):
        if zlib.crc32(ids[edge:edge + n].astype("<u4").tobytes()) != head["crc32"]:
            raise ValueError("a block of token ids does not match its checksum")
        edge += n
    return ids
