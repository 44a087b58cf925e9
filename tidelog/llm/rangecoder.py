"""An adaptive range coder for token ids, in blocks that are reset and checked one by one.

Three predictions are mixed for each id: the id that mostly follows the previous
two (order 2), the one that mostly follows the previous one (order 1), and how
often each id occurs otherwise (order 0).  A ``Model`` learns them from all ids
that are coded together and is stored with them.  How much of the probability
the first two get adapts while a block is coded, after every ``RUN`` ids and apart
for strong and weak guesses, and starts afresh with each block.

Blocks hold ``BLOCK`` ids and carry a checksum.  All blocks advance together, an
id a step, so the arithmetic runs on whole arrays.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import compress, crc32, decompress

import numpy as np

BLOCK = 512
RUN = 16                 # a divisor of BLOCK
SHARE_BITS = 12
MAX_FREQUENCY_BITS = 20  # with the bits of a share, 32: what an interval always has
LEVEL_BITS = 3           # strength of a guess
LEVELS = 1 << LEVEL_BITS
CONTEXT_BITS = 16       # with those of an id at most 32, for most vocabularies
RARE = 4                 # guesses that come true less often aren't worth storing
SLOWNESS = 5             # of the shares' adaptation
LOWEST, HIGHEST = 1 << 8, 60 << 10  # a share's limits, out of 2 ** 16; both guesses always keep a part
WORD = np.uint64(32)
SHARE = np.uint64(SHARE_BITS)
WIDE = np.uint64(1 << 32)
LOW_WORD = np.uint64((1 << 32) - 1)


class BlockChecksumError(ValueError):
    """A block's decoded ids don't match its checksum."""


def _context(one: np.ndarray, two: np.ndarray, bits: int) -> np.ndarray:
    """A number of ``bits`` bits for the previous id and the one before it."""
    mixed = one.astype(np.uint32, copy=False) * np.uint32(2654435761)
    mixed += two.astype(np.uint32, copy=False) * np.uint32(2246822519)
    mixed >>= np.uint32(32 - bits)
    return mixed


def _guesses(contexts: np.ndarray, following: np.ndarray, size: int) -> np.ndarray:
    """Per context, what follows it most often, with the guess's strength in the low bits."""
    bits = int(following.max(initial=0)).bit_length()
    pairs = contexts.astype(np.uint32 if bits + (size - 1).bit_length() <= 32 else np.uint64)  # short numbers are sorted faster
    pairs <<= bits
    pairs |= following
    pairs.sort()
    first = np.append(0, np.flatnonzero(pairs[1:] != pairs[:-1]) + 1)[:len(pairs)]
    n = np.diff(first, append=len(pairs))
    pairs = pairs[first]
    context = (pairs >> bits).astype(np.int64)
    total = np.bincount(context, n, size).astype(np.int64)
    often = np.flatnonzero(n >= RARE)
    often = often[np.argsort(n[often], kind="stable")]  # the most frequent is written last and stays
    pairs, n, context = pairs[often], n[often], context[often]
    best, hits = np.zeros(size, np.int64), np.zeros(size, np.int64)
    best[context], hits[context] = pairs & (1 << bits) - 1, n
    level = np.minimum(hits * LEVELS // np.maximum(total, 1), LEVELS - 1)
    return np.where(level > 0, best << LEVEL_BITS | level, 0).astype(np.uint32)


class Model(NamedTuple):
    """What is known of some ids; all but ``alphabet`` speaks of places in it."""

    alphabet: np.ndarray   # the distinct ids, ascending
    frequency: np.ndarray  # of ids that aren't guessed; a power of two in total
    after_one: np.ndarray  # guess by the previous id
    after_two: np.ndarray  # guess by the context of the previous two

    @classmethod
    def of(cls, ids: np.ndarray) -> tuple[Model, np.ndarray]:
        """The model of some ids, and the ids as places in its alphabet."""
        alphabet = np.flatnonzero(np.bincount(ids))  # ids are places in a vocabulary: such tables are small
        place_of = np.zeros(int(alphabet.max(initial=0)) + 1, np.uint32)
        place_of[alphabet] = np.arange(len(alphabet))
        places = place_of.take(ids)
        size, bits = max(1, len(alphabet)), min(CONTEXT_BITS, max(8, len(ids).bit_length() - 2))
        contexts = _context(places[1:-1], places[:-2], bits)
        after_one = _guesses(places[:-1], places[1:], size)
        after_two = _guesses(contexts, places[2:], 1 << bits)
        is_open = np.ones(len(places), bool)
        is_open[2:] = ((after_two.take(contexts) >> LEVEL_BITS != places[2:])
                       & (after_one.take(places[1:-1]) >> LEVEL_BITS != places[2:]))
        total = 1 << max(16, size.bit_length() + 1)
        if total > 1 << MAX_FREQUENCY_BITS:
            raise ValueError(f"{size} distinct ids are too many for one model")
        seen = np.bincount(places[is_open], minlength=size)
        frequency = 1 + seen * (total - size) // max(1, seen.sum())
        frequency[frequency.argmax()] += total - frequency.sum()
        return cls(alphabet, frequency, after_one, after_two), places

    def to_bytes(self) -> bytes:
        return compress(b"".join(np.asarray(a, "<u4").tobytes() for a in ([len(self.alphabet)], [len(self.frequency)], *self)))

    @classmethod
    def from_bytes(cls, stored: bytes) -> Model:
        values = np.frombuffer(decompress(stored), "<u4")
        ids, size = map(int, values[:2])
        return cls(*np.split(values[2:], np.cumsum([ids, size, size])))


class Mixer:
    """The shares of the predictions for many blocks at once; coder and decoder keep equal ones."""

    def __init__(self, model: Model, blocks: int):
        self.model, self.bits = model, len(model.after_two).bit_length() - 1
        self.row = np.arange(blocks) * LEVELS
        start = np.clip((2 * np.arange(LEVELS) + 1) << (15 - LEVEL_BITS), LOWEST, HIGHEST)
        start[0] = LOWEST
        self.shares = [np.tile(start, blocks) for _ in range(2)]

    def predict(self, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, ...]:
        """For the previous id and the one before it, in one step or many: the guesses of orders 2 and 1,
        where their shares of the interval end, and which shares these are."""
        found = [self.model.after_two.take(_context(one, two, self.bits)).astype(np.int64),
                 self.model.after_one.take(one).astype(np.int64)]
        slots = [f & LEVELS - 1 | self.row for f in found]
        by_two, by_one = (f >> LEVEL_BITS for f in found)
        second, first = (s.take(at) >> 16 - SHARE_BITS for s, at in zip(self.shares, slots))
        first = ((1 << SHARE_BITS) - second) * first >> SHARE_BITS
        return by_two, by_one, second, second + first * (by_two != by_one), *slots

    def learn(self, slots: list[np.ndarray], hits: list[np.ndarray]) -> None:
        """Move the shares towards how often their guesses came true in a run."""
        for shares, used, hit in zip(self.shares, slots, hits):
            missed, true = np.bincount((2 * used + hit).reshape(-1), minlength=2 * len(shares)).reshape(-1, 2).T
            shares += (true * (HIGHEST - LOWEST) - (missed + true) * (shares - LOWEST)) >> SLOWNESS


def _steps(length: int) -> int:
    """Ids of a block that are coded: whole runs."""
    return min(BLOCK, -(-length // RUN) * RUN)


def encode(ids: np.ndarray) -> tuple[bytes, list[bytes], list[int]]:
    """The model of some ids, their coded blocks, and a checksum for each block."""
    model, places = Model.of(ids)
    count = -(-len(ids) // BLOCK)
    places.resize(count * BLOCK, refcheck=False)
    table = np.concatenate([np.zeros((2, count), np.uint32), places.reshape(count, BLOCK).T])  # before a block: twice 0
    total_bits = np.uint64(int(model.frequency.sum()).bit_length() - 1)
    below_id = np.cumsum(model.frequency) - model.frequency
    mixer = Mixer(model, count)
    low, width = np.zeros(count, np.uint64), np.full(count, (1 << 64) - 1, np.uint64)
    # Word 0 stays empty.  A word may get a carry after it is written.
    words, used = np.zeros((BLOCK + 4, count), np.uint64), np.ones(count, np.int64)
    for start in range(0, _steps(len(ids)), RUN):
        run = table[start:start + RUN + 2].astype(np.int64)
        two, one, now = run[:-2], run[1:-1], run[2:]
        by_two, by_one, second, first, *slots = mixer.predict(one, two)
        hits = now == by_two, now == by_one
        is_new = ~(hits[0] | hits[1])
        begin = np.where(is_new, first, second * ~hits[0])
        size = np.where(is_new, 1 << SHARE_BITS, np.where(hits[0], second, first)) - begin
        parts = (begin, size, below_id.take(now) * is_new, model.frequency.take(now))
        for begin, size, below, frequency, new in zip(*(p.view(np.uint64) for p in parts), is_new):
            unit = width >> SHARE
            width = unit * size
            id_unit = width >> total_bits
            after = low + unit * begin + id_unit * below
            width = np.where(new, id_unit * frequency, width)
            carried = np.flatnonzero(after < low)
            if len(carried):
                words[used[carried] - 1, carried] += np.uint64(1)
            low = after
            at = np.flatnonzero(width < WIDE)
            narrow = low[at]
            words[used[at], at] = narrow >> WORD
            used[at] += 1
            low[at], width[at] = narrow << WORD, width[at] << WORD
        mixer.learn(slots, hits)
    for word in (low >> WORD, low & LOW_WORD):
        words[used, np.arange(count)] = word
        used += 1
    words = words[:used.max(initial=1)]
    while (carries := words >> WORD).any():
        words &= LOW_WORD
        words[:-1] += carries[1:]
    raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    return (model.to_bytes(), [w[1:n].tobytes() for w, n in zip(words.astype("<u4").T, used)],
            [crc32(raw[at:at + 4 * BLOCK]) for at in range(0, len(raw), 4 * BLOCK)])


def decode(stored: bytes, blocks: list[bytes], checksums: list[int], length: int) -> np.ndarray:
    """The ``length`` ids of some blocks and the model they were coded with."""
    model, count = Model.from_bytes(stored), len(blocks)
    frequency = model.frequency.astype(np.int64)
    total_bits = np.uint64(int(frequency.sum()).bit_length() - 1)
    place_at = np.repeat(np.arange(len(frequency)), frequency)
    below_id, frequency = (np.cumsum(frequency) - frequency).astype(np.uint64), frequency.astype(np.uint64)
    words = np.frombuffer(b"".join([*blocks, bytes(4)]), "<u4").astype(np.uint64)
    sizes = np.array([len(b) // 4 for b in blocks], np.int64)
    following = np.cumsum(sizes) - sizes
    mixer = Mixer(model, count)
    # Where the coded number lies in its interval, and the interval's width.
    place_in, width = words[following] << WORD | words[following + 1], np.full(count, (1 << 64) - 1, np.uint64)
    following += 2
    table = np.zeros((BLOCK + 2, count), np.int64)
    slots, hits = np.zeros((2, RUN, count), np.int64), np.zeros((2, RUN, count), bool)
    for step in range(_steps(length)):
        two, one, now = table[step:step + 3]
        by_two, by_one, second, first, *slots[:, step % RUN] = mixer.predict(one, two)
        unit = width >> SHARE
        second, first = unit * second.view(np.uint64), unit * first.view(np.uint64)
        is_second, is_new = place_in < second, place_in >= first
        begin = np.where(is_new, first, second * ~is_second)
        width = np.where(is_new, unit << SHARE, np.where(is_second, second, first)) - begin
        place_in -= begin
        unit = width >> total_bits
        place = place_at.take((place_in // np.maximum(unit, 1)).view(np.int64), mode="clip")  # damaged blocks lead anywhere
        place_in -= unit * below_id.take(place) * is_new
        width = np.where(is_new, unit * frequency.take(place), width)
        now[:] = np.where(is_new, place, np.where(is_second, by_two, by_one))
        at = np.flatnonzero(width < WIDE)
        place_in[at] = place_in[at] << WORD | words[np.minimum(following[at], len(words) - 1)]
        width[at] <<= WORD
        following[at] += 1
        hits[:, step % RUN] = now == by_two, now == by_one
        if step % RUN == RUN - 1:
            mixer.learn(slots, hits)
    ids = model.alphabet.astype("<u4").take(table[2:]).T.reshape(-1)[:length]
    raw = memoryview(ids).cast("B")
    for i, checksum in enumerate(checksums):
        if crc32(raw[4 * BLOCK * i:4 * BLOCK * (i + 1)]) != checksum:
            raise BlockChecksumError(f"block {i} is damaged")
    return ids
