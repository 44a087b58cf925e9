"""Token ids of whole texts, as packed little-endian 32-bit integers.

Byte-level BPE never merges across the start of a white-space run that follows
another character, nor across the end of a run of letters, so a text's ids are
the ids of the chunks between those places put together.  Chunks repeat, so
texts are encoded many at a time: each distinct chunk is looked up once, and
only those that the worker doesn't remember go to the tokenizer.  Looking up is
work on whole arrays, as texts hold many rare words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
END_ID = b"\0\0\0\0"
PART = 1 << 21  # characters that are encoded together
FACTOR = 0x9E3779B97F4A7C15  # of chunks' hashes; odd, so it has an inverse
INVERSE = pow(FACTOR, -1, 1 << 64)

# Unicode's White_Space characters, as byte-level BPE splits on them.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"
RUN_START = re.compile(f"(?<=[^{WHITE_SPACE}])[{WHITE_SPACE}]")
OTHER, LETTER, WHITE = range(3)


# Byte-level vocabularies write each byte as one printable character: itself
# where it is printable Latin-1, else the next free one from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _PRINTABLE))}
SYMBOLS = np.array([BYTE_SYMBOLS.get(b, b) for b in range(256)], "<u2")


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A tokenizer file's text; ``folder`` defaults to ``$TOKENIZER_DIR``.

    It is read once, where the job is built, and travels with the tasks, so
    the workers need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Whether each Unicode character is a letter, white space or another one."""
    kinds = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), np.uint8, 0x110000)
    kinds[[ord(c) for c in WHITE_SPACE]] = WHITE
    return kinds


def long_parts(text: str) -> Iterator[str]:
    """A text in parts of about ``PART`` characters, cut where white space starts."""
    start = 0
    while found := RUN_START.search(text, start + PART):
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


def _hashes(chunks: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each chunk; none may be empty."""
    _, offsets, data = chunks.buffers()
    starts = np.frombuffer(offsets, np.int32)[chunks.offset:chunks.offset + len(chunks) + 1]
    data = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]]
    starts = starts[:-1] - starts[0]
    powers, inverses = (np.cumprod(np.full(len(data), f, np.uint64)) for f in (FACTOR, INVERSE))
    return np.add.reduceat(data * powers, starts) * inverses[starts]


class TokenIds:
    """Encodes texts with one tokenizer, as its own ``encode`` without special tokens added does.

    A worker remembers the chunks it met and their ids in a few arrays.  Chunks
    are found by their hashes and then compared.  When the arrays take more
    than ``max_bytes``, they start afresh.
    """

    def __init__(self, vocabulary: str, max_bytes: int = 60 << 20):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        # Texts that hold a special token's string get that token, wherever it stands.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self.chunks = pa.array([""])                # the first is never looked up
        self.ends = np.zeros(1, np.int64)           # where each chunk's ids end
        self.ids = np.empty(0, "<u4")
        self.hashes = np.zeros(1, np.uint64)        # ascending
        self.places = np.zeros(1, np.int64)         # the chunk of each hash

    def encode(self, text: str | None) -> bytes:
        """The ids of a text without an end id; none for null."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, as ``encode`` gives them."""
        together, size = [], 0
        for text in texts:
            text = text or ""
            special = any(s in text for s in self.special)
            if special or size + len(text) > PART:
                yield from self._encode(together)
                together, size = [], 0
            if special:
                yield _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
            elif len(text) > PART:
                yield b"".join(self._encode([part])[0] for part in long_parts(text))
            else:
                together.append(text)
                size += len(text)
        yield from self._encode(together)

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = [t.encode() for t in texts]
        joined = b"".join(encoded)
        if not joined:
            return [b""] * len(texts)
        data = np.frombuffer(joined, np.uint8)
        kinds = character_kinds().take(data)
        longer = np.flatnonzero(data > 0x7F)  # each byte of a longer character gets its kind
        if len(longer):
            codes = np.frombuffer(data[longer].tobytes().decode().encode("utf-32-le"), "<u4")
            kinds[longer] = np.repeat(character_kinds()[codes], 2 + (codes > 0x7FF) + (codes > 0xFFFF))
        before, now = kinds[:-1], kinds[1:]
        ends = np.cumsum([len(t) for t in encoded])
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = (now != before) & (now != LETTER) & (before != WHITE)
        is_cut[0] = is_cut[ends] = True
        cuts = np.flatnonzero(is_cut)

        chunks = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(joined)).dictionary_encode()
        places, which = self._look_up(chunks.dictionary), chunks.indices.to_numpy()
        begin = self.ends[places - 1]
        length = (self.ends[places] - begin)[which]
        after = np.append(0, np.cumsum(length))
        source = np.repeat(begin[which] - after[:-1], length)
        source += np.arange(after[-1])
        ids = self.ids.take(source).tobytes()
        stops = (4 * after[np.searchsorted(cuts, ends)]).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def _look_up(self, chunks: pa.StringArray) -> np.ndarray:
        """The places of distinct chunks among the remembered ones, which new chunks join."""
        if sum(a.nbytes for a in (self.chunks, self.ends, self.ids, self.hashes, self.places)) > self.max_bytes:
            self._forget()
        hashes = _hashes(chunks)
        order, places = np.argsort(hashes), np.empty(len(hashes), np.int64)
        places[order] = self.places.take(np.searchsorted(self.hashes, hashes[order]), mode="clip")
        is_known = pc.equal(self.chunks.take(pa.array(places)), chunks).to_numpy(zero_copy_only=False)
        new = np.flatnonzero(~is_known)
        if len(new):
            places[new] = len(self.chunks) + np.arange(len(new))
            self._remember(chunks.take(pa.array(new)), hashes[new])
        return places

    def _remember(self, chunks: pa.StringArray, hashes: np.ndarray) -> None:
        found = self._tokenize(chunks.to_pylist())
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.places = np.insert(self.places, at, len(self.chunks) + order)
        self.chunks = pa.concat_arrays([self.chunks, chunks])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(ids) // 4 for ids in found]))
        self.ids = np.append(self.ids, np.frombuffer(b"".join(found), "<u4"))

    def _tokenize(self, chunks: list[str]) -> list[bytes]:
        """The tokenizer's ids of each chunk."""
        is_word = [(chunk[1:] if chunk[0] == " " else chunk).isalpha() for chunk in chunks]
        # One word needs no splitting.
        words = "\n".join(compress(chunks, is_word))
        symbols = SYMBOLS[np.frombuffer(words.encode(), np.uint8)].tobytes().decode("utf-16-le")
        written = iter(symbols.split(chr(SYMBOLS[ord("\n")])))
        mixed = iter(self.tokenizer.encode_batch_fast(
            [chunk for chunk, word in zip(chunks, is_word) if not word], add_special_tokens=False))
        tokenize = self.tokenizer.model.tokenize
        return [_packed([p.id for p in tokenize(next(written))] if word else next(mixed).ids) for word in is_word]


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def token_ids(vocabulary: str) -> TokenIds:
    """This worker's encoder for a vocabulary, built once."""
    return TokenIds(vocabulary)
