"""Token counts by greedy longest match, without building the pieces.

A word is cut from the left into the longest vocabulary pieces; pieces that end
a word match only at its end.  The vocabulary's trie gets failure links, each
with the number of pieces that taking it completes, so a word's count takes one
pass over its bytes.

A null or empty text has no tokens.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.tables import read_table
from tidelog.llm.tokens import BYTE_SYMBOLS, read_vocabulary

WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_WORD = 256
# The vocabulary's own split: contractions, letters, single digits, other runs.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
MAX_CACHED = 1_000_000


class PieceCounter:
    """The automaton over bytes; ``END_OF_WORD`` is a symbol of its own."""

    def __init__(self, pieces: list[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        is_piece: list[int | None] = [None]
        # The end mark alone is no token: a word may end right after a piece.
        for piece, weight in [*((p, 1) for p in pieces), ((END_OF_WORD,), 0)]:
            at = 0
            for symbol in piece:
                step = self.next[at].get(symbol)
                if step is None:
                    step = self.next[at][symbol] = len(self.next)
                    self.next.append({})
                    is_piece.append(None)
                at = step
            is_piece[at] = weight
        self.fail: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        self._link(is_piece)
        self.known: dict[str, int] = {}

    def _link(self, is_piece: list[int | None]) -> None:
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for symbol, child in self.next[node].items():
                queue.append(child)
                if is_piece[child] is not None:
                    self.fail[child], self.popped[child] = 0, is_piece[child]
                    continue
                at, popped = self.fail[node], self.popped[node]
                while at is not None and symbol not in self.next[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                if at is not None:
                    self.fail[child], self.popped[child] = self.next[at][symbol], popped

    def count_word(self, word: bytes) -> int:
        """Pieces of one word; a word that the vocabulary can't spell counts as one."""
        at, count = 0, 0
        for symbol in (*word, END_OF_WORD):
            while symbol not in self.next[at]:
                if self.fail[at] is None:
                    return 1
                count += self.popped[at]
                at = self.fail[at]
            at = self.next[at][symbol]
        while at:
            if self.fail[at] is None:
                return 1
            count += self.popped[at]
            at = self.fail[at]
        return count

    def count_text(self, text: str | None) -> tuple[int, int]:
        """Words and pieces of a lower-cased text."""
        words = WORD.findall((text or "").lower())
        counts = list(map(self.known.get, words))
        if None in counts:
            if len(self.known) > MAX_CACHED:
                self.known.clear()
            for i, n in enumerate(counts):
                if n is None:
                    n = self.known.get(words[i])
                    counts[i] = self.known[words[i]] = self.count_word(words[i].encode()) if n is None else n
        return len(words), sum(counts)


@lru_cache(maxsize=2)
def piece_counter(vocabulary: str) -> PieceCounter:
    """This worker's automaton for a vocabulary file's text, built once."""
    to_byte = {chr(s): b for b, s in BYTE_SYMBOLS.items()}
    pieces = []
    for entry in json.loads(vocabulary)["model"]["vocab"]:
        stem = entry.removesuffix("</w>")
        symbols = [to_byte.get(c, ord(c)) for c in stem]
        if stem and max(symbols) < 256:
            pieces.append((*symbols, *([END_OF_WORD] if stem != entry else [])))
    return PieceCounter(pieces)


def count_tokens(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for batch in batches:
            counts = [counter.count_text(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))],
                ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_words bigint, n_tokens bigint")


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Greedy word-piece counts of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary(tokenizer_dir, WORD_VOCABULARY))
