"""Language of whole texts and of the spans inside them.

A word's letters say which script it is in, and the script which languages can
be meant.  Among those, letter n-grams give the word a score per language, and
the Viterbi path through a text's words, with a price for every switch, labels
spans.  The text's language is the one with most letters in its spans.

A text that is null or has no letter is ``und`` with score 0, and so is every
text when there were no labelled texts to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 15
SWITCH_COST = 8.0
LETTERS_AT_ONCE = 1 << 20

# Where each script's letters begin, by code point; a range ends where the next begins.
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B00: "Odia", 0x0B80: "Tamil",
    0x0C00: "Telugu", 0x0C80: "Kannada", 0x0D00: "Malayalam", 0x0D80: "Sinhala", 0x0E00: "Thai", 0x0E80: "Lao",
    0x0F00: "Tibetan", 0x1000: "Myanmar", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x13A0: "Other",
    0x1780: "Khmer", 0x1800: "Other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "Other", 0x3040: "Kana", 0x3100: "Han",
    0xA000: "Other", 0xAC00: "Hangul", 0xD7B0: "Other", 0xF900: "Han", 0xFB00: "Latin", 0xFB1D: "Hebrew",
    0xFB50: "Arabic", 0xFF00: "Latin", 0xFF66: "Kana", 0x10000: "Other", 0x20000: "Han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))


@lru_cache(maxsize=1)
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter (0 for anything else), and the script's number."""
    folded = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        letter = chr(c)
        if letter.isalpha():
            low = letter.lower()
            folded[c] = ord(low) if len(low) == 1 else c
    starts = np.array(list(SCRIPT_STARTS))
    numbers = np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()], np.int8)
    return folded, numbers[np.searchsorted(starts, np.arange(0x110000), "right") - 1]


@dataclass
class Words:
    """All words of some texts: letters lie in ``letters``, padded by two zeros at each end."""
    letters: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def find_words(texts: list[str | None]) -> Words:
    """Runs of letters in each text."""
    joined = "\n".join(t or "" for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    letters = np.zeros(len(codes) + 4, np.uint32)
    letters[2:-2] = letter_tables()[0][codes]
    edges = np.flatnonzero(np.diff(letters > 0)) + 1
    ends_of_texts = np.cumsum([len(t or "") + 1 for t in texts]) + 2
    start, end = edges[::2], edges[1::2]
    return Words(letters, start, end, np.searchsorted(ends_of_texts, start, "right"))


def ngrams(letters: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """For the letters at ``at``: the cells of three features, each with its own range of cells."""
    here, before, after = letters[at], letters[at - 1], letters[at + 1]
    earlier = np.where(before > 0, letters[at - 2], 0)
    pair = before * np.uint32(0x9E3779B1) + here * np.uint32(0x85EBCA77)
    triple = (pair ^ (pair >> 15)) * np.uint32(0xC2B2AE3D) + after * np.uint32(0x27D4EB2F)
    four = (triple ^ (triple >> 13)) * np.uint32(0x165667B1) + earlier * np.uint32(0x9E3779B1)
    for i, h in enumerate((pair, triple, four)):
        yield ((h ^ (h >> 16)) % BUCKETS + np.uint32(i * BUCKETS)).astype(np.int64)


def letter_places(words: Words, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the letters of words ``first`` to ``last`` lie, and where each word begins among them."""
    sizes = words.end[first:last] - words.start[first:last]
    begins = np.cumsum(sizes) - sizes
    return np.repeat(words.start[first:last] - begins, sizes) + np.arange(sizes.sum()), begins


def word_blocks(words: Words) -> Iterator[tuple[int, int]]:
    """Ranges of words of about ``LETTERS_AT_ONCE`` letters, so that long texts need little memory."""
    done = np.cumsum(words.end - words.start)
    first = 0
    while first < len(done):
        last = int(np.searchsorted(done, (done[first - 1] if first else 0) + LETTERS_AT_ONCE)) + 1
        yield first, min(last, len(done))
        first = last


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log probability per cell and language
    allowed: np.ndarray  # per script and language

    def word_scores(self, words: Words) -> np.ndarray:
        """Log scores per word and language; languages that don't use its script are out of reach."""
        scores = np.zeros((len(words.start), len(self.languages)), np.float32)
        for first, last in word_blocks(words):
            at, begins = letter_places(words, first, last)
            by_letter = sum(self.weights[cells] for cells in ngrams(words.letters, at))
            scores[first:last] = np.add.reduceat(by_letter, begins, axis=0)
        allowed = self.allowed[letter_tables()[1][words.letters[words.start]]]
        return np.where(allowed, scores, scores.min(initial=0) - 1e4)

    def label_words(self, words: Words, n_texts: int) -> np.ndarray:
        """The language of each word on its text's best path.  All texts advance together, a word a step."""
        scores = self.word_scores(words)
        sizes = np.bincount(words.text, minlength=n_texts)
        order = np.argsort(-sizes, kind="stable")
        sizes, start = sizes[order], (np.cumsum(sizes) - sizes)[order]
        steps = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(steps), "left")  # texts with more words than that
        labels = np.zeros(len(scores), np.int32)
        came_from = np.zeros(len(scores), np.int32)
        stayed = np.ones(scores.shape, bool)
        best = np.zeros((n_texts, len(self.languages)), np.float32)
        for step in range(steps):
            k = active[step]
            at, now = start[:k] + step, best[:k]
            top = now.max(axis=1, keepdims=True)
            now = now - top
            came_from[at] = now.argmax(axis=1)
            stay = now >= -SWITCH_COST
            stayed[at] = stay
            best[:k] = np.where(stay, now, -SWITCH_COST) + scores[at]
        state = best.argmax(axis=1)
        for step in reversed(range(steps)):
            k = active[step]
            at, now = start[:k] + step, state[:k]
            labels[at] = now
            state[:k] = np.where(stayed[at, now], now, came_from[at])
        return labels

    def spans(self, texts: list[str | None]) -> list[tuple[str, float, list[dict]]]:
        """Per text: its language, the share of its letters in that language, and its spans."""
        if not self.languages:
            return [(UNKNOWN, 0.0, [])] * len(texts)
        words = find_words(texts)
        labels = self.label_words(words, len(texts))
        n = len(self.languages)
        letters = np.bincount(words.text * n + labels, words.end - words.start, len(texts) * n).reshape(-1, n)
        total, best = letters.sum(axis=1), letters.argmax(axis=1)
        new = np.flatnonzero(np.diff(words.text * n + labels, prepend=-1))
        last = np.append(new[1:], len(labels)) - 1
        offset = np.cumsum([0, *(len(t or "") + 1 for t in texts)]) + 2
        found: list[list[dict]] = [[] for _ in texts]
        for a, b in zip(new, last[:len(new)]):
            t = words.text[a]
            found[t].append({"start": int(words.start[a] - offset[t]), "end": int(words.end[b] - offset[t]),
                             "lang": self.languages[labels[a]]})
        return [(self.languages[b], float(letters[i, b] / total[i]), found[i]) if total[i] else (UNKNOWN, 0.0, [])
                for i, b in enumerate(best)]


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1500) -> LanguageModel:
    """Learn from about ``per_language`` labelled texts of every language.

    The sample is drawn by a hash of the text.  Counts come back as at most one
    row per cell and language, whatever the size of the corpus.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    known = (labelled.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).count()
             .collect())  # a row per language
    languages = sorted(r["lang"] for r in known)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)))
    parts = 1 << 20
    bound = F.create_map(*[F.lit(x) for r in known for x in (r["lang"], parts * per_language // r["count"] + 1)])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) < bound[F.col("lang")]).repartition(8)
    n, cells = len(languages), 3 * BUCKETS + len(SCRIPTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells * n, np.int64)
        numbers = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            for value, name in zip(batch.column(0), batch.column(1)):
                words, label = find_words([value.as_py()]), numbers[name.as_py()]
                for first, last in word_blocks(words):
                    at, _ = letter_places(words, first, last)
                    script = 3 * BUCKETS + letter_tables()[1][words.letters[at]].astype(np.int64)
                    for seen in (*ngrams(words.letters, at), script):
                        np.add.at(counts, seen * n + label, 1)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["cell", "n"])

    seen = sample.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(cells * n)
    counts[seen["cell"].to_numpy()] = seen["n"].to_numpy()
    counts = counts.reshape(cells, n)
    grams, scripts = counts[:3 * BUCKETS].reshape(3, BUCKETS, n), counts[3 * BUCKETS:]
    weights = np.log((grams + 0.1) / (grams + 0.1).sum(axis=1, keepdims=True)).reshape(-1, n)
    allowed = scripts >= 0.01 * scripts.sum(axis=0).clip(1)
    allowed |= ~allowed.any(axis=1, keepdims=True)  # a script that no language uses rules none out
    return LanguageModel(languages, weights.astype(np.float32), allowed)


def label_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang``, ``score`` and ``spans`` (character offsets and language) of every text."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size = 0, 0
            texts = batch.column(1).to_pylist()
            for i, value in enumerate(texts):
                size += len(value or "")
                if size > 2 * LETTERS_AT_ONCE or i + 1 == len(texts):
                    found = model.spans(texts[first:i + 1])
                    columns = [pa.array([f[c] for f in found], t) for c, t in enumerate((pa.string(), pa.float64(), span))]
                    yield pa.RecordBatch.from_arrays([batch.column(0)[first:i + 1], *columns],
                                                     ["doc_id", "lang", "score", "spans"])
                    first, size = i + 1, 0

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(label, f"doc_id {kind}, lang string, score double, "
                                  "spans array<struct<start bigint, end bigint, lang string>>")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")

    def held_out(doc_id: str):
        return F.crc32(F.col(doc_id).cast("string")) % 5 == 0

    model = train(docs.where(~held_out("doc_id")))
    return label_languages(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("lang").alias("lang_pred"), "score",
        F.size("spans").alias("n_spans"))
