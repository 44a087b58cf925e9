"""Removing long repeated byte strings by prefix doubling.

Two strings are equal when their halves are, so the rank of every position at
one length, paired with the rank that many bytes on, gives its rank at twice
the length.  Ranks here are 64-bit fingerprints, which need no numbering across
machines.

* Tasks double up to 128 bytes by themselves.
* Of the positions whose ``length`` bytes share a smallest 128-byte rank, one row
  speaks for all.  Spark brings equal ranks together; a rank that occurs once
  ends there, unique.
* Rows with equal ranks double on to the whole stretch they speak for.  Equal
  stretches are past the threshold, all their positions repeated.
* What is left lies at the ends of matches.  There, every position gets its
  own pair of ranks, which together span exactly ``length`` bytes.

Matches never cross documents.  Overlapping matches count.  A null text is
empty.  A row that repeats an id and its text is a copy like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.tables import discard, read_table, row_key, stored

LENGTH = 200
REACH = 128
BYTES_AT_ONCE = 1 << 20


def double(ranks: np.ndarray, length: int) -> np.ndarray:
    """Ranks at twice the length, from pairs of ranks ``length`` apart."""
    out = ranks[:-length] * np.uint64(0x9E3779B97F4A7C15)
    out += ranks[length:]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out


def prefix_ranks(data: np.ndarray) -> np.ndarray:
    """The ranks of all positions at ``REACH`` bytes."""
    ranks, length = data.astype(np.uint64) + np.uint64(1), 1
    while length < REACH:
        ranks, length = double(ranks, length), 2 * length
    return ranks


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The rank of a pair of ranks."""
    out = (a ^ (a >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + b
    return (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)


def smallest_in_window(ranks: np.ndarray, width: int) -> np.ndarray:
    """For each position, where the smallest of the next ``width`` ranks is (the last, if equal)."""
    at, low, size = np.arange(len(ranks), dtype=np.int32), ranks, 1
    while size < width:
        step = min(size, width - size)
        right = low[step:] <= low[:-step]
        at = np.where(right, at[step:], at[:-step])
        low = np.where(right, low[step:], low[:-step])
        size += step
    return at


def parts(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts gathered into blocks of bounded size, as (text, offset, bytes).

    A longer text is cut into pieces that overlap by ``length`` - 1 bytes, so
    each of its strings lies in exactly one piece.
    """
    block, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), BYTES_AT_ONCE):
            piece = text[at:at + BYTES_AT_ONCE + length - 1]
            if len(piece) >= length:
                block.append((i, at, piece))
                size += len(piece)
            if size >= BYTES_AT_ONCE:
                yield block
                block, size = [], 0
    if block:
        yield block


def stretches(block: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    """Text, first and last position, smallest rank and whole rank of each group of positions in a block."""
    sizes = np.array([len(p) for _, _, p in block])
    begins = np.cumsum(sizes) - sizes
    ranks = prefix_ranks(np.frombuffer(b"".join(p for _, _, p in block), np.uint8))
    lowest = smallest_in_window(ranks, length - REACH + 1)
    piece = np.repeat(np.arange(len(block)), sizes)[:len(lowest)]
    whole = np.arange(len(lowest)) + length <= (begins + sizes)[piece]
    first = np.flatnonzero(whole & ((np.diff(lowest, prepend=-1) != 0) | (np.diff(piece, prepend=-1) != 0)))
    last = np.append(first[1:], len(lowest)) - 1
    last = np.minimum(last, (begins + sizes)[piece[first]] - length)
    tail = last + length - REACH
    whole = mix(mix(ranks[first], ranks[np.minimum(first + REACH, tail)]), ranks[tail] + (last - first).astype(np.uint64))
    text = np.array([i for i, _, _ in block])[piece[first]]
    shift = (np.array([at for _, at, _ in block]) - begins)[piece[first]]
    return text, first + shift, last + shift, ranks[lowest[first]].view(np.int64), whole.view(np.int64)


def ranked_stretches(docs: DataFrame, length: int) -> DataFrame:
    """``rank``, ``whole``, ``row``, ``first`` and ``last`` of all groups of positions."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = batch.column(0), [(t.as_py() or "").encode() for t in batch.column(1)]
            for block in parts(texts, length):
                text, first, last, lowest, whole = stretches(block, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lowest), pa.array(whole), rows.take(pa.array(text)), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                    ["rank", "whole", "row", "first", "last"])

    return docs.select(row_key().alias("row"), "text").mapInArrow(
        rank, "rank bigint, whole bigint, row bigint, first int, last int")


def ranked_positions(docs: DataFrame, open_stretches: DataFrame, length: int) -> DataFrame:
    """Each position of the given stretches with the rank of its ``length`` bytes, from a pair that spans them."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, wanted in zip(*(batch.column(i) for i in range(3))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                for s in wanted.as_py():
                    ranks = prefix_ranks(data[s["first"]:s["last"] + length])
                    n = s["last"] - s["first"] + 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(mix(ranks[:n], ranks[length - REACH:][:n]).view(np.int64)),
                         pa.array(np.full(n, row.as_py())), pa.array(np.arange(n) + s["first"], pa.int32())],
                        ["rank", "row", "at"])

    wanted = stored(open_stretches.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("wanted")), "open_stretches")
    texts = docs.select(row_key().alias("row"), "text").join(wanted, "row")
    return texts.mapInArrow(rank, "rank bigint, row bigint, at int")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per ``row``: ``spans`` (start, end) of the strings of ``length`` bytes that also start elsewhere."""
    ranked = stored(ranked_stretches(docs, length), "ranked_stretches")
    repeated = stored(repeated_ranks(ranked), "repeated_ranks")
    alike = stored(ranked.join(repeated, "rank"), "alike_stretches")
    discard(ranked, repeated)
    classes = stored(alike.groupBy("rank", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first", "last")).alias("one")), "stretch_classes")
    settled = alike.join(classes.where("n > 1").select("rank", "whole"), ["rank", "whole"]).select("row", "first", "last")
    # A stretch that differs from all others of its rank may still share part of its strings with one of them.
    mixed = repeated_ranks(classes)
    positions = stored(ranked_positions(docs, classes.join(mixed, "rank").select("one.*"), length), "ranked_positions")
    twice = stored(repeated_ranks(positions), "repeated_positions")
    single = positions.join(twice, "rank").select("row", F.col("at").alias("first"), F.col("at").alias("last"))
    spans = stored(settled.union(single).groupBy("row").agg(
        F.collect_set(F.struct(F.col("first").alias("start"), (F.col("last") + length).alias("end"))).alias("spans")), "repeated_spans")
    discard(alike, classes, positions, twice)
    return spans


def repeated_ranks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("rank")


def cut_spans(data: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The bytes outside the spans, and the number of separate runs cut out."""
    kept, runs, done = [], 0, 0
    end = -1
    for s in sorted(spans, key=lambda s: s["start"]):
        if s["start"] > end:
            runs += 1
            kept.append(data[done:s["start"]])
        end = done = max(end, s["end"])
    return b"".join([*kept, data[done:]]), runs


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left) of every document."""
    spans = repeated_spans(docs, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [(t.as_py() or "").encode() for t in batch.column(1)]
            left = [cut_spans(d, s.as_py() or []) for d, s in zip(data, batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(d) for d in data], pa.int64()),
                 pa.array([len(d) - len(k) for d, (k, _) in zip(data, left)], pa.int64()),
                 pa.array([runs for _, runs in left], pa.int64()), pa.array([k for k, _ in left], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.select("doc_id", "text", row_key().alias("row")).join(spans, "row", "left").select("doc_id", "text", "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings of 200 bytes."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
