"""Packing tokenised documents into fixed-length training sequences.

Sum-of-squares packing keeps, for every gap size, the number of open sequences
with that gap, and puts each piece where the sum of the squared counts becomes
smallest.  That keeps gaps of all sizes in stock, so later pieces find one that
they fill exactly.  The emptiest sequences of a group are packed once more at
the end, by best fit.

A document longer than a sequence is cut into full ones, the remainder first.
A null text is an empty one and packs as its end id alone.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.tables import read_table, stored
from tidelog.llm.tokens import END_ID, read_vocabulary, token_ids

SEQUENCE_LENGTH = 2048
GROUP_PIECES = 100_000


def sum_of_squares_pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; pieces are placed longest first."""
    open_by_gap = np.zeros(capacity + 1, np.int64)
    members: dict[int, list[int]] = defaultdict(list)  # open sequences by gap
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        here = open_by_gap[size:]
        # Change of the sum when the gap size + k shrinks to k; gap 0 is closed and not counted.
        change = open_by_gap[:len(here)] - here + 1
        change[0] -= 1
        change[here == 0] = len(lengths) + 1
        k = int(change.argmin())
        fresh = open_by_gap[capacity - size] + 1 if size < capacity else 0
        if here[k] and change[k] <= fresh:
            chosen = members[size + k].pop()
            open_by_gap[size + k] -= 1
        else:
            chosen, k = used, capacity - size
            used += 1
        sequence[i], offset[i] = chosen, capacity - k - size
        if k:
            members[k].append(chosen)
            open_by_gap[k] += 1
    return sequence, offset


def refill_emptiest(lengths: np.ndarray, sequence: np.ndarray, offset: np.ndarray, capacity: int, n: int = 400) -> None:
    """Pack the ``n`` emptiest sequences again, each piece where it leaves the smallest gap, if that takes fewer."""
    emptiest = np.argsort(np.bincount(sequence, weights=lengths), kind="stable")[:n]
    pieces = np.flatnonzero(np.isin(sequence, emptiest))
    gaps: list[tuple[int, int]] = []  # sorted, with the sequence
    places, used = [], 0
    for size in np.sort(-lengths[pieces]).tolist():
        at = bisect_left(gaps, (-size, -1))
        gap, chosen = gaps.pop(at) if at < len(gaps) else (capacity, used)
        used += chosen == used
        places.append((chosen, capacity - gap))
        insort(gaps, (gap + size, chosen))
    if used < len(emptiest):
        order = pieces[np.argsort(-lengths[pieces], kind="stable")]
        sequence[order] = emptiest[[chosen for chosen, _ in places]]
        offset[order] = [at for _, at in places]


def cut(ids: bytes, length: int) -> list[tuple[int, int, int, int]]:
    """``piece``, ``start``, ``length`` and ``ids_crc32`` for a document's packed ids."""
    n = len(ids) // 4
    starts = [0, *range(n % length or length, n, length)]
    return [(i, a, b - a, crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]


def token_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of every document: where it lies, how long it is and a checksum of its ids."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(vocabulary)
        for batch in batches:
            rows = [(i, *p) for i, ids in enumerate(encoder.encode_all(t.as_py() for t in batch.column(1)))
                    for p in cut(ids + END_ID, length)]
            at, *columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(columns[0], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(pieces, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``.

    Pieces are dealt at random into groups of about ``group_pieces``, each
    packed by one task.  A group leaves a few sequences open at most, so the
    split costs next to nothing, and a task's memory doesn't grow with the corpus.
    """
    groups = -(-pieces.count() // group_pieces) or 1
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))

    def place(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset = sum_of_squares_pack(lengths, capacity)
        refill_emptiest(lengths, sequence, offset, capacity)
        ids = table["pack_group"].to_numpy() * (1 << 32) + sequence
        return table.drop_columns("pack_group").append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.groupBy("pack_group").applyInArrow(place, f"{columns}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise documents and place their pieces in sequences of ``length`` ids."""
    return pack(stored(token_pieces(docs, vocabulary, length), "token_pieces"), length)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens go in training sequences of 2048 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_vocabulary(tokenizer_dir))
