"""Hard negatives: rows of another label that score nearly as high as a positive.

For every anchor the best rows of its own label are its positives.  For every
positive, the negatives are the best rows of other labels whose score lies in a
window below the positive's.

Scores are integer inner products.  Anchors meet all rows in blocks.  Within a
block a threshold join finds the rows that score at least a threshold: each
row's last coordinates, which alone can't reach it, stay out of the index;
scores add up over the indexed coordinates, and a row is given up as soon as
its score so far and the norms of what remains can't reach the threshold.
Thresholds start high and fall until an anchor's windows are full.

Rows with a null label, a null or empty vector, or any null or non-finite
component take no part.  Vectors of different lengths don't meet.  Rows with
equal scores come in order of their ids; rows that share id and score, in any
order.  Scores must be below 2^53, so that they are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import stored

ANCHORS, ROWS = 1 << 9, 1 << 12  # of a block
STEP = 8                         # coordinates that are indexed together


def usable(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (coordinates times ``scale``, rounded down) of rows that take part."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
            .select("vec_id", "label", whole.alias("vector")))


class Index:
    """A block of rows, ready for threshold joins."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")  # heavy coordinates first
        self.vectors = np.ascontiguousarray(vectors[:, self.order].T)
        self.rest = _rest(self.vectors)

    def join(self, anchors: np.ndarray, thresholds: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of every ``wanted`` pair that reaches its anchor's threshold."""
        anchors = anchors[:, self.order]
        norms = _rest(anchors.T)
        slack = 1e-9 * norms[0].max() * self.rest[0].max()  # norms are rounded, scores are not
        lowest = (thresholds.min() - slack) / max(norms[0].max(), 1)
        scores, found = np.zeros(wanted.shape), []

        def finish(rows: np.ndarray, at: int) -> None:
            """Add up the coordinates from ``at`` on for the pairs that they can still bring to the threshold."""
            a, r = np.nonzero(wanted[:, rows] & (
                scores[:, rows] + norms[at][:, None] * self.rest[at, rows] + slack >= thresholds[:, None]))
            r = rows[r]
            for i in range(0, len(a), 1 << 16):
                x, y = a[i:i + (1 << 16)], r[i:i + (1 << 16)]
                score = scores[x, y] + np.einsum("ij,ji->i", anchors[x, at:], self.vectors[at:, y])
                kept = score >= thresholds[x]
                found.append((x[kept], y[kept], score[kept]))

        rows = np.arange(wanted.shape[1])
        for at in range(0, len(self.order), STEP):
            indexed = self.rest[at, rows] >= lowest
            finish(rows[~indexed], at)
            rows = rows[indexed]
            scores[:, rows] += anchors[:, at:at + STEP] @ self.vectors[at:at + STEP, rows]
        finish(rows, len(self.order))
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.array([], int),) * 3


def _rest(columns: np.ndarray) -> np.ndarray:
    """For each coordinate the norms of all vectors' coordinates from there on, and zero after the last."""
    return np.sqrt(np.vstack([np.cumsum(columns[::-1] ** 2, axis=0)[::-1], np.zeros(columns.shape[1])]))


def best_in_windows(index: Index, row_ids: np.ndarray, anchors: np.ndarray, wanted: np.ndarray, low: np.ndarray,
                    high: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The ``k`` best rows of the block in each of an anchor's windows: anchor, window, row and score.

    ``low`` and ``high`` hold a row per anchor and a column per window, both
    ends within; a window whose end lies below its start is empty.
    """
    open_anchors = np.flatnonzero((low <= high).any(axis=1))
    for share in (1 / 8, 1 / 4, 1 / 2, 1):
        if not len(open_anchors):
            return
        lows, highs = low[open_anchors], high[open_anchors]
        thresholds = np.where(lows <= highs, highs - share * (highs - lows), np.inf).min(axis=1)
        a, r, score = index.join(anchors[open_anchors], thresholds, wanted[open_anchors])
        ranked = np.lexsort((row_ids[r], -score, a))
        a, r, score = a[ranked], r[ranked], score[ranked]
        full, results = np.ones(len(open_anchors), bool), []
        for w in range(low.shape[1]):
            within = np.flatnonzero((score >= lows[a, w]) & (score <= highs[a, w]))
            counts = np.bincount(a[within], minlength=len(open_anchors))
            place = np.arange(len(within)) - np.repeat(np.cumsum(counts) - counts, counts)
            results.append((w, within[place < k]))
            full &= (counts >= k) | (thresholds <= lows[:, w]) | (lows[:, w] > highs[:, w])
        for w, best in results:
            best = best[full[a[best]]]
            yield open_anchors[a[best]], np.full(len(best), w), r[best], score[best]
        open_anchors = open_anchors[~full]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.combine_chunks().flatten()).reshape(len(column), -1)


def in_blocks(anchors: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Bring every block of anchors together with every block of rows."""
    many = [max(1, -(-table.count() // size)) for table, size in ((anchors, ANCHORS), (rows, ROWS))]

    def dealt(table: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return table.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), F.size("vector").alias("length"), each)

    cell = ["anchor_block", "row_block", "length"]
    left = dealt(anchors, cell[0], many[0], cell[1], many[1]).groupBy(*cell)
    return left.cogroup(dealt(rows, cell[1], many[1], cell[0], many[0]).groupBy(*cell)).applyInArrow(search, schema)


def _ranked(found: DataFrame, group: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of every group, best score first, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def positives(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``anchor_id``, ``row_id`` and ``score`` of each anchor's ``k`` best other rows of its label."""
    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = []
        if ours.num_rows and theirs.num_rows:
            a, r, vectors = ours["vec_id"].to_numpy(), theirs["vec_id"].to_numpy(), _matrix(ours["vector"])
            index = Index(_matrix(theirs["vector"]))
            most = np.ceil(np.sqrt((vectors ** 2).sum(axis=1)) * index.rest[0].max() + 1)[:, None]
            wanted = (ours["label"].to_numpy()[:, None] == theirs["label"].to_numpy()) & (a[:, None] != r)
            found = [(a[i], r[j], score) for i, _, j, score in best_in_windows(index, r, vectors, wanted, -most, most, k)]
        return _table(found, ["anchor_id", "row_id", "score"])

    return _ranked(in_blocks(anchors, rows, search, "anchor_id bigint, row_id bigint, score bigint"), ["anchor_id"], k)


def _table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = zip(*found) if found else [[np.array([])]] * len(names)
    return pa.table({name: pa.array(np.concatenate(column).astype(np.int64)) for name, column in zip(names, columns)})


def hard_negatives(vectors: DataFrame, anchor: Column, n_positives: int = 5, n_negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """The best negatives for each anchor and positive, from rows of (vec_id, embedding, label).

    ``anchor`` says which rows are anchors.  A negative's score is at least
    ``window[0]`` and at most ``window[1]`` percent of the positive's.
    """
    rows = stored(usable(vectors, scale), "scaled_vectors")
    anchors = rows.where(anchor).dropDuplicates(["vec_id"])
    chosen = stored(positives(anchors, rows, n_positives), "positives")
    pairs = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "row_id", "score"))).alias("positives"))

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = []
        if ours.num_rows and theirs.num_rows:
            r, lists = theirs["vec_id"].to_numpy(), ours["positives"].to_pylist()
            score = np.zeros((len(lists), n_positives), np.int64)
            number = np.zeros_like(score)
            for i, known in enumerate(lists):
                score[i, :len(known)] = [p["score"] for p in known]
                number[i, :len(known)] = [p["row_id"] for p in known]
            low, high = -(-window[0] * score // 100), window[1] * score // 100
            high[np.arange(n_positives) >= np.array([len(known) for known in lists])[:, None]] = np.iinfo(np.int64).min
            wanted = ours["label"].to_numpy()[:, None] != theirs["label"].to_numpy()
            a = ours["vec_id"].to_numpy()
            found = [(a[i], number[i, w], score[i, w], r[j], s) for i, w, j, s in best_in_windows(
                Index(_matrix(theirs["vector"])), r, _matrix(ours["vector"]), wanted, low, high, n_negatives)]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "row_id", "score"])

    found = in_blocks(stored(anchors.join(pairs, "vec_id"), "anchors"), rows, search,
                      "anchor_id bigint, positive_id bigint, positive_score bigint, row_id bigint, score bigint")
    return _ranked(found, ["anchor_id", "positive_id"], n_negatives).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
