"""Operators on embeddings against brute force, on vectors that the tests make up."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from tidelog.llm import embeddings, negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, n int, code string, vector string"
ODD = [(900, None, 1), (901, [0.0] * 64, 1), (902, [None] + [1.0] * 63, 1), (903, [float("nan")] * 64, 1), (904, [float("inf")] * 64, 1),
       (905, [1.0] * 64, None), (906, [], 1), (907, [1.0, 2.0], 1), (908, [2.0, 4.0], 1), (909, [1e30] * 64, 2), (910, [2e30] * 64, 2)]


def vectors(spark, rows):
    """Rows with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(*row, 0, "x", "y") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def clustered():
    """Random vectors, a group of close ones, a chain of links, and exact and scaled copies."""
    draw = np.random.default_rng(5)
    points = [*draw.normal(size=(150, 64))]
    points += [points[0] + 0.12 * draw.normal(size=64) for _ in range(80)]
    for _ in range(30):
        points.append(points[-1] + 0.15 * draw.normal(size=64))
    points += [points[3], points[3], 2 * points[3], points[4]]
    return [(i, np.float32(p).tolist(), i % 2 if i < 150 else 0) for i, p in enumerate(points)]


def links(rows, threshold):
    """Number of links and smallest linked id, by comparing all pairs."""
    def unit(v):
        return None if not v or any(x is None or not np.isfinite(x) for x in v) or not any(v) else np.array(v) / np.linalg.norm(v)

    units = {i: (unit(v), label, len(v or [])) for i, v, label in rows}
    near = {i: [j for j in units if j != i and units[j][0] is not None and units[i][0] is not None and units[i][1] is not None
                and units[i][1:] == units[j][1:] and units[i][0] @ units[j][0] >= threshold] for i in units}
    group = {i: i for i in units}
    for _ in units:
        group = {i: min([group[i], *(group[j] for j in near[i])]) for i in units}
    return {(i, len(near[i]), group[i], group[i] == i) for i in units}


def test_close_embeddings(spark, clustered):
    rows = clustered + ODD
    found = embeddings.near_duplicate_vectors(vectors(spark, rows)).collect()
    assert {tuple(r) for r in found} == links(rows, 0.98) and len(found) == len(rows)


def test_crowded_tables_are_split(spark, clustered, monkeypatch):
    monkeypatch.setattr(embeddings, "PART_ROWS", 20)
    assert {tuple(r) for r in embeddings.near_duplicate_vectors(vectors(spark, clustered)).collect()} == links(clustered, 0.98)


@pytest.mark.parametrize("rows", [2, 1 << 14, 1 << 30])
def test_close_codes_agree_under_some_mask(rows):
    draw = np.random.default_rng(1)
    masks = embeddings.block_masks(64, 12, rows)
    for _ in range(300):
        differing = np.bitwise_or.reduce(np.uint64(1) << draw.choice(64, 12, replace=False).astype(np.uint64))
        assert ((masks & differing) == 0).any()


def test_embeddings_that_repeat_or_lack_an_id(spark):
    v = [1.0, 0.5]
    found = embeddings.near_duplicate_vectors(vectors(spark, [(1, v, 0), (1, v, 0), (2, v, 0), (None, v, 0)])).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True)]
    assert embeddings.near_duplicate_vectors(vectors(spark, [])).collect() == []


def mined(rows, n_positives, n_negatives):
    """Hard negatives by scoring all pairs."""
    sound = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows
             if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    for anchor, label, a in sound:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in sound if i != anchor and len(v) == len(a))
        for s, positive, _ in [t for t in scored if t[2] == label][:n_positives]:
            inside = [t for t in scored if t[2] != label and 30 * -s <= 100 * -t[0] <= 90 * -s]
            for rank, (n, negative, _) in enumerate(inside[:n_negatives], 1):
                yield anchor, positive, rank, negative, -s, -n


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 16)
    monkeypatch.setattr(negatives, "ROWS", 90)
    draw = np.random.default_rng(2)
    rows = [(i, np.float32(draw.normal(size=20) / 4 + 0.1 * (i % 3)).round(1).tolist(), int(draw.integers(3))) for i in range(400)]
    rows += [(400 + i, rows[20][1], i % 3) for i in range(30)]  # ties
    rows += [(1000, [0.0] * 20, 1), (1010, [-1.0] * 20, 1), *[row for row in ODD if row[0] < 909]]
    found = negatives.hard_negatives(vectors(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == set(mined(rows, 5, 10))


def test_hard_negatives_of_no_rows(spark):
    assert negatives.hard_negatives(vectors(spark, []), F.lit(True)).collect() == []
    assert negatives.hard_negatives(vectors(spark, [(1, [1.0], 1)]), F.lit(True)).collect() == []
