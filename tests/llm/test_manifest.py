"""The Merkle manifest against a plain tree, on rows that the tests make up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidelog.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, tree string, digest string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def levels(nodes):
    """A tree's nodes by level, up to the root."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def siblings(tree, i):
    for level in tree[:-1]:
        run = i // 16 * 16
        yield "".join(level[run:i]), "".join(level[i + 1:run + 16])
        i //= 16


def expected(rows, changed):
    """What every row's proof and check give; ``changed`` is a row as received."""
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r)) if r[0] is not None else (False, 0, leaf(r))):
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels([leaf(r) for r in by_source[s]]) for s in names]
    top = levels([t[-1][0] for t in trees])
    root = top[-1][0]
    for s, (name, tree) in enumerate(zip(names, trees)):
        for i, row in enumerate(by_source[name]):
            path = [*siblings(tree, i), *siblings(top, s)]
            now = leaf(changed(row))
            for left, right in path:
                now = digest(left, now, right)
            yield row[0], leaf(row), tree[-1][0], root, digest(*[a + b for a, b in path]), now, now == root


def check(spark, rows):
    docs = spark.createDataFrame([(*row, "t", "d") for row in rows], SCHEMA)
    docs = docs.withColumn("received", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    found = manifest.verify(docs, received={"text": "received"}).collect()

    def changed(row):
        return (*row[:4], row[4] and row[4].lower()) if row[0] is not None and row[0] % 3 == 0 else row

    assert sorted(map(tuple, found), key=str) == sorted(expected(rows, changed), key=str)


@pytest.mark.parametrize("n", [1, 16, 17, 5000])
def test_proofs_of_one_source(spark, n):
    check(spark, [(i, "a", "en", i, f"Text {i}") for i in range(n)])


def test_proofs_of_many_sources(spark):
    rows = [(7 * i, None if i % 41 == 0 else f"s{i % 41}é", None, i, None if i % 5 == 0 else f"Text {i}") for i in range(700)]
    check(spark, rows + [(None, "", None, None, "Lost"), (None, None, None, None, None), (9000, "z", "en", 1, ""), rows[1]])


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.verify(docs).collect() == []


def test_a_proof_leads_to_the_root():
    tree = levels([digest(str(i)) for i in range(40)])
    proof = [side for pair in siblings(tree, 37) for side in pair]
    assert manifest.fold(tree[0][37], proof) == tree[-1][0] != manifest.fold(tree[0][36], proof)
