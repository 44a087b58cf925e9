"""A Merkle manifest of a dataset, and the proof of every row in it.

Rows are the leaves of one tree per source; the trees' roots, in order of
source, are the leaves of another tree, whose root stands for the dataset.  A
node is the hash of up to 16 digests below it.  A row's proof is what is hashed
with it on its way to the root, so a copy of the row can be checked alone.

Both sweeps process nodes in the order of their labels and pass values forward
in time.  A priority queue, ordered by the receiver's label, holds what is on
its way: going up, digests for parents; going down in reverse order, proofs
for children.  Spark's sort is the queue between subtrees of 4096 leaves, each
of which is swept within a task, so no task holds more than one subtree's open
messages.

Null values have a digest of their own.  A null source is a source, the first.
Rows of one source are ordered by id, null first, then by digest; equal rows
are leaves of their own.  A table without rows has no root and no proofs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby, islice
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import stored

FAN_OUT = 16
HEIGHT = 3  # of the subtrees that are swept within a task
SUBTREE = FAN_OUT ** HEIGHT
DIGEST_BATCH, PROOF_BATCH = 1 << 12, 1 << 9

FRONT = "tree string, place bigint, size bigint, digest string"
NODE = "tree string, subtree bigint, size bigint, last bigint, level int, digest string, below array<string>"


def row_digest(columns: Iterable[Column]) -> Column:
    """SHA-256, in hex digits, of a row's values with their lengths, so that no two rows read the same."""
    texts = (c.cast("string") for c in columns)
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _mapped(rows: DataFrame, sweep: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, size: int) -> DataFrame:
    """What ``sweep`` makes of each partition's rows, ``size`` rows at a time."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = sweep(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        while rows := list(islice(made, size)):
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))), schema=kinds)

    empty = rows.sparkSession.createDataFrame([], schema)
    kinds = pa.schema([(f.name, t.type) for f, t in zip(empty.schema, empty.toArrow().schema)])
    return rows.mapInArrow(run, schema)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0, by ``order``) in their ``tree`` and its ``size``."""
    # Files hold ranges of rows; a row's place is that in its range plus the lengths of those before.
    ranged = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("position", F.monotonically_increasing_id()), "ordered_leaves")
    part = F.shiftright("position", 33).alias("part")
    parts = ranged.groupBy("tree", part).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return (ranged.withColumn("part", part).join(starts, ["tree", "part"])
            .withColumn("place", F.col("position") + F.col("shift")).drop("part", "position", "shift"))


def _climb(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Inner nodes above sorted leaves, each after all below it."""
    for (tree, subtree), leaves in groupby(rows, itemgetter(0, 1)):
        queue: list[tuple] = []  # receiver's last leaf and level, sender's last leaf, digest

        def send(last: int, level: int, digest: str) -> None:
            width = FAN_OUT ** (level + 1)
            heappush(queue, (min((last // width + 1) * width, size) - 1, level + 1, last, digest))

        def settle(until: tuple) -> Iterator[tuple]:
            while queue and queue[0] < until:
                last, level = queue[0][:2]
                below = []
                while queue and queue[0][:2] == (last, level):
                    below.append(heappop(queue)[3])
                digest = _hash("".join(below))
                yield tree, subtree, size, last, level, digest, below
                if level < HEIGHT and size > FAN_OUT ** level:
                    send(last, level, digest)

        size = 0
        for _, _, place, size, digest in leaves:
            yield from settle((place,))
            send(place, 0, digest)
        yield from settle((inf,))


def grow(leaves: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build all trees over numbered leaves.

    Returns the leaves of every round of subtrees, the last of which are the
    trees' roots, and the inner nodes of every round.
    """
    fronts, nodes = [leaves.select(*[part.split()[0] for part in FRONT.split(", ")])], []
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        subtree = F.floor(F.col("place") / SUBTREE).alias("subtree")
        open_leaves = fronts[-1].where("size > 1").select("tree", subtree, "place", "size", "digest")
        swept = open_leaves.repartition("tree", "subtree").sortWithinPartitions("tree", "subtree", "place")
        nodes.append(stored(_mapped(swept, _climb, NODE, DIGEST_BATCH), "tree_nodes"))
        top = (F.col("level") == HEIGHT) | (F.pow(F.lit(FAN_OUT), "level") >= F.col("size"))
        heads = nodes[-1].where(top).select("tree", F.col("subtree").alias("place"), F.ceil(F.col("size") / SUBTREE).alias("size"), "digest")
        fronts.append(heads.union(fronts[-1].where("size = 1")))
        largest = -(-largest // SUBTREE)
    return fronts, nodes


def _descend(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The leaves of sorted subtrees, in reverse, each with its proof.

    A proof lists the digests left and right of the node, then those of its parent, and so on.
    """
    for _, subtree in groupby(rows, itemgetter(0, 1)):
        queue: list[tuple] = []  # receiver's last leaf and level, both negative, and its proof
        for _, _, last, level, digests, *leaf in subtree:
            if last is None:  # for the subtree's root
                heappush(queue, (-inf, 0, digests))
                continue
            proof = heappop(queue)[2]
            if level == 0:
                yield *leaf, proof
                continue
            width = FAN_OUT ** (level - 1)
            first = last // (width * FAN_OUT) * width * FAN_OUT
            for i in range(len(digests)):
                end = min(first + (i + 1) * width - 1, last)
                heappush(queue, (-end, 1 - level, ["".join(digests[:i]), "".join(digests[i + 1:]), *proof]))


def _swept_down(leaves: DataFrame, nodes: DataFrame | None, proofs: DataFrame) -> DataFrame:
    """Leaves, nodes and the subtrees' own ``proofs``, in the order in which they are swept."""
    carried = [c for c in leaves.columns if c not in ("tree", "place")]
    kinds = {f.name: f.dataType for f in leaves.schema}
    none = [F.lit(None).cast(kinds[c]).alias(c) for c in carried]
    no_digests = F.lit(None).cast("array<string>").alias("below")
    rows = leaves.select("tree", F.floor(F.col("place") / SUBTREE).alias("subtree"), F.col("place").alias("last"), F.lit(0).alias("level"),
                         no_digests, *carried)
    rows = rows.union(proofs.select("tree", F.col("place").alias("subtree"), F.lit(None).cast("bigint"), F.lit(0), "proof", *none))
    if nodes is not None:
        rows = rows.union(nodes.select("tree", "subtree", "last", "level", "below", *none))
    return rows.repartition("tree", "subtree").sortWithinPartitions("tree", "subtree", F.desc_nulls_first("last"), F.desc("level"))


def deliver(fronts: list[DataFrame], nodes: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """``tree``, ``place`` and ``proof`` of the subtrees whose leaves are the trees' own, from the roots' (tree, proof)."""
    proofs = proofs.withColumn("place", F.lit(0).cast("bigint"))
    for front, inner in zip(fronts[-2:0:-1], nodes[:0:-1]):
        leaves = front.select("tree", "place", F.col("tree").alias("own_tree"), F.col("place").alias("own_place"))
        proofs = stored(_mapped(_swept_down(leaves, inner, proofs), _descend, "tree string, place bigint, proof array<string>", PROOF_BATCH), "proofs")
    return proofs


def fold(digest: str, proof: list[str]) -> str:
    """The root that a leaf's digest and its proof lead to."""
    for left, right in zip(proof[::2], proof[1::2]):
        digest = _hash(left + digest + right)
    return digest


def _folded(rows: Iterator[tuple]) -> Iterator[tuple]:
    for *leaf, received, proof in _descend(rows):
        yield *leaf, _hash("".join(proof)), fold(received, proof)


def verify(docs: DataFrame, columns: Iterable[str] = ("doc_id", "source", "lang", "n_chars", "text"),
           received: Mapping[str, str] | None = None, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Put ``docs`` under a manifest and check a copy of every row against it.

    ``received`` names, for columns that the copies have in another form, the
    columns of ``docs`` with that form.  Returns ``doc_id``, ``leaf``,
    ``subroot`` (its source's), ``root``, ``proof_sha256``, ``folded_root``
    (from the copy and the row's proof) and ``verified``.
    """
    columns, received = list(columns), received or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree")
    leaves = stored(numbered(docs.select(
        tree, F.col(doc_id).alias("doc_id"), row_digest(F.col(f"`{c}`") for c in columns).alias("digest"),
        row_digest(F.col(f"`{received.get(c, c)}`") for c in columns).alias("received")), ["doc_id", "digest"]), "leaves")
    fronts, nodes = grow(leaves)
    subroots = fronts[-1].select("tree", F.col("digest").alias("subroot"))
    tops = stored(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest")), ["name"]), "subroots")
    top_fronts, top_nodes = grow(tops)
    root = top_fronts[-1].first()
    root = root["digest"] if root else None

    none = docs.sparkSession.createDataFrame([("", [])], "tree string, proof array<string>")
    above = _swept_down(tops.select("tree", "place", "name"), top_nodes[0] if top_nodes else None, deliver(top_fronts, top_nodes, none))
    proofs = deliver(fronts, nodes, stored(_mapped(above, _descend, "tree string, proof array<string>", PROOF_BATCH), "proofs"))
    kind = leaves.schema["doc_id"].dataType.simpleString()
    ready = _swept_down(leaves.select("tree", "place", "doc_id", F.col("tree").alias("own_tree"), F.col("digest").alias("leaf"), "received"),
                        nodes[0] if nodes else None, proofs)
    proved = _mapped(ready, _folded, f"doc_id {kind}, tree string, leaf string, proof_sha256 string, folded_root string", DIGEST_BATCH)
    return proved.join(subroots, "tree").select(
        "doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
