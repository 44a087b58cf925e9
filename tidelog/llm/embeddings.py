"""Near-duplicate embeddings, found by short binary codes.

Iterative quantisation learns a rotation under which the signs of a vector's
coordinates say as much as possible about it.  Those signs are its code.  Codes
of close vectors differ in few bits, so they agree in some of a set of bit
blocks and meet in that block's table.  Pairs that meet are compared with their
original vectors, in double precision.

The search runs on codes alone; vectors are only sent to the tables where they
have a partner.  Equal vectors are searched for once.

Vectors that are null, zero, or hold null or non-finite components link with
nothing, and neither do those without a label.  Only vectors of one length and
label are compared.  Equal rows are copies of each other.  Different vectors
under one id have all their links in common; a null id links with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.components import connected_components
from tidelog.llm.simhash import whole_groups
from tidelog.llm.tables import read_table, stored

TABLE_ROWS = 1 << 10  # codes that share a key, on average and at most about
PART_ROWS = 1 << 14   # a larger group is compared in parts of this size
BLOCK = 1 << 9        # rows compared with a group at once


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions of the usable vectors of a column, and those vectors with length 1."""
    places, units = [], []
    for i, vector in enumerate(column):
        if vector.is_valid and len(vector.values) and not vector.values.null_count:
            v = vector.values.to_numpy().astype(np.float64)
            top = np.abs(v).max()
            if 0 < top < np.inf:  # not for NaN either
                v = v / top
                places.append(i)
                units.append(v / np.sqrt(v @ v))
    return np.array(places, np.int64), units


def learn_rotation(sample: np.ndarray, bits: int = 64, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The centre of a sample and the projection whose signs are its vectors' codes.

    Principal components come first; then rotation and codes are fitted to each
    other in turn, which brings the coordinates close to plus or minus one.
    """
    centre = sample.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov(sample - centre, rowvar=False).reshape(sample.shape[1], -1))
    axes = axes[:, ::-1][:, :bits]
    flat = (sample - centre) @ axes
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.where(flat @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return centre, axes @ rotation


def fit_rotations(vectors: DataFrame, sample: int = 20_000) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """A rotation for every length of vectors, learned from about ``sample`` rows."""
    share = min(1.0, sample / max(vectors.count(), 1))
    rows = vectors.select("embedding").sample(share, 0).limit(2 * sample).toArrow()
    _, units = unit_vectors(rows["embedding"].combine_chunks()) if rows.num_rows else (None, [])
    lengths = {len(u) for u in units}
    found = {n: np.stack([u for u in units if len(u) == n]) for n in lengths}
    return {n: learn_rotation(v) for n, v in found.items() if len(v) > 1}


def _digest(unit: np.ndarray) -> bytes:
    return blake2b(unit.tobytes(), digest_size=16).digest()


def codes(vectors: DataFrame, rotations: dict[int, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``vec_id``, ``label``, ``length``, ``code`` and ``content`` (a 128-bit digest) of every row.

    ``code`` and ``content`` are null where a vector can't have links.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, units = unit_vectors(batch.column("embedding"))
            named = pc.and_(batch.column("label").is_valid(), batch.column("vec_id").is_valid())
            found = {int(i): u for i, u in zip(places, units) if named[int(i)].as_py()}
            code = np.zeros(batch.num_rows, np.int64)
            for n in {len(u) for u in found.values()}:
                rows = [i for i, u in found.items() if len(u) == n]
                centre, projection = rotations.get(n) or (np.zeros(n), np.eye(n, min(n, 64)))
                signs = np.zeros((len(rows), 64), bool)
                signs[:, :projection.shape[1]] = (np.stack([found[i] for i in rows]) - centre) @ projection >= 0
                code[rows] = np.packbits(signs, axis=1, bitorder="little").view(np.int64).ravel()
            unusable = np.array([i not in found for i in range(batch.num_rows)], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([len(found[i]) if i in found else 0 for i in range(batch.num_rows)], pa.int32()), pa.array(code, mask=unusable),
                 pa.array([_digest(found[i]) if i in found else None for i in range(batch.num_rows)], pa.binary())],
                ["vec_id", "label", "length", "code", "content"])

    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        encode, f"vec_id bigint, label {vectors.schema['label'].dataType.simpleString()}, length int, code bigint, content binary")


def block_masks(bits: int, max_bits: int, rows: int) -> np.ndarray:
    """Bit masks of which any two codes within ``max_bits`` agree under at least one.

    A mask joins several of ``max_bits`` + that many blocks: more of them the
    more rows there are, so that groups stay small.  What is found is the same.
    """
    agree = 1
    while bits > max_bits + agree and bits * agree // (max_bits + agree) < np.log2(max(rows, 2) / TABLE_ROWS):
        agree += 1
    edges = [bits * i // (max_bits + agree) for i in range(max_bits + agree + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return np.array(sorted({sum(chosen) for chosen in combinations(blocks, agree)}), np.uint64)


def near_codes(code: np.ndarray, part: np.ndarray, whole: bool, table: int, masks: np.ndarray,
               max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one group's rows (first < second) within ``max_bits``, each pair in its first table only.

    Unless ``whole``, the group holds two parts of a larger one, whose inner
    pairs are compared elsewhere.
    """
    for at in range(0, len(code), BLOCK):
        differing = code[at:at + BLOCK, None] ^ code[None, at:]
        a, b = np.nonzero(np.bitwise_count(differing) <= max_bits)
        later = b > a
        if not whole:
            later &= part[at + a] != part[at + b]
        a, b = a[later], b[later]
        bits, new = differing[a, b], np.ones(len(a), bool)
        for mask in masks[:table]:
            new &= (bits & mask) != 0
        yield at + a[new], at + b[new]


def _groups(table: pa.Table) -> Iterator[pa.Table]:
    """One table per value of the sorted column ``key``."""
    keys = table["key"].to_numpy()
    edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (table.slice(a, b - a) for a, b in zip(edges, edges[1:]))


def meeting_rows(distinct: DataFrame, masks: np.ndarray, max_bits: int) -> DataFrame:
    """Where to compare vectors: a row per vector and group in which it has a partner with a close code."""
    signed = masks.view(np.int64).tolist()
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.col("code").bitwiseAND(F.lit(m)).alias("bits"))
                                 for i, m in enumerate(signed)])).alias("t")
    keyed = distinct.select("*", tables).select(
        "vec_id", "content", "code", "copies", "t.table", F.xxhash64("label", "length", "t.table", "t.bits").alias("key"))
    # A crowded group is split, and each two parts meet in a group of their own.
    crowded = (keyed.groupBy("key").count().where(F.col("count") > PART_ROWS)
               .select("key", F.ceil(F.col("count") / PART_ROWS).alias("parts")))
    part = F.coalesce(F.pmod(F.xxhash64("vec_id"), F.col("parts")), F.lit(0)).alias("part")
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1)) - 1)).alias("other")
    met = F.when(F.col("parts").isNull(), F.col("key")).otherwise(
        F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))
    placed = (keyed.join(crowded, "key", "left").select("*", part).select("*", other)
              .select(met.alias("key"), "table", "part", (F.col("part") == F.col("other")).alias("whole"),
                      "vec_id", "content", "code", "copies")
              .repartition("key").sortWithinPartitions("key"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "key"):
            for group in _groups(rows):
                if group.num_rows < 2:
                    continue
                partner = np.zeros(group.num_rows, bool)
                for a, b in near_codes(group["code"].to_numpy().view(np.uint64), group["part"].to_numpy(),
                                       all(group["whole"].to_pylist()), group["table"][0].as_py(), masks, max_bits):
                    partner[a] = partner[b] = True
                if partner.any():
                    yield from group.filter(pa.array(partner)).combine_chunks().to_batches()

    return placed.mapInArrow(find, placed.schema)


def _own_vectors(group: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A group's rows with their vectors; rows that got another row's vector, by an id used twice, go."""
    places, units = unit_vectors(group["embedding"].combine_chunks())
    rows = {}
    for i, unit, vec_id, content in zip(places, units, group["vec_id"].take(places).to_pylist(), group["content"].take(places).to_pylist()):
        if _digest(unit) == content:
            rows.setdefault((vec_id, content), (i, unit))
    return group.take([i for i, _ in rows.values()]), np.stack([unit for _, unit in rows.values()])


def compared(meetings: DataFrame, vectors: DataFrame, masks: np.ndarray, max_bits: int, threshold: float) -> DataFrame:
    """Links among the vectors of each group.

    Rows are of two kinds: ``a`` has ``n`` linked vectors (``b`` is null), or
    ``a`` and ``b`` are linked.  The second kind holds just enough links to
    connect all that are.
    """
    placed = meetings.join(vectors, "vec_id").repartition("key").sortWithinPartitions("key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "key"):
            for group in _groups(rows):
                group, unit = _own_vectors(group)
                ids, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
                n, root, links = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
                for a, b in near_codes(group["code"].to_numpy().view(np.uint64), group["part"].to_numpy(),
                                       all(group["whole"].to_pylist()), group["table"][0].as_py(), masks, max_bits):
                    for at in range(0, len(a), 1 << 16):
                        i, j = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
                        close = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
                        i, j = i[close], j[close]
                        np.add.at(n, i, copies[j])
                        np.add.at(n, j, copies[i])
                        apart = root[i] != root[j]
                        while apart.any():  # join one pair of trees after another
                            i, j = i[apart], j[apart]
                            links.append((ids[i[0]], ids[j[0]]))
                            low, high = sorted((root[i[0]], root[j[0]]))
                            root[root == high] = low
                            apart = root[i] != root[j]
                linked = np.flatnonzero(n)
                a, b = (np.array([link[k] for link in links], np.int64) for k in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids[linked], a])), pa.array(np.concatenate([np.zeros(len(linked), np.int64), b]),
                                                                         mask=np.arange(len(linked) + len(b)) < len(linked)),
                     pa.array(np.concatenate([n[linked], np.zeros(len(b), np.int64)]))], ["a", "b", "n"])

    return placed.mapInArrow(compare, "a bigint, b bigint, n bigint")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, max_bits: int = 12, sample: int = 20_000) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of (vec_id, embedding, label).

    Vectors link at a cosine of at least ``threshold``; none links below it.
    Codes of two such vectors may differ in ``max_bits``; a link whose codes
    differ in more is missed.  ``component_id`` is the smallest id that links
    lead to, the vector's own included, and its vector is the one to keep.
    ``sample`` bounds the vectors from which the rotation is learned.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", "label")
    coded = stored(codes(vectors, fit_rotations(vectors, sample)), "vector_codes")
    same = ["label", "length", "content"]
    distinct = stored(coded.where("content IS NOT NULL").groupBy(*same).agg(
        F.min("vec_id").alias("vec_id"), F.first("code").alias("code"), F.count(F.lit(1)).alias("copies")), "distinct_vectors")
    largest = distinct.groupBy("label", "length").count().agg(F.max("count"), F.max("length")).first()
    masks = block_masks(min(64, largest[1] or 64), max_bits, largest[0] or 0)
    meetings = stored(meeting_rows(distinct, masks, max_bits), "vector_meetings")
    found = stored(compared(meetings, vectors, masks, max_bits, threshold), "vector_links")
    components = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    classes = (distinct.join(counts, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
               .select(*same, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    result = coded.join(classes, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and whether to keep it, for every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
