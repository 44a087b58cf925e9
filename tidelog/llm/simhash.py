"""Near-duplicate documents by SimHash fingerprints.

Texts with similar word shingles get fingerprints that differ in few bits.
Distances to a table of reference fingerprints (pivots) rule most pairs out: by
the triangle inequality two fingerprints can't be closer than the largest
difference between their distances to any pivot.

Pairs to look at come from blocks of bits: with at most d differing bits, two
fingerprints agree in all but d of any set of blocks, so comparing those that
agree in some choice of the others misses none.

A null text, or one without words, has fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.components import connected_components
from tidelog.llm.tables import read_table, row_key, stored

SEED = 42
# Reference fingerprints: hashes of their own numbers, so they lie far apart.
PIVOTS = [xxhash.xxh64_intdigest(bytes([i]), SEED) for i in range(16)]
BUCKET_ROWS = 50_000


def simhash(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash over word shingles, ASCII letters folded to lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    counts, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, n, 1 << 16):  # long texts in parts, to keep the bit table small
        last = min(n, at + (1 << 16))
        runs = zip(*(words[at + i:last + i] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every text."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([simhash(t.as_py(), shingle) for t in batch.column(1)], pa.int64())],
                ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(hash_texts, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def block_keys(fingerprint: str, max_bits: int, n: int) -> Column:
    """Keys of which two fingerprints within ``max_bits`` share one.

    64 bits are cut into ``max_bits + agree`` blocks and every choice of
    ``agree`` blocks makes a key.  More agreeing blocks make more keys with
    fewer fingerprints each; ``n`` fingerprints decide how many, never what is found.
    """
    agree = 1
    while 64 * agree // (max_bits + agree) < np.log2(max(n, 2)) - 10:
        agree += 1
    edges = [64 * i // (max_bits + agree) for i in range(max_bits + agree + 1)]
    masks = [sum(((1 << b) - (1 << a)) for a, b in chosen)
             for chosen in combinations(list(zip(edges, edges[1:])), agree)]
    return F.array(*[F.struct(F.lit(i).alias("table"), F.col(fingerprint).bitwiseAND(F.lit(_signed(m))).alias("bits"))
                     for i, m in enumerate(masks)])


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def linked_pairs(key: np.ndarray, prints: np.ndarray, pivots: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all close fingerprints under each key, none of them needless.

    Rows are ordered by key and distance to the first pivot, so a row's
    partners follow it until that distance has grown by ``max_bits``.  Pairs
    already connected are passed over.
    """
    root = np.arange(len(prints))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    left, step = np.arange(len(prints)), 0
    while len(left):
        step += 1
        left = left[left + step < len(prints)]
        right = left + step
        near = (key[left] == key[right]) & (pivots[right, 0] - pivots[left, 0] <= max_bits)
        left, right = left[near], right[near]
        a, b = left, right
        for p in range(1, pivots.shape[1]):
            close = np.abs(pivots[a, p] - pivots[b, p]) <= max_bits
            a, b = a[close], b[close]
        new = (np.bitwise_count(prints[a] ^ prints[b]) <= max_bits) & (root[a] != root[b])
        for i, j in zip(a[new].tolist(), b[new].tolist()):
            ti, tj = top(i), top(j)
            if ti != tj:
                root[max(ti, tj)] = min(ti, tj)
                yield i, j
        if new.any():
            while not np.array_equal(up := root[root], root):
                root[:] = up


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits``."""
    keyed = (prints.select("fingerprint", F.explode(block_keys("fingerprint", max_bits, prints.count())).alias("k"))
             .select("fingerprint", F.xxhash64("k.table", "k.bits").alias("key")))
    # A crowded key is split into parts, and each two parts meet in a bucket of their own.
    crowded = (keyed.groupBy("key").count().where(F.col("count") > BUCKET_ROWS)
               .select("key", F.ceil(F.col("count") / BUCKET_ROWS).alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("other")
    met = F.when(F.col("parts").isNull(), F.col("key")).otherwise(
        F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))
    pivots = F.array(*[F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(p)))).cast("tinyint") for p in PIVOTS])
    buckets = (keyed.join(crowded, "key", "left").select("fingerprint", "key", "parts", part.alias("part"), other)
               .select(met.alias("key"), "fingerprint", pivots.alias("pivots"))
               .repartition("key").sortWithinPartitions("key", F.col("pivots")[0]))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            found = group["fingerprint"].to_numpy()
            distances = group["pivots"].combine_chunks().flatten().to_numpy().reshape(-1, len(PIVOTS))
            pairs = np.array(list(linked_pairs(group["key"].to_numpy(), found.view(np.uint64), distances, max_bits)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[pairs[:, 0]]), pa.array(found[pairs[:, 1]])], ["a", "b"])

    return buckets.mapInArrow(link, "a bigint, b bigint")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches of sorted rows, cut anew so that no key is spread over two tables."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        first_of_last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if rest and (first_of_last or rest[-1].column(key)[-1].as_py() != keys[0]):
            same = int(np.argmax(keys != keys[0])) if first_of_last else 0
            head = same if rest[-1].column(key)[-1].as_py() == keys[0] else first_of_last
            yield pa.Table.from_batches([*rest, batch.slice(0, head)])
            rest, batch, first_of_last = [], batch.slice(head), first_of_last - head
        if first_of_last > 0:
            yield pa.Table.from_batches([batch.slice(0, first_of_last)])
            batch = batch.slice(first_of_last)
        rest.append(batch)
    if rest:
        yield pa.Table.from_batches(rest)


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every document.

    A component holds all documents that links of at most ``max_bits`` bits
    join, directly or through others; its id is its smallest ``doc_id``.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    components = connected_components(close_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = grouped.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with its own columns.

    Texts that share an id are told apart; exact repeats of a row stay or go together.
    """
    name = F.struct("doc_id", row_key().alias("row"))
    groups = near_duplicates(docs.select(name.alias("doc_id"), "text"), shingle, max_bits)
    chosen = stored(groups.where("doc_id = component_id").select("doc_id.row").distinct(), "group_heads")
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row_key().alias("row"))
    return own.join(chosen, "row", "left_semi").select("doc.*")
