"""Token files: a corpus as coded token ids, in order of document ids.

A token file is a folder of Parquet files.  Each row is a segment: whole
documents, one after another, with their ids in range-coded blocks (see
``rangecoder``) that carry checksums, and the model they are coded with.  ``part`` and ``start`` say where in the
corpus a segment lies.  A segment can be read without any other, and Spark's
writer puts files in place only when their task has succeeded.

A null text is an empty one.  Every document ends with id 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm import rangecoder
from tidelog.llm.tables import read_table
from tidelog.llm.tokens import END_ID, read_vocabulary, token_ids
from tidelog.session import shared_dir

SEGMENT_IDS = 1 << 21
SEGMENT_COLUMNS = ("part", "start", "doc_ids", "n_tokens", "model", "blocks", "checksums")


def write_token_file(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Tokenise documents and write them to ``path`` in ascending order of ``doc_id``."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = token_ids(vocabulary), TaskContext.get().partitionId(), 0
        doc_ids, sizes, coded, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), "<u4")
            row = (part, start, pa.concat_arrays(doc_ids), sizes, *rangecoder.encode(ids))
            types = (pa.int32(), pa.int64(), pa.list_(doc_ids[0].type), pa.list_(pa.int64()), pa.binary(),
                     pa.list_(pa.binary()), pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays(
                [pa.array([v.to_pylist() if isinstance(v, pa.Array) else v], t) for v, t in zip(row, types)], SEGMENT_COLUMNS)

        for batch in batches:
            for i, ids in enumerate(encoder.encode_all(text.as_py() for text in batch.column(1))):
                ids += END_ID
                doc_ids.append(batch.column(0).slice(i, 1))
                coded.append(ids)
                sizes.append(len(ids) // 4)
                size += len(ids) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    start += size
                    doc_ids, sizes, coded, size = [], [], [], 0
        if coded:
            yield segment()

    rows = ordered.mapInArrow(segments, f"part int, start bigint, doc_ids array<{kind}>, n_tokens array<bigint>, "
                                        "model binary, blocks array<binary>, checksums array<bigint>")
    rows.write.option("compression", "uncompressed").option("maxRecordsPerFile", 8).parquet(path)


def read_token_file(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``ids`` are packed little-endian 32-bit integers, left out without
    ``with_ids``.  A damaged block fails the read.
    """
    segments = spark.read.parquet(path)
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    names = ["part", "doc_id", "start", "n_tokens", "ids_crc32", *(["ids"] if with_ids else [])]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, doc_ids, sizes, model, blocks, checksums = (batch.column(c)[i] for c in SEGMENT_COLUMNS)
                ends = np.cumsum(sizes.values.to_numpy())
                begins = ends - sizes.values.to_numpy()
                raw = rangecoder.decode(model.as_py(), blocks.as_py(), checksums.as_py(), int(ends[-1])).tobytes()
                ids = [raw[4 * a:4 * b] for a, b in zip(begins, ends)]
                columns = [pa.array(np.full(len(ids), part.as_py(), np.int32)), doc_ids.values, pa.array(begins + start.as_py()),
                           sizes.values, pa.array([crc32(d) for d in ids], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns[:len(names)], names)

    read = segments.select(*SEGMENT_COLUMNS).mapInArrow(
        documents, f"part int, doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * with_ids)
    # One row per part: what came before it.
    sizes = segments.select("part", F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return read.join(parts, "part").withColumn("start", F.col("start") + F.col("before")).select(*names[1:])


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a token file and list what it holds, read back from it."""
    path = shared_dir(spark, "token_file")
    write_token_file(read_table(spark, data_dir, "documents"), read_vocabulary(tokenizer_dir), path)
    return read_token_file(spark, path, with_ids=False)
