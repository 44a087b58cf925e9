"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, from files, so a failed stage can
be run again by itself.

Documents need ``doc_id`` and ``text``; other columns, whatever their names, stay
with them up to the last stage.  A null or blank text fails the quality rules.
Documents that share an id or a text are documents of their own; of repeated
rows, near dedup keeps all or none.  Ties go to the smaller id.  A table without
rows gives one without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.contamination import drop_contaminated
from tidelog.llm.lines import drop_repeated_lines
from tidelog.llm.packing import pack_documents
from tidelog.llm.quality import keep_good_documents
from tidelog.llm.simhash import drop_near_duplicates
from tidelog.llm.tables import read_table, stored
from tidelog.llm.tokens import read_vocabulary


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that came before; documents with nothing left go."""
    cut = drop_repeated_lines(docs, count=None).where(F.col("text").rlike(r"[^\t-\r ]"))
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and place it in training sequences."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
