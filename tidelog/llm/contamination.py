"""Finding benchmark passages in training documents with a positional index.

The index lists where each benchmark word stands in the documents.  For every
window of consecutive item words, the rarest word's list gives the places where
the item could lie.  The lists of the next rarest words, moved by their offsets,
leave few of them; there, all words' lists say which words are really in place.  Runs as long as a window are matches.

Words are runs of digits, letters and non-ASCII characters, with A-Z folded to
a-z.  A null text has none.  Rows that repeat an id and its text count as one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import read_table, row_key, stored

WINDOW = 10
RAREST = 3  # lists intersected before whole windows are compared
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """A text's words; the first and the last element may be empty."""
    value = F.col(text)
    ascii_only = F.length(value) == F.octet_length(value)
    folded = F.when(ascii_only, F.lower(value)).otherwise(
        F.translate(value, string.ascii_uppercase, string.ascii_lowercase))
    return F.split(folded, NOT_IN_WORDS)


def item_words(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item``, ``item_id``, ``at``, ``word`` and the item's window length ``span``."""
    found = items.select(row_key("item_id").alias("item"), "item_id", F.array_remove(words("text"), "").alias("words")).distinct()
    return found.select("item", "item_id", F.least(F.size("words"), F.lit(window)).alias("span"),
                        F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings ``word``, ``row``, ``position`` of the documents' words that are in ``vocabulary``."""
    found = docs.select(row_key().alias("row"), F.posexplode(words("text")).alias("position", "word"))
    return stored(found.join(vocabulary, "word").select("word", "row", "position"), "postings")


def moved(at: str, slack: int) -> Column:
    """The document ``position`` of an item word, and those up to ``slack`` places around it."""
    exact = F.col("shift") + F.col(at)
    around = F.transform(F.sequence(F.lit(-slack), F.lit(slack)), lambda off: exact + off)
    return (F.explode(around) if slack else exact).alias("position")


def find_passages(index: DataFrame, items: DataFrame, slack: int = 0, window: int = WINDOW) -> DataFrame:
    """Where whole windows of the items (from ``item_words``, same ``window``) occur: ``row``, ``item_id``, ``first``, ``last``.

    With ``slack`` above 0 a word may stand that many places before or after
    its exact one, which finds near quotes as well.
    """
    counted = items.join(index.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word", "left")
    ahead = Window.partitionBy("item", "span").orderBy("at").rowsBetween(0, window - 1)
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("n", "at", "word")).over(ahead)), 1, RAREST)
    windows = counted.select("*", F.count("n").over(ahead).alias("present"), rarest.alias("rarest"))
    anchors = stored(windows.where("present = span AND at + span <= size").select(
        "item", "rarest", F.xxhash64("item", "rarest").alias("anchor")).distinct(), "anchors")

    def term(k: int) -> DataFrame:
        chosen = F.coalesce(F.get("rarest", F.lit(k)), F.col("rarest")[0])
        return anchors.select("anchor", chosen.alias("t")).select("anchor", "t.at", "t.word")

    places = index.join(term(0), "word").select("row", "anchor", (F.col("position") - F.col("at")).alias("shift"))
    for k in range(1, RAREST):
        there = places.join(term(k), "anchor").select("row", "anchor", "shift", "word", moved("at", slack))
        listed = index.join(term(k).select("word").distinct(), "word", "left_semi")
        places = listed.join(there, ["row", "position", "word"]).select("row", "anchor", "shift").distinct()
    places = stored(places.join(anchors.select("anchor", "item", F.col("rarest")[0]["at"].alias("at")), "anchor")
                    .select("row", "item", "shift", "at").distinct(), "places")
    near = items.select("item", "item_id", "span", "word", F.col("at").alias("word_at"))
    expected = (places.join(near, "item").where(F.abs(F.col("word_at") - F.col("at")) < F.col("span"))
                .select("row", "item", "item_id", "span", "shift", "word_at", "word").distinct())
    expected = expected.select("*", moved("word_at", slack))
    nearby = index.join(stored(places.select("row").distinct(), "matched_rows"), "row", "left_semi")
    matched = expected.join(nearby, ["row", "position", "word"]).select(
        "row", "item", "item_id", "span", "shift", "word_at").distinct()
    run = F.col("word_at") - F.row_number().over(Window.partitionBy("row", "item", "shift").orderBy("word_at"))
    runs = matched.withColumn("run", run).groupBy("row", "item", "item_id", "span", "shift", "run").agg(
        F.min("word_at").alias("a"), F.max("word_at").alias("b"))
    return runs.where("b - a + 1 >= span").select(
        "row", "item", "item_id", (F.col("a") + F.col("shift")).alias("first"), (F.col("b") + F.col("shift")).alias("last"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``row``, ``n_hit`` and ``items`` (sorted ids) of the documents that hold benchmark passages."""
    items = stored(item_words(benchmark, window), "item_words")
    index = build_index(docs, stored(items.select("word").distinct(), "vocabulary"))
    found = stored(find_passages(index, items, window=window), "passages")
    order = Window.partitionBy("row").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("last") - F.greatest(F.col("first") - 1, F.max("last").over(order))
    return found.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy("row").agg(
        F.sum("fresh").cast("bigint").alias("n_hit"), F.count_distinct("item").alias("n_items"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with their own columns, that hold no benchmark passage."""
    dirty = stored(contamination(docs, benchmark).select("row"), "contaminated")
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row_key().alias("row"))
    return own.join(dirty, "row", "left_anti").select("doc.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark passages, and the items found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = stored(contamination(docs, read_table(spark, data_dir, "benchmark")), "contamination")
    counted = docs.select("doc_id", row_key().alias("row"), F.coalesce(
        F.size(F.array_remove(words("text"), "")), F.lit(0)).alias("n_words")).withColumn("n_words", F.greatest("n_words", F.lit(0)))
    items = F.coalesce(F.array_join("items", ","), F.lit(""))
    return counted.join(found, "row", "left").select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
