"""Removing runs of lines that an earlier document, or the same one, already had.

A run is a few successive lines, blank ones apart.  It is a repeat if an equal
run starts earlier and doesn't overlap it; all lines of repeats go, so longer
repeats go whole.

The smallest line hash in a run is its fingerprint (winnowing): equal runs have
it at the same line, and most lines are no run's fingerprint.  Only where a
fingerprint occurs at several places can a run repeat.  From these places the
runs that reach forwards and backwards from the fingerprint are compared, line
by line, and all but the first of each are deleted.

"Earlier" is the order of document ids, then of lines.  Lines are compared
exactly.  A blank line goes with the line before it.  Rows that repeat an id and
its text count as one document.  A null text stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import discard, read_table, row_key, stored

RUN_LINES = 3
LINE_BREAK = "\n"
NOT_BLANK = r"[^ \t\r]"


def line_runs(docs: DataFrame, length: int) -> DataFrame:
    """Every document's ``runs``: their line hashes, fingerprint and its line, and the lines that go with them."""
    numbered = F.transform(F.split("text", LINE_BREAK), lambda line, i: F.struct(i.alias("line"), F.xxhash64(line).alias("hash"), line.rlike(NOT_BLANK).alias("full")))
    # Through a generator, so that the lines are not computed anew wherever they are read below.
    lines = docs.select("doc_id", row_key().alias("row"), F.size(F.split("text", LINE_BREAK)).alias("end"),
                        F.explode(F.array(F.filter(numbered, lambda line: line["full"]))).alias("lines"))

    def run(at):
        hashes = F.transform(F.slice("lines", at + 1, F.lit(length)), lambda line: line["hash"])
        after = F.coalesce(F.try_element_at("lines", at + length + 1)["line"], F.col("end"))
        return F.struct(at.alias("at"), hashes.alias("hashes"), F.array_min(hashes).alias("mark"),
                        (at + F.array_position(hashes, F.array_min(hashes))).alias("marked"),
                        F.element_at("lines", at + 1)["line"].alias("first"), (after - 1).alias("last"))

    runs = F.when(F.size("lines") >= length, F.transform(F.sequence(F.lit(0), F.size("lines") - length), run))
    return lines.select("doc_id", "row", F.explode(F.array(runs)).alias("runs")).where("runs IS NOT NULL")


def repeated_lines(docs: DataFrame, length: int = RUN_LINES) -> DataFrame:
    """Ranges of lines to delete: ``row``, ``first`` and ``last``, each row's ranges apart from each other."""
    runs = line_runs(docs, length)
    marks = F.array_distinct(F.transform("runs", lambda r: F.struct(r["mark"].alias("mark"), r["marked"].alias("marked"))))
    shared = runs.select(F.explode(marks).alias("m")).groupBy("m.mark").count().where("count > 1").select("mark")
    matched = stored(runs.select("doc_id", "row", F.explode("runs").alias("r")).select("doc_id", "row", "r.*")
                     .join(shared, "mark", "left_semi"), "matched_runs")

    place = F.struct("doc_id", "row", "at")
    first = matched.groupBy("hashes").agg(F.min(place).alias("original"), F.max(place).alias("final")).where(
        ~F.col("original").eqNullSafe(F.col("final"))).drop("final")
    apart = (F.col("row") != F.col("original.row")) | (F.col("at") >= F.col("original.at") + length)
    repeats = matched.join(first, "hashes").where(apart).select("row", "first", "last").distinct()

    order = Window.partitionBy("row").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = repeats.withColumn("apart", F.when(F.col("first") <= reach + 1, 0).otherwise(1))
    islands = islands.withColumn("island", F.sum("apart").over(order))
    ranges = stored(islands.groupBy("row", "island").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("island"), "repeated_lines")
    discard(matched)
    return ranges


def drop_repeated_lines(docs: DataFrame, length: int = RUN_LINES, count: str | None = "removed_lines") -> DataFrame:
    """The documents with their own columns, ``text`` without repeated runs, and how many lines went as ``count``."""
    # The ranges grow with the corpus, so they meet the texts by key at every size.
    ranges = repeated_lines(docs.select("doc_id", "text"), length).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row_key().alias("row"))
    joined = own.join(ranges.hint("merge"), "row", "left")
    lines = F.split("doc.text", LINE_BREAK)
    kept = F.filter(lines, lambda _, i: ~F.exists("ranges", lambda r: i.between(r["first"], r["last"])))
    text = F.when(F.col("ranges").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, LINE_BREAK))
    removed = F.coalesce(F.aggregate("ranges", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1), F.lit(0)).cast("bigint")
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns],
                         *([removed.alias(count)] if count else []))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the runs of three lines that came before, and the number of lines removed."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
