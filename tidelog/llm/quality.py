"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger holds what was measured
and one bit per failed rule, so a policy (a named, versioned set of rules) is a
bit mask: applying another policy, or asking what a single rule costs, reads the
ledger and never the texts.

A null text has no words and fails ``too_short``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.tables import read_table, stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper_words")
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# A rule's bit is its place here; append new rules, never reorder.
RULES: dict[str, Column | str] = {
    "too_short": "n_words < 10",
    "repeats_itself": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_upper_words > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("too_short", "repeats_itself"),
    "prose-1": tuple(RULES),
}


def measure_text(text: str | None) -> tuple[int, ...]:
    """``MEASURES`` of one text.

    Words are separated by ASCII white space, which is how ``bytes.split``
    cuts.  ``n_repeat_words`` counts the words covered by a five-word window
    that the text holds at least twice.
    """
    if not text:
        return (0,) * len(MEASURES)
    raw = text.encode()
    words = raw.split()
    n = len(words)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, SYMBOLS))
    return (n, word_chars, symbols, len(lines), len(lines) - len(set(lines)),
            _repeated_words(words), sum(map(bytes.isupper, words)))


def _repeated_words(words: list[bytes]) -> int:
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + WINDOW - max(i, end)
            end = i + WINDOW
    return covered


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = zip(*map(measure_text, (t.as_py() for t in batch.column(1))))
        arrays = [pa.array(c, pa.int64()) for c in columns] if batch.num_rows else [pa.array([], pa.int64())] * len(MEASURES)
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["kept_row", *MEASURES])


def rule_ledger(docs: DataFrame, keep: Column, text: str = "text") -> DataFrame:
    """Measures and failure bits per document, with ``keep`` carried along as ``kept_row``."""
    rows = docs.select(keep.alias("kept_row"), F.col(text).alias("measured_text"))
    kind = rows.schema["kept_row"].dataType.simpleString()
    measured = rows.mapInArrow(_measure, f"kept_row {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed.cast("bigint"))


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: str = "failed_rules") -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents failing it, and those only it rejects.

    ``n_kept`` documents pass the policy; without the rule, ``n_failed_alone``
    more would.  The ledger is first counted by bit pattern, of which there are
    few.  An empty ledger gives no rows.
    """
    patterns = (ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("bigint").alias("bit"))
                      for r in POLICIES[policy]])
    by_rule = patterns.withColumn("r", F.explode(rules))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (by_rule.groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
                 F.sum(F.when(F.col("bits") == 0, F.col("n")).otherwise(0)).alias("n_kept")))


def keep_good_documents(docs: DataFrame, policy: str = "prose-1") -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    ledger = rule_ledger(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    return ledger.where(passes(policy)).select("kept_row.*")


def stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents, by ``doc_id``, written to the shared folder and read back."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents"), F.col("doc_id"))
    return stored(ledger.withColumnRenamed("kept_row", "doc_id"), "quality_ledger")


def quality_verdicts(spark: SparkSession, data_dir: str, policy: str = "prose-1") -> DataFrame:
    """Measures, failure bits and the policy's verdict for every document."""
    base_failed = ~passes("base-1")
    return stored_ledger(spark, data_dir).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & passes(policy)).alias("kept"), "failed_rules")


def rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every rule does in every policy, from one ledger: see ``rule_ablation``."""
    ledger = stored_ledger(spark, data_dir)
    return reduce(DataFrame.unionByName, (
        rule_ablation(ledger, policy).select(F.lit(policy).alias("policy"), "*") for policy in POLICIES))
