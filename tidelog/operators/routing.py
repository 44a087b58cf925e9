"""Routing records to destinations from one scan.

``branch`` sends each record to the first destination whose predicate holds,
else to a default; ``fan_out`` sends it to every destination whose predicate
holds.  Both add a ``destination`` column to a single scan of the input, so
one job writes all destinations (``write_routed`` lays them out as one folder
per destination) instead of re-reading the log once per destination.
A predicate that evaluates to null does not match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def branch(df: DataFrame, branches: Sequence[tuple[str, Column]], default: str,
           name: str = "destination") -> DataFrame:
    """Exclusive routing: the first matching branch wins, else ``default``."""
    expr = None
    for dest, pred in branches:
        expr = F.when(pred, F.lit(dest)) if expr is None else expr.when(pred, F.lit(dest))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(name, expr)


def fan_out(df: DataFrame, branches: Sequence[tuple[str, Column | None]],
            name: str = "destination") -> DataFrame:
    """Overlapping routing: one row per matching destination.

    A destination with predicate ``None`` receives every record.
    """
    targets = [F.lit(dest) if pred is None else F.when(pred, F.lit(dest)) for dest, pred in branches]
    return df.withColumn(name, F.explode(F.array_compact(F.array(*targets))))


def parity_branches(key: Column, odd: str, even: str) -> list[tuple[str, Column]]:
    """Odd and even predicates on an integer key; negative odd keys are odd."""
    return [(odd, (key % 2) != 0), (even, (key % 2) == 0)]


def write_routed(df: DataFrame, path: str, name: str = "destination", fmt: str = "parquet") -> None:
    """Write every destination's records to its own folder under ``path``."""
    df.write.mode("append").partitionBy(name).format(fmt).save(path)
