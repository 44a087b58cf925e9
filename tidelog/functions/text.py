"""Text functions with the semantics of the JVM string methods the project uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_text(s: Column) -> Column:
    """Lower-case by Unicode's full, locale-independent mapping.

    The mapping runs under the ``UNICODE`` collation (ICU, root locale), so
    the JVM's default locale cannot change it (a Turkish locale would
    otherwise map ``I`` to dotless ``ı``); the result is plain binary text.
    """
    return F.collate(F.lower(F.collate(s, "UNICODE")), "UTF8_BINARY")


def upper_text(s: Column) -> Column:
    """Upper-case by Unicode's full, locale-independent mapping (ß becomes SS)."""
    return F.collate(F.upper(F.collate(s, "UNICODE")), "UTF8_BINARY")


def java_split(s: Column) -> Column:
    """Split on single U+0020 spaces the way ``String.split(" ")`` does.

    Leading and doubled spaces give empty tokens, trailing empty tokens are
    dropped, an empty string gives one empty token and a string of only
    spaces gives none.  Tabs and newlines are not separators.  ``s`` is read
    three times, so pass a column (compute an expensive input once, first).
    """
    trimmed = F.rtrim(s)
    return (F.when(s.isNull(), F.lit(None))
            .when((trimmed == F.lit("")) & (s != F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
