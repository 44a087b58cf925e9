"""Binary keys and values to and from typed columns.

Integer keys are big-endian two's complement, as Kafka's integer and long
serializers write them; text is UTF-8.  Everything is a plain expression
(hex/conv/shift), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(b: Column | str) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(b).cast("string"))


def int32_from_bytes(b: Column | str) -> Column:
    """A 4-byte big-endian signed int; null when null or not exactly 4 bytes."""
    b = _col(b)
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.shiftright(F.shiftleft(unsigned, 32), 32).cast("int")
    return F.when(F.octet_length(b) == 4, signed)


def int32_to_bytes(i: Column | str) -> Column:
    """A 4-byte big-endian encoding of an int column; null stays null."""
    return F.unhex(F.substring(F.lpad(F.hex(_col(i).cast("int")), 16, "0"), 9, 8))


def int64_from_bytes(b: Column | str) -> Column:
    """An 8-byte big-endian signed long; null when null or not exactly 8 bytes."""
    b = _col(b)
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint"))


def int64_to_bytes(i: Column | str) -> Column:
    """An 8-byte big-endian encoding of a long column."""
    return F.unhex(F.lpad(F.hex(_col(i).cast("bigint")), 16, "0"))
