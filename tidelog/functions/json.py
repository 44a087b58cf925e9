"""JSON payloads: strict decoding with a status per record, and encoding.

Decoding follows the rules of the project's JSON records:

* a null value, or the text ``null``, is a tombstone (a delete marker);
* unknown fields are ignored and missing fields are null;
* empty text, anything that is not a JSON object, invalid JSON, and a field
  of the wrong type (a quoted number, a fraction or an out-of-range number in
  an integer field; a number, boolean, object or array in a string field)
  make the record malformed.

Spark's own parser does the work (``from_json`` in permissive mode with a
corrupt-record column), so one bad record never fails a job; callers route
malformed records to a quarantine table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.codec import utf8_text

TOMBSTONE = "tombstone"
MALFORMED = "malformed"
DECODED = "decoded"

_CORRUPT = "_corrupt_record"

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}


# Most texts are one flat object: their only closing brace is the last character,
# so nothing can follow the value.  Any other is parsed as an array's middle element,
# between two marks made from its hash.  Text after the value, which the parser would
# ignore, then breaks the array, makes it longer or parts it from a mark.
_MARK = "_mark"


def _is_flat(text: Column) -> Column:
    return text.startswith("{") & (F.locate("}", text) == F.char_length(text))


def _parse(text: Column, schema: T.StructType) -> Column:
    """``struct<flat, framed struct<items array, _corrupt_record>>``: the value alone or between its marks, in one parse."""
    corrupt = T.StructField(_CORRUPT, T.StringType())
    mark = F.concat(F.lit(f'{{"{_MARK}":"'), F.xxhash64(text).cast("string"), F.lit('"}'))
    item = T.StructType([*schema.fields, T.StructField(_MARK, T.StringType())])  # a string field takes any value
    framed = F.from_json(F.concat(F.lit('{"items":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}")),
                         T.StructType([T.StructField("items", T.ArrayType(item)), corrupt]), _PARSE_OPTIONS)
    flat = F.from_json(text, T.StructType([*schema.fields, corrupt]), _PARSE_OPTIONS)
    return F.struct(F.when(_is_flat(text), flat).alias("flat"), F.when(~_is_flat(text), framed).alias("framed"))


def _field(parsed: Column, name: str) -> Column:
    """A field of the value; only one of the two parses is there."""
    items = parsed.getField("framed").getField("items")
    return F.coalesce(parsed.getField("flat").getField(name), F.get(items, F.lit(1)).getField(name))


# Text a string field has when the JSON held a number, boolean, object or
# array there (the parser keeps such tokens as text); a real string can look
# the same, so only these values get the exact type check below.
_NON_STRING_LOOK = r"^(-?[0-9]|true$|false$|[{\[])"


def _status(text: Column, parsed: Column, schema: T.StructType) -> Column:
    """``decoded``, ``tombstone`` or ``malformed`` for a text and its parse."""
    wrong_type = F.lit(False)
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            value = _field(parsed, f.name)
            kind = F.schema_of_variant(F.variant_get(F.try_parse_json(text), f"$.{f.name}", "variant"))
            exact = F.coalesce(~kind.isin("STRING", "VOID"), F.lit(False))
            wrong_type = wrong_type | F.when(value.rlike(_NON_STRING_LOOK), exact).otherwise(F.lit(False))
    is_tombstone = text.isNull() | (F.trim(text) == F.lit("null"))
    flat, framed_parse = parsed.getField("flat"), parsed.getField("framed")
    items = framed_parse.getField("items")
    framed = F.size(items) == 3
    for end in (0, 2):
        framed = framed & F.coalesce(F.get(items, F.lit(end)).getField(_MARK) == F.xxhash64(text).cast("string"), F.lit(False))
    broken = F.when(_is_flat(text), flat.getField(_CORRUPT).isNotNull()).otherwise(
        framed_parse.getField(_CORRUPT).isNotNull() | ~F.coalesce(framed, F.lit(False)))
    is_malformed = broken | wrong_type
    return F.when(is_tombstone, F.lit(TOMBSTONE)).when(is_malformed, F.lit(MALFORMED)).otherwise(F.lit(DECODED))


def _decoded(status: Column, parsed: Column, schema: T.StructType) -> Column:
    """``struct<status, data>`` from a status and the parse."""
    data = F.struct(*[_field(parsed, f.name).alias(f.name) for f in schema.fields])
    return F.struct(status.alias("status"), F.when(status == DECODED, data).alias("data"))


def decode_json(value: Column | str, schema: T.StructType, binary: bool = True) -> Column:
    """Decode a JSON payload into ``struct<status string, data struct<...>>``.

    ``status`` is ``decoded``, ``tombstone`` or ``malformed``; ``data`` holds
    the typed fields when decoded and is null otherwise.  ``value`` is raw
    bytes (decoded as UTF-8 with U+FFFD for bad bytes) unless ``binary`` is
    false.  As a single expression the parse may be repeated where the
    status and fields are read; :func:`with_decoded` parses once.
    """
    raw = F.col(value) if isinstance(value, str) else value
    text = utf8_text(raw) if binary else raw
    parsed = _parse(text, schema)
    return _decoded(_status(text, parsed, schema), parsed, schema)


def with_decoded(df: DataFrame, value: str, schema: T.StructType, name: str = "_d",
                 binary: bool = True) -> DataFrame:
    """Add ``name`` = :func:`decode_json` of ``value``, parsing each value once.

    The text, the parse and the status are separate projections, so the
    optimizer keeps one evaluation of the parser (and of the status) per row
    instead of inlining them into every place they are read.
    """
    text = utf8_text(value) if binary else F.col(value)
    staged = (df.withColumn("_json_text", text)
                .withColumn("_json_parsed", _parse(F.col("_json_text"), schema)))
    staged = staged.withColumn("_json_status", _status(F.col("_json_text"), F.col("_json_parsed"), schema))
    decoded = _decoded(F.col("_json_status"), F.col("_json_parsed"), schema)
    # Emitted through a one-element generator: a later filter on the status
    # stays above it instead of being rewritten into a second parse below.
    keep = [F.col(c) for c in df.columns]
    return staged.select(*keep, F.explode(F.array(decoded)).alias(name))


def encode_json(row: Column, pretty: bool = True) -> Column:
    """Encode a struct as JSON text, keeping null fields.

    The pretty form is the project's output layout: ``{``, one line per field
    indented by two spaces as ``"name" : value``, then ``}``; LF line breaks.
    Only quote, backslash and control characters are escaped.
    """
    options = {"ignoreNullFields": "false"}
    if pretty:
        options["pretty"] = "true"
    return F.to_json(row, options)
