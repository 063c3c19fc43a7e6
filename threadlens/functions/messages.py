"""Wire messages: one JSON object per line, parsed against the fixed record schema.

Parsing is permissive. A JSON string field gives its decoded text; a number,
boolean, array or object gives its compact JSON text; null or absent gives null;
other keys are ignored. ``created_utc`` keeps only JSON numbers. A line that is
not exactly one JSON object (malformed, truncated, empty, an array, a bare literal, an
object with text after it) gives a record whose five fields are all null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlens.functions.time import epoch_to_event_time
from threadlens.schemas import RECORD_FIELDS

_BAD = "_unparsed"

# Strict JSON: NaN and Infinity are not numbers on the wire.
_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _BAD,
    "mode": "PERMISSIVE",
}

_TYPED = (
    "comment string, prev_comment string, post string, author string, created_utc double, " f"{_BAD} string"
)
_TEXT_ONLY = "comment string, prev_comment string, post string, author string, created_utc string, " f"{_BAD} string"


def parse_message(value: Column) -> Column:
    """``struct<is_object, comment, prev_comment, post, author, created_utc>``.

    One typed parse serves almost every line. Only a line the typed parse flags is
    parsed again with text-only fields, which never fail to convert, to tell a JSON
    object with a non-numeric ``created_utc`` from a line that is not an object.
    """
    typed = F.from_json(value, _TYPED, _OPTIONS)
    flagged = typed[_BAD].isNotNull()
    text_only = F.from_json(value, _TEXT_ONLY, _OPTIONS)
    reparsed_is_object = text_only.isNotNull() & text_only[_BAD].isNull()
    is_object = typed.isNotNull() & _is_one_value(value) & F.when(flagged, reparsed_is_object).otherwise(F.lit(True))
    fields = [
        F.when(is_object, F.when(flagged, text_only[f]).otherwise(typed[f])).alias(f)
        for f in RECORD_FIELDS
        if f != "created_utc"
    ]
    created = F.when(is_object & ~flagged, typed["created_utc"]).alias("created_utc")
    return F.struct(is_object.alias("is_object"), *fields, created)


def _is_one_value(value: Column) -> Column:
    """Whether nothing follows the first JSON value of a line. The line is put into an
    array before a marker: text after its first value would take the marker's place."""
    marked = F.from_json(F.concat(F.lit("["), value, F.lit(',{"_end":1}]')), "array<struct<_end:int>>")
    return F.coalesce((F.size(marked) == 2) & (F.get(marked, F.lit(1))["_end"] == 1), F.lit(False))


def decode_record(value: Column) -> list[Column]:
    """The five record fields of a message line, as columns."""
    parsed = parse_message(value)
    return [parsed[f].alias(f) for f in RECORD_FIELDS]


def landed_columns(value: Column) -> list[Column]:
    """The six landing-table columns of a message line: the record plus its event time."""
    parsed = parse_message(value)
    return [parsed[f].alias(f) for f in RECORD_FIELDS] + [
        epoch_to_event_time(parsed["created_utc"]).alias("timestamp")
    ]


def comment_is_json_string(value: Column) -> Column:
    """Whether the message's ``comment`` is present and a JSON string (not null,
    a number or a structure). Reads the field as a variant to see its JSON type."""
    v = F.from_json(value, "comment variant", {"allowNonNumericNumbers": "false"})
    return F.coalesce(F.schema_of_variant(v["comment"]) == F.lit("STRING"), F.lit(False))


def encode_record(*cols: str) -> Column:
    """One-line JSON object of the given record columns, nulls written as JSON null.

    Line breaks and other control characters inside text are escaped, so the line
    stays one line and parses back to the same text.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
