"""Strict, lossless JSON parsing and serialization of records as messages.

These functions work around three limitations of Spark's JSON parsers without parsing twice.

* They stop after the first value and ignore trailing garbage. The input is wrapped in a frame
  ending in a sentinel, which appears at the expected position only if the input was a single value.
* When extracting a value as text, they round-trip decimals through doubles and unquote strings.
  :func:`escape_json_literals` escapes affected values; :func:`unescape_json_literals` reverses it.
* They strip commas from quoted amounts. Amounts are read as strings and then cast strictly.

The marker used as sentinel and escape prefix is random per process, so payloads cannot contain it.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_FRAME_END_FIELD = "_frame_end"
_ESCAPE_MARKER = f"~{secrets.token_hex(10)}"

# Prefixes of strings that could be mistaken for an object or array once unquoted.
_AMBIGUOUS_PREFIX_PATTERN = r"[ {\[]|\\[ntr]|\\u00(?i:0[9ad]|20|[57]b)"
_SAFE_STRING_PATTERN = rf'"(?!{_AMBIGUOUS_PREFIX_PATTERN}){STRING_BODY_PATTERN}"|"{STRING_BODY_PATTERN}"(?=\s*+:)'
_SAFE_TEXT_PATTERN = rf'(?:[^-"\d]++|{_SAFE_STRING_PATTERN}|(?!-0)-?\d++(?![.eE]))*+'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"

# Each match is anchored to the end of the previous one, so none can start inside a string.
_NEXT_UNSAFE_LITERAL_PATTERN = rf'\G({_SAFE_TEXT_PATTERN})(?:({_JSON_NUMBER_PATTERN})(?=\s*+[,\]}}])|"({STRING_BODY_PATTERN})")'
_ESCAPED_LITERAL_PATTERN = rf'"{_ESCAPE_MARKER}([-0-9][^"]*)"|{_ESCAPE_MARKER}'

_AMOUNT_PATTERN = r"\A[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d{1,4})?\z"


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input instead of replacing bad bytes."""
    return F.try_validate_utf8(value.cast("string"))


def escape_json_literals(json_text: Column) -> Column:
    """Escape literals that Spark would alter on extraction, without affecting JSON validity."""
    return F.regexp_replace(
        json_text, _NEXT_UNSAFE_LITERAL_PATTERN, f'$1"{_ESCAPE_MARKER}$2$3"'
    )


def unescape_json_literals(fragment: Column) -> Column:
    """Unescape a fragment of escaped JSON. Strings resembling an object or array stay quoted."""
    unescaped = F.regexp_replace(fragment, _ESCAPED_LITERAL_PATTERN, "$1")
    is_string = fragment.startswith(_ESCAPE_MARKER) & ~fragment.rlike(
        f"{_ESCAPE_MARKER}[-0-9]"
    )
    return (
        F.when(is_string, _quote_json_string(unescaped))
        .when(fragment.contains(_ESCAPE_MARKER), unescaped)
        .otherwise(fragment)
    )


def json_elements(text: Column) -> Column:
    """Return the elements of a JSON array as strings, or null if it is not a complete array."""
    framed = F.concat(F.lit("["), text, F.lit(f',["{_ESCAPE_MARKER}"]]'))
    parsed = F.from_json(framed, "array<array<string>>", _STRICT_JSON_OPTIONS)
    complete_frames = F.filter(
        F.array(parsed), lambda frame: F.get(F.get(frame, 1), 0) == _ESCAPE_MARKER
    )
    return F.get(F.get(complete_frames, 0), 0)


def lossless_json_elements(text: Column) -> Column:
    """Like :func:`json_elements`, but preserve strings, nulls and numbers as exact JSON values."""

    def to_json_value(element: Column, blanked_element: Column) -> Column:
        is_plain_string = (blanked_element == "") & ~element.startswith(_ESCAPE_MARKER)
        return F.coalesce(
            F.when(is_plain_string, _quote_json_string(element)),
            unescape_json_literals(element),
            F.lit("null"),
        )

    with_blank_strings = F.regexp_replace(text, f'"{STRING_BODY_PATTERN}"', '""')
    return F.zip_with(
        json_elements(escape_json_literals(text)),
        json_elements(with_blank_strings),
        to_json_value,
    )


def is_json(text: Column) -> Column:
    """Return whether a string is exactly one complete JSON value of any type. Never null.

    Objects, the common case, are parsed with an empty schema so no fields are materialized.
    """
    object_count = F.array_size(_parse_complete_frames(text, StructType()))
    value_count = F.array_size(json_elements(F.concat(F.lit("["), text, F.lit("]"))))
    return F.when(is_object(text), object_count).otherwise(value_count).eqNullSafe(1)


def is_object(json_text: Column) -> Column:
    """Return whether a JSON value is an object."""
    return F.startswith(json_text, F.lit("{")) | json_text.rlike(r"\A[ \t\r\n]*\{")


def parse_records(text: Column, schema: StructType) -> Column:
    """Parse a payload into a single-record array, or an empty array if it is invalid.

    The payload must be one JSON object whose field types match ``schema``. Missing fields are
    null and unknown fields are ignored. An amount may be quoted if it is a plain number. String
    fields accept any value and preserve number formatting. Exploding the array drops invalid
    payloads with a single parse, whereas a filter would parse each payload again.
    """
    frames = _parse_complete_frames(
        escape_json_literals(text), _decimals_to_strings(schema)
    )
    record_sql = "frame.items[0]"
    valid_frames = F.call_function(
        "filter", frames, F.expr(f"frame -> {_amounts_valid_sql(record_sql, schema)}")
    )
    return F.call_function(
        "transform", valid_frames, F.expr(f"frame -> {_cast_sql(record_sql, schema)}")
    )


def decode_json(value: Column, schema: StructType) -> Column:
    """Decode UTF-8 JSON into a record, or null if invalid; see :func:`parse_records` for rules."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), F.get(parse_records(text, schema), 0))


def encode_json(record: Column, key: Column, topic: str) -> Column:
    """Serialize a record as a ``struct(topic, key, value)`` message.

    Null fields are omitted from the JSON. An empty key becomes null so that the broker
    distributes those messages across partitions.
    """
    return F.struct(
        F.lit(topic).alias("topic"),
        F.nullif(key, F.lit("")).cast("binary").alias("key"),
        F.to_json(record, {"ignoreNullFields": "true"}).cast("binary").alias("value"),
    )


def _quote_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _parse_complete_frames(text: Column, schema: StructType) -> Column:
    """Return an array containing the parsed frame, or empty unless ``text`` is a single record."""
    items_type = ArrayType(
        StructType([*schema.fields, StructField(_FRAME_END_FIELD, StringType())])
    )
    frame_schema = StructType(
        [StructField("items", items_type), StructField("error", StringType())]
    )
    framed = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(f',{{"{_FRAME_END_FIELD}":"{_ESCAPE_MARKER}"}}]}}'),
    )
    parsed = F.from_json(
        framed,
        frame_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )
    is_complete = f"""frame -> frame.error IS NULL
        AND get(frame.items, 0) IS NOT NULL AND get(frame.items, 1).{_FRAME_END_FIELD} = '{_ESCAPE_MARKER}'"""
    return F.call_function("filter", F.array(parsed), F.expr(is_complete))


def _decimals_to_strings(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _decimals_to_strings(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_decimals_to_strings(data_type.elementType))
    return StringType() if isinstance(data_type, DecimalType) else data_type


def _cast_sql(value: str, data_type: DataType) -> str:
    """Build SQL that casts a value parsed from escaped JSON to its declared type."""
    if isinstance(data_type, StructType):
        fields = [
            f"{_cast_sql(f'{value}.`{f.name}`', f.dataType)} AS `{f.name}`"
            for f in data_type
        ]
        return f"if({value} IS NULL, NULL, struct({', '.join(fields)}))"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, item -> {_cast_sql('item', data_type.elementType)})"
    if isinstance(data_type, DecimalType):
        return f"try_cast(replace({value}, '{_ESCAPE_MARKER}') AS {data_type.simpleString()})"
    if isinstance(data_type, StringType):
        unescaped = f"regexp_replace({value}, r'{_ESCAPED_LITERAL_PATTERN}', '$1')"
        return f"if(contains({value}, '{_ESCAPE_MARKER}'), {unescaped}, {value})"
    return value


def _amounts_valid_sql(value: str, data_type: DataType) -> str:
    """Build SQL checking that every parsed amount is null or a plain number that fits its type."""
    if isinstance(data_type, StructType):
        checks = [
            _amounts_valid_sql(f"{value}.`{f.name}`", f.dataType) for f in data_type
        ]
        return " AND ".join(check for check in checks if check != "true") or "true"
    if isinstance(data_type, ArrayType):
        return f"(forall({value}, item -> {_amounts_valid_sql('item', data_type.elementType)}) IS NOT FALSE)"
    if isinstance(data_type, DecimalType):
        is_numeric = f"replace({value}, '{_ESCAPE_MARKER}') RLIKE r'{_AMOUNT_PATTERN}'"
        return f"({value} IS NULL OR {is_numeric} AND {_cast_sql(value, data_type)} IS NOT NULL)"
    return "true"
