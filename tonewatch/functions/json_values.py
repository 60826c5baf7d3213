"""Strict JSON parsing, and typed access to values whose JSON type is not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    substr,
    substring,
    transform,
    transform_values,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unreadable",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_SENTINEL_FIELD = "_seal"

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def parse_object(text: Column, schema: str) -> Column:
    """The text parsed as the struct ``schema``, or null unless it is one complete JSON object.

    ``from_json`` alone stops after the first value and keeps the readable part of a broken
    one. So the text is parsed as the middle of three array elements. The outer two hold its own
    hash, which a text cannot contain, so one that closes or reopens the array itself loses one of
    them. A value of the wrong type also counts as an error, so declare fields of uncertain type
    as ``string`` or ``variant``, which take any JSON value.
    """
    text_hash = xxhash64(text).cast("string")
    sentinel = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), text_hash, lit('"}'))
    parts = (
        lit('{"items":['),
        sentinel,
        lit(","),
        try_validate_utf8(text),
        lit(","),
        sentinel,
    )
    item_schema = f"{schema.removesuffix('>')}, {_SENTINEL_FIELD} string>"
    parsed = from_json(
        concat(*parts, lit("]}")),
        f"items array<{item_schema}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_valid_object(parsed: Column) -> Column:
        items = parsed["items"]
        sentinels_match = (get(items, 0)[_SENTINEL_FIELD] == text_hash) & (
            get(items, 2)[_SENTINEL_FIELD] == text_hash
        )
        is_valid = parsed["unreadable"].isNull() & (size(items) == 3) & sentinels_match
        return when(is_valid, get(items, 1).dropFields(_SENTINEL_FIELD))

    return transform(array(parsed), extract_valid_object)[0]


def parse_tagged_entries(text: Column) -> Column:
    """Parse a well-formed object's top-level entries into a string map, keeping duplicate keys.

    Every JSON string, including keys, is prefixed with 's' to distinguish "12" from 12 in the map.
    """
    return from_json(regexp_replace(text, _JSON_STRING, '"s$1"'), "map<string,string>")


def untag(tagged_string: Column | str) -> Column:
    return substr(tagged_string, lit(2))


def json_type(tagged_value: Column | str) -> Column:
    """Return the JSON type of a value from ``parse_tagged_entries``."""
    first_char = substring(tagged_value, 1, 1)
    return (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def is_missing(value: Column) -> Column:
    """Return whether a variant is SQL null or JSON null."""
    return value.isNull() | is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, else null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column, width: str = "bigint") -> Column:
    """Return a variant's value if it is a JSON integer that fits the type ``width``, else null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(width))


def as_number(value: Column) -> Column:
    """Return a variant's value as a double if it is a JSON number, else null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def as_boolean(value: Column) -> Column:
    """Return a variant's value if it is a JSON boolean, else null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_counters(value: Column) -> Column:
    """Return a variant as a map if it is a JSON object, else null. Non-integers become null."""
    entries = try_variant_get(value, "$", "map<string,variant>")
    return transform_values(entries, lambda _, entry: as_integer(entry))
