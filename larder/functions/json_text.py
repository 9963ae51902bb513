"""Parse JSON one level at a time, with no size limit and no data loss from duplicate keys.

For a string field, Spark's parser returns the content of a JSON string and the JSON text of any
other value, so ``"7"`` and ``7`` look alike. Also parsing a ``mark_strings`` copy tells them apart.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "mismatch",
}


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse strict JSON with an explicit schema. For duplicate keys, the last value is used."""
    return F.from_json(text, schema, STRICT_JSON_OPTIONS)


def mark_strings(text: Column | str) -> Column:
    """Insert a space after every double quote, marking keys and strings with a leading space."""
    return F.replace(text, F.lit('"'), F.lit('" '))


def json_type(marked_value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string from ``mark_strings`` output."""
    first_char = F.left(marked_value, F.lit(1))
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def as_json(value: Column, marked_value: Column) -> Column:
    """Rebuild a value's JSON from the strings parsed from its plain and ``mark_strings`` text."""
    json_array = F.to_json(F.array(value))
    quoted = F.substr(json_array, F.lit(2), F.length(json_array) - 2)
    return F.when(marked_value.startswith(" "), quoted).otherwise(value)


def extract_value(text: Column, *path: str) -> Column:
    """Extract the value at a path of keys as a string, or null if it is missing."""
    schema = "string"
    for name in reversed(path):
        schema = f"struct<`{name}` {schema}>"
    value = parse_json(F.when(text.startswith("{"), text), schema)
    for name in path:
        value = value[name]
    return value


def extract_string(text: Column, *path: str) -> Column:
    """Extract the value at ``path`` if it is a JSON string, else null."""
    return F.when(
        _extract_marked_value(text, path).startswith(" "), extract_value(text, *path)
    )


def extract_integer(text: Column, *path: str) -> Column:
    """Extract the value at ``path`` as a long if it is a JSON integer, else null."""
    return F.regexp_extract(
        _extract_marked_value(text, path), r"\A-?[0-9]+\z", 0
    ).try_cast("bigint")


def _extract_marked_value(text: Column, path: tuple[str, ...]) -> Column:
    return extract_value(mark_strings(text), *(f" {name}" for name in path))
