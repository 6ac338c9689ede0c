"""Strict parsing of JSON messages from untrusted producers."""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.evaluation import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = f"seal_{token_hex(8)}"
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse ``text`` into a struct or map. Return null unless it is exactly one JSON object.

    A field of the wrong type becomes null without affecting the others. ``from_json`` alone would
    ignore trailing text and turn a malformed message into a struct of nulls. To detect both, the
    text is parsed as the first element of an array and accepted only if the second and last element
    is a random sentinel that producers cannot forge.
    """
    is_map = schema.startswith("map")
    element_type = (
        schema if is_map else schema.replace("<", f"<{_SENTINEL} string, ", 1)
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    parsed = F.from_json(
        wrapped, f"{_SENTINEL} array<{element_type}>", _STRICT_JSON_OPTIONS
    )[_SENTINEL]

    def unwrap(values: Column) -> Column:
        is_valid = (F.size(values) == 2) & F.get(values, 1)[_SENTINEL].isNotNull()
        return F.when(
            is_valid, values[0] if is_map else values[0].dropFields(_SENTINEL)
        )

    return let(parsed, unwrap)


def members(json_map: Column) -> Column:
    """Return a parsed JSON map's ``(key, value)`` entries, keeping the last entry for each key."""

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(
            F.filter(
                entries,
                lambda entry, i: ~F.array_contains(
                    F.slice(keys, i + 2, F.size(keys)), entry.key
                ),
            )
        )

    return let(F.map_entries(json_map), deduplicate_keys)


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    schema = F.schema_of_variant(variant)
    return (
        F.when(variant.isNull() | F.is_variant_null(variant), "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def quote_numbers(text: Column) -> Column:
    """Quote the numbers in JSON text so that parsing preserves their original formatting."""
    return F.regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"')
