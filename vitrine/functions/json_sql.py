"""SQL expression builders for strict JSON parsing, usable in both ``selectExpr`` and view definitions.

Spark's JSON parsers stop after the first value and ignore trailing content, so ``{} junk`` would be accepted.
To detect this, the input is wrapped in a document that ends with a sentinel. The input is a single complete value
only if the sentinel is parsed at the expected position. The sentinel is random, so the input can't spoof it.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from vitrine.functions.expressions import quote_name, quote_text

_END_SENTINEL = f"_end_{secrets.token_hex(8)}"
_CORRUPT_RECORD_COLUMN = "_unreadable_json_text"
_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    f"'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}')"
)

# Tokenize Spark's compact JSON into strings, numbers and everything else; detect formatting unique to doubles.
_JSON_TOKEN_PATTERN = quote_text(r'"(?:[^"\\]++|\\.)*+"|[-0-9][-+.0-9E]*+|[^-"0-9]++')
_DOUBLE_FORMAT_PATTERN = r"[0-9]\.(?:0\b|[0-9]+E)"
_MAX_DOUBLE_DECIMALS = 340


def value(json_expr: str, as_type: str = "VARIANT") -> str:
    """Parse ``json_expr`` as ``as_type``. Invalid JSON yields null, as does any nested value that can't be cast."""
    parsed = (
        f"""try_parse_json(concat('[', {json_expr}, ',{{"{_END_SENTINEL}":true}}]'))"""
    )
    validated = _filter_parsed(
        parsed, f"try_variant_get(parsed, '$[1].{_END_SENTINEL}', 'BOOLEAN')"
    )
    return f"try_variant_get(get({validated}, 0), '$[0]', '{as_type}')"


def strict_value(json_expr: str, as_type: str) -> str:
    """Parse like `value`, but yield null for the whole result on any type mismatch. Runs in a third of the time."""
    return f"get({_strict_value_array(json_expr, as_type)}, 0)"


def elements(json_expr: str, element_type: str = "VARIANT") -> str:
    """Parse ``json_expr`` as a JSON array, yielding null for any other input.

    ``element_type`` is VARIANT or a struct type. With a struct, non-object elements become null in place.
    """
    array_type = f"ARRAY<{element_type}>"
    if element_type == "VARIANT":
        return strict_value(json_expr, array_type)
    # On a rare type mismatch, parse element by element. Using the same parser keeps number formatting consistent.
    fallback = f"""zip_with(
        {strict_value(json_expr, "ARRAY<STRING>")},
        {strict_value(json_expr, "ARRAY<VARIANT>")},
        (written, item) -> IF({type_of("item")} = 'object', from_json(written, '{element_type}'), NULL)
    )"""
    return f"coalesce({strict_value(json_expr, array_type)}, {fallback})"


def variant_elements(variant: str) -> str:
    """Convert a parsed variant to an array of variants, or null if it is not an array."""
    return f"try_variant_get({variant}, '$', 'ARRAY<VARIANT>')"


def members(json_expr: str) -> str:
    """Extract the members of a valid JSON object, preserving order and duplicate keys.

    Each member is a struct of ``key``, ``kind`` (the `type_of` result, or "integer" for a 64-bit integer literal),
    ``text`` (the value as a string, null for JSON null) and ``json`` (the value serialized as JSON).
    """
    json_type = f"IF(schema_of_variant(item) = 'BIGINT', 'integer', {type_of('item')})"
    return f"""zip_with(
        map_entries(from_json({json_expr}, 'MAP<STRING, STRING>')),
        map_values(from_json({json_expr}, 'MAP<STRING, VARIANT>')),
        (member, item) -> named_struct(
            'key', member.key,
            'kind', IF(member.value IS NULL, 'null', {json_type}),
            'text', member.value,
            'json', IF(schema_of_variant(item) = 'STRING', to_json(item), coalesce(member.value, 'null'))
        )
    )"""


def entries(json_expr: str) -> str:
    """Parse a JSON object into a map of keys to variants, yielding null for any other input."""
    return value(json_expr, "MAP<STRING, VARIANT>")


def canonicalize(json_expr: str) -> str:
    """Normalize JSON so that equal values serialize identically. JSON null and invalid JSON yield null."""
    serialized = _filter_parsed(f"to_json({value(json_expr)})", "parsed <> 'null'")
    # Numbers in scientific notation are parsed as doubles. Format them as plain decimals to match other numbers.
    plain_decimal = (
        f"format_number(DOUBLE(part) + 0, '0.' || repeat('#', {_MAX_DOUBLE_DECIMALS}))"
    )
    token = f"IF(part NOT LIKE '\"%' AND part RLIKE {quote_text(_DOUBLE_FORMAT_PATTERN)}, {plain_decimal}, part)"
    normalized = f"array_join(transform(regexp_extract_all(spelt, {_JSON_TOKEN_PATTERN}, 0), part -> {token}), '')"
    return f"get(transform({serialized}, spelt -> IF(spelt RLIKE {quote_text(_DOUBLE_FORMAT_PATTERN)}, {normalized}, spelt)), 0)"


def objects(json_expr: str, fields: Mapping[str, str]) -> str:
    """Parse a complete JSON object into an array with one struct of ``fields``. Other input yields an empty array.

    Exploding the result filters and parses in a single pass, and skips undeclared keys cheaply.
    Declare each field as STRING or VARIANT, the two types that accept any JSON value.
    """
    fields_ddl = ", ".join(
        f"{quote_name(key)}: {sql_type}" for key, sql_type in fields.items()
    )
    return _strict_value_array(json_expr, f"STRUCT< {fields_ddl} >")


def is_object(json_expr: str) -> str:
    """Test whether ``json_expr`` is a single complete JSON object. The result is never null."""
    return f"(size({objects(json_expr, {})}) = 1)"


def type_of(variant: str) -> str:
    """Get the JSON type of a variant: null, boolean, number, string, array or object."""
    type_names = "map('STR', 'string', 'BOO', 'boolean', 'ARR', 'array', 'VOI', 'null', 'OBJ', 'object')"
    return f"coalesce(try_element_at({type_names}, left(schema_of_variant({variant}), 3)), 'number')"


def strict_cast(variant: str, sql_type: str) -> str:
    """Cast a variant to STRING, BIGINT or BOOLEAN, yielding null unless its type matches exactly."""
    return f"IF(schema_of_variant({variant}) = '{sql_type}', CAST({variant} AS {sql_type}), NULL)"


def number(variant: str) -> str:
    """Cast a variant to DOUBLE if it is a JSON number. Numeric strings yield null."""
    return f"IF(schema_of_variant({variant}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({variant} AS DOUBLE))"


def _strict_value_array(json_expr: str, as_type: str) -> str:
    """Build an array containing the `strict_value` result, or an empty array if that would be null."""
    document = (
        f"""concat('{{"items":[', {json_expr}, ',null],"{_END_SENTINEL}":true}}')"""
    )
    schema = f"items ARRAY<{as_type}>, {_END_SENTINEL} BOOLEAN, {_CORRUPT_RECORD_COLUMN} STRING"
    is_valid = (
        f"parsed.{_CORRUPT_RECORD_COLUMN} IS NULL AND parsed.{_END_SENTINEL} AND size(parsed.items) = 2 "
        "AND get(parsed.items, 0) IS NOT NULL AND get(parsed.items, 1) IS NULL"
    )
    validated = _filter_parsed(
        f"from_json({document}, '{schema}', {_STRICT_OPTIONS})", is_valid
    )
    return f"transform({validated}, parsed -> parsed.items[0])"


def _filter_parsed(parsed: str, condition: str) -> str:
    """Wrap a parse result in an array and filter it by ``condition``, which refers to the result as ``parsed``.

    Using IF instead would re-parse the JSON for every reference to the result.
    """
    return f"filter(array({parsed}), parsed -> {condition})"
