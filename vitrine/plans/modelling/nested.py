"""Schemas of an object's nested arrays, and SQL expressions that parse them from the objects table's JSON columns."""

from __future__ import annotations

from vitrine.functions import json_sql

CONSTITUENT_SCHEMA = (
    "STRUCT<constituentID: STRING, role: STRING, name: STRING, "
    "constituentULAN_URL: STRING, constituentWikidata_URL: STRING, gender: STRING>"
)
MEASURED_ELEMENT_SCHEMA = "STRUCT<elementName: STRING, elementDescription: STRING, elementMeasurements: MAP<STRING, DOUBLE>>"
# Schema of a measured element in the raw payload, where a size can be any JSON value.
RAW_ELEMENT_SCHEMA = MEASURED_ELEMENT_SCHEMA.replace("DOUBLE", "VARIANT")


def cast_sizes_to_double(raw_elements: str) -> str:
    """Return SQL casting a `RAW_ELEMENT_SCHEMA` array to `MEASURED_ELEMENT_SCHEMA`. Non-number JSON sizes become null."""
    sizes = f"transform_values(sent.elementMeasurements, (name, size) -> {json_sql.number('size')})"
    element = (
        f"(sent.elementName, sent.elementDescription, {sizes} AS elementMeasurements)"
    )
    return f"transform({raw_elements}, sent -> {element})"


CONSTITUENTS = json_sql.elements("constituents", CONSTITUENT_SCHEMA)
CONSTITUENT_IDS = (
    json_sql.elements("constituents", "STRUCT<constituentID: STRING>")
    + ".constituentID"
)
TAG_TERMS = json_sql.elements("tags", "STRUCT<term: STRING>") + ".term"
MEASURED_ELEMENTS = f"""coalesce(
    {json_sql.strict_value("measurements", f"ARRAY<{MEASURED_ELEMENT_SCHEMA}>")},
    {cast_sizes_to_double(json_sql.elements("measurements", RAW_ELEMENT_SCHEMA))}
)"""


def size(element: str, dimension: str) -> str:
    """Return SQL for a measured element's Depth, Height or Width in cm."""
    return f"{element}.elementMeasurements['{dimension}']"


def max_size(elements: str, dimension: str) -> str:
    """Return SQL for the maximum `size` in an array of measured elements."""
    return f"array_max(transform({elements}, element -> {size('element', dimension)}))"


def size_aggregates(element: str) -> list[str]:
    """Return SQL aggregates for the maximum ``depth``, ``height`` and ``width`` in a group."""
    return [
        f"max({size(element, dimension)}) AS {dimension.lower()}"
        for dimension in ("Depth", "Height", "Width")
    ]


def has_measurements(element: str) -> str:
    """Return a SQL predicate that is true if an element has any measurement, even just a diameter or weight."""
    return f"size({element}.elementMeasurements) > 0"
