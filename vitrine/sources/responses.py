"""Parsers for the API responses logged by the crawler.

A response is *usable* if its status is 200 and its body is one complete JSON object.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import json_sql
from vitrine.functions.expressions import literal
from vitrine.functions.periods import parse_utc_timestamp
from vitrine.operators.dedupe import keep_earliest, keep_latest
from vitrine.sources.schemas import NESTED_KEYS, OBJECT_TYPES

REQUEST_ORDER = ("requested_at", "response_id")

# The reason a response is unusable, or null for a usable response.
REJECTION_REASON = f"""
    CASE
        WHEN status_code IS NULL THEN 'no_answer'
        WHEN status_code <> 200 THEN 'bad_status'
        WHEN body IS NULL OR body = '' THEN 'empty_body'
        WHEN {json_sql.is_object("body")} THEN NULL
        WHEN {json_sql.value("body")} IS NULL THEN 'invalid_json'
        ELSE 'not_an_object'
    END"""


def filter_requested_since(
    responses: DataFrame, since: dt.datetime | None
) -> DataFrame:
    """Return the responses requested at or after ``since``, or all responses if it is None."""
    return (
        responses
        if since is None
        else responses.where(F.col("requested_at") >= literal(since))
    )


def parse_usable_responses(responses: DataFrame, **fields: str) -> DataFrame:
    """Filter to usable responses and extract ``column=key`` JSON fields as strings, parsing each body once."""
    parsed = _with_parsed_record(responses, dict.fromkeys(fields.values(), "STRING"))
    return parsed.selectExpr(
        "* EXCEPT (record)",
        *(f"record.{key} AS {name}" for name, key in fields.items()),
    )


def parse_usable_with_array(
    responses: DataFrame, key: str, element_type: str = "VARIANT"
) -> DataFrame:
    """Filter to usable responses and extract the array at ``key`` as ``elements`` (null if there is no array)."""
    parsed = _with_parsed_record(responses, {key: "VARIANT"})
    if element_type == "VARIANT":
        return parsed.selectExpr(
            "* EXCEPT (record)",
            f"{json_sql.variant_elements(f'record.{key}')} AS elements",
        )
    # Parse the array from its JSON string, as stored in the objects table, so both paths give the same values.
    json_expr = f"IF({json_sql.variant_elements(f'record.{key}')} IS NULL, NULL, from_json(body, '{key} STRING').{key})"
    json_df = parsed.selectExpr(
        "* EXCEPT (record)", f"explode(array({json_expr})) AS listed"
    )
    return json_df.selectExpr(
        "* EXCEPT (listed)", f"{json_sql.elements('listed', element_type)} AS elements"
    )


def with_edit_time(responses: DataFrame) -> DataFrame:
    """Filter to usable responses with a valid last-modified timestamp and add it as ``edited_at``."""
    parsed = parse_usable_responses(responses, edited_at="metadataDate")
    return parsed.withColumn("edited_at", parse_utc_timestamp("edited_at")).where(
        "edited_at IS NOT NULL"
    )


def latest_bodies(responses: DataFrame) -> DataFrame:
    """Return the ``body`` of the latest usable response for each object."""
    usable_responses = parse_usable_responses(responses).select(
        "object_id", *REQUEST_ORDER, "body"
    )
    return keep_latest(usable_responses, ["object_id"], REQUEST_ORDER).select(
        "object_id", "body"
    )


def parse_objects(bodies: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse usable bodies into the objects table schema, preceded by the columns in ``keep``.

    Keys are matched case-insensitively. If a key appears in several casings, the canonical one takes precedence,
    otherwise the last. A value that doesn't match its column type becomes null without affecting other columns.
    String columns accept any scalar; only nested columns also accept arrays and objects, stored as JSON strings.
    """
    schema_ddl = ", ".join(
        f"{key} {sql_type}" for key, sql_type in OBJECT_TYPES.items()
    )
    string_keys = [
        key
        for key, sql_type in OBJECT_TYPES.items()
        if sql_type == "STRING" and key not in NESTED_KEYS
    ]
    # Parsed as STRING, an array or object is indistinguishable from a string that starts with a bracket.
    # Only the rare bodies with such a value are parsed a second time to resolve the ambiguity.
    string_fields = ", ".join(f"record.{key}" for key in string_keys)
    is_ambiguous = f"exists(array({string_fields}), text -> startswith(text, '[') OR startswith(text, '{{'))"
    nested_entries = f"map_filter({json_sql.entries('body')}, (key, item) -> {json_sql.type_of('item')} IN ('array', 'object'))"
    column_exprs = {key: f"record.{key}" for key in OBJECT_TYPES}
    column_exprs.update(
        {
            key: f"IF(array_contains(nested_keys, '{key}'), NULL, record.{key})"
            for key in string_keys
        }
    )
    return (
        bodies.withColumn("body", F.expr(_normalize_key_case("body")))
        .selectExpr("*", f"from_json(body, '{schema_ddl}') AS record")
        .selectExpr(
            "*", f"IF({is_ambiguous}, map_keys({nested_entries}), NULL) AS nested_keys"
        )
        .selectExpr(
            *keep, *(f"{expr} AS {key.lower()}" for key, expr in column_exprs.items())
        )
    )


def parse_departments(responses: DataFrame) -> DataFrame:
    """Build the departments table from the latest usable response that contains a departments array."""
    department_id = json_sql.strict_cast(
        "try_variant_get(entry, '$.departmentId')", "BIGINT"
    )
    department_name = "try_variant_get(entry, '$.displayName', 'STRING')"
    parsed = parse_usable_with_array(responses, "departments").where(
        "elements IS NOT NULL"
    )
    entries = (
        parsed.orderBy(*REQUEST_ORDER, ascending=False)
        .limit(1)
        .selectExpr("explode(elements) AS entry")
    )
    return entries.where("NOT is_variant_null(entry)").selectExpr(
        f"{department_id} AS departmentid", f"{department_name} AS departmentname"
    )


def parse_listing_pages(responses: DataFrame) -> DataFrame:
    """Each ``page_no`` of the list of objects, with the ``object_ids`` of its first good answer, or null without one.

    Only elements that are written as integers are ids.
    """
    elements_expr = json_sql.variant_elements(
        f"get({json_sql.objects('body', {'objectIDs': 'VARIANT'})}, 0).objectIDs"
    )
    ids_expr = f"array_compact(transform({elements_expr}, element -> {json_sql.strict_cast('element', 'BIGINT')}))"
    parsed = responses.selectExpr(
        "page_no",
        *REQUEST_ORDER,
        f"IF(status_code = 200, {ids_expr}, NULL) AS object_ids",
    )
    return keep_earliest(
        parsed, ["page_no"], ["object_ids IS NULL", *REQUEST_ORDER]
    ).select("page_no", "object_ids")


def explode_listing_pages(pages: DataFrame) -> DataFrame:
    """Build the object listing from the materialized output of `parse_listing_pages`.

    Only the page sizes are shuffled to a single partition.
    """
    page_sizes = pages.selectExpr(
        "page_no", "coalesce(array_size(object_ids), 0) AS ids"
    )
    offsets = page_sizes.select(
        "page_no",
        (F.sum("ids").over(Window.orderBy("page_no")) - F.col("ids")).alias(
            "ids_before"
        ),
    )
    entries = pages.join(offsets, "page_no").selectExpr(
        "ids_before", "posexplode(object_ids) AS (place, object_id)"
    )
    return entries.selectExpr("ids_before + place + 1 AS list_position", "object_id")


def _normalize_key_case(body: str) -> str:
    """Return SQL that adds canonically cased copies of known keys to the rare bodies that use another casing."""
    canonical_keys, lowercase_keys = (
        ", ".join(f"'{case_fn(key)}'" for key in OBJECT_TYPES)
        for case_fn in (str, str.lower)
    )
    is_noncanonical = (
        f"key NOT IN ({canonical_keys}) AND lower(key) IN ({lowercase_keys})"
    )
    canonical_key = f"try_element_at(map_from_arrays(array({lowercase_keys}), array({canonical_keys})), lower(member.key))"
    normalized_members = f"""transform({json_sql.members(body)}, member -> concat('"', {canonical_key}, '":', member.json, ','))"""
    # The last duplicate key takes precedence, so the original members go after the normalized ones.
    rewritten = f"concat('{{', array_join({normalized_members}, ''), substring({body}, instr({body}, '{{') + 1))"
    return f"IF(exists(json_object_keys({body}), key -> {is_noncanonical}), {rewritten}, {body})"


def _with_parsed_record(
    responses: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    records_expr = json_sql.objects("body", field_types)
    return responses.where("status_code = 200").selectExpr(
        "*", f"explode({records_expr}) AS record"
    )
