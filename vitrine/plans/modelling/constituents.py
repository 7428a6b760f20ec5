"""Incremental refresh, directory and entity resolution for constituents (people and firms linked to objects)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import json_sql
from vitrine.operators.components import connected_components
from vitrine.operators.dedupe import keep_latest
from vitrine.operators.joins import lookup_join
from vitrine.session import materialize
from vitrine.sources.merging import replace_rows_by_key, write_bucketed_table
from vitrine.sources.responses import (
    REQUEST_ORDER,
    filter_requested_since,
    parse_usable_with_array,
)
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import Warehouse

CURRENT_CONSTITUENTS = "current_constituents"

_CREDIT_SCHEMA = "STRUCT<constituentID: STRING, role: STRING, name: STRING>"
_CREDITS = json_sql.elements("constituents", _CREDIT_SCHEMA)
_AUTHORITY_FIELDS = ("constituentULAN_URL", "constituentWikidata_URL")


def refresh_changed_constituents(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: dt.datetime = dt.datetime(2024, 3, 1),
) -> DataFrame:
    """Replace the stored constituents of the objects fetched ``since`` the last load, and return the table.

    The table is initialized from raw_objects if it doesn't exist. A refetched object's constituents are replaced
    by those in its latest usable response, which may be none. ``origin`` marks each row as stored or refreshed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.exists(CURRENT_CONSTITUENTS):
        objects = read_table(spark, data_dir, "raw_objects").where(
            "objectid IS NOT NULL"
        )
        credit_arrays = objects.selectExpr(
            "objectid AS object_id", f"{_CREDITS} AS elements"
        )
        write_bucketed_table(
            warehouse,
            CURRENT_CONSTITUENTS,
            _explode_credits(credit_arrays, "stored"),
            "object_id",
        )
    recent = filter_requested_since(
        read_table(spark, data_dir, "object_responses"), since
    )
    candidates = parse_usable_with_array(recent, "constituents", _CREDIT_SCHEMA).select(
        "object_id", *REQUEST_ORDER, "elements"
    )
    refetched = materialize(
        keep_latest(candidates, ["object_id"], REQUEST_ORDER).select(
            "object_id", "elements"
        )
    )
    updates = _explode_credits(refetched, "refreshed")
    return replace_rows_by_key(
        warehouse, CURRENT_CONSTITUENTS, refetched.select("object_id"), updates
    )


def constituent_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each constituent with its most common name, roles, object count and object year range.

    ``usual_name`` is the name that appears on the most objects. Names, roles and objects are counted as facets of
    one aggregation, so the JSON is parsed once and prolific artists don't cause data skew.
    """
    facets = "stack(3, 'all', NULL, objectid, 'name', person.name, objectid, 'role', person.role, NULL)"
    facet_counts = (
        read_table(spark, data_dir, "raw_objects")
        .where("objectid IS NOT NULL")
        .selectExpr(
            "objectid",
            "objectbegindate",
            "objectenddate",
            f"explode({_CREDITS}) AS person",
        )
        .where("person.constituentID IS NOT NULL")
        .selectExpr(
            "*",
            "person.constituentID AS constituent_id",
            f"{facets} AS (facet, value, object_id)",
        )
        .groupBy("constituent_id", "facet", "value")
        .agg(
            F.expr("count(DISTINCT object_id) AS objects"),
            F.expr("min(objectbegindate) AS first_year"),
            F.expr("max(objectenddate) AS last_year"),
        )
    )
    return facet_counts.groupBy("constituent_id").agg(
        F.expr(
            "min_by(value, (-objects, value)) FILTER (WHERE facet = 'name' AND value IS NOT NULL) AS usual_name"
        ),
        F.expr(
            "array_join(sort_array(collect_list(value) FILTER (WHERE facet = 'role')), '|') AS roles"
        ),
        F.expr("max(objects) AS object_count"),
        F.expr("min(first_year) AS first_year"),
        F.expr("max(last_year) AS last_year"),
    )


def constituent_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the constituent ids that share an authority link, directly or transitively.

    Each id is returned with ``group_id``, the minimum id in its group, and ``group_size``.
    """
    authority_links = materialize(
        _extract_authority_links(read_table(spark, data_dir, "raw_objects"))
    )
    linked = authority_links.where("link IS NOT NULL")
    # An edge from each id to the minimum id with the same link connects them all without generating every pair.
    anchors = linked.groupBy("link").agg(F.expr("min(node) AS anchor"))
    roots = connected_components(
        lookup_join(linked, anchors, "link", "inner").select("node", "anchor")
    )
    sizes = roots.groupBy("root").agg(F.expr("count(*) + 1 AS size"))
    members = lookup_join(roots, sizes, "root", "inner").unionByName(
        sizes.selectExpr("*", "root AS node")
    )
    return (
        authority_links.select("node")
        .distinct()
        .join(members, "node", "left")
        .selectExpr(
            "node AS constituent_id",
            "coalesce(root, node) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def _explode_credits(credit_arrays: DataFrame, origin: str) -> DataFrame:
    """Explode each object's ``elements`` array into distinct (id, role, name) rows tagged with ``origin``."""
    flattened = credit_arrays.selectExpr(
        "object_id",
        "inline(array_compact(elements)) AS (constituent_id, constituent_role, constituent_name)",
    )
    return flattened.distinct().withColumn("origin", F.lit(origin))


def _extract_authority_links(objects: DataFrame) -> DataFrame:
    """Return distinct pairs of ``node`` (constituent id) and ``link`` (field name and URL, or null if no URL)."""
    person_schema = f"STRUCT<constituentID: VARIANT, {', '.join(f'{field}: STRING' for field in _AUTHORITY_FIELDS)}>"
    links = ", ".join(
        f"'{field} ' || nullif({field}, '')" for field in _AUTHORITY_FIELDS
    )
    return (
        objects.selectExpr(
            f"inline({json_sql.elements('constituents', person_schema)})"
        )
        .selectExpr(
            f"{json_sql.strict_cast('constituentID', 'BIGINT')} AS node",
            f"explode(array({links})) AS link",
        )
        .where("node IS NOT NULL")
        .distinct()
    )
