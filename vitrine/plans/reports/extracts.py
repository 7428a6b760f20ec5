"""Row-level extracts of the objects tables, formatted for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.keys import surrogate_key
from vitrine.functions.text import regex_position
from vitrine.operators.columns import empty_to_null, select_except
from vitrine.operators.reshape import unpivot
from vitrine.operators.union import union_relations
from vitrine.sources.tables import read_table, read_table_with_inferred_schema

_NUMBER = r"[0-9]+(\.[0-9]+)?"


def select_all_but(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix the production columns for a side-by-side comparison, excluding administrative columns."""
    production = read_table_with_inferred_schema(spark, data_dir, "prod_objects")
    return select_except(
        production, ["METADATADATE", "IsOnView", "curator"], prefix="prod_"
    )


def blanks_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings, which the API returns for unknown values, with nulls in every string column."""
    return empty_to_null(
        read_table_with_inferred_schema(spark, data_dir, "raw_objects")
    )


def union_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and production loads, whose schemas differ, and tag each row with its source."""
    return union_relations(
        {
            name: read_table_with_inferred_schema(spark, data_dir, name)
            for name in ("raw_objects", "prod_objects")
        },
        include=[
            "objectID",
            "accessionYear",
            "department",
            "title",
            "objectBeginDate",
            "GalleryNumber",
            "isOnView",
        ],
        column_types={"objectBeginDate": "string"},
        where="objectid IS NOT NULL",
    )


def unpivot_object_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the production objects into one row per object and field, with values cast to strings."""
    return unpivot(
        read_table_with_inferred_schema(spark, data_dir, "prod_objects"),
        keep=["objectid", "accessionnumber"],
        remove=["title", "metadatadate"],
        value_column="field_value",
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each object's current and legacy surrogate keys, so stored keys can be mapped between formats."""
    key_columns = ("objectid", "ispublicdomain", "culture", "classification")
    return read_table(spark, data_dir, "raw_objects").select(
        *key_columns,
        surrogate_key(*key_columns).alias("row_key"),
        surrogate_key(*key_columns, nulls_as_empty=True).alias("legacy_key"),
        F.md5("title").alias("title_md5"),
    )


def regex_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the first two numbers, and any later mention of a frame, in each object's free-text dimensions."""
    return read_table(spark, data_dir, "raw_objects").select(
        "objectid",
        regex_position("dimensions", _NUMBER).alias("first_number"),
        regex_position("dimensions", _NUMBER, occurrence=2).alias("second_number"),
        regex_position("dimensions", "frame|mount", start=5, flags="i").alias(
            "later_frame"
        ),
    )
