"""Row-level checks on the objects table. Each job scans it once and returns one row per check and failing record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.checks import rows
from vitrine.checks.rows import find_failing_rows
from vitrine.operators.columns import empty_to_null
from vitrine.sources.tables import read_table


def check_row_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects that violate cross-column consistency rules."""
    checks = {
        "public_has_image": rows.is_true("primaryimage <> ''").where("ispublicdomain"),
        "public_has_no_rights": rows.is_true(
            "NOT ispublicdomain OR rightsandreproduction = ''"
        ),
        # Cast to decimal because the difference between two extreme years could overflow a BIGINT.
        "short_span": rows.is_true(
            "CAST(objectenddate AS DECIMAL(20)) - objectbegindate < 500"
        ),
        "url_ends_with_id": rows.is_true("endswith(objecturl, '/' || objectid)"),
    }
    return find_failing_rows(
        read_table(spark, data_dir, "raw_objects"),
        checks,
        ["objectid", "accessionnumber"],
    )


def check_nulls_and_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects with values that are unexpectedly null, non-null or blank."""
    checks = {
        "id_not_null": rows.not_null("objectid"),
        "culture_not_null": rows.not_null("culture"),
        "constituents_null": rows.is_null("constituents").where(
            "artistdisplayname = ''"
        ),
        "title_not_empty": rows.not_empty("title", trim_spaces=False),
        "title_not_blank": rows.not_empty("title"),
    }
    return find_failing_rows(
        read_table(spark, data_dir, "raw_objects"),
        checks,
        ["objectid", "accessionnumber"],
    )


def check_value_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects whose string values violate minimum, maximum or exact length constraints."""
    checks = {
        "title": rows.length_between("title", 1, 120),
        "accession_year": rows.length_equals("accessionyear", 4).where(
            "accessionyear <> ''"
        ),
        "object_name": rows.length_between("objectname", 3, 11, strictly=True),
    }
    return find_failing_rows(
        read_table(spark, data_dir, "raw_objects"),
        checks,
        ["objectid"],
        ["value_length"],
    )


def check_like_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects whose string values fail LIKE pattern checks."""
    checks = {
        "match": rows.like("objecturl", "https://www.collection.example/%"),
        "not_match": rows.not_like("primaryimage", "% %"),
        "match_any": rows.like("primaryimage", ["", "https://%.jpg"]),
        "match_all": rows.like("metadatadate", ["202_-%", "%Z"], match_on="all"),
        "not_match_any": rows.not_like("title", ["The %", "%Tower%"]),
        "not_match_all": rows.not_like(
            "accessionnumber", ["L.%", "Inst%"], match_on="all"
        ),
    }
    return find_failing_rows(
        read_table(spark, data_dir, "raw_objects"),
        checks,
        ["objectid"],
        ["checked_value"],
    )


def check_regex_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects whose string values fail regex checks."""
    checks = {
        "match": rows.matches("accessionnumber", r"^[0-9]{4}\.[0-9]+\.[0-9]+$"),
        "not_match": rows.not_matches("medium", "silver|gold", flags="i"),
        "match_any": rows.matches("accessionyear", ["^$", "^(18|19|20)[0-9]{2}$"]),
        "match_all": rows.matches(
            "objecturl", ["^https://", "/[0-9]+$"], match_on="all"
        ),
        "not_match_any": rows.not_matches("title", ["[0-9]", "Winter"]),
        "not_match_all": rows.not_matches(
            "department", ["[ ]$", "^[A-Z ]+$"], match_on="all"
        ),
    }
    return find_failing_rows(
        read_table(spark, data_dir, "raw_objects"),
        checks,
        ["objectid"],
        ["checked_value"],
    )


def check_column_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects in which a column pair is out of order, unequal or not an allowed combination."""
    allowed_flag_pairs = [(False, False), (False, True), (True, True)]
    checks = {
        "at_least": rows.pair_greater(
            "objectenddate", "objectbegindate", or_equal=True
        ),
        "greater": rows.pair_greater("objectenddate", "objectbegindate").where(
            "dynasty <> ''"
        ),
        "equal": rows.pair_equal("objectname", "title").where(
            "classification = 'Coins'"
        ),
        "allowed_pairs": rows.pair_in_set(
            "ishighlight", "ispublicdomain", allowed_flag_pairs
        ),
    }
    objects = read_table(spark, data_dir, "raw_objects")
    return find_failing_rows(
        objects, checks, ["objectid"], ["value_a", "value_b"], report_as="string"
    )


def check_unique_within_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects whose city, state and country aren't three distinct values."""
    location_columns = ["city", "state", "country"]
    objects = empty_to_null(
        read_table(spark, data_dir, "raw_objects").select("objectid", *location_columns)
    )
    checks = {
        rule: rows.unique_within_record(location_columns, rule)
        for rule in rows.IGNORE_RULES
    }
    return find_failing_rows(objects, checks, ["objectid"], ["distinct_values"])
