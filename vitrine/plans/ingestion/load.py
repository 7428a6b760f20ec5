"""Load the objects and departments tables from the crawler logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.joins import lookup_join
from vitrine.operators.slices import with_row_number
from vitrine.operators.union import union_with_source
from vitrine.operators.values import top_n_rows
from vitrine.sources.responses import parse_departments, latest_bodies, parse_objects
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import Warehouse

OBJECTS = "objects"
DEPARTMENTS = "departments"

DEFAULT_SAMPLE_SIZE = 5000

# Above this sample size, row numbering is distributed across tasks.
ENTRIES_PER_TASK = 100_000


def full_refresh_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    sample_size: int | None = None,
) -> DataFrame:
    """Overwrite the objects and departments tables, and return summary counts for each."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest_objects(spark, data_dir, warehouse, sample_size)
    ingest_departments(spark, data_dir, warehouse)
    return describe_load(warehouse)


def ingest_objects(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    sample_size: int | None = None,
) -> DataFrame:
    """Overwrite the objects table with one row per listing entry, using the latest valid response for its id.

    Loads the full listing by default, or only the first ``sample_size`` entries for a trial run.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    listing = limit_listing(read_table(spark, data_dir, "object_listing"), sample_size)
    bodies = latest_bodies(read_table(spark, data_dir, "object_responses"))
    return warehouse.replace(OBJECTS, build_objects_table(listing, bodies))


def ingest_departments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the departments table with the list from the latest valid response."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace(
        DEPARTMENTS,
        parse_departments(read_table(spark, data_dir, "department_responses")),
    )


def sample_object_ids(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``size`` listing entries by list position, for a trial load."""
    return limit_listing(read_table(spark, data_dir, "object_listing"), size)


def limit_listing(listing: DataFrame, size: int | None) -> DataFrame:
    """Return the first ``size`` entries, numbered in ``sample_no``, or the unchanged listing if ``size`` is None."""
    if size is None:
        return listing
    if size <= ENTRIES_PER_TASK:
        return top_n_rows(listing, ["list_position"], size, "sample_no")
    sample = with_row_number(listing, ["list_position"], "sample_no").where(
        f"sample_no <= {size}"
    )
    return sample.selectExpr("INT(sample_no) AS sample_no", "* EXCEPT (sample_no)")


def build_objects_table(listing: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return one parsed object row for each listing entry whose ``object_id`` has a response ``body``."""
    return parse_objects(
        lookup_join(listing.select("object_id"), bodies, "object_id", "inner")
    )


def describe_load(warehouse: Warehouse) -> DataFrame:
    """Return the row, distinct id and column counts of the objects and departments tables."""

    def describe_table(table: str, id_column: str) -> DataFrame:
        df = warehouse.read(table)
        return df.selectExpr(
            "count(*) AS row_count",
            f"count(DISTINCT {id_column}) AS id_count",
            f"{len(df.columns)} AS column_count",
        )

    summaries = {
        OBJECTS: describe_table(OBJECTS, "objectid"),
        DEPARTMENTS: describe_table(DEPARTMENTS, "departmentid"),
    }
    return union_with_source(summaries, "table_name")
