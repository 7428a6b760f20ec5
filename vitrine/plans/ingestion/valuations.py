"""Load the manually maintained insurance valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.columns import columns_except
from vitrine.session import new_scratch_path
from vitrine.sources.csv_files import (
    RECORD,
    REJECTION,
    compact_files,
    read_compacted_csv,
)
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import Warehouse

VALUATIONS = "valuations"
REJECTED = "rejected_valuations"

VALUATION_COLUMNS = """
    object_id BIGINT, gallery_number STRING, valued_on DATE, insured_value DECIMAL(14, 2), on_loan BOOLEAN, note STRING
"""


def load_csv_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the archived valuation files as CSV, and overwrite the valuations table with their records.

    A record with any error is rejected entirely and written to a separate table with its raw text and the reason.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    staging_dir = new_scratch_path(spark)
    compact_files(
        read_table(spark, data_dir, "valuation_files"),
        staging_dir,
        "file_id",
        "content",
    )
    records = read_compacted_csv(spark, staging_dir, "file_id", VALUATION_COLUMNS)
    accepted, _ = warehouse.replace_routed(
        records.selectExpr(
            "*", f"IF({REJECTION} IS NULL, '{VALUATIONS}', '{REJECTED}') AS destination"
        ),
        "destination",
        {
            VALUATIONS: columns_except(records, [REJECTION, RECORD]),
            REJECTED: ["file_id", REJECTION, RECORD],
        },
    )
    return accepted
