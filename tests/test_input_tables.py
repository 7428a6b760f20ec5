"""Tests for reading input tables, which can be single files, directories or partitioned directories."""

from __future__ import annotations

import pytest

from tests import odd_tables
from tests.support import assert_matches_sql, write_rows
from vitrine.jobs import discover_jobs, get_reference_sql
from vitrine.sources.tables import read_table, stream_table


@pytest.fixture(scope="module")
def partitioned_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("partitioned") / "with space"
    for name, rows in odd_tables.build().items():
        for day in range(2):
            write_rows(
                data_dir / f"{name}.parquet" / f"landed={day}" / "rows.parquet",
                name,
                rows[day::2],
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["departments_base", "upsert_objects", "stream_daily_hits"]
)
def test_partitioned_input_produces_same_result(
    spark, partitioned_data, odd_data, name
):
    job = discover_jobs()[name]
    assert_matches_sql(job(spark, partitioned_data), odd_data, get_reference_sql(job))


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_missing_table_raises_path_not_found(spark, tmp_path, read):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path), "page_hits")
