"""Tests for publishing models to a target and running their data tests."""

from __future__ import annotations

import os

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, write_tables
from vitrine.jobs import get_reference_sql
from vitrine.plans.ingestion.load import full_refresh_load
from vitrine.plans.modelling import build
from vitrine.plans.modelling.models import Model


def test_accepts_relative_data_dir(spark, odd_data):
    model = build.departments_base(spark, os.path.relpath(odd_data))
    assert_matches_sql(model, odd_data, get_reference_sql(build.departments_base))


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_departments"):
        build.departments_base(spark, str(tmp_path))


def test_builds_models_from_warehouse_tables(spark, odd_data, empty_data, warehouse):
    full_refresh_load(spark, odd_data, warehouse)
    results = build.build_and_test_models(
        spark, empty_data, warehouse, from_warehouse=True
    )
    assert_matches_sql(
        results, odd_data, get_reference_sql(build.responses_to_tested_models)
    )


def test_rebuild_reads_overwritten_source_files(spark, warehouse, tmp_path):
    for count in (1, 40):
        data_dir = write_tables(
            tmp_path, raw_departments=[{"departmentid": i} for i in range(count)]
        )
        assert build.departments_base(spark, data_dir, warehouse).count() == count


def test_targets_are_isolated_and_rebuild_replaces_models(
    spark, odd_data, tiny_data, warehouse
):
    def qualify(target, name):
        return f"{build.target_schema(warehouse, target)}.{name}"

    def assert_constituents(target, table_type, data_dir):
        assert (
            spark.catalog.getTable(qualify(target, "constituents")).tableType
            == table_type
        )
        assert_matches_sql(
            spark.table(qualify(target, "constituents")),
            data_dir,
            get_reference_sql(build.object_constituents),
        )

    build.build_and_test_models(spark, odd_data, warehouse)
    results = build.build_and_test_models(
        spark, odd_data, warehouse, "prod", as_tables=["constituents"]
    )
    assert_matches_sql(
        results, odd_data, get_reference_sql(build.build_and_test_models)
    )
    assert_constituents("prod", "EXTERNAL", odd_data)

    build.build_and_test_models(spark, tiny_data, warehouse, "prod")
    assert_constituents("prod", "VIEW", tiny_data)
    assert_constituents("dev", "VIEW", odd_data)
    assert_rows_equal(spark.table(qualify("prod", "starter_table")), [(1,), (None,)])
    assert_rows_equal(spark.table(qualify("prod", "starter_view")), [(1,)])


def test_rebuilding_one_model_preserves_other_test_results(
    spark, odd_data, warehouse, caplog
):
    build.build_and_test_models(spark, odd_data, warehouse)
    build.departments_base(spark, odd_data, warehouse)
    assert_matches_sql(
        warehouse.read("dev_test_results"),
        odd_data,
        get_reference_sql(build.build_and_test_models),
    )
    assert "departments_base fails the test unique" in caplog.text


def test_custom_models_support_dependencies_and_require_no_key(spark, warehouse):
    models = [
        Model("ids", "SELECT id FROM range(3)", as_table=True),
        Model("total", "SELECT sum(id) AS n FROM {ids}"),
    ]
    assert build.build_models(warehouse, {}, selected=models).isEmpty()
    assert_rows_equal(
        spark.table(f"{build.target_schema(warehouse, 'dev')}.total"), [(3,)]
    )


@pytest.mark.parametrize("options", [{"target": "staging"}, {"as_tables": ["absent"]}])
def test_rejects_unknown_target_or_model(spark, tiny_data, options):
    with pytest.raises(ValueError):
        build.build_and_test_models(spark, tiny_data, **options)
