"""Publish the models to a target environment and test their keys."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.checks.value_sets import summarize_key
from vitrine.functions.expressions import require_choice
from vitrine.operators.union import union_all, union_with_source
from vitrine.operators.values import create_literal_df
from vitrine.plans.ingestion.load import (
    DEPARTMENTS,
    OBJECTS,
    ingest_departments,
    ingest_objects,
)
from vitrine.plans.modelling import models
from vitrine.plans.modelling.models import MODELS, Model
from vitrine.session import allow_duplicate_json_keys
from vitrine.sources import catalog
from vitrine.sources.schemas import TABLE_SCHEMAS
from vitrine.sources.tables import read_table, table_path
from vitrine.sources.warehouse import Warehouse

TARGETS = ("dev", "prod")

# The models' two source tables, each mapped to the raw input table with the same schema.
_RAW_TABLES = {OBJECTS: "raw_objects", DEPARTMENTS: "raw_departments"}

_RESULT_COLUMNS = "test_name STRING, failures BIGINT, status STRING, model_rows BIGINT"

log = logging.getLogger(__name__)


def build_and_test_models(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    target: str = "dev",
    as_tables: Collection[str] = (),
    from_warehouse: bool = False,
) -> DataFrame:
    """Build all models from raw_objects and raw_departments, and return the results of their key tests.

    If ``from_warehouse`` is set, build them from the tables written by a load, crawl or upsert instead.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    source_paths = (
        loaded_sources(warehouse) if from_warehouse else _raw_source_paths(data_dir)
    )
    return build_models(warehouse, source_paths, target, as_tables)


def responses_to_tested_models(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    target: str = "dev",
    as_tables: Collection[str] = (),
) -> DataFrame:
    """Run the pipeline end to end: load both source tables from the crawler logs, then build and test the models."""
    require_choice("target", target, TARGETS)
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest_objects(spark, data_dir, warehouse)
    ingest_departments(spark, data_dir, warehouse)
    return build_models(warehouse, loaded_sources(warehouse), target, as_tables)


def departments_base(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    target: str = "dev",
) -> DataFrame:
    """Rebuild the departments model: the source table with standardised column names."""
    return _rebuild_model(
        models.DEPARTMENTS_BASE, data_dir, warehouse or Warehouse.scratch(spark), target
    )


def objects_base(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    target: str = "dev",
) -> DataFrame:
    """Rebuild the objects model: deduplicated, with standardised column names and no constituents or measurements."""
    return _rebuild_model(
        models.OBJECTS_BASE, data_dir, warehouse or Warehouse.scratch(spark), target
    )


def object_measurements(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    target: str = "dev",
) -> DataFrame:
    """Rebuild the measurements model: depth, height and width of each measured element of each object."""
    return _rebuild_model(
        models.OBJECT_MEASUREMENTS,
        data_dir,
        warehouse or Warehouse.scratch(spark),
        target,
    )


def object_constituents(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    target: str = "dev",
) -> DataFrame:
    """Rebuild the constituents model: the people and firms linked to each object."""
    return _rebuild_model(
        models.CONSTITUENTS, data_dir, warehouse or Warehouse.scratch(spark), target
    )


def build_models(
    warehouse: Warehouse,
    source_paths: Mapping[str, str],
    target: str = "dev",
    as_tables: Collection[str] = (),
    selected: Sequence[Model] = MODELS,
) -> DataFrame:
    """Create or replace the models in the target schema, then store and return their test results.

    ``source_paths`` maps "objects" and "departments" to their Parquet paths. A model is published as a view unless
    its definition or ``as_tables`` requests a table. Test failures are reported but don't fail the build.
    """
    spark = warehouse.spark
    schema = target_schema(warehouse, target)
    for name in as_tables:
        require_choice("a model", name, (model.name for model in selected))
    allow_duplicate_json_keys(spark)
    catalog.create_schema(spark, schema, f"{warehouse.root}/_schemas/{target}")
    published = {
        name: catalog.publish_table(
            spark,
            schema,
            name,
            source_paths[name],
            StructType.fromDDL(TABLE_SCHEMAS[raw_table]),
        )
        for name, raw_table in _RAW_TABLES.items()
        if any(name in model.inputs for model in selected)
    }
    for model in selected:
        query = model.sql(published)
        if model.as_table or model.name in as_tables:
            table = f"{target}_{model.name}"
            table_schema = warehouse.replace(table, spark.sql(query)).schema
            published[model.name] = catalog.publish_table(
                spark, schema, model.name, warehouse.location(table), table_schema
            )
        else:
            published[model.name] = catalog.publish_view(
                spark, schema, model.name, query
            )
    results = {
        model.name: _run_key_tests(spark.table(published[model.name]), model.key)
        for model in selected
    }
    return _store_test_results(warehouse, f"{target}_test_results", results)


def publish_models(
    warehouse: Warehouse, data_dir: str | None, target: str = "dev"
) -> dict[str, DataFrame]:
    """Materialize the four keyed models as tables for reuse across checks, and return them and their inputs by name.

    If ``data_dir`` is set, its raw_objects and raw_departments first overwrite the warehouse's objects and departments.
    """
    if data_dir is not None:
        for table, raw_table in _RAW_TABLES.items():
            warehouse.replace(table, read_table(warehouse.spark, data_dir, raw_table))
    selected = [model for model in MODELS if model.key]
    model_names = [model.name for model in selected]
    build_models(warehouse, loaded_sources(warehouse), target, model_names, selected)
    schema = target_schema(warehouse, target)
    return {
        name: warehouse.spark.table(f"{schema}.{name}")
        for name in (*_RAW_TABLES, *model_names)
    }


def target_schema(warehouse: Warehouse, target: str) -> str:
    """Return the name of the catalog schema that isolates a target environment's models."""
    require_choice("target", target, TARGETS)
    return f"{warehouse.name}_{target}"


def loaded_sources(warehouse: Warehouse) -> dict[str, str]:
    """Return the paths of the warehouse's loaded tables, for use as ``source_paths`` in `build_models`."""
    return {table: warehouse.location(table) for table in _RAW_TABLES}


def _raw_source_paths(data_dir: str) -> dict[str, str]:
    return {
        table: table_path(data_dir, raw_table)
        for table, raw_table in _RAW_TABLES.items()
    }


def _rebuild_model(
    model: Model, data_dir: str, warehouse: Warehouse, target: str
) -> DataFrame:
    """Publish and test one model, materializing it as a table so the tests and the caller don't recompute it."""
    build_models(
        warehouse,
        _raw_source_paths(data_dir),
        target,
        as_tables=[model.name],
        selected=[model],
    )
    return warehouse.spark.table(f"{target_schema(warehouse, target)}.{model.name}")


def _store_test_results(
    warehouse: Warehouse, table: str, results: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace the rebuilt models' test results, keeping those of other models. Log failures and return the new rows."""
    is_rebuilt = F.col("model_name").isin(list(results))
    retained = (
        [warehouse.read(table).where(~is_rebuilt)] if warehouse.exists(table) else []
    )
    stored = warehouse.replace(
        table, union_all([union_with_source(results, "model_name"), *retained])
    ).where(is_rebuilt)
    for failure in stored.where("status = 'fail'").collect():
        log.warning(
            "%s fails the test %s with %d failures",
            failure.model_name,
            failure.test_name,
            failure.failures,
        )
    return stored


def _run_key_tests(model_df: DataFrame, key_col: str | None) -> DataFrame:
    if key_col is None:
        return create_literal_df(model_df.sparkSession, [], _RESULT_COLUMNS)
    unpivot_sql = "stack(2, 'unique', repeated_keys, 'not_null', null_keys) AS (test_name, failures)"
    return (
        summarize_key(model_df, key_col)
        .selectExpr(unpivot_sql, "row_count")
        .selectExpr(
            "test_name",
            "failures",
            "IF(failures = 0, 'pass', 'fail') AS status",
            "row_count AS model_rows",
        )
    )
