"""Tests for scratch storage, the warehouse and the catalog."""

from __future__ import annotations

from unittest import mock

import pytest

from tests.support import assert_rows_equal, stopped_before_commit, collect_values
from vitrine.plans.reports.traffic import describe_hit_archive
from vitrine.session import (
    CHECKPOINT_DIR,
    materialize,
    new_scratch_path,
    temporary_settings,
)
from vitrine.sources import catalog
from vitrine.sources.warehouse import AppendOnlyTable, Warehouse


def ids(df):
    return sorted(collect_values(df.select("id")))


def cluster_session(settings):
    session = mock.Mock(conf=settings)
    session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    return session


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    assert new_scratch_path(
        cluster_session({CHECKPOINT_DIR: "hdfs:///shared/"})
    ).startswith("hdfs:///shared/vitrine-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(cluster_session({}))


def test_materialized_dataframe_is_not_recomputed(spark):
    materialized_df = materialize(
        spark.range(3).selectExpr("unix_micros(current_timestamp()) AS computed_at")
    )
    assert materialized_df.distinct().collect() == materialized_df.limit(1).collect()


def test_temporary_settings_are_reverted_after_error(spark):
    original = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(KeyError), temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "new.key": "1"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("new.key", None),
    ) == (original, None)


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    snapshot_df = warehouse.replace("numbers", spark.range(2))
    warehouse.replace("numbers", snapshot_df.selectExpr("id + 10 AS id"))
    assert ids(snapshot_df) == [0, 1]
    assert ids(Warehouse(spark, warehouse.root).read("numbers")) == [10, 11]
    assert ids(spark.read.parquet(warehouse.location("numbers"))) == [10, 11]


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="bad row"):
        warehouse.replace(
            "numbers",
            spark.range(9).selectExpr("IF(id = 8, raise_error('bad row'), id) AS id"),
        )
    with stopped_before_commit("numbers"):
        warehouse.replace("numbers", spark.range(5))
    assert ids(warehouse.read("numbers")) == [0, 1]


def test_last_commit_wins_for_concurrent_writes(spark, warehouse):
    original_commit = warehouse._commit

    def commit_after_concurrent_write(*args):
        Warehouse(spark, warehouse.root).replace("numbers", spark.range(10, 12))
        return original_commit(*args)

    with mock.patch.object(warehouse, "_commit", commit_after_concurrent_write):
        warehouse.replace("numbers", spark.range(2))
    assert ids(warehouse.read("numbers")) == [0, 1]


def test_batch_append_is_atomic_and_idempotent(spark, warehouse):
    numbers_table = AppendOnlyTable(warehouse, "numbers")
    numbers_table.add(1, spark.range(1))
    with stopped_before_commit("numbers"):
        numbers_table.add(10, spark.range(5))
    assert (numbers_table.batches(), ids(numbers_table.read())) == ([1], [0])
    for _ in range(2):
        numbers_table.add(10, spark.range(2))
    assert (numbers_table.batches(), ids(numbers_table.read())) == ([1, 10], [0, 0, 1])


def test_replace_routed_truncates_table_with_no_routed_rows(spark, warehouse):
    warehouse.replace("bad", spark.range(5))
    df = spark.range(2).selectExpr("id", "'why' AS reason", "'good' AS route")
    good_df, bad_df = warehouse.replace_routed(
        df, "route", {"good": ["id"], "bad": ["id", "reason"]}
    )
    assert_rows_equal(good_df, [(0,), (1,)])
    assert (bad_df.columns, bad_df.count()) == (["id", "reason"], 0)


def test_only_replaced_folders_are_reported_as_unused(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    old_location = warehouse.location("numbers")
    warehouse.replace("numbers", spark.range(2))
    assert (warehouse.tables(), warehouse.unused_folders()) == (
        ["numbers"],
        [old_location],
    )


def test_warehouse_raises_on_invalid_name_or_missing_table(spark, warehouse):
    with pytest.raises(ValueError, match="identifier"):
        warehouse.replace("../outside", spark.range(1))
    with pytest.raises(LookupError):
        warehouse.read("absent")


def test_tables_and_views_are_found_by_pattern_or_prefix(spark, warehouse):
    schema = warehouse.name
    table_schema = warehouse.replace("numbers", spark.range(2)).schema
    catalog.create_schema(spark, schema, f"{warehouse.root}/_schemas")
    for name in ("hits_1", "hits_tmp", "old_hits"):
        catalog.publish_table(
            spark, schema, name, warehouse.location("numbers"), table_schema
        )
    catalog.publish_view(spark, schema, "hits_2", "SELECT 5L AS id")
    matches = catalog.tables_by_pattern(spark, schema.upper(), "HITS%", exclude="%TMP")
    assert {name: ids(df) for name, df in matches.items()} == {
        f"{schema}.hits_1": [0, 1],
        f"{schema}.hits_2": [5],
    }
    assert list(
        catalog.tables_by_prefix(spark, schema, "hits", exclude="%tmp")
    ) == list(matches)


def test_describe_hit_archive_gives_same_result_by_prefix_and_pattern(spark, warehouse):
    catalog.create_schema(spark, warehouse.name, f"{warehouse.root}/schema")
    views = {
        "hits_2023q4": "SELECT explode(array('web', 'web', NULL)) AS platform",
        "hits_2024q1": "SELECT 'web' AS platform, explode(array('a.example', NULL)) AS referrer",
        **dict.fromkeys(("hits_kiosk_tmp", "old_hits"), "SELECT 'kiosk' AS platform"),
    }
    for name, query in views.items():
        catalog.publish_view(spark, warehouse.name, name, query)
    expected = [
        ("hits_2023q4", "web", 2, 0),
        ("hits_2023q4", None, 1, 0),
        ("hits_2024q1", "web", 2, 1),
    ]
    assert_rows_equal(
        describe_hit_archive(spark, warehouse.name, prefix="hits"), expected
    )
    assert_rows_equal(
        describe_hit_archive(spark, warehouse.name, pattern="HITS%"), expected
    )


def test_publish_view_does_not_drop_managed_table(spark, warehouse):
    catalog.create_schema(spark, warehouse.name, f"{warehouse.root}/schema")
    spark.range(1).write.saveAsTable(f"{warehouse.name}.kept")
    with pytest.raises(RuntimeError, match="managed"):
        catalog.publish_view(spark, warehouse.name, "kept", "SELECT 1")
    assert ids(spark.table(f"{warehouse.name}.kept")) == [0]
