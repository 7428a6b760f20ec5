"""Aggregate counts of the objects in the collection."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.arithmetic import width_bucket
from vitrine.functions.text import slugify
from vitrine.operators.columns import group_by_first
from vitrine.operators.coverage import count_covering_intervals
from vitrine.operators.joins import lookup_join
from vitrine.operators.reshape import Crosstab
from vitrine.operators.series import number_series
from vitrine.operators.union import union_all
from vitrine.operators.values import most_frequent
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import Warehouse

CROSSTAB = "classifications_by_department"


def top_column_values(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """List the most frequent artist names among the public-domain objects."""
    public_domain_objects = read_table(spark, data_dir, "raw_objects").where(
        "ispublicdomain"
    )
    artists = most_frequent(
        public_domain_objects, "artistdisplayname", count, default="unknown"
    )
    return artists.withColumnRenamed("value", "column_value")


def begin_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each department's objects by begin year, in 50-year buckets from 1400 to 2000."""
    bucket = width_bucket("objectbegindate", 1400, 2000, 12).alias("bucket")
    bucketed = read_table(spark, data_dir, "raw_objects").select("department", bucket)
    return group_by_first(bucketed, 2).agg(F.expr("count(*) AS row_count"))


def pivot_discovered_values(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    columns_per_table: int = 1000,
) -> DataFrame:
    """Write a pivot table of departments by the classifications found in the data, and return its cells.

    Columns beyond ``columns_per_table`` are written to additional tables, suffixed _2, _3 and so on.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    crosstab = Crosstab(
        read_table(spark, data_dir, "raw_objects"),
        ["department"],
        slugify("'n_' || classification"),
    )
    table_names = itertools.chain(
        [CROSSTAB], (f"{CROSSTAB}_{suffix}" for suffix in itertools.count(2))
    )
    for wide_df, table_name in zip(
        crosstab.wide_tables(columns_per_table), table_names
    ):
        warehouse.replace(table_name, wide_df)
    for stale_table in itertools.takewhile(warehouse.exists, table_names):
        warehouse.replace(stale_table, warehouse.read(CROSSTAB).select("department"))
    return crosstab.cells()


def title_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slugify each distinct title and count the titles that share its slug."""
    titles = (
        read_table(spark, data_dir, "raw_objects")
        .where("title IS NOT NULL")
        .select("title")
    )
    slug = slugify("title")
    slugs = titles.distinct().withColumn("slug", slug)
    slug_counts = slugs.groupBy("slug").agg(F.expr("count(*) AS titles_with_slug"))
    slugs_with_counts = lookup_join(
        slugs, slug_counts, "slug", sample_from=titles.withColumn("slug", slug)
    )
    return slugs_with_counts.select("title", "slug", "titles_with_slug")


def objects_per_year(
    spark: SparkSession, data_dir: str, last_year: int = 2024
) -> DataFrame:
    """For each year from 1 to ``last_year``, count the objects whose date range covers it and those begun in it."""
    years = number_series(spark, last_year, "point").selectExpr(
        "point", "0L AS covering", "0L AS begun"
    )
    objects = read_table(spark, data_dir, "raw_objects")
    coverage_counts = count_covering_intervals(
        objects, "objectbegindate", "objectenddate", 1, last_year
    )
    starts = objects.selectExpr("objectbegindate AS point", "1L AS begun").where(
        f"point BETWEEN 1 AND {last_year}"
    )
    return (
        union_all([years, coverage_counts, starts])
        .groupBy(F.expr("INT(point) AS year_number"))
        .agg(F.expr("sum(covering) AS covering"), F.expr("sum(begun) AS begun"))
    )
