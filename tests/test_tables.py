"""Loading tables with declared names and types."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cityreport import jobs
from cityreport.sources.schemas import TABLE_SCHEMAS
from cityreport.sources.tables import JdbcSource, SchemaMismatch, Tables, conform, load_table


def test_every_table_loads_with_its_declared_schema(spark, sf001):
    tables = Tables(spark, sf001)
    for name, schema in TABLE_SCHEMAS.items():
        assert tables[name].schema == schema


def test_row_counts_include_repeats(spark, odd):
    counts = {r["table_name"]: r["row_count"] for r in jobs.scan_tables(spark, odd).collect()}
    assert set(counts) == set(TABLE_SCHEMAS)
    trades = spark.read.parquet(os.path.join(odd, "trades.parquet"))
    assert counts["trades"] == trades.count() > trades.select("trade_id").distinct().count()


def test_missing_column_fails(spark, sf001):
    rides = spark.read.parquet(os.path.join(sf001, "rides.parquet")).drop("amount")
    with pytest.raises(SchemaMismatch, match="amount"):
        conform(rides, TABLE_SCHEMAS["rides"], "rides")


def test_narrower_integers_are_widened_but_text_is_refused(spark, sf001):
    rides = spark.read.parquet(os.path.join(sf001, "rides.parquet"))
    narrowed = rides.withColumn("user_id", F.col("user_id").cast("int"))
    assert conform(narrowed, TABLE_SCHEMAS["rides"], "rides").schema == TABLE_SCHEMAS["rides"]
    texted = rides.withColumn("start_epoch", F.col("start_epoch").cast("string"))
    with pytest.raises(SchemaMismatch, match="start_epoch"):
        conform(texted, TABLE_SCHEMAS["rides"], "rides")


def test_folder_of_part_files_is_a_table(spark, sf001):
    folder = tempfile.mkdtemp(prefix="cityreport-test-")
    spark.read.parquet(os.path.join(sf001, "bikes.parquet")).repartition(3).write.parquet(
        os.path.join(folder, "bikes.parquet")
    )
    assert load_table(spark, folder, "bikes").count() == load_table(spark, sf001, "bikes").count()


def test_catalog_source_gives_the_same_report(spark, sf0001):
    for name in TABLE_SCHEMAS:
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).createOrReplaceGlobalTempView(name)
    from_catalog = jobs.city_daily_report(spark, "catalog:global_temp")
    from_files = jobs.city_daily_report(spark, sf0001)
    assert sorted(map(tuple, from_catalog.collect())) == sorted(map(tuple, from_files.collect()))


def test_a_growing_table_is_not_read_over_one_connection(spark):
    with pytest.raises(ValueError, match="partitioning"):
        load_table(spark, JdbcSource("jdbc:none"), "rides")
