"""The report from streamed facts equals the daily report over the facts that have arrived."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cityreport import jobs
from cityreport.sources.report_store import new_table_path
from cityreport.streaming import live_report

FACTS = ("rides", "trades", "plan_purchases", "riders", "ride_payments")


def _arrive(spark, folder, source, part):
    """Copy every third fact, in no order of time, into the folder that the streams watch."""
    for name in FACTS:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == part).repartition(2).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _figures(report):
    told = lambda v: float(f"{v:.10g}") if isinstance(v, float) else v
    return sorted(tuple(map(told, row)) for row in report.drop("generated_at").collect())


def test_facts_in_any_order_a_restart_and_a_moved_bike(spark, odd):
    folder = tempfile.mkdtemp(prefix="cityreport-live-")
    for name in ("bikes", "cities", "plans"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    store = new_table_path(spark, "live-report")
    for part in (2, 0, 1):
        _arrive(spark, folder, odd, part)
        got = jobs.city_report_live(spark, folder, store=store, max_files_per_trigger=1 if part else None)
        assert _figures(got) == _figures(jobs.city_daily_report(spark, folder))
    # Nothing new but bikes that have moved: their rides follow them.
    moved = spark.read.parquet(f"{odd}/bikes.parquet").withColumn("city_id", F.pmod("city_id", F.lit(7)) + 1)
    moved.write.mode("overwrite").parquet(f"{folder}/bikes.parquet")
    after = _figures(jobs.city_report_live(spark, folder, store=store))
    assert after == _figures(jobs.city_daily_report(spark, folder)) != _figures(jobs.city_daily_report(spark, odd))


def test_a_batch_that_was_not_finished_counts_once(spark, odd):
    folder = tempfile.mkdtemp(prefix="cityreport-live-")
    for name in ("bikes", "cities", "plans"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    _arrive(spark, folder, odd, 0)
    store = new_table_path(spark, "live-report")
    want = _figures(jobs.city_report_live(spark, folder, store=store, max_files_per_trigger=1))
    # As a stop before the last batch's end leaves it: its sums are saved, but it is not committed.
    commits = os.path.join(store.removeprefix("file:"), "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    assert _figures(jobs.city_report_live(spark, folder, store=store)) == want


def test_sums_of_many_batches_fill_a_bounded_number_of_folders(spark, odd, monkeypatch):
    monkeypatch.setattr(live_report, "MERGED_AT_ONCE", 2)
    folder = tempfile.mkdtemp(prefix="cityreport-live-")
    for name in ("bikes", "cities", "plans"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    for name in FACTS:
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(7).write.parquet(f"{folder}/{name}.parquet")
    store = new_table_path(spark, "live-report")
    got = jobs.city_report_live(spark, folder, store=store, max_files_per_trigger=1)
    assert _figures(got) == _figures(jobs.city_daily_report(spark, folder))
    path = store.removeprefix("file:")
    assert len(os.listdir(f"{path}/commits")) >= 7
    assert sorted(os.listdir(f"{path}/sums")) == [f"part=batch-{n}" for n in range(4)] + ["part=merged-0", "part=merged-1"]


def test_tables_without_facts(spark, odd):
    folder = tempfile.mkdtemp(prefix="cityreport-live-")
    for name in ("bikes", "cities", "plans", *FACTS):
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        (rows.limit(0) if name in FACTS else rows).write.parquet(f"{folder}/{name}.parquet")
    assert _figures(jobs.city_report_live(spark, folder)) == _figures(jobs.city_daily_report(spark, folder))
