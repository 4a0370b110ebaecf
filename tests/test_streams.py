"""Series maintained from streams equal the batch jobs once all rows have arrived."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cityreport import jobs
from cityreport.sources.report_store import new_table_path
from cityreport.streaming import daily_totals


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def _split_source(spark, sf_dir: str, stream_table: str, parts: int, upto: int | None = None) -> str:
    """A source folder whose ``stream_table`` is several files in arrival (id) order."""
    folder = tempfile.mkdtemp(prefix="cityreport-stream-")
    for name in ("bikes", "cities", "plans"):
        spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    table = spark.read.parquet(os.path.join(sf_dir, f"{stream_table}.parquet"))
    key = table.columns[0]
    ordered = table.repartitionByRange(parts, key)
    staging = os.path.join(folder, "_staging")
    ordered.write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    target = os.path.join(folder, f"{stream_table}.parquet")
    os.makedirs(target)
    for f in files[: upto or len(files)]:
        os.link(os.path.join(staging, f), os.path.join(target, f))
    return folder, staging, files


def test_ride_daily_stream_matches_batch_across_batches_and_a_restart(spark, sf001):
    folder, staging, files = _split_source(spark, sf001, "rides", 6, upto=3)
    target = new_table_path(spark, "ride-daily")
    jobs.ride_daily_stream(spark, folder, target, max_files_per_trigger=1)
    # The rest of the rides arrive; the restarted query resumes from its checkpoint.
    for f in files[3:]:
        os.link(os.path.join(staging, f), os.path.join(folder, "rides.parquet", f))
    got = jobs.ride_daily_stream(spark, folder, target, max_files_per_trigger=2)
    want = jobs.ride_daily(spark, sf001).select("day", "city_id", "rides", "gross", "bonus", "minutes")
    assert _rows(got) == _rows(want)


def test_gateway_flows_stream_counts_repeats_like_the_batch_job(spark, odd):
    folder, _, _ = _split_source(spark, odd, "trades", 4)
    got = jobs.gateway_flows_stream(spark, folder, max_files_per_trigger=1)
    want = jobs.gateway_flows_daily(spark, odd).select(
        "day", "city_id", "paytabs_sales", "paytabs_refunds", "stripe_sales", "stripe_refunds"
    )
    assert _rows(got) == _rows(want)


def test_registrations_stream_matches_batch(spark, odd):
    got = jobs.registrations_stream(spark, odd)
    want = jobs.registrations(spark, odd).select("day", "city_id", "new_users")
    assert _rows(got) == _rows(want)
    assert got.where(F.col("day").isNull()).count() > 0


def test_ride_daily_stream_on_odd_rows_one_file_per_batch(spark, odd):
    folder, _, _ = _split_source(spark, odd, "rides", 5)
    got = jobs.ride_daily_stream(spark, folder, max_files_per_trigger=1)
    want = jobs.ride_daily(spark, odd).select("day", "city_id", "rides", "gross", "bonus", "minutes")
    assert _rows(got) == _rows(want)


def test_a_batch_repeated_after_a_stop_restores_its_groups(spark, odd):
    folder, _, _ = _split_source(spark, odd, "rides", 3)
    target = new_table_path(spark, "ride-daily")
    want = _rows(jobs.ride_daily_stream(spark, folder, target, max_files_per_trigger=1))
    # As a stop before the last batch's end leaves it: not committed, its folder without the rows.
    commits = os.path.join(target.removeprefix("file:"), "_checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    batch = os.path.join(target, f"batch={last}")
    schema = spark.read.parquet(batch).schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(batch)
    assert _rows(jobs.ride_daily_stream(spark, folder, target, max_files_per_trigger=1)) == want


def test_streams_of_no_rows_and_of_undated_rows(spark, odd):
    riders = spark.read.parquet(os.path.join(odd, "riders.parquet"))
    undated = riders.withColumn("registered_at", F.lit(None).cast("timestamp_ntz"))
    for rows, groups in ((riders.limit(0), 0), (undated, riders.select("city_id").distinct().count())):
        folder = tempfile.mkdtemp(prefix="cityreport-stream-")
        rows.write.parquet(os.path.join(folder, "riders.parquet"))
        got = jobs.registrations_stream(spark, folder)
        assert dict(got.dtypes)["day"] == "date"
        assert got.count() == groups


def test_one_task_writes_a_batch_that_many_tasks_made(spark, tmp_path):
    changed = spark.range(0, 40, numPartitions=4).select("id", F.spark_partition_id().alias("task"))
    daily_totals.write_batch(changed, str(tmp_path), 0)
    assert len(list(tmp_path.glob("batch=0/*.parquet"))) == 1
    assert spark.read.parquet(str(tmp_path / "batch=0")).select("task").distinct().count() == 4


def test_merged_batches_keep_the_number_of_folders_bounded(spark, odd, monkeypatch):
    monkeypatch.setattr(daily_totals, "MERGED_AT_ONCE", 2)
    folder, staging, files = _split_source(spark, odd, "rides", 9, upto=7)
    target = new_table_path(spark, "ride-daily")
    jobs.ride_daily_stream(spark, folder, target, max_files_per_trigger=1)
    path = target.removeprefix("file:")
    # Batches 0 to 3 are in merged=3, whose successor merged=5 readers may not know yet.
    assert sorted(f for f in os.listdir(path) if f[0] not in "._") == ["batch=4", "batch=5", "batch=6", "merged=3", "merged=5"]
    # A stop while merging leaves a folder without its file; the next run writes it again.
    os.makedirs(os.path.join(path, "merged=7"))
    for f in files[7:]:
        os.link(os.path.join(staging, f), os.path.join(folder, "rides.parquet", f))
    got = jobs.ride_daily_stream(spark, folder, target, max_files_per_trigger=1)
    want = jobs.ride_daily(spark, odd).select("day", "city_id", "rides", "gross", "bonus", "minutes")
    assert _rows(got) == _rows(want)
    assert daily_totals._last_merged(daily_totals.Folders(spark, target)) == 7
    assert {"batch=4", "batch=5", "merged=3"} <= set(os.listdir(path))  # an earlier run's folders stay
