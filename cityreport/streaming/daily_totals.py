"""Daily report series maintained from tables read as streams.

Each job keeps running per-(day, city) totals in Spark's state store. Every
micro-batch writes the groups that it changed, with their new totals, into a
folder of its own, ``<target>/batch=<number>``; readers take each group from
its latest batch. No batch touches another's folder, and a batch repeated
after a stop rewrites only its own, so a stop at any moment loses and repeats
nothing. The state store and the source offsets live in
``<target>/_checkpoint``, which ties the batch numbers to their table.

Before every MERGED_AT_ONCE-th batch, all groups so far are written to
``<target>/merged=<last batch>``, so that readers open one merged folder and fewer
than MERGED_AT_ONCE + 1 batches, however long a table has been maintained. Only
finished batches are merged: a stop while merging leaves an incomplete folder, which
readers pass over and the next start writes again. Folders that a merged one replaces
stay until the next merge, for readers that have begun on them. Then those that
this query wrote are removed; the folders of earlier runs stay, unread.

The state holds one row per (day, city) ever seen, which grows with the
calendar and the number of cities, not with the number of rows streamed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cityreport.functions.time import date_of, epoch_day
from cityreport.plans import measures as m
from cityreport.sources.report_store import Folders
from cityreport.sources.schemas import TABLE_SCHEMAS, TOTAL

# Batches after which all groups are written together.
MERGED_AT_ONCE = 20


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One operational table read as a file stream with its declared schema.

    ``<folder>/<name>.parquet`` may be a folder that new part files land in,
    or a single file; a single file is matched with a one-name glob because
    file streams watch folders.
    """
    path = os.path.join(folder, f"{name}.parquet")
    if not os.path.isdir(path):
        path = os.path.join(folder, f"{name}.parque[t]")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def ride_daily_updates(rides: DataFrame, bikes: DataFrame) -> DataFrame:
    """Streaming ride totals per (start day, bike city); bikes is a static lookup."""
    valid = m.valid_rides(rides).select("bike_id", "start_epoch", "amount", "discount", "duration_s")
    joined = m.rides_with_bike_city(valid, bikes, "start_epoch")
    agg = joined.groupBy(epoch_day("start_epoch").alias("day"), "city_id").agg(
        F.count("amount").alias("rides"),
        F.sum("amount").cast(TOTAL).alias("gross"),
        F.sum("discount").cast(TOTAL).alias("bonus"),
        F.sum("duration_s").alias("duration_s"),
    )
    return agg.select(
        "day", "city_id", "rides", "gross", "bonus", (F.col("duration_s") / F.lit(60)).alias("minutes")
    )


def gateway_flow_updates(trades: DataFrame) -> DataFrame:
    """Streaming daily PayTabs and Stripe sales and refunds per trade city."""
    flows = list(m.GATEWAY_FLOWS)
    sums = m.trade_flow_sums(trades, flows)
    cols = [F.col("day"), F.col("city_id")]
    for name in flows:
        present = F.col(f"{name}_rows") > F.lit(0)
        raw = F.col(f"{name}_sum")
        _, mode = m.GATEWAY_FLOWS[name]
        value = F.coalesce(raw, F.lit(0).cast(TOTAL)) if mode == "zero_day" else raw
        cols.append(F.when(present, value).alias(name))
    return sums.select(*cols)


def registration_updates(riders: DataFrame) -> DataFrame:
    """Streaming new riders per (sign-up day, home city)."""
    return riders.groupBy(date_of("registered_at").alias("day"), "city_id").agg(
        F.count(F.lit(1)).alias("new_users")
    )


def write_batch(changed: DataFrame, target: str, batch_id: int) -> None:
    """Write a batch's changed groups as one file in the batch's own folder, replacing an earlier try.

    Only the changed groups go to the one writing task; the totals are made in as many tasks as before.
    """
    changed.repartition(1).write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))


class BatchWriter:
    """Writes the batches of one streaming query into ``target`` and merges finished ones."""

    def __init__(self, target: str):
        self.target = target
        self.written: list[tuple[str, int]] = []

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        # A batch begins only after the one before it has been committed, so all earlier ones are final.
        if batch_id and batch_id % MERGED_AT_ONCE == 0:
            self._merge(changed.sparkSession, changed.schema, batch_id - 1)
        write_batch(changed, self.target, batch_id)
        self.written.append(("batch", batch_id))

    def _merge(self, spark: SparkSession, schema: T.StructType, last: int) -> None:
        folders = Folders(spark, self.target)
        before = _last_merged(folders)
        if before >= last:
            return
        groups = _latest(spark, folders, schema, last)
        groups.repartition(1).write.mode("overwrite").parquet(os.path.join(self.target, f"merged={last}"))
        unread = [(kind, n) for kind, n in self.written if n < before or (kind, n) == ("batch", before)]
        for kind, n in unread:
            folders.remove(f"{kind}={n}")
        self.written = [w for w in self.written if w not in unread] + [("merged", last)]


def start_maintaining(
    updates: DataFrame, target: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Run a streaming aggregate into ``target``, resuming where an earlier run on it stopped."""
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(target, "_checkpoint"))
        .foreachBatch(BatchWriter(target))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _last_merged(folders: Folders) -> int:
    """The last batch in the newest complete merged folder, -1 without one. Its only file appears when it is complete."""
    numbers = sorted((int(name.removeprefix("merged=")) for name in folders.names("", "merged=")), reverse=True)
    return next((n for n in numbers if folders.names(f"merged={n}", "part-")), -1)


def _latest(spark: SparkSession, folders: Folders, schema: T.StructType, last: int | None = None) -> DataFrame:
    """Each (day, city_id) as its latest batch left it, up to the batch `last` if given."""
    merged = _last_merged(folders)
    numbers = [int(name.removeprefix("batch=")) for name in folders.names("", "batch=")]
    later = [f"{folders.target}/batch={n}" for n in numbers if n > merged and (last is None or n <= last)]
    rows = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    if later:
        rows = spark.read.schema(rows.schema).option("basePath", folders.target).parquet(*later)
    if merged >= 0:
        earlier = spark.read.schema(schema).parquet(f"{folders.target}/merged={merged}")
        rows = rows.unionByName(earlier.withColumn("batch", F.lit(merged).cast("long")))
    values = F.struct(*[c for c in schema.names if c not in ("day", "city_id")])
    latest = rows.groupBy("day", "city_id").agg(F.max_by(values, "batch").alias("latest"))
    return latest.select("day", "city_id", "latest.*").select(*schema.names)


def read_maintained(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The maintained (day, city_id) rows, each as its latest batch left it; none before the first batch."""
    return _latest(spark, Folders(spark, target), schema)
