"""The city report from facts that arrive as streams, without reading earlier facts again.

One streaming query reads all five fact tables and stores sums of each micro-batch as a
Parquet table under ``<store>/sums``. Each report adds up those sums, as the last finished
micro-batch left them, and looks up bikes, plans and cities as they are now:

* rides are summed per day and bike, so that a bike that moves takes its rides along;
* riders, their riding days, unpaid rides and payments are kept by their keys, so that
  either may come first.

A batch counts once Spark has noted it as finished in ``<store>/commits``. A batch repeated after a
stop replaces its own folder, so a stop loses and repeats nothing.

Before every MERGED_AT_ONCE-th batch, all sums so far are merged into one table. Folders are used
again in turn, each only after MERGED_AT_ONCE further batches have passed without it being needed.
So the number of files doesn't grow with the number of batches, and a reader that
has begun on a folder has that long to finish.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreport.config import UNPAID_RIDE, ReportConfig, RunClock
from cityreport.functions.time import date_of, epoch_day
from cityreport.plans import measures as m
from cityreport.plans import report as r
from cityreport.sources.report_store import Folders
from cityreport.sources.schemas import TOTAL
from cityreport.sources.tables import Tables
from cityreport.streaming.daily_totals import MERGED_AT_ONCE, read_table_stream

# What a sum belongs to. The subject is a bike, city or plan, whichever the series needs.
KEYS = {"series": "string", "day": "date", "subject_id": "bigint", "user_id": "bigint", "ride_id": "bigint"}
VALUES = {"amount": "decimal(18,2)", "discount": "decimal(18,2)", "duration_s": "bigint"}

SUMS = {"facts": "bigint", "priced": "bigint", "amount": "decimal(38,2)", "discount": "decimal(38,2)", "duration_s": "bigint"}
# A batch's sums have at most this many rows for one key.
SPREAD = 64


def _entry(series: str, only: Column | None = None, **columns: Column | str) -> Column:
    """What a fact adds to a series; nothing unless ``only`` holds."""
    given = {name: F.col(c) if isinstance(c, str) else c for name, c in columns.items()} | {"series": F.lit(series)}
    fields = [given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in (KEYS | VALUES).items()]
    return F.struct(*fields) if only is None else F.when(only, F.struct(*fields))


def _entries(facts: DataFrame, *entries: Column) -> DataFrame:
    return facts.select(F.inline(F.array_compact(F.array(*entries))))


def entries_of_facts(
    rides: DataFrame, trades: DataFrame, plan_purchases: DataFrame, riders: DataFrame, ride_payments: DataFrame
) -> DataFrame:
    """What each fact adds to the sums that the report needs."""
    started, traded = epoch_day("start_epoch"), date_of("traded_at")
    of_rides = _entries(
        m.valid_rides(rides),
        _entry("rides", day=started, subject_id="bike_id", user_id="user_id", amount="amount", discount="discount", duration_s="duration_s"),
        _entry("unpaid", F.col("status") == UNPAID_RIDE, subject_id="bike_id", user_id="user_id", ride_id="ride_id"),
    )
    subscription = (F.col("trade_type") == m.SUBSCRIPTION_SALE) & (F.col("status") == m.TRADE_SUCCESS)
    of_trades = _entries(
        trades,
        _entry("subscriptions", subscription, day=traded, amount="amount"),
        *[_entry(name, m.flow_rule(name), day=traded, subject_id="city_id", amount="paid_amount") for name in m.GATEWAY_FLOWS],
    )
    parts = [
        of_trades,
        _entries(plan_purchases, _entry("plans", day=date_of("started_at"), subject_id="plan_id")),
        _entries(riders, _entry("riders", day=date_of("registered_at"), subject_id="city_id", user_id="user_id")),
        _entries(ride_payments, _entry("payments", day=date_of("created_at"), user_id="user_id", ride_id="ride_id", amount="debit")),
    ]
    entries = of_rides
    for part in parts:
        entries = entries.unionByName(part)
    return entries


def sums_of_entries(entries: DataFrame) -> DataFrame:
    """The entries' sums, with up to SPREAD rows for a key without a user, as one day may have very many trades.

    Most keys have few entries, so that sums made before the shuffle would only fill the memory.
    """
    part = F.when(F.col("user_id").isNull(), F.pmod(F.xxhash64(*VALUES), F.lit(SPREAD))).alias("part")
    spread = entries.select("*", part).repartition(*KEYS, "part")
    return _typed(spread.groupBy(*KEYS, "part").agg(
        F.count(F.lit(1)).alias("facts"), F.count("amount").alias("priced"), F.sum("amount").alias("amount"),
        F.sum("discount").alias("discount"), F.sum("duration_s").alias("duration_s"),
    ))


def _typed(sums: DataFrame) -> DataFrame:
    return sums.select(*[F.col(name).cast(kind).alias(name) for name, kind in (KEYS | SUMS).items()])


def _write(sums: DataFrame, folder: str) -> None:
    """Write sums by series, in place of all that the folder held."""
    sums.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("series").parquet(folder)


def _batch_folder(store: str, batch: int) -> str:
    return f"{store}/sums/part=batch-{batch % (2 * MERGED_AT_ONCE)}"


def _merged_folder(store: str, merges: int) -> str:
    return f"{store}/sums/part=merged-{merges % 2}"


def _read(spark: SparkSession, store: str, last: int) -> DataFrame:
    """The sums of all batches up to `last`; a key has a row for each table that holds it."""
    merges = last // MERGED_AT_ONCE
    folders = [_batch_folder(store, n) for n in range(merges * MERGED_AT_ONCE, last + 1)]
    if merges:
        folders.append(_merged_folder(store, merges))
    schema = ",".join(f"{name} {kind}" for name, kind in (KEYS | SUMS).items())
    return _typed(spark.read.schema(schema).option("basePath", f"{store}/sums").parquet(*folders))


def take_in(spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None) -> None:
    """Add all facts that have arrived since the last call to the sums in ``store``."""

    def add(entries: DataFrame, batch: int) -> None:
        # The stream's own session; sums take about ten times as much memory as shuffled entries.
        entries.sparkSession.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
        if batch and batch % MERGED_AT_ONCE == 0:
            # All earlier batches are finished. Readers turn to the merged sums once this batch is, too.
            earlier = _read(entries.sparkSession, store, batch - 1).groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in SUMS])
            _write(_typed(earlier), _merged_folder(store, batch // MERGED_AT_ONCE))
        _write(sums_of_entries(entries), _batch_folder(store, batch))

    names = ("rides", "trades", "plan_purchases", "riders", "ride_payments")
    entries = entries_of_facts(*[read_table_stream(spark, source, name, max_files_per_trigger) for name in names])
    writer = entries.writeStream.foreachBatch(add).option("checkpointLocation", store)
    writer.trigger(availableNow=True).start().awaitTermination()


def stored_sums(spark: SparkSession, store: str) -> DataFrame:
    """The sums as the last finished micro-batch left them; a key may have several rows, which add up."""
    finished = [int(name) for name in Folders(spark, f"{store}/commits").names("", "") if name.isdigit()]
    if not finished:
        return spark.createDataFrame([], ",".join(f"{name} {kind}" for name, kind in (KEYS | SUMS).items()))
    return _read(spark, store, max(finished))


def series_of_sums(sums: DataFrame, tables: Tables, clock: RunClock, config: ReportConfig) -> list[DataFrame]:
    """The run-day report's series, as `report.daily_series` makes them from the facts."""

    def of(series: str) -> DataFrame:
        return sums.where(F.col("series") == series)

    by_bike = of("rides").withColumnRenamed("subject_id", "bike_id").drop("user_id", "ride_id")
    daily = m.rides_with_bike_city(by_bike, tables.bikes, "day").groupBy("day", "city_id").agg(
        F.sum("priced").alias("rides"),
        F.sum("amount").cast(TOTAL).alias("gross"),
        F.sum("discount").cast(TOTAL).alias("bonus"),
        (F.sum("duration_s") / F.lit(60)).alias("minutes"),
    )
    subscriptions = of("subscriptions").groupBy("day").agg(F.sum("amount").cast(TOTAL).alias("day_total"))
    priced = of("plans").withColumnRenamed("subject_id", "plan_id").join(tables.plans.select("plan_id", "price"), "plan_id", "left")
    plans = priced.groupBy("day").agg(F.sum(F.col("price") * F.col("facts")).cast(TOTAL).alias("day_total"))

    in_flow = {name: F.col("series") == name for name in m.GATEWAY_FLOWS}
    flows = sums.where(F.col("series").isin(*in_flow)).groupBy("day", F.col("subject_id").alias("city_id")).agg(
        *[F.sum(F.when(rule, F.col("amount"))).cast(TOTAL).alias(f"{name}_sum") for name, rule in in_flow.items()],
        *[F.coalesce(F.sum(F.when(rule, F.col("facts"))), F.lit(0)).alias(f"{name}_rows") for name, rule in in_flow.items()],
    )

    riders = of("riders").select("day", F.col("subject_id").alias("city_id"), "user_id", "facts")
    new = riders.groupBy("day", "city_id").agg(F.sum("facts").alias("new_users"), F.lit(1).alias("registration_row"))
    today = F.col("day") == F.lit(clock.day)
    rode = of("rides").where(today).select("day", "user_id", "priced")
    activated = rode.join(riders.where(today), ["day", "user_id"]).groupBy("day", "city_id").agg(
        F.count_distinct("user_id").alias("activated_users"), F.sum(F.col("priced") * F.col("facts")).alias("activated_rides")
    )

    unpaid = of("unpaid").select("ride_id", "user_id", F.col("subject_id").alias("bike_id"), F.col("facts").alias("times"))
    paid = of("payments").select("ride_id", "user_id", "day", "amount")
    collected = m.rides_with_bike_city(unpaid, tables.bikes, "ride_id").join(paid, ["ride_id", "user_id"])
    debt = collected.groupBy("day", "city_id").agg(
        F.sum(F.col("amount") * F.col("times")).cast(TOTAL).alias("debt"), F.lit(1).alias("debt_row")
    )
    return [
        r.ride_allocations(daily, subscriptions, plans, config.share_scale),
        m.active_fleet(tables.bikes, clock, config.gps_rule),
        r.gateway_series(flows),
        new,
        activated,
        debt,
    ]


def live_report(
    spark: SparkSession, tables: Tables, store: str, clock: RunClock, config: ReportConfig = ReportConfig()
) -> DataFrame:
    """The run day's report from the sums in ``store``: what the daily report gives for the facts taken in."""
    grid = m.city_day_grid(spark, tables.cities, clock.day, clock.day)
    series = series_of_sums(stored_sums(spark, store), tables, clock, config)
    return r.report_rows(r.aligned(grid, series, config), clock)
