"""What riders get out of their plans: the rides that each purchase covers, and their price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityreport.functions.time import date_of
from cityreport.plans import measures as m
from cityreport.sources.schemas import TOTAL

# Time is cut into blocks of 1, 16, 256, ... seconds; the longest last twelve days.
BLOCK = 16
LEVELS = range(6)


def _run(first: Column, end: Column) -> Column:
    """The whole numbers from first to end - 1."""
    return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _places(level: int, blocks: Column) -> Column:
    return F.transform(blocks, lambda block: F.struct(F.lit(level).alias("level"), block.alias("block")))


def _blocks(first: Column, end: Column) -> Column:
    """The seconds from first to end - 1 as an array of (level, block), each second in exactly one of them."""
    found = []
    for level in LEVELS:
        size, longer = BLOCK**level, BLOCK ** (level + 1)
        lo, hi = F.ceil(first / size), F.floor(end / size)
        whole = _run(lo, hi)
        if level < LEVELS[-1]:
            # Seconds inside longer blocks are left to the next level.
            inner_lo, inner_hi = F.ceil(first / longer) * BLOCK, F.floor(end / longer) * BLOCK
            around = F.concat(_run(lo, inner_lo), _run(inner_hi, hi))
            whole = F.when(inner_lo < inner_hi, around).otherwise(whole)
        found.append(_places(level, whole))
    return F.concat(*found)


def _first_second(time: str) -> Column:
    """The first whole second, since 1970, at or after a zone-less UTC time."""
    return F.ceil(F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {time})") / 1_000_000)


def rides_of_purchases(purchases: DataFrame, rides: DataFrame) -> DataFrame:
    """Per purchase that covers any valid ride: how many, and their price before discounts.

    A ride belongs to its rider's last started purchase that covers it, and of several started
    together to the one with the highest id. Every purchase is written as a few blocks of time, where only the
    last started one is kept, and a ride looks up the one block of each length that holds it. So a
    shared account with very many rides and purchases is never joined ride by purchase.
    """
    known = purchases.where("user_id is not null and started_at < ends_at")
    held = known.select(
        "user_id",
        F.struct("started_at", "purchase_id").alias("purchase"),
        F.inline(_blocks(_first_second("started_at"), _first_second("ends_at"))),
    )
    held = held.groupBy("user_id", "level", "block").agg(F.max("purchase").alias("purchase"))
    buyers = known.select("user_id").distinct()
    ridden = m.valid_rides(rides).select("ride_id", "user_id", "start_epoch", "amount").where("start_epoch is not null")
    places = F.array(
        *[F.struct(F.lit(n).alias("level"), F.floor(F.col("start_epoch") / BLOCK**n).alias("block")) for n in LEVELS]
    )
    looked_up = ridden.join(buyers, "user_id", "left_semi").select("ride_id", "user_id", "amount", F.inline(places))
    owned = looked_up.join(held, ["user_id", "level", "block"]).groupBy("ride_id").agg(
        F.max("purchase").alias("purchase"), F.max("amount").alias("amount")
    )
    return owned.groupBy(F.col("purchase.purchase_id").alias("purchase_id")).agg(
        F.count(F.lit(1)).alias("rides"), F.sum("amount").alias("ride_value")
    )


def plan_usage(plan_purchases: DataFrame, plans: DataFrame, rides: DataFrame) -> DataFrame:
    """Per month of purchase and plan: what was bought, and the rides taken on it.

    Copies of a purchase count once. ``unused`` purchases have no ride, ``over_limit`` ones more than
    the plan allows, and ``paid_off`` ones rides worth at least the plan's price.
    """
    purchases = plan_purchases.dropDuplicates(["purchase_id"])
    each = purchases.select("purchase_id", "plan_id", F.trunc(date_of("started_at"), "month").alias("month")).join(
        rides_of_purchases(purchases, rides), "purchase_id", "left"
    )
    each = each.join(plans.select("plan_id", "price", "ride_limit"), "plan_id", "left").fillna(0, ["rides", "ride_value"])
    return each.groupBy("month", "plan_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("price").cast(TOTAL).alias("list_value"),
        F.sum("rides").alias("rides"),
        F.sum("ride_value").cast(TOTAL).alias("ride_value"),
        F.count_if(F.col("rides") == 0).alias("unused"),
        F.count_if(F.col("rides") > F.col("ride_limit")).alias("over_limit"),
        F.count_if(F.col("ride_value") >= F.col("price")).alias("paid_off"),
    )
