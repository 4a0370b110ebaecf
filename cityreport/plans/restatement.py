"""The stored report against a fresh one: what late facts changed, and a repaired set of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityreport.sources.schemas import REPORT, REPORT_COLUMNS

# Figures of a single day. Running totals, the fleet and ratios follow from these or from the bikes.
DAILY_FIGURES = (
    "rides",
    "bonus_paid",
    "revenue",
    "subscription_revenue",
    "paytabs_net",
    "stripe_net",
    "new_users",
    "activated_users",
    "activated_rides",
)

# Doubles that differ by less than this part of their size are the same figure.
SAME_DOUBLE = 1e-9


def latest_stored(stored: DataFrame) -> DataFrame:
    """Per (day, city_id) the row of the latest run as ``stored``, and the number of rows as ``stored_rows``."""
    return stored.groupBy("day", "city_id").agg(
        F.max_by(F.struct(*REPORT_COLUMNS), "generated_at").alias("stored"), F.count(F.lit(1)).alias("stored_rows")
    )


def restated(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows whose daily figures have changed since, with fresh minus stored for each figure.

    Only rows of a day and city in both reports are compared, each with its latest stored version. A
    stored NULL counts as 0.
    """
    both = latest_stored(stored).join(fresh.select("day", "city_id", F.struct(*DAILY_FIGURES).alias("fresh")), ["day", "city_id"])
    changes = []
    for name in DAILY_FIGURES:
        change = F.coalesce(F.col("fresh")[name], F.lit(0)) - F.coalesce(F.col("stored")[name], F.lit(0))
        changes.append(change.cast(REPORT[name].dataType).alias(f"{name}_change"))
    rows = both.select("day", "city_id", "stored.generated_at", *changes)
    return rows.where(" or ".join(f"{name}_change != 0" for name in DAILY_FIGURES))


def _differs(name: str) -> Column:
    old, new = F.col("stored")[name], F.col("fresh")[name]
    if REPORT[name].dataType.typeName() != "double":
        return ~old.eqNullSafe(new)
    apart = F.abs(old - new) > SAME_DOUBLE * F.greatest(F.abs(old), F.abs(new))
    return (old.isNull() != new.isNull()) | F.coalesce(apart, F.lit(False))


def repaired(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row per (day, city_id) of either report: the right one as ``row``, its ``stored_rows`` and the ``change``.

    ``change`` is 'added' if the stored report lacks the pair, 'corrected' if its latest row differs
    from the fresh one in anything but the run time, 'repeats removed' if only older
    versions or copies go, and NULL if nothing changes. Pairs that the fresh report lacks are never wrong.
    """
    both = latest_stored(stored).join(
        fresh.select("day", "city_id", F.struct(*REPORT_COLUMNS).alias("fresh")), ["day", "city_id"], "full"
    )
    wrong = F.lit(False)
    for name in REPORT_COLUMNS:
        if name not in ("generated_at", "day", "city_id"):
            wrong = wrong | _differs(name)
    change = (
        F.when(F.col("stored").isNull(), "added")
        .when(F.col("fresh").isNotNull() & wrong, "corrected")
        .when(F.col("stored_rows") > 1, "repeats removed")
    )
    told = both.withColumn("change", change)
    row = F.when(F.col("change").isin("added", "corrected"), F.col("fresh")).otherwise(F.col("stored"))
    return told.select(row.alias("row"), F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), "change")
