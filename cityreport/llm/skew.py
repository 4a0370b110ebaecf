"""Finding the keys that hold most rows, so that joins can treat them apart from the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_count(counts: DataFrame, count: str, limit: int) -> int:
    """The least count from which on at most `limit` rows of counts have so many.

    Rows at or above it can be sent to all tasks, whatever the size of the table.
    """
    levels = counts.groupBy(count).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc(count)).limit(limit).collect()
    rows, least = 0, (1 << 63) - 1
    for level in levels:
        rows += level["rows"]
        if rows > limit:
            break
        least = level[count]
    return least


def joined_by_count(rows: DataFrame, counts: DataFrame, keys: Sequence[str], count: str, limit: int) -> DataFrame:
    """Inner join of rows with counts, which has one row per key and tells how many rows that key has.

    The keys with most rows, `limit` at most, go to all tasks, so none of them fills one task;
    only the rows of the other keys are shuffled. Keys aren't null.
    """
    often = F.col(count) >= least_count(counts, count, limit)
    common = counts.where(often)
    seldom = rows.join(F.broadcast(common.select(*keys)), list(keys), "left_anti").join(counts.where(~often), list(keys))
    return rows.join(F.broadcast(common), list(keys)).unionByName(seldom)
