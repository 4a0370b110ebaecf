"""Shards that each hold the same mixture of sources, by proportional interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityreport.llm.storage import identified

# Ranks are counted within slices of the hash range and of the (0, 1) range of
# fractional ranks, so no source and no shard has to be sorted by one task.
SLICES = 4096


def interleave(rows: DataFrame, shards: int = 8, source: str = "source", seed: int = 17) -> DataFrame:
    """All columns of rows, and shard int (0 to shards - 1) and slot long (0 upward in each shard).

    Rows are shuffled by a seeded hash and ranked within their source. A row's
    fractional rank is (rank - 1/2) / rows of its source; sorting by it deals the
    sources evenly along one line, which is cut into shards whose row counts
    differ by one at most. So each shard holds each source's share, to within
    one row per source.

    A null source is a source of its own. Repeated rows are all placed. An empty
    table gives no rows. Existing columns named shard or slot are replaced; other
    names can't clash. Columns must be hashable by Spark (no maps).
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    packed = rows.select(F.struct(*kept).alias("row"), F.col(source).alias("source"), F.xxhash64(F.lit(seed), *kept).alias("draw"))
    packed = packed.withColumn("slice", F.shiftrightunsigned("draw", 52))

    by_source = Window.partitionBy("source")
    counts = packed.groupBy("source", "slice").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("source").alias("of"),
        F.col("slice").alias("at"),
        (F.sum("n").over(by_source.orderBy("slice")) - F.col("n")).alias("before"),
        F.sum("n").over(by_source).alias("total"),
    )
    ranked = packed.withColumn("nth", F.row_number().over(Window.partitionBy("source", "slice").orderBy("draw")))
    ranked = ranked.join(counts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    odd = 2 * (F.col("before") + F.col("nth")) - 1
    line = ranked.select(
        "row", "source", "draw", (odd / F.col("total")).alias("fraction"),
        F.expr(f"(2 * (before + nth) - 1) * {SLICES} div (2 * total)").alias("part"),
    )

    # Rows of a source with n rows that stand before part p: those of rank r with (2 r - 1) * SLICES < 2 n p.
    totals = rows.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    parts = totals.select("n", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("p")).groupBy("p").agg(
        F.sum(F.expr(f"if(p = 0, 0L, ((n * p - 1) div {SLICES // 2} + 1) div 2)")).alias("first"),
        F.sum("n").alias("all"),
    )
    placed = line.withColumn("nth", F.row_number().over(Window.partitionBy("part").orderBy("fraction", "source", "draw")))
    placed = placed.join(F.broadcast(parts), F.col("part") == F.col("p"))  # SLICES rows
    placed = placed.withColumn("place", F.col("first") + F.col("nth") - 1)
    placed = placed.withColumn("shard", F.expr(f"int(place * {shards} div all)"))
    return placed.select("row.*", "shard", F.expr(f"place - (shard * all + {shards - 1}) div {shards}").alias("slot"))


def write_shards(placed: DataFrame, folder: str, files_per_shard: int = 1) -> None:
    """Write interleaved rows as Parquet, one folder per shard, in slot order from file to file."""
    shards = placed.agg(F.max("shard")).first()[0] or 0
    ordered = placed.repartitionByRange((shards + 1) * files_per_shard, "shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)


def write_table_in_shards(table: DataFrame, folder: str, shards: int = 8, source: str = "source", seed: int = 17) -> None:
    """Interleave a table read from Parquet files and write it whole, one folder per shard, with each row's slot.

    Rows are ranked without their contents, which then move once, to the task that writes them.
    Each file is in slot order and holds a random part of its shard. Repeated rows and ids are all
    written. Existing columns named shard or slot are replaced.
    """
    rows = identified(table.drop("shard", "slot"))
    placed = interleave(rows.select("file", "row", F.col("document")[source].alias("source")), shards, seed=seed)
    whole = rows.join(placed.select("file", "row", "shard", "slot"), ["file", "row"]).select("document.*", "shard", "slot")
    whole.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
