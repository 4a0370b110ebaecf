"""Mixing sources to target weights: whole copies of documents, chosen by pivotal rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityreport.llm.skew import joined_by_count
from cityreport.llm.storage import identified, saved, stored
from cityreport.llm.textarrays import WORD_PATTERN

# Documents that one pass of pair rounding sees together; each pass leaves one of them open.
FAN_IN = 256
# Strata with most units, whose sizes go to all tasks.
HOT_STRATA = 1000


def word_count(text: Column | str) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), volume: float = 1.5, most: float = 2.0) -> DataFrame:
    """source, source_size and target for a table of source and source_size (one row each).

    Sources by code point, null last, take the weights in turn. They share
    volume * (sum of sizes) by weight; no target exceeds most * its source's size,
    and what is cut off goes to the others by weight until no target is above.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")  # a row per source, not per document
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    full = sizes.withColumn("weight", weight).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight. A source's level is the words
    # per weight for it and those after it once all before it are full. The level rises as long
    # as sources fill up and falls from there on, so the highest one is the level they share.
    rise = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = rise.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = (F.lit(float(volume)) * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    full = full.withColumn("level", level)
    target = F.least("limit", F.max("level").over(whole) * F.col("weight"))
    return full.select("source", "source_size", target.alias("target"))


def _chance(a: Column, b: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on the two ids alone."""
    return F.pmod(F.xxhash64(F.lit(seed), a, b), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _settle(seed: int):
    """One step of pair rounding: the open unit meets the next one, words of mass move, one becomes whole."""

    def step(state: Column, unit: Column) -> Column:
        a, b = state["open"], unit
        up = F.least((1 - a["part"]) * a["mass"], b["part"] * b["mass"])
        down = F.least(a["part"] * a["mass"], (1 - b["part"]) * b["mass"])
        # Each way is as likely as the other way is long, so every expected share stays as it was.
        raise_a = _chance(a["id"], b["id"], seed) * (up + down) < down

        def moved(mine: Column, other: Column, rises: Column) -> Column:
            gain = (1 - mine["part"]) * mine["mass"]
            loss = mine["part"] * mine["mass"]
            room, need = other["part"] * other["mass"], (1 - other["part"]) * other["mass"]
            risen = F.when(gain <= room, 1.0).otherwise(mine["part"] + room / mine["mass"])
            fallen = F.when(loss <= need, 0.0).otherwise(mine["part"] - need / mine["mass"])
            return F.when(up + down == 0, mine["part"]).when(rises, risen).otherwise(fallen)

        part_a, part_b = moved(a, b, raise_a), moved(b, a, ~raise_a)
        new_a = F.struct(a["id"].alias("id"), a["mass"].alias("mass"), part_a.alias("part"))
        new_b = F.struct(b["id"].alias("id"), b["mass"].alias("mass"), part_b.alias("part"))
        a_whole = part_a.isin(0.0, 1.0)
        return F.struct(
            F.when(a_whole, new_b).otherwise(new_a).alias("open"),
            F.concat(state["done"], F.array(F.when(a_whole, new_a).otherwise(new_b))).alias("done"),
        )

    return step


def _round_groups(units: DataFrame, seed: int) -> DataFrame:
    """Each (stratum, node) group's settled units as `done`, and the one that may still be open as `open`."""
    unit = F.struct("id", "mass", "part")
    groups = units.groupBy("stratum", "node").agg(F.sort_array(F.collect_list(unit)).alias("units"))
    start = F.struct(F.element_at("units", 1).alias("open"), F.slice("units", 1, 0).alias("done"))
    rest = F.slice(F.col("units"), F.lit(2), F.size("units"))
    return groups.withColumn("state", F.aggregate(rest, start, _settle(seed))).select("stratum", "node", "state.open", "state.done")


def pivotal_copies(units: DataFrame, seed: int = 29) -> DataFrame:
    """id long and extra int (0 or 1) for units of id, stratum, mass > 0 and part in [0, 1].

    Pairs of units exchange mass at random until one of them is whole (0 or 1).
    Groups of about FAN_IN units do so side by side; the one unit each leaves open
    goes up a tree of such groups to the root of its stratum. A stratum's sum of
    extra * mass then differs from its sum of part * mass by half a unit's mass at
    most, as the last open unit goes to the nearer whole number. Ids are distinct; they alone decide the draws, so reruns agree.
    """
    sizes = saved(units.groupBy("stratum").agg(F.count(F.lit(1)).alias("n")))
    largest = sizes.agg(F.max("n")).first()[0] or 0
    nodes = sizes.select("stratum", "n", F.ceil(F.col("n") / FAN_IN).alias("nodes"))
    level = joined_by_count(units, nodes, ["stratum"], "n", HOT_STRATA)
    level = level.select("id", "stratum", "mass", "part", F.pmod(F.xxhash64(F.lit(seed), "id"), "nodes").alias("node"))
    level = saved(_round_groups(level, seed))
    width = -(-largest // FAN_IN)
    done = [level.select(F.explode("done").alias("unit"))]
    while width > 1:
        level = level.select("stratum", F.expr(f"node div {FAN_IN}").alias("node"), "open.*")
        level = _round_groups(level, seed)
        done.append(level.select(F.explode("done").alias("unit")))
        width = -(-width // FAN_IN)
    last = level.select(F.col("open.id"), F.round("open.part").cast("int").alias("extra"))
    for part in done:
        last = last.unionByName(part.select("unit.id", F.col("unit.part").cast("int").alias("extra")))
    return last


def mix(
    rows: DataFrame,
    size: Column,
    source: str = "source",
    id_column: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    volume: float = 1.5,
    most: float = 2.0,
    seed: int = 29,
) -> DataFrame:
    """All columns of rows, and mix_size, source_size, target and copies (how often the mixture takes the row).

    A source's rows are each taken target / source_size times on average: the whole
    part for certain, the rest by pivotal rounding that keeps the source's total.
    Rows of a source with the same id (or, without an id, equal rows) are one unit
    and get the same copies. Rows of size 0 are rounded among themselves. A null source is a
    source of its own. An empty table gives no rows. Existing columns with the four
    result names are replaced; other names can't clash.
    """
    results = ("mix_size", "source_size", "target", "copies")
    kept = [c for c in rows.columns if c not in results]
    unit = F.when(F.col(id_column).isNotNull(), F.xxhash64(id_column, source)).otherwise(F.xxhash64(F.lit(seed), *kept))
    packed = rows.select(F.struct(*kept).alias("row"), F.col(source).alias("source"), unit.alias("unit"), size.alias("mix_size"))
    narrow = saved(packed.groupBy("unit", "source").agg(F.sum("mix_size").alias("mass")))
    sizes = narrow.groupBy("source").agg(F.sum("mass").alias("source_size"))
    rates = source_targets(sizes, weights, volume, most)
    rates = saved(rates.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0))).withColumnRenamed("source", "of"))

    narrow = narrow.join(rates, F.col("source").eqNullSafe(F.col("of")))
    units = narrow.select(
        F.col("unit").alias("id"),
        F.xxhash64("source", F.col("source").isNull(), F.col("mass") == 0).alias("stratum"),
        F.greatest("mass", F.lit(1)).cast("double").alias("mass"),
        (F.col("rate") - F.floor("rate")).alias("part"),
    )
    extra = pivotal_copies(units, seed)
    taken = packed.join(extra, F.col("unit") == F.col("id"))
    taken = taken.join(rates, F.col("source").eqNullSafe(F.col("of")))
    return taken.select("row.*", "mix_size", "source_size", "target", (F.floor("rate") + F.col("extra")).cast("int").alias("copies"))


def table_copies(table: DataFrame, text: str = "text", source: str = "source", id_column: str = "doc_id", **options) -> DataFrame:
    """How often the mixture takes each document of a table read from Parquet files.

    A row per document: file, row, document_id, source, mix_size (its words), source_size,
    target and copies. `options` are those of `mix`. Words are counted once.
    """
    of = lambda name: F.col("document")[name]
    sizes = identified(table).select("file", "row", of(id_column).alias("document_id"), of(source).alias("source"), word_count(of(text)).alias("words"))
    return saved(mix(stored(sizes, "word-counts"), F.col("words"), id_column="document_id", **options).drop("words"))


def taken_documents(table: DataFrame, copies: DataFrame) -> DataFrame:
    """The mixture itself: each document whole, as often as `table_copies` says, with its file and row.

    The documents' contents move once, to meet their copies.
    """
    taken = identified(table).join(copies.where("copies > 0").select("file", "row", "copies"), ["file", "row"])
    return taken.withColumn("copy", F.explode(F.expr("array_repeat(1, copies)"))).select("document", "file", "row")
