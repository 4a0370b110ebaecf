"""Near-duplicate documents, found by HyperMinHash sketches and confirmed on their full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityreport.llm.graph import components
from cityreport.llm.skew import joined_by_count
from cityreport.llm.storage import saved
from cityreport.llm.textarrays import Joined, mixed, portions, window_hashes

WORDS = 5
PERCENT = 85
MANTISSA = 10
# Different texts compared by one task at most twice this many.
BLOCK = 512
# Sets with the most copies that are sent to all tasks, so that none of them fills one task.
COMMON_SETS = 1_000


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of WORDS words, A-Z lower-cased; fewer words make one run."""
    joined = Joined(texts)
    codes = joined.codes + np.where((joined.codes >= 65) & (joined.codes <= 90), np.uint32(32), np.uint32(0))
    starts, ends = joined.words()
    words = joined.word_hashes(starts, ends, codes)
    windows = window_hashes(words, WORDS)
    first = np.searchsorted(starts, joined.starts)
    last = np.searchsorted(starts, joined.ends)
    return [_distinct(windows[a : b - WORDS + 1]) if b - a >= WORDS else window_hashes(words[a:b], b - a) if b > a else words[:0] for a, b in zip(first, last, strict=True)]


@dataclass(frozen=True)
class Sketches:
    """Sketches of `bands` times `width` buckets, laid out for a similarity limit in per cent.

    Two sets at the limit share no band once in 300,000 cases. Sets with a similarity of
    0.3 share one once in 1,000 at a limit of 85, and once in 85 at a limit of 80.
    """

    percent: int = PERCENT

    @cached_property
    def width(self) -> int:
        return min(9, max(1, round(math.log(0.23) / math.log(min(self.percent, 99) / 100))))

    @cached_property
    def bands(self) -> int:
        return math.ceil(math.log(1 / 300_000) / math.log(1 - (min(self.percent, 99) / 100) ** self.width))

    @cached_property
    def buckets(self) -> int:
        return self.bands * self.width

    @cached_property
    def _seeded(self) -> tuple[np.ndarray, np.ndarray]:
        """How much each bucket prefers each other one, and a salt for every register."""
        rng = np.random.default_rng(5)
        return rng.random((self.buckets, self.buckets), np.float32), rng.integers(1, 1 << 62, (self.bands, self.width)).astype(np.uint64)

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """A register per bucket: leading zeros and the next MANTISSA bits of the least hash that falls into it.

        An empty bucket takes the register of the full bucket that it prefers, so small
        sets fill every band too.
        """
        scaled = (shingles >> np.uint64(32)) * np.uint64(self.buckets)  # hashes are sorted, so buckets are too
        bucket = (scaled >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        full = bucket[first]
        rest = mixed(shingles)
        least = np.minimum.reduceat(rest, first)
        fraction, exponent = np.frexp(least.astype(np.float64))
        registers = (np.maximum(64 - exponent, 0) << MANTISSA) + (fraction * (2 << MANTISSA)).astype(np.int64) % (1 << MANTISSA)
        out = np.full(self.buckets, -1, np.int64)
        out[full] = registers
        empty = np.flatnonzero(out < 0)
        if len(empty):
            out[empty] = registers[np.argmin(self._seeded[0][np.ix_(empty, full)], axis=1)]
        return out

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """A hash per band of `width` registers."""
        return mixed((mixed(registers.astype(np.uint64).reshape(self.bands, self.width) + self._seeded[1])).sum(axis=1)).view(np.int64)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimated similarity of each left sketch with each right one.

        Registers of different hashes agree by chance once in about 2**(MANTISSA + 1)
        cases; that share is taken off the agreement.
        """
        agree = np.array([np.count_nonzero(right == one, axis=1) for one in left])
        chance = 0.5 ** (MANTISSA + 1)
        return (agree / self.buckets - chance) / (1 - chance)


def _linked(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, kind: Sketches) -> list[tuple[int, int]]:
    """Links that join up all sets similar enough, between the two sides only if there are two."""
    sizes = np.array([len(s) for s in sets])
    sketches = np.array([kind.sketch(s) for s in sets]).astype(np.uint32)
    two = side.min() != side.max()
    left, right = (np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())) if two else (np.arange(len(ids)),) * 2
    guess = kind.estimates(sketches[left], sketches[right])
    least, most = np.minimum.outer(sizes[left], sizes[right]), np.maximum.outer(sizes[left], sizes[right])
    # Five standard errors below the limit; small sets fill few buckets of their own.
    limit = kind.percent / 100
    slack = 5 * np.sqrt(limit * (1 - limit) / np.minimum(kind.buckets, least) * 1.5)
    a, b = np.nonzero((guess >= limit - slack) & (100 * least >= kind.percent * most))
    order = np.argsort(-guess[a, b], kind="stable")
    a, b = left[a[order]], right[b[order]]
    group = np.arange(len(ids))
    links = []
    for i, j in zip(a.tolist(), b.tolist(), strict=True):
        if group[i] != group[j]:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= kind.percent * (sizes[i] + sizes[j] - shared):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _link_groups(batches: Iterator[pd.DataFrame], kind: Sketches) -> Iterator[pd.DataFrame]:
    """Links of each run of rows with equal family, low and high; rows come sorted by them."""
    keys = ["family", "low", "high"]
    held: list[pd.DataFrame] = []

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        changes = np.flatnonzero((rows[keys] != rows[keys].shift()).any(axis=1).to_numpy())
        ids, blocks = rows["id"].to_numpy(), rows["block"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        for first, last in zip(changes, [*changes[1:], len(rows)], strict=True):
            if last - first > 1:
                found += _linked(ids[first:last], sets[first:last], blocks[first:last], kind)
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    for batch in batches:
        if not len(batch):
            continue
        open_group = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        if open_group.all() and (not held or (held[-1][keys].iloc[-1] == batch[keys].iloc[0]).all()):
            held.append(batch)
            continue
        yield links(pd.concat([*held, batch[~open_group]]))
        held = [batch[open_group]]
    if held:
        yield links(pd.concat(held))


def _sketched(text: Column | str, kind: Sketches) -> Column:
    """size, two sums that identify the set, and the band keys of each text."""

    @F.pandas_udf("size long, one long, two long, bands array<long>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for some in portions(texts):
            for s in shingle_sets(some):
                sums = np.array([mixed(s).sum(dtype=np.uint64), mixed(s ^ np.uint64(0xABCDEF)).sum(dtype=np.uint64)]).view(np.int64)
                rows.append((len(s), *sums.tolist(), kind.band_keys(kind.sketch(s)) if len(s) else np.empty(0, np.int64)))
        return pd.DataFrame(rows, columns=["size", "one", "two", "bands"])

    return measure(text)


def _shingles(text: Column | str) -> Column:
    """Each text's shingle set as bytes."""

    @F.pandas_udf("binary")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([s.tobytes() for some in portions(texts) for s in shingle_sets(some)], dtype=object)

    return cut(text)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """id, n_shingles and component_id of every row of documents.

    Two texts are linked if their sets of five-word shingles have a Jaccard
    similarity of percent / 100 or more; component_id is the smallest id that links
    lead to, the row's own included. Texts with the same set are linked at once and
    represented by one of them. Representatives that share a band of their sketches
    form families; within a family, pairs whose estimated similarity comes near the
    limit are confirmed on their full sets unless other links join them already. Large
    families are compared block by block, in as many tasks as there are pairs of blocks.

    Null and empty texts have no shingles and are linked with nothing. Rows that
    repeat an id count as one document for links. Rows without an id are linked with
    nothing and have a null component_id. Other columns are ignored. An empty table
    gives no rows.
    """
    kind = Sketches(percent)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = saved(texts.select("id", _sketched("text", kind).alias("s")).select("id", "s.*"))
    same = ["size", "one", "two"]
    some = rows.where("size > 0 and id is not null")
    classes = some.groupBy(*same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    repeated = some.groupBy("id").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    nth = Window.partitionBy(*same).orderBy("id")
    heads = some.withColumn("nth", F.row_number().over(nth)).where("nth = 1")

    shared = heads.select("id", F.posexplode("bands").alias("band", "key"))
    hubs = shared.groupBy("band", "key").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    families = components(shared.join(hubs, ["band", "key"]).select("a", F.col("id").alias("b")))
    families = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())

    blocks = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = families.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = texts.join(members, F.col("id") == F.col("node")).select("id", "block", "blocks", F.col("component").alias("family"), _shingles("text").alias("shingles"))
    pairs = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "block", "shingles")
    pairs = pairs.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
    linked = components(pairs.mapInPandas(lambda batches: _link_groups(batches, kind), "a long, b long").unionByName(
        # Rows that repeat an id with another text tie the sets of both together.
        some.join(repeated, "id", "left_semi").join(classes, same).where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    ))
    # Exact copies stay out of the links: each takes the component of its set.
    of_sets = classes.join(linked, F.col("first") == F.col("node"), "left").select(*same, "copies", F.coalesce("component", "first").alias("component"))
    of_ids = joined_by_count(some.select("id", *same), saved(of_sets), same, "copies", COMMON_SETS).groupBy("id").agg(F.min("component").alias("component"))
    return rows.join(of_ids.withColumnRenamed("id", "node"), F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
