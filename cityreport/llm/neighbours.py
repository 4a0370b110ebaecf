"""Nearest neighbours by inner product, from windows along shifted space-filling curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityreport.llm.storage import saved

# Vectors in one stretch of a curve, and queries searched together.
STRETCH = 20_000
QUERIES = 4_096
_AXES, _BITS = 7, 9


def hilbert_keys(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Place of each row of non-negative integers (below 2**bits) along the Hilbert curve of its dimensions."""
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    # Undo the turns and mirrorings of ever smaller cubes, then read the bits of all axes as one Gray code.
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(axes):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    carry = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        carry ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= carry
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def _curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys along one curve: a seeded projection to few axes, shifted by a seeded offset, cut into cells."""
    rng = np.random.default_rng(1000 + curve)
    length = vectors.shape[1]
    flat, _ = np.linalg.qr(rng.normal(size=(length, min(_AXES, length))))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = (unit @ flat) * np.sqrt(length) / 8 + 0.5 + rng.uniform(-0.1, 0.1, flat.shape[1])
    return hilbert_keys(np.clip(cells * (1 << _BITS), 0, (1 << _BITS) - 1))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(k: int):
    """The k best candidates of each query within one group, by exact inner product."""

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if queries.empty or rows.empty:
            return empty
        rows = rows.sort_values("id")
        ids, wanted = rows["id"].to_numpy(), queries["id"].to_numpy()
        against, out = np.stack(rows["vector"]).astype(np.float64), []
        starts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))  # where each id's vectors begin
        repeated, ids = len(starts) < len(ids), ids[starts]
        for first in range(0, len(wanted), 256):
            own = wanted[first : first + 256]
            scores = np.stack(queries["vector"].iloc[first : first + 256]).astype(np.float64) @ against.T
            if repeated:
                scores = np.maximum.reduceat(scores, starts, axis=1)
            scores[own[:, None] == ids[None, :]] = -np.inf
            # All rows as near as the k-th, so that ties go to the smaller id below.
            floor = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            at, of = np.nonzero((scores >= floor[:, None] - 1e-9) & (scores > -np.inf))
            out.append(pd.DataFrame({"query_id": own[at], "vec_id": ids[of], "score": scores[at, of]}))
        found = pd.concat(out).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)

    return search


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _balls(candidates: DataFrame) -> DataFrame:
    """centre and radius of each stretch: all its vectors lie within that distance of the centre."""
    centres = candidates.groupBy("stretch").agg(vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("centre"))
    gap = F.zip_with("vector", "centre", lambda x, y: x - y)
    return candidates.join(centres, "stretch").groupBy("stretch").agg(F.first("centre").alias("centre"), F.sqrt(F.max(_dot(gap, gap))).alias("radius"))


def _promising(asking: DataFrame, balls: DataFrame, last: DataFrame) -> DataFrame:
    """The queries with those stretches that may hold a vector as near as the last one found; all where fewer than k were."""
    floors = last.select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    vector = F.col("vector")
    most = _dot(vector, F.col("centre")) + F.sqrt(_dot(vector, vector)) * F.col("radius")
    rounding = 1e-9 * (1 + F.abs("floor"))
    return asking.join(balls, "stretch").join(floors, "id", "left").where(F.col("floor").isNull() | (most >= F.col("floor") - rounding))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, curves: int = 4, reach: int = 1, exact: bool = False,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (inner product) of each query's k nearest rows found.

    Each curve puts all vectors in an order that keeps near ones together, and is cut
    into stretches of about STRETCH vectors. A query meets the stretch it lies in and
    `reach` stretches on either side, on every curve; what the curves find is merged
    and ranked by exact inner products, ties to the smaller id.

    With exact=True a query then also meets each further stretch of the first curve that
    may hold a nearer vector: with centre c and radius r of a stretch, no inner product
    with q is above q.c + |q| r. Where near vectors lie together few stretches are left;
    where vectors spread evenly over many directions nearly all are.

    A query never finds rows with its own id. Null or zero vectors, those with null or
    non-finite components, and those of another length than most take no part. Of
    equal vectors only the k + 1 with the smallest ids can be among the nearest, so
    the others are left out as candidates (not as queries). Repeated rows count once;
    an id with several vectors is as near as the nearest of them. Rows without an id
    and other columns are ignored. An empty table gives no rows.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))).withColumn("length", F.size("vector"))
    common = rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "length").first()
    size = common["n"] if common else 0
    rows = rows.where(F.col("length") == (common["length"] if common else 0)).drop("length")
    stretches = max(1, -(-size // STRETCH))
    if stretches <= reach + 1:  # every query meets every stretch of any curve
        curves = 1

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                stacked = np.stack(batch["vector"]).astype(np.float64)
                for curve in range(curves):
                    yield batch.assign(curve=curve, key=_curve_keys(stacked, curve))

    copies = Window.partitionBy("vector").orderBy("id")
    numbered = rows.select("id", "vector").distinct().withColumn("copy", F.row_number().over(copies))
    candidates = numbered.where(F.col("copy") <= k + 1).drop("copy")
    kind = "id long, vector array<double>, curve int, key long"
    candidates = saved(candidates.mapInPandas(keyed, kind))
    queries = rows.where("asks").select("id", "vector").distinct().mapInPandas(keyed, kind)

    steps = [i / stretches for i in range(1, stretches)]
    # A few numbers per curve and stretch: where along its curve each stretch begins.
    cuts = candidates.groupBy("curve").agg(F.percentile_approx("key", steps, 100 * stretches).alias("cuts")) if steps else None

    def placed(some: DataFrame) -> DataFrame:
        if cuts is None:
            return some.withColumn("stretch", F.lit(0))
        found = some.join(F.broadcast(cuts), "curve")
        return found.withColumn("stretch", F.size(F.filter("cuts", lambda c: c < F.col("key")))).drop("cuts")

    groups = max(1, -(-size // (QUERIES * 8)))
    asked = placed(candidates).select("id", "vector", "curve", "stretch", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    keys = ["curve", "stretch", "part"]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def compared(asking: DataFrame, asked: DataFrame) -> DataFrame:
        """The k best candidates of each query in the stretch it is given with."""
        asking = asking.select("id", "vector", "curve", "stretch", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"))
        return asking.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_search(k), "query_id long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    asking = placed(queries)
    near = F.sequence(F.greatest(F.col("stretch") - reach, F.lit(0)), F.least(F.col("stretch") + reach, F.lit(stretches - 1)))
    found = best(compared(asking.withColumn("stretch", F.explode(near)), asked))
    if not exact or stretches <= reach + 1:
        return found
    found = saved(found)
    every = asking.where("curve = 0").withColumn("own", F.col("stretch")).withColumn("stretch", F.explode(F.sequence(F.lit(0), F.lit(stretches - 1))))
    further = _promising(every.where(F.abs(F.col("own") - F.col("stretch")) > reach), _balls(placed(candidates).where("curve = 0")), found.where(F.col("rank") == k))
    return best(found.drop("rank").unionByName(compared(further, asked.where("curve = 0"))))
