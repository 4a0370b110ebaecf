"""Linear text classifiers over hashed n-grams, trained on a bounded sample of labelled texts.

Training runs in two passes over the sample: the first counts, per hashed n-gram,
the documents of each label that hold it; the second marks which of the most
telling n-grams each document holds. Only those counts and marks reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityreport.llm.storage import saved
from cityreport.llm.textarrays import Joined, mixed, portions, window_hashes


@dataclass(frozen=True)
class NGrams:
    """Which n-grams are features. Each is hashed to one of 2**bits numbers; orders differ in the hash."""

    chars: tuple[int, ...] = ()
    words: tuple[int, ...] = ()
    lower: bool = False
    bits: int = 22

    def each(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hashes and text numbers of all n-grams of one order after another, repeats included."""
        joined = Joined([t.lower() for t in texts] if self.lower else texts)
        shift = np.uint64(64 - self.bits)
        if self.chars:
            codes = joined.codes.astype(np.uint64)
            owner = np.repeat(np.arange(len(texts)), joined.lengths + 1)
            for order in self.chars:
                count = max(0, len(codes) - order + 1)
                packed = np.full(count, order, np.uint64)
                for place in range(order):
                    packed *= np.uint64(1000003)
                    packed += codes[place : place + count]
                whole = owner[:count] == owner[order - 1 : order - 1 + count]
                yield (mixed(packed) >> shift)[whole].astype(np.int64), owner[:count][whole]
        if self.words:
            starts, ends = joined.words()
            owner = joined.text_of(starts)
            words = joined.word_hashes(starts, ends)
            for order in self.words:
                grams = window_hashes(words + np.uint64(order), order)
                whole = owner[: len(grams)] == owner[order - 1 : order - 1 + len(grams)]
                yield (grams >> shift)[whole].astype(np.int64), owner[: len(grams)][whole]

    def held(self, texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text number, hash) pairs, those of wanted hashes only if a mask is given."""
        keys = []
        for hashes, owner in self.each(texts):
            if wanted is not None:
                some = wanted[hashes]
                hashes, owner = hashes[some], owner[some]
            keys.append((owner << self.bits) + hashes)
        found = np.sort(np.concatenate(keys))
        distinct = found[np.diff(found, prepend=-1) != 0]
        return distinct >> self.bits, distinct & ((1 << self.bits) - 1)


@dataclass(frozen=True)
class Model:
    """Weights of hashed n-grams; a text's score is a logistic function of the sum over those it holds."""

    grams: NGrams
    features: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        wanted = np.zeros(1 << self.grams.bits, bool)
        wanted[self.features] = True
        out = [np.empty(0)]
        for some in portions(texts):
            owner, hashes = self.grams.held(some, wanted)
            weights = self.weights[np.searchsorted(self.features, hashes)]
            out.append(np.bincount(owner, weights, len(some)) + self.bias)
        return logistic(self.slope * np.concatenate(out) + self.offset)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def score_column(model: Model, text: Column | str) -> Column:
    """The model's score of each whole text, computed in Arrow batches; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)


def labelled_sample(texts: DataFrame, labels: DataFrame, label: str, id_column: str, text_column: str, most: int, seed: int) -> DataFrame:
    """id, text and label (0 or 1) of at most `most` labelled rows, one for each id, chosen by a hash of their id.

    The texts are searched for them once and the rows saved, so that training reads no others.
    Of several texts or labels of an id one is taken, always the same.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_column).alias("id")).agg(F.min(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(most)
    texts = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.join(F.broadcast(chosen), "id")  # `most` rows of two numbers
    return saved(found.groupBy("id", "label").agg(F.min_by("text", F.xxhash64("text")).alias("text")))


def fit_weights(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 60) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty on the weights, both labels weighing the same; accelerated gradient steps."""
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    keep = np.full(x.shape[1], penalty, np.float32)
    keep[-1] = 0
    v = np.ones(x.shape[1], np.float32)
    for _ in range(12):  # the largest curvature, by power iteration
        v = x.T @ (share * (x @ v))
        v /= np.linalg.norm(v) + 1e-12
    step = 1 / (0.25 * float(v @ (x.T @ (share * (x @ v)))) * 1.1 + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds * 10):
        slope = x.T @ (share * (logistic(x @ ahead) - y).astype(np.float32)) + keep * ahead
        new = ahead - np.float32(step) * slope
        ahead = new + np.float32(k / (k + 3)) * (new - w)
        w = new
    return w[:-1].astype(np.float64), float(w[-1])


def calibration(raw: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores of rows not trained on into probabilities (Platt scaling, by Newton steps)."""
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    x = np.column_stack([raw, np.ones(len(raw))])
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = logistic(x @ w)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (w - [1, 0]))
    return (float(w[0]), float(w[1])) if w[0] > 0 else (1.0, 0.0)


def fit(
    sample: DataFrame, grams: NGrams, features: int = 2048, penalty: float = 1e-4, count_ratios: bool = False, calibrate: bool = False
) -> Model:
    """Train on text and label (0 or 1) rows.

    The features are the n-grams whose presence tells most about the label. With
    `count_ratios` they are scaled by their naive Bayes log-count ratios. With
    `calibrate` a fifth of the rows is held back to turn scores into
    probabilities. A sample without both labels gives the constant score of its share of ones (1/2 if empty).
    """
    size = 1 << grams.bits

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((2, size), np.int32)
        for batch in batches:
            for value in (0, 1):
                for some in portions(batch["text"][batch["label"] == value]):
                    found[value] += np.bincount(grams.held(some)[1], minlength=size).astype(np.int32)
        some = np.flatnonzero(found.sum(0))
        yield pd.DataFrame({"gram": some, "without": found[0][some], "with": found[1][some]})

    totals = {int(r["label"]): r["count"] for r in sample.groupBy("label").count().collect()}
    ones, zeros = totals.get(1, 0), totals.get(0, 0)
    if not ones or not zeros:
        share = (ones + 1) / (ones + zeros + 2)
        return Model(grams, np.empty(0, np.int64), np.empty(0), float(np.log(share / (1 - share))))
    found = sample.mapInPandas(count, "gram long, without long, with long").groupBy("gram").agg(F.sum("without").alias("without"), F.sum("with").alias("with"))
    ratio = F.log((F.col("with") + 1) / (ones + 2)) - F.log((F.col("without") + 1) / (zeros + 2))
    # How far the share of holders differs between the labels, in standard errors.
    pooled = (F.col("with") + F.col("without") + 1) / (ones + zeros + 2)
    gap = F.abs(F.col("with") / ones - F.col("without") / zeros) / F.sqrt(pooled * (1 - pooled) * (1 / ones + 1 / zeros))
    best = found.select("gram", ratio.alias("ratio"), gap.alias("gap")).orderBy(F.desc("gap"), "gram").limit(features).toPandas().sort_values("gram")
    chosen = best["gram"].to_numpy(np.int64)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = np.zeros(size, bool)
        wanted[chosen] = True
        for batch in batches:
            rows = []
            for some in portions(batch["text"]):
                held = np.zeros((len(some), len(chosen)), bool)
                owner, hashes = grams.held(some, wanted)
                held[owner, np.searchsorted(chosen, hashes)] = True
                rows += [r.tobytes() for r in np.packbits(held, axis=1)]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "held": rows})

    rows = sample.mapInPandas(mark, "id long, label int, held binary").toPandas().sort_values(["id", "label", "held"])
    y = rows["label"].to_numpy(np.float32)
    x = np.unpackbits(np.frombuffer(b"".join(map(bytes, rows["held"])), np.uint8).reshape(len(rows), -1), axis=1, count=len(chosen)).astype(np.float32)
    scale = best["ratio"].to_numpy(np.float32) if count_ratios else np.ones(len(chosen), np.float32)
    x *= scale
    held_back = np.arange(len(y)) % 5 == 0 if calibrate else np.zeros(len(y), bool)
    weights, bias = fit_weights(x[~held_back], y[~held_back], penalty)
    slope, offset = (1.0, 0.0)
    if calibrate and 0 < y[held_back].sum() < held_back.sum():
        slope, offset = calibration(x[held_back] @ weights + bias, y[held_back])
    return Model(grams, chosen, weights * scale, bias, slope, offset)
