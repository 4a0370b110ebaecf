"""Quality rules: plain counts of a text, and a calibrated classifier of word and character n-grams."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityreport.llm.ngrams import Model, NGrams, fit, labelled_sample
from cityreport.llm.textarrays import WHITE, Joined, portions, window_hashes

GRAMS = NGrams(chars=(2, 3, 4), words=(1, 2))
TRAINING_ROWS = 20_000
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEWEST_WORDS = 50
MOST_REPEATED = 0.5  # share of words in repeated three-word windows
LEAST_SCORE = 0.5


def train_quality(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label: str = "quality",
    most: int = TRAINING_ROWS, seed: int = 11,
) -> Model:
    """A model whose score is the probability that a text would be labelled good.

    At most `most` labelled rows are read, chosen by a hash of their id; a fifth of
    them calibrates the score. Rows with a null label, or labels without a document,
    don't count. Without rows of both labels every text scores the same.
    """
    return fit(labelled_sample(documents, labels, label, id_column, text_column, most, seed), GRAMS, features=2048, penalty=1e-3, calibrate=True)


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def _counts(texts: list[str]) -> np.ndarray:
    """A row of COUNTS per text."""
    joined = Joined(texts)
    starts, ends = joined.words()
    owner = joined.text_of(starts)
    tally = lambda of, weights=None: np.bincount(of, weights, len(texts)).astype(np.int64)
    symbols = np.flatnonzero(np.isin(joined.codes, np.array([ord(c) for c in SYMBOLS], np.uint32)))
    repeated = np.zeros(len(starts), bool)
    if len(starts) > 2:
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        windows = window_hashes(joined.word_hashes(starts, ends), 3)[whole] + owner[whole].astype(np.uint64)
        order = np.argsort(windows, kind="stable")
        same = windows[order][1:] == windows[order][:-1]
        again = np.zeros(len(order), bool)
        again[1:] |= same
        again[:-1] |= same
        first = whole[order[again]]
        for place in range(3):
            repeated[first + place] = True
    return np.column_stack(
        [tally(owner), tally(owner, ends - starts), tally(joined.text_of(symbols)), list(map(_repeated_lines, texts)), tally(owner[repeated])]
    )


def quality(text: Column | str, model: Model, least_score: float = LEAST_SCORE) -> Column:
    """A struct for each whole text: the COUNTS (long), score, base_failed and kept.

    base_failed: fewer than FEWEST_WORDS words, or more than MOST_REPEATED of them in
    three-word windows that occur twice or more. kept: not base_failed, and the
    model's probability of a good text is at least `least_score`. A null text counts
    as empty, so it fails.
    """

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", score double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = [np.empty((0, len(COUNTS)), np.int64), *map(_counts, portions(texts))]
        return pd.DataFrame(np.vstack(rows), columns=COUNTS).assign(score=model.scores(texts))

    return measure(text)


def with_quality(documents: DataFrame, model: Model, text_column: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents' columns and one struct column `quality`, with base_failed and kept decided by the limits."""
    found = documents.withColumn("quality", quality(text_column, model))
    n, repeated, score = (F.col(f"quality.{c}") for c in ("n_words", "n_repeat_words", "score"))
    failed = (n < FEWEST_WORDS) | (repeated > MOST_REPEATED * n)
    return found.withColumn("quality", F.col("quality").withField("base_failed", failed).withField("kept", ~failed & (score >= least_score)))
