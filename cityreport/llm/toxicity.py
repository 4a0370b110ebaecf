"""Toxicity: a linear classifier of character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cityreport.llm.ngrams import Model, NGrams, fit, labelled_sample

GRAMS = NGrams(chars=(4, 5, 6), lower=True)
# Labelled rows that training reads at most.
TRAINING_ROWS = 20_000


def train_toxicity(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label: str = "toxic",
    most: int = TRAINING_ROWS, seed: int = 7,
) -> Model:
    """A model of whole texts whose score is high where label 1 is likely.

    At most `most` labelled rows are read, chosen by a hash of their id. Rows with a
    null label, or labels without a document, don't count. A repeated id counts once. Without rows of both labels every text scores the same.
    Score columns with `ngrams.score_column`.
    """
    return fit(labelled_sample(documents, labels, label, id_column, text_column, most, seed), GRAMS, features=1024, penalty=1e-4, count_ratios=True)
