"""HTML extraction: the article's text, picked by boosted trees over the nodes of a page."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cityreport.llm.dom import Page, features, read_page
from cityreport.llm.layouts import ARTICLE, OTHER, training_page
from cityreport.llm.textarrays import portions
from cityreport.llm.trees import Trees, train_trees

TRAINING_PAGES = 700


def _labelled(html: str) -> tuple[Page, np.ndarray]:
    """A training page without its marks, and for each node whether it holds text of the article."""
    page = read_page(html)
    holds = np.array([ARTICLE in t for t in page.texts])
    for i in range(len(holds) - 1, 0, -1):
        holds[page.parents[i]] |= holds[i]
    page.texts = [t.replace(ARTICLE, "").replace(OTHER, "") for t in page.texts]
    return page, holds


def train_extractor(pages: int = TRAINING_PAGES, seed: int = 3) -> Trees:
    """Trees that tell which nodes of a page hold article text, trained on composed pages."""
    rng = np.random.default_rng(seed)
    labelled = [_labelled(training_page(rng)) for _ in range(pages)]
    return train_trees(np.vstack([features(p) for p, _ in labelled]), np.concatenate([y for _, y in labelled]).astype(np.float64))


def chosen_nodes(page: Page, log_odds: np.ndarray) -> list[bool]:
    """The likeliest choice of nodes in which no chosen node lies in one left out.

    Leaving a node out leaves out all it holds. So each node compares the gain of
    taking it, with the best choice below it, to taking nothing.
    """
    gain = log_odds.tolist()
    for i in range(len(gain) - 1, 0, -1):
        if gain[i] > 0:
            gain[page.parents[i]] += gain[i]
    taken = [True] * len(gain)
    for i in range(1, len(gain)):
        taken[i] = gain[i] > 0 and taken[page.parents[i]]
    return taken


def article_texts(pages: Sequence[str | None], trees: Trees) -> list[str]:
    """Each page's article: its blocks in page order, joined by an empty line."""
    out = []
    for some in portions(pages):
        read = [read_page(html) for html in some]
        log_odds = trees.log_odds(np.vstack([features(page) for page in read]))
        first = 0
        for page in read:
            taken = chosen_nodes(page, log_odds[first : first + len(page.tags)])
            first += len(page.tags)
            out.append("\n\n".join(text for text, ok in zip(page.texts, taken, strict=True) if ok and text))
    return out


def main_text(html: Column | str, trees: Trees) -> Column:
    """The main text of each whole page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out. Character references are decoded, white space inside
    a block becomes one space, and blocks are joined by two line feeds. A null or empty
    page, or one without an article, gives an empty text. Broken markup is read as
    far as it goes.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series(article_texts(pages, trees), dtype=object)

    return extract(html)
