"""Labelled web pages for training: articles set into many layouts, with everything that surrounds them.

Each text of a page starts with a mark that tells whether it belongs to the article, so a page
carries its own labels.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

ARTICLE, OTHER = "\ue000", "\ue001"

ARTICLE_WRAPS = (
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>', '<div id="main-content">{}</div>',
    '<div class="post-body">{}</div>', '<section class="story">{}</section>', '<div class="entry-content">{}</div>', "<div>{}</div>", '<div class="text">{}</div>',
    '<div id="wrapper"><div class="article-text">{}</div></div>', '<article class="post"><div class="inner">{}</div></article>',
)
# Wrapper, and which of the makers below fills it.
AROUND = (
    ("<nav>{}</nav>", "links"), ('<div class="menu">{}</div>', "links"), ('<div class="breadcrumbs">{}</div>', "links"), ('<ul class="pagination">{}</ul>', "links"),
    ("<header>{}</header>", "short"), ('<div id="header">{}</div>', "short"), ('<div class="banner">{}</div>', "short"), ("<header>{}</header>", "links"),
    ("<aside>{}</aside>", "texts"), ('<div class="sidebar">{}</div>', "texts"), ('<div class="related">{}</div>', "links"), ('<aside class="widget">{}</aside>', "links"),
    ('<div class="ad">{}</div>', "short"), ('<div class="advertisement">{}</div>', "texts"), ('<section class="sponsored">{}</section>', "texts"), ('<div class="promo">{}</div>', "short"),
    ('<div class="cookie-notice">{}</div>', "short"), ('<div role="alert" class="notice">{}</div>', "texts"), ('<div id="consent">{}</div>', "texts"),
    ("<form>{}</form>", "short"), ('<form class="newsletter"><label>{}</label><input type="text"></form>', "short"), ('<div class="subscribe">{}</div>', "short"),
    ('<section class="comments">{}</section>', "texts"), ('<div id="comments">{}</div>', "talk"), ('<ol class="comment-list">{}</ol>', "talk"), ('<div class="comment">{}</div>', "texts"),
    ("<footer>{}</footer>", "short"), ("<footer>{}</footer>", "texts"), ('<div class="footer">{}</div>', "links"), ('<div class="share">{}</div>', "links"),
)


def training_page(rng: np.random.Generator) -> str:
    """One page: an article in a random wrapper, with random parts before, inside and after it."""

    def words(least: int, most: int) -> str:
        # Half the draws are short, so articles hold one-line paragraphs and adverts hold long ones.
        count = int(np.exp(rng.uniform(np.log(least), np.log(most))))
        lengths = rng.integers(2, 11, count)
        stops = rng.choice(["", "", "", "", "", "", ",", "."], count)
        return " ".join("x" * n + s for n, s in zip(lengths, stops, strict=True)) + rng.choice([".", ".", ""])

    def links() -> str:
        items = [f'<a href="/">{OTHER}{words(1, 5)}</a>' for _ in range(rng.integers(1, 12))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.7 else " ".join(items)

    def texts() -> str:
        return "".join(f"<p>{OTHER}{words(2, 120)}</p>" for _ in range(rng.integers(1, 6)))

    def talk() -> str:
        return "".join(f'<li class="comment"><b>{OTHER}{words(1, 3)}</b><p>{OTHER}{words(2, 80)}</p></li>' for _ in range(rng.integers(1, 6)))

    make: dict[str, Callable[[], str]] = {"links": links, "short": lambda: OTHER + words(1, 60), "texts": texts, "talk": talk}

    def part() -> str:
        wrap, kind = AROUND[rng.integers(len(AROUND))]
        return wrap.format(make[kind]())

    def block() -> str:
        draw = rng.random()
        text = ARTICLE + words(1, 300)
        if draw < 0.75:
            return f"<p>{text}</p>"
        if draw < 0.82:
            return f"<h2>{ARTICLE}{words(1, 10)}</h2>"
        if draw < 0.88:
            return "<ul>" + "".join(f"<li>{ARTICLE}{words(1, 25)}</li>" for _ in range(rng.integers(1, 7))) + "</ul>"
        if draw < 0.93:
            return f"<blockquote>{text}</blockquote>"
        if draw < 0.96:
            return "<table>" + "".join(f"<tr><td>{ARTICLE}{words(1, 5)}</td><td>{ARTICLE}{words(1, 5)}</td></tr>" for _ in range(3)) + "</table>"
        return f'<p>{text} <a href="/">{words(1, 6)}</a></p>'

    blocks = [block() for _ in range(int(np.exp(rng.uniform(0, 3.3))))]
    if rng.random() < 0.8:
        blocks.insert(0, f"<h1>{ARTICLE}{words(1, 14)}</h1>")
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        blocks.insert(rng.integers(len(blocks) + 1), part())
    article = ARTICLE_WRAPS[rng.integers(len(ARTICLE_WRAPS))].format("".join(blocks))
    before, after = ("".join(part() for _ in range(rng.integers(0, 5))) for _ in range(2))
    page = before + article + after
    if rng.random() < 0.3:
        page = f'<div class="page">{page}</div>'
    return f"<html><head><title>x</title></head><body>{page}</body></html>"
