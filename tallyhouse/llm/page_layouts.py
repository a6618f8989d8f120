"""Made-up page layouts whose main text is known, to train the main-text model.

Nothing here is taken from real pages.  Layouts differ in which elements hold
the article, what surrounds it and what interrupts it; only the structure
matters, so the words are filler.
"""

from __future__ import annotations

import numpy as np

#: Marks words of the main text.
MAIN = "\x02"

ARTICLES = ("<article>", '<article class="post">', '<main>', '<div class="content">', '<div id="main-content">', '<div class="entry-content">', '<section class="story">', '<div class="article-body">', "<div>")
AROUND = (
    "<nav>", '<div class="menu">', '<ul class="breadcrumb">', "<header>", '<div id="header">', '<div class="masthead">', "<footer>", '<div class="footer">', '<div id="copyright">',
    "<aside>", '<div class="sidebar">', '<div class="widget">', '<div class="related">', '<div class="ad">', '<div class="advert banner">', '<div class="sponsored promo">',
    '<div class="cookie-notice">', '<div class="alert">', '<div class="newsletter">', "<form>", '<form class="login">', '<div class="search">', '<div class="share">', '<div class="social">',
    '<section class="comments">', '<div id="comments">', '<div class="comment-list">',
)


def _words(rng: np.random.Generator, n: int, mark: str = "") -> str:
    return " ".join(mark + "x" * k for k in rng.integers(2, 10, n))


def _close(tag: str) -> str:
    return f"</{tag[1:].split()[0].rstrip('>')}>"


def _around(rng: np.random.Generator) -> str:
    tag = AROUND[rng.integers(len(AROUND))]
    rows = range(rng.integers(1, 8))
    kind = rng.integers(4)
    if kind == 0 or "menu" in tag or "nav" in tag:
        inner = "<ul>" + "".join(f'<li><a href="#">{_words(rng, rng.integers(1, 4))}</a></li>' for _ in rows) + "</ul>"
    elif kind == 1 or "comment" in tag:
        inner = "".join(f"<{t}>{_words(rng, rng.integers(2, 80))}</{t}>" for t in rng.choice(["p", "div", "li"], len(rows)))
    elif kind == 2:
        inner = f"<h3>{_words(rng, 2)}</h3><p>{_words(rng, rng.integers(1, 40))} <a href='#'>{_words(rng, 2)}</a></p>"
    else:
        inner = _words(rng, rng.integers(1, 60))
    return tag + inner + _close(tag)


def _paragraph(rng: np.random.Generator) -> str:
    n = int(rng.integers(1, 6) if rng.random() < 0.3 else rng.integers(5, 150))
    text = _words(rng, n, MAIN)
    kind = rng.random()
    if kind < 0.1:
        return f"<ul><li>{text}</li><li>{_words(rng, 4, MAIN)}</li></ul>"
    if kind < 0.15:
        return f"<table><tr><td>{text}</td><td>{_words(rng, 2, MAIN)}</td></tr></table>"
    if kind < 0.2:
        return f"<blockquote>{text}</blockquote>"
    if kind < 0.3:
        return f"<h2>{_words(rng, 5, MAIN)}</h2>"
    if kind < 0.45:
        return f"<p>{text} <a href='#'>{_words(rng, 3, MAIN)}</a></p>"
    if kind < 0.55:
        return f"<p><b>{text}<br>"
    if kind < 0.6:
        return f"<div>{text}</div>"
    return f"<p>{text}</p>"


def made_page(rng: np.random.Generator) -> str:
    """A page with one article; ``MAIN`` stands before each word of it."""
    tag = ARTICLES[rng.integers(len(ARTICLES))]
    body = [f"<h1>{_words(rng, rng.integers(1, 12), MAIN)}</h1>"] * int(rng.random() < 0.8)
    body += [_paragraph(rng) for _ in range(rng.integers(1, 14))]
    for _ in range(rng.integers(0, 3)):
        body.insert(rng.integers(len(body) + 1), _around(rng))
    before, after = (["".join(_around(rng) for _ in range(rng.integers(0, 5)))] for _ in range(2))
    page = "".join([*before, tag, *body, _close(tag), *after])
    if rng.random() < 0.3:
        page = f'<div class="wrapper">{page}</div>'
    return f"<html><body>{page}</body></html>"
