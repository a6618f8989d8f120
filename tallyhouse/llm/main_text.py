"""Main text of web pages from boosted trees over the elements of a page.

Every block element is described by its tag, the words of its class and id,
those of its ancestors, its depth and siblings, and how much text and how many
links it holds.  Boosted trees say how likely an element holds main text.  The
page is then decoded from the root: an element is kept only below kept ones,
and what is kept or dropped is what is likeliest for the page as a whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import BoostedTrees, boost
from tallyhouse.llm.page_layouts import MAIN, made_page

TRAINING_PAGES = 600
#: Elements that start a line of their own; all others run within a line of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that have no content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text no reader sees as text.
HIDDEN = frozenset("script style template noscript title textarea select datalist button iframe object svg canvas audio video".split())
RAW = frozenset(["script", "style", "textarea", "title", "iframe"])
#: Elements that an element of the same kind ends.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
TAGS = ("p", "li", "td", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul", "body")
#: Words in tags, classes and ids that tell what an element is for.
ROLES = (
    "article|main|content|post|entry|story|body|text", "nav|menu|breadcrumb|navigation|toc|pager|pagination", "header|masthead|banner|logo|topbar", "footer|copyright|legal|imprint",
    "aside|sidebar|widget|related|recommended|trending|more", "ad|ads|advert|advertisement|sponsor|sponsored|promo|adsense", "cookie|consent|notice|alert|popup|modal|newsletter|subscribe|gdpr|warning",
    "comment|comments|reply|replies|discussion|disqus|respond", "form|login|search|signup|register|contact", "share|social|follow|tags|meta|byline",
)
_ROLE_OF = {word: k for k, words in enumerate(ROLES) for word in words.split("|")}
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    place: int
    roles: frozenset[int]
    #: Own text, as (number in page order, text).
    texts: list[tuple[int, str]] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    children: int = 0
    below: int = 0


def read_page(page: str) -> list[Element]:
    """The block elements of a page in page order, each behind its parent.

    Text belongs to the innermost block around it; a block that starts or ends
    ends the run of text before it.  Whatever a hidden element holds is left out.
    Unclosed and misplaced tags are repaired as browsers do in the common cases.
    """
    root = Element("html", -1, 0, 0, frozenset())
    elements, stack, run, order, links = [root], [0], [], 0, 0
    # open elements from the outermost hidden one inwards
    hidden: list[str] = []
    at, end = 0, len(page)

    def finish() -> None:
        nonlocal order
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            elements[stack[-1]].texts.append((order, text))
            order += 1

    while at < end:
        token = _TOKEN.match(page, at)
        at = token.end()
        closing, tag, names = token.groups()
        if tag is None:
            text = token.group()
            if text[0] != "<" or text == "<":
                if not hidden:
                    text = html.unescape(text)
                    run.append(text)
                    if links:
                        elements[stack[-1]].linked += len(text)
            continue
        tag, empty = tag.lower(), names.endswith("/")
        if tag in RAW and not closing:
            stop = re.compile(rf"</{tag}[\s>/]", re.I).search(page, at)
            close = page.find(">", stop.start()) if stop else -1
            at = end if close < 0 else close + 1
            continue
        if hidden:
            if not closing:
                if tag not in EMPTY and not empty:
                    hidden.append(tag)
                continue
            if tag in hidden:
                del hidden[len(hidden) - 1 - hidden[::-1].index(tag) :]
                continue
            # the end of an element around the hidden one ends that too
            if all(elements[k].tag != tag for k in stack[1:]):
                continue
            hidden.clear()
        elif tag in HIDDEN:
            if not closing and not empty:
                hidden.append(tag)
            continue
        if tag not in BLOCK:
            if tag == "br":
                run.append(" ")
            elif tag == "a":
                links = 0 if closing else 1
            continue
        finish()
        links = 0
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if elements[stack[k]].tag == tag:
                    del stack[k:]
                    break
            continue
        if tag in EMPTY:
            continue
        ended = ENDS.get(tag, {"p"})
        while len(stack) > 1 and elements[stack[-1]].tag in ended:
            stack.pop()
        parent = elements[stack[-1]]
        words = re.split(r"[^a-z]+", " ".join("".join(n) for n in _NAMES.findall(names)).lower()) if names else []
        roles = frozenset(_ROLE_OF[w] for w in [tag, *words] if w in _ROLE_OF)
        elements.append(Element(tag, stack[-1], parent.depth + 1, parent.children, roles))
        parent.children += 1
        stack.append(len(elements) - 1)
    finish()
    for e in elements:
        e.chars = sum(len(t) for _, t in e.texts)
    for e in reversed(elements[1:]):
        parent = elements[e.parent]
        parent.chars, parent.linked, parent.below = parent.chars + e.chars, parent.linked + e.linked, parent.below + e.below + 1
    return elements


def describe(elements: list[Element]) -> np.ndarray:
    """Features of each element."""
    above: list[frozenset[int]] = []
    whole, rows = max(1, elements[0].chars), []
    for e in elements:
        parent = elements[max(0, e.parent)]
        over = above[e.parent] | parent.roles if above else frozenset()
        above.append(over)
        rows.append([
            *(e.tag == t for t in TAGS), e.tag in ("h1", "h2", "h3", "h4"), *(r in e.roles for r in range(len(ROLES))), *(r in over for r in range(len(ROLES))),
            e.depth, min(e.place, 20), min(parent.children, 20), np.log1p(e.chars), e.linked / max(1, e.chars), e.below / (1 + e.chars / 50), e.chars / whole, e.chars / max(1, parent.chars),
        ])
    return np.array(rows, float)


def decode(elements: list[Element], margin: np.ndarray) -> np.ndarray:
    """Which elements are kept, so that the page as a whole is likeliest.

    The root is kept; below a dropped element everything is dropped.
    """
    keep, drop = -np.logaddexp(0, -margin), -np.logaddexp(0, margin)
    for k in range(len(elements) - 1, 0, -1):
        parent = elements[k].parent
        keep[parent] += max(keep[k], drop[k])
        drop[parent] += drop[k]
    kept = np.ones(len(elements), bool)
    for k in range(1, len(elements)):
        kept[k] = kept[elements[k].parent] and keep[k] > drop[k]
    return kept


def train_on_layouts(pages: int = TRAINING_PAGES, seed: int = 5) -> BoostedTrees:
    """Learn from made-up layouts which elements hold main text."""
    rng = np.random.default_rng(seed)
    features, labels = [], []
    for _ in range(pages):
        elements = read_page(made_page(rng))
        main = [any(MAIN in t for _, t in e.texts) for e in elements]
        for k in range(len(elements) - 1, 0, -1):
            main[elements[k].parent] |= main[k]
        features.append(describe(elements))
        labels += main
    return boost(np.concatenate(features), np.array(labels, float))


def main_texts(pages: list[str], model: BoostedTrees) -> Iterator[str]:
    """The kept blocks of each page in page order, one line each."""
    read = [read_page(p) for p in pages]
    margin = model.margin(np.concatenate([describe(e) for e in read])) if read else np.zeros(0)
    first = 0
    for elements in read:
        kept = decode(elements, margin[first : first + len(elements)])
        first += len(elements)
        yield "\n".join(t for _, t in sorted(x for e, k in zip(elements, kept, strict=True) if k for x in e.texts))


def extract_main_text(pages: DataFrame, model: BoostedTrees, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id, url, text`` of every row; null counts as an empty page, which has an empty text.

    Character references are decoded, white space within a block is one space,
    and blocks follow each other in page order, one line each.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                texts = list(main_texts([p or "" for p in part.column("html").to_pylist()], model))
                yield pa.record_batch([part.column("id"), part.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(extract, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string")
