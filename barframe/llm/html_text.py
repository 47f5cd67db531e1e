"""Main text of web pages: boosted trees score the blocks of a page, and decoding picks a consistent set.

The trees see a block's tag and attribute words, its depth, its siblings, and
how dense text and links are in its subtree. They learn from pages composed of
the kinds of parts that pages have (article, menu, advert, comments and so on)
around texts of a bounded sample of the given pages.

Decoding walks the tree of blocks once. The article may begin anywhere, but
inside it a part that is cut is cut whole: no block is kept below a block that
was cut, and none is kept outside the article's own subtree.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barframe.llm.boosting import Trees, fit_trees, sigmoid
from barframe.llm.words import runs

SAMPLE_PAGES = 300
TRAINING_PAGES = 700

INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("annotation annotation-xml head script style noscript template title svg iframe object canvas audio video select textarea button".split())
# An opening tag also closes an open element of these kinds, as their end tags may be left out.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
GROUPS = ("article main", "nav menu", "header", "footer", "aside", "form fieldset", "h1 h2 h3 h4 h5 h6", "p pre blockquote", "ul ol dl li table", "div section", "body html")
GROUP_OF = {tag: k for k, tags in enumerate(GROUPS) for tag in tags.split()}
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form "
    "header login menu modal nav navbar navigation newsletter notice notification popup promo promotion related replies respond search "
    "share sharing sidebar social sponsor sponsored subscribe toolbar warning widget".split()
)
MAIN_WORDS = set("article articlebody body content entry main post story text".split())


class Blocks(HTMLParser):
    """The block elements of a page in order, and its text by block."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.words, self.part = ["html"], [-1], [set()], [None]
        self.texts: list[tuple[int, int, str, bool]] = []  # block, line, text, in a link
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.line, self.links, self.hidden = 0, 0, 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag not in INLINE:
            self.line += 1
            ends = CLOSES.get(tag, ("p",))
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] in ends:
                    self.shut(depth)
                    break
                if self.open[depth][0] not in INLINE:
                    break
        block = self.open[-1][1]
        if tag not in INLINE and tag not in UNSEEN:
            named = dict(attrs)
            text = " ".join(filter(None, (named.get("class"), named.get("id"), named.get("role"))))
            self.tag.append(tag)
            self.parent.append(block)
            self.words.append(set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", text).lower())))
            self.part.append(named.get("data-part"))
            block = len(self.tag) - 1
        self.open.append((tag, block))
        self.links += tag == "a"
        self.hidden += tag in UNSEEN

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are of no use here."""
        return j

    def shut(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.links -= tag == "a"
            self.hidden -= tag in UNSEEN
        del self.open[depth:]

    def handle_endtag(self, tag: str) -> None:
        self.line += tag not in INLINE and tag not in EMPTY
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                return self.shut(depth)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.texts.append((self.open[-1][1], self.line, data, self.links > 0))


def features(page: Blocks) -> np.ndarray:
    """One row per block: tag, attribute words, depth, siblings, and density of its subtree."""
    n = len(page.tag)
    own, links, marks = np.zeros(n), np.zeros(n), np.zeros(n)
    for block, _, text, linked in page.texts:
        size = len(text.strip())
        own[block] += size
        links[block] += size * linked
        marks[block] += text.count(",") + text.count(".")
    below = np.stack([own, links, marks, np.ones(n)])
    parent = np.array(page.parent)
    for k in range(n - 1, 0, -1):
        below[:, parent[k]] += below[:, k]
    children = np.bincount(parent[1:], minlength=n)
    count, seen, rows = children.tolist(), [0] * n, []
    for k, (tag, words, up) in enumerate(zip(page.tag, page.words, page.parent, strict=True)):
        group, odd, good = GROUP_OF.get(tag, 9), bool(words & ASIDE_WORDS), bool(words & MAIN_WORDS)
        aside, main = odd or 1 <= group <= 5, good or group == 0
        above = rows[up] if k else (0,) * 10
        # columns 5 to 7: parts beside and of an article from the root to here, and depth
        rows.append((group, odd, good, aside, main, above[5] + aside, above[6] + main, above[7] + 1, seen[up] / max(count[up], 1), count[up]))
        seen[up] += 1
    x = np.zeros((n, 20))
    x[:, :10] = rows
    text, linked, dots, blocks = below
    x[:, 10], x[:, 11], x[:, 12] = np.log1p(text), linked / (text + 1), dots / (text + 1)
    x[:, 13], x[:, 14] = text / blocks, np.log(blocks)
    x[:, 15] = text / (text[np.maximum(parent, 0)] + 1)
    x[:, 16], x[:, 17] = own / (text + 1), children
    x[:, 18] = text / (text[0] + 1)
    x[:, 19] = x[np.maximum(parent, 0), 0]
    return x


def decode(page: Blocks, p: np.ndarray) -> np.ndarray:
    """The likeliest consistent choice of kept blocks, given each block's probability."""
    keep, drop = (-np.log(np.clip(x, 1e-6, 1)) for x in (p, 1 - p))
    outside, inside, cut, parent = drop.tolist(), keep.tolist(), drop.tolist(), page.parent
    for k in range(len(p) - 1, 0, -1):
        up = parent[k]
        outside[up] += min(outside[k], inside[k])
        inside[up] += min(inside[k], cut[k])
        cut[up] += cut[k]
    state = [int(inside[0] < outside[0])]  # 0 outside the article, 1 in it, 2 cut from it
    for k in range(1, len(p)):
        above = state[parent[k]]
        state.append(2 if above == 2 else (1 if inside[k] <= cut[k] else 2) if above else int(inside[k] < outside[k]))
    return np.array(state) == 1


def main_texts(html: list[str], trees: Trees) -> list[str]:
    """The article of each page, one line per block of text."""
    pages = [Blocks(value) for value in html]
    scores = sigmoid(trees.score(np.concatenate([features(page) for page in pages])))
    found, start = [], 0
    for page in pages:
        kept = decode(page, scores[start : start + len(page.tag)]).tolist()
        start += len(page.tag)
        lines: dict[int, list[str]] = {}
        for block, line, text, _ in page.texts:
            if kept[block]:
                lines.setdefault(line, []).append(text)
        found.append("\n".join(filter(None, (" ".join("".join(parts).split()) for parts in lines.values()))))
    return found


def compose(pick: random.Random, texts: list[str]) -> str:
    """A training page around given texts; ``data-part`` marks the article's blocks and is no feature."""
    text = lambda: pick.choice(texts)
    short = lambda: " ".join(text().split()[: pick.randrange(1, 9)])
    links = lambda: "".join(f"<li><a href='/x'>{short()}</a></li>" for _ in range(pick.randrange(2, 9)))
    named = lambda *names: pick.choice([f'div class="{n}"' for n in names] + [f'div id="{n}"' for n in names] + [f'section class="{n}"' for n in names])

    def wrap(opening: str, inner: str) -> str:
        return f"<{opening} data-part='0'>{inner}</{opening.split()[0]}>"

    def other() -> str:
        return pick.choice(
            [
                lambda: wrap(pick.choice(["nav", named("menu", "navbar", "breadcrumbs")]), f"<ul>{links()}</ul>"),
                lambda: wrap(pick.choice(["header", named("header")]), pick.choice([short(), f"<h1>{short()}</h1>"])),
                lambda: wrap(pick.choice(["footer", named("footer")]), text()),
                lambda: wrap(pick.choice(["aside", named("sidebar", "related", "widget")]), pick.choice([f"<ul>{links()}</ul>", f"<p>{text()}</p>", text()])),
                lambda: wrap(named("ad", "ads", "advert", "banner", "sponsored", "promo"), text()),
                lambda: wrap(named("notice", "cookie-notice", "popup", "newsletter"), f"<p>{text()}</p>"),
                lambda: wrap(pick.choice(["form", "form class='search'"]), f"<p>{short()}</p><label>{short()}</label>"),
                lambda: wrap(named("comments", "comment-list", "replies"), "".join(f"<div class='comment'><p>{text()}</p></div>" for _ in range(pick.randrange(1, 6)))),
            ]
        )()

    inner = []
    for _ in range(pick.choice([1, 2, 4, 8, 16, 30])):
        inner.append(pick.choice(["<p>{}</p>"] * 8 + ["<h2>{}</h2>", "<ul><li>{}</li><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div>{}</div>"]).replace("{}", text()))
        if pick.random() < 0.08:
            inner.append(other())
    body = f"<h1>{short()}</h1>" * (pick.random() < 0.8) + "".join(inner) + (other() if pick.random() < 0.3 else "")
    opening = pick.choice(["article"] * 4 + ["main", "div class='content'", "div id='main'", "div class='post'", "div", "section"])
    body = f"<{opening} data-part='1'>{body}</{opening.split()[0]}>"
    if pick.random() < 0.3:
        body = f"<div class='page'>{body}{other()}</div>"
    around = lambda: "".join(other() for _ in range(pick.randrange(4)))
    return f"<html><body>{around()}{body}{around()}</body></html>"


def train(texts: list[str], pages: int = TRAINING_PAGES, seed: int = 1) -> Trees:
    pick, x, y = random.Random(seed), [], []
    for _ in range(pages):
        page = Blocks(compose(pick, texts))
        label = [0] * len(page.tag)
        for k in range(1, len(label)):
            label[k] = int(page.part[k]) if page.part[k] and label[page.parent[k]] == 0 and page.part[k] == "1" else (
                0 if page.part[k] == "0" else label[page.parent[k]]
            )
        x.append(features(page))
        y.append(label)
    return fit_trees(np.concatenate(x), np.concatenate(y), trees=80, depth=5)


def extract(trees: Trees, html: str) -> Callable:
    """Task function that adds ``text`` to each page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, html):
            texts = pa.array(main_texts(pc.fill_null(batch.column(html), "").to_pylist(), trees), pa.string())
            kept = [name for name in batch.schema.names if name != html]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), texts], names=[*kept, "text"])

    return run


def extract_main_text(pages: DataFrame, html: str = "html", sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``pages`` with the html column replaced by ``text``, one line per block of the article.

    Null or empty html, and pages without an article, have an empty text. At
    most ``sample_pages`` pages lend their words to the training pages. Repeated
    rows stay repeated; a column named ``text`` is replaced.
    """
    sample = pages.where(F.length(html) > 0).select(html).limit(sample_pages).collect()
    lines = [" ".join(text.split()) for row in sample for _, _, text, _ in Blocks(row[0]).texts]
    texts = [re.sub("[<>&]", "", x) for x in lines if len(x) > 20] or ["One short sentence, as any page may have.", "Some words follow here. Then come more."]
    rest = [c for c in pages.columns if c not in (html, "text")]
    schema = T.StructType([*pages.select(*rest).schema, T.StructField("text", T.StringType())])
    return pages.select(*rest, html).mapInArrow(extract(train(texts), html), schema)
