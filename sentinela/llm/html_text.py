"""Extracting the article from web pages with a conditional random field.

A page is a row of text blocks (the leaves of its element tree). A
linear-chain model labels each as article or not from the elements around it,
words in their class and id names, and the text itself; the most likely
sequence of labels is found by Viterbi's method.

The model learns from pages whose own markup names the article (``article``
or ``main``), and from a few layouts written for it below, which name their
parts in other ways. Every page is learned twice, the second time without
the elements that gave the labels away, so that text and names count too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*>", re.S)
SILENT = frozenset("script style template noscript head title textarea select option svg iframe object canvas audio video datalist".split())
RAW_TEXT = frozenset("script style textarea title iframe".split())  # without an end tag they reach to the end of the page
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br input math mi mn mo ms mtext mrow mfrac msqrt mroot msup msub msubsup munder mover munderover mstyle semantics".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BLOCK_IN_P = frozenset("p div ul ol dl table article section aside nav header footer form h1 h2 h3 h4 h5 h6 pre blockquote hr main figure".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
ARTICLE = frozenset(("article", "main"))
# Words in element, class and id names that tell what a part of a page is for.
HINTS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs toc skip",
    "edge": "header footer masthead banner topbar bottom copyright legal",
    "side": "aside sidebar side widget related recommended popular trending teaser more",
    "notice": "notice cookie cookies consent alert popup modal newsletter subscribe signup promo",
    "advert": "ad ads adv advert advertisement sponsor sponsored promotion",
    "form": "form search login register input",
    "reader": "comment comments reply replies respond discussion disqus",
    "share": "share social tags meta byline author follow",
    "body": "article main content post entry story text body prose",
}
HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}
MOST_LABELLED = 100


@dataclass
class Block:
    text: str
    tag: str
    linked: int  # characters inside links
    hints: frozenset[str]
    in_article: bool


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order. Missing end tags are supplied as
    browsers do; a page may break off anywhere."""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = []
    parts: list[str] = []
    linked = [0]
    at = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            outer = [(t, h) for t, h in stack if t not in INLINE]
            hints = frozenset().union(*(h for _, h in stack))
            blocks.append(Block(text, outer[-1][0] if outer else "", min(linked[0], len(text)), hints, any(t in ARTICLE for t, _ in outer)))
        linked[0] = 0

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if any(t == "a" for t, _ in stack):
                linked[0] += len(text)

    while True:
        token = TOKEN.search(page, at)
        add(page[at: token.start() if token else len(page)])
        if token is None:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            if tag not in INLINE:
                close_block()
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if tag in INLINE and stack[i][0] not in INLINE:
                    break
            continue
        if tag in SILENT:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at) if not (token[3] or "").endswith("/") else None
            if end:
                at = end.end()
            elif tag in RAW_TEXT and not (token[3] or "").endswith("/"):
                at = len(page)
            elif tag == "head":
                continue
            if tag not in INLINE:
                close_block()
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            close_block()
            shut = CLOSED_BY.get(tag, {"p"} if tag in BLOCK_IN_P else ())
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in shut:
                    del stack[i:]
                    break
                if stack[i][0] not in INLINE and stack[i][0] not in ("td", "th"):
                    break
        if tag not in EMPTY:
            names = [tag] if tag not in INLINE else []
            for found in NAMES.finditer(token[3] or "") if token[3] else ():
                names += re.findall(r"[a-z]+", (found[1] or found[2] or found[3] or "").lower())
            stack.append((tag, frozenset(HINT_OF[n] for n in names if n in HINT_OF)))
    close_block()
    return blocks


FEATURES = ["always", "article", "page_start", "page_end", *(f"hint_{h}" for h in HINTS), "item", "heading", "paragraph", "cell", "all_linked", "some_linked",
            "under_5", "under_15", "under_40", "long", "sentence", "rights", "before_linked", "after_linked"]
_AT = {name: i for i, name in enumerate(FEATURES)}


def block_features(blocks: list[Block], hidden: bool = False) -> np.ndarray:
    """One row per block. ``hidden`` leaves out what names the article."""
    x = np.zeros((len(blocks), len(FEATURES)))
    for row, b in zip(x, blocks, strict=True):
        on = ["always", *(f"hint_{h}" for h in b.hints if not (hidden and h == "body"))]
        if b.in_article and not hidden:
            on.append("article")
        on += {"li": ["item"], "p": ["paragraph"], "td": ["cell"], "th": ["cell"]}.get(b.tag, ["heading"] if re.fullmatch("h[1-6]", b.tag) else [])
        share, words = b.linked / len(b.text), b.text.count(" ") + 1
        on += ["all_linked"] if share > 0.6 else ["some_linked"] if share > 0.2 else []
        on.append("under_5" if words < 5 else "under_15" if words < 15 else "under_40" if words < 40 else "long")
        on += ["sentence"] if b.text[-1] in ".!?…\"”" else []
        on += ["rights"] if "©" in b.text or "all rights reserved" in b.text.lower() else []
        row[[_AT[n] for n in on]] = 1
    if len(x):
        x[0, _AT["page_start"]] = x[-1, _AT["page_end"]] = 1
        x[1:, _AT["before_linked"]] = x[:-1, _AT["all_linked"]]
        x[:-1, _AT["after_linked"]] = x[1:, _AT["all_linked"]]
    return x


@dataclass
class ChainField:
    """Weights of a two-label chain: of features for label 1 over label 0, and
    of the steps between neighbouring labels."""

    weights: np.ndarray
    steps: np.ndarray

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The most likely labels, by Viterbi's method."""
        score = x @ self.weights
        (s00, s01), (s10, s11) = self.steps.tolist()
        zero, one, back = 0.0, float(score[0]) if len(score) else 0.0, []
        for s in score[1:].tolist():
            back.append((zero + s00 < one + s10, zero + s01 < one + s11))
            zero, one = max(zero + s00, one + s10), max(zero + s01, one + s11) + s
        labels = np.zeros(len(score), np.int8)
        now = int(one > zero)
        for i in range(len(score) - 1, -1, -1):
            labels[i] = now
            if i:
                now = int(back[i - 1][now])
        return labels

    @staticmethod
    def fit(pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150, rate: float = 0.1, pull: float = 1e-3) -> ChainField:
        """Maximum likelihood by gradient steps (Adam) over all pages at once,
        with the marginals from the forward and backward sums."""
        pages = [(x, y) for x, y in pages if len(x)]
        longest = max(len(x) for x, _ in pages)
        size = np.array([len(x) for x, _ in pages])
        xs, ys = np.zeros((len(pages), longest, len(FEATURES))), np.zeros((len(pages), longest), int)
        for i, (x, y) in enumerate(pages):
            xs[i, : len(x)], ys[i, : len(x)] = x, y
        real = np.arange(longest) < size[:, None]
        pairs = real[:, 1:]
        seen = np.zeros((2, 2))
        np.add.at(seen, (ys[:, :-1][pairs], ys[:, 1:][pairs]), 1)
        seen_x = np.einsum("plf,pl->f", xs, ys * real)
        theta = np.zeros(len(FEATURES) + 4)
        first, second = np.zeros_like(theta), np.zeros_like(theta)
        for n in range(1, rounds + 1):
            w, steps = theta[:-4], theta[-4:].reshape(2, 2)
            own = np.stack([np.zeros(real.shape), np.where(real, xs @ w, 0)], 2)
            forward, backward = own.copy(), np.zeros_like(own)
            for k in range(1, longest):
                come = np.logaddexp(forward[:, k - 1, 0, None] + steps[0], forward[:, k - 1, 1, None] + steps[1]) + own[:, k]
                forward[:, k] = np.where(real[:, k, None], come, forward[:, k - 1])
            for k in range(longest - 2, -1, -1):
                ahead = own[:, k + 1] + backward[:, k + 1]
                backward[:, k] = np.where(real[:, k + 1, None], np.logaddexp(steps[:, 0] + ahead[:, 0, None], steps[:, 1] + ahead[:, 1, None]), 0)
            total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
            one = np.exp(forward[..., 1] + backward[..., 1] - total[:, None]) * real
            both = np.exp(forward[:, :-1, :, None] + steps + (own + backward)[:, 1:, None, :] - total[:, None, None, None]) * pairs[..., None, None]
            slope = np.concatenate([seen_x - np.einsum("plf,pl->f", xs, one), (seen - both.sum((0, 1))).ravel()]) / len(pages) - pull * theta
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            theta += rate * (first / (1 - 0.9**n)) / (np.sqrt(second / (1 - 0.999**n)) + 1e-8)
        return ChainField(theta[:-4], theta[-4:].reshape(2, 2))


# Layouts made up for training. A line is the names of a part and its text; + marks the article.
_LONG = "The survey followed the river for three summers, and its results surprised everyone who had taken part in the earlier work. "
LAYOUTS = [
    ["header|Daily Paper", "nav menu|a:Home", "nav menu|a:World", "cookie notice|We use cookies to improve this site.", "+content|h1:A river returns", f"+content|{_LONG}{_LONG}",
     "+content|It was a start.", f"+content|{_LONG}", "share|a:Share this", "sidebar|a:Most read today", "sidebar|Our reporters pick the best stories of the week.",
     "comments|Great piece, thank you!", f"comments|{_LONG}", "footer|© Daily Paper. All rights reserved."],
    ["topbar|a:Log in", "breadcrumb|a:News", "+post|h1:Notes on bread", "+post|Flour, water, salt.", f"+post|{_LONG}", "ad|Buy two ovens and get one free.", f"+post|{_LONG}{_LONG}", "+post|li:A warm room", "+post|li:A heavy pan",
     "newsletter|Subscribe to our letter and never miss a recipe.", "related|a:More about rye", "search form|Search this site", f"reply|{_LONG}", "footer|a:Contact"],
    ["header|h1:The Hill", "header|a:Archive", "+entry|h2:A walk in the snow", f"+entry|{_LONG}", "+entry|Cold feet.", f"+entry|{_LONG}{_LONG}", "sidebar|Popular walks of this month.", f"widget|{_LONG}",
     "comments|Lovely pictures, thanks for sharing!", "comments|Where was this?", f"comments|{_LONG}", "form|Name", "form|Your message", "footer|The Hill is run by volunteers."],
    ["menu|Home", "menu|Shop", "notice|The shop is closed on Monday, and orders will be sent a day later.", "+story|h1:Glass", f"+story|{_LONG}", "promo|Get a tenth off your first order when you join our club today.", f"+story|{_LONG}",
     "related|Glass in other countries, and how it is made there.", "comment|I have two of these and like them both very much.", "bottom|Terms", "bottom|Privacy"],
    ["|a:Start", "|a:Products", "+|h1:How the tide works", f"+|{_LONG}{_LONG}", f"+|{_LONG}", "+|The moon does the rest.", f"+|{_LONG}", "|a:Imprint", "|© 2020"],
]


def layout_page(parts: list[str]) -> tuple[list[Block], np.ndarray]:
    """A training page and its labels from one of the layouts."""
    blocks, labels = [], []
    for part in parts:
        names, text = part.removeprefix("+").split("|", 1)
        tag, colon, rest = text.partition(":")
        tag, text = (tag, rest) if colon and re.fullmatch("a|li|h[1-6]", tag) else ("p", text)
        hints = frozenset(HINT_OF[n] for n in names.split() if n in HINT_OF)
        blocks.append(Block(text.strip(), "li" if tag == "a" else tag, len(text) if tag == "a" else 0, hints, False))
        labels.append(int(part[0] == "+"))
    return blocks, np.array(labels)


OUTSIDE = frozenset(("menu", "side", "notice", "advert", "form", "reader", "share"))


def fit_extractor(pages: DataFrame, most: int = MOST_LABELLED) -> ChainField:
    """Learn from the layouts and from about ``most`` of the ``pages``
    (page_id, html) that name their article, chosen by a hash of the id."""
    named = pages.where(F.col("html").contains("<article") | F.col("html").contains("<main"))
    share = min(1.0, most / max(1, named.count()))
    drawn = named.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < 1_000_000 * share).select("html")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.column(0).to_pylist():
                blocks = page_blocks(page)
                label = np.array([b.in_article and not b.hints & OUTSIDE for b in blocks], np.int8)
                plain, hidden = block_features(blocks).astype(np.uint8), block_features(blocks, True).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (label, plain, hidden)], ["label", "plain", "hidden"])

    examples = []
    for row in drawn.mapInArrow(measure, "label binary, plain binary, hidden binary").toPandas().itertuples():
        label = np.frombuffer(row.label, np.int8)
        examples += [(np.frombuffer(x, np.uint8).reshape(-1, len(FEATURES)).astype(float), label) for x in (row.plain, row.hidden)]
    made = [layout_page(parts) for parts in LAYOUTS]
    examples += [(block_features(blocks), labels) for blocks, labels in made] * max(5, len(examples) // len(LAYOUTS))
    return ChainField.fit(examples)


def article_text(page: str | None, field: ChainField) -> str:
    blocks = page_blocks(page) if page else []
    if not blocks:
        return ""
    return "\n".join(b.text for b, keep in zip(blocks, field.decode(block_features(blocks)), strict=True) if keep)


def extract_text(pages: DataFrame, field: ChainField | None = None) -> DataFrame:
    """One row per page (page_id, url, html) with ``text``, the article's
    blocks joined by line feeds, and ``n_chars``. White space inside a block is
    one space. Null and empty pages have an empty text."""
    field = field or fit_extractor(pages)
    kind = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [article_text(page, field) for page in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
