"""Main text of web pages: a linear-chain conditional random field over the pages' text blocks.

A block is the text between two block-level tags. Its features are the ancestor tags, what their names,
classes and ids suggest, and the look of the text. Pages that mark their article with a tag label
themselves for the training; copies of them with those hints hidden teach the model to do without.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Parts of formulas; their text belongs to the line around it. Annotations repeat a formula in another notation.
FORMULA = frozenset("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics annotation annotation-xml".split())
INLINE |= FORMULA
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg annotation annotation-xml object iframe canvas audio video select option textarea button".split())
#: All that can stand in a head; anything else starts the body.
HEAD_TAGS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Tags that end an open tag of the same group.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTENT_TAGS, OTHER_TAGS = frozenset(["article", "main"]), frozenset("nav footer aside form header menu dialog".split())
CONTENT_NAMES = re.compile(r"\b(?:article|main|content|post|entry|story|body|text)(?:[-_]?(?:body|content|text|main))?\b")
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|nav\w*|menu\w*|footer|header|masthead|comments?|respond|replies|disqus|share|sharing|social|related|recommend\w*|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|breadcrumbs?|pagination|pager|widget|toolbar|legal|copyright|tags?|meta|byline|paywall)(?:$|[\s_-])"
)
NUMBERS = 1 << 12


#: Names of reader comments, which can be longer than what they comment on.
READER_NAMES = re.compile(r"comment|respond|replies|disqus")
WRAPPER_SHARE = 0.6


@dataclass
class Block:
    """A block's text, the share of it inside links, and what its ancestors say."""

    text: str
    linked: float
    tag: str  # the nearest ancestor that is no inline tag
    tags: frozenset[str]  # all such ancestors
    depth: int
    hint: int  # of the nearest ancestor that has one: 1 content, -1 other
    marked: bool = False  # content inside an article or main tag


@dataclass
class _Scope:
    """An element that hints at what it holds, and the length of its text."""

    parent: int
    hint: int
    named: bool
    length: int = 0


class _Blocks(HTMLParser):
    """Collects the text blocks of a page in order. Blocks share what they say about ancestors."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.scopes = [_Scope(0, 0, False)]
        self.open: list[tuple[str, int]] = []  # tag and scope
        self.counts: Counter[str] = Counter()
        self.tags: frozenset[str] | None = frozenset()
        self.parts: list[str] = []
        self.linked = self.hidden = self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            if self.tags is None:
                self.tags = frozenset(tag for tag in self.counts if tag not in INLINE)
            scope = self.open[-1][1] if self.open else 0
            self.scopes[scope].length += len(text)
            tag = next((tag for tag, _ in reversed(self.open) if tag not in INLINE), "none")
            self.blocks.append(Block(text, self.linked / len(text), tag, self.tags, len(self.open), scope))
        self.parts, self.linked = [], 0

    def settle_hints(self) -> None:
        """Give each block its hint. On a page that marks no content, a name on an element around most text says nothing."""
        content = any(scope.hint == 1 and scope.length for scope in self.scopes)
        for scope in reversed(self.scopes[1:]):
            self.scopes[scope.parent].length += scope.length
        for scope in self.scopes[1:]:
            if scope.named and not content and scope.length > WRAPPER_SHARE * self.scopes[0].length:
                scope.hint = self.scopes[scope.parent].hint
        for block in self.blocks:
            block.hint = self.scopes[block.hint].hint
            block.marked = block.hint == 1 and not CONTENT_TAGS.isdisjoint(block.tags)

    def close_to(self, place: int) -> None:
        if any(tag not in INLINE for tag, _ in self.open[place:]):
            self.flush()
        for tag, _ in self.open[place:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
            self.counts[tag] -= 1
            if not self.counts[tag]:
                del self.counts[tag]
                self.tags = None
        del self.open[place:]

    def end_head(self) -> None:
        """Close a head whose end tag was left out, as HTML allows."""
        if self.open and self.open[-1][0] == "head":
            self.close_to(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag == "hr":
                self.flush()
            return
        if tag not in INLINE:
            self.flush()
            if tag == "body":
                self.close_to(next((i for i, (t, _) in enumerate(self.open) if t == "head"), len(self.open)))
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place][0] in CLOSES.get(tag, {"p"}):
                    self.close_to(place)
                    break
                if self.open[place][0] not in INLINE and self.open[place][0] != "p":
                    break
        names = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
        scope, hint = self.open[-1][1] if self.open else 0, 0
        if tag in CONTENT_TAGS or tag in OTHER_TAGS:  # whatever their names are
            hint = 1 if tag in CONTENT_TAGS else -1
        elif tag not in ("html", "body"):
            hint = -1 if OTHER_NAMES.search(names) else int(bool(names and CONTENT_NAMES.search(names)))
        if hint:
            self.scopes.append(_Scope(scope, hint, tag not in OTHER_TAGS and hint == -1 and not READER_NAMES.search(names)))
            scope = len(self.scopes) - 1
        self.open.append((tag, scope))
        if not self.counts[tag]:
            self.tags = None
        self.counts[tag] += 1
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in self.counts:
            return
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self.close_to(place)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page; markup that cannot be read ends the page."""
    reader = _Blocks()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    reader.settle_hints()
    return reader.blocks


def _features(block: Block, previous: Block | None, hint: int) -> list[int]:
    """Feature numbers of a block when its ancestors suggest `hint`."""
    words = block.text.count(" ") + 1
    structure = CONTENT_TAGS | OTHER_TAGS
    return [
        hint + 1,
        4 + min(7, words.bit_length()),
        12 + min(4, int(block.linked * 4.99)),
        17 + (block.text[-1] in ".!?…\"'”»)"),
        19 + (block.text[0] in "©&|•") + 2 * ("©" in block.text),
        23 + (previous is not None and (block.tag, block.depth, block.tags) == (previous.tag, previous.depth, previous.tags)),
        *(64 + _number(t) for t in {block.tag, *(block.tags - structure)}),
        32 + min(7, sum(c in ".,;:" for c in block.text) * 8 // words),
    ]


def _number(tag: str) -> int:
    return sum(b * 31**k for k, b in enumerate(tag.encode()[:12])) % (NUMBERS - 64)


@dataclass
class PageModel:
    """Weight of every feature for content against other text, and of the steps between the two."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(NUMBERS))
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))


def viterbi(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The best labelling, 0 or 1 for each block, for label-1 scores and step weights."""
    best, back = [0.0, float(scores[0])], []
    (a, b), (c, d) = steps.tolist()
    for score in scores[1:].tolist():
        from_0, from_1 = best[0] + a >= best[1] + c, best[0] + b > best[1] + d
        back.append((0 if from_0 else 1, 0 if from_1 else 1))
        best = [best[0] + a if from_0 else best[1] + c, (best[0] + b if from_1 else best[1] + d) + score]
    labels = [int(best[1] > best[0])]
    for choice in reversed(back):
        labels.append(choice[labels[-1]])
    return np.array(labels[::-1])


def train_pages(pages: DataFrame, html_col: str = "html", max_pages: int = 1_000, steps: int = 60) -> PageModel:
    """Fit on pages with an article or main tag, on a fixed sample of about `max_pages` if there are more.

    Without such pages the model relies on the hints of tags, classes and ids alone.
    """
    rows = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    share = min(1.0, max_pages / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int((1 << 20) * share)).distinct()
    return train_pages_from([page_blocks(r.html) for r in drawn.orderBy(F.xxhash64("html")).toLocalIterator()], steps)


def train_pages_from(sample: list[list[Block]], steps: int = 60) -> PageModel:
    """Fit on the blocks of pages whose article or main tags tell the content."""
    model = PageModel()
    model.weights[[0, 2]] = -4.0, 4.0
    sequences = []
    for number, blocks in enumerate(b for b in sample if b):
        for hidden in ((), (1,), (1, -1))[: 3 if number % 8 == 0 else 2]:  # copies without some of the hints
            found = [_features(b, p, 0 if b.hint in hidden else b.hint) for b, p in zip(blocks, [None, *blocks], strict=False)]
            sequences.append((found, np.array([b.marked for b in blocks], int)))
    if not sequences:
        return model
    return _fit(sequences, model, steps)


def _fit(sequences: list[tuple[list[list[int]], np.ndarray]], model: PageModel, steps: int) -> PageModel:
    """Maximum likelihood by adaptive gradient steps; all pages go forward and backward together."""
    count, longest = len(sequences), max(len(y) for _, y in sequences)
    lengths = np.array([len(y) for _, y in sequences])
    labels, used = np.zeros((longest, count), int), np.arange(longest)[:, None] < lengths
    cells, numbers = [], []
    for page, (blocks, y) in enumerate(sequences):
        labels[: len(y), page] = y
        for place, found in enumerate(blocks):
            cells += [place * count + page] * len(found)
            numbers += found
    cells, numbers = np.array(cells), np.array(numbers)
    both = used[1:] & used[:-1]
    real = np.array([[(both & (labels[:-1] == a) & (labels[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    seen, seen_steps = np.full(NUMBERS, 1e-9), np.full((2, 2), 1e-9)
    for _ in range(steps):
        scores = np.bincount(cells, model.weights[numbers], minlength=longest * count).reshape(longest, count)
        state = np.stack([np.zeros_like(scores), scores], axis=2)
        ahead, behind = np.zeros_like(state), np.zeros_like(state)
        ahead[0] = state[0]
        for t in range(1, longest):
            ahead[t] = np.logaddexp(ahead[t - 1][:, :1] + model.steps[0], ahead[t - 1][:, 1:] + model.steps[1]) + state[t]
        for t in range(longest - 2, -1, -1):
            onward = (state[t + 1] + behind[t + 1])[:, None, :] + model.steps
            behind[t] = np.where(used[t + 1][:, None], np.logaddexp(onward[:, :, 0], onward[:, :, 1]), 0)
        total = np.logaddexp(*np.moveaxis(ahead[lengths - 1, np.arange(count)], 1, 0))
        chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total) * used
        joint = np.exp(ahead[:-1, :, :, None] + model.steps + (state[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None]) * both[:, :, None, None]
        slope = np.bincount(numbers, (chance - labels * used).ravel()[cells], minlength=NUMBERS) / count + 1e-3 * model.weights
        slope_steps = (joint.sum(axis=(0, 1)) - real) / count + 1e-3 * model.steps
        seen += slope**2
        seen_steps += slope_steps**2
        model.weights -= 0.4 * slope / np.sqrt(seen)
        model.steps -= 0.2 * slope_steps / np.sqrt(seen_steps)
    return model


def main_text(html: str | None, model: PageModel) -> str:
    """The page's content blocks in page order, with an empty line between them."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    scores = np.array([model.weights[_features(b, p, b.hint)].sum() for b, p in zip(blocks, [None, *blocks], strict=False)])
    return "\n\n".join(b.text for b, label in zip(blocks, viterbi(scores, model.steps), strict=True) if label)


def extract_pages(pages: DataFrame, model: PageModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: page_id, url, text and n_chars, the text's code points.

    The whole page counts. A null or empty page and one without content give an empty text; repeated rows
    stay repeated.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, model) for html in batch.html]
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": texts, "n_chars": [len(t) for t in texts]})

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInPandas(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
