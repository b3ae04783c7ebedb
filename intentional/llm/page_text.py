"""Main text of web pages as the maximum-scoring run of their blocks.

A page is read once into blocks of text.  Words score positive and tags
negative, with weights by the element they stand in, learned from pages that mark
their article themselves; the contiguous run of blocks with the highest sum is
the content region.  Menus, adverts, comments and the like inside the region are
left out; inside an article element they do not count against it either.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that weights are learned from at most, by a hash of their ids.
TRAIN_PAGES = 2_000

#: Elements that never hold article text.
ASIDE_TAGS = frozenset("nav aside footer form button select textarea dialog menu iframe svg canvas object noscript template head title".split())
#: Words in class, id or role that name something other than the article.
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices alert popup modal
    menu nav navbar navigation breadcrumb breadcrumbs sidebar widget related recommended share sharing social comment comments
    disqus footer masthead newsletter subscribe signup login search pagination pager copyright complementary contentinfo""".split()
)
#: Elements whose id is often made from their own words, so it says nothing about their part in the page.
ANCHOR_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p dt a span".split())
#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe)\b(?:[^>"']|"[^"]*"|'[^']*')*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Weights where no page was learned from: of a word in the article's kind of element, of one in another, of a tag.
PRIOR = {"word": 1.0, "aside word": -1.0, "tag": -1.0}


class Block(NamedTuple):
    """One block: its text, whether an element like a menu holds it, whether an article does, and its tags' names."""

    text: str
    aside: bool
    article: bool
    tags: list[str]


def _is_aside(tag: str, article: bool) -> bool:
    return tag in ASIDE_TAGS or (tag == "header" and not article)


def _named_aside(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    names = (next(filter(None, values), "") for kind, *values in _NAMES.findall(attributes) if kind.lower() != "id" or tag not in ANCHOR_TAGS)
    return any(word in ASIDE_WORDS for name in names for word in re.split(r"[^a-z]+", name.lower()))


def _frames(page: str) -> frozenset[int]:
    """Places of the elements that hold more than half of the page's words."""
    begun: dict[str, list[tuple[int, int]]] = {}
    held: list[tuple[int, int]] = []
    words, at = 0, 0
    for m in _MARKUP.finditer(page):
        words += len(page[at : m.start()].split())
        at = m.end()
        tag = (m[3] or "").lower()
        if tag and not m[2]:
            begun.setdefault(tag, []).append((m.start(), words))
        elif begun.get(tag):
            start, before = begun[tag].pop()
            held.append((start, words - before))
    words += len(page[at:].split())
    held += [(start, words - before) for left in begun.values() for start, before in left]
    return frozenset(start for start, n in held if 2 * n > words)


def blocks(page: str) -> list[Block]:
    """Blocks of a page in order; an article element ends any menu or advert left open before it.

    Where no article is marked and elements named like a menu or advert leave less
    than a tenth of the words, those around most of the page are taken as its frame.
    """
    found, named = _read(page, frozenset())
    if named and not any(b.article for b in found):
        sizes = [(len(b.text.split()), b.aside) for b in found]
        if 10 * sum(n for n, aside in sizes if not aside) < sum(n for n, _ in sizes):
            found, _ = _read(page, _frames(page))
    return found


def _read(page: str, frames: frozenset[int]) -> tuple[list[Block], bool]:
    """Blocks of a page, and whether a name alone made any of them an aside; names of elements at `frames` do not count."""
    named = False
    found: list[Block] = []
    text: list[str] = []
    tags: list[str] = []
    aside, depth, article, at = "", 0, 0, 0

    def close() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined or tags:
            found.append(Block(joined, bool(aside), article > 0, tags.copy()))
        text.clear()
        tags.clear()

    for m in _MARKUP.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        ends = bool(m[2])
        if tag in BLOCK_TAGS or tag in ASIDE_TAGS:
            close()
        elif tag == "br":
            text.append(" ")
        if tag in ("article", "main"):
            aside, depth = "", 0
            article = max(0, article + (-1 if ends else 1))
        elif aside:
            depth += (tag == aside) * (-1 if ends else 1)
            if not depth:
                close()
                aside = ""
        elif not ends and tag not in VOID_TAGS and not m[4].endswith("/"):
            by_name = not _is_aside(tag, article > 0)
            if not by_name or (m.start() not in frames and _named_aside(tag, m[4])):
                close()
                aside, depth = tag, 1
                named |= by_name
        tags.append(tag)
    text.append(page[at:])
    close()
    return found, named


def evidence(page: str) -> Counter:
    """Counts of words and tags inside and outside a page's article; none if it marks no article."""
    found = blocks(page)
    counts: Counter = Counter()
    if any(b.article for b in found):
        for b in found:
            counts["aside word" if b.aside else "word", b.article] += len(b.text.split())
            for tag in b.tags:
                if tag in BLOCK_TAGS:
                    counts[tag, b.article] += 1
    return counts


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best run of blocks, one block a line; empty if no run scores above zero."""
    found = blocks(page or "")
    best, begin, end, total, start = 0.0, 0, 0, 0.0, 0
    for i, b in enumerate(found):
        if b.aside and b.article:
            continue
        total += len(b.text.split()) * weights["aside word" if b.aside else "word"]
        if not b.article:  # pictures and tables inside an article do not count against it
            total += sum(weights.get(t, weights["tag"]) for t in b.tags if t in BLOCK_TAGS) / 10
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, begin, end = total, start, i + 1
    return "\n".join(b.text for b in found[begin:end] if b.text and not b.aside)


def learn_weights(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Log odds of standing in the article for words and block tags; words keep their sign and tags stay negative."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                total.update(evidence(page))
        names = ["name", "inside", "n"]
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in total], pa.string()), pa.array([k[1] for k in total], pa.bool_()), pa.array(list(total.values()), pa.int64())], names)

    rows = pages.select(html_col).where(F.col(html_col).isNotNull()).mapInArrow(count, "name string, inside boolean, n long")
    seen = {(r["name"], r.inside): r.n for r in rows.groupBy("name", "inside").agg(F.sum("n").alias("n")).collect()}
    weights = dict(PRIOR)
    for name in {name for name, _ in seen}:
        odds = math.log((seen.get((name, True), 0) + 1) / (seen.get((name, False), 0) + 1))
        if name == "word":
            weights[name] = min(max(odds, 0.5), 3.0)
        elif name == "aside word":
            weights[name] = max(min(odds, -0.5), -3.0)
        else:
            weights[name] = max(min(odds, -0.1), -5.0)
    return weights


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Add `text`, the main text of each page, and `n_chars`, its length; input columns of these names are replaced.

    White space inside a block is one space and blocks are joined by a line feed.
    Null and empty pages, and pages without content, give an empty text.  Weights
    come from about TRAIN_PAGES pages, chosen by a hash of their ids: those of them
    that have an article or main element.
    """
    pages = pages.drop("text", "n_chars")
    # A bound on the hash of the id picks the sample where the pages are, without sorting them.
    share = min(1.0, TRAIN_PAGES / max(1, pages.count()))
    sample = pages.where(F.xxhash64(id_col) / 2.0**64 + 0.5 <= share)
    marked = sample.where(F.lower(html_col).rlike("<(article|main)[ >]"))
    weights = learn_weights(marked, html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, weights) for page in batch.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*batch.schema.names, "text", "n_chars"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return pages.mapInArrow(extract, f"{types}, text string, n_chars long")
