"""Main text of web pages by tag-path ratios.

The text of a page is cut into blocks, each with its path of tags from the root. Text
length and punctuation are added up per path, smoothed over neighbouring blocks, fused
into one score and compared with the page's own threshold; paths above it are content.
So is everything else in the element that holds the content, unless it is mostly links.
Regions whose tags or class names say that they are menus, notices, forms or comments
do not count, but a class name is not believed of a region that holds the article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

#: Comments, declarations and processing instructions, or one tag with its attributes.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""", re.S)
#: Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "canvas", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that hold what surrounds an article.
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
#: Words of class, id and role attributes that mark such regions.
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|foot|masthead|site-?header|"
    r"cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommended|"
    r"comments?|comment-?list|replies|disqus|complementary|contentinfo|navigation|dialog)(?:$|[\s_-])", re.I)
#: Words of such attributes that mark what readers or others add to an article, however long it is.
ADDED_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|comment-?list|replies|reply|disqus|related|recommended|ads?|advert\w*|sponsor\w*|promo\w*)(?:$|[\s_-])", re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|\b(hidden)\b(?!\s*=)""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
#: Elements that an opening tag of the same kind closes; any block closes an open paragraph.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


@dataclass
class Element:
    """An open element; ``around`` tells that it or one above it surrounds the article by its tag."""
    name: str
    number: int
    around: bool
    regions: tuple[int, ...]  # this element and those above it that surround the article by their names


@dataclass
class Block:
    path: tuple[str, ...]
    holders: tuple[int, ...]  # numbers of the elements that hold the block's own one
    text: str
    linked: int
    around: bool
    regions: tuple[int, ...]


def blocks_of(page: str) -> list[Block]:
    """Text blocks in page order; white space inside a block is one space, character references are decoded."""
    blocks: list[Block] = []
    stack: list[Element] = []
    added: dict[int, bool] = {}  # regions marked by names; whether others than the author fill them
    holding: set[int] = set()  # those with an article or main element inside
    parts: list[str] = []
    linked, links, at, opened = 0, 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                own = [e for e in stack if e.name not in INLINE]
                blocks.append(Block(tuple([e.name for e in own]), tuple([e.number for e in own[:-1]]), text, linked,
                                    bool(stack) and stack[-1].around, stack[-1].regions if stack else ()))
            parts.clear()
        linked = 0

    def add_text(end: int) -> None:
        nonlocal linked
        if end > at:
            text = html.unescape(page[at:end])
            parts.append(text)
            linked += len(text) * (links > 0)

    while match := TAG.search(page, at):
        add_text(match.start())
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_block()
        if match[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].name == name:
                    links -= sum(e.name == "a" for e in stack[depth:])
                    del stack[depth:]
                    break
        elif name in RAW:
            close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name not in VOID and not match[3].endswith("/"):
            if name not in INLINE:
                depth = len(stack)
                while depth and stack[depth - 1].name in INLINE:
                    depth -= 1
                if depth and (stack[depth - 1].name == "p" or stack[depth - 1].name == name in SELF_CLOSING):
                    links -= sum(e.name == "a" for e in stack[depth:])
                    del stack[depth - 1:]
            links += name == "a"
            opened += 1
            regions, names = stack[-1].regions if stack else (), _names(match[3])
            if name in ("article", "main"):
                if not ADDED_NAMES.search(names):
                    holding.update(regions)
            elif name not in ("html", "body") and AROUND_NAMES.search(names):
                regions += (opened,)
                added[opened] = bool(ADDED_NAMES.search(names))
            stack.append(Element(name, opened, bool(stack and stack[-1].around) or _is_around(name, match[3], stack), regions))
    add_text(len(page))
    close_block()
    _believe_names(blocks, added, holding)
    return blocks


def _believe_names(blocks: list[Block], added: dict[int, bool], holding: set[int]) -> None:
    """Marks the blocks of regions whose names say that they surround the article, except regions that hold it.

    Those have an article or main element inside, or most of the page's text outside links. What
    readers add can be longer than the article, so such a region must hold nearly all of the text.
    """
    lengths, whole = defaultdict(int), 0
    for block in blocks:
        if not block.around:
            own = max(len(block.text) - block.linked, 0)
            whole += own
            for region in block.regions:
                lengths[region] += own
    believed = {region for region in added if region not in holding and lengths[region] <= (0.9 if added[region] else 0.5) * whole}
    for block in blocks:
        block.around = block.around or not believed.isdisjoint(block.regions)


def _names(attributes: str) -> str:
    """The values of the attributes that name an element's purpose."""
    return " ".join([found[1].strip("\"'") for found in ATTRIBUTE.finditer(attributes) if found[1]]) if attributes else ""


def _is_around(name: str, attributes: str, stack: list[Element]) -> bool:
    if name in AROUND or name == "header" and not any(e.name in ("article", "main") for e in stack):
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    return any(found[2] for found in ATTRIBUTE.finditer(attributes))


def smoothed(values: list[float]) -> list[float]:
    """Each value averaged with its neighbours, itself counting twice."""
    padded = [values[0], *values, values[-1]] if values else []
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def path_scores(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """Fused ratio per tag path: text per block outside links, times the share of blocks' punctuation."""
    length, marks, count = defaultdict(float), defaultdict(float), defaultdict(int)
    own = smoothed([max(len(b.text) - 2 * b.linked, 0) for b in blocks])
    dots = smoothed([len(PUNCTUATION.findall(b.text)) for b in blocks])
    for block, chars, points in zip(blocks, own, dots):
        length[block.path] += chars
        marks[block.path] += points
        count[block.path] += 1
    return {path: length[path] / count[path] * (1 + marks[path] / count[path]) for path in count}


def main_text(page: str, strictness: float = 0.1) -> str:
    """The article's blocks joined by line breaks; ``strictness`` times the mean path score is the threshold.

    If the page has an article or main element, only the paths inside it compete, and it is the
    root of the content. Otherwise that is the innermost element with most of the text on content
    paths. Blocks below the root, such as headings, list items and table cells, belong to the
    content however short they are, and so do blocks beside a content path, unless most of
    their text is links.
    """
    blocks = [b for b in blocks_of(page) if not b.around]
    root = next((tag for tag in ("article", "main") if any(tag in b.path for b in blocks)), None)
    if root:
        blocks = [b for b in blocks if root in b.path]
    scores = path_scores(blocks)
    if not scores:
        return ""
    threshold = strictness * sum(scores[b.path] for b in blocks) / len(blocks)
    content = {path for path, score in scores.items() if score >= threshold}
    beside = {path[:-1] for path in content}
    held = defaultdict(int)
    for block in blocks:
        if block.path in content:
            for holder in block.holders:
                held[holder] += len(block.text)
    most = 0.5 * sum(len(b.text) for b in blocks if b.path in content)
    home = max((holder for holder, length in held.items() if length > most), default=None)
    return "\n".join([b.text for b in blocks if b.path in content or b.linked < 0.5 * len(b.text) and (
        root or home in b.holders or b.path[:-1] in beside)])


def extract_pages(pages: DataFrame, key_cols: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """Per page: its keys, the main text and its number of code points.

    NULL, empty and text-free pages give an empty text. Repeated rows and NULL keys pass
    through; other columns are ignored. Pages are independent, so there is no shuffle.
    """
    keys = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in key_cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(len(key_cols))]
            columns = [*batch.columns[:len(key_cols)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*key_cols, "text", "n_chars"])

    return pages.select(*key_cols, html_col).mapInArrow(run, f"{keys}, text string, n_chars long")
