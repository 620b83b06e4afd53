"""The main text of web pages by two passes of rules over their blocks.

A page is cut into blocks at its block-level tags. The first pass looks at each block alone: blocks
in parts that are marked as menus, footers, adverts and the like are clutter, blocks made mostly of
links are clutter unless they stand in the article, long blocks with enough stop words are text (or all
long ones, on a page in a language whose stop words aren't listed). Short blocks and long ones with few
stop words stay undecided. The second pass gives them the label of the nearest decided block of the
same part of the page, so that a short line between two paragraphs stays and one between two menus
goes.

Wrappers of the text are often named after what lies beside it, as in "has-sidebar". So the name of a
part marks it as clutter only if the part doesn't hold the page's text itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg math title iframe object canvas "
                   "select textarea button".split())
#: Those whose content is code: without an end tag they go on to the end of the page.
CODE = frozenset("script style".split())
#: Those that may hold others of their kind.
NESTING = frozenset("template object".split())
#: Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLUTTER = frozenset("nav header footer aside menu dialog".split())
MAIN = frozenset("article main".split())
#: Words in class, id or role that mark a part of the page as clutter.
CLUTTER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies copyright disclaimer disqus footer form header "
    "menu menubar modal nav navbar navigation newsletter notice notices popup promo related replies "
    "reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())
#: Those of them that wrappers of the text are often named after.
LAYOUT_WORDS = frozenset(
    "ad ads banner form header menu menubar nav navbar navigation search share sharing sidebar "
    "social toolbar widget".split())
#: Elements that hold the page's text whatever their names are.
WHOLE = frozenset("html body main article".split())
#: Whole names of articles that are none: feeds mark up each reader comment as an article.
COMMENT_NAMES = frozenset("comment comments comment-body comment-item reply replies".split())
#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from have he in is it not of on or she that the they this to "
    "was we were which with you das dem den der des die ein eine einen einer er es für im ist mit "
    "nicht sich sie und von war wir zu zur au aux ce ces dans de du elle en est et il la le les "
    "mais ou par pas pour que qui sur un une al como con del el ella ellos era esta este los las lo "
    "más no para pero por se su sus una unos y".split())

LINKED, STOPS, LONG_WORDS = 0.5, 0.2, 10

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>", re.DOTALL)
_BLOCK_TAG = re.compile(rf"</?(?:{'|'.join(sorted(BLOCKS))})(?=[\s/>])", re.I)
_STARTS = {tag: re.compile(rf"<{tag}(?=[\s/>])", re.I) for tag in HIDDEN}
_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>", re.I) for tag in HIDDEN}
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_MARK_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")   # "siteHeader" and "site-header" have two
_WORD = re.compile(r"\w+")


@dataclass
class Mark:
    """A part whose class, id or role has words for clutter."""

    layout: bool            # it has only words for layout
    titled: bool = False    # a main heading or main element lies inside
    words: int = 0          # of the text inside
    holds: bool = True


@dataclass
class Part:
    """An open element that decides what its blocks are."""

    tag: str
    clutter: bool
    main: bool
    number: int
    marks: tuple[Mark, ...] = ()    # of this and all parts around it


@dataclass
class Block:
    part: Part
    text: list[str] = field(default_factory=list)
    linked: int = 0       # characters inside links
    label: bool | None = None


class _Finder:
    """Finds the next match of patterns from places that only move forward.

    It keeps each pattern's last match, so that a page is read once per pattern however often it asks.
    """

    def __init__(self, html: str, end: int):
        self.html, self.end = html, end
        self.found: dict[re.Pattern, re.Match | None] = {}

    def next(self, pattern: re.Pattern, at: int) -> re.Match | None:
        if pattern not in self.found or (
                self.found[pattern] and self.found[pattern].start() < at):
            self.found[pattern] = pattern.search(self.html, at, self.end)
        return self.found[pattern]


def _marks(attributes: str) -> str:
    return " ".join("".join(m) for m in _MARKS.findall(attributes)) if attributes else ""


def _clutter_words(attributes: str) -> set[str]:
    marks = _marks(attributes)
    words = _MARK_WORD.findall(marks) + marks.replace("-", "").replace("_", "").split()
    return CLUTTER_WORDS.intersection(w.lower() for w in words)


def _end_of_hidden(finder: _Finder, tag: str, at: int) -> int:
    """Where a hidden element ends whose content begins at ``at``.

    One without an end tag ends before the next block-level tag or the next element of its kind.
    """
    end = finder.next(_ENDS[tag], at)
    if tag in CODE:
        return end.end() if end else len(finder.html)
    start = None if tag in NESTING else finder.next(_STARTS[tag], at)
    if end and not (start and start.start() < end.start()):
        return end.end()
    return min((m.start() for m in (start, finder.next(_BLOCK_TAG, at)) if m), default=len(finder.html))


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with white space still as it stands.

    Tags that are never closed end with the part around them, and end tags without a start are
    passed over, as browsers do.
    """
    root = Part("", False, False, 0)
    parts, blocks, links, at = [root], [Block(root)], 0, 0

    last = html.rfind(">") + 1      # no tag ends after it
    finder = _Finder(html, last)

    def add(text: str) -> None:
        if text:
            text = unescape(text)
            blocks[-1].text.append(text)
            blocks[-1].linked += len(text.strip()) if links else 0

    while match := _TAG.search(html, at, last):
        add(html[at:match.start()])
        at = match.end()
        if match[0].startswith("<!--") and not match[0].endswith("-->"):
            return blocks
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        closes, attributes = bool(match[1] or match[4]), match[3] or match[6] or ""
        if tag in HIDDEN:
            if not closes and not attributes.endswith("/"):
                at = _end_of_hidden(finder, tag, at)
            continue
        if tag == "a":
            links = 0 if closes else 1
        elif tag == "br":
            add("\n")
        if tag in BLOCKS:
            links = 0
            if closes:
                depth = next((i for i in range(len(parts) - 1, 0, -1) if parts[i].tag == tag), 0)
                del parts[depth or len(parts):]
            elif tag not in VOID and tag != "p":
                inner = parts[-1]
                clutter, marks = tag in CLUTTER, inner.marks
                words = set() if clutter or tag in WHOLE else _clutter_words(attributes)
                if tag == "article":
                    clutter = not COMMENT_NAMES.isdisjoint(_marks(attributes).lower().split())
                elif tag == "form":     # some servers put the whole page into one
                    words |= {"form"}
                # An article's own header holds its title.
                if inner.main:
                    clutter, words = clutter and tag != "header", words - {"header"}
                if tag in ("h1", "main"):
                    for mark in marks:
                        mark.titled = True
                if words:
                    marks += (Mark(words <= LAYOUT_WORDS),)
                parts.append(Part(tag, inner.clutter or clutter, inner.main or tag in MAIN,
                                  len(blocks), marks))
            elif tag == "p" and _clutter_words(attributes):
                blocks.append(Block(Part("p", True, False, len(blocks))))
                continue
            blocks.append(Block(parts[-1]))
    add(html[at:].partition("<!--")[0])
    return blocks


def extract_main_text(html: str | None) -> str:
    """The main text of a page: its blocks joined by line ends, white space inside made one space.

    A page without text, an empty or a null one gives an empty string.
    """
    if not html:
        return ""
    blocks = []
    for block in page_blocks(html):
        text = " ".join("".join(block.text).split())
        if text:
            block.text = [text]
            blocks.append(block)
    counts = [_judge(b, STOPS) for b in blocks]
    if not any(counts):
        counts = [_judge(b, 0) for b in blocks]
    _settle_marks(blocks, counts)
    clutter = [b.part.clutter or any(m.holds for m in b.part.marks) for b in blocks]
    has_main = any(b.part.main and not c for b, c in zip(blocks, clutter))
    inside = []
    for b, c in zip(blocks, clutter):
        if c or b.part.main != has_main:
            b.label = False
        else:
            inside.append(b)
    _inherit(inside)
    return "\n".join(b.text[0] for b in blocks if b.label)


def _judge(block: Block, stops: float) -> int:
    """Label a block by its links and stop words, and return its number of words if it is text."""
    text = block.text[0]
    words = _WORD.findall(text.lower())
    if block.linked > LINKED * len(text):
        block.label = None if block.part.main else False
    elif len(words) >= LONG_WORDS and sum(w in STOP_WORDS for w in words) >= stops * len(words):
        block.label = True
        return len(words)
    return 0


def _settle_marks(blocks: list[Block], counts: list[int]) -> None:
    """Take marks off the parts that hold the page's text.

    A part with the main heading holds it if it has more text than all parts without a mark, and one
    named after layout if it has more than half of all text. Comments and notices are neither.
    """
    free = total = 0
    for block, n in zip(blocks, counts):
        marks = block.part.marks
        if n and not block.part.clutter and all(m.layout or m.titled for m in marks):
            total += n
            free += 0 if marks else n
            for mark in marks:
                mark.words += n
    for mark in {id(m): m for b in blocks for m in b.part.marks}.values():
        mark.holds = not (mark.titled and mark.words > free or mark.layout and 2 * mark.words > total)


def _inherit(blocks: list[Block]) -> None:
    """Give undecided blocks the label of the nearest decided one; text wins a tie.

    Where nothing is decided all blocks are text: a page of a few words has no other.
    """
    decided = [i for i, b in enumerate(blocks) if b.label is not None]
    before, k = None, 0
    for i, block in enumerate(blocks):
        if k < len(decided) and decided[k] == i:
            before, k = i, k + 1
        elif decided:
            after = decided[k] if k < len(decided) else None
            near = min((abs(j - i), not blocks[j].label) for j in (before, after) if j is not None)
            block.label = not near[1]
        else:
            block.label = True


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``, by :func:`extract_main_text`.

    Repeated rows are each read; other columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract_main_text(h.as_py()) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(read, f"{kinds}, text string")
