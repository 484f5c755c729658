"""Extract the main text of web pages using the line-block distribution, in a single pass with no shuffle.

Stripping the markup leaves one line per text block, with blank lines at layout boundaries. A sliding-window sum of
line lengths rises sharply where the article begins and drops to zero where it ends. If a page has several such
runs, the highest-ranked one is selected and extended to other dense runs at the same layout depth.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from html import unescape
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from wildtally.llm.arrays import slice_text_batches
from wildtally.llm.text import to_valid_utf8

# HTML elements grouped by their role in text extraction. All other elements are treated as inline.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_NON_TEXT_TAGS = {
    "audio",
    "button",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
    "style",
    "svg",
}
_NON_TEXT_TAGS |= {"template", "textarea", "title", "video"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_LAYOUT_TAGS = {
    "article",
    "body",
    "center",
    "div",
    "fieldset",
    "main",
    "section",
    "table",
} | _BOILERPLATE_TAGS
_TEXT_BLOCK_TAGS = {
    "address",
    "blockquote",
    "br",
    "caption",
    "dd",
    "details",
    "dl",
    "dt",
    "figcaption",
    "figure",
}
_TEXT_BLOCK_TAGS |= {
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "hr",
    "li",
    "ol",
    "p",
    "pre",
    "summary",
    "td",
    "th",
    "tr",
    "ul",
}
_BLOCK_TAGS = _LAYOUT_TAGS | _TEXT_BLOCK_TAGS
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "p": _BLOCK_TAGS - {"br"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<!\S)(?!(?:has|no|with|tag|category)[-_])(?:\S*[-_])?"
    r"(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog|"
    r"footer|header|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|"
    r"social|sponsor\w*|subscribe)(?![a-z0-9])"
)
# As in a browser, unterminated markup extends to the end of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style)[\s/>].*?(?:</\1\s*>|\Z)
      | <[!?][^>]*>?
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
# Truncate to eight digits: that is already beyond Unicode, and Python refuses to parse thousands of digits.
_NUMERIC_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
# Weight multiplier for a run that contains the page's headline.
_HEADLINE_WEIGHT = 4
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LineBlockSettings:
    """Window size and text density thresholds for line-block extraction.

    A window of ``lines`` lines is dense if it reaches both ``surge_chars`` and ``surge_share`` of the page's peak.
    The peak window always qualifies, so a page containing only a short text retains it.
    """

    lines: int = 3
    surge_chars: int = 80
    surge_share: float = 0.25


def extract_main_text(
    pages_df: DataFrame, blocks: LineBlockSettings = LineBlockSettings()
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` extracted from the full ``html``, and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null, empty and boilerplate-only pages produce empty text. Malformed markup is parsed on a best-effort basis.
    Rows are processed independently, so ids and URLs may be null or duplicated. Other columns are ignored, and
    empty input produces empty output.
    """
    html_df = pages_df.select("page_id", "url", to_valid_utf8("html").alias("text"))
    text_df = html_df.mapInArrow(partial(_extract_batches, blocks), html_df.schema)
    return text_df.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(
    html: str, blocks: LineBlockSettings = LineBlockSettings()
) -> str:
    """Return the main text of one page, from the article's first dense run through its last."""
    if not (runs := _find_runs(_LineReader(gap=blocks.lines).read(html), blocks)):
        return ""
    main_run = max(runs, key=lambda run: run.rank)
    level = main_run.level
    indices = [
        i
        for i, run in enumerate(runs)
        if run is main_run or run.surges and run.level == level
    ]
    prepend_headline = (
        indices[0] > 0
        and runs[indices[0] - 1].has_headline
        and not main_run.has_headline
    )
    return "\n".join(
        line.text
        for run in runs[indices[0] - prepend_headline : indices[-1] + 1]
        for line in run.lines
    )


def _extract_batches(
    blocks: LineBlockSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        texts = pa.array(
            [extract_page_text(html, blocks) for html in batch["text"].to_pylist()],
            batch["text"].type,
        )
        yield pa.record_batch(
            [batch["page_id"], batch["url"], texts], schema=batch.schema
        )


class _OpenElement(NamedTuple):
    """Parser state for an open element, including context inherited from its ancestors.

    ``box`` identifies the nearest container (a layout element or table cell), and ``depth`` is the container
    nesting depth. An article counts as a single container.
    """

    tag: str = ""
    block: str = ""
    stripped: bool = False
    in_link: bool = False
    in_article: bool = False
    in_content: bool = False
    box: int = 0
    depth: int = 0


class _Line(NamedTuple):
    """A text block preceded by ``blanks`` blank lines.

    ``apart`` is true if neither this line's container nor the previous line's encloses the other.
    """

    text: str
    weight: int
    place: _OpenElement
    blanks: int
    apart: bool


class _LineRun(NamedTuple):
    """The lines between two zero-weight windows. ``surges`` is true if the run reaches the density threshold."""

    lines: list[_Line]
    surges: bool

    @property
    def has_headline(self) -> bool:
        return any(line.place.block == "h1" for line in self.lines)

    @property
    def level(self) -> tuple[bool, int | None]:
        """Nesting level of the highest-weight line. Within declared content, depth only applies to articles."""
        element = max(self.lines, key=lambda line: line.weight).place
        return element.in_article, (
            element.depth if element.in_article or not element.in_content else None
        )

    @property
    def rank(self) -> tuple[bool, bool, int]:
        weight = sum(line.weight for line in self.lines) * (
            _HEADLINE_WEIGHT if self.has_headline else 1
        )
        return (
            self.has_headline and self.lines[-1].place.in_article,
            self.surges,
            weight,
        )


def _find_runs(lines: list[_Line], blocks: LineBlockSettings) -> list[_LineRun]:
    """Split lines into runs. A full window of padding separates a multi-line container from its neighbours."""
    line_counts, padded = Counter(line.place.box for line in lines), [None]
    # If the page declares its main content, text outside it gets zero weight.
    declares_content = any(line.weight and line.place.in_content for line in lines)
    for prev, line in pairwise([*lines[:1], *lines]):
        needs_gap = (
            not declares_content
            and line.apart
            and max(line_counts[prev.place.box], line_counts[line.place.box]) > 1
        )
        padded += [None] * (
            blocks.lines if needs_gap else min(line.blanks, blocks.lines)
        )
        padded.append(
            line if line.weight and line.place.in_content == declares_content else None
        )
    sums = np.convolve(
        [line.weight if line else 0 for line in [*padded, None]],
        np.ones(blocks.lines, int),
    )
    threshold = min(
        sums.max(), max(blocks.surge_chars, blocks.surge_share * sums.max())
    )
    return [
        _LineRun(
            [line for line in padded[start : end - blocks.lines + 1] if line],
            sums[start:end].max() >= threshold,
        )
        for start, end in pairwise(np.flatnonzero(sums == 0).tolist())
        if end > start + 1
    ]


class _LineReader:
    """Strip markup and boilerplate. Lines are weighted by length, excluding link text outside articles."""

    def __init__(self, gap: int):
        self.gap = gap
        self.lines: list[_Line] = []
        self.places = [_OpenElement()]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.linked = self.blanks = self.boxes = self.lowest_depth = 0

    def read(self, html: str) -> list[_Line]:
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position, tag, raw_attrs = (
                markup.end(),
                (markup["tag"] or "").lower(),
                markup["attributes"],
            )
            if tag and not markup["closing"]:
                self._open(
                    tag,
                    {
                        name.lower(): value.strip("\"'")
                        for name, value in _ATTRIBUTE.findall(raw_attrs)
                    },
                )
            if tag and (markup["closing"] or raw_attrs.endswith("/")):
                self._close(tag)
        self._add_text(html[position:])
        self._end_line()
        return self.lines

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(
                enclosing := self.places[-1].block, ()
            ):
                self._close(enclosing)
            self._end_line(tag)
        if tag in _VOID_TAGS:
            return
        parent = self.places[-1]
        is_main = tag == "main" or attributes.get("role") == "main"
        is_container = (tag in _LAYOUT_TAGS or tag == "td") and not parent.in_article
        self.boxes += is_container
        element = _OpenElement(
            tag,
            block=tag if tag in _BLOCK_TAGS else parent.block,
            stripped=not is_main
            and (
                parent.stripped or _is_boilerplate(tag, attributes, parent.in_content)
            ),
            in_link=parent.in_link or tag == "a" and "href" in attributes,
            in_article=parent.in_article or tag == "article",
            in_content=parent.in_content or tag == "article" or is_main,
            box=self.boxes if is_container else parent.box,
            depth=parent.depth + is_container,
        )
        self.places.append(element)
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        if tag in _BLOCK_TAGS:
            self._end_line()
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self.places.pop().tag
            self.open_tags[closed_tag] -= 1
        self.lowest_depth = min(self.lowest_depth, self.places[-1].depth)
        if tag in _LAYOUT_TAGS:
            self._end_line(tag)

    def _add_text(self, raw_text: str) -> None:
        element = self.places[-1]
        if raw_text and not element.stripped:
            self.pieces.append(unescape(_NUMERIC_REFERENCE.sub(r"&#\1", raw_text)))
            if element.in_link and not element.in_article:
                # Count three extra characters per link for a separator such as " | ".
                self.linked += len(self.pieces[-1].strip()) + 3

    def _end_line(self, tag: str = "") -> None:
        """Flush the current line and add blank lines for a layout ``tag``, around articles but never inside them."""
        element = self.places[-1]
        if text := " ".join("".join(self.pieces).split()):
            is_separate = bool(self.lines) and self.lowest_depth < min(
                self.lines[-1].place.depth, element.depth
            )
            self.lines.append(
                _Line(
                    text,
                    max(0, len(text) - self.linked),
                    element,
                    self.blanks,
                    is_separate,
                )
            )
            self.blanks, self.lowest_depth = 0, element.depth
        self.pieces, self.linked = [], 0
        if tag in _LAYOUT_TAGS and not element.stripped and not element.in_article:
            self.blanks += self.gap if tag == "article" else 1


def _is_boilerplate(tag: str, attributes: dict[str, str], in_content: bool) -> bool:
    """Return whether to exclude an element. Headers within the main content are kept, as they hold the headline."""
    if (
        tag in _NON_TEXT_TAGS
        or tag in _BOILERPLATE_TAGS
        and not (in_content and tag == "header")
    ):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).lower()
    return bool(
        _BOILERPLATE_NAME.search(names.replace("header", "") if in_content else names)
    )
