"""Extract the main text of web pages using the line-block distribution algorithm.

Stripping the markup leaves a line per paragraph, and blank lines where containers open and close.
Text lengths are summed over a sliding window of lines. The main text starts where that sum rises
sharply and ends where it drops to zero. Lines are excluded if the markup identifies them as
boilerplate or places them outside a declared article. Link text has zero weight outside articles.

Pages are independent, so the job is a single scan without a shuffle.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame

from loanlake.llm.texts import map_texts

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s>])(?![^<>]*/>)
            .*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "category-legal" describe contents or topic, not element type.
_MODIFIER_CLASS = re.compile(
    r"(?<![\w-])(?:has|no|with|without|tag|category|topic)[-_A-Z][\w-]*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML elements grouped by their effect on text flow.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = (
    set("p br hr ul ol li dl dt dd pre blockquote address".split()) | _HEADING_TAGS
)
_PARAGRAPH_TAGS |= set("tr td th caption figure figcaption details summary".split())
_ARTICLE_TAGS = {"article", "main"}
_CONTAINER_TAGS = set("body div section table center fieldset".split()) | _ARTICLE_TAGS
_BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
_CONTROL_TAGS = set("button select label svg canvas audio video object".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = set("p li dt dd tr td th a".split())
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# A line's content scope, from least to most specific.
_IN_PAGE, _IN_MAIN, _IN_ARTICLE = range(3)

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer foot contentinfo copyright legal
    sidebar side aside complementary widget related recommended share sharing social
    notice cookie cookies consent gdpr popup modal dialog alert
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    newsletter subscribe signup login search
    comment comments reply replies discussion""".split()
)


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for line-block text extraction.

    A segment is a run of nonzero window sums. It is a candidate if it reaches ``surge_chars`` of
    text in ``window_lines`` lines, or the page's peak if that is lower. Candidates with at least
    ``min_share`` of the longest one's text are kept. Articles without the headline are treated as
    teasers if they have less than that fraction of the text in the headline's scope.
    """

    window_lines: int = 3
    surge_chars: int = 80
    min_share: float = 0.25

    def main_text(self, page: str) -> str:
        lines = _BoilerplateStripper(page).lines
        scope = self._content_scope(lines)
        lines = [line for line in lines if line.scope == scope or not line.text]
        spans = self._main_stretches([line.weight() for line in lines])
        return "\n".join(
            line.text for span in spans for line in lines[span] if line.text
        )

    def _content_scope(self, lines: list["_Line"]) -> int:
        """Return the most specific scope with enough text relative to the headline's scope."""
        sizes: Counter[int] = Counter()
        for line in lines:
            sizes[line.scope] += line.weight()
        headline_scope = max(
            (line.scope for line in lines if line.is_headline), default=None
        )
        min_size = (
            0 if headline_scope is None else self.min_share * sizes[headline_scope]
        )
        return max(
            (scope for scope, size in sizes.items() if size >= min_size),
            default=_IN_PAGE,
        )

    def _main_stretches(self, weights: list[int]) -> list[slice]:
        prefix_sums = [0, *accumulate(weights)]
        ends = range(1, len(prefix_sums))
        window_sums = [
            prefix_sums[end] - prefix_sums[max(end - self.window_lines, 0)]
            for end in ends
        ]
        threshold = min(self.surge_chars, max(window_sums, default=0))
        segments, start = [], 0
        for has_text, run in groupby(window_sums, bool):
            sums = list(run)
            end = start + len(sums)
            if has_text and max(sums) >= threshold:
                segments.append(
                    (prefix_sums[end] - prefix_sums[start], slice(start, end))
                )
            start = end
        max_size = max((size for size, _ in segments), default=0)
        return [span for size, span in segments if size >= self.min_share * max_size]


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each of ``pages`` (page_id, url, html).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty or boilerplate-only HTML yields an empty string. Malformed markup is
    parsed on a best-effort basis in linear time. Rows are processed independently, regardless of
    id, and other columns are ignored.
    """

    def extract(column):
        raw_pages = column.cast("large_binary").fill_null(b"").to_pylist()
        return {
            "text": [
                config.main_text(page.decode(errors="replace")) for page in raw_pages
            ]
        }

    return map_texts(
        pages.select("page_id", "url", "html"), extract, "text string", "html"
    )


@dataclass(slots=True)
class _Line:
    text: str = ""
    link_chars: int = 0
    scope: int = _IN_PAGE
    is_headline: bool = False

    def weight(self) -> int:
        return max(
            len(self.text) - (0 if self.scope == _IN_ARTICLE else self.link_chars), 0
        )


@dataclass(slots=True)
class _Element:
    """An open element, with a snapshot of the parser's counters at its start tag."""

    tag: str
    is_furniture: bool
    lines: int
    chars: int
    headlines: int
    mains: int


class _BoilerplateStripper:
    """Parse a page into ``lines``, removing boilerplate."""

    _ARTICLE_GAP = 8

    def __init__(self, page: str):
        self.lines: list[_Line] = []
        self._open: list[_Element] = []
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._chars = self._headlines = self._mains = self._muted = 0
        self._furniture: list[tuple[int, int, int]] = []
        position = 0
        for match in _MARKUP.finditer(page):
            self._add_text(page[position : match.start()])
            position = match.end()
            if match[2]:
                self._end_tag(match[3].lower())
            elif match[3]:
                self._start_tag(match[3].lower(), match[4])
        self._add_text(page[position:])
        self._end_line()
        while self._open:
            self._close()
        self._remove_furniture()

    def _add_text(self, source: str) -> None:
        if source and not self._muted:
            text = (
                html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", source))
                if "&" in source
                else source
            )
            self._pieces.append(text)
            if self._depths["a"]:
                # Allow for the separators around a link, such as those between menu entries.
                self._link_chars += len(text.strip()) + 3

    def _scope(self) -> int:
        if self._depths["article"]:
            return _IN_ARTICLE
        return _IN_MAIN if self._depths["main"] else _IN_PAGE

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                _Line(text, self._link_chars, self._scope(), self._depths["h1"] > 0)
            )
            self._chars += len(text)
        self._pieces, self._link_chars = [], 0

    def _add_gap(self, element: _Element) -> None:
        """Add blank lines at a container boundary.

        Boilerplate and containers inside an article are skipped so they never split the text.
        """
        if (
            element.tag in _CONTAINER_TAGS
            and not element.is_furniture
            and not self._depths["article"]
        ):
            self.lines += [_Line()] * (
                self._ARTICLE_GAP if element.tag in _ARTICLE_TAGS else 1
            )

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br" and self._depths["p"]:
                self._end_tag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open and self._open[-1].tag == tag:
            self._close()
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and attributes.endswith("/")
            and tag != "a"
        ):
            return
        element = _Element(
            tag,
            self._is_furniture(tag, attributes),
            len(self.lines),
            self._chars,
            self._headlines,
            self._mains,
        )
        self._add_gap(element)
        self._open.append(element)
        self._depths[tag] += 1
        self._headlines += tag == "h1"
        self._mains += tag == "main"
        self._muted += element.is_furniture and tag not in _BLOCK_TAGS

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            # A misnested inline end tag must not close the blocks opened inside that element.
            is_misnested = tag not in _BLOCK_TAGS and self._open[-1].tag in _BLOCK_TAGS
            if is_misnested and not self._muted:
                break
            self._close()

    def _close(self) -> None:
        element = self._open.pop()
        self._depths[element.tag] -= 1
        if element.is_furniture and element.tag not in _BLOCK_TAGS:
            self._muted -= 1
        elif element.is_furniture and self._mains == element.mains:
            may_be_wrapper = (
                self._headlines > element.headlines
                and element.tag in _CONTAINER_TAGS | {"form"}
            )
            wrapped_chars = self._chars - element.chars if may_be_wrapper else 0
            self._furniture.append((element.lines, len(self.lines), wrapped_chars))
        self._add_gap(element)

    def _is_furniture(self, tag: str, attributes: str) -> bool:
        # A header inside an article contains its headline, so it is not boilerplate.
        exempt = {"header"} if self._depths["article"] else set()
        if tag in _CONTROL_TAGS or tag in _BOILERPLATE_TAGS and tag not in exempt:
            return True
        for name, value in (
            _ATTRIBUTE.findall(attributes) if tag not in ("html", "body") else ()
        ):
            name = name.lower()
            if name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
                return True
            if name in ("class", "id", "role"):
                words = {
                    part.lower()
                    for part in _NAME_PART.findall(_MODIFIER_CLASS.sub("", value))
                }
                if (words & _BOILERPLATE_NAMES) - exempt and not self._names_content(
                    tag, name
                ):
                    return True
        return False

    def _names_content(self, tag: str, attribute: str) -> bool:
        """Return whether the attribute describes content rather than page layout.

        Heading ids repeat the heading text, and classes in code blocks are for syntax highlighting.
        """
        in_heading = tag in _HEADING_TAGS or any(
            self._depths[heading] for heading in _HEADING_TAGS
        )
        return (
            attribute == "id"
            and in_heading
            or self._depths["pre"] + self._depths["code"] > 0
        )

    def _remove_furniture(self) -> None:
        """Remove boilerplate lines.

        An element containing the headline and most of the text is a layout wrapper, and is kept
        regardless of its name.
        """
        depth_deltas = [0] * (len(self.lines) + 1)
        for start, end, wrapped_chars in self._furniture:
            if 2 * wrapped_chars <= self._chars:
                depth_deltas[start] += 1
                depth_deltas[end] -= 1
        self.lines = [
            line
            for line, depth in zip(self.lines, accumulate(depth_deltas))
            if not depth
        ]
