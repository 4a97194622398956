"""Extract the text lines of an HTML page and classify each by its markup as boilerplate, article or neither."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, islice

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\b[^>]*+>|\Z))
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |<[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tag categories: block (ends a line), void (has no content), non-text (not rendered as text) and boilerplate.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that indicate boilerplate or an article, and prefixes of names that only describe state.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus feedback foot footer gdpr header login masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination paywall popup promo rail recommended related replies reply respond "
    "responses share sharing side sidebar signup social sponsor sponsored subscribe teaser teasers toolbar topbar "
    "widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
# Browsers flatten markup that is nested deeper than this.
_MAX_NESTING_DEPTH = 512


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning line numbers ``first`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    parent: Element | None
    first: int
    stop: int = 0
    block: Element | None = None
    unseen: bool = False
    link: bool = False
    furniture: bool = False
    names: frozenset[str] = frozenset()

    def ancestry(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent

    def holds(self, line: Line) -> bool:
        return self.first <= line.number < self.stop


@dataclass(eq=False, slots=True)
class Line:
    """The text of one block, with character references decoded and whitespace collapsed to single spaces."""

    number: int
    text: str
    block: Element
    mostly_links: bool
    furniture: bool = False
    in_article: bool = False


def extract_visible_lines(html: str | None) -> list[Line]:
    """Return all visible lines in document order, handling unclosed and unmatched tags as browsers do."""
    elements, lines = _read(html or "")
    _mark_boilerplate(elements, lines)
    _mark_article(elements, lines)
    return lines


def _read(html: str) -> tuple[list[Element], list[Line]]:
    current = root = Element("", None, 0)
    root.block = root
    elements, lines, text_buffer, link_buffer, open_tags = [root], [], [], [], Counter()

    def flush_line() -> None:
        if text := " ".join("".join(text_buffer).split()):
            mostly_links = bool(link_buffer) and len(
                "".join("".join(link_buffer).split())
            ) > 0.7 * (len(text) - text.count(" "))
            lines.append(Line(len(lines), text, current.block, mostly_links))
        text_buffer.clear()
        link_buffer.clear()

    def close_element(tag: str) -> None:
        nonlocal current
        while True:
            closed = current
            if text_buffer and closed.block is closed:
                flush_line()
            closed.stop, current = len(lines), closed.parent
            open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    parts = iter(
        [*_MARKUP_PATTERN.split(html.removeprefix("\ufeff")), None, None, None, None]
    )
    for text, _, closing, tag, attributes in zip(parts, parts, parts, parts, parts):
        if text and not current.unseen:
            text_buffer.append(_decode_entities(text))
            if current.link:
                link_buffer.append(text_buffer[-1])
        if not tag:
            continue
        tag = tag.lower()
        if text_buffer and tag in _BLOCK_TAGS and not current.unseen:
            flush_line()
        if closing:
            if open_tags[tag] and tag not in ("body", "html"):
                close_element(tag)
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            while tag in _BLOCK_TAGS and (
                current.block.tag == "p"
                or current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                close_element(current.block.tag)
            if element := _open_element(tag, attributes, current, len(lines)):
                elements.append(current := element)
                open_tags[tag] += 1
    close_element("")
    return elements, lines


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python refuses to convert numeric references with thousands of digits, so treat them as invalid characters.
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))


def _open_element(
    tag: str, attributes: str, parent: Element, first_line: int
) -> Element | None:
    """Create the element for a start tag. Bare formatting tags return None, so misnesting them cannot close a block."""
    if not attributes and tag in ("b", "i", "u", "em", "strong", "font", "head"):
        return None
    element = Element(
        tag,
        parent,
        first_line,
        0,
        parent.block,
        parent.unseen or tag in _NON_TEXT_TAGS,
        parent.link or tag == "a",
    )
    if attributes and not (
        attributes.startswith(" href=") and attributes.count(" ") == 1
    ):
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        ):
            element.unseen = element.unseen or tag not in ("html", "body")
        names = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
        ).split()
        parts = (
            part
            for name in names
            if not name.startswith(_STATE_PREFIXES)
            for part in _NAME_PART_PATTERN.findall(name)
        )
        element.names = frozenset(map(str.lower, parts))
    has_boilerplate_name = not _BOILERPLATE_WORDS.isdisjoint(element.names)
    if tag in _BLOCK_TAGS:
        element.block, element.furniture = (
            element,
            tag in _BOILERPLATE_TAGS or has_boilerplate_name,
        )
    elif has_boilerplate_name:
        # Keep inline boilerplate that is part of a sentence, but filter it like a link when it is alone on its line.
        element.link = True
    return element


def build_range_sum(
    lines: Sequence[Line], metric: Callable[[Line], int]
) -> Callable[[Element], int]:
    """Return a function that sums ``metric`` over an element's lines in O(1). ``lines`` must cover the whole page."""
    prefix_sums = list(accumulate(map(metric, lines), initial=0))
    return lambda element: prefix_sums[element.stop] - prefix_sums[element.first]


def _with_descendants(
    elements: Sequence[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    matches = set()
    for element in elements:
        if element.parent in matches or predicate(element):
            matches.add(element)
    return matches


def _find_article_wrappers(
    elements: Sequence[Element], lines: Sequence[Line]
) -> set[Element]:
    """Return the elements that clearly contain the article regardless of tag or name, such as a page-wide form."""
    count_chars = build_range_sum(lines, lambda line: len(line.text))
    count_titles = build_range_sum(lines, lambda line: line.block.tag == "h1")
    count_paragraphs = build_range_sum(
        lines, lambda line: line.block.tag == "p" and not line.mostly_links
    )
    wrappers, root = set(), elements[0]

    def contains_main_content(element: Element) -> bool:
        has_page_title = 0 < count_titles(element) == count_titles(
            root
        ) and not _is_header(element)
        has_most_text = count_chars(element) > (
            0.5 if count_titles(element) else 0.95
        ) * count_chars(root)
        return count_paragraphs(element) > 1 and (has_page_title or has_most_text)

    for element in reversed(elements):
        has_content_tag = element.tag in ("main", "body") or (
            element.tag == "article" and count_titles(element)
        )
        if (
            element in wrappers
            or has_content_tag
            or (element.furniture and contains_main_content(element))
        ):
            wrappers.update((element, element.parent))
    return wrappers


def _is_header(element: Element) -> bool:
    return element.tag == "header" or not element.names.isdisjoint(
        ("header", "masthead", "banner")
    )


def _is_article_header(element: Element) -> bool:
    """Return whether the only boilerplate enclosing ``element`` is an article header rather than the site header."""
    ancestors = list(islice(element.ancestry(), _MAX_NESTING_DEPTH))
    headers_only = all(_is_header(node) for node in ancestors if node.furniture)
    article_markers = (
        node.tag in ("article", "main") or node.names & _ARTICLE_WORDS
        for node in ancestors
        if node.tag != "body"
    )
    return headers_only and any(article_markers)


def _mark_boilerplate(elements: Sequence[Element], lines: Sequence[Line]) -> None:
    """Mark the lines inside boilerplate elements, except for headings in an article's own header."""
    for element in _find_article_wrappers(elements, lines) - {None}:
        element.furniture = False
    boilerplate = _with_descendants(elements, lambda element: element.furniture)
    for line in lines:
        line.furniture = line.block in boilerplate and not (
            line.block.tag in HEADING_TAGS and _is_article_header(line.block)
        )


def _mark_article(elements: Sequence[Element], lines: Sequence[Line]) -> None:
    """Mark the lines of the main ``article``. Other articles, even nested ones, are treated as comments or teasers."""
    count_chars = build_range_sum(
        lines, lambda line: 0 if line.furniture or line.mostly_links else len(line.text)
    )
    count_titles = build_range_sum(
        lines, lambda line: line.block.tag == "h1" and not line.furniture
    )
    articles = [element for element in elements if element.tag == "article"]
    main_article = max(
        articles,
        key=lambda article: (count_titles(article) > 0, count_chars(article)),
        default=None,
    )
    if main_article is None or not (
        count_titles(main_article)
        or 2 * count_chars(main_article) > count_chars(elements[0])
    ):
        return
    other_articles = set(articles) - set(main_article.ancestry())
    excluded = (
        _with_descendants(elements, other_articles.__contains__)
        if other_articles
        else set()
    )
    for line in lines:
        line.furniture |= line.block in excluded
        line.in_article = main_article.holds(line) and not line.furniture
