"""Parse HTML into text lines with tag and character counts, using the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from quadrille.runtime import register_module_by_value

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Container tags group paragraphs. Block tags, which include the containers, end the current line.
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend li menu ol p "
        "pre summary table tbody tfoot th thead tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Skipped tags contain no prose. Boilerplate tags hold navigation and other content surrounding an article.
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
# Maps each start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class, id and role attributes that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    byline comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    disqus foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Name prefixes that describe a state or topic rather than a page component, e.g. "has-sidebar" and "tag-social".
MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the half-open range of lines it spans.

    ``furniture`` is the tag or attribute keyword that marks the element or an ancestor as boilerplate, if any.
    ``container`` is the nearest ancestor that groups paragraphs.
    """

    tag: str
    style: str = ""
    container: Element | None = None
    furniture: str = ""
    unread: bool = False
    in_link: bool = False
    in_heading: bool = False
    start: int = 0
    stop: int = 0


@dataclass(slots=True)
class Line:
    """A block of text, with its tag count since the previous line and its non-link character count."""

    text: str
    n_tags: int
    n_plain: int
    container: Element
    furniture: str
    is_heading: bool


def parse_lines(html: str) -> list[Line]:
    """Return a page's non-empty lines in order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    # Browsers treat unknown marked sections as comments, while some versions of the parser raise an error.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [Element("html")]
        self._n_open = Counter()
        self._parts = []
        self._n_tags = 0
        self._n_plain = 0
        self._holder = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while (
                self._open[-1].tag == "p"
                and tag != "br"
                or self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
        self._n_tags += 1
        if tag not in VOID_TAGS:
            self._open.append(
                _create_child_element(self._open[-1], tag, dict(attrs), len(self.lines))
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        self._n_tags += 1
        if self._n_open[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unread:
            self._parts.append(data)
            if n_chars := len(data.strip()):
                self._holder = self._holder or element
                self._n_plain += 0 if element.in_link else n_chars

    def close(self) -> None:
        super().close()
        while self._open:
            self._pop()

    def _pop(self) -> Element:
        if self._open[-1].tag in BLOCK_TAGS:
            self._end_line()
        element = self._open.pop()
        element.stop = len(self.lines)
        self._n_open[element.tag] -= 1
        return element

    def _end_line(self) -> None:
        if self._open[-1].unread:
            return
        if element := self._holder:
            text = " ".join("".join(self._parts).split())
            n_plain = min(self._n_plain, len(text))
            container = _nearest_container(element)
            self.lines.append(
                Line(
                    text,
                    self._n_tags,
                    n_plain,
                    container,
                    element.furniture,
                    element.in_heading,
                )
            )
            self._n_tags = 0
        self._parts, self._n_plain, self._holder = [], 0, None


def _nearest_container(element: Element) -> Element:
    return element if element.tag in CONTAINER_TAGS else element.container


def _create_child_element(
    parent: Element, tag: str, attrs: dict[str, str | None], start_line: int
) -> Element:
    own_reason = (
        tag
        if tag in BOILERPLATE_TAGS
        else (
            _find_boilerplate_name(attrs)
            if attrs and tag not in ("html", "body")
            else ""
        )
    )
    boilerplate_reason = (
        own_reason
        if parent.furniture in ("", "form", "header") and own_reason
        else parent.furniture
    )
    # Reset for main content, since sites may wrap the whole page in a form or in a layout named after its sidebar.
    if (
        tag == "main"
        or attrs.get("role") == "main"
        or tag == "article"
        and boilerplate_reason == "form"
    ):
        boilerplate_reason = ""
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
    return Element(
        tag,
        attrs.get("class") or "",
        _nearest_container(parent),
        boilerplate_reason,
        unread=bool(
            parent.unread
            or tag in SKIPPED_TAGS
            or is_hidden
            or own_reason
            and tag not in BLOCK_TAGS
        ),
        in_link=parent.in_link and tag != "p" or tag == "a" and "href" in attrs,
        in_heading=parent.in_heading and tag not in BLOCK_TAGS or tag in HEADING_TAGS,
        start=start_line,
    )


def _find_boilerplate_name(attrs: dict[str, str | None]) -> str:
    for name in " ".join(
        attrs.get(key) or "" for key in ("role", "id", "class")
    ).split():
        tokens = [token.lower() for token in NAME_TOKEN_PATTERN.findall(name)]
        if tokens and tokens[0] not in MODIFIER_KEYWORDS:
            for token in tokens:
                if token in BOILERPLATE_KEYWORDS:
                    return token
    return ""


register_module_by_value(__name__)
