"""Parse an HTML page into blocks of visible text, annotated with their structural context."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit a text block.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert alertdialog aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup recommended related replies reply respond search
    share sharing sidebar signup social subscribe toolbar topbar widget""".split()
)
_ARTICLE_NAME = re.compile(
    r"\b(?:article|entry|main|post|story) (?:body|content|text)\b"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TOPIC_CLASS = re.compile(
    r"\b(?:(?:category|has|no|tag|with)-\S+|comments-(?:closed|open))"
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# No valid code point has this many digits, and thousands of digits exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#(\d{10,})")


@dataclass(eq=False)
class Element:
    """A block-level element spanning the block indices from ``start`` to ``stop`` (exclusive)."""

    tag: str
    start: int
    stop: int = 0
    furniture: bool = False
    header: bool = False
    article: bool = False


@dataclass
class Block:
    """A block of visible text. ``container`` is the parent of the text's element, so sibling paragraphs share it."""

    text: str
    link_density: float
    tag: str
    container: Element


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the page's blocks in order and the elements marked as boilerplate or article. Accepts malformed HTML."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but the standard library parser raises on unknown ones.
    html = html.replace("<![", "<! [")
    parser.feed(
        _OVERLONG_REFERENCE.sub(
            lambda match: f"&#{match[1].lstrip('0')[:9] or 0}", html
        )
    )
    parser.close()
    return parser.blocks, parser.marked


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.marked: list[Element] = []
        self._page = Element("", 0)
        self._elements = [self._page, self._page]
        self._open: list[tuple[str, bool]] = []
        self._depth: Counter[str] = Counter()
        self._silenced = 0
        self._in_link = False
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS and not self._silenced:
            self._end_block()
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        attr_words = (
            _extract_attribute_words(attributes)
            if attributes and tag not in ("html", "body", "main")
            else []
        )
        hints = _BOILERPLATE_WORDS.intersection(
            attr_words
        ) | _BOILERPLATE_TAGS.intersection([tag])
        is_ignored = tag in _IGNORED_TAGS or (
            tag not in ("html", "body") and _is_invisible(attributes)
        )
        if tag in _BLOCK_TAGS:
            is_article = tag in ("article", "main") or attributes.get("role") == "main"
            is_article = is_article or bool(
                attr_words and _ARTICLE_NAME.search(" ".join(attr_words))
            )
            self._elements.append(
                Element(
                    tag,
                    len(self.blocks),
                    0,
                    bool(hints),
                    hints == {"header"},
                    is_article,
                )
            )
        else:
            is_ignored = is_ignored or bool(hints & _ADVERT_WORDS)
        if tag == "a":
            self._in_link = "href" in attributes
        self._open.append((tag, is_ignored))
        self._depth[tag] += 1
        self._silenced += is_ignored

    def handle_endtag(self, tag: str) -> None:
        if self._depth[tag]:
            while self._close_last() != tag:
                pass
        elif tag == "p" and not self._silenced:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._silenced:
            return
        self._parts.append(data)
        if self._in_link:
            self._link_chars += len("".join(data.split()))
        self._after_break = self._after_break and data.isspace()

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_last()
        self._end_block()
        self._page.stop = len(self.blocks)

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a block boundary."""
        if not self._silenced:
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True

    def _close_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            current_tag := self._elements[-1].tag
        ) == "p" or current_tag in tags_to_close:
            self.handle_endtag(current_tag)

    def _close_last(self) -> str:
        tag, is_ignored = self._open.pop()
        if tag in _BLOCK_TAGS:
            if not self._silenced:
                self._end_block()
            element = self._elements.pop()
            element.stop = len(self.blocks)
            if (element.furniture or element.article) and element.stop > element.start:
                self.marked.append(element)
        elif tag == "a":
            self._in_link = False
        self._depth[tag] -= 1
        self._silenced -= is_ignored
        return tag

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, link_density, self._elements[-1].tag, self._elements[-2])
            )
        self._parts, self._link_chars, self._after_break = [], 0, False


def _extract_attribute_words(attributes: dict[str, str]) -> list[str]:
    """Tokenize an element's identifying attributes, skipping modifier classes such as ``has-sidebar``."""
    attr_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return [
        word.lower() for word in _NAME_WORD.findall(_TOPIC_CLASS.sub("", attr_text))
    ]


def _is_invisible(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_INVISIBLE_STYLE.search(attributes["style"]))
    )
