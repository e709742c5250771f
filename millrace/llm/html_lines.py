"""Convert events from the standard library's HTML parser into lines of text, without building a DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from html.parser import HTMLParser

# Elements that hold a single text block, and containers that group those blocks.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote figcaption caption address summary th".split()
)
CONTAINER_TAGS = frozenset(
    "body main article section div td center form header footer nav aside dialog menu".split()
)
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | CONTAINER_TAGS
    | frozenset("ul ol dl table tr figure details fieldset hgroup hr".split())
)
# Elements without an end tag, and elements whose text is not rendered as prose.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas audio video button select datalist textarea".split()
)

# Tags and role, class or id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("nav aside footer form dialog menu".split())
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo".split()
)
HEADER_WORDS = frozenset("header masthead topbar".split())
COMMENT_WORDS = frozenset(
    "comment comments commentlist reply replies respond responses disqus".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar search banner footer "
    "contentinfo copyright sidebar aside complementary widget related recommended share sharing social cookie cookies "
    "consent gdpr notice alert alertdialog popup modal dialog newsletter subscribe signup login".split()
)
# Keywords that are web development jargon and would not appear in an id derived from a heading.
JARGON_WORDS = frozenset(
    "ad ads adsbygoogle commentlist disqus footer nav navbar sidebar topbar".split()
)
# Even a paragraph counts as a menu if it has this many links and no words outside them.
MIN_LINK_ROW_LINKS = 3
_ROLE_KEYWORDS = HEADER_WORDS | COMMENT_WORDS | BOILERPLATE_WORDS
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "a": ("a",),
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-social" describe an article rather than identify a page region.
_STATE_CLASS = re.compile(
    r"\b(?:(?:has|with|no|tag|category)-\S+|comments-(?:open|closed|enabled|disabled))"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. No valid code point needs more than seven.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class ElementRole(Enum):
    """The semantic role of an element, as indicated by its markup."""

    UNMARKED = auto()
    MAIN = auto()
    ARTICLE = auto()
    HEADER = auto()
    COMMENTS = auto()
    FURNITURE = auto()


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with its nearest enclosing container (``box``) and its line range ``[first, stop)``.

    ``is_doubtful`` flags an ambiguous role: one inferred from a word in a longer id, which may just repeat a heading.
    """

    tag: str
    classes: str
    depth: int
    box: "Element | None"
    first: int
    stop: int = 0
    role: ElementRole = ElementRole.UNMARKED
    is_doubtful: bool = False
    is_silent: bool = False


@dataclass(slots=True)
class Line:
    """One block's ``text``, the number of ``tags`` since the previous line, and the number of ``linked`` characters.

    ``is_link_row`` is true if the line consists of several links with only separators between them.
    """

    text: str
    tags: int
    linked: int
    is_link_row: bool
    box: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into lines and non-empty block elements. Elements are in post-order, with the root last."""
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.elements: list[Element] = []
        self._open: list[Element] = []
        self._boxes = [Element("body", "", -1, None, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._links = self._linked = self._silent = 0
        self._after_break = self._has_own_words = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
        while self._open and self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_last()
        if not self._silent and (
            tag in BLOCK_TAGS or tag == "br" and self._after_break
        ):
            self._end_line()
        self._tags += 1
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in VOID_TAGS:
            self._start(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._open_tags["a"]:
                self._linked += len(" ".join(data.split()))
            elif not self._has_own_words:
                self._has_own_words = any(map(str.isalnum, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The standard parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_last()
        self._end_line()
        self._boxes[0].stop = len(self.lines)
        self.elements.append(self._boxes[0])

    def _start(self, tag: str, attrs: dict[str, str]) -> None:
        tokens = {tag}
        id_tokens = set()
        is_ignored = tag in IGNORED_TAGS
        if attrs and tag not in ("html", "body", "main"):
            tokens |= _tokenize_names(
                f"{attrs.get('class', '')} {attrs.get('role', '')}"
            )
            # A heading's id repeats its text and does not indicate its role.
            id_tokens = (
                set() if tag in PARAGRAPH_TAGS else _tokenize_names(attrs.get("id", ""))
            )
            is_hidden = "hidden" in attrs or bool(
                _HIDDEN_STYLE.search(attrs.get("style", ""))
            )
            is_decoration_or_ad = _is_decoration(attrs) or not ADVERT_WORDS.isdisjoint(
                tokens | id_tokens
            )
            is_ignored |= is_hidden or is_decoration_or_ad and tag not in BLOCK_TAGS
        if tag == "a" and "href" not in attrs and not is_ignored:
            return
        element = Element(
            tag,
            attrs.get("class", ""),
            len(self._open),
            self._boxes[-1],
            len(self.lines),
        )
        element.is_silent = is_ignored
        if tag in BLOCK_TAGS:
            element.role = self._role(tag, attrs, tokens | id_tokens)
            may_be_heading_slug = bool(
                id_tokens - _ROLE_KEYWORDS
            ) and JARGON_WORDS.isdisjoint(id_tokens)
            element.is_doubtful = (
                may_be_heading_slug
                and element.role is not self._role(tag, attrs, tokens)
            )
        if tag in CONTAINER_TAGS:
            self._boxes.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._silent += is_ignored
        self._links += tag == "a" and not self._silent

    def _role(self, tag: str, attrs: dict[str, str], tokens: set[str]) -> ElementRole:
        in_article = self._open_tags["article"]
        belongs_to_article = (
            in_article
            or self._open_tags["main"]
            or tokens & {"article", "entry", "post"}
        )
        if (
            tokens & HEADER_WORDS
            and not belongs_to_article
            or attrs.get("role") == "banner"
        ):
            return ElementRole.HEADER
        if tokens & COMMENT_WORDS:
            return ElementRole.COMMENTS
        if (
            tag in BOILERPLATE_TAGS
            or tokens & BOILERPLATE_WORDS
            or in_article
            and _is_decoration(attrs)
        ):
            return ElementRole.FURNITURE
        if "article" in (tag, attrs.get("role")):
            return ElementRole.ARTICLE
        return (
            ElementRole.MAIN
            if "main" in (tag, attrs.get("role"))
            else ElementRole.UNMARKED
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its unclosed descendants. Unmatched end tags are ignored."""
        while self._open_tags[tag] and self._close_last().tag != tag:
            pass

    def _close_last(self) -> Element:
        element = self._open.pop()
        if element.tag in BLOCK_TAGS and not self._silent:
            self._end_line()
            element.stop = len(self.lines)
            if element.stop > element.first:
                self.elements.append(element)
        if element is self._boxes[-1]:
            self._boxes.pop()
        self._open_tags[element.tag] -= 1
        self._silent -= element.is_silent
        return element

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                is_link_row = (
                    self._links >= MIN_LINK_ROW_LINKS and not self._has_own_words
                )
                self.lines.append(
                    Line(
                        text,
                        self._tags,
                        min(self._linked, len(text)),
                        is_link_row,
                        self._boxes[-1],
                    )
                )
                self._tags = 0
            self._pieces, self._linked, self._has_own_words = [], 0, False
        self._links = 0


def _tokenize_names(names: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", names))}


def _is_decoration(attrs: dict[str, str]) -> bool:
    """Check for ``aria-hidden``, which marks icons and pull quotes but can also cover an article behind a dialog."""
    return attrs.get("aria-hidden") == "true"
