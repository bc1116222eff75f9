"""Parse an HTML page into a sequence of tokens, each identified by its DOM path from the root."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from enum import IntEnum
from itertools import zip_longest
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Every alternative also terminates at end of input, so malformed markup is still parsed in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      |(script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
      |(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Eight digits already exceed the maximum Unicode code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_IDENTITY_ATTRIBUTE_PATTERN = re.compile(r"(?:class|id|role|hidden|style)\b")

# Tags grouped by layout. All other tags are treated as inline.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption address".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main header hgroup center details summary table caption thead tbody tfoot tr td th".split()
)
_CONTENT_TAGS = ("article", "main")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
# Maps a start tag to the open tags it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav menu aside footer form button select label dialog svg template object".split()
)
_BOILERPLATE_WORD_PATTERN = re.compile(
    r"ads?|ad(?:vert\w*|sense|slot|box)|sponsor\w*|promo\w*|banner"
    r"|nav|navbar|navigation|menu|breadcrumbs?|pager|pagination|masthead|topbar"
    r"|foot|footer|contentinfo|copyright|side|sidebar|aside|complementary|related|share|sharing|social"
    r"|notices?|cookies?|consent|gdpr|alert|popup|modal|newsletter|subscribe|signup|login|search"
    r"|comments?|reply|replies|discussion"
)
# Classes that encode page-specific state or ids rather than an element's role in the layout.
_VOLATILE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|is|tag|category)-\S*|\S*?[-_]\d{3,}+(?!\S))"
)
# Auto-generated names such as "x7ad3", whose letters should not be matched as keywords.
_GENERATED_NAME_PATTERN = re.compile(r"\b[a-zA-Z]*+\d++[a-zA-Z]\w*")
_MIN_MENU_LINKS = 3
_MIN_MENU_LINK_DENSITY = 0.85
_MAX_NUMBERED_SIBLINGS = 12


class TokenKind(IntEnum):
    """Token type. Start tags are ``PLAIN`` or above; a ``RECORD`` has several distinct kinds of child element.

    An ``ARTICLE`` is an ``<article>`` or ``<main>`` element, or the direct parent of an ``<h1>``.
    """

    TEXT = 0
    END = 1
    PLAIN = 2
    RECORD = 3
    ARTICLE = 4


class _ElementIdentity(NamedTuple):
    """An element's class, id and role as a ``signature`` and ``words``; ``telling`` is set if they are distinctive."""

    signature: str = ""
    words: Sequence[str] = ()
    telling: bool = False
    hidden: bool = False


_EMPTY_IDENTITY = _ElementIdentity()


@dataclass(eq=False)
class Element:
    """A block-level element. Its ``token`` is a hash of its tag and signature and those of all its ancestors."""

    tag: str
    token: int
    parent: "Element | None" = field(default=None, repr=False)
    depth: int = 0
    furniture: bool = False
    header: bool = False
    headed: bool = False
    holds_headline: bool = False
    holds_content: bool = False
    child_tokens: set[int] = field(default_factory=set)
    unnamed_children: int = 0
    open_namesakes: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0

    @property
    def kind(self) -> TokenKind:
        """The token kind of the element's start tag."""
        if self.tag in _CONTENT_TAGS or self.headed:
            return TokenKind.ARTICLE
        return (
            TokenKind.RECORD
            if len(self.child_tokens) > 1 and self.tag != "tr"
            else TokenKind.PLAIN
        )


@dataclass(eq=False)
class Block:
    """The text between two block-level tags, with entities decoded and whitespace collapsed."""

    text: str
    token: int
    element: Element
    prose: int


class Page:
    """A parsed page's ``elements`` (parents first), text ``blocks`` and ``tokens``, all in document order.

    Accepts any string: unmatched end tags are ignored, and unclosed elements are closed at end of input.
    """

    def __init__(self, source: str):
        self.root = self._open = Element("body", 0)
        self.elements = []
        self.blocks = []
        self.tokens = []
        self._open_tags = defaultdict(int)
        self._pieces = []
        self._in_link = False
        self._link_chars = 0
        parts = _MARKUP_PATTERN.split(source)
        for text, closing, tag, attributes in zip_longest(
            parts[0::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._read_text(text)
            if closing:
                self._read_end_tag(tag.lower())
            elif tag:
                self._read_start_tag(tag.lower(), attributes)
        while self._open is not self.root:
            self._close()
        self._end_block()
        self._settle_furniture()

    def content(self) -> Iterator[Block]:
        """Yield the blocks not marked as boilerplate. Within an article header, only the headline is kept."""
        for block in self.blocks:
            element = block.element
            if not element.furniture and (not element.header or element.tag == "h1"):
                yield block

    def _read_text(self, text: str) -> None:
        self._pieces.append(_decode_entities(text) if "&" in text else text)
        if self._in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def _read_start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            self._pieces.append(" " if tag in ("br", "hr") else "")
            return
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            self._open.links += self._in_link
        has_identity = attributes and _IDENTITY_ATTRIBUTE_PATTERN.search(
            attributes.lower()
        )
        signature, words, is_distinctive, is_hidden = (
            _parse_identity(attributes) if has_identity else _EMPTY_IDENTITY
        )
        is_inline = tag not in PARAGRAPH_TAGS and tag not in _CONTAINER_TAGS
        is_boilerplate = is_hidden or tag in _BOILERPLATE_TAGS
        if words and not (is_inline and self._open_tags["pre"]):
            is_boilerplate |= any(map(_BOILERPLATE_WORD_PATTERN.fullmatch, words))
        if is_inline and not is_boilerplate:
            self._open.open_namesakes += tag == self._open.tag
            return

        while (
            self._open.tag in _IMPLIED_END_TAGS.get(tag, ())
            or self._open.tag == "p"
            and not is_inline
        ):
            self._close()
        self._end_block()
        parent = self._open
        if not is_distinctive and tag in ("div", "section", "td"):
            parent.unnamed_children += 1
            signature += str(min(parent.unnamed_children, _MAX_NUMBERED_SIBLINGS))
        # Text blocks never contain a newline, so the separator keeps tag tokens distinct from text tokens.
        token = _hash_token(f"{tag}\n{signature.strip()}", parent.token)
        is_header = tag == "header" or "header" in words and tag not in PARAGRAPH_TAGS
        self._open = Element(
            tag, token, parent, parent.depth + 1, is_boilerplate, is_header
        )
        self._open_tags[tag] += 1
        self.elements.append(self._open)
        self.tokens.append(token)

    def _read_end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag == self._open.tag and self._open.open_namesakes:
            self._open.open_namesakes -= 1
        elif self._open_tags[tag]:
            while self._close().tag != tag:
                pass
        elif tag in PARAGRAPH_TAGS or tag == "br":
            self._pieces.append(" ")

    def _close(self) -> Element:
        self._end_block()
        element, parent = self._open, self._open.parent
        self._open = parent
        self._open_tags[element.tag] -= 1
        self.tokens.append(end_token(element.token))

        is_menu = (
            element.links >= _MIN_MENU_LINKS
            and element.link_chars >= _MIN_MENU_LINK_DENSITY * element.chars
        )
        element.furniture |= is_menu
        element.holds_headline |= element.tag == "h1"
        element.holds_content |= (
            element.tag == "main" or element.tag == "article" and element.holds_headline
        )
        parent.headed |= element.tag == "h1"
        parent.holds_headline |= element.holds_headline
        parent.holds_content |= element.holds_content
        parent.child_tokens.add(element.token)
        if not element.furniture:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
        return element

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := _collapse_whitespace("".join(self._pieces)):
            element = self._open
            link_chars = min(self._link_chars, len(text))
            element.chars += len(text)
            element.link_chars += link_chars
            self.blocks.append(
                Block(
                    text,
                    _hash_token(text, element.token),
                    element,
                    len(text) - link_chars,
                )
            )
            self.tokens.append(self.blocks[-1].token)
        self._pieces, self._link_chars = [], 0

    def _settle_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, exempting content wrappers and headers inside an article."""
        article_elements = set()
        page_chars = sum(len(block.text) for block in self.blocks)
        for element in self.elements:
            parent = element.parent
            if element.tag in _CONTENT_TAGS or parent in article_elements:
                article_elements.add(element)
            is_main_body = (
                element.holds_headline
                and 2 * element.chars > page_chars
                and not element.header
            )
            is_wrapper = (
                element.holds_content or is_main_body
            ) and element.tag not in ("aside", "nav", "footer")
            element.header = (element.header or parent.header) and not is_wrapper
            is_boilerplate = (
                element.furniture or element.header and element not in article_elements
            )
            element.furniture = parent.furniture or is_boilerplate and not is_wrapper


def end_token(start_token: int) -> int:
    """Return the end-tag token for a start-tag token."""
    return ~start_token


def _hash_token(value: str, parent_token: int) -> int:
    return xxh3_64_intdigest(value.encode(), parent_token) >> 1


def _decode_entities(text: str) -> str:
    """Decode character references. Overlong numeric ones are truncated first, since Python rejects some of them."""
    return html.unescape(
        _LONG_CHAR_REF_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


def _collapse_whitespace(text: str) -> str:
    # The fast path is safe because the space is the only printable whitespace character.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _parse_identity(attributes: str) -> _ElementIdentity:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = _VOLATILE_CLASS_PATTERN.sub("", values.get("class", "")).split()
    base_id, num_digit_runs = re.subn(r"\d+", "", values.get("id", ""))
    signature = " ".join([*classes, base_id, values.get("role", "")])
    words = [
        word.lower()
        for word in re.findall(
            r"[A-Z]?[a-z]+|[A-Z]+", _GENERATED_NAME_PATTERN.sub("", signature)
        )
    ]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return _ElementIdentity(
        signature, words, bool(classes or base_id and not num_digit_runs), is_hidden
    )
