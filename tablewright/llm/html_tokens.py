"""HTML tokenization into the opening and closing tags of block elements and the text between them.

A token's *role* is a hash of its path from the root, so the same tag or text at two paths yields distinct tokens.
Layout boxes with no class or id are distinguished by sibling position. Malformed markup is repaired much as a
browser would, and every element is closed.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

ROOT_ROLE = 0
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_CONTAINER_TAGS = frozenset("article center div main section td".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form header hgroup
    li menu nav ol p pre summary table th tr ul""".split()
    )
)
_VOID_AND_ROOT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps each start tag to the open blocks that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header iframe label menu nav noscript object select svg template
    video""".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply search
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_WRAPPER_SHARE = 0.7

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes such as "has-sidebar" or "tag-social" describe the content, not the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile("(?<=&#)0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block element. ``holder`` is the nearest container and ``article`` the outermost article, including itself.

    ``start`` and ``end`` are the token positions of its tags. A layout *box* is a ``div``, table, row or cell with no
    class or id, and ``boxes`` counts the child boxes. ``is_furniture`` marks boilerplate.
    """

    tag: str
    role: int
    parent: Element | None
    is_furniture: bool
    is_box: bool
    start: int
    end: int = 0
    boxes: int = 0
    holder: Element | None = None
    article: Element | None = None


class Token(NamedTuple):
    """A tag of ``element``, or ``text`` directly inside it. ``prose`` is the number of characters outside links."""

    role: int
    element: Element
    text: str = ""
    prose: int = 0

    @property
    def holder(self) -> Element:
        """The text's container. A ``div`` box that directly contains text counts as a paragraph, not a container."""
        is_paragraph = self.element.is_box and self.element.tag == "div"
        return (self.element.parent if is_paragraph else self.element).holder


class _OpenElement(NamedTuple):
    tag: str
    block: Element
    is_furniture: bool
    is_link: bool


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, decoding character references and collapsing whitespace in its text."""
    tokens = _parse(html, frozenset())
    wrapper_roles = _find_mislabelled_wrappers(tokens)
    return _parse(html, wrapper_roles) if wrapper_roles else tokens


def _find_mislabelled_wrappers(tokens: list[Token]) -> frozenset[int]:
    """Return the roles of apparent boilerplate that wraps the headline and most text, such as a page-wide form."""
    headline = next(
        (token.element for token in reversed(tokens) if token.element.tag == "h1"), None
    )
    if headline is None or not headline.is_furniture:
        return frozenset()
    text_offsets = list(accumulate((len(token.text) for token in tokens), initial=0))
    wrapper_roles, element = set(), headline
    while (element := element.parent).is_furniture:
        has_most_text = (
            text_offsets[element.end] - text_offsets[element.start]
            >= _WRAPPER_SHARE * text_offsets[-1]
        )
        if has_most_text and element.tag in ("div", "form", "section"):
            wrapper_roles.add(element.role)
    return frozenset(wrapper_roles)


def _parse(html: str, wrapper_roles: frozenset[int]) -> list[Token]:
    parser, position = _PageParser(wrapper_roles), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[position:])
    parser.close("")
    return parser.tokens


class _PageParser:
    def __init__(self, wrapper_roles: frozenset[int]):
        self._wrappers = wrapper_roles
        root = Element("", ROOT_ROLE, None, False, False, 0)
        root.holder = root
        self.tokens = [Token(ROOT_ROLE, root)]
        self._stack = [_OpenElement("", root, False, False)]
        self._open_tags = Counter([""])
        self._pieces: list[str] = []
        self._linked = 0

    def add_text(self, raw: str) -> None:
        current = self._stack[-1]
        if current.is_furniture == current.block.is_furniture:
            text = unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub(r"\1", raw) if "&#" in raw else raw
            )
            self._pieces.append(text)
            self._linked += len(text) if current.is_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
            while self._stack[-1].block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._stack[-1].block.tag)
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_text()
        if tag in _VOID_AND_ROOT_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        _, block, is_boilerplate, is_link = self._stack[-1]
        keywords, is_hidden = _parse_attributes(attributes)
        boilerplate_markers = (_BOILERPLATE_KEYWORDS & keywords) | (
            _BOILERPLATE_TAGS & {tag}
        )
        if block.article:
            boilerplate_markers -= {"header"}
        is_boilerplate = is_hidden or (
            tag != "main" and (is_boilerplate or bool(boilerplate_markers))
        )
        if tag in _BLOCK_TAGS:
            block = self._start_block(tag, keywords, block, is_boilerplate)
            is_boilerplate = block.is_furniture
        self._stack.append(
            _OpenElement(
                tag,
                block,
                is_boilerplate,
                is_link or (tag == "a" and "href" in attributes.lower()),
            )
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if there is one, and all elements within it."""
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            current_tag, block, _, _ = self._stack[-1]
            if current_tag == block.tag:
                self._end_text()
                block.end = len(self.tokens)
                self.tokens.append(Token(~block.role, block))
            self._open_tags[self._stack.pop().tag] -= 1

    def _start_block(
        self, tag: str, keywords: frozenset[str], parent: Element, is_boilerplate: bool
    ) -> Element:
        is_box = not keywords and tag in ("div", "table", "tr", "td")
        parent.boxes += is_box
        role = _hash_role(
            parent.role,
            f"<{tag} {parent.boxes if is_box else ' '.join(sorted(keywords))}",
        )
        block = Element(
            tag,
            role,
            parent,
            is_boilerplate and role not in self._wrappers,
            is_box,
            len(self.tokens),
        )
        block.holder = block if tag in _CONTAINER_TAGS else parent.holder
        block.article = parent.article or (block if tag == "article" else None)
        self.tokens.append(Token(role, block))
        return block

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._stack[-1].block
            prose_length = 0 if block.is_furniture else max(len(text) - self._linked, 0)
            self.tokens.append(
                Token(_hash_role(block.role, f" {text}"), block, text, prose_length)
            )
        self._pieces, self._linked = [], 0


def _hash_role(parent_role: int, name: str) -> int:
    return xxh3_64_intdigest(name.encode(), parent_role) >> 1


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id and role attributes, and whether the element is hidden."""
    if not attributes:
        return frozenset(), False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = (
        "hidden" in values
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", "").lower()) is not None
    )
    return (
        frozenset(word.lower() for word in _NAME_WORD_PATTERN.findall(names)),
        is_hidden,
    )
