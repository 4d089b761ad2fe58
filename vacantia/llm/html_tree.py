"""A lenient HTML parser that keeps only the tree of block elements and their text.

Parsing is iterative and runs in linear time, regardless of unclosed tags or nesting depth.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML element categories: block-level, void (no content), raw text (no markup) and non-prose.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)

# Open blocks that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    HEADING_TAGS | {"p"}, HEADING_TAGS
)

# Tags and class, id or role tokens that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Classes such as "has-sidebar" or "tag-social" describe the layout or the topic, not the element.
_MODIFIER_CLASS = re.compile(
    r"^(?:tag|category|topic)-|(?:^|[-_])(?:has|with|without|no)[-_]"
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A block element. ``names`` holds its class, id and role tokens. The scorer populates the totals."""

    tag: str
    parent: "Element | None"
    css_class: str = ""
    names: frozenset[str] = frozenset()
    furniture: bool = False
    chars: int = 0
    link_chars: int = 0
    heading_chars: int = 0
    points: float = 0.0
    score: float = 0.0


class Block(NamedTuple):
    """A span of text between two block tags."""

    text: str
    link_chars: int
    owner: Element


class _OpenTag(NamedTuple):
    """An open tag, the block its text belongs to, and whether that text is suppressed or inside a link."""

    tag: str
    block: Element
    silent: bool
    link: bool


def _join_and_normalize(fragments: list[str]) -> str:
    return " ".join("".join(fragments).split())


def _attribute_tokens(attributes: dict[str, str]) -> frozenset[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    non_modifiers = (name for name in names if not _MODIFIER_CLASS.search(name))
    return frozenset(
        word.lower() for name in non_modifiers for word in _NAME_WORD.findall(name)
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_style = _INVISIBLE_STYLE.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_style)
    )


class Page:
    """A parsed page: its ``elements`` (parents first) and its ``blocks`` of visible text in document order."""

    def __init__(self, html: str):
        self.elements = [Element("html", None)]
        self.blocks: list[Block] = []
        self._open = [_OpenTag("", self.elements[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._link_text: list[str] = []

        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not markup["attributes"].endswith("/"):
                end_tag = re.compile(rf"</{tag}\b", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.start() if end_tag else len(html)
            elif tag and tag not in ("html", "head"):
                self._start(tag, markup["attributes"])
        self._add_text(html[position:])
        self._finish_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].silent:
            text = (
                unescape(
                    _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
                if "&" in text
                else text
            )
            self._text.append(text)
            if self._open[-1].link:
                self._link_text.append(text)

    def _finish_block(self) -> None:
        if self._text:
            if text := _join_and_normalize(self._text):
                self.blocks.append(
                    Block(
                        text,
                        len(_join_and_normalize(self._link_text)),
                        self._open[-1].block,
                    )
                )
            self._text, self._link_text = [], []

    def _start(self, tag: str, source: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        if (
            tag in _VOID_TAGS
            or (source.endswith(('"/', "'/", " /")) or source == "/")
            and tag not in _BLOCK_TAGS
        ):
            self._add_text(" " if tag == "br" else "")
            return

        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(source)
        }
        in_code = self._depths["pre"] or self._depths["code"]
        tokens = (
            _attribute_tokens(attributes) if attributes and not in_code else frozenset()
        )
        is_boilerplate = self._is_furniture(tag, tokens)
        _, block, skip_text, in_link = self._open[-1]
        skip_text = (
            skip_text
            or tag in _NON_PROSE_TAGS
            or bool(attributes)
            and tag != "body"
            and _is_hidden(attributes)
        )
        if tag in _BLOCK_TAGS:
            block = Element(
                tag, block, attributes.get("class", ""), tokens, is_boilerplate
            )
            self.elements.append(block)
        elif is_boilerplate and tag != "a":
            skip_text = True
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenTag(
                tag, block, skip_text, in_link or tag == "a" and "href" in attributes
            )
        )

    def _is_furniture(self, tag: str, tokens: frozenset[str]) -> bool:
        markers = tokens & BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
        # Exempt article headers, which contain the headline, and headings, whose ids are derived from their text.
        if self._depths["article"] or tokens & {"article", "entry", "post", "story"}:
            markers -= {"header"}
        return bool(markers) and tag not in HEADING_TAGS and tag not in ("body", "main")

    def _end(self, tag: str) -> None:
        if not self._depths[tag]:
            self._add_text(" " if tag in ("br", "p") else "")
            return
        depth = self._depths[tag][-1]
        if (
            tag in _BLOCK_TAGS
            or self._open[depth].silent
            and self._open[depth].block is not self._open[-1].block
        ):
            self._finish_block()
        elif self._open[depth].block is not self._open[-1].block:
            # An inline end tag does not close a block that was opened inside its element.
            return
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
