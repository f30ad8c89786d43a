"""Parse possibly malformed HTML into text paragraphs in a tree of block elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Tag names grouped by their role in the HTML standard.
_NON_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# The open elements that each start tag implicitly closes. Paragraphs are handled separately.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Unterminated markup matches to the end of the input, which avoids repeated rescanning.
_TAG_BODY = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:({_NON_TEXT_TAGS})(?=[\s/>]){_TAG_BODY}(?<!/)>(.*?)(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    rf"|(/?[a-z][^\s/>]*)({_TAG_BODY})>?"
    r"|!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|[!?/][^>]*>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Block:
    """A block-level element. ``number`` is its index in ``Page.blocks``."""

    number: int
    tag: str
    attributes: dict[str, str]
    parent: "Block | None"


@dataclass
class Paragraph:
    """Whitespace-normalized text between two line breaks, and its innermost enclosing block."""

    block: Block
    text: str
    link_length: int


@dataclass
class Page:
    """The visible content of a page. The first block represents the body."""

    title: str | None = None
    links: list[str] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=lambda: [Block(0, "body", {}, None)])
    paragraphs: list[Paragraph] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse HTML into a ``Page``. Accepts any string and runs in linear time."""
    builder = _PageBuilder()
    parts = _MARKUP.split(source.removeprefix("\ufeff"))
    builder.add_text(parts[0])
    for raw_tag, raw_text, tag, attributes, text in zip(*[iter(parts[1:])] * 5):
        if tag and tag[0] == "/":
            builder.close(tag[1:].lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title" and builder.page.title is None:
            builder.page.title = " ".join(_unescape_html(raw_text).split())
        if text:
            builder.add_text(text)
    builder.end_paragraph()
    return builder.page


class _PageBuilder:
    """Builds a ``Page`` from a stream of tags and text, tracking the open elements."""

    def __init__(self) -> None:
        self.page = Page()
        self.block = self.page.blocks[0]
        self.open_blocks: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.in_link, self.link_length = False, 0
        self.hidden_by, self.hidden_depth = "", 0
        self.hidden_in: Block | None = None

    def add_text(self, text: str) -> None:
        if self.hidden_in is None:
            self.pieces.append(text := _unescape_html(text))
            if self.in_link:
                self.link_length += len(" ".join(text.split()))

    def end_paragraph(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.page.paragraphs.append(
                    Paragraph(self.block, text, self.link_length)
                )
            self.pieces, self.link_length = [], 0

    def open(self, tag: str, tag_body: str) -> None:
        attributes = _parse_attributes(tag_body) if tag_body else {}
        if tag in _BLOCK_TAGS:
            self.end_paragraph()
            while self.block.tag == "p" or self.block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave_block()
            self.block = Block(len(self.page.blocks), tag, attributes, self.block)
            self.page.blocks.append(self.block)
            self.open_blocks[tag] += 1
        elif tag == "a":
            self.in_link = "href" in attributes
            if self.in_link:
                self.page.links.append(attributes["href"])
        elif tag in _VOID_TAGS or tag in _IMPLIED_TAGS or tag_body.endswith("/"):
            if tag in ("br", "hr"):
                self.end_paragraph()
            return
        if self.hidden_in is not None:
            self.hidden_depth += tag == self.hidden_by
        elif tag in _HIDDEN_TAGS or (attributes and _is_hidden(attributes)):
            self.hidden_by, self.hidden_depth, self.hidden_in = tag, 1, self.block

    def close(self, tag: str) -> None:
        if self.hidden_in is not None and tag == self.hidden_by:
            self.hidden_depth -= 1
            if not self.hidden_depth:
                self.hidden_in = None
        if tag == "a":
            self.in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_paragraph()
            while self.open_blocks[tag] and self._leave_block() != tag:
                pass

    def _leave_block(self) -> str:
        closed_block, self.block = self.block, self.block.parent
        self.open_blocks[closed_block.tag] -= 1
        if closed_block is self.hidden_in:
            self.hidden_in = None
        # An unclosed link must not turn the rest of the page into link text.
        self.in_link &= closed_block.tag == "p" or closed_block.tag in HEADING_TAGS
        return closed_block.tag


def _parse_attributes(tag_body: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_html(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in reversed(
            _ATTRIBUTE.findall(tag_body)
        )
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)
