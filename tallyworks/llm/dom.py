"""Parse HTML into a tree of block elements with text blocks as leaves. Tolerates malformed HTML."""

import re
from collections.abc import Iterator
from html.parser import HTMLParser

TEXT_TAG = "#text"

# HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_PROSE_TAGS = "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre"
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | {*_PROSE_TAGS.split(), "summary", "th", "thead", "ul"}
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tokens in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog foot "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME_PATTERN = re.compile(r"[A-Za-z]*[0-9]+[A-Za-z][A-Za-z0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references far outside the Unicode range, which can exceed Python's int digit limit.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
# As in browsers, elements nested deeper than the limit become siblings. No text is lost.
_MAX_DEPTH = 100


class Node:
    """A block element, or a text block with its count of non-link characters (``n_plain``)."""

    __slots__ = (
        "tag",
        "label",
        "children",
        "text",
        "n_plain",
        "is_furniture",
        "is_fixed",
        "slot",
    )

    def __init__(
        self,
        tag: str,
        name_tokens: tuple[str, ...] = (),
        text: str = "",
        n_plain: int = 0,
    ):
        self.tag, self.label = tag, (tag, *name_tokens)
        self.text, self.n_plain = text, n_plain
        self.children: list[Node] = []
        self.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_KEYWORDS.isdisjoint(name_tokens)
        )
        # Whether host-wide page counts classify this text as template text.
        self.is_fixed = False
        self.slot = None

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children[::-1]


def parse_html(html: str) -> Node:
    """Parse a page's visible blocks, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
    builder.close()
    builder.end_block()
    return builder.path[0]


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [Node("body")]
        self._parts: list[str] = []
        self._n_linked = 0
        self._in_link = False
        self._after_break = False
        # Stack of open tags in the subtree being skipped, outermost first.
        self._unread: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        name_tokens, is_hidden = _parse_attributes(attrs) if attrs else ((), False)
        is_hidden |= tag in ("span", "ins") and not _BOILERPLATE_KEYWORDS.isdisjoint(
            name_tokens
        )
        if tag in _BLOCK_TAGS and self._unread and self._unread[0] in ("p", "span"):
            self._unread = []
        if tag in _VOID_TAGS:
            if not self._unread and tag in ("br", "hr"):
                # A single <br> is whitespace within a block; two in a row end the block.
                if tag == "hr" or self._after_break:
                    self.end_block()
                self._parts.append(" ")
                self._after_break = True
        elif (
            self._unread
            or tag in _IGNORED_TAGS
            or is_hidden
            and tag not in ("html", "body")
        ):
            if len(self._unread) < _MAX_DEPTH:
                self._unread.append(tag)
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in _BLOCK_TAGS:
            self.end_block()
            path = self.path
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                path[-1].tag == "p"
                or path[-1].tag in tags_to_close
                or len(path) > _MAX_DEPTH
            ):
                path.pop()
            path[-1].children.append(node := Node(tag, name_tokens))
            path.append(node)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unread:
            while self._unread.pop() != tag:
                continue
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS and any(
            node.tag == tag for node in reversed(self.path)
        ):
            self.end_block()
            self._unread, self._in_link = [], False
            while self.path.pop().tag != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._parts.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._in_link:
                self._n_linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, as browsers do; the base class fails on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                n_plain = max(0, len(text) - self._n_linked)
                self.path[-1].children.append(Node(TEXT_TAG, (), text, n_plain))
            self._parts, self._n_linked = [], 0


def _parse_attributes(
    attrs: list[tuple[str, str | None]],
) -> tuple[tuple[str, ...], bool]:
    """Return an element's lowercased class, id and role tokens, and whether it is hidden."""
    name_tokens, is_hidden = [], False
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            name_tokens += _NAME_TOKEN_PATTERN.findall(
                _GENERATED_NAME_PATTERN.sub("", value)
            )
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            is_hidden = True
    return tuple(map(str.lower, name_tokens)), is_hidden
