"""Split HTML, including malformed HTML, into text blocks annotated with their markup context.

Parsing is linear in the page length. Python's built-in HTML parser takes quadratic time on
unterminated tags and comments, so a single page could stall a task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not body text.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Elements, ARIA roles and class or id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# Class names such as "has-sidebar" or "comments-open" do not describe the element's own role.
DESCRIPTIVE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
DESCRIPTIVE_SUFFIXES = ("comments-open", "comments-closed", "-enabled", "-disabled")
# A start tag implicitly closes these open elements, unless a nested list or table is in between.
IMPLIED_END_TAGS = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
SCOPE_TAGS = frozenset("dl menu ol table ul".split())

# A tag, comment or declaration. As in browsers, an unterminated one runs to the end of the page.
_MARKUP = re.compile(
    r"""<(?P<end>/?) (?P<tag>[A-Za-z][^\s/>]*+)
            (?P<attributes>(?: [^>=]++ | =\s*+(?: "[^"]*+"? | '[^']*+'? )? )*+) >?
      | <!-- (?: -?> | .*?(?: --!?> | \Z) )
      | <[!?/] [^>]*+ >?""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Inside raw text elements, only the matching end tag is parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE | re.ASCII)
    for tag in ("script", "style", "textarea")
}
# Used to truncate numeric references: eight digits already exceed the largest code point, and
# thousands would hit Python's integer conversion limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Context(NamedTuple):
    """Properties that a text fragment inherits from its enclosing elements.

    ``furniture`` is the number of enclosing boilerplate elements, and ``heading`` is the heading
    level or 0. ``article`` is true inside any element marked as main content, while ``story`` is
    true only inside an ``<article>`` element.
    """

    tag: str = ""
    unread: bool = False
    furniture: int = 0
    article: bool = False
    heading: int = 0
    link: bool = False
    story: bool = False


class Block(NamedTuple):
    text: str
    link_density: float
    context: Context


def split_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks, with HTML entities decoded and whitespace collapsed."""
    builder, pos = _BlockBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        attributes = markup["attributes"]
        if markup["end"]:
            builder.end_element(tag)
        elif tag:
            builder.start_element(tag, attributes)
            if attributes[-2:].lstrip() in ("/", '"/', "'/"):
                builder.end_element(tag)
            elif tag in _RAW_TEXT_ENDS:
                end_match = _RAW_TEXT_ENDS[tag].search(html, pos)
                pos = end_match.start() if end_match else len(html)
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.blocks


class _BlockBuilder:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [Context()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[tuple[str, Context]] = []
        self._after_line_break = False

    def start_element(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_line_break:
                self.end_block()
            self.add_text(" ")
            self._after_line_break = True
        if tag in BLOCK_TAGS and not self._open[-1].unread:
            self.end_block()
        if tag in BLOCK_TAGS and (tag == "p" or not self._open[-1].unread):
            self._close("p")
        if tag in IMPLIED_END_TAGS:
            self._close_sibling(IMPLIED_END_TAGS[tag])
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(
                _build_child_context(self._open[-1], tag, _parse_attributes(attributes))
            )

    def end_element(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unread:
            self.end_block()
        self._close(tag)

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].unread:
            text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
            self._pieces.append((text, self._open[-1]))
            self._after_line_break &= text.isspace()

    def end_block(self) -> None:
        if not self._pieces:
            return
        pieces, self._pieces = self._pieces, []
        # Drop inline boilerplate, such as an ad, without discarding the surrounding paragraph.
        min_depth = min(
            (context.furniture for text, context in pieces if text.strip()), default=0
        )
        pieces = [
            (text, context)
            for text, context in pieces
            if context.furniture <= min_depth
        ]
        if words := "".join(text for text, _ in pieces).split():
            lengths = [(len(text.strip()), context) for text, context in pieces]
            link_length = sum(length for length, context in lengths if context.link)
            link_density = link_length / sum(length for length, _ in lengths)
            self.blocks.append(Block(" ".join(words), link_density, max(lengths)[1]))

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, and all of its unclosed descendants."""
        if self._depths[tag]:
            for _ in range(len(self._open) - self._depths[tag][-1]):
                self._depths[self._open.pop().tag].pop()

    def _close_sibling(self, tags: set[str]) -> None:
        if any(self._depths[tag] for tag in tags):
            innermost_tag = max(
                tags | SCOPE_TAGS, key=lambda tag: self._depths[tag][-1:]
            )
            if innermost_tag in tags:
                self._close(innermost_tag)


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def _build_child_context(
    parent: Context, tag: str, attributes: dict[str, str]
) -> Context:
    role = attributes.get("role", "").lower()
    is_main = (
        tag == "main" or role == "main" or attributes.get("itemprop") == "articleBody"
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        # Per the HTML standard, a nested article is a comment or related content.
        or (tag == "article" and parent.story)
        or _has_boilerplate_name(tag, attributes, parent.article)
    )
    style = attributes.get("style", "").replace(" ", "").lower()
    return Context(
        tag,
        parent.unread
        or tag in IGNORED_TAGS
        or "hidden" in attributes
        or "display:none" in style,
        0 if is_main else parent.furniture + is_boilerplate,
        parent.article or is_main or tag == "article",
        HEADING_LEVELS.get(tag, parent.heading),
        parent.link or (tag == "a" and "href" in attributes),
        parent.story or tag == "article",
    )


def _has_boilerplate_name(
    tag: str, attributes: dict[str, str], in_article: bool
) -> bool:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".lower().split()
    tokens = {tag}
    if tag not in ("html", "body"):
        for name in names:
            if not (
                name.startswith(DESCRIPTIVE_PREFIXES)
                or name.endswith(DESCRIPTIVE_SUFFIXES)
            ):
                tokens.update(re.findall("[a-z]+", name))
    # A header inside an article contains the title, so it is not boilerplate.
    return not BOILERPLATE_NAMES.isdisjoint(tokens) or (
        "header" in tokens and not in_article
    )
