"""Parse a page's visible text into blocks annotated with DOM metadata."""

import re
import zlib
from collections import Counter
from collections.abc import Mapping
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Tags, ARIA roles and class/id keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Prefixes of modifier classes such as "has-sidebar", which describe an element rather than identify it.
_QUALIFIERS = frozenset("category has is no tag with".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_LINK_DENSITY = 0.7


class ContentZone(IntEnum):
    """Markup-based confidence that a block is main content, from lowest to highest."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """A text block. ``slot`` is a hash of its DOM path, which is shared by pages that use the same template.

    ``shared_depth`` is the number of ancestors this block has in common with the previous block.
    """

    text: str
    slot: int
    zone: int
    is_title: bool
    shared_depth: int


class _Element(NamedTuple):
    """An open element and its inherited state. ``suspect`` is the ID of the nearest suspected boilerplate element."""

    tag: str = ""
    block_depth: int = 0
    slot: int = 0
    zone: ContentZone = ContentZone.UNMARKED
    unread: bool = False
    in_link: bool = False
    suspect: int = 0


def parse_blocks(html: str) -> list[Block]:
    """Return blocks in document order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    parser = _BlockParser()
    # Marked sections have no meaning in HTML, and the standard library parser fails on unrecognised ones.
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    return parser.blocks()


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [_Element()]
        self._n_open = Counter()
        self._shared_depth = 0
        self._enclosing_suspect = [0]
        self._pieces: list[tuple[str, _Element]] = []
        self._found: list[tuple[Block, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            depth = self._open[-1].block_depth
            if self._open[depth].tag == "p" or self._open[
                depth
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[depth].tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag]:
            closing_tag = self._open[-1].tag
            if closing_tag in _BLOCK_TAGS:
                self._end_block()
            self._n_open[self._open.pop().tag] -= 1
            self._shared_depth = min(self._shared_depth, len(self._open))
            if closing_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._pieces.append((data, self._open[-1]))

    def blocks(self) -> list[Block]:
        """Return the parsed blocks, marking those inside suspected boilerplate elements as boilerplate.

        An element is exempt if it contains a title and most of the page's text, as a page-wide form does.
        """
        self._end_block()
        text_lengths = [0] * len(self._enclosing_suspect)
        title_counts = [0] * len(self._enclosing_suspect)
        for block, suspect_id in self._found:
            text_lengths[suspect_id] += len(block.text)
            title_counts[suspect_id] += block.is_title
        for suspect_id in range(len(text_lengths) - 1, 0, -1):
            text_lengths[self._enclosing_suspect[suspect_id]] += text_lengths[
                suspect_id
            ]
            title_counts[self._enclosing_suspect[suspect_id]] += title_counts[
                suspect_id
            ]
        is_exempt = [True]
        for suspect_id, parent_id in enumerate(self._enclosing_suspect[1:], 1):
            is_exempt.append(
                is_exempt[parent_id]
                and title_counts[suspect_id] > 0
                and 2 * text_lengths[suspect_id] > text_lengths[0]
            )
        return [
            (
                block
                if is_exempt[suspect_id]
                else block._replace(zone=ContentZone.FURNITURE)
            )
            for block, suspect_id in self._found
        ]

    def _element(self, tag: str, attributes: Mapping[str, str]) -> _Element:
        _, block_depth, slot, zone, skip_text, in_link, suspect_id = self._open[-1]
        role = attributes.get("role", "").lower()
        keywords = (
            set()
            if tag in ("html", "body", "main")
            else _tokenize_class_and_id(attributes)
        )
        # A header inside the main content holds the article title, so it is not boilerplate.
        allowed = {"header"} if zone >= ContentZone.MAIN else set()
        is_boilerplate = role in _BOILERPLATE_ROLES or (
            tag in _BOILERPLATE_TAGS and tag not in allowed
        )
        maybe_boilerplate = tag == "form" or not _BOILERPLATE_KEYWORDS.isdisjoint(
            keywords - allowed
        )
        skip_text = skip_text or tag in _SKIPPED_TAGS or _is_hidden(attributes)

        if tag not in _BLOCK_TAGS:
            in_code_block = self._n_open["pre"] or self._n_open["code"]
            skip_text = skip_text or (
                (is_boilerplate or maybe_boilerplate) and not in_code_block
            )
            return _Element(
                tag,
                block_depth,
                slot,
                zone,
                skip_text,
                in_link or tag == "a",
                suspect_id,
            )

        if is_boilerplate:
            zone = ContentZone.FURNITURE
        elif tag == "main" or role == "main":
            zone, suspect_id = max(zone, ContentZone.MAIN), 0
        elif zone != ContentZone.FURNITURE and (
            tag == "article" or attributes.get("itemprop") == "articleBody"
        ):
            zone = ContentZone.ARTICLE
        if maybe_boilerplate:
            self._enclosing_suspect.append(suspect_id)
            suspect_id = len(self._enclosing_suspect) - 1
        slot = zlib.crc32(" ".join([tag, *sorted(keywords)]).encode(), slot)
        return _Element(
            tag, len(self._open), slot, zone, skip_text, in_link, suspect_id
        )

    def _end_block(self) -> None:
        if not self._pieces or self._open[-1].unread:
            return
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join(data for data, _ in fragments).split()):
            container = self._open[self._open[-1].block_depth]
            link_chars = sum(
                len(data.strip()) for data, element in fragments if element.in_link
            )
            non_link_chars = sum(
                len(data.strip(" \t\r\n|/>»·•-"))
                for data, element in fragments
                if not element.in_link
            )
            is_title = container.tag == "h1"
            is_link_dense = link_chars > _MAX_LINK_DENSITY * (
                link_chars + non_link_chars
            )
            zone = (
                ContentZone.FURNITURE
                if is_link_dense
                and container.zone < ContentZone.ARTICLE
                and not is_title
                else container.zone
            )
            self._found.append(
                (
                    Block(text, container.slot, zone, is_title, self._shared_depth),
                    container.suspect,
                )
            )
            self._shared_depth = len(self._open)


def _tokenize_class_and_id(attributes: Mapping[str, str]) -> set[str]:
    """Split an element's classes and id into lowercase tokens: "cookieBar" and "cookie-bar-2" both yield "cookie"."""
    tokens = set()
    for name in (
        *attributes.get("class", "").split(),
        *attributes.get("id", "").split(),
    ):
        parts = [
            part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
        ]
        if parts and parts[0] not in _QUALIFIERS:
            tokens.update(parts)
    return tokens


def _is_hidden(attributes: Mapping[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
