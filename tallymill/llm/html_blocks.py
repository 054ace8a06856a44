"""Parse HTML, including malformed markup, into leaf DOM blocks and extract their features."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre "
    "section select summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
# Maps each page region to the tags and the class, id or role keywords that identify it.
_REGIONS = {
    "article": ("article", "article post entry story articlebody"),
    "main": ("main", "main content"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar toc",
    ),
    "header": ("header", "header masthead topbar"),
    "footer": ("footer", "footer foot contentinfo colophon copyright legal"),
    "sidebar": (
        "aside",
        "sidebar side aside complementary widget related recommended trending share social",
    ),
    "notice": (
        "dialog",
        "notice notification cookie cookies consent gdpr alert dialog modal popup banner paywall",
    ),
    "advert": ("", "ad ads advert adverts advertisement sponsor sponsored promo"),
    "form": ("form button select", "form search login signup subscribe newsletter"),
    "comments": ("", "comment comments commentlist reply replies responses discussion"),
}
_REGION_OF_TAG = {
    tag: region for region, (tags, _) in _REGIONS.items() for tag in tags.split()
}
_REGION_OF_WORD = {
    word: region for region, (_, words) in _REGIONS.items() for word in words.split()
}
CONTENT_REGIONS = frozenset({"article", "main", "headline"})

# Matches comments, elements with no readable text, tags and declarations. Unclosed constructs match
# to the end of the input, so no part of a page is scanned twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<[!?/][^>]*>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NAME_ATTRIBUTES = re.compile(
    r"""\s(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as has-sidebar or tag-social describe an element's contents or topic, not its role.
_MODIFIER_NAME = re.compile(
    r"(?:has|with|no|tag|category|topic) |comments (?:open|closed)$"
)
_HIDDEN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|aria-hidden=["']?true|display:\s*none"""
)
_LONG_NUMBER = re.compile(r"&#[0-9]{100,};?")
_GRANDCHILD_WEIGHT = 0.6
_BOILERPLATE_PHRASES = re.compile(
    "©|rights reserved|cookie|privacy|subscribe|sign in|log in|advertis|read more"
)


class Element(NamedTuple):
    """An open element and its inherited state. ``lineage`` holds the ids of its block and three ancestors."""

    name: str
    block_tag: str
    depth_of_block: int
    lineage: tuple[int, ...]
    tags: frozenset[str]
    regions: frozenset[str]
    nearest_region: str
    in_link: bool


class Block(NamedTuple):
    text: str
    link_chars: int
    element: Element


_ROOT = Element("", "body", 0, (0, 0, -1, -1), frozenset(), frozenset(), "none", False)


class _BlockParser:
    """Tracks the stack of open elements and ends the current block at each block-level tag."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_ROOT]
        self._depths = defaultdict(list)
        self._parts = []
        self._link_chars = 0
        self._after_break = False

    def text(self, raw: str) -> None:
        text = unescape(_LONG_NUMBER.sub("�", raw)) if "&" in raw else raw
        self._parts.append(text)
        self._link_chars += len(text) * self._stack[-1].in_link
        self._after_break &= text.isspace()

    def start(self, name: str, attributes: str, element_id: int) -> None:
        if name == "br":
            # A single <br> is whitespace; two in a row end the block.
            if self._after_break:
                self.close_block()
            self._parts.append(" ")
            self._after_break = True
        elif _is_block(name):
            self.close_block()
            while self._stack[-1].block_tag in ("p", *_IMPLIED_END_TAGS.get(name, ())):
                self._pop_to(self._stack[-1].depth_of_block)
        if name not in _VOID_TAGS:
            self._depths[name].append(len(self._stack))
            self._stack.append(self._child(name, attributes, element_id))

    def end(self, name: str) -> None:
        if is_block := _is_block(name):
            self.close_block()
        # An inline end tag never closes a block.
        depths = self._depths[name]
        if depths and (is_block or depths[-1] > self._stack[-1].depth_of_block):
            self._pop_to(depths[-1])

    def close_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(
                    text, self._link_chars, self._stack[self._stack[-1].depth_of_block]
                )
            )
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().name].pop()

    def _child(self, name: str, attributes: str, element_id: int) -> Element:
        parent = self._stack[-1]
        region = _infer_region(name, attributes)
        if not _is_block(name):
            # An inline element's region applies to nested blocks, not to the enclosing block.
            inline = Element(name, *parent[1:-1], parent.in_link or name == "a")
            if region and region not in CONTENT_REGIONS:
                return inline._replace(
                    regions=parent.regions | {region}, nearest_region=region
                )
            return inline
        if region == "header" and "article" in parent.regions:
            region = "headline"
        regions = parent.regions | {region} if region else parent.regions
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        if name == "main":
            regions &= CONTENT_REGIONS | {region}
        elif region == "article":
            regions -= {"form"}
        return Element(
            name,
            name,
            len(self._stack),
            (element_id, *parent.lineage[:-1]),
            parent.tags | {name},
            regions,
            region or parent.nearest_region,
            parent.in_link,
        )


def _is_block(name: str) -> bool:
    """Return whether a tag is block-level or a custom element named after a region, e.g. ``cookie-banner``."""
    return name in _BLOCK_TAGS or ("-" in name and any(_regions_from_names([name])))


def _regions_from_names(names: list[str]) -> Iterator[str | None]:
    for name in names:
        words = " ".join(_NAME_WORDS.findall(name)).lower()
        if not _MODIFIER_NAME.match(words):
            yield from map(_REGION_OF_WORD.get, words.split())


def _infer_region(name: str, attributes: str) -> str | None:
    """Infer an element's region. Boilerplate takes precedence over content, as in ``class="post-comments"``."""
    names = [name] if "-" in name else []
    if attributes and name not in ("html", "body"):
        if _HIDDEN.search(attributes.lower()):
            return "hidden"
        for attribute, value in _NAME_ATTRIBUTES.findall(attributes):
            # Skip heading ids, which are generated from the heading text.
            if name not in _HEADINGS or attribute.lower() != "id":
                names += re.findall(r"[\w-]+", value)
    if not names:
        return _REGION_OF_TAG.get(name)
    regions = filter(None, [_REGION_OF_TAG.get(name), *_regions_from_names(names)])
    return min(regions, key=CONTENT_REGIONS.__contains__, default=None)


def leaf_blocks(html: str) -> list[Block]:
    """Return the text runs between block-level tags, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        _, closing, name, attributes = markup.groups()
        if closing:
            parser.end(name.lower())
        elif name:
            parser.start(name.lower(), attributes, position)
    parser.text(html[position:])
    parser.close_block()
    return parser.blocks


def _find_content_blocks(blocks: list[Block]) -> tuple[bool, list[bool]]:
    """Return whether the page has a content landmark, and a mask of the content blocks and their headline.

    Without a landmark, fall back to the element with the most non-link text in its children and grandchildren.
    """
    text_scores, landmarks = Counter(), set()
    for text, link_chars, element in blocks:
        if element.regions <= CONTENT_REGIONS:
            text_scores[element.lineage[1]] += len(text) - link_chars
            text_scores[element.lineage[2]] += _GRANDCHILD_WEIGHT * (
                len(text) - link_chars
            )
            landmarks |= element.regions
    best_id = max(text_scores, key=text_scores.get, default=None)
    landmark = next(
        (region for region in ("article", "main") if region in landmarks), None
    )
    content_mask = [
        landmark in element.regions if landmark else best_id in element.lineage
        for _, _, element in blocks
    ]
    return bool(landmark), [
        element.regions <= CONTENT_REGIONS
        and (is_content or (next_is_content and element.block_tag == "h1"))
        for (_, _, element), is_content, next_is_content in zip(
            blocks, content_mask, [*content_mask[1:], False]
        )
    ]


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Return each block's feature names, derived from its ancestors, text and position in the page."""
    has_landmark, content_mask = _find_content_blocks(blocks)
    # Text features matter less on pages with a content landmark, so prefix them to learn separate weights.
    prefix = "marked" if has_landmark else "unmarked"
    features = []
    for (text, link_chars, element), is_content in zip(blocks, content_mask):
        features.append(
            [
                f"{prefix}:inside={is_content}",
                f"{prefix}:tag={element.block_tag}",
                f"{prefix}:length={min(len(text).bit_length() // 2, 5)}",
                f"{prefix}:links={min(3 * link_chars // len(text), 2)}",
                f"{prefix}:sentence={text[-1] in '.!?。'}",
                f"{prefix}:stock={len(text) < 200 and bool(_BOILERPLATE_PHRASES.search(text.lower()))}",
                f"boilerplate={not element.regions <= CONTENT_REGIONS}",
                f"nearest={element.nearest_region}",
                *(f"region={region}" for region in sorted(element.regions)),
                *(f"ancestor={tag}" for tag in sorted(element.tags)),
            ]
        )
    return features


def follows_sibling(blocks: list[Block]) -> list[bool]:
    """Return whether each block has the same parent as the previous block."""
    parent_ids = [block.element.lineage[1] for block in blocks]
    return [
        previous == current
        for previous, current in zip([None, *parent_ids], parent_ids)
    ]
