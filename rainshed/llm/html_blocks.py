"""Split HTML into text blocks and compute their features, using a single-pass parser that tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

BLOCK_SCHEMA = (
    "struct<text: string, n_chars: int, link_density: double, stop_word_density: double,"
    " heading_level: int, is_furniture: boolean, content_mark: int>"
)

# Standard HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_LEVEL_TAGS = frozenset(
    """address article blockquote body caption center dd details div dl dt fieldset figcaption figure hr html
    legend li main ol p pre section summary table tbody td tfoot th thead tr ul""".split()
).union(HEADING_TAGS, BOILERPLATE_TAGS)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
IGNORED_TAGS = frozenset("audio button canvas object select svg template video".split())
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
PAGE_WRAPPER_TAGS = frozenset("article div form section table".split())

# Keywords commonly used in class, id and role attributes to identify boilerplate and main content.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog foot footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing side sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())

MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
    | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes such as has-sidebar or tag-cookies describe an element but do not identify its role.
MODIFIER_CLASS_RE = re.compile(r"\b(?:category|has|layout|no|tag|with)[-_]\S*")
OVERLONG_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class ElementContext(NamedTuple):
    """Parser state that text inherits from its enclosing elements.

    ``content_mark`` is 2 inside an article and 1 inside main content. ``furniture_depth`` counts the open boilerplate
    elements, and ``wrapper`` is the start offset of the outermost one, if its tag can wrap a whole page.
    """

    tag: str = ""
    is_unread: bool = False
    is_link: bool = False
    heading_level: int = 0
    furniture_depth: int = 0
    wrapper: int | None = None
    is_title_area: bool = False
    content_mark: int = 0


class Block(NamedTuple):
    """A text block with its link density and the element context at its start."""

    text: str
    link_density: float
    context: ElementContext

    @classmethod
    def of(cls, text: str, runs: list[tuple[str, ElementContext]]) -> Block:
        """Build a block from its text runs."""
        link_chars = sum(
            len(" ".join(part.split())) for part, context in runs if context.is_link
        )
        return cls(
            text,
            link_chars / len(text),
            next(context for part, context in runs if part.strip()),
        )


def _build_child_context(
    parent: ElementContext, tag: str, attributes: str, position: int
) -> ElementContext:
    attrs = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_RE.findall(attributes.lower())
    }
    names = {tag} & (BOILERPLATE_TAGS | CONTENT_NAMES)
    if attrs and tag not in ("html", "body", "main"):
        role_hints = " ".join(
            attrs.get(attribute, "")
            for attribute in ("class", "id", "role", "itemprop")
        )
        names.update(
            re.findall("[a-z]+", MODIFIER_CLASS_RE.sub("", role_hints))
            if tag in BLOCK_LEVEL_TAGS - HEADING_TAGS
            else ()
        )
    boilerplate_names = names & (BOILERPLATE_TAGS | BOILERPLATE_NAMES)
    # Unlike a page header, an article header contains the article's title.
    is_title_area = boilerplate_names == {"header"} and parent.content_mark > 0
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    parent_depth = 0 if "main" in (tag, attrs.get("role")) else parent.furniture_depth
    is_boilerplate = bool(boilerplate_names) and not is_title_area
    wrapper_start = position if is_boilerplate and tag in PAGE_WRAPPER_TAGS else None
    return ElementContext(
        tag,
        parent.is_unread or tag in IGNORED_TAGS or is_hidden,
        parent.is_link or (tag == "a" and "href" in attrs),
        int(tag[1]) if tag in HEADING_TAGS else parent.heading_level,
        parent_depth + is_boilerplate,
        parent.wrapper if parent_depth else wrapper_start,
        parent.is_title_area or is_title_area,
        max(
            parent.content_mark,
            2 if tag == "article" else int(bool(names & CONTENT_NAMES)),
        ),
    )


def _iter_text_runs(html: str) -> Iterator[tuple[str, ElementContext] | None]:
    """Yield each text run with its context, and None at each block boundary."""
    stack = [ElementContext()]
    open_counts = Counter()
    position = 0
    after_break = False

    def close_element(tag: str) -> None:
        remaining = open_counts[tag] - 1
        while open_counts[tag] > remaining >= 0:
            open_counts[stack.pop().tag] -= 1

    while match := MARKUP_RE.search(html, position):
        if text := html[position : match.start()]:
            yield text, stack[-1]
        position, tag = match.end(), (match["tag"] or "").lower()
        if tag in BLOCK_LEVEL_TAGS or (
            tag == "br" and after_break and not text.strip()
        ):
            yield None
        if after_break := tag == "br":
            yield " ", stack[-1]
        elif match["slash"]:
            close_element(tag)
        elif tag in RAW_TEXT_TAGS:
            end_tag = re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.end() if end_tag else len(html)
        elif tag:
            if tag in BLOCK_LEVEL_TAGS:
                close_element("p")
            if tag in IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag:
                close_element(tag)
            if tag not in VOID_TAGS and not (
                tag in IGNORED_TAGS and match["attributes"].endswith("/")
            ):
                stack.append(
                    _build_child_context(stack[-1], tag, match["attributes"], position)
                )
                open_counts[tag] += 1
    yield html[position:], stack[-1]
    yield None


def extract_blocks(html: str, stop_words: frozenset[str]) -> list[tuple]:
    """Return the non-empty blocks in page order, as tuples matching ``BLOCK_SCHEMA``."""
    blocks, runs = [], []
    for run in _iter_text_runs(html):
        if run is None:
            if words := "".join(text for text, _ in runs).split():
                blocks.append(Block.of(" ".join(words), runs))
            runs = []
        elif not run[1].is_unread:
            runs.append((unescape(OVERLONG_CHAR_REF_RE.sub(r"&#\1", run[0])), run[1]))
    base_depth = int(_has_boilerplate_wrapper(blocks))
    return [_compute_block_features(block, stop_words, base_depth) for block in blocks]


def _has_boilerplate_wrapper(blocks: list[Block]) -> bool:
    """Return whether one apparent boilerplate element, such as a form, wraps the title and all non-link text."""
    contexts = [block.context for block in blocks if block.link_density < 1]
    wrappers = {context.wrapper for context in contexts}
    return (
        len(wrappers) == 1
        and None not in wrappers
        and any(context.heading_level == 1 for context in contexts)
    )


def _compute_block_features(
    block: Block, stop_words: frozenset[str], base_depth: int
) -> tuple:
    text, link_density, context = block
    words = text.lower().replace(",", "").replace(".", "").split(" ")
    is_boilerplate = context.furniture_depth > base_depth or (
        context.is_title_area and not context.heading_level
    )
    densities = link_density, sum(map(stop_words.__contains__, words)) / len(words)
    return (
        text,
        len(text),
        *densities,
        context.heading_level,
        is_boilerplate,
        context.content_mark,
    )
