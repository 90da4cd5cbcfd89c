"""Apply a wrapper to a page to select the slots that contain its main text."""

from __future__ import annotations

from collections.abc import Iterator

from assayline.llm.extraction.markup import (
    HEADINGS,
    PROSE,
    contains_tag,
    parse_page,
    tag_of,
)
from assayline.llm.extraction.wrappers import TEXT, Node, cache_per_node

# Minimum fraction of the total score among siblings for one container to be selected as the article.
_DOMINANT_TEXT_RATIO = 0.6
# Weight of text in repeated records, such as comments and teasers, relative to body text.
_RECORD_WEIGHT = 0.1


def main_text(html: str, wrapper: Node | None) -> str:
    """Return the article's text blocks joined by spaces. If ``wrapper`` is None, use the page as its own wrapper."""
    page, blocks = parse_page(html)
    return " ".join(
        blocks[index] for index in sorted(_find_article_blocks(page, wrapper or page))
    )


def _find_article_blocks(node: Node, known: Node) -> Iterator[int]:
    """Yield the article's block indices, descending into the highest-scoring container until no child dominates."""
    pairs = list(known.counterparts(node))
    scores = [_content_score(*pair) for pair in pairs]
    if not any(scores) or tag_of(node) == "article":
        # If nothing but headlines varies, the pages are duplicates and the fixed text is the article.
        yield from _find_content_blocks(
            pairs, keep_fixed=not (_body_varies(known) and any(scores))
        )
        return
    child, wrapper_child = best_pair = pairs[scores.index(max(scores))]
    is_repeated = wrapper_child in _repeated_children(known)
    pairs = [pair for pair in pairs if not _is_menu(pair[1])]
    if (
        max(scores) < _DOMINANT_TEXT_RATIO * sum(scores)
        or _is_prose(child)
        or is_repeated
        and not contains_tag(child, "h1")
    ):
        yield from _find_content_blocks(pairs)
        return
    yield from _find_article_blocks(child, wrapper_child)
    if not contains_tag(child, "article", "main", "h1"):
        yield from _find_content_blocks(
            [
                pair
                for pair in pairs
                if pair is not best_pair and _is_body_continuation(pair[0], child)
            ]
        )


def _find_content_blocks(
    pairs: list[tuple[Node, Node]], keep_fixed: bool = False, in_prose: bool = False
) -> list[int]:
    """Return the indices of the content blocks under these nodes.

    Excludes fixed text, link-heavy containers, and containers of repeated records next to the paragraphs.
    A fixed heading is kept if the text after it is kept. A list or table that varies anywhere is kept in full.
    """
    paragraph_chars = sum(
        _slot_chars(known) / known.pages for node, known in pairs if tag_of(node) == "p"
    )
    blocks, following_blocks = [], []
    for node, known in reversed(pairs):
        tag = tag_of(node)
        is_prose = in_prose or _is_prose(node)
        keep_if_fixed = (
            keep_fixed
            or in_prose
            or tag == "h1"
            or tag in HEADINGS
            and bool(following_blocks)
        )
        following_blocks = []
        if (keep_if_fixed or not known.fixed) and (
            is_prose or not _is_boilerplate_container(known, paragraph_chars)
        ):
            following_blocks = node.blocks + _find_content_blocks(
                list(known.counterparts(node)),
                keep_if_fixed,
                is_prose or tag == "table",
            )
            blocks += following_blocks
    return blocks


@cache_per_node
def _body_varies(known: Node) -> bool:
    return any(
        _slot_chars(child)
        for child in known.children()
        if tag_of(child) not in HEADINGS
    )


@cache_per_node
def _repeated_children(known: Node) -> set[Node]:
    return {
        child
        for group in known.groups
        if group.repeated
        for child in group.members.values()
    }


def _is_body_continuation(sibling: Node, body: Node) -> bool:
    """Check for a headline, lead paragraph or additional section, which are often siblings of the body container."""
    return (
        _is_prose(sibling)
        or contains_tag(sibling, "h1")
        or tag_of(sibling) == tag_of(body) == "section"
    )


def _is_menu(known: Node) -> bool:
    return tag_of(known) in ("ul", "ol") and known.mostly_links


def _is_boilerplate_container(known: Node, paragraph_chars: float) -> bool:
    if known.mostly_links:
        return True
    body_chars = _slot_chars(known, 0)
    weighted_chars = _slot_chars(known)
    return (
        body_chars < weighted_chars / 2
        and weighted_chars / known.pages < paragraph_chars
    )


def _content_score(node: Node, known: Node) -> float:
    """Score a node by its non-link slot characters per page, boosted if it contains ``main``, ``article`` or ``h1``."""
    semantic_boost = (
        100
        if contains_tag(node, "main")
        else 10 if contains_tag(node, "article") else 1
    )
    headline_boost = (
        1 if not contains_tag(node, "h1") else 3 if semantic_boost == 1 else 9
    )
    return _slot_chars(known) / known.pages * semantic_boost * headline_boost


@cache_per_node
def _slot_chars(node: Node, record_weight: float = _RECORD_WEIGHT) -> float:
    if node.fixed:
        return 0
    chars = node.plain_chars
    for group in node.groups:
        for child in group.members.values():
            weight = record_weight if group.repeated and _is_record(child) else 1
            chars += weight * _slot_chars(child, record_weight) - child.plain_chars
    return chars


def _is_record(node: Node) -> bool:
    """Check for a container with several children, such as an author and a comment, and no section heading."""
    return (
        tag_of(node) in ("div", "article")
        and len(node.children()) > 1
        and not contains_tag(node, "h1", "h2", "h3")
    )


def _is_prose(node: Node) -> bool:
    return node.label == TEXT or tag_of(node) in PROSE
