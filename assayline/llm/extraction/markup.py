"""Parse HTML into a tree of block elements and text, tolerating malformed markup as a browser would."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

from assayline.llm.extraction.wrappers import TEXT, Group, Node

# Label prefix for elements whose markup identifies them as boilerplate.
BOILERPLATE = "!"

# HTML tags by category.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption".split()
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output picture q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED = frozenset("html head body".split())
_REPEATABLE_TAGS = frozenset("p li tr option".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "option": {"option"}}

# Tags, and keywords in a class, id or role, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertisements advertising adverts banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies footer header masthead menu modal nav "
    "navbar navigation newsletter notice notices pagination popup promo related replies share sharing sidebar social "
    "sponsor sponsored sponsors subscribe".split()
)

# Matches a comment, a declaration, a raw-text element, or a tag (capturing its slash, name and attributes).
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    r"|(script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-comments" or "tag-social" are modifiers and do not identify an element's role.
_STATE_NAME = re.compile(r"(has|no|with|without|category|tag)[-_A-Z]")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
# Elements beyond this depth end the current text block but create no node. Their content is kept.
_MAX_DEPTH = 100
_MIN_BODY_CHARS = 200


def parse_page(html: str) -> tuple[Node, list[str]]:
    """Return a wrapper that matches only this page, and the text blocks that its nodes reference by index."""
    builder = _PageBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish(), builder.blocks


def tag_of(node: Node) -> str:
    return node.label.partition(".")[0]


def contains_tag(node: Node, *tags: str) -> bool:
    """Return whether the node or a descendant has one of ``tags``, ignoring boilerplate subtrees."""
    if node.label.startswith(BOILERPLATE):
        return False
    return tag_of(node) in tags or any(
        contains_tag(child, *tags) for child in node.children()
    )


class _PageBuilder:
    """Builds a page tree, tracking the stack of open elements and the current text block."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self._tags = [""]
        self._nodes = [Node("page", digest=0)]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._in_article_body = False
        # Shared by all nodes, and filled with the page's digest once that is known.
        self._witness: list[int] = []

    def add_text(self, text: str) -> None:
        self._pieces.append(
            unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
        )
        self._link_chars += len(text) * self._in_link

    def open(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        if (
            tag in _VOID
            or tag in _IMPLIED
            or attributes.endswith("/")
            and tag in _BOILERPLATE_TAGS
        ):
            return
        label = _element_label(tag, attributes)
        # Inside a code block, a class such as "comment" is only syntax highlighting.
        if (
            tag in _INLINE
            and (not label.startswith(BOILERPLATE) or "pre" in self._tags)
            and tag not in self._tags
        ):
            return
        # Treat an article nested in another article's body as a comment or teaser.
        self._in_article_body = "article" in self._tags and (
            self._in_article_body or tag == "p"
        )
        if tag == "article" and self._in_article_body:
            label = BOILERPLATE + label.removeprefix(BOILERPLATE)
        self._end_block()
        while tag not in _INLINE and (
            self._tags[-1] == "p"
            or tag in _IMPLICITLY_CLOSED_BY.get(self._tags[-1], ())
        ):
            self._end_element()
        if len(self._tags) < _MAX_DEPTH:
            self._tags.append(tag)
            self._nodes.append(Node(label, digest=0, witnesses=self._witness))

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in self._tags:
            self._end_block()
            while self._end_element() != tag:
                pass
        elif tag not in _INLINE:
            self._pieces.append(" ")

    def finish(self) -> Node:
        self._end_block()
        while len(self._tags) > 1:
            self._end_element()
        [root] = self._nodes
        self._witness.append(root.digest)
        return root

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._link_chars, len(text))
            stats = (
                len(text) - link_chars,
                link_chars,
                xxh3_64_intdigest(text.encode()),
                self._witness,
            )
            self._attach(Node(TEXT, [], False, 1, *stats, [len(self.blocks)]))
            self.blocks.append(text)
        self._pieces, self._link_chars = [], 0

    def _end_element(self) -> str:
        tag, node = self._tags.pop(), self._nodes.pop()
        if (original_label := node.label).startswith(BOILERPLATE):
            node.label = original_label.removeprefix(BOILERPLATE)
            if not self._encloses_article(tag, node):
                node = Node(original_label)
        self._attach(node)
        return tag

    def _encloses_article(self, tag: str, node: Node) -> bool:
        """Return whether an element flagged as boilerplate contains article content.

        A form or a class such as "sidebar-left" can wrap the whole article, and an article's header can hold its headline.
        """
        if "article" in self._tags and _BOILERPLATE_WORDS.intersection(
            node.label.lower().split(".")
        ) == {"header"}:
            return contains_tag(node, *HEADINGS)
        has_body = (
            tag != "header"
            and contains_tag(node, "p")
            and node.plain_chars > _MIN_BODY_CHARS
        )
        return (
            contains_tag(node, "main")
            or contains_tag(node, "h1")
            and (has_body or "article" in self._tags)
        )

    def _attach(self, node: Node) -> None:
        parent = self._nodes[-1]
        if node.digest is not None:
            parent.plain_chars += node.plain_chars
            parent.link_chars += node.link_chars
            parent.digest = hash((parent.digest, node.digest))
        if (
            parent.groups
            and node.label in parent.groups[-1].members
            and tag_of(node) in _REPEATABLE_TAGS
        ):
            parent.groups[-1].repeat(Group({node.label: node}))
        else:
            parent.groups.append(Group({node.label: node}))


@lru_cache(4096)
def _element_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and the words in its first class or id. Digits are dropped as they vary between pages."""
    parsed_attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids such as "related-work", which just repeat the heading text.
    label_attrs = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    names = " ".join(parsed_attrs.get(name, "") for name in label_attrs).split()
    roles = [name for name in names if not _STATE_NAME.match(name)]
    has_boilerplate_word = not _BOILERPLATE_WORDS.isdisjoint(
        word.lower() for name in roles for word in _NAME_WORD.findall(name)
    )
    is_hidden = "hidden" in parsed_attrs or bool(
        _HIDING_STYLE.search(parsed_attrs.get("style", ""))
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or is_hidden or has_boilerplate_word and tag != "main"
    )
    return BOILERPLATE * is_boilerplate + ".".join(
        [tag, *_NAME_WORD.findall(names[0] if names else "")[:4]]
    )
