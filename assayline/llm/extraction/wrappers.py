"""Wrapper induction: infer union-free regular expressions over the tokens of a host's pages (Crescenzi et al., 2001).

Each page starts as an expression that matches only itself. Aligning two expressions generalises them.
A text mismatch turns fixed text into a slot. On a tag mismatch, the unmatched nodes become a repeated
group if they match their neighbours, and an optional group otherwise. Wrappers can be aligned with
other wrappers as well as with pages, so each task can pre-aggregate its own pages.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce, wraps
from itertools import accumulate, batched, combinations, count, pairwise
from math import isqrt

import numpy as np

TEXT = "#text"
# Text is part of the template once it appears on this many distinct pages and has never varied.
MIN_SUPPORT_PAGES = 3

_MAX_REPEAT_LENGTH = 4
# Similarity score of two groups with identical structure and text.
_IDENTICAL_SCORE = 3
# Number of alignment matrix rows to keep in memory instead of recomputing them.
_ROW_BLOCK_SIZE = 128
# Defer merging a wrapper while the merge target has more than this many times its page count.
_MAX_SIZE_RATIO = 16


@dataclass(slots=True, eq=False)
class Node:
    """A text node or an element with ``groups`` of children. ``digest`` is None once the text has varied."""

    label: str
    groups: list[Group] = field(default_factory=list)
    optional: bool = False
    pages: int = 1
    plain_chars: int = 0
    link_chars: int = 0
    digest: int | None = None
    witnesses: list[int] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    derived: dict | None = None

    @property
    def fixed(self) -> bool:
        return self.digest is not None and len(self.witnesses) >= MIN_SUPPORT_PAGES

    @property
    def mostly_links(self) -> bool:
        return self.link_chars > 2 * self.plain_chars

    def children(self) -> list[Node]:
        return [node for group in self.groups for node in group.members.values()]

    def absorb(self, other: Node, same_page: bool = False) -> None:
        """Merge ``other`` into this node so it matches both. ``same_page`` marks a repetition within the same pages."""
        if self.groups or other.groups:
            self.groups = _generalise(self.groups, other.groups, same_page)
        self.derived = None
        self.optional |= other.optional
        self.plain_chars += other.plain_chars
        self.link_chars += other.link_chars
        if same_page:
            self.pages = max(self.pages, other.pages)
            self.blocks += other.blocks
            self.digest = (
                None
                if None in (self.digest, other.digest)
                else hash((self.digest, other.digest))
            )
            self.witnesses = min(self.witnesses, other.witnesses, key=len)
        else:
            self.pages += other.pages
            self.digest = self.digest if self.digest == other.digest else None
            self.witnesses = (
                []
                if self.digest is None
                else sorted({*self.witnesses, *other.witnesses})[:MIN_SUPPORT_PAGES]
            )

    def counterparts(self, page_node: Node) -> Iterator[tuple[Node, Node]]:
        """Pair each child of ``page_node`` with the matching child of this node, or with itself if unmatched."""
        if not page_node.groups:
            return
        label_positions = _label_positions(self)
        shared_positions = {
            pos
            for label in set(_labels(page_node.groups))
            for pos in label_positions.get(label, ())
        }
        groups = (
            [self.groups[pos] for pos in sorted(shared_positions)]
            if len(shared_positions) < len(self.groups)
            else self.groups
        )
        repeated_nodes = {
            label: node
            for group in groups
            if group.repeated
            for label, node in group.members.items()
        }
        for wrapper_group, page_group in _match_groups(groups, page_node.groups):
            for label, node in page_group.members.items() if page_group else ():
                yield node, (
                    wrapper_group and wrapper_group.members.get(label)
                ) or repeated_nodes.get(label, node)

    def pattern(self) -> str:
        """Return the expression in readable form, such as ``<ul>(<li>#SLOT</li>)+</ul>``."""
        inner = "".join(group.pattern() for group in self.groups)
        outer = (
            f"<{self.label}>{inner}</{self.label}>"
            if self.label != TEXT
            else "#FIXED" if self.fixed else "#SLOT"
        )
        return f"({outer})?" if self.optional else outer

    def dumps(self) -> str:
        """Serialise the wrapper to JSON."""

        def encode(node: Node) -> list:
            groups = [
                [
                    [encode(child) for child in group.members.values()],
                    group.optional,
                    group.repeated,
                ]
                for group in node.groups
            ]
            stats = (
                node.pages,
                node.plain_chars,
                node.link_chars,
                node.digest,
                node.witnesses,
            )
            return [node.label, groups, node.optional, *stats]

        return json.dumps(encode(self), separators=(",", ":"))

    @staticmethod
    def loads(text: str) -> Node:
        def decode(label: str, groups: list, *rest) -> Node:
            decoded = [
                Group({member[0]: decode(*member) for member in members}, *flags)
                for members, *flags in groups
            ]
            return Node(label, decoded, *rest)

        return decode(*json.loads(text))


@dataclass(slots=True, eq=False)
class Group:
    """A sequence of sibling nodes with distinct labels that can be optional or repeated as a unit."""

    members: dict[str, Node]
    optional: bool = False
    repeated: bool = False

    def absorb(self, other: Group, same_page: bool) -> None:
        self._gather(other, same_page)
        self.optional |= other.optional
        self.repeated |= other.repeated

    def repeat(self, other: Group) -> None:
        """Merge an adjacent group as a continuation or repetition of this one, and mark this group as repeated."""
        self._gather(other, same_page=True)
        self.optional &= other.optional
        self.repeated = True

    def pattern(self) -> str:
        inner = "".join(node.pattern() for node in self.members.values())
        quantifier = (
            ("*" if self.optional else "+")
            if self.repeated
            else "?" if self.optional else ""
        )
        return f"({inner}){quantifier}" if quantifier else inner

    def _gather(self, other: Group, same_page: bool) -> None:
        for label, node in other.members.items():
            if self.members.setdefault(label, node) is not node:
                self.members[label].absorb(node, same_page)


class WrapperBuilder:
    """Merges pages or partial wrappers into a single wrapper.

    Alignment cost depends on the larger input, so small wrappers are combined before being merged into a large one.
    """

    def __init__(self) -> None:
        self.pages = 0
        self._pile: list[Node] = []

    def add(self, wrapper: Node) -> None:
        self.pages += wrapper.pages
        self._pile.append(wrapper)
        while (
            len(self._pile) > 1
            and self._pile[-2].pages <= _MAX_SIZE_RATIO * self._pile[-1].pages
        ):
            self._merge_last()

    def finish(self) -> Node:
        while len(self._pile) > 1:
            self._merge_last()
        return self._pile[0]

    def _merge_last(self) -> None:
        last = self._pile.pop()
        self._pile[-1].absorb(last)


def cache_per_node[Result](derive: Callable[..., Result]) -> Callable[..., Result]:
    """Cache results on the node until ``absorb`` invalidates them, so per-page cost does not grow with wrapper size."""

    @wraps(derive)
    def get_or_compute(node: Node, *args) -> Result:
        if node.derived is None:
            node.derived = {}
        if (key := (derive, args)) not in node.derived:
            node.derived[key] = derive(node, *args)
        return node.derived[key]

    return get_or_compute


@cache_per_node
def _label_positions(node: Node) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for pos, group in enumerate(node.groups):
        for label in group.members:
            positions[label].append(pos)
    return positions


def _generalise(left: list[Group], right: list[Group], same_page: bool) -> list[Group]:
    merged, mismatches = [], set()
    unshared_labels = set(_labels(left)) ^ set(_labels(right))
    for left_group, right_group in _match_groups(left, right):
        if left_group and right_group:
            left_group.absorb(right_group, same_page)
        else:
            (left_group or right_group).optional = True
            mismatches.add(left_group or right_group)
        merged.append(left_group or right_group)
    pos = 0
    while mismatches and pos < len(merged):
        if merged[pos] in mismatches:
            mismatches.remove(merged[pos])
            pos = _collapse_tandem_repeat(merged, pos)
        else:
            pos += 1
    for group in merged:
        for label in (
            group.members.keys() & unshared_labels if len(group.members) > 1 else ()
        ):
            group.members[label].optional = True
    return merged


def _labels(groups: list[Group]) -> list[str]:
    return [label for group in groups for label in group.members]


def _collapse_tandem_repeat(groups: list[Group], mismatch_pos: int) -> int:
    """Collapse the tandem repeat containing the mismatch, if any, into one repeated group in place.

    Sequences with dissimilar siblings that share a label are left unchanged, since a group has one node per label.
    Return the position to resume scanning from, which skips none of the groups that followed the mismatch.
    """
    for pos in (mismatch_pos - 1, mismatch_pos + 1):
        if (
            0 <= pos < len(groups)
            and groups[pos].repeated
            and _similarity(groups[pos], groups[mismatch_pos]) > 1
        ):
            groups[pos].repeat(groups.pop(mismatch_pos))
            return mismatch_pos

    def repeats_at(pos: int, period: int) -> bool:
        return (
            0 <= pos < len(groups) - period
            and _similarity(groups[pos], groups[pos + period]) > 1.5
        )

    for period in range(1, _MAX_REPEAT_LENGTH + 1):
        for anchor in (
            pos
            for pos in (mismatch_pos - period, mismatch_pos)
            if repeats_at(pos, period)
        ):
            if any(
                _similarity(*pair) == 1
                for pair in combinations(groups[anchor : anchor + period], 2)
            ):
                continue
            first = next(
                pos for pos in count(anchor, -1) if not repeats_at(pos - 1, period)
            )
            last = (
                next(pos for pos in count(anchor) if not repeats_at(pos + 1, period))
                + period
            )
            if last - first + 1 >= 2 * period:
                for group in groups[first + 1 : last + 1]:
                    groups[first].repeat(group)
                del groups[first + 1 : last + 1]
                return first
    return mismatch_pos


def _match_groups(
    left: list[Group], right: list[Group]
) -> list[tuple[Group | None, Group | None]]:
    """Align the groups, then pair optional groups whose label went entirely unmatched only because of ordering.

    Alternatives, such as a host's different layouts, appear in whatever order the pages were processed.
    """
    pairs = _align(left, right)
    if len(pairs) == max(len(left), len(right)):
        return pairs
    matched_labels = {
        label
        for left_group, right_group in pairs
        if left_group and right_group
        for label in _labels([left_group, right_group])
    }
    unmatched_left = defaultdict(list)
    unmatched_right = defaultdict(list)
    for left_group, right_group in pairs:
        if (
            label := next(iter((left_group or right_group).members))
        ) not in matched_labels:
            (unmatched_left if left_group else unmatched_right)[label].append(
                left_group or right_group
            )
    candidates = (
        pair
        for label in unmatched_left
        if label in unmatched_right
        for pair in _align(unmatched_left[label], unmatched_right[label])
    )
    rematched = {
        left_group: right_group
        for left_group, right_group in candidates
        if left_group and right_group and (left_group.optional or right_group.optional)
    }
    rematched_right = set(rematched.values())
    return [
        (left_group, rematched.get(left_group, right_group))
        for left_group, right_group in pairs
        if right_group not in rematched_right
    ]


def _align(
    left: list[Group], right: list[Group]
) -> list[tuple[Group | None, Group | None]]:
    """Return the maximum-similarity alignment of two sequences of any length, with None marking each gap."""
    if len(left) == len(right) and all(
        left_group.members.keys() & right_group.members.keys()
        for left_group, right_group in zip(left, right)
    ):
        if left is right or len(labels := _labels(left)) == len(set(labels)):
            return list(zip(left, right))
    # Match the common prefix directly, since splitting identical leading groups cannot improve the score.
    start, min_length = 0, min(len(left), len(right))
    while (
        start < min_length
        and _similarity(left[start], right[start]) == _IDENTICAL_SCORE
    ):
        start += 1
    pairs, left, right, column = (
        list(zip(left[:start], right)),
        left[start:],
        right[start:],
        0,
    )
    for left_group, (row, next_row) in zip(left, _alignment_score_rows(left, right)):
        matched_group = None
        while matched_group is None and column < len(right):
            if (similarity := _similarity(left_group, right[column])) and row[
                column
            ] == next_row[column + 1] + similarity:
                matched_group = right[column]
            elif row[column] == next_row[column]:
                break
            else:
                pairs.append((None, right[column]))
            column += 1
        pairs.append((left_group, matched_group))
    return pairs + [(None, group) for group in right[column:]]


def _alignment_score_rows(
    left: list[Group], right: list[Group]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each pair of consecutive rows in the alignment's dynamic programming matrix.

    Row ``i`` holds the maximum total similarity between ``left[i:]`` and each suffix of ``right``.
    Only rows at block boundaries are checkpointed, so a large matrix is computed twice but never fully held in memory.
    """
    columns_by_label = defaultdict(list)
    columns_by_text = defaultdict(list)
    score_cache = {}
    for column, group in enumerate(right):
        for label, node in group.members.items():
            columns_by_label[label].append(column)
            if node.digest is not None:
                columns_by_text[label, node.digest].append(column)

    def compute_row(next_row: np.ndarray, group: Group) -> np.ndarray:
        if not (
            matching_nodes := [
                node
                for label, node in group.members.items()
                if label in columns_by_label
            ]
        ):
            return next_row
        row = np.zeros(len(next_row))
        for node in reversed(matching_nodes):
            if (cache_key := (node.label, _node_features(node))) not in score_cache:
                if len(score_cache) == _ROW_BLOCK_SIZE:
                    score_cache.clear()
                similarities = [
                    1 + _jaccard_similarity(node, right[column].members[node.label])
                    for column in columns_by_label[node.label]
                ]
                score_cache[cache_key] = np.array(
                    columns_by_label[node.label]
                ), np.array(similarities)
            row.put(*score_cache[cache_key])
            if same_text_columns := columns_by_text.get((node.label, node.digest)):
                row[same_text_columns] += 1
        row[:-1] += next_row[1:]
        return np.maximum.accumulate(np.maximum(row, next_row)[::-1])[::-1]

    blocks = list(batched(left, max(_ROW_BLOCK_SIZE, isqrt(len(left)))))
    checkpoints = [np.zeros(len(right) + 1)]
    for block in reversed(blocks[1:]):
        checkpoints.append(reduce(compute_row, reversed(block), checkpoints[-1]))
    for block in blocks:
        yield from pairwise(
            list(accumulate(reversed(block), compute_row, initial=checkpoints.pop()))[
                ::-1
            ]
        )


def _similarity(left: Group, right: Group) -> float:
    """Return 0 if the groups share no label; otherwise 1, plus up to 1 for similar structure, plus 1 for identical text."""
    label = next((label for label in left.members if label in right.members), None)
    if label is None:
        return 0.0
    left_node = left.members[label]
    right_node = right.members[label]
    same_text = left_node.digest is not None and left_node.digest == right_node.digest
    return 1 + _jaccard_similarity(left_node, right_node) + same_text


def _jaccard_similarity(left: Node, right: Node) -> float:
    left_features = _node_features(left)
    right_features = _node_features(right)
    intersection_size = len(left_features & right_features)
    return intersection_size / (
        len(left_features) + len(right_features) - intersection_size
    )


@cache_per_node
def _node_features(node: Node) -> frozenset[tuple[str, bool]]:
    return frozenset(
        (child.label, child.mostly_links) for child in node.children() or [node]
    )
