"""Wrapper induction: learn union-free regular expressions for a site's pages (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is initialised from one page and aligned with each subsequent page. Every mismatch generalises it:
differing text becomes a variable slot, recurring tags become a repeated group, and tags present on only one
side become optional. Two wrappers can be aligned the same way, so subsets of a site can be learned
independently and merged. Unclosed tags can nest arbitrarily deep, so trees are traversed iteratively.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Hashable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import pairwise
from operator import attrgetter

from filmlake.llm.alignment import align_sequences
from filmlake.llm.html_tree import TEXT, Node

_MAX_GROUP_SIZE = 4
# Longer sibling lists are aligned with ``align_sequences``, since difflib can take cubic time.
_MANY_PARTS_THRESHOLD = 200


@dataclass(eq=False)
class Term:
    """A wrapper node (text, element or group of terms) with statistics on the content it matched.

    ``literal`` is the checksum of constant text, or None for a variable slot. ``count`` is the number of
    occurrences across ``pages`` pages. ``nodes`` holds the DOM nodes of the current page. Boilerplate
    (``furniture``) is never extracted, so it has no parts and is not counted. ``places`` and ``prose`` cache
    values derived from the parts to avoid traversing a large wrapper for every page.
    """

    label: str
    parts: list[Term]
    furniture: bool = False
    optional: bool = False
    repeated: bool = False
    literal: int | None = None
    pages: int = 1
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    nodes: list[Node] = field(default_factory=list)
    places: dict[str, list[int]] | None = None
    prose: tuple[int, int] | None = None

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")

    def __str__(self) -> str:
        """Render the expression, such as ``<ul>(<li>#text</li>)+</ul>``. Literals appear as ``#fixed``."""
        rendered: dict[Term, str] = {}
        for term in reversed(list(_iter_terms(self))):
            rendered[term] = term._around("".join(map(rendered.pop, term.parts)))
        return rendered[self]

    def _around(self, body: str) -> str:
        if self.label == TEXT:
            body = TEXT if self.literal is None else "#fixed"
        elif not self.is_group:
            body = f"<{self.label}>{body}</{self.label.partition('.')[0]}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def build_wrapper(root: Node) -> Term:
    """Build a wrapper from a single page or subtree."""
    nodes, terms = [root], {}
    for parent in nodes:
        if not parent.furniture:
            nodes += parent.children
    for node in reversed(nodes):
        if node.tag == TEXT:
            checksum = zlib.crc32(node.text.encode())
            terms[node] = Term(
                TEXT,
                [],
                literal=checksum,
                chars=len(node.text),
                link_chars=node.link_chars,
                nodes=[node],
            )
        elif node.furniture:
            terms[node] = Term(node.label, [], furniture=True, count=0, nodes=[node])
        else:
            parts = list(map(terms.pop, node.children))
            for group_size in range(1, min(_MAX_GROUP_SIZE, len(parts) // 2) + 1):
                parts = _collapse_repeats(parts, group_size)
            terms[node] = Term(node.label, parts, nodes=[node])
    return terms[root]


def generalize(wrapper: Term, other: Term) -> Term:
    """Generalise ``wrapper`` in place to also match the pages of ``other``. Rare terms are not pruned."""
    _merge_into_wrapper(wrapper, other, same_page=False)
    return wrapper


def match_wrapper(wrapper: Term | None, page: Node) -> dict[Node, Term]:
    """Map each node outside boilerplate to its aligned wrapper term, falling back to the page's own term."""
    page_wrapper = build_wrapper(page)
    term_by_node = {
        node: term for term in _iter_terms(page_wrapper) for node in term.nodes
    }
    stack = [(wrapper, page_wrapper)]
    while stack:
        wrapper_term, page_term = stack.pop()
        if (
            wrapper_term
            and page_term
            and not wrapper_term.furniture
            and wrapper_term.literal in (None, page_term.literal)
        ):
            term_by_node.update(dict.fromkeys(page_term.nodes, wrapper_term))
            stack.extend(
                _align_terms(
                    _filter_candidate_parts(wrapper_term, page_term),
                    page_term.parts,
                    _has_many_parts(wrapper_term, page_term),
                )
            )
    return term_by_node


def dumps(wrapper: Term) -> str:
    """Serialise a wrapper as a flat JSON list of terms, each with its number of parts."""

    def to_record(term: Term) -> list:
        flags = map(int, (term.furniture, term.optional, term.repeated))
        return [
            term.label,
            len(term.parts),
            *flags,
            term.literal,
            term.pages,
            term.count,
            term.chars,
            term.link_chars,
        ]

    return json.dumps(list(map(to_record, _iter_terms(wrapper))), separators=(",", ":"))


def loads(text: str) -> Term:
    stack: list[Term] = []
    for label, num_parts, *fields in reversed(json.loads(text)):
        start = len(stack) - num_parts
        stack[start:] = [Term(label, stack[start:], *fields)]
    return stack[0]


def _iter_terms(wrapper: Term) -> Iterator[Term]:
    stack = [wrapper]
    while stack:
        term = stack.pop()
        yield term
        stack.extend(term.parts)


def _get_labels(terms: list[Term]) -> list[str]:
    return [term.label for term in terms]


def _get_member_labels(term: Term) -> list[str]:
    """Return the flattened text and element labels of a group, or the term's own label if it is not a group."""
    return (
        [label for part in term.parts for label in _get_member_labels(part)]
        if term.is_group
        else [term.label]
    )


def _filter_candidate_parts(wrapper_term: Term, page_term: Term) -> list[Term]:
    """Return the parts of ``wrapper_term``, pruning long lists to those that could match a part of ``page_term``."""
    if len(wrapper_term.parts) <= _MANY_PARTS_THRESHOLD:
        return wrapper_term.parts
    if wrapper_term.places is None:
        wrapper_term.places = {}
        for index, part in enumerate(wrapper_term.parts):
            wrapper_term.places.setdefault(_get_member_labels(part)[0], []).append(
                index
            )
    labels = {label for part in page_term.parts for label in _get_member_labels(part)}
    return [
        wrapper_term.parts[index]
        for index in sorted(
            i for label in labels for i in wrapper_term.places.get(label, ())
        )
    ]


def _make_group(parts: list[Term]) -> Term:
    return Term(
        f"({' '.join(_get_labels(parts))})",
        parts,
        pages=max(part.pages for part in parts),
    )


def _collapse_repeats(terms: list[Term], group_size: int) -> list[Term]:
    """Collapse consecutive repeats of the same ``group_size`` labels into one repeated term."""
    labels = _get_labels(terms)
    collapsed = []
    start = 0
    while start < len(terms):
        unit = terms[start : start + group_size]
        end = start + group_size
        while labels[end : end + group_size] == labels[start : start + group_size]:
            for first, repeat in zip(unit, terms[end : end + group_size]):
                _merge_into_wrapper(first, repeat, same_page=True)
            end += group_size
        if end == start + group_size:
            collapsed.append(terms[start])
            start += 1
        else:
            collapsed.append(unit[0] if group_size == 1 else _make_group(unit))
            collapsed[-1].repeated = True
            start = end
    return collapsed


def _merge_into_wrapper(wrapper: Term, source: Term, same_page: bool) -> None:
    stack = [(wrapper, source)]
    while stack:
        term, other = stack.pop()
        term.places = term.prose = None
        term.furniture &= other.furniture
        term.optional |= other.optional
        term.repeated |= other.repeated
        term.literal = term.literal if term.literal == other.literal else None
        term.pages += 0 if same_page else other.pages
        term.count += other.count
        term.chars += other.chars
        term.link_chars += other.link_chars
        term.nodes += other.nodes
        if not (term.parts or other.parts):
            continue
        parts = []
        for left, right in _align_terms(
            term.parts, other.parts, _has_many_parts(term, other)
        ):
            parts.append(left or right)
            if left and right:
                stack.append((left, right))
            else:
                parts[-1].optional = True
        term.parts = parts


def _has_many_parts(term: Term, other: Term) -> bool:
    return (
        len(term.parts) > _MANY_PARTS_THRESHOLD
        or len(other.parts) > _MANY_PARTS_THRESHOLD
    )


def _alignment_key(term: Term) -> Hashable:
    """Return the term's label and first leaf's literal, used to match constant text in long sibling lists.

    If that leaf has no literal, return the term itself, which matches no other key.
    """
    first_leaf = term
    while first_leaf.parts:
        first_leaf = first_leaf.parts[0]
    return term if first_leaf.literal is None else (term.label, first_leaf.literal)


def _align_terms(
    left: list[Term], right: list[Term], is_long: bool
) -> Iterator[tuple[Term | None, Term | None]]:
    """Yield aligned term pairs in the order of ``left``. Unmatched terms are paired with None."""
    if _get_labels(left) == _get_labels(right):
        yield from zip(left, right)
        return
    left, right = _apply_matching_groups(left, right), _apply_matching_groups(
        right, left
    )
    if is_long:
        pairs = align_sequences(left, right, [_alignment_key, attrgetter("label")])
    else:
        blocks = SequenceMatcher(
            None, _get_labels(left), _get_labels(right), autojunk=False
        ).get_matching_blocks()
        pairs = [
            (a + offset, b + offset) for a, b, size in blocks for offset in range(size)
        ]
    reordered = _match_reordered_terms(left, right, pairs)
    reordered_right = set(reordered.values())
    for (prev_i, prev_j), (next_i, next_j) in pairwise(
        [(-1, -1), *pairs, (len(left), len(right))]
    ):
        yield from (
            (left[i], right[reordered[i]] if i in reordered else None)
            for i in range(prev_i + 1, next_i)
        )
        yield from (
            (None, right[j])
            for j in range(prev_j + 1, next_j)
            if j not in reordered_right
        )
        if next_i < len(left):
            yield left[next_i], right[next_j]


def _match_reordered_terms(
    left: list[Term], right: list[Term], pairs: list[tuple[int, int]]
) -> dict[int, int]:
    """Match terms missing from ``pairs`` by label, within each gap between required terms.

    Layouts that never occur on the same page are stored in first-seen order, which varies between wrappers.
    """
    matched_left = {a for a, _ in pairs}
    matched_right = {b for _, b in pairs}
    reordered = {}
    required_pairs = [
        (a, b) for a, b in pairs if not (left[a].optional or right[b].optional)
    ]
    for (prev_i, prev_j), (next_i, next_j) in pairwise(
        [(-1, -1), *required_pairs, (len(left), len(right))]
    ):
        unmatched_by_label = defaultdict(list)
        for index in reversed(range(prev_j + 1, next_j)):
            if index not in matched_right:
                unmatched_by_label[right[index].label].append(index)
        for index in range(prev_i + 1, next_i):
            if index not in matched_left and unmatched_by_label.get(left[index].label):
                reordered[index] = unmatched_by_label[left[index].label].pop()
    return reordered


def _apply_matching_groups(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Group consecutive terms that match a single occurrence of a group in ``other_terms``."""
    group_labels = {other.label for other in other_terms if other.is_group}
    grouped, start = [], 0
    while group_labels and start < len(terms):
        candidates = (
            _make_group(terms[start : start + size])
            for size in range(_MAX_GROUP_SIZE, 1, -1)
        )
        group = next(
            (group for group in candidates if group.label in group_labels), None
        )
        grouped.append(group or terms[start])
        start += len(group.parts) if group else 1
    return grouped + terms[start:]
