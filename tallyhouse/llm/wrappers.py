"""Wrappers: union-free regular expressions over tags and text (Crescenzi, Mecca, Merialdo, 2001).

Wrapper induction starts with one wrapper per page. Two wrappers are aligned level by level, and
each mismatch generalises the result: differing texts become a slot, a run of parts with matching
labels becomes a repeated group, and a part missing from one side becomes optional. Wrappers are
mergeable, so each task can learn from its own pages and the partial results can be combined.
"""

import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from tallyhouse.llm.markup import TextBlock, Element

TEXT, GROUP = "#text", "#group"
MAX_GROUP_LENGTH = 4
# A pattern that exceeds these limits is assumed to have no template and becomes a wildcard. This
# bounds the size of a wrapper no matter how much a host's pages differ.
MAX_PARTS, MAX_WRAPPER_PARTS = 128, 2000


@dataclass(slots=True)
class Pattern:
    """An element, group or text node, with totals over everything it has matched.

    ``parts`` is None for a wildcard. ``constant`` is the text's checksum if it never varied.
    ``blocks`` holds the matched text blocks, which only single-page wrappers retain.
    """

    label: str
    parts: list["Pattern"] | None
    optional: bool = False
    repeated: bool = False
    constant: int | None = None
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    blocks: list[TextBlock] = field(default_factory=list)

    def walk(self) -> Iterator["Pattern"]:
        """Yield this pattern and all of its descendants."""
        stack = [self]
        while stack:
            yield (pattern := stack.pop())
            stack += pattern.parts or ()

    def expression(self) -> str:
        """Render the wrapper in regular expression notation."""
        body = (
            ".*"
            if self.parts is None
            else "".join(part.expression() for part in self.parts)
        )
        if self.label == TEXT:
            body = "#slot" if self.constant is None else "#fixed"
        elif not self.label.startswith(GROUP):
            body = f"<{self.label}>{body}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def build_page_wrapper(node: Element | TextBlock, keep_blocks: bool = False) -> Pattern:
    """Build the wrapper for one page, collapsing consecutive repeats into repeated groups."""
    if isinstance(node, TextBlock):
        return Pattern(
            TEXT,
            [],
            constant=zlib.crc32(node.text.encode()),
            chars=len(node.text),
            link_chars=node.link_chars,
            blocks=[node] if keep_blocks else [],
        )
    parts = [build_page_wrapper(child, keep_blocks) for child in node.children]
    return _make_parent_pattern(
        node.label, _collapse_repeats(parts) if len(parts) > 1 else parts
    )


def align(
    left: Sequence[Pattern], right: Sequence[Pattern]
) -> list[tuple[Pattern | None, Pattern | None]]:
    """Align two sequences by label, preserving order and pairing unmatched parts with None."""
    left_labels = _labels(left)
    right_labels = _labels(right)
    if left_labels == right_labels:
        return list(zip(left, right))
    pairs = []
    matcher = SequenceMatcher(None, left_labels, right_labels)
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left_parts, right_parts = (
            left[left_start:left_end],
            right[right_start:right_end],
        )
        if opcode == "equal":
            pairs += zip(left_parts, right_parts)
        else:
            pairs += [(part, None) for part in left_parts] + [
                (None, part) for part in right_parts
            ]
    return pairs


def regroup(parts: list[Pattern], reference: Sequence[Pattern]) -> list[Pattern]:
    """Wrap ungrouped occurrences of any group in ``reference``, modifying ``parts`` in place."""
    for label in sorted(
        {part.label for part in reference if part.label.startswith(GROUP)}
    ):
        members, i = label.split()[1:], 0
        while i + len(members) <= len(parts):
            if _labels(parts[i : i + len(members)]) == members:
                parts[i : i + len(members)] = [
                    _make_parent_pattern(label, parts[i : i + len(members)])
                ]
            i += 1
    return parts


def generalise(wrapper: Pattern, other: Pattern, *, same_page: bool = False) -> Pattern:
    """Generalise ``wrapper`` in place to also match everything ``other`` does, and return it."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.constant = wrapper.constant if wrapper.constant == other.constant else None
    wrapper.pages += 0 if same_page else other.pages
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    wrapper.blocks += other.blocks
    if wrapper.parts is None or other.parts is None:
        wrapper.parts = None
    elif wrapper.parts or other.parts:
        pairs = align(
            regroup(wrapper.parts, other.parts), regroup(other.parts, wrapper.parts)
        )
        for left, right in pairs:
            if left and right:
                generalise(left, right, same_page=same_page)
            else:
                (left or right).optional = True
        keep_parts = same_page or len(pairs) <= MAX_PARTS
        wrapper.parts = [left or right for left, right in pairs] if keep_parts else None
    return wrapper


def limit_wrapper_size(wrapper: Pattern) -> Pattern:
    """Replace the deepest levels with wildcards to stay within ``MAX_WRAPPER_PARTS``."""
    level, size = [wrapper], 1
    while level:
        next_level = [part for pattern in level for part in pattern.parts or ()]
        if (size := size + len(next_level)) > MAX_WRAPPER_PARTS:
            for pattern in level:
                pattern.parts = [] if pattern.label == TEXT else None
            break
        level = next_level
    return wrapper


def dump(wrapper: Pattern) -> bytes:
    """Serialise the wrapper as compressed JSON."""

    def to_fields(pattern: Pattern) -> list:
        stats = [pattern.constant, pattern.pages, pattern.chars, pattern.link_chars]
        parts = pattern.parts and list(map(to_fields, pattern.parts))
        return [pattern.label, parts, pattern.optional, pattern.repeated, *stats]

    return zlib.compress(json.dumps(to_fields(wrapper)).encode(), level=1)


def load(stored: bytes) -> Pattern:
    """Deserialise a wrapper produced by :func:`dump`."""

    def from_fields(fields: list) -> Pattern:
        label, parts, *rest = fields
        return Pattern(label, parts and list(map(from_fields, parts)), *rest)

    return from_fields(json.loads(zlib.decompress(stored)))


def _labels(parts: Sequence[Pattern]) -> list[str]:
    return [part.label for part in parts]


def _make_parent_pattern(label: str, parts: list[Pattern]) -> Pattern:
    chars = sum(part.chars for part in parts)
    link_chars = sum(part.link_chars for part in parts)
    return Pattern(label, parts, chars=chars, link_chars=link_chars)


def _collapse_repeats(parts: list[Pattern]) -> list[Pattern]:
    """Collapse consecutive repeats of a label sequence into one pattern, shortest period first."""
    labels, collapsed, i = _labels(parts), [], 0
    while i < len(parts):
        periods = range(1, MAX_GROUP_LENGTH + 1)
        period = next(
            (n for n in periods if labels[i : i + n] == labels[i + n : i + 2 * n]), 0
        )
        if not period:
            collapsed.append(parts[i])
            i += 1
            continue
        members, group = labels[i : i + period], None
        while labels[i : i + period] == members:
            occurrence = parts[i]
            if period > 1:
                occurrence = _make_parent_pattern(
                    " ".join([GROUP, *members]), parts[i : i + period]
                )
            group = (
                generalise(group, occurrence, same_page=True) if group else occurrence
            )
            i += period
        group.repeated = True
        collapsed.append(group)
    return collapsed
