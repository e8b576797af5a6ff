"""Wrapper induction: infer union-free regular expressions over the tokens of a site's pages.

Two expressions are aligned left to right. On a mismatch, the extra terms become either a repetition
of the preceding terms or optional; where only the text differs, a slot records the variation
(Crescenzi, Mecca and Merialdo, 2001). A page is itself an expression, so the same operation adds a
page to a wrapper and merges wrappers induced by different tasks.
"""

import heapq
import itertools
import json
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from starloom.llm.html_tokens import CLOSE, LINKS, TEXT

# Label prefix for a group of terms that repeat together.
GROUP = "("

# Without a class, these tags do not indicate a role, so their first child distinguishes them.
_GENERIC_CONTAINER_TAGS = frozenset("div section table tbody td tr".split())

_MAX_GROUP_LENGTH = 4
_MIN_REPEATS_TO_COLLAPSE = 4
MAX_TRACKED_DIGESTS = 24


class Evidence(NamedTuple):
    """Slot statistics: page count, character count, and the smallest text and page digests."""

    n_pages: int
    n_chars: int
    texts: Sequence[int]
    pages: Sequence[int]

    @staticmethod
    def pooled(parts: Sequence["Evidence"]) -> "Evidence":
        n_pages, n_chars, *digests = zip(*parts)
        min_digests = (
            heapq.nsmallest(MAX_TRACKED_DIGESTS, set().union(*sets)) for sets in digests
        )
        return Evidence(sum(n_pages), sum(n_chars), *min_digests)


class Term(NamedTuple):
    """An expression node: an element or group with child terms in ``body``, or a text slot.

    ``blocks`` holds the indices of the blocks that fill a slot on the current page.
    """

    label: str
    body: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    evidence: Evidence | None = None
    blocks: tuple[int, ...] = ()

    @property
    def is_slot(self) -> bool:
        return self.label in (TEXT, LINKS)

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in document order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.body)

    def pattern(self) -> str:
        """Format the expression as a string, e.g. ``div(h1(#text) p(#text)+ ul(li(#links)+)?)``."""
        name = "" if self.label.startswith(GROUP) else self.label
        body = (
            f"({' '.join([term.pattern() for term in self.body])})" if self.body else ""
        )
        return name + body + ("", "?", "+", "*")[self.optional + 2 * self.repeated]


def build_expression(tokens: Sequence[str]) -> Term:
    """Build the expression for one page, dropping empty elements and collapsing repeated terms."""
    label_stack = []
    body_stack = [[]]
    block_counter = itertools.count()
    for token in tokens:
        if token in (TEXT, LINKS):
            body_stack[-1].append(Term(token, blocks=(next(block_counter),)))
        elif token != CLOSE:
            label_stack.append(token)
            body_stack.append([])
        else:
            label, body = label_stack.pop(), body_stack.pop()
            if body:
                child_suffix = (
                    f">{body[0].label.partition('>')[0]}"
                    if label in _GENERIC_CONTAINER_TAGS
                    else ""
                )
                body_stack[-1].append(
                    Term(label + child_suffix, _collapse_repeats(body))
                )
    return Term("page", _collapse_repeats(body_stack[0]))


def generalize(one: Term, other: Term) -> Term:
    """Merge two terms with the same label into a term that matches everything either matches."""
    return _merge_terms([one, other], _align_bodies(one.body, other.body))


def serialize_wrapper(wrapper: Term) -> bytes:
    """Serialize a wrapper to compressed JSON."""
    return zlib.compress(json.dumps(wrapper).encode(), 1)


def deserialize_wrapper(payload: bytes) -> Term:
    """Restore a wrapper from the output of ``serialize_wrapper``."""

    def build_term(fields: list) -> Term:
        label, body, optional, repeated, evidence, _ = fields
        terms = tuple(map(build_term, body))
        return Term(label, terms, optional, repeated, evidence and Evidence(*evidence))

    return build_term(json.loads(zlib.decompress(payload)))


def _merge_terms(terms: Sequence[Term], body: tuple[Term, ...]) -> Term:
    labels, _, optional, repeated, evidence, blocks = zip(*terms)
    non_null_evidence = list(filter(None, evidence))
    pooled = (
        Evidence.pooled(non_null_evidence)
        if len(non_null_evidence) > 1
        else next(iter(non_null_evidence), None)
    )
    merged_blocks = tuple(itertools.chain(*blocks))
    return Term(labels[0], body, any(optional), any(repeated), pooled, merged_blocks)


def _collapse_repeats(terms: list[Term]) -> tuple[Term, ...]:
    """Collapse consecutive terms with the same pattern into one repeated term.

    Short runs of generic containers stay separate until their count differs between pages.
    """

    def merge_run(matching_terms: Sequence[Term]) -> Term:
        return _merge_terms(
            matching_terms,
            tuple(map(merge_run, zip(*[term.body for term in matching_terms]))),
        )

    collapsed = []
    for label, same_label in itertools.groupby(terms, lambda term: term.label):
        if len(siblings := list(same_label)) < (
            _MIN_REPEATS_TO_COLLAPSE if ">" in label else 2
        ):
            collapsed += siblings
            continue
        for _, same_pattern in itertools.groupby(siblings, Term.pattern):
            run = list(same_pattern)
            collapsed.append(merge_run(run)._replace(repeated=len(run) > 1))
    return tuple(collapsed)


def _align_bodies(one: Sequence[Term], other: Sequence[Term]) -> tuple[Term, ...]:
    """Align two bodies. Each is stored as a stack with its next term on top."""
    aligned = []
    stacks = (list(reversed(one)), list(reversed(other)))
    left, right = stacks
    while left or right:
        if left and right:
            _regroup(left, right[-1])
            _regroup(right, left[-1])
            if left[-1].label == right[-1].label:
                aligned.append(generalize(left.pop(), right.pop()))
                continue
        if not (_absorb_repeat(aligned, right) or _absorb_repeat(aligned, left)):
            gaps = [
                (n, stack)
                for stack, opposite in (stacks, stacks[::-1])
                if (n := _distance_to_match(stack, opposite))
            ]
            n_terms, stack = min(
                gaps, key=lambda gap: gap[0], default=(1, right or left)
            )
            aligned += [stack.pop()._replace(optional=True) for _ in range(n_terms)]
    return tuple(aligned)


def _distance_to_match(stack: list[Term], opposite: list[Term]) -> int:
    """Count the terms to skip in ``stack`` to match the top of ``opposite``; 0 if none matches."""
    target_label = opposite[-1].label.lstrip(GROUP) if opposite else None
    labels = (term.label.lstrip(GROUP) for term in reversed(stack if opposite else ()))
    return next((n for n, label in enumerate(labels) if label == target_label), 0)


def _regroup(stack: list[Term], group: Term) -> None:
    """Group the top terms of ``stack`` in place if they form one repetition of ``group``."""
    if group.label == GROUP + stack[-1].label:
        repetition = [stack.pop()]
        for member in group.body[1:]:
            if stack and stack[-1].label == member.label:
                repetition.append(stack.pop())
        stack.append(Term(group.label, tuple(repetition)))


def _absorb_repeat(aligned: list[Term], stack: list[Term]) -> bool:
    """If the top of ``stack`` repeats the tail of ``aligned``, merge them into a repeated term."""
    if not (aligned and stack):
        return False
    _regroup(stack, aligned[-1])
    for width in range(1, min(len(aligned), len(stack), _MAX_GROUP_LENGTH) + 1):
        labels = [term.label for term in reversed(stack[-width:])]
        if [term.label for term in aligned[-width:]] == labels:
            repeat = _group_terms([stack.pop() for _ in range(width)])
            while [term.label for term in aligned[-width:]] == labels:
                repeat = generalize(_group_terms(aligned[-width:]), repeat)
                del aligned[-width:]
            aligned.append(repeat._replace(repeated=True))
            return True
    return False


def _group_terms(terms: list[Term]) -> Term:
    return terms[0] if len(terms) == 1 else Term(GROUP + terms[0].label, tuple(terms))
