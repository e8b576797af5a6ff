"""Identify the wrapper slots that contain the article, using site-wide slot evidence."""

import re
from collections.abc import Iterator, Sequence, Set
from typing import NamedTuple

from starloom.llm.html_tokens import BOILERPLATE_MARKER, HEADING_TAGS, LINKS
from starloom.llm.wrappers import GROUP, Evidence, Term

# Elements that contain prose, and elements that can be part of an article but never its root.
_PROSE_TAGS = HEADING_TAGS | {"p", "pre"}
_CONTENT_TAGS = _PROSE_TAGS | {"blockquote", "dl", "figure", "ol", "ul"}

# Elements that label the content after them, often with the same text on every page.
_CAPTION_TAGS = HEADING_TAGS - {"h1"} | {"caption", "dt", "th"}

# A slot is template text if it has only one distinct value across at least this many distinct pages.
_MIN_TEMPLATE_PAGES = 3

# Per-character weights for template text, which only acts as a tiebreaker, and for repeated
# records with nested elements, such as comments or teasers.
_TEMPLATE_WEIGHT = 1e-6
_RECORD_WEIGHT = 0.25

# Score multipliers for elements that contain an article or main tag, or the headline.
_SEMANTIC_MARKUP_BONUS = 8
_HEADLINE_BONUS = 2

# Minimum share of the total sibling score for the article search to descend into an element.
_DOMINANT_SHARE = 0.6


class _Box(NamedTuple):
    """An element or slot, weighted by its typical number of page-specific characters."""

    label: str
    tag: str
    weight: float
    children: Sequence["_Box"] = ()
    blocks: Sequence[int] = ()
    is_template: bool = False

    def walk(self) -> Iterator["_Box"]:
        stack = [self]
        while stack:
            yield (box := stack.pop())
            stack += box.children

    def holds(self, *tags: str) -> bool:
        return any(box.tag in tags for box in self.walk())

    def appeal(self) -> float:
        headline_weight = sum(box.weight for box in self.walk() if box.tag == "h1")
        bonus = _SEMANTIC_MARKUP_BONUS if self.holds("article", "main") else 1
        bonus *= _HEADLINE_BONUS if headline_weight >= 1 else 1
        return headline_weight + bonus * (self.weight - headline_weight)


def select_article_blocks(
    matched: Term, page_evidence: dict[int, Evidence]
) -> list[int]:
    """Return the indices of the article's blocks, given a wrapper matched to the page.

    Navigation, marked boilerplate and template text are excluded. The article is the innermost
    element containing most of the page-specific text, plus its headline and any template captions
    that directly precede that text. Slots that are new to the wrapper fall back to
    ``page_evidence``, which is keyed by each slot's first block index.
    """
    page_boxes = _build_weighted_boxes(matched, page_evidence)
    content = _remove_boilerplate(page_boxes, sum(box.weight for box in page_boxes))
    region = [_remove_nested_articles(root) for root in _find_article_region(content)]
    boxes = [box for root in region for box in root.walk()]
    only_template = all(box.is_template for box in boxes if box.blocks)
    selected = {
        i for box in boxes if only_template or not box.is_template for i in box.blocks
    }
    if not selected:
        return []
    if all(box.tag != "h1" for box in boxes):
        selected.update(_find_headline_and_lead(list(content[0].walk()), min(selected)))
    caption_tags = (
        _CAPTION_TAGS | {"h1"} if region[0].tag == "article" else _CAPTION_TAGS
    )
    for index in reversed(_collect_blocks(boxes, caption_tags, is_template=True)):
        if index + 1 in selected:
            selected.add(index)
    return sorted(selected)


def _collect_blocks(
    boxes: list[_Box], tags: Set[str], is_template: bool = False
) -> list[int]:
    slots = [slot for box in boxes if box.tag in tags for slot in box.children]
    return sorted(
        i for slot in slots if slot.is_template == is_template for i in slot.blocks
    )


def _find_headline_and_lead(page_boxes: list[_Box], body_start: int) -> list[int]:
    """Return the block indices of the last headline before the body and the paragraphs between."""
    headline = [i for i in _collect_blocks(page_boxes, {"h1"}) if i < body_start][-1:]
    lead = range(min(headline, default=body_start), body_start)
    return headline + [i for i in _collect_blocks(page_boxes, {"p"}) if i in lead]


def _remove_nested_articles(root: _Box) -> _Box:
    """Drop nested articles (comments or teasers) if the root article has its own paragraphs."""

    def prune(box: _Box) -> _Box:
        children = [
            child
            for child in box.children
            if child.label.partition(".")[0] != "article"
        ]
        return box._replace(children=list(map(prune, children)))

    return (
        pruned if root.tag == "article" and (pruned := prune(root)).holds("p") else root
    )


def _build_weighted_boxes(
    term: Term, page_evidence: dict[int, Evidence], in_prose: bool = False
) -> list[_Box]:
    """Build the weighted boxes for a term, skipping link lists and slots absent from the page."""
    if term.is_slot:
        if not term.blocks or (term.label == LINKS and not in_prose):
            return []
        evidence = term.evidence or page_evidence[term.blocks[0]]
        is_template = (
            len(evidence.texts) == 1 and len(evidence.pages) >= _MIN_TEMPLATE_PAGES
        )
        distinct_ratio = (
            _TEMPLATE_WEIGHT
            if is_template
            else min(1, len(evidence.texts) / len(evidence.pages))
        )
        weight = distinct_ratio * evidence.n_chars / evidence.n_pages
        return [_Box(term.label, term.label, weight, (), term.blocks, is_template)]
    if term.label.startswith(GROUP):
        return [
            box
            for subterm in term.body
            for box in _build_weighted_boxes(subterm, page_evidence, in_prose)
        ]

    tag = re.match(r"!?([^.>]*)", term.label)[1]
    children = [
        box
        for subterm in term.body
        for box in _build_weighted_boxes(subterm, page_evidence, tag in _PROSE_TAGS)
    ]
    if term.repeated and tag != "section" and any(child.children for child in children):
        tag = "record"
    return _wrap_in_box(term.label, tag, children)


def _wrap_in_box(label: str, tag: str, children: list[_Box]) -> list[_Box]:
    weight = sum(child.weight for child in children) * (
        _RECORD_WEIGHT if tag == "record" else 1
    )
    return [_Box(label, tag, weight, children)] if children else []


def _remove_boilerplate(boxes: Sequence[_Box], page_weight: float) -> list[_Box]:
    """Drop boxes marked as boilerplate.

    A box that contains most of the page and an h1 or main tag, such as a page-wide form, is kept.
    """
    content = []
    for box in boxes:
        if box.blocks:
            content.append(box)
        elif (
            box.label[0] != BOILERPLATE_MARKER
            or box.weight > page_weight / 2
            and box.holds("h1", "main")
        ):
            content += _wrap_in_box(
                box.label, box.tag, _remove_boilerplate(box.children, page_weight)
            )
    return content


def _find_article_region(region: list[_Box]) -> list[_Box]:
    """Return the article's root element, or several at the same depth if they share a label."""
    while (children := [c for box in region for c in box.children]) and region[
        0
    ].tag != "article":
        best = max(children, key=_Box.appeal)
        same_label = [box for box in children if box.label == best.label]
        is_dominant = sum(map(_Box.appeal, same_label)) >= _DOMINANT_SHARE * sum(
            map(_Box.appeal, children)
        )
        stop_tags = (
            _CONTENT_TAGS
            if all(child.blocks for child in best.children)
            else _PROSE_TAGS
        )
        has_prose_sibling = any(
            box.tag in stop_tags and box.weight >= 1 for box in children
        )
        if best.blocks or best.tag in _CONTENT_TAGS or not is_dominant:
            break
        if has_prose_sibling and not best.holds("article", "main", "h1"):
            break
        region = same_label
    return region
