"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A linear classifier scores each block with its log odds of being content. The scores become
capacities from the source (content) or to the sink (boilerplate). Smoothness edges connect
consecutive blocks and siblings, with higher capacity for blocks closer in the tree. As a result,
a short line between two paragraphs is kept, while an isolated sentence among menus is dropped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from math import log
from operator import mul
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from indexmill.llm.html_blocks import Block, Element, Page
from indexmill.llm.min_cut import find_source_side
from indexmill.llm.texts import map_texts

# Capacities are integers, in tenths of log odds. Tree distance between blocks is capped at _MAX_STEPS.
_TENTHS = 10
_NEIGHBOUR_CAPACITY = 24
_SIBLING_CAPACITY = 4
_MAX_STEPS = 8
_LONG_BLOCK_CHARS = 400
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset("p blockquote pre".split())
# English-only patterns for notices and for the headings of comment and teaser sections.
_NOTICE = re.compile(
    r"\N{COPYRIGHT SIGN}|cookies|rights reserved|privacy policy|newsletter|advertisement|sponsored"
)
_BOILERPLATE_HEADING = re.compile(
    r"(?i)[\W\d]*(?:(?:reader )?comments?|replies|responses|leave a \w+|related(?: \w+)?|most read)[\W\d]*"
)


class BlockFeatures(NamedTuple):
    """A block's feature values, or the classifier's weight for each feature in log odds.

    In the field names, "furniture" means boilerplate and "story" is the element marked up as the
    article. If there is no such element, "core" is the container where the prose is concentrated.
    """

    constant: float
    log_length: float
    ends_sentence: float
    is_paragraph: float
    is_heading: float
    link_share: float
    listed_link_share: float
    reads_as_notice: float
    in_furniture: float
    in_story: float
    beside_story: float
    is_title: float
    in_core: float
    beside_core: float


WEIGHTS = BlockFeatures(
    constant=-3.0,
    log_length=0.7,
    ends_sentence=0.7,
    is_paragraph=0.5,
    is_heading=1.0,
    link_share=-4.5,
    listed_link_share=-4.0,
    reads_as_notice=-4.0,
    in_furniture=-14.0,
    in_story=6.0,
    beside_story=-6.0,
    is_title=12.0,
    in_core=2.0,
    beside_core=-3.0,
)


def main_text(html: Column | str, weights: BlockFeatures = WEIGHTS) -> Column:
    """Extract a page's article text, removing menus, notices, ads, forms, comments and markup.

    Character references are decoded, whitespace is collapsed to single spaces, and blocks are joined
    with a space in document order. The result is empty if the page is null or has no article. Each
    page is processed in full and independently, without a shuffle.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, weights) for page in pages.to_pylist()],
            pa.string(),
        )

    return map_texts(html, extract, "string")


def extract_page_text(html: str, weights: BlockFeatures = WEIGHTS) -> str:
    """Extract the article text from a single page. See ``main_text``."""
    page = Page(html)
    scores = [
        round(_TENTHS * sum(map(mul, features, weights)))
        for features in extract_block_features(page)
    ]
    content_mask = find_source_side(scores, _smoothness_edges(page.blocks))
    return " ".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def extract_block_features(page: Page) -> Iterator[BlockFeatures]:
    """Yield the classifier features for each block."""
    boilerplate = _find_boilerplate(page)
    candidate_blocks = [
        block for block in page.blocks if block.element not in boilerplate
    ]
    prose_chars = _prose_chars_by_element(page, candidate_blocks)
    n_titles = _sum_subtrees(page, Counter(_get_title_elements(candidate_blocks)))
    article = _find_declared_article(page, boilerplate, prose_chars, n_titles)
    content = _with_descendants(
        page,
        (
            {article}
            if article
            else _find_content_containers(page, candidate_blocks, prose_chars, n_titles)
        ),
    )
    # The title may be in the article's own header, or just before the element that contains its body.
    title_scope = content | {
        element
        for element in page.elements
        if article and element.container is article.container
    }
    title = next(
        (
            element
            for element in _get_title_elements(
                page.blocks if article else candidate_blocks
            )
            if element in title_scope
        ),
        None,
    )
    for text, link_density, element in page.blocks:
        in_content = element in content
        yield BlockFeatures(
            constant=1,
            log_length=log(min(len(text), _LONG_BLOCK_CHARS)),
            ends_sentence=text[-1] in ".!?\N{IDEOGRAPHIC FULL STOP}",
            is_paragraph=element.tag in _PARAGRAPH_TAGS,
            is_heading=element.tag in _HEADING_TAGS,
            link_share=link_density,
            listed_link_share=(
                0
                if element.tag in _PARAGRAPH_TAGS or element.tag in _HEADING_TAGS
                else link_density
            ),
            reads_as_notice=len(text) < _LONG_BLOCK_CHARS
            and bool(_NOTICE.search(text.lower())),
            in_furniture=element in boilerplate,
            in_story=bool(article) and in_content,
            beside_story=bool(article) and not in_content,
            is_title=element is title,
            in_core=not article and in_content,
            beside_core=not article and not in_content,
        )


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate and their descendants, ignoring markers on article wrappers."""
    prose_chars = _prose_chars_by_element(page, page.blocks)
    n_titles = _sum_subtrees(page, Counter(_get_title_elements(page.blocks)))
    n_main_tags = _sum_subtrees(
        page, Counter(element for element in page.elements if element.tag == "main")
    )

    def wraps_article(element: Element) -> bool:
        prose_ratio = prose_chars[element] / max(prose_chars[page.elements[0]], 1)
        has_most_prose = (n_titles[element] and prose_ratio > 0.5) or (
            element.names_story and prose_ratio > 0.8
        )
        return bool(
            n_main_tags[element]
            or (has_most_prose and element.tag in ("div", "form", "article", "section"))
        )

    boilerplate = {
        element
        for element in page.elements
        if element.is_furniture and not wraps_article(element)
    }
    first_children = {
        child for parent, child in pairwise(page.elements) if child.container is parent
    }
    for text, _, element in page.blocks:
        is_section_heading = (
            element.tag in _HEADING_TAGS
            and element in first_children
            and not n_titles[element.container]
        )
        if is_section_heading and _BOILERPLATE_HEADING.fullmatch(text):
            boilerplate.add(element.container)
    return _with_descendants(page, boilerplate)


def _find_declared_article(
    page: Page, boilerplate: set[Element], prose_chars: Counter, n_titles: Counter
) -> Element | None:
    """Return the top-ranked element marked as an article that has a title or enough prose, or None.

    An ``article`` tag outranks other markers, and a title with prose outranks prose alone. Among
    nested candidates of equal rank, the innermost one that contains most of the prose is chosen.
    """

    def rank(element: Element) -> tuple[bool, bool]:
        return element.tag == "article", bool(
            n_titles[element] and prose_chars[element]
        )

    candidates = [
        element
        for element in page.elements
        if (
            element.tag in ("article", "main")
            or (element.names_story and element.tag in ("div", "section", "td"))
        )
        and element not in boilerplate
        and (
            n_titles[element]
            or 4 * prose_chars[element] >= prose_chars[page.elements[0]]
        )
    ]
    if not candidates:
        return None
    best = max(candidates, key=lambda element: (rank(element), prose_chars[element]))
    min_chars = prose_chars[best] * (0.5 if n_titles[best] else 0.9)
    subtree = _with_descendants(page, {best})
    ties = [
        element
        for element in candidates
        if element in subtree and rank(element) == rank(best)
    ]
    return max(
        ties, key=lambda element: (prose_chars[element] >= min_chars, element.depth)
    )


def _find_content_containers(
    page: Page, blocks: list[Block], prose_chars: Counter, n_titles: Counter
) -> set[Element]:
    """The container in which the prose gathers, and its siblings if it is one of several like sections.

    An article's paragraphs lie side by side, whereas each comment or teaser is wrapped on its own.
    So the measure is the longest such run. The core is the innermost container of a title that has
    a third as much prose, or else that of the first run of half that length.
    """
    run_lengths = Counter()
    for block in blocks:
        run_lengths[_get_text_container(block.element)] += _prose_chars(block)
    longest_run = max(run_lengths.values(), default=0)
    title_containers = [
        element
        for element in page.elements
        if n_titles[element] and 3 * prose_chars[element] >= longest_run
    ]
    core = max(
        title_containers, key=lambda element: element.depth, default=page.elements[0]
    )
    if (
        longest_run
        and core.tag in ("html", "body")
        and 2 * run_lengths[core] < longest_run
    ):
        core = next(
            element
            for element, chars in run_lengths.items()
            if 2 * chars >= longest_run
        )
        while 3 * prose_chars[core] < prose_chars[page.elements[0]]:
            core = core.container
    if not (core.tag == "section" or core.attributes):
        return {core}
    signature = core.container, core.tag, core.attributes
    return {
        element
        for element in page.elements
        if (element.container, element.tag, element.attributes) == signature
    }


def _get_text_container(element: Element) -> Element:
    """Return the container of a block's element, or the element itself if it holds standalone text."""
    is_standalone = element.tag == "td" or (
        element.has_line_breaks and element.tag not in _PARAGRAPH_TAGS
    )
    return element if is_standalone or element.container is None else element.container


def _get_title_elements(blocks: list[Block]) -> Iterator[Element]:
    return (block.element for block in blocks if block.element.tag == "h1")


def _prose_chars_by_element(page: Page, blocks: list[Block]) -> Counter:
    """Count the characters in each element's subtree, excluding links and headings."""
    direct_chars = Counter()
    for block in blocks:
        direct_chars[block.element] += _prose_chars(block)
    return _sum_subtrees(page, direct_chars)


def _prose_chars(block: Block) -> int:
    return (
        0
        if block.element.tag in _HEADING_TAGS
        else round(len(block.text) * (1 - block.link_share))
    )


def _sum_subtrees(page: Page, counts: Counter) -> Counter:
    """Add each element's count to all of its ancestors, updating ``counts`` in place."""
    for element in reversed(page.elements[1:]):
        if element in counts:
            counts[element.container] += counts[element]
    return counts


def _with_descendants(page: Page, selected: set[Element]) -> set[Element]:
    for element in page.elements:
        if element.container in selected:
            selected.add(element)
    return selected


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    for i, (block, next_block) in enumerate(pairwise(blocks)):
        yield i, i + 1, _NEIGHBOUR_CAPACITY // max(
            _tree_distance(block.element, next_block.element), 2
        )
    last_sibling: dict[tuple, int] = {}
    for i, block in enumerate(blocks):
        sibling_key = block.element.container, block.element.tag
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], i, _SIBLING_CAPACITY
        last_sibling[sibling_key] = i


def _tree_distance(left: Element, right: Element) -> int:
    steps = 0
    while left is not right and steps < _MAX_STEPS:
        left, right = (
            (left.container, right)
            if left.depth >= right.depth
            else (left, right.container)
        )
        steps += 1
    return steps
