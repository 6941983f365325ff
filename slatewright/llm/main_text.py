"""Main text extraction from web pages using per-line text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010): the ratios are
smoothed with a Gaussian kernel and split into two clusters to find the content threshold.
Boilerplate markers only weight the ratios. The region with the most content is then expanded to its
enclosing element, which recovers the headline and the article's short lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slatewright.llm.arrays import run_start_mask, lengths_to_offsets, split_batches
from slatewright.llm.furniture import (
    find_headline,
    outside_marked_elements,
    outside_menus_and_threads,
)
from slatewright.llm.page_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    LineReader,
    BoilerplateMark,
)

PARAGRAPH_TAGS = HEADING_TAGS | {"p"}
# Score multiplier for text below a headline, and the maximum distance to that headline in lines.
HEADLINE_BOOST = 8
MAX_HEADLINE_DISTANCE = 3
# Weight applied to a line's ratio and text length when it is hinted to be boilerplate.
HINT_WEIGHT = 0.25
# Longest run of below-threshold lines to include when the article has no enclosing element.
MAX_GAP = 8
# Character references this long overflow Unicode, and the longest exceed Python's int parsing limit.
OVERSIZED_CHAR_REF = re.compile(r"&#(\d{32,})")


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from `html` for each page.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; `<br>` ends a block. Null, empty and contentless pages produce an empty string.
    Malformed HTML is parsed on a best-effort basis, and long pages are never truncated. `sigma` is
    the smoothing width in lines. If regions tie on content, the first is used.

    Rows are processed independently, so duplicates are preserved and there is no shuffle. Other
    columns are ignored regardless of name, and empty input produces empty output.
    """
    schema = pages.select("page_id", "url").schema.add("text", "string")
    return pages.select("page_id", "url", "html").mapInArrow(
        partial(_extract_partition, sigma), schema
    )


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    page = LineReader()
    page.feed(
        OVERSIZED_CHAR_REF.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", html or ""
        )
    )
    page.close()
    lines = page.lines
    if not lines:
        return ""

    non_link_chars = np.array(
        [max(len(line.text) - line.link_chars, 0) for line in lines]
    )
    ratios = non_link_chars / np.maximum([line.n_tags for line in lines], 1)
    weights = _line_weights(page, non_link_chars, ratios, sigma)
    is_content = content_lines(ratios * weights, sigma)
    if not (scores := non_link_chars * weights * is_content).any():
        return ""

    region, best_block = _densest_region(
        page, scores, is_content, find_headline(lines, weights)
    )
    ancestors = set(_self_and_ancestors(best_block))
    is_dense = content_lines(ratios * (weights > 0), sigma)
    keep_mask = outside_marked_elements(
        page.blocks,
        lines,
        lambda block: not (
            block in ancestors or _is_content_section(page, block, is_dense)
        ),
    )
    return "\n".join(lines[i].text for i in region if weights[i] and keep_mask[i])


def content_lines(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Return a mask of the lines in the upper cluster of smoothed text-to-tag ratios.

    Dense lines are weighted heavily so that a page's many sparse lines do not lower the threshold.
    """
    smoothed = smooth(np.log1p(ratios), sigma)
    return smoothed >= two_means_threshold(smoothed, (1 + ratios) ** 2)


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian moving average, renormalizing the kernel at the edges."""
    radius = max(1, round(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(values)), kernel)
    return (np.convolve(values, kernel) / weights)[radius:-radius]


def two_means_threshold(values: np.ndarray, weights: np.ndarray | int = 1) -> float:
    """Return the 2-means decision threshold, with the boilerplate centroid fixed at zero."""
    threshold = 0
    while (
        new_threshold := np.average(values, weights=weights * (values >= threshold)) / 2
    ) > threshold:
        threshold = new_threshold
    return threshold


def _extract_partition(
    sigma: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", 8 << 20):
        texts = [main_text(html, sigma) for html in batch["html"].to_pylist()]
        yield batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )


def _line_weights(
    page: LineReader, non_link_chars: np.ndarray, ratios: np.ndarray, sigma: float
) -> np.ndarray:
    """Return each line's weight: 0 for boilerplate, `HINT_WEIGHT` if only hinted, otherwise 1.

    Some pages wrap the article in a form, or in a `div` named after its sidebar. Named and hinted
    markers are therefore ignored on an element that contains the headline and, based on the
    unweighted ratios, most of the content.
    """
    blocks, lines = page.blocks, page.lines
    not_declared = outside_marked_elements(
        blocks, lines, lambda block: block.mark is BoilerplateMark.DECLARED
    )
    headline_idx = find_headline(lines, not_declared)
    cum_chars = lengths_to_offsets(
        non_link_chars * not_declared * content_lines(ratios, sigma)
    )

    def is_boilerplate(marks: tuple[BoilerplateMark, ...], block: Element) -> bool:
        has_most_content = (
            2 * (cum_chars[block.end] - cum_chars[block.first]) > cum_chars[-1]
        )
        wraps_article = has_most_content and block.first <= headline_idx < block.end
        return (
            block.mark is BoilerplateMark.DECLARED
            or block.mark in marks
            and not wraps_article
        )

    not_named = outside_marked_elements(
        blocks, lines, partial(is_boilerplate, (BoilerplateMark.NAMED,))
    )
    not_hinted = outside_marked_elements(
        blocks,
        lines,
        partial(is_boilerplate, (BoilerplateMark.NAMED, BoilerplateMark.HINTED)),
    )
    return outside_menus_and_threads(blocks, lines, not_named) * np.where(
        not_hinted, 1, HINT_WEIGHT
    )


def _densest_region(
    page: LineReader, scores: np.ndarray, is_content: np.ndarray, headline_idx: int
) -> tuple[Iterable[int], Element]:
    """Return the line indices around the top-scoring line group, and the block of its best line.

    An article's paragraphs form one group, whereas each comment or notice forms its own small one.
    The first group with content below the headline is boosted, twice if inside an `article`. The
    boost is skipped if there is more content above the headline, as is the case for a teaser.
    """
    lines = page.lines
    group_ids = _group_similar_lines(page)
    group_scores = np.bincount(group_ids, scores)
    if len(
        below_headline := headline_idx + 1 + np.flatnonzero(scores[headline_idx + 1 :])
    ):
        if (
            scores[:headline_idx].sum()
            <= group_scores[lead_group := group_ids[below_headline[0]]]
        ):
            group_scores[lead_group] *= HEADLINE_BOOST ** (
                2 if lines[below_headline[0]].block.article else 1
            )
    in_best_group = group_ids == group_scores.argmax()
    best_block = lines[np.argmax(scores * in_best_group)].block
    if container := next(
        (x for x in _self_and_ancestors(best_block) if x.tag in ("article", "main")),
        None,
    ):
        return range(container.first, container.end), best_block

    # Treat a line of mostly links as an unmarked menu, unless it is a paragraph or heading.
    is_prose = np.array([len(line.text) > 2 * line.link_chars for line in lines])
    is_eligible = is_prose | [line.block.tag in PARAGRAPH_TAGS for line in lines]
    if not any(
        x.tag in CONTAINER_TAGS and x.end - x.first < len(lines)
        for x in _self_and_ancestors(best_block)
    ):
        run_ids = np.cumsum(run_start_mask(is_content))
        is_eligible &= is_content | (np.bincount(run_ids)[run_ids] <= MAX_GAP)
    first, last = np.flatnonzero(
        in_best_group & (is_eligible & is_prose | (scores > 0))
    )[[0, -1]]
    headline_range = range(max(first - MAX_HEADLINE_DISTANCE, 0), first + 1)
    start = max(
        (i for i in headline_range if lines[i].block.tag == "h1" and is_prose[i]),
        default=first,
    )
    return (
        i for i in range(start, last + 1) if is_eligible[i] or i == start
    ), best_block


def _self_and_ancestors(block: Element | None) -> Iterator[Element]:
    while block:
        yield block
        block = block.parent


def _is_content_section(
    page: LineReader, block: Element, is_content: np.ndarray
) -> bool:
    """Return whether to override a block's boilerplate hint.

    This applies to a section whose text is mostly content in its direct child paragraphs.
    """
    lines = page.lines[block.first : block.end]
    if block.mark is not BoilerplateMark.HINTED or block.tag == "form" or not lines:
        return False
    is_child_paragraph = [
        line.block.tag == "p" and line.block.parent is block for line in lines
    ]
    lengths = np.array([len(line.text) for line in lines])
    is_section = block.tag == "section" or lines[0].block.tag in HEADING_TAGS
    return (
        is_section
        and 2 * lengths @ (is_content[block.first : block.end] & is_child_paragraph)
        > lengths.sum()
    )


def _group_similar_lines(page: LineReader) -> np.ndarray:
    """Return a group ID per line, shared by lines with the same wrapper in equivalent containers.

    A container with a single line is treated as that line's wrapper. Sibling containers are
    equivalent if they are sections or share a class. Nested article sections join the group of the
    surrounding text.
    """
    root = page.blocks[0]
    sections = _find_sections(page)
    group_keys = {root: (root, None)}
    for block in page.blocks[1:]:
        container, wrapper = group_keys[block.parent]
        if block in sections:
            wrapper = None
        elif block.tag in CONTAINER_TAGS and block.end - block.first > 1:
            merge_siblings = block.tag == "section" or block.classes
            container = (
                (block.parent, block.tag, block.classes) if merge_siblings else block
            )
            wrapper = None
        elif block.tag in CONTAINER_TAGS and block.tag != "td":
            wrapper = wrapper or (block.tag, block.classes)
        group_keys[block] = container, wrapper
    key_to_id = {}
    return np.array(
        [
            key_to_id.setdefault(group_keys[line.block], len(key_to_id))
            for line in page.lines
        ]
    )


def _find_sections(page: LineReader) -> set[Element]:
    """Find paragraph containers nested below the headline, in an element with its own paragraphs.

    Repeated sibling `div`s with the same class and no headings are excluded as unrelated lists.
    """
    paragraph_parents = {block.parent for block in page.blocks if block.tag == "p"}
    containers = {
        block for block in paragraph_parents if block.tag in ("div", "section")
    }
    sibling_counts = Counter(
        (block.parent, block.tag, block.classes) for block in containers
    )
    article_roots, sections = set(), set()
    for block in page.blocks:
        is_nested = block.parent in article_roots or block.parent in sections
        if block.tag == "h1" and block.parent in containers:
            article_roots.add(block.parent)
        elif is_nested and block in containers and block.end - block.first > 1:
            is_section = (
                block.tag == "section"
                or page.lines[block.first].block.tag in HEADING_TAGS
            )
            if (
                is_section
                or sibling_counts[block.parent, block.tag, block.classes] == 1
            ):
                sections.add(block)
    return sections - article_roots
