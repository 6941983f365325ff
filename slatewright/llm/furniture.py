"""Detect the boilerplate lines around a page's article from markup hints or page structure.

Reader comments are as text-dense as the article, so a text-to-tag ratio cannot separate the two.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np

from slatewright.llm.page_lines import CONTAINER_TAGS, HEADING_TAGS, Element, Line

COMMENTS_HEADING = re.compile(
    r"(\d+ |reader )?comments( \(\d+\))?|\d+ (comment|replies|responses)|leave a (comment|reply)",
    re.IGNORECASE,
)
# Tags that can wrap a single reader comment, and tags that can contain its byline.
POST_TAGS = frozenset("article div li".split())
BYLINE_TAGS = frozenset("address article div footer header".split())
MAX_BYLINE_CHARS = 80
# Maximum number of non-post lines in a thread, such as a heading and a "more comments" link.
MAX_THREAD_EXTRAS = 2
MIN_MENU_ITEMS = 3


def outside_menus_and_threads(
    blocks: list[Element], lines: list[Line], visible: np.ndarray
) -> np.ndarray:
    """Return a mask of the `visible` lines outside any detected menu or comment thread."""
    keep_mask = visible & ~_in_menus(lines)
    for thread in _find_comment_threads(
        blocks, lines, _find_first_body_line(lines, keep_mask)
    ):
        keep_mask[thread.first : thread.end] = False
    return keep_mask


def find_headline(lines: list[Line], visible: np.ndarray) -> int:
    """Return the index of the first highest-level `visible` heading, or `len(lines)` if none."""
    headings = (
        i
        for i in np.flatnonzero(visible).tolist()
        if lines[i].block.tag in HEADING_TAGS
    )
    return min(headings, key=lambda i: lines[i].block.tag, default=len(lines))


def outside_marked_elements(
    blocks: list[Element], lines: list[Line], should_exclude: Callable[[Element], bool]
) -> np.ndarray:
    """Return a mask of lines outside the excluded marked elements, preserving article headlines."""
    titles = [block for block in blocks if block.tag == "h1"]
    paragraph_parents = {block.parent for block in blocks if block.tag == "p"}

    def is_headline(heading: Element) -> bool:
        in_header = heading.parent.tag == "header"
        container = heading.parent.parent
        if heading.article:
            return heading.article not in excluded and (
                in_header or heading.tag == "h1"
            )
        if not in_header or heading not in titles[-1:]:
            return False
        has_text = (
            container.tag in ("div", "section") and container in paragraph_parents
        )
        return has_text or container.tag == "main"

    excluded = set()
    for block in blocks:
        if (
            block.tag in HEADING_TAGS
            and block.parent.parent not in excluded
            and is_headline(block)
        ):
            continue
        if block.parent in excluded or block.mark and should_exclude(block):
            excluded.add(block)
    return np.array([line.block not in excluded for line in lines])


def _in_menus(lines: list[Line]) -> np.ndarray:
    """Return a mask of menu lines, detected as runs of link-only list items."""
    link_flags = (
        line.block.tag == "li" and line.link_chars >= len(line.text) for line in lines
    )
    runs = [(is_link, len(list(run))) for is_link, run in groupby(link_flags)]
    is_menu = [is_link and length >= MIN_MENU_ITEMS for is_link, length in runs]
    return np.repeat(is_menu, [length for _, length in runs])


def _find_first_body_line(lines: list[Line], keep_mask: np.ndarray) -> int:
    """Return the index of the first body line after the headline, defaulting to the last line."""
    candidates = (
        i
        for i in range(find_headline(lines, keep_mask) + 1, len(lines))
        if keep_mask[i]
    )
    return next(
        (i for i in candidates if lines[i].block.tag not in HEADING_TAGS),
        len(lines) - 1,
    )


def _find_comment_threads(
    blocks: list[Element], lines: list[Line], body_start: int
) -> Iterator[Element]:
    """Yield unmarked comment elements that start after line `body_start`.

    Matches articles nested in the main article, containers with a comments heading, and sequences
    of posts that each start with a byline.
    """
    article = lines[body_start].block.article
    post_groups = defaultdict(list)
    for block in blocks:
        if not body_start < block.first < block.end:
            continue
        first_line = lines[block.first]
        if article and block.tag == "article" and block.parent.article is article:
            yield block
        elif block.tag in CONTAINER_TAGS and first_line.block.tag in HEADING_TAGS:
            if COMMENTS_HEADING.fullmatch(first_line.text):
                yield block
        elif (
            block.tag in POST_TAGS
            and block.end - block.first > 1
            and _is_byline(first_line)
        ):
            post_groups[block.parent, block.tag, block.classes].append(block)
    for (thread, _, _), posts in post_groups.items():
        n_extra_lines = (
            thread.end - thread.first - sum(post.end - post.first for post in posts)
        )
        if (
            len(posts) > 1
            and thread.first > body_start
            and n_extra_lines <= MAX_THREAD_EXTRAS
        ):
            if all(_has_post_body(lines[post.first + 1 : post.end]) for post in posts):
                yield thread


def _is_byline(line: Line) -> bool:
    return (
        line.block.tag in BYLINE_TAGS
        and len(line.text) <= MAX_BYLINE_CHARS
        and line.text[-1] != "?"
    )


def _has_post_body(lines: list[Line]) -> bool:
    """Check that the lines have prose (unlike grid cells) and no heading (unlike a column)."""
    is_prose = (
        line.block.tag == "p" or len(line.text) > MAX_BYLINE_CHARS for line in lines
    )
    return any(is_prose) and not any(line.block.tag in HEADING_TAGS for line in lines)
