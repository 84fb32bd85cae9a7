"""Extract a page's main content using per-line text-to-tag ratios.

See Weninger et al., "CETR: Content Extraction via Tag Ratios", WWW 2010. Ratios are smoothed across lines and split
into two clusters; consecutive lines in the upper cluster form the content regions. Ratios alone would drop an
article's short lines and keep long reader comments, so two rules are added: text that the markup identifies as
boilerplate is ignored, and regions are expanded to the boundaries of their containing element.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import takewhile

import numpy as np
from pyspark.sql import DataFrame

from playmart.llm.pages.lines import HEADINGS, Element, Line, parse_page
from playmart.llm.tasks import as_text, make_scalar_udf, utf8

# A related element needs this fraction of the top-scoring element's dense text to count as part of the same article.
_MIN_SECTION_SHARE = 0.25
# Score multiplier for an element that starts with the page title.
_TITLE_BONUS = 4
# Headings that mark the end of the article.
_ARTICLE_END_PATTERN = re.compile(
    r"(?i)(\d+ |reader )?(comments?|replies)[\W\d]*|leave a \w+|related (articles|posts)"
)
# Lines above this link density are treated as menu entries, unless they are between dense lines or in a paragraph.
_MENU_SHARE = 0.6


def with_main_text(pages: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Add or replace the ``text`` column with the article from each row's full ``html``, one block per line.

    ``smoothing`` is the standard deviation of the Gaussian kernel, in lines. Pages that are null, empty or have no
    article yield an empty string, and malformed HTML is parsed on a best-effort basis. Every row is kept and
    processed independently.
    """
    extract_udf = make_scalar_udf(
        pages.sparkSession, lambda html: main_text(as_text(html), smoothing), "string"
    )
    return pages.withColumn("text", extract_udf(utf8("html")))


def main_text(html: str, smoothing: float = 1.0) -> str:
    lines, blocks = parse_page(html)
    non_link_chars = np.array([len(line.text) - line.linked_chars for line in lines])
    eligible = _within_declared_article(
        lines, non_link_chars, ~_boilerplate_mask(lines, blocks)
    )
    ratios = np.log1p(non_link_chars / [max(line.tags, 1) for line in lines]) * eligible
    if not ratios.any():
        return ""
    smoothed = smooth(ratios, smoothing)
    # Pad with zeros to represent markup-only lines; otherwise an all-text page would be split into two clusters.
    threshold = find_split_threshold(np.append(smoothed, np.zeros(len(lines))))
    dense_indices = np.flatnonzero(
        (ratios > 0) & (smoothed >= min(threshold, smoothed[ratios > 0].max()))
    ).tolist()
    container = _find_content_container(lines, dense_indices)
    dense_indices = [i for i in dense_indices if container.first <= i < container.end]

    def is_prose(index: int) -> bool:
        line = lines[index]
        in_content = dense_indices[0] <= index <= dense_indices[-1] or (
            container.article and line.element.tag in ("p", "h1")
        )
        return line.linked_chars <= _MENU_SHARE * len(line.text) or bool(in_content)

    first, end = container.first, container.end
    if container.tag in ("html", "body"):
        first = min(takewhile(is_prose, range(dense_indices[0], first - 1, -1)))
        end = max(takewhile(is_prose, range(dense_indices[-1], end))) + 1
    elif not any(line.element.tag == "h1" for line in lines[first:end]):
        preceding = takewhile(is_prose, reversed(range(first)))
        first = next(
            (i for i in preceding if lines[i].element.tag == "h1" and eligible[i]),
            first,
        )
    return "\n".join(
        lines[i].text for i in range(first, end) if eligible[i] and is_prose(i)
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalizing the kernel at the edges so its weights sum to one."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def find_split_threshold(values: np.ndarray) -> float:
    """Split the values into two clusters with minimal within-cluster variance and return the upper one's minimum."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_counts = np.arange(1, len(sorted_values))
    prefix_sums = np.cumsum(sorted_values)
    split_scores = (
        prefix_sums[:-1] ** 2 / lower_counts
        + (prefix_sums[-1] - prefix_sums[:-1]) ** 2 / lower_counts[::-1]
    )
    return sorted_values[split_scores.argmax() + 1]


def _boilerplate_mask(lines: list[Line], blocks: list[Element]) -> np.ndarray:
    """Return a mask of the lines in menus, ads, comments and other boilerplate.

    An element containing the page title and most of the text is treated as an article wrapper, regardless of its
    name. Headings in an article's own header count as article content.
    """
    cum_chars = np.cumsum([0, *(len(line.text) for line in lines)])
    cum_titles = np.cumsum([0, *(line.element.tag == "h1" for line in lines)])
    mask, masked_end = np.zeros(len(lines), bool), 0
    for block in blocks:
        first, end = block.first, block.end
        if not block.is_furniture or end <= masked_end:
            continue
        is_wrapper = (
            cum_titles[end] > cum_titles[first]
            and 2 * (cum_chars[end] - cum_chars[first]) > cum_chars[-1]
        )
        if is_wrapper and block.tag not in ("header", "footer", "nav", "aside"):
            continue
        is_article_header = block.article is not None and (
            block.tag == "header" or cum_titles[end] > cum_titles[first]
        )
        mask[first:end] = (
            [line.element.tag not in HEADINGS for line in lines[first:end]]
            if is_article_header
            else True
        )
        masked_end = end
    for i, line in enumerate(lines):
        if (
            line.element.tag in HEADINGS
            and line.element.tag != "h1"
            and _ARTICLE_END_PATTERN.fullmatch(line.text)
        ):
            mask[i : line.element.box.end] = True
    return mask


def _within_declared_article(
    lines: list[Line], non_link_chars: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Restrict ``eligible`` to the article declared in the markup, if it contains the title or enough of the text."""
    is_title = np.array([line.element.tag == "h1" for line in lines], bool)
    in_article = eligible & np.array(
        [line.element.article is not None for line in lines], bool
    )
    if (in_article & is_title).any():
        return in_article
    has_enough_text = (
        non_link_chars[in_article].sum()
        > _MIN_SECTION_SHARE * non_link_chars[eligible].sum()
    )
    return in_article | (eligible & is_title) if has_enough_text else eligible


def _find_content_container(lines: list[Line], dense_indices: list[int]) -> Element:
    """Return the innermost element containing the section with the most dense text and any related sections."""
    weights: Counter[Element] = Counter()
    for i in dense_indices:
        article = lines[i].element.article
        box = lines[i].element.box
        weights[article if article and article.tag == "article" else box] += len(
            lines[i].text
        )

    def score_element(element: Element) -> int:
        opening_lines = lines[
            max(element.first - 1, 0) : min(element.first + 3, element.end)
        ]
        return weights[element] * (
            _TITLE_BONUS
            if any(line.element.tag == "h1" for line in opening_lines)
            else 1
        )

    container = best = max(weights, key=score_element)
    parts = [
        part
        for part, weight in weights.items()
        if weight >= _MIN_SECTION_SHARE * weights[best] and _are_related(part, best)
    ]
    first = min(part.first for part in parts)
    end = max(part.end for part in parts)
    while container.parent and (
        container.first > first or container.end < end or _is_fragment(container, lines)
    ):
        container = container.parent.box
    return container


def _are_related(element: Element, other: Element) -> bool:
    are_nested = element.first < other.end and other.first < element.end
    return are_nested or (element.parent, element.tag, element.classes) == (
        other.parent,
        other.tag,
        other.classes,
    )


def _is_fragment(element: Element, lines: list[Line]) -> bool:
    """Return whether a layout element is only a paragraph or an untitled section within a larger element."""
    is_untitled_section = (
        element.tag == "section" and lines[element.first].element.tag != "h1"
    )
    return element.article is not element and (
        is_untitled_section or element.end - element.first == 1
    )
