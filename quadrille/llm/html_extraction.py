"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, WWW 2010).

Content has many characters per tag, while boilerplate has few. Per-line ratios are smoothed with a Gaussian
kernel and thresholded into two clusters. Lines in the upper cluster locate the content region, which is
expanded to the enclosing element so that an article keeps its headings and short paragraphs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quadrille.llm.arrays import limit_arrow_batch_size
from quadrille.llm.html_lines import Element, Line, parse_lines
from quadrille.runtime import register_module_by_value

# A sibling of the densest element counts as content if it has at least this fraction of that element's dense text.
MIN_SIBLING_RATIO = 0.5
# An element in the content region is treated as a link list if its fraction of non-link text is below this value.
MIN_NON_LINK_RATIO = 0.35


def extract_main_text(pages: DataFrame, *, sigma: float = 1.0) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``, one trimmed block per line, without a shuffle.

    ``sigma`` is the standard deviation of the smoothing kernel, in lines. Null, empty and boilerplate-only
    pages produce an empty string. Long and malformed pages are processed in full, and extraction is
    deterministic. Ties between equally dense regions go to the first one. Empty input returns no rows.
    Other columns are preserved, and an existing ``text`` column is overwritten.
    """
    if sigma <= 0:
        raise ValueError("The kernel needs a positive width.")

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py() or "", sigma) for html in htmls),
            pa.string(),
            size=len(htmls),
        )

    return limit_arrow_batch_size(pages).withColumn("text", extract("html"))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single HTML page."""
    lines = parse_lines(html)
    ratios = np.array(
        [0 if line.furniture else line.n_plain / max(line.n_tags, 1) for line in lines]
    )
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, sigma)
    is_dense = (ratios > 0) & (
        smoothed >= min(find_cluster_threshold(smoothed), smoothed[ratios > 0].max())
    )
    dense_char_counts = Counter()
    for line_idx in np.flatnonzero(is_dense):
        dense_char_counts[_get_paragraph_container(lines[line_idx].container)] += lines[
            line_idx
        ].n_plain
    return "\n".join(
        line.text
        for region in _find_content_regions(lines, dense_char_counts)
        for line in _filter_content_lines(lines, region)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, truncating and renormalizing the kernel at the array boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * np.square(np.arange(-radius, radius + 1) / sigma))
    return (
        np.convolve(values, kernel)[radius:-radius]
        / np.convolve(np.ones(len(values)), kernel)[radius:-radius]
    )


def find_cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the two-way split that minimizes within-cluster variance."""
    values = np.sort(values)
    if len(values) == 1:
        return values[0]
    n_lower = np.arange(1, len(values))
    explained_variance = np.square(np.cumsum(values - values.mean())[:-1]) / (
        n_lower * n_lower[::-1]
    )
    return values[np.argmax(explained_variance) + 1]


def _get_paragraph_container(element: Element) -> Element:
    """Return the element, or its container if it acts as a paragraph (a single-line ``div`` or ``td`` with no class)."""
    is_paragraph = (
        element.tag in ("div", "td")
        and not element.style
        and element.stop - element.start == 1
    )
    return (
        element.container
        if is_paragraph and element.container.tag not in ("body", "html")
        else element
    )


def _find_content_regions(
    lines: list[Line], dense_char_counts: Counter
) -> list[Element]:
    """Return the ``article`` enclosing the densest element, or else that element and its content siblings."""
    ((densest, max_chars),) = dense_char_counts.most_common(1)
    ancestor = densest
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.container
    if ancestor:
        return [ancestor]

    def is_content(element: Element) -> bool:
        has_same_markup = (element.tag, element.style) == (densest.tag, densest.style)
        has_distinctive_markup = element.tag == "section" or element.style != ""
        return dense_char_counts[element] >= MIN_SIBLING_RATIO * max_chars or (
            has_same_markup and has_distinctive_markup
        )

    containers = dict.fromkeys(
        _get_paragraph_container(line.container) for line in lines
    )
    return [
        element
        for element in containers
        if element.container is densest.container and is_content(element)
    ]


def _filter_content_lines(lines: list[Line], region: Element) -> Iterator[Line]:
    """Yield a region's lines, dropping boilerplate and link lists but keeping headings in its own header."""
    region_lines = lines[region.start : region.stop]
    non_link_margin = Counter()
    for line in region_lines:
        non_link_margin[line.container] += line.n_plain - MIN_NON_LINK_RATIO * len(
            line.text
        )
    is_page = region.tag in ("body", "html")
    for line in region_lines:
        is_headline = line.is_heading and line.furniture == "header" and not is_page
        is_link_list = (
            non_link_margin[line.container] < 0
            or is_page
            and line.n_plain < MIN_NON_LINK_RATIO * len(line.text)
        )
        if is_headline or not line.furniture and not is_link_list:
            yield line


register_module_by_value(__name__)
