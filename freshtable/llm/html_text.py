"""Extract the main text of web pages using line-based text density.

Text length summed over a sliding window of lines rises sharply where an article begins and drops
to zero where it ends, while menus and notices produce only small, brief peaks (Chen, "General
web page content extraction based on the line-block distribution function", 2010).
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from freshtable.llm.batches import sanitize_utf8, with_computed_columns
from freshtable.llm.html_lines import Box, Line, StrippedPage, strip_markup

_RESULT_TYPE = pa.struct({"text": pa.string()})

# Score multipliers for text inside an article element and regions that start with a headline.
_ARTICLE_WEIGHT, _HEADLINE_WEIGHT = 8, 3

# Tags that explicitly mark the main content, and block tags that indicate prose.
_MAIN_CONTENT_TAGS = frozenset(("article", "main"))
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _SUBHEADING_TAGS | frozenset(
    "blockquote dd dt figcaption h1 li p pre".split()
)


class Thresholds(NamedTuple):
    # Sliding window size in lines. A window with no text ends a region.
    window: int = 3
    # Minimum characters in a dense window. If no window reaches it, the page's maximum is used.
    surge: int = 120


class _DenseRegion(NamedTuple):
    """A run of lines that reaches the density threshold and ends at the next empty window."""

    start: int
    end: int
    chars: int


def extract_main_text(
    pages: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Extract the main content of ``html`` into ``text``, one block per line in page order.

    Character references are decoded, and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages produce an empty string. This is a map without a shuffle: every row,
    including duplicates, is processed independently and in full. Other columns pass through,
    but an existing ``text`` column is overwritten.
    """

    def extract_batch(batch: pa.Array) -> pa.StructArray:
        return pa.array(
            [(extract_page_text(html, thresholds),) for html in batch.to_pylist()],
            _RESULT_TYPE,
        )

    return with_computed_columns(
        pages, sanitize_utf8("html"), _RESULT_TYPE, extract_batch
    )


def extract_page_text(html: str, thresholds: Thresholds = Thresholds()) -> str:
    """Extract the article text from a single page.

    Some sites wrap the whole page in apparent boilerplate, such as a form or a container with a
    sidebar class. If there is little text outside the wrapper and the text inside reaches the
    density threshold, the text inside is used instead.
    """
    lines, _, wrappers = page = strip_markup(html)
    text = _extract_article(page, thresholds)
    if (
        wrappers
        and len(text) < thresholds.surge
        and not any(line.in_article for line in lines)
    ):
        fallback_text = _extract_article(
            strip_markup(html, spared=wrappers), thresholds
        )
        if len(fallback_text) >= thresholds.surge:
            return fallback_text
    return text


def _extract_article(page: StrippedPage, thresholds: Thresholds) -> str:
    """Extract the top-scoring dense region, others in its container, and related short blocks."""
    lines = page.lines
    lengths = list(map(_text_length, page.lines))
    regions = list(_find_dense_regions(lengths, thresholds))
    if not regions:
        return ""

    def score_region(region: _DenseRegion) -> int:
        return region.chars * (
            _HEADLINE_WEIGHT if lines[region.start].is_headline else 1
        )

    def find_peak_line(region: _DenseRegion) -> int:
        return max(range(region.start, region.end), key=lengths.__getitem__)

    main_region = max(regions, key=score_region)
    peak_idx = find_peak_line(main_region)
    ancestors = [box for box in page.boxes if box.start <= peak_idx < box.end]
    other_boxes = [box for box in page.boxes if not box.start <= peak_idx < box.end]
    excluded_indices = _line_indices(
        _outermost_boxes([box for box in other_boxes if box.tag == "article"])
    )

    if content_box := next(
        (box for box in ancestors if box.tag in _MAIN_CONTENT_TAGS), None
    ):
        article_regions = [main_region]
    else:
        headline_box = _find_headline_box(lines, ancestors, main_region, thresholds)
        excluded_indices |= _line_indices(
            _find_unrelated_containers(
                lines, ancestors, other_boxes, headline_box, main_region
            )
        )
        article_regions = [
            region
            for region in regions
            if find_peak_line(region) not in excluded_indices
        ]
        content_box = _find_enclosing_box(
            lines, ancestors, headline_box, article_regions
        )

    # Non-prose text at either end of the whole page is site notices, not article content.
    is_whole_page = content_box.tag not in _MAIN_CONTENT_TAGS and _covers(
        content_box, ancestors[-1]
    )
    content_indices = [
        i
        for i in range(content_box.start, content_box.end)
        if lengths[i]
        and i not in excluded_indices
        and (lines[i].tag in _PROSE_TAGS or not is_whole_page)
    ]
    start = min([article_regions[0].start, *content_indices])
    end = max([article_regions[-1].end - 1, *content_indices]) + 1

    prev_line = next((line for line in reversed(lines[:start]) if line.text), Line())
    headline = (
        [prev_line] if prev_line.is_headline and not lines[start].is_headline else []
    )
    return "\n".join(line.text for line in headline + lines[start:end] if line.text)


def _text_length(line: Line) -> int:
    """Return the weighted length. Link-heavy lines outside an article are menus and score zero."""
    if line.in_article:
        return _ARTICLE_WEIGHT * len(line.text)
    return 0 if 2 * line.link_chars > len(line.text) else len(line.text)


def _find_headline_box(
    lines: Sequence[Line],
    ancestors: Sequence[Box],
    main_region: _DenseRegion,
    thresholds: Thresholds,
) -> Box:
    """Find the smallest box with the main region, its headline and more than a lead paragraph.

    Falls back to the whole page.
    """
    headline_idx = max(
        (i for i in range(main_region.end) if lines[i].is_headline), default=-1
    )
    long_line_counts = list(
        accumulate((len(line.text) >= thresholds.surge for line in lines), initial=0)
    )
    candidates = (
        box
        for box in ancestors
        if box.start <= headline_idx and _covers(box, main_region)
    )
    return next(
        (
            box
            for box in candidates
            if long_line_counts[box.end] - long_line_counts[box.start] > 1
        ),
        ancestors[-1],
    )


def _find_unrelated_containers(
    lines: Sequence[Line],
    ancestors: Sequence[Box],
    other_boxes: Sequence[Box],
    headline_box: Box,
    main_region: _DenseRegion,
) -> Iterator[Box]:
    """Yield boxes outside ``headline_box`` with unrelated content, such as unlabelled comments.

    A box is unrelated if it is separated by a wide gap and either lies outside the container of
    the main region's box or starts with a nested box. Boxes that start with a section or a
    subheading are always treated as a continuation of the article.
    """
    nearby_lines = _find_nearby_lines(
        lines, [*ancestors, *other_boxes], main_region.start
    )
    innermost_end = {box.start: box.end for box in reversed(other_boxes)}
    innermost_start = {
        box.end: box.start for box in [*reversed(ancestors), *reversed(other_boxes)]
    }
    section_starts = {box.start for box in other_boxes if box.tag == "section"}
    main_box = next(box for box in ancestors if _covers(box, main_region))
    outer_boxes = (
        box
        for box in ancestors
        if _covers(box, headline_box) and not _covers(main_box, box)
    )
    container = next(
        (box for box in outer_boxes if innermost_start[box.end] > box.start),
        ancestors[-1],
    )
    for box in _outermost_boxes(other_boxes):
        is_near = (
            _covers(headline_box, box)
            or box.start in nearby_lines
            or box.end - 1 in nearby_lines
        )
        if (
            is_near
            or box.start in section_starts
            or lines[box.start].tag in _SUBHEADING_TAGS
        ):
            continue
        if innermost_end[box.start] < box.end or not _covers(container, box):
            yield box


def _find_nearby_lines(
    lines: Sequence[Line], boxes: Iterable[Box], center: int
) -> range:
    """Return the line range around ``center`` with no gap wider than that between adjacent boxes.

    Nested boxes that span the same text count as one.
    """
    start_counts, end_counts = map(
        Counter, zip(*{(box.start, box.end) for box in boxes})
    )
    text_indices = (i for i, line in enumerate(lines) if line.text)
    boundaries = [
        i
        for prev, i in pairwise(text_indices)
        if end_counts[prev + 1] + start_counts[i] > 2
    ]
    start = max((i for i in boundaries if i <= center), default=0)
    return range(start, min((i for i in boundaries if i > center), default=len(lines)))


def _find_enclosing_box(
    lines: Sequence[Line],
    ancestors: Sequence[Box],
    headline_box: Box,
    regions: Sequence[_DenseRegion],
) -> Box:
    """Find the smallest box covering all regions that is more than one section or paragraph."""
    page_box = ancestors[-1]
    required_spans = (
        [regions[0], regions[-1]]
        if _covers(headline_box, page_box)
        else [regions[0], regions[-1], headline_box]
    )
    section_spans = {(box.start, box.end) for box in ancestors if box.tag == "section"}
    body_line_counts = list(
        accumulate(
            (bool(line.text) and not line.is_headline for line in lines), initial=0
        )
    )
    for box in ancestors:
        is_fragment = (box.start, box.end) in section_spans or body_line_counts[
            box.end
        ] - body_line_counts[box.start] < 2
        if not is_fragment and all(_covers(box, span) for span in required_spans):
            return box
    return page_box


def _covers(box: Box, other: Box | _DenseRegion) -> bool:
    return box.start <= other.start and other.end <= box.end


def _outermost_boxes(boxes: Sequence[Box]) -> Iterator[Box]:
    """Yield the boxes that are not nested in another. ``boxes`` must be in closing order."""
    outer = None
    for box in reversed(boxes):
        if not (outer and _covers(outer, box)):
            outer = box
            yield box


def _line_indices(boxes: Iterable[Box]) -> set[int]:
    return {i for box in boxes for i in range(box.start, box.end)}


def _find_dense_regions(
    lengths: list[int], thresholds: Thresholds
) -> Iterator[_DenseRegion]:
    window_ends = range(1, len(lengths) + 1)
    window_sums = [
        sum(lengths[max(end - thresholds.window, 0) : end]) for end in window_ends
    ]
    min_density = min(thresholds.surge, max(window_sums, default=0))
    end = 0
    for has_text, run in groupby(window_sums, key=bool):
        densities = list(run)
        start, end = end, end + len(densities)
        if has_text and max(densities) >= min_density:
            region_end = next(i for i in reversed(range(start, end)) if lengths[i]) + 1
            yield _DenseRegion(start, region_end, sum(lengths[start:region_end]))
