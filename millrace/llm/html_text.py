"""Extract the main text of web pages using tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Prose has a high text-to-tag ratio and menus have a low one. Each line's ratio is smoothed over its
neighbours, and two-means clustering finds the threshold above which a line is dense. Links and
elements marked as boilerplate (navigation, adverts, comments and so on) count as markup. An ambiguous
boilerplate marker only lowers the ratios, so dense prose can override it.

Dense lines locate the article and the sibling containers that continue it. These regions are then
extracted in full, which preserves headings, short paragraphs and link lists. No shuffle is required.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from millrace.functions.names import as_column
from millrace.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Line,
    ElementRole,
    parse_lines,
)

# Standard deviation of the smoothing kernel, in lines.
SMOOTHING_SIGMA = 1.0
# Minimum share of the dense text for the article's element and for a continuation, respectively.
REGION_SHARE, PART_SHARE = 0.6, 0.1
# Tag count multiplier for lines in a section with an ambiguous boilerplate marker.
AMBIGUOUS_WEIGHT = 2
# A list or container whose link density exceeds this threshold is a menu.
MENU_LINK_DENSITY = 0.7
# Weight of text in the same container as the headline or lead paragraph when locating the article.
TITLE_WEIGHT = 4
# The lead is the longest of this many lines after the headline in its group. The others may be a byline and a date.
LEAD_LINES = 3
# Comment section headings in English, German, French and Spanish, with an optional comment count.
COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:(?:readers?'? |user )?comments|(?:leser)?kommentare|commentaires|comentarios)[\W\d]*"
    r"|\d+ (?:comment|reply|replies|responses?)|(?:leave|add|post) a (?:comment|reply)",
    re.IGNORECASE,
)

_COUNT_PATTERN = re.compile(r"(?<![.\d])\d+(?![.\d])")
_KERNEL_RADIUS = round(3 * SMOOTHING_SIGMA)
_KERNEL = np.exp(
    -0.5 * (np.arange(-_KERNEL_RADIUS, _KERNEL_RADIUS + 1) / SMOOTHING_SIGMA) ** 2
)

# Half-open range of line indices: [start, stop).
LineRange = tuple[int, int]
_line_range = attrgetter("first", "stop")


def extract_main_text(
    pages_df: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add each page's ``main_text`` as ``text_col``, replacing any existing column of that name.

    Null pages, empty pages and pages without an article produce an empty string. Very long or deeply nested pages
    are parsed in full, and malformed markup is parsed as far as a browser would. Ties between regions go to the
    first. Other columns pass through, nulls and duplicate rows are preserved, and empty input gives empty output.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pages = (
                page.as_py().decode(errors="replace")
                for page in batch.fill_null("").cast(pa.large_binary())
            )
            yield pa.array(map(main_text, pages), pa.string())

    return pages_df.withColumn(text_col, extract(as_column(html_col)))


def main_text(html: str) -> str:
    """Return the article's text blocks joined by blank lines, with whitespace collapsed and HTML entities decoded."""
    lines, elements = parse_lines(html)
    if not lines:
        return ""
    size, tag_counts, link_chars = np.array(
        [(len(line.text), line.tags, line.linked) for line in lines]
    ).T
    in_menu, is_boilerplate, ambiguous = _detect_boilerplate(
        lines, elements, size, link_chars
    )
    in_menu |= [line.is_link_row for line in lines]
    plain_chars = (size - link_chars) * ~(in_menu | is_boilerplate)
    is_ambiguous = _mask_from_elements(len(lines), ambiguous)
    # Use a log scale so that one very long paragraph does not make the others look sparse.
    ratios = np.log1p(
        plain_chars
        / np.maximum(tag_counts, 1)
        / np.where(is_ambiguous, AMBIGUOUS_WEIGHT, 1)
    )
    smoothed_ratios = smoothed(ratios)
    is_dense = smoothed_ratios >= two_means_threshold(smoothed_ratios)
    # An ambiguous line's own unsmoothed ratio must be closer to the dense cluster than to the markup cluster.
    is_boilerplate |= _mask_from_elements(
        len(lines),
        _find_unconfirmed_sections(
            ambiguous, elements, 2 * ratios > smoothed_ratios[is_dense].mean()
        ),
    )
    is_prose = ~(in_menu | is_boilerplate)
    in_article = _mask_from_ranges(
        len(lines),
        _find_article_ranges(
            lines, elements, plain_chars * (is_prose & is_dense), is_prose
        ),
    )
    is_body_text = (
        in_article
        & is_prose
        & ~_mask_from_elements(
            len(lines), (element for element in elements if element.tag in HEADING_TAGS)
        )
    )
    in_body_span = (
        np.logical_or.accumulate(is_body_text)
        & np.logical_or.accumulate(is_body_text[::-1])[::-1]
    )
    is_selected = in_article & (is_prose | in_body_span & ~is_boilerplate)
    is_selected |= _mask_from_elements(
        len(lines), _find_headline_in_header(elements, is_selected, link_chars)
    )
    return "\n\n".join(
        line.text for line, selected in zip(lines, is_selected.tolist()) if selected
    )


def smoothed(values: np.ndarray) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    sums, weights = (
        np.convolve(terms, _KERNEL)[_KERNEL_RADIUS:-_KERNEL_RADIUS]
        for terms in (values, np.ones(len(values)))
    )
    return sums / weights


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the best two-means split, with the lower (markup) centroid fixed at 0."""
    descending = np.sort(values)[::-1]
    return descending[
        np.argmax(np.cumsum(descending) ** 2 / np.arange(1, len(descending) + 1))
    ]


def _find_comment_ranges(
    lines: list[Line], elements: list[Element]
) -> Iterator[LineRange]:
    """Yield the line ranges of comment sections whose heading has a count or is followed by containers or a list."""
    item_starts = {
        element.first
        for element in elements
        if element.tag in CONTAINER_TAGS or element.tag == "li"
    }
    next_start = dict.fromkeys(HEADING_TAGS, len(lines))
    for heading in (
        element for element in reversed(elements) if element.tag in HEADING_TAGS
    ):
        text = lines[heading.first].text
        if (
            heading.tag != "h1"
            and COMMENTS_HEADING.fullmatch(text)
            and (heading.stop in item_starts or _COUNT_PATTERN.search(text))
        ):
            boundaries = (
                start for tag, start in next_start.items() if tag <= heading.tag
            )
            group = _find_enclosing_group(heading)
            yield heading.first, (
                group.stop
                if group.first == heading.first
                else min(group.stop, *boundaries)
            )
        next_start[heading.tag] = heading.first


def _detect_boilerplate(
    lines: list[Line], elements: list[Element], size: np.ndarray, link_chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[Element]]:
    """Return a mask of menu lines, a mask of boilerplate lines, and the sections with ambiguous markers.

    A wrapper around the title and most of the text is excluded from all three.
    """
    is_title = _mask_from_elements(
        len(size), (element for element in elements if element.tag == "h1")
    )
    heading_starts = {
        element.first for element in elements if element.tag in HEADING_TAGS
    }
    half_chars = size.sum() / 2
    menus = []
    boilerplate = []
    ambiguous = []
    for element, n_chars, n_link_chars, has_title in zip(
        elements,
        *(
            _sum_per_element(elements, values)
            for values in (size, link_chars, is_title)
        ),
    ):
        is_wrapper = has_title and n_chars > half_chars and element.tag != "header"
        is_menu = (
            element.tag not in PARAGRAPH_TAGS
            and element.tag != "td"
            and MENU_LINK_DENSITY * n_chars < n_link_chars
            and n_chars <= half_chars
        )
        if is_menu and not has_title:
            menus.append(element)
        if (
            element.role
            in (ElementRole.HEADER, ElementRole.COMMENTS, ElementRole.FURNITURE)
            and not is_wrapper
        ):
            is_section = element.tag == "section" or element.first in heading_starts
            (ambiguous if element.is_doubtful and is_section else boilerplate).append(
                element
            )
    in_menu = _mask_from_elements(len(size), menus)
    is_article_marker = is_title.copy()
    is_article_marker[
        [
            element.first
            for element in elements
            if element.role in (ElementRole.MAIN, ElementRole.ARTICLE)
        ]
    ] = True
    if not (is_article_marker & ~_mask_from_elements(len(size), boilerplate)).any():
        boilerplate = _exclude_article_wrappers(
            boilerplate,
            is_article_marker,
            in_menu,
            (size - link_chars) * ~(in_menu | is_title),
        )
    return (
        in_menu,
        _mask_from_ranges(
            len(size),
            [*map(_line_range, boilerplate), *_find_comment_ranges(lines, elements)],
        ),
        ambiguous,
    )


def _find_unconfirmed_sections(
    ambiguous: list[Element], elements: list[Element], is_dense: np.ndarray
) -> list[Element]:
    """Return the ambiguous sections that have no dense paragraph, either directly or in a subsection.

    Other nested containers do not count, since that is where comments and teasers appear.
    """
    confirmed = set()
    for element in elements if ambiguous else []:
        is_confirmed_section = element in confirmed and "section" in (
            element.tag,
            element.classes,
        )
        if (
            is_confirmed_section
            or element.tag in PARAGRAPH_TAGS - HEADING_TAGS
            and is_dense[element.first]
        ):
            confirmed.add(element.box)
    return [element for element in ambiguous if element not in confirmed]


def _exclude_article_wrappers(
    boilerplate: list[Element],
    is_article_marker: np.ndarray,
    in_menu: np.ndarray,
    plain_chars: np.ndarray,
) -> list[Element]:
    """Filter article wrappers out of ``boilerplate``. Used when no article marker lies outside those elements.

    Some pages put everything, menus included, in one form, and some name a container after its adjacent sidebar.
    Such a wrapper holds most of the ``plain_chars`` that remain once definite boilerplate is excluded.
    """
    definite, candidates = [], []
    for element, has_marker, has_menu in zip(
        boilerplate,
        _sum_per_element(boilerplate, is_article_marker),
        _sum_per_element(boilerplate, in_menu),
    ):
        is_container = element.role is ElementRole.FURNITURE and element.tag in (
            "div",
            "section",
            "form",
        )
        (
            candidates
            if is_container and (has_marker or has_menu and element.tag == "form")
            else definite
        ).append(element)
    remaining_chars = plain_chars * ~_mask_from_elements(len(plain_chars), definite)
    half_chars = remaining_chars.sum() / 2
    return definite + [
        element
        for element, n_chars in zip(
            candidates, _sum_per_element(candidates, remaining_chars)
        )
        if n_chars <= half_chars
    ]


def _find_article_ranges(
    lines: list[Line],
    elements: list[Element],
    dense_chars: np.ndarray,
    is_prose: np.ndarray,
) -> list[LineRange]:
    """Return the line ranges of the article body and headline, given each line's dense character count."""
    if not dense_chars.any():
        return []
    headings = [
        element
        for element in elements
        if element.tag in HEADING_TAGS and is_prose[element.first]
    ]
    titles = [heading for heading in headings if heading.tag == "h1"]
    is_title = _mask_from_elements(len(dense_chars), titles)
    body = _find_body_by_markup(elements, dense_chars, is_title)
    body = body or _find_body_by_density(
        lines,
        elements,
        dense_chars,
        is_prose,
        *_detect_headlines_and_leads(elements, headings, dense_chars, is_prose),
    )
    start = min(body)[0]
    preceding_titles = [title for title in titles if title.first < start]
    if (
        not preceding_titles
        or is_title[_mask_from_ranges(len(dense_chars), body)].any()
    ):
        return body
    # A title separated from the article's own heading by boilerplate is the site name.
    has_heading = any(heading.first == start for heading in headings)
    return (
        body
        if has_heading and not is_prose[preceding_titles[-1].stop : start].all()
        else [_line_range(preceding_titles[-1]), *body]
    )


def _detect_headlines_and_leads(
    elements: list[Element],
    headings: list[Element],
    dense_chars: np.ndarray,
    is_prose: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of headline and lead lines. Without an ``h1``, use the highest-level heading that has a lead."""

    def find_lead(heading: Element) -> list[LineRange]:
        window = slice(
            heading.stop,
            min(heading.stop + LEAD_LINES, _find_enclosing_group(heading).stop),
        )
        candidate_chars = dense_chars[window] * np.logical_and.accumulate(
            is_prose[window]
        )
        return (
            [(idx := heading.stop + candidate_chars.argmax(), idx + 1)]
            if candidate_chars.any()
            else []
        )

    headings_by_level = sorted(headings, key=attrgetter("tag", "first"))
    headlines = [heading for heading in headings if heading.tag == "h1"] or [
        *islice(filter(find_lead, headings_by_level), 1)
    ]
    return _mask_from_elements(len(dense_chars), headlines), _mask_from_ranges(
        len(dense_chars), chain.from_iterable(map(find_lead, headlines))
    )


def _find_headline_in_header(
    elements: list[Element], is_selected: np.ndarray, link_chars: np.ndarray
) -> list[Element]:
    """Find a missing headline in the header just before the article. Headers with links are skipped as site headers."""
    start = is_selected.argmax()
    titles = [element for element in elements if element.tag == "h1"]
    starts_with_heading = any(
        element.tag in HEADING_TAGS and element.first == start for element in elements
    )
    if starts_with_heading or any(is_selected[title.first] for title in titles):
        return []
    for header in elements:
        if (
            header.role is ElementRole.HEADER
            and header.stop == start
            and not link_chars[header.first : start].any()
        ):
            return [title for title in titles if header.first <= title.first < start][
                -1:
            ]
    return []


def _find_body_by_markup(
    elements: list[Element], dense_chars: np.ndarray, is_title: np.ndarray
) -> list[LineRange]:
    """Return the line ranges of article or main elements that contain the title or a third of the dense text."""
    total = dense_chars.sum()
    element_stats = list(
        zip(
            elements,
            _sum_per_element(elements, dense_chars),
            _sum_per_element(elements, is_title),
        )
    )
    for role in (ElementRole.ARTICLE, ElementRole.MAIN):
        candidates = [
            (_line_range(element), n_chars, has_title)
            for element, n_chars, has_title in element_stats
            if element.role is role
        ]
        titled_ranges = [
            line_range
            for line_range, n_chars, has_title in candidates
            if has_title and n_chars
        ]
        if ranges := titled_ranges or [
            line_range
            for line_range, n_chars, has_title in candidates
            if has_title or 3 * n_chars >= total
        ]:
            return ranges
    return []


def _find_body_by_density(
    lines: list[Line],
    elements: list[Element],
    dense_chars: np.ndarray,
    is_prose: np.ndarray,
    is_title: np.ndarray,
    is_lead: np.ndarray,
) -> list[LineRange]:
    """Find the body by expanding the top-scoring container to a group with the headline or most of the dense text.

    Containers are scored on the dense text they hold directly. Each reader comment has its own container, so
    even many comments do not outscore an article.
    """
    scores = Counter()
    boosted_containers = {lines[idx].box for idx in np.flatnonzero(is_title | is_lead)}
    for line, line_chars in zip(lines, dense_chars.tolist()):
        scores[line.box] += line_chars * (
            TITLE_WEIGHT if line.box in boosted_containers else 1
        )
    best_container = max(scores, key=scores.get)
    total = dense_chars.sum()
    chars_per_element = _sum_per_element(elements, dense_chars)
    for element, n_chars, has_title in zip(
        elements, chars_per_element, _sum_per_element(elements, is_title)
    ):
        if (
            _holds(element, best_container)
            and _is_group(element)
            and element.tag != "body"
            and (n_chars >= REGION_SHARE * total or has_title)
        ):
            ranges = _with_continuations(
                element, elements, scores, is_prose, bool(has_title), total
            )
            return (
                ranges
                if has_title
                else [
                    *_find_headline_range(min(ranges)[0], is_prose, is_title),
                    *ranges,
                ]
            )
    return _find_body_without_container(
        list(zip(elements, chars_per_element)), dense_chars
    )


def _with_continuations(
    region: Element,
    elements: list[Element],
    scores: Counter,
    is_prose: np.ndarray,
    has_title: bool,
    total: int,
) -> list[LineRange]:
    """Return the line ranges of ``region`` and the elements that continue the article.

    Continuations are sibling sections, elements with matching classes, and dense sibling containers of paragraphs.
    Containers without a class are indistinguishable, so they must be dense, and also substantial if ``region`` has
    its own headline. A dissimilar container qualifies only as the introduction before it or the main body after it.
    """
    paragraph_containers = {element.box for element in elements if element.tag == "p"}

    def is_continuation(candidate: Element) -> bool:
        is_similar = (candidate.tag, candidate.classes, candidate.depth) == (
            region.tag,
            region.classes,
            region.depth,
        )
        if candidate is region or is_similar and candidate.classes:
            return True
        if candidate.box is not region.box or candidate not in paragraph_containers:
            return False
        if candidate.tag == region.tag == "section":
            return True
        if not has_title:
            return scores[candidate] > 0 and (
                is_similar or candidate.stop == region.first
            )
        is_body = candidate.first == region.stop and 2 * scores[candidate] > total
        is_substantial = (
            is_similar
            and scores[candidate] >= PART_SHARE * total
            and is_prose[candidate.first : candidate.stop].all()
        )
        return (
            is_body
            and bool(candidate.classes)
            or is_substantial
            and _is_group(candidate)
        )

    return list(map(_line_range, filter(is_continuation, elements)))


def _find_headline_range(
    start: int, is_prose: np.ndarray, is_title: np.ndarray
) -> list[LineRange]:
    """Return the range from the nearest preceding headline to ``start``, unless it contains boilerplate."""
    title_indices = np.flatnonzero(is_title[:start])
    return (
        [(title_indices[-1], start)]
        if len(title_indices) and is_prose[title_indices[-1] : start].all()
        else []
    )


def _find_body_without_container(
    element_stats: list[tuple[Element, int]], dense_chars: np.ndarray
) -> list[LineRange]:
    """Return the ranges of long dense lines and of paragraphs at the same depth as a dense paragraph.

    If paragraphs hold less than half of the dense text, return the span from the first to the last dense line.
    """
    paragraphs = [
        (element, n_chars)
        for element, n_chars in element_stats
        if element.tag in PARAGRAPH_TAGS
    ]
    if 2 * sum(n_chars for _, n_chars in paragraphs) < dense_chars.sum():
        first, last = np.flatnonzero(dense_chars)[[0, -1]]
        return [(first, last + 1)]
    depths = {element.depth for element, n_chars in paragraphs if n_chars}
    long_lines = [
        (idx, idx + 1)
        for idx in np.flatnonzero(dense_chars >= PART_SHARE * dense_chars.max())
    ]
    return sorted(
        [
            *long_lines,
            *(
                _line_range(element)
                for element, _ in paragraphs
                if element.depth in depths
            ),
        ]
    )


def _holds(outer: Element, inner: Element) -> bool:
    return outer.first <= inner.first and inner.stop <= outer.stop


def _is_group(element: Element) -> bool:
    """Check for a container with at least two lines, since some pages use single-line containers as paragraphs."""
    return element.tag in CONTAINER_TAGS and element.stop - element.first > 1


def _find_enclosing_group(element: Element) -> Element:
    group = element.box
    while group.box and not _is_group(group):
        group = group.box
    return group


def _sum_per_element(elements: list[Element], values: np.ndarray) -> list[int]:
    prefix_sums = [0, *np.cumsum(values).tolist()]
    return [
        prefix_sums[element.stop] - prefix_sums[element.first] for element in elements
    ]


def _mask_from_elements(lines: int, elements: Iterable[Element]) -> np.ndarray:
    return _mask_from_ranges(lines, map(_line_range, elements))


def _mask_from_ranges(lines: int, ranges: Iterable[LineRange]) -> np.ndarray:
    mask, max_stop = np.zeros(lines, bool), 0
    for first, stop in sorted(ranges):
        mask[max(first, max_stop) : stop], max_stop = True, max(stop, max_stop)
    return mask
