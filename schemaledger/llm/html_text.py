"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

1. The standard library's HTML parser splits a page into lines, one per block.
2. A text-to-tag ratio is computed for each line, excluding link text, text marked up as boilerplate
   and text structured like a comment thread.
3. The ratios are smoothed with a Gaussian kernel, and two-means clustering sets the threshold above
   which a line is considered dense.
4. The content region is the element containing the dense lines, so an article keeps its headings
   and short paragraphs. `<article>` and `<main>` resolve cases where the ratios are ambiguous, but
   never exclude a line from scoring.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from schemaledger.llm.batches import sizes_to_offsets

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre".split()
)
_CONTAINER_TAGS = set("article center div form main section td".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= set(
    "address body details dl fieldset figure hr ol summary table th tr ul".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLICITLY_CLOSED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
_IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role attribute that indicate non-article content.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog footer header masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies reply search share sharing sidebar social sponsor sponsored"
    " subscribe toolbar widget".split()
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Used to truncate numeric character references: eight digits already exceed the Unicode range, and
# Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Comment section headings in English, French, German and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |reader |user )?(comments|commentaires|kommentare|comentarios)( \(\d+\))?:?"
    r"|\d+ (comment|responses?|reply|replies)|leave a (comment|reply)",
    re.IGNORECASE,
)
_MAX_BYLINE_CHARS = 80
_REGION_SHARE = 2 / 3
_OUTPUT_BATCH_ROWS = 256


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return `page_id`, `url`, the extracted `text` and its length `n_chars` for each input row.

    `text` is the result of `extract_article_text` on `html`, and is empty if `html` is null or has
    no article. Malformed markup never raises. Null ids, null URLs and duplicate rows pass through,
    and other columns are ignored. No shuffle is required.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _OUTPUT_BATCH_ROWS):
                chunk = batch.slice(start, _OUTPUT_BATCH_ROWS)
                texts = [
                    extract_article_text(html.as_py() or "", sigma)
                    for html in chunk["text"]
                ]
                yield chunk.set_column(2, "text", pa.array(texts, chunk["text"].type))

    html_df = pages.selectExpr("page_id", "url", "string(html) AS text")
    extracted_df = html_df.mapInArrow(extract_batches, html_df.schema)
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_article_text(html: str, sigma: float = 1.0) -> str:
    """Return the text blocks of a page's article, separated by blank lines.

    `sigma` is the standard deviation of the smoothing kernel, in lines. Character references are
    decoded, and whitespace within a block is collapsed to single spaces.
    """
    page = _PageParser(html)
    ratios = np.array([line.plain_chars / max(line.tags, 1) for line in page.lines])
    if not ratios.any():
        return ""
    # Use a log scale so that one huge paragraph does not make all the others look sparse.
    log_ratios = np.log1p(ratios)
    smoothed = gaussian_smooth(log_ratios, sigma)
    threshold = min(two_means_threshold(smoothed), smoothed[ratios > 0].max())
    # Smoothing may promote a short line among long ones, but must not demote a long line among
    # short ones.
    region = page.content_region(
        (np.maximum(smoothed, log_ratios) >= threshold) & (ratios > 0)
    )
    return "\n\n".join(
        line.text for line in region if line.text and not line.is_link_list
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average, renormalizing the weights at the edges."""
    radius = int(np.ceil(3 * sigma))
    if not radius:
        return values
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones_like(values), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum under the optimal split; a 0 anchors the lower cluster."""
    sorted_values = np.sort(np.append(values, 0))
    prefix_sums = np.cumsum(sorted_values)
    n_lower = np.arange(1, len(sorted_values))
    n_upper = len(sorted_values) - n_lower
    mean_diffs = (prefix_sums[-1] - prefix_sums[:-1]) / n_upper - prefix_sums[
        :-1
    ] / n_lower
    return sorted_values[np.argmax(n_lower * n_upper * mean_diffs**2) + 1]


@dataclass(eq=False)
class _Element:
    """An HTML element spanning the lines from `start` (inclusive) to `end` (exclusive)."""

    tag: str
    parent: "_Element | None" = None
    classes: str = ""
    start: int = 0
    end: int = 0
    is_invisible: bool = False
    is_furniture: bool = False
    in_link: bool = False
    is_declared: bool = False
    article: "_Element | None" = None


@dataclass
class _Line:
    """The text within one block or between two blocks, along with its tag count."""

    block: _Element
    tags: int = 0
    fragments: list[tuple[str, _Element]] = field(default_factory=list)
    text: str = ""
    plain_chars: int = 0

    def measure(self) -> None:
        """Set `text` from the non-boilerplate fragments and count its non-link characters."""
        content = [
            (text, element)
            for text, element in self.fragments
            if not element.is_furniture
        ]
        self.text = " ".join("".join(text for text, _ in content).split())
        link_chars = sum(
            len(" ".join(text.split())) for text, element in content if element.in_link
        )
        self.plain_chars = len(self.text) - link_chars

    @property
    def is_link_list(self) -> bool:
        if self.block.tag in _HEADING_TAGS or (
            self.block.tag == "p" and self.block.article
        ):
            return False
        return self.plain_chars < len(self.text) * (
            0.2 if self.block.tag == "p" else 0.5
        )

    @property
    def is_prose(self) -> bool:
        return (
            bool(self.text) and self.block.tag in _PROSE_TAGS and not self.is_link_list
        )

    @property
    def style(self) -> tuple[str, str, str]:
        return self.block.tag, self.block.classes, self.fragments[0][1].tag

    @property
    def is_label(self) -> bool:
        """Whether the line is short and is not a section heading."""
        return len(self.text) <= _MAX_BYLINE_CHARS and self.block.tag not in (
            "h1",
            "h2",
            "h3",
        )

    @property
    def is_signature(self) -> bool:
        """Whether the line is a label with a date or a bare link, e.g. a profile or reply link."""
        return self.is_label and (
            self.is_link_list
            or any(element.tag == "time" for _, element in self.fragments)
        )


class _PageParser(HTMLParser):
    """Parses a page into lines and elements, both in document order."""

    def __init__(self, html: str):
        super().__init__()
        root = _Element("")
        self.lines: list[_Line] = []
        self._elements = [root]
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags: Counter[str] = Counter()
        self._line = _Line(root)
        self.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
        self.close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)
        self._settle_furniture()
        self._drop_comments()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(open_tag)
            self._end_line()
        elif tag == "a" and self._open_tags[tag]:
            self._close(tag)
        elif tag == "br":
            self.handle_data(" ")
        self._line.tags += 1
        if tag not in _VOID_TAGS:
            element = _create_child_element(
                self._open[-1], tag, {name: value or "" for name, value in attrs}
            )
            element.start = len(self.lines)
            self._elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._line.tags += 1
        if self._open_tags[tag] and (
            tag in _BLOCK_TAGS or tag not in ("b", "em", "font", "i")
        ):
            self._close(tag)
        elif tag == self._open[-1].tag:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_invisible and (
            self._line.fragments or not data.isspace()
        ):
            self._line.block = self._open_blocks[-1]
            self._line.fragments.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def content_region(self, is_dense: np.ndarray) -> list[_Line]:
        """Return the lines of the innermost container that holds most of the dense text.

        A section is expanded to the container that includes its similar siblings or its title. A
        layout column is narrowed to the title's own container if nothing outside that is longer.
        If no container qualifies, the region spans the first to the last dense line, plus adjacent
        prose. The lead paragraph always counts as dense and is never displaced by longer text.
        """
        title_idx, region = self._title(), None
        lead_idx = self._lead(title_idx, is_dense)
        line_indices = np.arange(len(self.lines))
        is_dense = is_dense | (line_indices == lead_idx)
        dense_chars = is_dense * [line.plain_chars for line in self.lines]
        dense_offsets = sizes_to_offsets(dense_chars).tolist()
        body_offsets = sizes_to_offsets(
            dense_chars * (line_indices != title_idx)
        ).tolist()
        candidates = [
            e for e in self._elements if dense_offsets[e.end] > dense_offsets[e.start]
        ]
        sibling_counts = Counter((e.parent, e.tag, e.classes) for e in candidates)
        for element in candidates:
            share = (
                dense_offsets[element.end] - dense_offsets[element.start]
            ) / dense_offsets[-1]
            if element.tag not in _CONTAINER_TAGS or share < _REGION_SHARE:
                continue
            is_named = element.classes or element.tag in ("article", "section")
            is_section = (
                is_named
                and sibling_counts[element.parent, element.tag, element.classes] > 1
            )
            excludes_title = (
                region
                and title_idx is not None
                and region.start <= title_idx < element.start
            )
            if (
                is_section
                or excludes_title
                or (element.end - element.start == 1 and share < 1)
            ):
                break
            if lead_idx is not None and not element.start <= lead_idx < element.end:
                break
            region = element
        story = self._story()
        if (
            story
            and self._is_alone(story, is_dense)
            and self._outweighs_the_rest(story, is_dense)
        ):
            region = story
        if region:
            start, end = self._completed(region, is_dense)
        else:
            start, end = self._with_prose_around(
                *np.flatnonzero(is_dense)[[0, -1]] + [0, 1]
            )
        tied = [
            e
            for e in candidates
            if (body_offsets[e.start], body_offsets[e.end])
            == (body_offsets[start], body_offsets[end])
        ]
        if semantic_elements := [element for element in tied if element.is_declared]:
            semantic_start, semantic_end = self._with_title(
                semantic_elements[-1], title_idx
            )
            start, end = max(start, semantic_start), min(end, semantic_end)
        return self.lines[start:end]

    def _completed(self, region: _Element, is_dense: np.ndarray) -> tuple[int, int]:
        """Return the region's bounds, extended to the dense and prose lines of its article."""
        scope = region.article or region
        content_indices = [
            i
            for i in range(scope.start, scope.end)
            if is_dense[i] or self.lines[i].is_prose
        ]
        return min(region.start, content_indices[0]), max(
            region.end, content_indices[-1] + 1
        )

    def _with_title(self, element: _Element, title_idx: int | None) -> tuple[int, int]:
        """Return the element's bounds, extended to the title and adjacent prose.

        They are not extended to a title that a link list separates from the element.
        """
        start = element.start
        if title_idx is not None and not any(
            line.is_link_list for line in self.lines[title_idx:start]
        ):
            start = min(start, title_idx)
        return self._with_prose_around(start, element.end)

    def _with_prose_around(self, start: int, end: int) -> tuple[int, int]:
        is_prose_or_empty = [line.is_prose or not line.text for line in self.lines]
        while start and is_prose_or_empty[start - 1]:
            start -= 1
        while end < len(self.lines) and is_prose_or_empty[end]:
            end += 1
        return start, end

    def _title(self) -> int | None:
        """Return the line index of the first `<h1>` heading.

        If articles have their own `<h1>` headings, prefer those with the most text under them.
        """
        h1_indices = [
            i
            for i, line in enumerate(self.lines)
            if line.block.tag == "h1" and line.text
        ]
        chars_by_article = Counter()
        for start, end in zip(h1_indices, [*h1_indices[1:], len(self.lines)]):
            article = self.lines[start].block.article
            section_lines = (
                line for line in self.lines[start:end] if line.block.article is article
            )
            chars_by_article[article] += sum(line.plain_chars for line in section_lines)
        return max(
            h1_indices,
            key=lambda i: chars_by_article[self.lines[i].block.article],
            default=None,
        )

    def _lead(self, title_idx: int | None, is_dense: np.ndarray) -> int | None:
        """Return the index of the first line after the title that is longer than a byline.

        Without a title, use the longest dense line outside the page's articles, provided there is
        more dense text outside them than in any single article.
        """
        if title_idx is not None:
            after_title = range(title_idx + 1, len(self.lines))
            return next(
                (
                    i
                    for i in after_title
                    if self.lines[i].plain_chars > _MAX_BYLINE_CHARS
                ),
                None,
            )
        chars_by_article = Counter()
        for i in np.flatnonzero(is_dense):
            chars_by_article[self.lines[i].block.article] += self.lines[i].plain_chars
        if (
            len(chars_by_article) == 1
            or max(chars_by_article, key=chars_by_article.get) is not None
        ):
            return None
        non_article_indices = (
            i for i in np.flatnonzero(is_dense) if not self.lines[i].block.article
        )
        return max(non_article_indices, key=lambda i: self.lines[i].plain_chars)

    def _story(self) -> _Element | None:
        """Return the innermost container with the title and more prose than a lead paragraph."""
        if (title_idx := self._title()) is None:
            return None
        prose_offsets = sizes_to_offsets(
            [line.plain_chars > _MAX_BYLINE_CHARS for line in self.lines]
        )
        element = self.lines[title_idx].block
        while element:
            if (
                element.tag in _CONTAINER_TAGS
                and prose_offsets[element.end] - prose_offsets[title_idx + 1] > 1
            ):
                break
            element = element.parent
        return element

    def _is_alone(self, story: _Element, is_dense: np.ndarray) -> bool:
        """Check that no similar sibling has dense text, ignoring articles nested in the sibling."""
        sibling_key = story.parent, story.tag, story.classes
        return not any(
            is_dense[i] and self.lines[i].block.article is element.article
            for element in self._elements
            if element is not story
            and (element.parent, element.tag, element.classes) == sibling_key
            for i in range(element.start, element.end)
        )

    def _outweighs_the_rest(self, story: _Element, is_dense: np.ndarray) -> bool:
        """Check that `story` has more dense text than any other group of similar siblings.

        Other articles are independent texts, so each is counted as its own group.
        """
        chars_by_group = Counter()
        for i in np.flatnonzero(is_dense):
            block = self.lines[i].block
            container = block.parent if block.tag in _PROSE_TAGS else block
            group_key = container.parent, container.tag, container.classes
            if block.article not in (None, story.article):
                group_key = block.article
            chars_by_group[
                story if story.start <= i < story.end else group_key
            ] += self.lines[i].plain_chars
        return max(chars_by_group, key=chars_by_group.get) is story

    def _drop_comments(self) -> None:
        """Clear reader comments not identified by class, id or role, if prose precedes them."""
        prose_indices = (
            i
            for i, line in enumerate(self.lines)
            if line.plain_chars > _MAX_BYLINE_CHARS
        )
        first_prose_idx = max(next(prose_indices, len(self.lines)), self._title() or 0)
        comment_sections = [
            (i, line.block.parent.end)
            for i, line in enumerate(self.lines)
            if line.block.tag in _HEADING_TAGS
            and _COMMENTS_HEADING_PATTERN.fullmatch(line.text)
        ]
        cleared_end = 0
        for start, end in sorted([*comment_sections, *self._thread_entries()]):
            if start > first_prose_idx:
                for line in self.lines[max(start, cleared_end) : end]:
                    line.text, line.plain_chars = "", 0
                cleared_end = max(cleared_end, end)

    def _thread_entries(self) -> Iterator[tuple[int, int]]:
        """Yield the line ranges of comment thread entries: similar siblings that all have a byline.

        After the story container, any label styled differently from the next line is a byline.
        Inside it, interview questions look the same, so a signature (date or link) is also required.
        """
        story = self._story()
        sibling_groups = defaultdict(list)
        for element in self._elements:
            if (
                element.tag in ("article", "div", "li")
                and element.end - element.start > 1
            ):
                sibling_groups[element.parent, element.tag, element.classes].append(
                    element
                )

        def has_byline(entry: _Element) -> bool:
            first, second = self.lines[entry.start : entry.start + 2]
            last = self.lines[entry.end - 1]
            has_distinct_label = first.is_label and first.style != second.style
            is_after_story = story is not None and entry.start >= story.end
            return has_distinct_label and (
                is_after_story or first.is_signature or last.is_signature
            )

        for entries in sibling_groups.values():
            styles = {self.lines[entry.start].style for entry in entries}
            if len(entries) > 1 and len(styles) == 1 and all(map(has_byline, entries)):
                yield from ((entry.start, entry.end) for entry in entries)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._end_line()
                self._open_blocks.pop()
            element.end = len(self.lines)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._line.fragments:
            self.lines.append(self._line)
            self._line = _Line(self._open_blocks[-1])

    def _settle_furniture(self) -> None:
        """Finalize the boilerplate flags, then measure each line with boilerplate excluded.

        An element containing the title and most of the page's text is treated as a page wrapper,
        even if its tag or attributes suggest boilerplate.
        """
        char_counts = [
            sum(len(t) for t, e in line.fragments if not e.in_link)
            for line in self.lines
        ]
        char_offsets = sizes_to_offsets(char_counts).tolist()
        h1_offsets = sizes_to_offsets(
            [line.block.tag == "h1" for line in self.lines]
        ).tolist()
        for element in self._elements[1:]:
            start, end = element.start, element.end
            if (
                element.is_furniture
                and h1_offsets[end] > h1_offsets[start]
                and end - start > 1
            ):
                element.is_furniture = (
                    2 * (char_offsets[end] - char_offsets[start]) <= char_offsets[-1]
                )
            element.is_furniture |= element.parent.is_furniture
        for line in self.lines:
            line.measure()


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> _Element:
    role = attributes.get("role", "")
    classes = attributes.get("class", "")
    words = _NAME_WORD_PATTERN.findall(f"{classes} {attributes.get('id', '')} {role}")
    boilerplate_hints = _BOILERPLATE_WORDS.intersection(map(str.lower, words)) | (
        _BOILERPLATE_TAGS & {tag}
    )
    if parent.article:
        boilerplate_hints.discard("header")
    is_page_level = tag in ("body", "html", "main")
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    element = _Element(
        tag,
        parent,
        classes,
        is_invisible=parent.is_invisible
        or tag in _INVISIBLE_TAGS
        or bool(is_hidden and not is_page_level),
        is_furniture=bool(boilerplate_hints) and not is_page_level,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        is_declared=bool({"article", "main"} & {tag, role}),
    )
    element.article = element if "article" in (tag, role) else parent.article
    return element
