"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek, 2011).

The first pass classifies each block independently. Long prose, detected by stop word density, is content. A block
that is mostly links is boilerplate. Everything else, such as headings, short paragraphs and lists, is left
unlabelled. In the second pass each unlabelled block inherits the label of its nearest labelled neighbours.

Comments and notices resemble prose, so blocks are prefiltered by markup: elements marked as menus, adverts or
other boilerplate are dropped, as is everything outside the article element, if one can be identified.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence, Set
from dataclasses import replace
from functools import partial
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from gripewatch.llm.batches import slice_udf
from gripewatch.llm.documents import (
    alias_passthrough_columns,
    text_or_empty,
    restore_columns_with_results,
)
from gripewatch.llm.html_blocks import (
    HEADINGS,
    PROSE_TAGS,
    Block,
    Element,
    Page,
    parse_page,
)

MIN_PROSE_CHARACTERS = 100
MIN_STOP_WORD_DENSITY = 0.15
MAX_LINK_DENSITY = 0.5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he i in is it not of on or she that the their they this to "
    "was we were which will with you "
    "auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie sind und von war wir zu "
    "au aux avec ce dans de du elle en est et il la le les ne nous par pas pour que qui sont sur un une "
    "al como con del el las lo los más no para pero por se su una y".split()
)

_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|responses|replies|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame, stop_words: Set[str] = STOP_WORDS) -> DataFrame:
    """Apply `get_main_text` to each row's `html`, adding the result as `text` and its length as `n_chars`.

    Null or empty markup and pages without an article produce empty text. Rows are processed independently, so
    duplicates are preserved. Results replace input columns of the same name; all other columns pass through.
    """
    extract_udf = slice_udf(
        pages.sparkSession, partial(_extract_text_batch, stop_words), "string"
    )
    extracted = alias_passthrough_columns(pages, ["html"]).withColumn(
        "text", extract_udf(text_or_empty("html"))
    )
    return restore_columns_with_results(
        extracted,
        pages,
        ["html"],
        text=col("text"),
        n_chars=length("text").cast("long"),
    )


def get_main_text(markup: str, stop_words: Set[str] = STOP_WORDS) -> str:
    """Return a page's content blocks, including the title, joined by single spaces."""
    page = parse_page(markup)
    keep_mask = _non_boilerplate_mask(page)
    article = _find_article(page, keep_mask)
    if article:
        start = article.first - (
            article.first > 0 and page.blocks[article.first - 1].element.tag == "h1"
        )
        keep_mask = [
            keep and start <= index < article.end
            for index, keep in enumerate(keep_mask)
        ]
    blocks = _filter_blocks(page.blocks, keep_mask)
    labels = propagate_labels(
        blocks,
        [classify_block(block, stop_words) for block in blocks],
        at_edges=article is not None,
    )
    return " ".join(
        block.text
        for block, is_content in zip(blocks, labels, strict=True)
        if is_content
    )


def classify_block(block: Block, stop_words: Set[str]) -> bool | None:
    """First pass: return True for content, False for boilerplate, or None if the label depends on context."""
    if len(block.text) >= MIN_PROSE_CHARACTERS / max(1 - block.link_density, 1e-9):
        words = block.text.lower().split()
        if sum(map(stop_words.__contains__, words)) >= MIN_STOP_WORD_DENSITY * len(
            words
        ):
            return True
    # A title often links to its own page, and one link in a paragraph does not make it a menu.
    ignore_link_density = block.element.tag in ("h1", "p") and block.n_links <= 1
    return (
        False
        if block.link_density > MAX_LINK_DENSITY and not ignore_link_density
        else None
    )


def propagate_labels(
    blocks: Sequence[Block], labels: list[bool | None], at_edges: bool
) -> list[bool]:
    """Second pass: fill missing labels from neighbours. Both boundaries count as neighbours labelled `at_edges`.

    If the neighbours disagree, use the one that shares more ancestors with the block. On a tie, the block is
    content if it has a prose tag or is inside a detected article.
    """
    if not at_edges and not any(labels):
        labels = _apply_longest_block_fallback(blocks, labels)
    shared_depths = [block.shared_depth for block in blocks[1:]]
    boundary = (min(shared_depths, default=0), at_edges)
    preceding = _find_preceding_labels(labels, shared_depths, boundary)
    following = _find_preceding_labels(labels[::-1], shared_depths[::-1], boundary)[
        ::-1
    ]
    resolved_labels = []
    for block, label, (prev_depth, prev_label), (next_depth, next_label) in zip(
        blocks, labels, preceding, following
    ):
        if label is None and block.element.tag == "h1":
            label = prev_label or next_label
        elif label is None and (prev_label == next_label or prev_depth != next_depth):
            label = prev_label if prev_depth > next_depth else next_label
        elif label is None:
            label = (
                next_label
                if block.element.tag in HEADINGS
                else at_edges or block.element.tag in PROSE_TAGS
            )
        resolved_labels.append(label)
    return resolved_labels


def _find_preceding_labels(
    labels: Iterable[bool | None],
    shared_depths: Iterable[int],
    boundary: tuple[int, bool],
) -> list[tuple[int, bool]]:
    """For each block, return the shared depth and label of the nearest preceding labelled block."""
    nearest = [boundary]
    for label, shared_depth in zip(labels, shared_depths):
        prev_depth, prev_label = nearest[-1]
        nearest.append(
            (min(prev_depth, shared_depth), prev_label)
            if label is None
            else (shared_depth, label)
        )
    return nearest


def _apply_longest_block_fallback(
    blocks: Sequence[Block], labels: list[bool | None]
) -> list[bool | None]:
    """Label the longest unlabelled prose-like block as content, for pages where the first pass found none."""
    candidate_lengths = {
        index: len(block.text)
        for index, (block, label) in enumerate(zip(blocks, labels, strict=True))
        if label is None
        and (
            block.element.tag in (*PROSE_TAGS, "body")
            or len(block.text) >= MIN_PROSE_CHARACTERS
        )
    }
    longest_index = max(candidate_lengths, key=candidate_lengths.get, default=None)
    return [index == longest_index or label for index, label in enumerate(labels)]


def _non_boilerplate_mask(page: Page) -> list[bool]:
    """Return a mask that is True for blocks outside menus, adverts, comment sections and other boilerplate."""
    stats = _ContentStats(page, [True] * len(page.blocks))
    context_tags = {None: frozenset()}
    article_containers = set()
    for element in reversed(page.elements):
        is_article = element.tag == "main" or (
            element.tag == "article" and stats.titled(element)
        )
        if is_article or element in article_containers:
            article_containers.update((element, element.parent))

    depth_deltas = [0] * (len(page.blocks) + 1)
    for element in page.elements:
        parent_context = context_tags[element.parent]
        context_tags[element] = parent_context | ({element.tag} & {"article", "main"})
        is_wrapper = element in article_containers or (
            stats.titled(element) and stats.share(element) > 0.5
        )
        # Inside an article, a header holds the title and a small nested article is a comment.
        is_comment = (
            element.tag == "article"
            and "article" in parent_context
            and stats.share(element) < 0.5
        )
        if not is_wrapper and (
            is_comment
            or (element.furniture - {"header"} if parent_context else element.furniture)
        ):
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
    for index, block in enumerate(page.blocks):
        if block.element.tag in HEADINGS - {"h1"} and _COMMENTS_HEADING.fullmatch(
            block.text
        ):
            depth_deltas[index] += 1
            depth_deltas[block.element.parent.end] -= 1
    return [depth == 0 for depth in accumulate(depth_deltas[:-1])]


def _find_article(page: Page, keep_mask: Sequence[bool]) -> Element | None:
    """Find the `article` or `main` element, falling back to the smallest one with the title and main text.

    The main text is either the majority of the text or the longest group of sibling paragraphs.
    """
    stats = _ContentStats(page, keep_mask)
    for tag in ("article", "main"):
        candidates = [element for element in page.elements if element.tag == tag]
        best = max(
            candidates,
            key=lambda element: (stats.titled(element), stats.share(element)),
            default=None,
        )
        if best and (stats.titled(best) or stats.share(best) > 0.25):
            return best
    paragraph_chars = Counter()
    for block in compress(page.blocks, keep_mask):
        if block.element.tag == "p":
            paragraph_chars[block.element.parent] += len(block.text)
    largest_container = max(paragraph_chars, key=paragraph_chars.get, default=None)
    for element in reversed(page.elements):
        has_main_text = stats.share(element) > (
            0.25 if element is largest_container else 0.5
        )
        if stats.titled(element) and has_main_text and element.end - element.first > 1:
            return None if element.tag in ("body", "html") else element
    return None


class _ContentStats:
    """Prefix sums over retained blocks, giving an element's share of non-link text and whether it has a title."""

    def __init__(self, page: Page, keep_mask: Sequence[bool]) -> None:
        pairs = list(zip(page.blocks, keep_mask, strict=True))
        self._text = [
            0,
            *accumulate(
                keep * len(block.text) * (1 - block.link_density)
                for block, keep in pairs
            ),
        ]
        self._titles = [
            0,
            *accumulate(keep and block.element.tag == "h1" for block, keep in pairs),
        ]

    def share(self, element: Element) -> float:
        return (self._text[element.end] - self._text[element.first]) / (
            self._text[-1] or 1
        )

    def titled(self, element: Element) -> bool:
        return self._titles[element.end] > self._titles[element.first]


def _filter_blocks(blocks: Sequence[Block], keep_mask: Sequence[bool]) -> list[Block]:
    """Filter blocks by `keep_mask`, recomputing `shared_depth` relative to the previous retained block."""
    filtered_blocks, depths = [], []
    for block, keep in zip(blocks, keep_mask, strict=True):
        depths.append(block.shared_depth)
        if keep:
            filtered_blocks.append(replace(block, shared_depth=min(depths)))
            depths = []
    return filtered_blocks


def _extract_text_batch(stop_words: Set[str], pages: pa.Array) -> list[str]:
    return [get_main_text(markup, stop_words) for markup in pages.to_pylist()]
