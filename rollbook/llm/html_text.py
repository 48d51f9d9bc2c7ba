"""Extract the main text of web pages using two-pass, rule-based block classification.

The first pass classifies each block independently by length, link density and stop-word density. The second labels
ambiguous blocks using their nearest unambiguous neighbours (Pomikálek, "Removing Boilerplate
and Duplicate Content from Web Corpora", 2011).

These three features cannot distinguish a user comment or cookie notice from an article, so markup is also used:
blocks marked as boilerplate are rejected, and blocks in the main body are classified more leniently.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rollbook.llm.html_blocks import (
    ARTICLE,
    CONTENT,
    FURNITURE,
    HEADINGS,
    HEADLINED,
    MAIN,
    Block,
    Region,
    parse_page,
)
from rollbook.llm.rows import coalesce_empty
from rollbook.llm.stop_words import STOP_WORDS

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
SHORT = "short"
_PUNCTUATION = ".,;:!?¡¿\"'«»“”„()"
_MIN_BODY_RATIO = 0.2


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass thresholds. Lengths are in characters, and densities are fractions of characters or words."""

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.25
    max_body_link_density: float = 0.65
    low_stop_density: float = 0.15
    high_stop_density: float = 0.22
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add a ``text`` column with the good blocks from each page's full ``html``, one per line in document order.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and boilerplate-only pages
    produce an empty string. Rows are processed independently without a shuffle, so duplicates are preserved and other
    columns may be null. An existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), thresholds) for html in batch),
            pa.string(),
            size=len(batch),
        )

    return pages.withColumn("text", extract_text_udf(coalesce_empty("html")))


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Extract the main text from a single page."""
    blocks, regions = parse_page(html)
    boilerplate_mask = _flag_boilerplate(blocks, regions)
    weights = [
        0 if is_boilerplate else len(block.text) * (1 - block.link_density)
        for block, is_boilerplate in zip(blocks, boilerplate_mask)
    ]
    markup_body = _find_body_from_markup(blocks, regions, weights, thresholds)
    body = markup_body or _infer_body_from_text(blocks, weights, thresholds)

    classified_blocks = []
    for index, block in enumerate(blocks):
        in_body = index in body
        if not boilerplate_mask[index] and (in_body or not markup_body):
            classified_blocks.append(
                (block, in_body, classify_block(block, in_body, thresholds))
            )
        elif not in_body:
            # Boilerplate inside the body is skipped entirely, so an advert does not affect its neighbours' labels.
            classified_blocks.append((block, in_body, BAD))
    if not classified_blocks:
        return ""
    blocks, body_mask, labels = zip(*classified_blocks)
    return "\n".join(
        block.text
        for block, label in zip(
            blocks, resolve_ambiguous_blocks(blocks, body_mask, labels)
        )
        if label == GOOD
    )


def classify_block(block: Block, in_body: bool, thresholds: BlockThresholds) -> str:
    """Classify a block as ``GOOD``, ``BAD`` or ambiguous (``SHORT`` or ``NEAR_GOOD``) in the first pass."""
    max_link_density = (
        thresholds.max_body_link_density if in_body else thresholds.max_link_density
    )
    if block.link_density > max_link_density and not (in_body and block.tag == "h1"):
        return BAD
    if len(block.text) < thresholds.short_length:
        return SHORT
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(_PUNCTUATION) in thresholds.stop_words for word in words
    ) / len(words)
    is_long = len(block.text) > thresholds.long_length
    if in_body:
        return (
            GOOD
            if is_long or stop_density >= thresholds.low_stop_density
            else NEAR_GOOD
        )
    if stop_density < thresholds.low_stop_density or "©" in block.text:
        return BAD
    return (
        GOOD if is_long and stop_density >= thresholds.high_stop_density else NEAR_GOOD
    )


def resolve_ambiguous_blocks(
    blocks: Sequence[Block], body_mask: Sequence[bool], labels: Sequence[str]
) -> list[str]:
    """Relabel ambiguous blocks as good or bad in the second pass, using the nearest unambiguous label on each side.

    A short block needs good neighbours on both sides; a near-good block, or any block in the body, needs only one.
    A heading takes the following label. Body boundaries count as good for blocks inside the body, and page boundaries
    count as bad.
    """
    prev_labels = _nearest_unambiguous_labels(labels, body_mask)
    next_labels = _nearest_unambiguous_labels(labels[::-1], body_mask[::-1])[::-1]
    resolved_labels = []
    for block, in_body, label, *neighbour_labels in zip(
        blocks, body_mask, labels, prev_labels, next_labels
    ):
        if label in (GOOD, BAD):
            resolved_labels.append(label)
        elif block.tag in HEADINGS:
            resolved_labels.append(
                GOOD if in_body and block.tag == "h1" else neighbour_labels[1]
            )
        else:
            resolved_labels.append(
                GOOD
                if neighbour_labels.count(GOOD)
                >= (1 if in_body or label == NEAR_GOOD else 2)
                else BAD
            )
    return resolved_labels


def _nearest_unambiguous_labels(
    labels: Sequence[str], body_mask: Sequence[bool]
) -> list[str]:
    nearest_labels = []
    last_label = BAD
    was_in_body = False
    for label, in_body in zip(labels, body_mask):
        if in_body and not was_in_body:
            last_label = GOOD
        nearest_labels.append(last_label)
        last_label = label if label in (GOOD, BAD) else last_label
        was_in_body = in_body
    return nearest_labels


def _flag_boilerplate(blocks: list[Block], regions: list[Region]) -> list[bool]:
    """Return a boolean mask of the blocks inside boilerplate regions.

    Some sites wrap the whole page in a form or an element with a boilerplate-like class. A region is treated as such a
    wrapper, and not flagged, if it contains the main content, or the headline plus other blocks and most of the text.
    """
    cumulative_chars = [0, *accumulate(len(block.text) for block in blocks)]
    cumulative_headlines = [0, *accumulate(block.tag == "h1" for block in blocks)]
    main_start = next((span.start for role, span in regions if role == MAIN), -1)
    depth_deltas = [0] * (len(blocks) + 1)
    for role, span in regions:
        has_most_text = (
            len(span) > 1
            and 2 * (cumulative_chars[span.stop] - cumulative_chars[span.start])
            > cumulative_chars[-1]
        )
        has_all_headlines = (
            0
            < cumulative_headlines[span.stop] - cumulative_headlines[span.start]
            == cumulative_headlines[-1]
        )
        if (
            role == FURNITURE
            and main_start not in span
            and not (has_most_text and has_all_headlines)
        ):
            depth_deltas[span.start] += 1
            depth_deltas[span.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _find_body_from_markup(
    blocks: list[Block],
    regions: list[Region],
    weights: list[float],
    thresholds: BlockThresholds,
) -> range:
    """Return the article's block range based on markup, or an empty range. Stronger signals are tried first."""
    cumulative_weights = [0, *accumulate(weights)]
    cumulative_paragraphs = [
        0,
        *accumulate(weight >= thresholds.short_length for weight in weights),
    ]

    def get_weight_ratio(span: range) -> float:
        return (cumulative_weights[span.stop] - cumulative_weights[span.start]) / (
            cumulative_weights[-1] or 1
        )

    def find_max_weight_span(target_role: str) -> range:
        return max(
            (span for role, span in regions if role == target_role),
            key=get_weight_ratio,
            default=range(0),
        )

    def is_headline(index: int) -> bool:
        """Check for an article's ``h1``. Site names often use ``h1`` too, but are links or are followed by a menu."""
        block_indices = range(index, min(index + 2, len(blocks)))
        return blocks[index].tag == "h1" and all(
            weights[i] > len(blocks[i].text) / 2 for i in block_indices
        )

    # Skip an article with little text and no headline, as it is only a teaser.
    for span in map(find_max_weight_span, (ARTICLE, MAIN)):
        if (
            get_weight_ratio(span) >= _MIN_BODY_RATIO
            or get_weight_ratio(span)
            and any(blocks[index].tag == "h1" for index in span)
        ):
            return _extend_to_headings(span, blocks, weights)
    for span in (
        span for role, span in regions if role == HEADLINED and len(span) < len(blocks)
    ):
        has_multiple_paragraphs = (
            cumulative_paragraphs[span.stop] - cumulative_paragraphs[span.start] > 1
        )
        if get_weight_ratio(span) >= (
            _MIN_BODY_RATIO if has_multiple_paragraphs else 0.5
        ) and any(map(is_headline, span[:2])):
            return span
    return (
        _extend_to_headings(span, blocks, weights)
        if get_weight_ratio(span := find_max_weight_span(CONTENT)) > 0.5
        else range(0)
    )


def _extend_to_headings(
    span: range, blocks: list[Block], weights: list[float]
) -> range:
    start = span.start
    while (
        start
        and weights[start - 1]
        and blocks[start - 1].tag in HEADINGS
        and blocks[start].tag != "h1"
    ):
        start -= 1
    return range(start, span.stop)


def _infer_body_from_text(
    blocks: list[Block], weights: list[float], thresholds: BlockThresholds
) -> range:
    """Infer the body when markup identifies none, using the same-tag siblings with the most text and their headings."""
    sibling_groups = defaultdict(list)
    for index, block in enumerate(blocks):
        if (
            weights[index]
            and block.link_density <= thresholds.max_body_link_density
            and "©" not in block.text
        ):
            sibling_groups[block.parent, block.tag].append(index)
    best_group = max(
        sibling_groups.values(),
        key=lambda group: sum(weights[index] for index in group),
        default=[],
    )
    if sum(weights[index] for index in best_group) < thresholds.short_length:
        return range(0)
    return _extend_to_headings(
        range(best_group[0], best_group[-1] + 1), blocks, weights
    )
