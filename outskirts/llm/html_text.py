"""Main text extraction by two-pass block classification (based on Pomikálek's boilerplate removal thesis, 2011).

The first pass classifies each block independently by length, link density and stop-word density. The second labels
ambiguous blocks from their nearest good or bad neighbours. Markup only provides context for both passes: boilerplate
such as menus and comment sections is removed beforehand, and the rules are more lenient within the page's article.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import Batches, map_text_batches, slice_text_batches
from outskirts.llm.html_blocks import HEADINGS, Block, Element, parse_page

GOOD = "good"
NEAR_GOOD = "near-good"
SHORT = "short"
BAD = "bad"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we
    were which will with you
    als am auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich sie sind und von zu
    au aux avec ce dans de du elle en est et il la le les mais ne nous par pas pour que qui se son sur un une à
    al como con del el las lo los más no para pero por su sus una y""".split()
)


@dataclass(frozen=True)
class BlockRules:
    """Classification thresholds. Lengths are in characters; densities are fractions of a block's characters or words."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.25
    max_article_link_density: float = 0.7
    # Limit extraction to a marked article if it contains the headline or more than this fraction of the non-link text.
    trusted_article_share: float = 0.3

    def classify(self, block: Block, in_article: bool) -> str:
        """Return the block's first-pass label.

        Within the article, lists, code and text in unsupported languages are left ambiguous instead of labelled bad.
        """
        if block.link_density > (
            self.max_article_link_density if in_article else self.max_link_density
        ):
            return BAD
        if not in_article and "©" in block.text:
            return BAD
        if len(block.text) < self.short_length:
            return SHORT
        density = self.stop_density(block.text)
        if density >= self.high_stop_density and len(block.text) >= self.long_length:
            return GOOD
        return NEAR_GOOD if in_article or density >= self.low_stop_density else BAD

    def stop_density(self, text: str) -> float:
        words = text.lower().replace(",", " ").replace(".", " ").split()
        return sum(map(self.stop_words.__contains__, words)) / max(len(words), 1)


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's full ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to single spaces, and blocks are separated
    by a blank line. Null, empty and boilerplate-only pages produce empty text. Each input row produces one output row,
    including duplicates and rows with a null id or url. Other columns are ignored, and empty input returns no rows.
    """

    def extract_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "html"):
            texts = [
                extract_page_text(html or "", rules)
                for html in batch["html"].to_pylist()
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = pages_df.select(F.col("page_id").cast("long"), "url", "html")
    return map_text_batches(
        input_df, extract_batches, "page_id long, url string, text string"
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    blocks, marked_elements = parse_page(html)
    is_boilerplate = _find_boilerplate_blocks(blocks, marked_elements)
    in_article, article_only = _find_article_blocks(
        blocks, marked_elements, is_boilerplate, rules
    )
    candidates = [
        i
        for i in range(len(blocks))
        if not is_boilerplate[i] and (in_article[i] or not article_only)
    ]
    labels = {i: rules.classify(blocks[i], in_article[i]) for i in candidates}
    for is_article_run, run in groupby(candidates, in_article.__getitem__):
        if is_article_run:
            run = list(run)
            labels.update(
                zip(run, propagate_labels([labels[i] for i in run], edge=GOOD))
            )
    for i, next_i in zip(candidates, candidates[1:]):
        if labels[i] == SHORT and blocks[i].tag in HEADINGS and labels[next_i] == GOOD:
            labels[i] = NEAR_GOOD
    resolved_labels = propagate_labels(list(labels.values()), edge=BAD)
    return "\n\n".join(
        blocks[i].text for i, label in zip(candidates, resolved_labels) if label == GOOD
    )


def propagate_labels(labels: list[str], edge: str) -> list[str]:
    """Resolve short and near-good labels from neighbouring blocks (the second pass).

    ``edge`` is the label assumed beyond both ends of the sequence: good for an article, bad for a page.

    An ambiguous block takes the label of its nearest good or bad neighbours when they agree. When they differ, a
    near-good block becomes good. A short block then becomes good only within an article, or if a near-good block
    separates it from the bad neighbour.
    """

    def find_neighbours(skip_labels: tuple[str, ...]) -> list[tuple[str, str]]:
        def forward_fill(previous: str, label: str) -> str:
            return previous if label in skip_labels else label

        before = accumulate(labels, forward_fill, initial=edge)
        after = list(accumulate(reversed(labels), forward_fill, initial=edge))[-2::-1]
        return list(zip(before, after))

    resolved_labels = []
    for label, neighbours, non_short in zip(
        labels, find_neighbours((SHORT, NEAR_GOOD)), find_neighbours((SHORT,))
    ):
        if label in (SHORT, NEAR_GOOD):
            is_short_near_bad = label == SHORT and edge == BAD and BAD in non_short
            label = GOOD if GOOD in neighbours and not is_short_near_bad else BAD
        resolved_labels.append(label)
    return resolved_labels


def _find_boilerplate_blocks(
    blocks: list[Block], marked_elements: list[Element]
) -> list[bool]:
    """Return a mask of the blocks inside boilerplate elements.

    Page wrappers are exempt regardless of their tag or attributes. A wrapper contains ``main`` or, if there is none,
    a headline, most of the non-link text and every marked article. Headings in an article's own header are kept.
    """
    cum_lengths = list(accumulate(map(_non_link_text_length, blocks), initial=0))
    cum_h1 = list(accumulate((block.tag == "h1" for block in blocks), initial=0))
    articles = [element for element in marked_elements if element.article]
    main_elements = [element for element in articles if element.tag == "main"]
    min_start = min(
        (element.start for element in main_elements or articles), default=len(blocks)
    )
    max_stop = max((element.stop for element in main_elements or articles), default=0)

    def is_page_wrapper(element: Element) -> bool:
        start, stop = element.start, element.stop
        is_dominant = (
            cum_h1[stop] > cum_h1[start]
            and 2 * (cum_lengths[stop] - cum_lengths[start]) > cum_lengths[-1]
        )
        return (
            start <= min_start
            and max_stop <= stop
            and (bool(main_elements) or (is_dominant and not element.header))
        )

    boilerplate = [
        element
        for element in marked_elements
        if element.furniture and not is_page_wrapper(element)
    ]
    in_header = _coverage_mask(
        len(blocks), (element for element in boilerplate if element.header)
    )
    in_other_boilerplate = _coverage_mask(
        len(blocks), (element for element in boilerplate if not element.header)
    )
    in_article = _coverage_mask(len(blocks), articles)
    return [
        in_other_boilerplate[i]
        or (in_header[i] and not (in_article[i] and block.tag in HEADINGS))
        for i, block in enumerate(blocks)
    ]


def _find_article_blocks(
    blocks: list[Block],
    marked_elements: list[Element],
    is_boilerplate: list[bool],
    rules: BlockRules,
) -> tuple[list[bool], bool]:
    """Return a mask of the article's blocks and whether the markup limits the main text to them."""
    text_lengths = [
        0 if skip else _non_link_text_length(block)
        for block, skip in zip(blocks, is_boilerplate)
    ]
    articles = [element for element in marked_elements if element.article]
    for elements in (
        [element for element in articles if element.tag == "article"],
        articles,
    ):
        in_article = _coverage_mask(len(blocks), elements)
        indices = [
            i for i, length in enumerate(text_lengths) if length and in_article[i]
        ]
        has_headline = any(blocks[i].tag == "h1" for i in indices)
        if has_headline or sum(
            text_lengths[i] for i in indices
        ) > rules.trusted_article_share * sum(text_lengths):
            return in_article, True
    return _infer_article_blocks(blocks, text_lengths, rules)


def _infer_article_blocks(
    blocks: list[Block], text_lengths: list[float], rules: BlockRules
) -> tuple[list[bool], bool]:
    """Infer the article from the container with the most paragraph text, weighted by stop-word density.

    If that container is the whole page, only the span of its paragraphs is used. A container that starts with the
    headline is treated as a marked article. Pages without paragraphs fall back to their longest block.
    """
    paragraphs: dict[Element, list[int]] = defaultdict(list)
    for i, block in enumerate(blocks):
        is_paragraph = (
            block.tag in ("p", "h1")
            and block.link_density <= rules.max_link_density
            and "©" not in block.text
        )
        if text_lengths[i] and (
            is_paragraph or rules.classify(block, in_article=False) in (GOOD, NEAR_GOOD)
        ):
            paragraphs[block.container].append(i)
    if not paragraphs:
        max_length = max(text_lengths, default=0)
        return [length == max_length > 0 for length in text_lengths], False

    def score_block(i: int) -> float:
        return text_lengths[i] * (
            rules.low_stop_density + rules.stop_density(blocks[i].text)
        )

    container, indices = max(
        paragraphs.items(), key=lambda entry: sum(map(score_block, entry[1]))
    )
    use_container = (
        len(indices) > 1
        and container.tag not in ("html", "body")
        and container.stop - container.start < len(blocks)
    )
    start, stop = (
        (container.start, container.stop)
        if use_container
        else (indices[0], indices[-1] + 1)
    )
    return [start <= i < stop for i in range(len(blocks))], use_container and blocks[
        indices[0]
    ].tag == "h1"


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_density)


def _coverage_mask(num_blocks: int, elements: Iterable[Element]) -> list[bool]:
    depth_deltas = [0] * (num_blocks + 1)
    for element in elements:
        depth_deltas[element.start] += 1
        depth_deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:num_blocks])]
