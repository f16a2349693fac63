"""Extract the main text of web pages using two-pass block classification (Pomikalek, 2011).

The first pass classifies each block independently by length, link density and stop-word density.
Short blocks, and longer ones with few stop words, remain undecided. The second pass classifies
these from their nearest decided neighbours.

Both passes use the markup. Blocks inside menus, ads and similar boilerplate are filtered out first.
If the page marks up its article, the article gets more lenient thresholds and its boundaries count
as good. An element containing the title and most of the non-link text is also treated as the
article. The other blocks go through both passes too, so good prose is kept wherever it appears.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.html_blocks import ARTICLE, MAIN, Block, parse_blocks
from tillbook.llm.tables import text_or_empty, with_computed_columns

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it
    its more no not of on one or our she so than that the their there they this to was we were what
    when which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im
    ist mit nach nicht oder sich sie sind um und von war werden wie wird zu zum
    à au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas plus
    pour que qui se son sont sur un une vous être
    al como con del el ha las lo los más o para pero por si sin su sus una y ya
    """.split())

_WORD = re.compile(r"\w+")


class BlockLabel(Enum):
    """The first-pass classification of a block."""

    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters and densities are fractions."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.33
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def main_blocks(self, html: str) -> list[str]:
        """Return the text of each main content block, in document order."""
        blocks = [block for block in parse_blocks(html) if not block.is_furniture]
        candidates, in_article = _select_article_blocks(blocks)
        keep_mask = resolve_block_labels(
            candidates, list(map(self.first_pass, candidates, in_article)), in_article
        )
        keep_by_id = dict(zip(map(id, candidates), keep_mask))

        # Label article blocks as bad here, so surrounding content needs a good block of its own.
        labels = [
            BlockLabel.BAD if id(block) in keep_by_id else self.first_pass(block, False)
            for block in blocks
        ]
        all_false = [False] * len(blocks)
        keep_outside = (
            resolve_block_labels(blocks, labels, all_false)
            if BlockLabel.GOOD in labels
            else all_false
        )
        return [
            block.text
            for block, keep in zip(blocks, keep_outside)
            if keep_by_id.get(id(block), keep)
        ]

    def first_pass(self, block: Block, in_article: bool) -> BlockLabel:
        """Classify a block independently of its neighbours."""
        max_density = (
            self.max_article_link_density if in_article else self.max_link_density
        )
        if block.link_density > max_density and block.element.heading != 1:
            return BlockLabel.BAD
        if not in_article and "©" in block.text and len(block.text) < self.long_length:
            return BlockLabel.BAD
        if len(block.text) < self.short_length:
            return BlockLabel.SHORT

        words = _WORD.findall(block.text.lower())
        stop_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return BlockLabel.GOOD
        return (
            BlockLabel.NEAR_GOOD
            if in_article or stop_density >= self.low_stop_density
            else BlockLabel.BAD
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main ``text`` from each full ``html`` page, with ``n_chars`` and ``n_blocks``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are separated by a blank line. Null or empty pages, and pages with no article, produce an
    empty string. Rows are processed independently, without a shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> list[list]:
        blocks_per_page = [rules.main_blocks(html) for html in html_batch.to_pylist()]
        texts = ["\n\n".join(blocks) for blocks in blocks_per_page]
        return [texts, list(map(len, texts)), list(map(len, blocks_per_page))]

    schema = "text string, n_chars long, n_blocks long"
    return with_computed_columns(pages, text_or_empty("html"), extract_batch, schema)


def resolve_block_labels(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], in_article: Sequence[bool]
) -> list[bool]:
    """Run the second pass and return whether each block is good.

    An undecided block takes the label of its nearest decided neighbours if they agree. If they
    disagree, a heading takes the label of the following one. Any other block is then good if it is
    near good, is in a marked article, or shares a container with the good neighbour.
    """
    if BlockLabel.GOOD not in labels:
        labels = [
            BlockLabel.GOOD if label is BlockLabel.NEAR_GOOD else label
            for label in labels
        ]
    indices = range(len(blocks))
    prev_decided = _nearest_decided(labels, indices)
    next_decided = _nearest_decided(labels, reversed(indices))[::-1]

    def is_good(idx: int, prev_idx: int | None, next_idx: int | None) -> bool:
        element = blocks[idx].element
        is_in_article = in_article[idx]
        prev_is_good, next_is_good = (
            is_in_article if i is None else labels[i] is BlockLabel.GOOD
            for i in (prev_idx, next_idx)
        )
        if is_in_article and (
            labels[idx] is BlockLabel.NEAR_GOOD or element.heading == 1
        ):
            return True
        if prev_is_good == next_is_good or element.heading:
            return next_is_good
        if is_in_article or labels[idx] is BlockLabel.NEAR_GOOD:
            return True
        neighbour = blocks[prev_idx if prev_is_good else next_idx].element
        return neighbour.container is element.container and not blocks[idx].link_density

    return [is_good(*context) for context in zip(indices, prev_decided, next_decided)]


def _nearest_decided(
    labels: Sequence[BlockLabel], indices: Iterable[int]
) -> list[int | None]:
    """Forward-fill the last good or bad block's index. A decided block maps to itself."""
    nearest, last_decided = [], None
    for idx in indices:
        last_decided = (
            idx if labels[idx] in (BlockLabel.GOOD, BlockLabel.BAD) else last_decided
        )
        nearest.append(last_decided)
    return nearest


def _select_article_blocks(blocks: list[Block]) -> tuple[list[Block], list[bool]]:
    """Return the likely article blocks and, for each, whether the markup puts it in the article."""
    if marked_blocks := _marked_article(blocks):
        return marked_blocks, [True] * len(marked_blocks)
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.element.titled] += _non_link_text_length([block])
    for section, length in text_lengths.items():
        if section is not None and 2 * length > text_lengths.total():
            candidates = [block for block in blocks if block.element.titled is section]
            return candidates, [
                section in (block.element.box, block.element.container)
                for block in candidates
            ]
    return blocks, [False] * len(blocks)


def _marked_article(blocks: list[Block]) -> list[Block]:
    """Return the blocks with the strongest article markup.

    They must contain at least a third of the non-link text, or both a title and body text.
    """
    for zone in (ARTICLE, MAIN):
        indices = [
            idx for idx, block in enumerate(blocks) if block.element.zone >= zone
        ]
        marked = [blocks[idx] for idx in indices]
        has_title = any(block.element.heading == 1 for block in marked)
        if marked and (
            3 * _non_link_text_length(marked) >= _non_link_text_length(blocks)
            or (has_title and len(marked) > 1)
        ):
            preceding = blocks[: indices[0]][-1:]
            title = [
                block
                for block in preceding
                if block.element.heading == 1 and not has_title
            ]
            return title + marked
    return []


def _non_link_text_length(blocks: list[Block]) -> float:
    return sum(len(block.text) * (1 - block.link_density) for block in blocks)
