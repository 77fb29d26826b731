"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, link density and stop-word density.
The second labels undecided blocks from their nearest good or bad neighbours. The method
follows Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).
Markup that explicitly identifies a menu, an advert or the article takes precedence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import compress

from pyspark.sql import DataFrame

from storeferry.llm.batches import annotate
from storeferry.llm.html_blocks import Block, Element, Scope, split_blocks

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his i
    if in into is it its not of on only or our she so than that the their there they this to was
    we were when which who will with would you
    aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für
    hat im ist mit nach nicht noch oder sich sie sind und von vor war wie wird zu zum zur
    à au aux avec ce cette dans de des du elle en est et il la le les mais ne nous ou par pas plus
    pour que qui sa se son sont sur un une
    al como con del el ella este ha las lo los más no o para pero por su sus una y ya
    """.split())

# Headings that start a comments or related-articles section.
_APPENDIX = re.compile(
    r"\W*\d*\s*((reader|user)s?\W*\s)?"
    r"(comments?|responses|replies|kommentare|commentaires|comentarios|leave a (reply|comment)"
    r"|related( (articles|posts|stories))?|you (may|might) also like)[\W\d]*",
    re.IGNORECASE,
)
_MAX_APPENDIX_HEADING_LENGTH = 60
_PUNCTUATION = ".,;:!?"


class Label(Enum):
    GOOD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    BAD = auto()


@dataclass(frozen=True)
class Rules:
    """Block classification thresholds.

    Lengths are in characters; densities are fractions of a block's characters or words.
    """

    short_length: int = 70
    long_length: int = 160
    low_stop_words: float = 0.10
    high_stop_words: float = 0.20
    max_links: float = 0.35
    max_links_in_article: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def judge(self, block: Block, in_article: bool) -> Label:
        """Classify a block independently of its neighbours (first pass).

        Low stop-word density only marks a block as bad if it is long and outside the article.
        """
        length = len(block.text)
        max_link_density = self.max_links_in_article if in_article else self.max_links
        if block.linked > max_link_density * length and block.heading != "h1":
            return Label.BAD
        if not in_article and "©" in block.text:
            return Label.BAD
        if length < self.short_length or block.heading:
            return Label.SHORT
        words = block.text.lower().split()
        density = sum(
            word.rstrip(_PUNCTUATION) in self.stop_words for word in words
        ) / len(words)
        if density >= self.high_stop_words and length >= self.long_length:
            return Label.GOOD
        if in_article or density >= self.low_stop_words:
            return Label.NEAR_GOOD
        return Label.SHORT if length < self.long_length else Label.BAD


def extract_main_text(pages: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html`` in order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null, empty or
    boilerplate-only HTML yields empty text. Malformed markup is parsed on a best-effort basis.
    Rows are processed independently, without a shuffle. An existing ``text`` column is replaced.
    """

    def extract_batch(sources: list[bytes]) -> list[list[str]]:
        return [
            [main_text(source.decode(errors="replace"), rules) for source in sources]
        ]

    return annotate(pages, "text string", extract_batch, "html")


def main_text(html: str, rules: Rules = Rules()) -> str:
    blocks = [block for block in split_blocks(html) if not block.element.is_boilerplate]
    scope = _article_scope(blocks)
    blocks = _without_appendices(
        [block for block in blocks if block.element.scope >= scope]
    )
    container, is_direct_parent = _find_title_container(blocks, scope) or (None, False)
    in_article = scope > Scope.PAGE or is_direct_parent
    inside = [container is None or container.holds(block) for block in blocks]
    cell = _enclosing(container, "td")
    row = _enclosing(cell, "tr")
    table = _enclosing(cell, "table")

    def classify_block(block: Block, is_inside: bool) -> Label:
        """Classify a block, taking its position relative to the title container into account.

        Outside the container, only other marked articles and side columns are rejected outright.
        """
        if is_inside:
            return rules.judge(block, in_article)
        if scope is Scope.ARTICLE or row and row.holds(block) and not cell.holds(block):
            return Label.BAD
        label = rules.judge(block, False)
        # Defer non-paragraph text outside the article's layout table to the second pass.
        should_defer = table and not table.holds(block) and block.element.tag != "p"
        return Label.SHORT if should_defer and label is not Label.BAD else label

    labels = list(map(classify_block, blocks, inside))
    keep_mask = inherit_labels(
        [*compress(blocks, inside)], [*compress(labels, inside)], in_article
    )
    if not all(inside):
        # Keep a block if either the container-level or the page-level pass keeps it.
        kept_indices = set(compress(compress(range(len(blocks)), inside), keep_mask))
        page_mask = inherit_labels(blocks, labels, False)
        keep_mask = [keep or idx in kept_indices for idx, keep in enumerate(page_mask)]
    return "\n\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def inherit_labels(
    blocks: list[Block], labels: list[Label], in_article: bool
) -> list[bool]:
    """Return a keep mask based on each block's nearest good or bad neighbours (second pass).

    The boundaries of a marked article count as good, and page boundaries as bad. A block between a
    good and a bad neighbour is kept if it is near-good, is a heading before the good neighbour, or
    has the same tag and parent as that neighbour.
    """
    if Label.GOOD not in labels:
        labels = [Label.GOOD if label is Label.NEAR_GOOD else label for label in labels]
    prev_indices = _nearest_decided(labels, range(len(labels)))
    next_indices = _nearest_decided(labels, reversed(range(len(labels))))[::-1]

    def is_good(idx: int | None) -> bool:
        return in_article if idx is None else labels[idx] is Label.GOOD

    def should_keep(
        block: Block, label: Label, prev_idx: int | None, next_idx: int | None
    ) -> bool:
        if label in (Label.GOOD, Label.BAD):
            return label is Label.GOOD
        if is_good(prev_idx) == is_good(next_idx):
            return is_good(prev_idx) or in_article and label is Label.NEAR_GOOD
        if block.heading:
            return is_good(next_idx) or block.heading == "h1"
        if in_article or label is Label.NEAR_GOOD:
            return True
        neighbour = blocks[prev_idx if is_good(prev_idx) else next_idx].element
        return (block.element.tag, block.element.parent) == (
            neighbour.tag,
            neighbour.parent,
        )

    return list(map(should_keep, blocks, labels, prev_indices, next_indices))


def _nearest_decided(
    labels: Sequence[Label], indices: Iterable[int]
) -> list[int | None]:
    nearest, last_decided = [], None
    for idx in indices:
        nearest.append(last_decided)
        if labels[idx] in (Label.GOOD, Label.BAD):
            last_decided = idx
    return nearest


def _article_scope(blocks: Sequence[Block]) -> Scope:
    """Return the narrowest scope containing the title or at least a third of the non-link text."""
    total = sum(len(block.text) - block.linked for block in blocks)
    for scope in (Scope.ARTICLE, Scope.MAIN):
        in_scope = [block for block in blocks if block.element.scope >= scope]
        has_title = len(in_scope) > 1 and any(
            block.heading == "h1" for block in in_scope
        )
        if (
            has_title
            or in_scope
            and 3 * sum(len(b.text) - b.linked for b in in_scope) >= total
        ):
            return scope
    return Scope.PAGE


def _find_title_container(
    blocks: Sequence[Block], scope: Scope
) -> tuple[Element, bool] | None:
    """Find the smallest element containing the title and the largest group of paragraphs.

    Returns the element and whether it is the paragraphs' direct parent, in which case it is
    treated as a marked article. Returns ``None`` if there is no title.
    """
    if not (titles := [block for block in blocks if block.heading == "h1"]):
        return None
    text_lengths = Counter()
    for block in blocks:
        is_paragraph = block.heading or block.element.tag == "p"
        parent = block.element.parent if is_paragraph else block.element
        text_lengths[parent] += len(block.text) - block.linked
    node = largest = max(text_lengths, key=text_lengths.get)
    while (
        not any(map(node.holds, titles))
        or node.parent
        and node.parent.scope >= scope > 0
    ):
        node = node.parent
    return node, node is largest and node.tag != "body"


def _enclosing(element: Element | None, tag: str) -> Element | None:
    while element and element.tag != tag:
        element = element.parent
    return element


def _without_appendices(blocks: Sequence[Block]) -> list[Block]:
    """Drop headings such as "3 comments" and all following blocks within the same parent."""
    content_blocks, skip_until = [], -1
    for block in blocks:
        is_candidate = (
            block.heading
            and content_blocks
            and len(block.text) <= _MAX_APPENDIX_HEADING_LENGTH
        )
        if is_candidate and _APPENDIX.fullmatch(block.text):
            skip_until = max(skip_until, block.element.parent.end)
        if block.offset > skip_until:
            content_blocks.append(block)
    return content_blocks
