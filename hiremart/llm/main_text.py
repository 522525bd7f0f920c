"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, link density and stop-word density.
The second resolves undecided blocks from their nearest classified neighbours, since both content
and boilerplate tend to be contiguous (Pomikálek, "Removing Boilerplate and Duplicate Content
from Web Corpora", 2011).

Markup is used as a prior: elements marked as navigation, ads or comments are boilerplate, and a
block marked as article content is never rejected for low stop-word density alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column

from hiremart.llm.batches import map_texts
from hiremart.llm.html_blocks import Block, split_blocks

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his i
    if in into is it its more no not of on one or our she so than that the their there they this to
    was we were what when which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für
    hat ich im ist mit nach nicht noch oder sich sie sind über um und von vor war wie wir wird zu
    à au aux avec ce ces cette dans de du elle en est et il ils je la le les mais ne nous ou par
    pas plus pour que qui sa se ses son sont sur un une vous
    al como con del el este fue ha las lo los más o para pero por si sin su sus una y ya
    """.split())

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
SHORT = "short"


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds.

    Lengths are in characters; densities are fractions of a block's characters or words.
    """

    short_length: int = 70
    long_length: int = 200
    some_stop_words: float = 0.1
    many_stop_words: float = 0.2
    max_link_density: float = 0.35
    max_link_density_in_article: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS


def main_text(html: Column | str, rules: BlockRules = BlockRules()) -> Column:
    """Extract each page's content blocks in document order, separated by blank lines.

    HTML entities are decoded and whitespace within a block is collapsed. Long pages are not
    truncated. Null, empty or all-boilerplate HTML gives an empty string. Rows are processed
    independently without a shuffle, so duplicate rows give identical results, empty input gives
    an empty result and other columns are unchanged.
    """

    def extract_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array(
                [extract_page_text(page, rules) for page in pages.to_pylist()],
                pa.string(),
            )

    return map_texts(extract_batches, html, "string")


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks = _remove_boilerplate(split_blocks(html))
    labelled = [(block, classify_block(block, rules)) for block in blocks]
    scopes = ["article"]
    # If an <article> contains the page title, treat blocks outside it as comments and teasers.
    if any(block.context.story and block.context.heading == 1 for block in blocks):
        scopes.append("story")
    boundary_label = BAD
    for scope in scopes:
        in_scope = [
            (block, label) for block, label in labelled if getattr(block.context, scope)
        ]
        # A teaser marked as an article must not replace much longer unmarked content.
        if 0 < _prose_length(labelled) <= 5 * _prose_length(in_scope):
            labelled, boundary_label = in_scope, GOOD
    labels = classify_in_context([label for _, label in labelled], boundary_label)
    # Keep a heading with the content that follows it, even if the heading links to that content.
    paragraphs = [
        block.text
        for (block, initial_label), label, next_label in zip(
            labelled, labels, [*labels[1:], BAD]
        )
        if label == GOOD
        or (
            block.context.heading
            and next_label == GOOD
            and (initial_label != BAD or boundary_label == GOOD)
        )
    ]
    return "\n\n".join(paragraphs)


def classify_block(block: Block, rules: BlockRules) -> str:
    """Return the first-pass label: ``GOOD``, ``BAD`` or, if undecided, ``NEAR_GOOD``/``SHORT``."""
    in_article = block.context.article
    link_limit = (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    )
    if block.link_density > link_limit or ("©" in block.text and not in_article):
        return BAD
    if len(block.text) < rules.short_length:
        return SHORT
    words = block.text.lower().split()
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if (
        stop_word_density >= rules.many_stop_words
        and len(block.text) >= rules.long_length
    ):
        return GOOD
    return (
        NEAR_GOOD if stop_word_density >= rules.some_stop_words or in_article else BAD
    )


def classify_in_context(labels: Sequence[str], boundary_label: str) -> list[str]:
    """Resolve undecided labels from their nearest classified neighbours (second pass).

    ``boundary_label`` is used for the missing neighbours of the first and last block. A near-good
    block needs one good neighbour. A short block needs two, or one inside a marked article. If
    the page has no good blocks, near-good blocks are promoted to good.
    """
    if GOOD not in labels:
        labels = [GOOD if label == NEAR_GOOD else label for label in labels]
    labels = _resolve_from_neighbours(
        labels, NEAR_GOOD, boundary_label, good_neighbours=1
    )
    return _resolve_from_neighbours(
        labels,
        SHORT,
        boundary_label,
        good_neighbours=1 if boundary_label == GOOD else 2,
    )


def _remove_boilerplate(blocks: Sequence[Block]) -> list[Block]:
    """Drop blocks inside boilerplate elements.

    Elements enclosing the article with the page title count as wrappers, regardless of their name.
    """
    contexts = [block.context for block in blocks]
    wrapper_depth = min(
        (c.furniture for c in contexts if c.article and c.heading == 1), default=0
    )
    return [
        block
        for block, context in zip(blocks, contexts)
        if context.furniture <= (wrapper_depth if context.article else 0)
    ]


def _resolve_from_neighbours(
    labels: Sequence[str], undecided: str, boundary_label: str, good_neighbours: int
) -> list[str]:
    def get_preceding_labels(ordered_labels: Iterable[str]) -> list[str]:
        def forward_fill(previous: str, label: str) -> str:
            return label if label in (GOOD, BAD) else previous

        return list(accumulate(ordered_labels, forward_fill, initial=boundary_label))[
            :-1
        ]

    neighbour_labels = zip(
        get_preceding_labels(labels), reversed(get_preceding_labels(reversed(labels)))
    )
    return [
        (
            label
            if label != undecided
            else GOOD if neighbours.count(GOOD) >= good_neighbours else BAD
        )
        for label, neighbours in zip(labels, neighbour_labels)
    ]


def _prose_length(labelled: Iterable[tuple[Block, str]]) -> int:
    return sum(len(block.text) for block, label in labelled if label != BAD)
