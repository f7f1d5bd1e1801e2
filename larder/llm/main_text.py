"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A logistic classifier uses each block's text, markup and location to predict its log-odds of being content. The
log-odds become the block's capacity from the source or to the sink.

Smoothness edges penalize giving different labels to blocks that are adjacent or close together in the DOM.
This keeps a short line with the surrounding article and drops an isolated sentence along with its menu.
"""

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from larder.llm.batches import Columns, map_slices, sanitize_text, with_computed_columns
from larder.llm.composed_pages import generate_synthetic_page
from larder.llm.fitting import bounded_sample, fit_logistic
from larder.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from larder.llm.min_cut import min_cut_source_mask
from larder.llm.page_regions import (
    BlockHints,
    BoilerplateLevel,
    BlockLocation,
    compute_block_hints,
)

_PROSE_TAGS = frozenset("blockquote p pre".split())

# Log-odds per unit of each feature, fitted on synthetic pages of English-like prose.
PRIOR_WEIGHTS = (
    # Intercept, log length, link density, terminal punctuation, prose tag, heading tag, log text density.
    *(-1.1, 0.6, -5.3, 0.4, 0.3, 2.7, 0.2),
    # One-hot boilerplate levels, in ``BoilerplateLevel`` order with the baseline omitted.
    *(-2.0, -5.2, -8.7, -9.0, -9.0, -7.1),
    # One-hot locations: inside the article region, and outside an explicitly marked one.
    *(5.6, -2.7),
)
# Clip weights so any single feature can be outweighed by the other features and neighbouring blocks.
MAX_WEIGHT = 9.0
# Penalties for cutting between adjacent, sibling and cousin blocks.
_ADJACENCY, _SIBLINGS, _COUSINS = 0.2, 1.2, 0.3
_CAPACITY_UNITS = 20
# Per-example regularization strength towards the prior, to avoid overfitting to a single site.
_PRIOR_SHARE = 0.01
_MIN_WORDS = 20


def fit_block_weights(
    pages: DataFrame,
    key_col: str = "page_id",
    html_col: str = "html",
    known_text: str | None = None,
    sample_size: int = 2_000,
    blocks_per_page: int = 64,
) -> tuple[float, ...]:
    """Fit the classifier weights on up to ``sample_size`` pages, using at most ``blocks_per_page`` blocks from each.

    A block is labelled as content if it matches a paragraph in its page's ``known_text`` column. Without that column,
    a labelled synthetic page is generated from each sampled page's words. Returns the prior weights if there are no
    training examples.
    """

    def build_examples(batch: pa.RecordBatch) -> Columns:
        examples = []
        for page, content in zip(
            batch["text"].to_pylist(), batch["content"].to_pylist()
        ):
            if known_text is None:
                words = " ".join(block.text for block in parse_blocks(page)[0]).split()
                has_enough_words = len(set(words)) >= _MIN_WORDS
                page, content = (
                    generate_synthetic_page(words, zlib.crc32(page.encode()))
                    if has_enough_words
                    else ("", "")
                )
            page_examples = [] if content is None else labelled_blocks(page, content)
            examples += page_examples[
                :: math.ceil(len(page_examples) / blocks_per_page) or 1
            ]
        return [
            [features for features, _ in examples],
            [float(label) for _, label in examples],
        ]

    content = col(known_text) if known_text else lit("")
    keyed_pages = pages.select(
        col(key_col).alias("key"),
        sanitize_text(html_col).alias("text"),
        content.alias("content"),
    )
    sampled_keys = broadcast(
        bounded_sample(keyed_pages.select("key"), sample_size, "key")
    )
    training_df = map_slices(
        keyed_pages.join(sampled_keys, "key", "left_semi"),
        "features array<double>, label double",
        build_examples,
    )
    table = training_df.limit(sample_size * blocks_per_page).toArrow()
    if not len(table):
        return PRIOR_WEIGHTS
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    weights = fit_logistic(
        features,
        table["label"].to_numpy(),
        np.array(PRIOR_WEIGHTS),
        _PRIOR_SHARE * len(table),
    )
    return tuple(weights.clip(-MAX_WEIGHT, MAX_WEIGHT).round(4).tolist())


def labelled_blocks(html: str, known_text: str) -> list[tuple[list[float], bool]]:
    """Return ``(features, label)`` for each block. The label is true if the block is a paragraph of ``known_text``."""
    (blocks, elements), paragraphs = parse_blocks(html), set(known_text.split("\n\n"))
    blocks_with_hints = zip(blocks, compute_block_hints(blocks, elements))
    return [
        (_block_features(block, hints), block.text in paragraphs)
        for block, hints in blocks_with_hints
    ]


def extract_main_text(
    pages: DataFrame, html_col: str = "html", weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Add ``text``, each page's content blocks joined by blank lines, and its length ``n_chars``.

    Null, empty or boilerplate-only HTML produces empty text. Ties are classified as boilerplate. Rows are processed
    independently and are not deduplicated. Existing ``text`` and ``n_chars`` columns are replaced, and all other
    columns are preserved. Empty input returns an empty DataFrame.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        texts = [extract_page_text(page, weights) for page in html_batch.to_pylist()]
        return [texts, [len(text) for text in texts]]

    return with_computed_columns(
        pages, "text string, n_chars long", extract_batch, sanitize_text(html_col)
    )


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Extract the main text of a single page."""
    blocks, elements = parse_blocks(html)
    if not blocks:
        return ""
    hints = compute_block_hints(blocks, elements)
    log_odds = np.array(list(map(_block_features, blocks, hints))) @ weights
    terminal_capacities = np.rint(_CAPACITY_UNITS * log_odds).astype(int).tolist()
    edges = (
        (u, v, round(_CAPACITY_UNITS * cost))
        for u, v, cost in _smoothness_edges(blocks, hints)
    )
    return "\n\n".join(
        block.text
        for block, is_content in zip(
            blocks, min_cut_source_mask(terminal_capacities, edges)
        )
        if is_content
    )


def _block_features(block: Block, hints: BlockHints) -> list[float]:
    text, tag = block.text, block.element.tag
    log_length, log_density = (
        min(max(math.log((n_chars + 1) / 60), -2), 2)
        for n_chars in (len(text), hints.density)
    )
    link_density = 0.0 if tag == "h1" else block.link_chars / len(text)
    flags = (text[-1] in '.!?"”。', tag in _PROSE_TAGS, tag in HEADINGS)
    level_one_hot = [0.0] * len(BoilerplateLevel)
    location_one_hot = [0.0] * len(BlockLocation)
    level_one_hot[hints.mark] = location_one_hot[hints.place] = 1.0
    return [
        1.0,
        log_length,
        link_density,
        *map(float, flags),
        log_density,
        *level_one_hot[1:],
        *location_one_hot[1:],
    ]


def _smoothness_edges(
    blocks: list[Block], hints: list[BlockHints]
) -> Iterator[tuple[int, int, float]]:
    """Yield edges from each block to its predecessor and to the last block under its element, parent and grandparent.

    DOM edges skip blocks with a different boilerplate level or location, so an embedded ad doesn't bias the article
    around it. Article header blocks, such as the lead and byline, get no DOM edges between them either.
    """
    last_index_by_ancestor: dict[tuple[Element, tuple], int] = {}
    for index, (block, (level, location, _)) in enumerate(zip(blocks, hints)):
        group_key = level, location, level == BoilerplateLevel.ARTICLE_HEADER and index
        if index:
            yield index - 1, index, _ADJACENCY
        parent = block.element.parent
        for ancestor, cost in (
            (block.element, _SIBLINGS),
            (parent, _SIBLINGS),
            (parent and parent.parent, _COUSINS),
        ):
            # Skip <body>: every block shares it, so it carries no signal.
            if ancestor and ancestor.parent:
                if (ancestor, group_key) in last_index_by_ancestor:
                    yield last_index_by_ancestor[ancestor, group_key], index, cost
                last_index_by_ancestor[ancestor, group_key] = index
