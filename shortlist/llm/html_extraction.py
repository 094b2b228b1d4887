"""Extract the main text of web pages by classifying blocks with a recurrent labeller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from shortlist.llm.block_labeller import BlockLabeller
from shortlist.llm.columns import sliced_text_udf, text_or_empty
from shortlist.llm.html_blocks import extract_leaf_blocks
from shortlist.llm.html_layouts import SyntheticPageGenerator

# Limits on the training sample: page count and size per page.
MAX_SAMPLE_PAGES = 200
MAX_SAMPLE_PAGE_BYTES = 2**18

NUM_LAYOUTS = 1_500


def fit_on_synthetic_pages(
    pages: DataFrame,
    *,
    max_pages: int = MAX_SAMPLE_PAGES,
    layouts: int = NUM_LAYOUTS,
    html: str = "html",
    seed: int = 42,
) -> BlockLabeller:
    """Train on ``layouts`` synthetic pages built from up to ``max_pages`` unlabelled pages."""
    sample = _sample_pages(pages, [html], max_pages, seed)
    passages = [
        block.text
        for (page,) in sample
        for block in extract_leaf_blocks(page, lambda _: 0)
    ]
    generator = SyntheticPageGenerator(passages or ["text"], seed)
    return BlockLabeller.fit([generator.compose() for _ in range(layouts)], seed)


def fit_on_labels(
    pages: DataFrame,
    *,
    max_pages: int = MAX_SAMPLE_PAGES,
    html: str = "html",
    text: str = "text",
    seed: int = 42,
) -> BlockLabeller:
    """Train on up to ``max_pages`` pages labelled with their main ``text``, one line per block."""
    sample = _sample_pages(pages, [html, text], max_pages, seed)
    return BlockLabeller.fit(
        [(page, main_text.split("\n")) for page, main_text in sample], seed
    )


def extract_main_text(labeller: BlockLabeller, html: str = "html") -> Column:
    """Extract each full page's article blocks in order, one per line, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed. A line break tag
    ends a block. Scripts, styles, comments and hidden elements are excluded. Null pages and pages
    with no article yield an empty string.
    """
    return sliced_text_udf(labeller.extract, html, "string")


def _sample_pages(
    pages: DataFrame, columns: list[str], limit: int, seed: int
) -> list[Row]:
    """Sample the distinct pages with the lowest hashes. Only hashes are shuffled to rank them."""
    values = [make_valid_utf8(text_or_empty(name)) for name in columns]
    page_bytes = sum(octet_length(value) for value in values)
    hashed = pages.filter(page_bytes.between(1, MAX_SAMPLE_PAGE_BYTES)).select(
        xxhash64(lit(seed), *values).alias("draw"), struct(*values).alias("page")
    )
    min_hashes = [
        row.draw for row in hashed.select("draw").distinct().orderBy("draw").take(limit)
    ]
    sampled = hashed.filter(col("draw").isin(min_hashes)).dropDuplicates(["draw"])
    return [row.page for row in sorted(sampled.collect())]
