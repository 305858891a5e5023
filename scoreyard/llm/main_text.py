"""Main content extraction from HTML by composite text density (Sun, Song and Liao, 2011)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import dropwhile, pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from scoreyard.llm.frames import Fields, text_udf, with_struct_fields
from scoreyard.llm.page_tree import HEADING_TAGS, Block, parse_page

# Layout elements, as opposed to paragraphs, headings and lists.
_CONTAINER_TAGS = frozenset(
    "article body center div main section table tbody td tr".split()
)
# Multiplier for density sums within <article>, <main>, or the element containing the title.
_DECLARED_CONTENT_WEIGHT = 3.0
# Minimum density sum of an additional article block, as a fraction of the best block's.
_MIN_PART_RATIO = 0.25
# Minimum link count and link text ratio for a block to be classified as a menu.
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's article as `text`, and its length in code points as `n_chars`.

    The text is empty if the page is null or has no article. Malformed HTML is parsed best-effort,
    with no length or depth limit. Density ties go to the earlier block. Pages are processed
    independently, so there is no shuffle, duplicate rows are kept, and empty input gives empty
    output. Other columns, null or not, are preserved unless they share a name with an output column.
    """
    extract_udf = text_udf(lambda: _extract_batch, "text string, n_chars long")
    return with_struct_fields(pages, extract_udf(html_col))


def extract_article_text(html: str) -> str:
    """Return the text of the article's blocks in document order, joined by single spaces."""
    blocks = parse_page(html)
    article_blocks = _find_article_blocks(blocks)
    included = set()
    for block in blocks:
        if block in article_blocks or (
            block.parent in included and not _is_menu(block)
        ):
            included.add(block)
    return " ".join(block.text for block in blocks if block.text and block in included)


def composite_density(block: Block, page_link_ratio: float) -> float:
    """Compute characters per tag, weighted up for plain text and down towards 0 for link text."""
    plain_chars = block.chars - block.link_chars
    if plain_chars <= 0:
        return 0.0
    n_tags = max(block.tags, 1)
    inverse_link_ratio = (
        block.chars / max(block.link_chars, 1) * n_tags / max(block.links, 1)
    )
    link_weight = (
        block.chars / plain_chars * block.link_chars + page_link_ratio * block.chars
    )
    # Clamp the weight, or the log base would be 1 on a page without links.
    base = math.log(max(link_weight, 1.0) + math.e)
    return block.chars / n_tags * math.log(inverse_link_ratio + 1, base)


def _find_article_blocks(blocks: list[Block]) -> set[Block]:
    """Find the container with the highest child density sum, and the blocks that continue it.

    Siblings along the path from that container to the body must reach the minimum density on the
    path. Ties go to the outer, earlier block.
    """
    body = blocks[0]
    link_ratio = body.link_chars / max(body.chars, 1)
    density = {block: composite_density(block, link_ratio) for block in blocks}
    sums, best_in_subtree = _density_sums(blocks, density)
    min_sum = _MIN_PART_RATIO * sums[best_in_subtree[body]]
    if not min_sum:
        return set()
    path = list(
        dropwhile(
            lambda block: block.tag not in _CONTAINER_TAGS,
            _path_to_body(best_in_subtree[body]),
        )
    )
    if article := next((block for block in path if block.tag == "article"), None):
        return {article}

    threshold = min(density[block] for block in path)
    article_blocks = {path[0]}
    for child, parent in pairwise(path):
        intro_blocks = _siblings_from_title(child)
        precedes_content = False
        for sibling in reversed(parent.children):
            is_compatible = (
                sibling.tag not in _CONTAINER_TAGS
                or sibling.css_class == child.css_class
            )
            meets_min_sum = sums[best_in_subtree[sibling]] >= min_sum
            is_continuation = sibling in intro_blocks or (
                is_compatible and meets_min_sum
            )
            if sibling is child:
                precedes_content = True
            elif is_continuation and density[sibling] >= threshold:
                article_blocks.add(best_in_subtree[sibling])
                precedes_content = True
            elif _is_heading(sibling) and (precedes_content or sibling in intro_blocks):
                article_blocks.add(sibling)
            elif sibling.chars:
                precedes_content = False
    return article_blocks


def _siblings_from_title(block: Block) -> set[Block]:
    """Return the block's preceding siblings starting at the first <h1>, if there is one."""
    preceding = takewhile(lambda sibling: sibling is not block, block.parent.children)
    return set(dropwhile(lambda sibling: sibling.tag != "h1", preceding))


def _density_sums(
    blocks: list[Block], density: dict[Block, float]
) -> tuple[dict[Block, float], dict[Block, Block]]:
    """Return each block's weighted child density sum, and the top-scoring block in its subtree."""
    weight = {None: 1.0}
    sums = {}
    best_in_subtree = {}
    for block in blocks:
        has_title = block.parent and any(child.tag == "h1" for child in block.children)
        is_declared_content = has_title or block.tag in ("article", "main")
        weight[block] = (
            _DECLARED_CONTENT_WEIGHT if is_declared_content else weight[block.parent]
        )
    for block in reversed(blocks):
        sums[block] = weight[block] * sum(density[child] for child in block.children)
        candidates = [] if _is_layout_wrapper(block, density) else [block]
        best_in_subtree[block] = max(
            [*candidates, *map(best_in_subtree.get, block.children)], key=sums.get
        )
    return sums, best_in_subtree


def _is_layout_wrapper(block: Block, density: dict[Block, float]) -> bool:
    """Check whether the block has no text of its own and one child container dominates by density."""
    text_children = [child for child in block.children if density[child]]
    densities = [density[child] for child in text_children]
    has_dominant_child = max(densities, default=0.0) > (1 - _MIN_PART_RATIO) * sum(
        densities
    )
    return has_dominant_child and all(
        child.tag in _CONTAINER_TAGS for child in text_children
    )


def _path_to_body(block: Block | None) -> Iterator[Block]:
    while block:
        yield block
        block = block.parent


def _is_heading(block: Block) -> bool:
    return block.tag in HEADING_TAGS and block.link_chars < block.chars


def _is_menu(block: Block) -> bool:
    return (
        block.links >= _MENU_LINKS
        and block.link_chars >= _MENU_LINK_SHARE * block.chars
    )


def _extract_batch(pages: pa.Array) -> Fields:
    texts = [extract_article_text(html or "") for html in pages.to_pylist()]
    return {"text": texts, "n_chars": list(map(len, texts))}
