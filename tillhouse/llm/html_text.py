"""Extract a page's main text using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its proportion of links. Its density sum is
the total of its children's densities, so it peaks at the element that contains the paragraphs. The
minimum density on the path from that element to the body is the content threshold for other subtrees.
Text that the markup identifies as boilerplate is weighted like link text and is never returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.blocks import apply_text_udf
from tillhouse.llm.html_tree import (
    ARTICLE,
    BLOCK_TAGS,
    CONTAINER_TAGS,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    LIKELY_FURNITURE,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    parse_nodes,
)

# An element with the title and more than this fraction of the page's characters is a wrapper, regardless of its name.
_WRAPPER_SHARE = 0.8
# A low-density list or container is a menu if more than this fraction of its characters is link text.
_MENU_SHARE = 0.7
# A node marked as an article or near the title is preferred over one with up to this many times its density sum.
_PREFERENCE = 5
# A title's subtree with fewer characters than this may be just the site name and tagline.
_MIN_TITLED_CHARS = 200


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article text from each row's full ``html``, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines. ``<br>`` also produces a newline.

    Returns ``page_id``, ``url`` and ``text``, which is empty if the page is null or has no content.
    Malformed markup is parsed on a best-effort basis at any nesting depth. Density ties go to the first
    node. Duplicate rows and null ids are processed normally, extra columns are ignored, and empty
    input gives empty output.
    """

    def extract_block(htmls: pa.Array) -> pa.Array:
        return pa.array([main_text(html) for html in htmls.to_pylist()], pa.string())

    return pages.select(
        "page_id", "url", apply_text_udf(extract_block, "html", "string").alias("text")
    )


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = _Page(html)
    runs = (run for root in page.content() for run in page.runs(root))
    blocks = (
        " ".join("".join(text for _, text in block).split())
        for _, block in groupby(runs, lambda run: run[0])
    )
    return "\n".join(filter(None, blocks))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that falls to zero as links dominate. Zero divisors count as one."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_weight = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    base = math.log(max(link_weight, 1) + math.e)
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


class _Page:
    """A page's nodes and their metrics, stored in parallel lists. All traversals are iterative."""

    def __init__(self, html: str) -> None:
        self._nodes = nodes = parse_nodes(html)
        node_chars = [len(node.text.strip()) for node in nodes]
        self._chars = self._subtree_sums(node_chars)
        self._article, self._is_furniture = self._declared_parts()
        is_link = [
            node.is_link or is_boilerplate
            for node, is_boilerplate in zip(nodes, self._is_furniture)
        ]
        self._link_chars = self._subtree_sums(
            [chars * link for chars, link in zip(node_chars, is_link)]
        )
        self._shown_link_chars = self._subtree_sums(
            [
                chars * (node.is_link and not is_boilerplate)
                for chars, node, is_boilerplate in zip(
                    node_chars, nodes, self._is_furniture
                )
            ]
        )
        self._density = self._densities(is_link)
        self._density_sum = [0.0] * len(nodes)
        for node, density in zip(nodes[1:], self._density[1:]):
            self._density_sum[node.parent] += density
        self._root = self._container_of(self._densest())
        self._threshold = min(
            self._density[index] for index in self._path_to_body(self._root)
        )

    def content(self) -> list[int]:
        """Return the root indices of the subtrees that make up the article, in document order."""
        root = self._root
        if not self._density[root]:
            return []
        if not root or self._article[root]:
            return [root]
        return [
            index
            for index in self._children(self._nodes[root].parent)
            if index == root or self._continues(index)
        ]

    def runs(self, root: int) -> Iterator[tuple[int, str]]:
        """Yield ``(block_id, text)`` for each text run under ``root``, skipping boilerplate and menus."""
        block_id, block_ends, skip_to = root, set(), root
        for index in range(root, self._nodes[root].end):
            node = self._nodes[index]
            if node.tag in BLOCK_TAGS:
                block_ends.add(node.end)
            if node.tag in BLOCK_TAGS or index in block_ends:
                block_id = index
            if index > root and self._is_menu(index):
                skip_to = max(skip_to, node.end)
            if node.text and index >= skip_to and not self._is_furniture[index]:
                yield block_id, node.text

    def _densest(self) -> int:
        """Return the node with the highest density sum near the title, preferring nodes marked as article content."""
        sums = self._density_sum
        region = self._region_of_title()
        best = max(region, key=sums.__getitem__)
        best_in_article = max(
            (index for index in region if self._article[index]),
            key=sums.__getitem__,
            default=best,
        )
        has_paragraphs = any(
            self._nodes[index].tag == "p" for index in self._children(best)
        )
        is_wrapper = (
            best < best_in_article < self._nodes[best].end
            and sums[best_in_article] > 0
            and not has_paragraphs
        )
        return (
            best_in_article
            if is_wrapper or sums[best_in_article] * _PREFERENCE >= sums[best]
            else best
        )

    def _region_of_title(self) -> range:
        """Return the smallest subtree around the first ``h1`` that could hold the article, to avoid selecting long comments."""
        nodes, sums = self._nodes, self._density_sum
        title = next(
            (
                index
                for index, node in enumerate(nodes)
                if node.tag == "h1" and self._density[index]
            ),
            0,
        )
        min_density_sum = max(sums) / _PREFERENCE
        candidate_counts = self._subtree_sums(
            [density_sum >= min_density_sum for density_sum in sums]
        )
        eligible_roots = (
            index
            for index in self._path_to_body(title)
            if candidate_counts[index] and self._chars[index] >= _MIN_TITLED_CHARS
        )
        root = next(eligible_roots, 0)
        return range(root, nodes[root].end)

    def _container_of(self, index: int) -> int:
        """Return the node's enclosing article, falling back to the nearest container element."""
        if self._article[index]:
            return self._article[index]
        return next(
            ancestor
            for ancestor in self._path_to_body(index)
            if self._nodes[ancestor].tag in CONTAINER_TAGS
        )

    def _continues(self, index: int) -> bool:
        """Return whether a sibling of the densest container is the article's title or a continuation of its text."""
        node = self._nodes[index]
        root_node = self._nodes[self._root]
        if node.tag in HEADING_TAGS and index < self._root:
            return self._density[index] > 0
        matches_root = (
            node.tag == root_node.tag
            and node.classes == root_node.classes
            and bool(root_node.classes or root_node.tag == "section")
        )
        is_prose = node.parent > 0 and (
            node.tag in PARAGRAPH_TAGS or node.tag in LIST_TAGS
        )
        return (matches_root or is_prose) and self._density[index] >= self._threshold

    def _is_menu(self, index: int) -> bool:
        tag = self._nodes[index].tag
        link_chars = self._shown_link_chars[index]
        is_sparse = (
            self._density[index] < self._threshold
            and (tag in CONTAINER_TAGS or tag in LIST_TAGS)
            and tag != "td"
        )
        return is_sparse and link_chars > _MENU_SHARE * (
            self._chars[index] - self._link_chars[index] + link_chars
        )

    def _declared_parts(self) -> tuple[list[int], list[bool]]:
        """Return each node's nearest enclosing article (0 if none) and boilerplate flag, based on the markup."""
        nodes = self._nodes
        h1_counts = self._subtree_sums([node.tag == "h1" for node in nodes])
        main_counts = self._subtree_sums([node.tag == "main" for node in nodes])
        articles = [0] * len(nodes)
        states = [None] * len(nodes)
        for index, node in enumerate(nodes):
            article, state = articles[node.parent], states[node.parent]
            is_wrapper = main_counts[index] or (
                h1_counts[index]
                and self._chars[index] > _WRAPPER_SHARE * self._chars[0]
            )
            if (
                state == FURNITURE
                or node.purpose == FURNITURE
                or (node.purpose == LIKELY_FURNITURE and not is_wrapper)
            ):
                state = FURNITURE
            elif node.purpose == HEADER:
                state = HEADER if article else FURNITURE
            elif node.tag in HEADING_TAGS:
                # Keep the title from an article's header, but not the byline.
                state = None
            elif node.purpose == ARTICLE and not state:
                article = index
            articles[index], states[index] = article, state
        return articles, [state is not None for state in states]

    def _densities(self, is_link: list[bool]) -> list[float]:
        is_tag = [bool(node.tag) for node in self._nodes]
        is_link_tag = [tag and link for tag, link in zip(is_tag, is_link)]
        tag_counts = self._subtree_sums(is_tag)
        link_tag_counts = self._subtree_sums(is_link_tag)
        page_link_ratio = self._link_chars[0] / max(self._chars[0], 1)
        return [
            (
                0.0
                if chars == link_chars
                else composite_density(
                    chars,
                    tag_count - tag,
                    link_chars,
                    link_tag_count - link,
                    page_link_ratio,
                )
            )
            for chars, link_chars, tag_count, tag, link_tag_count, link in zip(
                self._chars,
                self._link_chars,
                tag_counts,
                is_tag,
                link_tag_counts,
                is_link_tag,
            )
        ]

    def _subtree_sums(self, values: list[int]) -> list[int]:
        sums = list(values)
        for index in range(len(sums) - 1, 0, -1):
            sums[self._nodes[index].parent] += sums[index]
        return sums

    def _children(self, parent: int) -> Iterator[int]:
        index = parent + 1
        while index < self._nodes[parent].end:
            yield index
            index = self._nodes[index].end

    def _path_to_body(self, index: int) -> Iterator[int]:
        while index:
            yield index
            index = self._nodes[index].parent
        yield 0
