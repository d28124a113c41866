"""Extract the main text of web pages by diffing each page against its neighbours in URL order.

Pages with the same host and similar paths share a template. All pages are sorted by host and path,
each is aligned line by line with its neighbours by longest common subsequence (LCS), and lines
shared with most neighbours are removed. The sort carries line hashes rather than text, and its
output is partitioned into small blocks, so even a very large host is spread across all tasks.

Diffing cannot detect menus, adverts and comments that change on every page. ``html_lines`` removes
those when the markup identifies them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piecework.llm.frames import (
    ColumnBatch,
    with_text_columns,
    skew_safe_join,
    map_batches,
    quoted,
)
from piecework.llm.html_lines import ParsedPage, parse_page
from piecework.llm.url_filter import extract_host, extract_path
from piecework.operators.ordering import add_row_numbers
from piecework.sources.scratch import materialize

NEIGHBOURS_PER_SIDE = 2
# Two pages with the same title are duplicates if they share at least this fraction of both texts.
DUPLICATE_PAGE_THRESHOLD = 0.8

_PAGES_PER_BLOCK = 16
_STRIP_LINES = 8192
_PAGE_SCHEMA = "title string, lines array<string>, vouched array<boolean>"


def extract_main_text(
    pages: DataFrame,
    neighbours_per_side: int = NEIGHBOURS_PER_SIDE,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Replace the HTML column, and any existing ``text`` column, with each page's main ``text``.

    The text contains the remaining blocks in page order, one per line. Plain paragraphs inside a
    marked-up article are never treated as template, and duplicates of a page are ignored when
    diffing it. Pages with no host, or with no other page on their host, are filtered by markup
    only. Null and empty HTML gives an empty text. Ties on path are broken by a content hash,
    duplicate rows are preserved, and empty input gives empty output.
    """
    url = quoted(url_column)
    passthrough = F.struct(*map(quoted, pages.drop(html_column, "text").columns)).alias(
        "row"
    )
    input_df = pages.select(
        passthrough,
        quoted(id_column).alias("id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        quoted(html_column).alias("html"),
    )
    parsed_df = with_text_columns(input_df, "html", _PAGE_SCHEMA, _parse_pages)
    parsed_df = parsed_df.withColumn("content", F.xxhash64("title", "lines", "vouched"))

    outline = F.struct(
        F.xxhash64("title").alias("title"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("lines"),
        F.transform("lines", lambda line: F.length(line)).alias("sizes"),
        "vouched",
    )
    comparable_df = parsed_df.where((F.col("host") != "") & (F.size("lines") > 0))
    hashed_df = materialize(
        comparable_df.select("id", "host", "content", "path", outline.alias("outline"))
    )
    outlines_df = hashed_df.groupBy("host", "content").agg(
        F.min("path").alias("path"), F.first("outline").alias("outline")
    )
    folder_hash = F.xxhash64(F.regexp_extract("path", "(?s)^(.*)/.", 1))
    outlines_df = outlines_df.withColumn(
        "outline", F.col("outline").withField("folder", folder_hash)
    )
    neighbours_df = _with_neighbours(outlines_df, neighbours_per_side)
    flags_df = map_batches(
        neighbours_df,
        "host string, content long, shared array<boolean>",
        _diff_against_neighbours,
    )

    content_lines = F.filter("lines", lambda _, i: ~F.get("shared", i).eqNullSafe(True))
    joined_df = skew_safe_join(
        parsed_df, flags_df, ["host", "content"], F.col("id"), stored_keys=hashed_df
    )
    return joined_df.select("row.*", F.array_join(content_lines, "\n").alias("text"))


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the indices in ``left`` of an LCS, using Hirschberg's linear-space algorithm."""
    common = set(left.tolist()) & set(right.tolist())
    positions = [i for i, value in enumerate(left.tolist()) if value in common]
    if len(positions) <= 1:
        return positions
    left, right = left[positions], right[[value in common for value in right.tolist()]]
    if np.array_equal(left, right):
        return positions
    mid = len(left) // 2
    prefix_lengths = _lcs_lengths(left[:mid], right)
    suffix_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = int(np.argmax(prefix_lengths + suffix_lengths))
    prefix_lcs = longest_common_subsequence(left[:mid], right[:split])
    suffix_lcs = longest_common_subsequence(left[mid:], right[split:])
    return [positions[i] for i in prefix_lcs] + [positions[mid + i] for i in suffix_lcs]


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``.

    Each row of the dynamic programming table is one integer, whose set bits mark where the length
    does not increase (Hyyrö, "Bit-parallel LCS-length computation revisited", 2004). Processing
    ``right`` in chunks bounds the memory used by its bitmasks.
    """
    values = left.tolist()
    carries = [0] * len(left)
    increments = [np.zeros(1, np.uint8)]
    for start in range(0, len(right), _STRIP_LINES):
        chunk = right[start : start + _STRIP_LINES].tolist()
        width, match_masks = len(chunk), defaultdict(int)
        for bit, value in enumerate(chunk):
            match_masks[value] |= 1 << bit
        row_bits = all_ones = (1 << width) - 1
        for row, value in enumerate(values):
            if (matched := row_bits & match_masks.get(value, 0)) or carries[row]:
                total = row_bits + matched + carries[row]
                row_bits, carries[row] = (total & all_ones) | (
                    row_bits ^ matched
                ), total >> width
        packed = np.frombuffer(
            (row_bits ^ all_ones).to_bytes(width // 8 + 1, "little"), np.uint8
        )
        increments.append(np.unpackbits(packed, count=width, bitorder="little"))
    return np.concatenate(increments).cumsum()


def _parse_pages(htmls: Sequence[bytes]) -> ColumnBatch:
    pages = [parse_page(html.decode("utf-8-sig", "replace")) for html in htmls]
    return dict(zip(ParsedPage._fields, zip(*pages)))


def _with_neighbours(outlines_df: DataFrame, neighbours_per_side: int) -> DataFrame:
    """Add a ``neighbours`` column with the adjacent outlines from the same host in URL order.

    Blocks overlap so that no neighbours are lost at block boundaries.
    """
    numbered_df = add_row_numbers(outlines_df, ["host", "path", "content"], "position")

    def block_at(offset: int) -> Column:
        return F.expr(f"(position + {offset}) div {_PAGES_PER_BLOCK}")

    block_window = Window.partitionBy("block").orderBy("position")

    def outline_at(offset: int) -> Column:
        host, outline = (
            F.lead(name, offset).over(block_window) for name in ("host", "outline")
        )
        return F.when(host == F.col("host"), outline)

    neighbour_cols = [
        outline_at(offset)
        for offset in range(-neighbours_per_side, neighbours_per_side + 1)
        if offset
    ]
    return (
        numbered_df.withColumn(
            "block",
            F.explode(
                F.sequence(
                    block_at(-neighbours_per_side), block_at(neighbours_per_side)
                )
            ),
        )
        .withColumn("neighbours", F.array_compact(F.array(*neighbour_cols)))
        .where(F.col("block") == block_at(0))
        .select("host", "content", "outline", "neighbours")
    )


def _diff_against_neighbours(batches: Iterator[dict]) -> Iterator[ColumnBatch]:
    for batch in batches:
        template_flags = list(
            map(_flag_template_lines, batch["outline"], batch["neighbours"])
        )
        flagged_rows = [i for i, flags in enumerate(template_flags) if any(flags)]
        yield {
            "host": batch["host"][flagged_rows],
            "content": batch["content"][flagged_rows],
            "shared": [template_flags[i] for i in flagged_rows],
        }


def _flag_template_lines(page: dict, neighbours: Sequence[dict]) -> list[bool]:
    """Flag the lines shared with a majority of non-duplicate neighbours, except article prose.

    If at least two of those neighbours are in the page's own folder, only they are counted.
    """
    alignments, folder_alignments = [], []
    for neighbour in neighbours:
        aligned = longest_common_subsequence(page["lines"], neighbour["lines"])
        overlap = page["sizes"][aligned].sum() / max(
            page["sizes"].sum(), neighbour["sizes"].sum()
        )
        if page["title"] != neighbour["title"] or overlap < DUPLICATE_PAGE_THRESHOLD:
            alignments.append(aligned)
            if neighbour["folder"] == page["folder"]:
                folder_alignments.append(aligned)
    selected = folder_alignments if len(folder_alignments) > 1 else alignments
    votes = Counter(line_idx for aligned in selected for line_idx in aligned)
    return [
        2 * votes[i] > len(selected) and not is_prose
        for i, is_prose in enumerate(page["vouched"])
    ]
