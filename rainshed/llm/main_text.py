"""Extract the main text of web pages with two-pass block classification (based on Pomikálek, 2011).

The first pass labels each block by its length, link density and stop-word density. The second resolves undecided
blocks from the labels of their nearest decided neighbours. Both operate on a per-page array of blocks, so no
shuffle is needed.

Semantic markup is used where available. Blocks in menus, footers, forms and similar boilerplate are labelled bad,
except for a form that wraps the whole page. If a page marks up its article, that region is classified again on its
own, with its boundaries treated as good neighbours. This also retains short lines, tables and text in languages
without a stop word list. Content marks only add blocks: anything selected from the full page is retained, whether
or not it is inside the marked region.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.llm.batches import map_rows
from rainshed.llm.corpus import sanitise_text
from rainshed.llm.function_words import STOP_WORDS
from rainshed.llm.html_blocks import BLOCK_SCHEMA, extract_blocks

# Single-character labels. GOOD and BAD are final; LIKELY (probably good) and SHORT (neutral) are undecided.
GOOD, BAD, LIKELY, SHORT = "g", "b", "l", "s"
MIN_MARKED_SHARE = 0.15


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    min_stop_word_density: float = 0.1
    good_stop_word_density: float = 0.2
    max_link_density: float = 0.3
    max_article_link_density: float = 0.7

    def label(self, block: Column, in_article: Column) -> Column:
        """Classify a block independently of its neighbours."""
        max_link_density = F.when(in_article, self.max_article_link_density).otherwise(
            self.max_link_density
        )
        is_prose = (block.n_chars >= self.long_length) & (
            block.stop_word_density >= self.good_stop_word_density
        )
        return (
            F.when(block.is_furniture | (block.link_density > max_link_density), BAD)
            .when(is_prose, GOOD)
            .when(in_article | (block.heading_level > 0), LIKELY)
            .when(block.n_chars < self.short_length, SHORT)
            .when(block.stop_word_density >= self.min_stop_word_density, LIKELY)
            .otherwise(BAD)
        )


def _filter_to_marked_content(pages: DataFrame) -> DataFrame:
    """Filter ``blocks`` to the highest content mark that covers the main text, leaving none if no mark qualifies.

    A mark qualifies if its non-link text exceeds both ``MIN_MARKED_SHARE`` of the page's non-boilerplate total and
    that of the ``kept`` blocks outside it. Otherwise, an article with an ``h1`` qualifies regardless of length.
    The main content mark includes all articles.
    """

    def count_non_link_chars(blocks: Column) -> Column:
        return F.aggregate(
            blocks,
            F.lit(0.0),
            lambda acc, block: acc + block.n_chars * (1 - block.link_density),
        )

    def filter_by_mark(mark: Column | int) -> Column:
        return F.filter(
            "blocks", lambda block: ~block.is_furniture & (block.content_mark >= mark)
        )

    def covers_main_text(mark: int) -> Column:
        outside = F.filter("kept", lambda block: block.content_mark < mark)
        return count_non_link_chars(filter_by_mark(mark)) > F.greatest(
            count_non_link_chars(filter_by_mark(0)) * MIN_MARKED_SHARE,
            count_non_link_chars(outside),
        )

    has_title = F.exists(filter_by_mark(2), lambda block: block.heading_level == 1)
    marked = pages.withColumn(
        "mark",
        F.when(covers_main_text(2), 2).when(covers_main_text(1), 1).when(has_title, 2),
    )
    return marked.withColumns(
        {"in_article": F.isnotnull("mark"), "blocks": filter_by_mark(F.col("mark"))}
    )


def _classify_blocks(pages: DataFrame, rules: BlockThresholds) -> DataFrame:
    """Add ``labels``, one character per block. If a page has no GOOD block, promote its LIKELY blocks to GOOD."""
    labels = F.transform(
        "blocks", lambda block: rules.label(block, F.col("in_article"))
    )
    labelled = pages.withColumn("labels", F.array_join(labels, ""))
    promoted = F.translate("labels", LIKELY, GOOD)
    return labelled.withColumn(
        "labels",
        F.when(F.col("labels").contains(GOOD), F.col("labels")).otherwise(promoted),
    )


def _resolve_undecided_blocks(pages: DataFrame) -> DataFrame:
    """Resolve each run of undecided blocks from its two neighbours, and add the final labels as ``verdicts``.

    If the neighbours agree, the run takes their label. Otherwise it is GOOD from the GOOD side up to its farthest
    LIKELY block, which keeps a title with its text but drops an isolated short line before the footer.
    """
    boundary_label = F.when(F.col("in_article"), GOOD).otherwise(BAD)
    decided = F.split(
        F.concat(
            boundary_label, F.translate("labels", LIKELY + SHORT, ""), boundary_label
        ),
        "",
    )

    def resolve_run(run: Column, neighbours: Column) -> Column:
        good_before = neighbours["0"] == GOOD
        good_after = neighbours["1"] == GOOD
        size = F.length(run)
        n_leading = F.when(good_after, size).otherwise(
            F.length(F.rtrim(run, F.lit(SHORT)))
        )
        n_trailing = F.when(good_after, F.length(F.ltrim(run, F.lit(SHORT)))).otherwise(
            0
        )
        forward_filled = F.rpad(F.repeat(F.lit(GOOD), n_leading), size, F.lit(BAD))
        backward_filled = F.lpad(F.repeat(F.lit(GOOD), n_trailing), size, F.lit(BAD))
        return F.concat(
            F.when(good_before, forward_filled).otherwise(backward_filled),
            neighbours["1"],
        )

    runs = F.split("labels", f"[{GOOD}{BAD}]")
    neighbours = F.arrays_zip(
        F.slice(decided, 1, F.size(runs)), F.slice(decided, 2, F.size(runs))
    )
    return pages.withColumn(
        "verdicts",
        F.split(F.array_join(F.zip_with(runs, neighbours, resolve_run), ""), ""),
    )


def _with_good_blocks(
    pages: DataFrame, rules: BlockThresholds, output_column: str
) -> DataFrame:
    """Run both passes over ``blocks`` and add the GOOD blocks as ``output_column``."""
    good_blocks = F.zip_with(
        "blocks", "verdicts", lambda block, label: F.when(label == GOOD, block)
    )
    return _resolve_undecided_blocks(_classify_blocks(pages, rules)).withColumn(
        output_column, F.array_compact(good_blocks)
    )


def extract_main_text(
    pages: DataFrame,
    rules: BlockThresholds = BlockThresholds(),
    stop_words: frozenset[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` per page, with the GOOD blocks of ``html`` in order, one per line.

    Character references are decoded, and whitespace within a block is collapsed. A single ``<br>`` counts as
    whitespace, and two in a row end a block. Null HTML or a page with no GOOD block produces an empty string.
    """
    html = pages.select("page_id", "url", sanitise_text("html").alias("html"))
    parsed = map_rows(
        html,
        lambda page: (extract_blocks(page, stop_words),),
        ["html"],
        f"blocks array<{BLOCK_SCHEMA}>",
    )
    indexed_blocks = F.transform(
        "blocks", lambda block, i: block.withField("position", i)
    )
    with_page_blocks = _with_good_blocks(
        parsed.withColumns({"blocks": indexed_blocks, "in_article": F.lit(False)}),
        rules,
        "kept",
    )
    with_article_blocks = _with_good_blocks(
        _filter_to_marked_content(with_page_blocks), rules, "added"
    )
    lines = F.transform(
        F.concat("kept", "added"),
        lambda block: F.struct(block.position, block.text.alias("text")),
    )
    ordered = with_article_blocks.withColumn("lines", F.sort_array(lines))
    distinct_lines = F.filter(
        "lines", lambda line, i: ~line.eqNullSafe(F.get("lines", i - 1))
    )
    return ordered.select(
        "page_id", "url", F.array_join(distinct_lines["text"], "\n").alias("text")
    )
