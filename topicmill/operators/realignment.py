"""Realignment of a label file with its articles after missing or duplicated lines have shifted it.

The two files span a rectangle in which the correct pairs form an alignment path from corner to corner.
A large rectangle is split at an anchor, a pair that is confidently on the path: a short probe from the
middle of one file is compared at every offset of the other, so shifts of any size can be found. Splitting
repeats until the rectangles form a band of blocks that tasks can align exactly and independently.

Only each article's code evidence and each line's codes are shuffled, once per split. Nothing is collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct, xxhash64

from topicmill.functions.labels import distinct_codes
from topicmill.operators import line_paths
from topicmill.operators.ordering import number_rows
from topicmill.session import run_concurrently, get_shuffle_partitions
from topicmill.shipping import distribute_package
from topicmill.sources.scratch import SizedFrame, IterationScratch, materialize, store

# A rectangle covers the articles in [top, bottom) and the label lines in [left, right).
BOUND_COLUMNS = ("top", "bottom", "left", "right")
SEGMENTS_SCHEMA = (
    "line_no bigint, label_line_no bigint, n_lines bigint, is_sure boolean"
)

# Relative positions to probe if the middle probe finds no anchor. If these fail too, split at the rectangle's centre.
FALLBACK_PROBE_POSITIONS = (0.1, 0.3, 0.7, 0.9)
# A match is an anchor if evidence that strong would occur by chance only once in exp(MIN_ANCHOR_EVIDENCE) searches.
MIN_ANCHOR_EVIDENCE = 7.0
# A pair is confident if its path is 20 times as likely as any that aligns the article to another line or to none.
MIN_CONFIDENT_MARGIN = math.log(20)


@dataclass(frozen=True)
class _ChunkedFile:
    """A file's ``(line_no, item)`` rows, stored in chunks of ``chunk_lines`` so that an equi-join can fetch a range."""

    chunks: SizedFrame
    chunk_lines: int

    @classmethod
    def of(cls, lines: DataFrame, chunk_lines: int) -> _ChunkedFile:
        grouped = lines.groupBy(expr(f"line_no DIV {chunk_lines} AS chunk"))
        chunks = grouped.agg(expr("collect_list(struct(line_no, item)) AS lines"))
        return cls(store(chunks, n_lines="coalesce(sum(size(lines)), 0)"), chunk_lines)

    def lines_in(self, tiles: DataFrame, ranges_sql: str) -> DataFrame:
        """Return the lines of each tile, given a SQL expression for its disjoint line ranges."""
        keys = [*BOUND_COLUMNS, "tile"]
        ranges = tiles.selectExpr(*keys, f"inline({ranges_sql}) AS (first, end)").where(
            "first < end"
        )
        chunk_ids_sql = f"explode(sequence(first DIV {self.chunk_lines}, (end - 1) DIV {self.chunk_lines})) AS chunk"
        # Use a sort-merge join: a broadcast would send the whole file through the driver on every split.
        joined = ranges.selectExpr("*", chunk_ids_sql).join(
            self.chunks.frame.hint("merge"), "chunk"
        )
        lines = joined.selectExpr("*", "inline(lines)")
        in_range = lines.where("line_no >= first AND line_no < end").select(
            *keys, "line_no", "item"
        )
        # Tiles are small but slow to process, so Spark must not coalesce their partitions by size.
        return in_range.toDF(*in_range.columns).repartition(
            get_shuffle_partitions(tiles.sparkSession), *keys
        )


def _apply_per_tile(
    articles: DataFrame,
    labels: DataFrame,
    func: Callable[[tuple, pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def apply_sorted(
        key: tuple, tile_articles: pa.Table, tile_labels: pa.Table
    ) -> pa.Table:
        bounds = tuple(bound.as_py() for bound in key[: len(BOUND_COLUMNS)])
        return func(
            bounds, tile_articles.sort_by("line_no"), tile_labels.sort_by("line_no")
        )

    distribute_package(articles.sparkSession)
    return (
        articles.groupBy(*BOUND_COLUMNS, "tile")
        .cogroup(labels.groupBy(*BOUND_COLUMNS, "tile"))
        .applyInArrow(apply_sorted, schema)
    )


def _build_evidence_matrix(articles: pa.Table, labels: pa.Table) -> np.ndarray:
    return line_paths.evidence_matrix(
        articles["item"].to_pylist(), labels.flatten()["item.codes"].to_pylist()
    )


def _find_anchor(sides: tuple, articles: pa.Table, labels: pa.Table) -> pa.Table:
    """Return the tile's best significant pair, if any. For repeated content, prefer the one nearer the diagonal."""
    top, bottom, left, right = sides
    evidence, rows, columns = line_paths.best_diagonal_segments(
        _build_evidence_matrix(articles, labels)
    )
    n_cells = min(len(articles), len(labels)) * max(bottom - top, right - left)
    is_significant = evidence > math.log(n_cells) + MIN_ANCHOR_EVIDENCE
    line_no = articles["line_no"].to_numpy()[rows[is_significant]]
    label_line_no = labels["line_no"].to_numpy()[columns[is_significant]]
    shift = label_line_no - line_no
    n_unpaired = abs(shift - (left - top)) + abs(shift - (right - bottom))
    scores = evidence[is_significant] - line_paths.GAP_EXTENSION_COST * n_unpaired
    candidates = {
        "top": np.full(len(scores), top),
        "merit": scores,
        "line_no": line_no,
        "label_line_no": label_line_no,
    }
    return pa.table(candidates).take(np.argsort(-scores, kind="stable")[:1])


def _align_block(sides: tuple, articles: pa.Table, labels: pa.Table) -> pa.Table:
    """Return the block's best alignment path as :data:`SEGMENTS_SCHEMA` rows."""
    line_hashes = labels.flatten()["item.line_hash"].to_numpy()
    evidence = _build_evidence_matrix(articles, labels)
    skip_costs = line_paths.compute_skip_costs(line_hashes)
    rows, columns = line_paths.best_path(evidence, skip_costs)
    is_confident = (
        line_paths.compute_path_margins(
            evidence, skip_costs, line_hashes, dict(zip(rows, columns))
        )
        >= MIN_CONFIDENT_MARGIN
    )
    line_no = articles["line_no"].to_numpy()[rows]
    label_line_no = labels["line_no"].to_numpy()[columns]
    follows_gap = (np.diff(line_no, prepend=-2) != 1) | (
        np.diff(label_line_no, prepend=-2) != 1
    )
    starts = np.flatnonzero(follows_gap | np.diff(is_confident, prepend=False))
    first_pairs = {"line_no": line_no[starts], "label_line_no": label_line_no[starts]}
    return pa.table(
        first_pairs
        | {
            "n_lines": np.diff(starts, append=len(line_no)),
            "is_sure": is_confident[starts],
        }
    )


@dataclass(frozen=True)
class _Aligner:
    """Aligns two files, given the maximum number of lines per side of a block and the probe length."""

    articles: _ChunkedFile
    labels: _ChunkedFile
    block_lines: int
    probe_lines: int

    def blocks(self) -> DataFrame:
        """Split the files' rectangle until each part fits in a block or is too narrow for a probe."""
        spark = self.articles.chunks.frame.sparkSession
        scratch = IterationScratch(self.articles.chunks.frame.sparkSession)
        n_articles, n_labels = (
            file.chunks.totals["n_lines"] for file in (self.articles, self.labels)
        )
        full_rectangle = spark.range(1).selectExpr(
            "0L", f"{n_articles}L", "0L", f"{n_labels}L", "0"
        )
        rectangles = full_rectangle.toDF(*BOUND_COLUMNS, "attempt")
        extents = "bottom - top, right - left"
        is_large = f"greatest({extents}) > {self.block_lines} AND least({extents}) > {self.probe_lines}"
        while True:
            with scratch.step():
                stored = store(
                    rectangles.where(f"least({extents}) > 0"),
                    n_large=f"count_if({is_large})",
                )
            if not stored.totals["n_large"]:
                return stored.frame
            rectangles = stored.frame.where(f"NOT ({is_large})").union(
                self._halve(stored.frame.where(is_large))
            )

    def _halve(self, rectangles: DataFrame) -> DataFrame:
        """Split each rectangle in two, or mark it for a retry if the first attempt finds no anchor.

        The probe is taken from the shorter side, since much of the longer side may have no match.
        """

        def probe_range(first: str, end: str) -> str:
            start = (
                f"{first} + bigint(({end} - {first} - {self.probe_lines}) * tile.place)"
            )
            return f"struct({start}, {start} + {self.probe_lines})"

        def tile_range(first: str, end: str) -> str:
            start = f"{first} + tile.number * {self.block_lines}"
            return f"struct({start}, least({start} + {self.block_lines + self.probe_lines}, {end}))"

        last_tile = f"(greatest(bottom - top, right - left) - {self.probe_lines} - 1) DIV {self.block_lines}"
        tiles = (
            rectangles.selectExpr(
                "*",
                f"explode(if(attempt = 0, array(0.5), array{FALLBACK_PROBE_POSITIONS})) AS place",
            )
            .selectExpr("*", f"explode(sequence(0, {last_tile})) AS number")
            .selectExpr(*BOUND_COLUMNS, "struct(place, number) AS tile")
        )
        is_wide = "bottom - top <= right - left"
        articles = self.articles.lines_in(
            tiles,
            f"array(if({is_wide}, {probe_range(*BOUND_COLUMNS[:2])}, {tile_range(*BOUND_COLUMNS[:2])}))",
        )
        labels = self.labels.lines_in(
            tiles,
            f"array(if({is_wide}, {tile_range(*BOUND_COLUMNS[2:])}, {probe_range(*BOUND_COLUMNS[2:])}))",
        )
        schema = "top bigint, merit double, line_no bigint, label_line_no bigint"
        best_anchor = expr("max(struct(merit, line_no, label_line_no)) AS best")
        anchors = (
            _apply_per_tile(articles, labels, _find_anchor, schema)
            .groupBy("top")
            .agg(best_anchor)
        )

        split_row = "coalesce(best.line_no, (top + bottom) DIV 2)"
        split_column = "coalesce(best.label_line_no, (left + right) DIV 2)"
        halves_sql = f"array(array(top, {split_row}, left, {split_column}, 0), array({split_row}, bottom, {split_column}, right, 0))"
        retry_sql = "array(array(top, bottom, left, right, 1))"
        parts_sql = f"explode(if(best IS NULL AND attempt = 0, {retry_sql}, {halves_sql})) AS part"
        # Ignore anchors in the first row, since splitting at the corner would make no progress.
        parts = rectangles.join(
            anchors.where("best.line_no > top"), "top", "left"
        ).selectExpr(parts_sql)
        return parts.selectExpr(
            "part[0]", "part[1]", "part[2]", "part[3]", "int(part[4])"
        )

    def align(self, blocks: DataFrame) -> DataFrame:
        """Align each block. A long, narrow block is mostly one gap, so its middle is skipped."""

        def head_and_tail_ranges(first: str, end: str) -> str:
            head_end = f"least({first} + {self.block_lines}, {end})"
            tail_start = f"greatest({end} - {self.block_lines}, {head_end})"
            return f"array(struct({first} AS a, {head_end} AS b), struct({tail_start} AS a, {end} AS b))"

        tiles = blocks.withColumn("tile", lit(0))
        articles = self.articles.lines_in(tiles, head_and_tail_ranges("top", "bottom"))
        labels = self.labels.lines_in(tiles, head_and_tail_ranges("left", "right"))
        return _apply_per_tile(articles, labels, _align_block, SEGMENTS_SCHEMA)


def align_lines(
    evidence: DataFrame,
    label_lines: DataFrame,
    block_lines: int = 2048,
    probe_lines: int = 256,
) -> DataFrame:
    """Return the segments (:data:`SEGMENTS_SCHEMA`) in which articles and label lines align one to one.

    ``evidence`` is ``(line_no, clues)`` from :func:`~topicmill.operators.code_clues.compute_code_evidence`,
    and ``label_lines`` is ``(line_no, text)``; both number every line from 0. Segments are increasing in
    both files. Without evidence for a shift, lines keep their positions. The exact location of a gap can be
    ambiguous by a few lines; ``is_sure`` is false for those, conditional on the corners of their block.
    A task needs about 25 bytes of memory per cell of a block.
    """
    if not 0 < probe_lines <= block_lines:
        raise ValueError(
            "A probe must have at least one line, and no more than a block."
        )
    label_item = struct(
        distinct_codes("text").alias("codes"), xxhash64("text").alias("line_hash")
    ).alias("item")
    files = run_concurrently(
        evidence.sparkSession,
        lambda: _ChunkedFile.of(
            evidence.selectExpr("line_no", "clues AS item"), probe_lines
        ),
        lambda: _ChunkedFile.of(label_lines.select("line_no", label_item), probe_lines),
    )
    aligner = _Aligner(*files, block_lines, probe_lines)
    return materialize(aligner.align(aligner.blocks()))


def explode_line_pairs(segments: DataFrame) -> DataFrame:
    """Explode segments into one ``(line_no, label_line_no)`` row per aligned pair."""
    exploded = segments.selectExpr("*", "explode(sequence(0, n_lines - 1)) AS step")
    return exploded.selectExpr(
        "line_no + step AS line_no", "label_line_no + step AS label_line_no"
    )


def shift_changes(segments: DataFrame) -> DataFrame:
    """Return each ``line_no`` where the ``shift`` (label line minus article line) changes, with the ``change``."""
    numbered = number_rows(
        segments.selectExpr("line_no", "label_line_no - line_no AS shift"),
        ["line_no"],
        "number",
    )
    previous = numbered.selectExpr("number + 1 AS number", "shift AS shift_before")
    changes = numbered.join(previous, "number", "left").withColumn(
        "change", expr("shift - coalesce(shift_before, 0)")
    )
    return changes.where("change != 0").select("line_no", "shift", "change")
