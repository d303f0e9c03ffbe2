"""Extract tables from skewed pages, handling merged cells and duplicated, fragmented or misaligned ruling lines.

A table's rule positions divide it into *boxes*, and each cell consists of one or more boxes. All geometry is computed
on per-page arrays. Only the boxes of tables with merged cells are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.arrays import let, index_range
from assayline.functions.geometry import (
    group_connected_items,
    covered_length,
    map_bands,
    get_edge_segments,
    snap_position,
    deduplicate_positions,
)
from assayline.operators.grids import count_bands, cell_readings, build_grid_rows
from assayline.operators.stacking import union_tables

# Lines further off-axis than this are treated as drawings and excluded from the page skew estimate.
_MAX_SKEW_RADIANS = math.radians(10)
# Rotated coordinates are rounded to hundredths of a point, so originally equal values still compare equal.
_STEPS_PER_POINT = 100


def upright(page: Column) -> Column:
    """Deskew a page by rotating its ``rules`` and ``strings`` so that the rules are axis-aligned."""

    def accumulate_angle(acc: Column, line: Column) -> Column:
        """Add a line's direction, favouring long rules. Quadrupling the angle aligns all four grid directions."""
        width = line["x1"] - line["x0"]
        height = line["y1"] - line["y0"]
        angle = 4 * F.atan2(height, width)
        weight = (width * width + height * height) ** 2
        updated_acc = F.array(
            acc[0] + weight * F.sin(angle), acc[1] + weight * F.cos(angle)
        )
        return F.when(
            F.cos(angle) > math.cos(4 * _MAX_SKEW_RADIANS), updated_acc
        ).otherwise(acc)

    def rotate_page(cos_sin: Column) -> Column:
        def rotate_mark(mark: Column, *suffixes: str) -> Column:
            rotated = mark
            for x, y in ((f"x{suffix}", f"y{suffix}") for suffix in suffixes):
                for name, value in (
                    (x, mark[x] * cos_sin[0] + mark[y] * cos_sin[1]),
                    (y, mark[y] * cos_sin[0] - mark[x] * cos_sin[1]),
                ):
                    rotated = rotated.withField(
                        name, F.rint(value * _STEPS_PER_POINT) / _STEPS_PER_POINT
                    )
            return rotated

        rules = F.transform(
            page["rules"], lambda line: rotate_mark(line, "0", "1")
        ).alias("rules")
        strings = F.transform(
            page["strings"], lambda string: rotate_mark(string, "")
        ).alias("strings")
        return F.when(cos_sin[1] == 0, page).otherwise(F.struct(rules, strings))

    def estimate_rotation(acc: Column) -> Column:
        skew = F.round(F.atan2(acc[0], acc[1]) / 4, 9)
        return F.array(F.cos(skew), F.sin(skew))

    return let(
        F.aggregate(
            page["rules"], F.lit([0.0, 0.0]), accumulate_angle, estimate_rotation
        ),
        rotate_page,
    )


def group_merged_boxes(xs: Column, ys: Column, rules: Column) -> Column:
    """Return the merged cells, each as an array of box indices in reading order.

    Adjacent boxes belong to the same cell unless rules cover more than half of their shared border.
    """

    def find_merge_pairs(edges: Column, bands: Column, is_vertical: bool) -> Column:
        edge_stride, band_stride = (
            (1, count_bands(xs)) if is_vertical else (count_bands(xs), 1)
        )

        def find_pairs_on_edge(segments: Column, edge_no: Column) -> Column:
            def is_border_missing(start: Column, end: Column) -> Column:
                return 2 * covered_length(segments, start, end) <= end - start

            def covers_all_bands(segment: Column) -> Column:
                first = bands[0] + bands[1]
                last = F.element_at(bands, -1) + F.element_at(bands, -2)
                return (
                    (F.size(bands) > 2)
                    & (2 * segment["start"] < first)
                    & (2 * segment["end"] > last)
                )

            def get_box_pair(is_gap: Column, band_no: Column) -> Column:
                return F.when(
                    is_gap,
                    F.array(
                        *(
                            band_no * band_stride + (edge_no + side) * edge_stride
                            for side in (0, 1)
                        )
                    ),
                )

            box_pairs = F.array_compact(
                F.transform(map_bands(bands, is_border_missing), get_box_pair)
            )
            return F.when(F.exists(segments, covers_all_bands), F.array()).otherwise(
                box_pairs
            )

        return F.flatten(
            F.transform(
                get_edge_segments(rules, edges, is_vertical), find_pairs_on_edge
            )
        )

    merge_pairs = F.sort_array(
        F.concat(find_merge_pairs(xs, ys, True), find_merge_pairs(ys, xs, False))
    )
    cells = group_connected_items(merge_pairs, "array<int>", F.arrays_overlap)
    return F.transform(
        cells, lambda cell_pairs: F.sort_array(F.array_distinct(F.flatten(cell_pairs)))
    )


def build_merged_cells(
    tables: DataFrame, key_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Build cells from tables with ``xs``, ``ys``, ``words`` and the ``joined`` boxes of :func:`group_merged_boxes`.

    Each cell takes the minimum ``row_no`` and ``col_no`` of its boxes, and covers ``row_span`` rows and ``col_span``
    columns. Its words are ordered line by line, treating consecutive y positions within ``tolerance`` as one line.
    ``tables`` is read twice so that tables without merged cells can skip the shuffle.
    """

    def explode_boxes(df: DataFrame, *extra_cols: str) -> DataFrame:
        boxes = build_grid_rows(df, [*key_cols, *extra_cols]).withColumn(
            "col_no", F.explode(index_range(count_bands("xs")))
        )
        return boxes.withColumn("readings", cell_readings(F.col("col_no")))

    first_box_ids = F.flatten(
        F.transform("joined", lambda cell: F.array_repeat(cell[0], F.size(cell)))
    )
    tables_with_merges = tables.filter(F.size("joined") > 0).withColumns(
        {"members": F.flatten("joined"), "firsts": first_box_ids}
    )
    box_id = F.col("row_no") * count_bands("xs") + F.col("col_no")
    cell_id = F.coalesce(
        F.get("firsts", (F.array_position("members", box_id) - 1).cast("int")), box_id
    )
    extent = {f"{axis}_no": F.min(f"{axis}_no") for axis in ("row", "col")}
    extent |= {
        f"{axis}_span": F.max(f"{axis}_no") - F.min(f"{axis}_no") + 1
        for axis in ("row", "col")
    }
    aggregates = extent | {"readings": F.flatten(F.collect_list("readings"))}
    boxes_by_cell = explode_boxes(tables_with_merges, "members", "firsts").groupBy(
        *key_cols, cell_id
    )
    merged_df = boxes_by_cell.agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    unmerged_df = explode_boxes(tables.filter(F.size("joined") == 0)).withColumns(
        {"row_span": F.lit(1), "col_span": F.lit(1)}
    )
    return union_tables(
        *(
            df.select(*key_cols, *extent, _read(tolerance).alias("cell_text"))
            for df in (merged_df, unmerged_df)
        )
    )


def _read(tolerance: float) -> Column:
    def sort_by_line(line_positions: Column) -> Column:
        def snap_to_line(word: Column) -> Column:
            return word.withField("y", snap_position(word["y"], line_positions))

        return F.sort_array(F.transform("readings", snap_to_line))

    sorted_words = let(
        deduplicate_positions(F.col("readings.y"), tolerance), sort_by_line
    )
    return F.array_join(
        F.when(F.size("readings") > 1, sorted_words).otherwise(F.col("readings"))[
            "text"
        ],
        " ",
    )
