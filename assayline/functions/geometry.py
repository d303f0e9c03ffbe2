"""Array expressions for detecting ruling lines and table grids. Each page stays in one row, so no shuffle is needed.

A rule (ruling line) is a bounding box (``top``, ``left``, ``bottom``, ``right``) with zero width or zero height.
The y coordinate increases downward.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.functions.arrays import (
    drop_leading_rows,
    drop_trailing_rows,
    let,
    index_range,
)

RULE_SCHEMA = "struct<top: double, left: double, bottom: double, right: double>"

_OPPOSITE_SIDES = (("top", "bottom"), ("left", "right"))
_BATCH_SIZE = 64


def group_connected_items(
    items: Column, item_type: str, is_linked: Callable[[Column, Column], Column]
) -> Column:
    """Group ``items`` into connected components. The latest group comes first, and each starts with its latest item.

    Spark copies the accumulator at every step of an ``aggregate``, so one step per item has quadratic cost. To reduce
    this, items are grouped within small batches first, and the resulting groups are then merged.
    """

    def group_batches(all_items: Column) -> Column:
        def group_batch(batch_no: Column) -> Column:
            batch = F.slice(all_items, batch_no * _BATCH_SIZE + 1, _BATCH_SIZE)
            return F.reverse(_merge_linked_groups(batch, item_type, is_linked))

        return F.flatten(
            F.transform(
                index_range(F.ceil(F.array_size(all_items) / _BATCH_SIZE).cast("int")),
                group_batch,
            )
        )

    def any_linked(later: Column, earlier: Column) -> Column:
        return F.exists(
            F.reverse(later), lambda a: F.exists(earlier, lambda b: is_linked(a, b))
        )

    return F.transform(
        _merge_linked_groups(
            let(items, group_batches), f"array<{item_type}>", any_linked
        ),
        F.flatten,
    )


def _merge_linked_groups(
    items: Column, item_type: str, is_linked: Callable[[Column, Column], Column]
) -> Column:
    """Build connected components incrementally, merging all groups that each new item is linked to.

    Groups are scanned starting from their latest item, so few comparisons are needed when linked items are close
    together in the input.
    """

    def add_item(groups: Column, item: Column) -> Column:
        def merge_groups(linked_mask: Column) -> Column:
            merged = F.flatten(
                F.array_prepend(
                    F.filter(groups, lambda _, i: linked_mask[i]), F.array(item)
                )
            )
            return F.array_prepend(
                F.filter(groups, lambda _, i: ~linked_mask[i]), merged
            )

        return let(
            F.transform(
                groups, lambda group: F.exists(group, lambda x: is_linked(item, x))
            ),
            merge_groups,
        )

    return F.aggregate(items, F.array().cast(f"array<array<{item_type}>>"), add_item)


def extract_axis_aligned_rules(lines: Column, tolerance: float = 0) -> Column:
    """Convert lines that are horizontal or vertical within ``tolerance`` to rules, sorted top to bottom.

    Each input line runs from ``(x0, y0)`` to ``(x1, y1)``.
    """

    def to_rule(line: Column) -> Column:
        # Adding zero normalises -0.0 to 0.0.
        xs, ys = ([line[axis + end] + 0.0 for end in "01"] for axis in "xy")
        (width, x), (height, y) = ((F.abs(a - b), (a + b) / 2) for a, b in (xs, ys))
        h_rule = F.struct(y, F.least(*xs), y, F.greatest(*xs)).cast(RULE_SCHEMA)
        v_rule = F.struct(F.least(*ys), x, F.greatest(*ys), x).cast(RULE_SCHEMA)
        return F.when(
            F.least(width, height) <= tolerance,
            F.when(width > height, h_rule).when(width < height, v_rule),
        )

    return F.sort_array(F.array_compact(F.transform(lines, to_rule)))


def detect_grids(rules: Column, tolerance: float = 0) -> Column:
    """Find groups of intersecting rules with at least two positions per axis, sorted top to bottom, then left to right.

    Each grid holds its ``rules`` and their sorted positions ``xs`` and ``ys``. Rules within ``tolerance`` of each other
    count as intersecting, and each run of consecutive positions within ``tolerance`` collapses to its first position.
    """

    def intersects(a: Column, b: Column) -> Column:
        below = a["top"] - b["bottom"]
        above = b["top"] - a["bottom"]
        right = a["left"] - b["right"]
        left = b["left"] - a["right"]
        near_both_axes = (
            (below <= tolerance)
            & (right <= tolerance)
            & (left <= tolerance)
            & (above <= tolerance)
        )
        gaps = F.greatest(below, above), F.greatest(right, left)
        return (
            near_both_axes & ((F.least(*gaps) <= 0) | (F.hypot(*gaps) <= tolerance))
            if tolerance
            else near_both_axes
        )

    def build_grid(group: Column) -> Column:
        ys, xs = (
            deduplicate_positions(
                F.filter(group, _is_axis_aligned(side, opposite))[side], tolerance
            )
            for side, opposite in _OPPOSITE_SIDES
        )
        return F.struct(ys.alias("ys"), xs.alias("xs"), group.alias("rules"))

    def sort_grids(grids: Column) -> Column:
        def add_sort_key(grid: Column) -> Column:
            tops = deduplicate_positions(
                F.transform(grids, lambda other: other["ys"][0]), tolerance
            )
            top = snap_position(grid["ys"][0], tops) if tolerance else grid["ys"][0]
            return F.struct(
                top.alias("top"), grid["xs"][0].alias("left"), grid.alias("grid")
            )

        return F.when(F.size(grids) < 2, grids).otherwise(
            F.sort_array(F.transform(grids, add_sort_key))["grid"]
        )

    candidates = F.transform(
        group_connected_items(rules, RULE_SCHEMA, intersects), build_grid
    )
    return let(
        F.filter(
            candidates, lambda grid: (F.size(grid["xs"]) > 1) & (F.size(grid["ys"]) > 1)
        ),
        sort_grids,
    )


def deduplicate_positions(positions: Column, tolerance: float) -> Column:
    """Sort the positions and drop any within ``tolerance`` of the preceding position."""
    distinct = F.sort_array(F.array_distinct(positions))

    def drop_near_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda position, i: (i == 0)
            | (position - F.get(ordered, i - 1) > tolerance),
        )

    return let(distinct, drop_near_duplicates) if tolerance else distinct


def snap_position(position: Column, snap_points: Column) -> Column:
    """Return the largest snap point at or before ``position``. Snap points come from :func:`deduplicate_positions`."""
    return F.array_max(F.filter(snap_points, lambda point: point <= position))


def map_bands(edges: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to each pair of adjacent ``edges``, returning one value per band."""
    return F.zip_with(drop_trailing_rows(edges), drop_leading_rows(edges, 1), func)


def get_edge_segments(rules: Column, edges: Column, vertical: bool) -> Column:
    """Return the sorted rule segments (``start``, ``end``) along each of a grid's interior ``edges``."""
    (side, opposite), (start, end) = (
        _OPPOSITE_SIDES[::-1] if vertical else _OPPOSITE_SIDES
    )

    def to_segment(rule: Column) -> Column:
        return F.struct(rule[start].alias("start"), rule[end].alias("end"))

    def group_by_edge(parallel_rules: Column) -> Column:
        def get_segments(edge: Column, next_edge: Column) -> Column:
            edge_rules = F.filter(
                parallel_rules,
                lambda rule: (rule[side] >= edge) & (rule[side] < next_edge),
            )
            return F.sort_array(F.transform(edge_rules, to_segment))

        return map_bands(drop_leading_rows(edges, 1), get_segments)

    return let(F.filter(rules, _is_axis_aligned(side, opposite)), group_by_edge)


def covered_length(segments: Column, start: Column, end: Column) -> Column:
    """Return the length between ``start`` and ``end`` covered by the sorted ``segments``. Overlaps count once."""

    def add_segment(acc: Column, segment: Column) -> Column:
        new_end = F.greatest(acc[0], F.least(segment["end"], end))
        return F.array(
            new_end,
            acc[1]
            + F.greatest(new_end - F.greatest(acc[0], segment["start"]), F.lit(0.0)),
        )

    overlapping = F.filter(
        segments, lambda segment: (segment["end"] > start) & (segment["start"] < end)
    )
    return F.aggregate(overlapping, F.array(start, F.lit(0.0)), add_segment)[1]


def _is_axis_aligned(side: str, opposite: str) -> Callable[[Column], Column]:
    return lambda rule: rule[side] == rule[opposite]
