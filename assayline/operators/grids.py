"""Assign positioned words to the table grids formed by ruling lines.

Both entry points return *grid rows*: one row per table row, with its ``row_no``, the table's sorted column edges
``xs``, and the row's ``words`` from left to right. Each word has an ``x`` that determines its column and a ``reading``
struct, which holds its sort keys within the cell followed by its ``text``.

Words are assigned to rows and columns by sorting and slicing, which, unlike a lambda, is compiled to JVM code.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.arrays import pushdown_barrier, index_range
from assayline.scratch import materialize

# In points. Taller than a page, so a typical table fits in a single strip.
STRIP_HEIGHT = 1024.0


def count_bands(edges: Column | str) -> Column:
    """Return the number of rows or columns between sorted rule positions."""
    return F.array_size(edges) - 1


def build_grid_rows(tables: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build grid rows from one input row per table, with ``xs``, ``ys`` and ``words`` of ``(y, x, text)``.

    Does not shuffle.
    """
    row_words = _slice_band(F.col("words"), F.col("ruler"), "ys", F.col("row_no"))
    grid_rows = (
        tables.withColumns(
            {
                "words": F.sort_array("words"),
                "ruler": _merge_edges_and_points("ys", "words.y"),
            }
        )
        .select("*", F.explode(index_range(count_bands("ys"))).alias("row_no"))
        .select(*key_cols, "row_no", "xs", row_words.alias("reading"))
    )
    return _index_row_words(
        grid_rows, key_cols, F.arrays_zip(F.col("reading.x").alias("x"), "reading")
    )


def assemble_rows(
    layout_df: DataFrame, key_cols: Sequence[str], strip_height: float = STRIP_HEIGHT
) -> DataFrame:
    """Build grid rows from unordered word and rule marks, where ``key_cols`` identifies the table.

    Each word is assigned to the cell containing its centre, and identical marks are deduplicated. No table is collected
    into a single task: words are joined only to the rules in their horizontal strip, then grouped by row.
    """
    is_word = F.col("mark_kind") == "word"
    y = F.col("y")
    marks = (
        layout_df.dropna(subset=[*key_cols, "x0", "y0", "x1", "y1"])
        .withColumn(
            "y", F.when(is_word, (F.col("y0") + F.col("y1")) / 2).otherwise(F.col("y0"))
        )
        .withColumn("strip", F.floor(y / strip_height))
    )
    strips = materialize(_build_strips(marks, key_cols))

    sortable_text = F.struct("y0", "x0", F.col("word").alias("text"), "x1", "y1")
    word = F.struct(
        ((F.col("x0") + F.col("x1")) / 2).alias("x"), sortable_text.alias("reading")
    )
    edges_above = (
        F.array_position(F.sort_array(F.array_append("ys", y)), y)
        - 1
        + F.array_contains("ys", y).cast("int")
    )
    assigned_words = (
        marks.filter(is_word & F.col("word").isNotNull())
        .join(strips, [*key_cols, "strip"])
        .select(
            *key_cols,
            "height",
            pushdown_barrier(F.col("first_edge") + edges_above - 1).alias("row_no"),
            word.alias("word")
        )
    )
    all_rows = strips.select(
        "*", F.explode(index_range(F.array_size("ys"))).alias("edge_no")
    ).select(
        *key_cols,
        "height",
        (F.col("first_edge") + F.col("edge_no")).alias("row_no"),
        "xs"
    )
    grid_rows = (
        assigned_words.unionByName(all_rows, allowMissingColumns=True)
        .filter(F.col("row_no").between(0, F.col("height") - 1))
        .groupBy(*key_cols, F.col("row_no").cast("int").alias("row_no"))
        .agg(
            F.first("xs", ignorenulls=True).alias("xs"),
            F.collect_set("word").alias("words"),
        )
    )
    return _index_row_words(grid_rows, key_cols, F.col("words"))


def _build_strips(marks: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each strip's row edges ``ys`` and ``first_edge`` index, with its table's ``xs`` and ``height``."""

    def collect_edges(kind: str, position_col: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col("mark_kind") == kind, F.col(position_col)))
        )

    strip_window = Window.partitionBy(*key_cols).orderBy("strip")
    table_window = strip_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        marks.groupBy(*key_cols, "strip")
        .agg(
            collect_edges("vrule", "x0").alias("xs"),
            collect_edges("hrule", "y0").alias("ys"),
        )
        .withColumns(
            {
                "first_edge": F.sum(F.array_size("ys")).over(strip_window)
                - F.array_size("ys"),
                "height": F.sum(F.array_size("ys")).over(table_window) - 1,
                "xs": F.sort_array(
                    F.array_distinct(F.flatten(F.collect_set("xs").over(table_window)))
                ),
            }
        )
        .filter(count_bands("xs") > 0)
    )


def cell_text(col_no: Column) -> Column:
    """Return a cell's words in reading order, joined by spaces, or an empty string if it has none."""
    return F.array_join(F.sort_array(cell_readings(col_no))["text"], " ")


def cell_readings(col_no: Column) -> Column:
    """Return the ``reading`` structs of the words in one cell of a grid row."""
    return _slice_band(F.col("words"), F.col("ruler"), "xs", col_no)["reading"]


def row_cells() -> Column:
    """Return the text of every cell in a grid row as an array."""
    return F.transform(index_range(count_bands("xs")), cell_text)


def explode_grid_cells(grid_rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Explode grid rows into one row per cell, with ``key_cols``, ``row_no``, ``col_no`` and ``cell_text``."""
    cells = grid_rows.select(
        "*", F.explode(index_range(count_bands("xs"))).alias("col_no")
    )
    return cells.select(
        *key_cols, "row_no", "col_no", cell_text(F.col("col_no")).alias("cell_text")
    )


def _index_row_words(
    grid_rows: DataFrame, key_cols: Sequence[str], words: Column
) -> DataFrame:
    sorted_df = grid_rows.select(
        *key_cols, "row_no", "xs", F.sort_array(words).alias("words")
    )
    return sorted_df.withColumn("ruler", _merge_edges_and_points("xs", "words.x"))


def _merge_edges_and_points(edges_col: str, points_col: str) -> Column:
    """Merge edges and points into a sorted array, so an edge's position shows how many points precede it."""
    return F.sort_array(F.concat(edges_col, points_col))


def _slice_band(
    items: Column, merged_positions: Column, edges_col: str, band_no: Column
) -> Column:
    """Slice position-sorted items from edge ``band_no`` (inclusive) to the next edge (exclusive)."""
    start, end = (
        F.array_position(merged_positions, F.get(edges_col, edge_no)) - edge_no
        for edge_no in (band_no, band_no + 1)
    )
    return F.slice(items, start.cast("int"), (end - start).cast("int"))
