"""Reshape tables stored by cell (``row_no``, ``col_no``, ``cell_text``) or by row (``row_no``, ``cells``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.text import blank_to_null
from assayline.operators.keyed import lookup_join, repartition_and_aggregate


def select_table(cells: DataFrame, table_no: int = 0, page_no: int = 1) -> DataFrame:
    """Return the cells of table ``table_no`` in each document, provided they are on page ``page_no``."""
    return cells.filter((F.col("table_no") == table_no) & (F.col("page_no") == page_no))


def table_width() -> Column:
    """Return an aggregate expression for a table's column count."""
    return F.max("col_no") + 1


def cells_to_rows(cells: DataFrame, key_cols: Sequence[str], width: int) -> DataFrame:
    """Collect each table row's first ``width`` cells into an array, deduplicated and with null for missing cells."""
    rows = (
        cells.filter(F.col("col_no") < width)
        .groupBy(*key_cols, "row_no")
        .agg(_collect_texts_by_column().alias("texts"))
    )
    return rows.select(
        *key_cols,
        "row_no",
        F.array(*(F.col("texts")[col_no] for col_no in range(width))).alias("cells")
    )


def _collect_texts_by_column() -> Column:
    return F.map_from_entries(F.collect_set(F.struct("col_no", "cell_text")))


def name_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Replace the ``cells`` array with named columns, matched by position. Blank cells become null."""
    columns = {
        name: blank_to_null(F.get("cells", index))
        for index, name in enumerate(column_names)
    }
    return df.withColumns(columns).drop("cells")


def unpivot_with_header_row(
    cells: DataFrame, key_cols: Sequence[str], except_width: int | None = None
) -> DataFrame:
    """Unpivot each table using row 0 as the header, returning one ``cell_value`` per data row and ``heading``.

    Columns without a heading are dropped, and only the leftmost of any duplicate headings is kept. Tables with
    ``except_width`` columns are excluded.
    """
    is_heading = (F.col("row_no") == 0) & (F.col("cell_text") != "")
    heading = F.when(
        is_heading, F.struct("col_no", F.col("cell_text").alias("heading"))
    )
    table_headings = (
        cells.groupBy(*key_cols)
        .agg(
            table_width().alias("width"),
            F.sort_array(F.collect_set(heading)).alias("headings"),
        )
        .filter(~F.col("width").eqNullSafe(except_width))
        .select(*key_cols, _deduplicate_headings(F.col("headings")).alias("headings"))
    )
    data_cells = lookup_join(
        cells.filter(F.col("row_no") > 0), table_headings, key_cols
    )
    rows = repartition_and_aggregate(
        data_cells,
        [*key_cols, "row_no"],
        F.first("headings").alias("headings"),
        _collect_texts_by_column().alias("texts"),
    )
    value = blank_to_null(F.try_element_at("texts", "col_no"))
    return rows.select("*", F.inline("headings")).select(
        *key_cols, "row_no", "heading", value.alias("cell_value")
    )


def _deduplicate_headings(headings: Column) -> Column:
    return F.filter(
        headings,
        lambda entry, index: F.array_position(headings["heading"], entry["heading"])
        == index + 1,
    )
