"""Parse enrollment forms: ruled tables with one row per enrolled sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import (
    ENROLLMENT,
    FORM_HEADER_ROWS,
    FORM_REQUIRED_COLUMN,
    FORM_WIDTH,
)
from assayline.functions.arrays import pushdown_barrier
from assayline.operators.cells import (
    cells_to_rows,
    name_columns,
    select_table,
    table_width,
)
from assayline.operators.grids import (
    assemble_rows,
    count_bands,
    build_grid_rows,
    row_cells,
)
from assayline.operators.keyed import lookup_join
from assayline.operators.ordering import number_rows, position_bucket
from assayline.operators.validation import filter_not_null
from assayline.plans.parsing.pdf_tables import TABLE_KEY, decode_documents
from assayline.plans.parsing.routing import get_metadata_columns
from assayline.scratch import materialize
from assayline.sources.pdf_marks import Decoder, decode_pages
from assayline.sources.tables import read_file_table, read_table

_SPAN_ROWS = 1024


def extract_form_lines(rows: DataFrame) -> DataFrame:
    """Drop a form's header rows and map ``cells`` to named columns."""
    return name_columns(
        rows.filter(F.col("row_no") >= FORM_HEADER_ROWS), ENROLLMENT.columns
    )


def _parse_grid_lines(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    cells = rows.select(*key, "row_no", row_cells().alias("cells")).withColumn(
        "cells", pushdown_barrier(F.col("cells"))
    )
    return filter_not_null(extract_form_lines(cells), FORM_REQUIRED_COLUMN)


def _width_rejection_reason(width: Column) -> Column:
    return F.when(width.isNull(), "no_table").when(width != FORM_WIDTH, "wrong_width")


def _compute_form_widths(cells: DataFrame) -> DataFrame:
    return select_table(cells).groupBy("doc_id").agg(table_width().alias("width"))


def extract_non_empty_lines(cells: DataFrame) -> DataFrame:
    """Return the non-empty rows of each document's first table, provided it is a form on page 1."""
    non_empty_cells = select_table(cells).filter(F.col("cell_text") != "")
    forms = _compute_form_widths(cells).filter(F.col("width") == FORM_WIDTH)
    return lookup_join(
        extract_form_lines(cells_to_rows(non_empty_cells, ["doc_id"], FORM_WIDTH)),
        forms,
        ["doc_id"],
        "left_semi",
    )


def parse_enrollment_rows(cells: DataFrame) -> DataFrame:
    """Return one record per populated form row, with ``doc_id``, ``row_no`` and the raw values."""
    return filter_not_null(extract_non_empty_lines(cells), FORM_REQUIRED_COLUMN)


def find_rejected_documents(cells: DataFrame) -> DataFrame:
    """Return the documents that :func:`parse_enrollment_rows` rejects, with the rejection reason."""
    documents = (
        cells.select("doc_id")
        .distinct()
        .join(_compute_form_widths(cells), "doc_id", "left")
    )
    return documents.select(
        "doc_id", _width_rejection_reason(F.col("width")).alias("reason")
    ).dropna()


def decode_forms(files: DataFrame, decoder: Decoder = decode_pages) -> DataFrame:
    """Decode PDF files, adding ``form`` (the first table on page 1) and a ``reason`` for rejected files."""
    form = F.get("tables", 0)
    reason = F.when(F.col("tables").isNull(), "unreadable").otherwise(
        _width_rejection_reason(count_bands(form["xs"]))
    )
    documents = decode_documents(files, last_page=1, decoder=decoder)
    return documents.select(*files.columns, form.alias("form"), reason.alias("reason"))


def extract_form_rows(forms: DataFrame) -> DataFrame:
    """Return one record per populated row of the decoded forms, with file metadata, ``row_no`` and the values."""
    metadata_columns = get_metadata_columns(forms.drop("form", "reason"))
    tables = forms.filter(F.col("reason").isNull()).select(
        *metadata_columns, "form.xs", "form.ys", "form.words"
    )
    return _parse_grid_lines(
        build_grid_rows(tables, metadata_columns), metadata_columns
    )


def enrollment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse populated form rows from previously extracted cells, preserving the raw text."""
    return parse_enrollment_rows(read_table(spark, data_dir, "pdf_cells"))


def enrollment_from_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse populated form rows directly from the delivered PDF bytes."""
    forms = decode_forms(read_file_table(spark, data_dir, "pdf_files"))
    return extract_form_rows(forms).select(
        "doc_id", ENROLLMENT.item, *ENROLLMENT.columns
    )


def enrollment_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the populated rows of every form-width table on any page, numbered sequentially per document.

    ``in_first_table`` is false for rows that would be missed by loading only the first table.
    """
    rows = assemble_rows(read_table(spark, data_dir, "pdf_layout"), TABLE_KEY)
    lines = materialize(
        _parse_grid_lines(rows.filter(count_bands("xs") == FORM_WIDTH), TABLE_KEY)
    )
    bucket = F.struct("page_no", "table_no", position_bucket("row_no", _SPAN_ROWS))
    numbered = number_rows(
        lines, ["doc_id"], ["page_no", "table_no", "row_no"], "record_no", bucket
    )
    in_first_table = (F.col("page_no") == 1) & (F.col("table_no") == 0)
    return numbered.select(
        "doc_id",
        F.col("record_no").cast("int"),
        "page_no",
        in_first_table.alias("in_first_table"),
        *ENROLLMENT.columns
    )
