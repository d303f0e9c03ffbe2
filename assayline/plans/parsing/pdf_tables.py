"""Extract tables of any shape from PDF bytes, decoded layout elements or previously extracted cells."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import FORM_WIDTH, PDF_SUFFIX
from assayline.functions.arrays import pushdown_barrier
from assayline.functions.font_codes import decode_page_strings
from assayline.functions.geometry import extract_axis_aligned_rules, detect_grids
from assayline.operators.cells import unpivot_with_header_row
from assayline.operators.grids import assemble_rows, build_grid_rows, explode_grid_cells
from assayline.operators.rulings import group_merged_boxes, build_merged_cells, upright
from assayline.operators.stacking import union_tables
from assayline.plans.parsing.routing import with_suffix
from assayline.scratch import materialize
from assayline.session import limit_arrow_batch_size
from assayline.sources.pdf import decode_pdf_pages
from assayline.sources.pdf_marks import Decoder, decode_pages
from assayline.sources.tables import read_file_table, read_table

TABLE_KEY = ("doc_id", "page_no", "table_no")


def extract_page_tables(pages: Column, tolerance: float = 0) -> Column:
    """Return a document's tables in reading order, with ``page_no``, ``xs``, ``ys``, ``rules`` and ``words``.

    Each table includes all words on its page. Words outside its bounds are not assigned to any cell.
    """

    def detect_tables(page: Column, index: Column) -> Column:
        words = F.arrays_zip(
            *(page["strings"][name].alias(name) for name in ("y", "x", "text"))
        )
        return F.transform(
            detect_grids(
                extract_axis_aligned_rules(page["rules"], tolerance), tolerance
            ),
            lambda grid: grid.withField("page_no", index + 1).withField("words", words),
        )

    return F.flatten(F.transform(pages, detect_tables))


def decode_documents(
    files: DataFrame, last_page: int | None = None, decoder: Decoder = decode_pages
) -> DataFrame:
    """Add each PDF's ``tables`` up to ``last_page``, or null if the file is unreadable or needs font decoding."""
    return (
        _with_pages(files, last_page, decoder)
        .withColumn("tables", pushdown_barrier(_plain_text_tables()))
        .drop("pages")
    )


def pdf_cells(files: DataFrame, decoder: Decoder = decode_pages) -> DataFrame:
    """Extract the cells of all ruled tables in the readable files, without a shuffle."""
    tables = _numbered(decode_documents(files, decoder=decoder), ["doc_id"])
    return explode_grid_cells(build_grid_rows(tables, TABLE_KEY), TABLE_KEY)


@cache
def _plain_text_tables() -> Column:
    """Build the table extraction expression for PDFs that need no font decoding.

    Cached because building it takes hundreds of JVM calls and streaming needs it for every micro-batch.
    """
    return F.when(
        F.size(F.flatten("pages.fonts")) == 0, extract_page_tables(F.col("pages"))
    )


def _with_pages(files: DataFrame, last_page: int | None, decoder: Decoder) -> DataFrame:
    limit_arrow_batch_size(files.sparkSession)
    return with_suffix(files, PDF_SUFFIX).withColumn(
        "pages",
        pushdown_barrier(decode_pdf_pages(F.col("pdf_bytes"), last_page, decoder)),
    )


def _numbered(documents: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Explode to one row per table, indexed by ``table_no``. A document without tables yields one null-padded row."""
    exploded = documents.select(
        *passthrough_columns, F.posexplode_outer("tables").alias("table_no", "table")
    )
    return exploded.select(*passthrough_columns, "table_no", "table.*")


def extract_pdf_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of all ruled tables on all pages of the delivered PDFs. Empty cells are empty strings."""
    return pdf_cells(read_file_table(spark, data_dir, "pdf_files"))


def extract_irregular_pdf_cells(
    files: DataFrame,
    key: Sequence[str],
    tolerance: float,
    decoder: Decoder = decode_pages,
) -> DataFrame:
    """Extract all table cells from files identified by ``key``. A file without any yields one row with a ``reason``.

    The decoder only lists each page's drawing elements. Font decoding, deskewing, table detection and cell merging
    all use Spark expressions. A file with a character code that its font does not map is also marked ``unreadable``.
    """
    pages = F.transform(
        "pages",
        lambda page: F.struct(
            page["rules"].alias("rules"), decode_page_strings(page).alias("strings")
        ),
    )
    is_readable = F.forall(
        F.flatten("pages.strings"), lambda string: string["text"].isNotNull()
    )
    documents = (
        _with_pages(files, None, decoder)
        .withColumn("pages", pushdown_barrier(pages))
        .withColumn("readable", is_readable)
        .withColumn(
            "tables",
            F.when(
                F.col("readable"),
                extract_page_tables(F.transform("pages", upright), tolerance),
            ),
        )
    )
    merged_boxes = group_merged_boxes(F.col("xs"), F.col("ys"), F.col("rules"))
    tables = materialize(
        _numbered(documents, [*key, "readable"])
        .withColumn("joined", merged_boxes)
        .drop("rules")
    )
    reason = (
        F.when(F.col("readable"), "no_table").otherwise("unreadable").alias("reason")
    )
    rejected = tables.filter(F.col("table_no").isNull()).select(*key, reason)
    return union_tables(
        build_merged_cells(tables, [*key, "page_no", "table_no"], tolerance), rejected
    )


def irregular_pdf_tables(
    spark: SparkSession, data_dir: str, tolerance: float = 2.0
) -> DataFrame:
    """Extract the cells of irregular ruled tables, with ``row_span`` and ``col_span`` for merged cells.

    Reads both PDF source tables and records the source in ``origin``. Pages may be rotated or slightly skewed. Rules
    may be lines, thin rectangles or images, with gaps of up to ``tolerance`` points between them.
    """
    origins = ("pdf_files", "irregular_pdfs")
    files = union_tables(
        *(
            read_file_table(spark, data_dir, name).withColumn("origin", F.lit(name))
            for name in origins
        )
    )
    return extract_irregular_pdf_cells(files, ["origin", "doc_id"], tolerance)


def assemble_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble table cells from the positioned words and rules produced by an external decoder."""
    return explode_grid_cells(
        assemble_rows(read_table(spark, data_dir, "pdf_layout"), TABLE_KEY), TABLE_KEY
    )


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot non-enrollment tables, such as shipment tables, using the first row as the header."""
    return unpivot_with_header_row(
        read_table(spark, data_dir, "pdf_cells"),
        ["doc_id", "table_no"],
        except_width=FORM_WIDTH,
    )
