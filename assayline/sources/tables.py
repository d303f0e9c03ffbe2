"""Stored input tables. Schemas are explicit, so reading a table does not trigger a schema inference job."""

from pyspark.sql import DataFrame, SparkSession

from assayline import storage

_DELIVERY_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ntz, arrived_at timestamp_ntz"
_CELL_SCHEMA = (
    "doc_id bigint, page_no int, table_no int, row_no int, col_no int, cell_text string"
)

SCHEMAS = {
    "drop_folders": "folder_path string, site_code string, suffix string, folder_rank int",
    "text_files": f"file_id bigint, {_DELIVERY_SCHEMA}, file_text string",
    "pdf_files": f"doc_id bigint, {_DELIVERY_SCHEMA}, pdf_bytes binary",
    "irregular_pdfs": f"doc_id bigint, {_DELIVERY_SCHEMA}, pdf_bytes binary",
    "reader_lines": "export_id bigint, line_no bigint, line_text string, written_at timestamp_ntz",
    "pdf_layout": (
        "doc_id bigint, page_no int, table_no int, mark_kind string, "
        "x0 double, y0 double, x1 double, y1 double, word string"
    ),
    "pdf_cells": _CELL_SCHEMA,
    "rearranged_cells": _CELL_SCHEMA,
    "plate_history": (
        "patient_id string, assay string, well string, flag string, od string, s_co string, well_result string, "
        "instrument_id string, run_time string, run_date date, operator_id string, dateinsert date"
    ),
    "reader_history": (
        "well string, sample_id string, layout string, od_for_cutoff string, s_co string, "
        "cutoff_result string, read_date string, dateinsert date"
    ),
    "enrollment_history": (
        "row_id int, sample_id string, subj_age string, subj_sex string, sample_antibodies string, "
        "samp_type string, anticoagulant string, collect_date date, storage_temp string, enroll_date date, "
        "enrolled_by string, comments string, all_tests_excluded string, dateinsert timestamp_ntz"
    ),
    "load_manifest": (
        "file_path string, size_bytes bigint, modified_at timestamp_ntz, run_at timestamp_ntz, load_status string"
    ),
    "run_log": "log_id bigint, line_no bigint, line_text string",
    "quarantined_rows": (
        "entry_id bigint, feed string, file_path string, item_no int, quarantined_at timestamp_ntz, "
        "row_values array<string>"
    ),
    "corrections": (
        "correction_id bigint, entry_id bigint, column_name string, new_value string, corrected_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        storage.join(str(data_dir), f"{name}.parquet")
    )


def read_file_table(
    spark: SparkSession, data_dir: str, name: str = "text_files"
) -> DataFrame:
    """Read a table of whole files, partitioned for parsing.

    Parsing costs far more than reading, so a table with too few partitions to use most cores is repartitioned by ID.
    A large table is returned as is, without a shuffle.
    """
    files = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    return (
        files.repartition(cores, files.columns[0])
        if 2 * files.rdd.getNumPartitions() <= cores
        else files
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows of table ``name`` from the Parquet files that land in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
