"""File matching rules, file layouts and table schemas for the three laboratory feeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from assayline.functions.text import format_whole_number, split_components, strip_chars
from assayline.operators.records import BlockFieldPosition, RecordLayout
from assayline.operators.reports import ReportLayout
from assayline.operators.validation import LOAD_TIME_COLUMN, Field


@dataclass(frozen=True)
class Feed:
    """Target table definition for a feed."""

    name: str
    item: str
    """Name of the column holding a parsed row's position in its source file."""
    sample_column: str
    """Name of the column holding the sample barcode."""
    fields: Sequence[Field]
    stamp_type: str
    """Data type of the load time column, which comes after the fields."""
    template_row: Mapping[str, str] | None = None
    """Dummy first row of each workbook, so that import wizards infer sufficient column widths."""

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        """Data types by column name, including the load time column."""
        return {field.name: field.data_type for field in self.fields} | {
            LOAD_TIME_COLUMN: self.stamp_type
        }

    @property
    def stored_names(self) -> dict[str, str]:
        return {field.name: field.stored_name for field in self.fields}


TEXT_SUFFIX = ".txt"
PDF_SUFFIX = ".pdf"

# A text file is routed to a feed when its path contains that feed's instrument name.
INSTRUMENT_BY_FEED = {"plate": "Evolis", "reader": "PR4100"}

# Plate columns. Stored names match the reports' column headers and preamble keys.
_PLATE_TABLE_FIELDS = (
    Field("patient_id", "Patient ID"),
    Field("assay", "Assay"),
    Field("well", "Well"),
    Field("flag", "Flag"),
    Field("od", "OD"),
    Field("s_co", "S/CO"),
    Field("well_result", "Result"),
)
_PLATE_HEADER_FIELDS = (
    Field("instrument_id", "Instrument ID:"),
    Field("run_time", "Time:"),
    Field("run_date", "DATE:", "date"),
    Field("operator_id", "Operator:"),
)

PLATE = Feed(
    "plate",
    item="line_no",
    sample_column="patient_id",
    fields=_PLATE_TABLE_FIELDS + _PLATE_HEADER_FIELDS,
    stamp_type="date",
)

PLATE_REPORT = ReportLayout(
    preamble_lines=23,
    header_lines=(1, 2, 3, 5),
    header_keys={field.name: field.stored_name for field in _PLATE_HEADER_FIELDS},
    headings={field.name: field.stored_name for field in _PLATE_TABLE_FIELDS},
)

# Preamble keys that are not stored in the plate table.
PLATE_KIT_KEYS = {
    "plate_name": "Plate:",
    "protocol": "Protocol:",
    "kit_lot": "Kit lot:",
    "kit_expiry": "Kit expiry:",
    "cutoff": "Cutoff:",
    "software": "Software:",
}

# A run is one plate on one instrument.
RUN_KEY = ("instrument_id", "run_date", "run_time")
WELL_KEY = (*RUN_KEY, "well")

# Reader columns and their stored names.
READER = Feed(
    "reader",
    item="block_no",
    sample_column="sample_id",
    fields=(
        Field("well", "Well"),
        Field("sample_id", "Sample ID"),
        Field("layout", "Layout"),
        Field("od_for_cutoff", "OD for Cutoff"),
        Field("s_co", "S/CO"),
        Field("cutoff_result", "Cutoff Result"),
        Field("read_date", "Date"),
    ),
    stamp_type="date",
)

# Field indices in a reader record, and the characters that pad its identifier.
SEQUENCE_FIELD = 1
IDENTIFIER_FIELD = 2
VALUE_FIELD = 3
TIME_FIELD = 6
IDENTIFIER_PADDING = "^BRSAt"


def parse_identifier(identifier: Column) -> list[Column]:
    """The test name and the component of a reader identifier: ``^^^BRSARStID^A1`` gives ``ID`` and ``A1``."""
    return split_components(strip_chars(identifier, IDENTIFIER_PADDING))


# Each sample block is one order record and five result records. Patient, comment and terminator records are ignored.
READER_EXPORT = RecordLayout(
    skipped_lines=2,
    ignored_tags=("P", "C", "L"),
    block_size=6,
    values={
        "well": BlockFieldPosition(
            1, IDENTIFIER_FIELD, lambda identifier: parse_identifier(identifier)[1]
        ),
        "sample_id": BlockFieldPosition(1, VALUE_FIELD),
        "layout": BlockFieldPosition(2, VALUE_FIELD),
        "od_for_cutoff": BlockFieldPosition(3, VALUE_FIELD),
        "s_co": BlockFieldPosition(4, VALUE_FIELD),
        "cutoff_result": BlockFieldPosition(5, VALUE_FIELD),
        "read_date": BlockFieldPosition(0, TIME_FIELD, format_whole_number),
    },
)

# Enrollment columns in form order, and the workbook template row.
ENROLLMENT = Feed(
    "enrollment",
    item="row_no",
    sample_column="sample_id",
    fields=(
        Field("row_id", "rowid", "int"),
        Field("sample_id", "sample_ID"),
        Field("subj_age", "subj_age"),
        Field("subj_sex", "subj_sex"),
        Field("sample_antibodies", "sample_antibodies"),
        Field("samp_type", "samp_type"),
        Field("anticoagulant", "anticoagulant"),
        Field("collect_date", "collect_date", "date"),
        Field("storage_temp", "storage_temp"),
        Field("enroll_date", "enroll_date", "date"),
        Field("enrolled_by", "enrolled_by"),
        Field("comments", "comments", width=4000),
        Field("all_tests_excluded", "all_tests_excluded"),
    ),
    stamp_type="timestamp_ntz",
    template_row={
        "row_id": "-1",
        "sample_id": "XXXXXXXX",
        "subj_age": "XXX",
        "subj_sex": "XXX",
        "sample_antibodies": "XXXXXXXXXXXXX",
        "samp_type": "XXXXXX",
        "anticoagulant": "XXXXXXXXXXX",
        "collect_date": "1/1/2001",
        "storage_temp": "XXXX",
        "enroll_date": "1/1/2001",
        "enrolled_by": "xxxxx",
        "comments": "x" * 380,
        "all_tests_excluded": "XXX",
    },
)

# A form has two header rows. A data row counts as populated if it has an age.
FORM_WIDTH = len(ENROLLMENT.fields)
FORM_HEADER_ROWS = 2
FORM_REQUIRED_COLUMN = "subj_age"

INSTRUMENT_FEEDS = (PLATE, READER)
FEEDS = (*INSTRUMENT_FEEDS, ENROLLMENT)
