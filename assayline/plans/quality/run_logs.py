"""Parse and analyze legacy text logs from loads that predate the audit table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.arrays import pushdown_barrier
from assayline.functions.text import is_blank
from assayline.functions.values import parse_datetime
from assayline.operators.ordering import first_after, scan, position_bucket
from assayline.plans.loading.working_copy import scratch_table, working_copy
from assayline.sinks.audit import EMPTY, FAILED, OK
from assayline.sources.tables import read_table

# A log entry consists of feed, step, outcome and timestamp. Each outcome maps to an audit status.
_LOG_ENTRY_PATTERN = r"^(plate|reader|enrollment|inbox) +(workbook|table|archive) +(written|skipped|failed) +[^ ]+\z"
_STATUSES = {"written": OK, "skipped": EMPTY, "failed": FAILED}
_DATE_PATTERN = "^(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})_"
_LOG_TIMESTAMP_PATTERN = _DATE_PATTERN + r"([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
_ARCHIVE_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{6})\z"
)

_STEP_KEY = ("log_id", "feed", "step")
_SPAN_LINES = 262_144


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add ``feed``, ``step``, ``status`` and ``logged_at``. Lines that are not valid entries get a null timestamp."""
    text = F.lower(F.trim("line_text"))
    feed, step, outcome, raw_timestamp = (
        F.get("words", position) for position in range(4)
    )
    status_map = F.map_from_arrays(
        F.lit(list(_STATUSES)), F.lit(list(_STATUSES.values()))
    )
    logged_at = F.coalesce(
        parse_datetime(
            raw_timestamp, _LOG_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6", "timestamp_ntz"
        ),
        parse_datetime(
            raw_timestamp,
            _ARCHIVE_TIMESTAMP_PATTERN,
            "$1-$2-$3 $4:$5:$6.$7",
            "timestamp_ntz",
        ),
    )
    return (
        lines.withColumn(
            "words",
            pushdown_barrier(
                F.when(
                    text.rlike(_LOG_ENTRY_PATTERN),
                    F.array_remove(F.split(text, " "), ""),
                )
            ),
        )
        .withColumn("logged_at", pushdown_barrier(logged_at))
        .withColumns(
            {
                "feed": feed,
                "step": step,
                "status": F.try_element_at(status_map, outcome),
            }
        )
        .drop("words")
    )


def build_audit_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return one row per logged step, with the status from its last log line.

    Success was logged before a workbook was actually written, so earlier lines are not reliable.
    """
    return (
        parsed_lines.filter(F.col("logged_at").isNotNull())
        .groupBy(*_STEP_KEY, "logged_at")
        .agg(
            F.max_by("status", "line_no").alias("status"),
            F.max("line_no").alias("line_no"),
            F.count("*").alias("entry_count"),
        )
    )


def find_failure_streaks(
    audit_rows: DataFrame, span_lines: int = _SPAN_LINES
) -> DataFrame:
    """Return one row per streak of consecutive failures, grouping failures by the next successful attempt."""
    attempts = audit_rows.filter(
        F.col("step").isin("workbook", "table") & (F.col("status") != EMPTY)
    )
    success = F.when(F.col("status") == OK, F.struct("line_no", "logged_at"))
    return (
        scan(
            attempts,
            _STEP_KEY,
            ["line_no"],
            span=position_bucket("line_no", span_lines),
            recovery=first_after(success),
        )
        .filter(F.col("status") == FAILED)
        .groupBy(*_STEP_KEY, "recovery")
        .agg(
            F.min("line_no").alias("first_line"),
            F.count("*").alias("failure_count"),
            F.min_by("logged_at", "line_no").alias("first_failed_at"),
            F.max_by("logged_at", "line_no").alias("last_failed_at"),
        )
        .withColumn("recovered_at", F.col("recovery.logged_at"))
        .select(
            "log_id",
            "first_line",
            "feed",
            "step",
            "failure_count",
            "first_failed_at",
            "last_failed_at",
            "recovered_at",
        )
    )


def run_log_to_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the text logs to an audit table, quarantining non-blank lines that cannot be parsed."""
    lines = read_table(spark, data_dir, "run_log")
    parsed_lines = parse_log_lines(lines)
    malformed = parsed_lines.filter(
        F.col("logged_at").isNull() & ~is_blank(F.col("line_text"))
    )
    scratch_table(spark, "quarantine").append(
        malformed.select(*lines.columns, F.lit("not_an_entry").alias("reason"))
    )
    return working_copy(build_audit_rows(parsed_lines)).read()


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load step's failure streaks and recovery times, using line order because clocks can jump."""
    return find_failure_streaks(
        build_audit_rows(parse_log_lines(read_table(spark, data_dir, "run_log")))
    )
