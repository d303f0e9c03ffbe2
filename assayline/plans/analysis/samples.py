"""Track samples across the three feeds by barcode.

Each feed is reduced to one row per barcode before joining, so placeholder barcodes cannot cause join skew.
"""

from string import digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import ENROLLMENT, PLATE, READER, Feed
from assayline.functions.values import BARCODE_PATTERN, CONTROLS, trim_upper, stamp_day
from assayline.operators.graph import rooted_components
from assayline.operators.keyed import get_max_row_per_key, lookup_join
from assayline.operators.ordering import first_after, last_before, count_before, scan
from assayline.operators.stacking import union_tables
from assayline.operators.validation import LOAD_TIME_COLUMN, filter_not_null
from assayline.plans.history import (
    load_enrollments,
    load_plate_wells,
    load_reader_readings,
    with_barcode,
)
from assayline.plans.parsing.enrollment import enrollment_records
from assayline.plans.parsing.plate import parse_plate_rows
from assayline.plans.parsing.reader import parse_reader_rows
from assayline.scratch import materialize
from assayline.sources.tables import read_file_table, read_table

MASTER_COLUMNS = (
    "subj_age",
    "subj_sex",
    "sample_antibodies",
    "collect_date",
    "all_tests_excluded",
)
TRACKED_COLUMNS = (
    "subj_age",
    "subj_sex",
    "sample_antibodies",
    "collect_date",
    "storage_temp",
    "all_tests_excluded",
)

_BARCODE_LENGTH = 10
_REDRAW_NOTE_PATTERN = r"(?i)redraw of (S[0-9]{9})(?![0-9])"


def sample_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sample in the raw forms, with its latest plate and reader results and result counts."""

    def get_latest_results(
        df: DataFrame, feed: Feed, **columns_by_alias: str
    ) -> DataFrame:
        aliased_columns = (
            F.col(source).alias(name) for name, source in columns_by_alias.items()
        )
        result_struct = F.struct("modified_at", "file_id", feed.item, *aliased_columns)
        return (
            with_barcode(df, feed.sample_column)
            .groupBy("barcode")
            .agg(
                F.count("*").alias(f"{feed.name}_rows"),
                F.max(result_struct).alias("latest"),
            )
            .select(
                "barcode",
                f"{feed.name}_rows",
                *(f"latest.{name}" for name in columns_by_alias),
            )
        )

    files_df = read_file_table(spark, data_dir)
    plate_df = get_latest_results(
        parse_plate_rows(files_df),
        PLATE,
        plate_assay="assay",
        plate_s_co="s_co",
        plate_result="well_result",
    )
    reader_df = get_latest_results(
        parse_reader_rows(files_df),
        READER,
        reader_s_co="s_co",
        reader_result="cutoff_result",
    )
    order_columns = ["doc_id", ENROLLMENT.item]
    enrollments_df = with_barcode(enrollment_records(spark, data_dir)).select(
        "barcode", *order_columns, *MASTER_COLUMNS
    )
    return (
        get_max_row_per_key(enrollments_df, ["barcode"], order_columns)
        .select("barcode", *MASTER_COLUMNS)
        .join(plate_df, "barcode", "left")
        .join(reader_df, "barcode", "left")
        .fillna(0, ["plate_rows", "reader_rows"])
    )


def sample_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile barcodes across the loaded tables, flagging those not enrolled, not tested or tested before collection."""
    wells_df = load_plate_wells(spark, data_dir)
    readings_df = load_reader_readings(spark, data_dir)
    events_df = union_tables(
        load_enrollments(spark, data_dir).select(
            "barcode", F.lit(ENROLLMENT.name).alias("feed"), "collect_date"
        ),
        wells_df.select(
            "barcode",
            F.lit(PLATE.name).alias("feed"),
            F.col("run_date").alias("tested_on"),
        ),
        readings_df.select(
            "barcode",
            F.lit(READER.name).alias("feed"),
            stamp_day("read_date").alias("tested_on"),
        ),
    )
    status = (
        F.when(F.col("enrollment_rows") == 0, "not_enrolled")
        .when(F.col("plate_rows") + F.col("reader_rows") == 0, "not_tested")
        .when(
            F.col("first_tested_on") < F.col("collected_on"), "tested_before_collection"
        )
        .otherwise("ok")
    )
    return (
        filter_not_null(events_df, "barcode")
        .groupBy("barcode")
        .agg(
            *(
                F.count_if(F.col("feed") == feed.name).alias(f"{feed.name}_rows")
                for feed in (ENROLLMENT, PLATE, READER)
            ),
            F.min("collect_date").alias("collected_on"),
            F.min("tested_on").alias("first_tested_on"),
        )
        .withColumn("status", status)
    )


def mistyped_id_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each result ID that is neither a barcode nor a control to enrolled barcodes at edit distance 1.

    Each ID has at most 100 candidates, so they are enumerated and equi-joined to avoid pairwise comparison.
    """
    ids_df = union_tables(
        *(
            read_table(spark, data_dir, f"{feed.name}_history").select(
                trim_upper(feed.sample_column).alias("typed_id")
            )
            for feed in (PLATE, READER)
        )
    )
    typed_id = F.col("typed_id")
    invalid_ids_df = ids_df.filter(
        ~typed_id.rlike(BARCODE_PATTERN) & ~typed_id.isin("", *CONTROLS)
    )
    candidates_df = (
        invalid_ids_df.groupBy("typed_id")
        .agg(F.count("*").alias("result_rows"))
        .withColumn(
            "repair",
            F.explode(F.array_append(_barcodes_one_edit_away(typed_id), typed_id)),
        )
    )
    enrolled_df = load_enrollments(spark, data_dir).select("barcode").distinct()
    return (
        candidates_df.join(enrolled_df, F.col("repair") == F.col("barcode"), "left")
        .groupBy("typed_id", "result_rows")
        .agg(
            F.count("barcode").alias("candidate_count"),
            F.min("barcode").alias("first_candidate"),
            F.max("barcode").alias("last_candidate"),
        )
    )


def _barcodes_one_edit_away(typed_id: Column) -> Column:
    """Generate barcodes at edit distance 1. The ID's length determines whether to insert, substitute or delete."""
    length_diff = F.length(typed_id) - _BARCODE_LENGTH
    replacements = F.when(length_diff > 0, F.lit([""])).otherwise(F.lit(["S", *digits]))
    replace_length = (length_diff >= 0).cast("int")
    candidates = F.transform(
        F.sequence(F.lit(1), F.lit(_BARCODE_LENGTH + 1)),
        lambda pos: F.transform(
            replacements, lambda char: F.overlay(typed_id, char, pos, replace_length)
        ),
    )
    barcodes = F.array_distinct(
        F.filter(
            F.flatten(candidates), lambda candidate: candidate.rlike(BARCODE_PATTERN)
        )
    )
    return F.when(F.abs(length_diff) <= 1, barcodes).otherwise(F.array())


def enrollment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sample's SCD Type 2 enrollment history: one row per version, with its validity period."""
    loads_df = get_max_row_per_key(
        load_enrollments(spark, data_dir),
        ["barcode", LOAD_TIME_COLUMN],
        ENROLLMENT.columns,
    ).select(
        "barcode",
        F.col(LOAD_TIME_COLUMN).alias("valid_from"),
        F.struct(*TRACKED_COLUMNS).alias("tracked"),
    )
    valid_from = F.col("valid_from")
    tracked = F.col("tracked")
    window_args = {
        "by": ["barcode"],
        "order": ["valid_from"],
        "span": valid_from.cast("date"),
    }
    lagged_df = scan(loads_df, **window_args, previous=last_before(tracked))
    changes_df = materialize(
        lagged_df.filter(~tracked.eqNullSafe(F.col("previous"))).drop("previous")
    )
    return scan(
        changes_df,
        **window_args,
        earlier=count_before(),
        valid_to=first_after(valid_from),
    ).select(
        "barcode",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "valid_from",
        "valid_to",
        "tracked.*",
    )


def redraw_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group samples by donor using connected components over ``redraw of`` notes, with no limit on chain length."""
    referenced_barcode = F.upper(F.regexp_extract("comments", _REDRAW_NOTE_PATTERN, 1))
    edges_df = load_enrollments(spark, data_dir).select(
        F.col("barcode").alias("source"), referenced_barcode.alias("target")
    )
    components_df = rooted_components(edges_df.filter(F.col("target") != ""))
    sizes_df = components_df.groupBy("root").agg(F.count("*").alias("family_size"))
    return lookup_join(components_df, sizes_df, ["root"]).select(
        F.col("node").alias("barcode"),
        F.col("root").alias("family_id"),
        "family_size",
        F.col("distance").cast("int").alias("link_distance"),
    )
