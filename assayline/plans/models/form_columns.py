"""Recover enrollment forms with missing, extra or reordered columns by matching cell patterns to fields."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import ENROLLMENT, FORM_HEADER_ROWS, FORM_WIDTH
from assayline.functions.text import blank_to_null
from assayline.operators.cells import table_width
from assayline.operators.keyed import lookup_join, repartition_and_aggregate
from assayline.scratch import materialize
from assayline.sources.tables import read_table

MIN_MATCHED_FIELDS = 7

_TABLE_KEY = ["doc_id", "table_no"]
_COLUMN_KEY = [*_TABLE_KEY, "col_no"]
_FIELD_INDICES = range(FORM_WIDTH)
_NUM_HASH_FEATURES = 1 << 16
# Smoothing probability for a feature never observed in a field during training.
_UNSEEN_FEATURE_PROBABILITY = 1e-4
# A column cannot match a field if the mean log probability of its features in that field is below this threshold.
_MIN_SCORE = math.log(0.002)


def extract_cell_features(cells: DataFrame) -> DataFrame:
    """Return one row per hashed feature (``trait``) of each cell.

    A non-empty cell has two features: its text with every digit masked as 9, and its shape, in which runs of letters
    and runs of digits are collapsed to one character. Header and body cells have separate features.
    """
    text = F.lower(F.trim("cell_text"))
    is_heading = F.col("row_no") < FORM_HEADER_ROWS
    masked = F.translate(text, "012345678", "999999999")
    shape = F.regexp_replace(
        F.regexp_replace(masked, r"\p{L}[\p{L}\s]*", "a"), "9+", "9"
    )
    features = (
        F.pmod(F.hash(F.lit(feature_type), is_heading, pattern), _NUM_HASH_FEATURES)
        for feature_type, pattern in enumerate((masked, shape))
    )
    return cells.filter(text != "").select(
        *_COLUMN_KEY,
        is_heading.alias("is_heading"),
        F.explode(F.array(*features)).alias("trait"),
    )


def fit_field_model(features: DataFrame) -> DataFrame:
    """Estimate each feature's log probability per field from well-formed forms, using column position as the label."""
    counts = materialize(features.groupBy("is_heading", "trait", "col_no").count())
    totals = counts.groupBy("is_heading", "col_no").agg(F.sum("count").alias("total"))
    probability = F.col("count") / F.col("total")
    log_probs = (
        F.log(
            _UNSEEN_FEATURE_PROBABILITY
            + F.sum(F.when(F.col("col_no") == field_no, probability).otherwise(0))
        )
        for field_no in _FIELD_INDICES
    )
    return (
        counts.join(totals, ["is_heading", "col_no"])
        .groupBy("is_heading", "trait")
        .agg(F.array(*log_probs).alias("log_shares"))
    )


def match_columns(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``sources`` for each table recognized as a form: each field's source column index, or null if unmatched.

    Each column is scored against each field, with header and body weighted equally. Pairs are then matched greedily
    by descending score, so that no column or field is used twice.
    """
    unseen_log_prob = F.lit(math.log(_UNSEEN_FEATURE_PROBABILITY))
    mean_log_probs = (
        F.avg(F.coalesce(F.get("log_shares", field_no), unseen_log_prob))
        for field_no in _FIELD_INDICES
    )
    scores = (
        lookup_join(features, model, ["is_heading", "trait"], "left", bounded=True)
        .groupBy(*_COLUMN_KEY, "is_heading")
        .agg(F.array(*mean_log_probs).alias("scores"))
        .select(*_COLUMN_KEY, F.posexplode("scores").alias("field_no", "score"))
        .groupBy(*_COLUMN_KEY, "field_no")
        .agg(F.avg("score").alias("score"))
        .filter(F.col("score") >= _MIN_SCORE)
    )
    pair = F.struct((-F.round("score", 6)).alias("cost"), "col_no", "field_no")
    ranked = scores.groupBy(*_TABLE_KEY).agg(
        F.sort_array(F.collect_list(pair)).alias("pairs")
    )

    def append_if_unmatched(matches: Column, candidate: Column) -> Column:
        has_conflict = F.exists(
            matches,
            lambda existing: (existing["col_no"] == candidate["col_no"])
            | (existing["field_no"] == candidate["field_no"]),
        )
        return F.when(has_conflict, matches).otherwise(
            F.array_append(matches, candidate)
        )

    matched = ranked.withColumn(
        "taken", F.aggregate("pairs", F.slice("pairs", 1, 0), append_if_unmatched)
    )
    field_to_column = F.map_from_arrays("taken.field_no", "taken.col_no")
    return matched.filter(F.array_size("taken") >= MIN_MATCHED_FIELDS).select(
        *_TABLE_KEY,
        F.array(*(field_to_column[field_no] for field_no in _FIELD_INDICES)).alias(
            "sources"
        ),
    )


def recover_forms(
    cells: DataFrame, training_cells: DataFrame | None = None
) -> DataFrame:
    """Return the non-empty rows of forms with a non-standard column layout, mapped to the standard field names.

    The model is trained on the standard-width tables in ``training_cells`` (default: ``cells``) and tolerates a few
    with reordered columns. ``missing_fields`` lists the fields absent from a form. A row is non-empty if it has any
    value besides its preprinted number.
    """
    widths = _compute_table_widths(cells)
    features = materialize(extract_cell_features(cells))
    training_features, training_widths = (
        (features, widths)
        if training_cells is None
        else (
            extract_cell_features(training_cells),
            _compute_table_widths(training_cells),
        )
    )
    model = fit_field_model(
        lookup_join(
            training_features,
            training_widths.filter(F.col("width") == FORM_WIDTH),
            _TABLE_KEY,
            "left_semi",
        )
    )
    sources = F.col("sources")
    is_reordered = F.exists(
        F.transform(sources, lambda col_no, field_no: col_no != field_no),
        lambda differs: differs,
    )
    matched = match_columns(features, model).join(widths, _TABLE_KEY)
    nonstandard_forms = materialize(
        matched.filter((F.col("width") != FORM_WIDTH) | is_reordered)
    )

    body = cells.filter(F.col("row_no") >= FORM_HEADER_ROWS).join(
        nonstandard_forms, _TABLE_KEY
    )
    values = (
        F.max(
            F.when(
                F.col("col_no") == F.get(sources, field_no),
                blank_to_null(F.col("cell_text")),
            )
        ).alias(name)
        for field_no, name in enumerate(ENROLLMENT.columns)
    )
    missing_fields = F.concat_ws(
        ",",
        *(
            F.when(F.get(sources, field_no).isNull(), name)
            for field_no, name in enumerate(ENROLLMENT.columns)
        ),
    )
    return (
        repartition_and_aggregate(
            body, [*_TABLE_KEY, "row_no", "width", "sources"], *values
        )
        .dropna(how="all", subset=ENROLLMENT.columns[1:])
        .select(
            *_TABLE_KEY,
            "row_no",
            F.col("width").alias("column_count"),
            missing_fields.alias("missing_fields"),
            *ENROLLMENT.columns,
        )
    )


def _compute_table_widths(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*_TABLE_KEY).agg(table_width().alias("width"))


def form_column_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover enrollment rows that the regular load rejects or misparses because of a non-standard column layout."""
    return recover_forms(read_table(spark, data_dir, "pdf_cells"))


def rearranged_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from forms with alternative column layouts, using the regular forms as training data."""
    return recover_forms(
        *(
            read_table(spark, data_dir, name)
            for name in ("rearranged_cells", "pdf_cells")
        )
    )
