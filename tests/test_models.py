"""Tests that evaluate the models on held-out data or against a reference implementation."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assayline.feeds import ENROLLMENT
from assayline.plans.history import load_plate_wells
from assayline.plans.models.feed_routing import feed_classifier
from assayline.plans.models.form_columns import form_column_matcher, rearranged_forms
from assayline.plans.models.ratios import ratio_mixture_fit
from assayline.plans.models.retests import (
    FEATURES,
    build_case_features,
    retest_confirmation_model,
)
from assayline.plans.specifications import load_specification
from tests import builders as make
from tests.builders import code, collect_sorted_rows
from tests.comparison import run_sql


def test_feed_classifier_routes_later_files_by_content(spark, data_root):
    predictions_df = feed_classifier(spark, str(data_root / "sf0.01"))
    assert (
        predictions_df.select(
            F.avg((F.col("path_feed") == F.col("predicted_feed")).cast("int"))
        ).first()[0]
        >= 0.95
    )


def test_feed_classifier_labels_unrouted_files_and_excludes_ambiguous_paths(
    spark, tables
):
    report = make.plate_report(make.well_line(1))
    export = make.reader_export(make.reader_sample(1))
    files = [
        make.plate_file(1, report),
        make.reader_file(2, export),
        make.text_file(3, "/Evolis/PR4100.txt", report),
    ]
    files += [
        make.text_file(file_id, "/a.txt", text)
        for file_id, text in enumerate([export, report, "no pipe", None], 4)
    ]
    assert collect_sorted_rows(feed_classifier(spark, tables(text_files=files))) == [
        (4, None, "reader"),
        (5, None, "plate"),
    ]


def test_retest_model_beats_base_rate_on_held_out_samples(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    cases = [
        case
        for case in run_sql(load_specification("retest_outcomes"), data_dir).to_pylist()
        if case["first_s_co"] is not None
    ]
    training_cases = [
        case
        for case in cases
        if case["outcome"] != "not_retested" and case["barcode"][-1] not in "012"
    ]
    scored = retest_confirmation_model(spark, data_dir).toPandas()
    assert len(scored) == len(cases) - len(training_cases)
    assert scored.probability.between(0, 1, inclusive="neither").all()

    held_out = scored[scored.case_set == "test"]
    labels = (held_out.outcome == "confirmed").astype(float)
    base_rate = np.mean([case["outcome"] == "confirmed" for case in training_cases])
    assert ((held_out.probability - labels) ** 2).mean() <= 0.95 * (
        (base_rate - labels) ** 2
    ).mean()


def test_retest_model_learns_that_flagged_results_are_false_positives(spark, tables):
    wells = [
        make.loaded_well(None, well_result="POS"),
        make.loaded_well(code(999), well_result="POS", s_co="OVER"),
    ]
    for number in range(200):
        flag = "CLOT" if number % 3 else None
        ratio = ("0", "-1", "2.5", "999999999")[number % 4]
        wells += [
            make.loaded_well(code(number), well_result="POS", flag=flag, s_co=ratio)
        ] * 2
        wells += [
            make.loaded_well(
                code(number), well_result="NEG" if flag else "POS", run_time="10:00:00"
            )
        ]
    scored = collect_sorted_rows(
        retest_confirmation_model(spark, tables(plate_history=wells)),
        "outcome",
        "probability",
    )
    assert len(scored) == 60
    assert all(
        0.9 < prob < 1 if outcome == "confirmed" else 0 < prob < 0.1
        for outcome, prob in scored
    )


def test_retest_features_have_no_leakage_from_later_runs(spark, tables):
    wells = [
        make.loaded_well(code(number), well=None, well_result="POS", s_co="2.5")
        for number in (3, 4)
    ]
    wells += [
        make.loaded_well(
            code(3), well_result="POS", s_co="9.9", flag="CLOT", run_time="10:00:00"
        )
    ]
    data_dir = tables(plate_history=wells)
    retested, pending = collect_sorted_rows(
        build_case_features(load_plate_wells(spark, data_dir)), *FEATURES
    )
    assert retested == pending
    ((*case, probability),) = collect_sorted_rows(
        retest_confirmation_model(spark, data_dir)
    )
    assert case == [code(4), "IgG", "pending", "not_retested"] and 0 < probability < 1


def log_densities(x, weights, means, stddevs):
    weights, means, stddevs = (
        np.array(values)[:, None] for values in (weights, means, stddevs)
    )
    return (
        np.log(weights / stddevs / np.sqrt(2 * np.pi))
        - ((x - means) / stddevs) ** 2 / 2
    )


def reference_log_likelihood(x):
    posteriors = np.array([x < 0, x >= 0], dtype=float)
    for _ in range(201):
        means = posteriors @ x / posteriors.sum(axis=1)
        stddevs = np.sqrt(
            (posteriors * (x - means[:, None]) ** 2).sum(axis=1)
            / posteriors.sum(axis=1)
        )
        log_probs = log_densities(
            x, posteriors.mean(axis=1), means, np.maximum(stddevs, 0.01)
        )
        posteriors = np.exp(log_probs - np.logaddexp(*log_probs))
    return np.logaddexp(*log_probs).mean()


def test_mixtures_fit_as_well_as_reference_expectation_maximization(spark, tables):
    rng = np.random.default_rng(8)
    ratios = {
        "apart": np.exp(
            np.concatenate([rng.normal(-1.4, 0.3, 3000), rng.normal(1.5, 0.6, 300)])
        ).round(4),
        "overlapping": np.exp(rng.normal(0, 0.5, 2000)).round(4),
        "narrow": np.array([0.9998, 0.9999, 1.0, 1.0001] * 5),
        "spike": np.array([0.2] * 500 + [0.0001, 3.0, 99999.0]),
    }
    wells = [
        make.loaded_well(code(1), assay=assay, s_co=f"{ratio:.4f}")
        for assay in ratios
        for ratio in ratios[assay]
    ]
    wells += [
        make.loaded_well(code(1), assay="one-sided", s_co=text)
        for text in ("0.1", "0.2", "2", "2.0", "0", "OVER")
    ]
    fits = ratio_mixture_fit(spark, tables(plate_history=wells)).collect()
    assert {fit.assay for fit in fits} == set(ratios)
    for fit in fits:
        x = np.log(ratios[fit.assay])
        log_probs = log_densities(
            x,
            (1 - fit.high_weight, fit.high_weight),
            (fit.low_mean, fit.high_mean),
            (fit.low_sd, fit.high_sd),
        )
        assert fit.value_count == len(x) and 0 < fit.high_weight < 1
        assert fit.low_mean <= fit.high_mean and min(fit.low_sd, fit.high_sd) >= 0.01
        assert fit.mean_log_likelihood == pytest.approx(
            np.logaddexp(*log_probs).mean(), abs=1e-6
        )
        assert fit.mean_log_likelihood >= reference_log_likelihood(x) - 0.005


def test_only_forms_with_nonstandard_columns_are_recovered(spark, tables):
    grid = make.form(
        make.form_line(1, comments="redrawn"),
        make.form_line(2, subj_sex=None),
        ["3"] + [""] * 12,
    )
    without_age = [[*row[:2], *row[3:]] for row in grid]
    swapped_dates = [[*row[:7], row[9], row[8], row[7], *row[10:]] for row in grid]
    shipment = [["Shipment", "Received"], ["SH1", "1/2/2024"], ["SH2", "1/3/2024"]]
    grids = [without_age, swapped_dates, shipment, *[grid] * 10]
    cells = [
        cell
        for doc_id, table in enumerate(grids)
        for cell in make.table_cells(doc_id, table) * 2
    ]
    recovered_df = form_column_matcher(spark, tables(pdf_cells=cells))
    assert collect_sorted_rows(
        recovered_df,
        "doc_id",
        "missing_fields",
        "sample_id",
        "subj_age",
        "subj_sex",
        "collect_date",
    ) == [
        (0, "subj_age", code(1), None, "F", "1/2/2024"),
        (0, "subj_age", code(2), None, None, "1/2/2024"),
        (1, "", code(1), "34", "F", "1/2/2024"),
        (1, "", code(2), "34", None, "1/2/2024"),
    ]


def test_forms_are_recovered_with_dropped_added_and_reordered_columns(
    spark, tables, data_root
):
    cells = pq.read_table(data_root / "sf0.01" / "pdf_cells.parquet").to_pylist()
    records = run_sql(
        load_specification("enrollment_records"), str(data_root / "sf0.01")
    ).to_pylist()
    rng = random.Random(9)
    # For each selected form, drop a column or add a synthetic one, shuffle the columns, and sometimes drop the headers.
    column_orders = {
        doc_id: rng.sample(range(14), rng.choice([12, 13, 14]))
        for doc_id in sorted({r["doc_id"] for r in records})[::6]
    }
    headerless_doc_ids = set(list(column_orders)[::2])
    input_cells = [cell for cell in cells if cell["doc_id"] not in column_orders]
    for cell in cells:
        if (
            cell["doc_id"] in column_orders
            and cell["table_no"] == 0
            and not (cell["doc_id"] in headerless_doc_ids and cell["row_no"] < 2)
        ):
            extra_cells = (
                [{**cell, "col_no": 13, "cell_text": "✓ seen"}]
                if cell["col_no"] == 0
                else []
            )
            order = column_orders[cell["doc_id"]]
            input_cells += [
                {**c, "col_no": order.index(c["col_no"])}
                for c in [cell, *extra_cells]
                if c["col_no"] in order
            ]

    rows = form_column_matcher(spark, tables(pdf_cells=input_cells)).collect()
    recovered = {
        (row.doc_id, row.row_no): row.asDict() for row in rows if row.table_no == 0
    }
    matches = [
        recovered.get((record["doc_id"], record["row_no"]), {}).get(name)
        == record[name]
        for record in records
        for field_no, name in enumerate(ENROLLMENT.columns)
        if field_no in column_orders.get(record["doc_id"], [])
        and record[name] is not None
    ]
    assert np.mean(matches) >= 0.95
    assert {row.column_count for row in rows} == {12, 13, 14}
    assert {row.doc_id for row in rows if row.column_count == 13} <= set(column_orders)


def test_stored_rearranged_forms_are_matched_without_headers(spark, tables, data_root):
    # The form's column headers, in the same order as ENROLLMENT.columns.
    headers = "No.|Code|Age|Sex|Antibodies|Kind|Additive|Drawn on|Kept at|On|By|Remarks|Left out".split(
        "|"
    )
    field_by_header = dict(zip(headers, ENROLLMENT.columns))
    source_dir = data_root / "sf0.01"
    standard_cells, cells = (
        pq.read_table(source_dir / f"{kind}_cells.parquet").to_pylist()
        for kind in ("pdf", "rearranged")
    )
    fields = {
        (cell["doc_id"], cell["col_no"]): field_by_header.get(cell["cell_text"])
        for cell in cells
        if cell["row_no"] == 1
    }
    body_cells = [cell for cell in cells if cell["row_no"] > 1 and cell["cell_text"]]
    data_dir = tables(pdf_cells=standard_cells, rearranged_cells=body_cells)
    recovered = {
        (row.doc_id, row.row_no): row.asDict()
        for row in rearranged_forms(spark, data_dir).collect()
    }
    matches = [
        recovered.get((cell["doc_id"], cell["row_no"]), {}).get(field)
        == cell["cell_text"]
        for cell in body_cells
        if (field := fields.get((cell["doc_id"], cell["col_no"])))
    ]
    # Without headers, the two date columns cannot be distinguished by value format.
    assert len(matches) > 5000 and np.mean(matches) >= 0.8
