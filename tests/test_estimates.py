"""Tests that approximate aggregates match exact results within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from assayline.plans.analysis.estimates import (
    PERCENTILES,
    approx_distinct_samples,
    approx_ratio_quantiles,
    frequent_sample_ids,
)
from tests import builders as make
from tests.builders import code, collect_sorted_rows

EDGE_CASE_WELLS = [
    make.loaded_well(sample_id, assay="rare") for sample_id in ("NC", " nc", "", None)
] * 100


@pytest.fixture(scope="module")
def wells():
    rng = random.Random(6)
    common_assay_wells = [
        make.loaded_well(
            code(
                rng.choice([rng.randrange(40_000), int(rng.paretovariate(0.6)) % 10**9])
            ),
            run_date=date(2024, rng.randint(1, 3), 1),
            s_co=f"{rng.lognormvariate(0, 2):.4f}",
        )
        for _ in range(60_000)
    ]
    return common_assay_wells + [make.loaded_well(code(1), assay="rare")] * 3


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, wells):
    readings = [make.loaded_reading(code(i)) for i in range(3)]
    return make.write_tables(
        tmp_path_factory.mktemp("wells"),
        plate_history=wells + EDGE_CASE_WELLS,
        reader_history=readings,
    )


def test_monthly_and_cumulative_distinct_counts_are_within_tolerance(
    spark, wells, data_dir
):
    estimates = collect_sorted_rows(approx_distinct_samples(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        ("IgG", "2024-01"),
        ("IgG", "2024-02"),
        ("IgG", "2024-03"),
        ("rare", "2024-01"),
    ]
    for assay, month, row_count, monthly_distinct, cumulative_distinct in estimates:
        samples = [
            (f"{well['run_date']:%Y-%m}", well["patient_id"])
            for well in wells
            if well["assay"] == assay
        ]
        assert row_count == sum(run_month == month for run_month, _ in samples)
        assert monthly_distinct == pytest.approx(
            len({sample_id for run_month, sample_id in samples if run_month == month}),
            rel=0.05,
        )
        assert cumulative_distinct == pytest.approx(
            len({sample_id for run_month, sample_id in samples if run_month <= month}),
            rel=0.05,
        )


def test_quantiles_are_observed_values_within_rank_error(spark, wells, data_dir):
    quantiles = collect_sorted_rows(approx_ratio_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (assay, pct) for assay in ("IgG", "rare") for pct in PERCENTILES
    ]
    for assay, pct, count, ratio in quantiles:
        ratios = sorted(float(well["s_co"]) for well in wells if well["assay"] == assay)
        assert count == len(ratios) and ratio in ratios
        assert bisect_left(ratios, ratio) <= (pct / 100 + 0.002) * count + 1
        assert bisect_right(ratios, ratio) >= (pct / 100 - 0.002) * count - 1


def test_reports_all_frequent_ids_and_excludes_rare_ids(spark, wells, data_dir):
    exact_counts = Counter(well["patient_id"] for well in wells) + Counter(NC=200)
    total = exact_counts.total()
    actual = collect_sorted_rows(frequent_sample_ids(spark, data_dir))
    estimates = {
        sample_id: estimate
        for feed, sample_id, feed_rows, estimate in actual
        if (feed, feed_rows) == ("plate", total)
    }
    assert {
        sample_id for sample_id, count in exact_counts.items() if count > 0.001 * total
    } <= set(estimates)
    assert all(
        exact_counts[sample_id]
        >= 0.0005 * total
        >= abs(exact_counts[sample_id] - estimate)
        for sample_id, estimate in estimates.items()
    )
    assert actual[len(estimates) :] == [("reader", code(i), 3, 1) for i in range(3)]
