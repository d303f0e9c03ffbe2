"""Registry of end-to-end jobs that run on a directory of stored tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assayline.plans.analysis import assays, controls, estimates, plates, samples
from assayline.plans.loading import (
    backfill,
    corrections,
    exports,
    feed_load,
    incremental,
    maintenance,
    merge,
    publish,
    replace,
)
from assayline.plans.models import feed_routing, form_columns, ratios, retests
from assayline.plans.parsing import (
    enrollment,
    instruments,
    listing,
    pdf_tables,
    plate,
    reader,
    reader_lines,
)
from assayline.plans.quality import deliveries, rejects, report_changes, run_logs

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job
    for job in (
        enrollment.enrollment_records,
        enrollment.enrollment_from_pdfs,
        enrollment.enrollment_all_pages,
        instruments.union_feeds,
        instruments.placeholder_if_empty,
        listing.scan_inbox,
        listing.first_n_files,
        pdf_tables.extract_pdf_tables,
        pdf_tables.assemble_table_cells,
        pdf_tables.irregular_pdf_tables,
        pdf_tables.promote_header,
        plate.plate_results,
        plate.report_preamble_pivot,
        plate.extra_report_columns,
        reader.reader_results,
        reader.reader_record_table,
        reader_lines.reader_results_from_lines,
        reader_lines.reader_salvage,
        reader_lines.reader_comments,
        backfill.archive_backfill,
        corrections.quarantine_replay,
        exports.plate_workbook_export,
        exports.reader_workbook_export,
        exports.enrollment_workbook_export,
        feed_load.load_all_feeds,
        incremental.archive_consumed_files,
        incremental.incremental_load,
        maintenance.plate_history_compaction,
        maintenance.excluded_sample_purge,
        merge.plate_history_upsert,
        merge.reader_history_append,
        merge.enrollment_upsert,
        publish.catalog_table_publish,
        replace.plate_table_load,
        replace.reader_table_load,
        replace.enrollment_table_load,
        replace.database_table_replace,
        deliveries.repeated_deliveries,
        deliveries.delivery_gaps,
        rejects.rejected_files,
        rejects.rejected_values,
        rejects.line_reconciliation,
        rejects.column_profile,
        rejects.rejected_extracts,
        rejects.dropped_form_lines,
        report_changes.report_layout_drift,
        report_changes.corrected_report_changes,
        run_logs.run_log_to_audit,
        run_logs.failure_streaks,
        assays.plate_reader_agreement,
        assays.retest_outcomes,
        assays.turnaround_days,
        assays.antibody_reactivity,
        assays.reactive_rate_rollup,
        controls.kit_lot_controls,
        controls.control_drift,
        controls.robust_control_targets,
        estimates.approx_distinct_samples,
        estimates.approx_ratio_quantiles,
        estimates.frequent_sample_ids,
        plates.well_position_effects,
        plates.reactive_well_clusters,
        plates.plate_median_polish,
        samples.enrollment_versions,
        samples.sample_reconciliation,
        samples.mistyped_id_matches,
        samples.sample_master,
        samples.redraw_families,
        feed_routing.feed_classifier,
        form_columns.form_column_matcher,
        form_columns.rearranged_forms,
        ratios.ratio_mixture_fit,
        ratios.reader_plate_calibration,
        retests.retest_confirmation_model,
    )
}
