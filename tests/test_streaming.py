"""Tests for streaming jobs covering restarts, late and duplicate input, and replay of the last batch."""

import random
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from assayline.plans.loading.working_copy import scratch_table
from assayline.plans.parsing.reader_lines import parse_line_records
from assayline.sinks.table import Table
from assayline.streaming import reader_blocks
from assayline.streaming.reader_blocks import BlockAssembly
from tests import builders as make
from tests.builders import code, create_df, collect_sorted_rows

REPORT = make.plate_report(make.well_line(1), make.well_line(2, "B1", result="POS"))
EXPORT = make.reader_export(make.reader_sample(1))


def create_ingest_tables(spark):
    return [
        scratch_table(spark, name) for name in ("results", "quarantine", "consumed")
    ]


def test_block_assembly_recovers_from_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    lines = make.export_line_rows(
        1, make.export_lines(make.reader_sample(0), make.reader_sample(1))
    )
    first_batch, second_batch = (
        parse_line_records(create_df(spark, "reader_lines", part))
        for part in (lines[:12], lines[12:])
    )
    assembly = BlockAssembly.under(spark, str(tmp_path), segment_lines=4)
    for batch_id, (batch, table) in enumerate(
        [(first_batch, assembly.progress), (second_batch, assembly.waiting)]
    ):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(table, "replace", lambda *_: 1 / 0)
            assembly.add_batch(batch, batch_id)
        assembly.add_batch(batch, batch_id)
    assert collect_sorted_rows(assembly.blocks.read(), "block_no", "sample_id") == [
        (0, code(0)),
        (1, code(1)),
    ]
    assert collect_sorted_rows(
        assembly.progress.read(), "export_id", "next_line", "next_block"
    ) == [(1, 15, 2)]
    assert collect_sorted_rows(assembly.waiting.read(), "records.line_no") == [([15],)]


def test_lines_are_not_shuffled_by_export_id_and_backlog_after_gap_is_not_rewritten(
    spark, settings, tmp_path, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    lines = make.export_line_rows(
        1, make.export_lines(*(make.reader_sample(number) for number in range(60)))
    )
    parts = lines[1:400], lines[400:], lines[:1]
    backlog, next_batch, late_batch = (
        parse_line_records(create_df(spark, "reader_lines", part)) for part in parts
    )
    assembly = BlockAssembly.under(spark, str(tmp_path), segment_lines=4)
    assembly.add_batch(backlog, 0)
    files_before = set(assembly.waiting.read().inputFiles())
    assembly.add_batch(next_batch, 1)
    assert (
        len(files_before) == 7
        and len(files_before & set(assembly.waiting.read().inputFiles())) == 5
    )

    plans = []
    original_materialize = reader_blocks.materialize
    original_write = Table._write

    def capture_plan(df):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return df

    monkeypatch.setattr(
        reader_blocks, "materialize", lambda df: original_materialize(capture_plan(df))
    )
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df, load_id, keep: original_write(
            table, capture_plan(df), load_id, keep
        ),
    )
    assembly.add_batch(late_batch, 2)
    export_shuffle_inputs = re.findall(
        r"Exchange\nInput (.*)\nArguments: hashpartitioning\(export_id#\w+, \d+\)",
        "".join(plans),
    )
    assert export_shuffle_inputs and not any(
        re.search(r"\b(records?|buf)#", columns) for columns in export_shuffle_inputs
    )
    assert assembly.blocks.read().count() == 60
