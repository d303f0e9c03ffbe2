"""The command line: run a scheduled load, a continuous one, or any job over a folder of stored tables."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assayline.feeds import ENROLLMENT, INSTRUMENT_FEEDS
from assayline.plans.catalog import JOBS
from assayline.plans.loading.feed_load import Targets
from assayline.plans.loading.inbox import run_enrollment_inbox, run_instrument_inbox
from assayline.session import build_session
from assayline.sinks.database import Database
from assayline.sinks.site_tables import Site
from assayline.sources.inbox_stream import BATCH_BYTES
from assayline.sources.pieces import CHUNK_BYTES
from assayline.storage import join
from assayline.streaming.backlog import BacklogLoad
from assayline.streaming.database import ledger_balances
from assayline.streaming.runner import drain, run_continuously
from assayline.streaming.sites import SiteService

_FEEDS = {"instruments": INSTRUMENT_FEEDS, "enrollment": (ENROLLMENT,)}


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "run":
        result_df = JOBS[args.job](build_session(), args.data_dir)
        if args.out:
            result_df.write.parquet(args.out)
        else:
            result_df.show()
    elif args.command == "sites":
        _run_service(args)
    elif args.command == "backlog":
        _run_backlog(args)
    else:
        report_df = _load(args)
        totals = (
            F.sum(name).alias(name) for name in ("loaded_rows", "quarantined_rows")
        )
        report_df.groupBy("outcome").agg(F.count("*").alias("files"), *totals).orderBy(
            "outcome"
        ).show()


def _load(args: argparse.Namespace) -> DataFrame:
    spark = build_session()
    run_at = args.run_at or datetime.now()
    table_names = {
        feed.name: getattr(args, f"{feed.name}_table") for feed in _FEEDS[args.command]
    }
    target_options = (
        args.workbooks,
        args.archive,
        args.placeholder,
        args.catalog_buckets,
    )
    targets = Targets.under(
        spark, args.out, _get_database(args), table_names, *target_options
    )
    if args.command == "enrollment":
        return run_enrollment_inbox(args.root, _build_folders_df(args), targets, run_at)
    read_options = args.quoted_breaks, args.piece_bytes
    return run_instrument_inbox(
        args.root, _build_folders_df(args), targets, run_at, *read_options
    )


def _run_service(args: argparse.Namespace) -> None:
    sites = [Site(**site) for site in json.loads(args.sites.read_text())]
    targets = args.out, args.archive, args.placeholder, _get_database(args)
    service = SiteService(
        build_session(), args.root, sites, *targets, **_inbox_options(args)
    )
    _run_stream(service.job(), args)
    service.status().orderBy("site_code", "feed").show(2 * len(sites))
    if args.jdbc_url:
        ledger_balances(service.tables).orderBy("site_code", "feed").show(
            2 * len(sites), truncate=False
        )


def _run_backlog(args: argparse.Namespace) -> None:
    load_options = _inbox_options(args) | {"archive_folder": args.archive}
    load = BacklogLoad.under(
        args.out, args.root, _build_folders_df(args), **load_options
    )
    _run_stream(load.job(), args)
    load.batches().orderBy(F.desc("batch_no")).show()


def _run_stream(writer: DataStreamWriter, args: argparse.Namespace) -> None:
    checkpoint = join(args.out, "checkpoint")
    if args.every:
        run_continuously(writer, checkpoint, args.every).awaitTermination()
    else:
        drain(writer, checkpoint)


def _inbox_options(args: argparse.Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in ("batch_bytes", "quoted_breaks", "piece_bytes")
    }


def _build_folders_df(args: argparse.Namespace) -> DataFrame:
    return build_session().createDataFrame(
        [(folder,) for folder in args.folders], "folder_path string"
    )


def _get_database(args: argparse.Namespace) -> Database | None:
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return Database(args.jdbc_url, properties) if args.jdbc_url else None


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assayline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    paths, folders, tables, parsing, batches = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    paths.add_argument(
        "--root", required=True, help="the folder that holds the drop folders"
    )
    paths.add_argument(
        "--out", required=True, help="the folder for tables, quarantine and audit log"
    )
    paths.add_argument(
        "--archive", help="the archive folder, on any volume (default: below --out)"
    )
    folders.add_argument(
        "--folders",
        required=True,
        nargs="+",
        help="the drop folders, relative to the root",
    )
    tables.add_argument(
        "--placeholder",
        action="store_true",
        help="give a table without rows one row of spaces",
    )
    tables.add_argument(
        "--jdbc-url", help="keep the feeds' tables in this database instead"
    )
    tables.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a JSON file with the user, password and other settings",
    )
    parsing.add_argument(
        "--quoted-breaks",
        action="store_true",
        help="let fields in double quotes hold line ends",
    )
    parsing.add_argument(
        "--piece-bytes",
        type=int,
        default=CHUNK_BYTES,
        help="share larger exports among tasks",
    )
    batches.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the size of a batch (default: 16 GB)",
    )
    batches.add_argument(
        "--every",
        help="keep going at this interval, such as '1 minute' (default: stop when done)",
    )

    help_text = "append each site's instrument files to its own tables"
    sites = commands.add_parser(
        "sites", parents=[paths, tables, parsing, batches], help=help_text
    )
    sites.add_argument(
        "--sites", required=True, type=Path, help="a JSON file that lists the sites"
    )
    help_text = "append any number of instrument files to one plate and one reader table, batch by batch"
    commands.add_parser(
        "backlog", parents=[paths, folders, parsing, batches], help=help_text
    )

    specs = {
        "instruments": ("plate reports and reader exports", [parsing]),
        "enrollment": ("PDF enrollment forms", []),
    }
    for name, (file_description, extra_parents) in specs.items():
        help_text = f"load and archive the {file_description} in the drop folders"
        load = commands.add_parser(
            name, parents=[paths, folders, tables, *extra_parents], help=help_text
        )
        load.add_argument(
            "--workbooks",
            help="where workbooks are written until archived (default: below --out)",
        )
        for feed in _FEEDS[name]:
            load.add_argument(
                f"--{feed.name}-table",
                default=feed.name,
                help="the name of the table to replace",
            )
        load.add_argument(
            "--catalog-buckets",
            type=int,
            help="publish the tables in Spark's catalog, so bucketed",
        )
        load.add_argument(
            "--run-at",
            type=datetime.fromisoformat,
            help="the time to stamp (default: now)",
        )

    commands.add_parser("jobs", help="list the jobs over stored tables")
    run = commands.add_parser("run", help="run a job over stored tables")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the names that `jobs` lists"
    )
    run.add_argument(
        "--data-dir", required=True, help="the folder with the stored tables"
    )
    run.add_argument(
        "--out",
        help="a new folder for the result, as Parquet (default: show its first rows)",
    )
    return parser
