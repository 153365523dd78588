"""Load captured exam result pages into a cumulative store and build cohort reports."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from scoreloom.catalog import all_queries
from scoreloom.plans.export import export_class_workbooks, export_cohort_workbooks
from scoreloom.plans.loading import load_sheets
from scoreloom.plans.result_run import run_results
from scoreloom.plans.work_list import WorkList, list_remaining_work
from scoreloom.schemas import INPUT_SCHEMAS
from scoreloom.session import OUTPUT_SETTING, build_session, checkpoint
from scoreloom.sinks.output import Output
from scoreloom.sources.sheet_files import read_sheet_files
from scoreloom.sources.tables import Tables
from scoreloom.sources.workbooks import read_workbooks
from scoreloom.streaming.inbox import MAX_FILES_PER_BATCH, read_inbox
from scoreloom.streaming.ingest import merge_record_stream
from scoreloom.streaming.watch import run_status, watch_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    for option_group in args.together:
        if len({getattr(args, name) is None for name in option_group}) > 1:
            parser.error(
                f"give all or none of {', '.join('--' + name.replace('_', '-') for name in option_group)}"
            )
    if args.command is _list:
        _list()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    if result := args.command(build_session(), args):
        print(json.dumps(result))


def _get_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    return Tables(spark, args.input, dict(args.table))


def _run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Process the pages for the requested roll numbers, then update the store, reports and workbooks."""
    requests_df = None
    if args.run_id is not None:
        request_row = (
            args.run_id,
            datetime.now(UTC),
            args.program,
            args.semester,
            args.start,
            args.end,
            None,
        )
        requests_df = spark.createDataFrame([request_row], INPUT_SCHEMAS["key_ranges"])
    resume_df = read_workbooks(spark, *args.resume_from) if args.resume_from else None
    output = Output(spark, args.output)
    return asdict(
        run_results(
            _get_tables(spark, args),
            output,
            requests_df,
            args.retry_stubs,
            resume_df,
            args.workbooks,
        )
    )


def _pending(spark: SparkSession, args: argparse.Namespace) -> dict:
    """List the requested roll numbers missing from the store, as worker assignments and as new requests."""
    output = Output(spark, args.output)
    counts = list_remaining_work(_get_tables(spark, args), output)
    return asdict(counts) | {
        table: WorkList(output).folder(table) for table in ("keys", "requests")
    }


def _status(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Show a run's progress and pause signal, as last published by a watch session."""
    status_df = run_status(Output(spark, args.output)).filter(
        col("run_id") == args.run_id
    )
    return (
        json.loads(row[0])
        if (row := status_df.select(to_json(struct("*"))).first())
        else {"run_id": args.run_id}
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Stream record or page files into the store and reports; pages also update workbooks and run status."""
    tables = _get_tables(spark, args)
    output = Output(spark, args.output)
    stream_df = read_inbox(
        spark, args.source, tables.path(args.source), args.files_per_batch
    )
    if args.source == "captured_pages":
        query = watch_session(stream_df, tables, output, args.poll)
    else:
        query = merge_record_stream(stream_df, tables, output, args.poll)
    query.awaitTermination()
    return {"stored": output.store().row_count}


def _import_sheets(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Import student records from saved workbooks or sheet files into the store and refresh the reports."""
    df = (
        read_workbooks(spark, *args.paths)
        if args.format == "xlsx"
        else read_sheet_files(spark, *args.paths)
    )
    if args.program is not None:
        df = df.withColumns(
            {"program": lit(args.program), "semester": lit(args.semester)}
        )
    output = Output(spark, args.output)
    counts = load_sheets(
        checkpoint(df), output, "workbook" if args.format == "xlsx" else "sheet"
    )
    output.reports().refresh(output.store(), _get_tables(spark, args).grade_points())
    return asdict(counts)


def _export(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write one workbook per class or cohort in the store."""
    output = Output(spark, args.output)
    folder = args.to or output.path("workbooks")
    export_fn = (
        export_class_workbooks if args.per == "class" else export_cohort_workbooks
    )
    workbooks_df = export_fn(
        output.store().read(), _get_tables(spark, args).grade_points(), folder
    )
    return {"workbooks": workbooks_df.count(), "folder": folder}


def _compact(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Compact the store into a single load and list the unused folders."""
    output = Output(spark, args.output)
    output.store().compact()
    return {
        "unused_folders": output.store().unused_folders()
        + output.reports().unused_folders()
    }


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or save the result of a named query."""
    if args.output:
        spark = spark.newSession()
        spark.conf.set(OUTPUT_SETTING, args.output)
    result_df = all_queries()[args.name](spark, args.input)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)


def _list() -> None:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in INPUT_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with NAME one of {', '.join(INPUT_SCHEMAS)}"
        )
    return name, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scoreloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser, together=()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command, together=together)
        return subparser

    inputs, locations, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    inputs.add_argument(
        "--input", default=".", help="the folder of the input tables, each NAME.parquet"
    )
    locations.add_argument(
        "--table",
        type=_parse_table_location,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a table that lies elsewhere",
    )
    output.add_argument(
        "--output",
        required=True,
        help="the folder of the store, reports, skip log and quarantine",
    )

    run = add_command(
        "run",
        _run,
        inputs,
        locations,
        output,
        together=[("run_id", "start", "end", "semester")],
    )
    request_group = run.add_argument_group(
        "one request instead of the table key_ranges"
    )
    request_group.add_argument(
        "--run-id", type=int, help="the run whose pages answer it"
    )
    request_group.add_argument("--start", help="the first roll number")
    request_group.add_argument("--end", help="the last roll number")
    request_group.add_argument("--semester", type=int)
    request_group.add_argument("--program")
    run.add_argument(
        "--retry-stubs",
        action="store_true",
        help="let a result replace a NOT REGISTERED stub",
    )
    run.add_argument(
        "--resume-from",
        nargs="+",
        metavar="PATH",
        help="saved workbooks whose students are kept",
    )
    run.add_argument(
        "--workbooks",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="rewrite those of changed classes",
    )

    add_command("pending", _pending, inputs, locations, output)
    add_command("status", _status, output).add_argument("run_id", type=int)

    watch = add_command("watch", _watch, inputs, locations, output)
    watch.add_argument(
        "source",
        choices=["captured_pages", "result_records"],
        help="the table whose folder is watched",
    )
    watch.add_argument(
        "--poll",
        help='keep looking at this interval, such as "500 milliseconds"; default: drain and stop',
    )
    watch.add_argument("--files-per-batch", type=int, default=MAX_FILES_PER_BATCH)

    sheets = add_command(
        "import-sheets",
        _import_sheets,
        inputs,
        locations,
        output,
        together=[("program", "semester")],
    )
    sheets.add_argument("paths", nargs="+", help="files, or folders to search")
    sheets.add_argument("--format", choices=["xlsx", "csv"], default="xlsx")
    sheets.add_argument(
        "--program",
        help="file everything under this cohort instead of the one in each title",
    )
    sheets.add_argument("--semester", type=int)

    export = add_command("export", _export, inputs, locations, output)
    export.add_argument("--per", choices=["class", "cohort"], default="class")
    export.add_argument("--to", help="default: workbooks in the output folder")

    add_command("compact", _compact, output)

    query = add_command("query", _query, inputs)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.add_argument(
        "--output",
        help="where a query that writes files puts them; default: a new, logged folder",
    )
    query.add_argument(
        "--save", help="write the whole result to this new folder as Parquet"
    )

    add_command("list", _list)
    return parser
