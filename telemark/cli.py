"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from inspect import signature
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from telemark.assistant.inference import Model
from telemark.jobs import chat, results, runner, tuning
from telemark.jobs.monitors import MONITORS
from telemark.operators.dashboard import PAGE_BUILDERS, build_dashboard_page
from telemark.queries.index import QUERIES
from telemark.session import build_session
from telemark.sources.exports import load_exports
from telemark.sources.schemas import INPUT_COLUMNS, SchemaError
from telemark.sources.store import Store
from telemark.sources.telemetry import MissingInputError, Telemetry
from telemark.streaming.streams import STREAMS, run_stream_once, start_stream

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (SchemaError, MissingInputError) as error:
        raise SystemExit(f"telemark: {error}") from error


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the ready-made queries."""
    query = QUERIES[args.name]
    available_kwargs = {
        "as_of": args.as_of,
        "store": args.store and Store(spark, args.store),
    }
    kwargs = {
        name: available_kwargs[name]
        for name in signature(query).parameters
        if name in available_kwargs
    }
    _output_rows(query(spark, args.data, **kwargs), args)


def _run_load(spark: SparkSession, args: Arguments) -> None:
    """Load new files from an export folder into an input table."""
    load_exports(spark, {args.name: args.folder}, args.data, args.format)


def _run_setup(spark: SparkSession, args: Arguments) -> None:
    """Check the inputs and create the result tables."""
    store = Store(spark, args.store)
    _output_rows(results.initialize_store(_read_inputs(spark, args), store), args)
    if args.views_in:
        results.create_result_views(store, args.views_in)


def _run_monitor(spark: SparkSession, args: Arguments) -> None:
    """Run a monitor once and show the findings that need attention."""
    inputs = _read_inputs(spark, args)
    store = Store(spark, args.store)
    _output_rows(
        runner.run_monitor(args.name, inputs, store, args.as_of, args.model).report,
        args,
    )


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the scheduled runs missed since a given time."""
    inputs = _read_inputs(spark, args)
    store = Store(spark, args.store)
    _output_rows(
        runner.backfill_runs(
            inputs, store, args.after, args.as_of, args.monitors, args.model
        ),
        args,
    )


def _run_replay(spark: SparkSession, args: Arguments) -> None:
    """Replay a monitor's archived replies and store any missing findings."""
    _output_rows(
        runner.replay(args.name, _read_inputs(spark, args), Store(spark, args.store)),
        args,
    )


def _run_tuning(spark: SparkSession, args: Arguments) -> None:
    """Publish the training data and run a tuner on it, unless tuning is running or complete."""
    store = Store(spark, args.store)
    training_data = tuning.publish_training_data(
        _read_inputs(spark, args)["qa_pairs"], store
    )
    _output_rows(tuning.tune_assistant(training_data, store, args.tuner), args)


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Update a stream's output table, once or continuously."""
    inputs = Telemetry.streamed(spark, args.data, args.files_per_batch)
    store = Store(spark, args.store)
    if args.every is None:
        _output_rows(run_stream_once(args.name, inputs, store), args)
    else:
        start_stream(
            args.name, inputs, store, timedelta(seconds=args.every)
        ).awaitTermination()


def _show_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Show a dashboard page's panels, built from telemetry and stored findings."""
    stored_findings = results.read_stored_findings(Store(spark, args.store))
    inputs = _read_inputs(spark, args).with_tables(past_findings=stored_findings)
    for panel, df in build_dashboard_page(args.name, inputs, args.as_of).items():
        _output_rows(df, args, panel)


def _run_chat(spark: SparkSession, args: Arguments) -> None:
    """Answer pending chat messages using the stored findings."""
    store = Store(spark, args.store)
    messages = _read_inputs(spark, args)["chat_messages"]
    _output_rows(
        chat.answer_and_log(
            messages, results.read_stored_findings(store), store, args.model
        ),
        args,
    )


def _read_inputs(spark: SparkSession, args: Arguments) -> Telemetry:
    if args.catalog:
        return Telemetry.in_catalog(spark, args.catalog)
    return Telemetry.in_folder(spark, args.data)


def _output_rows(df: DataFrame, args: Arguments, section: str = "") -> None:
    if args.output:
        df.write.parquet(f"{args.output}/{section}")
        return
    if section:
        print(section)
    df.show(args.rows, truncate=60)


def _resolve_model(name: str) -> Model:
    return Model(name, resolve_name(name))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="telemark")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    add_command = partial(_add_command, subparsers.add_parser)

    query = add_command(
        "query", _run_query, "--data --as-of --rows --output", list(QUERIES)
    )
    query.add_argument(
        "--store", help="where a query that writes does so (default: a new folder)"
    )

    load = add_command("load", _run_load, "--data", list(INPUT_COLUMNS))
    load.add_argument("folder", help="the folder of exported files")
    load.add_argument("--format", choices=("json", "parquet"), default="json")

    setup = add_command("setup", _run_setup, "--store --rows --output")
    setup.add_argument(
        "--views-in", metavar="NAMESPACE", help="also name the tables in a catalog"
    )

    add_command(
        "monitor",
        _run_monitor,
        "--store --as-of --model --rows --output",
        list(MONITORS),
    )

    backfill = add_command(
        "catch-up", _run_backfill, "--store --as-of --model --rows --output"
    )
    backfill.add_argument("--after", type=datetime.fromisoformat, required=True)
    backfill.add_argument(
        "--monitors", nargs="+", choices=list(MONITORS), default=list(MONITORS)
    )

    add_command("replay", _run_replay, "--store --rows --output", list(MONITORS))

    tune = add_command("tune", _run_tuning, "--store --rows --output")
    tune.add_argument(
        "--tuner", type=resolve_name, required=True, metavar="MODULE:FUNCTION"
    )

    stream = add_command(
        "stream", _run_stream, "--data --store --rows --output", list(STREAMS)
    )
    stream.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running at this pace"
    )
    stream.add_argument("--files-per-batch", type=int)

    add_command(
        "dashboard",
        _show_dashboard,
        "--store --as-of --rows --output",
        list(PAGE_BUILDERS),
    )
    add_command("chat", _run_chat, "--store --model --rows --output")
    return parser


def _add_command(
    new_parser: Callable,
    name: str,
    run: Callable,
    flags: str,
    names: Sequence[str] = (),
) -> argparse.ArgumentParser:
    """Add a subcommand with shared `flags`. If they omit `--data`, require it or `--catalog`."""
    command = new_parser(name, help=run.__doc__, description=run.__doc__)
    options = _get_shared_flags()
    command.set_defaults(command=run)
    if names:
        command.add_argument(
            "name", choices=names, metavar="NAME" if len(names) > 12 else None
        )
    if "--data" not in flags:
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--data", help=options["--data"]["help"])
        source_group.add_argument(
            "--catalog", help="the catalog namespace of the input tables"
        )
    for flag in flags.split():
        command.add_argument(flag, **options[flag])
    return command


def _get_shared_flags() -> dict[str, dict]:
    return {
        "--data": {"required": True, "help": "the folder of input tables"},
        "--store": {"required": True, "help": "the folder of result tables"},
        "--as-of": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "the instant to report on, in UTC unless it has an offset (default: now)",
        },
        "--model": {
            "type": _resolve_model,
            "action": "append",
            "default": [],
            "metavar": "MODULE:FUNCTION",
            "help": "a model to ask; repeat it for those to fall back on",
        },
        "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
        "--output": {
            "help": "write all rows to this new Parquet folder instead of printing"
        },
    }
