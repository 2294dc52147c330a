"""Command-line interface for ``python -m barloom`` and ``spark-submit``, with one subcommand per main job."""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barloom.parameters import FEED_SOURCE, HISTORY_SOURCE, RESOLUTIONS, Parameters
from barloom.plans.constraints import validate_and_upsert, retry_valid_rows
from barloom.plans.flows import refresh, run_instruments, run_pairs, universe_backfill
from barloom.plans.requests import request_batch_run
from barloom.plans.upserts import migrate_legacy_tables
from barloom.sources.csv_files import csv_bulk_load, csv_convert
from barloom.sources.history import read_catalog
from barloom.sources.quoted_csv import load_quoted_csv
from barloom.sources.schemas import (
    BUCKET_SIZES_SCHEMA,
    EDITS_SCHEMA,
    FEED_SCHEMA,
    PAIR_FIELDS,
    REQUESTS_SCHEMA,
    TICKS_SCHEMA,
)
from barloom.storage import compact
from barloom.streaming import feed as feed_streams
from barloom.streaming import subscriptions
from barloom.streaming import ticks as tick_streams
from barloom.streaming.changes import record_changes
from barloom.streaming.replicas import maintain_replica
from barloom.streaming.requests import serve_requests

# Maps each stream name to its input schema and its stream-specific CLI options.
STREAM_COMMANDS = {
    "bars": (FEED_SCHEMA, []),
    "resampled": (FEED_SCHEMA, ["resolutions"]),
    "served": (FEED_SCHEMA, ["resolution", "lateness"]),
    "differenced": (FEED_SCHEMA, ["fdim", "thresh"]),
    "premiums": (FEED_SCHEMA, []),
    "modes": (FEED_SCHEMA, ["resolution", "lookback", "fdim", "thresh", "max-modes"]),
    "relay": (FEED_SCHEMA, []),
    "board": (subscriptions.CHANNEL_SCHEMA, []),
    "tick-bars": (TICKS_SCHEMA, []),
    "watermarked-tick-bars": (TICKS_SCHEMA, ["lateness"]),
    "buckets": (TICKS_SCHEMA, []),
    "edits": (EDITS_SCHEMA, []),
    "requests": (REQUESTS_SCHEMA, ["source", "lookback", "fdim", "thresh"]),
}

CLI_OPTIONS = {
    "data": {"required": True, "help": "folder of the input tables"},
    "out": {"required": True, "help": "folder of the written tables and reports"},
    "bar-table": {"help": "the stored bars, if they are not the data folder's"},
    "feed-index": {
        "help": "folder of an index of the feed, kept current so that only the lookback's days are read"
    },
    "every": {
        "help": "such as '1 minute'; by default the stream catches up and then stops"
    },
    "resolution": {"choices": RESOLUTIONS},
    "resolutions": {"nargs": "+", "choices": RESOLUTIONS, "default": list(RESOLUTIONS)},
    "source": {
        "choices": (FEED_SOURCE, HISTORY_SOURCE),
        "help": "the feed, or stored history",
    },
    "lookback": {"type": int, "help": "bars of the resolution to read per instrument"},
    "fdim": {"type": float, "help": "differencing order"},
    "thresh": {"type": float, "help": "smallest differencing weight"},
    "max-modes": {"type": int, "help": "most modes per series"},
    "lateness": {
        "type": int,
        "default": 600,
        "help": "seconds after which a row is kept for the repair instead",
    },
}
SERVED_RESOLUTION = "5Min"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. If it returns a DataFrame, write it to ``--result`` or show its first rows."""
    args = parse_arguments(argv)
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Parameters)
    }
    parameters = Parameters(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    spark = (
        SparkSession.builder.appName(f"barloom {args.command}")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .getOrCreate()
    )

    result_df = None
    match args.command:
        case "run":
            table_paths = {"bar_table": args.bar_table, "feed_index": args.feed_index}
            run_instruments(
                spark, args.data, args.out, parameters, args.instruments, **table_paths
            )
        case "pairs":
            pairs_df = (
                spark.createDataFrame(args.pair, PAIR_FIELDS) if args.pair else None
            )
            run_pairs(
                spark,
                args.data,
                args.out,
                parameters,
                pairs_df,
                args.bar_table,
                args.feed_index,
            )
        case "requests":
            result_df = request_batch_run(spark, args.data, args.out)
        case "backfill":
            result_df = universe_backfill(
                spark,
                args.data,
                args.out,
                args.run,
                args.resolutions,
                parameters,
                args.bar_table,
            )
        case "refresh":
            feed_df = spark.read.schema(FEED_SCHEMA).parquet(
                f"{args.data}/feed_bars.parquet"
            )
            catalog_df = read_catalog(spark, args.data)
            refresh(feed_df, catalog_df, args.out, args.run_no, parameters)
        case "convert":
            result_df = (
                csv_convert(spark, args.data, args.out, args.csv)
                .groupBy("file_name")
                .count()
            )
        case "load":
            result_df = csv_bulk_load(spark, args.data, args.out, args.csv, args.run)
        case "load-quoted":
            result_df = (
                load_quoted_csv(spark, args.csv, args.out).groupBy("instrument").count()
            )
        case "offer":
            upsert_args = (
                spark.read.parquet(args.rows),
                read_catalog(spark, args.data),
                args.table,
            )
            print(validation := validate_and_upsert(*upsert_args))
            if not validation.accepted and not args.retry:
                raise SystemExit(f"the load was refused; see {args.table}_quarantine")
            if not validation.accepted:
                print(retry_valid_rows(*upsert_args))
        case "migrate":
            catalog_df = read_catalog(spark, args.data)
            sizes_df = spark.read.schema(BUCKET_SIZES_SCHEMA).parquet(
                f"{args.data}/vpin_sizes.parquet"
            )
            result_df = migrate_legacy_tables(
                *map(spark.read.parquet, args.older_tables),
                catalog_df,
                sizes_df,
                args.out,
            )
        case "stream" | "follow" | "replicate":
            trigger = (
                {"processingTime": args.every} if args.every else {"availableNow": True}
            )
            build_stream_writer(spark, args, parameters).trigger(
                **trigger
            ).start().awaitTermination()
        case "repair":
            seconds = RESOLUTIONS[args.resolution or SERVED_RESOLUTION]
            result_df = feed_streams.repair_served_bars(spark, args.out, seconds)
        case "repair-ticks":
            result_df = tick_streams.repair_tick_bars(
                spark.read.schema(TICKS_SCHEMA).parquet(args.inbox), args.out
            )
        case "compact":
            print(*compact(spark, args.table, args.key), sep="\n")
        case "job":
            result_df = args.job(
                spark, args.data, **({"out_dir": args.out} if args.out else {})
            )

    if result_df is not None and args.result:
        result_df.write.parquet(args.result)
    elif result_df is not None:
        result_df.show(truncate=False)


def build_stream_writer(
    spark: SparkSession, args: argparse.Namespace, parameters: Parameters
) -> DataStreamWriter:
    """Build the writer for the selected stream, whose source is a table's change feed or a Parquet input directory."""
    if args.command == "follow":
        return record_changes(spark, args.table, args.out, args.name)
    if args.command == "replicate":
        return maintain_replica(spark, args.table, args.replica, args.name)
    stream_df = spark.readStream.schema(STREAM_COMMANDS[args.stream][0]).parquet(
        args.inbox
    )
    catalog_df = read_catalog(spark, args.data)
    match args.stream:
        case "bars":
            return feed_streams.maintain_current_bars(stream_df, catalog_df, args.out)
        case "resampled":
            return feed_streams.maintain_resampled_bars(
                stream_df, args.out, args.resolutions
            )
        case "served":
            seconds = RESOLUTIONS[args.resolution or SERVED_RESOLUTION]
            return feed_streams.maintain_served_bars(
                stream_df, args.out, seconds, args.lateness
            )
        case "differenced":
            return feed_streams.maintain_differenced_closes(
                stream_df, args.out, parameters.fdim, parameters.thresh
            )
        case "premiums":
            return feed_streams.maintain_premiums(stream_df, catalog_df, args.out)
        case "modes":
            return feed_streams.maintain_modes(
                stream_df, catalog_df, args.out, parameters
            )
        case "relay":
            return subscriptions.relay_messages(stream_df, catalog_df, args.out)
        case "board":
            return subscriptions.maintain_board(stream_df, args.out)
        case "tick-bars":
            return tick_streams.maintain_tick_bars(stream_df, args.out)
        case "watermarked-tick-bars":
            return tick_streams.maintain_watermarked_tick_bars(
                stream_df, args.out, args.lateness
            )
        case "edits":
            return subscriptions.record_edits(stream_df, args.data, args.out)
        case "requests":
            return serve_requests(stream_df, args.data, args.out, parameters)
        case _:
            sizes_df = spark.read.schema(BUCKET_SIZES_SCHEMA).parquet(
                f"{args.data}/vpin_sizes.parquet"
            )
            return tick_streams.maintain_volume_buckets(stream_df, sizes_df, args.out)


def named_job(name: str) -> Callable[..., DataFrame]:
    """Resolve a dotted name such as ``plans.quality.gap_report`` to a library function."""
    module_name, _, function_name = name.rpartition(".")
    try:
        return getattr(importlib.import_module(f"barloom.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"barloom has no {name}") from error


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the command line into the selected ``command`` and its options."""
    parser = argparse.ArgumentParser(
        prog="barloom", description="Market price bars on Spark."
    )
    parser.add_argument("--result", help="new Parquet folder for the command's result")
    commands = parser.add_subparsers(dest="command", required=True)

    def build_parents(*names: str) -> list[argparse.ArgumentParser]:
        parent_parser = argparse.ArgumentParser(add_help=False)
        for name in names:
            parent_parser.add_argument(f"--{name}", **CLI_OPTIONS[name])
        return [parent_parser]

    dir_options = build_parents("data", "out")
    source_options = build_parents("bar-table", "feed-index", "source")
    flow_options = (
        dir_options
        + source_options
        + build_parents("resolution", "lookback", "fdim", "thresh", "max-modes")
    )
    run_cmd = commands.add_parser(
        "run", parents=flow_options, help="resample, difference and decompose"
    )
    run_cmd.add_argument(
        "--instruments", type=int, nargs="+", help="ids; all instruments by default"
    )

    pairs_cmd = commands.add_parser(
        "pairs", parents=flow_options, help="the same for pairs, with premiums"
    )
    pairs_cmd.add_argument(
        "--pair", type=int, nargs=2, action="append", metavar=("SPOT", "FUTURES")
    )

    commands.add_parser(
        "requests", parents=dir_options, help="run the whole request table"
    )

    backfill_options = dir_options + build_parents(
        "bar-table", "resolutions", "fdim", "thresh", "max-modes"
    )
    backfill_cmd = commands.add_parser(
        "backfill", parents=backfill_options, help="fill the tables from all history"
    )
    backfill_cmd.add_argument(
        "run", help="a name; give it again to finish a stopped run"
    )

    refresh_options = dir_options + build_parents(
        "resolution", "lookback", "fdim", "thresh"
    )
    refresh_cmd = commands.add_parser(
        "refresh", parents=refresh_options, help="one scheduled run on the feed"
    )
    refresh_cmd.add_argument(
        "run_no", type=int, help="a number; give it again to finish a stopped run"
    )

    convert_cmd = commands.add_parser(
        "convert", parents=dir_options, help="turn CSV dumps into loadable files"
    )
    convert_cmd.add_argument(
        "--csv", help="folder of the dumps; by default the table dump_lines is read"
    )

    load_cmd = commands.add_parser(
        "load",
        parents=dir_options,
        help="bulk-load headerless CSV files into the history",
    )
    load_cmd.add_argument("run", help="a name; give it again to finish a stopped load")
    load_cmd.add_argument(
        "--csv", help="folder of the files; by default the table load_lines is read"
    )

    load_quoted_cmd = commands.add_parser(
        "load-quoted",
        parents=build_parents("out"),
        help="load CSV files with quoted fields",
    )
    load_quoted_cmd.add_argument("csv", help="folder of the files")

    offer_cmd = commands.add_parser(
        "offer",
        parents=build_parents("data"),
        help="upsert rows if they meet a table's constraints",
    )
    offer_cmd.add_argument("rows", help="the rows, as Parquet")
    offer_cmd.add_argument("table", help="the table's folder")
    offer_cmd.add_argument(
        "--retry",
        action="store_true",
        help="if the load is refused, upsert its faultless rows",
    )

    follow_cmd = commands.add_parser(
        "follow",
        parents=build_parents("out", "every"),
        help="record every change of a table",
    )
    follow_cmd.add_argument("table", help="the table's folder")
    follow_cmd.add_argument(
        "name", help="of the subscription, and of the table of its changes"
    )

    replicate_cmd = commands.add_parser(
        "replicate",
        parents=build_parents("every"),
        help="keep a copy of a table current",
    )
    replicate_cmd.add_argument("table", help="the table's folder")
    replicate_cmd.add_argument("replica", help="the copy's folder")
    replicate_cmd.add_argument(
        "--name", default="replica", help="of the subscription; each copy needs its own"
    )

    migrate_cmd = commands.add_parser(
        "migrate",
        parents=dir_options,
        help="bring an older database's tables up to date",
    )
    migrate_cmd.add_argument(
        "older_tables",
        nargs=2,
        metavar="TABLE",
        help="its bars and its buckets, as Parquet",
    )

    stream_cmd = commands.add_parser("stream", help="keep a table current from a log")
    stream_subparsers = stream_cmd.add_subparsers(dest="stream", required=True)
    for name, (_, extra_options) in STREAM_COMMANDS.items():
        subcommand = stream_subparsers.add_parser(
            name, parents=dir_options + build_parents("every", *extra_options)
        )
        subcommand.add_argument(
            "inbox", help="folder in which the log's Parquet files arrive"
        )

    repair_options = build_parents("out", "resolution")
    commands.add_parser(
        "repair",
        parents=repair_options,
        help="bring late messages into a stopped 'served' stream's bars",
    )
    repair_ticks_cmd = commands.add_parser(
        "repair-ticks",
        parents=build_parents("out"),
        help="the same for 'watermarked-tick-bars'",
    )
    repair_ticks_cmd.add_argument("inbox", help="the folder that the stream read")

    compact_cmd = commands.add_parser(
        "compact",
        help="merge a table's loads, and list the folders that this supersedes",
    )
    compact_cmd.add_argument("table", help="the table's folder")
    compact_cmd.add_argument("key", nargs="+", help="its key columns")

    job_cmd = commands.add_parser("job", help="run any job with its defaults")
    job_cmd.add_argument(
        "job", type=named_job, help="such as plans.premiums.premium_index"
    )
    job_cmd.add_argument("--data", required=True, help="folder of the input tables")
    job_cmd.add_argument(
        "--out", help="folder of the written tables, for a job that writes"
    )
    return parser.parse_args(argv)


if __name__ == "__main__":
    main()
