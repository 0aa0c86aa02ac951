"""Load train delays and weather with Spark, and report on them."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tracklag.dataset import Dataset
from tracklag.operators.catalog import DEFAULT_BASE_URL, DEFAULT_DURATION
from tracklag.plans.cycle import run_cycle
from tracklag.plans.exchange import export_layers
from tracklag.plans.imports import SourceFiles, import_files
from tracklag.plans.load import run_load
from tracklag.plans.record import record_delays, record_weather
from tracklag.queries import (
    catalog,
    causes,
    enrichment,
    history,
    load,
    models,
    network,
    pages,
    punctuality,
)
from tracklag.session import build_session, local_session
from tracklag.streaming.delays import (
    raise_rain_alerts,
    total_station_weeks,
    track_trains,
)
from tracklag.streaming.downloads import group_retry_sessions, watch_fetch_health
from tracklag.streaming.pages import ingest_page_files, ingest_pages
from tracklag.streaming.weather import ingest_weather
from tracklag.workspace import Workspace

_QUERY_MODULES = (
    load,
    catalog,
    pages,
    enrichment,
    history,
    causes,
    punctuality,
    network,
    models,
)
_STREAMS = {
    "pages": ingest_pages,
    "page-files": ingest_page_files,
    "weather": ingest_weather,
    "train-board": track_trains,
    "station-weeks": total_station_weeks,
    "rain-alerts": raise_rain_alerts,
    "fetch-health": watch_fetch_health,
    "retry-sessions": group_retry_sessions,
}


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _source_files(args: argparse.Namespace) -> SourceFiles:
    return SourceFiles(
        **{field.name: getattr(args, field.name) for field in fields(SourceFiles)}
    )


def _load_options(args: argparse.Namespace) -> dict:
    return {
        name: getattr(args, name) for name in ("duration", "base_url", "extend_weather")
    }


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    print(json.dumps(import_files(spark, _source_files(args), args.input)))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    stages = run_load(spark, args.input, args.output, **_load_options(args))
    print(json.dumps({name: result.counts for name, result in stages.items()}))


def _cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    result = run_cycle(
        spark, _source_files(args), args.input, args.output, **_load_options(args)
    )
    print(json.dumps(result.counts))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        json.dumps(
            {"new_files": export_layers(Workspace(spark, args.output), args.tree)}
        )
    )


def _record(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.output)
    now = datetime.now(UTC).replace(tzinfo=None)
    delay_result = record_delays(workspace, args.input, now, args.own_files_win)
    weather_result = record_weather(workspace, args.input, now)
    print(json.dumps({"delays": delay_result.counts, "weather": weather_result.counts}))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    Dataset(spark, args.input).refresh()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    _STREAMS[args.job](*args.landing, Workspace(spark, args.output))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {"output": args.output} if args.output else {}
    result = available_queries()[args.name](spark, args.input, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tracklag", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, summary: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(run=handler)
        return command_parser

    import_parser = add_command(
        "import", _import, "add new JSON, HTML and CSV files to the input tables"
    )
    load_parser = add_command(
        "load", _load, "run or resume the four stages of the load"
    )
    cycle_parser = add_command("cycle", _cycle, "import, load and record")
    for subparser in (import_parser, load_parser, cycle_parser):
        subparser.add_argument("input", help="folder of the input tables")
    for subparser in (import_parser, cycle_parser):
        subparser.add_argument("--catalogs", help="train catalog file, or a glob")
        subparser.add_argument("--stations", help="GeoJSON file, or a glob")
        subparser.add_argument("--pages", help="folder of history pages")
        subparser.add_argument(
            "--tree", help="folder above raw_csv, parsed_csv and weather"
        )
        subparser.add_argument(
            "--page-log", help="folder of the page downloader's *.log files"
        )
        weather_group = subparser.add_mutually_exclusive_group()
        weather_group.add_argument(
            "--weather-log", help="folder of the weather downloader's *.log files"
        )
        weather_group.add_argument(
            "--weather-answers", help="folder of <train_no>.json"
        )
    for subparser in (load_parser, cycle_parser):
        subparser.add_argument(
            "output", help="folder for the layers and the published tables"
        )
        subparser.add_argument(
            "--duration", default=DEFAULT_DURATION, help="history to ask for"
        )
        subparser.add_argument(
            "--base-url", default=DEFAULT_BASE_URL, help="site of the history pages"
        )
        subparser.add_argument(
            "--extend-weather", action="store_true", help="add weather of new trains"
        )

    export_parser = add_command(
        "export", _export, "write the files that the load added as a CSV tree"
    )
    export_parser.add_argument("output", help="output folder of the load")
    export_parser.add_argument("tree")

    record_parser = add_command(
        "record", _record, "add new and changed published rows to the histories"
    )
    record_parser.add_argument("output", help="output folder of the load")
    record_parser.add_argument(
        "input", help="folder of delay_history and train_weather"
    )
    record_parser.add_argument(
        "--own-files-win",
        action="store_true",
        help="prefer a train's own file to deeper copies",
    )

    add_command(
        "refresh", _refresh, "store the current delays and weather"
    ).add_argument("input")

    stream_parser = add_command(
        "stream", _stream, "take in the files that have landed, then stop"
    )
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "landing", nargs="+", help="rain-alerts takes two: delays and weather"
    )
    stream_parser.add_argument("output")

    query_parser = add_command("query", _query, "run a query")
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument("input")
    query_parser.add_argument(
        "--output", help="folder for what the query itself writes"
    )
    query_parser.add_argument("--save", help="new folder for the result, as Parquet")
    query_parser.add_argument("--rows", type=int, default=20, help="rows to show")

    add_command("list", None, "list the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in available_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "stream" and len(args.landing) != (
        2 if args.job == "rain-alerts" else 1
    ):
        parser.error("rain-alerts takes two landing folders and every other job one")
    if args.command == "query" and args.output:
        if "output" not in inspect.signature(available_queries()[args.name]).parameters:
            parser.error(f"{args.name} writes nothing; use --save to keep its result")

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tracklag").setLevel(logging.INFO)
    args.run(local_session(args.local) if args.local else build_session(), args)
