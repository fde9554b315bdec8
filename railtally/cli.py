"""The command line: `python -m railtally <command>`, or the same through spark-submit."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtally import schemas
from railtally.catalogue import discover_queries
from railtally.models.corridor import DEFAULT_CORRIDOR, Corridor
from railtally.models.report import lateness_series, lateness_summary
from railtally.models.tables import CORRIDOR_TIMELINESS
from railtally.operators.frames import create_literal_df
from railtally.plans import build, incremental, ingest
from railtally.quality.dictionary import publish_dictionary
from railtally.session import build_session
from railtally.sources.days import DayRange
from railtally.sources.lake import Lake, read_day_files
from railtally.sources.service import Client, build_daily_requests, fetch
from railtally.sources.warehouse import Table, Warehouse
from railtally.streaming.queries import JOBS

Command = Callable[[SparkSession, Namespace], bool | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it ran data checks and any of them failed."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "start" in options:
        try:
            options.days = DayRange.parse(options.start, options.end)
        except ValueError as mistake:
            parser.error(str(mistake))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("railtally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    return int(options.command(spark, options) is False)


def _refresh(spark: SparkSession, options: Namespace) -> bool:
    """Fetch or read responses, stage them, and rebuild and check every table."""
    lake, warehouse = _open_project(spark, options)
    refreshed = ingest.refresh(
        _load_responses(spark, options),
        lake.folder,
        warehouse.namespace,
        options.days,
        warehouse.root,
        _build_corridor(options),
        _load_schema(options),
    )
    return _show_build_results(spark, options, refreshed.outcomes)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Fetch or read responses, stage them, and replace only those days in bronze."""
    lake, warehouse = _open_project(spark, options)
    lake.stage(_load_responses(spark, options), options.days)
    print("Loaded", *sorted(ingest.load_staged_days(warehouse, lake, options.days)))


def _build(spark: SparkSession, options: Namespace) -> bool:
    """Rebuild and check every table from the lake, from parsed runs or from day files."""
    lake, warehouse = _open_project(spark, options)
    if options.runs:
        runs = _read_parquet(spark, options.runs, _load_schema(options))
    elif options.day_files:
        runs = read_day_files(spark, options.day_files, _load_schema(options))
    else:
        runs = lake.runs(_load_schema(options))
    outcomes = build.build_checked(
        warehouse, runs, _build_corridor(options), by_day=not options.runs
    )
    return _show_build_results(spark, options, outcomes)


def _update(spark: SparkSession, options: Namespace) -> None:
    """Merge run versions into the current runs, stops and timeliness, creating them if needed."""
    _, warehouse = _open_project(spark, options)
    derived = [
        incremental.derived_stops(),
        incremental.derived_timeliness(_build_corridor(options)),
    ]
    started = warehouse.has(incremental.CURRENT_RUNS)
    step = incremental.apply_updates if started else incremental.start_tables
    step(warehouse, _read_parquet(spark, options.runs, schemas.RUN_SCHEMA), derived)


def _check(spark: SparkSession, options: Namespace) -> bool:
    """Run all declared checks on the stored tables."""
    _, warehouse = _open_project(spark, options)
    results = build.check_warehouse(warehouse, _build_corridor(options)).cache()
    _show(results, options)
    return results.filter(~results.passed).isEmpty()


def _report(spark: SparkSession, options: Namespace) -> None:
    """Show the lateness report of the stored gold table."""
    _, warehouse = _open_project(spark, options)
    for part in (lateness_summary, lateness_series):
        _show(
            part(warehouse.read(CORRIDOR_TIMELINESS), _build_corridor(options)), options
        )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run one Spark SQL statement against the stored tables."""
    _, warehouse = _open_project(spark, options)
    _show(warehouse.sql(options.statement, returns=True, writes=options.write), options)


def _tables(spark: SparkSession, options: Namespace) -> None:
    """List the stored tables and their columns."""
    _, warehouse = _open_project(spark, options)
    for table in warehouse.tables():
        print(f"{warehouse.name_of(table)}: {', '.join(warehouse.read(table).columns)}")


def _document(spark: SparkSession, options: Namespace) -> None:
    """Store and show the data dictionary of the core tables."""
    _, warehouse = _open_project(spark, options)
    dictionary = publish_dictionary(warehouse, _build_corridor(options))
    _show(dictionary.orderBy("table_name", "position"), options)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from the files that arrive in a data folder."""
    _, warehouse = _open_project(spark, options)
    job = JOBS[options.table]
    arriving = job.source.stream(spark, options.data_dir)
    job.start(warehouse, arriving, options.every).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on the input tables of a data folder."""
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options)


def _open_project(spark: SparkSession, options: Namespace) -> tuple[Lake, Warehouse]:
    return ingest.open_project(spark, options.project, options.namespace)


def _build_corridor(options: Namespace) -> Corridor:
    return Corridor(
        options.origin, options.destination, options.category, *options.columns
    )


def _load_schema(options: Namespace) -> StructType:
    if not options.schema:
        return schemas.RUN_SCHEMA
    return StructType.fromDDL(options.schema.read_text(encoding="utf-8"))


def _header(text: str) -> tuple[str, str]:
    name, value = text.split(":", 1)
    return name.strip(), value.strip()


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _load_responses(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.responses:
        return _read_parquet(spark, options.responses, schemas.RESPONSE_SCHEMA)
    feed = {"feed_id": options.feed_id, "endpoint": options.endpoint}
    feeds = create_literal_df(spark, [feed], "feed_id bigint, endpoint string")
    client = Client(
        options.method, dict(options.header), options.body, options.encoding
    )
    return fetch(build_daily_requests(feeds, options.days), client, options.connections)


def _show(rows: DataFrame, options: Namespace) -> None:
    rows.show(options.show, truncate=80)


def _show_build_results(
    spark: SparkSession, options: Namespace, outcomes: dict[Table, build.Outcome]
) -> bool:
    _show(build.build_report(spark, outcomes), options)
    return all(outcome.status == "passed" for outcome in outcomes.values())


def _build_parser() -> ArgumentParser:
    project = ArgumentParser(add_help=False)
    project.add_argument("project", help="folder of the lake and the warehouse")
    project.add_argument(
        "--namespace", default="rail", help="prefix of the catalog schemas"
    )

    feed = ArgumentParser(add_help=False)
    source = feed.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--endpoint", help="URL to which each date is appended, or with {date}"
    )
    source.add_argument("--responses", help="Parquet table of recorded responses")
    feed.add_argument("--method", default="GET")
    feed.add_argument(
        "--header", type=_header, action="append", default=[], help="'Name: value'"
    )
    feed.add_argument("--body", help="text to send with each request")
    feed.add_argument(
        "--encoding", default="utf-8", help="of the request and response bodies"
    )
    feed.add_argument(
        "--connections", type=int, help="most requests to have open at a time"
    )
    feed.add_argument(
        "--feed-id", type=int, default=1, help="under which the endpoint is staged"
    )
    feed.add_argument("--start", help="first day, yyyy-MM-dd")
    feed.add_argument("--end", help="last day, yyyy-MM-dd")

    schema = ArgumentParser(add_help=False)
    schema.add_argument(
        "--schema", type=Path, help="file with bronze's fields as Spark DDL"
    )

    corridor = ArgumentParser(add_help=False)
    for name in ("origin", "destination", "category"):
        corridor.add_argument(f"--{name}", default=getattr(DEFAULT_CORRIDOR, name))
    corridor.add_argument(
        "--columns",
        nargs=2,
        default=(DEFAULT_CORRIDOR.departure_column, DEFAULT_CORRIDOR.arrival_column),
        metavar=("DEPARTURE", "ARRIVAL"),
        help="names of gold's two delay columns",
    )

    parser = ArgumentParser(
        prog="railtally", description="Railway punctuality on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--show", type=int, default=50, metavar="N", help="rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *shared: ArgumentParser) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        added = commands.add_parser(name, help=command.__doc__, parents=shared)
        added.set_defaults(command=command)
        return added

    add(_refresh, project, feed, corridor, schema)
    add(_load, project, feed)
    runs = add(_build, project, corridor, schema).add_mutually_exclusive_group()
    runs.add_argument("--runs", help="Parquet table of parsed runs")
    runs.add_argument("--day-files", help="folder of <year>/<month>/<day>.json files")
    add(_update, project, corridor).add_argument(
        "runs", help="Parquet table of run versions"
    )
    add(_check, project, corridor)
    add(_report, project, corridor)
    sql = add(_sql, project)
    sql.add_argument("statement")
    sql.add_argument(
        "--write", action="store_true", help="allow statements that change things"
    )
    add(_document, project, corridor)
    add(_tables, project)
    stream = add(_stream, project)
    stream.add_argument("table", choices=JOBS)
    stream.add_argument("data_dir")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    query = add(_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    return parser
